"""The append-only transaction store and batch-by-batch loading into it."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.numeric import nan_to_null
from featureworks.plans.stores import AppendOnlyTable, AppendResult
from featureworks.session import job_folder
from featureworks.sources.tables import read_table

STORED_COLUMNS = ["customer_id", "transaction_date", "transaction_amount", "category"]


class TransactionStore:
    """Stored transactions with a ``store_id`` unique across appends and a load stamp."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendOnlyTable(spark, path, id_col="store_id")

    def load(
        self, batch: DataFrame, loaded_at, extra: list[str] | None = None, note: str | None = None
    ) -> AppendResult:
        stamp = loaded_at.cast("timestamp_ntz") if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp_ntz")
        rows = batch.select(
            *[nan_to_null(c).alias(c) if c == "transaction_amount" else F.col(c) for c in STORED_COLUMNS],
            stamp.alias("loaded_at"),
            *[F.col(c) for c in (extra or [])],
        )
        return self.table.append(rows, note=note)


def _transactions(spark, tables):
    return read_table(spark, tables, "transactions")


def load_transactions(
    spark: SparkSession, tables: str, workdir: str | None = None, loaded_at=None
) -> DataFrame:
    """Append every transactions row to a new store; returns the rows written."""
    tx = _transactions(spark, tables)
    stamp = loaded_at if loaded_at is not None else tx.agg(F.max("created_at")).first()[0]
    store = TransactionStore(spark, f"{workdir or job_folder(spark, 'transaction_store')}/store")
    return store.load(tx, stamp).written


class BatchLoader:
    """Loads source rows into a store in ascending ``batch_id``, each batch exactly once.

    A step appends all rows of a few whole batches as one commit whose record lists
    them; a restart reads the records and skips those batches, and a step that died
    before its record is invisible and is simply redone.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, path: str, batches_per_step: int | None = None):
        self.spark = spark
        self.source = source
        self.store = TransactionStore(spark, path)
        self.batches_per_step = batches_per_step

    def committed(self) -> set[int]:
        out: set[int] = set()
        for c in self.store.table.commits():
            if c["note"]:
                out.update(json.loads(c["note"])["batches"])
        return out

    def pending(self) -> list[int]:
        done = self.committed()
        ids = [r[0] for r in self.source.select("batch_id").distinct().collect()]
        return sorted(b for b in ids if b not in done)

    def run(self, max_steps: int | None = None) -> int:
        """Load pending batches; returns the number of steps taken."""
        pending = self.pending()
        size = self.batches_per_step or max(len(pending), 1)
        steps = 0
        for i in range(0, len(pending), size):
            if max_steps is not None and steps >= max_steps:
                break
            step = pending[i : i + size]
            rows = self.source.where(F.col("batch_id").isin(step))
            stamp = rows.agg(F.max("created_at")).first()[0]
            self.store.load(rows, stamp, extra=["batch_id"], note=json.dumps({"batches": step}))
            steps += 1
        return steps


STEPS = 4


def incremental_transaction_load(
    spark: SparkSession, tables: str, workdir: str | None = None, steps: int = STEPS
) -> DataFrame:
    """Load all batches in ``steps`` commits, stopping after the first and resuming.

    Returns per batch the source rows and the stored rows carrying that batch id.
    """
    source = _transactions(spark, tables)
    path = f"{workdir or job_folder(spark, 'incremental_transaction_load')}/store"
    n_batches = source.select("batch_id").distinct().count()
    per_step = max(1, -(-n_batches // steps))
    BatchLoader(spark, source, path, per_step).run(max_steps=1)
    BatchLoader(spark, source, path, per_step).run()
    stored = TransactionStore(spark, path).table.read()
    src = source.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    got = stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("loaded"))
    return src.join(got, "batch_id", "left").select(
        "batch_id", "rows", F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded")
    )
