"""Streaming jobs over landing folders of Parquet files."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.functions.numeric import nan_to_null, to_money_decimal
from featureworks.operators.sessions import merged_sessions, session_parts, with_total
from featureworks.operators.versions import newest_per_key
from featureworks.plans.feature_refresh import CurrentFeatures
from featureworks.plans.price_model import request_inputs, score
from featureworks.plans.stores import AppendOnlyTable, RunningTable
from featureworks.plans.transactions import CONTENT_COLUMNS, repaired
from featureworks.sources import listing_files as LF


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest files first, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has landed, then stop; progress is kept in ``checkpoint``.

    State such as the ids seen so far grows with the stream, so new queries keep it on disk. A
    checkpoint made with another kind of state goes on with that one.
    """
    conf = SparkSession.active().conf
    before = conf.get(STATE_PROVIDER)
    conf.set(STATE_PROVIDER, DISK_STATE)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_PROVIDER, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def each_batch(spark: SparkSession, checkpoint: str, apply: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """Call ``apply`` with every micro-batch, kept while it is in use, and its name.

    The name holds the id of the query in ``checkpoint`` and the batch's number, since numbers
    start again with a new checkpoint.
    """

    def run(batch: DataFrame, number: int) -> None:
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        batch = batch.persist()
        try:
            apply(batch, f"{query}:{number}")
        finally:
            batch.unpersist()

    return run


class EpochCommits:
    """Remembers which micro-batches an ``AppendOnlyTable`` has committed."""

    def __init__(self, table: AppendOnlyTable):
        self.table = table

    def done(self, epoch: str) -> bool:
        return any(c["note"] and json.loads(c["note"]).get("epoch") == epoch for c in self.table.commits())


# --- transactions -------------------------------------------------------------------


def ingest_transactions(
    spark: SparkSession, landing: str, schema: StructType, store: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Append each distinct transaction id once; seen ids are kept in the query state."""
    stream = read_landing(spark, landing, schema, files_per_batch).dropDuplicates(["transaction_id"])
    run_available(stream.writeStream.format("parquet").option("path", store).outputMode("append"), checkpoint)


def daily_spend_updates(stream: DataFrame) -> DataFrame:
    keyed = stream.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    amount = nan_to_null("transaction_amount")
    return keyed.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(amount).alias("amount_rows"),
        F.sum(to_money_decimal(amount)).alias("_total"),
    )


def maintain_daily_spend(
    spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Per customer and day, row count, amount count and total; late rows update their day.

    The aggregation state lives in the checkpoint; each micro-batch's updated days are
    merged into the table at ``table`` as one commit, skipped if already committed.
    """
    days = daily_spend_table(spark, table)

    def merge(updates: DataFrame, epoch: str) -> None:
        notes = days.notes()
        if any(n["epoch"] == epoch for n in notes):
            return
        days.add(updates.select(
            "customer_id", "day", "rows", "amount_rows",
            F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("total"),
            F.lit(len(notes)).alias("version"),
        ), {"epoch": epoch})

    stream = daily_spend_updates(read_landing(spark, landing, schema, files_per_batch))
    run_available(stream.writeStream.outputMode("update").foreachBatch(each_batch(spark, checkpoint, merge)), checkpoint)


def session_table(spark: SparkSession, path: str) -> RunningTable:
    return RunningTable(spark, path, merged_sessions)


def stored_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The sessions kept by :func:`maintain_sessions`."""
    return with_total(session_table(spark, path).read())


def maintain_sessions(
    spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Keep purchase sessions current as transactions stream in, in any order and however late.

    Copies of a purchase are dropped by content, which the query state remembers. What a
    micro-batch adds is stored as session parts, which join the sessions they touch.
    """
    sessions = session_table(spark, table)

    def add(batch: DataFrame, epoch: str) -> None:
        if not any(n["epoch"] == epoch for n in sessions.notes()):
            sessions.add(session_parts(batch), {"epoch": epoch})

    purchases = repaired(read_landing(spark, landing, schema, files_per_batch)).select(*CONTENT_COLUMNS).dropDuplicates()
    run_available(purchases.writeStream.foreachBatch(each_batch(spark, checkpoint, add)), checkpoint)


def daily_spend_table(spark: SparkSession, path: str) -> RunningTable:
    return RunningTable(spark, path, lambda df: newest_per_key(df, ["customer_id", "day"], ["version"]))


def daily_spend(spark: SparkSession, path: str) -> DataFrame:
    """The days kept by :func:`maintain_daily_spend`."""
    return daily_spend_table(spark, path).read().drop("version")


def maintain_customer_features(
    spark: SparkSession, landing: str, schema: StructType, rows_path: str, features_path: str,
    checkpoint: str, files_per_batch: int = 1,
) -> None:
    """Keep the unscaled customer features current as transactions stream in.

    Each micro-batch is appended to a row store and folded into the running state of its
    customers, late rows included; their features are then computed from that state alone.
    Each of the three commits is skipped when a restart replays the micro-batch.
    """
    rows = AppendOnlyTable(spark, rows_path)
    row_commits = EpochCommits(rows)
    features = CurrentFeatures(spark, features_path)

    def apply(batch: DataFrame, epoch: str) -> None:
        note = {"epoch": epoch}
        seen = lambda table: any(n["epoch"] == epoch for n in table.notes())
        if seen(features.features):
            return
        if not row_commits.done(epoch):
            rows.append(batch, note=json.dumps({"epoch": epoch}))
        if not seen(features.state):
            features.fold(batch, note)
        features.publish(batch, rows.read(), note)

    stream = read_landing(spark, landing, schema, files_per_batch)
    run_available(stream.writeStream.foreachBatch(each_batch(spark, checkpoint, apply)), checkpoint)


# --- scoring requests -----------------------------------------------------------------


def score_request_stream(
    spark: SparkSession, landing: str, schema: StructType, model_path: str, output: str,
    checkpoint: str, files_per_batch: int = 1,
) -> None:
    """Price each distinct request once with the model loaded once for this run."""
    model = PipelineModel.load(model_path)
    table = AppendOnlyTable(spark, output)
    commits = EpochCommits(table)

    def price(batch: DataFrame, epoch: str) -> None:
        if commits.done(epoch):
            return
        inputs = request_inputs(batch)
        priced = inputs.select("request_id").join(score(model, inputs), "request_id", "left")
        table.append(priced, note=json.dumps({"epoch": epoch}))

    stream = read_landing(spark, landing, schema, files_per_batch).dropDuplicates(["request_id"])
    run_available(stream.writeStream.foreachBatch(each_batch(spark, checkpoint, price)), checkpoint)


# --- listing deliveries ---------------------------------------------------------------


def ingest_listing_deliveries(
    spark: SparkSession, landing: str, schema: StructType, records_path: str, seen_path: str,
    checkpoint: str, files_per_batch: int = 1,
) -> None:
    """Parse each distinct delivery (same name and bytes) once, as it arrives.

    Deliveries already recorded in the seen table are skipped; within a micro-batch the
    earliest (received_at, file_id) of equal deliveries counts. Records and the seen
    entries are committed per micro-batch and skipped when it is replayed.
    """
    records = AppendOnlyTable(spark, records_path)
    seen = AppendOnlyTable(spark, seen_path)
    record_commits, seen_commits = EpochCommits(records), EpochCommits(seen)

    def apply(batch: DataFrame, epoch: str) -> None:
        if seen_commits.done(epoch):
            return
        keyed = batch.withColumn("body_digest", F.concat_ws(":", F.sha2("body", 256), F.length("body").cast("string")))
        earlier = [c["append"] for c in seen.commits()]
        if earlier:
            known = seen.read().select("file_name", "body_digest")
            keyed = keyed.join(known, ["file_name", "body_digest"], "left_anti")
        first = keyed.groupBy("file_name", "body_digest").agg(
            F.min(F.struct("received_at", "file_id")).alias("_first")
        ).select("file_name", "body_digest", F.col("_first.file_id").alias("file_id"))
        counted = keyed.join(first, ["file_name", "body_digest", "file_id"], "left_semi")
        if not record_commits.done(epoch):
            records.append(LF.listing_records(counted), note=json.dumps({"epoch": epoch}))
        seen.append(first, note=json.dumps({"epoch": epoch}))

    stream = read_landing(spark, landing, schema, files_per_batch)
    run_available(stream.writeStream.foreachBatch(each_batch(spark, checkpoint, apply)), checkpoint)
