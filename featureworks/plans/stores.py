"""Append-only stores with durable ids: transactions, feature snapshots, listing ids.

Layout of a store at ``path``::

    path/data/append=<n>-<random>/part-*.parquet   rows of the n-th append
    path/log/<n>-<random>/part-*.json              one commit record per finished append

An append writes its rows into a new folder of a unique name and then its commit record
(that folder, rows written, the store's maximum id after it, the column schema). Readers only see
appends that have a record (partition pruning skips the rest), so a job that dies half
way leaves nothing visible and a rerun simply takes the next number. The first append
fixes the columns; an append with other columns is refused. One writer per store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from featureworks.operators.ordering import range_bucket, sequence_within

_LOG_SCHEMA = "append long, rows long, max_id long, schema string, note string, folder string"


def dense_ids(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    start_after: int | Column = 0,
) -> DataFrame:
    """Add ``name``: start_after + 1, + 2, ... in ``order``, with no gaps.

    Rows are bucketed by every ordering column but the last and by ranges of the last
    (which must be numeric), so no single task numbers more than one bucket.
    """
    order = list(order)
    bucket = F.struct(*[F.col(c) for c in order[:-1]], range_bucket(order[-1]).alias("_r"))
    numbered = sequence_within(df, [], [F.col(c).asc_nulls_last() for c in order], bucket, seq_col="_seq")
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return numbered.withColumn(name, (start + F.col("_seq")).cast("long")).drop("_seq")


@dataclass(frozen=True)
class AppendResult:
    """What one append wrote: its number, row count, and the rows as stored."""

    append: int
    rows: int
    max_id: int | None
    written: DataFrame


class AppendOnlyTable:
    """An append-only Parquet table with a commit log; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str, id_col: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.id_col = id_col
        self._commits: list[dict] | None = None

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def commits(self) -> list[dict]:
        """Commit records, oldest first (a handful of small rows).

        Read once per object and kept up to date by :meth:`append`; a new object (as
        after a restart) reads them again from storage.
        """
        if self._commits is None:
            self._commits = self._read_commits()
        return list(self._commits)

    def _read_commits(self) -> list[dict]:
        try:
            log = (
                self.spark.read.schema(_LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(self.log_path)
            )
            return [r.asDict() for r in log.orderBy("append").collect()]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def exists(self) -> bool:
        return bool(self.commits())

    def schema(self) -> StructType | None:
        commits = self.commits()
        return StructType.fromJson(json.loads(commits[0]["schema"])) if commits else None

    def max_id(self) -> int:
        ids = [c["max_id"] for c in self.commits() if c["max_id"] is not None]
        return max(ids) if ids else 0

    def read(self, commits: list[dict] | None = None) -> DataFrame:
        """The rows of all commits, or of those given."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"no store at {self.path}")
        done = [c["folder"] for c in (self.commits() if commits is None else commits)]
        return (
            self.spark.read.schema(StructType(schema.fields + [StructField("append", StringType())]))
            .parquet(self.data_path)
            .where(F.col("append").isin(done))
            .drop("append")
        )

    def read_append(self, n: int) -> DataFrame:
        folder = next(c["folder"] for c in self.commits() if c["append"] == n)
        return self.spark.read.schema(self.schema()).parquet(f"{self.data_path}/append={folder}")

    def _check_columns(self, df: DataFrame) -> None:
        stored = self.schema()
        if stored is None:
            return
        want = [(f.name, f.dataType.simpleString()) for f in stored.fields]
        got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        if sorted(want) != sorted(got):
            raise ValueError(
                f"columns {got} differ from the store's columns {want}; the first append fixes them"
            )

    def append(
        self,
        df: DataFrame,
        order: Sequence[str] | None = None,
        note: str | None = None,
        assign_ids: bool = True,
        check: Callable[[int], None] | None = None,
    ) -> AppendResult:
        """Append ``df``, giving rows new ids when the store has an id column.

        With ``order`` the new ids are dense (max + 1, + 2, ...) in that order; without it
        they are unique and increasing per task but may leave gaps. With
        ``assign_ids=False`` the rows already carry ids above :meth:`max_id`. ``check`` gets the
        number of rows stored; if it raises, the append is not committed.
        """
        commits = self.commits()
        n = (max(c["append"] for c in commits) + 1) if commits else 0
        start = self.max_id()
        if self.id_col and assign_ids:
            if order:
                df = dense_ids(df, order, self.id_col, start_after=start)
            else:
                df = df.withColumn(
                    self.id_col, (F.lit(start + 1) + F.monotonically_increasing_id()).cast("long")
                )
            df = df.select(self.id_col, *[c for c in df.columns if c != self.id_col])
        stored = self.schema()
        if stored is not None:
            self._check_columns(df)
            df = df.select(*stored.fieldNames())
        name = f"{n}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.data_path}/append={name}"
        df.write.parquet(folder)
        schema = stored or df.schema
        written = self.spark.read.schema(schema).parquet(folder)
        summary = written.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.max(self.id_col) if self.id_col else F.lit(None).cast("long")).alias("max_id"),
        ).first()
        if check:
            check(summary["rows"])
        max_id = summary["max_id"] if summary["max_id"] is not None else (start if self.id_col else None)
        record = [(n, summary["rows"], max_id, schema.json(), note, name)]
        self.spark.createDataFrame(record, _LOG_SCHEMA).coalesce(1).write.json(f"{self.log_path}/{n:08d}-{name}")
        self._commits = self.commits() + [
            dict(zip(["append", "rows", "max_id", "schema", "note", "folder"], record[0]))
        ]
        return AppendResult(append=n, rows=summary["rows"], max_id=max_id, written=written)


class RunningTable:
    """A table kept as a base and the changes since then, which are folded together when read.

    ``fold`` turns the union of parts into the table's rows, and folding its own result with more
    parts must give the same as folding all at once. A change therefore writes its own rows only. Once
    ``changes_per_base`` parts have gathered, the next change writes the folded table as a new base,
    so that no reader folds more parts than that.
    """

    def __init__(self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame], changes_per_base: int = 8):
        self.versions = AppendOnlyTable(spark, path)
        self.fold = fold
        self.changes_per_base = changes_per_base

    def notes(self) -> list[dict]:
        """What each change was noted with, oldest first."""
        return [json.loads(c["note"]) for c in self.versions.commits()]

    def _parts(self) -> list[dict]:
        notes = self.notes()
        start = max((i for i, note in enumerate(notes) if note.get("base")), default=0)
        return self.versions.commits()[start:]

    def read(self) -> DataFrame | None:
        parts = self._parts()
        if not parts:
            return None
        rows = self.versions.read(parts)
        return rows if len(parts) == 1 else self.fold(rows)  # the base is folded already

    def add(self, changes: DataFrame, note: dict) -> None:
        """Fold ``changes`` in, as one commit."""
        parts = self._parts()
        base = not parts or len(parts) >= self.changes_per_base
        if base:
            changes = self.fold(self.versions.read(parts).unionByName(changes) if parts else changes)
        self.versions.append(changes, note=json.dumps({**note, "base": base}))
