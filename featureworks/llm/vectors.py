"""Search queries against all vectors in blocks that fit one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 1024
PARTS_AT_ONCE = 32  # blocks of queries that one task searches a shard for


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of all rows whose vector holds only finite numbers, as doubles.

    Null and empty vectors and vectors with a null, NaN or infinite component are left out,
    as are rows without an id. An id that repeats keeps its smallest vector.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
    return found.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter vectors count as ending in zeros."""
    out = np.zeros((len(rows), width))
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    sizes = np.asarray(rows.value_lengths())
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(rows)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def blocks(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def search_all(queries: DataFrame, index: DataFrame, shards: int, width: int, k: int,
               search: Callable[[np.ndarray, np.ndarray, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``search`` for every pair of a block of ``queries`` and a row of ``index`` and keep each query's ``k`` best.

    ``index`` has one row per shard, numbered from 0 in ``shard``. ``search`` gets the ids and
    the matrix of up to about a thousand queries and the index row as a dict, and yields
    batches of ``schema``, which starts with query_id, vec_id and score.
    """
    parts = blocks(queries.count(), QUERY_ROWS)
    kinds = {"long": pa.int64(), "double": pa.float64()}
    none = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))]).empty_table()

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], "ids": [np.asarray(table["vec_id"]).tobytes()], "queries": [matrix(table["vector"], width).tobytes()]},
                        pa.schema([("part", pa.int64()), ("ids", pa.binary()), ("queries", pa.binary())]))

    packs = queries.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts)).cast("long")).groupBy("part").applyInArrow(
        pack, "part long, ids binary, queries binary")
    asked = packs.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.floor(F.col("part") / PARTS_AT_ONCE).alias("turn"), "ids", "queries")
    stored = index.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit((parts - 1) // PARTS_AT_ONCE).cast("long"))))

    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        for row in stored.to_pylist():
            for ids, q in zip(asked["ids"], asked["queries"]):
                ids = np.frombuffer(ids.as_py(), dtype=np.int64)
                found += search(ids, np.frombuffer(q.as_py()).reshape(len(ids), width), row)
        return pa.Table.from_batches(found) if found else none

    # A task holds one row of the index and a few blocks of queries at a time, however many there are of either.
    pairs = asked.groupBy("shard", "turn").cogroup(stored.groupBy("shard", "turn")).applyInArrow(run, schema)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
