"""Exact nearest neighbours by inner product, with pivots to rule vectors out.

Every vector's distances to a fixed set of pivots are computed once and stored. For a
query q and a vector x, the largest difference of their distances to one pivot is a lower
bound of their own distance, and so gives an upper bound of their inner product. Vectors are
evaluated in the order of that bound, until no bound reaches the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.vectors import blocks, matrix, search_all, usable_vectors
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

BLOCK_ROWS = 4096
PIVOTS = 64
PIVOT_SAMPLE = 2048  # vectors among which the pivots are chosen; any choice gives exact results
STEP = 256


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * (x @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next pivot is the one farthest from all before it."""
    chosen = [0]
    nearest = distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def best_in_block(q: np.ndarray, q_dist: np.ndarray, own: np.ndarray, x: np.ndarray, x_dist: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a few queries: ids and scores of their ``k`` best rows, and how many rows were evaluated.

    ``x`` is ordered by ``ids``. Unused places have the score -inf.
    """
    below, apart = np.zeros((len(q), len(x))), np.empty((len(q), len(x)))
    for of_q, of_x in zip(q_dist.T, np.ascontiguousarray(x_dist.T)):
        np.subtract(of_q[:, None], of_x, out=apart)
        np.maximum(below, np.abs(apart, out=apart), out=below)
    scale = (q * q).sum(1)[:, None] + (x * x).sum(1)
    bound = (scale - below * below) / 2 + 1e-9 * scale  # the margin covers rounding
    bound[own[:, None] == ids] = -np.inf
    order = np.argsort(-bound, axis=1)
    top = np.full((len(q), k), -np.inf)
    top_at = np.zeros((len(q), k), dtype=np.int64)
    seen = np.zeros(len(q), dtype=np.int64)
    active = np.arange(len(q))
    for start in range(0, len(x), STEP):
        at = order[active, start : start + STEP]
        reach = np.take_along_axis(bound[active], at, 1)
        go = (reach[:, 0] >= top[active, -1]) & (reach[:, 0] > -np.inf)
        active, at, reach = active[go], at[go], reach[go]
        if not len(active):
            break
        score = np.where(reach > -np.inf, np.einsum("qd,qcd->qc", q[active], x[at]), -np.inf)
        seen[active] += at.shape[1]
        score, at = np.hstack([top[active], score]), np.hstack([top_at[active], at])
        pick = np.lexsort((at, -score), axis=1)[:, :k]
        top[active], top_at[active] = np.take_along_axis(score, pick, 1), np.take_along_axis(at, pick, 1)
    return ids[top_at], top, seen


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score, evaluated): the ``k`` vectors of largest inner product for each query.

    Both tables have vec_id, unique and not null, and vector, an array of finite doubles. A query's own id is no
    candidate; equal scores go to the smaller vec_id; with fewer candidates all are returned.
    Scores are exact for whole-numbered vectors as long as sums stay below 2**53. ``evaluated``
    counts the vectors of the result's block whose product was computed.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"]
    schema = "query_id long, vec_id long, score double, evaluated long"
    if not len(sample):
        return spark.createDataFrame([], schema + ", rank int")
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    shards, width = blocks(size["rows"], BLOCK_ROWS), size["width"]
    pivots = choose_pivots(matrix(sample, width))

    def store(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        x = matrix(table["vector"], width)
        return pa.table({"shard": table["shard"][:1], "vec_ids": [np.asarray(table["vec_id"]).tobytes()], "vectors": [x.tobytes()],
                         "distances": [distances(x, pivots).tobytes()]},
                        pa.schema([("shard", pa.int32()), ("vec_ids", pa.binary()), ("vectors", pa.binary()), ("distances", pa.binary())]))

    index = reliable_checkpoint(vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("shard")
                                .applyInArrow(store, "shard int, vec_ids binary, vectors binary, distances binary"), "pivot-table")

    def search(query_ids: np.ndarray, q: np.ndarray, row: dict) -> Iterator[pa.RecordBatch]:
        ids = np.frombuffer(row["vec_ids"], dtype=np.int64)
        x, x_dist = (np.frombuffer(row[n]).reshape(len(ids), -1) for n in ("vectors", "distances"))
        for at in range(0, len(q), 64):
            part = slice(at, at + 64)
            found, score, seen = best_in_block(q[part], distances(q[part], pivots), query_ids[part], x, x_dist, ids, k)
            some = score > -np.inf
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids[part], some.sum(1))), pa.array(found[some]), pa.array(score[some]),
                                              pa.array(np.repeat(seen, some.sum(1)))], ["query_id", "vec_id", "score", "evaluated"])

    return search_all(queries, index, shards, width, k, search, schema)


def whole_number_neighbours(spark: SparkSession, tables: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best of ``embeddings`` for every ``every``-th id, on components scaled to whole numbers.

    A product too large for 64 bits keeps its place among the neighbours, but its score is null.
    """
    scaled = lambda x: F.when(F.abs(x * 256) < 2.0**53, F.floor(x * 256).cast("double")).otherwise(x * 256)  # larger doubles are whole
    vectors = usable_vectors(read_table(spark, tables, "embeddings")).select(
        "vec_id", F.transform("vector", scaled).alias("vector"))
    vectors = reliable_checkpoint(vectors, "whole-vectors")
    found = exact_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0), k)
    return found.select("query_id", "rank", "vec_id", F.col("score").try_cast("long").alias("score"), "evaluated")
