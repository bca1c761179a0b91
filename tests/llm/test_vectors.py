"""Vector searches against all inner products."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from featureworks.llm import vectors
from featureworks.llm.exact_search import exact_neighbours
from featureworks.llm.graph_search import near_neighbours
from featureworks.llm.vectors import usable_vectors


def table(spark, n=3000):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(n, 12)) * 40)
    x[100:400] = x[100]  # many equal vectors
    rows = [(i, [float(v) for v in x[i]]) for i in range(n)]
    odd = [(n, None), (n + 1, [1.0, None]), (n + 2, [float("nan")]), (None, [1.0]), (n + 3, [])]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def expected(x, q, k):
    scores = (x * x[q]).sum(1)
    ids = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:k]
    return [(int(i), float(scores[i])) for i in ids]


def results(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_exact_search_equals_brute_force(spark):
    x, rows = table(spark)
    vectors = usable_vectors(rows)
    found = results(exact_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 5))
    assert found == {q: expected(x, q, 5) for q in range(0, 3000, 100)}
    assert exact_neighbours(vectors.limit(0), vectors.limit(0), 5).count() == 0
    few = vectors.where("vec_id < 3")
    assert {len(v) for v in results(exact_neighbours(few, few, 5)).values()} == {2}


def test_graph_search_finds_nine_of_ten(spark):
    x, rows = table(spark)
    vectors = usable_vectors(rows)
    found = results(near_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 20))
    hits = [len(set(found[q]) & set(expected(x, q, 20))) for q in range(0, 3000, 50)]
    assert np.mean(hits) >= 18
    assert near_neighbours(vectors.limit(0), vectors.limit(0), 5).count() == 0
    few = vectors.where("vec_id < 3")
    assert {len(v) for v in results(near_neighbours(few, few, 5)).values()} == {2}


def test_blocks_of_queries_share_one_copy_of_an_index_row(spark, monkeypatch):
    """Index rows are megabytes wide, so a copy for every block of queries would fill a task's memory."""
    monkeypatch.setattr(vectors, "QUERY_ROWS", 10)
    index = spark.range(4).select(F.col("id").cast("int").alias("shard"))
    queries = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("vector"))

    def search(ids, q, row):
        row["blocks"] = row.get("blocks", 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids * 0 + row["shard"]), pa.array(np.full(len(ids), float(row["blocks"])))], ["query_id", "vec_id", "score"])

    found = vectors.search_all(queries, index, 4, 1, 4, search, "query_id long, vec_id long, score double")
    assert found.agg(F.count("*"), F.max("score")).first() == (800, 20.0)
