"""Fingerprints of paragraph multisets."""

import numpy as np
from pyspark.sql import functions as F

from featureworks.llm.fingerprints import as_text, combined, likeness, text_fingerprints

SCHEMA = "id long, text string, exact string"


def prints(spark, rows):
    """Fingerprint text by id."""
    found = text_fingerprints(spark.createDataFrame([(i, t, "-") for i, t in rows], SCHEMA), ["id"], "text")
    return {r["id"]: r["f"] for r in found.select("id", as_text(F.col("exact"), F.col("signs")).alias("f")).collect()}


def test_order_of_paragraphs_does_not_matter_but_their_number_does(spark):
    f = prints(spark, [(1, "a b\nc d\ne"), (2, "e\na b\nc d"), (3, "a b\nc d\ne\ne"), (4, "a b c d\ne"), (5, "a b\nc d\nE"), (6, None), (7, ""), (8, "\n"), (None, "e\nc d\na b")])
    assert f[1] == f[2] == f[None] and f[6] == f[7]
    assert len({f[i] for i in (1, 3, 4, 5, 6, 8)}) == 6 and all(len(v) == 8 * 8 + 128 * 6 for v in f.values())


def test_paragraphs_can_be_added_and_taken_away(spark):
    texts = text_fingerprints(spark.createDataFrame([(1, "one two\nthree", ""), (2, "four\nfive six", ""), (3, "five six\none two\nthree\nfour", "")], SCHEMA), ["id"], "text")
    one, two, both = (texts.where(F.col("id") == i).select(F.col("exact").alias(f"e{i}"), F.col("signs").alias(f"s{i}")) for i in (1, 2, 3))
    row = one.crossJoin(two).crossJoin(both)
    pair = lambda i: (F.col(f"e{i}"), F.col(f"s{i}"))
    added = combined(*zip(pair(1), pair(2)))
    rest = combined(*zip(pair(3), pair(2)), remove=True)
    found = row.select(as_text(*added).alias("added"), as_text(*pair(3)).alias("both"), as_text(*rest).alias("rest"), as_text(*pair(1)).alias("one")).first()
    assert found["added"] == found["both"] and found["rest"] == found["one"]


def test_rows_of_a_key_are_taken_together(spark):
    f = prints(spark, [(1, "a b"), (1, "c"), (2, "c\na b")])
    assert f[1] == f[2]


def test_likeness_follows_the_shared_part(spark):
    rng = np.random.default_rng(4)
    words = [" ".join(f"w{i}" for i in rng.integers(0, 10**6, 12)) for _ in range(300)]
    texts = {0: words[:100], 1: words[:100], 2: words[:50] + words[100:150], 3: words[200:300], 4: words[:90] + words[150:160]}
    found = text_fingerprints(spark.createDataFrame([(i, "\n".join(t), "") for i, t in texts.items()], SCHEMA), ["id"], "text")
    first = found.where("id = 0").select(F.col("signs").alias("first"))
    near = {r["id"]: r["near"] for r in found.crossJoin(first).select("id", likeness(F.col("signs"), F.col("first")).alias("near")).collect()}
    assert near[0] == near[1] == 1
    for i, share in ((2, 0.5), (3, 0.0), (4, 0.9)):
        assert abs(near[i] - share) < 0.3
    assert near[4] > near[2] > near[3]


def test_empty_tables_and_long_texts(spark):
    assert prints(spark, []) == {}
    long = "word " * 600_000
    f = prints(spark, [(1, long), (2, long + "x"), (3, long)])
    assert f[1] == f[3] != f[2]
