"""Ranked lexical search against a plain computation in whole numbers."""

import math
import re

import numpy as np
import pytest

from featureworks.llm import ranked_search as R
from tests.helpers import tables

DOCS = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank string"


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(documents, items, k=10):
    texts = [(d, terms(t)) for d, t in documents]
    n_docs, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    out = []
    for item, text in items:
        scores = []
        for doc, found in texts:
            score = 0
            for term in terms(text):
                tf = found.count(term)
                if tf:
                    df = sum(term in t for _, t in texts)
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * len(found) * n_docs // total)))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# Texts made up for the tests.
ODD = [(1, "Alpha beta, BETA; Ünï-code ünï"), (2, "alpha"), (3, "alpha"), (4, None), (5, ""), (6, "..."), (7, "x1 x1 x1 ÉA éa Éa"),
       (None, "alpha beta"), (9, "beta " * 3000), (10, "alpha_beta`alpha{beta")] + [(20 + i, "same text here") for i in range(30)]
QUERIES = [(1, "alpha alpha beta"), (2, "Ünï ÜNÏ"), (3, None), (4, "nothing"), (5, "same HERE"), (None, "x1 Éa"), (7, "...")]


def test_equals_brute_force_on_odd_rows(spark):
    found = R.ranked_search(spark.createDataFrame([(*d, "-") for d in ODD], DOCS), spark.createDataFrame([(*q, "-") for q in QUERIES], ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == brute_force(ODD, QUERIES)


@pytest.mark.parametrize("limits", [{}, {"TILE_TERMS": 7, "TILE_DOCUMENTS": 13, "ITEMS_PER_PASS": 9}])
def test_equals_brute_force_on_a_corpus(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(R, name, value)
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(words, size=n, p=np.arange(60, 0, -1) / 1830))
    docs = [(i, text(int(rng.integers(0, 40)))) for i in range(300)]
    items = [(i, text(6)) for i in range(25)]
    found = R.ranked_search(spark.createDataFrame([(*d, "-") for d in docs], DOCS).repartition(5), spark.createDataFrame([(*q, "-") for q in items], ITEMS))
    assert rows(found) == brute_force(docs, items)


def test_vocabulary_tiles_keep_sums_exact():
    queries = R.Queries([0], np.zeros(3, dtype=np.uint64), np.zeros(3, dtype=np.int64), np.arange(3), np.array([1, 1, 1]))
    weights = np.array([4_000_000_000, 4_000_000_000, 5_000_000_000])
    assert [(a, b) for a, b, _ in R._tiles(queries, weights)] == [(0, 2), (2, 3)]


def test_repeated_items_count_once_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(*d, "-") for d in ODD], DOCS)
    once = spark.createDataFrame([(1, "alpha beta", "-")], ITEMS)
    assert rows(R.ranked_search(docs, once.union(once))) == rows(R.ranked_search(docs, once))
    assert rows(R.ranked_search(docs.limit(0), once)) == rows(R.ranked_search(docs, once.limit(0))) == []


def test_a_text_over_two_megabytes_is_counted_whole(spark):
    long = "filler " * 400_000 + "needle"
    docs = [(1, long), (2, "needle and thread"), (3, "thread")]
    found = R.ranked_search(spark.createDataFrame([(*d, "-") for d in docs], DOCS), spark.createDataFrame([(1, "needle", "-")], ITEMS))
    assert rows(found) == brute_force(docs, [(1, "needle")]) and len(rows(found)) == 2


def test_benchmark_items_find_the_documents_that_hold_them(spark):
    folder = tables("sf0.001")
    found = R.documents_for_items(spark, folder)
    assert found.dtypes == [("item_id", found.dtypes[0][1]), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    few = [i for i, _ in items[:5]]
    assert rows(found.where(found["item_id"].isin(few))) == brute_force(docs, items[:5])
