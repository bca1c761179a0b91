"""Stages of the corpus pipeline on documents made up for the tests."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], DOCS)


def test_copies_of_similarity_0_82_leave_one_document(spark):
    base = words(104, 1)  # 100 shingles, of which two changed words touch 10: 90 of 110 are shared
    near = [*base[:30], "changed", *base[31:70], "changed", *base[71:]]
    docs = documents(spark, [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(words(104, 2)))])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


def test_documents_without_an_id_stay_unless_they_are_copies(spark):
    alone, copied, other = (" ".join(words(60, seed)) for seed in (3, 4, 5))
    rows = [(None, alone), (None, copied), (7, copied + " end"), (None, other), (None, other), (None, other + " end")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, rows), "").collect()
    texts = [r["text"] for r in kept]
    assert alone in texts and copied + " end" in texts and copied not in texts
    assert len(kept) == 3


def test_a_copy_with_blank_lines_goes_with_its_lines(spark):
    text = "\n\n".join(" ".join(words(20, seed)) for seed in (6, 7, 8))
    kept = corpus_pipeline.drop_repeated_lines(spark, documents(spark, [(1, text), (2, text), (3, "\n\n")]), "")
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: text, 3: "\n\n"}
