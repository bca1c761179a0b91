"""Line removal against brute force, and corpus jobs on tables with odd rows and clashing columns."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from featureworks.llm import exact_search, mixing
from featureworks.llm.frames import word_count
from featureworks.llm.language_model import score_texts
from featureworks.llm.line_duplicates import without_repeated_lines
from featureworks.llm.pieces import vocabulary_file


def shingles(line):
    w = line.lower().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_only_lines_with_a_similar_earlier_line_go(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [[word() for _ in range(44)] for _ in range(4)]
    # Chains made up for the test: each line changes one more word of a base line, so ends of a chain differ by more than neighbours.
    lines = []
    for words in base:
        for _ in range(9):
            words = [*words]
            words[rng.randrange(len(words))] = word()
            lines.append(" ".join(words))
    lines += [lines[3], "short line", "Short LINE", "", ""]
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i * 6 : i * 6 + 6])) for i in range(-(-len(lines) // 6))]
    expected, seen = {}, []
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            own = shingles(line)
            if not own or not any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        expected[i] = "\n".join(kept)
    found = without_repeated_lines(spark.createDataFrame([(*d, "old", 1) for d in docs], "doc_id long, text string, `a.b` string, n_lines int"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_stages_keep_columns_of_any_name(spark, monkeypatch):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    copied = text(100)
    rows = [(1, copied, "en", "web", 1, "mine", 7), (2, copied + "\n" + text(12), "en", "web", 1, "mine", 8), (3, text(50), "en", "web", 1, "mine", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality string, n_removed int").withColumn("a.b", F.lit(1))
    monkeypatch.setattr(corpus_pipeline, "trained_on_tables", lambda spark, tables: None)
    scored = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert scored.columns == docs.columns and {r["quality"] for r in scored.collect()} == {"mine"}
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    # The copy goes with its lines instead of leaving the twelve words that are new.
    assert left.columns == docs.columns and {r["doc_id"]: r["n_removed"] for r in left.collect()} == {1: 7, 3: 9}


def test_no_document_is_taken_more_than_three_times(spark):
    rows = [(i, "", "b") for i in range(20)] + [(20, "one two", "b"), (21, "word " * 1000, "a"), (22, "word " * 1000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, word_count(F.col("text"))).agg(F.max("copies")).first()[0] <= 3


def test_very_large_components_keep_their_rank(spark, tmp_path):
    rows = [(0, [1.0, 2.0]), (1, [1e18, 0.0]), (2, [0.5, 0.5]), (3, [-1.0, 0.0]), (4, None), (5, [float("nan"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = exact_search.whole_number_neighbours(spark, str(tmp_path), every=10).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
    assert [r["score"] for r in found] == [None, 256 * 128 + 512 * 128, -256 * 256]


def test_scores_replace_old_columns_of_their_name(spark):
    docs = spark.createDataFrame([(1, "some words", 5.0, "x"), (2, None, None, None)], "doc_id long, text string, score double, `a.b` string")
    found = score_texts(docs, F.lit(True), vocabulary_file())
    assert found.columns.count("score") == 1 and found.columns[:2] == ["doc_id", "a.b"] and found.count() == 2
