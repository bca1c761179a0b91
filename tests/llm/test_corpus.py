"""Corpus operators against brute force, exact round trips and held-out labels, on texts made up for the tests."""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.llm import mixing, near_duplicates, piece_codec, quality, repeated_passages, sharding, similarity
from featureworks.llm.language_model import score_texts
from featureworks.llm.line_duplicates import without_repeated_lines
from featureworks.llm.pieces import adapted, expected_uses, load_pieces, marginal_log_probs, vocabulary_file
from featureworks.llm.similarity import linked_classes
from featureworks.session import reliable_checkpoint

DOCS = "doc_id long, text string, source string, size string"  # size: a clashing name


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, odd texts, a repeated id and a null id."""
    base, shared = words(120, 1), words(60, 2)
    near = base[:50] + ["changed"] + base[51:]
    return [(1, " ".join(base), "a", "x"), (2, " ".join(near).upper(), "a", "x"), (3, " ".join(base), None, None), (4, "", "b", "x"), (5, None, "b", "x"),
            (6, " ".join(words(40, 3) + shared + words(9, 4)), "b", "x"), (7, " ".join(words(5, 5) + shared + words(80, 6)), "a", "x"),
            (8, "one two", "c", "x"), (9, "one  two", "c", "x"), (9, "one  two", "c", "x"), (None, "é ▁ 漢字\n\nend ", "c", "x"), (10, "w" * 3000, "c", "x")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    found = near_duplicates.near_duplicates(docs).collect()
    parent = {t[0]: t[0] for t in texts if t[0]}
    for a, b in itertools.combinations([t for t in texts if t[0]], 2):
        x, y = shingles(a[1]), shingles(b[1])
        if x and y and 100 * len(x & y) >= 85 * len(x | y):
            low, high = sorted((parent[a[0]], parent[b[0]]))
            parent = {k: low if v == high else v for k, v in parent.items()}
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"]} == parent
    assert len(found) == len(texts) and near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_marks_rule_out_most_pairs_of_small_buckets(spark, monkeypatch):
    rng = np.random.default_rng(3)
    sets = {n: rng.integers(0, 1 << 48, 50, dtype=np.uint64) for n in range(80)}
    for n, members in sets.items():
        members[0] = n // 8  # eight sets share each bucket
    sets[7] = np.append(sets[6][:-1], rng.integers(0, 1 << 48, 1, dtype=np.uint64))
    full = spark.createDataFrame([(n, np.sort(m).tobytes()) for n, m in sets.items()], "node long, hashes binary")
    entries = spark.createDataFrame([(n // 8, n, 50, 50) for n in sets], "bucket long, node long, size int, rest int")
    stored = []

    def counted(df, name):
        found = reliable_checkpoint(df, name)
        stored.append((name, found.count()))
        return found

    monkeypatch.setattr(similarity, "reliable_checkpoint", counted)
    found = linked_classes(entries, lambda wanted: full.join(wanted, "node"), 85)
    assert {tuple(r) for r in found.select("node", "class").collect()} == {(6, 6), (7, 6)}
    assert sum(n for name, n in stored if name == "pairs") <= 4 and "differences" not in dict(stored)


def test_links_of_one_large_bucket_are_all_found(spark):
    rng = random.Random(5)
    sets = {}
    for i in range(0, 80, 2):  # pairs of like sets that also share members with all others
        one = set(range(30)) | {rng.randrange(1000, 1 << 40) for _ in range(60)}
        sets[i], sets[i + 1] = one, one - {max(one)} | {i + 100}
    entries = spark.createDataFrame([(1, k, len(v), len(v)) for k, v in sets.items()], "bucket long, node long, size int, rest int")
    full = spark.createDataFrame([(k, bytearray(np.array(sorted(v), dtype=np.uint64).tobytes())) for k, v in sets.items()], "node long, hashes binary")
    found = linked_classes(entries, lambda wanted: full.join(wanted, "node"), 85)
    assert {r["node"]: r["class"] for r in found.collect()} == {k: k - k % 2 for k in sets}


def test_repeated_lines_go_and_first_ones_stay(spark):
    line = " ".join(words(40, 8))
    rows = [(1, f"{line}\nown line one"), (2, f"other text here\n{line} more\n"), (3, None), (4, line)]
    found = {r["doc_id"]: r for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["text"] == rows[0][1] and found[2]["text"] == "other text here\n"
    assert found[3]["text"] is None and found[4]["text"] == "" and found[4]["n_removed"] == 1


def test_shared_passage_is_found_to_the_word(docs):
    found = {(r["doc_id"], r["start_word"], r["end_word"]) for r in repeated_passages.repeated_passages(docs).collect()}
    assert {(6, 40, 100), (7, 5, 65), (1, 0, 120), (3, 0, 120)} <= found
    assert {f[0] for f in found} == {1, 2, 3, 6, 7}
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_around_a_very_common_line_are_found(spark):
    common, rows = words(40, 10), []
    for i in range(12_000):  # the first 200 share 20 words before the common line with one other text
        before = words(20, f"pair {i // 2}") if i < 200 else words(20, f"own {i}")
        rows.append((i, " ".join(words(5, f"start {i}") + before + common + words(5, f"end {i}"))))
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {(r["doc_id"], r["start_word"], r["end_word"], r["other_doc_id"]) for r in found} == {(i, 5, 65, i ^ 1) for i in range(200)}


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, "abc"[min(2, i % 6)], rng.randint(0, 9)) for i in range(900)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, words int"), F.col("words")).collect()
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["copies"] * r["size"]
    assert len(found) == 900 and all(r["copies"] <= 3 for r in found)
    assert all(abs(taken[r["source"]] - r["target"]) <= 5 for r in found)
    assert abs(sum({r["source"]: r["target"] for r in found}.values()) - sum(r[2] for r in rows)) < 1e-6


def test_mix_returns_the_same_columns(docs):
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"group {i % 60}" if i < 300 else ("hot" if i < 600 else f"single {i}")) for i in range(1003)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), F.col("text"), shards=7).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    spread = [len({r["shard"] for r in found if r["text"] == f"group {g}"}) for g in range(60)]
    assert sum(s == 1 for s in spread) >= 54


def test_pairs_meet_though_no_shard_has_room(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.expr("cast(id % 10000 as string)").alias("text"))
    found = sharding.balanced_shards(docs, F.col("text"), shards=10)
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {2000}
    assert found.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n = 1").count() >= 9000


def test_pieces_restore_every_text(docs, texts):
    encoded = piece_codec.encode_texts(docs, vocabulary_file())
    assert encoded.where("not restored").count() == 0 and encoded.columns[: len(docs.columns)] == docs.columns
    back = piece_codec.decode_pieces(encoded, vocabulary_file()).collect()
    assert Counter(r["text"] for r in back) == Counter(t[1] for t in texts)


def best_score(score, longest, text):
    best = [0.0] + [-math.inf] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[end - n] + score.get(text[end - n : end], -math.inf) for n in range(1, min(end, longest) + 1))
    return best[-1]


@pytest.mark.parametrize("letters, size", [("aeinst", 255), ("aeinst", 1100), ("aeinst ", piece_codec.GIANT_CHARS + 77), ("theinsa  ", piece_codec.GRID_CHARS + 300)])
def test_scan_over_chunks_finds_the_best_segmentation(letters, size, monkeypatch):
    pieces = load_pieces(vocabulary_file())
    score = {pieces.contents[i].decode(): float(p) for i, p in zip(pieces.ids, pieces.log_probs)}
    text = "".join(random.Random(3).choice(letters) for _ in range(size))
    scanned, scan = [], piece_codec.scanned_run
    monkeypatch.setattr(piece_codec, "scanned_run", lambda pieces, codes: scanned.append(len(codes)) or scan(pieces, codes))
    encoder = piece_codec.Encoder(pieces)
    ids, counts = encoder.encode(["one", text, "two"])
    assert scanned == ([size + 1] if size > piece_codec.CHUNK else [])  # a giant text is scanned whole, spaces or not
    assert encoder.decode(ids, counts) == [b"one", text.encode(), b"two"]
    own = ids[counts[0] : counts[0] + counts[1]]
    best = best_score(score, pieces.longest, f" {text}")
    assert abs(sum(score[pieces.contents[i].decode()] for i in own) - best) < 1e-6 * abs(best) + 0.01


def test_pieces_adapt_to_all_segmentations():
    pieces = load_pieces(vocabulary_file(), lower_case=True)
    chance = {pieces.contents[i].decode(): math.exp(p) for i, p in zip(pieces.ids, pieces.log_probs)}
    text, expected, total = " thing", Counter(), 0.0
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        parts = "".join(c + "|" * cut for c, cut in zip(text, [*cuts, 0])).split("|")
        share = math.prod(chance.get(part, 0) for part in parts)
        total += share
        expected.update({part: share * n for part, n in Counter(parts).items()})
    run = (np.frombuffer(f"{text} a".encode("utf-32-le"), dtype=np.uint32), np.array([0, len(text)]), np.array([len(text), len(text) + 2]))
    assert abs(marginal_log_probs(pieces, *run)[0] - math.log(total)) < 1e-4
    uses = expected_uses(pieces, run[0][: len(text)], run[1][:1], run[2][:1], np.array([3]))
    found = {pieces.contents[i].decode(): uses[i] for i in np.flatnonzero(uses)}
    assert all(abs(found.get(k, 0) - 3 * v / total) < 3e-4 for k, v in expected.items())
    new, end = adapted(pieces, uses, 2)
    assert abs(np.exp(new.log_probs.astype(float)).sum() + np.exp(new.byte_log_probs).sum() + math.exp(end) - 1) < 1e-4


def test_scores_count_words_and_prefer_known_ones(spark):
    rows = [(i, "the cat sat on the mat", True) for i in range(20)] + [(100, "the cat", False), (101, "the qzxqj", False), (102, None, False)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"), vocabulary_file()).collect()}
    assert found[100]["train_tokens"] == 140 and found[100]["n_known"] == 3 and found[101]["n_known"] == 2 and found[102]["n_tokens"] == 1
    assert abs(found[100]["base_score"] - sum(math.log10((c + 1) / 147) for c in (40, 20, 20))) < 1e-9
    assert found[101]["score"] < found[100]["score"] < 0
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, learn boolean"), F.col("learn"), vocabulary_file()).count() == 0


def test_quality_is_learnt_from_document_labels(spark):
    good = [(i, " ".join(words(90, i)), 1) for i in range(60)]
    bad = [(100 + i, " ".join(words(70, i)) + " " + " ".join(w.upper() + "!!" for w in words(70, i)), 0) for i in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    net = quality.train_quality(table.select("doc_id", "text"), table.where("doc_id % 3 <> 0").select("doc_id", "label"))
    unseen = quality.score_quality(table.where("doc_id % 3 = 0"), net)
    assert unseen.where((F.col("quality") >= 0.3).cast("int") != F.col("label")).count() == 0
    assert quality.score_quality(spark.createDataFrame([(1, None)], "doc_id long, text string"), None).first()["quality"] == 0.5


def test_vocabulary_is_read_from_its_folder():
    assert os.path.dirname(vocabulary_file()) == os.environ["TOKENIZER_DIR"]


def test_passages_match_all_windows_of_all_texts(spark):
    rng = random.Random(12)
    parts = [words(rng.randint(10, 70), f"part {i}") for i in range(25)]  # texts of common parts, some twice in a text
    texts = {i: [w for _ in range(rng.randint(1, 8)) for w in rng.choice([rng.choice(parts), words(3, rng.random())])] for i in range(150)}
    holders = {}
    for i, t in texts.items():
        for at in range(len(t) - 49):
            holders.setdefault(tuple(t[at : at + 50]), set()).add(i)
    expected = {(i, w) for i, t in texts.items() for at in range(len(t) - 49) if len(holders[tuple(t[at : at + 50])]) > 1 for w in range(at, at + 50)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").repartition(5)
    found = repeated_passages.repeated_passages(docs).collect()
    assert {(r["doc_id"], w) for r in found for w in range(r["start_word"], r["end_word"])} == expected
    assert all(r["other_doc_id"] not in (None, r["doc_id"]) for r in found)
