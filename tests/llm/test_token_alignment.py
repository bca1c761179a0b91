"""Token alignment against a plain computation for each document."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featureworks.llm import token_alignment as T
from tests.helpers import tables

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, row string, pair int"


def brute_force(docs):
    """The same results by the libraries' own encoders and plain loops."""
    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    of = T.byte_of_character()
    spelt_a = lambda i: bytes(of[c] for c in byte_level.id_to_token(i))
    spelt_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    grouped = []
    for doc, text in docs:
        text = text or ""
        a = [(i, spelt_a(i)) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, spelt_b(i)) for i in pieces.encode(text)]
        whole = b" " + text.encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        groups, own_a, own_b, at_a, at_b, b = [], [], [], 0, 0, list(b)
        for i, x in a:
            own_a.append(i)
            at_a += len(x)
            while b and at_b + len(b[0][1]) <= at_a:
                at_b += len(b[0][1])
                own_b.append(b.pop(0)[0])
            if at_a == at_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        grouped.append((doc, groups))
    holding = Counter()
    for _, groups in grouped:
        holding.update({(x, y) for a, b in groups for x in a for y in b})
    best = defaultdict(int)
    for (x, _), n in holding.items():
        best[x] = max(best[x], n)
    rows = []
    for doc, groups in grouped:
        links = [holding[x, y] for a, b in groups for x in a for y in b]
        top = sum(holding[x, y] == best[x] for a, b in groups for x in a for y in b)
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), top, sum(links),
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(rows, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# Texts made up for the test, with special tokens written as plain text.
ODD = [(1, "The cat sat."), (2, "The cat sat."), (3, None), (4, ""), (5, " "), (6, "  two  spaces\tand\nlines "), (7, "naïve café — 北京 🙂🙂 ​zero"),
       (None, "no id"), (8, "<|endoftext|> and </s><unk>"), (9, "▁mark"), (10, "a" * 5000), (11, "1234567890" * 30), (12, "\x00 control \x7f"), (7, "same id")]


def test_equals_plain_loops_on_odd_texts(spark):
    found = T.align_tokens(spark.createDataFrame([(d, t, "-", 1) for d, t in ODD], SCHEMA).repartition(3), *FILES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert rows(found) == brute_force(ODD)


def test_equals_plain_loops_on_documents(spark):
    folder = tables("sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert rows(T.document_token_groups(spark, folder, *FILES)) == brute_force(docs)


def test_an_empty_table_gives_no_rows(spark):
    assert T.align_tokens(spark.createDataFrame([], SCHEMA), *FILES).count() == 0


def test_a_text_over_two_megabytes_is_aligned_whole(spark):
    text = "All of these words are short. " * 80_000
    (row,) = T.align_tokens(spark.createDataFrame([(1, text, "-", 1)], SCHEMA), *FILES).collect()
    assert row["n_groups"] > 80_000 * 6 and row["count_sum"] == row["n_links"] == row["n_best"]


@pytest.mark.parametrize("steps", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_find_the_same_shared_ends(steps):
    rng = np.random.default_rng(steps)
    for size in (0, 1, 5, 200):
        a, b = (np.unique(rng.integers(0, 300, size)) for _ in range(2))
        in_a, in_b = T.shared_ends(a, b, steps)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_links_are_counted_alike_when_few_are_held_at_once(monkeypatch):
    rng = np.random.default_rng(2)
    group_a, group_b = np.sort(rng.integers(0, 20, 300)), np.sort(rng.integers(0, 20, 200))
    args = group_a, rng.integers(0, 9, 300), group_b, rng.integers(0, 9, 200), np.arange(20) // 4
    whole = T.linked_pairs(*args)
    monkeypatch.setattr(T, "EXPANDED_LINKS", 10)
    parts = T.linked_pairs(*args)
    assert all((x == y).all() for x, y in zip(whole, parts))
    assert whole[1].sum() == sum((group_a == g).sum() * (group_b == g).sum() for g in range(20))
