"""Align the tokens of two tokenizers and count which of their ids stand for the same text.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group of tokens
ends; all tokens of a group are linked with each other. The ends of a whole batch of texts are two ascending lists, which are
merged in pieces of equal work: a binary search along a diagonal of the merge finds how far each list
has got after every so many steps, so pieces are independent however long a text is. A
piece reports the ends it finds in both lists, and a shared end that falls on a border is stitched from both sides.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.frames import if_small
from featureworks.llm.pieces import vocabulary_file
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

PIECE_STEPS = 1 << 16
EXPANDED_LINKS = 1 << 22  # links held at once
SLICE_CHARACTERS = 1 << 21
B_BITS = 15  # an id pair is one number: A's id above, B's below

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """Both encoders and the bytes of every id."""

    encode_a: object
    encode_b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]


@lru_cache(maxsize=1)
def load_tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    """A byte-level vocabulary in JSON and a SentencePiece model, once per worker process."""
    from sentencepiece import SentencePieceProcessor
    from tiktoken import Encoding

    with open(byte_file, encoding="utf-8") as f:
        described = json.load(f)
    special = {t["id"] for t in described["added_tokens"]}
    of = byte_of_character()
    vocabulary = {i: bytes(of[c] for c in token) for token, i in described["model"]["vocab"].items() if i not in special}
    # Ids follow the order of merges, so they are the ranks that the encoder needs.
    byte_level = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in vocabulary.items()}, special_tokens={})
    model = SentencePieceProcessor(model_file=piece_file)
    pieces = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    return Tokenizers(lambda texts: byte_level.encode_ordinary_batch(texts, num_threads=1), lambda texts: model.encode(texts, num_threads=1),
                      [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)], pieces)


def diagonal_splits(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> np.ndarray:
    """How many of ``a`` are among the first 0, steps, 2 * steps, ... of both lists merged (of equal values, that of ``a`` comes first)."""
    at = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(at - len(b), 0), np.minimum(at, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        # The middle value of a is among the first if it is at most the b that would be displaced.
        among = np.zeros(len(at), dtype=bool)
        among[open_] = a[middle[open_]] <= b[at[open_] - middle[open_] - 1]
        low, high = np.where(open_ & among, middle + 1, low), np.where(open_ & ~among, middle, high)
    return np.stack([low, at - low], axis=1)


def shared_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b``, both ascending without repeats, of the values that are in both."""
    splits = diagonal_splits(a, b, steps)
    in_a, in_b = [], []
    for (i, j), (i_end, j_end) in zip(splits, splits[1:]):
        # Stitch: the last of a may equal the b that begins the next piece.
        if i_end > i and j_end < len(b) and a[i_end - 1] == b[j_end]:
            j_end += 1
        _, of_a, of_b = np.intersect1d(a[i:i_end], b[j:j_end], assume_unique=True, return_indices=True)
        in_a.append(i + of_a), in_b.append(j + of_b)
    return (np.concatenate(in_a), np.concatenate(in_b)) if in_a else (np.zeros(0, dtype=np.int64),) * 2


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sum of their weights."""
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def linked_pairs(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All id pairs linked in each document, as document * 2**32 + pair, and how many links have them.

    ``doc`` gives the document of each group. Equal ids of a group are counted before they are paired, and a few
    million links are held at once.
    """
    a, times_a = _counted(group_a << 16 | ids_a, np.ones(len(ids_a), dtype=np.int64))
    b, times_b = _counted(group_b << 16 | ids_b, np.ones(len(ids_b), dtype=np.int64))
    first, last = np.searchsorted(b >> 16, a >> 16), np.searchsorted(b >> 16, a >> 16, side="right")
    until = np.cumsum(last - first)
    found, at = [], 0
    while at < len(a):
        end = max(int(np.searchsorted(until, (until[at - 1] if at else 0) + EXPANDED_LINKS, side="right")), at + 1)
        size = (last - first)[at:end]
        left = np.repeat(np.arange(at, end), size)
        right = np.arange(len(left)) - np.repeat(np.cumsum(size) - size, size) + first[left]
        pair = (a[left] & 0xFFFF) << B_BITS | b[right] & 0xFFFF
        found.append(_counted(doc[a[left] >> 16] << 32 | pair, times_a[left] * times_b[right]))
        at = end
    if len(found) == 1:
        return found[0]
    return _counted(*[np.concatenate(c) for c in zip(*found)]) if found else (a, times_a)


@dataclass
class Printer:
    """Writes groups as text: A's ids, a bar and B's ids, joined by commas, with semicolons between groups."""

    parts: list[bytes]
    b_from: int

    @classmethod
    def of(cls, size_a: int, size_b: int) -> "Printer":
        ids = lambda n, end: [b"%d%b" % (i, e) for i in range(n) for e in (b",", end)]
        return cls(ids(size_a, b"|") + ids(size_b, b";"), 2 * size_a)

    def order(self, ids_a: np.ndarray, last_a: np.ndarray, ids_b: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """The parts of all groups in writing order. ``last_a`` and ``last_b`` are each group's last token."""
        out = np.zeros(len(ids_a) + len(ids_b), dtype=np.int64)
        ends_a, ends_b = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64)
        ends_a[last_a], ends_b[last_b] = 1, 1
        before_a = np.concatenate([[0], last_b + 1])[np.cumsum(ends_a) - ends_a]  # B's tokens written before each of A's
        before_b = (last_a + 1)[np.cumsum(ends_b) - ends_b]
        out[np.arange(len(ids_a)) + before_a] = 2 * ids_a + ends_a
        out[np.arange(len(ids_b)) + before_b] = self.b_from + 2 * ids_b + ends_b
        return out

    def text(self, order: np.ndarray) -> bytes:
        return b"".join(map(self.parts.__getitem__, order.tolist()))[:-1]


STORED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, times array<int>"


def _aligned(texts: list[str], t: Tokenizers, printer: Printer) -> tuple[list, ...]:
    """n_a, n_b, n_groups, n_links, digest of the groups, id pairs and their links, for each text."""
    tokens_a, tokens_b = t.encode_a([" " + x for x in texts]), t.encode_b(texts)
    for i, (text, a, b) in enumerate(zip(texts, tokens_a, tokens_b)):
        whole = b" " + text.encode()
        if not text or b"".join(map(t.bytes_a.__getitem__, a)) != whole or b"".join(map(t.bytes_b.__getitem__, b)) != whole:
            tokens_a[i] = tokens_b[i] = []
    n_a, n_b = (np.array([len(x) for x in tokens], dtype=np.int64) for tokens in (tokens_a, tokens_b))
    ids_a, ids_b = (np.fromiter(chain.from_iterable(tokens), dtype=np.int64) for tokens in (tokens_a, tokens_b))
    ends_a, ends_b = (np.cumsum(np.array([len(x) for x in of], dtype=np.int64)[ids]) for of, ids in ((t.bytes_a, ids_a), (t.bytes_b, ids_b)))
    # Both lists reach the end of every text together, so no group spans two texts.
    last_a, last_b = shared_ends(ends_a, ends_b)
    doc = np.repeat(np.arange(len(texts)), n_a)[last_a]
    links = np.diff(last_a, prepend=-1) * np.diff(last_b, prepend=-1)
    keys, times = linked_pairs(np.searchsorted(last_a, np.arange(len(ids_a))), ids_a, np.searchsorted(last_b, np.arange(len(ids_b))), ids_b, doc)
    order = printer.order(ids_a, last_a, ids_b, last_b)
    ends = np.concatenate([[0], np.cumsum(n_a + n_b)])
    digests = [sha256(printer.text(order[i:j])).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]
    bounds = np.searchsorted(keys >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    of_doc = lambda values: pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.astype(np.int32)))
    count = lambda weights=None: pa.array(np.bincount(doc, weights, len(texts)).astype(np.int64))
    return pa.array(n_a), pa.array(n_b), count(), count(links), pa.array(digests), of_doc(keys & 0xFFFFFFFF), of_doc(times)


def _runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of texts of about two million characters; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > SLICE_CHARACTERS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    Returns, for each row of ``docs`` (doc_id and text; other columns are ignored), doc_id, n_a and n_b (tokens), n_groups,
    n_links (pairs of tokens in one group), n_best (links whose ids are linked in as many documents as any pair with
    the same A id), count_sum (that number of documents, summed over the links) and groups_sha256 of the written
    groups. A space is put before the text, as B's tokenizer does by itself. Texts that are null or empty, or
    whose tokens don't give back their bytes, have no tokens: zeros and an empty digest. Repeated rows are documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(byte_file, piece_file)
        printer = Printer.of(len(tokenizers.bytes_a), len(tokenizers.bytes_b))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _runs(texts):
                found = _aligned(texts[start:end], tokenizers, printer)
                rows = pa.array(np.arange(row, row + end - start))
                row += end - start
                yield pa.RecordBatch.from_arrays([rows, batch.column(0).slice(start, end - start), *found], [f.split()[0] for f in STORED.split(", ")])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    stored = reliable_checkpoint(texts.mapInArrow(run, STORED), "token-groups")
    links = stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("_l")).select("row", F.col("_l.pairs").alias("pair"), F.col("_l.times").alias("times"))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    of_a = Window.partitionBy(F.shiftrightunsigned("pair", B_BITS))  # at most one row for each id of B
    known = reliable_checkpoint(counts.select("*", (F.col("documents") == F.max("documents").over(of_a)).alias("best")), "id-pairs")
    sums = links.join(if_small(known), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return stored.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, F.col("groups").alias("groups_sha256"))


def document_token_groups(spark: SparkSession, tables: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """The documents' tokens by a byte-level vocabulary and by a SentencePiece model, aligned.

    Without file names, ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return align_tokens(read_table(spark, tables, "documents"), byte_file, vocabulary_file(piece_file))
