"""Score texts by the likelihood of their subword lattices.

An existing subword vocabulary gives every piece a probability. The probability of a text is
the sum over all ways to cut it into pieces, found by a forward recursion in log space, times
that of a text's end. The vocabulary's probabilities are first adapted to the training texts: to how often
these use each piece when every segmentation counts by its probability. Words count in lower case and with one
space before each. No piece crosses the start of a word, so the log probability of a text is
the sum over its words, and each distinct word's lattice is solved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from featureworks.llm import hashing
from featureworks.llm.frames import quoted
from featureworks.llm.pieces import Pieces, adapted, expected_uses, load_pieces, marginal_log_probs, vocabulary_file
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

FREQUENT = 1 << 19  # words with more than this share of all training words go to every task; there can't be more
ADAPTATIONS = 2  # times that the vocabulary is adapted to the training words
SLICE_BYTES = 4 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, learn) to (key, word, seen): the distinct words of runs of texts and how often learnt texts hold them."""
    for batch in batches:
        learn = np.asarray(batch.column("learn").cast(pa.int8()))
        for first, _, data, offsets in hashing.slices(batch.column("text"), SLICE_BYTES):
            starts, ends, doc = hashing.word_spans(data, offsets)
            keys, at, of = np.unique(hashing.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            size = ends[at] - starts[at]
            offset = np.concatenate([[0], np.cumsum(size)])
            body = _LOWER[data[np.repeat(starts[at] - offset[:-1], size) + np.arange(offset[-1])]]
            words = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(body)])
            seen = np.bincount(of, weights=learn[first + doc], minlength=len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), words, pa.array(seen)], ["key", "word", "seen"])


def word_runs(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of like length together: their places, and their code points with each word's start and end."""
    texts = [f" {w}" for w in words.to_pylist()]
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    for part in np.array_split(np.argsort(sizes), max(1, sizes.sum() // 60_000)):
        codes = np.frombuffer("".join(texts[i] for i in part).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        ends = np.cumsum(sizes[part])
        yield part, codes, ends - sizes[part], ends


def adapted_to_words(pieces: Pieces, words: DataFrame, texts: int) -> tuple[Pieces, float]:
    """``pieces`` adapted to (word, seen) of so many texts, and the log probability of a text's end.

    One sum for each piece comes to the driver.
    """
    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(pieces.contents) + 1)
        for batch in batches:
            seen = np.asarray(batch.column("seen"))
            for part, *run in word_runs(batch.column("word")):
                uses += expected_uses(pieces, *run, seen[part])
        some = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(uses[some])], ["piece", "uses"])

    sums = words.select("word", "seen").mapInArrow(used, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(len(pieces.contents) + 1)
    uses[np.asarray(sums["piece"])] = np.round(np.asarray(sums["uses"]), 3)  # the order of summing leaves no trace
    return adapted(pieces, uses, texts + 1)


def score_texts(docs: DataFrame, learn: Column, model_file: str) -> DataFrame:
    """Every row's columns but text, with n_tokens, n_known, train_tokens, base_score and score (which replace old ones).

    Tokens are the words, A-Z counting as lower case, and one end per text. The model learns from
    the rows where ``learn`` holds (null: not). Both scores are log10 probabilities: base_score
    adds one to every word's count; score is the lattice's. Null and empty texts are one end
    token, and repeated rows count as often as they occur.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in others]).alias("document"), F.col("text").cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.monotonically_increasing_id().alias("row"))
    counts = reliable_checkpoint(rows.select("text", "learn").mapInArrow(word_counts, "key long, word string, seen long").groupBy("key").agg(
        F.first("word").alias("word"), F.sum("seen").alias("seen")), "word-counts")
    texts = docs.where(F.coalesce(learn, F.lit(False))).count()
    pieces = load_pieces(model_file, lower_case=True)
    for _ in range(ADAPTATIONS):
        pieces, log_end = adapted_to_words(pieces, counts.where("seen > 0"), texts)

    def spelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows)
            for part, *run in word_runs(batch.column("word")):
                found[part] = marginal_log_probs(pieces, *run)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("seen"), pa.array(found / np.log(10))], ["key", "seen", "score"])

    words = reliable_checkpoint(counts.mapInArrow(spelt, "key long, seen long, score double"), "words")
    total = words.agg(F.sum("seen").alias("seen"), F.sum((F.col("seen") > 0).cast("long")).alias("kinds")).first()
    n, kinds = (total["seen"] or 0) + texts, (total["kinds"] or 0) + (texts > 0)
    base_score = F.log10((F.col("seen") + 1) / F.lit(float(n + kinds + 1)))
    table = words.select("key", (F.col("seen") > 0).cast("long").alias("known"), base_score.alias("base"), "score", "seen")
    frequent = table.where(F.col("seen") > n / FREQUENT).select("key", "base", "score").orderBy("key").toArrow()
    keys, base, score = (np.asarray(frequent[c]) for c in ("key", "base", "score"))
    end = (np.log10((texts + 1) / (n + kinds + 1)), log_end / np.log(10))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's frequent words, and its other words."""
        for batch in batches:
            for first, last, data, offsets in hashing.slices(batch.column("text")):
                starts, ends, doc = hashing.word_spans(data, offsets)
                own = hashing.word_hashes(data, starts, ends).view(np.int64)
                slot = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                hit = keys[slot] == own if len(keys) else np.zeros(len(own), dtype=bool)
                m = last - first
                size = np.bincount(doc, minlength=m)
                base_scores, own_scores = (np.bincount(doc[hit], weights=v[slot[hit]], minlength=m) for v in (base, score))
                rare = np.flatnonzero(~hit)
                edges = np.searchsorted(doc[rare], np.arange(m + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("document").slice(first, m), batch.column("row").slice(first, m), pa.array(size + 1),
                    pa.array(np.bincount(doc[hit], minlength=m) + int(texts > 0)), pa.array(base_scores + end[0]), pa.array(own_scores + end[1]),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(own[rare]))], ["document", "row", "n_tokens", "known", "base", "score", "rare"])

    kind = StructType([StructField("document", docs.select([quoted(c) for c in others]).schema)]).add("row", "long").add("n_tokens", "long").add(
        "known", "long").add("base", "double").add("score", "double").add("rare", ArrayType(LongType()))
    partials = reliable_checkpoint(rows.select("document", "text", "row").mapInArrow(partial, kind), "text-scores")
    rest = partials.select("row", F.explode("rare").alias("key")).join(table.drop("seen"), "key").groupBy("row").agg(
        *[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")])
    whole = partials.drop("rare").join(rest, "row", "left")
    sums = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return whole.select(*[F.col("document")[c].alias(c) for c in others], "n_tokens", sums["known"].alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                        sums["base"].alias("base_score"), sums["score"].alias("score"))


def document_scores(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Log probabilities of all ``documents``; a seventh of them, chosen by id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"), vocabulary_file(model_file))
