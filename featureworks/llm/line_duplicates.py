"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

An exact set-similarity join over the word shingles of lines. The shingles of a line are
ordered by rarity, the rarest first. Two lines of similarity t that have n shingles each
must share one of their first n - ceil(t * n) + 1, so only these are compared across lines.
A pair is skipped if the lengths, or the shingles left after the shared one, rule the
similarity out. The others are confirmed on their full sets.

Rarity is read from a table of fixed size that counts the shingles of all lines by hash. It
only decides the order, so shingles that share a counter cost time but no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm import hashing
from featureworks.llm.frames import if_small, quoted
from featureworks.llm.near_duplicates import full_sets
from featureworks.llm.similarity import compared
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

PERCENT = 80
COUNTER_BITS, PARTS = 18, 64


def line_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, all distinct shingle hashes of each line and the line's
    number in the run, then by line number the row and the line number in its text."""
    for first, end, data, offsets in hashing.slices(texts):
        starts, ends, doc = hashing.word_spans(data, offsets)
        breaks = np.flatnonzero(data == 0x0A)
        line = np.searchsorted(breaks, starts) + doc
        hashes, of = hashing.distinct_sets(*hashing.shingle_hashes(hashing.word_hashes(data, starts, ends), line))
        row = np.repeat(np.arange(end - first), 1 + np.diff(np.searchsorted(breaks, offsets)))
        number = np.arange(len(row)) - np.searchsorted(row, row)
        yield first, hashes, of, row, number


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(hashing.HASH_BITS - COUNTER_BITS)).astype(np.int64)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often the lines of all texts hold shingles of each hash range: 2**18 counters."""
    width = (1 << COUNTER_BITS) // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for _, hashes, *_ in line_sets(batch.column("text")):
                total += np.bincount(_counter(hashes), minlength=len(total))
        parts = pa.array([part.tobytes() for part in total.reshape(PARTS, width)], pa.binary())
        salt = int(total.sum()) % 61
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([salt] * PARTS, pa.int32()), parts], ["part", "salt", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, dtype=np.int64) for c in rows["counts"]], axis=0)
        return pd.DataFrame({"part": rows["part"][:1], "salt": rows["salt"][:1], "counts": [total.tobytes()]})

    kind = "part int, salt int, counts binary"
    sums = texts.select("text").mapInArrow(count, kind).groupBy("part", "salt").applyInPandas(add, kind).groupBy("part").applyInPandas(add, kind)
    found = {r["part"]: np.frombuffer(r["counts"], dtype=np.int64) for r in sums.collect()}
    return np.concatenate([found.get(i, np.zeros(width, dtype=np.int64)) for i in range(PARTS)])


def line_prefixes(documents: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """(document, line, node, size, rare): every line with words, the key and size of its set, and its rarest shingles."""
    levels = np.minimum(255, 8 * np.log2(1.0 + counts)).astype(np.uint64)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, of, row, number in line_sets(batch.column("text")):
                if not len(hashes):
                    continue
                start = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
                end = np.append(start[1:], len(of))
                size = end - start
                order = np.lexsort((hashes, levels[_counter(hashes)], of)) if len(start) >= 1 << 16 else np.argsort(
                    np.repeat(np.arange(len(start), dtype=np.uint64), size) << np.uint64(48)
                    | levels[_counter(hashes)] << np.uint64(40) | hashes >> np.uint64(8))
                length = size - (size * percent + 99) // 100 + 1
                taken = np.arange(len(of)) - np.repeat(start, size) < np.repeat(length, size)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                                                 pa.array(hashes[order][taken].view(np.int64)))
                line = of[start]
                yield pa.RecordBatch.from_arrays([
                    batch.column("document").take(pa.array(first + row[line])), pa.array(number[line], pa.int32()),
                    pa.array(hashing.set_keys(hashes, start, end)), pa.array(size.astype(np.int32)), lists], ["document", "line", "node", "size", "rare"])

    return documents.mapInArrow(prefixes, "document struct<doc_id: long, text_hash: long>, line int, node long, size int, rare array<long>")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, text_hash, lines): per document the numbers, from 0, of the lines to remove.

    Lines end at a line feed. A line goes if it is similar to a line of a smaller doc_id or to an
    earlier line of its own document, be that removed itself or not. Lines are similar if
    100 * |shared 5-word shingles| >= percent * |all their shingles|; a line of fewer words
    counts as one shingle. Lines without words always stay. Rows that repeat doc_id and text
    count as one document, and a null doc_id comes first.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"), F.col("text").cast("string").alias("text"))
    lines = reliable_checkpoint(line_prefixes(keyed, shingle_counts(keyed), percent), "line-prefixes")
    entries = lines.select("node", "size", F.posexplode("rare").alias("place", "bucket")).withColumn("rest", F.col("size") - F.col("place"))

    def fetch_sets(wanted: DataFrame) -> DataFrame:
        first = lines.select("document", "line", "node").join(if_small(wanted), "node", "left_semi").groupBy("node").agg(
            F.min(F.struct("document", "line")).alias("at"))
        chosen = reliable_checkpoint(first.select("node", F.col("at.document.text_hash").alias("hash"), F.col("at.document.doc_id").alias("id"),
                                                  F.col("at.line").alias("at_line")), "wanted-lines")
        texts = keyed.select("document", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        found = texts.join(if_small(chosen), (F.col("document.text_hash") == F.col("hash")) & (F.col("line") == F.col("at_line"))
                           & F.col("document.doc_id").eqNullSafe(F.col("id")))
        return found.select("node", "text").dropDuplicates(["node"]).mapInArrow(full_sets, "node long, hashes binary")

    placed = lines.select("node", F.struct("document", "line").alias("at"))
    spans = placed.groupBy("node").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    matched = compared(entries, fetch_sets, percent).with_earlier_match(spans.select("node", F.col("first").alias("at")))
    # All lines with a matched set go, and of the other sets all lines but the first.
    going = spans.join(if_small(matched.distinct().withColumn("matched", F.lit(True))), "node", "left").where("matched or first <> last")
    later = placed.join(going, "node").where("matched or at > first").select("at.document", "at.line").distinct()
    return later.groupBy("document").agg(F.collect_list("line").alias("lines")).select("document.doc_id", "document.text_hash", "lines")


def without_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and the columns n_lines and n_removed.

    Needs doc_id and text; all other columns pass through, but for old ones of the two new
    names. A null text stays null, and a text that loses every line becomes empty.
    """
    removed = reliable_checkpoint(repeated_lines(docs, percent), "removed-lines").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("lines").alias("__lines"))
    plain = docs.drop("n_lines", "n_removed")
    column = lambda c: plain[quoted(c)]
    found = plain.join(if_small(removed), (F.xxhash64(plain["text"]) == F.col("__hash")) & plain["doc_id"].eqNullSafe(F.col("__id")), "left")
    lines = F.split("text", "\n")
    kept = F.concat_ws("\n", F.filter(lines, lambda _, i: ~F.array_contains("__lines", i)))
    return found.select(*[F.when(F.col("__lines").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else column(c).alias(c) for c in plain.columns],
                        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.when(F.col("__lines").isNull(), 0).otherwise(F.size("__lines")).alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All of ``documents`` with repeated lines removed, and how many lines each had and lost."""
    return without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
