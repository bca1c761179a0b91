"""Passages of many words that occur in more than one document, by a sparse suffix array.

Of the suffixes of all texts, only those at minimisers are kept: of the ``head`` words
that start at each place of a window of the least passage length, those with the smallest hash. That
choice depends on the window alone, so all copies of a window keep the same suffix. Suffixes whose
head several documents hold are sorted across the corpus, and each is compared with the ones before and after
it: how far do both agree to the right, and then to the left?

Neighbours agree furthest to the right, but with frequent words another suffix may agree further to the left.
So where a neighbour agrees with a window on the right side only, the window's hash is kept
as well, and such windows are matched by it. Of all holders of a window that lie apart in the sorted order,
some have such a neighbour; matching these few finds what neighbours miss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm import hashing
from featureworks.llm.frames import if_small
from featureworks.llm.piece_codec import flat_ranges
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

PASSAGE_WORDS = 50
HEAD_WORDS = 16
WORD_BYTES = 3  # of a word's hash, in the sides of a suffix

# low and high: the fewest and most words that a window kept with this suffix has before it.
SUFFIX = "document: struct<doc_id: long, source: long>, at: int, low: int, high: int, head: long"
SIDES = "right: binary, left: binary"
FOUND = "document: struct<doc_id: long, source: long>, start: int, end: int, shared: boolean, other: long, window: long"


def window_extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (such as np.minimum) over every ``width`` consecutive values, by doubling."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def binaries(body: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Arrow binary values of the given sizes, cut from ``body`` one after another."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(body))])


def kept_suffixes(batches: Iterator[pa.RecordBatch], passage: int, head: int, sides: bool) -> Iterator[pa.RecordBatch]:
    """(document, text) to the suffixes at minimisers; ``sides`` adds the words that its windows have after the head and before it.

    The words before it are in reverse order.
    """
    for batch in batches:
        for first, _, data, offsets in hashing.slices(batch.column("text")):
            starts, ends, doc = hashing.word_spans(data, offsets)
            window = np.flatnonzero(np.arange(len(doc)) + passage <= np.searchsorted(doc, doc, side="right"))
            if not len(window):
                continue
            words, every = hashing.word_hashes(data, starts, ends), np.arange(len(doc) - head + 1)
            heads = hashing.span_hashes(words, every, every + head)
            least = window_extreme(every, passage - head + 1, lambda a, b: np.where(heads[b] < heads[a], b, a))[window]
            run = np.flatnonzero(np.diff(least, prepend=-1))
            at, last = least[run], np.append(run[1:], len(window)) - 1
            high, low = at - window[run], at - window[last]
            columns = [batch.column("document").take(pa.array(first + doc[at])), pa.array((at - np.searchsorted(doc, doc[at])).astype(np.int32)),
                       pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(heads[at].view(np.int64))]
            if sides:
                short = words.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
                after = passage - head - low
                columns.append(binaries(short[flat_ranges(at + head, after)], after * WORD_BYTES))
                before = np.repeat(2 * at - high - 1, high) - flat_ranges(at - high, high)
                columns.append(binaries(short[before], high * WORD_BYTES))
            yield pa.RecordBatch.from_arrays(columns, ["document", "at", "low", "high", "head", "right", "left"][: len(columns)])


def agreement(side: pa.ChunkedArray) -> np.ndarray:
    """Number of words that each binary value and the next one begin with in common."""
    size = np.asarray(pc.binary_length(side)).astype(np.int64)
    body = np.frombuffer(b"".join(side.to_pylist()), dtype=np.uint8)
    rows = np.zeros((len(size), int(size.max()) + 1), dtype=np.uint8)
    rows[np.repeat(np.arange(len(size)), size), flat_ranges(np.zeros_like(size), size)] = body
    differ = rows[1:] != rows[:-1]
    differ[:, -1] = True
    return np.minimum(differ.argmax(1), np.minimum(size[1:], size[:-1])) // WORD_BYTES


def window_hashes(rows: pa.Table, row: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A hash for each window of ``before`` words before the suffix of ``row`` and ``after`` words after its head."""
    parts = []
    for name, words in (("left", before), ("right", after)):
        size = np.asarray(pc.binary_length(rows[name])).astype(np.int64)
        body = np.frombuffer(b"".join(rows[name].to_pylist()), dtype=np.uint8)
        first = (np.cumsum(size) - size)[row]
        parts.append(hashing.span_hashes(hashing.mixed(body.astype(np.uint64) + np.uint64(1)), first, first + words * WORD_BYTES))
    head = np.asarray(rows["head"]).view(np.uint64)[row]
    return hashing.mixed(head + hashing.mixed(parts[0] + hashing.mixed(parts[1])))


def compared_neighbours(batches: Iterator[pa.RecordBatch], passage: int, head: int) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes to the spans that they share with a neighbour, and the windows to match by hash.

    The suffixes beyond the first and last one of a partition are unknown, so all windows of these two are given out.
    """
    rest, rows, done = passage - head, None, 0  # done: how many of the rows held back have had their turn
    for batch in itertools.chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        if batch is not None:
            rows = pa.Table.from_batches([batch]) if rows is None else pa.concat_tables([rows, pa.Table.from_batches([batch])])
        if rows is None:
            return
        turn = np.arange(done, len(rows) - (batch is not None))
        if len(turn):
            yield from neighbour_finds(rows, turn, passage, rest)
        done = min(1, len(rows) - 1)
        rows = rows.slice(max(0, len(rows) - 2)).combine_chunks()


def neighbour_finds(rows: pa.Table, turn: np.ndarray, passage: int, rest: int) -> Iterator[pa.RecordBatch]:
    """What the suffixes ``turn`` of ``rows`` share with the ones before and after; see :func:`compared_neighbours`."""
    at, low, high, heads = (np.asarray(rows[c]).astype(np.int64) for c in ("at", "low", "high", "head"))
    document = rows["document"].combine_chunks()
    ids, source = document.field("doc_id"), np.asarray(document.field("source"))
    right = np.where(heads[1:] == heads[:-1], agreement(rows["right"]), -1)
    right, left = (np.concatenate([[edge], found, [edge]]) for edge, found in ((rest, right), (-1, agreement(rows["left"]))))
    same = np.concatenate([[True], source[1:] == source[:-1], [True]])

    spans, begin = [], np.full(len(turn), rest + 1)
    for side in (0, 1):  # the suffix before, the suffix after
        least = np.maximum(low[turn], rest - right[turn + side])
        most = np.where(same[turn + side], -1, np.minimum(high[turn], left[turn + side]))
        spans.append((least, most, np.clip(turn + 2 * side - 1, 0, len(rows) - 1)))
        begin = np.minimum(begin, np.maximum(least, most + 1))

    def finds(row, before, end_before, shared, other, window) -> pa.RecordBatch:
        start, end = at[row] - before, at[row] - end_before + passage
        return pa.RecordBatch.from_arrays([document.take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(shared), other, window],
                                          ["document", "start", "end", "shared", "other", "window"])

    (least, most, _), (least_after, most_after, _) = spans
    repeated = (least <= most) & (least <= least_after) & (most_after <= most)
    for (a, b, neighbour), new in zip(spans, (True, ~repeated)):
        some = np.flatnonzero((a <= b) & new)
        yield finds(turn[some], b[some], a[some], np.ones(len(some), dtype=bool), ids.take(pa.array(neighbour[some])), pa.nulls(len(some), pa.int64()))

    count = np.maximum(high[turn] - begin + 1, 0)
    of, before = np.repeat(np.arange(len(turn)), count), flat_ranges(begin, count)
    inside = [(a[of] <= before) & (before <= b[of]) for a, b, _ in spans]
    neighbour = np.where(inside[0], spans[0][2][of], spans[1][2][of])
    shared = inside[0] | inside[1]
    window = window_hashes(rows, turn[of], before, rest - before)
    yield finds(turn[of], before, before, shared, ids.take(pa.array(neighbour, mask=~shared)), pa.array(window.view(np.int64)))


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS, head: int = HEAD_WORDS) -> DataFrame:
    """(doc_id, start_word, end_word, n_words, other_doc_id): the spans of each text that other documents share.

    Every run of ``passage`` or more words that another document holds too is found;
    overlapping finds are joined into one span. other_doc_id is the id of one document met there, null if it has none.
    Words count from 0, end_word is excluded, and A-Z count as lower case. Words are compared by
    hashes: of 64 bits in heads, of 24 bits on both sides of them.
    Rows that repeat doc_id and text count as one document. Null, empty and shorter texts
    give no rows.
    """
    text, doc_id = F.col("text").cast("string"), F.col("doc_id").cast("long")
    keyed = docs.select(F.struct(doc_id.alias("doc_id"), F.xxhash64(doc_id, F.xxhash64(text)).alias("source")).alias("document"), text.alias("text"))
    heads = keyed.mapInArrow(lambda b: kept_suffixes(b, passage, head, False), SUFFIX)
    one, another = F.min("document.source"), F.max("document.source")
    several = reliable_checkpoint(heads.groupBy("head").agg(one.alias("one"), another.alias("another")).where("one <> another").select("head"), "shared-heads")
    suffixes = keyed.mapInArrow(lambda b: kept_suffixes(b, passage, head, True), f"{SUFFIX}, {SIDES}")
    likely = reliable_checkpoint(suffixes.join(if_small(several), "head", "left_semi").select(*suffixes.columns), "shared-suffixes")
    order = ["head", "right", "left", "document.source", "at"]
    found = reliable_checkpoint(likely.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda b: compared_neighbours(b, passage, head), FOUND), "neighbour-finds")

    windows = found.where("window is not null")
    holders = windows.groupBy("window").agg(one.alias("one"), another.alias("another"), F.bool_or("shared").alias("known"),
                                            F.least(F.min("document.doc_id"), F.min("other")).alias("lowest"),
                                            F.greatest(F.max("document.doc_id"), F.max("other")).alias("highest"))
    shared = reliable_checkpoint(holders.where("known or one <> another").select("window", "lowest", "highest"), "shared-windows")
    own = F.col("document.doc_id")
    other = F.when(~own.eqNullSafe(F.col("lowest")), F.col("lowest")).when(~own.eqNullSafe(F.col("highest")), F.col("highest"))
    spans = found.where("window is null").select("document", "start", "end", "other").unionAll(
        windows.drop("other").join(if_small(shared), "window").select("document", "start", "end", other.alias("other")))

    by_start = Window.partitionBy("document").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    joined = spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))).withColumn(
        "span", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("document", "span").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("other_doc_id")).select(
        "document.doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_doc_id")


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 or more words that several of ``documents`` share."""
    return repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
