"""Ranked search for texts by the terms they share with queries, as products of dense matrices.

The terms of all queries form a small vocabulary, cut into tiles. For a tile of documents and a
tile of the vocabulary, one matrix holds each query's term weights and another each document's term
impacts; their product adds to the scores. All entries are whole numbers. A vocabulary tile
ends before the largest possible sum reaches 2**53, so float64 products are exact, and tiles
are added up as 64-bit integers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.hashing import slices, word_hashes, word_spans
from featureworks.sources.tables import read_table

TOP = 10
ITEMS_PER_PASS = 1024
TILE_TERMS = 2048
TILE_DOCUMENTS = 1024
IMPACT_LIMIT = 1_000_000  # no impact is greater

# Terms are runs of ASCII letters and digits and of characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@dataclass
class Queries:
    """Some items: their ids, and each term's hash with the items that hold it and how often."""

    ids: list
    hashes: np.ndarray  # ascending
    item: np.ndarray  # of each use of a term by an item
    term: np.ndarray
    times: np.ndarray


def _queries(rows: list) -> Queries:
    """``rows`` are (item_id, texts); the terms of an item's texts count together."""
    uses = [Counter(t.encode().translate(_LOWER) for text in texts for t in TERM.findall(text)) for _, texts in rows]
    terms = sorted(set().union(*uses))
    ends = np.cumsum([len(t) for t in terms], dtype=np.int64)
    starts = ends - np.array([len(t) for t in terms], dtype=np.int64)
    hashes = word_hashes(np.frombuffer(b"".join(terms), dtype=np.uint8), starts, ends) if terms else np.zeros(0, dtype=np.uint64)
    order = np.argsort(hashes)
    place = {terms[t]: i for i, t in enumerate(order)}
    triples = np.array([(i, place[t], n) for i, use in enumerate(uses) for t, n in use.items()], dtype=np.int64).reshape(-1, 3)
    return Queries([r[0] for r in rows], hashes[order], *triples.T)


def _uses(texts: pa.Array, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of documents: first and end row, terms per document, and (document, term, times) of the terms in ``hashes``."""
    for first, end, data, offsets in slices(texts):
        starts, ends, doc = word_spans(data, offsets, _BREAKS)
        lengths = np.bincount(doc, minlength=end - first)
        found = word_hashes(data, starts, ends) if len(starts) else np.zeros(0, dtype=np.uint64)
        slot = np.minimum(np.searchsorted(hashes, found), max(len(hashes) - 1, 0))
        hit = hashes[slot] == found if len(hashes) else np.zeros(len(found), dtype=bool)
        pairs, times = np.unique(doc[hit] * max(len(hashes), 1) + slot[hit], return_counts=True)
        yield first, end, lengths, pairs // max(len(hashes), 1), pairs % max(len(hashes), 1), times


def _statistics(texts: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each query term."""
    hashes = queries.hashes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        holding = np.zeros(len(hashes), dtype=np.int64)
        for batch in batches:
            for _, _, lengths, _, term, _ in _uses(batch.column(0), hashes):
                documents, terms = documents + int((lengths > 0).sum()), terms + int(lengths.sum())
                holding += np.bincount(term, minlength=len(hashes))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], held])), pa.array(np.concatenate([[documents, terms], holding[held]]))], ["term", "n"])

    found = {r["term"]: r["n"] for r in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(len(hashes))], dtype=np.int64)


def _tiles(queries: Queries, weights: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Runs of the vocabulary with the matrix of the items' weights there, small enough for exact sums."""
    most = np.zeros(len(weights), dtype=np.int64)
    np.maximum.at(most, queries.term, weights[queries.term] * queries.times)
    tiles, start, total = [], 0, 0
    for t in range(len(weights) + 1):
        if t == len(weights) or t - start == TILE_TERMS or total + int(most[t]) * IMPACT_LIMIT >= 1 << 53:
            if t > start:
                use = (queries.term >= start) & (queries.term < t)
                matrix = np.zeros((len(queries.ids), t - start))
                matrix[queries.item[use], queries.term[use] - start] = weights[queries.term[use]] * queries.times[use]
                tiles.append((start, t, matrix))
            start, total = t, 0
        total += int(most[t]) * IMPACT_LIMIT if t < len(weights) else 0
    return tiles


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` greatest positive scores; of equal ones, those with the smallest ids."""
    by_id = np.argsort(ids, kind="stable")
    scores = scores[:, by_id]
    if scores.shape[1] > k:
        limit = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        above = scores > limit
        tied = (scores == limit) & (limit > 0)
        keep = above | (tied & (np.cumsum(tied, axis=1) <= k - above.sum(1, keepdims=True)))
    else:
        keep = scores > 0
    row, column = np.nonzero(keep & (scores > 0))
    return row, by_id[column]


def _ranked(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    total, terms, holding = _statistics(documents.select("text"), queries)
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)
    tiles, hashes, items = _tiles(queries, weights), queries.hashes, len(queries.ids)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=np.int64)] * 3  # item, document, score: the best so far
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, lengths, doc, term, times in _uses(batch.column(1), hashes):
                norm = 25 + 75 * lengths * total // max(terms, 1)
                impact = 1_000_000_000 * times // (1000 * times + 8 * norm[doc])
                for low in range(0, end - first, TILE_DOCUMENTS):
                    high = min(low + TILE_DOCUMENTS, end - first)
                    a, b = np.searchsorted(doc, [low, high])
                    scores = np.zeros((items, high - low), dtype=np.int64)
                    for start, stop, matrix in tiles:
                        use = a + np.flatnonzero((term[a:b] >= start) & (term[a:b] < stop))
                        tile = np.zeros((stop - start, high - low))
                        tile[term[use] - start, doc[use] - low] = impact[use]
                        scores += (matrix @ tile).astype(np.int64)
                    row, column = best_of(scores, ids[first + low : first + high], k)
                    found = row, ids[first + low + column], scores[row, column]
                    kept = _best_rows(*[np.concatenate(pair) for pair in zip(kept, found)], k)
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in kept], ["item", "doc_id", "score"])

    return documents.where("doc_id is not null").mapInArrow(scored, "item long, doc_id long, score long")


def _best_rows(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[keep], doc[keep], score[keep]


def ranked_search(documents: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank, doc_id, score.

    Needs doc_id and text of ``documents`` and item_id and text of ``items``; other columns are ignored. Null and
    empty texts have no terms. Documents without a doc_id count in the statistics but are never found; a
    repeated row is a document of its own. Rows of one item_id (null included) are one item with the terms of all its different texts.
    Items that share no term with a document give no rows.

    Items are taken about a thousand at a time, each time against all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    grouped = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    passes = max(1, -(-grouped.count() // ITEMS_PER_PASS))
    out = None
    for part in range(passes):
        queries = _queries([(r["item_id"], r["texts"]) for r in grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()])
        names = spark.createDataFrame([(i, v) for i, v in enumerate(queries.ids)], "item long, item_id " + items.schema["item_id"].dataType.simpleString())
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        best = _ranked(texts, queries, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = best.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
