"""Near-duplicate documents by one-permutation MinHash.

One hash of each word shingle both picks a bin and competes for its minimum, so a document
is hashed once, not once per bin. Empty bins copy a full bin chosen by a fixed random
sequence (optimal densification), so documents of few shingles keep independent bins. Five
bins form a band; documents that agree on a band are candidates, which are then confirmed
on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm import hashing
from featureworks.llm.frames import if_small
from featureworks.llm.similarity import linked_classes
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

PERCENT = 85
BANDS, BAND_BINS = 25, 5  # misses a pair of similarity 0.85 once in two million


def band_count(percent: int) -> int:
    """Bands that miss a pair of similarity ``percent`` no more often than BANDS miss one of PERCENT."""
    missed = BANDS * math.log1p(-((PERCENT / 100) ** BAND_BINS))
    return BANDS if percent >= PERCENT else math.ceil(missed / math.log1p(-((percent / 100) ** BAND_BINS)))


def text_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: first and end row, all distinct shingle hashes, and each text's span in them."""
    for first, end, data, offsets in hashing.slices(texts):
        starts, ends, doc = hashing.word_spans(data, offsets)
        hashes, doc = hashing.distinct_sets(*hashing.shingle_hashes(hashing.word_hashes(data, starts, ends), doc))
        edges = np.searchsorted(doc, np.arange(end - first + 1))
        yield first, end, hashes, edges[:-1], edges[1:]


def bin_minima(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each non-empty set of ascending hashes."""
    doc = np.repeat(np.arange(len(starts)), ends - starts)
    place = (hashes >> np.uint64(16)) * np.uint64(bins) >> np.uint64(hashing.HASH_BITS - 16)
    new = np.concatenate([[True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])])
    minima, full = np.zeros((len(starts), bins), dtype=np.uint64), np.zeros((len(starts), bins), dtype=bool)
    minima[doc[new], place[new].astype(np.int64)] = hashes[new]
    full[doc[new], place[new].astype(np.int64)] = True
    row, col = np.nonzero(~full)
    turn = 0
    while len(row):
        turn += 1
        source = (hashing.mixed(col.astype(np.uint64) + np.uint64(turn * bins)) % np.uint64(bins)).astype(np.int64)
        found = full[row, source]
        minima[row[found], col[found]] = minima[row[found], source[found]]
        row, col = row[~found], col[~found]
    return minima


def sketch(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    """(document, text) to (document, n_shingles, node, bands); texts without words have no node."""
    bins = n_bands * BAND_BINS
    for batch in batches:
        for first, end, hashes, starts, ends in text_sets(batch.column("text")):
            some = ends > starts
            minima = bin_minima(hashes, starts[some], ends[some], bins) if some.any() else np.zeros((0, bins), dtype=np.uint64)
            width = np.arange(0, minima.size, BAND_BINS)
            bands = hashing.span_hashes(hashing.mixed(minima.ravel()), width, width + BAND_BINS) if minima.size else minima.ravel()
            bands = hashing.mixed(bands + np.tile(np.arange(n_bands, dtype=np.uint64), len(minima))).view(np.int64)
            node = np.zeros(end - first, dtype=np.int64)
            node[some] = hashing.set_keys(hashes, starts, ends)[some]
            lengths = np.concatenate([[0], np.cumsum(some * n_bands)])
            yield pa.RecordBatch.from_arrays([
                batch.column("document").slice(first, end - first), pa.array(ends - starts), pa.array(node, mask=~some),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(bands))], ["document", "n_shingles", "node", "bands"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, hashes): the sorted 64-bit hashes of all shingles, as bytes."""
    for batch in batches:
        for first, end, hashes, starts, ends in text_sets(batch.column("text")):
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, end - first), sets], ["node", "hashes"])


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document with the smallest doc_id that it reaches over similar documents.

    ``docs`` has doc_id and text; other columns are ignored. Two documents are linked if
    100 * |shared 5-word shingles| >= percent * |all their shingles|. A text of fewer words
    counts as one shingle. Documents without words, or with a null text, are linked with
    nothing. Returns doc_id, text_hash (of the text), n_shingles, component_id, and kept,
    which is true for one document of each component: the smallest by doc_id, then text_hash,
    with null ids last. Repeated rows each give a row; a null doc_id takes its component's
    smallest id, or null if there is none.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"), F.col("text").cast("string").alias("text"))
    n_bands = band_count(percent)
    sketches = reliable_checkpoint(keyed.mapInArrow(
        lambda batches: sketch(batches, n_bands), "document struct<doc_id: long, text_hash: long>, n_shingles long, node long, bands array<long>"), "minhash")
    known = sketches.where("node is not null")
    nodes = known.groupBy("node").agg(F.min("document").alias("document"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    entries = nodes.select("node", "size", F.col("size").alias("rest"), F.explode("bands").alias("bucket"))

    def fetch_sets(wanted: DataFrame) -> DataFrame:
        chosen = reliable_checkpoint(nodes.join(wanted, "node", "left_semi").select(
            "node", F.col("document.text_hash").alias("hash"), F.col("document.doc_id").alias("id")), "wanted-sets")
        texts = keyed.join(if_small(chosen),
                           (F.col("document.text_hash") == F.col("hash")) & F.col("document.doc_id").eqNullSafe(F.col("id")))
        return texts.select("node", "text").dropDuplicates(["node"]).mapInArrow(full_sets, "node long, hashes binary")

    classes = linked_classes(entries, fetch_sets, percent)
    grouped = known.join(classes, "node", "left").select("node", "document", F.coalesce("class", "node").alias("class"))
    rank = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "document.text_hash")
    smallest = grouped.groupBy("class").agg(F.min(rank).alias("first")).select("class", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("kept_hash"))
    component = grouped.select("node", "class").distinct().join(smallest, "class").select("node", "component_id", "kept_hash")
    found = sketches.join(component, "node", "left")
    label = F.coalesce("component_id", "document.doc_id")
    kept = F.col("document.doc_id").eqNullSafe(F.col("component_id")) & F.col("document.text_hash").eqNullSafe(F.col("kept_hash"))
    return found.select("document.doc_id", "document.text_hash", "n_shingles", label.alias("component_id"), (F.col("node").isNull() | kept).alias("kept"))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components over all of ``documents``."""
    found = near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
