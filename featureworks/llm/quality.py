"""Text quality by attention over passages, learnt from labels of whole documents.

A document is a bag of passages of 64 words. Each passage is described by how its words are
written and repeated, and by hashed words. A small network encodes every passage, gives it
a gated attention weight, and scores the weighted mean of the encodings. So a document whose
label comes from a few bad passages teaches the network which ones they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm import hashing
from featureworks.llm.frames import ROW, packed, unpacked
from featureworks.sources.tables import read_table

PASSAGE_WORDS = 64
TRAINING_DOCUMENTS = 5_000  # labelled documents that the network is fitted on, chosen by hash
HASHED = 32
HIDDEN, GATE = 24, 12
STEPS, RATE, DECAY = 300, 0.02, 1e-4
THRESHOLD = 0.3

# Bytes whose share of a passage describes how it is written.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#$%&*+=<>@^~", b"|_/\\", b"\"'()[]{}-", bytes(range(128, 256))]


def passage_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first and end row, a feature row per passage, and the passages of each text.

    A text without words has one passage of zeros.
    """
    for first, end, data, offsets in hashing.slices(texts):
        starts, ends, doc = hashing.word_spans(data, offsets)
        words = hashing.word_hashes(data, starts, ends)
        n = end - first
        per_doc = np.bincount(doc, minlength=n)
        passages = np.maximum(1, -(-per_doc // PASSAGE_WORDS))
        before = np.cumsum(passages) - passages
        place = np.arange(len(words)) - (np.cumsum(per_doc) - per_doc)[doc]
        passage = before[doc] + place // PASSAGE_WORDS
        total = int(passages.sum())
        count = np.bincount(passage, minlength=total)
        size = (ends - starts).astype(np.float64)

        def mean(values: np.ndarray) -> np.ndarray:
            return np.bincount(passage, weights=values, minlength=total) / np.maximum(count, 1)

        columns = [mean(size), mean(size**2) ** 0.5, count / PASSAGE_WORDS, (per_doc == 0).repeat(passages)]
        length = np.maximum(mean(size), 1)
        for members in BYTE_CLASSES:
            own = np.zeros(256, dtype=bool)
            own[list(members)] = True
            sums = np.concatenate([[0], np.cumsum(own[data], dtype=np.int32)])
            inside = sums[ends] - sums[starts]
            columns += [mean(inside) / length, mean(inside > 0)]
        for step in (1, 2, 3):
            again = np.zeros(len(words), dtype=bool)
            again[step:] = (words[step:] == words[:-step]) & (doc[step:] == doc[:-step])
            columns.append(mean(again))
        pairs = np.sort(passage.astype(np.uint64) << np.uint64(40) | words >> np.uint64(24))
        fresh = np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)]
        columns.append(np.bincount((pairs >> np.uint64(40)).astype(np.int64), weights=fresh, minlength=total) / np.maximum(count, 1))
        cell = passage * HASHED + (words & np.uint64(HASHED - 1)).astype(np.int64)
        sign = np.where(words >> np.uint64(63), 1.0, -1.0)
        bag = np.bincount(cell, weights=sign, minlength=total * HASHED).reshape(total, HASHED) / np.sqrt(np.maximum(count, 1))[:, None]
        yield first, end, np.column_stack([*columns, bag]).astype(np.float32), passages


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """The network: its weights, and the mean and spread of the features it was fitted on."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray

    def forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(passages) - passages
        x = np.clip((x - self.centre) / self.spread, -8, 8).astype(self.centre.dtype, copy=False)
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        t, g = np.tanh(h @ w["tanh"]), sigmoid(h @ w["gate"])
        energy = (t * g) @ w["attend"]
        e = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), passages))
        a = e / np.repeat(np.add.reduceat(e, starts), passages)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "score": sigmoid(z @ w["score"] + w["score_0"])}

    def gradients(self, f: dict[str, np.ndarray], passages: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, starts = self.weights, np.cumsum(passages) - passages
        d = (f["score"] - label) / len(label)
        dz = np.repeat(d[:, None] * w["score"], passages, 0)
        da = (dz * f["h"]).sum(1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), passages))
        dt, dg = de[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2), de[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "encode_0": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ d, "score_0": d.sum(keepdims=True)}


def fit_attention(x: np.ndarray, passages: np.ndarray, label: np.ndarray, steps: int = STEPS) -> PassageAttention:
    """Fit the network to document labels with the Adam method over all passages at once."""
    rng = np.random.default_rng(11)
    shapes = {"encode": (x.shape[1], HIDDEN), "tanh": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "score": (HIDDEN,)}
    weights = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    weights |= {"encode_0": np.zeros(HIDDEN, np.float32), "score_0": np.zeros(1, np.float32)}
    net = PassageAttention(weights, x.mean(0), x.std(0) + 1e-3)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in "ab")
    for step in range(1, steps + 1):
        slopes = net.gradients(net.forward(x, passages), passages, label)
        for k, slope in slopes.items():
            slope = slope + DECAY * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            weights[k] = (weights[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> PassageAttention | None:
    """Fit on the documents that ``labels`` (doc_id, label 0 or 1) names, at most ``most`` of them.

    Null labels and ids don't count; an id with several labels takes the smallest. None if no
    labelled document is found.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").cast("double").alias("label")).orderBy(
        F.xxhash64("doc_id")).limit(most)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, x, passages in passage_features(batch.column("text")):
                rows = np.cumsum(passages)
                features = [x[b - n : b].tobytes() for b, n in zip(rows, passages)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), batch.column("label").slice(first, end - first),
                                                  pa.array(features, pa.binary())], ["doc_id", "label", "features"])

    found = texts.mapInArrow(describe, "doc_id long, label double, features binary").toArrow().sort_by("doc_id")
    if not len(found):
        return None
    width = 4 + 2 * len(BYTE_CLASSES) + 4 + HASHED
    rows = [np.frombuffer(f.as_buffer(), dtype=np.float32).reshape(-1, width) for f in found["features"]]
    return fit_attention(np.vstack(rows), np.array([len(r) for r in rows]), np.asarray(found["label"]).astype(np.float32))


def score_quality(docs: DataFrame, net: PassageAttention | None) -> DataFrame:
    """``docs`` with quality, from 0 to 1: how likely the whole text has label 1.

    Only ``text`` is read; null counts as empty. Without a fitted network all texts get 0.5. Other
    columns pass through; an old column quality is replaced.
    """
    work = packed(docs, text=F.col("text").cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, x, passages in passage_features(batch.column("text")):
                found = np.full(end - first, 0.5) if net is None else net.forward(x, passages)["score"].astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(ROW).slice(first, end - first), pa.array(found)], [ROW, "quality"])

    scored = work.mapInArrow(score, work.select(ROW).schema.add("quality", "double"))
    return unpacked(scored, docs.columns, quality=F.col("quality"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept from training; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def trained_on_tables(spark: SparkSession, tables: str) -> PassageAttention | None:
    """The network fitted on ``documents`` and their quality in ``labels``, without the held-out fifth."""
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    return train_quality(read_table(spark, tables, "documents"), labels)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of all ``documents``, and whether the threshold keeps them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score_quality(docs, trained_on_tables(spark, tables))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
