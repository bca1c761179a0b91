"""Encode texts as subword pieces of an existing vocabulary, and decode them again.

The encoding is the most probable segmentation. Giant texts are solved by a max-plus parallel
scan: each chunk gives a matrix of best scores from every state at its start to every state at
its end, where a state is the number of characters by which the last piece reaches over the
border. The matrices combine associatively; once the states at all borders are known, each chunk
is traced back alone. In shorter texts no piece of the vocabulary joins a word to the space after
it, so they fall apart into short runs there, and each distinct run is solved once. Runs longer
than a chunk (text without spaces, or a vocabulary whose pieces do span words) are scanned too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.frames import ROW, packed, unpacked
from featureworks.llm.hashing import span_hashes
from featureworks.llm.pieces import SPACE, Pieces, load_pieces, vocabulary_file
from featureworks.sources.tables import read_table

CHUNK = 256
GIANT_CHARS = 1 << 15  # texts longer than this are solved whole, by the scan
SLICE_CHARS = 1 << 20
RUNS_KEPT, IDS_KEPT = 1 << 20, 1 << 23
GRID_CHARS = 1 << 18  # a multiple of CHUNK
NO_PIECE = -3


def flat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def best_ways(log_probs: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """(position, string): length of the last piece on the best way there from each string's ``entry``.

    ``log_probs`` has the axes position, length - 1 and string; pieces may reach beyond the last position.
    """
    size, longest, n = log_probs.shape
    best, last = np.full((size + longest, n), -np.inf, dtype=np.float32), np.zeros((size + longest, n), dtype=np.int8)
    best[entry, np.arange(n)] = 0
    lengths = np.arange(1, longest + 1, dtype=np.int8)[:, None]
    for at in range(size):
        ways, ahead = best[at] + log_probs[at], slice(at + 1, at + longest + 1)
        better = ways >= best[ahead]
        np.copyto(best[ahead], ways, where=better)
        np.copyto(last[ahead], lengths, where=better)
    return last


def trace(last: np.ndarray, entry: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces that lead from ``entry`` to ``end``: their string, position and length, in order."""
    none = np.zeros(0, dtype=np.int64)
    string, at, found = np.arange(len(end)), end, [(none, none, none)]
    while len(string):
        going = at > entry[string]
        string, at = string[going], at[going]
        length = last[at, string].astype(np.int64)
        at = at - length
        found.append((string, at, length))
    string, at, length = (np.concatenate(v) for v in zip(*found))
    order = np.lexsort((at, string))
    return string[order], at[order], length[order]


def transfer_matrices(log_probs: np.ndarray) -> np.ndarray:
    """(chunk, state at its start, state at its end): the best scores. Axes of ``log_probs`` are as in best_ways."""
    size, longest, n = log_probs.shape
    best = np.full((size + longest, longest, n), -np.inf, dtype=np.float32)
    best[np.arange(longest), np.arange(longest)] = 0
    for at in range(size):
        ahead = best[at + 1 : at + longest + 1]
        np.maximum(ahead, best[at] + log_probs[at][:, None], out=ahead)
    return best[size:].transpose(2, 1, 0).astype(np.float64)


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of the matrices of ``a`` and ``b``."""
    best = np.full(a.shape, -np.inf)
    for k in range(a.shape[2]):
        np.maximum(best, a[:, :, k, None] + b[:, k, None, :], out=best)
    return best


def border_states(matrices: np.ndarray) -> np.ndarray:
    """States at all borders of the best way through a sequence of chunk matrices, from state 0 to state 0.

    Neighbours are combined until one matrix is left; then the border inside each pair is settled from the top down.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append(np.concatenate([combined(below[:-1:2], below[1::2]), below[len(below) // 2 * 2 :]]))
    states = np.zeros(2, dtype=np.int64)
    for below in levels[-2::-1]:
        n = len(below) // 2
        pair, outer = np.arange(n), states
        states = np.empty(len(below) + 1, dtype=np.int64)
        states[: 2 * n + 1 : 2], states[-1] = outer[: n + 1], outer[-1]
        states[1 : 2 * n : 2] = (below[:-1:2][pair, outer[:n]] + below[1::2][pair, :, outer[1 : n + 1]]).argmax(1)
    return states


def scanned_run(pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and id of the best pieces of one long run, by a scan over its chunks."""
    def grids() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for start in range(0, len(codes), GRID_CHARS):
            size = min(GRID_CHARS, len(codes) - start)
            seen = codes[start : start + size + pieces.longest]
            log_probs, ids = (v[:, :size] for v in pieces.scores(seen, np.full(len(seen), len(seen))))
            if size % CHUNK:  # the last chunk is filled up with characters that cost nothing and give no piece
                rest = ((0, 0), (0, -size % CHUNK))
                log_probs, ids = np.pad(log_probs, rest, constant_values=-np.inf), np.pad(ids, rest, constant_values=NO_PIECE)
                log_probs[0, size:] = 0
            yield start // CHUNK, np.ascontiguousarray(log_probs.reshape(pieces.longest, -1, CHUNK).transpose(2, 0, 1)), ids

    kept = list(grids()) if len(codes) <= GRID_CHARS else None  # longer runs are looked up twice, to bound memory
    states = border_states(np.concatenate([transfer_matrices(log_probs) for _, log_probs, _ in kept or grids()]))
    starts, found = [], []
    for first, log_probs, ids in kept or grids():
        own = states[first : first + log_probs.shape[2] + 1]
        chunk, at, length = trace(best_ways(log_probs, own[:-1]), own[:-1], CHUNK + own[1:])
        piece = ids[length - 1, chunk * CHUNK + at]
        starts.append(((first + chunk) * CHUNK + at)[piece != NO_PIECE])
        found.append(piece[piece != NO_PIECE])
    return np.concatenate(starts), np.concatenate(found)


def encode_runs(pieces: Pieces, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of strings, one after another, and how many each string has."""
    size = ends - starts
    parts = []
    short = np.flatnonzero(size <= CHUNK)
    short = short[np.argsort(size[short], kind="stable")]
    at = 0
    while at < len(short):
        fits = np.flatnonzero(size[short[at:]] * np.arange(1, len(short) - at + 1) > GRID_CHARS)
        some = short[at : at + max(1, fits[0] if len(fits) else len(short))]
        stops = np.cumsum(size[some])
        first = stops - size[some]
        log_probs, ids = pieces.scores(codes[flat_ranges(starts[some], size[some])], np.repeat(stops, size[some]))
        grid = log_probs[:, np.minimum(first + np.arange(size[some[-1]])[:, None], stops[-1] - 1)].transpose(1, 0, 2)
        entry = np.zeros(len(some), dtype=np.int64)
        string, offset, length = trace(best_ways(grid, entry), entry, size[some])
        parts.append((some[string], starts[some[string]] + offset, ids[length - 1, first[string] + offset]))
        at += len(some)
    for run in np.flatnonzero(size > CHUNK):
        begin, found = scanned_run(pieces, codes[starts[run] : ends[run]])
        parts.append((np.full(len(begin), run), starts[run] + begin, found))
    run, begin, found = (np.concatenate(v) for v in zip(*parts))
    order = np.argsort(begin, kind="stable")
    run, begin, found = run[order], begin[order], found[order]
    spelt = np.flatnonzero(found == -2)
    if len(spelt):  # characters that are no piece become their bytes
        spelling = [pieces.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in codes[begin[spelt]]]
        times = np.ones(len(found), dtype=np.int64)
        times[spelt] = [len(s) for s in spelling]
        run, found = np.repeat(run, times), np.repeat(found, times)
        found[found == -2] = np.concatenate(spelling)
    return found, np.bincount(run, minlength=len(starts))


class Encoder:
    """Encodes texts and remembers the runs that it has solved."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.joined = np.zeros(0x110000, dtype=bool)  # characters that occur in pieces of several characters
        several = [c.decode() for c in pieces.contents if len(c) > 1 and len(c.decode(errors="ignore")) > 1]
        self.joined[[ord(c) for c in set("".join(several))]] = True
        self.spaces_split = not any(" " in t.lstrip(" ") for t in several)
        self.sizes = np.array([len(c) for c in pieces.contents])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces.contents), dtype=np.uint8)
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.count, self.known = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each. A space goes before each text."""
        codes = np.frombuffer("".join(f" {t}" for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        cut = np.zeros(len(codes), dtype=bool)
        cut[0], cut[text_ends[:-1]] = True, True
        alone = ~self.joined[codes]
        cut[1:] |= alone[1:] | alone[:-1]
        if self.spaces_split:
            cut[1:] |= (codes[1:] == SPACE) & (codes[:-1] != SPACE)
        for i in np.flatnonzero(np.diff(text_ends, prepend=0) > GIANT_CHARS):
            cut[text_ends[i] - len(texts[i]) : text_ends[i]] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(codes))
        keys, at, of = np.unique(span_hashes(codes.astype(np.uint64) + np.uint64(7), starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > RUNS_KEPT or len(self.known) > IDS_KEPT:
            self.forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            size = (ends - starts)[at[new]]
            found, count = encode_runs(self.pieces, codes[flat_ranges(starts[at[new]], size)], np.cumsum(size) - size, np.cumsum(size))
            order = np.argsort(all_keys := np.concatenate([self.keys, keys[new]]))
            self.first = np.concatenate([self.first, len(self.known) + np.cumsum(count) - count])[order]
            self.count = np.concatenate([self.count, count])[order]
            self.keys, self.known = all_keys[order], np.concatenate([self.known, found.astype(np.int32)])
        slot = np.searchsorted(self.keys, keys)[of]
        count = self.count[slot]
        total = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, text_ends)]
        return self.known[flat_ranges(self.first[slot], count)], np.diff(total, prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The UTF-8 texts of runs of ids, without the space before each."""
        size = self.sizes[ids]
        body = self.bytes[flat_ranges(self.firsts[ids], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
        return [body[a + 1 : b] for a, b in zip(ends[:-1], ends[1:])]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with pieces (the ids of ``text``), n_pieces, and restored: whether decoding gives the text back.

    Null texts have null pieces, empty ones a single word mark. Characters that the
    vocabulary lacks become byte pieces, so every text can be restored. Other columns pass
    through; old columns of the new names are replaced.
    """
    pieces = load_pieces(model_file)
    work = packed(docs, text=F.col("text").cast("string"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in batches:
            texts, at = batch.column("text").to_pylist(), 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars + len(texts[end] or "") <= SLICE_CHARS):
                    chars, end = chars + len(texts[end] or ""), end + 1
                part = texts[at:end]
                ids, counts = encoder.encode([t or "" for t in part])
                same = [t is None or b == t.encode("utf-8", "surrogatepass") for t, b in zip(part, encoder.decode(ids, counts))]
                missing = pa.array([t is None for t in part])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(ROW).slice(at, end - at), lists, missing, pa.array(same)], [ROW, "pieces", "missing", "restored"])
                at = end

    found = work.mapInArrow(encode, f"{ROW} {work.schema[ROW].dataType.simpleString()}, pieces array<int>, missing boolean, restored boolean")
    ids = F.when(~F.col("missing"), F.col("pieces"))
    return unpacked(found, docs.columns, pieces=ids, n_pieces=F.coalesce(F.size(ids), F.lit(0)), restored=F.col("restored"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces); null pieces give a null text."""
    pieces = load_pieces(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in batches:
            lists = batch.column("pieces")
            counts = np.asarray(lists.value_lengths().fill_null(0))
            texts = encoder.decode(np.asarray(lists.flatten()), counts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t if v else None for t, v in zip(texts, lists.is_valid().to_pylist())]).cast(pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """All ``documents`` as piece ids."""
    return encode_texts(read_table(spark, tables, "documents").select("doc_id", "text"), vocabulary_file(model_file)).drop("text")
