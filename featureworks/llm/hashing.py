"""Hashes of the words and word shingles of whole texts, computed for a batch of texts at once.

Texts come as Arrow string columns. Their bytes are handled as one numpy array, a few
megabytes at a time, so memory depends on the longest single text only. Letters A-Z count as
lower case, and words end at the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5
HASH_BITS = 48  # a set's hashes and the set's number share one 64-bit sort key
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (finaliser of the SplitMix generator)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTES = _byte_values()


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    base = 0xD6E8FEB86659FD93
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, b, dtype=np.uint64)]))
                 for b in (base, pow(base, -1, 1 << 64)))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of ``values`` (uint64), equal for spans of equal content."""
    # One table for all slices; a longer text gets one of its own length, in steps.
    up, down = _powers(max(1, -(-len(values) // SLICE_BYTES)) * SLICE_BYTES)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(values)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD)


def slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, end row, their bytes, and the offsets of each text in them."""
    for first, chunk in _chunks(texts):
        chunk = chunk.cast(pa.large_binary())
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        body = chunk.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(chunk):
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), len(chunk), at + 60_000)
            yield first + at, first + end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def _chunks(texts) -> Iterator[tuple[int, pa.Array]]:
    at = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        yield at, chunk
        at += len(chunk)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the text it is in. ``breaks`` marks the bytes between words."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTES[data], starts, ends)


def shingle_hashes(words: np.ndarray, group: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a group, with the group of each.

    ``group`` is ascending. A group of fewer words gives one hash of its whole sequence.
    """
    n = len(words)
    if not n:
        return words, group
    first = np.searchsorted(group, group, side="left")
    last = np.searchsorted(group, group, side="right")
    at = np.arange(n)
    keep = (at + size <= last) | ((at == first) & (last - first < size))
    at = at[keep]
    return span_hashes(words, at, np.minimum(at + size, last[keep])), group[keep]


def distinct_sets(hashes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group's distinct hashes, ascending and cut to 48 bits, with the group of each."""
    out, of = [], []
    for low in range(0, int(group[-1]) + 1 if len(group) else 0, 1 << 16):
        a, b = np.searchsorted(group, [low, low + (1 << 16)])
        keys = (group[a:b] - low).astype(np.uint64) << np.uint64(HASH_BITS) | hashes[a:b] >> np.uint64(16)
        keys.sort()
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        out.append(keys & HASH_MASK)
        of.append((keys >> np.uint64(HASH_BITS)).astype(np.int64) + low)
    return (np.concatenate(out), np.concatenate(of)) if out else (hashes, group)


def set_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each set, given as a span of sorted distinct hashes."""
    return span_hashes(mixed(hashes), starts, ends).view(np.int64)
