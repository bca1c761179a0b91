"""Subword pieces of an existing vocabulary, and lattices of all ways to cut text into them.

Lattices of many strings are solved together: position by position, with one array
operation for each piece length. Text is an array of code points, a space being the
vocabulary's word mark.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field, replace

import numpy as np

from featureworks.llm.hashing import mixed, span_hashes

SPACE = ord(" ")


@dataclass
class Pieces:
    """A vocabulary ready to be sent to tasks: pieces by hash with their log probabilities."""

    hashes: np.ndarray  # ascending
    ids: np.ndarray
    log_probs: np.ndarray
    byte_ids: np.ndarray  # of the 256 single-byte pieces
    byte_log_probs: np.ndarray
    longest: int
    contents: list[bytes]  # by id, with spaces for word marks
    marks: np.ndarray = field(init=False)  # which first 20 bits of a hash occur, to rule out most strings at once

    def __post_init__(self) -> None:
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.marks[self.hashes >> np.uint64(44)] = True

    def scores(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(length - 1, position): log probability and id of the piece there, -inf and -1 where none fits.

        ``ends`` gives the end of each position's string. A character that is no piece is spelt
        in bytes, marked by id -2.
        """
        n = len(codes)
        values = mixed(codes.astype(np.uint64) + np.uint64(1))
        log_probs, ids = np.full((self.longest, n), -np.inf, dtype=np.float32), np.full((self.longest, n), -1, dtype=np.int32)
        for length in range(1, self.longest + 1):
            at = np.flatnonzero(np.arange(n) + length <= ends)
            if not len(at):
                break
            h = span_hashes(values, at, at + length)
            likely = self.marks[h >> np.uint64(44)]
            at, h = at[likely], h[likely]
            slot = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            hit = self.hashes[slot] == h
            log_probs[length - 1, at[hit]], ids[length - 1, at[hit]] = self.log_probs[slot[hit]], self.ids[slot[hit]]
        spelt = np.flatnonzero(ids[0] == -1)
        kinds, of = np.unique(codes[spelt], return_inverse=True)
        cost = np.array([self.byte_log_probs[list(chr(c).encode("utf-8", "surrogatepass"))].sum() for c in kinds], dtype=np.float32)
        if len(spelt):
            log_probs[0, spelt], ids[0, spelt] = cost[of], -2
        return log_probs, ids


def vocabulary_file(model_file: str | None = None) -> str:
    """The given model file, or the 32,000-piece one in the folder that TOKENIZER_DIR names."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(model_file: str, lower_case: bool = False) -> Pieces:
    """Read a SentencePiece model. Scores that are merge ranks (whole numbers) count as Zipf ranks.

    With ``lower_case``, pieces with letters A-Z are left out before probabilities are scaled to 1.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, ids, scores = [], [], []
    contents: list[bytes] = [b""] * model.get_piece_size()
    byte_ids = np.full(256, -1)
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[3:-1], 16)] = i
            contents[i] = bytes([int(model.id_to_piece(i)[3:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = model.id_to_piece(i).replace("▁", " ")
            if lower_case and re.search("[A-Z]|. ", text):
                continue
            contents[i] = text.encode()
            texts.append(text), ids.append(i), scores.append(model.get_score(i))
    scores = np.array(scores)
    if (scores == np.round(scores)).all():
        scores = -np.log(10.0 - scores)
    byte_score = scores.min() - np.log(16)
    total = np.log(np.exp(scores).sum() + 256 * np.exp(byte_score))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    hashes = span_hashes(mixed(codes.astype(np.uint64) + np.uint64(1)), ends - [len(t) for t in texts], ends)
    order = np.argsort(hashes)
    return Pieces(hashes[order], np.array(ids)[order], (scores - total)[order].astype(np.float32), byte_ids,
                  np.full(256, byte_score - total), max(map(len, texts)), contents)


def _summed(ways: np.ndarray) -> np.ndarray:
    """Log of the summed probabilities along the first axis; -inf where there is none."""
    most = ways.max(0)
    most = np.where(most > -np.inf, most, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(ways - most).sum(0)) + most


def _forward(pieces: Pieces, log_probs: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """(string, position): log probability of the string up to there. Strings come longest first."""
    reached = np.full((len(begin), int(size[0]) + 1), -np.inf)
    reached[:, 0] = 0
    for j in range(1, int(size[0]) + 1):
        live = int(np.searchsorted(-size, -j, side="right"))
        reached[:live, j] = _summed(np.stack([reached[:live, j - n] + log_probs[n - 1, begin[:live] + j - n] for n in range(1, min(j, pieces.longest) + 1)]))
    return reached


def marginal_log_probs(pieces: Pieces, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each string, the log probability summed over all its segmentations (forward recursion)."""
    if not len(starts):
        return np.zeros(0)
    log_probs, _ = pieces.scores(codes, np.repeat(ends, ends - starts))
    order = np.argsort(starts - ends, kind="stable")
    size = (ends - starts)[order]
    out = np.zeros(len(order))
    out[order] = _forward(pieces, log_probs, starts[order], size)[np.arange(len(order)), size]
    return out


def expected_uses(pieces: Pieces, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often the strings use each piece, every segmentation counting by its probability.

    ``times`` says how often each string occurs. The last value counts the characters spelt in bytes.
    """
    uses = np.zeros(len(pieces.contents) + 1)
    if not len(starts):
        return uses
    log_probs, ids = pieces.scores(codes, np.repeat(ends, ends - starts))
    order = np.argsort(starts - ends, kind="stable")
    begin, size, times = starts[order], (ends - starts)[order], times[order]
    reached, longest = _forward(pieces, log_probs, begin, size), int(size[0])
    whole = reached[np.arange(len(begin)), size]
    left = np.full((len(begin), longest + 1), -np.inf)  # log probability of the string from there on
    left[np.arange(len(begin)), size] = 0
    for j in range(longest - 1, -1, -1):
        live = int(np.searchsorted(-size, -j - 1, side="right"))
        ways = np.stack([log_probs[n - 1, begin[:live] + j] + left[:live, j + n] for n in range(1, min(longest - j, pieces.longest) + 1)])
        left[:live, j] = _summed(ways)
        n, row = np.nonzero(ways > -np.inf)
        piece = ids[n, begin[row] + j]
        uses += np.bincount(np.where(piece < 0, len(uses) - 1, piece), times[row] * np.exp(ways[n, row] + reached[row, j] - whole[row]), len(uses))
    return uses


def adapted(pieces: Pieces, uses: np.ndarray, ends: int, weight: float = 1000.0) -> tuple[Pieces, float]:
    """The pieces with probabilities moved to ``uses``, and the log probability of ``ends`` text ends among them.

    The old probabilities add ``weight`` uses.
    """
    total = np.log(uses.sum() + weight + ends)
    log_probs = np.log(uses[pieces.ids] + weight * np.exp(pieces.log_probs.astype(np.float64))) - total
    byte_share = np.exp(pieces.byte_log_probs)
    byte_log_probs = np.log(byte_share * (weight + uses[-1] / byte_share.sum())) - total
    return replace(pieces, log_probs=log_probs.astype(np.float32), byte_log_probs=byte_log_probs), float(np.log(ends) - total)
