"""Subword lattices that sum over all segmentations under a fixed vocabulary, in log space."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from labelmill.llm.batches import find_run_starts, get_string_buffers, iter_text_blocks

WORD_START = "▁"

_BYTES_PER_LATTICE = 2**17


class Vocabulary:
    """UTF-8 subword pieces and their log probabilities. A leading space marks the start of a word.

    Every single byte is also a piece (byte fallback), so any word can be segmented. Bytes missing
    from ``scores`` get its minimum score. Pieces with internal whitespace are dropped, since they
    cannot occur in a word.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        piece_scores = {
            bytes([byte]): min(scores.values(), default=0.0) for byte in range(256)
        }
        for piece, score in scores.items():
            if piece and WORD_START not in piece[1:] and " " not in piece:
                piece_scores[piece.replace(WORD_START, " ").encode()] = score
        self.pieces = list(piece_scores)
        self.log_probabilities = np.array(list(piece_scores.values()), np.float64)
        self.log_probabilities -= np.logaddexp.reduce(self.log_probabilities)

        # Build a trie whose lowest node IDs are the pieces. Each key encodes (parent, last byte).
        node_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        for piece in self.pieces:
            for length in range(2, len(piece)):
                node_ids.setdefault(piece[:length], len(node_ids))
        self._keys = np.array(
            [256 * node_ids.get(prefix[:-1], -1) + prefix[-1] for prefix in node_ids]
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the pieces and scores of a SentencePiece model.

        Unigram models store log probabilities. BPE models store negated merge ranks instead,
        which are converted to probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.clip(-scores, 1, len(piece_ids)))
        return cls(dict(zip(model.id_to_piece(piece_ids), scores)))

    def checksum(self) -> str:
        """Return a digest of the pieces and their order, which fitted probabilities depend on."""
        return hashlib.sha256(
            b"".join(b"%d:%b" % (len(p), p) for p in self.pieces)
        ).hexdigest()

    def word_scores(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each word (row) under each ``log_probs`` column."""
        scores = np.empty((len(words), log_probs.shape[1]))
        for rows, block in iter_text_blocks(words, _BYTES_PER_LATTICE):
            scores[rows] = _Lattice(self, block).word_scores(log_probs)
        return scores

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given ``words`` with frequencies ``counts``."""
        expected_counts = np.zeros(len(self.pieces))
        for rows, block in iter_text_blocks(words, _BYTES_PER_LATTICE):
            expected_counts += _Lattice(self, block).expected_uses(
                counts[rows], log_probs
            )
        return expected_counts

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and IDs of the pieces in ``data``, for each length from 1 up."""
        starts = np.arange(len(data))
        node_ids = data.astype(np.int64)
        length = 1
        data = np.append(data, np.uint8(ord(" ")))
        while len(starts):
            terminal = np.flatnonzero(node_ids < len(self.pieces))
            yield starts[terminal], node_ids[terminal]
            node_ids = self._children.get_indexer(
                256 * node_ids + data[length:][starts]
            )
            active = np.flatnonzero(node_ids >= 0)
            starts = starts[active]
            node_ids = node_ids[active]
            length = length + 1

    @cached_property
    def _children(self) -> pd.Index:
        return pd.Index(self._keys)


class _Lattice:
    """A segmentation lattice with one arc per piece occurrence, from its first byte to its last.

    Words split into independent spans at every byte boundary that no arc crosses. The recurrence
    is vectorized across all spans, so even a very long word takes few steps.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = get_string_buffers(pc.binary_replace_slice(words, 0, 0, " "))
        matches_by_length = list(vocabulary.matches(data))
        positions = np.arange(len(data))
        furthest_end = positions.copy()
        for end_offset, (starts, _) in enumerate(matches_by_length):
            furthest_end[starts] = starts + end_offset
        self._closes = np.maximum.accumulate(furthest_end) == positions
        self._ends = np.flatnonzero(self._closes)
        self._word_starts = offsets[:-1]
        depths = positions - np.maximum.accumulate(positions * np.roll(self._closes, 1))

        # Arcs in the same step have the same length and end depth, so they never overlap.
        arc_starts, piece_ids = map(np.concatenate, zip(*matches_by_length))
        end_offset = np.repeat(
            np.arange(len(matches_by_length)),
            [len(starts) for starts, _ in matches_by_length],
        )
        step_ids = depths[arc_starts + end_offset] * len(matches_by_length) + end_offset
        order = np.argsort(
            step_ids.astype(np.min_scalar_type(step_ids.max())), kind="stable"
        )
        self._first = arc_starts[order]
        self._last = (arc_starts + end_offset)[order]
        self._pieces = piece_ids[order]
        self._before = np.where(depths > 0, positions - 1, len(data))[self._first]
        self._steps = [
            slice(*bounds)
            for bounds in pairwise([*find_run_starts(step_ids[order]), len(order)])
        ]

    def word_scores(self, log_probs: np.ndarray) -> np.ndarray:
        span_scores = self._forward(log_probs)[self._ends]
        return np.add.reduceat(
            span_scores, np.searchsorted(self._ends, self._word_starts)
        )

    def expected_uses(self, counts: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
        forward = self._forward(log_probs)
        num_bytes = len(self._closes)
        backward = np.append(np.full(num_bytes, -np.inf), 0.0)
        next_positions = np.where(self._closes[self._last], num_bytes, self._last + 1)
        suffix_scores = log_probs[self._pieces]
        for arcs in reversed(self._steps):
            suffix_scores[arcs] += backward[next_positions[arcs]]
            backward[self._first[arcs]] = _log_add(
                backward[self._first[arcs]], suffix_scores[arcs]
            )
        log_normalizers = np.repeat(
            forward[self._ends], np.diff(self._ends, prepend=-1)
        )
        word_freqs = np.repeat(counts, np.diff(self._word_starts, append=num_bytes))
        posteriors = np.exp(
            forward[self._before] + suffix_scores - log_normalizers[self._last]
        )
        return np.bincount(
            self._pieces, posteriors * word_freqs[self._last], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each byte's forward log probability within its span, then a sentinel zero row."""
        forward = np.zeros((len(self._closes) + 1, *log_probs.shape[1:]))
        for arcs in self._steps:
            arc_ends = self._last[arcs]
            path_scores = forward.take(self._before[arcs], axis=0)
            path_scores += log_probs.take(self._pieces[arcs], axis=0)
            is_first_arc = self._first[arcs.start] == arc_ends[0]
            forward[arc_ends] = (
                path_scores
                if is_first_arc
                else _log_add(forward.take(arc_ends, axis=0), path_scores)
            )
        return forward


def _log_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` for finite ``b``, using only functions that NumPy vectorizes."""
    return np.maximum(a, b) + np.log1p(np.exp(-np.abs(a - b)))
