"""Executor-side segmentation of text batches into the highest-scoring subword pieces."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelmill.functions.text import WORD_SEPARATORS
from labelmill.models.arrays import slice_by_size

WORD_START = "▁"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_NO_PIECE = -1
_BYTES_PER_SEARCH = 64 * 1024
_MAX_CACHE_BYTES = 4 * 1024**2


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words. Consecutive, leading and trailing separators yield empty strings."""
    for separator in WORD_SEPARATORS.replace(" ", ""):
        texts = pc.replace_substring(texts, separator, " ")
    return pc.split_pattern(texts.cast(pa.string()), " ")


class SubwordSegmenter:
    """Segments each distinct word once and builds each text's ids from the ids of its words.

    The first words seen are cached for later batches, up to a fixed size. Frequent words tend
    to appear early, so most of a corpus is tokenized by Arrow lookups alone.
    """

    def __init__(self, pieces: pa.Table, unknown_id: int) -> None:
        self._ids = np.append(pieces["piece_id"].to_numpy(), unknown_id).astype(
            np.int64
        )
        self._scores = pieces["score"].to_numpy()
        self._sizes = pc.utf8_length(pieces["piece"]).to_numpy()
        self._endings = list(
            _iter_piece_suffixes(pieces["piece"].combine_chunks(), self._sizes)
        )
        self._known_words = pa.array([""])
        self._known_ids = pa.array([[]], pa.list_(pa.int64()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self.ids_of_words(split_words(texts))

    def ids_of_words(self, words: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given the output of :func:`split_words`."""
        num_cached = len(self._known_words)
        encoded = pa.concat_arrays(
            [self._known_words, words.values]
        ).dictionary_encode()
        new_words = encoded.dictionary[num_cached:]
        chunks = slice_by_size(
            new_words, pc.binary_length(new_words).to_numpy(), _BYTES_PER_SEARCH
        )
        word_ids = pa.concat_arrays([self._known_ids, *map(self._cut_words, chunks)])

        # Caching more words than the largest batch holds would cost more in lookups than it saves.
        cache_size = min(
            max(num_cached, len(words.values) + 1),
            _count_cacheable_words(encoded.dictionary, word_ids),
        )
        self._known_words, self._known_ids = (
            encoded.dictionary[:cache_size],
            word_ids[:cache_size],
        )
        ordered_ids = word_ids.take(encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(words.offsets), ordered_ids.values
        )

    def _cut_words(self, words: pa.Array) -> pa.ListArray:
        """Segment words by concatenating them and backtracking along each word's Viterbi path."""
        chars = _to_code_points(words, f" {WORD_START}")
        is_space = chars == _SPACE
        alphabet, single_char_piece = self._endings[0]
        is_known = (
            np.isin(chars, alphabet.to_numpy()[single_char_piece != _NO_PIECE])
            & ~is_space
        )
        last_piece = self._best_last_pieces(chars, is_known)

        emits_token = ~is_known & ~is_space & np.roll(is_known | is_space, 1)
        cursors = np.flatnonzero(is_known[:-1] & ~is_known[1:])
        while len(cursors):
            emits_token[cursors] = True
            cursors = cursors - self._sizes[last_piece[cursors]]
            cursors = cursors[is_known[cursors]]
        token_positions = np.flatnonzero(emits_token)
        offsets = np.searchsorted(token_positions, np.flatnonzero(is_space)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, self._ids[last_piece[token_positions]])

    def _best_last_pieces(self, chars: np.ndarray, is_known: np.ndarray) -> np.ndarray:
        """Return the last piece of the best segmentation ending at each character (Viterbi).

        Each step advances all runs of in-vocabulary characters by one position.
        """
        end, piece = map(np.concatenate, zip(*self._matches(chars, is_known)))
        prev_end = end - self._sizes[piece]
        score = self._scores[piece]
        position = np.arange(len(chars))
        run_position = position - np.maximum.accumulate(np.where(is_known, 0, position))
        steps = run_position.astype(np.min_scalar_type(run_position.max()))[end]

        best_score = np.where(is_known, -np.inf, 0)
        step_order = np.argsort(steps, kind="stable")
        for start, stop in pairwise(np.cumsum(np.bincount(steps))):
            active = step_order[start:stop]
            np.maximum.at(
                best_score, end[active], best_score[prev_end[active]] + score[active]
            )

        # Matches are ordered shortest first, so on a tie the longest piece overwrites the others.
        is_best = best_score[prev_end] + score == best_score[end]
        last_piece = np.full(len(chars), _NO_PIECE)
        last_piece[end[is_best]] = piece[is_best]
        return last_piece

    def _matches(
        self, chars: np.ndarray, is_known: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and piece indices of all matches, one piece length at a time."""
        end = np.flatnonzero(is_known)
        keys = chars[end]
        masked_chars = np.where(is_known, chars, -1)
        for length, (suffixes, piece_by_suffix) in enumerate(self._endings, 1):
            suffix_index = (
                pc.index_in(keys, value_set=suffixes).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(suffix_index >= 0)
            end = end[matched]
            suffix_index = suffix_index[matched].astype(np.int64)
            piece = piece_by_suffix[suffix_index]
            yield end[piece != _NO_PIECE], piece[piece != _NO_PIECE]
            keys = suffix_index << _CODE_POINT_BITS | masked_chars[end - length]


def _count_cacheable_words(words: pa.Array, word_ids: pa.ListArray) -> int:
    """Count the leading words that, together with their ids, fit in ``_MAX_CACHE_BYTES``."""
    id_bytes = word_ids.type.value_type.byte_width * word_ids.value_lengths().to_numpy()
    cumulative_bytes = np.cumsum(
        pc.binary_length(words).to_numpy() + id_bytes, dtype=np.int64
    )
    return int(np.searchsorted(cumulative_bytes, _MAX_CACHE_BYTES, side="right"))


def _iter_piece_suffixes(
    pieces: pa.Array, lengths: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each length, yield the distinct piece suffixes and the piece each one equals, if any.

    A suffix is packed into one integer key: its first character, and the index of its remainder
    among the suffixes of the previous length.
    """
    chars = _to_code_points(pieces, " ")
    end = np.cumsum(lengths + 1) - 1
    piece = np.arange(len(lengths))
    keys = chars[end]
    for length in range(1, lengths.max() + 1):
        suffixes, suffix_index = np.unique(keys, return_inverse=True)
        is_full_piece = lengths[piece] == length
        piece_by_suffix = np.full(len(suffixes), _NO_PIECE)
        piece_by_suffix[suffix_index[is_full_piece]] = piece[is_full_piece]
        yield pa.array(suffixes), piece_by_suffix
        piece = piece[~is_full_piece]
        keys = (
            suffix_index[~is_full_piece] << _CODE_POINT_BITS
            | chars[end[piece] - length]
        )


def _to_code_points(strings: pa.Array, prefix: str) -> np.ndarray:
    """Concatenate the strings as code points, with ``prefix`` before each and a trailing space."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings), prefix
    )[0]
    return np.frombuffer(f"{prefix}{joined} ".encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
