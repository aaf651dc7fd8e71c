"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import (
    to_binary_array,
    dictionary_encode,
    ranges,
    get_string_buffers,
    iter_text_blocks,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_MAX_CACHED_WORDS = 400_000

# Bytes that cannot open a white-space character in UTF-8.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each whole text, append ``end_id``, and cut after every ``max_length`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` and ``token_ids`` as little-endian unsigned 32-bit numbers. ``tokenizer_path``
    is a JSON file of the ``tokenizers`` package. The name of a special token in a text is ordinary
    text. A null or empty text is just the end id. Each row is cut on its own, whatever its id.
    """
    if max_length < 1:
        raise ValueError("A sequence must have room for a token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = _is_plain_byte_level_bpe(json.loads(definition))

    def cut(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunks:
            encoder = encoder or _TokenEncoder(definition)
            for block, texts in iter_text_blocks(chunk["text"]):
                ids, counts = (
                    encoder.by_word(texts) if by_word else encoder.by_text(texts)
                )
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                pieces = -(-counts // max_length)
                owners = np.repeat(np.arange(len(texts)), pieces)
                starts = max_length * ranges(np.zeros_like(pieces), pieces)
                lengths = np.minimum(counts[owners] - starts, max_length)
                content = to_binary_array(
                    ids, TOKEN_ID_DTYPE.itemsize * np.append(0, np.cumsum(lengths))
                )
                columns = [
                    chunk["doc_id"][block].take(owners),
                    starts,
                    lengths,
                    counts[owners],
                ]
                names = [field.split()[0] for field in _CHUNK_SCHEMA.split(", ")]
                yield pa.record_batch([*columns, content], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, _CHUNK_SCHEMA
    )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Whether this is plain byte-level BPE, in which no token spans the space before a word."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
        and "merges" in model
        and not any(model.get(name) for name in extras)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


class _TokenEncoder:
    """Two ways to the same result: the ids of all texts in one array, and each text's count."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, TOKEN_ID_DTYPE)
        self._bounds = np.zeros(1, np.int64)

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = [
            np.array(self._encode(text), TOKEN_ID_DTYPE) for text in texts.to_pylist()
        ]
        return np.concatenate(lists), np.array([len(ids) for ids in lists])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode only the words that the task has not met yet, which is several times faster."""
        content, offsets = get_string_buffers(texts)
        before_word = np.zeros(len(content) + 1, bool)
        before_word[:-2] = (content[:-1] == ord(" ")) & _IS_WORD_START_BYTE[content[1:]]
        before_word[offsets] = True
        cuts = np.flatnonzero(before_word)
        places = self._remember(to_binary_array(content, cuts))
        counts = np.diff(self._bounds)[places]
        ids_before = np.append(0, np.cumsum(counts))[np.searchsorted(cuts, offsets)]
        return self._ids[ranges(self._bounds[places], counts)], np.diff(ids_before)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Each word's place among those met so far. The earliest, mostly common, always stay."""
        kept = min(len(self._words), _MAX_CACHED_WORDS)
        self._words, places = dictionary_encode(
            pa.concat_arrays([self._words[:kept], words])
        )
        (ids, bounds), end = self._encode_words(self._words[kept:]), self._bounds[kept]
        self._ids = np.concatenate([self._ids[:end], ids])
        self._bounds = np.concatenate([self._bounds[:kept], end + bounds])
        return places[kept:]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the offsets that delimit each word in them.

        A word that opens with its space is encoded in one call with the words before it.
        """
        content, offsets = get_string_buffers(words)
        starts = offsets[:-1]
        second = content.take(offsets[:-1] + 1, mode="clip")
        follows = (
            (content[starts] == ord(" "))
            & (np.diff(offsets) > 1)
            & _IS_WORD_START_BYTE[second]
        )
        edges = np.union1d(starts[~follows], offsets[[0, -1]])
        runs = (
            content[start:stop].tobytes().decode() for start, stop in pairwise(edges)
        )
        ids = np.fromiter(chain.from_iterable(map(self._encode, runs)), TOKEN_ID_DTYPE)
        return ids, np.searchsorted(np.cumsum(self._widths[ids]), offsets, side="right")

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
