"""Tokenizers that map a text column to a column of token ids."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Any, ClassVar, Literal, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import broadcast_model_data, collect_bounded
from labelmill.functions.text import as_text, truncate_words, words
from labelmill.functions.tickets import hex_prefix_to_int
from labelmill.functions.tokens import (
    SPECIAL_TOKEN_COUNT,
    max_content_tokens,
    truncate_tokens,
)
from labelmill.models.arrays import (
    from_parquet_bytes,
    list_offsets_and_lengths,
    truncate_lists,
    iter_text_slices,
    to_list_array,
    to_parquet_bytes,
)
from labelmill.models.subwords import SubwordSegmenter

MAX_PIECES = 2_000_000

_WORD_HASH_FUNCTIONS = {
    "md5": lambda word: hex_prefix_to_int(F.md5(word), 7),
    "crc32": F.crc32,
}

# Maps a batch of texts to their token ids.
EncodeFn = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Markers:
    """The ids of the start, end and padding tokens."""

    start: int
    end: int
    pad: int


class Tokenizer(ABC):
    """Converts texts to token ids. A null text is treated as ``'nan'``."""

    kind: ClassVar[str]
    markers: Markers

    @abstractmethod
    def token_ids(self, text: Column) -> Column:
        """Return all token ids of a text, without special tokens, truncation or padding."""

    def token_count(self, text: Column) -> Column:
        """Count the :meth:`token_ids` of a text."""
        return F.size(self.token_ids(text))

    def input_ids(self, text: Column, max_length: int) -> Column:
        """Return the model input: the start id, the truncated token ids and the end id."""
        return truncate_tokens(
            self.token_ids(text), max_length, self.markers.start, self.markers.end
        )

    @abstractmethod
    def export(self) -> tuple[dict[str, Any], bytes | None]:
        """Serialize the tokenizer to the settings and file content that :meth:`restore` needs."""

    @classmethod
    @abstractmethod
    def restore(cls, settings: dict[str, Any], content: bytes | None) -> Self:
        """Rebuild a tokenizer from the output of :meth:`export`."""


class WordHashTokenizer(Tokenizer):
    """Hashes each word to one token id. Needs no vocabulary and no Python worker.

    ``md5`` ids use the first seven hex digits and can be reproduced in any SQL engine;
    ``crc32`` is much faster.
    """

    kind = "word_hash"
    markers = Markers(start=1, end=2, pad=0)
    first_word_id = 3

    def __init__(
        self, word_ids: int = 32_000, digest: Literal["md5", "crc32"] = "md5"
    ) -> None:
        self.word_ids = word_ids
        self.digest = digest
        self._hash = _WORD_HASH_FUNCTIONS[digest]

    def token_ids(self, text: Column) -> Column:
        return self.ids_of_words(words(as_text(text)))

    def input_ids(self, text: Column, max_length: int) -> Column:
        return self.input_ids_of_words(words(as_text(text)), max_length)

    def ids_of_words(self, word_list: Column) -> Column:
        """Return the token id of each word in a pre-split text."""
        return F.transform(
            word_list,
            lambda word: (self._hash(word) % self.word_ids + self.first_word_id).cast(
                "int"
            ),
        )

    def input_ids_of_words(self, word_list: Column, max_length: int) -> Column:
        """Return the :meth:`input_ids` of a pre-split text."""
        ids = self.ids_of_words(F.slice(word_list, 1, max_content_tokens(max_length)))
        return truncate_tokens(ids, max_length, self.markers.start, self.markers.end)

    def export(self) -> tuple[dict[str, Any], None]:
        return {"word_ids": self.word_ids, "digest": self.digest}, None

    @classmethod
    def restore(cls, settings: dict[str, Any], content: None) -> Self:
        return cls(**settings)


class _VocabularyTokenizer(Tokenizer):
    """A tokenizer that runs in Python workers, on Arrow batches, with a broadcast vocabulary."""

    def __init__(
        self,
        vocabulary: Any,
        size_in_bytes: int,
        load_encode_fn: Callable[[Any], EncodeFn],
    ) -> None:
        self._vocabulary = vocabulary
        self._size_in_bytes = size_in_bytes
        self._load_cutter = load_encode_fn

    def cutter_loader(self) -> Callable[[], EncodeFn]:
        """Return a loader that each task calls once to get its batch encoding function."""
        vocabulary = self._shared_vocabulary
        load_encode_fn = self._load_cutter
        return lambda: load_encode_fn(vocabulary.value)

    def token_ids(self, text: Column) -> Column:
        """Tokenize in slices, which also bounds the batch size of chained UDFs in the worker."""
        load_encode_fn = self.cutter_loader()

        @F.arrow_udf("array<bigint>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(load_encode_fn(), iter_text_slices(batches))

        return tokenize(as_text(text))

    def token_count(self, text: Column) -> Column:
        """Count tokens in the Python worker to avoid sending the ids back to the JVM."""

        @F.arrow_udf("int")
        def count_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                yield ids.value_lengths()

        return count_ids(self.token_ids(text))

    def input_ids(self, text: Column, max_length: int) -> Column:
        """Truncate in the Python worker, so a featurizer UDF can be chained in the same worker."""
        special_ids = [self.markers.start, self.markers.end]
        limit = max_content_tokens(max_length) + SPECIAL_TOKEN_COUNT

        @F.arrow_udf("array<bigint>")
        def truncate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                offsets, lengths = list_offsets_and_lengths(ids)
                boundaries = np.column_stack([offsets, offsets + lengths]).ravel()
                values = np.insert(
                    ids.flatten().to_numpy(), boundaries, np.tile(special_ids, len(ids))
                )
                yield truncate_lists(
                    to_list_array(values, lengths + SPECIAL_TOKEN_COUNT), limit
                )

        return truncate(self.token_ids(text))

    @cached_property
    def _shared_vocabulary(self) -> Broadcast:
        return broadcast_model_data(self._vocabulary, self._size_in_bytes)


class PieceTokenizer(_VocabularyTokenizer):
    """Subword tokenizer backed by a table of ``piece_id``, ``piece``, ``kind`` and ``score``.

    Each word is prefixed with U+2581 and segmented into the ``normal`` pieces with the highest
    total score, preferring the longest last piece on ties (the unigram model of Kudo, 2018).
    A run of out-of-vocabulary characters yields one unknown id. Text is not normalized, and
    pieces of kind ``start``, ``end``, ``pad`` or ``unknown`` never match text.
    """

    kind = "pieces"

    def __init__(self, pieces: pa.Table) -> None:
        self.pieces = pieces.sort_by("piece_id")
        self.markers = Markers(
            *(_get_special_token_id(pieces, kind) for kind in ("start", "end", "pad"))
        )
        self.unknown_id = _get_special_token_id(pieces, "unknown")
        normal_pieces = self.pieces.filter(pc.equal(self.pieces["kind"], "normal"))
        super().__init__(
            normal_pieces,
            normal_pieces.nbytes,
            partial(SubwordSegmenter, unknown_id=self.unknown_id),
        )

    @classmethod
    def from_table(cls, pieces_df: DataFrame) -> Self:
        selected_df = pieces_df.select("piece_id", "piece", "kind", "score")
        return cls(collect_bounded(selected_df, MAX_PIECES, "tokenizer pieces"))

    def input_ids(self, text: Column, max_length: int) -> Column:
        """Drop excess words before they reach the worker, as each word yields at least one id."""
        return super().input_ids(
            truncate_words(as_text(text), max_content_tokens(max_length)), max_length
        )

    def export(self) -> tuple[dict[str, Any], bytes]:
        return {}, to_parquet_bytes(self.pieces.sort_by("piece_id"))

    @classmethod
    def restore(cls, settings: dict[str, Any], content: bytes) -> Self:
        return cls(from_parquet_bytes(content))


class FileTokenizer(_VocabularyTokenizer):
    """A pretrained model's own tokenizer: a ``tokenizer.json`` or a SentencePiece model."""

    kind = "file"

    def __init__(self, content: bytes, markers: Markers) -> None:
        self.content, self.markers = content, markers
        is_json = content.startswith(b"{")
        super().__init__(
            content,
            len(content),
            _load_json_encoder if is_json else _load_sentencepiece_encoder,
        )

    def export(self) -> tuple[dict[str, Any], bytes]:
        return asdict(self.markers), self.content

    @classmethod
    def restore(cls, settings: dict[str, Any], content: bytes) -> Self:
        return cls(content, Markers(**settings))


def _get_special_token_id(pieces: pa.Table, kind: str) -> int:
    ids = pieces["piece_id"].filter(pc.equal(pieces["kind"], kind)).to_pylist()
    if len(ids) != 1:
        raise ValueError(
            f"A vocabulary needs one piece of kind '{kind}', but has {len(ids)}"
        )
    return ids[0]


def _load_json_encoder(content: bytes) -> EncodeFn:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return lambda texts: _to_id_array(
        [model.encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
    )


def _load_sentencepiece_encoder(content: bytes) -> EncodeFn:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: _to_id_array(model.encode(texts.to_pylist(), num_threads=1))


def _to_id_array(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int64()))
