"""Round-trip tests for tokenization, sequence packing and sequence assembly."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labelmill.cluster import create_local_dataframe
from labelmill.llm import queries
from labelmill.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from labelmill.llm.recipe import TRAINING_TOKENIZER_FILE, resolve_tokenizer_path
from labelmill.llm.token_pieces import tokenize_and_chunk
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    stored,
    with_colliding_columns,
)

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def encode_texts(
    texts: list[str | None], tokenizer_file: str = TRAINING_TOKENIZER_FILE
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def check_sequence_lengths(pieces: list, max_length: int) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return each sequence's length."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= max_length
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)))
def test_histogram_packing_matches_naive_greedy_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 32:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = list(shortest_pack_first(histogram, 32).elements())
    assert sorted(map(sum, patterns)) == sorted(pack_lengths)
    assert Counter(length for pattern in patterns for length in pattern) == histogram


def test_pattern_count_is_bounded_for_large_histogram_counts():
    patterns = shortest_pack_first(
        {length: 10**10 + length for length in range(1, 2049)}, 2048
    )
    assert len(patterns) <= 3 * 2048
    total_tokens = sum(sum(pattern) * count for pattern, count in patterns.items())
    assert total_tokens > 0.999 * 2048 * patterns.total()


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_for_any_whitespace(spark, name):
    rng = random.Random(0)
    fragments = [*"   \n\t\r\x1c\x85\u00a0\u2003\u3000.!1é梦😀"]
    fragments += ["'s", "'", "ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    pieces = tokenize_and_chunk(
        make_documents(spark, enumerate(texts)), resolve_tokenizer_path(name), 2048, 1
    ).collect()
    assert [piece.token_ids for piece in sorted(pieces)] == encode_texts(texts, name)


def test_edge_case_rows_round_trip_through_assembled_sequences(odd_docs):
    packed_df = pack_pieces(
        tokenize_and_chunk(
            odd_docs, resolve_tokenizer_path(TRAINING_TOKENIZER_FILE), 50, 1
        ),
        50,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 50, 70_000).collect()
    }
    assert len(check_sequence_lengths(pieces, 50)) == len(sequences)
    actual = Counter(
        (
            p.doc_id,
            p.start,
            sequences[p.sequence_id].token_ids[4 * p.offset :][: 4 * p.length],
        )
        for p in pieces
    )
    assert actual == Counter(
        (row[0], start // 4, ids[start : start + 200])
        for row, ids in zip(
            EDGE_CASE_ROWS, encode_texts([row[1] for row in EDGE_CASE_ROWS])
        )
        for start in range(0, len(ids), 200)
    )
    for row in sequences.values():
        padding = np.frombuffer(row.token_ids, "<u4")[sum(row.lengths) :]
        assert padding.tolist() == [70_000] * (50 - row.n_tokens)


def test_skewed_lengths_pack_efficiently_and_independently_of_partitioning(spark):
    pieces_df = with_colliding_columns(spark.range(3000).toDF("doc_id")).drop(
        "start", "length"
    )
    pieces_df = pieces_df.selectExpr(
        "*", "0L AS start", "if(doc_id % 3 > 0, 100, doc_id % 40 + 1) AS length"
    )
    packed_rows = pack_pieces(pieces_df, 512).collect()
    assert np.mean(check_sequence_lengths(packed_rows, 512)) > 0.97 * 512
    assert {(row.rank, row.slot, row.slice) for row in packed_rows} == {("mine",) * 3}
    assert sorted(packed_rows) == sorted(
        pack_pieces(pieces_df.repartition(7), 512).collect()
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_local_dataframe(spark, [(1, 0, length)], PIECES_SCHEMA), 8)


def test_empty_input_produces_no_sequences(no_docs):
    packed_df = pack_pieces(
        tokenize_and_chunk(
            no_docs, resolve_tokenizer_path(TRAINING_TOKENIZER_FILE), 8, 1
        ),
        8,
    )
    assert assemble_sequences(packed_df, 8, 0).isEmpty()


def test_query_packs_every_token_once_with_little_padding(spark, supplied_folder):
    doc_ids, texts = zip(*stored(supplied_folder, "documents", "doc_id", "text"))
    pieces = queries.packed_pieces(spark, supplied_folder).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (doc_id, start // 4, len(chunk) // 4, zlib.crc32(chunk), len(ids) // 4)
        for doc_id, ids in zip(doc_ids, encode_texts(texts))
        for start in range(0, len(ids), 8192)
        for chunk in [ids[start : start + 8192]]
    )
    assert np.mean(check_sequence_lengths(pieces, 2048)) > 0.99 * 2048
