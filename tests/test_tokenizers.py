"""Tests for tokenizers and batch padding."""

from __future__ import annotations

import io
import zlib
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.models.subwords import SubwordSegmenter
from labelmill.models.tokenizers import (
    FileTokenizer,
    Markers,
    PieceTokenizer,
    WordHashTokenizer,
)
from labelmill.operators.tokenizing import (
    count_tokens,
    pad_to_batch,
    tokenize,
    with_input_ids,
)
from tests.brute_force import ProjectTables, ReferenceTokenizer
from tests.made_up_project import EDGE_CASE_TEXTS, generate_text

UNKNOWN_ID = -9
SPECIAL_TOKENS = Markers(start=1, end=2, pad=0)
SAMPLE_TEXTS = [generate_text(Random(seed), "human") for seed in range(50)]


def build_piece_rows(scores: dict[str, float]) -> list[dict]:
    return [
        {"piece_id": i, "piece": piece, "kind": "normal", "score": score}
        for i, (piece, score) in enumerate(scores.items())
    ]


def build_segmenter(scores: dict[str, float]) -> SubwordSegmenter:
    return SubwordSegmenter(pa.Table.from_pylist(build_piece_rows(scores)), UNKNOWN_ID)


def collect_column(df, column_name: str) -> list:
    return df.toArrow()[column_name].to_pylist()


def test_segmenter_maximizes_score_and_breaks_ties_by_longest_last_piece():
    scores = {"▁": -1.0, "a": -1.0, "aa": -1.0, "b": -1.0, "ab": -5.0}
    (ids,) = build_segmenter(scores)(pa.array(["aaa ab"])).to_pylist()
    assert [list(scores)[i] for i in ids] == ["▁", "a", "aa", "▁", "a", "b"]


@pytest.mark.parametrize("max_length", [2, 5, 512, 20_000])
def test_early_truncation_matches_truncating_full_tokenization(spark, max_length):
    special_pieces = [
        {"piece_id": 10 + i, "piece": f"<{kind}>", "kind": kind, "score": 0.0}
        for i, kind in enumerate(["start", "end", "pad", "unknown"])
    ]
    normal_pieces = build_piece_rows({"▁": -1.0, "a": -1.0, "▁a": -1.0})
    tokenizer = PieceTokenizer(pa.Table.from_pylist(normal_pieces + special_pieces))
    texts = [
        None,
        "",
        " " * 3_000,
        "a " * 30_000,
        "\r\n\ta?\u00a0🙂  " * 900,
        "a" * 2_000,
    ]
    df = create_local_dataframe(spark, zip(texts), "text string")
    ids_df = df.select(
        tokenizer.token_ids(df.text), tokenizer.input_ids(df.text, max_length)
    )
    assert all(
        input_ids == [10, *token_ids[: max_length - 2], 11]
        for token_ids, input_ids in ids_df.collect()
    )


def test_consecutive_unknown_characters_collapse_to_one_id():
    ids = build_segmenter({"▁": -1.0, "a": -1.0})(pa.array(["?!a?? ?"])).to_pylist()
    assert ids == [[0, UNKNOWN_ID, 1, UNKNOWN_ID, 0, UNKNOWN_ID]]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("▁ab🙂 ", min_size=1, max_size=4), st.floats(-9, 1), min_size=1
    ),
    st.lists(st.lists(st.text("▁aabb🙂? \t\r\n"), min_size=1, max_size=4), max_size=4),
    st.sampled_from(["", "▁ab"]),
)
def test_segmenter_matches_reference_for_any_vocabulary_and_batches(
    scores, batches, base_chars
):
    scores = dict.fromkeys(base_chars, -1.0) | scores
    unknown_piece = {"piece_id": UNKNOWN_ID, "kind": "unknown"}
    segmenter = build_segmenter(scores)
    reference = ReferenceTokenizer([*build_piece_rows(scores), unknown_piece])
    for texts in batches:
        assert segmenter(pa.array(texts)).to_pylist() == list(
            map(reference.token_ids, texts)
        )


def test_segmenter_matches_hugging_face_unigram_model(supplied_folder):
    project = ProjectTables(supplied_folder)
    scores = {piece: row["score"] for piece, row in project.vocabulary.normal.items()}
    model = tokenizers.models.Unigram([*scores.items(), (" ", 0.0)], len(scores), False)
    words = sorted(
        {word for row in project.split("train") for word in row["text"].split()}
    )
    ids = [*range(len(scores)), UNKNOWN_ID]
    expected = [
        [ids[token.id] for token in model.tokenize(f"▁{word}")] for word in words
    ]
    assert build_segmenter(scores)(pa.array(words)).to_pylist() == expected


@pytest.mark.parametrize("max_length", [2, 3, 512])
def test_input_ids_keep_special_tokens_at_any_max_length(
    spark, odd_tables, odd_folder, max_length
):
    texts_df = create_local_dataframe(spark, zip(EDGE_CASE_TEXTS), "text string")
    actual = collect_column(
        with_input_ids(texts_df, odd_tables.tokenizer, max_length), "input_ids"
    )
    assert actual == [
        ProjectTables(odd_folder).vocabulary.input_ids(t, max_length)
        for t in EDGE_CASE_TEXTS
    ]


def test_piece_tokenizer_rejects_vocabulary_without_special_tokens():
    with pytest.raises(ValueError, match="one piece of kind 'start'"):
        PieceTokenizer(pa.Table.from_pylist(build_piece_rows({"a": -1.0})))


def test_word_hash_tokenizer_ids_and_counts(spark):
    texts_df = create_local_dataframe(spark, [("été\nété",), ("",)], "text string")
    assert collect_column(tokenize(texts_df, WordHashTokenizer()), "token_ids") == [
        [30372, 30372],
        [],
    ]
    assert collect_column(
        count_tokens(texts_df, WordHashTokenizer()), "token_count"
    ) == [2, 0]
    crc32_ids = collect_column(
        tokenize(texts_df, WordHashTokenizer(100, "crc32")), "token_ids"
    )
    assert crc32_ids == [[3 + zlib.crc32("été".encode()) % 100] * 2, []]


def test_file_tokenizer_matches_sentencepiece_ids(spark):
    model_buffer = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(SAMPLE_TEXTS),
        model_writer=model_buffer,
        vocab_size=40,
        minloglevel=2,
    )
    model = sentencepiece.SentencePieceProcessor(model_proto=model_buffer.getvalue())
    texts_df = create_local_dataframe(
        spark, zip([*SAMPLE_TEXTS, "", None]), "text string"
    )
    actual = collect_column(
        tokenize(texts_df, FileTokenizer(model_buffer.getvalue(), SPECIAL_TOKENS)),
        "token_ids",
    )
    assert actual == model.encode([*SAMPLE_TEXTS, "", "nan"])


def test_file_tokenizer_ignores_saved_truncation_and_padding(spark):
    model = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 3, "a": 4, "b": 5}, "?")
    )
    model.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    model.enable_truncation(2)
    model.enable_padding(length=9)
    texts_df = create_local_dataframe(spark, [("a b c a",)], "text string")
    tokenized_df = with_input_ids(
        texts_df, FileTokenizer(model.to_str().encode(), SPECIAL_TOKENS), 5
    )
    assert collect_column(tokenized_df, "input_ids") == [[1, 4, 5, 3, 2]]


def test_pad_to_batch_keeps_batches_consecutive_across_partitions(spark):
    num_rows, batch_size = 30_000, 7
    ids = F.array_repeat(F.lit(9), (F.col("id") * F.col("id") % 23).cast("int") + 1)
    df = spark.range(num_rows).select(
        (F.col("id") ** 2).alias("row_id"), ids.alias("input_ids")
    )
    padded_df = pad_to_batch(
        df.repartition(5), pad_id=0, batch_size=batch_size
    ).orderBy("row_id")
    actual = padded_df.select("row_position", "batch_id", F.size("input_ids")).collect()
    lengths = [i * i % 23 + 1 for i in range(num_rows)]
    padded_lengths = [
        max(lengths[start : start + batch_size])
        for start in range(0, num_rows, batch_size)
    ]
    assert actual == [
        (i, i // batch_size, padded_lengths[i // batch_size]) for i in range(num_rows)
    ]
