"""Tests for the segmentation lattice and the language ID and scoring models built on it."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.llm import queries
from labelmill.llm.language_id import LanguageIdentifier
from labelmill.llm.lattice import Vocabulary
from labelmill.llm.lm_scoring import LatticeModel, collect_frequent_words
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, PROSE, make_documents, stored, split_words

SMALL_VOCABULARY = Vocabulary(
    {"▁": -2, "▁a": -1, "a": -1, "b": -2, "ab": -1, "bab": -3, "aaaa": -2, "é": -4}
)
WORDS = st.lists(st.text("abéz", min_size=1, max_size=7), min_size=1, max_size=5)


@cache
def segmentations(content: bytes) -> list[tuple[int, ...]]:
    if not content:
        return [()]
    return [
        (piece_id, *rest)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)
        if content.startswith(piece)
        for rest in segmentations(content[len(piece) :])
    ]


def word_count_scores(train_texts: list[str | None], rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def score_text(text: str | None) -> tuple[int, int, float]:
        frequencies = np.array([counts[token] for token in [*split_words(text), None]])
        return (
            len(frequencies),
            int(np.sum(frequencies > 0)),
            float(np.log10((frequencies + 0.1) / total).sum()),
        )

    return [(row[0], *score_text(row[1])) for row in rows]


@settings(deadline=None)
@given(WORDS)
def test_scores_and_expected_counts_match_brute_force_enumeration(words):
    log_probs = SMALL_VOCABULARY.log_probabilities
    counts = np.arange(1, len(words) + 1)
    scores = []
    expected_counts = np.zeros(len(log_probs))
    for word, count in zip(words, counts):
        paths = segmentations(f" {word}".encode())
        path_probs = np.exp([log_probs[list(path)].sum() for path in paths])
        scores.append([math.log(path_probs.sum()), math.log((path_probs**2).sum())])
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, list(path), count * prob / path_probs.sum())
    stacked_log_probs = np.column_stack([log_probs, 2 * log_probs])
    assert np.allclose(
        SMALL_VOCABULARY.word_scores(pa.array(words), stacked_log_probs), scores
    )
    assert np.allclose(
        SMALL_VOCABULARY.expected_uses(pa.array(words), counts, log_probs),
        expected_counts,
    )


def test_long_word_does_not_underflow():
    words = pa.array(["a" * 2000, "a" * 4000])
    short_score, long_score = SMALL_VOCABULARY.word_scores(
        words, SMALL_VOCABULARY.log_probabilities[:, None]
    )
    assert short_score < -1000 and long_score == pytest.approx(
        2 * short_score, rel=0.01
    )


def test_language_id_handles_edge_case_rows(odd_docs, no_docs, vocabulary):
    model = LanguageIdentifier.fit(odd_docs, vocabulary, iterations=1)
    rows = model.identify(odd_docs).collect()
    assert [row[:4] for row in rows] == EDGE_CASE_ROWS and model.languages == [
        "de",
        "en",
    ]
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert model.identify(no_docs).isEmpty()


def test_language_is_undetermined_without_training_data(odd_docs, no_docs):
    rows = (
        LanguageIdentifier.fit(no_docs, SMALL_VOCABULARY, iterations=1)
        .identify(odd_docs)
        .collect()
    )
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0)}


def test_language_id_accuracy_on_held_out_split(spark, supplied_folder):
    labels = dict(stored(supplied_folder, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, supplied_folder).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


@pytest.mark.parametrize("frequent_words", [0, 3, 100])
def test_word_counts_are_exact_for_any_frequent_word_limit(
    spark, odd_docs, frequent_words
):
    train_texts = [PROSE, "the dog w1 w1 w4 Über", None]
    model = LatticeModel.fit(
        make_documents(spark, enumerate(train_texts)), SMALL_VOCABULARY, iterations=0
    )
    scored_df = model.score(odd_docs, frequent_words).drop("score", "perplexity")
    assert_same_rows(scored_df, word_count_scores(train_texts, EDGE_CASE_ROWS))


def test_texts_with_same_id_are_scored_separately_despite_hash_collision(spark):
    texts_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        F.collect_list("text").alias("texts")
    )
    seen, unseen = by_hash_df.filter("size(texts) = 2").first().texts
    model = LatticeModel.fit(
        make_documents(spark, [(1, seen)]), SMALL_VOCABULARY, iterations=0
    )
    rows = [(None, seen), (None, unseen)]
    scored_df = model.score(make_documents(spark, rows), frequent_words=0).drop(
        "score", "perplexity"
    )
    assert_same_rows(scored_df, word_count_scores([seen], rows))


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, ""), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_frequent_words_are_bounded_in_number_and_length(spark, limit, expected):
    counts = [("a", 2**62), ("x" * 5000, 900), ("b", 7), ("c", 7), ("d", 1)]
    actual = collect_frequent_words(
        create_local_dataframe(spark, counts, "word string, count bigint"), limit
    )
    assert sorted(actual["word"].to_pylist()) == list(expected)


def test_scoring_falls_back_to_vocabulary_without_training_data(spark, no_docs):
    model = LatticeModel.fit(no_docs, SMALL_VOCABULARY)
    marginal = sum(
        np.exp(SMALL_VOCABULARY.log_probabilities[list(p)].sum())
        for p in segmentations(b" abab")
    )
    scored_df = model.score(
        make_documents(spark, [(1, "ABab\nabab"), (2, None)])
    ).select("doc_id", "score")
    assert_same_rows(
        scored_df, [(1, math.log10(marginal**2 / 8)), (2, math.log10(1 / 2))]
    )
    assert model.score(no_docs).isEmpty()


def test_unseen_text_scores_higher_than_shuffled_characters(
    spark, supplied_folder, vocabulary
):
    texts = [
        text
        for text, in stored(supplied_folder, "documents", "text")
        if len(text) > 500
    ]
    model = LatticeModel.fit(make_documents(spark, enumerate(texts[:40])), vocabulary)
    shuffled_texts = [
        "".join(random.Random(1).sample(text, len(text))) for text in texts[40:50]
    ]
    rows = sorted(
        model.score(
            make_documents(spark, enumerate(texts[40:50] + shuffled_texts))
        ).collect()
    )
    assert all(
        original.score > shuffled.score for original, shuffled in zip(rows, rows[10:])
    )


def test_query_excludes_held_out_split_from_training_counts(spark, supplied_folder):
    docs = stored(supplied_folder, "documents", "doc_id", "text")
    train_docs = {
        doc_id: text for doc_id, text in docs if zlib.crc32(b"%d" % doc_id) % 10
    }
    rows = queries.language_model_scores(spark, supplied_folder).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert_same_rows(actual, word_count_scores(list(train_docs.values()), docs))
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(
        row.held_out != (row.doc_id in train_docs) and -math.inf < row.score < 0
        for row in rows
    )
