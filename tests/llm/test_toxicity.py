"""Tests for the toxicity factorization machine, its hashed terms and its held-out accuracy."""

from __future__ import annotations

import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from labelmill.cluster import create_local_dataframe
from labelmill.llm import queries
from labelmill.llm.factorization import FactorizationMachine
from labelmill.llm.toxicity import ToxicityModel, hashed_terms
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_documents,
    stored,
)


def make_paired_texts(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate synthetic labelled texts where each animal word is toxic with only one team word."""
    rng = np.random.default_rng(seed)
    filler_words = [f"f{i}" for i in range(100)]
    return [
        (
            " ".join(
                [
                    *rng.choice(filler_words, 8),
                    ["rats", "pigs"][a],
                    ["blues", "reds"][b],
                ]
            ),
            a == b,
        )
        for a, b in rng.integers(2, size=(count, 2)).tolist()
    ]


def make_labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def paired_model(spark):
    texts, labels = zip(*make_paired_texts(500, 1))
    docs_df = make_documents(spark, [*enumerate(texts, 100), *EDGE_CASE_ROWS])
    label_rows = [
        *enumerate(map(int, labels), 100),
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (9, 1),
    ]
    return ToxicityModel.fit(docs_df, make_labels(spark, label_rows))


def test_logits_and_gradients_match_reference_implementation():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 5, (5, 3))))
    rows = [[0, 2, 3], [], [1], [0, 1, 2, 4]]
    labels = np.array([1, 0, 0, 1])

    def compute_logits():
        bias = fm.bias[0]
        weights = fm.weights
        v = fm.factors
        interactions = [
            sum(v[i] @ v[j] for i, j in combinations(row, 2)) for row in rows
        ]
        return np.array(
            [
                bias + weights[r].sum() + p / max(len(r), 1)
                for r, p in zip(rows, interactions)
            ]
        )

    def compute_loss():
        return np.mean(np.logaddexp(0, compute_logits()) - labels * compute_logits())

    assert fm.probabilities(pa.array(rows)) == pytest.approx(
        1 / (1 + np.exp(-compute_logits()))
    )
    gradients = fm.gradients(
        np.array([np.isin(range(5), row) for row in rows]) * 1.0, labels
    )
    for parameter, gradient in zip((fm.bias, fm.weights, fm.factors), gradients):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_terms_ignore_case_and_punctuation_and_share_stems():
    texts = ["Über, über!", "über", "walking", "walked", "walk", "...", ""]
    terms = [set(row) for row in hashed_terms(pa.array(texts)).to_pylist()]
    assert terms[0] == terms[1] and len(terms[0]) == 1
    assert len(terms[2] & terms[3]) == 1 and not terms[2] & terms[4]
    assert terms[5] == terms[6] == set()


def test_learns_pairwise_interactions_that_linear_weights_cannot_express(
    spark, paired_model
):
    texts, labels = zip(*make_paired_texts(300, 2))
    docs_df = make_documents(spark, enumerate(texts))

    def compute_accuracy(model):
        rows = model.score(docs_df).collect()
        return np.mean([(row.score > 0.5) == labels[row.doc_id] for row in rows])

    linear_fm = replace(paired_model.machine, factors=0 * paired_model.machine.factors)
    assert compute_accuracy(paired_model) > 0.97
    assert compute_accuracy(replace(paired_model, machine=linear_fm)) < 0.7


def test_edge_case_rows_are_scored_and_filtered(spark, paired_model):
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (20, f"rats {LONG_TEXT} blues")])
    rows = paired_model.score(docs_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and rows[-1].predicted == 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert rows[0].score == rows[1].score == rows[2].score
    non_toxic_rows = assert_rows_preserved(paired_model.drop_toxic(docs_df), docs_df)
    assert non_toxic_rows == [row[:2] for row in rows if not row.predicted]


def test_model_fitted_without_labels_returns_neutral_scores(spark, odd_docs, no_docs):
    model = ToxicityModel.fit(no_docs, make_labels(spark, []))
    assert {row.score for row in model.score(odd_docs).collect()} == {0.5}
    assert model.score(no_docs).isEmpty()


def test_classifies_held_out_documents_accurately(spark, larger_folder):
    true_labels = dict(stored(larger_folder, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, larger_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    predictions_by_label = [
        [row.predicted for row in held_out if true_labels.get(row.doc_id) == k]
        for k in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.88
    )
