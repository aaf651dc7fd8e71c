"""Tests that approximate queries stay within their error bounds of the brute-force results."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from labelmill.operators.evaluation import estimate_accuracy
from labelmill.operators.run_comparisons import bootstrap_intervals
from labelmill.queries import corpus, logs, quality
from labelmill.sources.tables import SPLITS, Tables
from tests import brute_force
from tests.brute_force import ProjectTables
from tests.comparing import assert_same_rows


def test_token_length_quantiles(spark, folder):
    project = ProjectTables(folder)
    lengths = {
        name: [
            len(project.vocabulary.token_ids(r["text"])) + 2
            for r in project.rows(table)
        ]
        for name, table in ((name, f"{name}_texts") for name in SPLITS)
    }
    rows = corpus.token_length_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(product(SPLITS, (50, 90, 95, 99)))
    for row in rows:
        assert row.row_count == len(lengths[row.split_name])
        assert brute_force.is_quantile(
            row.token_length, lengths[row.split_name], row.percent
        )


def test_distinct_words(spark, folder):
    texts = {name: ProjectTables(folder).rows(f"{name}_texts") for name in SPLITS}
    words = {
        n: [w for row in texts[n] for w in brute_force.split_words(row["text"])]
        for n in SPLITS
    }
    words["all"] = [word for name in SPLITS for word in words[name]]
    rows = corpus.distinct_words_estimate(spark, folder).collect()
    assert sorted(row.split_name for row in rows) == sorted(words)
    for row in rows:
        assert row.word_count == len(words[row.split_name])
        assert row.distinct_words == pytest.approx(
            len(set(words[row.split_name])), rel=0.03
        )


def test_loss_quantiles(spark, folder):
    eval_log = ProjectTables(folder).gradable_log()
    rows = logs.loss_quantiles(spark, folder).collect()
    assert sorted((row[:2], row.percent) for row in rows) == sorted(
        product(eval_log, (50, 90, 99))
    )
    for row in rows:
        records = eval_log[row.run_id, row.epoch]
        losses = brute_force.cross_entropy_losses(
            *zip(*[(r["logits"], r["label_index"]) for r in records])
        )
        assert row.row_count == len(losses)
        assert brute_force.is_quantile(row.loss, losses, row.percent)


def test_confidence_intervals_match_row_level_bootstrap(spark, folder):
    eval_log = ProjectTables(folder).gradable_log()
    rng = np.random.default_rng(0)
    rows = logs.metric_confidence_intervals(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(eval_log)
    for row in rows:
        pairs = np.array(
            [(r["label_index"], np.argmax(r["logits"])) for r in eval_log[row[:2]]]
        )
        exact = brute_force.accuracy_and_f1(*pairs.T)
        assert (row.row_count, row.accuracy, row.f1_weighted) == pytest.approx(
            (len(pairs), *exact)
        )
        assert 0 <= row.accuracy_low <= row.accuracy_high <= 1
        assert 0 <= row.f1_low <= row.f1_high <= 1
        if len(pairs) >= 100:
            resamples = rng.choice(pairs, (1000, len(pairs)))
            scores = [
                brute_force.accuracy_and_f1(*resample.T.tolist())
                for resample in resamples
            ]
            bounds = row.accuracy_low, row.f1_low, row.accuracy_high, row.f1_high
            expected = np.percentile(scores, [2.5, 97.5], axis=0).ravel()
            assert bounds == pytest.approx(expected, abs=0.3 / math.sqrt(len(pairs)))


def test_bootstrap_intervals_are_independent_of_row_order(odd_tables):
    logits_df = odd_tables.read("eval_logits")
    expected = bootstrap_intervals(logits_df).collect()
    assert sorted(bootstrap_intervals(logits_df.repartition(7)).collect()) == sorted(
        expected
    )


def compute_exact_accuracy(folder: str) -> tuple[int, float]:
    project = ProjectTables(folder)
    model = project.saved_model("release")
    features, label_ids = project.examples("dev", model["class_names"])
    return (
        len(label_ids),
        brute_force.metrics(brute_force.model_logits(model, features), label_ids)[1],
    )


def test_accuracy_estimate_is_exact_when_all_rows_are_sampled(spark, folder):
    row_count, accuracy = compute_exact_accuracy(folder)
    estimate_df = quality.sampled_accuracy_estimate(spark, folder)
    assert_same_rows(estimate_df, [("release", row_count, row_count, accuracy)])


def test_accuracy_estimate_from_partial_sample(spark, supplied_folder):
    tables, (row_count, accuracy) = Tables(
        spark, supplied_folder
    ), compute_exact_accuracy(supplied_folder)
    model = tables.model()
    estimate = estimate_accuracy(tables.read("dev_texts"), model, per_class=40).first()
    assert (estimate.dev_rows, estimate.sampled_rows) == (
        row_count,
        40 * len(model.class_names),
    )
    assert estimate.accuracy_estimate == pytest.approx(accuracy, abs=0.06)


def test_estimates_on_empty_input(spark, empty_folder):
    zero_counts = [(name, 0, 0) for name in (*SPLITS, "all")]
    assert_same_rows(corpus.distinct_words_estimate(spark, empty_folder), zero_counts)
    estimate_df = quality.sampled_accuracy_estimate(spark, empty_folder)
    assert_same_rows(estimate_df, [("release", 0, 0, None)])
    assert corpus.token_length_quantiles(spark, empty_folder).isEmpty()
    assert logs.loss_quantiles(spark, empty_folder).isEmpty()
    assert logs.metric_confidence_intervals(spark, empty_folder).isEmpty()
