"""Tests for the model training queries, using brute-force optima and held-out accuracy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from labelmill.functions.text import NULL_MARKERS
from labelmill.queries import files, fits
from labelmill.queries.sql_parts import CSV_RECORDS_SQL
from tests import brute_force
from tests.brute_force import ProjectTables, null_to_nan
from tests.comparing import run_sql


def compute_accuracy(rows) -> float:
    return np.mean([row.predicted_label == row.label for row in rows])


def assert_optimal(rows, features, label_ids):
    """Assert that the fitted head in ``rows`` (one row per class, by label ID) is optimal."""
    weight = [row.weights for row in rows]
    bias = [row.bias for row in rows]
    actual_objective = brute_force.objective(features, label_ids, weight, bias, 0.01)
    optimal_head = brute_force.fit_optimal_head(features, label_ids, 0.01)
    min_objective = brute_force.objective(features, label_ids, *optimal_head, 0.01)
    assert [row.row_count for row in rows] == np.bincount(label_ids).tolist()
    assert [row.objective for row in rows] == pytest.approx(
        [actual_objective] * len(rows), rel=1e-9
    )
    assert actual_objective == pytest.approx(min_objective, rel=2e-5)


def test_softmax_head_is_optimal(spark, folder):
    project = ProjectTables(folder)
    rows = sorted(fits.fit_softmax_head(spark, folder).collect())
    assert [row[:2] for row in rows] == list(enumerate(project.class_sizes))
    assert {row.trainable_parameters for row in rows} == {65 * len(rows)}
    assert_optimal(rows, *project.examples("train", project.class_sizes))


def test_head_on_embeddings_is_optimal(spark, folder):
    valid_examples = [
        (row["label"], vector / (np.linalg.norm(vector) or 1))
        for row in ProjectTables(folder).rows("embeddings")
        for vector in [np.array(row["embedding"] or [], np.float64)]
        if row["label"] is not None and len(vector) == 64 and np.isfinite(vector).all()
    ]
    labels, label_ids = np.unique(
        [label for label, _ in valid_examples], return_inverse=True
    )
    rows = sorted(fits.fit_head_on_embeddings(spark, folder).collect())
    assert [row.label for row in rows] == labels.tolist()
    assert_optimal(rows, np.array([vector for _, vector in valid_examples]), label_ids)


def test_weight_decay_tuning_converges_and_flags_lowest_dev_loss(spark, folder):
    project = ProjectTables(folder)
    train, dev = (
        project.examples(name, project.class_sizes) for name in ("train", "dev")
    )
    rows = sorted(fits.tune_weight_decay(spark, folder).collect())
    assert [row[:2] for row in rows] == [(1, 0.001), (2, 0.01), (3, 0.1)]
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.eval_loss)
    ]
    for row in rows:
        weight, bias = brute_force.fit_optimal_head(*train, row.weight_decay)
        min_objective = brute_force.objective(*train, weight, bias, row.weight_decay)
        expected = brute_force.metrics(dev[0] @ weight.T + bias, dev[1])
        assert (row.train_rows, row.dev_rows) == (len(train[1]), len(dev[1]))
        assert row.objective == pytest.approx(min_objective, rel=2e-5)
        assert (row.eval_loss, row.accuracy, row.f1_weighted) == pytest.approx(
            expected, rel=0.02
        )


def test_adapter_metrics_match_returned_weights(spark, folder):
    project = ProjectTables(folder)
    features, label_ids = project.examples("dev", project.class_sizes)
    rows = sorted(fits.train_low_rank_adapter(spark, folder).collect())
    assert [row.epoch for row in rows] == [1, 2, 3]
    for row in rows:
        model = {**row.asDict(), "adapter_rank": 16, "adapter_alpha": 32}
        loss, accuracy, _ = brute_force.metrics(
            brute_force.model_logits(model, features), label_ids
        )
        assert row.class_names == list(project.class_sizes)
        assert row.trainable_parameters == 2048 + 65 * len(row.class_names)
        assert row.dev_rows == len(label_ids)
        assert (row.eval_loss, row.accuracy) == pytest.approx(
            (loss, accuracy), rel=1e-9
        )
        assert any(row.adapter_b)


def test_adapter_meets_accuracy_threshold(spark, supplied_folder):
    epochs_df = fits.train_low_rank_adapter(spark, supplied_folder)
    assert epochs_df.orderBy("eval_loss").first().accuracy > 0.85


def test_training_from_prepared_tokens_returns_epoch_history(spark, folder):
    project = ProjectTables(folder)
    train, dev = (
        [
            ["nan" if r[k] in NULL_MARKERS else r[k] for k in ("label", "text")]
            for r in split
        ]
        for split in map(project.split, ("train", "dev"))
    )
    classes = {label for label, _ in train}
    token_count = sum(len(project.vocabulary.input_ids(text)) for _, text in train)
    counts = (
        len(classes),
        len(train),
        token_count,
        sum(label in classes for label, _ in dev),
    )
    rows = sorted(fits.train_from_prepared_tokens(spark, folder).collect())
    assert [row[:5] for row in rows] == [(epoch, *counts) for epoch in (1, 2, 3)]
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.eval_loss)
    ]
    assert 0 < rows[2].train_loss < rows[0].train_loss
    assert rows[2].accuracy > (0.8 if len(train) >= 2000 else 0.6)


def test_adapter_rank_comparison_matches_standalone_run(spark, odd_folder):
    rank_2, rank_16 = sorted(fits.compare_adapter_ranks(spark, odd_folder).collect())
    standalone = (
        fits.train_low_rank_adapter(spark, odd_folder).orderBy("eval_loss").first()
    )
    assert (rank_16.epoch, rank_16.eval_loss) == pytest.approx(
        (standalone.epoch, standalone.eval_loss)
    )
    assert (
        rank_16.trainable_parameters - rank_2.trainable_parameters == (16 - 2) * 2 * 64
    )
    assert rank_2.is_best == (rank_2.eval_loss <= rank_16.eval_loss) != rank_16.is_best


def test_continued_training_starts_from_saved_head_and_reduces_loss(spark, folder):
    project = ProjectTables(folder)
    saved_model = project.saved_model("release")
    features, label_ids = project.examples("train", saved_model["class_names"])
    rows = sorted(fits.continue_from_saved_model(spark, folder).collect())
    common_fields = (
        len(label_ids),
        project.class_sizes.total() - len(label_ids),
        rows[0].train_loss,
    )
    assert [row[:4] for row in rows] == [(epoch, *common_fields) for epoch in range(4)]
    assert (rows[0].head_weight, rows[0].head_bias) == (
        saved_model["head_weight"],
        saved_model["head_bias"],
    )
    for row in rows:
        logits = brute_force.model_logits({**saved_model, **row.asDict()}, features)
        assert row.train_loss == pytest.approx(
            brute_force.cross_entropy_losses(logits, label_ids).mean(), rel=1e-9
        )
    assert (np.diff([row.train_loss for row in rows]) < 0).all()
    assert rows[3].train_loss < 0.95 * rows[0].train_loss


def test_hashed_classifier_labels_every_dev_row(spark, folder):
    project = ProjectTables(folder)
    dev = project.split("dev")
    classes = project.class_sizes
    rows = sorted(fits.fit_hashed_classifier(spark, folder).collect())
    expected = [(row["row_id"], row["label"], row["label"] in classes) for row in dev]
    assert [row[:3] for row in rows] == expected
    assert all(row.predicted_label in classes for row in rows)
    assert all(1 / len(classes) <= row.confidence <= 1 for row in rows)
    assert compute_accuracy([row for row in rows if row.is_known]) > 0.65
    distinct_predictions = {
        (source["text"], *row[3:]) for source, row in zip(dev, rows)
    }
    assert len(distinct_predictions) == len({source["text"] for source in dev})


def test_numeric_labels_are_returned_as_strings(spark, folder):
    project = ProjectTables(folder)
    quality_by_doc = {row["doc_id"]: row["quality"] for row in project.rows("labels")}

    def build_expected_row(doc_id: int) -> tuple:
        if quality_by_doc.get(doc_id) is None:
            return doc_id, "test", None
        return (
            doc_id,
            "dev" if doc_id % 5 == 3 else "train",
            str(quality_by_doc[doc_id]),
        )

    rows = sorted(fits.train_with_numeric_labels(spark, folder).collect())
    doc_ids = sorted(row["doc_id"] for row in project.rows("documents"))
    assert [row[:3] for row in rows] == list(map(build_expected_row, doc_ids))
    assert {row.predicted_label for row in rows} == {"0", "1"}
    assert compute_accuracy([row for row in rows if row.split_name == "dev"]) > 0.8


def test_numeric_labels_meet_accuracy_threshold_on_larger_dataset(spark, larger_folder):
    rows = (
        fits.train_with_numeric_labels(spark, larger_folder)
        .filter("label IS NOT NULL")
        .collect()
    )
    assert len(rows) >= 3000
    assert compute_accuracy([row for row in rows if row.split_name == "dev"]) >= 0.9


def test_workflow_predicts_dev_and_test_records_from_latest_files(spark, folder):
    latest_records_sql = f"""
        WITH {CSV_RECORDS_SQL}
        FROM file_records WHERE file_id IN (
            SELECT arg_max(file_id, (modified_at, file_id))
            FROM checked_files WHERE status = 'ok' GROUP BY file_path
        ) ORDER BY file_id, record_no
    """
    records = run_sql(latest_records_sql, folder).to_pylist()
    expected = [
        (
            r["file_id"],
            r["record_no"],
            name,
            r["id"],
            null_to_nan(r["label"]) if name == "dev" else None,
        )
        for r in records
        if (name := r["split_name"]) != "train"
    ]
    classes = {
        null_to_nan(record["label"])
        for record in records
        if record["split_name"] == "train"
    }
    rows = sorted(files.train_and_predict_from_files(spark, folder).collect())
    assert [row[:5] for row in rows] == expected
    assert {row.predicted_label for row in rows} <= classes
    assert compute_accuracy([row for row in rows if row.label in classes]) > 0.8


def test_cross_validation_is_stratified_and_predicts_out_of_fold(spark, folder):
    project = ProjectTables(folder)
    rows = sorted(fits.cross_validate_classifier(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (r["row_id"], r["label"]) for r in project.split("train")
    ]
    fold_sizes = defaultdict(lambda: np.zeros(5, int))
    for row in rows:
        fold_sizes[row.label][row.fold] += 1
    assert all(np.ptp(sizes) <= 1 for sizes in fold_sizes.values())
    assert all(
        np.delete(fold_sizes[row.predicted_label], row.fold).any() for row in rows
    )
    assert compute_accuracy(rows) > 0.75


def test_learning_curve_matches_optimal_head_for_each_subset(spark, folder):
    project = ProjectTables(folder)
    rows = sorted(fits.learning_curve_by_class_cap(spark, folder).collect())
    assert [row.class_cap for row in rows] == [20, 200, 2000]
    for row in rows:
        subset = brute_force.stratified_sample(
            project.rows("train_texts"), row.class_cap
        )
        class_names, label_ids = np.unique(
            [record["label"] for record in subset], return_inverse=True
        )
        features = project.features([record["text"] for record in subset])
        weight, bias = brute_force.fit_optimal_head(features, label_ids, 0.01)
        dev_features, dev_label_ids = project.examples("dev", class_names.tolist())
        expected = brute_force.metrics(dev_features @ weight.T + bias, dev_label_ids)
        assert row[1:4] == (len(subset), len(class_names), len(dev_label_ids))
        assert (row.eval_loss, row.accuracy, row.f1_weighted) == pytest.approx(
            expected, rel=0.05
        )


def test_learning_curve_improves_with_more_data(spark, supplied_folder):
    rows = sorted(fits.learning_curve_by_class_cap(spark, supplied_folder).collect())
    assert rows[2].eval_loss < rows[0].eval_loss
    assert rows[2].accuracy > 0.7


@pytest.mark.parametrize(
    "query",
    [
        fits.cross_validate_classifier,
        fits.fit_hashed_classifier,
        fits.fit_head_on_embeddings,
        fits.fit_softmax_head,
        fits.train_low_rank_adapter,
        fits.train_from_prepared_tokens,
        fits.tune_weight_decay,
    ],
)
def test_fewer_than_two_classes_are_rejected(spark, empty_folder, query):
    with pytest.raises(ValueError, match="at least two classes"):
        query(spark, empty_folder)


def test_continued_training_requires_examples_of_saved_classes(spark, empty_folder):
    with pytest.raises(ValueError, match="no examples"):
        fits.continue_from_saved_model(spark, empty_folder)
