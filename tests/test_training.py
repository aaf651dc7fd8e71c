"""Tests for model training, checkpointing and resuming runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from labelmill.cluster import create_local_dataframe
from labelmill.models.heads import Head
from labelmill.models.tokenizers import WordHashTokenizer
from labelmill.operators.evaluation import evaluate_on_features
from labelmill.operators.labels import class_sizes
from labelmill.plans.checkpoints import RunFolders
from labelmill.plans.prepare import store_features
from labelmill.plans.reports import report_unknown_labels
from labelmill.plans.train import train_classifier
from labelmill.settings import HashedSettings, TrainingSettings
from labelmill.sources import files
from labelmill.sources.model_store import MANIFEST, WEIGHTS_FILE, load_weights
from labelmill.sources.tables import Tables
from labelmill.training.adapter import adapter_gradients, adapter_trainer
from labelmill.training.blocks import MAX_COLLECTED_NUMBERS, ExampleBlocks
from labelmill.training.hashed_head import fit_hashed_classifier
from labelmill.training.softmax_head import fit_classifier
from tests import brute_force
from tests.comparing import assert_same_rows


def assert_gradients(
    loss_fn: Callable[[], float], params: Sequence[np.ndarray], gradients
) -> None:
    """Check each gradient against a central difference of ``loss_fn`` in a random direction."""
    rng = np.random.default_rng(1)
    for param, gradient in zip(params, gradients, strict=True):
        delta = 1e-6 * rng.normal(size=param.shape)
        param += delta
        loss_plus = loss_fn()
        param -= 2 * delta
        assert (loss_plus - loss_fn()) / 2 == pytest.approx(
            np.vdot(gradient, delta), rel=1e-4
        )
        param += delta


def test_adapter_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    classes = np.array([0, 2, 2, 1])
    a, b, weight, bias = params = [
        rng.normal(size=shape) for shape in ((2, 5), (5, 2), (3, 5), 3)
    ]
    features, dropout_features = rng.normal(size=(2, 4, 5))

    def compute_loss() -> float:
        logits = (features + 1.5 * dropout_features @ a.T @ b.T) @ weight.T + bias
        return brute_force.cross_entropy_losses(logits, classes).mean()

    actual_loss, gradients = adapter_gradients(
        params, features, dropout_features, classes, 1.5
    )
    assert actual_loss == pytest.approx(compute_loss())
    assert_gradients(compute_loss, params, gradients)


def test_total_sums_arrays_too_large_to_collect_from_every_task(spark):
    width = MAX_COLLECTED_NUMBERS // 2
    with ExampleBlocks.in_place(spark.range(500)) as blocks:
        count, vector_sum = blocks.total(
            lambda block: [len(block), len(block) * np.arange(width)], [(), (width,)]
        )
    assert count == 500
    assert np.array_equal(vector_sum, 500 * np.arange(width))


def test_multi_shard_dev_loss_is_close_to_single_shard(spark, larger_folder, tmp_path):
    tables = Tables(spark, larger_folder)
    splits = [
        store_features(
            tables.read_spread(f"{name}_texts"), tables.backbone, f"{tmp_path}/{name}"
        )
        for name in ("train", "dev")
    ]
    multi_shard_run, single_shard_run = (
        train_classifier(
            *splits, tables.backbone, RunFolders.under(str(tmp_path)), settings
        )
        for settings in (TrainingSettings(), TrainingSettings(rows_per_shard=10**9))
    )
    assert multi_shard_run.train_rows > 10 * TrainingSettings().rows_per_shard
    assert min(get_eval_losses(multi_shard_run)) < 1.08 * min(
        get_eval_losses(single_shard_run)
    )


def test_hashed_classifier_converges_or_raises(odd_tables):
    train_df = odd_tables.read("train_texts")
    tokenizer = odd_tables.tokenizer

    def fit_weights(**overrides) -> np.ndarray:
        settings = HashedSettings(buckets=64, **overrides)
        return fit_hashed_classifier(
            train_df, tokenizer, list(class_sizes(train_df)), settings
        ).head.weight

    optimum = fit_weights(tolerance=1e-9)
    assert np.linalg.norm(fit_weights() - optimum) < 0.02 * np.linalg.norm(optimum)
    with pytest.raises(FloatingPointError, match="did not converge in 3 passes"):
        fit_weights(max_passes=3)


@pytest.fixture(scope="module")
def awkward_examples(spark):
    """Return label-sorted examples with large-scale, small-scale, constant and collinear features."""
    rng = np.random.default_rng(0)
    classes = np.repeat([0, 1, 2], [9_000, 2_990, 10])
    x, y = rng.normal(size=(2, len(classes))) + 3 * (classes == 1)
    features = np.column_stack([1e3 * x + 1e4, 1e-2 * y, np.full(len(classes), 5.0), x])
    rows = zip(range(len(classes)), map(str, classes), features.tolist())
    df = create_local_dataframe(
        spark, rows, "row_id int, label string, features array<double>"
    )
    return df, features, classes


def test_multi_shard_adapter_learns_from_ill_conditioned_features(awkward_examples):
    df = awkward_examples[0]
    class_counts = {"0": 9_000, "1": 2_990, "2": 10}
    with adapter_trainer(df, class_counts, 4, TrainingSettings(epochs=1)) as trainer:
        head, _ = trainer.run_epoch(trainer.initial(), 1)
    assert evaluate_on_features(df, head).accuracy > 0.97


def test_softmax_head_reaches_optimum_on_ill_conditioned_features(awkward_examples):
    df, features, classes = awkward_examples
    centred_features = features - features.mean(axis=0)
    optimum = brute_force.fit_optimal_head(centred_features, classes, 0.01)
    min_objective = brute_force.objective(centred_features, classes, *optimum, 0.01)
    assert fit_classifier(df, "012", 4).objective == pytest.approx(
        min_objective, rel=1e-4
    )


@pytest.fixture
def job(odd_tables):
    splits = odd_tables.read("train_texts"), odd_tables.read("dev_texts")
    return partial(train_classifier, *splits, odd_tables.backbone)


def get_eval_losses(run) -> list[float]:
    return [checkpoint.evaluation.eval_loss for checkpoint in run.checkpoints]


def test_resumed_run_matches_uninterrupted_run(spark, job, tmp_path):
    baseline_run = job(RunFolders.under(f"{tmp_path}/a"))
    paths = RunFolders.under(f"{tmp_path}/b")
    assert len(job(paths, resume=True, stop_after_epoch=2).checkpoints) == 2
    assert not Path(paths.best_model).exists()
    # Write a truncated weights file to simulate a crash while saving the epoch 3 checkpoint.
    files.write_bytes(spark, f"{paths.checkpoint(3)}/{WEIGHTS_FILE}", b"PAR1")
    manifest_paths = sorted(Path(paths.checkpoints).glob(f"epoch-[12]/*/{MANIFEST}"))
    original_mtimes = [path.stat().st_mtime_ns for path in manifest_paths]

    resumed_run = job(paths, resume=True)
    assert get_eval_losses(resumed_run) == pytest.approx(
        get_eval_losses(baseline_run), rel=1e-9
    )
    assert [path.stat().st_mtime_ns for path in manifest_paths] == original_mtimes
    assert len(list(Path(paths.checkpoints).glob(f"epoch-*/*/{MANIFEST}"))) == 3
    assert dict(resumed_run.unseen_dev_labels.read().collect()) == {
        "HUMAN": 1,
        "unseen": 1,
    }
    assert_same_rows(resumed_run.history.read(), baseline_run.history.read().collect())
    _, metadata = load_weights(spark, paths.best_model)
    assert metadata["dev"]["eval_loss"] == min(get_eval_losses(resumed_run))
    with pytest.raises(ValueError, match="other data or settings"):
        job(paths, TrainingSettings(seed=1), resume=True)


def test_resume_rejects_changed_data_or_backbone(odd_tables, tmp_path):
    train_df = odd_tables.read("train_texts")
    dev_df = odd_tables.read("dev_texts")
    backbone = odd_tables.backbone
    common_args = (RunFolders.under(str(tmp_path)), TrainingSettings(1))
    train_classifier(train_df, dev_df, backbone, *common_args)
    train_classifier(
        train_df.repartition(3), dev_df, backbone, *common_args, resume=True
    )
    scaled_encoder = odd_tables.encoder.projected(2 * np.eye(64))
    changed_inputs = {
        "train": (train_df.withColumn("text", train_df.label), dev_df, backbone),
        "dev": (train_df, dev_df.limit(50), backbone),
        "encoder": (train_df, dev_df, replace(backbone, featurizer=scaled_encoder)),
        "tokenizer": (
            train_df,
            dev_df,
            replace(backbone, tokenizer=WordHashTokenizer()),
        ),
    }
    for name, inputs in changed_inputs.items():
        with pytest.raises(ValueError, match=f"other data or settings: {name}$"):
            train_classifier(*inputs, *common_args, resume=True)


def test_all_unknown_labels_are_reported(spark, tmp_path, caplog):
    df = spark.range(504).selectExpr("id % 252 AS label")
    report = report_unknown_labels(df, ["0", "1"], "dev", str(tmp_path))
    assert dict(report.read().collect()) == {str(label): 2 for label in range(2, 252)}
    assert (
        "500 dev rows with 250 unknown labels" in caplog.text
        and report.latest() in caplog.text
    )


def test_resume_ignores_stale_checkpoints_from_previous_run(odd_tables, tmp_path):
    train_df = odd_tables.read("train_texts")
    paths = RunFolders.under(str(tmp_path))
    common_args = (
        odd_tables.read("dev_texts"),
        odd_tables.backbone,
        paths,
        TrainingSettings(epochs=2),
    )
    previous_run = train_classifier(
        train_df.withColumn("text", train_df.label), *common_args
    )
    train_classifier(train_df, *common_args, stop_after_epoch=1)
    assert (
        get_eval_losses(train_classifier(train_df, *common_args, resume=True))[1]
        != get_eval_losses(previous_run)[1]
    )


def test_model_depends_on_seed_but_not_on_partitioning_or_precomputed_features(
    odd_tables, tmp_path
):
    train_df = odd_tables.read("train_texts")
    dev_df = odd_tables.read("dev_texts")

    def train_head(df, seed: int) -> Head:
        paths = RunFolders.under(str(tmp_path))
        settings = TrainingSettings(epochs=1, seed=seed)
        return train_classifier(
            df, dev_df, odd_tables.backbone, paths, settings
        ).best.weights

    stored_features = store_features(
        train_df.repartition(7), odd_tables.backbone, f"{tmp_path}/features"
    )
    baseline_weights = train_head(train_df, 1).to_record()
    assert train_head(stored_features, 1).to_record() == baseline_weights
    assert train_head(train_df, 2).to_record() != baseline_weights


def test_diverging_run_raises_without_writing_output(job, tmp_path):
    with pytest.raises(FloatingPointError, match="lower the learning rate"):
        job(RunFolders.under(str(tmp_path)), TrainingSettings(learning_rate=1e30))
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "name", ["epochs", "batch_size", "weight_decay", "adapter_dropout"]
)
def test_invalid_settings_are_rejected(name):
    with pytest.raises(ValueError, match=name):
        TrainingSettings(**{name: -1})
