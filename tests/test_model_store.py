"""Tests for saving and loading models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from labelmill.models.classifier import Backbone, Classifier
from labelmill.models.featurizers import HashedCounts
from labelmill.models.heads import Head
from labelmill.models.tokenizers import WordHashTokenizer
from labelmill.operators.scoring import score
from labelmill.sources import files
from labelmill.sources.model_registry import list_run_checkpoints
from labelmill.sources.model_store import (
    MANIFEST,
    WEIGHTS_FILE,
    IncompleteModelError,
    load_model,
    load_weights,
    save_model,
    save_weights,
)


def build_hashing_classifier() -> Classifier:
    head = Head(
        ("nan", "модель"), np.random.default_rng(0).normal(size=(2, 16)), np.zeros(2)
    )
    backbone = Backbone(WordHashTokenizer(100, "crc32"), HashedCounts(16), max_length=9)
    return Classifier(backbone, head)


def test_save_overwrites_previous_model_and_preserves_scores(
    spark, odd_tables, tmp_path
):
    texts_df = odd_tables.read("test_texts")
    base_model = odd_tables.model()
    truncating_model = replace(
        base_model, backbone=replace(base_model.backbone, max_length=20)
    )
    for version, model in enumerate(
        [base_model, build_hashing_classifier(), truncating_model]
    ):
        save_model(spark, model, str(tmp_path), notes={"number": version})
        loaded = load_model(spark, str(tmp_path))
        assert score(texts_df, loaded).collect() == score(texts_df, model).collect()
        assert loaded.head.to_record() == model.head.to_record()
        assert load_weights(spark, str(tmp_path))[1] == {"number": version}


def test_load_requires_encoder_when_model_was_saved_without_one(
    spark, odd_tables, tmp_path
):
    head = odd_tables.model().head
    model_dir = str(tmp_path)
    save_weights(spark, head, model_dir, tokenizer=odd_tables.tokenizer, max_length=512)
    with pytest.raises(ValueError, match="without its encoder"):
        load_model(spark, model_dir)
    assert (
        load_model(spark, model_dir, odd_tables.encoder).class_names == head.class_names
    )


@pytest.mark.parametrize("name", [MANIFEST, WEIGHTS_FILE])
def test_load_detects_truncated_file(spark, tmp_path, name):
    # Truncate the file twice: first bypassing the Hadoop file system API, then through it.
    save_model(spark, build_hashing_classifier(), str(tmp_path))
    (path,) = tmp_path.glob(f"*/{name}")
    truncated = path.read_bytes()[:40]
    path.write_bytes(truncated)
    with pytest.raises(IncompleteModelError, match=name):
        load_model(spark, str(tmp_path))
    files.write_bytes(spark, str(path), truncated)
    with pytest.raises(IncompleteModelError, match=name):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize("finished_writes", range(5))
def test_interrupted_save_preserves_previous_model(
    spark, odd_tables, tmp_path, monkeypatch, finished_writes
):
    save_model(spark, build_hashing_classifier(), str(tmp_path))
    remaining_writes = [files.write_bytes] * finished_writes
    monkeypatch.setattr(
        files, "write_bytes", lambda *args: remaining_writes.pop()(*args)
    )
    with pytest.raises(IndexError):
        save_model(spark, odd_tables.model(), str(tmp_path))
    assert (
        load_model(spark, str(tmp_path)).head.to_record()
        == build_hashing_classifier().head.to_record()
    )


def test_missing_model_error_includes_name(spark, odd_tables, tmp_path):
    with pytest.raises(FileNotFoundError, match="Model folder not found: .*nowhere"):
        load_model(spark, str(tmp_path / "nowhere"))
    with pytest.raises(LookupError, match="nameless"):
        odd_tables.model("nameless")
    with pytest.raises(LookupError, match="nameless"):
        list_run_checkpoints(odd_tables.registry, "nameless")


def test_classifier_rejects_feature_dimension_mismatch(odd_tables):
    with pytest.raises(
        ValueError, match="takes 16 features, but the featurizer has 64"
    ):
        Classifier(odd_tables.backbone, build_hashing_classifier().head)
