"""Tests that corpus models produce the same scores after a save/load round trip."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.llm import model_folders
from labelmill.llm.factorization import FitConfig
from labelmill.llm.language_id import LanguageIdentifier
from labelmill.llm.lattice import Vocabulary
from labelmill.llm.lm_scoring import LatticeModel
from labelmill.llm.toxicity import ToxicityModel
from tests.comparing import assert_same_rows

PIECES = Vocabulary({"▁the": -1, "e": -2, "▁w": -3})


def test_toxicity_model_round_trip(spark, odd_docs, tmp_path):
    labels_df = create_local_dataframe(
        spark, [(4, 1), (5, 0), (6, 0)], "doc_id bigint, toxic int"
    )
    fitted = ToxicityModel.fit(odd_docs, labels_df, settings=FitConfig(steps=5))
    model_folders.save_toxicity_model(spark, fitted, str(tmp_path))
    rows = (
        model_folders.load_toxicity_model(spark, str(tmp_path))
        .score(odd_docs)
        .collect()
    )
    assert (
        rows == fitted.score(odd_docs).collect()
        and len({row.score for row in rows}) > 1
    )


def test_language_identifier_round_trip_validates_vocabulary_and_model_type(
    spark, odd_docs, tmp_path
):
    fitted = LanguageIdentifier.fit(odd_docs, PIECES, iterations=1)
    folder = str(tmp_path)
    model_folders.save_language_identifier(spark, fitted, folder)
    loaded = model_folders.load_language_identifier(spark, folder, PIECES)
    assert loaded.identify(odd_docs).collect() == fitted.identify(odd_docs).collect()
    reordered_vocabulary = Vocabulary({"▁w": -3, "e": -2, "▁the": -1})
    with pytest.raises(ValueError, match="another vocabulary"):
        model_folders.load_language_identifier(spark, folder, reordered_vocabulary)
    with pytest.raises(FileNotFoundError, match="no toxicity model"):
        model_folders.load_toxicity_model(spark, folder)


def test_failed_save_preserves_previous_lattice_model(spark, odd_docs, tmp_path):
    fitted = LatticeModel.fit(odd_docs, PIECES)
    folder = str(tmp_path)
    model_folders.save_lattice_model(spark, fitted, folder)
    failing_df = fitted.word_counts.filter(F.raise_error("A made-up failure").isNull())
    with pytest.raises(Exception, match="A made-up failure"):
        model_folders.save_lattice_model(
            spark, replace(fitted, word_counts=failing_df), folder
        )
    loaded = model_folders.load_lattice_model(spark, folder, PIECES)
    assert_same_rows(loaded.score(odd_docs), fitted.score(odd_docs).collect())
