"""Save and load fitted corpus models so that they can be reused on later crawls.

Each save writes a new version and publishes it as the final step, so an interrupted save leaves the
previous model intact. Models that use a public vocabulary store its checksum, and loading them with
a different vocabulary raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from labelmill.llm.factorization import FactorizationMachine
from labelmill.llm.frames import store
from labelmill.llm.language_id import LanguageIdentifier
from labelmill.llm.lattice import Vocabulary
from labelmill.llm.lm_scoring import LatticeModel
from labelmill.llm.toxicity import ToxicityModel
from labelmill.sources import files
from labelmill.sources.stored_tables import VersionedFolder


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save the term hashes and the factorization machine weights."""
    with _new_version_path(spark, folder, "toxicity") as path:
        _write_arrays(
            spark, path, terms=model.terms.to_numpy(), **asdict(model.machine)
        )


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load the latest version of the toxicity model."""
    arrays = _read_arrays(spark, _latest_version_path(spark, folder, "toxicity"))
    return ToxicityModel(pa.array(arrays.pop("terms")), FactorizationMachine(**arrays))


def save_language_identifier(
    spark: SparkSession, model: LanguageIdentifier, folder: str
) -> None:
    """Save the languages and their subword probabilities."""
    with _new_version_path(spark, folder, "languages") as path:
        _write_arrays(
            spark, path, languages=model.languages, **_get_piece_arrays(model)
        )


def load_language_identifier(
    spark: SparkSession, folder: str, vocabulary: Vocabulary
) -> LanguageIdentifier:
    """Load the latest language identifier. ``vocabulary`` must match the one used for fitting."""
    arrays = _read_arrays(
        spark, _latest_version_path(spark, folder, "languages"), vocabulary
    )
    return LanguageIdentifier(
        vocabulary, arrays["languages"].tolist(), arrays["log_probabilities"]
    )


def save_lattice_model(spark: SparkSession, model: LatticeModel, folder: str) -> None:
    """Save the subword probabilities, and write the word counts as a table from the executors."""
    totals = model.train_docs, model.train_tokens, model.distinct_tokens
    with _new_version_path(spark, folder, "lattice") as path:
        store(model.word_counts, f"{path}-words")
        _write_arrays(spark, path, totals=totals, **_get_piece_arrays(model))


def load_lattice_model(
    spark: SparkSession, folder: str, vocabulary: Vocabulary
) -> LatticeModel:
    """Load the latest lattice model. ``vocabulary`` must match the one used for fitting."""
    path = _latest_version_path(spark, folder, "lattice")
    arrays = _read_arrays(spark, path, vocabulary)
    counts = spark.read.parquet(f"{path}-words")
    return LatticeModel(
        vocabulary, arrays["log_probabilities"], counts, *arrays["totals"].tolist()
    )


@contextmanager
def _new_version_path(
    spark: SparkSession, folder: str, model_type: str
) -> Iterator[str]:
    with VersionedFolder(spark, folder).next_version() as version_dir:
        yield f"{version_dir}/{model_type}"


def _latest_version_path(spark: SparkSession, folder: str, model_type: str) -> str:
    version_dir = VersionedFolder(spark, folder).latest()
    if not (version_dir and files.exists(spark, f"{version_dir}/{model_type}.npz")):
        raise FileNotFoundError(f"{folder} holds no {model_type} model")
    return f"{version_dir}/{model_type}"


def _get_piece_arrays(model: LanguageIdentifier | LatticeModel) -> dict[str, ArrayLike]:
    return {
        "vocabulary": model.vocabulary.checksum(),
        "log_probabilities": model.log_probabilities,
    }


def _write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    np.savez(buffer := BytesIO(), **arrays)
    files.write_bytes(spark, f"{path}.npz", buffer.getvalue())


def _read_arrays(
    spark: SparkSession, path: str, vocabulary: Vocabulary | None = None
) -> dict[str, np.ndarray]:
    arrays = dict(np.load(BytesIO(files.read_bytes(spark, f"{path}.npz"))))
    if vocabulary and arrays["vocabulary"] != vocabulary.checksum():
        raise ValueError(f"{path} was fitted with another vocabulary")
    return arrays
