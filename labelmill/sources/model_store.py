"""Save and load model folders containing weights, class names, a tokenizer and a featurizer.

Each save writes a new version and commits it last, so an interrupted save leaves the previous
model intact. ``model.json`` stores checksums of each version's files to detect corruption.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from labelmill.models.arrays import from_parquet_bytes, to_parquet_bytes
from labelmill.models.classifier import Backbone, Classifier
from labelmill.models.featurizers import Featurizer, HashedCounts, MeanEncoder
from labelmill.models.heads import Head
from labelmill.models.tokenizers import (
    FileTokenizer,
    PieceTokenizer,
    Tokenizer,
    WordHashTokenizer,
)
from labelmill.sources import files
from labelmill.sources.stored_tables import VersionedFolder

MANIFEST = "model.json"
WEIGHTS_FILE = "weights.parquet"

_COMPONENTS_BY_KIND = {
    component_cls.kind: (component_cls, file_name)
    for component_cls, file_name in (
        (PieceTokenizer, "tokenizer_pieces.parquet"),
        (FileTokenizer, "tokenizer.model"),
        (WordHashTokenizer, None),
        (MeanEncoder, "encoder_vectors.parquet"),
        (HashedCounts, None),
    )
}


class IncompleteModelError(ValueError):
    """Raised when a model folder exists but is partially written or corrupt."""


def save_model(
    spark: SparkSession,
    model: Classifier,
    folder: str,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Save a complete model as the latest version, storing ``notes`` in its JSON manifest."""
    save_weights(
        spark,
        model.head,
        folder,
        tokenizer=model.backbone.tokenizer,
        max_length=model.backbone.max_length,
        featurizer=model.backbone.featurizer,
        notes=notes,
    )


def save_weights(
    spark: SparkSession,
    weights: Head,
    folder: str,
    *,
    tokenizer: Tokenizer,
    max_length: int,
    featurizer: Featurizer | None = None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Like :func:`save_model`, but the frozen featurizer may be omitted and passed at load time."""
    manifest = {
        "weights": weights.kind,
        "max_length": max_length,
        "notes": dict(notes or {}),
    }
    artifacts = {
        WEIGHTS_FILE: to_parquet_bytes(pa.Table.from_pylist([weights.to_record()]))
    }
    for role, component in (("tokenizer", tokenizer), ("featurizer", featurizer)):
        if component is not None:
            settings, content = component.export()
            manifest[role] = {"kind": component.kind, "settings": settings}
            if content is not None:
                artifacts[_COMPONENTS_BY_KIND[component.kind][1]] = content
    manifest["sha256"] = {
        name: _checksum(content) for name, content in artifacts.items()
    }
    artifacts[MANIFEST] = json.dumps(manifest, indent=2).encode()
    with VersionedFolder(spark, folder).next_version() as version_path:
        for name, content in artifacts.items():
            files.write_bytes(spark, f"{version_path}/{name}", content)


def load_model(
    spark: SparkSession, folder: str, featurizer: Featurizer | None = None
) -> Classifier:
    """Load a saved model. ``featurizer`` is used only if the model was saved without one."""
    reader = _ModelReader(spark, folder)
    head = reader.weights()
    if "featurizer" in reader.manifest:
        featurizer = reader.part("featurizer")
    elif featurizer is None:
        raise ValueError(
            f"The model in {folder} was saved without its encoder; supply one"
        )
    backbone = Backbone(
        reader.part("tokenizer"), featurizer, reader.manifest["max_length"]
    )
    return Classifier(backbone, head)


def load_weights(spark: SparkSession, folder: str) -> tuple[Head, dict[str, Any]]:
    """Load only the trained head and the notes of a saved model."""
    reader = _ModelReader(spark, folder)
    return reader.weights(), reader.manifest["notes"]


def component_checksum(component: Tokenizer | Featurizer) -> str:
    """Return a checksum of a tokenizer's or featurizer's kind, settings and content."""
    settings, content = component.export()
    return _checksum(
        json.dumps([component.kind, settings], sort_keys=True).encode()
        + (content or b"")
    )


class _ModelReader:
    """Reads a model's latest version, or an explicit version path, and verifies checksums."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        files.require_path(spark, folder, "Model folder")
        self._spark = spark
        self._folder = VersionedFolder(spark, folder).latest() or folder
        try:
            self.manifest = json.loads(self._read(MANIFEST))
        except json.JSONDecodeError as error:
            raise IncompleteModelError(
                f"{self._folder}/{MANIFEST} is cut off"
            ) from error

    def weights(self) -> Head:
        if (saved_kind := self.manifest["weights"]) != Head.kind:
            raise ValueError(
                f"{self._folder} has weights of kind '{saved_kind}', not '{Head.kind}'"
            )
        (record,) = from_parquet_bytes(self._read_checked(WEIGHTS_FILE)).to_pylist()
        return Head.from_record(record)

    def part(self, role: str) -> Tokenizer | Featurizer:
        component_cls, file_name = _COMPONENTS_BY_KIND[self.manifest[role]["kind"]]
        content = None if file_name is None else self._read_checked(file_name)
        return component_cls.restore(self.manifest[role]["settings"], content)

    def _read_checked(self, name: str) -> bytes:
        content = self._read(name)
        if _checksum(content) != self.manifest["sha256"][name]:
            raise IncompleteModelError(
                f"{self._folder}/{name} is not the file that was saved"
            )
        return content

    def _read(self, name: str) -> bytes:
        try:
            return files.read_bytes(self._spark, f"{self._folder}/{name}")
        except FileNotFoundError as error:
            raise IncompleteModelError(f"{self._folder} lacks {name}") from error
        except Py4JJavaError as error:
            exception_name = error.java_exception.getClass().getSimpleName()
            if exception_name in ("ChecksumException", "EOFException"):
                raise IncompleteModelError(
                    f"{self._folder}/{name} is damaged"
                ) from error
            raise


def _checksum(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
