"""Preprocessing that runs once per corpus and is persisted for reuse across epochs and fits."""

from __future__ import annotations

import json
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import materialize_table
from labelmill.models.classifier import Backbone
from labelmill.models.tokenizers import Tokenizer
from labelmill.operators.labels import encode_labels, build_label_vocabulary
from labelmill.operators.scoring import featurize
from labelmill.operators.tokenizing import pad_to_width, with_input_ids
from labelmill.settings import MAX_LENGTH
from labelmill.sources import files
from labelmill.sources.csv_files import LABELLED_COLUMNS, read_split
from labelmill.sources.model_store import component_checksum
from labelmill.sources.stored_tables import VersionedFolder
from labelmill.sources.tables import union_splits


class PreparedSplits:
    """The latest version of the tokenized train and dev splits in a folder.

    Padding and attention masks would dominate the table size, so they are not stored.
    :meth:`tensors` computes them faster than it could read them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._version = VersionedFolder(spark, folder).latest()
        if self._version is None:
            raise FileNotFoundError(f"Prepared splits not found: {folder}")
        self._settings = json.loads(
            files.read_bytes(spark, f"{self._version}/settings.json")
        )
        self.max_length: int = self._settings["max_length"]

    @classmethod
    def write(
        cls,
        train_df: DataFrame,
        dev_df: DataFrame,
        tokenizer: Tokenizer,
        folder: str,
        max_length: int = MAX_LENGTH,
    ) -> Self:
        """Tokenize both splits into a new version, which becomes current once fully written."""
        spark = train_df.sparkSession
        splits_df = union_splits({"train": train_df, "dev": dev_df})
        settings = {
            "max_length": max_length,
            "pad_id": tokenizer.markers.pad,
            "tokenizer": component_checksum(tokenizer),
        }
        with VersionedFolder(spark, folder).next_version() as version_path:
            vocabulary_df = materialize_table(
                build_label_vocabulary(train_df), f"{version_path}/labels"
            )
            tokenized_df = with_input_ids(splits_df, tokenizer, max_length)
            encode_labels(tokenized_df, vocabulary_df).write.parquet(
                f"{version_path}/tokens"
            )
            files.write_bytes(
                spark, f"{version_path}/settings.json", json.dumps(settings).encode()
            )
        return cls(spark, folder)

    def vocabulary(self) -> DataFrame:
        """Return the training labels with their ``label_id``."""
        return self._spark.read.parquet(f"{self._version}/labels")

    def tokens(self) -> DataFrame:
        """Return the tokenized rows of both splits.

        Columns include ``split_name``, ``input_ids`` and ``label_id`` (null for unknown labels).
        """
        return self._spark.read.parquet(f"{self._version}/tokens")

    def split(self, name: str) -> DataFrame:
        """Return :meth:`tokens` filtered to the ``train`` or ``dev`` split."""
        return self.tokens().filter(F.col("split_name") == name)

    def tensors(self) -> DataFrame:
        """Return :meth:`tokens` with fixed-width ``input_ids`` and ``attention_mask``."""
        return pad_to_width(self.tokens(), self.max_length, self._settings["pad_id"])

    def require_tokenizer(self, tokenizer: Tokenizer) -> None:
        """Raise ``ValueError`` if the splits were prepared with a different tokenizer."""
        if component_checksum(tokenizer) != self._settings["tokenizer"]:
            raise ValueError(f"{self._version} was prepared with another tokenizer")


def prepare_files(
    spark: SparkSession,
    train_path: str,
    dev_path: str,
    tokenizer: Tokenizer,
    folder: str,
    max_length: int = MAX_LENGTH,
) -> PreparedSplits:
    """Run :meth:`PreparedSplits.write` on CSV files with ``text`` and ``label`` columns."""
    train_df, dev_df = (
        read_split(spark, path, LABELLED_COLUMNS) for path in (train_path, dev_path)
    )
    return PreparedSplits.write(train_df, dev_df, tokenizer, folder, max_length)


def store_features(df: DataFrame, backbone: Backbone, path: str) -> DataFrame:
    """Compute ``features`` with the frozen encoder, write them to ``path`` and return the table."""
    return materialize_table(featurize(df, backbone), path)
