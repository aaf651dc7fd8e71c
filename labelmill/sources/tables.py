"""Read a project's Parquet tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.models.classifier import Backbone, Classifier
from labelmill.models.featurizers import MeanEncoder
from labelmill.models.neural import NeuralClassifier
from labelmill.models.tokenizers import PieceTokenizer
from labelmill.sources import files
from labelmill.sources.model_registry import load_adapted_transformer, load_head
from labelmill.sources.scans import repartition_small_scan

SPLITS = ("train", "dev", "test")
RELEASE_MODEL = "release"

# Primary keys of the tables that are not keyed by ``row_id``.
_TABLE_KEYS = {"csv_files": "file_id", "documents": "doc_id", "embeddings": "vec_id"}

# Nearly every job loads these tables; explicit schemas avoid a schema inference job for each.
_MODEL_SCHEMAS = {
    "tokenizer_pieces": "piece_id bigint, piece string, kind string, score double",
    "encoder_vectors": "piece_id bigint, embedding array<float>",
    "saved_models": (
        "model_name string, run_name string, epoch int, config_json string, adapter_rank int, "
        "adapter_alpha int, adapter_a array<float>, adapter_b array<float>, "
        "head_weight array<float>, head_bias array<float>"
    ),
}


class Tables:
    """Provides access to a project's splits (``train_texts``, ...), pretrained model and logs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def read(self, name: str) -> DataFrame:
        """Read a table without repartitioning."""
        path = f"{self.folder}/{name}.parquet"
        files.require_path(self.spark, path, "Table")
        return self.spark.read.load(path, "parquet", _MODEL_SCHEMAS.get(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if small, for costly per-row work like tokenization."""
        return repartition_small_scan(self.read(name), _TABLE_KEYS.get(name, "row_id"))

    def splits(self, *names: str) -> DataFrame:
        """Union the named splits, adding a ``split_name`` column."""
        return union_splits({name: self.read(f"{name}_texts") for name in names})

    def splits_spread(self, *names: str) -> DataFrame:
        """Like :meth:`splits`, but repartition small inputs for costly per-row work."""
        return repartition_small_scan(self.splits(*names), "row_id")

    def split_names(self, *names: str) -> DataFrame:
        """Return one row per split name, so that reports can include empty splits."""
        return create_local_dataframe(
            self.spark, [(name,) for name in names], "split_name string"
        )

    @cached_property
    def registry(self) -> DataFrame:
        """The registry of saved models and checkpoints."""
        return self.read("saved_models")

    @cached_property
    def tokenizer(self) -> PieceTokenizer:
        """The pretrained model's tokenizer."""
        return PieceTokenizer.from_table(self.read("tokenizer_pieces"))

    @cached_property
    def encoder(self) -> MeanEncoder:
        """The encoder built from the pretrained model's token embeddings."""
        return MeanEncoder.from_table(self.read("encoder_vectors"))

    @property
    def backbone(self) -> Backbone:
        """The pretrained tokenizer and encoder that produce features for a classification head."""
        return Backbone(self.tokenizer, self.encoder)

    def transformer(self, name: str = RELEASE_MODEL) -> NeuralClassifier:
        """Load the pretrained transformer with the named adapters for inference."""
        blocks_df = self.read("transformer_weights")
        adapters_df = self.read("transformer_adapters")
        return load_adapted_transformer(
            blocks_df, adapters_df, name, self.tokenizer, self.encoder
        )

    def model(self, name: str = RELEASE_MODEL) -> Classifier:
        """Load a saved model for inference."""
        return Classifier(self.backbone, load_head(self.registry, name))


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union splits by column name, adding ``split_name`` and filling missing columns with null."""
    split_dfs = [
        df.withColumn("split_name", F.lit(name)) for name, df in splits.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), split_dfs
    )
