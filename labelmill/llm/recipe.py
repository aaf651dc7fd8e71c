"""Production settings shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

import os
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.columns import in_fold
from labelmill.llm.frames import broadcast_if_small
from labelmill.llm.lattice import Vocabulary
from labelmill.llm.mixing import Mixture
from labelmill.llm.token_pieces import tokenize_and_chunk
from labelmill.llm.toxicity import ToxicityModel
from labelmill.sources.tables import Tables

PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
TRAINING_TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

# (fold, number of folds) of the toxicity labels held out for model evaluation.
TOXICITY_HOLDOUT_FOLD = (1, 3)

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE = Mixture(
    weights=lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
    budget_share=1.5,
    max_epochs=2,
)

# Sampling weights for documents labelled good and poor. Unlabelled documents have weight 1.
GOOD_QUALITY, POOR_QUALITY = 2.0, 0.25

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a public tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def vocabulary() -> Vocabulary:
    """Load the SentencePiece vocabulary used for language identification and text scoring."""
    return Vocabulary.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY_FILE))


def fit_toxicity_model(tables: Tables) -> ToxicityModel:
    """Fit the toxicity model on the project's labelled documents, excluding the holdout fold."""
    train_labels = tables.read("labels").filter(~in_fold(*TOXICITY_HOLDOUT_FOLD))
    return ToxicityModel.fit(tables.read_spread("documents"), train_labels)


def with_quality_weight(
    docs: DataFrame, tables: Tables, output_col: str = "quality"
) -> DataFrame:
    """Add a sampling weight column, which is null for documents without a quality label."""
    weight = F.when(F.col("quality") == 1, GOOD_QUALITY).when(
        F.col("quality") == 0, POOR_QUALITY
    )
    weights = tables.read("labels").groupBy("doc_id").agg(F.min(weight).alias("weight"))
    weights = broadcast_if_small(weights.select(F.struct("*").alias(output_col)))
    joined = docs.join(weights, F.col("doc_id") == F.col(output_col)["doc_id"], "left")
    return joined.withColumn(output_col, F.col(output_col)["weight"])


def build_token_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into training chunks and add a CRC-32 of each chunk's ``token_ids``."""
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(TRAINING_TOKENIZER_FILE),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )
