"""Operators that tokenize a corpus and pad it into equal-length inputs for neural models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.tokens import attention_mask, pad_tokens
from labelmill.models.tokenizers import Tokenizer
from labelmill.operators.ordering import with_row_index_and_block
from labelmill.settings import INFERENCE_BATCH_SIZE, MAX_LENGTH


def tokenize(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the untruncated ``token_ids`` of ``text`` and their ``token_count``."""
    tokenized_df = rows.withColumn("token_ids", tokenizer.token_ids(F.col("text")))
    return tokenized_df.withColumn("token_count", F.size("token_ids"))


def count_tokens(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add only ``token_count``, which is cheaper than calling :func:`tokenize`."""
    return rows.withColumn("token_count", tokenizer.token_count(F.col("text")))


def with_input_ids(
    rows: DataFrame, tokenizer: Tokenizer, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Replace ``text`` with truncated, unpadded ``input_ids``, including start and end tokens."""
    return rows.withColumn(
        "input_ids", tokenizer.input_ids(F.col("text"), max_length)
    ).drop("text")


def pad_to_width(rows: DataFrame, width: Column | int, pad_id: int) -> DataFrame:
    """Right-pad ``input_ids`` to ``width`` and add the ``attention_mask``."""
    ids = F.col("input_ids")
    return rows.withColumns(
        {
            "input_ids": pad_tokens(ids, width, pad_id),
            "attention_mask": attention_mask(ids, width),
        }
    )


def pad_to_batch(
    rows: DataFrame,
    pad_id: int,
    batch_size: int = INFERENCE_BATCH_SIZE,
    key: str = "row_id",
) -> DataFrame:
    """Batch rows in key order and pad ``input_ids`` to the longest sequence in each batch.

    Adds ``row_position``, ``batch_id`` and ``attention_mask``. The ids are shuffled only once,
    before padding.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    batch_window = Window.partitionBy("block", "batch_id")
    return (
        with_row_index_and_block(rows, [F.col(key)], batch_size)
        .withColumn("batch_id", batch_id_expr(F.lit(batch_size)))
        .withColumn("_width", F.max(F.size("input_ids")).over(batch_window))
        .transform(pad_to_width, F.col("_width"), pad_id)
        .drop("block", "_width")
    )


def batch_id_expr(batch_size: Column) -> Column:
    """Return the zero-based batch index for ``row_position``."""
    return F.call_function("div", F.col("row_position"), batch_size)
