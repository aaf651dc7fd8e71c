"""Truncation, padding and attention masks for arrays of token ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPECIAL_TOKEN_COUNT = 2


def max_content_tokens(max_length: int) -> int:
    """Return how many content tokens fit in ``max_length`` alongside the start and end tokens."""
    if max_length < SPECIAL_TOKEN_COUNT:
        raise ValueError(
            f"max_length must be at least {SPECIAL_TOKEN_COUNT}, not {max_length}"
        )
    return max_length - SPECIAL_TOKEN_COUNT


def truncate_tokens(
    token_ids: Column, max_length: int, start_id: int, end_id: int
) -> Column:
    """Truncate ``token_ids`` and add start and end tokens, for at most ``max_length`` in total."""
    content_ids = F.slice(token_ids, 1, max_content_tokens(max_length))
    return F.concat(F.array(F.lit(start_id)), content_ids, F.array(F.lit(end_id)))


def pad_tokens(token_ids: Column, padded_length: Column | int, pad_id: int) -> Column:
    """Right-pad ``token_ids`` to ``padded_length``."""
    return F.concat(
        token_ids, F.array_repeat(F.lit(pad_id), padded_length - F.size(token_ids))
    )


def attention_mask(token_ids: Column, padded_length: Column | int) -> Column:
    """Return a mask with 1 for each of the unpadded ``token_ids``, then 0 up to ``padded_length``.

    The mask is derived from the length, because some vocabularies use a real token for padding.
    """
    length = F.size(token_ids)
    return F.concat(
        F.array_repeat(F.lit(1), length),
        F.array_repeat(F.lit(0), padded_length - length),
    )
