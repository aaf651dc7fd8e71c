"""Deterministic pseudo-randomness from seeded hashes of a row's key.

Sorting by the hash gives a random order that is stable across partitionings, retries and engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column, seed: int, salt: str) -> Column:
    """Return the MD5 hex digest of ``<seed>:<salt>:<key>``.

    Each salt gives an independent ordering. If sampling and shuffling shared one ordering,
    the rows sampled from large classes would all be shuffled to the front.
    """
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))


def hex_prefix_to_int(digest: Column, num_digits: int) -> Column:
    """Convert the first ``num_digits`` (at most 7) of a hex digest to an int, preserving order."""
    return F.conv(F.substring(digest, 1, num_digits), 16, 10).cast("int")
