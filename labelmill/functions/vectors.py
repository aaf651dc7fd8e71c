"""Vector operations on array columns such as logits and embeddings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UNROLLED_CLASSES = 8


def argmax(values: Column) -> Column:
    """Return the zero-based index of the largest value, taking the first on ties.

    NaN is greater than any number. Returns null if the array is null, is empty or contains a null.
    """
    index = F.array_position(values, F.array_max(values)) - 1
    return F.when(~_has_null(values), index.cast("int"))


def all_finite(values: Column) -> Column:
    """Check that an array is non-empty and contains only finite numbers. Never returns null."""
    # array_contains returns null if there is no match and an element is null, so this also
    # rejects null elements.
    has_neg_inf = F.array_contains(values, F.lit(-math.inf).cast("float"))
    return F.coalesce((F.array_max(values) < math.inf) & ~has_neg_inf, F.lit(False))


def is_valid_vector(values: Column, dimension: int) -> Column:
    """Check that an array has exactly ``dimension`` elements, all finite. Never returns null."""
    return all_finite(values) & (F.size(values) == dimension)


def shifted_exp_sum(logits_col: str, max_col: str) -> Column:
    """Sum exp(logit - max) over the named columns. Subtracting the max prevents overflow.

    Spark generates code for plain arithmetic but interprets lambdas, so short arrays are unrolled.
    """
    terms = [
        f"coalesce(exp(get({logits_col}, {i}) - {max_col}), 0)"
        for i in range(_MAX_UNROLLED_CLASSES)
    ]
    fallback_expr = (
        f"aggregate({logits_col}, 0D, (total, logit) -> total + exp(logit - {max_col}))"
    )
    return F.expr(
        f"if(size({logits_col}) <= {len(terms)}, {' + '.join(terms)}, {fallback_expr})"
    )


def l2_normalize(vector: Column, dimension: int) -> Column:
    """Scale a vector to unit L2 norm, as doubles. A zero vector stays zero.

    Returns null unless the vector has exactly ``dimension`` elements, all finite.
    """
    doubles = vector.cast("array<double>")
    normalized = F.aggregate(
        doubles,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.when(squared_norm == 0, doubles).otherwise(
            F.transform(doubles, lambda x: x / F.sqrt(squared_norm))
        ),
    )
    return F.when(is_valid_vector(vector, dimension), normalized)


def _has_null(values: Column) -> Column:
    """Check for nulls: ``array_contains`` on an absent value is null iff an element is null."""
    return F.array_contains(F.array_remove(values, 0), 0).isNull()
