"""Unit tests for column expressions, using small handwritten inputs."""

from __future__ import annotations

from datetime import UTC, date, datetime
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.functions import configs, dates, text, tokens, vectors


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type: str, values) -> list:
        df = create_local_dataframe(spark, zip(values), f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_as_text_casts_to_string_and_fills_nulls(apply):
    assert apply(text.as_text, "int", [7, None]) == ["7", "nan"]


def test_null_markers_require_exact_match(apply):
    fields = ["", "NA", "n/a", " NA", "na", "0"]
    assert apply(text.null_if_missing, "string", fields) == [
        None,
        None,
        None,
        " NA",
        "na",
        "0",
    ]


def test_words_split_only_on_space_tab_cr_and_lf(apply):
    texts = [" a\tb\r\nc ", "a\u00a0b\x0cc", " "]
    assert apply(text.words, "string", texts) == [["a", "b", "c"], [texts[1]], []]


@pytest.mark.parametrize("data_type", ["array<float>", "array<double>"])
def test_argmax_matches_numpy_and_returns_null_when_undefined(apply, data_type):
    arrays = [[1, 3, 3], [-0.0, 0.0], [inf, nan, nan], [-inf, -inf], [0, inf]]
    assert apply(vectors.argmax, data_type, arrays) == [
        np.argmax(array) for array in arrays
    ]
    assert set(
        apply(vectors.argmax, data_type, [None, [], [0, None], [None, nan]])
    ) == {None}


@pytest.mark.parametrize("data_type", ["array<float>", "array<double>"])
def test_all_finite(apply, data_type):
    invalid = [None, [], [1, None], [None], [1, nan], [inf], [1, -inf], [None, -inf]]
    assert (
        apply(vectors.all_finite, data_type, [[0, -3e38], *invalid])
        == [True] + [False] * 8
    )


def test_l2_normalize(apply):
    inputs = [[3, -4], [0, 0], [1], [1, nan]]
    normalized = apply(
        lambda vector: vectors.l2_normalize(vector, 2), "array<float>", inputs
    )
    assert normalized == [[0.6, -0.8], [0, 0], None, None]


def test_truncation_preserves_special_tokens(apply):
    truncated = apply(
        lambda ids: tokens.truncate_tokens(ids, 4, 1, 2), "array<int>", [[], [7, 8, 9]]
    )
    assert truncated == [[1, 2], [1, 7, 8, 2]]
    with pytest.raises(ValueError, match="at least 2"):
        tokens.max_content_tokens(1)


def test_attention_mask_distinguishes_padding_from_token_with_same_id(apply):
    assert apply(lambda ids: tokens.pad_tokens(ids, 3, 0), "array<int>", [[5, 0]]) == [
        [5, 0, 0]
    ]
    assert apply(lambda ids: tokens.attention_mask(ids, 3), "array<int>", [[5, 0]]) == [
        [1, 1, 0]
    ]


def test_utc_day_returns_date_in_utc(apply):
    times = [
        datetime(2030, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        None,
    ]
    assert apply(dates.utc_day, "timestamp", times) == [
        date(2030, 1, 1),
        date(1969, 12, 31),
        None,
    ]


def test_malformed_config_falls_back_to_index_names_and_five_classes(apply):
    # The second config is intentionally truncated.
    inputs = [
        '{"num_labels": 2, "id2label": {"1": "b"}}',
        '{"num_labels": 2, "id2label": {',
        None,
    ]

    def parse_class_names(config):
        return configs.class_names(configs.class_name_map(config), F.lit(2))

    assert apply(parse_class_names, "string", inputs) == [
        ["0", "b"],
        ["0", "1"],
        ["0", "1"],
    ]
    assert apply(configs.declared_class_count, "string", inputs) == [2, 5, 5]
