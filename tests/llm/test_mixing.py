"""Tests for source mixing: budget allocation, full epochs and weighted sampling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelmill.llm import queries
from labelmill.llm.columns import seeded_uniform, word_count
from labelmill.llm.mixing import Mixture, allocate_budget
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_preserved, stored, split_words


def redistribute_capped_budget(budget, weights, caps):
    """Allocate the budget by weight, redistributing any excess until no share exceeds its cap."""
    capped = set()
    while True:
        remaining = budget - sum(caps[i] for i in capped)
        uncapped_weight = (
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1
        )
        shares = [
            caps[i] if i in capped else remaining * w / uncapped_weight
            for i, w in enumerate(weights)
        ]
        over_cap = {i for i, share in enumerate(shares) if share > caps[i]}
        if not over_cap:
            return shares
        capped |= over_cap


@given(st.integers(0, 500), st.lists(st.tuples(st.integers(0, 5), st.integers(0, 100))))
def test_allocation_matches_iterative_redistribution(budget, sources):
    weights = [source[0] for source in sources]
    caps = [source[1] for source in sources]
    assert allocate_budget(budget, weights, caps) == pytest.approx(
        redistribute_capped_budget(budget, weights, caps)
    )


def test_sample_matches_sorted_cumulative_sum_and_is_weighted_by_quality(spark):
    doc_id = F.col("doc_id")
    docs = (
        spark.range(6000)
        .toDF("doc_id")
        .withColumns(
            {
                "source": F.when(doc_id % 10 < 7, "hot").when(doc_id % 10 < 9, "small"),
                "tokens": doc_id * doc_id % 97,
                "rating": F.when(doc_id % 3 == 0, 4.0).otherwise(1.0),
                "draw": seeded_uniform(7, doc_id),
            }
        )
    )
    mixture = Mixture({"hot": 1, "small": 2, None: 1}, max_epochs=3, seed=7)
    rows = mixture.plan(docs, F.col("tokens"), F.col("rating")).collect()
    for source in mixture.weights:
        source_rows = [row for row in rows if row.source == source]
        epochs, remaining = divmod(
            source_rows[0].target, sum(row.tokens for row in source_rows)
        )
        for row in sorted(
            source_rows, key=lambda row: -math.log(row.draw) / row.rating
        ):
            assert row.copies == epochs + (row.tokens < 2 * remaining)
            remaining -= row.tokens
    hot_copies = [
        [r.copies for r in rows if r.source == "hot" and r.rating == q] for q in (1, 4)
    ]
    assert 1 - np.mean(hot_copies[1]) == pytest.approx(
        (1 - np.mean(hot_copies[0])) ** 4, abs=0.05
    )


def test_edge_case_rows(odd_docs):
    mixture = Mixture({None: 1, "b": 1, "": 1, "a": 0}, budget_share=1, max_epochs=2)
    quality = F.element_at(
        F.lit([math.nan, -1.0, math.inf]), F.pmod("doc_id", 3).cast("int") + 1
    )
    mixed_df = mixture.apply(odd_docs, word_count(F.col("text")), quality)
    expected = Counter(
        row[:2] for row in EDGE_CASE_ROWS * 2 if row[3] in (None, "b", "")
    )
    assert Counter(assert_rows_preserved(mixed_df, odd_docs)) == expected


def test_empty_input(no_docs):
    assert Mixture({}).plan(no_docs, F.lit(None)).isEmpty()


def test_rejects_negative_weight(odd_docs):
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1}).plan(odd_docs, F.lit(1))


def test_query_samples_each_source_close_to_target(spark, supplied_folder):
    sizes = defaultdict(dict)
    for doc_id, text, source in stored(
        supplied_folder, "documents", "doc_id", "text", "source"
    ):
        sizes[source][doc_id] = len(split_words(text))
    totals = [sum(sizes[source].values()) for source in sorted(sizes)]
    weights = [(5, 2, 1)[i % 3] for i in range(len(totals))]
    targets = redistribute_capped_budget(
        1.5 * sum(totals), weights, [2 * total for total in totals]
    )
    rows = {
        row.doc_id: row for row in queries.source_mix(spark, supplied_folder).collect()
    }
    for source, total, target in zip(sorted(sizes), totals, targets):
        for doc_id, size in sizes[source].items():
            assert rows[doc_id][1:4] == pytest.approx((size, total, target))
            assert rows[doc_id].taken in (0, size, 2 * size)
        sampled_tokens = sum(rows[doc_id].taken for doc_id in sizes[source])
        assert abs(sampled_tokens - target) <= max(sizes[source].values()) / 2
