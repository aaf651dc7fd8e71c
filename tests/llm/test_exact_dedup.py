"""Tests for the digest index: deduplication results, incremental loads and join plans."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from labelmill.cluster import session_setting
from labelmill.llm import queries
from labelmill.llm.exact_dedup import DigestIndex, drop_exact_duplicates, text_digest
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PROSE,
    assert_rows_preserved,
    make_documents,
)


def test_query_matches_reference_sql(spark, supplied_folder):
    result = queries.exact_duplicates(spark, supplied_folder)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, supplied_folder)


def test_incremental_load_deduplicates_against_persisted_index(spark, tmp_path):
    folder = str(tmp_path / "it's an index")
    DigestIndex(spark, folder, buckets=3).add(
        make_documents(spark, [(1, "a"), (2, "a"), (3, None)])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, folder)
    batch_df = make_documents(
        spark, [(7, "a"), (8, ""), (5, "A"), (6, "A"), (None, "A"), (None, "a ")]
    )
    expected = [
        (7, 2, 1, False),
        (8, 3, 1, False),
        (5, 6, 3, False),
        (6, 6, 3, True),
        (None, 6, 3, False),
        (None, None, 1, True),
    ]
    for _ in range(2):
        assert_same_rows(index.add(batch_df).drop("digest"), expected)

    compacted = index.compact(str(tmp_path / "compacted"))
    assert Counter(row.keep_id for row in compacted.read().collect()) == Counter(
        [2, 3, 6, None]
    )
    paths = list((tmp_path / "compacted").rglob("*.parquet"))
    digests = [pq.read_table(path)["digest"].to_pylist() for path in paths]
    assert len(paths) <= 3 and all(bucket == sorted(bucket) for bucket in digests)
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, folder, buckets=4)


def test_anti_join_avoids_index_shuffle_and_python_udfs(spark, odd_docs):
    index = DigestIndex.scratch(spark)
    unseen_df = index.unseen(odd_docs.select(text_digest().alias("digest")))
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_keeps_one_row_per_text_for_edge_case_rows(spark, odd_docs):
    deduped_rows = assert_rows_preserved(
        drop_exact_duplicates(odd_docs, DigestIndex.scratch(spark)), odd_docs
    )
    assert Counter(deduped_rows) == Counter(
        {row[:2] for row in EDGE_CASE_ROWS} - {(1, None), (None, PROSE)}
    )


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, tmp_path):
    make_documents(spark, [(None, PROSE)] * 50).write.parquet(
        path := str(tmp_path / "copies")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        deduped_df = drop_exact_duplicates(
            spark.read.parquet(path), DigestIndex.scratch(spark)
        )
        plan = deduped_df._jdf.queryExecution().executedPlan().toString()
        assert assert_rows_preserved(deduped_df, spark.read.parquet(path)) == [
            (None, PROSE)
        ]
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1
    assert "partial_first(text" in plan_above_scan.partition("Exchange")[2]


def test_empty_input(spark, no_docs):
    assert DigestIndex.scratch(spark).add(no_docs).isEmpty()
