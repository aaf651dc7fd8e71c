"""Tests that a staged pipeline resumes after a failure and never reuses stale results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelmill.llm.stages import run_stages
from labelmill.sources.tables import Tables


@pytest.fixture
def start(spark, tmp_path):
    """Return a runner for named stages that reports the computed stages and remaining doc IDs."""
    for table in ("documents", "labels"):
        spark.range(6).toDF("doc_id").write.parquet(f"{tmp_path}/{table}.parquet")
    conditions = {"even": F.col("doc_id") % 2 == 0, "positive": F.col("doc_id") > 0}

    def run(*names, failing=None):
        computed_stages = []

        def make_filter_stage(name):
            def apply(spark, docs_df, folder):
                computed_stages.append(name)
                tail_condition = (
                    F.raise_error("A made-up failure")
                    if name == failing
                    else conditions[name]
                )
                return docs_df.filter(
                    F.when(F.col("doc_id") < 4, conditions[name]).otherwise(
                        tail_condition
                    )
                )

            return name, apply

        tables = Tables(spark, str(tmp_path))
        stages = list(map(make_filter_stage, names))
        results = run_stages(
            tables, ("documents", "labels"), stages, f"{tmp_path}/stages"
        )
        return computed_stages, sorted(
            row.doc_id for row in results[names[-1]].collect()
        )

    return run


def test_restart_reruns_only_the_failed_stage(start):
    with pytest.raises(Exception, match="A made-up failure"):
        start("even", "positive", failing="positive")
    assert start("even", "positive") == (["positive"], [2, 4])
    assert start("even", "positive") == ([], [2, 4])


def test_stage_reruns_when_upstream_stages_change(start):
    start("even", "positive")
    assert start("positive") == (["positive"], [1, 2, 3, 4, 5])


def test_any_input_change_invalidates_checkpoints(spark, tmp_path, start):
    start("even")
    append_writer = spark.range(8, 9).toDF("doc_id").write.mode("append")
    append_writer.parquet(f"{tmp_path}/labels.parquet")
    assert start("even") == (["even"], [0, 2, 4])
    append_writer.parquet(f"{tmp_path}/documents.parquet")
    assert start("even") == (["even"], [0, 2, 4, 8])
