"""Tests for the query plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from labelmill import cluster
from labelmill.models.subwords import SubwordSegmenter
from labelmill.operators import (
    evaluation,
    labels,
    run_logs,
    sampling,
    scoring,
    tokenizing,
)
from labelmill.operators.lookup import lookup_join
from labelmill.sources.scans import repartition_small_scan
from labelmill.training.adapter import adapter_gradients
from labelmill.training.blocks import ExampleBlock
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, node_name: str) -> list[str]:
    return re.findall(
        rf"^\(\d+\) {node_name}\s*\n(.*?)\n\n", plan, re.MULTILINE | re.DOTALL
    )


def count_shuffles_on_column(plan: str, column: str) -> int:
    return sum(f"{column}#" in node for node in steps(plan, "Exchange"))


def test_scoring_uses_one_udf_with_column_pruning_and_predicate_pushdown(
    odd_tables, plan_of
):
    scored_df = scoring.score(odd_tables.read("test_texts"), odd_tables.model())
    plan = plan_of(scored_df.filter("id > 3").select("id", "label"))
    assert len(steps(plan, "ArrowEvalPython")) == 1
    assert not steps(plan, "Exchange")
    assert "GreaterThan(id,3)" in plan
    assert "ReadSchema: struct<id:bigint,text:string>" in plan


def test_multiple_heads_or_max_lengths_share_a_single_scan(odd_tables, plan_of):
    dev_df = odd_tables.read("dev_texts")
    model = odd_tables.model()
    for result_df in (
        evaluation.evaluate_checkpoints(dev_df, model.backbone, [model.head] * 3),
        evaluation.evaluate_max_lengths(dev_df, model, [8, 16, 32]),
        scoring.score_ensemble(dev_df, model.backbone, [model.head] * 3),
    ):
        plan = plan_of(result_df)
        assert (
            len(steps(plan, "ArrowEvalPython")) == len(steps(plan, "Scan parquet")) == 1
        )
        assert (
            count_shuffles_on_column(plan, "text")
            == count_shuffles_on_column(plan, "logits")
            == 0
        )


def test_label_encoding_large_samples_and_folds_do_not_shuffle(odd_tables, plan_of):
    train_df = labels.with_string_label(odd_tables.read("train_texts"))
    for result_df in (
        labels.encode_labels(train_df, labels.build_label_vocabulary(train_df)),
        sampling.stratified_sample(train_df, 5_000),
        sampling.assign_folds(train_df, 5),
    ):
        assert not steps(plan_of(result_df), "Exchange")


def test_ordering_shuffles_full_rows_once_and_avoids_single_partition(spark, plan_of):
    df = spark.range(50_000).select(
        F.col("id").alias("row_id"), F.array("id").alias("input_ids")
    )
    for result_df in (sampling.shuffle_rows(df), tokenizing.pad_to_batch(df, pad_id=0)):
        plan = plan_of(result_df)
        assert count_shuffles_on_column(plan, "input_ids") == 1
        assert "SinglePartition" not in plan


def test_log_analysis_does_not_shuffle_logits_or_unused_columns(odd_tables, plan_of):
    plan = plan_of(run_logs.accuracy_by_confidence(odd_tables.read("eval_logits")))
    assert count_shuffles_on_column(plan, "row_id") == 1
    assert count_shuffles_on_column(plan, "logits") == 0
    assert "loss#" not in plan


def test_lookup_join_broadcasts_only_below_size_threshold(spark, plan_of):
    large_df = spark.range(10**9).selectExpr("id % 3 AS key")
    lookup_df = spark.range(2).toDF("key")
    assert steps(plan_of(lookup_join(large_df, lookup_df, "key")), "BroadcastExchange")
    unknown_size_df = spark.createDataFrame([(0,), (1,)], "key bigint")
    over_threshold_df = lookup_join(
        large_df, unknown_size_df, "key", max_broadcast_bytes=10
    )
    assert not steps(plan_of(over_threshold_df), "BroadcastExchange")
    joined_df = lookup_join(
        spark.range(3).toDF("key"),
        unknown_size_df,
        "key",
        "inner",
        max_broadcast_bytes=10,
    )
    assert_same_rows(joined_df, [(0,), (1,)])


@pytest.mark.parametrize(("rows_per_group", "shuffles"), [(10**6, 1), (10**4, 0)])
def test_scan_is_repartitioned_only_if_file_has_too_few_row_groups(
    spark, plan_of, tmp_path, rows_per_group, shuffles
):
    df = spark.range(0, 200_000, 1, 1).select(
        "id", F.sha2(F.col("id").cast("string"), 256)
    )
    writer = df.write.option("parquet.block.size", 72 * rows_per_group)
    writer.parquet(f"{tmp_path}/a table", compression="none")
    plan = plan_of(
        repartition_small_scan(spark.read.parquet(f"{tmp_path}/a table"), "id")
    )
    assert len(steps(plan, "Exchange")) == shuffles


def test_oversized_collect_and_broadcast_raise_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 things"):
        cluster.collect_bounded(spark.range(6), 5, "things")
    with pytest.raises(ValueError, match="too large to broadcast"):
        cluster.broadcast_model_data(b"", cluster.MAX_MODEL_BYTES + 1)


def test_task_code_unpickles_without_package_installed():
    worker_script = "import pickle, sys; sys.modules['labelmill'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(
        [SubwordSegmenter, ExampleBlock, adapter_gradients]
    )
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        check=True,
        timeout=120,
    )


def test_staging_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in cluster.new_staging_path(
        spark, "test"
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
