"""Tests that incremental jobs build the same table despite batching, order, replays or crashes."""

from __future__ import annotations

from contextlib import contextmanager, suppress
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe, materialize, session_setting
from labelmill.functions.dates import utc_day
from labelmill.models.neural import NeuralClassifier
from labelmill.models.tokenizers import WordHashTokenizer
from labelmill.operators.scoring import score
from labelmill.plans import ingest
from labelmill.plans.daily import DailyPredictions
from labelmill.plans.ingest import RecordStore
from labelmill.plans.run_metrics import MetricsStore
from labelmill.plans.upsert import PredictionStore
from labelmill.queries import logs
from labelmill.sources import files
from labelmill.sources.deliveries import extract_delivery_records, validate_deliveries
from labelmill.sources.stored_tables import KeyedTable, CommitLog, SnapshotTable
from labelmill.streaming.sources import LOG_SCHEMA
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up_project import START_TIME
from tests.test_csv import RAW_FILE_SCHEMA


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_after(num_commits: int):
    """Allow `num_commits` commits, then fail the job between its next data write and commit."""
    original_add = CommitLog.add
    call_counter = count()

    def add_or_fail(commit_log: CommitLog, name: str) -> None:
        if next(call_counter) == num_commits:
            raise SimulatedJobFailure
        original_add(commit_log, name)

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedJobFailure):
        patch.setattr(CommitLog, "add", add_or_fail)
        yield
        pytest.fail("The job ended before its stop")


def split_into_three_batches(df, key: str) -> list:
    return [df.filter(F.pmod(F.hash(key), F.lit(3)) == bucket) for bucket in range(3)]


def build_counting_model(spark):
    """Return a stub model and an accumulator that counts the texts it scores."""
    scored_count = spark.sparkContext.accumulator(0)

    def network(ids, _):
        scored_count.add(len(ids))
        return np.zeros((len(ids), 2))

    return NeuralClassifier(WordHashTokenizer(), lambda: network), scored_count


def test_commit_log_lists_names_in_descending_order(spark, tmp_path):
    commit_log = CommitLog(spark, f"{tmp_path}/odd [name] 10:30*")
    assert list(commit_log) == []
    for name in "bdac":
        commit_log.add(name)
    assert list(commit_log) == list("dcba")


def test_uncommitted_snapshot_is_never_read(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(1))
    with stop_after(0):
        table.publish(spark.range(5))
    assert table.read().count() == 1


def test_keyed_table_keeps_latest_version_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", ["version"], max_changes=2)
    for step, version in enumerate([3, 1, 9, 2, 5]):
        table.upsert(
            create_local_dataframe(
                spark, [(-1, version), (step, 0)], "key int, version int"
            )
        )
    assert_same_rows(table.read(), [(-1, 9), *[(step, 0) for step in range(5)]])
    assert table.all_versions().count() == 7


def test_record_store_keeps_latest_valid_delivery_per_path(spark, odd_tables, tmp_path):
    deliveries_df = odd_tables.read("csv_files")
    store = RecordStore(spark, str(tmp_path))
    first_df, second_df, third_df = split_into_three_batches(deliveries_df, "file_id")
    store.merge(third_df)
    records_before = store.records().collect()
    with stop_after(1):
        store.merge(first_df)
    assert sorted(store.records().collect()) == sorted(records_before)
    for batch_df in (first_df, second_df, third_df):
        store.merge(batch_df)
        if batch_df is first_df:
            store.compact()

    validated = (
        validate_deliveries(deliveries_df).orderBy("modified_at", "file_id").collect()
    )
    latest_file_ids = {
        row.file_path: row.file_id for row in validated if row.status == "ok"
    }
    expected_df = extract_delivery_records(deliveries_df).filter(
        F.col("file_id").isin(*latest_file_ids.values())
    )
    assert sorted(store.records().select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
    rejected = [(row.file_id, row.status) for row in validated if row.status != "ok"]
    assert_same_rows(store.rejected().select("file_id", "status"), rejected)


def test_prediction_store_keeps_prediction_for_latest_text_per_id(
    spark, odd_tables, tmp_path
):
    texts_df = odd_tables.read("test_texts")
    model = odd_tables.model()
    store = PredictionStore(spark, str(tmp_path))
    first_df, second_df, third_df = split_into_three_batches(texts_df, "row_id")
    with stop_after(1):
        store.merge(first_df, model, "1")
    for batch_id, batch_df in {
        "3": third_df,
        "1": first_df,
        "2": second_df,
        "1 again": first_df,
    }.items():
        store.merge(batch_df, model, batch_id)

    sorted_rows = score(texts_df, model).orderBy("received_at", "row_id").collect()
    latest_by_id = {
        row.id: (row.id, row.row_id, row.received_at, row.label) for row in sorted_rows
    }
    del latest_by_id[None]
    assert sorted(store.predictions().collect()) == sorted(latest_by_id.values())
    assert sorted(store.rejected().collect()) == sorted(
        texts_df.filter("id IS NULL").collect()
    )


def test_upsert_does_not_rescore_replayed_batches(spark, odd_tables, tmp_path):
    texts_df, (model, scored_count) = odd_tables.read(
        "test_texts"
    ), build_counting_model(spark)
    for batch_id, batch_df in (
        list(enumerate(split_into_three_batches(texts_df, "row_id"))) * 2
    ):
        PredictionStore(spark, str(tmp_path)).merge(
            batch_df, model, f"inbox/{batch_id}:00"
        )
    assert scored_count.value == texts_df.filter("id IS NOT NULL").count()


@pytest.mark.parametrize("finished_days", [0, 12])
def test_daily_predictions_resume_after_failure(
    spark, odd_tables, tmp_path, finished_days
):
    texts_df = odd_tables.read("test_texts")
    model = odd_tables.model()
    daily = DailyPredictions(spark, str(tmp_path))
    with stop_after(finished_days):
        daily.catch_up(texts_df, model)
    # Write a truncated Parquet file to simulate a crash while writing the next day's partition.
    partial_dir = daily.day_folder("killed", daily.pending_days(texts_df)[0])
    files.write_bytes(spark, f"{partial_dir}/a.parquet", b"PAR1")
    committed_days = set(daily.finished_days())
    assert len(committed_days) == finished_days
    assert {row.received_day for row in daily.read().collect()} == committed_days

    assert committed_days.isdisjoint(daily.catch_up(texts_df, model))
    assert daily.catch_up(texts_df, model) == []
    expected_df = score(texts_df, model).select(
        "row_id", "id", utc_day(F.col("received_at")), "label"
    )
    assert_same_rows(daily.read(), expected_df.collect())


def test_log_rows_are_counted_once_across_batches_and_failures(
    spark, odd_tables, odd_folder, tmp_path
):
    log_df = odd_tables.read("eval_logits")
    store = MetricsStore(spark, str(tmp_path))
    store.merge(log_df.filter("run_id < 0 AND row_id > 2000"))
    store.merge(log_df.filter("run_id >= 0 AND row_id > 2000"))
    with stop_after(0):
        store.merge(log_df)
    store.merge(log_df.filter("row_id < 3000"))
    assert_matches_sql(
        store.metrics().drop("is_best"), logs.EPOCH_METRICS_SQL, odd_folder
    )


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in str(leaf)
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_log_merge_does_not_read_or_rewrite_unrelated_history(spark, tmp_path):
    store = MetricsStore(spark, str(tmp_path))
    scanned_counts = []
    for run in range(1, 21):
        # Each batch contains a new run and one late-arriving row from the previous run.
        rows = [(run, 1, row_id, 0, [1.0, 0.0]) for row_id in range(10)] + [
            (run - 1, 1, 99, 0, [1.0])
        ]
        log_df = create_local_dataframe(spark, rows, LOG_SCHEMA).coalesce(1)
        if run in (2, 20):
            scanned_counts.append(count_scanned_rows(store.counted_keys(log_df)))
        store.merge(log_df)
    assert scanned_counts == [10, 10]
    assert SnapshotTable(spark, f"{tmp_path}/class_counts").read().count() == 21


def test_delivery_merge_does_not_read_unrelated_history(spark, tmp_path, monkeypatch):
    store = RecordStore(spark, str(tmp_path))
    lookups = []
    monkeypatch.setattr(
        ingest, "materialize", lambda df: lookups.append(df) or materialize(df)
    )
    for file_id in (*range(20), 19):
        row = (
            file_id,
            f"day-{file_id:02d}.csv",
            "train",
            START_TIME,
            b"text,label\na,b",
        )
        store.merge(create_local_dataframe(spark, [row], RAW_FILE_SCHEMA))
    assert [count_scanned_rows(lookups[index]) for index in (0, -2, -1)] == [0, 0, 1]
    assert len(list((tmp_path / "loads").iterdir())) == 20
    store.compact()
    assert len({path.split("/")[-2] for path in store.records().inputFiles()}) == 1
    assert store.records().count() == 20


def test_late_arriving_rows_for_committed_days_are_scored_once(
    spark, odd_tables, tmp_path
):
    texts_df, (model, scored_count) = odd_tables.read(
        "test_texts"
    ), build_counting_model(spark)
    first_df, second_df, third_df = split_into_three_batches(texts_df, "row_id")
    daily = DailyPredictions(spark, str(tmp_path))
    for batch_df in (first_df, first_df.union(second_df), third_df):
        daily.catch_up(batch_df, model, days_per_step=100)
    assert sorted(daily.read().select("row_id").collect()) == sorted(
        texts_df[["row_id"]].collect()
    )
    assert scored_count.value == texts_df.count()


def test_catch_up_does_not_rescan_source_for_each_step(spark, odd_tables, tmp_path):
    texts_df = odd_tables.read("test_texts")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = texts_df.mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), texts_df.schema
    )
    days = DailyPredictions(spark, str(tmp_path)).catch_up(
        instrumented_df, odd_tables.model(), 5
    )
    # Expect two scans: one to find the pending days and one to read their texts.
    assert len(days) > 10 and rows_read.value == 2 * texts_df.count()
