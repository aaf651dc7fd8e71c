"""End-to-end tests for the CLI commands. All file contents are synthetic."""

from __future__ import annotations

import csv
import subprocess
import sys
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tokenizers

import labelmill
from labelmill import cli
from labelmill.plans.daily import DailyPredictions
from labelmill.plans.ingest import RecordStore
from labelmill.plans.prepare import PreparedSplits
from labelmill.plans.upsert import PredictionStore
from labelmill.sources.model_store import load_weights, save_model
from labelmill.sources.stored_tables import SnapshotTable
from labelmill.streaming import jobs
from tests.comparing import read_exported_records
from tests.made_up_project import CLASS_LETTERS, generate_text
from tests.onnx_graph import build_sum_model

LABELS = list(CLASS_LETTERS)
TEST_IDS = ["9", "007", "", "9", str(2**64 + 1), "a,b"]
TEST_LABELS = LABELS * 2
EXPECTED_SUBMISSION = [
    {"id": key, "label": label} for key, label in zip(TEST_IDS, TEST_LABELS)
]


@pytest.fixture
def run(spark, odd_folder, tmp_path):
    """Return a CLI runner. ``~`` expands to a directory with train, dev and test files (no row key)."""
    rng = Random(0)
    records_by_split = {
        "train": [
            ("label", "text"),
            *[(label, generate_text(rng, label)) for label in LABELS * 60],
        ],
        "dev": [
            ("text", "label"),
            ("a", "new"),
            *[(generate_text(rng, label), label) for label in LABELS * 9],
        ],
        "test": [
            ("id", "text"),
            *[(r["id"], generate_text(rng, r["label"])) for r in EXPECTED_SUBMISSION],
        ],
    }
    (tmp_path / "in").mkdir()
    for name, records in records_by_split.items():
        with open(
            tmp_path / "in" / f"{name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(records)

    def run_command(command: str) -> int:
        command = command.replace("SPLITS", "--train ~/in/train.csv --dev ~/in/dev.csv")
        args = [arg.replace("TABLES", odd_folder) for arg in command.split()]
        return cli.main([arg.replace("~", str(tmp_path)) for arg in args])

    return run_command


def test_subset(run, tmp_path, caplog):
    command = (
        "subset SPLITS --train-subset ~/a --dev-subset ~/b --per-class 5 --dev-rows 3"
    )
    assert run(command) == 0
    sample = read_exported_records(tmp_path / "a")
    assert Counter(record["label"] for record in sample) == dict.fromkeys(LABELS, 5)
    assert [record["label"] for record in read_exported_records(tmp_path / "b")] == [
        "new",
        *LABELS[:2],
    ]
    assert "Wrote 15 rows" in caplog.text
    assert "'human': 5" in caplog.text
    assert run(f"{command} --seed 1") == 0
    assert read_exported_records(tmp_path / "a") != sample
    assert run(command) == 0
    assert read_exported_records(tmp_path / "a") == sample


def test_subset_does_not_overwrite_input_or_other_subset(run, tmp_path):
    assert run("subset SPLITS --train-subset ~/a --dev-subset ~/a") == 1
    assert run("subset SPLITS --train-subset ~/a --dev-subset ~/b") == 0
    assert (
        run("subset --train ~/a --dev ~/b --train-subset ~/c --dev-subset ~/c/../a")
        == 1
    )
    assert len(read_exported_records(tmp_path / "a")) == 60


def test_prepare_twice_then_train_without_source_texts(spark, run, tmp_path):
    for max_length in (6, 40):
        assert (
            run(
                f"prepare SPLITS --pretrained TABLES --output ~/ids --max-length {max_length}"
            )
            == 0
        )
    prepared = PreparedSplits(spark, f"{tmp_path}/ids")
    rows = prepared.tensors().orderBy("split_name", "row_id").collect()
    assert [row.label_id for row in rows] == [None] + [0, 1, 2] * 69
    assert {(len(row.input_ids), len(row.attention_mask)) for row in rows} == {(40, 40)}
    assert [
        row.label for row in prepared.vocabulary().orderBy("label_id").collect()
    ] == LABELS

    for name in ("train", "dev"):
        (tmp_path / "in" / f"{name}.csv").write_text("")
    assert (
        run(
            "train-prepared --prepared ~/ids --pretrained TABLES --output ~/out --epochs 2"
        )
        == 0
    )
    history = sorted(SnapshotTable(spark, f"{tmp_path}/out/history").read().collect())
    assert [row[:3] for row in history] == [(1, 3, 180), (2, 3, 180)]
    assert history[1].train_loss < history[0].train_loss and history[1].accuracy > 0.9


def test_train_then_predict(spark, run, tmp_path, caplog):
    assert (
        run(
            "train SPLITS --pretrained TABLES --output ~/out --epochs 2 --adapter-rank 4"
        )
        == 0
    )
    assert (
        load_weights(spark, f"{tmp_path}/out/checkpoints/epoch-2")[1]["dev"]["accuracy"]
        > 0.9
    )
    assert (
        run("predict --model ~/out/best_model --test ~/in/test.csv --submission ~/a/b")
        == 0
    )
    assert read_exported_records(tmp_path / "a" / "b") == EXPECTED_SUBMISSION
    for message in (
        "180 rows of 3 classes",
        "{'new': 1}",
        "parameters: 707",
        "Wrote 6 predictions",
    ):
        assert message in caplog.text
    checkpoint_options = "--model ~/out/checkpoints/epoch-2 --encoder-from TABLES"
    assert (
        run(f"predict {checkpoint_options} --test ~/in/test.csv --submission ~/a/b")
        == 0
    )
    assert read_exported_records(tmp_path / "a" / "b") == EXPECTED_SUBMISSION


def test_malformed_test_file_preserves_previous_submission(
    run, supplied_folder, tmp_path, caplog
):
    command = f"predict-transformer --tables {supplied_folder} --test ~/in/test.csv --submission ~/a"
    assert run(command) == 0
    (tmp_path / "in" / "test.csv").write_text('id,text\n1,a\n2,"never closed\n3,b\n')
    assert run(command) == 1
    assert "test.csv is refused: unclosed_quote on line 3" in caplog.text
    assert [
        record["id"] for record in read_exported_records(tmp_path / "a")
    ] == TEST_IDS


def test_debug_applies_settings_and_writes_separate_outputs(spark, run, tmp_path):
    options = "--per-class 5 --dev-rows 4 --seed 3"
    assert run(f"debug SPLITS --pretrained TABLES --output ~/out {options}") == 0
    outputs = (
        "train",
        "dev",
        "checkpoints",
        "best_model",
        "history",
        "unknown_dev_labels",
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        f"{name}_debug" for name in outputs
    }
    (epoch,) = SnapshotTable(spark, f"{tmp_path}/out/history_debug").read().collect()
    settings = load_weights(spark, f"{tmp_path}/out/best_model_debug")[1]["setup"][
        "settings"
    ]
    assert (
        epoch.train_rows,
        epoch.dev_rows,
        settings["seed"],
        settings["batch_size"],
    ) == (15, 3, 3, 2)


def test_workflow_then_predict_files(spark, run, tmp_path):
    (tmp_path / "in" / "test_broken.csv").write_text('id,text\n1,"never closed')
    assert run("workflow --input ~/in --pretrained TABLES --output ~/out") == 0
    assert read_exported_records(tmp_path / "out" / "submission") == EXPECTED_SUBMISSION
    quarantine_df = SnapshotTable(spark, f"{tmp_path}/out/quarantine").read()
    assert [row.status for row in quarantine_df.collect()] == ["malformed"]

    assert (
        run("predict-files --model ~/out/best_model --input ~/in --output ~/again") == 0
    )
    assert (
        read_exported_records(tmp_path / "again" / "submission") == EXPECTED_SUBMISSION
    )
    quarantine_df = SnapshotTable(spark, f"{tmp_path}/again/quarantine").read()
    assert Counter(row.status for row in quarantine_df.collect()) == {
        "malformed": 1,
        "missing_id": 2,
    }


def test_predict_with_onnx_model(run, tmp_path):
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel({"a": 3, "b": 4}, "a"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    scores = np.array([[9, 0], [0, 0], [0, 0], [1, 0], [0, 1]])
    (tmp_path / "model.onnx").write_bytes(build_sum_model(scores))
    (tmp_path / "test.csv").write_text("id,text\n1,a b a a\n2,b\n")
    options = "--network ~/model.onnx --tokenizer ~/tokenizer.json --markers 1 2 0 --classes first"
    assert run(f"predict-onnx {options} --test ~/test.csv --submission ~/labels") == 0
    assert [
        record["label"] for record in read_exported_records(tmp_path / "labels")
    ] == ["first", "1"]


def test_ingest_is_idempotent_and_picks_up_modified_files(spark, run, tmp_path):
    assert run("ingest --input ~/in --output ~/store") == 0
    stored_paths = set((tmp_path / "store").rglob("*"))
    assert run("ingest --input ~/in --output ~/store") == 0
    assert set((tmp_path / "store").rglob("*")) == stored_paths
    (tmp_path / "in" / "train.csv").write_text("text,label\nonly,one\n")
    (tmp_path / "in" / "test.csv").write_text("")
    assert run("ingest --input ~/in --output ~/store") == 0
    store = RecordStore(spark, f"{tmp_path}/store")
    split_counts = Counter(row.split_name for row in store.records().collect())
    assert split_counts == {"train": 1, "dev": 28, "test": 6}
    assert [row.status for row in store.rejected().collect()] == ["empty"]


def test_daily_upsert_and_stream_commands_persist_predictions(
    spark, odd_tables, run, tmp_path
):
    texts_df = odd_tables.read("test_texts")
    texts_df.write.parquet(f"{tmp_path}/texts")
    save_model(spark, odd_tables.model(), f"{tmp_path}/model")
    commands = {
        "a": "predict-daily",
        "b": "upsert --load 1",
        "c": "stream-labels predictions",
    }
    for output, command in commands.items():
        assert run(f"{command} --model ~/model --rows ~/texts --output ~/{output}") == 0
    ids_df = texts_df.select("id").dropna().distinct()
    assert DailyPredictions(spark, f"{tmp_path}/a").read().count() == texts_df.count()
    assert (
        PredictionStore(spark, f"{tmp_path}/b").predictions().count() == ids_df.count()
    )
    assert jobs.read_predictions(spark, f"{tmp_path}/c").count() == texts_df.count()


def test_stream_summary(spark, odd_tables, run, tmp_path):
    odd_tables.read("train_texts").filter("label = '007'").write.parquet(
        f"{tmp_path}/rows"
    )
    assert run("stream-summary vocabulary --rows ~/rows --output ~/out") == 0
    assert jobs.read_summary(spark, f"{tmp_path}/out").first()[:2] == ("007", 0)


def test_query(spark, run, tmp_path):
    assert run("query split_summary --tables TABLES --output ~/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    assert run("query split_summary --tables TABLES --output ~/out") == 1


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--train ~/absent.csv --dev ~/in/dev.csv", "absent.csv"),
        (
            "--train ~/in/train.csv --dev ~/in/test.csv",
            "test.csv has no column 'label'",
        ),
        ("SPLITS --epochs 0", "epochs must be positive"),
    ],
)
def test_invalid_input_logs_descriptive_error(run, caplog, options, complaint):
    assert run(f"train {options} --pretrained TABLES --output ~/out") == 1
    assert complaint in caplog.text


def test_malformed_dev_file_fails_training_before_writing_output(run, tmp_path, caplog):
    (tmp_path / "in" / "dev.csv").write_text("text,label\nhello,,human\n")
    assert run("train SPLITS --pretrained TABLES --output ~/out") == 1
    assert "dev.csv is refused: too_many_fields on line 2" in caplog.text
    assert not (tmp_path / "out").exists()


def test_process_returns_nonzero_exit_code_on_error(tmp_path):
    options = [
        "--model",
        str(tmp_path / "absent"),
        "--test",
        "unread",
        "--submission",
        "unwritten",
    ]
    command = [sys.executable, "-m", "labelmill"]
    root = Path(labelmill.__file__).parents[1]
    result = subprocess.run(
        [*command, "predict", *options],
        cwd=root,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "Model folder not found" in result.stderr
