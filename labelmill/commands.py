"""CLI subcommand handlers. Each one passes its parsed arguments to a job."""

from __future__ import annotations

import inspect
import logging
from argparse import Namespace
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from labelmill.models.classifier import Backbone
from labelmill.models.neural import NeuralClassifier, make_onnx_loader
from labelmill.models.tokenizers import FileTokenizer, Markers
from labelmill.plans.checkpoints import RunFolders
from labelmill.plans.daily import DailyPredictions
from labelmill.plans.ingest import RecordStore
from labelmill.plans.predict import predict_file, predict_labels
from labelmill.plans.prepare import PreparedSplits, prepare_files
from labelmill.plans.subsets import make_subsets
from labelmill.plans.train import train_from_files, train_from_prepared
from labelmill.plans.upsert import PredictionStore
from labelmill.plans.workflows import (
    predict_deliveries,
    run_debug_profile,
    train_and_predict,
)
from labelmill.queries import (
    corpus,
    files,
    fits,
    logs,
    predictions,
    quality,
    splits,
    tokens,
)
from labelmill.settings import TrainingSettings
from labelmill.sources.deliveries import read_deliveries
from labelmill.sources.files import read_bytes, require_path
from labelmill.sources.model_store import load_model
from labelmill.sources.tables import Tables
from labelmill.streaming import jobs
from labelmill.streaming.sources import labelled_stream, log_stream, unlabelled_stream

logger = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (corpus, files, fits, logs, predictions, quality, splits, tokens)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
PREDICTION_STREAMS = {
    "predictions": jobs.append_predictions,
    "daily-counts": jobs.keep_daily_label_counts,
}
SUMMARY_STREAMS = {
    "epoch-metrics": (log_stream, jobs.keep_epoch_metrics),
    "vocabulary": (labelled_stream, jobs.keep_label_vocabulary),
    "class-sample": (labelled_stream, jobs.keep_class_sample),
}


def subset(spark: SparkSession, given: Namespace) -> None:
    """Write a small, shuffled, class-balanced train sample and the first rows of the dev set."""
    paths = given.train, given.dev, given.train_subset, given.dev_subset
    make_subsets(spark, *paths, given.per_class, given.dev_rows, given.seed)


def prepare(spark: SparkSession, given: Namespace) -> None:
    """Write encoded labels and token ids for 'train-prepared' or an external trainer."""
    tokenizer = Tables(spark, given.pretrained).tokenizer
    prepare_files(
        spark, given.train, given.dev, tokenizer, given.output, given.max_length
    )


def debug(spark: SparkSession, given: Namespace) -> None:
    """Smoke-test the setup by creating the subsets and training on them for one epoch."""
    inputs = given.train, given.dev, _backbone(spark, given), given.output
    run_debug_profile(spark, *inputs, _settings(given), given.per_class, given.dev_rows)


def train(spark: SparkSession, given: Namespace) -> None:
    """Train an adapter and a head on top of the frozen encoder, and keep the best epoch."""
    backbone = _backbone(spark, given)
    run_paths = RunFolders.under(given.output)
    train_from_files(
        spark,
        given.train,
        given.dev,
        backbone,
        run_paths,
        _settings(given),
        resume=given.resume,
    )


def train_prepared(spark: SparkSession, given: Namespace) -> None:
    """Train like 'train', but from the output of 'prepare' instead of the text files."""
    prepared = PreparedSplits(spark, given.prepared)
    backbone = Tables(spark, given.pretrained).backbone
    run_paths = RunFolders.under(given.output)
    train_from_prepared(
        prepared, backbone, run_paths, _settings(given), resume=given.resume
    )


def predict(spark: SparkSession, given: Namespace) -> None:
    """Predict labels for a test file with a model saved by 'train'."""
    encoder = Tables(spark, given.encoder_from).encoder if given.encoder_from else None
    predict_labels(spark, given.model, given.test, given.submission, encoder)


def predict_transformer(spark: SparkSession, given: Namespace) -> None:
    """Predict labels for a test file with the pretrained transformer and saved adapters."""
    saved_model = Tables(spark, given.tables).transformer(given.adapters)
    model = replace(saved_model, batch_size=given.texts_per_batch)
    predict_file(spark, model, given.test, given.submission)


def predict_onnx(spark: SparkSession, given: Namespace) -> None:
    """Predict labels for a test file with an externally trained ONNX model."""
    model = NeuralClassifier(
        FileTokenizer(read_bytes(spark, given.tokenizer), Markers(*given.markers)),
        make_onnx_loader(read_bytes(spark, given.network), given.providers),
        given.classes or (),
        given.max_length,
        given.texts_per_batch,
    )
    predict_file(spark, model, given.test, given.submission)


def predict_files(spark: SparkSession, given: Namespace) -> None:
    """Predict labels for a directory of raw test files, quarantining malformed files."""
    model = load_model(spark, given.model)
    predict_deliveries(read_deliveries(spark, given.input, "test"), model, given.output)


def predict_daily(spark: SparkSession, given: Namespace) -> None:
    """Backfill predictions day by day, skipping days completed by a previous run."""
    model = load_model(spark, given.model)
    DailyPredictions(spark, given.output).catch_up(
        _read_input_rows(spark, given), model
    )


def workflow(spark: SparkSession, given: Namespace) -> None:
    """Train a model and write a submission from a directory of raw train, dev and test files."""
    deliveries = read_deliveries(spark, given.input)
    train_and_predict(
        deliveries, _backbone(spark, given), given.output, _settings(given)
    )


def ingest(spark: SparkSession, given: Namespace) -> None:
    """Merge a directory of raw files into the records table."""
    RecordStore(spark, given.output).merge_inbox(given.input)
    logger.info("Merged %s into %s", given.input, given.output)


def upsert(spark: SparkSession, given: Namespace) -> None:
    """Upsert predictions for new and corrected texts into a table keyed by id."""
    texts = _read_input_rows(spark, given)
    model = load_model(spark, given.model)
    PredictionStore(spark, given.output).merge(texts, model, given.load)


def stream_labels(spark: SparkSession, given: Namespace) -> None:
    """Predict labels for a stream of texts, and write the predictions or their daily counts."""
    texts = unlabelled_stream(spark, given.rows)
    model = load_model(spark, given.model)
    PREDICTION_STREAMS[given.name](
        texts, model, given.output, given.interval
    ).awaitTermination()


def stream_summary(spark: SparkSession, given: Namespace) -> None:
    """Incrementally update a summary from a stream of labelled texts or logged logits."""
    read_stream, start_query = SUMMARY_STREAMS[given.name]
    start_query(
        read_stream(spark, given.rows), given.output, given.interval
    ).awaitTermination()


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    QUERIES[given.name](spark, given.tables).write.parquet(given.output)
    logger.info("Wrote %s to %s", given.name, given.output)


def _backbone(spark: SparkSession, given: Namespace) -> Backbone:
    return replace(
        Tables(spark, given.pretrained).backbone, max_length=given.max_length
    )


def _settings(given: Namespace) -> TrainingSettings:
    field_names = [field.name for field in fields(TrainingSettings)]
    return TrainingSettings(**{name: getattr(given, name) for name in field_names})


def _read_input_rows(spark: SparkSession, given: Namespace) -> DataFrame:
    require_path(spark, given.rows, "Table")
    return spark.read.parquet(given.rows)
