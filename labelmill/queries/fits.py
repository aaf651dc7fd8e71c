"""Queries that fit models on the stored splits, writing to the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import (
    create_local_dataframe,
    new_staging_path,
    materialize_table,
)
from labelmill.functions.text import null_if_missing
from labelmill.models.tokenizers import WordHashTokenizer
from labelmill.operators.evaluation import argmin_loss
from labelmill.operators.labels import class_sizes
from labelmill.operators.metrics import METRIC_COLUMNS
from labelmill.operators.scoring import featurize, score, with_confidence
from labelmill.plans import experiments
from labelmill.plans.baselines import train_on_embeddings, train_on_token_counts
from labelmill.plans.checkpoints import RunFolders
from labelmill.plans.prepare import PreparedSplits
from labelmill.plans.releases import continue_training
from labelmill.plans.train import train_classifier, train_from_prepared
from labelmill.settings import TrainingSettings
from labelmill.sources.csv_files import LABELLED_COLUMNS
from labelmill.sources.scans import repartition_small_scan
from labelmill.sources.tables import Tables
from labelmill.training.softmax_head import FittedHead, fit_classifier

WEIGHT_DECAYS = (0.001, 0.01, 0.1)
ADAPTER_RANKS = (2, 16)
CLASS_CAPS = (20, 200, 2000)
EMBEDDING_DIMENSION = 64

# A labelled document is held out for dev when doc_id % DEV_DIVISOR == DEV_REMAINDER.
DEV_DIVISOR, DEV_REMAINDER = 5, 3

_METRICS_SCHEMA = "eval_loss double, accuracy double, f1_weighted double"


def fit_softmax_head(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear head on the train split's frozen encoder features; return one row per class."""
    tables = Tables(spark, folder)
    classes = list(class_sizes(tables.read("train_texts")))
    examples = featurize(tables.read_spread("train_texts"), tables.backbone)
    fitted = fit_classifier(examples, classes, tables.backbone.featurizer.dimension)
    return _build_class_summary(spark, fitted)


def fit_head_on_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear head on ``embeddings`` from an external encoder; return one row per class."""
    embeddings = Tables(spark, folder).read_spread("embeddings")
    run = train_on_embeddings(embeddings, EMBEDDING_DIMENSION, key="vec_id")
    return _build_class_summary(spark, run.fitted).select(
        F.col("label").cast("int"), "row_count", "weights", "bias", "objective"
    )


def fit_hashed_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a classifier on hashed subword counts only and return its dev predictions."""
    tables = Tables(spark, folder)
    train = tables.read_spread("train_texts")
    dev = tables.read_spread("dev_texts")
    run = train_on_token_counts(
        train, dev, tables.tokenizer, new_staging_path(spark, "model")
    )
    return with_confidence(run.scored_dev).select(
        "row_id",
        "label",
        F.col("label").isin(*run.model.class_names).alias("is_known"),
        "predicted_label",
        "confidence",
    )


def train_with_numeric_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the numeric quality values in ``labels`` and predict a label for all ``documents``.

    One fifth of the labelled documents form the dev split; unlabelled ones form the test split.
    """
    tables = Tables(spark, folder)
    work_dir = new_staging_path(spark, "training")
    quality = tables.read("labels").select(
        "doc_id", F.col("quality").cast("string").alias("label")
    )
    split_name = (
        F.when(F.col("label").isNull(), "test")
        .when(F.pmod("doc_id", F.lit(DEV_DIVISOR)) == DEV_REMAINDER, "dev")
        .otherwise("train")
    )
    joined = (
        tables.read("documents")
        .select("doc_id", "text")
        .join(quality, "doc_id", "left")
    )
    staged = materialize_table(
        joined.withColumn("split_name", split_name), f"{work_dir}/documents"
    )
    documents = repartition_small_scan(staged, "doc_id")
    train, dev = (
        documents.filter(F.col("split_name") == name) for name in ("train", "dev")
    )
    tokenizer = WordHashTokenizer(digest="crc32")
    run = train_on_token_counts(
        train, dev, tokenizer, f"{work_dir}/model", key="doc_id"
    )
    scored = score(documents, run.model, "predicted_label")
    return scored.select("doc_id", "split_name", "label", "predicted_label")


def train_low_rank_adapter(spark: SparkSession, folder: str) -> DataFrame:
    """Train a rank-16 adapter and a head for three epochs.

    Return one row per epoch, with the weights in the saved-model layout.
    """
    tables = Tables(spark, folder)
    train = tables.read_spread("train_texts")
    dev = tables.read_spread("dev_texts")
    run_paths = RunFolders.under(new_staging_path(spark, "training"))
    run = train_classifier(train, dev, tables.backbone, run_paths, save_encoder=False)
    rows = [
        {**record, **checkpoint.weights.to_record()}
        for record, checkpoint in zip(run.epoch_records, run.checkpoints)
    ]
    schema = (
        "epoch int, class_names array<string>, trainable_parameters bigint, dev_rows bigint, "
        "adapter_a array<double>, adapter_b array<double>, head_weight array<double>, "
        "head_bias array<double>, eval_loss double, accuracy double"
    )
    return create_local_dataframe(spark, rows, schema)


def train_from_prepared_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize both splits once, train on the stored token ids, and return the training history."""
    tables = Tables(spark, folder)
    work_dir = new_staging_path(spark, "training")
    csv_null_exprs = {name: null_if_missing(F.col(name)) for name in LABELLED_COLUMNS}
    splits = [
        tables.read_spread(f"{n}_texts").withColumns(csv_null_exprs)
        for n in ("train", "dev")
    ]
    prepared = PreparedSplits.write(*splits, tables.tokenizer, f"{work_dir}/prepared")
    run = train_from_prepared(prepared, tables.backbone, RunFolders.under(work_dir))
    train_tokens = prepared.split("train").agg(F.sum(F.size("input_ids"))).first()[0]
    return run.history.read().select(
        "epoch",
        "num_labels",
        "train_rows",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "dev_rows",
        "train_loss",
        *METRIC_COLUMNS,
        "is_best",
    )


def continue_from_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the current model's head for three more epochs on the train split.

    Return the saved weights as epoch 0, followed by the weights after each epoch.
    """
    tables = Tables(spark, folder)
    train = tables.read_spread("train_texts")
    run = continue_training(tables.model(), train, new_staging_path(spark, "model"))
    rows = [
        {
            "epoch": epoch,
            "train_rows": run.train_rows,
            "skipped_rows": run.skipped_rows,
            "start_loss": run.epochs[0].objective,
            "train_loss": fitted.objective,
            **fitted.head.to_record(),
        }
        for epoch, fitted in enumerate(run.epochs)
    ]
    schema = (
        "epoch int, train_rows bigint, skipped_rows bigint, start_loss double, "
        "train_loss double, head_weight array<double>, head_bias array<double>"
    )
    return create_local_dataframe(spark, rows, schema)


def tune_weight_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the head's dev metrics for each weight decay, flagging the lowest loss."""
    tables = Tables(spark, folder)
    train = tables.read_spread("train_texts")
    dev = tables.read_spread("dev_texts")
    model_folder = new_staging_path(spark, "model")
    tuning = experiments.tune_weight_decay(
        train, dev, tables.backbone, WEIGHT_DECAYS, model_folder
    )
    rows = [
        {
            "setting": index + 1,
            "weight_decay": WEIGHT_DECAYS[index],
            "is_best": index == tuning.best,
            **trial.to_record(),
        }
        for index, trial in enumerate(tuning.trials)
    ]
    schema = (
        "setting int, weight_decay double, train_rows bigint, dev_rows bigint, objective double, "
        f"{_METRICS_SCHEMA}, is_best boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def compare_adapter_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare best-epoch dev metrics and parameter counts for a small and the default rank."""
    tables = Tables(spark, folder)
    train = tables.read_spread("train_texts")
    dev = tables.read_spread("dev_texts")
    candidates = [
        TrainingSettings(adapter_rank=r, adapter_alpha=2 * r) for r in ADAPTER_RANKS
    ]
    work_dir = new_staging_path(spark, "training")
    runs = experiments.compare_settings(
        train, dev, tables.backbone, candidates, work_dir
    )
    best_index = argmin_loss([run.best.evaluation for run in runs])
    rows = [
        {**record, "adapter_rank": ADAPTER_RANKS[index], "is_best": index == best_index}
        for index, run in enumerate(runs)
        for record in run.epoch_records
        if record["is_best"]
    ]
    schema = (
        "adapter_rank int, trainable_parameters bigint, epoch int, dev_rows bigint, "
        f"{_METRICS_SCHEMA}, is_best boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def learning_curve_by_class_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Return dev metrics for increasing caps on the number of train rows per class."""
    tables = Tables(spark, folder)
    train = tables.read_spread("train_texts")
    dev = tables.read_spread("dev_texts")
    trials = experiments.compute_learning_curve(train, dev, tables.backbone, CLASS_CAPS)
    rows = [{"class_cap": cap, **trial.to_record()} for cap, trial in trials.items()]
    schema = f"class_cap int, train_rows bigint, num_labels int, dev_rows bigint, {_METRICS_SCHEMA}"
    return create_local_dataframe(spark, rows, schema)


def cross_validate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fold and out-of-fold prediction for every train row."""
    tables = Tables(spark, folder)
    train = tables.read_spread("train_texts")
    return experiments.cross_validate(train, tables.backbone).predictions


def _build_class_summary(spark: SparkSession, fitted: FittedHead) -> DataFrame:
    head = fitted.head
    classes = zip(
        head.class_names, fitted.class_sizes, head.weight.tolist(), head.bias.tolist()
    )
    return create_local_dataframe(
        spark,
        [
            (i, *row, fitted.objective, head.trainable_parameters)
            for i, row in enumerate(classes)
        ],
        "label_id int, label string, row_count bigint, weights array<double>, bias double, "
        "objective double, trainable_parameters bigint",
    )
