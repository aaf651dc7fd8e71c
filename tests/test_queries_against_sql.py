"""Tests that queries match their reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest

from labelmill.queries import corpus, files, logs, predictions, quality, splits, tokens
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    corpus.padding_cost_by_batch_size: corpus.PADDING_COSTS_SQL,
    corpus.tokenizer_coverage: corpus.TOKENIZER_COVERAGE_SQL,
    corpus.truncation_by_max_length: corpus.TRUNCATION_LOSSES_SQL,
    files.csv_round_trip: files.EXPORTED_TRAIN_SQL,
    files.predict_csv_files: files.DELIVERED_TEST_LABELS_SQL,
    files.read_csv_records: files.DELIVERED_RECORDS_SQL,
    files.validate_csv_files: files.FILE_STATUSES_SQL,
    logs.accuracy_by_confidence: logs.ACCURACY_BY_CONFIDENCE_SQL,
    logs.best_epoch_per_run: logs.BEST_EPOCHS_SQL,
    logs.compare_runs_paired: logs.PAIRED_RUNS_SQL,
    logs.confusion_counts: logs.CONFUSION_COUNTS_SQL,
    logs.decode_logged_predictions: logs.DECODED_PREDICTIONS_SQL,
    logs.epoch_metrics: logs.EPOCH_METRICS_SQL,
    logs.hardest_dev_rows: logs.HIGHEST_LOSS_DEV_ROWS_SQL,
    logs.metrics_by_source: logs.METRICS_BY_SOURCE_SQL,
    logs.metrics_by_token_length: logs.METRICS_BY_TOKEN_LENGTH_SQL,
    logs.per_class_scores: logs.PER_CLASS_SCORES_SQL,
    logs.prediction_flips: logs.PREDICTION_FLIPS_SQL,
    predictions.checkpoint_ensemble_submission: predictions.ENSEMBLE_LABELS_SQL,
    predictions.compare_model_predictions: predictions.LABEL_CHANGES_SQL,
    predictions.least_confident_predictions: predictions.LEAST_CONFIDENT_SQL,
    predictions.predicted_label_shares: predictions.PREDICTED_LABEL_SHARES_SQL,
    predictions.promote_best_checkpoint: predictions.BEST_CHECKPOINT_LABELS_SQL,
    predictions.score_embeddings: predictions.EMBEDDING_SCORES_SQL,
    predictions.score_texts: predictions.TEST_SCORES_SQL,
    quality.check_saved_models: quality.MODEL_CHECKS_SQL,
    quality.evaluate_checkpoints: quality.CHECKPOINT_METRICS_SQL,
    quality.evaluate_exported_models: quality.EXPORTED_MODEL_METRICS_SQL,
    quality.metrics_by_max_length: quality.METRICS_BY_MAX_LENGTH_SQL,
    splits.encode_labels: splits.ENCODED_LABELS_SQL,
    splits.label_distribution: splits.LABEL_DISTRIBUTION_SQL,
    splits.label_vocabulary: splits.LABEL_VOCABULARY_SQL,
    splits.shuffle_rows: splits.SHUFFLED_ROWS_SQL,
    splits.split_summary: splits.SPLIT_SUMMARY_SQL,
    splits.stratified_sample: splits.STRATIFIED_SAMPLE_SQL,
    splits.unseen_labels: splits.UNSEEN_LABELS_SQL,
    tokens.encode_texts: tokens.TEXT_VECTORS_SQL,
    tokens.hashed_token_features: tokens.HASHED_TOKEN_FEATURES_SQL,
    tokens.pad_inference_batches: tokens.PADDED_BATCHES_SQL,
    tokens.tokenize_subwords: tokens.TRAIN_SUBWORDS_SQL,
    tokens.tokenize_words: tokens.HASHED_WORD_IDS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)


@parametrize_queries
def test_query_matches_sql_on_empty_tables(spark, empty_folder, query):
    assert_matches_sql(query(spark, empty_folder), SQL_BY_QUERY[query], empty_folder)


@pytest.mark.parametrize("name", ["supplied_folder", "odd_folder", "empty_folder"])
def test_checkpoint_logits_match_run_log_schema_and_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    log_df = quality.log_checkpoint_logits(spark, folder)
    assert {("logits", "array<float>"), ("logged_at", "timestamp")} <= set(
        log_df.dtypes
    )
    assert set(spark.read.parquet(f"{folder}/eval_logits.parquet").columns) <= set(
        log_df.columns
    )
    # Use float32 tolerance: a double halfway between two floats may round to either one.
    assert_matches_sql(
        log_df.drop("logged_at"), quality.CHECKPOINT_LOGITS_SQL, folder, 2**-23
    )
