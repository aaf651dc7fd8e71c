"""Small train and dev subsets for smoke-testing a configuration before a full run."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import SparkSession

from labelmill.cluster import materialize
from labelmill.operators.labels import collect_label_counts
from labelmill.operators.ordering import head
from labelmill.operators.sampling import shuffle_sort_keys, stratified_sample
from labelmill.settings import DEBUG_DEV_ROWS, DEBUG_ROWS_PER_CLASS, SEED
from labelmill.sources import files
from labelmill.sources.csv_files import LABELLED_COLUMNS, read_split, write_csv

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SubsetReport:
    """Row counts of the written subsets, with labels in descending order of frequency."""

    train_rows: int
    dev_rows: int
    train_rows_per_label: dict[str, int]


def make_subsets(
    spark: SparkSession,
    train_path: str,
    dev_path: str,
    train_subset_path: str,
    dev_subset_path: str,
    rows_per_class: int = DEBUG_ROWS_PER_CLASS,
    dev_rows: int = DEBUG_DEV_ROWS,
    seed: int = SEED,
) -> SubsetReport:
    """Write a shuffled, stratified sample of train and the first ``dev_rows`` rows of dev.

    The sample takes ``rows_per_class`` rows per label and excludes unlabelled rows. Both subsets
    keep all columns, and ``row_id`` identifies each record's source row in the full split.
    """
    files.require_no_path_overlap(spark, train_subset_path, train_path, dev_path)
    files.require_no_path_overlap(
        spark, dev_subset_path, train_path, dev_path, train_subset_path
    )
    train = read_split(spark, train_path, LABELLED_COLUMNS)
    dev = read_split(spark, dev_path, LABELLED_COLUMNS)
    train_subset = materialize(stratified_sample(train, rows_per_class, seed=seed))
    dev_subset = materialize(head(dev, dev_rows))

    write_csv(train_subset.orderBy(*shuffle_sort_keys(seed=seed)), train_subset_path)
    write_csv(dev_subset.orderBy("row_id"), dev_subset_path)

    label_counts = dict(Counter(collect_label_counts(train_subset)).most_common())
    report = SubsetReport(sum(label_counts.values()), dev_subset.count(), label_counts)
    logger.info(
        "Wrote %d rows to %s: %s", report.train_rows, train_subset_path, label_counts
    )
    logger.info("Wrote %d rows to %s", report.dev_rows, dev_subset_path)
    return report
