"""Word counts of a corpus, and piece probabilities estimated from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded
from labelmill.llm.batches import split_words, iter_text_blocks
from labelmill.llm.frames import materialize
from labelmill.llm.lattice import Vocabulary

# The share of each estimate that stays with the vocabulary's own scores, so no piece is impossible.
PRIOR_WEIGHT = 0.01


def count_words(
    docs: DataFrame, group: Column, lower: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """A stored table of ``group`` (a number), ``word`` and ``count``, after ``lower`` on each text.

    Each block of texts is counted in its task, so a frequent word is no hot key.
    """

    def count(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for number in chunk["group"].unique():
                for _, texts in iter_text_blocks(
                    chunk["text"].filter(pc.equal(chunk["group"], number))
                ):
                    words, counts = (
                        split_words(lower(texts))[0].value_counts().flatten()
                    )
                    columns = [pa.repeat(number, len(words)), words, counts]
                    yield pa.record_batch(columns, ["group", "word", "count"])

    texts = docs.select(group.cast("int").alias("group"), "text")
    partial = texts.mapInArrow(count, "group int, word string, count bigint")
    return materialize(
        partial.groupBy("group", "word").agg(F.sum("count").alias("count")),
        "word-counts",
    )


def fit_piece_probabilities(
    word_counts: DataFrame, groups: int, vocabulary: Vocabulary, iterations: int
) -> np.ndarray:
    """Each piece's (row's) log probability in each group, by expectation maximization.

    The pieces themselves never change. Starting from the vocabulary's scores, each iteration is
    one job that spreads every distinct word's count over all of its segmentations. A group
    without words keeps the vocabulary's scores.
    """
    prior = np.tile(np.exp(vocabulary.log_probabilities), (groups, 1))
    probabilities = prior
    for _ in range(iterations):
        uses = _compute_expected_counts(word_counts, vocabulary, np.log(probabilities))
        totals = uses.sum(axis=1, keepdims=True)
        shares = np.divide(uses, totals, out=prior.copy(), where=totals > 0)
        probabilities = (1 - PRIOR_WEIGHT) * shares + PRIOR_WEIGHT * prior
    return np.ascontiguousarray(np.log(probabilities).T)


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    def expect(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros_like(log_probabilities)
        for chunk in chunks:
            for group in chunk["group"].unique().to_pylist():
                rows = chunk.filter(pc.equal(chunk["group"], group))
                words = rows["word"]
                counts = rows["count"].to_numpy()
                uses[group] += vocabulary.expected_uses(
                    words, counts, log_probabilities[group]
                )
        cells = np.flatnonzero(uses)
        yield pa.record_batch({"cell": cells, "uses": uses.ravel()[cells]})

    sums = (
        word_counts.mapInArrow(expect, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    cells, uses = collect_bounded(sums, log_probabilities.size, "piece counts").columns
    total = np.zeros_like(log_probabilities)
    total.put(cells.to_numpy(), uses.to_numpy())
    return total
