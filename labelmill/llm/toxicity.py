"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as a word that is
only toxic when it co-occurs with the name of a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm import batches
from labelmill.llm.factorization import FactorizationMachine, FitConfig
from labelmill.llm.frames import materialize
from labelmill.models.arrays import to_list_array

TOXICITY_THRESHOLD = 0.7
STEM_LENGTH = 4

# G-test critical value at p = 0.001. Terms above it are considered discriminative.
_MIN_TERM_SIGNIFICANCE = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes and the factorization machine that uses them as features."""

    terms: pa.Array
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 10_000,
        max_discriminative_terms: int = 1536,
        max_frequent_terms: int = 512,
        settings: FitConfig = FitConfig(),
    ) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Training uses a deduplicated random sample of at most ``rows_per_class`` rows per label.
        The features are the ``max_discriminative_terms`` terms that best separate the classes and
        the ``max_frequent_terms`` most frequent terms, which may matter only in interactions.
        These three limits also bound the data collected to the driver. Without labels, all scores
        are 0.5.
        """
        examples = _sample_per_class(docs, labels, rows_per_class, settings.seed)
        examples = examples.select(
            "toxic", batches.text_udf(hashed_terms, "array<bigint>")("text")
        )
        examples = materialize(
            examples.toDF("toxic", "terms").distinct(), "toxicity-examples"
        )
        terms = _select_terms(examples, max_discriminative_terms, max_frequent_terms)

        def to_feature_indices(term_lists: pa.Array) -> pa.Array:
            indices = pc.index_in(term_lists.flatten(), terms)
            row_indices = np.repeat(
                np.arange(len(term_lists)), term_lists.value_lengths()
            )
            is_known = indices.is_valid().to_numpy(zero_copy_only=False)
            return to_list_array(
                indices.drop_null(),
                np.bincount(row_indices[is_known], minlength=len(term_lists)),
            )

        features = F.arrow_udf(to_feature_indices, "array<int>")("terms").alias(
            "features"
        )
        train_data = examples.select(
            "toxic", F.xxhash64("terms", "toxic").alias("place"), features
        )
        train_data = train_data.orderBy("place").limit(2 * rows_per_class).toArrow()
        feature_lists = train_data["features"].combine_chunks()
        targets = train_data["toxic"].to_numpy()
        return cls(
            terms,
            FactorizationMachine.fit(feature_lists, targets, len(terms), settings),
        )

    def probability(self, text: Column) -> Column:
        """Return each full text's toxicity probability, or the prior if it is null or has no terms."""
        return batches.text_udf(self._probabilities, "double")(text)

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) without a shuffle."""
        scored = docs.withColumn("score", self.probability(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep the rows that score below the threshold, leaving the schema unchanged."""
        return docs.filter(self.probability(F.col("text")) < threshold)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.machine.probabilities(hashed_terms(texts, self.terms)))


def hashed_terms(texts: pa.Array, known: pa.Array | None = None) -> pa.ListArray:
    """Return each text's sorted, distinct term hashes, or their indices in ``known`` if given.

    A term is a lowercased alphanumeric sequence. Terms longer than ``STEM_LENGTH`` also emit a
    prefix stem, so inflected forms that were not seen in training still match.
    """
    words, text_indices = batches.split_words(texts)
    words, word_codes = batches.dictionary_encode(words)
    parts = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    terms, word_indices = batches.flatten_non_empty(parts)
    has_stem = pc.utf8_length(terms).to_numpy() > STEM_LENGTH
    stems = pc.utf8_slice_codeunits(terms.filter(has_stem), 0, STEM_LENGTH)
    hashes = np.concatenate([batches.hash_strings(terms), ~batches.hash_strings(stems)])
    word_indices = np.concatenate([word_indices, word_indices[has_stem]])
    if known is None:
        values, term_ids = np.unique(hashes, return_inverse=True)
    else:
        values = np.arange(len(known))
        term_ids = pc.index_in(hashes, known).fill_null(-1).to_numpy()
        word_indices = word_indices[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]

    counts = np.bincount(word_indices, minlength=len(words))
    starts = (np.cumsum(counts) - counts)[word_codes]
    counts = counts[word_codes]
    term_ids = term_ids[np.argsort(word_indices, kind="stable")][
        batches.ranges(starts, counts)
    ]
    pair_keys = batches.sorted_distinct(
        np.repeat(text_indices, counts) * len(values) + term_ids
    )
    text_indices, term_ids = np.divmod(pair_keys, max(len(values), 1))
    return to_list_array(
        values[term_ids], np.bincount(text_indices, minlength=len(texts))
    )


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, seed: int
) -> DataFrame:
    """Draw a stratified sample. Ids are sampled first so that the broadcast side stays bounded."""
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int"))
    doc_labels = doc_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    random_key = F.xxhash64(F.lit(seed), "doc_id")
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(random_key)
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sampled_labels = materialize(non_toxic.union(toxic), "toxicity-sample")
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def _select_terms(
    examples: DataFrame, max_discriminative: int, max_frequent: int
) -> pa.Array:
    num_rows, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    counts = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic"))
    counts = materialize(counts.filter("rows > 1"), "term-counts")

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0)
            for n in (toxic, total - toxic)
        )

    g_statistic = 2 * (
        log_likelihood(F.col("toxic"), F.col("rows"))
        + log_likelihood(num_toxic - F.col("toxic"), num_rows - F.col("rows"))
        - log_likelihood(F.lit(num_toxic), F.lit(num_rows))
    )
    discriminative = (
        counts.filter(g_statistic > _MIN_TERM_SIGNIFICANCE)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_discriminative)
    )
    frequent = counts.orderBy(F.desc("rows"), "term").limit(max_frequent)
    return discriminative.union(frequent).toArrow()["term"].unique().sort()
