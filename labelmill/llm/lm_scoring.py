"""Text likelihood scoring with a subword lattice model and a word-count baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded
from labelmill.llm.batches import (
    dictionary_encode,
    split_words,
    iter_text_blocks,
    text_udf,
)
from labelmill.llm.lattice import Vocabulary
from labelmill.llm.unigrams import count_words, fit_piece_probabilities

SMOOTHING = 0.1
MAX_FREQUENT_WORD_BYTES = 64

_HISTOGRAM_BINS_PER_DOUBLING = 16
_LOCAL_SCORES_SCHEMA = "words bigint, frequent bigint, gain double, lattice double"
_RARE_WORDS_SCHEMA = "doc_id bigint, version bigint, word string, times int"


@dataclass(frozen=True)
class LatticeModel:
    """A language model with subword probabilities and exact word counts from the training data.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-sequence
    (EOS) token. ``word_counts`` grows with the corpus, so it is kept as a table on shared storage.
    """

    vocabulary: Vocabulary
    log_probabilities: np.ndarray
    word_counts: DataFrame
    train_docs: int
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: Vocabulary, iterations: int = 1
    ) -> LatticeModel:
        """Count all words and fit the subword probabilities to them in ``iterations`` passes.

        With zero iterations or no words, segmentations are weighted by the vocabulary's own scores.
        """
        counts = count_words(docs, F.lit(0), pc.ascii_lower)
        num_words, num_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        log_probs = fit_piece_probabilities(counts, 1, vocabulary, iterations)
        num_docs = docs.count()
        num_tokens = (num_words or 0) + num_docs
        return cls(
            vocabulary,
            log_probs,
            counts.drop("group"),
            num_docs,
            num_tokens,
            num_distinct + (num_docs > 0),
        )

    def score(self, docs: DataFrame, frequent_words: int = 2**18) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and scores.

        ``score`` is the log10 probability of the full text, summed over all segmentations, and
        ``perplexity`` is per token. ``base_score`` is the log10 probability under the word counts
        with additive smoothing. A null or empty text consists of only the EOS token. Each row is
        scored independently, even if its ID is null or duplicated.

        The counts of up to ``frequent_words`` common words are sent to every task, which keeps hot
        keys and most tokens out of the shuffle. All other words are joined with the full table.
        """
        frequent_counts = collect_frequent_words(self.word_counts, frequent_words)
        scorer = _BlockScorer(self.vocabulary, self.log_probabilities, frequent_counts)
        text_hash = F.xxhash64("text").alias("version")
        texts = docs.select(F.col("doc_id").cast("bigint"), text_hash, "text")
        scores = text_udf(scorer.local_scores, _LOCAL_SCORES_SCHEMA)("text")
        local_scores = texts.select(
            F.struct("doc_id", "version").alias("key"), scores.alias("local")
        )
        rare_sums = self._rare_word_sums(
            texts.mapInArrow(scorer.rare_words, _RARE_WORDS_SCHEMA)
        )

        # Rows with the same ID and text were aggregated together, so divide by their count.
        num_copies = F.col("rare") / (F.col("local.words") - F.col("local.frequent"))
        num_rare_known = F.coalesce(
            F.round(F.col("known") / num_copies), F.lit(0)
        ).cast("bigint")
        gain = F.col("local.gain") + F.coalesce(F.col("gain") / num_copies, F.lit(0))
        num_tokens = F.col("local.words") + 1
        oov_prob = SMOOTHING / (
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        base_score = (
            num_tokens * math.log10(oov_prob)
            + gain
            + math.log10(1 + self.train_docs / SMOOTHING)
        )
        eos_prob = (self.train_docs + 1) / (self.train_tokens + 2)
        score = (
            F.col("local.lattice")
            + (num_tokens - 1) * math.log10(1 - eos_prob)
            + math.log10(eos_prob)
        )
        return local_scores.join(rare_sums, "key", "left").select(
            "key.doc_id",
            num_tokens.alias("n_tokens"),
            (F.col("local.frequent") + num_rare_known + int(self.train_docs > 0)).alias(
                "n_known"
            ),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / num_tokens).alias("perplexity"),
        )

    def _rare_word_sums(self, rare_words: DataFrame) -> DataFrame:
        """Aggregate rare-word counts and gains per document.

        A word's gain is its log10 probability minus that of an out-of-vocabulary word.
        """
        occurrences = F.col("times")
        train_count = F.col("count")
        return (
            rare_words.join(self.word_counts, "word", "left")
            .groupBy("doc_id", "version")
            .agg(
                F.sum(occurrences).alias("rare"),
                F.sum(F.when(train_count > 0, occurrences)).alias("known"),
                F.sum(occurrences * F.log10(1 + train_count / SMOOTHING)).alias("gain"),
            )
            .select(F.struct("doc_id", "version").alias("key"), "rare", "known", "gain")
        )


def collect_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect the short words above a ``count`` threshold chosen to yield at most ``limit`` rows.

    The threshold is derived from a histogram, because a top-k query would send ``limit`` rows from
    every partition through a single task.
    """
    count = F.col("count")
    short_words = word_counts.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    histogram = short_words.groupBy(
        F.floor(F.log2(count) * _HISTOGRAM_BINS_PER_DOUBLING)
    )
    histogram = histogram.agg(
        F.max(count).alias("highest"), F.count("*").alias("words")
    )
    histogram = collect_bounded(
        histogram, 64 * _HISTOGRAM_BINS_PER_DOUBLING, "levels of word counts"
    )
    histogram = histogram.sort_by([("highest", "descending")])
    excluded_counts = histogram["highest"].to_numpy()[
        histogram["words"].to_numpy().cumsum() > limit
    ]
    return collect_bounded(
        short_words.filter(count > int(excluded_counts.max(initial=0))),
        limit,
        "common words",
    )


@dataclass(frozen=True)
class _BlockScorer:
    """The bounded-size part of the model, which is sent to every task."""

    vocabulary: Vocabulary
    log_probabilities: np.ndarray
    frequent: pa.Table

    def local_scores(self, texts: pa.Array) -> pa.Array:
        words, text_indices, word_indices, counts = self._look_up(texts)
        lattice_scores = self.vocabulary.word_scores(words, self.log_probabilities)[
            :, 0
        ] / math.log(10)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_indices, values.take(word_indices), len(texts)
            ).astype(values.dtype)

        sums = {
            "words": np.bincount(text_indices, minlength=len(texts)),
            "frequent": sum_by_text(np.sign(counts)),
            "gain": sum_by_text(np.log10(1 + counts / SMOOTHING)),
            "lattice": sum_by_text(lattice_scores),
        }
        return pa.StructArray.from_arrays(list(sums.values()), list(sums))

    def rare_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in iter_text_blocks(batch["text"]):
                words, text_indices, word_indices, counts = self._look_up(texts)
                pair_ids = (text_indices * len(words) + word_indices)[
                    counts.take(word_indices) == 0
                ]
                pair_ids, occurrences = np.unique(pair_ids, return_counts=True)
                row_indices, rare_indices = np.divmod(pair_ids, max(len(words), 1))
                keys = batch[block].select(["doc_id", "version"]).take(row_indices)
                with_words = keys.append_column("word", words.take(rare_indices))
                yield with_words.append_column(
                    "times", pa.array(occurrences, pa.int32())
                )

    def _look_up(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize the texts and look up their words in the frequent-word table.

        Returns the distinct words, each token's text index and word index, and each word's count
        (0 if it is not a frequent word).
        """
        tokens, text_indices = split_words(pc.ascii_lower(texts))
        words, word_indices = dictionary_encode(tokens)
        counts = self.frequent["count"].take(pc.index_in(words, self.frequent["word"]))
        return words, text_indices, word_indices, counts.fill_null(0).to_numpy()
