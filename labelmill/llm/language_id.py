"""Language identification using unigram models that marginalize over subword segmentations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded, create_local_dataframe
from labelmill.llm.batches import dictionary_encode, split_words, text_udf
from labelmill.llm.columns import seeded_uniform, expand_struct
from labelmill.llm.lattice import Vocabulary
from labelmill.llm.unigrams import count_words, fit_piece_probabilities
from labelmill.models.arrays import softmax

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LANGUAGES_PER_PASS = 16


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with a shared vocabulary and one column of piece log probabilities per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        docs_per_language: int = 10_000,
        iterations: int = 2,
        seed: int = 42,
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns, ignoring rows with a null language.

        Languages with more than ``docs_per_language`` rows are randomly downsampled to that
        expected size. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
        """
        doc_counts = docs.filter(F.col("lang").isNotNull()).groupBy("lang").count()
        doc_counts = (
            collect_bounded(doc_counts, MAX_LANGUAGES, "languages")
            .sort_by("lang")
            .to_pydict()
        )
        languages = doc_counts["lang"]
        sample_rates = [docs_per_language / count for count in doc_counts["count"]]
        sample_rates_df = create_local_dataframe(
            docs.sparkSession,
            zip(languages, range(len(languages)), sample_rates),
            "lang string, number int, rate double",
        )
        sample_df = docs.select("doc_id", "text", "lang").join(
            F.broadcast(sample_rates_df), "lang"
        )
        sample_df = sample_df.filter(seeded_uniform(seed, "doc_id") < F.col("rate"))
        word_counts = count_words(sample_df, F.col("number"), pc.utf8_lower)
        log_probs = fit_piece_probabilities(
            word_counts, len(languages), vocabulary, iterations
        )
        return cls(vocabulary, languages, log_probs)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the whole text, and its ``score``.

        The score is the posterior probability under a uniform prior, and ties are broken
        alphabetically. Texts that are null or contain no letters get ``und`` with a score of 0, as
        do all texts if the model has no languages. Does not trigger a shuffle.
        """
        return expand_struct(
            docs, text_udf(self._verdicts, "lang_pred string, score double")("text")
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix of log likelihoods. Pieces never span two words."""
        words, text_indices = split_words(pc.utf8_lower(texts))
        unique_words, word_indices = dictionary_encode(words)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(self.languages), _LANGUAGES_PER_PASS):
            chunk_log_probs = self.log_probabilities[
                :, start : start + _LANGUAGES_PER_PASS
            ].copy()
            for lang_idx, scores in enumerate(
                self.vocabulary.word_scores(unique_words, chunk_log_probs).T, start
            ):
                totals[:, lang_idx] = np.bincount(
                    text_indices, scores.take(word_indices), len(texts)
                )
        return totals

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs[:, 1:] = softmax(self.log_likelihoods(texts)) * has_letter[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang_pred", "score"]
        )
