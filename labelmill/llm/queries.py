"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
for a subset of the documents, ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm import recipe
from labelmill.llm.columns import in_fold, word_count
from labelmill.llm.embedding_dedup import find_embedding_duplicates
from labelmill.llm.exact_dedup import DigestIndex
from labelmill.llm.frames import materialize
from labelmill.llm.jaccard_join import find_jaccard_clusters
from labelmill.llm.language_id import LanguageIdentifier
from labelmill.llm.licenses import scan_licenses
from labelmill.llm.lm_scoring import LatticeModel
from labelmill.llm.packing import pack_pieces
from labelmill.llm.url_rules import classify_urls
from labelmill.sources.tables import Tables


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, its cluster and keep flag."""
    return find_embedding_duplicates(Tables(spark, sf_dir).read("embeddings"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's digest, duplicate group size and retained ID (the group's largest)."""
    dedup_results = DigestIndex.scratch(spark).add(
        Tables(spark, sf_dir).read("documents")
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive kind and the sentence labels."""
    return scan_licenses(Tables(spark, sf_dir).read_spread("documents")).select(
        "doc_id",
        F.nullif(F.array_join("licenses", " AND "), F.lit("")).alias("license"),
        "license_kind",
        F.array_join(F.flatten("license_sentences.names"), " ").alias("sentence_names"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    tables = Tables(spark, sf_dir)
    held_out = in_fold(*recipe.TOXICITY_HOLDOUT_FOLD)
    scored = recipe.fit_toxicity_model(tables).score(tables.read_spread("documents"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, its source's target and the words it adds to the mix."""
    tables = Tables(spark, sf_dir)
    size = F.col("size")
    with_size = tables.read_spread("documents").withColumn(
        "size", word_count(F.col("text"))
    )
    with_quality = materialize(
        recipe.with_quality_weight(with_size.select("doc_id", "source", size), tables),
        "sizes",
    )
    mix_plan = recipe.MIXTURE.plan(with_quality, size, F.col("quality"))
    sampled_words = (size * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", size, "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by the configured rules, falling back to rules mined from their output."""
    classified = classify_urls(Tables(spark, sf_dir).read("pages"), recipe.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = Tables(spark, sf_dir).read_spread("documents")
    held_out = in_fold(0, 5)
    predictions = LanguageIdentifier.fit(
        docs.filter(~held_out), recipe.vocabulary()
    ).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log10 probability, holding out a tenth of them from training."""
    docs = Tables(spark, sf_dir).read_spread("documents")
    held_out = in_fold(0, 10)
    model = LatticeModel.fit(docs.filter(~held_out), recipe.vocabulary())
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.75 on five-word shingles."""
    return find_jaccard_clusters(Tables(spark, sf_dir).read_spread("documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ID checksum."""
    chunks = recipe.build_token_chunks(Tables(spark, sf_dir).read_spread("documents"))
    return pack_pieces(chunks.drop("token_ids"), recipe.SEQUENCE_LENGTH)


EXACT_DUPLICATES_SQL = """
    SELECT doc_id,
           max(doc_id) OVER same AS keep_id,
           count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
