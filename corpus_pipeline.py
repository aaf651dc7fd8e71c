"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one, and all but the last preserve the input schema.
Null text is treated as empty, empty input produces empty output, and extra columns of any name
pass through. Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``, and add
``--stages FOLDER`` to let an interrupted run resume after its last completed stage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import get_session, new_staging_path
from labelmill.llm import recipe
from labelmill.llm.columns import unique_column_name, word_count
from labelmill.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from labelmill.llm.jaccard_join import drop_near_duplicates
from labelmill.llm.packing import assemble_sequences, pack_pieces
from labelmill.llm.stages import run_stages
from labelmill.sources import files
from labelmill.sources.scans import repartition_small_scan
from labelmill.sources.tables import Tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled data in ``sf_dir`` and drop documents scoring >= 0.7."""
    return recipe.fit_toxicity_model(Tables(spark, sf_dir)).drop_toxic(
        repartition_small_scan(docs, "doc_id")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, DigestIndex.scratch(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.75 on five-word shingles)."""
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word count by dropping, keeping or repeating documents."""
    quality_col = unique_column_name(docs, "quality")
    weighted_df = recipe.with_quality_weight(docs, Tables(spark, sf_dir), quality_col)
    return recipe.MIXTURE.apply(
        weighted_df, word_count(F.col("text")), F.col(quality_col)
    ).drop(quality_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids, sequence and offset."""
    return pack_pieces(
        recipe.build_token_chunks(repartition_small_scan(docs, "doc_id")),
        recipe.SEQUENCE_LENGTH,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]
INPUT_TABLES = ("documents", "labels")


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to shared storage."""
    staging_dir = new_staging_path(spark, "corpus")
    return run_stages(Tables(spark, sf_dir), INPUT_TABLES, STAGES, staging_dir)[
        "packing"
    ]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, print each stage's row count, and write one row per training sequence."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="Parquet folder to create")
    parser.add_argument(
        "--stages", metavar="FOLDER", help="keeps finished stages for a restart"
    )
    args = parser.parse_args(argv)
    spark = get_session("labelmill corpus")
    if files.exists(spark, args.output):
        parser.exit(1, f"{args.output} exists already\n")
    staging_dir = args.stages or new_staging_path(spark, "corpus")
    results = run_stages(Tables(spark, args.tables), INPUT_TABLES, STAGES, staging_dir)
    for name, df in results.items():
        print(f"{name}: {df.count():,} rows")
    sequences = assemble_sequences(
        results["packing"], recipe.SEQUENCE_LENGTH, pad_id=recipe.EOS_TOKEN_ID
    )
    sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
