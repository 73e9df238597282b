"""Build a training mix from raw documents in five stages, writing each stage to Parquet.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Every stage preserves extra columns, regardless of name, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality_rules,
    repeats,
)
from funnel_analytics.llm.frames import read_table
from funnel_analytics.session import create_session
from funnel_analytics.sources.scratch import create_scratch_folder, tidy_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality rules, including null, empty or short texts."""
    return quality_rules.drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id`. Null IDs are dropped."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate spans of 200+ bytes, dropping documents left empty."""
    deduplicated = repeats.remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to round-robin weights of 1, 2 and 3.

    Each document yields 0 to 3 rows, numbered in the `copy` column.
    """
    return mixing.mix_sources(
        docs, mixing.MixConfig(mixing.weight_round_robin(1, 2, 3))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, deleting each intermediate output once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with tidy_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(folder.path)
        if previous_folder is not None:
            previous_folder.discard()
        docs = spark.read.parquet(folder.path)
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    args = parser.parse_args()
    spark = create_session()
    with tidy_scratch(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
