"""From a folder of raw documents to a filtered, deduplicated, decontaminated training mix.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. Models and benchmark items come from the tables
in the data directory, described in ``propensity.llm.jobs``. Unused columns pass through each stage
unchanged, regardless of their names or null values, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from propensity.llm import jobs
from propensity.llm.decontamination import drop_contaminated
from propensity.llm.near_duplicates import drop_near_duplicates
from propensity.session import build_session
from propensity.sources.scratch import scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are retained."""
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, ["toxic"], jobs.TOXICITY_THRESHOLD
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no confidently identified language or with no letters."""
    return jobs.train_language_identifier(spark, sf_dir).drop_unidentified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id.

    Near duplicates have a similarity of at least 0.8 over five-word shingles.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, jobs.load_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, indexed by ``epoch``, to match the source weights.

    A null source is treated as a separate source.
    """
    return jobs.build_training_mix(docs).documents()


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents table, materializing each result to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the training mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
