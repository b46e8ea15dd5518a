"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet, so
losing an executor recomputes at most part of one stage. See the operator docstrings for how nulls,
empty and very long texts, ties and duplicate rows are handled. Every stage preserves all input
columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import decontamination, mixing, plans, quality, sharding, simhash
from tillwatch.llm.corpus import read_table
from tillwatch.sources import scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A null language is a separate stratum. Duplicate rows are all kept or all dropped.
    """
    return quality.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group.

    Null and empty texts form one group. On a tie, such as duplicate rows, only one row is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark word 10-gram or an entire shorter benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet the per-source targets.

    Null and empty texts are never sampled, a null source sorts last, and duplicate rows count as
    separate documents.
    """
    weights = mixing.repeating_weights(docs, plans.SOURCE_WEIGHTS)
    return mixing.Mix(docs, weights, plans.RECIPE).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) pair to every row, including each copy of a document.

    Rows with nulls are assigned like any other. Existing columns with these names are overwritten.
    """
    return sharding.assign_shards(docs, plans.RING)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, which must also contain `labels` and `benchmark`.

    Each stage's output is kept under its name in the shared scratch directory, and its intermediate
    tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch.generate_scratch_path(spark, name)
        with scratch.scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
