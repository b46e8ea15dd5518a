"""Predefined pipelines that run the corpus operators with production settings.

The input directory contains the `documents`, `pages`, `benchmark` and `labels` Parquet tables and
is never modified.
"""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    decontamination,
    mixing,
    passages,
    quality,
    sharding,
    simhash,
    urls,
    warc,
)
from tillwatch.llm.corpus import literal_dataframe, read_table, text_or_empty
from tillwatch.llm.credentials import SecretScan
from tillwatch.sources.scratch import generate_scratch_path

# DuckDB reference queries that the tests use to check the output of some pipelines.
SQL_FOLDER = Path(__file__).parent / "sql"

SOURCE_WEIGHTS = (3, 1, 2)
RECIPE = mixing.Recipe(volume=1.5, max_epochs=2)
RING = sharding.HashRing(shards=40)
# Size of a row in a shard, excluding its text.
ROW_OVERHEAD_BYTES = 16
URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, storing duplicate payloads as revisit records, and read them back."""
    archive_dir = generate_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    captures = warc.resolve_captures(
        warc.read_archives(spark, archive_dir), with_payload=False
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exact and near-duplicate spans of 50 or more words shared between documents."""
    repeats = passages.find_repeated_passages(read_table(spark, data_dir, "documents"))
    return passages.shared_spans(repeats).select(
        "doc_id",
        "source_doc_id",
        "is_repeat",
        F.col("start").alias("start_word"),
        F.col("end").alias("end_word"),
        "similarity",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    weights = mixing.repeating_weights(documents, SOURCE_WEIGHTS)
    return mixing.Mix(documents, weights, RECIPE).usage()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    documents = read_table(spark, data_dir, "documents")
    return SecretScan(documents, repository="doc_id", owner="source").by_document()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination and a digest of the matched item ids."""
    contamination = decontamination.measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    rules = literal_dataframe(
        spark, URL_RULES, "verdict: string, host: string, path: string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, rules).drop("url")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    assigned = sharding.assign_shards(doc_metadata, RING)
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's certified cutoffs."""
    documents = read_table(spark, data_dir, "documents")
    assessed = quality.assess_quality(documents, read_table(spark, data_dir, "labels"))
    return assessed.withColumn("broken_rules", F.array_join("broken_rules", ","))
