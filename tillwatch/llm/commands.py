"""Prepare a text corpus for training: one command per operator, from Parquet to Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch import cli
from tillwatch.llm import (
    decontamination,
    mixing,
    passages,
    pii,
    quality,
    sharding,
    simhash,
    urls,
    warc,
)
from tillwatch.llm.corpus import literal_dataframe
from tillwatch.llm.credentials import SecretScan

OPTIONS = {
    "documents": {"help": "Parquet with doc_id and text"},
    "pages": {"help": "Parquet with page_id, url and html"},
    "archives": {"help": "a folder of WARC files"},
    "folder": {"help": "a new folder to write to"},
    "passage_words": {"type": int, "help": "the length of the shortest repeat"},
    "similarity": {
        "type": float,
        "help": "the lowest Jaccard similarity of two passages",
    },
    "shingle_words": {"type": int, "help": "the words in a shingle"},
    "max_distance": {
        "type": int,
        "help": "the most bits in which linked fingerprints differ",
    },
    "weights": {"help": "Parquet with source and weight"},
    "volume": {
        "type": float,
        "help": "the words in the mix, as a multiple of the corpus's",
    },
    "max_epochs": {"type": int, "help": "how often a source may be read"},
    "seed": {"type": int, "help": "decides the shuffle"},
    "labelled": {"help": "Parquet with doc_id, text and spans of kind, start and end"},
    "max_candidates": {
        "type": int,
        "help": "the most labelled candidates to learn from",
    },
    "model": {
        "help": "the --output of fit-pii; without it, only the base patterns apply"
    },
    "repository": {"help": "the column that names a document's repository"},
    "owner": {"help": "the column that names the repository's owner"},
    "benchmark": {"help": "Parquet with item_id and text"},
    "window_words": {"type": int, "help": "the length of the shortest shared span"},
    "url_rules": {"help": "Parquet with host, path and verdict"},
    "shards": {"type": int, "help": "the number of shards"},
    "labels": {"help": "Parquet with doc_id and quality, 1 for good and 0 for bad"},
    "max_false_rejection": {
        "type": float,
        "help": "the share of good documents that may go",
    },
    "stratum": {"help": "the column in each of whose values that share holds"},
}


def archive(spark: SparkSession, pages: str, folder: str) -> None:
    """Write pages as WARC archives, storing duplicate payloads as revisit records."""
    warc.write_archives(spark.read.parquet(pages), folder, datetime.now(UTC))


def salvage(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Recover the valid records from corrupt archives and list the quarantined byte ranges."""
    _, gaps = warc.salvage_archives(spark, archives, folder)
    return gaps


def filter_urls(spark: SparkSession, pages: str, url_rules: str) -> DataFrame:
    """Drop pages blocked by their longest matching URL rule."""
    classified = urls.apply_url_rules(
        spark.read.parquet(pages), spark.read.parquet(url_rules)
    )
    return classified.filter("verdict = 'allow'")


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    max_false_rejection: float = quality.RiskControl.max_false_rejection,
    stratum: str = quality.RiskControl.stratum,
) -> DataFrame:
    """Drop documents that fail a quality rule, using thresholds calibrated on the labels."""
    risk_control = quality.RiskControl(max_false_rejection, stratum=stratum)
    return quality.drop_rejected(
        spark.read.parquet(documents), spark.read.parquet(labels), risk_control
    )


def deduplicate(
    spark: SparkSession, documents: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, max_distance
    )


def cut_repeats(
    spark: SparkSession,
    documents: str,
    passage_words: int = passages.PassageSearch.passage_words,
    similarity: float = passages.PassageSearch.similarity,
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    search = passages.PassageSearch(passage_words, similarity=similarity)
    return passages.remove_repeats(spark.read.parquet(documents), search)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    window_words: int = decontamination.Winnowing.window_words,
) -> DataFrame:
    """Drop documents whose text overlaps a benchmark item."""
    winnowing = decontamination.Winnowing(
        window_words, gram_words=(window_words + 1) // 2
    )
    return decontamination.drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark), winnowing
    )


def fit_pii(
    spark: SparkSession, labelled: str, max_candidates: int = pii.MAX_CANDIDATES
) -> DataFrame:
    """Train a model that predicts which candidate spans are PII."""
    model = pii.fit(spark.read.parquet(labelled), max_candidates)
    return literal_dataframe(spark, [{"model": model.to_json()}], "model: string")


def redact_pii(
    spark: SparkSession, documents: str, model: str | None = None
) -> DataFrame:
    """Replace each PII span with its type."""
    model_row = spark.read.parquet(model).first() if model else None
    span_model = (
        pii.SpanModel.from_json(model_row.model) if model_row else pii.BASE_ONLY_MODEL
    )
    return pii.PiiScan(spark.read.parquet(documents), span_model).redacted()


def find_secrets(
    spark: SparkSession, documents: str, repository: str, owner: str
) -> DataFrame:
    """List each secret's location and whether it looks live or is a widely copied example."""
    return SecretScan(spark.read.parquet(documents), repository, owner).findings()


def redact_secrets(
    spark: SparkSession, documents: str, repository: str, owner: str
) -> DataFrame:
    """Replace each secret with its type, leaving widely copied examples unchanged."""
    return SecretScan(spark.read.parquet(documents), repository, owner).redacted()


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    volume: float = mixing.Recipe.volume,
    max_epochs: int = mixing.Recipe.max_epochs,
    seed: int = mixing.Recipe.seed,
) -> DataFrame:
    """Compute the training order by assigning document word ranges to each slot."""
    recipe = mixing.Recipe(volume, max_epochs, seed=seed)
    return mixing.Mix(
        spark.read.parquet(documents), spark.read.parquet(weights), recipe
    ).pieces()


def shard(spark: SparkSession, documents: str, shards: int, folder: str) -> None:
    """Write the documents as shards whose row counts differ by at most one."""
    assigned = sharding.assign_shards(
        spark.read.parquet(documents), sharding.HashRing(shards)
    )
    sharding.write_shards(assigned, folder)


COMMANDS = (
    archive,
    salvage,
    filter_urls,
    filter_quality,
    deduplicate,
    cut_repeats,
    decontaminate,
    fit_pii,
    redact_pii,
    find_secrets,
    redact_secrets,
    mix,
    shard,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    cli.main(
        arguments, spark, cli.build_parser("tillwatch.llm", __doc__, COMMANDS, OPTIONS)
    )
