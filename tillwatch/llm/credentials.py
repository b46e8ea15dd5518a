"""Scan for secrets, and use distinct owner counts to separate copied examples from live secrets.

An example key from documentation appears in many owners' repositories. A leaked key is confined to
its owner, however many files and repositories contain it. Candidates are therefore counted across
the whole corpus by a hash of their value. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import spans
from tillwatch.llm.corpus import KEY_COLUMN
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex detector. `group` captures the secret, and `shortest` is its minimum length."""

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0


# Matches from these detectors are reported regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6,
        group=1,
    ),
    Detector("access", "AKIA[A-Z0-9]+", shortest=20),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Other published credential formats, reported only when the verdict is 'live'.
EXTENDED_DETECTORS = (
    Detector(
        "service",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{16,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer ++([\w.~+/-]{20,}=*)", group=1),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{8,}+)@", group=1),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,})",
        group=1,
    ),
)
DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS

# Common placeholders used instead of a real secret.
PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|password|xxxx|123456"
MIN_DISTINCT_CHARACTERS = 6


class SecretScan:
    """Scan the full text of `documents` for secrets. `repository` and `owner` are column names.

    A value's verdict is 'example' if it has at least `min_example_owners` owners, otherwise 'live'
    if it looks random and 'placeholder' if not. Null and empty texts have no secrets. Null owners
    count as one owner, and null repositories as one repository per owner. Duplicate rows produce
    duplicate results but do not increase the owner count.
    """

    def __init__(
        self,
        documents: DataFrame,
        repository: str,
        owner: str,
        min_example_owners: int = 3,
    ):
        self._documents = documents
        patterns = [detector.pattern for detector in DETECTORS]
        self._rows, matches = spans.scan(
            documents, patterns, repository=F.col(repository), owner=F.col(owner)
        )
        self._candidates = materialize(_hash_secrets(matches))
        self._ownership = Lookup.store(_ownership(self._candidates, min_example_owners))

    def ownership(self) -> DataFrame:
        """Return `n_occurrences`, `n_repositories`, `n_owners` and `verdict` by `secret_sha256`."""
        return self._ownership.rows

    def findings(self) -> DataFrame:
        """Return each reported span's location and ownership stats, but never the secret itself."""
        location_columns = (
            f"{KEY_COLUMN}.doc_id",
            "owner",
            "repository",
            "kind",
            "start",
            "end",
        )
        return self._reported().select(*location_columns, *self.ownership().columns)

    def by_document(self) -> DataFrame:
        """Summarize each row: base counts and digest, spans by start, `n_live` and `n_example`."""
        kinds = [detector.kind for detector in BASE_DETECTORS]
        verdict_filters = {
            f"n_{name}": F.col("verdict") == name for name in ("live", "example")
        }
        sort_keys = [F.col("start"), F.col("pattern")]
        return spans.summarize_spans(
            self._rows, self._reported(), kinds, sort_keys, verdict_filters
        )

    def redacted(self) -> DataFrame:
        """Return the documents with secrets redacted, leaving widely copied examples unchanged."""
        return spans.redact(
            self._documents, self._reported().filter(F.col("verdict") != "example")
        )

    def _reported(self) -> DataFrame:
        classified = join_lookup(self._candidates, self._ownership, ["secret_sha256"])
        return spans.drop_nested_spans(
            classified.filter(F.col("base") | (F.col("verdict") == "live"))
        )


def _hash_secrets(matches: DataFrame) -> DataFrame:
    """Drop matches that are too short, and replace each secret with a hash and randomness flag."""
    secrets = [
        F.regexp_extract("value", detector.pattern, detector.group)
        for detector in DETECTORS
    ]
    min_length = spans.select_by_pattern(
        [F.lit(detector.shortest) for detector in DETECTORS]
    )
    extracted = matches.withColumn("secret", spans.select_by_pattern(secrets))
    return extracted.filter(F.length("secret") >= min_length).select(
        *(name for name in matches.columns if name not in ("value", "before", "after")),
        spans.select_by_pattern([detector.kind for detector in DETECTORS]).alias(
            "kind"
        ),
        (F.col("pattern") < len(BASE_DETECTORS)).alias("base"),
        F.sha2("secret", 256).alias("secret_sha256"),
        _looks_random(F.col("secret")).alias("looks_random"),
    )


def _looks_random(secret: Column) -> Column:
    char_class_count = sum(
        secret.rlike(pattern).cast("int") for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )
    has_varied_chars = (
        F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        (char_class_count >= 2) & has_varied_chars & ~secret.rlike(PLACEHOLDER_PATTERN)
    )


def _ownership(candidates: DataFrame, min_example_owners: int) -> DataFrame:
    """Compute exact distinct counts in stages, so no task collects all of a secret's owners."""
    group_keys = ["secret_sha256", "looks_random"]
    per_repository = candidates.groupBy(*group_keys, "owner", "repository").count()
    per_owner = per_repository.groupBy(*group_keys, "owner").agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("repositories")
    )
    per_secret = per_owner.groupBy(group_keys).agg(
        F.sum("occurrences").alias("n_occurrences"),
        F.sum("repositories").alias("n_repositories"),
        F.count("*").alias("n_owners"),
    )
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    return per_secret.withColumn("verdict", verdict).drop("looks_random")
