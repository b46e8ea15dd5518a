"""Detect and redact PII using candidate patterns and gradient-boosted trees.

High-recall patterns generate candidate spans, which may overlap. Matches of the four base patterns
that pass validation are always treated as PII. All other candidates are scored by boosted trees on
format and context features, then filtered by thresholds calibrated on held-out documents.
Scanning, scoring and redaction use only built-in Spark functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm import boosting, spans
from tillwatch.llm.corpus import KEY_COLUMN
from tillwatch.sources.scratch import materialize, materialize_with_metrics

CONTEXT_CHARACTERS = 48
MAX_CANDIDATES = 50_000
# Luhn lookup table: the digit sum of 2 * d for each digit d.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# Context keywords that precede PII, and keywords that precede or follow non-PII numbers.
PERSONAL_CUES = (
    "account|address|call|card|cell|client|contact|e-?mail|fax|host|iban|ip|mastercard|me|mobile|"
    "my|paid|phone|reach|security|ssn|tel|telephone|transfer|user|visa|write"
)
NEUTRAL_CUES = (
    "build|catalog|chapter|code|date|doi|invoice|isbn|item|model|order|page|part|patent|price|ref|"
    "release|score|section|serial|sku|ticket|time|total|tracking|version"
)
UNIT_CUES = "bytes|copies|dollars|eur|euros|items|km|people|units|usd|years"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        number = F.ascii(digit) - ord("0")
        return F.when(index % 2 == 0, number).otherwise(
            F.get(F.lit(list(LUHN_DOUBLED)), number)
        )

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _has_valid_octets(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """A candidate `pattern`. Matches that pass the optional `certain` validator are always PII."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] | None = None


# Repeated groups are possessive or bounded, since Java would otherwise recurse on each repetition.
# Patterns that start with a run of characters are tried once per run, not once per character.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9]){12,}+", _passes_luhn),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
)
EXTENDED_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(](?i:at)[\])] ?"
        r"[\w-]++(?:(?: ?[\[(](?i:dot)[\])] ?|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?::{1,2}\p{XDigit}{1,4}+){2,7}"
    ),
    CandidateGenerator(
        "card",
        "[0-9](?<![0-9]{2})[0-9]{3}[ -]?[0-9]{4,6}[ -]?[0-9]{4,5}(?:[ -]?[0-9]{4})?(?![0-9])",
    ),
    CandidateGenerator(
        "phone", r"[(0-9](?<![0-9]{2})[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])"
    ),
    CandidateGenerator(
        "ssn", "[0-9](?<![0-9]{2})[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
)
GENERATORS = BASE_GENERATORS + EXTENDED_GENERATORS
PII_KINDS = list(dict.fromkeys(generator.kind for generator in GENERATORS))


@dataclass(frozen=True)
class SpanModel:
    """The ensemble's `margin` as a SQL expression, and the redaction threshold for each PII kind."""

    margin: str
    thresholds: dict[str, float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> SpanModel:
        return cls(**json.loads(text))


BASE_ONLY_MODEL = SpanModel("0D", {})


def fit(
    labelled: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    min_probability: float = 0.5,
    trees: int = 12,
    depth: int = 5,
) -> SpanModel:
    """Train on documents whose ground-truth `spans` are an array of (`kind`, `start`, `end`).

    A candidate is positive if it equals a ground-truth span. At most `max_candidates` are sampled
    by hash. A third of the texts are held out to calibrate the thresholds: each kind's threshold
    is the margin at which an isotonic fit on the holdout reaches `min_probability`. A kind with no
    such margin falls back to the base patterns, as do all kinds if the labels are uninformative.
    """
    _, matches = _scan(labelled, truth=F.col("spans"))

    def matches_candidate(span: Column) -> Column:
        return F.least(
            *(span[name] == F.col(name) for name in ("kind", "start", "end"))
        )

    label = (
        F.exists("truth", matches_candidate)
        .eqNullSafe(True)
        .cast("double")
        .alias("label")
    )
    held_out = (F.pmod(f"{KEY_COLUMN}.content", F.lit(3)) == 0).alias("held_out")
    sample_hash = F.xxhash64(KEY_COLUMN, "pattern", "start").alias("draw")
    features = _features()
    examples = matches.withColumns(features).select(
        sample_hash, "kind", *features, label, held_out
    )
    sample, metrics = materialize_with_metrics(
        examples.orderBy("draw").limit(max_candidates),
        F.collect_set(F.when(~F.col("held_out"), F.col("label"))).alias("labels"),
    )
    if len(metrics["labels"]) < 2:
        return BASE_ONLY_MODEL
    margin = boosting.fit_margin(
        sample.filter(~F.col("held_out")), list(features), trees, depth
    )
    scored = sample.filter("held_out").withColumn("margin", F.expr(margin))
    return SpanModel(margin, calibrate_thresholds(scored, min_probability))


class PiiScan:
    """Scans the full text of `documents` for PII. Span offsets are zero-based code points.

    Null and empty texts have no findings, and duplicate rows produce duplicate results. All base
    spans are kept, even if they overlap. A scored span nested in another span is dropped, and ties
    between identical spans go to the first generator.
    """

    def __init__(self, documents: DataFrame, model: SpanModel):
        self._documents = documents
        self._rows, candidates = _scan(documents)
        value = F.col("value")
        checks = [
            generator.certain(value) if generator.certain else F.lit(False)
            for generator in GENERATORS
        ]
        thresholds = [
            F.lit(model.thresholds.get(generator.kind, float("inf")))
            for generator in GENERATORS
        ]
        scored = materialize(
            candidates.withColumns(_features()).select(
                *self._rows.columns,
                *("pattern", "kind", "start", "end"),
                spans.select_by_pattern(checks).alias("base"),
                F.expr(model.margin).alias("margin"),
            )
        )
        is_pii = F.col("base") | (
            F.col("margin") >= spans.select_by_pattern(thresholds)
        )
        self._spans = spans.drop_nested_spans(scored.filter(is_pii))

    def findings(self) -> DataFrame:
        """Return each span's `doc_id`, `kind`, `start`, `end`, `base` flag and `margin`."""
        return self._spans.select(
            f"{KEY_COLUMN}.doc_id", "kind", "start", "end", "base", "margin"
        )

    def by_document(self) -> DataFrame:
        """Return each row's base counts and digest, spans sorted by kind and start, and `n_added`."""
        kinds = [generator.kind for generator in BASE_GENERATORS]
        sort_keys = [F.array_position(F.lit(PII_KINDS), F.col("kind")), F.col("start")]
        return spans.summarize_spans(
            self._rows, self._spans, kinds, sort_keys, {"n_added": ~F.col("base")}
        )

    def redacted(self) -> DataFrame:
        """Return the documents with each span replaced by a placeholder such as `[EMAIL]`."""
        return spans.redact(self._documents, self._spans)


def _scan(documents: DataFrame, **extra_columns: Column) -> tuple[DataFrame, DataFrame]:
    patterns = [generator.pattern for generator in GENERATORS]
    rows, matches = spans.scan(documents, patterns, CONTEXT_CHARACTERS, **extra_columns)
    return rows, matches.withColumn(
        "kind", spans.select_by_pattern([generator.kind for generator in GENERATORS])
    )


def _features() -> dict[str, Column]:
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{cues})\b\W*+(?:\w++\W*+){{0,2}}$")

    format_features = {
        "generator": F.col("pattern"),
        "characters": F.length(value),
        "digits": count_matches(value, "[0-9]"),
        "letters": count_matches(value, "[A-Za-z]"),
        "groups": count_matches(value, "[0-9A-Za-z]+"),
        "first_group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        "first_character": F.ascii(value),
        "dots": count_matches(value, r"\."),
        "dashes": count_matches(value, "-"),
        "luhn": _passes_luhn(value),
        "is_date": value.rlike(
            r"^(?:(?:19|20)\d\d\W\d\d\W\d\d|\d\d\W\d\d\W(?:19|20)\d\d)\b"
        ),
    }
    context_features = {
        "personal_cue": preceded_by(PERSONAL_CUES),
        "neutral_cue": preceded_by(NEUTRAL_CUES),
        "is_amount": before.rlike("[$€£#] ?$")
        | after.rlike(rf"(?i)^ ?(?:%|(?:{UNIT_CUES})\b)"),
        "continues_before": before.rlike(r"(?:[\w+]|[0-9][ ./:-])$"),
        "continues_after": after.rlike(r"^(?:\w|[ ./:-][0-9])"),
    }
    return {
        name: feature.cast("double")
        for name, feature in (format_features | context_features).items()
    }


def calibrate_thresholds(scored: DataFrame, min_probability: float) -> dict[str, float]:
    """Return the margin at which an isotonic fit reaches `min_probability` for each kind.

    This is the threshold that maximizes the sum of `label - min_probability` over the rows above it.
    """
    excess = F.col("label") - min_probability
    gains = scored.groupBy("kind", "margin").agg(F.sum(excess).alias("gain"))
    by_margin_desc = Window.partitionBy("kind").orderBy(F.desc("margin"))
    # Set the threshold halfway to the next lower margin, or to the decision boundary if none exists.
    next_margin = F.coalesce(
        F.lead("margin").over(by_margin_desc), F.least("margin", F.lit(0.0))
    )
    candidates = gains.select(
        "kind",
        F.sum("gain").over(by_margin_desc).alias("gain"),
        ((F.col("margin") + next_margin) / 2).alias("threshold"),
    )
    best_by_kind = (
        candidates.filter(F.col("gain") > 0)
        .groupBy("kind")
        .agg(F.max(F.struct("gain", "threshold")))
    )
    return {kind: best["threshold"] for kind, best in sorted(best_by_kind.collect())}
