"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Cutoffs are chosen by Learn then Test (Angelopoulos et al., 2021). The rules tighten together over a
grid of strictness levels that is fixed before any label is seen, so all labels are holdout data.
Within each stratum, such as a language, an exact binomial test certifies the levels whose false
rejection rate is low enough. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    KEY_COLUMN,
    ROW_COLUMN,
    WORD_PATTERN,
    document_key,
    unpack_rows,
    text_or_empty,
    words,
)
from tillwatch.operators import bloom
from tillwatch.operators.skew import join_lookup
from tillwatch.sources.scratch import materialize, materialize_with_metrics

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# The stratum encoded as non-null join keys.
STRATUM_KEYS = ["has_stratum", "stratum"]


@dataclass(frozen=True)
class Rule:
    """Rejects a document when the ratio `count / per` crosses a cutoff.

    The cutoff is interpolated geometrically from `lenient` to `strict`. A decreasing cutoff rejects
    high values, and an increasing cutoff rejects low values.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, strictness: Column) -> Column:
        return self.lenient * F.pow(F.lit(self.strict / self.lenient), strictness)

    def rejects(self, strictness: Column) -> Column:
        ratio = F.try_divide(self.count, self.per)
        cutoff = self.cutoff(strictness)
        violates_cutoff = (
            ratio > cutoff if self.strict < self.lenient else ratio < cutoff
        )
        return F.coalesce(violates_cutoff, F.lit(False))


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.95, strict=0.3),
    Rule("doubled_words", "n_doubled_words", "n_words", lenient=0.9, strict=0.12),
    Rule("long_words", "word_chars", "n_words", lenient=100.0, strict=9.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.2, strict=3.2),
)


@dataclass(frozen=True)
class RiskControl:
    """Configuration for the false rejection guarantee and the grid of candidate cutoffs.

    With probability `confidence` over the labelled documents, the rules reject at most
    `max_false_rejection` of the good documents that pass the base rules, in all strata at once.
    This assumes the labelled documents are a random sample within each stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: tuple[Rule, ...] = RULES
    levels: int = 24

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.levels > 1
        ):
            raise ValueError(
                "needs a rate in (0, 1), a confidence in (0.5, 1) and two levels"
            )

    def broken(self, level: Column) -> Column:
        """Return the names of the rules violated at `level`, or an empty array if it is null."""
        strictness = level / (self.levels - 1)
        violations = [
            F.when(rule.rejects(strictness), rule.name) for rule in self.rules
        ]
        return F.array_compact(F.array(*violations))


def assess_quality(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return `doc_id`, text metrics, `base_failed`, `kept` and `broken_rules` for every row.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). A text fails the base rules if it
    has fewer than 20 words (including null and empty texts) or if over 30% of its words are in
    repeated 8-grams. The other rules use the cutoffs from `calibrate`. Null is treated as its own
    stratum, and a stratum with too few labels to certify a level uses only the base rules. A value
    equal to its cutoff passes. Duplicate rows produce duplicate results.
    """
    text_metrics = materialize(
        _compute_text_metrics(documents, control.stratum, document_key())
    )
    assessed = _apply_rules(
        text_metrics, _select_levels(text_metrics, labels, control), control
    )
    return assessed.select(
        f"{KEY_COLUMN}.doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "broken_rules",
    )


def drop_rejected(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept.

    Cutoffs are calibrated on the labelled documents first and then applied as a filter on the scan,
    so no text is shuffled regardless of how many rows are rejected.
    """
    levels = _select_levels(
        _compute_holdout_metrics(documents, labels, control), labels, control
    )
    text_metrics = _compute_text_metrics(
        documents, control.stratum, F.struct("*").alias(ROW_COLUMN)
    )
    return unpack_rows(_apply_rules(text_metrics, levels, control).filter("kept"))


def calibrate(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the `level`, `cutoffs` and test statistics for each `stratum` with a certified level.

    Selects the certified level with the fewest misclassifications, breaking ties toward the most
    lenient. Labels with a null id or value are ignored, duplicate documents count once, and a
    document with conflicting labels counts as good.
    """
    levels = _select_levels(
        _compute_holdout_metrics(documents, labels, control), labels, control
    )
    strictness = F.col("level") / (control.levels - 1)
    cutoffs = F.struct(
        *(rule.cutoff(strictness).alias(rule.name) for rule in control.rules)
    )
    stratum = F.when(F.col("has_stratum"), F.col("stratum"))
    return levels.withColumns({"stratum": stratum, "cutoffs": cutoffs}).drop(
        "has_stratum"
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most `successes` successes, summed in log space."""
    log_odds = math.log(probability / (1 - probability))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k) / (k + 1)) + log_odds
        log_diff = F.abs(acc["term"] - acc["total"])
        log_total = F.greatest(acc["term"], acc["total"]) + F.log1p(F.exp(-log_diff))
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    initial = F.struct(
        (trials * math.log1p(-probability)).alias("term"),
        F.lit(-math.inf).alias("total"),
    )
    return F.exp(
        F.aggregate(F.sequence(F.lit(0), successes), initial, add_term)["total"]
    )


def _apply_rules(
    text_metrics: DataFrame, levels: DataFrame, control: RiskControl
) -> DataFrame:
    with_levels = join_lookup(
        text_metrics, levels.select(*STRATUM_KEYS, "level"), STRATUM_KEYS, "left"
    )
    with_violations = with_levels.withColumn(
        "broken_rules", control.broken(F.col("level"))
    )
    return with_violations.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def _select_levels(
    text_metrics: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """Select the best certified level for each stratum.

    Each level's null hypothesis is that it rejects too many good documents. A Bonferroni correction
    is applied across strata. Within a stratum, fixed-sequence testing needs no further correction:
    a stricter level rejects everything a more lenient one does, so p-values are non-decreasing and
    the certified levels form a prefix of the sequence.
    """
    labels_by_doc = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id")
    holdout = (
        text_metrics.filter(~F.col("base_failed"))
        .withColumn("doc_id", F.col(f"{KEY_COLUMN}.doc_id"))
        .join(labels_by_doc.agg((F.max("quality") > 0).alias("good")), "doc_id")
        .distinct()
    )
    level_grid = F.explode(F.sequence(F.lit(0), F.lit(control.levels - 1)))
    strictness = F.col("level") / (control.levels - 1)
    is_rejected = F.greatest(
        F.lit(False), *(rule.rejects(strictness) for rule in control.rules)
    )
    level_counts, metrics = materialize_with_metrics(
        holdout.withColumn("level", level_grid)
        .groupBy(*STRATUM_KEYS, "level")
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(F.col("good") & is_rejected).alias("good_rejected"),
            F.count_if(~F.col("good") & ~is_rejected).alias("bad_kept"),
        ),
        F.count_if(F.col("level") == 0).alias("strata"),
    )
    max_rate = control.max_false_rejection
    # At or above the mean the CDF is at least 0.5, so skip computing the p-value.
    candidates = level_counts.filter(
        F.col("good_rejected") < max_rate * F.col("n_good")
    )
    tested = candidates.withColumn(
        "p_value", binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_rate)
    )
    certified = tested.filter(
        F.col("p_value") * metrics["strata"] <= 1 - control.confidence
    )
    sort_key = F.struct(F.col("good_rejected") + F.col("bad_kept"), "level")
    level_stats = F.struct("level", "n_good", "good_rejected", "bad_kept", "p_value")
    best = certified.groupBy(STRATUM_KEYS).agg(
        F.min_by(level_stats, sort_key).alias("best")
    )
    return best.select(*STRATUM_KEYS, "best.*")


def _compute_holdout_metrics(
    documents: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """Compute text metrics for all labelled documents, plus a few Bloom filter false positives."""
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(doc_id, "text", F.col(control.stratum).alias("stratum"))
    prefiltered = bloom.prefilter(
        texts, labels.select(doc_id), ["doc_id"], labels.count()
    )
    return _compute_text_metrics(prefiltered, "stratum", document_key())


def _compute_text_metrics(
    documents: DataFrame, stratum: str, passthrough: Column
) -> DataFrame:
    """Compute metrics over each full text, keeping its stratum and the `passthrough` column."""
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = documents.select(
        passthrough,
        F.col(stratum).isNotNull().alias("has_stratum"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        words(text_or_empty()).alias("words"),
        lines.alias("lines"),
    )
    hashed = tokenized.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    hashed = hashed.withColumn("windows", F.col("hashes"))
    # Hash 2-grams, 4-grams and then 8-grams by combining the hashes of their two halves.
    for half_size in (
        1 << exponent for exponent in range(REPEAT_NGRAM_SIZE.bit_length() - 1)
    ):
        halves = _offset_pairs(F.col("windows"), half_size)
        hashed = hashed.withColumn(
            "windows", F.zip_with(*halves, lambda a, b: F.xxhash64(a, b))
        )

    all_distinct = F.size(F.array_distinct("windows")) == F.size("windows")
    indexed_ngrams = F.transform(
        "windows", lambda hash_, index: F.struct(hash_.alias("hash"), index.alias("at"))
    )
    with_sorted_ngrams = hashed.withColumn(
        "ordered", F.when(~all_distinct, F.sort_array(indexed_ngrams))
    )
    repeat_starts = F.zip_with(
        *_offset_pairs(F.col("ordered"), 1),
        lambda a, b: F.when(
            a["hash"] == b["hash"], F.array(a["at"], b["at"])
        ).otherwise(F.array()),
    )
    with_repeats = with_sorted_ngrams.withColumn(
        "starts", F.sort_array(F.flatten(repeat_starts))
    )
    adjacent_starts = _offset_pairs(F.col("starts"), 1)
    coverage_increments = F.zip_with(
        *adjacent_starts, lambda a, b: F.least(b - a, F.lit(REPEAT_NGRAM_SIZE))
    )
    covered_words = F.aggregate(
        coverage_increments, F.lit(REPEAT_NGRAM_SIZE), lambda acc, x: acc + x
    )
    equals_next_word = F.zip_with(
        *_offset_pairs(F.col("hashes"), 1), lambda a, b: a == b
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered_words, F.lit(0)),
        "n_doubled_words": F.size(F.array_remove(equals_next_word, False)),
    }
    # Emit the counts through a generator so Spark doesn't recompute them for each downstream filter.
    counts_struct = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    text_metrics = with_repeats.select(
        tokenized.columns[0], *STRATUM_KEYS, F.inline(F.array(counts_struct))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return text_metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _offset_pairs(values: Column, offset: int) -> tuple[Column, Column]:
    """Return two aligned slices that pair each value with the one `offset` positions after it."""
    num_pairs = F.greatest(F.size(values) - offset, F.lit(0))
    return F.slice(values, 1, num_pairs), F.slice(values, offset + 1, num_pairs)
