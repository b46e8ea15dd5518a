"""Test quality counts against brute force and cutoffs against their false rejection guarantee."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.made_up import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_words,
    table,
)
from tillwatch.llm import quality
from tillwatch.llm.corpus import read_table
from tillwatch.llm.quality import RiskControl

LABEL_SCHEMA = "doc_id long, quality int"


def make_text_with_symbols(seed: int, symbol_count: int) -> str:
    return " ".join(generate_words(seed, 100)) + "#" * symbol_count


def make_labelled_documents(spark, specs: list[tuple]) -> tuple:
    """Build document and label DataFrames from (language, label, symbols per 100 words) tuples."""
    rows = [
        (n, make_text_with_symbols(n, symbol_count), lang)
        for n, (lang, _, symbol_count) in enumerate(specs)
    ]
    labels = [(n, label) for n, (_, label, _) in enumerate(specs)]
    return documents(spark, rows), table(spark, labels, LABEL_SCHEMA)


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(0)
    eight_words = generate_words(1, 8)
    parts = [
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "#<é> ",
        "A\t",
        " ".join(eight_words) + "\n",
        " \n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [" ".join(generate_words(2, n)) for n in (7, 8, 19, 20)] + [
        "x " * 9,
        "x " * 40_000,
    ]
    texts += [
        " ".join(generate_words(3, 9) * 2 + generate_words(4, n)) for n in (41, 42)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]

    actual = quality.assess_quality(
        documents(spark, rows), table(spark, [], LABEL_SCHEMA)
    ).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text, *_ in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (1, 1), (0, 59), (3, 200), (40, 1000), (700, 20_000)]
    cdf = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        table(spark, cases, "k long, n long").select("k", "n", cdf).collect()
    ):
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9, abs=0)


def test_stratum_requires_enough_labels_after_bonferroni_correction(spark, either_size):
    # Each of the two strata needs 72 good labels: 0.95 ** 72 < 0.05 / 2 < 0.95 ** 71.
    specs = [("few", 1, 0)] * 71 + [(None, 1, 0)] * 72 + [("few", 0, 50), (None, 0, 50)]
    input_df, labels_df = make_labelled_documents(
        spark, [*specs, ("unseen", None, 50), (None, None, 60)]
    )
    duplicated_labels_df = labels_df.union(labels_df).union(
        table(spark, [(None, 1)], LABEL_SCHEMA)
    )
    (calibration,) = quality.calibrate(
        input_df.union(input_df), duplicated_labels_df
    ).collect()
    assert (calibration.stratum, calibration.n_good, calibration.bad_kept) == (
        None,
        72,
        0,
    )
    assert 0.4 < calibration.cutoffs.symbols < 0.5

    filtered_df = quality.drop_rejected(input_df, labels_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert row_multiset(input_df, "doc_id") - row_multiset(
        filtered_df, "doc_id"
    ) == Counter([(144,), (146,)])


def test_false_rejection_rate_is_bounded_at_the_cost_of_recall(spark):
    def sample_specs(seed: int) -> list[tuple]:
        rng = random.Random(seed)
        symbol_ranges = [
            ("prose", 1, 0, 10),
            ("code", 1, 0, 80),
            *[("prose", 0, 15, 60)] * 2,
        ]
        symbol_ranges += [("code", 0, 30, 150)] * 3
        return [
            (lang, label, rng.randint(*bounds))
            for lang, label, *bounds in symbol_ranges * 300
        ]

    specs = sample_specs(1) + sample_specs(2)
    input_df, labels_df = make_labelled_documents(spark, specs)
    calibration_labels_df = labels_df.filter(F.col("doc_id") < len(specs) // 2)
    verdicts_df = quality.assess_quality(
        input_df, calibration_labels_df, RiskControl(max_false_rejection=0.1)
    )
    rejected_holdout_df = verdicts_df.filter(F.col("doc_id") >= len(specs) // 2).filter(
        "NOT kept"
    )
    rejected_counts = Counter(
        specs[row.doc_id][:2] for row in rejected_holdout_df.collect()
    )
    assert rejected_counts["prose", 1] == 0 and rejected_counts["prose", 0] == 600
    assert (
        rejected_counts["code", 1] <= 0.1 * 300
        and rejected_counts["code", 0] > 0.4 * 900
    )


def test_filter_computes_metrics_once_without_shuffle(spark, sample_dir):
    tables = (read_table(spark, sample_dir, name) for name in ("documents", "labels"))
    plan = (
        quality.drop_rejected(*tables)._jdf.queryExecution().executedPlan().toString()
    )
    assert "Exchange hashpartitioning" not in plan
    assert plan.count(quality.SYMBOL_PATTERN) == 1


def test_empty_input_returns_no_verdicts(spark):
    assert quality.assess_quality(
        documents(spark, []), table(spark, [(1, 1)], LABEL_SCHEMA)
    ).isEmpty()
