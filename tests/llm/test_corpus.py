"""Test that all decision join strategies agree and that unmatched rows skip the shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import row_multiset, documents, edge_case_rows
from tillwatch.llm import corpus
from tillwatch.llm.corpus import (
    KEY_COLUMN,
    ROW_COLUMN,
    document_key,
    join_decisions,
    pack_rows,
)
from tillwatch.operators import bloom
from tillwatch.operators.skew import join_lookup


@pytest.mark.parametrize(
    "screened_keys", [corpus.SCREENED_KEYS, 0], ids=["screened", "shuffled"]
)
@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi"])
def test_each_join_strategy_matches_plain_join(
    spark, as_if_huge, monkeypatch, how, screened_keys
):
    monkeypatch.setattr(corpus, "SCREENED_KEYS", screened_keys)
    # Undersize the Bloom filter so that rows without a decision pass as false positives.
    monkeypatch.setattr(bloom, "BROADCAST_BLOCKS", 1)
    rows = [
        *((n, f"text {n}") for n in range(180)),
        *[(3, "text 3")] * 90,
        *edge_case_rows(),
    ]
    df = pack_rows(documents(spark, rows), document_key())
    decision_keys = (
        df.filter(f"nvl({KEY_COLUMN}.doc_id, 0) % 3 = 0").select(KEY_COLUMN).distinct()
    )
    decisions = decision_keys.withColumn("mark", F.hash(KEY_COLUMN))

    actual = join_decisions(df, decisions, [KEY_COLUMN], how)
    expected = df.join(decisions, KEY_COLUMN, how)
    assert actual.columns == expected.columns
    columns = (
        f"{ROW_COLUMN}.doc_id",
        f"{ROW_COLUMN}.text",
        *expected.drop(ROW_COLUMN).columns,
    )
    assert row_multiset(actual, *columns) == row_multiset(expected, *columns)


def test_unmatched_rows_skip_shuffle(spark, as_if_huge, monkeypatch):
    shuffled_counts = []

    def counting_join(df, *args):
        shuffled_counts.append(df.count())
        return join_lookup(df, *args)

    monkeypatch.setattr(corpus, "join_lookup", counting_join)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    keys = docs.select(document_key())
    filtered = corpus.drop_rejected(
        docs, keys.filter(f"{KEY_COLUMN}.doc_id % 100 = 0"), keys
    )
    assert filtered.count() == 19_800
    assert 200 <= sum(shuffled_counts) < 220
