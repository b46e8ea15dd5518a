"""Test that winnowing finds the same matches as an exhaustive n-gram comparison."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_words,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import decontamination
from tillwatch.llm.decontamination import (
    Winnowing,
    measure_contamination,
    drop_contaminated,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = generate_words(1, 30)
ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:])),
    (2, "Capital of_Ruritania?"),
    (3, "zyzzyva"),
    (None, "an item without id"),
    (4, None),
    (5, " ?! "),
]
ROWS = [
    (1, "so: " + ", ".join(QUESTION[3:13]).upper().replace("É", "é")),
    (2, " ".join(QUESTION[3:12])),
    (3, " ".join(QUESTION + ["and"] + QUESTION[:10])),
    (4, "the CAPITAL-of ruritania, a zyzzyva"),
    (4, "the CAPITAL-of ruritania, a zyzzyva"),
    (4, "capital of"),
    (None, "an item without id"),
    *edge_case_rows(),
]


def assert_matches_brute_force(spark, rows, items, winnowing=Winnowing()):
    benchmark = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    result = measure_contamination(documents(spark, rows), benchmark, winnowing)
    actual = Counter(
        (
            *row[:3],
            frozenset(pos for span in row.spans for pos in range(*span)),
            *row.item_ids,
        )
        for row in result.collect()
    )
    overlaps = (
        (doc_id, *brute_force.overlap(text, items)) for doc_id, text, *_ in rows
    )
    assert actual == Counter(
        (i, n, len(positions), frozenset(positions), *ids)
        for i, n, positions, ids in overlaps
    )


def test_handles_window_boundaries_short_items_and_edge_case_rows(spark, either_size):
    assert_matches_brute_force(spark, ROWS, ITEMS)


@pytest.mark.parametrize("gram_words", [1, 5, 10])
def test_no_false_negatives_with_hash_ties_and_saturated_filter(
    spark, monkeypatch, gram_words
):
    monkeypatch.setattr(decontamination, "MOST_SCREEN_BITS", 64)
    rng = random.Random(gram_words)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(8, 16)))) for n in range(12)]
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(100)]
    assert_matches_brute_force(
        spark, rows, [*items, (20, "a " * 12)], Winnowing(10, gram_words)
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, ROWS)
    result = drop_contaminated(docs, table(spark, ITEMS, ITEM_SCHEMA))
    assert result.dtypes == docs.dtypes
    expected = (row[:2] for row in ROWS if not brute_force.overlap(row[1], ITEMS)[1])
    assert row_multiset(result, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize(("rows", "items"), [([], ITEMS), (ROWS, [])])
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)
