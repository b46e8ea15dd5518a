"""Test that mixing meets targets, packs equal-size blocks and interleaves sources evenly."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_words,
    table,
    split_words,
)
from tillwatch.llm.corpus import read_table
from tillwatch.llm.mixing import Mix, Recipe, repeating_weights
from tillwatch.operators import skew

WEIGHT_SCHEMA = "source string, weight double"
SOURCES = ["books"] * 6 + ["code"] * 3 + ["", None, "unweighted"]
ROWS = [
    (n, " ".join(generate_words(n, 20 + n % 50)), "en", SOURCES[n % 12])
    for n in range(360)
]
WEIGHTS = {"books": 2.0, "code": 3.0, "": 9.0, None: 0.5, "web": 1.0, "absent": 4.0}


def weights(spark):
    ignored_weights = [
        ("code", 1.0),
        ("unweighted", None),
        ("unweighted", float("nan")),
        ("web", -1.0),
    ]
    return table(spark, [*WEIGHTS.items(), *ignored_weights], WEIGHT_SCHEMA)


@pytest.mark.parametrize("volume", [0.6, 5.0])
def test_each_source_meets_capped_target(spark, volume):
    rows = ROWS + edge_case_rows()
    source_by_doc = {row[0]: row[3] for row in rows}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = brute_force.mix_targets(sizes, WEIGHTS, volume, 2)

    usage = (
        Mix(documents(spark, rows), weights(spark), Recipe(volume, 2, 64))
        .usage()
        .collect()
    )
    assert Counter(row[:2] for row in usage) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in usage:
        source = source_by_doc[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert (row.first_slot is None) == (row.taken == 0)
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_are_equal_size_and_every_prefix_preserves_source_ratios(
    spark, either_size
):
    mix = Mix(documents(spark, ROWS), weights(spark), Recipe(1.0, block_words=16))
    segments = sorted(mix.pieces().collect(), key=lambda segment: segment[:2])
    slot_sizes, source_by_slot = Counter(), {}
    for segment in segments:
        assert segment.offset == slot_sizes[segment.slot]
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        slot_sizes[segment.slot] += segment.n_words
    partial_block_sources = [
        source_by_slot[slot] for slot, size in slot_sizes.items() if size != 16
    ]
    assert max(slot_sizes.values()) == 16 and len(partial_block_sources) == len(
        set(partial_block_sources)
    )
    word_keys = [
        (s.doc_id, s.epoch, s.first_word + n)
        for s in segments
        for n in range(s.n_words)
    ]
    assert len(word_keys) == len(set(word_keys))

    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for length, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - length * n / len(source_by_slot)) < 5
            for s, n in totals.items()
        )


def test_document_copies_match_usage_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS + edge_case_rows())
    recipe = Recipe(0.8)
    mixed = Mix(docs.repartition(7), weights(spark), recipe).documents()
    assert mixed.dtypes == docs.dtypes
    usage = (
        Mix(docs.coalesce(1), weights(spark), recipe)
        .usage()
        .filter("size > 0")
        .collect()
    )
    expected = (
        (row.doc_id,) for row in usage for _ in range(int(row.taken / row.size + 0.5))
    )
    assert row_multiset(mixed, "doc_id") == Counter(expected)


@pytest.mark.parametrize(("words", "times"), [(14, 0), (15, 1), (44, 1), (45, 2)])
def test_duplicate_rows_at_target_boundary_round_half_up(spark, words, times):
    row = (None, " ".join(generate_words(0, 10)), "en", "books")
    docs = documents(spark, [row] * 3 + [(1, " ", "en", "books")])
    mixed = Mix(docs, weights(spark), Recipe(words / 30, block_words=4)).documents()
    assert row_multiset(mixed, "doc_id", "text") == Counter([row[:2]] * 3 * times)


def test_text_is_not_shuffled_when_documents_exceed_broadcast_threshold(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    docs = read_table(spark, sample_dir, "documents")
    mixed = Mix(docs, repeating_weights(docs, (3, 1, 2))).documents()
    assert (
        "Exchange hashpartitioning"
        not in mixed._jdf.queryExecution().executedPlan().toString()
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a10", "a2", "￿", "😀", None]
    docs = documents(spark, [(1, "", "en", source) for source in sources * 2])
    assert dict(repeating_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(sources, [3, 1, 2] * 3)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, "books")]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    usage = Mix(documents(spark, rows), weights(spark)).usage()
    assert row_multiset(usage) == Counter([(1, 0, 0, 0.0, 0, None)] * len(rows))
