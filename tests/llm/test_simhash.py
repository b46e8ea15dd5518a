"""Test SimHash fingerprints, similar pairs and groups against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.made_up import documents, edge_case_rows, generate_words, table
from tillwatch.llm import simhash


def make_near_duplicates() -> list[tuple]:
    """Build chains of near-duplicates, each one word apart from the last, plus edge cases."""
    words, rows = generate_words(1, 600), []
    for i in range(60):
        words[7 * i] = f"edit{i}"
        rows.append((100 - i, " ".join(words)))
    return [
        *rows,
        (1, "Two\tWORDS"),
        (2, " two words\n"),
        (3, "a b c d"),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 256), (1, 2), (2, 256), (2, 2), (4, 8)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for candidate_bits in (
            [0, 31, 32, 63, 15, 16, 47, 48],
            range(12),
            range(56, 64),
            range(64),
        ):
            bit_flips = (
                rng.sample(candidate_bits, rng.randint(0, 4)) for _ in range(60)
            )
            fingerprints.update(
                centre ^ sum(1 << bit for bit in bits) for bits in bit_flips
            )
    rows = [
        (fingerprint - 2**64 * (fingerprint >= 2**63),) for fingerprint in fingerprints
    ]
    input_df = table(spark, rows * 2 + [()], "fingerprint long")
    pairs_df = simhash.find_similar_pairs(input_df, distance, bucket_size)
    assert {frozenset((a % 2**64, b % 2**64)) for a, b in pairs_df.collect()} == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }


def test_groups_match_brute_force(spark, either_size):
    rows = make_near_duplicates()
    expected = brute_force.simhash_groups(rows)
    assert len({group for *_, group in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter(
        (i, fingerprint % 2**64, group) for i, fingerprint, group in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_despite_ties(spark, either_size):
    ties = [(1, "two words"), (3, "a b c d", "de"), (None, "no id"), (None, "No ID")]
    rows = [*make_near_duplicates(), *ties, (None, "two words")]
    input_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = {
        (i, fingerprint)
        for i, fingerprint, group in brute_force.simhash_groups(rows)
        if i == group
    }
    actual = deduplicated_df.select("doc_id", "text").collect()
    assert Counter((i, brute_force.fingerprint(text)) for i, text in actual) == Counter(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
