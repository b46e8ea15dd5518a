"""Test shingle frequency counts and the memory usage of the counting tasks."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm import packing, shingle_tasks
from tillwatch.llm.passage_tasks import PassageSearch


def generate_texts(count: int, words_per_text: int) -> list[bytes]:
    rng = random.Random(0)
    return [
        rng.randbytes(3 * words_per_text).hex(" ", 3).encode() for _ in range(count)
    ]


def measure_peak_memory(task: Callable[[], pa.Table]) -> tuple[pa.Table, int]:
    tracemalloc.start()
    try:
        return task(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_counting_a_full_group_uses_under_40_bytes_per_shingle():
    search = PassageSearch()
    texts = generate_texts(800, 1004)
    batch = pa.record_batch({"doc_id": list(range(1000)), "text": texts + texts[:200]})
    requests, request_peak_bytes = measure_peak_memory(
        lambda: pa.Table.from_batches(shingle_tasks.ask(search, 16, [batch]))
    )
    responses = pa.concat_tables(
        shingle_tasks.answer(requests.filter(pc.field("bucket") == bucket))
        for bucket in requests["bucket"].unique()
    )
    doc_levels, response_peak_bytes = measure_peak_memory(
        lambda: shingle_tasks.read_responses(search, responses)
    )
    assert Counter(doc_levels["doc_id"].to_pylist()) == Counter(
        [*range(200), *range(800, 1000)]
    )
    assert max(request_peak_bytes, response_peak_bytes) < 40 * 1_000_000


def test_frequency_levels_count_all_groups_regardless_of_ids():
    search = PassageSearch()
    texts = [*generate_texts(3, 60), b"a " * 400]
    groups = [[7, 8, 9, 10], [2**63 - 1, -(2**63), 300, 0], [-70_000, 70_000, 1, 2]]
    batches = [pa.record_batch({"doc_id": ids, "text": texts}) for ids in groups]
    requests = pa.Table.from_batches(
        next(shingle_tasks.ask(search, 16, [batch])) for batch in batches
    )
    responses = pa.concat_tables(
        shingle_tasks.answer(requests.filter(pc.field("bucket") == bucket))
        for bucket in requests["bucket"].unique()
    )
    doc_levels = pa.concat_tables(
        shingle_tasks.read_responses(
            search, responses.filter(pc.field("group") == group)
        )
        for group in responses["group"].unique()
    )
    assert {
        row["doc_id"]: set(packing.unpacked(row["levels"], np.int8))
        for row in doc_levels.to_pylist()
    } == {
        doc_id: {
            -count.bit_length() if doc_id == min(duplicate_ids) else count.bit_length()
        }
        for duplicate_ids, count in zip(zip(*groups), [3, 3, 3, 3 * 396])
        for doc_id in duplicate_ids
    }


def test_bitmap_filter_returns_matching_subset_of_postings():
    search, rng = PassageSearch(), random.Random(0)
    phrases = generate_texts(12, 15)
    texts = [b" ".join(rng.choices(phrases, k=rng.randint(4, 30))) for _ in range(40)]
    levels = [
        packing.packed((search.shingles(text) % 5 + 1).astype(np.int8))
        for text in texts
    ]
    batch = pa.record_batch(
        {"doc_id": list(range(40)), "text": texts, "levels": levels}
    )

    def get_postings(bitmap: int) -> list[dict]:
        posting_batches = shingle_tasks.holders(
            search, np.array([bitmap], np.uint64).view(np.int64), [batch]
        )
        return pa.Table.from_batches(
            posting_batches, shingle_tasks.POSTINGS_SCHEMA
        ).to_pylist()

    all_postings = get_postings(2**64 - 1)
    assert len(all_postings) == sum(
        np.count_nonzero(search.shingles(text) % 5) for text in texts
    )
    for bit in range(64):
        assert get_postings(1 << bit) == [
            row for row in all_postings if row["shingle"] % 64 == bit
        ]
