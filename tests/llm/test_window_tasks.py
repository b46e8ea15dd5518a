"""Test alignment of windows to their first occurrences against brute-force per-position counts."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tillwatch.llm import packing, window_tasks


def build_lookup_requests(documents: list[list[tuple]]) -> pa.Table:
    batches = [
        pa.record_batch(list(zip(*doc_windows)), window_tasks.WINDOWS_SCHEMA)
        for doc_windows in documents
    ]
    return pa.Table.from_batches(window_tasks.ask(iter, 16, batches))


def apply_per_group(
    group_col: str, table: pa.Table, task: Callable[[pa.Table], pa.Table]
) -> pa.Table:
    groups = (
        table.filter(pc.field(group_col) == value)
        for value in table[group_col].unique()
    )
    return pa.concat_tables(map(task, groups))


@pytest.mark.parametrize("group_windows", [1, 200, 10_000])
@pytest.mark.parametrize(("agreeing", "held_before"), [(1, None), (2, 4), (1000, 1)])
def test_returns_maximal_spans_meeting_match_threshold(
    monkeypatch, group_windows, agreeing, held_before
):
    monkeypatch.setattr(window_tasks, "GROUP_WINDOWS", group_windows)
    rng = random.Random(0)
    documents = [
        [
            (
                doc_id,
                pos + rng.randint(-2, 2),
                pos,
                pos - rng.randint(0, 4),
                pos + rng.randint(1, 4),
            )
            for pos in rng.sample(range(70_000, 70_100), 60)
        ]
        for doc_id in [5, 2**63 - 1, 0, -(2**63), 3, -1, 2**40]
    ]
    first_occurrences, match_counts = {}, Counter()
    windows = sorted(
        (w for doc_windows in documents for w in doc_windows),
        key=lambda w: (w[0], w[2]),
    )
    for doc_id, key, pos, start, stop in windows:
        source_id, source_pos = first_occurrences.setdefault(key, (doc_id, pos))
        if source_id != doc_id:
            match_counts.update(
                (doc_id, source_id, source_pos - pos, i) for i in range(start, stop)
            )
        if held_before and (source_id, source_pos) != (doc_id, pos):
            match_counts.update((doc_id, None, None, i) for i in range(start, stop))
    expected = {
        match
        for match, n in match_counts.items()
        if n >= (held_before if match[1] is None else agreeing)
    }

    responses = apply_per_group(
        "bucket", build_lookup_requests(documents), window_tasks.answer
    )
    spans = apply_per_group(
        "group", responses, partial(window_tasks.stretches, agreeing, held_before)
    )
    rows = [tuple(row.values()) for row in spans.to_pylist()]
    assert rows
    assert Counter(
        (*row[:3], pos) for row in rows for pos in range(*row[3:])
    ) == Counter(expected)
    assert not expected & {(*row[:3], row[4]) for row in rows}


def test_lookup_requests_are_deduplicated_within_a_group():
    requests = build_lookup_requests([[(doc_id, 7, 0, 0, 1)] for doc_id in range(1000)])
    payloads = packing.parts(requests.filter(pc.field("bucket") >= 0), 0)
    assert list(map(len, payloads)) == [window_tasks.REQUEST_DTYPE.itemsize]
