"""Test repeated passage detection against a brute-force reference.

It must find all exact duplicates and most near duplicates, with no false positives.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    row_multiset,
    documents,
    lower_ascii,
    edge_case_rows,
    generate_words,
    split_words,
)
from tillwatch.llm import passages, tokens
from tillwatch.llm.passages import PassageSearch


def covered_positions(spans: list) -> set[tuple[int, int]]:
    return {(span.doc_id, pos) for span in spans for pos in range(span.start, span.end)}


def assert_no_false_positives(
    spans: list, rows: list[tuple], search: PassageSearch
) -> None:
    shingles = {
        doc_id: brute_force.ngrams(split_words(lower_ascii(text)), search.shingle_words)
        for doc_id, text, *_ in rows
    }
    for span in spans:
        assert span.source_doc_id < span.doc_id
        similarities = []
        for offset in range(span.end - span.start - search.passage_words + 1):
            passage = set(
                shingles[span.doc_id][span.start + offset :][: search.passage_shingles]
            )
            source_shingles = shingles[span.source_doc_id][span.source_start + offset :]
            source_passage = set(source_shingles[: search.passage_shingles])
            similarities.append(
                len(passage & source_passage) / len(passage | source_passage)
            )
        assert span.similarity == pytest.approx(min(similarities))
        assert span.similarity >= search.similarity


def test_compact_windows_match_wide_cartesian_tree_nodes(spark):
    search = PassageSearch(passage_words=8, shingle_words=2, hashes=2)
    rows = [(n, " ".join(generate_words(n, 3 * n))) for n in range(30)] + [
        (40, "ha ho " * 20)
    ]

    def build_nodes(hashes: list[int], left: int, right: int) -> list[tuple]:
        if right - left + 1 < search.passage_shingles:
            return []
        min_pos = min(range(left, right + 1), key=lambda pos: hashes[pos] % 2**64)
        descendants = build_nodes(hashes, left, min_pos - 1) + build_nodes(
            hashes, min_pos + 1, right
        )
        return [(hashes[min_pos], left, min_pos, right), *descendants]

    expected = Counter()
    for doc_id, text in rows:
        for hash_index in range(search.hashes):
            hashes = (
                tokens.mix_hashes(search.shingles(text.encode()), hash_index)
                .view("i8")
                .tolist()
            )
            expected.update(
                (doc_id, *node) for node in build_nodes(hashes, 0, len(hashes) - 1)
            )
    assert (
        row_multiset(passages.compact_windows(documents(spark, rows), search))
        == expected
    )


def test_finds_all_exact_duplicates_when_every_shingle_is_frequent(spark, either_size):
    rng = random.Random(1)
    search = PassageSearch(passage_words=12, shingle_words=3)
    rows = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(0, 300)))) for n in range(80)
    ]
    rows += [(100 + n, f"d c {text[40:70]} a b") for n, text in rows[40:]]
    rows += [
        (200, "a " * 600),
        (201, "A " * 700),
        (202, "a b " * 300),
        (203, "b a " * 300),
    ]
    spans = passages.find_repeated_passages(documents(spark, rows), search).collect()
    assert covered_positions(spans) >= brute_force.exactly_repeated_words(rows, 12)
    assert_no_false_positives(spans, rows, search)


def test_finds_exact_duplicate_despite_earlier_partial_match(spark):
    rows = []
    for i in range(100):
        passage = generate_words(i, 50)
        rows.append((i, " ".join(passage[:40] + generate_words(1000 + i, 10))))
        rows += [(100 + i, " ".join(passage)), (200 + i, " ".join(passage))]
    result = passages.find_repeated_passages(documents(spark, rows))
    assert row_multiset(result, "doc_id", "source_doc_id") == Counter(
        (200 + n, 100 + n) for n in range(100)
    )


def test_finds_single_edit_passages_and_ignores_unrelated_texts(spark):
    rows = []
    for i in range(200):
        passage = generate_words(i, 50)
        edited = [*passage[:25], "edit", *passage[25 + i % 2 :]]
        rows.append((i, " ".join(generate_words(1000 + i, 2 * i) + passage + ["end"])))
        rows.append((200 + i, " ".join(generate_words(2000 + i, 30) + edited)))
        rows.append((400 + i, " ".join(generate_words(3000 + i, 30) + passage[:40])))
    spans = passages.find_repeated_passages(documents(spark, rows)).collect()
    pairs = {(span.doc_id, span.source_doc_id) for span in spans}
    assert pairs <= {(200 + i, i) for i in range(200)}
    assert len(pairs) >= 0.95 * 200
    assert_no_false_positives(spans, rows, PassageSearch())


def test_finds_chained_near_duplicates_and_variants_of_partially_quoted_passages(spark):
    rows = []
    for i in range(100):
        original = generate_words(i, 50)
        edited_once = [*original[:15], "edit", *original[16:]]
        edited_twice = [*edited_once[:35], "change", *edited_once[36:]]
        earliest = (
            original if i % 2 else edited_once[:40] + generate_words(1000 + i, 10)
        )
        rows += [
            (100 * n + i, " ".join(w))
            for n, w in enumerate([earliest, edited_once, edited_twice])
        ]
    spans = passages.find_repeated_passages(documents(spark, rows)).collect()
    assert {(span.doc_id, span.source_doc_id) for span in spans} == {
        (doc_id, doc_id - 100) for doc_id in [*range(101, 200, 2), *range(200, 300)]
    }
    assert covered_positions(spans) == brute_force.near_duplicate_words(rows)
    assert_no_false_positives(spans, rows, PassageSearch())


def test_near_duplicate_clusters_match_brute_force(spark, either_size):
    rng = random.Random(2)
    texts = [
        generate_words(0, 60),
        generate_words(1, 330),
        generate_words(2, 38) * 2,
        generate_words(3, 9) * 7,
    ]
    for i in range(150):
        words = list(rng.choice(texts))
        for _ in range(1 + len(words) // 60):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = generate_words(
                10 + i, rng.randint(0, 2)
            )
        texts.append(words)
    rows = list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))
    spans = passages.find_repeated_passages(documents(spark, rows)).collect()
    assert covered_positions(spans) == brute_force.near_duplicate_words(rows)
    assert_no_false_positives(spans, rows, PassageSearch())


def test_finds_match_when_each_shingle_occurs_in_many_earlier_documents(spark):
    passage = generate_words(0, 50)
    rows = [(n, " ".join(passage[:30] + generate_words(n, 20))) for n in range(1, 100)]
    rows += [
        (n, " ".join(generate_words(n, 20) + passage[20:])) for n in range(100, 200)
    ]
    rows += [
        (200, " ".join(passage)),
        (201, " ".join([*passage[:25], "edit", *passage[26:]])),
    ]
    result = passages.find_repeated_passages(documents(spark, rows))
    assert row_multiset(result, "doc_id", "source_doc_id", "start", "end") == Counter(
        [(201, 200, 0, 50)]
    )


@pytest.mark.parametrize("requests", [20, passages.REQUESTS_PER_TASK])
def test_frequent_passage_is_attributed_to_first_occurrence(
    spark, monkeypatch, requests
):
    monkeypatch.setattr(passages, "REQUESTS_PER_TASK", requests)
    passage = generate_words(0, 50)
    rows = [(n, " ".join(passage)) for n in range(5, 305)] + [
        (1, " ".join(passage[:49]))
    ]
    shared = passages.shared_spans(
        passages.find_repeated_passages(documents(spark, rows))
    )
    assert row_multiset(
        shared, "doc_id", "is_repeat", "source_doc_id", "start", "end"
    ) == Counter((n, n > 5, 5, 0, 50) for n in range(5, 305))


def test_aligns_duplicates_without_materializing_every_window(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = passages.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(passages, "materialize", materialize_spy)
    docs = documents(
        spark, [(n, " ".join(generate_words(n % 5, 2000))) for n in range(20)]
    )
    spans = passages.find_repeated_passages(docs).collect()
    assert covered_positions(spans) == {
        (n, pos) for n in range(5, 20) for pos in range(2000)
    }
    assert (
        sum(df.count() for df in materialized_dfs)
        < passages.compact_windows(docs).count() / 20
    )


def test_adjacent_passages_are_attributed_to_separate_sources(spark):
    first = generate_words(1, 60)
    second = generate_words(2, 60)
    rows = [(1, " ".join(first)), (2, " ".join(second)), (3, " ".join(first + second))]
    shared = passages.shared_spans(
        passages.find_repeated_passages(documents(spark, rows))
    )
    assert row_multiset(
        shared, "doc_id", "is_repeat", "source_doc_id", "start", "end"
    ) == Counter(
        [
            (1, False, 1, 0, 60),
            (2, False, 2, 0, 60),
            (3, True, 1, 0, 60),
            (3, True, 2, 60, 120),
        ]
    )


def test_remove_repeats_preserves_first_occurrences_edge_case_rows_and_schema(
    spark, either_size
):
    passage = " ".join(generate_words(0, 60))
    exact_search = PassageSearch(similarity=1.0)
    duplicate = (
        2,
        f"Before\t{passage.upper().replace('É', 'é')}\n\nafter  it",
        None,
        None,
    )
    unchanged_rows = [
        (1, passage, None, None),
        (None, passage, None, None),
        *edge_case_rows(),
    ]
    docs = documents(spark, [*unchanged_rows, duplicate, duplicate, (3, passage)])
    cleaned = passages.remove_repeats(docs, exact_search)
    assert cleaned.dtypes == docs.dtypes
    assert row_multiset(cleaned, "doc_id", "text") == Counter(
        [*(row[:2] for row in unchanged_rows), *[(2, "Before\tafter  it")] * 2, (3, "")]
    )


def test_empty_table_has_no_repeated_passages(spark):
    assert passages.shared_spans(
        passages.find_repeated_passages(documents(spark, []))
    ).isEmpty()
