"""Test base PII spans against a brute-force reference and learned spans on held-out texts.

All addresses and numbers are synthetic test data.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_words,
    table,
)
from tillwatch.llm import pii

LABELLED_SCHEMA = (
    "doc_id long, text string, spans array<struct<kind:string,start:int,end:int>>"
)
KINDS = ["email", "ip", "card", "phone"]
SENTENCES = [
    ("phone", "call {}", "999-555-9999"),
    ("phone", "{}", "(999) 555-9999"),
    ("ssn", "ssn {}", "999-99-9999"),
    ("email", "{}", "kim99 [at] example [dot] org"),
    (None, "order {}", "999-555-9999"),
    (None, "invoice no. {}", "999-99-9999"),
    (None, "on {}", "2019-09-19"),
    (None, "{} people", "9999999"),
    (None, "at {}", "19:39:49"),
]


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        kind, sentence, value_format = rng.choice(SENTENCES)
        value = re.sub("9", lambda _: rng.choice("0123456789"), value_format)
        text = " ".join(
            [
                *generate_words(seed + doc_id, 5),
                sentence.format(value),
                *generate_words(doc_id, 3),
            ]
        )
        span = {
            "kind": kind,
            "start": text.index(value),
            "end": text.index(value) + len(value),
        }
        rows.append((doc_id, text, [span] if kind else None))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> pii.SpanModel:
    return pii.fit(
        table(spark, make_labelled_rows(1, 900), LABELLED_SCHEMA), trees=5, depth=4
    )


def test_base_spans_match_brute_force_and_are_all_retained(spark, model):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "255",
        "256",
        "007",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "😀",
        "@",
    ]
    parts += ["4111111111111111", "4111 1111 1111 1111", "+44 20 7946 0958", "x", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [
        "1 " * 50_000,
        "a@b" + ".c" * 20_000,
        "1.1.1.0000000000001 1.1.1.99999999999",
    ]
    texts += [
        "é@ a@b.c " * 5000,
        "+12345678 +123456789 +123456789012345 +1234567890123456",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]

    actual = pii.PiiScan(documents(spark, rows), model).by_document().collect()
    expected = {doc_id: brute_force.pii_spans(text) for doc_id, text, *_ in rows}
    assert Counter(row[:6] for row in actual) == Counter(
        brute_force.span_summary(row[0], expected[row[0]], KINDS) for row in rows
    )
    for row in actual:
        base_spans = {":".join(map(str, span)) for span in expected[row.doc_id]}
        reported_spans = set(row.spans.split(",")) - {""}
        assert (
            base_spans <= reported_spans
            and len(reported_spans - base_spans) == row.n_added
        )


def test_context_distinguishes_pii_from_similar_numbers_in_held_out_texts(spark, model):
    rows = make_labelled_rows(5000, 400)
    restored_model = pii.SpanModel.from_json(model.to_json())
    findings_df = pii.PiiScan(
        table(spark, rows, LABELLED_SCHEMA), restored_model
    ).findings()
    actual = set(row_multiset(findings_df, "doc_id", "kind", "start", "end"))
    expected = {
        (doc_id, *span.values()) for doc_id, _, spans in rows for span in spans or []
    }
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_threshold_increases_with_min_probability(spark):
    positive_counts = {-1.0: 0, 0.0: 3, 1.0: 6, 2.0: 10}
    rows = [
        ("phone", margin, float(n < positive_counts[margin]))
        for margin in positive_counts
        for n in range(10)
    ]
    scored_df = table(
        spark, [*rows, ("ssn", 2.0, 0.0)], "kind string, margin double, label double"
    )
    thresholds = [
        pii.calibrate_thresholds(scored_df, min_probability)
        for min_probability in (0.2, 0.5, 0.9)
    ]
    assert thresholds == [{"phone": -0.5}, {"phone": 0.5}, {"phone": 1.5}]


def test_redaction_merges_overlaps_and_preserves_other_text(spark, model, either_size):
    text = "😀 to 10.0.0.1@mail.example, or call 212-555-0147. See order 212-555-0147 a@b.c"
    input_df = documents(
        spark, [(1, text), (1, text), (1, "same id"), *edge_case_rows()]
    )
    redacted_df = pii.PiiScan(input_df, model).redacted()
    assert redacted_df.dtypes == input_df.dtypes
    redacted_row = (1, "😀 to [EMAIL], or call [PHONE]. See order 212-555-0147 [EMAIL]")
    unchanged_rows = [(1, "same id"), *(row[:2] for row in edge_case_rows())]
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(
        [redacted_row, redacted_row, *unchanged_rows]
    )


def test_empty_input_returns_base_model_and_no_rows(spark):
    assert pii.fit(table(spark, [], LABELLED_SCHEMA)) == pii.BASE_ONLY_MODEL
    assert (
        pii.PiiScan(documents(spark, []), pii.BASE_ONLY_MODEL).by_document().isEmpty()
    )
