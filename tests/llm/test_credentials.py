"""Test base secret spans against a brute-force reference, and ownership-based classification.

All credentials in this file are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter

from tests.llm import brute_force
from tests.llm.made_up import (
    row_multiset,
    documents,
    edge_case_rows,
    table,
    with_conflicting_columns,
)
from tillwatch.llm.credentials import SecretScan

FILE_SCHEMA = "doc_id long, text string, project string, account string"
EXAMPLE_SECRET = "q7Rk2madeUp9ManualZx41"
LEAKED_SECRET = "Vb8madeUp3LeakQw57LmN0"
FILES = [
    *(
        (n, f"Bearer {EXAMPLE_SECRET}", "demo", owner)
        for n, owner in enumerate(["a", "b", None, None])
    ),
    *((10 + n, f"é Bearer {LEAKED_SECRET}", f"fork-{n % 5}", "a") for n in range(10)),
    (20, f'token: "{LEAKED_SECRET}" token={EXAMPLE_SECRET}', "tool", "b"),
    (21, "password = your_password_here", "tool", "b"),
    (22, "db://admin:Zq81madeUp77@db.example/main", None, "c"),
]


def test_base_spans_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "PassWord",
        "passwd",
        "API_KEY",
        "apikey",
        "toKen",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
    ]
    parts += ["AKIA", "MADEUP00", "abcdef012345", "abc", "😀", "\n", "/", "token="]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(600)]
    texts += [
        "a" * 23 + " " + "a" * 24,
        "f" * 200_000,
        "token=12345 token=123456 " * 3000,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]

    results = (
        SecretScan(documents(spark, rows), "doc_id", "source").by_document().collect()
    )
    kinds = ["assign", "access", "hex"]
    assert Counter(row[:5] for row in results) == Counter(
        brute_force.span_summary(doc_id, brute_force.secret_spans(text), kinds)
        for doc_id, text, *_ in rows
    )
    assert all(brute_force.sha256(row.spans) == row.base_sha256 for row in results)


def test_classifies_examples_by_distinct_owners_not_occurrences(spark, either_size):
    scan = SecretScan(
        with_conflicting_columns(table(spark, FILES, FILE_SCHEMA)), "project", "account"
    )
    assert {row[0]: row[1:] for row in scan.ownership().collect()} == {
        brute_force.sha256(EXAMPLE_SECRET): (5, 4, 3, "example"),
        brute_force.sha256(LEAKED_SECRET): (11, 6, 2, "live"),
        brute_force.sha256("your_password_here"): (1, 1, 1, "placeholder"),
        brute_force.sha256("Zq81madeUp77"): (1, 1, 1, "live"),
    }
    spans = dict(row_multiset(scan.by_document(), "doc_id", "spans").keys())
    assert [spans[doc_id] for doc_id in (0, 10, 20, 21, 22)] == [
        "",
        "bearer:2:31",
        "assign:0:30,assign:32:60",
        "assign:0:29",
        "url:2:24",
    ]
    assert LEAKED_SECRET not in str(scan.findings().collect())
    texts = dict(row_multiset(scan.redacted(), "doc_id", "text").keys())
    assert (texts[10], texts[20]) == ("é [BEARER]", f'[ASSIGN]" token={EXAMPLE_SECRET}')


def test_empty_table_has_no_secrets(spark):
    assert SecretScan(documents(spark, []), "doc_id", "source").by_document().isEmpty()
