"""Test payload parsing and encoding. All corrupted payloads here are synthetic."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import UTC, datetime

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import (
    NOT_UTF8,
    at,
    bronze_row,
    delivery,
    make_dataframe,
    payload,
    transaction,
)
from tillwatch import schemas
from tillwatch.operators import messages
from tillwatch.plans.bronze import encode_messages
from tillwatch.plans.inputs import Inputs
from tillwatch.sources import kafka

FIELDS = schemas.TRANSACTIONS.columns


def parse_all(spark, payloads) -> list[dict]:
    rows = [bronze_row(text, None, str(index)) for index, text in enumerate(payloads)]
    parsed = collect_rows(messages.parse(make_dataframe(spark, schemas.BRONZE, rows)))
    return sorted(parsed, key=lambda row: int(row["message_id"]))


def payload_with_raw_value(key: str, raw_value: str) -> str:
    return payload(**{key: "@"}).replace('"@"', raw_value)


REJECTED_CASES = {
    "malformed_json": [
        *(None, "", " ", "null", "7", '"text"', "not json", "[]", f"[{payload()}]"),
        *(
            payload()[:-1],
            payload().replace('"', "'"),
            payload()[:-1] + ",}",
            "﻿" + payload(),
        ),
        *(
            payload() + suffix
            for suffix in ("x", "}", "]", ",", ",1", ",1]", payload(), " //")
        ),
        *(
            payload_with_raw_value("amount", text)
            for text in ("NaN", "Infinity", "01", "+1", "1.", ".5")
        ),
        payload_with_raw_value("merchant", '"raw\ttab"'),
    ],
    "invalid_transaction_id": [
        "{}",
        *(payload(value) for value in (..., None, {"a": 1}, [])),
        payload().replace("transaction_id", "Transaction_ID"),
        payload(..., amount="also bad"),
    ],
    "invalid_user_id": [payload(user_id=value) for value in (..., None, ["guest"])],
    "invalid_amount": [
        *(
            payload(amount=text)
            for text in ("", "abc", "NaN", "Infinity", "1,204.50", "12d")
        ),
        *(payload(amount=text) for text in (" 12", "12\n", "0x10", "1e999", "١٢", ".")),
        *(payload(amount=value) for value in (..., None, True, {"value": 1})),
        payload_with_raw_value("amount", "1e999"),
    ],
    "invalid_merchant": [payload(merchant=value) for value in (..., None, ["a"], {})],
    "invalid_timestamp": [
        payload(timestamp=value)
        for value in (
            *(
                ...,
                1705329138,
                "2024-01-15",
                "2024-01-15 14:32:18Z",
                "2024-01-15T14:32:18",
            ),
            *("2024-02-30T00:00:00Z", "2024-01-15T24:00:00Z", "2024-01-15T23:59:60Z"),
            *(
                "2024-01-15T14:32:18+02:00",
                "2024-01-15T14:32:18.Z",
                "0000-01-01T00:00:00Z",
            ),
            *(
                "2024-01-15T14:32:18.1234567890Z",
                "2024-01-15T14:32:18Z\n",
                "2024-01-15t14:32:18z",
            ),
        )
    ],
    "invalid_is_fraud_candidate": [
        payload(is_fraud_candidate=value)
        for value in (..., None, 1, "yes", "t", " true", [True])
    ],
}

ACCEPTED_CASES = [
    (payload(amount="67.45"), "amount", 67.45),
    (payload(amount="+1.5e2"), "amount", 150.0),
    (payload(amount=-5), "amount", -5.0),
    (payload_with_raw_value("amount", "1.23456789E7"), "amount", 12345678.9),
    (
        payload_with_raw_value("amount", "0.1234567890123456789"),
        "amount",
        0.1234567890123456789,
    ),
    (payload(""), "transaction_id", ""),
    (payload(True), "transaction_id", "true"),
    (payload(user_id=4172), "user_id", "4172"),
    (payload(user_id=10**45 + 1), "user_id", str(10**45 + 1)),
    (payload(merchant='{"a": 1}'), "merchant", '{"a": 1}'),
    (payload(merchant=' Café "🍕" \\ '), "merchant", ' Café "🍕" \\ '),
    (payload(is_fraud_candidate="TrUe"), "is_fraud_candidate", True),
    (payload(fee={"amount": 1, "merchant": "Other"}), "amount", 10.0),
    (f"\n {payload().replace(', ', ',\r\n\t')} \n", "merchant", "Amazon"),
    (payload(memo="m" * 100_000), "merchant", "Amazon"),
    (
        payload(timestamp="2024-01-15T14:32:18.123456999Z"),
        "transaction_timestamp",
        at("14:32:18.123456"),
    ),
]


@pytest.mark.parametrize("reason", REJECTED_CASES)
def test_reject_reason_is_first_validation_failure(spark, reason):
    parsed = parse_all(spark, REJECTED_CASES[reason])
    assert [row["data"] for row in parsed if row["reject_reason"] != reason] == []


def test_accepts_valid_edge_case_payloads(spark):
    parsed = parse_all(spark, [text for text, _, _ in ACCEPTED_CASES])
    assert [row["reject_reason"] for row in parsed] == [None] * len(ACCEPTED_CASES)
    assert [row[name] for row, (_, name, _) in zip(parsed, ACCEPTED_CASES)] == [
        v for *_, v in ACCEPTED_CASES
    ]


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def parse_in_python(text: str) -> dict | None:
    """Parse with the standard library. Return None for numeric IDs, whose format is unspecified."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(
            text,
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return dict.fromkeys(FIELDS)
    if any(
        isinstance(document.get(key), RawJsonNumber)
        for key in ("transaction_id", "user_id")
    ):
        return None

    def get_scalar(key: str, pattern: str = ".*") -> str | None:
        value = document.get(key)
        value = str(value).lower() if isinstance(value, bool) else value
        return (
            value
            if isinstance(value, str) and re.fullmatch(pattern, value, re.S)
            else None
        )

    amount = get_scalar("amount", r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    timestamp = get_scalar(
        "timestamp", r"[0-9]{4}(-[0-9]{2}){2}T[0-9]{2}(:[0-9]{2}){2}(\.[0-9]{1,9})?Z"
    )
    flag = get_scalar("is_fraud_candidate", "(?i:true|false)")
    try:
        timestamp = timestamp and datetime.fromisoformat(timestamp).astimezone(UTC)
    except ValueError:
        timestamp = None
    return {
        "transaction_id": get_scalar("transaction_id"),
        "user_id": get_scalar("user_id"),
        "amount": float(amount) if amount and math.isfinite(float(amount)) else None,
        "merchant": get_scalar("merchant"),
        "transaction_timestamp": timestamp,
        "is_fraud_candidate": flag and flag.lower() == "true",
    }


def test_fuzzed_payloads_match_reference_parser(spark):
    rng = random.Random(3)
    valid_payloads = [
        payload(time=at("14:32:18.25")),
        payload(amount="-1.5e3", tags=[{"a": [1]}, "é"]),
    ]
    mutations = ["", *'{}[]",:\\ \n.-+eE019Zé']
    fuzzed_payloads = []
    for _ in range(20_000):
        chars = list(rng.choice(valid_payloads))
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(mutations)
        fuzzed_payloads.append("".join(chars))

    num_compared = 0
    for row in parse_all(spark, fuzzed_payloads):
        if expected := parse_in_python(row["data"]):
            assert {name: row[name] for name in FIELDS} == expected, row["data"]
            num_compared += 1
    assert num_compared > 19_000


def test_encoded_messages_round_trip_exactly(spark):
    rows = [
        transaction(
            ' "a"\\\n', at("00:00"), user_id="böb😀", amount=0.1 + 0.2, merchant=""
        ),
        transaction("b", at("23:59:59.000001"), amount=-1e300, is_fraud_candidate=True),
        transaction("c", at("12:00", "1500-03-01"), amount=5e-324, merchant="\x00 "),
    ]
    non_finite_rows = [
        transaction("d", at("01:00"), amount=value) for value in (math.nan, math.inf)
    ]
    encoded_df = messages.encode(
        make_dataframe(spark, schemas.SILVER_CORE, rows + non_finite_rows)
    )

    for row in collect_rows(encoded_df):
        assert "\n" not in row["data"]
        assert list(json.loads(row["data"])) == list(messages.PAYLOAD_COLUMNS)
        assert json.loads(row["attributes"]) == {
            "transaction_id": row["transaction_id"]
        }
    decoded_rows = collect_rows(
        messages.select_valid(messages.parse(encoded_df.select("data")))
    )
    sorted_rows = sorted(decoded_rows, key=lambda row: row["transaction_id"])
    assert sorted_rows == [{name: row[name] for name in FIELDS} for row in rows]


def test_all_silver_rows_round_trip(spark, sample_dir):
    decoded_df = messages.select_valid(
        messages.parse(encode_messages(spark, sample_dir).select("data"))
    )
    assert_rows_equal(
        decoded_df, Inputs(spark, sample_dir).silver_core().select(FIELDS)
    )


def test_invalid_utf8_is_excluded_from_bronze_and_preserved(spark):
    invalid_utf8 = [
        NOT_UTF8,
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        "é".encode()[:1],
    ]
    valid_utf8 = [None, "", " x\x00", "﻿{}", "�😀"]
    rows = [delivery("1", data, at("10:00")) for data in valid_utf8 + invalid_utf8]
    messages_df = make_dataframe(spark, schemas.MESSAGES, rows)
    assert [
        row["data"] for row in collect_rows(messages.to_bronze(messages_df, "s"))
    ] == valid_utf8
    assert [
        row["data"] for row in collect_rows(messages.undecodable(messages_df, "s"))
    ] == invalid_utf8


def test_attributes_round_trip_as_json(spark):
    attribute_maps = [None, [], [("k", None), ('"é"', "\\\n")]]
    rows = [
        delivery("1", "x", at("10:00")) | {"attributes": pairs}
        for pairs in attribute_maps
    ]
    bronze_rows = collect_rows(
        messages.to_bronze(make_dataframe(spark, schemas.MESSAGES, rows), "s")
    )
    serialized = [row["attributes"] for row in bronze_rows]
    assert [text and json.loads(text) for text in serialized] == [
        None,
        {},
        dict(attribute_maps[2]),
    ]


def test_parses_kafka_records_into_messages(spark):
    columns = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    headers = [
        ("transaction_id", b"a"),
        ("raw", b"\xff"),
        ("transaction_id", b"b"),
        ("none", None),
    ]
    kafka_df = spark.createDataFrame(
        [
            (NOT_UTF8, "tills", 1, 7, at("10:00"), headers),
            (None, "tills", 0, 0, at("11:00"), None),
        ],
        f"{columns}, headers array<struct<key: string, value: binary>>",
    )
    messages_df = kafka.parse_kafka_records(kafka_df)
    schemas.MESSAGES.check(messages_df.schema)
    attributes = [
        ("transaction_id", "a"),
        ("raw", "\N{REPLACEMENT CHARACTER}"),
        ("none", None),
    ]
    assert collect_rows(messages_df) == [
        delivery("tills:1:7", NOT_UTF8, at("10:00")) | {"attributes": attributes},
        delivery("tills:0:0", None, at("11:00")) | {"attributes": None},
    ]
