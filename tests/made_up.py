"""Synthetic test data. All ids, users, payments and corrupted payloads here are fictional."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch import schemas
from tillwatch.operators.silver import enrich
from tillwatch.schemas import TableSpec

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NOT_UTF8 = b"\xff\xfe{\x00"

INPUT_SPECS = {
    "topic_messages": schemas.MESSAGES,
    "dead_letter_messages": schemas.MESSAGES,
    "bronze_transactions": schemas.BRONZE,
    "typed_bronze": schemas.TYPED_BRONZE,
    "silver_core": schemas.SILVER_CORE,
    "scheduled_runs": schemas.SCHEDULED_RUNS,
}


def at(time_of_day: str, day: str = "2024-01-15") -> datetime:
    """Build a UTC datetime. The default date is a Monday."""
    return datetime.fromisoformat(f"{day}T{time_of_day}").replace(tzinfo=UTC)


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    fields = (field.with_nullable(True) for field in to_arrow_schema(spec.schema))
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_dataframe(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the spec's columns, all nullable. Missing keys become null."""
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as Parquet and return the directory. Omitted tables are empty."""
    for name, spec in INPUT_SPECS.items():
        pq.write_table(
            make_arrow_table(spec, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def transaction(name: str, time: datetime, **overrides) -> dict:
    """Build a row with the required silver columns. Ingestion time defaults to event time."""
    return {
        "transaction_id": name,
        "user_id": "user_1",
        "amount": 10.0,
        "merchant": "Amazon",
        "transaction_timestamp": time,
        "is_fraud_candidate": False,
        "ingestion_timestamp": time,
    } | overrides


def silver(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return enrich(make_dataframe(spark, schemas.SILVER_CORE, rows))


def payload(name: object = "t1", time: datetime = at("14:00"), **overrides) -> str:
    """Build a JSON payload, valid by default. `overrides` replace values; `...` drops a key."""
    fields = {
        "transaction_id": name,
        "user_id": "user_1",
        "amount": 10.0,
        "merchant": "Amazon",
        "timestamp": time.isoformat().replace("+00:00", "Z"),
        "is_fraud_candidate": False,
    } | overrides
    return json.dumps({key: value for key, value in fields.items() if value is not ...})


def bronze_row(
    data: str | None, publish_time: datetime | None, message_id: str | None = "1"
) -> dict:
    return {
        "data": data,
        "subscription_name": "landing-main",
        "message_id": message_id,
        "publish_time": publish_time,
    }


def delivery(message_id: str, data: str | bytes | None, publish_time: datetime) -> dict:
    return {
        "message_id": message_id,
        "data": data.encode() if isinstance(data, str) else data,
        "attributes": [("transaction_id", message_id)],
        "publish_time": publish_time,
    }


USERS = ["hot"] * 8 + ["", "ann", "Ann", "ann ", "böb", "😀", "～"] + list("abcdefghi")
MERCHANTS = [
    "Amazon",
    "Amazon",
    "amazon",
    " Amazon",
    "Walmart",
    "Gas_Station",
    "Gas Station",
]
MERCHANTS += ["Local_Cafe", "", "_", 'Bar "9"\\', "[x]", "Café", "CAFÉ", "😀", "～"]
AMOUNTS = [
    0.0,
    -0.0,
    -5.0,
    0.5,
    1.0,
    1.5,
    2.0,
    20.0,
    20.0,
    49.99,
    50.0,
    200.0,
    500.0,
    500.01,
]
AMOUNTS += [1000.0, 1000.01]
NOT_FINITE = [math.nan, math.inf, -math.inf]
STARTS = [
    at("23:40", "2026-03-22"),
    at("06:30", "2026-03-28"),
    at("11:50", "2026-03-28"),
]
STARTS += [
    at("23:50", "2026-03-28"),
    at("17:35", "2026-03-29"),
    at("23:50", "2026-03-25"),
]
DELAYS = [timedelta(0)] * 4 + [5 * MINUTE, HOUR, 2 * HOUR, DAY, 3 * DAY, -HOUR]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with frequent ties, duplicates, nulls, NaNs and boundary values."""
    rng = random.Random(seed)

    def with_probability(probability: float, value: object, default: object) -> object:
        return value if rng.random() < probability else default

    def random_timestamp(starts: list[datetime] = STARTS) -> datetime:
        base_time = rng.choice(starts) + 5 * MINUTE * rng.choice(
            [0, 1, 2, 3, 4, 5, 12, 14, 26, 288]
        )
        return base_time + rng.choice([0, 0, 0, 1, -1, 61_000_000]) * MICROSECOND

    def random_transaction() -> dict:
        time = with_probability(
            0.01, at("23:59:59.999999", "1969-12-31"), random_timestamp()
        )
        return transaction(
            f"t{rng.randrange(700)}",
            time,
            user_id=rng.choice(USERS),
            amount=with_probability(
                0.3, round(rng.lognormvariate(3, 2), 2), rng.choice(AMOUNTS)
            ),
            merchant=rng.choice(MERCHANTS),
            is_fraud_candidate=rng.random() < 0.15,
            ingestion_timestamp=with_probability(0.1, None, time + rng.choice(DELAYS)),
        )

    def random_payload(row: dict) -> str | None:
        fields = {
            key: row[key]
            for key in ("user_id", "amount", "merchant", "is_fraud_candidate")
        }
        if rng.random() < 0.06:
            fields[rng.choice([*fields, "timestamp"])] = rng.choice(
                [..., None, [1], "?", 7]
            )
        transaction_id = with_probability(
            0.04, rng.choice([..., {}, 12, ""]), row["transaction_id"]
        )
        text = payload(transaction_id, row["transaction_timestamp"], **fields)
        corrupted = rng.choice([None, "", "{}", text[:-9], text + "x", f"[{text}]"])
        return with_probability(0.05, corrupted, text)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 30

    def random_messages(count: int, first_id: int) -> list[dict]:
        rows = []
        for message_id in range(first_id, first_id + count):
            data = with_probability(
                0.05, NOT_UTF8, random_payload(random_transaction())
            )
            rows.append(
                delivery(
                    str(message_id),
                    data,
                    random_timestamp([at("00:10", "2026-03-31"), *STARTS]),
                )
            )
            rows[-1]["attributes"] = with_probability(
                0.1, rng.choice([None, []]), rows[-1]["attributes"]
            )
        return add_duplicates(rows)

    silver_core = [random_transaction() for _ in range(700)]
    bronze = []
    for row in [random_transaction() for _ in range(400)] + silver_core[:60]:
        publish_time = row["transaction_timestamp"] + rng.choice(DELAYS)
        attributes = json.dumps(
            {"transaction_id": with_probability(0.1, 12, row["transaction_id"])}
        )
        bronze.append(
            bronze_row(
                random_payload(row),
                with_probability(0.05, None, publish_time),
                str(rng.randrange(300)),
            )
            | with_probability(
                0.1, {rng.choice(["message_id", "subscription_name"]): None}, {}
            )
            | {
                "attributes": with_probability(
                    0.1, rng.choice([None, "{}", "{"]), attributes
                )
            }
        )
    for row in rng.sample(silver_core, 9):
        row["amount"] = rng.choice(NOT_FINITE)

    typed_bronze = []
    for row in (random_transaction() for _ in range(300)):
        row |= {
            "timestamp": row["transaction_timestamp"],
            "publish_time": random_timestamp(),
        }
        row |= {"message_id": str(rng.randrange(3))}
        row |= with_probability(0.05, {"amount": rng.choice(NOT_FINITE)}, {})
        null_columns = rng.sample(
            schemas.TYPED_BRONZE.columns[1:], rng.choice([0, 0, 0, 1, 2])
        )
        typed_bronze.append(row | dict.fromkeys(null_columns))

    jobs = ["silver", "silver", "gold_fraud_metrics", "gold_merchant_analytics"]
    states = ["SUCCEEDED", "SUCCEEDED", "FAILED", "PENDING"]
    runs = [
        {
            "run_id": run_id,
            "job_name": rng.choice(jobs),
            "run_time": random_timestamp(),
            "run_state": state,
        }
        for run_id, state in enumerate(rng.choices(states, k=120))
    ]
    return {
        "topic_messages": random_messages(300, 1000),
        "dead_letter_messages": random_messages(80, 270),
        "bronze_transactions": add_duplicates(bronze),
        "typed_bronze": add_duplicates(typed_bronze),
        "silver_core": add_duplicates(silver_core),
        "scheduled_runs": runs,
    }
