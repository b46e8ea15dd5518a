"""Convert raw messages to bronze rows, parse them into transactions, and serialize them back."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions import payload, usual_layout
from tillwatch.functions.amounts import is_finite
from tillwatch.functions.enrichment import first_match
from tillwatch.operators.rows import with_columns_computed_once

# Maps each payload key, in wire order, to its column name.
PAYLOAD_COLUMNS = {
    "transaction_id": "transaction_id",
    "user_id": "user_id",
    "amount": "amount",
    "merchant": "merchant",
    "timestamp": "transaction_timestamp",
    "is_fraud_candidate": "is_fraud_candidate",
}
_FIELD_PARSERS = {
    "amount": payload.as_amount,
    "timestamp": payload.as_time,
    "is_fraud_candidate": payload.as_flag,
}

MALFORMED = "malformed_json"
UNDECODABLE = "undecodable"


def _with_delivery_metadata(
    messages: DataFrame, data: Column, subscription: str
) -> DataFrame:
    return messages.select(
        data.alias("data"),
        F.lit(subscription).alias("subscription_name"),
        "message_id",
        "publish_time",
        F.to_json("attributes", {"ignoreNullFields": "false"}).alias("attributes"),
    )


def to_bronze(messages: DataFrame, subscription: str) -> DataFrame:
    """Convert messages with a null or valid UTF-8 payload to bronze rows, preserving the payload."""
    data = F.col("data")
    decodable = messages.filter(payload.is_decodable(data))
    return _with_delivery_metadata(decodable, data.cast("string"), subscription)


def undecodable(messages: DataFrame, subscription: str) -> DataFrame:
    """Return the messages that `to_bronze` filters out, preserving their raw bytes."""
    data = F.col("data")
    rejected = _with_delivery_metadata(
        messages.filter(~payload.is_decodable(data)), data, subscription
    )
    return rejected.withColumn("reject_reason", F.lit(UNDECODABLE))


def with_parsed_json(rows: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add `_document`: `text` parsed with `schema` if it is a single JSON object, otherwise null."""
    parsed = rows.withColumn("_parsed", payload.parse_with_checksum(text))
    document = payload.strict_json_object(text, F.col("_parsed"), schema)
    return parsed.select(*rows.columns, document.alias("_document"))


def _with_parsed_payload(
    rows: DataFrame, source: str, keys: Iterable[str]
) -> DataFrame:
    """Add `_pieces` for payloads on the `usual_layout` fast path, and `_document` for the rest."""
    text = F.col(source)
    tokenized = rows.withColumn("_pieces", usual_layout.pieces(text))
    fields = ", ".join(f"{key}: string" for key in keys)
    return with_parsed_json(
        tokenized, F.when(F.isnull("_pieces"), text), f"struct<{fields}>"
    )


@cache
def _extract_field(source: str, key: str) -> Column:
    """Return the typed value of `key` from either the fast path or the parsed JSON.

    Cached because streaming queries would otherwise rebuild the expression for every micro-batch.
    """
    tokens = F.col("_pieces")
    raw = F.col("_document")[key]
    parser = _FIELD_PARSERS.get(key)
    parsed = (
        parser(raw) if parser else payload.scalar_as_string(raw, key, F.col(source))
    )
    return F.when(tokens.isNotNull(), usual_layout.value(tokens, key)).otherwise(parsed)


def with_field(
    rows: DataFrame, key: str, source: str = "data", alias: str = ""
) -> DataFrame:
    """Add the single field `key` from the `source` payload, using the same rules as `parse`."""
    parsed = _with_parsed_payload(rows, source, [key])
    alias = alias or key
    return with_columns_computed_once(
        parsed, {alias: _extract_field(source, key)}
    ).select(*rows.columns, alias)


def with_transaction_id(
    rows: DataFrame, source: str = "data", alias: str = "transaction_id"
) -> DataFrame:
    return with_field(rows, "transaction_id", source, alias)


def parse(rows: DataFrame) -> DataFrame:
    """Parse `data` into the six typed transaction columns and add `reject_reason`.

    Missing, null, nested or malformed fields become null. The reason is the first failed check,
    in wire order, or null for a valid payload. Invalid payloads never fail the query.
    """
    fields = {
        name: _extract_field("data", key) for key, name in PAYLOAD_COLUMNS.items()
    }
    fields["_malformed"] = F.isnull("_pieces") & F.isnull("_document")
    reject_rules = [(F.col("_malformed"), MALFORMED)]
    reject_rules += [
        (F.isnull(name), f"invalid_{key}") for key, name in PAYLOAD_COLUMNS.items()
    ]
    typed = with_columns_computed_once(
        _with_parsed_payload(rows, "data", PAYLOAD_COLUMNS), fields
    )
    validated = typed.withColumn("reject_reason", first_match(reject_rules))
    return validated.drop("_pieces", "_document", "_malformed")


def validate_typed(typed_bronze: DataFrame) -> DataFrame:
    """Give already typed rows the `transaction_timestamp` and `reject_reason` of `parse`."""
    checks = {key: F.isnotnull(key) for key in PAYLOAD_COLUMNS}
    checks["amount"] &= is_finite("amount")
    reason = first_match(
        (~is_valid, f"invalid_{key}") for key, is_valid in checks.items()
    )
    return typed_bronze.withColumns(
        {"transaction_timestamp": F.col("timestamp"), "reject_reason": reason}
    )


def select_valid(validated: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the transaction fields and `extra_columns` from rows without a reject reason."""
    return validated.filter(F.isnull("reject_reason")).select(
        *schemas.TRANSACTIONS.columns, *extra_columns
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return validated.filter(F.isnotnull("reject_reason"))


def invalid(rows: DataFrame) -> DataFrame:
    """Return the same rows as `select_rejected(parse(rows))` at little more than the cost of a scan.

    Most payloads match `usual_layout` and skip parsing. Rescanning the input this way is cheaper
    than persisting every parsed row with its payload just to extract the few rejects.
    """
    return select_rejected(parse(rows.filter(~usual_layout.matches(F.col("data")))))


def encode(transactions: DataFrame) -> DataFrame:
    """Serialize transactions to messages that round-trip exactly through `parse`.

    Rows without a finite amount are dropped, since JSON can't represent NaN or infinity.
    """
    fields = F.struct(
        *(F.col(name).alias(key) for key, name in PAYLOAD_COLUMNS.items())
    )
    return transactions.filter(is_finite("amount")).select(
        "transaction_id",
        F.to_json(fields, payload.JSON_OPTIONS).alias("data"),
        F.to_json(F.struct("transaction_id")).alias("attributes"),
    )
