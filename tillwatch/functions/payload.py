"""Strict parsing of JSON payloads. Invalid input yields null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.amounts import is_finite
from tillwatch.functions.enrichment import first_match

# Validate before casting: Spark's casts also accept '12d', ' 12', bare dates and zone offsets.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
UTC_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?Z\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# Options for serializing timestamps in payloads.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
    "locale": "en-US",
}


def parse_with_checksum(text: Column) -> Column:
    """Parse `[<text>, <checksum of text>]` as input to `strict_json_object`.

    Spark's parser ignores trailing content after the first value. The checksum is the array's
    second element only if the text contains exactly one JSON value.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )


def strict_json_object(text: Column, parsed: Column, schema: str) -> Column:
    """Return the text as the struct or map `schema`, or null unless it is exactly one JSON object.

    Nested objects and arrays read as strings are returned as serialized JSON.
    """
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(checksum_matches, F.try_variant_get(parsed, "$[0]", schema))


def scalar_as_string(value: Column, key: str, text: Column) -> Column:
    """Return the value of `key` if it is a JSON string, number or boolean, otherwise null.

    The type lookup is expensive, so it only runs for the few ambiguous values.
    """
    dtype = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(text), f"$.{key}", "variant")
    )
    nested = (value.startswith("{") | value.startswith("[")) & (dtype != "STRING")
    # Variants round integers over 38 digits to doubles, so read those from the raw payload.
    rounded = (F.substring(F.ltrim(value, F.lit("-")), 2, 1) == ".") & (
        dtype == "DOUBLE"
    )
    return first_match(
        [(nested, None), (rounded, F.get_json_object(text, f"$.{key}"))], value
    )


def as_amount(value: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if invalid."""
    number = value.try_cast("double")
    return F.when(value.rlike(DECIMAL_NUMBER) & is_finite(number), number)


def as_time(value: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.fraction]Z`, truncating to microseconds. Null if invalid."""
    return F.when(value.rlike(UTC_TIME), value.try_cast("timestamp"))


def as_flag(value: Column) -> Column:
    """Parse a case-insensitive 'true' or 'false', or return null if invalid."""
    return F.when(value.rlike(BOOLEAN_PATTERN), value.try_cast("boolean"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""
    dtype = F.schema_of_variant(value)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    lookup = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    return F.coalesce(
        F.try_element_at(lookup, F.substring_index(dtype, "<", 1)), F.lit("number")
    )


def is_decodable(data: Column) -> Column:
    """Return whether the bytes are null or valid UTF-8, and so can be stored as a string."""
    return data.isNull() | F.is_valid_utf8(data.cast("string"))
