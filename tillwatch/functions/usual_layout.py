"""Fast path for parsing payloads in the standard producer layout.

Most payloads contain exactly the six keys in wire order, with no escapes. A single regex validates
such a payload, and splitting on quotes puts its values at fixed indexes. This costs about half as
much as parsing JSON. All other payloads, valid or not, fall back to the JSON parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_STRING = r'"[^"\\\x00-\x1f]*+"'
# Dates that are valid in every year (excludes February 29).
_MONTH_AND_DAY = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?"
_VALUE_PATTERNS = {
    "transaction_id": _JSON_STRING,
    "user_id": _JSON_STRING,
    "amount": r"(?!-0\.?0*+,)-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,20})?",
    "merchant": _JSON_STRING,
    "timestamp": rf'"[12][0-9]{{3}}-(?:{_MONTH_AND_DAY})T{_TIME_OF_DAY}Z"',
    "is_fraud_candidate": "(?:true|false)",
}
PATTERN = (
    r"\A\{"
    + ", ?".join(f'"{key}": ?{value}' for key, value in _VALUE_PATTERNS.items())
    + r"\}\z"
)
# Index of each value after splitting the payload on double quotes.
_FIELD_POSITIONS = dict(zip(_VALUE_PATTERNS, (3, 7, 10, 13, 17, 20)))


def matches(text: Column) -> Column:
    """Return whether the payload has the standard layout and is therefore valid. Never null."""
    return F.coalesce(text.rlike(PATTERN), F.lit(False))


def pieces(text: Column) -> Column:
    """Split the payload on double quotes, or return null if its layout is nonstandard."""
    return F.when(matches(text), F.split(text, '"'))


def value(tokens: Column, key: str) -> Column:
    """Extract the typed value of `key` from the tokens returned by `pieces`."""
    token = tokens[_FIELD_POSITIONS[key]]
    if key == "amount":
        return F.btrim(token, F.lit(":, ")).cast("double")
    if key == "timestamp":
        return token.cast("timestamp")
    if key == "is_fraud_candidate":
        return token.endswith("true}")
    return token
