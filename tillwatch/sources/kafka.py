"""Adapter for using a Kafka topic as the message source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records, read with `includeHeaders` enabled, to the message schema.

    The message ID is `topic:partition:offset`, so it is stable when a record is read again.
    Headers become attributes; for duplicate header keys, the first value is kept.
    """
    header_keys = F.col("headers.key")

    def is_first_occurrence(header: Column, index: Column) -> Column:
        return F.array_position(header_keys, header["key"]) == index + 1

    headers = F.map_from_entries(F.filter("headers", is_first_occurrence))
    attributes = F.transform_values(
        headers, lambda _, value: F.make_valid_utf8(value.cast("string"))
    )
    return records_df.select(
        F.concat_ws(":", "topic", "partition", "offset").alias("message_id"),
        F.col("value").alias("data"),
        attributes.alias("attributes"),
        F.col("timestamp").alias("publish_time"),
    )
