"""File-based equivalent of the topic: a folder of text files with one JSON payload per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.inputs import create_file_stream_reader


def write_payload_files(messages_df: DataFrame, folder: str) -> None:
    """Append each non-null `data` value to the folder as one line of text.

    Line breaks are replaced with spaces, which doesn't affect well-formed payloads. A leading byte
    order mark is prefixed with a space so the reader doesn't strip it from a file's first line.
    """
    line = F.regexp_replace(F.translate("data", "\n\r", "  "), "^\ufeff", " $0")
    messages_df.filter(F.col("data").isNotNull()).select(line).write.mode(
        "append"
    ).text(folder)


def stream_payload_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the folder's lines as a stream with the columns `data` and `source_file`."""
    lines_df = create_file_stream_reader(spark, files_per_batch).text(folder)
    return lines_df.selectExpr("value AS data", "_metadata.file_path AS source_file")
