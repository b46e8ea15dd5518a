"""Readers that apply declared schemas to Parquet inputs from upstream systems."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType
from pyspark.sql.streaming import DataStreamReader

from tillwatch.schemas import TableSpec


def read_with_spec(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read Parquet files using the schema in `spec`.

    Spark would fill missing columns with nulls, so the stored schema is validated first and a
    mismatch raises `SchemaMismatchError`. Timestamps stored without a time zone are read as UTC.
    """
    _validate_stored_schema(spark.read.parquet(path), spec)
    return spark.read.schema(spec.schema).parquet(path).select(spec.columns)


def stream_with_spec(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path` recursively, oldest first.

    If files already exist, their schema is validated as in `read_with_spec`.
    """
    try:
        _validate_stored_schema(
            spark.read.option("recursiveFileLookup", True).parquet(path), spec
        )
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    return stream_parquet(spark, path, spec.schema, max_files_per_trigger)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files like `stream_with_spec`, but with a `StructType` and no validation."""
    return (
        create_file_stream_reader(spark, max_files_per_trigger)
        .schema(schema)
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader with effectively no file age limit."""
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _validate_stored_schema(df: DataFrame, spec: TableSpec) -> None:
    normalized_fields = (
        (
            StructField(field.name, TimestampType())
            if isinstance(field.dataType, TimestampNTZType)
            else field
        )
        for field in df.schema
    )
    spec.check(StructType(list(normalized_fields)))
