"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.operators.silver import enrich
from tillwatch.schemas import TableSpec
from tillwatch.sources.inputs import read_with_spec
from tillwatch.sources.warehouse import Warehouse

# Default run time for plans.
LATEST_LOAD = datetime(2026, 3, 29, 18, 40, tzinfo=UTC)


class Inputs:
    """Reads each table with its declared schema, raising `SchemaMismatchError` on a mismatch."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def _read(self, spec: TableSpec, name: str | None = None) -> DataFrame:
        return read_with_spec(self._spark, self.path(name or spec.name), spec)

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def topic(self) -> DataFrame:
        return self._read(schemas.MESSAGES, "topic_messages")

    def dead_letter_topic(self) -> DataFrame:
        return self._read(schemas.MESSAGES, "dead_letter_messages")

    def bronze(self) -> DataFrame:
        return self._read(schemas.BRONZE)

    def typed_bronze(self) -> DataFrame:
        return self._read(schemas.TYPED_BRONZE)

    def runs(self) -> DataFrame:
        return self._read(schemas.SCHEDULED_RUNS)

    def silver_core(self) -> DataFrame:
        """Read the required silver columns and ingestion timestamp, without enrichment."""
        return self._read(schemas.SILVER_CORE)

    def silver(self) -> DataFrame:
        """Read silver with its derived columns, which Spark prunes if they are unused."""
        return enrich(self.silver_core())

    def warehouse(self, *seed_specs: TableSpec) -> Warehouse:
        """Create a scratch warehouse, seeding the given tables from the data directory."""
        readers = {
            schemas.BRONZE: self.bronze,
            schemas.TYPED_BRONZE: self.typed_bronze,
            schemas.SILVER: self.silver,
        }
        return Warehouse.scratch(
            self._spark, **{spec.name: readers[spec]() for spec in seed_specs}
        )
