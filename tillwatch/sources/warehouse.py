"""A deployment's tables, stored under a single root folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.schemas import TableSpec
from tillwatch.sources.scratch import generate_scratch_path
from tillwatch.sources.table import Table


class Warehouse:
    """Resolves the locations of tables, stream checkpoints and models under `root`.

    `history` maps a table name to externally stored rows used as that table's initial contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._history = dict(history or {})
        self._tables: dict[str, Table] = {}

        self.bronze = self.table(schemas.BRONZE)
        self.typed_bronze = self.table(schemas.TYPED_BRONZE)
        self.undecodable = self.table(schemas.UNDECODABLE_MESSAGES)
        self.dead_letters = self.table(schemas.DEAD_LETTERS)
        self.typed_dead_letters = self.table(schemas.TYPED_DEAD_LETTERS)
        self.silver = self.table(schemas.SILVER)
        self.fraud_metrics = self.table(schemas.FRAUD_METRICS)
        self.merchant_analytics = self.table(schemas.MERCHANT_ANALYTICS)

    @classmethod
    def scratch(cls, spark: SparkSession, **history: DataFrame) -> Warehouse:
        """Create a warehouse in the cluster's shared folder, for a run with no prior state."""
        return cls(spark, generate_scratch_path(spark, "warehouse"), history)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been written yet."""
        if spec.name not in self._tables:
            path = f"{self.root}/{spec.name}"
            self._tables[spec.name] = Table(
                self.spark, path, spec, self._history.get(spec.name)
            )
        return self._tables[spec.name]

    def tables(self) -> list[Table]:
        """Return the medallion tables and any others accessed through `table`."""
        return list(self._tables.values())

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"
