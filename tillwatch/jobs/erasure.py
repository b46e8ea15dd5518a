"""Erase user data from the stored layers, including raw payloads, and update the gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions import utc
from tillwatch.jobs import gold
from tillwatch.operators import messages
from tillwatch.operators.hours import HourSet
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.parallel import run_concurrently
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.sources.table import Snapshot, Table
from tillwatch.sources.warehouse import Warehouse

# Tables upstream of silver that contain a payload or a user id.
RAW_TABLES = (
    schemas.BRONZE,
    schemas.TYPED_BRONZE,
    schemas.VALID_MESSAGES,
    schemas.TRANSACTIONS,
    schemas.UNDECODABLE_MESSAGES,
    schemas.DEAD_LETTERS,
    schemas.TYPED_DEAD_LETTERS,
)
# Tables included in the report, mapped to the column summed for their volume.
REPORT_AMOUNT_COLUMNS = {
    schemas.BRONZE: None,
    schemas.TYPED_BRONZE: None,
    schemas.SILVER: "amount",
    schemas.FRAUD_METRICS: "total_volume",
    schemas.MERCHANT_ANALYTICS: "total_volume",
}


class ErasureResult(NamedTuple):
    """An erasure report by table and day, and the superseded files that still contain erased rows.

    Queries no longer read these files. The storage owner is responsible for deleting them.
    """

    report: DataFrame
    superseded_files: DataFrame


def erase_users(
    warehouse: Warehouse, users: DataFrame | Sequence[str], rules: Rules = CURRENT_RULES
) -> ErasureResult:
    """Delete the rows of `users`, given as ids or a DataFrame of any size with a `user_id` column.

    A payload is deleted if its user id matches, or if it has no parseable user id but contains a
    target id as a substring. Only affected date partitions are rewritten. Gold is updated before
    silver because the silver rows to delete identify the hours to recompute, so a retry after a
    failure at any point produces the same tables.

    Streams reading these tables then fail with `TableRewrittenError`. Their outputs retain the
    users' data until they are restarted from scratch.
    """
    if not isinstance(users, DataFrame):
        users = warehouse.spark.createDataFrame(
            [(user,) for user in users], "user_id string"
        )
    matcher = _UserMatcher(users)
    before_dfs = {spec: warehouse.table(spec).read() for spec in REPORT_AMOUNT_COLUMNS}
    raw_tables = [warehouse.table(spec) for spec in RAW_TABLES]
    run_concurrently(
        warehouse.spark,
        partial(_erase_from_silver, warehouse, matcher, rules),
        *(partial(_erase_from, table.snapshot(), matcher) for table in raw_tables),
    )
    tables = [*raw_tables, warehouse.silver, warehouse.table(gold.SILVER_SUMMARIES)]
    reports = (_report(warehouse.table(spec), df) for spec, df in before_dfs.items())
    return ErasureResult(
        reduce(DataFrame.union, reports),
        reduce(
            DataFrame.union,
            (_find_superseded_files(table, matcher) for table in tables),
        ),
    )


class _UserMatcher:
    """Flags matching rows as `_erased`, using equi-joins to scale to any number of users."""

    def __init__(self, users: DataFrame):
        ids_df = (
            users.select("user_id", F.lit(True).alias("_listed")).dropna().distinct()
        )
        self._ids = Lookup.store(ids_df)
        self._lengths = self._ids.rows.agg(
            F.collect_set(F.octet_length("user_id"))
        ).first()[0]

    def marked(self, df: DataFrame) -> DataFrame:
        if "data" not in df.columns:
            joined_df = join_lookup(df, self._ids, ["user_id"], "left")
            return joined_df.select(
                *df.columns, F.isnotnull("_listed").alias("_erased")
            )
        text = F.make_valid_utf8(F.col("data").cast("string")).alias("data")
        parsed_df = messages.with_field(
            df.select(F.struct("*").alias("_row"), text), "user_id"
        )
        keyed_df = parsed_df.withColumn(
            "_digest", F.when(F.isnull("user_id"), F.sha2("data", 256))
        )
        joined_df = join_lookup(keyed_df.drop("data"), self._ids, ["user_id"], "left")
        joined_df = join_lookup(
            joined_df, self._mentions(keyed_df), ["_digest"], "left"
        )
        should_erase = F.coalesce("_listed", "_named", F.lit(False))
        return joined_df.select("_row.*", should_erase.alias("_erased"))

    def _mentions(self, keyed_df: DataFrame) -> DataFrame:
        """Return digests of payloads that have no parsed user id but contain a target id."""
        no_user_df = (
            keyed_df.select("_digest", F.col("data").cast("binary")).dropna().distinct()
        )
        lengths_df = no_user_df.withColumn(
            "length", F.explode(F.lit(self._lengths).cast("array<int>"))
        )
        max_start = F.length("data") - F.col("length") + 1
        offsets_df = lengths_df.filter(max_start >= 1).withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_start))
        )
        substring = F.substring("data", F.col("start"), F.col("length")).cast("string")
        substrings_df = offsets_df.select("_digest", substring.alias("user_id"))
        matched_df = join_lookup(substrings_df, self._ids, ["user_id"], "left_semi")
        return matched_df.select("_digest", F.lit(True).alias("_named")).distinct()


def _erase_from(held: Snapshot, users: _UserMatcher) -> None:
    if held.is_blank():
        return
    if days := held.table.days_of(users.marked(held.read()).filter("_erased")):
        retained_df = users.marked(held.read(days)).filter("NOT _erased")
        held.table.replace_days(retained_df, days, read_at=held.version)


def _erase_from_silver(warehouse: Warehouse, users: _UserMatcher, rules: Rules) -> None:
    snapshot = warehouse.silver.snapshot()
    if hours := HourSet.of(
        users.marked(snapshot.read()).filter("_erased"), "transaction_timestamp"
    ):
        gold_input_df = users.marked(snapshot.read_hours(hours)).filter("NOT _erased")
        gold.replace_hours(warehouse, gold_input_df, hours, rules=rules)
        retained_df = users.marked(snapshot.read(hours.days)).filter("NOT _erased")
        warehouse.silver.replace_days(retained_df, hours.days, read_at=snapshot.version)
    if warehouse.table(gold.SILVER_SUMMARIES).version():
        # Refresh the summaries because they contain the ids of high-risk users.
        gold.catch_up(warehouse, rules)


def _report(table: Table, before_df: DataFrame) -> DataFrame:
    day = utc.date_of(table.spec.time_column).alias("row_date")
    volume_col = REPORT_AMOUNT_COLUMNS[table.spec]
    default_volume = F.lit(0.0 if volume_col else None).cast("double").alias("volume")
    baseline_df = before_df.select(day, F.lit(True).alias("before"), default_volume)
    combined_df = baseline_df.union(
        table.read().select(day, F.lit(False), volume_col or default_volume)
    )
    return (
        combined_df.groupBy(F.lit(table.spec.name).alias("table_name"), "row_date")
        .agg(
            F.count_if("before").alias("rows_before"),
            F.count_if(~F.col("before")).alias("rows_after"),
            F.sum("volume").alias("volume_after"),
        )
        .filter(F.col("rows_before") > 0)
    )


def _find_superseded_files(table: Table, users: _UserMatcher) -> DataFrame:
    if not (folders := table.unused_folders()):
        return table.spark.sql("SELECT '' AS file LIMIT 0")
    reader = table.spark.read.schema(table.spec.schema).option(
        "recursiveFileLookup", True
    )
    df = reader.parquet(*folders).select(
        "*", F.col("_metadata.file_path").alias("file")
    )
    flagged_df = users.marked(df.withColumnRenamed("high_risk_user", "user_id"))
    return flagged_df.filter("_erased").select("file").distinct()
