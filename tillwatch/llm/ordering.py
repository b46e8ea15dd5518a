"""Globally ordered operations, partitioned to avoid skew from hot keys and tied sort values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.ordered import PRECEDING_FRAME, SLICE_COLUMN
from tillwatch.sources.scratch import materialize

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
ROW_BITS = 33


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add a consecutive, zero-based `position` ordered by `order_cols`, using one shuffle.

    Ties are broken by input partition, so even identical rows are spread across tasks.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order_cols, "_origin"
    )
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
    indexed = materialize(
        partitioned.sortWithinPartitions(*order_cols).select(
            *df.columns,
            F.spark_partition_id().alias(SLICE_COLUMN),
            local_index.alias("_in_slice"),
        )
    )
    preceding_count = F.sum("count").over(
        Window.orderBy(SLICE_COLUMN).rowsBetween(*CUMULATIVE_FRAME)
    ) - F.col("count")
    # Small enough to broadcast: one row per shuffle partition.
    offsets = (
        indexed.groupBy(SLICE_COLUMN)
        .count()
        .select(SLICE_COLUMN, preceding_count.alias("_offset"))
    )
    position = (F.col("_offset") + F.col("_in_slice")).alias("position")
    return indexed.join(F.broadcast(offsets), SLICE_COLUMN).select(
        *df.columns, position
    )


def forward_fill(
    partitioned: DataFrame, order_cols: Sequence[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Replace nulls in `fill_cols` with the previous non-null value, ordered by `order_cols`.

    `partitioned` must come from `partition_by_range`. Values carry over partition boundaries.
    """
    sort_key = F.struct(*order_cols)
    last_values = partitioned.groupBy(SLICE_COLUMN).agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
            for name in fill_cols
        )
    )
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(*PRECEDING_FRAME)
    previous_values = F.struct(
        *(F.last(name, True).over(preceding_window).alias(name) for name in fill_cols)
    )
    partition_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    fill_exprs = {
        name: F.coalesce(
            F.last(name, True).over(partition_window), F.col("_carried")[name]
        )
        for name in fill_cols
    }
    carryover = last_values.select(SLICE_COLUMN, previous_values.alias("_carried"))
    return (
        partitioned.join(carryover, SLICE_COLUMN)
        .withColumns(fill_exprs)
        .drop("_carried", SLICE_COLUMN)
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` spans per key. `keys` must identify one document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(window.rowsBetween(*PRECEDING_FRAME))
    with_run_starts = spans.withColumn(
        "_opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    with_run_ids = with_run_starts.withColumn(
        "_run", F.count_if("_opens").over(window.rowsBetween(*CUMULATIVE_FRAME))
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return with_run_ids.groupBy(*keys, "_run").agg(*bounds, *agg_exprs).drop("_run")
