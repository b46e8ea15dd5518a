"""Skew-resistant running totals and lag over ordered rows.

A window function sorts all rows of a key in one task. These operators instead split the rows into
range partitions (slices) of similar size, apply the window within each slice, and combine the
result with the carry-over from the key's other slices. The carry-over has one row per key and slice.

Slice IDs can come from `partition_by_range`, or any column that is non-decreasing in sort order.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.scratch import materialize

SLICE_COLUMN = "_slice"
PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def partition_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by `order_by`, which must start with the key columns, and add the slice ID.

    Spark samples the range boundaries, so they adapt to skew. The result is materialized because
    recomputing it could sample different boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def running_totals(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: str,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    lowest: Collection[str] = (),
) -> DataFrame:
    """Add `<name>_before` and `<name>_after`: sums over the key's strictly earlier or later rows.

    Columns in `lowest` use a running minimum instead. Ties in `order_by` are broken arbitrarily,
    and keys must not be null. Totals use only addition, never subtraction, so a NaN or very large
    value affects only the totals that include it.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    specs = [(name, f"{name}_before", F.asc) for name in before]
    specs += [(name, f"{name}_after", F.desc) for name in after]

    def aggregate(name: str) -> Column:
        return F.min(name) if name in lowest else F.sum(name)

    def running_agg(name: str, partition_by: Sequence[str], ordering: Column) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(ordering)
        return aggregate(name).over(window.rowsBetween(*PRECEDING_FRAME))

    def combine(name: str, within_slice: Column, carry: Column) -> Column:
        if name in lowest:
            return F.least(within_slice, carry)
        return F.coalesce(within_slice, F.lit(0)) + F.coalesce(carry, F.lit(0))

    slice_totals = partitioned.groupBy(slice_keys).agg(
        *(aggregate(name).alias(name) for name in dict.fromkeys([*before, *after]))
    )
    carry_over = slice_totals.select(
        *slice_keys,
        *(
            running_agg(name, keys, sort(SLICE_COLUMN)).alias(f"_{alias}")
            for name, alias, sort in specs
        ),
    )
    return partitioned.join(carry_over, slice_keys).select(
        *(name for name in partitioned.columns if name != SLICE_COLUMN),
        *(
            combine(
                name, running_agg(name, slice_keys, sort(order_by)), F.col(f"_{alias}")
            ).alias(alias)
            for name, alias, sort in specs
        ),
    )


def with_previous(
    partitioned: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add `previous`: the `order_by` value of the key's preceding row, or null for its first row.

    `order_by` may be a struct and must be unique within a key.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    slice_ends = partitioned.groupBy(slice_keys).agg(F.max(order_by).alias("_end"))
    carry_over = slice_ends.select(
        *slice_keys,
        F.lag("_end")
        .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
        .alias("_carried"),
    )
    previous_in_slice = F.lag(order_by).over(
        Window.partitionBy(slice_keys).orderBy(order_by)
    )
    joined = partitioned.join(carry_over, slice_keys)
    return joined.withColumn(
        "previous", F.coalesce(previous_in_slice, "_carried")
    ).drop("_carried", SLICE_COLUMN)
