"""Row-level DataFrame helpers that tolerate skewed keys and heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES_PER_TASK = 100_000


def with_columns_computed_once(
    rows: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Catalyst inlines a column's full expression into every filter that references it. It can't
    push such filters through a generator, so the columns are generated from a one-element array.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by` (ascending, nulls last).

    The remaining columns break ties, so the result is independent of input order. Uses an
    aggregate rather than a window so that rows are partially aggregated before the shuffle.
    """
    tiebreakers = [name for name in rows.columns if name not in (*keys, *order_by)]
    sort_fields = [
        field for name in order_by for field in (f"{name} IS NULL AS _no_{name}", name)
    ]
    aggregates = [
        F.expr(f"min(struct({', '.join([*sort_fields, *tiebreakers])})) AS _first")
    ]
    output_columns = [
        name if name in keys else f"_first.{name}" for name in rows.columns
    ]
    if count_as:
        aggregates.append(F.count("*").alias(count_as))
        output_columns.append(count_as)
    return rows.groupBy(*keys).agg(*aggregates).select(output_columns)


def rows_missing_from(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute `rows.exceptAll(existing)` without holding all copies of a row in one task's memory."""
    columns = rows.columns
    signed = rows.withColumn("_copies", F.lit(1)).unionByName(
        existing.withColumn("_copies", F.lit(-1))
    )
    missing_counts = (
        signed.groupBy(columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    chunks = missing_counts.withColumn(
        "_done", F.explode(F.expr(f"sequence(0, _copies - 1, {COPIES_PER_TASK})"))
    )
    chunk_size = F.expr(f"CAST(least(_copies - _done, {COPIES_PER_TASK}) AS INT)")
    copies = F.explode(F.array_repeat(F.lit(0), chunk_size))
    return (
        chunks.repartition(*columns, "_done")
        .withColumn("_copy", copies)
        .select(columns)
    )


def most_frequent(name: str, count: str) -> Column:
    """Return an aggregate for the non-null name with the highest count; ties go to the lowest name."""
    sort_key = F.struct((-F.col(count)).alias("rank"), F.col(name).alias("name"))
    return F.min(F.when(F.col(name).isNotNull(), sort_key)).getField("name")
