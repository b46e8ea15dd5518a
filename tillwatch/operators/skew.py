"""Hot key detection, salting and joins for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from tillwatch.sources.scratch import cached, materialize_with_metrics

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 200_000
# Hashes are fixed-width, so capping their count also caps the broadcast size.
BROADCAST_HASHES = 2_000_000
# Expected sample count for a key at the hot key threshold, giving a relative error of about 10%.
SAMPLES_AT_LIMIT = 100
SALT_COLUMN = "_salt"


def size_in_bytes(rows: DataFrame) -> Column:
    """Build an aggregate expression for an upper bound on the rows' size in Spark's row format.

    Supports fixed-width, string and binary columns, and arrays of fixed-width values.
    """
    terms = [str(24 * (len(rows.columns) + 1))]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"nvl(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"9 * nvl(array_size({field.name}), 0)")
    return F.expr(f"nvl(sum({' + '.join(terms)}), 0)")


def _to_hashable(field: StructField) -> Column:
    """Cast the column to string if it contains a map at any depth, since Spark cannot hash maps."""
    column = F.col(field.name)
    return column.cast("string") if "map<" in field.dataType.simpleString() else column


class HotKeys:
    """Keys with more than about `threshold` rows, detected in one scan of the key columns.

    Row counts are estimated by sampling, as in Spark's range partitioner, and keys are stored as
    64-bit hashes. Sampling error and hash collisions affect only how a key is processed, never the
    result. If there are too many hot keys to broadcast, the threshold is raised until they fit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], threshold: int):
        self._keys = list(keys)
        self._hash = F.xxhash64(*keys)
        fraction = SAMPLES_AT_LIMIT / max(threshold, SAMPLES_AT_LIMIT)
        grouped = (
            rows.select(self._keys)
            .sample(fraction, seed=0)
            .groupBy(self._hash.alias("_hash"))
        )
        counts = grouped.agg((F.count("*") / fraction).alias("count"))
        hot_keys, metrics = materialize_with_metrics(
            counts.filter(F.col("count") > threshold), F.count("*").alias("keys")
        )
        self.count = metrics["keys"]
        while self.count > BROADCAST_HASHES:
            threshold = 2 * threshold + 1
            hot_keys = hot_keys.filter(F.col("count") > threshold)
            self.count = hot_keys.count()
        self._parts = hot_keys.select(
            "_hash", F.ceil(F.col("count") / threshold).alias("_parts")
        )

    def quiet(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._match(rows, "left_anti") if self.count else rows

    def busy(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._match(rows, "left_semi")

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add `SALT_COLUMN` to split each hot key into buckets of about `threshold` rows."""
        # Include the partition id so that identical rows do not all get the same salt.
        row_hash = F.xxhash64(F.spark_partition_id(), *map(_to_hashable, rows.schema))
        return self._with_parts(rows).select(
            *rows.columns, F.pmod(row_hash, "_parts").alias(SALT_COLUMN)
        )

    def join(self, salted: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join `salted` rows to the lookup, replicating each lookup row for every salt of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        replicated = self._with_parts(lookup).select(
            *lookup.columns, salts.alias(SALT_COLUMN)
        )
        return salted.join(
            replicated.hint("merge"), [*self._keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return self._match(rows, "left").withColumn(
            "_parts", F.coalesce("_parts", F.lit(1))
        )

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(F.broadcast(self._parts), self._hash == F.col("_hash"), how)


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known row count and size, with at most a few rows per join key."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def store(cls, rows: DataFrame) -> Lookup:
        """Materialize the rows, collecting their count and size in the same pass."""
        materialized, metrics = materialize_with_metrics(rows, *cls._measures(rows))
        return cls(materialized, metrics["count"], metrics["size"])

    @classmethod
    def measure(cls, rows: DataFrame) -> Lookup:
        """Create a lookup from already materialized rows by computing their count and size."""
        return cls(rows, *rows.agg(*cls._measures(rows)).first())

    def updated(self, rows: DataFrame) -> Lookup:
        """Return a lookup over `rows` that reuses this count and size, without running a job.

        The new rows must be no larger than the current ones, e.g. new numbers for the same keys.
        """
        return Lookup(rows, self.count, self.size)

    @staticmethod
    def _measures(rows: DataFrame) -> list[Column]:
        return [F.count("*").alias("count"), size_in_bytes(rows).alias("size")]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: Lookup | DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup on `keys` without sending all rows of a hot key to a single task.

    The lookup is broadcast if it is small enough. Otherwise the hot keys of `rows` are salted and
    their lookup rows replicated. A plain DataFrame lookup is materialized and measured first.

    Detecting hot keys requires a scan. If `rows` is expensive to compute, pass as `sized_by` a
    cheaper DataFrame in which each key is at least as frequent, such as the source of `rows`.
    """
    measured = lookup if isinstance(lookup, Lookup) else Lookup.store(lookup)
    if measured.fits_broadcast:
        return rows.join(F.broadcast(measured.rows), list(keys), how)
    hot_keys = HotKeys(rows if sized_by is None else sized_by, keys, ROWS_PER_TASK)
    return hot_keys.join(hot_keys.salted(rows), measured.rows, how)


@contextmanager
def repeated_join(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[Lookup], DataFrame]]:
    """Yield a function that inner-joins `rows` to a lookup like `join_lookup`, for iterative use.

    For lookups too large to broadcast, the rows are salted, shuffled and sorted once, then cached
    until the context exits, so that each join shuffles only the lookup side.
    """
    with ExitStack() as stack:

        @cache
        def salt_and_cache() -> tuple[HotKeys, DataFrame]:
            hot_keys = HotKeys(rows, keys, ROWS_PER_TASK)
            partitioned = (
                hot_keys.salted(rows)
                .repartition(*keys, SALT_COLUMN)
                .sortWithinPartitions(*keys, SALT_COLUMN)
            )
            # Materialize the cache, since the planner only knows its partitioning once computed.
            stack.enter_context(cached(partitioned)).count()
            return hot_keys, partitioned

        def join(lookup: Lookup) -> DataFrame:
            if lookup.fits_broadcast:
                return join_lookup(rows, lookup, keys)
            hot_keys, partitioned = salt_and_cache()
            return hot_keys.join(partitioned, lookup.rows, "inner")

        yield join
