"""Look up which incoming ids already exist in a table, without shuffling the table's ids.

If the incoming ids fit in a broadcast Bloom filter, it is used to prefilter the table's id column.
Larger loads are joined to a bucketed id index stored alongside the table, so only the incoming
side is shuffled. The index is updated incrementally when a large load needs it, and is rebuilt
after the table is rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from tillwatch.operators import bloom
from tillwatch.sources.table import Snapshot

ID_COLUMN = "transaction_id"
_INDEXED_VERSION_PREFIX = "_covers="


def lookup_existing_ids(snapshot: Snapshot, ids_df: DataFrame, count: int) -> DataFrame:
    """Return distinct table ids matching the `count` incoming ids, plus any false positives."""
    if count <= bloom.BROADCAST_BLOCKS * bloom.KEYS_PER_BLOCK:
        return bloom.prefilter(
            snapshot.read().select(ID_COLUMN), ids_df, [ID_COLUMN], count
        ).distinct()
    return (
        _refresh_index(snapshot)
        .join(ids_df.select(ID_COLUMN).hint("shuffle_hash"), ID_COLUMN, "left_semi")
        .distinct()
    )


def _refresh_index(snapshot: Snapshot) -> DataFrame:
    """Update the index to the snapshot and return it. An interruption can only cause duplicates."""
    spark = snapshot.table.spark
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = (
        snapshot.table.folder
        / "id_index"
        / f"from-{snapshot.state.rewritten_at}-in-{num_buckets}"
    )
    index_name = f"tillwatch_ids_{hashlib.sha256(folder.uri.encode()).hexdigest()[:24]}"
    folder.create()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {index_name} ({ID_COLUMN} string) USING parquet"
        f" CLUSTERED BY ({ID_COLUMN}) INTO {num_buckets} BUCKETS LOCATION {{location}}",
        location=folder.path,
    )
    indexed_version = max(
        (
            int(marker.removeprefix(_INDEXED_VERSION_PREFIX))
            for marker in folder.names(_INDEXED_VERSION_PREFIX)
        ),
        default=None,
    )
    if indexed_version is None or indexed_version < snapshot.version:
        changes = snapshot.changes_since(indexed_version)
        new_df = (
            snapshot.read()
            if changes is None
            else changes.rows.union(snapshot.read(changes.reread))
        )
        new_df.select(ID_COLUMN).distinct().repartition(
            num_buckets, ID_COLUMN
        ).write.insertInto(index_name)
        (folder / f"{_INDEXED_VERSION_PREFIX}{snapshot.version}").create()
    spark.catalog.refreshTable(index_name)
    return spark.table(index_name)
