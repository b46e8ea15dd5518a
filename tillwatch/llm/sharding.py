"""Shard rows by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row is assigned to the first node clockwise from
its key whose shard has spare capacity. No shard exceeds its capacity, and changing the number of
shards reassigns few rows.

All rows on the arc before a node follow the same probe sequence. Rows are therefore assigned one
arc at a time, so overflow can be computed from per-arc counts alone, regardless of the data size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import pack_rows, row_hash, unpack_rows
from tillwatch.llm.ordering import with_global_position

# Bounds driver memory, which only holds the ring and one row count per arc.
MAX_RING_NODES = 1 << 21


@dataclass(frozen=True)
class HashRing:
    """A hash ring with `virtual_nodes` per shard and a capacity of (1 + `slack`) * row count.

    With no slack, shard sizes differ by at most one row. More slack or more nodes reduce overflow,
    so fewer rows move when shards are added. Node n belongs to shard n modulo `shards`.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack of at least 0"
            )
        if self.shards * self.virtual_nodes > MAX_RING_NODES:
            raise ValueError(
                f"a ring has at most {MAX_RING_NODES} nodes; take fewer for each shard"
            )

    @cached_property
    def points(self) -> np.ndarray:
        """The ring position of each node. A shard's positions don't depend on the shard count."""
        nodes = range(self.shards * self.virtual_nodes)
        names = (
            f"{node % self.shards}/{node // self.shards}".encode() for node in nodes
        )
        return np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64).view(np.int64)

    @cached_property
    def clockwise(self) -> np.ndarray:
        """Node indices sorted by ring position."""
        return np.argsort(self.points, kind="stable")

    def capacities(self, row_count: int) -> list[int]:
        base, remainder = divmod(
            row_count + math.ceil(self.slack * row_count), self.shards
        )
        return [base + (shard < remainder) for shard in range(self.shards)]

    def portions(self, node_counts: dict[int, int]) -> Iterator[tuple[int, int, int]]:
        """Allocate each node's rows, yielding (shard, first slot, row count) in node order."""
        capacities = self.capacities(sum(node_counts.values()))
        loads = [0] * self.shards
        successors = np.empty_like(self.clockwise)
        successors[self.clockwise] = np.roll(self.clockwise, -1)
        for node, remaining in sorted(node_counts.items()):
            while remaining:
                shard = node % self.shards
                if allocated := min(remaining, capacities[shard] - loads[shard]):
                    yield shard, loads[shard], allocated
                    loads[shard] += allocated
                    remaining -= allocated
                node = int(successors[node])


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its contiguous, zero-based `slot` in it, using one shuffle.

    Existing columns with these names are replaced. Null keys are treated like any other key. Rows
    with the same key, including duplicates, start at the same ring position, are ordered by content
    hash and get distinct slots. They may overflow into several shards, so the load bound always
    holds. Text length is ignored, and an empty input returns an empty result.
    """
    nodes = ring.clockwise
    points = ring.points[ring.clockwise]

    @F.arrow_udf("long")
    def find_next_node(hashes: pa.Array) -> pa.Array:
        return pa.array(nodes[np.searchsorted(points, hashes.to_numpy()) % len(nodes)])

    hashed_df = pack_rows(df, F.xxhash64(key).alias("point")).withColumns(
        {"node": find_next_node("point"), "content": row_hash()}
    )
    indexed_df = with_global_position(hashed_df, "node", "point", "content")
    node_counts = indexed_df.groupBy("node").count().toArrow().to_pydict()
    allocations = list(
        ring.portions(dict(zip(node_counts["node"], node_counts["count"])))
    )
    shards, first_slots, sizes = np.array(allocations, np.int64).reshape(-1, 3).T
    starts = np.cumsum(sizes) - sizes

    @F.arrow_udf("shard int, slot long")
    def assign_slots(positions: pa.Array) -> pa.Array:
        allocation_idx = np.searchsorted(starts, positions.to_numpy(), side="right") - 1
        slots = (
            first_slots[allocation_idx] + positions.to_numpy() - starts[allocation_idx]
        )
        return pa.StructArray.from_arrays(
            [shards[allocation_idx].astype(np.int32), slots], ["shard", "slot"]
        )

    assigned_df = indexed_df.withColumn("place", assign_slots("position"))
    return unpack_rows(
        assigned_df, shard=F.col("place.shard"), slot=F.col("place.slot")
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard to a new directory, with file names in slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
