"""Test that hash ring sharding matches sequential insertion, bounds load and reassigns few rows."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import row_multiset, documents, edge_case_rows
from tillwatch.llm.sharding import HashRing, assign_shards, write_shards


def assign_shards_sequentially(key_hashes: dict[int, int], ring: HashRing) -> Counter:
    nodes = sorted(range(len(ring.points)), key=ring.points.__getitem__)
    node_hashes = sorted(ring.points.tolist())
    arcs = {
        key: bisect_left(node_hashes, key_hash) % len(nodes)
        for key, key_hash in key_hashes.items()
    }
    capacities = ring.capacities(len(key_hashes))
    loads = Counter()
    assignments = Counter()
    for key in sorted(key_hashes, key=lambda key: (nodes[arcs[key]], key_hashes[key])):
        probe_order = (node % ring.shards for node in nodes[arcs[key] :] + nodes)
        shard = next(shard for shard in probe_order if loads[shard] < capacities[shard])
        assignments[key, shard, loads[shard]] += 1
        loads[shard] += 1
    return assignments


@pytest.mark.parametrize(
    "ring",
    [HashRing(7, 4), HashRing(7, 4, slack=0.1), HashRing(1, 1), HashRing(900, 2)],
)
def test_assignment_matches_sequential_insertion(spark, as_if_huge, ring):
    input_df = spark.range(703).toDF("doc_id")
    key_hashes = dict(input_df.select("doc_id", F.xxhash64("doc_id")).collect())
    assert row_multiset(assign_shards(input_df, ring)) == assign_shards_sequentially(
        key_hashes, ring
    )


def test_shard_sizes_differ_by_at_most_one_with_skewed_keys(spark, as_if_huge):
    rows = [*[(1, "same")] * 300, *((1, str(n)) for n in range(50)), *edge_case_rows()]
    input_df = documents(spark, rows).withColumn("Shard", F.lit("stale"))
    assigned_df = assign_shards(input_df, HashRing(8))
    assert assigned_df.columns == [*input_df.columns[:-1], "shard", "slot"]
    assert row_multiset(assigned_df, "doc_id", "text") == Counter(
        row[:2] for row in rows
    )
    assert row_multiset(assigned_df, "slot", "shard") == Counter(
        divmod(n, 8) for n in range(len(rows))
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    input_df = spark.range(100_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(input_df, HashRing(shard_count)) for shard_count in (40, 41)
    )
    assert before_df.join(after_df, ["doc_id", "shard"]).count() > 0.9 * 100_000


def test_shards_are_written_in_slot_order(spark, tmp_path, as_if_huge):
    write_shards(
        assign_shards(spark.range(100), HashRing(2), key="id"), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == [*range(50)]


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), HashRing(4)).isEmpty()
