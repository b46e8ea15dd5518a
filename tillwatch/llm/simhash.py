"""Detect near-duplicate documents with SimHash (Charikar, 2002) and multi-index hashing.

Multi-index hashing (Norouzi, Punjani and Fleet, 2012) keeps one table per fingerprint segment. If
two fingerprints differ in r bits, one of their two segments differs in at most r // 2 bits. It is
therefore enough to probe a small Hamming ball around each segment and verify the full distance of
each candidate.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    KEY_COLUMN,
    document_key,
    deduplicate_by_key,
    drop_rejected,
)
from tillwatch.llm.tokens import CHUNK_WORDS, split_lowercase_words
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.sources.scratch import materialize

HASH_SEED = 42
SEGMENT_BITS = (32, 16, 8)
# A bucket with only eight unindexed bits can't exceed this size, so splitting stops there.
MAX_BUCKET_SIZE = 1 << SEGMENT_BITS[-1]
BUCKET_KEYS = ["open_at", "known_bits"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash: a bit is set if over half of the shingles' XXH64 hashes set it.

    Shingles are `shingle_words` lowercased words joined by spaces, including duplicates. A shorter
    text is a single shingle. Null texts and texts with no words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(
                split_lowercase_words(doc.as_py() or b""), shingle_words
            )
            for doc in texts
        ]
        return pa.array(values, pa.int64())

    return fingerprints(text.cast("binary"))


def find_similar_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs `a`, `b` of distinct `fingerprint` values within `max_distance` bits.

    A pair may appear more than once. Buckets with more than `max_bucket_size` entries, caused by
    large near-duplicate clusters, are reindexed on their remaining bits instead of being scanned.
    This bounds the comparisons per lookup without missing any pair.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be from 0 to 7, or the Hamming balls aren't small"
        )
    distinct_df = materialize(fingerprints_df.select("fingerprint").dropna().distinct())
    probes_df = distinct_df.withColumns(
        {"variant": F.col("fingerprint"), "open_at": F.lit(0)}
    )
    pair_dfs = []
    for bits in SEGMENT_BITS:
        probes_df = _probe_segments(probes_df, bits, max_distance)
        is_original = F.col("variant") == F.col("fingerprint")
        index_df = probes_df.filter(is_original).select(
            *BUCKET_KEYS, F.col("fingerprint").alias("b")
        )
        oversized = (
            None
            if bits == SEGMENT_BITS[-1]
            else _find_oversized_buckets(index_df, max_bucket_size)
        )
        if oversized:
            index_df = join_lookup(index_df, oversized, BUCKET_KEYS, "left_anti")
        within_distance = (
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= max_distance
        )
        is_canonical = ~is_original | (F.col("fingerprint") < F.col("b"))
        matches_df = probes_df.join(index_df, BUCKET_KEYS).filter(
            within_distance & is_canonical
        )
        pair_dfs.append(matches_df.select(F.col("fingerprint").alias("a"), "b"))
        if not oversized:
            break
        probes_df = materialize(
            join_lookup(probes_df, oversized, BUCKET_KEYS, "left_semi")
        )
    return reduce(DataFrame.union, pair_dfs)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, the full-text `fingerprint` and `component_id` for every row.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is
    the smallest ID in the connected component. Texts with no words share the fingerprint zero and
    are connected like any other. Duplicate rows produce duplicate results. Null IDs sort last, so
    `component_id` is null only if no row in the group has an ID.
    """
    groups_df = _with_group_representative(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    component_id = F.col("first.doc_id").alias("component_id")
    return groups_df.select(f"{KEY_COLUMN}.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`: the one with the smallest ID.

    Ties, such as duplicate rows or rows with null IDs, are broken by hash.
    """
    hashed_df = _compute_fingerprints(documents, shingle_words)
    duplicates_df = _with_group_representative(hashed_df, max_distance).filter(
        F.col(KEY_COLUMN) != F.col("first")
    )
    return deduplicate_by_key(
        drop_rejected(documents, duplicates_df, hashed_df), document_key(), hashed_df
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    return materialize(documents.select(document_key(), fingerprint))


def _with_group_representative(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Add `first`, the group representative's key. Identical fingerprints share one graph node."""
    components_df = connected_components(find_similar_pairs(hashed_df, max_distance))
    component_lookup = Lookup.measure(components_df.toDF("fingerprint", "group"))
    members_df = join_lookup(
        hashed_df, component_lookup, ["fingerprint"], "left"
    ).withColumn("group", F.coalesce("group", "fingerprint"))
    sort_key = F.struct(F.isnull(f"{KEY_COLUMN}.doc_id"), KEY_COLUMN)
    representatives_df = members_df.groupBy("group").agg(
        F.min(sort_key)[KEY_COLUMN].alias("first"), F.count("*").alias("members")
    )
    duplicate_groups_df = representatives_df.filter(F.col("members") > 1).select(
        "group", "first"
    )
    return join_lookup(members_df, duplicate_groups_df, ["group"], "left").select(
        KEY_COLUMN, "fingerprint", F.coalesce("first", KEY_COLUMN).alias("first")
    )


def _probe_segments(probes_df: DataFrame, bits: int, max_distance: int) -> DataFrame:
    """Split each probe's unindexed bits into two segments and enumerate a Hamming ball in each.

    A probe matches entries that equal its `variant` on all indexed bits. With a remaining distance
    of r, either the low segment differs in at most r // 2 bits or the high in at most (r - 1) // 2.
    """
    hamming_ball = [
        {
            "segment": segment,
            "flips": sum(1 << bit for bit in flipped),
            "needs": 2 * n + segment,
        }
        for segment in (0, 1)
        for n in range((max_distance - segment) // 2 + 1)
        for flipped in combinations(range(bits), n)
    ]
    masks = F.from_json(
        F.lit(json.dumps(hamming_ball)),
        "array<struct<segment:int,flips:long,needs:int>>",
    )
    variants_df = probes_df.select(
        "fingerprint", "variant", "open_at", F.inline(masks)
    ).selectExpr(
        "fingerprint",
        "needs",
        "bit_count(fingerprint ^ variant) AS spent",
        f"variant ^ shiftleft(flips, open_at + segment * {bits}) AS variant",
        f"open_at + (1 - segment) * {bits} AS open_at",
    )
    # Probe each symmetric pair in one direction only: the first flips must lower the fingerprint.
    is_canonical = (F.col("spent") > 0) | (F.col("variant") <= F.col("fingerprint"))
    return variants_df.filter(
        (F.col("spent") + F.col("needs") <= max_distance) & is_canonical
    ).selectExpr(
        "fingerprint",
        "variant",
        "open_at",
        f"variant & ~shiftleft({(1 << bits) - 1}L, open_at) AS known_bits",
    )


def _find_oversized_buckets(index_df: DataFrame, max_bucket_size: int) -> Lookup | None:
    sizes_df = index_df.groupBy(BUCKET_KEYS).count()
    oversized = Lookup.store(
        sizes_df.filter(F.col("count") > max_bucket_size).select(BUCKET_KEYS)
    )
    return oversized if oversized.count else None


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while (batch := np.fromiter(islice(hashes, CHUNK_WORDS), "<u8")).size:
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        shingle_count += batch.size
    majority = np.packbits(2 * bit_counts > shingle_count, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)
