"""Blocked Bloom filters as DataFrames (Putze, Sanders and Singler, 2007).

A filter has one row per non-empty block, so at most `num_blocks` rows. It is built with an
aggregation and probed with a join, and doesn't have to fit in one machine's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import BROADCAST_BYTES

# A block has four 64-bit words, and a key sets two bits in each of them.
WORD_COLUMNS = [f"word{index}" for index in range(4)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)
# This load gives a false positive rate of about 1 in 20,000.
KEYS_PER_BLOCK = 8
# A broadcast block takes 64 bytes: 48 for its row and 16 for its hash table entry.
BROADCAST_BLOCKS = BROADCAST_BYTES // 64


def build(rows: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the key columns, with columns `block` and `WORD_COLUMNS`."""
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in _bit_masks(keys).items()
    )
    return rows.groupBy(_block_index(keys, num_blocks).alias("block")).agg(*word_aggs)


def probe(
    rows: DataFrame, keys: Sequence[str], filter_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Add `maybe_known`, which is true for every key in the filter and for false positives."""
    all_bits_set = " AND ".join(
        f"(~{word} & {mask}) = 0" for word, mask in _bit_masks(keys).items()
    )
    joined_df = rows.join(
        filter_df, _block_index(keys, num_blocks) == F.col("block"), "left"
    )
    return joined_df.select(
        *rows.columns, F.expr(f"nvl({all_bits_set}, false)").alias("maybe_known")
    )


def prefilter(
    history_df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    count: int | None = None,
) -> DataFrame:
    """Filter `history_df` to the keys in `keys_df`, plus false positives, without shuffling it.

    Use this to reduce a large table before an exact join with a single run's rows.
    """
    return (
        probe_broadcast(history_df, keys_df, keys, count)
        .filter("maybe_known")
        .drop("maybe_known")
    )


def probe_broadcast(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], count: int | None = None
) -> DataFrame:
    """Probe `rows` against a broadcast Bloom filter of `keys_df`, without shuffling `rows`.

    The filter is sized for `count` keys, if given. Its size is capped at the broadcast limit, so
    too many keys increase the false positive rate instead.
    """
    required_blocks = BROADCAST_BLOCKS if count is None else count // KEYS_PER_BLOCK + 1
    num_blocks = min(required_blocks, BROADCAST_BLOCKS)
    return probe(rows, keys, F.broadcast(build(keys_df, keys, num_blocks)), num_blocks)


def _block_index(keys: Sequence[str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), num_blocks)


def _bit_masks(keys: Sequence[str]) -> dict[str, str]:
    """Return SQL for a key's bit mask per word. Each bit position uses six bits of a second hash."""

    def bit_expr(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64({', '.join(keys)}, 1), {6 * index}) & 63))"

    return {
        word: f"({bit_expr(2 * i)} | {bit_expr(2 * i + 1)})"
        for i, word in enumerate(WORD_COLUMNS)
    }
