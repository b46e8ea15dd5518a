"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Training slot i maps to the point i times the golden ratio, modulo one, and is assigned to the
source whose share of the unit interval contains that point. The points are spread evenly enough
that any range of slots matches the source proportions to within a few slots. Each source's
documents are shuffled, concatenated and split into fixed-size blocks, and its n-th block is
assigned to its n-th slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    KEY_COLUMN,
    ROW_COLUMN,
    WORD_PATTERN,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tillwatch.llm.ordering import with_global_position, shuffle_partitions
from tillwatch.operators.ordered import SLICE_COLUMN, partition_by_range, running_totals
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.sources.scratch import materialize_with_metrics

# Fractional part of the golden ratio. A double would lose precision at billions of slots.
GOLDEN_RATIO_CONJUGATE = Decimal("0.618033988749894848204587")
SOURCE_KEY_COLUMN = "_source"


@dataclass(frozen=True)
class Recipe:
    """Mix parameters: sample `volume` times the corpus word count, up to `max_epochs` per source."""

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "volume can't be negative, nor max_epochs or block_words below 1"
            )


class Mix:
    """A weighted mix of `documents` by `source`. `weights` has `source` and `weight` columns.

    The volume is allocated to sources by weight. Each target is capped at `max_epochs` times the
    source size, and the excess is redistributed to the other sources by weight. Each source then
    contributes its target, rounded to the nearest word.

    A null source is treated like any other. Sources without a positive weight contribute nothing,
    and duplicate weights resolve to the maximum. Null and empty texts have size 0 and are never
    sampled, and a long text spans multiple blocks. Duplicate rows count as separate documents.
    Shuffle ties are broken by id, so the mix depends only on the rows and the seed.
    """

    def __init__(
        self, documents: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()
    ):
        self._documents = documents
        self._recipe = recipe
        word_count = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        row_id = F.monotonically_increasing_id().alias("serial")
        self._sized, metrics = materialize_with_metrics(
            documents.select(
                document_key("source"), row_id, _source_key(), "source", word_count
            ),
            F.sum("size").alias("words"),
        )
        self._targets = Lookup.store(
            self._share(weights, recipe.volume * (metrics["words"] or 0))
        )

    def pieces(self) -> DataFrame:
        """Return the training order: the document segments that fill the block in each `slot`.

        A segment is `n_words` words of `doc_id` starting at `first_word`, placed at `offset` in the
        block. Only a source's last block may be partial. The few blocks that overflow the schedule
        are appended after it, so the last slot numbers have gaps.
        """
        return self._pieces().select(
            "slot",
            "offset",
            "source",
            f"{KEY_COLUMN}.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target` and words sampled (`taken`) for every row.

        `first_slot` is the earliest slot containing the document, or null if it is never sampled.
        """
        targets = self._targets.updated(
            self._targets.rows.select(SOURCE_KEY_COLUMN, "source_size", "target")
        )
        return join_lookup(
            self._taken(), targets, [SOURCE_KEY_COLUMN], sized_by=self._sized
        ).select(
            f"{KEY_COLUMN}.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return each input row as many times as it is sampled, without truncating its text.

        The cutoff document, where a source reaches its target, is included with its duplicates if
        at least half of it is sampled. Every other row compares its own shuffle key to the cutoff,
        so the texts are joined to one row per source rather than one per document.
        """
        non_empty = self._documents.filter(text_or_empty().rlike(WORD_PATTERN))
        keyed = pack_rows(non_empty, document_key("source"), _source_key())
        with_cutoffs = join_lookup(
            keyed, self._ends(), [SOURCE_KEY_COLUMN], sized_by=self._sized
        )
        sort_key = F.struct(self._draw(), KEY_COLUMN)
        cutoff_key = F.struct("draw", F.col("last").alias(KEY_COLUMN))
        in_last_epoch = F.when(F.col("last_counts"), sort_key <= cutoff_key).otherwise(
            sort_key < cutoff_key
        )
        num_copies = F.col("epoch").cast("int") + in_last_epoch.cast("int")
        return unpack_rows(
            with_cutoffs.select(
                ROW_COLUMN, F.explode(F.array_repeat(F.lit(0), num_copies))
            )
        )

    def _share(self, weights: DataFrame, word_budget: float) -> DataFrame:
        """Compute each source's `target` by non-iterative water-filling.

        Sources reach their caps in order of cap / weight. For each source, assume all earlier ones
        are capped and divide the remaining budget by the remaining weight. The maximum of these
        candidate levels is the actual number of words per unit weight.
        """
        weight = F.col("weight").cast("double")
        valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
        source_weights = valid_weights.groupBy(_source_key()).agg(
            F.max(weight).alias("weight")
        )
        source_sizes = self._sized.groupBy(SOURCE_KEY_COLUMN).agg(
            F.sum("size").alias("source_size")
        )
        cap = F.col("source_size") * self._recipe.max_epochs
        sources = source_sizes.join(
            source_weights, SOURCE_KEY_COLUMN, "left"
        ).withColumn("cap", cap)
        partitioned = partition_by_range(
            sources.withColumn("fills_at", cap / F.col("weight")), "fills_at"
        )
        totals = running_totals(
            partitioned.dropna(), [], "fills_at", before=["cap"], after=["weight"]
        )
        candidate_levels = (word_budget - F.col("cap_before")) / (
            F.col("weight") + F.col("weight_after")
        )
        words_per_weight = totals.agg(F.max(candidate_levels)).first()[0] or 0.0
        target = F.least(
            F.col("cap").cast("double"),
            words_per_weight * F.coalesce("weight", F.lit(0.0)),
        )
        quota = F.floor(target + 0.5)
        return partitioned.select(
            SOURCE_KEY_COLUMN,
            "source_size",
            target.alias("target"),
            quota.alias("quota"),
        )

    def _schedule(self) -> tuple[DataFrame, DataFrame, int]:
        """Return the slots with their source and block index, the source intervals, and the slot count."""
        spark = self._sized.sparkSession
        active_sources = self._targets.rows.filter(F.col("quota") > 0)
        num_blocks = F.expr(f"(quota - 1) div {self._recipe.block_words} + 1").alias(
            "blocks"
        )
        partitioned = partition_by_range(
            active_sources.select(SOURCE_KEY_COLUMN, num_blocks), SOURCE_KEY_COLUMN
        )
        intervals, metrics = materialize_with_metrics(
            running_totals(partitioned, [], SOURCE_KEY_COLUMN, before=["blocks"]),
            F.sum("blocks").alias("slots"),
        )
        num_slots = metrics["slots"] or 0
        interval_end = F.col("blocks_before") + F.col("blocks")

        # Bin points and intervals into equal-width cells to turn the range join into an equi-join.
        cell_size = num_slots // (self._targets.count + shuffle_partitions(spark)) + 1
        cells = F.sequence(
            F.floor(F.col("blocks_before") / cell_size),
            F.floor(interval_end / cell_size),
        )
        fraction = (
            F.col("slot").cast("decimal(13, 0)") * F.lit(GOLDEN_RATIO_CONJUGATE) % 1
        )
        point = F.least(
            F.floor(fraction.cast("double") * num_slots), F.lit(num_slots - 1)
        )
        points = spark.range(num_slots).toDF("slot").withColumn("point", point)
        assigned_slots = join_lookup(
            points.withColumn("cell", F.floor(F.col("point") / cell_size)),
            intervals.withColumn("cell", F.explode(cells)),
            ["cell"],
        ).filter(
            (F.col("point") >= F.col("blocks_before")) & (F.col("point") < interval_end)
        )

        partition_id = F.floor(
            F.col("slot") / (num_slots // shuffle_partitions(spark) + 1)
        ).alias(SLICE_COLUMN)
        source_slots = assigned_slots.select(
            SOURCE_KEY_COLUMN, "slot", partition_id, F.lit(1).alias("turns")
        )
        ranked = running_totals(
            source_slots, [SOURCE_KEY_COLUMN], "slot", before=["turns"]
        )
        return (
            ranked.select(
                SOURCE_KEY_COLUMN, F.col("turns_before").alias("block"), "slot"
            ),
            intervals,
            num_slots,
        )

    def _blocks(self) -> DataFrame:
        """Concatenate each source's shuffled epochs up to its target and split at block boundaries."""
        block_words = self._recipe.block_words
        non_empty = join_lookup(
            self._sized.filter(F.col("size") > 0), self._targets, [SOURCE_KEY_COLUMN]
        )
        epochs = F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) div source_size")))
        doc_epochs = non_empty.filter(F.col("quota") > 0).withColumn("epoch", epochs)
        sort_key = F.struct("epoch", self._draw(), KEY_COLUMN, "serial").alias("turn")
        partitioned = partition_by_range(
            doc_epochs.select(SOURCE_KEY_COLUMN, "source", "size", "quota", sort_key),
            SOURCE_KEY_COLUMN,
            "turn",
        )
        with_offsets = running_totals(
            partitioned, [SOURCE_KEY_COLUMN], "turn", before=["size"]
        )

        stop = F.least(F.col("size_before") + F.col("size"), "quota")
        within_quota = with_offsets.filter("size_before < quota").withColumn(
            "stop", stop
        )
        block_indices = F.expr(
            f"sequence(size_before div {block_words}, (stop - 1) div {block_words})"
        )
        block_start = F.col("block") * block_words
        start = F.greatest("size_before", block_start)
        return within_quota.withColumn("block", F.explode(block_indices)).select(
            SOURCE_KEY_COLUMN,
            "source",
            "block",
            "turn.*",
            (start - block_start).alias("offset"),
            (start - F.col("size_before")).alias("first_word"),
            (F.least("stop", block_start + block_words) - start).alias("n_words"),
        )

    def _pieces(self) -> DataFrame:
        schedule, intervals, num_slots = self._schedule()
        with_slots = self._blocks().join(schedule, [SOURCE_KEY_COLUMN, "block"], "left")
        with_intervals = join_lookup(
            with_slots,
            Lookup.measure(intervals),
            [SOURCE_KEY_COLUMN],
            sized_by=self._sized,
        )
        overflow_slot = num_slots + F.col("blocks_before") + F.col("block")
        return with_intervals.withColumn("slot", F.coalesce("slot", overflow_slot))

    def _taken(self) -> DataFrame:
        by_row = self._pieces().groupBy("serial")
        row_usage = by_row.agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self._sized.join(row_usage, "serial", "left").fillna(0, ["taken"])

    def _ends(self) -> DataFrame:
        """Return each source's cutoff document (`last`), its `epoch` and `draw`, and whether to include it."""
        order_cols = ["epoch", "draw", KEY_COLUMN]
        epoch_usage = (
            self._pieces()
            .groupBy(SOURCE_KEY_COLUMN, *order_cols)
            .agg(F.sum("n_words").alias("taken"))
        )
        cutoffs = epoch_usage.groupBy(SOURCE_KEY_COLUMN).agg(
            F.max(F.struct(*order_cols, "taken")).alias("latest")
        )
        cutoff_rows = join_lookup(
            self._sized,
            cutoffs.select(SOURCE_KEY_COLUMN, "latest.*"),
            [SOURCE_KEY_COLUMN, KEY_COLUMN],
        )
        include_cutoff = (2 * F.max("taken") >= F.sum("size")).alias("last_counts")
        return (
            cutoff_rows.groupBy(SOURCE_KEY_COLUMN, *order_cols)
            .agg(include_cutoff)
            .withColumnRenamed(KEY_COLUMN, "last")
        )

    def _draw(self) -> Column:
        """Return the seeded hash that shuffles documents within an `epoch`."""
        return F.xxhash64(F.lit(self._recipe.seed), "epoch", KEY_COLUMN).alias("draw")


def repeating_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling `pattern` over the sources in code point order, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumn("last", F.col("source").isNull())
    )
    pattern_array = F.array(*(F.lit(float(weight)) for weight in pattern))
    weight = F.get(pattern_array, (F.col("position") % len(pattern)).cast("int"))
    return with_global_position(sources, "last", "source").select(
        "source", weight.alias("weight")
    )


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias(SOURCE_KEY_COLUMN)
