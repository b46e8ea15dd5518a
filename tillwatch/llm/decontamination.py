"""Find benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each window of words is its fingerprint. Identical windows
select the same k-gram, so a document and a benchmark item that share a window always share a
fingerprint. Candidates are found by joining on fingerprints alone. Each candidate is then expanded
to the windows that selected it, and these are verified by exact comparison.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import tokens
from tillwatch.llm.corpus import KEY_COLUMN, document_key, drop_rejected
from tillwatch.llm.ordering import merge_spans
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.sources.scratch import materialize, materialize_with_metrics

# Words consist of ASCII letters, digits and any non-ASCII characters.
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
NORMALIZATION_TABLE = bytes(
    byte if byte in WORD_BYTES else ord(" ") for byte in range(256)
).lower()

BITMAP_BITS_PER_FINGERPRINT = 1024
MOST_SCREEN_BITS = 1 << 28

FINGERPRINTS_TYPE = (
    "array<struct<fingerprint:long,length:long,start:long,stretch:string>>"
)


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters: detect every shared span of `window_words` using k-grams of `gram_words`."""

    window_words: int = 10
    gram_words: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("gram_words must be from 1 to window_words")


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, and the matched `spans` and `item_ids` for every row.

    `benchmark` has `item_id` and `text` columns. ASCII case and punctuation are ignored. A word
    matches if it is in a window that also occurs in a benchmark item. An item shorter than a window
    counts as one window, and an item without words has none. Spans are zero-based, end-exclusive
    word offsets.

    Null and empty texts have no matches, and an empty benchmark matches nothing. Duplicate rows
    produce duplicate results. Items that share an id are listed once. Items with a null id produce
    matches but are not listed.
    """
    word_counts, matches, benchmark_windows = _find_matches(
        documents, benchmark, winnowing
    )
    spans_by_doc = merge_spans(
        matches.select(KEY_COLUMN, "start", "end"), [KEY_COLUMN]
    ).groupBy(KEY_COLUMN)
    match_stats = spans_by_doc.agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
    items_by_doc = join_lookup(
        matches.select(KEY_COLUMN, "window"), benchmark_windows, ["window"]
    ).groupBy(KEY_COLUMN)
    matched_items = items_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return word_counts.join(
        match_stats.join(matched_items, KEY_COLUMN), KEY_COLUMN, "left"
    ).select(
        f"{KEY_COLUMN}.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return the rows for which `measure_contamination` finds no match."""
    word_counts, matches, _ = _find_matches(documents, benchmark, winnowing)
    return drop_rejected(documents, matches, word_counts)


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing
) -> tuple[DataFrame, DataFrame, Lookup]:
    """Return document word counts, matching document windows, and a lookup of benchmark windows."""
    all_lengths = list(range(1, winnowing.window_words + 1))
    items = _winnow_texts(
        benchmark, F.col("item_id"), all_lengths, winnowing.gram_words
    )
    is_longest_window = F.col("length") == F.least(
        "n_words", F.lit(winnowing.window_words)
    )
    item_fingerprints, metrics = materialize_with_metrics(
        items.select("item_id", "n_words", F.inline("fingerprints")).filter(
            is_longest_window
        ),
        F.collect_set("length").alias("lengths"),
    )
    fingerprint_lookup = Lookup.store(
        item_fingerprints.select("fingerprint").distinct()
    )
    benchmark_windows = Lookup.store(
        _expand_to_windows(item_fingerprints, "item_id")
        .select("item_id", "window")
        .distinct()
    )

    winnowed = materialize(
        _winnow_texts(
            documents,
            document_key(),
            metrics["lengths"],
            winnowing.gram_words,
            _build_bitmap_filter(fingerprint_lookup),
        )
    )
    doc_fingerprints = winnowed.select(KEY_COLUMN, F.inline("fingerprints"))
    candidates = join_lookup(
        doc_fingerprints, fingerprint_lookup, ["fingerprint"], "left_semi"
    ).distinct()
    window_lookup = benchmark_windows.updated(
        benchmark_windows.rows.select("window").distinct()
    )
    matches = materialize(
        join_lookup(
            _expand_to_windows(candidates, KEY_COLUMN),
            window_lookup,
            ["window"],
            "left_semi",
        )
    )
    return winnowed.select(KEY_COLUMN, "n_words"), matches, benchmark_windows


def _expand_to_windows(fingerprints: DataFrame, owner: str) -> DataFrame:
    """Explode each fingerprint into one row per `window` that selected it, with `start` and `end`."""
    tokenized = fingerprints.withColumn("words", F.split("stretch", " "))
    offset = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias(
        "offset"
    )
    return tokenized.select(owner, "start", "length", "words", offset).select(
        owner,
        (F.col("start") + F.col("offset")).alias("start"),
        (F.col("start") + F.col("offset") + F.col("length")).alias("end"),
        F.array_join(F.slice("words", F.col("offset") + 1, F.col("length")), " ").alias(
            "window"
        ),
    )


def _build_bitmap_filter(fingerprint_lookup: Lookup) -> np.ndarray:
    """Build a bitmap of benchmark fingerprints (at most 32 MB) to prune most rows before the join.

    The false positive rate rises as the bitmap fills, but there are no false negatives.
    """
    target_bits = BITMAP_BITS_PER_FINGERPRINT * (fingerprint_lookup.count + 1)
    num_bits = min(1 << target_bits.bit_length(), MOST_SCREEN_BITS)
    bit_positions = fingerprint_lookup.rows.select(
        F.col("fingerprint").bitwiseAND(num_bits - 1).alias("place")
    )
    by_cell = bit_positions.groupBy(F.shiftright("place", 6).alias("cell"))
    bitmasks = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _winnow_texts(
    texts: DataFrame,
    owner: Column,
    window_lengths: list[int],
    gram_words: int,
    bitmap: np.ndarray | None = None,
) -> DataFrame:
    """Return each row's `owner`, `n_words` and `fingerprints` for the given window lengths.

    Each fingerprint includes the text its windows cover (`stretch`) and that text's start offset.
    """

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_fields = [(name, pa.int64()) for name in ("fingerprint", "length", "start")]
        arrow_type = pa.list_(pa.struct([*int_fields, ("stretch", pa.string())]))
        for chunk in tokens.iter_chunks(
            batches, lambda text: text.translate(NORMALIZATION_TABLE).split()
        ):
            fingerprints_by_row = [[] for _ in range(len(chunk.rows))]
            for length in window_lengths:
                for row_index, fingerprint in _fingerprints(
                    chunk, length, min(gram_words, length), bitmap
                ):
                    fingerprints_by_row[row_index].append(fingerprint)
            word_counts = chunk.rows.drop_columns("text").append_column(
                "n_words", np.diff(chunk.bounds)
            )
            yield word_counts.append_column(
                "fingerprints", pa.array(fingerprints_by_row, arrow_type)
            )

    binary_texts = texts.select(owner, F.col("text").cast("binary"))
    schema = f"{binary_texts.drop('text').schema.toDDL()}, n_words long, fingerprints {FINGERPRINTS_TYPE}"
    return binary_texts.mapInArrow(winnow_batches, schema)


def _fingerprints(
    chunk: tokens.Chunk, window_length: int, gram_words: int, bitmap: np.ndarray | None
) -> Iterator[tuple[int, tuple]]:
    gram_hashes = tokens.mix_hashes(
        tokens.hash_ngrams(chunk.hashes, gram_words), seed=window_length
    )
    starts = chunk.starts(window_length)
    min_positions = tokens.rolling_argmin(
        tokens.rank_hashes(gram_hashes), window_length - gram_words + 1
    )[starts]
    first, last = tokens.runs(min_positions)
    fingerprints = gram_hashes[min_positions[first]].view(np.int64)
    if bitmap is not None:
        bit_positions = fingerprints & (64 * len(bitmap) - 1)
        in_bitmap = (bitmap[bit_positions >> 6] >> (bit_positions & 63)) & 1 == 1
        first = first[in_bitmap]
        last = last[in_bitmap]
        fingerprints = fingerprints[in_bitmap]
    for fingerprint, start, end in zip(
        fingerprints.tolist(), starts[first], starts[last] + window_length
    ):
        row_index = chunk.row_of[start]
        span_text = b" ".join(chunk.words[start:end]).decode(errors="backslashreplace")
        yield row_index, (
            fingerprint,
            window_length,
            start - chunk.bounds[row_index],
            span_text,
        )
