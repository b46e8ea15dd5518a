"""Extract regex matches as code point spans, using only built-in Spark functions."""

from __future__ import annotations

import codecs
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    KEY_COLUMN,
    ROW_COLUMN,
    document_key,
    join_decisions,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tillwatch.llm.ordering import CUMULATIVE_FRAME, merge_spans
from tillwatch.operators.ordered import PRECEDING_FRAME
from tillwatch.sources.scratch import materialize

SERIAL = "serial"


def scan(
    documents: DataFrame,
    patterns: Sequence[str],
    context: int = 0,
    **extra_columns: Column,
) -> tuple[DataFrame, DataFrame]:
    """Scan the texts once, returning the rows without text and each pattern's leftmost matches.

    Both results have `KEY_COLUMN`, a unique `SERIAL` per input row, and `extra_columns`. Each match
    has its `pattern` index, `value`, `start` and `end`, plus up to `context` characters `before`
    and `after` it, truncated at adjacent matches of the same pattern.

    Spark has no function that returns all match offsets, so they are computed as a running total
    of the match and gap lengths. This is linear in the length of the text.
    """

    def summarize_gap(gap: Column) -> Column:
        head = F.left(gap, F.lit(context))
        tail = F.right(gap, F.lit(context))
        return F.struct(
            F.length(gap).alias("length"), head.alias("head"), tail.alias("tail")
        )

    def with_gaps(index: int) -> Column:
        values = F.col(f"values_{index}")
        gaps = F.transform(F.split("text", patterns[index]), summarize_gap)
        result = F.struct(
            F.lit(index).alias("pattern"), values.alias("values"), gaps.alias("gaps")
        )
        return F.when(F.size(values) > 0, result)

    extracted_df = documents.select(
        document_key(),
        F.monotonically_increasing_id().alias(SERIAL),
        *(column.alias(name) for name, column in extra_columns.items()),
        text_or_empty().alias("text"),
        *(
            F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0).alias(
                f"values_{index}"
            )
            for index, pattern in enumerate(patterns)
        ),
    )
    row_cols = [KEY_COLUMN, SERIAL, *extra_columns]
    pattern_matches = F.array_compact(F.array(*map(with_gaps, range(len(patterns)))))
    scanned_df = materialize(
        extracted_df.select(*row_cols, pattern_matches.alias("found"))
    )

    match_count = F.size("values")
    zipped = F.arrays_zip(
        F.col("values").alias("value"),
        F.slice("gaps", 1, match_count).alias("gap"),
        F.slice("gaps", 2, match_count).alias("next_gap"),
    )
    exploded_df = scanned_df.select(*row_cols, F.inline("found")).select(
        *row_cols, "pattern", F.posexplode(zipped)
    )
    window = (
        Window.partitionBy(SERIAL, "pattern")
        .orderBy("pos")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    end = F.sum(F.col("col.gap.length") + F.length("col.value")).over(window)
    matches_df = exploded_df.repartition(SERIAL).select(
        *row_cols,
        "pattern",
        "col.value",
        (end - F.length("col.value")).alias("start"),
        end.alias("end"),
        F.col("col.gap.tail").alias("before"),
        F.col("col.next_gap.head").alias("after"),
    )
    return scanned_df.select(row_cols), matches_df


def drop_nested_spans(spans_df: DataFrame) -> DataFrame:
    """Drop spans contained in another span of the same row, always keeping `base` spans."""
    order = "start", F.desc("end"), F.desc("base"), "pattern"
    max_end = F.max("end").over(
        Window.partitionBy(SERIAL).orderBy(*order).rowsBetween(*PRECEDING_FRAME)
    )
    flagged_df = spans_df.withColumn(
        "_inside", F.coalesce(max_end >= F.col("end"), F.lit(False))
    )
    return flagged_df.filter(F.col("base") | ~F.col("_inside")).drop("_inside")


def summarize_spans(
    rows_df: DataFrame,
    spans_df: DataFrame,
    base_kinds: Sequence[str],
    order_by: Sequence[Column],
    extra_counts: Mapping[str, Column],
) -> DataFrame:
    """Return each row's `base` span counts by kind, `base` span digest, and all spans as text."""
    span_str = F.concat_ws(":", "kind", "start", "end").alias("written")
    ranked = F.struct(
        *(key.alias(f"rank_{n}") for n, key in enumerate(order_by)), "end", span_str
    )

    def serialize_spans(span: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(span))["written"], ",")

    kind_counts = {
        f"n_{kind}": F.col("base") & (F.col("kind") == kind) for kind in base_kinds
    }
    count_conditions = {**kind_counts, **extra_counts}
    summary_df = spans_df.groupBy(SERIAL).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        serialize_spans(F.when(F.col("base"), ranked)).alias("base_spans"),
        serialize_spans(ranked).alias("spans"),
    )
    filled_df = rows_df.join(summary_df, SERIAL, "left").fillna(
        dict.fromkeys(count_conditions, 0) | {"base_spans": "", "spans": ""}
    )
    digest = F.sha2("base_spans", 256).alias("base_sha256")
    return filled_df.select(
        f"{KEY_COLUMN}.doc_id", *kind_counts, digest, "spans", *extra_counts
    )


def redact(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Replace each span in the documents with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping or adjacent spans are merged and take the first span's kind. Null texts stay null.
    """
    first_kind = F.min_by("kind", F.struct("start", -F.col("end"), "kind")).alias(
        "kind"
    )
    merged_df = merge_spans(
        spans_df.select(KEY_COLUMN, "kind", "start", "end").distinct(),
        [KEY_COLUMN],
        first_kind,
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end", "kind")))
    # Serialize to JSON so that the join can measure the payload size.
    redactions_df = merged_df.groupBy(KEY_COLUMN).agg(
        F.to_json(sorted_spans).alias("cuts")
    )
    joined_df = join_decisions(
        pack_rows(documents, document_key()), redactions_df, [KEY_COLUMN], "left"
    ).withColumn(
        "cuts", F.from_json("cuts", "array<struct<start:int,end:int,kind:string>>")
    )
    text = F.col(f"{ROW_COLUMN}.text")
    # Bind the text as a lambda argument so that it is encoded once and not copied for each span.
    redacted = F.transform(F.array(F.encode(text, "UTF-32")), _replace_spans)[0]
    return unpack_rows(
        joined_df, text=F.when(F.col("cuts").isNull(), text).otherwise(redacted)
    )


def select_by_pattern(values: Sequence[Column | str]) -> Column:
    """Select the entry of `values` at a match's `pattern` index. The others aren't evaluated."""
    case_expr = F.when(F.col("pattern") == 0, values[0])
    for index, value in enumerate(values[1:], 1):
        case_expr = case_expr.when(F.col("pattern") == index, value)
    return case_expr


def _replace_spans(encoded: Column) -> Column:
    """Replace spans in fixed-width UTF-32 text. UTF-8 would need a rescan to locate each span."""

    def build_segment(prev_end: Column, span: Column) -> Column:
        stop = F.coalesce(4 * span["start"], F.length(encoded))
        gap_bytes = F.substring(encoded, 4 * prev_end + 1, stop - 4 * prev_end)
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
        gap_text = F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")
        return F.concat_ws(
            "", gap_text, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        )

    return F.array_join(
        F.zip_with(F.array_prepend("cuts.end", 0), "cuts", build_segment), ""
    )
