"""Tokenization, key and join helpers shared by the corpus operators.

Operators compute decisions on narrow rows and apply them to the full documents in a final join.
"""

from __future__ import annotations

import json
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import bloom
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.sources.scratch import materialize

KEY_COLUMN = "_key"
ROW_COLUMN = "_row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# At this many keys, the largest broadcast Bloom filter still rejects two thirds of absent keys.
SCREENED_KEYS = 64 * bloom.BROADCAST_BLOCKS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Build a small DataFrame as a query plan literal, which needs no Python on the executors."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(*extra_columns: str) -> Column:
    """Build a join key from the nullable `doc_id` and a hash of `text` and `extra_columns`."""
    return F.struct(
        "doc_id", F.xxhash64("text", *extra_columns).alias("content")
    ).alias(KEY_COLUMN)


def pack_rows(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Pack each row into the `ROW_COLUMN` struct to avoid name collisions with `extra_columns`."""
    return rows.select(F.struct("*").alias(ROW_COLUMN), *extra_columns)


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand `ROW_COLUMN` and add `extra_columns`, replacing any columns of the same name."""
    columns = {
        name.lower(): F.col(ROW_COLUMN)[name].alias(name)
        for name in rows.schema[ROW_COLUMN].dataType.names
    }
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in extra_columns.items()}
        ).values()
    )


def row_hash() -> Column:
    """Hash all fields of `ROW_COLUMN`, casting to string first because Spark cannot hash maps."""
    return F.xxhash64(F.col(ROW_COLUMN).cast("string"))


def join_decisions(
    rows: DataFrame,
    decisions: Lookup | DataFrame,
    join_keys: Sequence[str],
    how: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run `join_lookup` on wide rows when only some have a decision. Join key types must match.

    If `decisions` is too large to broadcast, a Bloom filter on its keys prefilters the rows so that
    only possible matches are shuffled. A second scan adds the rest if the join keeps unmatched
    rows. Above `SCREENED_KEYS`, all rows are shuffled. Every strategy gives the same result.
    """
    lookup = decisions if isinstance(decisions, Lookup) else Lookup.store(decisions)
    if lookup.fits_broadcast or lookup.count > SCREENED_KEYS:
        return join_lookup(rows, lookup, join_keys, how, sized_by)
    probed = bloom.probe_broadcast(rows, lookup.rows, join_keys, lookup.count)
    candidates, unmatched = (
        probed.filter(condition).drop("maybe_known")
        for condition in ("maybe_known", "NOT maybe_known")
    )
    joined = join_lookup(candidates, lookup, join_keys, how, sized_by)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def drop_rejected(
    documents: DataFrame, rejected: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Drop documents whose `document_key` appears in the `KEY_COLUMN` of `rejected`.

    `all_keys` has every document's `KEY_COLUMN`, so hot keys are found without reading the text.
    """
    keyed = pack_rows(documents, document_key())
    rejected_keys = rejected.select(KEY_COLUMN).distinct()
    return unpack_rows(
        join_decisions(
            keyed, rejected_keys, [KEY_COLUMN], "left_anti", sized_by=all_keys
        )
    )


def deduplicate_by_key(rows: DataFrame, key: Column, all_keys: DataFrame) -> DataFrame:
    """Keep the row with the lowest hash for each `key`. `all_keys` has every row's `KEY_COLUMN`.

    Returns `rows` unchanged if there are no duplicate keys.
    """
    duplicate_keys = Lookup.store(
        all_keys.groupBy(KEY_COLUMN).count().filter("count > 1").select(KEY_COLUMN)
    )
    if not duplicate_keys.count:
        return rows
    unique_rows, duplicate_rows = (
        join_decisions(
            pack_rows(rows, key.alias(KEY_COLUMN)),
            duplicate_keys,
            [KEY_COLUMN],
            how,
            sized_by=all_keys,
        )
        for how in ("left_anti", "left_semi")
    )
    deduplicated = duplicate_rows.groupBy(KEY_COLUMN).agg(
        F.min_by(ROW_COLUMN, row_hash()).alias(ROW_COLUMN)
    )
    return unpack_rows(unique_rows.unionByName(materialize(deduplicated)))
