"""Small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_key _row _slice _source serial size words count start end key fingerprint group position "
    "host path rule verdict kind value level stratum window node point edges cuts times"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, and a map that can't be hashed or compared."""
    extra_columns = {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))})


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words that share no phrase with the output of other seeds."""
    rng = random.Random(seed)
    letters = "ghijklmnopqrstuvwxyzé"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(length)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows(first_id: int = 900) -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and long texts, a null ID and a duplicate."""
    texts = [None, "", " \t\r\n\x0b\x0c", "One", "ÉCOLE İİ 😀 a b   c\x00d"]
    texts += [" ".join(generate_words(first_id, 30_000)), "z" * 100_000]
    rows = [(first_id + n, text, "en", "web") for n, text in enumerate(texts)]
    duplicate = (first_id + 20, " ".join(generate_words(first_id + 1, 60)), None, None)
    return [
        *rows,
        duplicate,
        duplicate,
        (None, " ".join(generate_words(first_id + 2, 60)), "en", "web"),
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
