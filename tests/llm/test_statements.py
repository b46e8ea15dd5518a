"""Test plans that are fully expressible in SQL against DuckDB."""

from __future__ import annotations

from itertools import count

import pytest

from tests.compare import assert_matches_sql
from tests.llm.made_up import DOCUMENT_SCHEMA, generate_words, table
from tillwatch.llm import plans
from tillwatch.plans import statements

STATEMENTS = statements.load_all(plans.SQL_FOLDER)

# All texts and URLs are synthetic test data.
ITEM = generate_words(0, 14)
TEXTS = [
    None,
    "",
    "?!",
    "Two, WORDS: two words",
    "É é",
    " ".join(ITEM[:9]),
    "-".join(ITEM[2:] * 2),
]
ITEMS = [
    (9, " ".join(ITEM)),
    (10, " ".join(ITEM[4:])),
    (10, "two words"),
    (None, "é"),
    (11, None),
]
URLS = [
    None,
    "",
    "net/",
    "a://NET",
    "a://Sub.Example.NET/en/?q",
    "a://myexample.net/en/#x",
]
URLS += ["a://example.com:80/de/", "a://x.org/fr/\n", "a://?b://net/"]
HTML = [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, "é" * 50, None, "y" * 100]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("edges")
    tables = {
        "documents": (enumerate(TEXTS), DOCUMENT_SCHEMA),
        "benchmark": (ITEMS, "item_id long, text string"),
        "pages": (
            zip(count(9, -1), URLS, HTML),
            "page_id long, url string, html string",
        ),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "edge_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(request, spark, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        getattr(plans, name)(spark, data_dir), STATEMENTS[name], data_dir
    )
