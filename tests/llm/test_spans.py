"""Test that redaction replaces exactly the matched spans, for any span count or surrounding text."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.made_up import row_multiset, documents, edge_case_rows
from tillwatch.llm import spans


def test_redaction_preserves_text_between_spans(spark, either_size):
    texts = ["@@", "\ufeff@@\ufeff\ufffe@@\x00", "é😀 word @@ " * 20_000]
    rows = [*enumerate(texts), *edge_case_rows()]
    input_df = documents(spark, rows)
    _, matches_df = spans.scan(input_df, ["@@"])
    redacted_df = spans.redact(input_df, matches_df.withColumn("kind", F.lit("mark")))
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(
        (doc_id, text and text.replace("@@", "[MARK]")) for doc_id, text, *_ in rows
    )
