"""Test the predefined plans and the pipeline on sample tables against brute-force references."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force, made_up
from tests.llm.made_up import row_multiset, split_words
from tillwatch.llm import plans
from tillwatch.llm.corpus import read_table
from tillwatch.sources.scratch import materialize


def read_parquet_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return read_parquet_rows(sample_dir, "documents")


def expected_mix_targets(rows: list[tuple]) -> dict:
    word_counts = Counter()
    for _, text, _, source, _ in rows:
        word_counts[source] += len(split_words(text))
    return brute_force.mix_targets(
        word_counts, dict(zip(sorted(word_counts), [3, 1, 2] * 99)), 1.5, 2
    )


def test_archive_round_trip(spark, sample_dir):
    expected = brute_force.expected_archive_rows(read_parquet_rows(sample_dir, "pages"))
    assert row_multiset(plans.archive_round_trip(spark, sample_dir)) == Counter(
        expected
    )


def test_shared_passages(spark, sample_dir, texts):
    repeats = plans.shared_passages(spark, sample_dir).filter("is_repeat").collect()
    actual = {
        (row.doc_id, pos)
        for row in repeats
        for pos in range(row.start_word, row.end_word)
    }
    assert actual >= brute_force.exactly_repeated_words(texts, 50)
    overlapping_doc_ids = {
        doc_id for doc_id, _ in brute_force.exactly_repeated_words(texts, 20)
    }
    assert {doc_id for doc_id, _ in actual} <= overlapping_doc_ids
    expected = brute_force.near_duplicate_words(texts)
    assert actual == expected


def test_simhash_groups(spark, sample_dir, texts):
    expected = (
        (i, f"{fingerprint:016x}", group)
        for i, fingerprint, group in brute_force.simhash_groups(texts)
    )
    assert row_multiset(plans.simhash_groups(spark, sample_dir)) == Counter(expected)


def test_source_mix(spark, sample_dir, texts):
    source_by_id = {row[0]: row[3] for row in texts}
    targets = expected_mix_targets(texts)
    sampled_words = Counter()
    for row in plans.source_mix(spark, sample_dir).collect():
        assert row.target == pytest.approx(targets[source_by_id[row.doc_id]])
        sampled_words[source_by_id[row.doc_id]] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.51)


def test_secret_spans(spark, sample_dir, texts):
    actual = plans.secret_spans(spark, sample_dir).collect()
    kinds = ["assign", "access", "hex"]
    assert Counter(row[:5] for row in actual) == Counter(
        brute_force.span_summary(row[0], brute_force.secret_spans(row[1]), kinds)
        for row in texts
    )


def test_benchmark_overlap(spark, sample_dir, texts):
    items = read_parquet_rows(sample_dir, "benchmark")
    expected = Counter()
    for doc_id, text, *_ in texts:
        word_count, matches, item_ids = brute_force.overlap(text, items)
        digest = brute_force.sha256(",".join(sorted(map(str, item_ids))))
        expected[
            doc_id, word_count, len(matches), len(item_ids), digest, bool(matches)
        ] += 1
    assert row_multiset(plans.benchmark_overlap(spark, sample_dir)) == expected


def test_url_verdicts(spark, sample_dir):
    rules = [tuple(rule.values()) for rule in plans.URL_RULES]
    assert row_multiset(plans.url_verdicts(spark, sample_dir)) == Counter(
        (page_id, *brute_force.url_verdict(url, rules))
        for page_id, url, _ in read_parquet_rows(sample_dir, "pages")
    )


def test_shard_assignment(spark, sample_dir, texts):
    assigned_df = plans.shard_assignment(spark, sample_dir)
    assert row_multiset(assigned_df, "doc_id", "size", "text_crc32") == Counter(
        (row[0], len(row[1].encode()) + 16, zlib.crc32(row[1].encode()))
        for row in texts
    )
    assert row_multiset(assigned_df, "slot", "shard") == Counter(
        divmod(n, 40) for n in range(len(texts))
    )


def test_quality_verdicts(spark, sample_dir, texts):
    actual = plans.quality_verdicts(spark, sample_dir).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (row[0], *brute_force.quality_counts(row[1])) for row in texts
    )
    labels = {row[0]: row[1] for row in read_parquet_rows(sample_dir, "labels")}
    rejected_counts = Counter(
        labels.get(row.doc_id) for row in actual if row.kept == row.base_failed
    )
    assert rejected_counts[0] > 10 and rejected_counts[1] == 0


def test_each_stage_processes_previous_stage_output(spark, sample_dir, texts):
    docs_df = read_table(spark, sample_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        results.append(sorted(map(tuple, docs_df.collect())))
    filtered, deduplicated, decontaminated, mixed, sharded = results

    accepted_ids = row_multiset(
        plans.quality_verdicts(spark, sample_dir).filter("kept"), "doc_id"
    )
    assert filtered == sorted(row for row in texts if row[:1] in accepted_ids)
    canonical_ids = {group for *_, group in brute_force.simhash_groups(filtered)}
    assert deduplicated == [row for row in filtered if row[0] in canonical_ids]
    items = read_parquet_rows(sample_dir, "benchmark")
    assert decontaminated == [
        row for row in deduplicated if not brute_force.overlap(row[1], items)[1]
    ]
    assert len(texts) > len(filtered) > len(deduplicated) > len(decontaminated)

    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 2
    for source, target in expected_mix_targets(decontaminated).items():
        max_doc_words = max(
            len(split_words(row[1])) for row in decontaminated if row[3] == source
        )
        sampled_words = sum(
            len(split_words(row[1])) for row in mixed if row[3] == source
        )
        assert abs(sampled_words - target) <= max_doc_words / 2 + 1
    assert [row[:5] for row in sharded] == mixed
    assert {row[:4:-1] for row in sharded} == {divmod(n, 40) for n in range(len(mixed))}


@pytest.mark.parametrize("rows", [[], made_up.edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    docs_df = made_up.documents(spark, rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    made_up.table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = made_up.table(spark, [], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*docs_df.columns, "shard", "slot"]
    assert set(row_multiset(result_df, "doc_id", "text")) == {
        r[:2] for r in rows if len(split_words(r[1])) >= 20
    }
