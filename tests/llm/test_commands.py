"""End-to-end tests for the corpus commands, with Parquet input and output.

The texts, email address, credential and archive corruption are all synthetic.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import generate_words
from tillwatch.llm import commands

LONG_TEXT = " ".join(generate_words(1, 60))
SENSITIVE_TEXT = "Write to kim@example.org with token=Vb8madeUp3Qw57"
DOCUMENTS = {
    "doc_id": [1, 2, 3],
    "text": [LONG_TEXT, LONG_TEXT, SENSITIVE_TEXT],
    "source": ["web", "web", "mail"],
}
PAGES = {
    "page_id": [1, 2],
    "url": ["http://a.example/", "http://b.example/"],
    "html": ["a", "b"],
}
INPUTS = {
    "documents": DOCUMENTS,
    "pages": PAGES,
    "labels": {"doc_id": [1], "quality": [1]},
    "benchmark": {"item_id": [1], "text": ["write to Kim"]},
    "weights": {"source": ["web"], "weight": [1.0]},
    "url-rules": {"host": ["b.example"], "path": ["/"], "verdict": ["block"]},
    "labelled": DOCUMENTS
    | {"spans": [[], [], [{"kind": "email", "start": 9, "end": 24}]]},
}
OWNERSHIP_ARGS = "--repository doc_id --owner source"


@pytest.fixture
def call(spark, tmp_path):
    """Provide a helper that runs a command on the named inputs and returns any output rows."""

    def run_command(command_line: str, *inputs: str) -> list[dict]:
        for name in inputs:
            pq.write_table(pa.table(INPUTS[name]), tmp_path / name)
        output_path = tmp_path / command_line.split()[0]
        input_args = [f"--{name}={tmp_path / name}" for name in inputs]
        commands.main(
            [*command_line.split(), *input_args, f"--output={output_path}"], spark
        )
        return pq.read_table(output_path).to_pylist() if output_path.exists() else []

    return run_command


@pytest.mark.parametrize(
    ("line", "inputs", "texts"),
    [
        ("filter-quality --stratum source", ["labels"], [LONG_TEXT, LONG_TEXT]),
        ("deduplicate", [], [LONG_TEXT, SENSITIVE_TEXT]),
        ("cut-repeats --passage-words 40", [], [LONG_TEXT, "", SENSITIVE_TEXT]),
        ("decontaminate --window-words 8", ["benchmark"], [LONG_TEXT, LONG_TEXT]),
        (
            f"redact-secrets {OWNERSHIP_ARGS}",
            [],
            [LONG_TEXT, LONG_TEXT, f"{SENSITIVE_TEXT[:30]}[ASSIGN]"],
        ),
    ],
    ids=["quality", "copies", "repeats", "benchmark", "secrets"],
)
def test_cleaning_commands_write_expected_texts(call, line, inputs, texts):
    assert Counter(row["text"] for row in call(line, "documents", *inputs)) == Counter(
        texts
    )


def test_salvage_recovers_records_from_corrupt_archive(call, tmp_path):
    call(f"archive --folder {tmp_path}/archives", "pages")
    (archive,) = (tmp_path / "archives").iterdir()
    archive.write_bytes(b"damage" + archive.read_bytes())
    gaps = call(f"salvage --archives {tmp_path}/archives --folder {tmp_path}/entries")
    assert [(gap["start"], gap["end"]) for gap in gaps] == [(0, 6)]
    records = pq.read_table(tmp_path / "entries" / "kind=record")
    assert records["payload"].to_pylist() == [b"a", b"b"]


def test_filter_urls_drops_blocked_pages(call):
    assert [row["page_id"] for row in call("filter-urls", "pages", "url-rules")] == [1]


def test_redact_pii_uses_saved_model(call, tmp_path):
    call("fit-pii", "labelled")
    redacted = call(f"redact-pii --model {tmp_path}/fit-pii", "documents")
    assert {row["text"] for row in redacted} == {
        LONG_TEXT,
        SENSITIVE_TEXT.replace("kim@example.org", "[EMAIL]"),
    }


def test_find_secrets_reports_owner_and_verdict(call):
    (finding,) = call(f"find-secrets {OWNERSHIP_ARGS}", "documents")
    assert (finding["doc_id"], finding["owner"], finding["verdict"]) == (
        3,
        "mail",
        "live",
    )


def test_mix_samples_only_weighted_sources(call):
    segments = call("mix --volume 9 --max-epochs 3", "documents", "weights")
    assert Counter((row["doc_id"], row["n_words"]) for row in segments) == {
        (1, 60): 3,
        (2, 60): 3,
    }


def test_shard_writes_one_directory_per_shard(call, tmp_path):
    call(f"shard --shards 3 --folder {tmp_path}/shards", "documents")
    assert sorted(pq.read_table(tmp_path / "shards")["shard"].to_pylist()) == [0, 1, 2]
