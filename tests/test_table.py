"""Tests for table storage, input schema validation and the shared scratch folder."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.faults import inject_concurrent_write, right_after
from tests.made_up import at, bronze_row, make_dataframe, transaction
from tillwatch import schemas
from tillwatch.jobs import upkeep
from tillwatch.operators import rows as row_operators
from tillwatch.plans.inputs import Inputs
from tillwatch.plans.silver import silver_preview
from tillwatch.schemas import SchemaMismatchError
from tillwatch.sources import scratch
from tillwatch.sources.folders import Folder
from tillwatch.sources.inputs import read_with_spec, stream_with_spec
from tillwatch.sources.table import ConcurrentWriteError, Snapshot, Table

MONDAY = at("23:59:59.999999")
TUESDAY = at("00:00", "2024-01-16")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "bronze"), schemas.BRONZE)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_dataframe(
        spark, schemas.BRONZE, [bronze_row(*pair) for pair in pairs]
    )


def collect_payloads(df) -> list[str]:
    return sorted(row.data for row in df.select("data").collect())


def test_missing_table_reads_as_empty(table):
    assert table.read().dtypes == [
        (f.name, f.dataType.simpleString()) for f in table.spec.fields
    ]
    assert table.read().count() == 0


def test_replace_and_drop_affect_only_target_partitions(table, rows):
    table.append(rows(("a", MONDAY), ("b", TUESDAY), ("c", None)))
    snapshot_df = table.read()
    table.append(rows(("d", MONDAY)))
    table.replace_days(rows(("e", TUESDAY)))
    assert collect_payloads(table.read()) == ["a", "c", "d", "e"]
    table.drop_days([MONDAY.date()])
    assert collect_payloads(table.read()) == ["c", "e"]
    assert table.days() == {TUESDAY.date(), None}
    table.replace(table.read().filter("data = 'e'"))
    assert collect_payloads(table.read()) == ["e"]
    assert collect_payloads(snapshot_df) == ["a", "b", "c"]


def test_read_prunes_date_partitions(table, rows):
    table.append(rows(("a", MONDAY), ("b", TUESDAY), ("c", None)))
    for pruned_df in (table.read(since=TUESDAY), table.read(days=[TUESDAY.date()])):
        assert collect_payloads(pruned_df) == ["b"]
        assert all("publish_date=2024-01-16" in path for path in pruned_df.inputFiles())
    assert collect_payloads(table.read(days=[None])) == ["c"]


def test_initial_history_behaves_like_stored_rows(spark, tmp_path, rows):
    history_df = rows(("a", MONDAY), ("b", TUESDAY), ("c", None))
    table = Table(spark, str(tmp_path / "bronze"), schemas.BRONZE, history_df)
    table.append(rows(("d", TUESDAY)))
    assert collect_payloads(table.read(since=TUESDAY)) == ["b", "d"]
    assert collect_payloads(table.read(days=[None, date(2024, 1, 15)])) == ["a", "c"]
    table.replace_days(rows(("e", MONDAY)))
    assert collect_payloads(table.read()) == ["b", "c", "d", "e"]
    table.replace(rows(("f", MONDAY)))
    assert collect_payloads(table.read()) == ["f"]


def test_append_with_token_is_idempotent(table, rows):
    table.append(rows(("a", MONDAY)), "batch-1")
    assert collect_payloads(table.append(rows(("other", MONDAY)), "batch-1")) == ["a"]
    table.append(rows(("a", MONDAY)), "batch-10")
    assert collect_payloads(table.read()) == ["a", "a"]
    with pytest.raises(ConcurrentWriteError, match="later write"):
        table.append(rows(("b", MONDAY)), "batch-2")
    with pytest.raises(ValueError, match="token"):
        table.append(rows(), "../elsewhere")


def test_append_once_preserves_duplicate_counts(table, rows, monkeypatch):
    monkeypatch.setattr(row_operators, "COPIES_PER_TASK", 3)
    table.append_once(rows(("a", MONDAY), ("a", MONDAY), ("b", None)))
    incoming_df = rows(*[("a", MONDAY)] * 9, ("b", None), ("c", TUESDAY))
    assert collect_payloads(table.append_once(incoming_df)) == ["a"] * 7 + ["c"]
    assert collect_payloads(table.append_once(incoming_df)) == []
    assert_rows_equal(table.read(), incoming_df)


def test_second_concurrent_append_to_keyed_table_fails(spark, tmp_path):
    table = Table(spark, str(tmp_path / "transactions"), schemas.TRANSACTIONS)
    new_df = make_dataframe(spark, table.spec, [transaction("a", MONDAY)])
    with inject_concurrent_write(lambda: table.append(new_df)), pytest.raises(
        ConcurrentWriteError
    ):
        table.append(new_df)
    assert table.read().count() == 1


def test_rewrite_preserves_concurrently_appended_rows(table, rows):
    with inject_concurrent_write(lambda: table.append(rows(("a", TUESDAY)))):
        table.replace_days(rows(("b", MONDAY)))
    for rewrite, day in ((table.replace_days, MONDAY), (table.replace, TUESDAY)):
        with inject_concurrent_write(
            partial(table.append, rows(("c", day)))
        ), pytest.raises(ConcurrentWriteError):
            rewrite(rows(("lost", MONDAY)))
    assert collect_payloads(table.read()) == ["a", "b", "c", "c"]


def test_compaction_preserves_rows_appended_after_snapshot_read(table, rows):
    for text in "ab":
        table.append(rows((text, MONDAY)))
    with right_after(Snapshot, "read", lambda: table.append(rows(("c", MONDAY)))):
        assert upkeep.compact(table, max_writes=1) == 1
    assert collect_payloads(table.read()) == ["a", "b", "c"]
    assert table.snapshot().writes_per_day() == {MONDAY.date(): 2}


@pytest.mark.parametrize("rewrite", [Table.drop_days, Table.compact])
def test_compaction_does_not_restore_replaced_rows(table, rows, rewrite):
    table.append(rows(("a", MONDAY)))
    with right_after(Snapshot, "read", lambda: rewrite(table, [MONDAY.date()])):
        with pytest.raises(ConcurrentWriteError):
            table.compact([MONDAY.date()])
    assert collect_payloads(table.read()) == ["a"] * (rewrite is Table.compact)


def test_append_retries_with_next_version_on_rename_conflict(spark, table, rows):
    concurrent_append = partial(
        Table(spark, table.folder.path, table.spec).append, rows(("a", MONDAY))
    )
    with ExitStack() as hooks:
        # The first existence check after writing the commit metadata comes just before the rename.
        install_hook = partial(
            hooks.enter_context, right_after(Folder, "exists", concurrent_append)
        )
        with right_after(Folder, "write_text", install_hook):
            table.append(rows(("b", MONDAY)))
    assert [
        collect_payloads(table.written_by([commit])) for commit in table.commits()
    ] == [["a"], ["b"]]
    assert not list(Path(table.folder.path).rglob("_staging*"))


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    names = ["a,b", "c d", "{é}%20"]
    for name in names:
        (tmp_path / "x, y" / name).mkdir(parents=True)
    folder = Folder(spark, str(tmp_path)) / "x, y"
    assert folder.names() == names
    assert (folder / "c d").names() == (folder / "missing").names() == []


def test_missing_and_mistyped_columns_raise_schema_mismatch(
    spark, tmp_path, table, rows
):
    invalid_df = (
        rows(("a", MONDAY)).drop("attributes").withColumn("message_id", F.lit(1))
    )
    invalid_df.write.parquet(str(tmp_path / "input"))
    expected_error = (
        "column message_id is int, not string; column attributes is missing"
    )
    with pytest.raises(SchemaMismatchError, match=expected_error):
        table.append(invalid_df)
    with pytest.raises(SchemaMismatchError, match=expected_error):
        read_with_spec(spark, str(tmp_path / "input"), schemas.BRONZE)
    with pytest.raises(SchemaMismatchError, match=expected_error):
        stream_with_spec(spark, str(tmp_path / "input"), schemas.BRONZE)


def test_cleanup_removes_only_files_owned_by_table_instance(spark, table, rows):
    table.append(rows(("old", MONDAY)))
    reopened_table = Table(spark, table.folder.path, table.spec)
    reopened_table.append(rows(("new", MONDAY), ("kept", TUESDAY)))
    reopened_table.drop_days([MONDAY.date()])
    reopened_table.remove_own_unused()
    table.remove_own_unused()
    (unused_folder,) = reopened_table.unused_folders()
    assert collect_payloads(spark.read.parquet(unused_folder)) == ["old"]
    assert collect_payloads(table.read()) == ["kept"]


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    shared_folder = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        Path(path.removeprefix("file://")).is_relative_to(shared_folder)
        for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_preview_returns_complete_stored_rows(spark, sample_dir):
    preview_df = silver_preview(spark, sample_dir)
    assert len(collect_rows(preview_df)) == 5
    assert preview_df.exceptAll(Inputs(spark, sample_dir).silver_core()).isEmpty()
