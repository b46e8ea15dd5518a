"""Read a table as a stream: an initial snapshot followed by subsequent appends.

A stream can't retract processed rows, so it fails before its next write if the table is rewritten
or rows are deleted before it reads them. Compaction and partition expiry are safe.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.schemas import TableSpec
from tillwatch.sources.commits import (
    APPEND,
    REPLACE_ALL,
    REPLACE_DAYS,
    State,
    folder_name,
)
from tillwatch.sources.folders import Folder
from tillwatch.sources.inputs import stream_parquet
from tillwatch.sources.table import NULL_PARTITION
from tillwatch.sources.warehouse import Warehouse


class TableRewrittenError(RuntimeError):
    """Raised when a change to the source table invalidates a stream's results."""


def stream(
    warehouse: Warehouse,
    spec: TableSpec,
    stream_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a day-partitioned table as the source of the named stream.

    The stream's starting version is stored with its checkpoint.
    """
    table = warehouse.table(spec)
    marker_folder = _get_version_marker_folder(warehouse, stream_name)
    snapshot = table.snapshot()
    if snapshot.has_history():
        raise ValueError(
            f"a stream can't see the adopted rows of {spec.name}; import them first"
        )
    if not marker_folder.names():
        (marker_folder / f"{spec.name}.{snapshot.version}.{snapshot.version}").create()
    check(warehouse, stream_name)

    start_state = table.log.state_at(int(marker_folder.names()[0].split(".")[1]))
    rewrite_folders = {
        folder
        for folders in start_state.live.values()
        for folder in folders
        if APPEND not in folder
    }
    folders = ",".join([f"commit=*/{APPEND}", *sorted(rewrite_folders)])
    path_glob = f"{table.folder.path}/{{{folders}}}"
    df = stream_parquet(warehouse.spark, path_glob, spec.schema, files_per_batch)
    return (
        df.filter(_is_active_or_newer_file(start_state))
        if start_state.replaced_days or start_state.replaced_all
        else df
    )


def check(warehouse: Warehouse, stream_name: str) -> None:
    """Raise `TableRewrittenError` if the stream's source table was rewritten or lost files."""
    marker_folder = _get_version_marker_folder(warehouse, stream_name)
    for marker in marker_folder.names():
        table_name, start_version, checked_version = marker.split(".")
        (table,) = (t for t in warehouse.tables() if t.spec.name == table_name)
        snapshot = table.snapshot()
        if snapshot.version == int(checked_version):
            continue
        for commit in table.log.between(int(checked_version), snapshot.version):
            parts = (
                (commit.rows_folder, day)
                for day in commit.days
                if day in snapshot.state.live
            )
            folders = map(table.folder_of, parts)
            has_missing_files = commit.action == APPEND and not all(
                folder.exists() for folder in folders
            )
            if has_missing_files or commit.action in (REPLACE_DAYS, REPLACE_ALL):
                raise TableRewrittenError(
                    f"{table_name} changed under the stream {stream_name}, at commit {commit.number};"
                    f" delete {warehouse.checkpoint(stream_name)} and the stream's tables to start anew"
                )
        (marker_folder / marker).move_to(
            marker_folder / f"{table_name}.{start_version}.{snapshot.version}"
        )


def _get_version_marker_folder(warehouse: Warehouse, stream_name: str) -> Folder:
    """Return the parent of the empty marker folder `<table>.<start version>.<checked version>`."""
    return Folder(warehouse.spark, warehouse.checkpoint(stream_name)) / "follows"


def _is_active_or_newer_file(start_state: State) -> Column:
    """Build a filter for files live in `start_state` or committed later. Other files are pruned."""
    path_regex = r"/(commit=\d+/\w+)/\w+=([^/]+)/[^/]+$"
    folder, day = (
        F.regexp_extract("_metadata.file_path", path_regex, group) for group in (1, 2)
    )
    oldest_folders_json = json.dumps(
        {
            str(partition or NULL_PARTITION): min(folders)
            for partition, folders in start_state.live.items()
        }
    )
    oldest_live_folder = F.try_element_at(
        F.from_json(F.lit(oldest_folders_json), "map<string, string>"), day
    )
    return folder >= F.coalesce(
        oldest_live_folder, F.lit(folder_name(start_state.version + 1))
    )
