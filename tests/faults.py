"""Fault injection helpers for simulating crashes and concurrent writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tillwatch.sources.folders import Folder


@contextmanager
def crash_at(table_name: str, published: bool = False) -> Iterator[None]:
    """Crash just before the table's commit (after, if `published`) and expect the block to fail."""
    original_move = Folder.move_to

    def failing_move(folder: Folder, target: Folder) -> None:
        is_target_commit = f"/{table_name}/commit=" in target.path
        if published or not is_target_commit:
            original_move(folder, target)
        if is_target_commit:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Folder, "move_to", failing_move)
        yield


def inject_concurrent_write(
    other_job: Callable[[], object],
) -> AbstractContextManager[None]:
    """Run `other_job` after the block's first write stages its files but before it commits."""
    return right_after(DataFrameWriter, "parquet", other_job)


@contextmanager
def right_after(
    owner: type, method: str, other_job: Callable[[], object]
) -> Iterator[None]:
    """Run `other_job` immediately after the block's first call to `method` returns."""
    original = getattr(owner, method)

    def wrapper(*args, **kwargs) -> object:
        patch.undo()
        result = original(*args, **kwargs)
        other_job()
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, wrapper)
        yield


@contextmanager
def unreadable(rows: DataFrame) -> Iterator[None]:
    """Temporarily corrupt the DataFrame's input files so that any job reading them fails."""
    files = [Path(uri.removeprefix("file://")) for uri in rows.inputFiles()]
    contents = [file.read_bytes() for file in files]
    for file, content in zip(files, contents):
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in zip(files, contents):
            file.write_bytes(content)
