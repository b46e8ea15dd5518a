"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwatch.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = _get_local_temp_folder()
    return folder.rstrip("/")


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tillwatch-')}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back.

    This truncates lineage like `checkpoint()`. Later reads can also prune columns, and the planner
    sees the real size instead of an estimate that compounds from one iteration to the next.
    """
    spark = rows.sparkSession
    path = generate_scratch_path(spark, "step")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(Folder(spark, path))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and collect aggregate `metrics` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, observation.get


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete only the folders that `materialize` wrote inside the block.

    Use this for work that writes its own output, such as a micro-batch or a job.
    """
    created_folders: list[Folder] = []
    reset_token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows until the context exits. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
