"""Replay a stored table as a stream, to test a streaming job on historical data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.functions.enrichment import first_match
from tillwatch.sources.folders import Folder
from tillwatch.sources.inputs import stream_parquet
from tillwatch.sources.scratch import generate_scratch_path


def replay(
    df: DataFrame,
    arrival_time: Column,
    num_batches: int = 3,
    stops: Sequence[datetime] | None = None,
) -> Iterator[DataFrame]:
    """Stream all rows in `arrival_time` order, with ties in the same batch and nulls last.

    Rows are split into `num_batches` batches of similar size, or using `stops` as exclusive upper
    bounds. The same stream is yielded after each batch is added, so that a job can process it.
    """
    spark = df.sparkSession
    arrival_micros = F.unix_micros(arrival_time)
    if stops is None:
        quantiles = F.array(
            *(F.lit(i / num_batches) for i in range(1, num_batches + 1))
        )
        cutoffs = (
            df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
        )[:-1]
    else:
        cutoffs = [utc.micros(utc.to_utc(stop) - utc.EPOCH) for stop in sorted(stops)]
    batch_index = first_match(
        ((arrival_micros < cutoff, i) for i, cutoff in enumerate(cutoffs)), len(cutoffs)
    )

    folder = Folder(spark, generate_scratch_path(spark, "replay"))
    staging_folder = folder / "waiting"
    source_folder = folder / "arrived"
    df.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
        staging_folder.path
    )
    source_folder.create()
    stream = stream_parquet(spark, source_folder.path, df.schema)
    for i in range(len(cutoffs) + 1):
        batch_folder = staging_folder / f"wave={i}"
        if batch_folder.exists():
            batch_folder.move_to(source_folder / f"wave-{i}")
        yield stream
