"""Plans for the bronze layer."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.jobs import bronze
from tillwatch.operators import messages
from tillwatch.plans.inputs import LATEST_LOAD, Inputs
from tillwatch.schemas import BRONZE, TRANSACTIONS
from tillwatch.sources.scratch import generate_scratch_path


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze message into six typed fields and flag whether all are valid."""
    parsed_df = messages.parse(Inputs(spark, data_dir).bronze())
    return parsed_df.select(
        "message_id", *TRANSACTIONS.columns, F.isnull("reject_reason").alias("is_valid")
    )


def encode_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Serialize silver transactions as messages in a new directory for publishing or replay."""
    encoded_df = messages.encode(Inputs(spark, data_dir).silver_core())
    folder = folder or generate_scratch_path(spark, "messages")
    encoded_df.write.parquet(folder)
    return spark.read.schema(encoded_df.schema).parquet(folder)


def typed_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire topic into typed bronze and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    bronze.land_typed(warehouse, inputs.topic())
    return warehouse.typed_bronze.read()


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route bronze messages by validity and return the dead letters with their reject reasons."""
    warehouse = Inputs(spark, data_dir).warehouse(BRONZE)
    bronze.route(warehouse)
    return warehouse.dead_letters.read()


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive dead-lettered messages into bronze and return the outcome for each message."""
    inputs = Inputs(spark, data_dir)
    return bronze.redrive(inputs.warehouse(BRONZE), inputs.dead_letter_topic())


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = LATEST_LOAD,
    retention: timedelta = bronze.RETENTION,
) -> DataFrame:
    """Return a copy of bronze, partitioned by publish date, with expired partitions dropped."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    warehouse.bronze.append(inputs.bronze())
    bronze.expire(warehouse, run_time, retention)
    return warehouse.bronze.read().withColumn(
        "publish_date", utc.date_of("publish_time")
    )
