"""Precision, recall and false positive rate of amount-based alert thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import is_finite
from tillwatch.operators import ordered


def sweep(silver: DataFrame) -> DataFrame:
    """Evaluate each distinct amount as a threshold that alerts on all amounts strictly above it."""
    is_flagged = F.col("is_fraud_candidate")
    histogram = (
        silver.filter(is_finite("amount"))
        .groupBy(F.col("amount").alias("threshold"))
        .agg(
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(~is_flagged).alias("unflagged"),
        )
    )
    labels = ["flagged", "unflagged"]
    partitioned = ordered.partition_by_range(histogram, "threshold")
    totals = ordered.running_totals(partitioned, [], "threshold", labels, labels)
    true_positives, false_positives = (F.col(f"{label}_after") for label in labels)
    total_flagged, total_unflagged = (
        F.expr(f"{label}_before + {label} + {label}_after") for label in labels
    )
    return totals.select(
        "threshold",
        (true_positives + false_positives).alias("alerts"),
        true_positives.alias("flagged_alerts"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "alert_precision"
        ),
        F.try_divide(true_positives, total_flagged).alias("alert_recall"),
        F.try_divide(false_positives, total_unflagged).alias("false_alarm_rate"),
    )
