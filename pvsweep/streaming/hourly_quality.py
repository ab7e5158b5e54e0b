"""Continuous per-plant, per-local-hour counts of readings and missing current and voltage.

Each micro-batch contributes partial counts per ``(site_id, hour_start)``; the view sums
them. Counts are additive, so late readings of any age land in their own hour and the
result is independent of the micro-batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.functions import timecol

KEY = ["site_id", "hour_start"]


def hourly_counts(readings: DataFrame) -> DataFrame:
    """Readings, missing-current and missing-voltage counts per plant and clock hour of ``ts``."""
    missing_i = F.col("i").isNull() | F.isnan("i")
    missing_v = F.col("v").isNull() | F.isnan("v")
    hour = timecol.from_epoch_micros(timecol.floor_to_step(timecol.epoch_micros(F.col("ts")), F.lit(60 * timecol.MICROS_PER_MINUTE)))
    return readings.groupBy("site_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing_i).cast("long").alias("n_null_i"),
        F.count_if(missing_v).cast("long").alias("n_null_v"),
    )


def hourly_view(spark: SparkSession, out_path: str) -> DataFrame:
    parts = spark.read.parquet(out_path)
    return parts.groupBy(*KEY).agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_null_i").cast("long").alias("n_null_i"),
        F.sum("n_null_v").cast("long").alias("n_null_v"),
    )
