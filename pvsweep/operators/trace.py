"""What became of every raw reading: kept, or removed by which cleaning rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.operators import INPUT_KEY


def trace_readings(readings: DataFrame, sites: DataFrame, limits: DataFrame, daytime: DataFrame) -> DataFrame:
    """``fate`` of every reading: the first cleaning rule that removes it, or ``kept``.

    ``readings`` must have NaN turned into null; ``limits`` has one row per listed input and
    ``daytime`` every daytime ``(site_id, ts)`` once.

    * ``unlisted``: its plant or input is not known.
    * ``stray_time``: logged by a reset clock.
    * ``duplicate``: an earlier filed reading has the same input and snapped time.
    * ``night``, ``missing`` (no current or no voltage), ``current`` and ``voltage`` (impossible values).
    """
    listed = limits.withColumn("_listed", F.lit(True))
    d = readings.join(sites.select("site_id", "inv_step_min"), "site_id", "left").join(listed, INPUT_KEY, "left")
    stray = F.col("ts") < timecol.stray_before()
    # Readings without a known step keep their own time here, which spreads them over the tasks.
    snapped = F.when(F.col("inv_step_min").isNotNull(), timecol.snap(F.col("ts"), F.col("inv_step_min"))).otherwise(F.col("ts"))
    d = d.withColumn("_stray", stray).withColumn("ts", snapped)
    same = Window.partitionBy(*INPUT_KEY, "ts")
    d = d.withColumn("_first", F.min(F.when(~F.col("_stray"), F.col("row_seq"))).over(same))
    d = d.join(daytime.select("site_id", "ts", F.lit(True).alias("_day")), ["site_id", "ts"], "left")

    def possible(value: str, most: str) -> F.Column:
        return F.coalesce(F.col(value).between(F.lit(0.0), F.col(most)), F.lit(False))

    fate = (
        F.when(F.col("inv_step_min").isNull() | F.col("_listed").isNull(), "unlisted")
        .when(F.col("_stray"), "stray_time")
        .when(F.col("row_seq") > F.col("_first"), "duplicate")
        .when(F.col("_day").isNull(), "night")
        .when(F.col("i").isNull() | F.col("v").isNull(), "missing")
        .when(~possible("i", "i_max"), "current")
        .when(~possible("v", "v_max"), "voltage")
        .otherwise("kept")
    )
    return d.select("site_id", "row_seq", fate.alias("fate"))
