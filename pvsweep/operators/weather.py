"""Weather series per input: gap filling and resampling onto the inverter step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.operators import INPUT_KEY
from pvsweep.operators.grid import step_grid
from pvsweep.operators.scan import fill_gaps

WEATHER_COLUMNS = ("g", "t_amb", "t_mod", "wind")


def fill_forward_backward(weather: DataFrame, columns: Sequence[str] = WEATHER_COLUMNS, once: bool = False) -> DataFrame:
    """Each null takes the latest earlier non-null value of its input, else the earliest later one.

    No limit: fills cross nights and outages. Same rows and keys as the input. ``once`` is that of :func:`fill_gaps`.
    """
    return fill_gaps(weather, INPUT_KEY, "ts", list(columns), once=once)


def resample_mean(weather: DataFrame, sites: DataFrame, columns: Sequence[str] = WEATHER_COLUMNS) -> DataFrame:
    """Mean of each column's non-null values per inverter-step bin (left-closed, labelled by
    its start, aligned to midnight), with empty bins from the input's first to last bin.

    Equal weather and inverter steps pass the values through unchanged.
    """
    steps = sites.select("site_id", "inv_step_min", "met_step_min")
    same_step = F.col("met_step_min") == F.col("inv_step_min")

    def bin_of(ts: str) -> Column:
        us = timecol.epoch_micros(F.col(ts))
        day = us - F.pmod(us, F.lit(timecol.MICROS_PER_DAY))
        step_us = F.col("inv_step_min").cast("long") * timecol.MICROS_PER_MINUTE
        return F.when(same_step, F.col(ts)).otherwise(timecol.from_epoch_micros(day + timecol.floor_to_step(us - day, step_us)))

    means = weather.join(steps, "site_id").groupBy(*INPUT_KEY, bin_of("ts").alias("bin")).agg(*[F.avg(c).alias(c) for c in columns])
    # Bins follow the order of their times, so the first and last time of an input give its first and last bin.
    spans = weather.groupBy(*INPUT_KEY).agg(F.min("ts").alias("start"), F.max("ts").alias("end")).join(steps, "site_id")
    spans = spans.select(*INPUT_KEY, bin_of("start").alias("start"), bin_of("end").alias("end"), "inv_step_min", same_step.alias("same_step"))
    # Bins start at midnight; weather rows that pass through keep their places, counted from the epoch.
    anchor = F.when(F.col("same_step"), F.lit(0)).otherwise(F.col("_day") * F.lit(timecol.MICROS_PER_DAY))
    grid = step_grid(spans, INPUT_KEY, "start", "end", "inv_step_min", anchor_us=anchor).select(*INPUT_KEY, "ts")
    return grid.join(means.withColumnRenamed("bin", "ts"), INPUT_KEY + ["ts"], "left").select(*INPUT_KEY, "ts", *columns)
