"""Time-linear interpolation of each input's current and voltage onto a regular grid.

A gap longer than twice the median spacing of an input's points stays empty. Every reading
answers for the grid times from its own time up to the next reading, so the grid is made where
the readings lie and never meets them in a join. The readings are dealt once, by input and day;
what lies before and after a day comes from one summary row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.operators import INPUT_KEY, first_by
from pvsweep.operators.distribution import quantiles_of_small_histogram
from pvsweep.operators.scan import day_chunk
from pvsweep.operators.timeaxis import drop_stray

COLUMNS = ("i", "v")
DAY_KEY = INPUT_KEY + ["day"]


def _point(c: str) -> Column:
    """Time (µs) and value of a reading that has ``c``; null for others."""
    return F.when(F.col(c).isNotNull(), F.struct(F.col("us").alias("t"), F.col(c).alias("x")))


def with_neighbours(readings: DataFrame) -> DataFrame:
    """The first-filed reading of each input and time, with the points around it.

    ``prev_<c>`` is the input's last point of ``c`` up to the reading and ``next_<c>`` the first one after
    it, as ``(t, x)``. ``next_us`` is the time of the next reading and ``start_us`` that of the input's first.
    """
    # Dealt with all columns, so that the rows and their daily summaries share one shuffle.
    dealt = readings.select(*INPUT_KEY, day_chunk(F.col("ts")).alias("day"), timecol.epoch_micros(F.col("ts")).alias("us"), "row_seq", *COLUMNS).repartition(*DAY_KEY)
    points = first_by(dealt, DAY_KEY + ["us"], "row_seq", COLUMNS).drop("row_seq")

    summary = points.groupBy(*DAY_KEY).agg(
        F.min("us").alias("first_us"),
        *[F.min(_point(c)).alias(f"first_{c}") for c in COLUMNS],
        *[F.max(_point(c)).alias(f"last_{c}") for c in COLUMNS],
    )
    series = Window.partitionBy(*INPUT_KEY)
    days_before = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days_after = series.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    around = summary.select(
        *DAY_KEY,
        F.min("first_us").over(series).alias("start_us"),
        F.lead("first_us").over(series.orderBy("day")).alias("next_day_us"),
        *[F.last(f"last_{c}", ignorenulls=True).over(days_before).alias(f"before_{c}") for c in COLUMNS],
        *[F.last(f"first_{c}", ignorenulls=True).over(days_after).alias(f"after_{c}") for c in COLUMNS],
    )

    day = Window.partitionBy(*DAY_KEY)
    so_far = day.orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    later = day.orderBy(F.col("us").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = points.select(
        "*",
        F.lead("us").over(day.orderBy("us")).alias("next_us"),
        *[F.last(_point(c), ignorenulls=True).over(so_far).alias(f"prev_{c}") for c in COLUMNS],
        *[F.last(_point(c), ignorenulls=True).over(later).alias(f"next_{c}") for c in COLUMNS],
    )
    return rows.join(around, DAY_KEY).select(
        *INPUT_KEY,
        "us",
        "start_us",
        F.coalesce("next_us", "next_day_us").alias("next_us"),
        *[F.coalesce(f"prev_{c}", f"before_{c}").alias(f"prev_{c}") for c in COLUMNS],
        *[F.coalesce(f"next_{c}", f"after_{c}").alias(f"next_{c}") for c in COLUMNS],
    )


def gap_limits(rows: DataFrame) -> DataFrame:
    """Per input twice the median spacing between consecutive points of each column (µs)."""
    gap = {c: F.when(F.col(f"prev_{c}.t") == F.col("us"), F.col(f"next_{c}.t") - F.col("us")) for c in COLUMNS}
    gaps = rows.select(*INPUT_KEY, F.inline(F.array(*[F.struct(F.lit(c).alias("curve"), g.alias("value")) for c, g in gap.items()])))
    hist = gaps.where("value is not null").groupBy(*INPUT_KEY, "curve", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # Spacings are whole seconds, so each input's spacing histogram stays small.
    median = quantiles_of_small_histogram(hist, INPUT_KEY + ["curve"], [0.5])
    return median.groupBy(*INPUT_KEY).agg(*[F.max(F.when(F.col("curve") == c, F.col("q0") * 2)).alias(f"limit_{c}") for c in COLUMNS])


def interpolate_to_grid(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """``i`` and ``v`` per input on the grid from its first timestamp every plant step to its last."""
    rows = with_neighbours(drop_stray(readings))
    step_us = F.col("inv_step_min").cast("long") * timecol.MICROS_PER_MINUTE
    first = timecol.ceil_to_step(F.col("us") - F.col("start_us"), step_us) + F.col("start_us")
    last = F.coalesce(F.col("next_us") - 1, F.col("us"))
    d = rows.join(sites.select("site_id", "inv_step_min"), "site_id")
    # One row per input: small enough for every task, and readings need not move to meet it.
    d = d.join(F.broadcast(gap_limits(rows)), INPUT_KEY, "left")
    d = d.where(first <= last).withColumn("at", F.explode(F.sequence(first, last, step_us)))
    values = []
    for c in COLUMNS:
        before, after = F.col(f"prev_{c}"), F.col(f"next_{c}")
        span = after["t"] - before["t"]
        between = before["x"] + (after["x"] - before["x"]) * (F.col("at") - before["t"]).cast("double") / span.cast("double")
        values.append(F.when(before["t"] == F.col("at"), before["x"]).when(span <= F.col(f"limit_{c}"), between).alias(c))
    return d.select(*INPUT_KEY, timecol.from_epoch_micros(F.col("at")).alias("ts"), *values)
