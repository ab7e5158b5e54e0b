"""Regular time grids generated in parallel, one day of steps per row before expansion.

A span ``[start, end]`` is first cut into day rows, the day rows are spread over the
cluster, and only then expanded into steps. A plant with years of one-minute data thus
expands in many tasks, never from a single row in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvsweep.functions.timecol import MICROS_PER_DAY, MICROS_PER_MINUTE, ceil_to_step, epoch_micros, from_epoch_micros


def spread(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``cols`` over all shuffle partitions, however small they are when compressed."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, *cols)


def day_rows(spans: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """One row per key and calendar day touched by its span, with the span carried along."""
    d = spans.withColumn("_s_us", epoch_micros(F.col(start))).withColumn("_e_us", epoch_micros(F.col(end)))
    d = d.withColumn(
        "_day",
        F.explode(
            F.sequence(
                F.floor(F.col("_s_us") / F.lit(MICROS_PER_DAY)).cast("long"),
                F.floor(F.col("_e_us") / F.lit(MICROS_PER_DAY)).cast("long"),
            )
        ),
    )
    return d


def expand_steps(
    days: DataFrame,
    keys: Sequence[str],
    step_minutes: str,
    out: str = "ts",
    anchor_us: Column | None = None,
) -> DataFrame:
    """Expand day rows from :func:`day_rows` into every step ``anchor + k·step`` within the span.

    ``anchor_us`` defaults to the epoch, giving steps at multiples of the step since
    1970-01-01 00:00.
    """
    step_us = F.col(step_minutes).cast("long") * MICROS_PER_MINUTE
    anchor = anchor_us if anchor_us is not None else F.lit(0).cast("long")
    day_start = F.col("_day") * F.lit(MICROS_PER_DAY)
    lo_raw = F.greatest(F.col("_s_us"), day_start)
    lo = ceil_to_step(lo_raw - anchor, step_us) + anchor
    hi = F.least(F.col("_e_us"), day_start + F.lit(MICROS_PER_DAY - 1))
    d = spread(days, list(keys) + ["_day"])
    d = d.where(lo <= hi).withColumn("_us", F.explode(F.sequence(lo, hi, step_us)))
    d = d.withColumn(out, from_epoch_micros(F.col("_us")))
    return d.drop("_s_us", "_e_us", "_day", "_us")


def step_grid(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    step_minutes: str,
    fan_out: DataFrame | None = None,
    fan_keys: Sequence[str] = (),
    out: str = "ts",
    anchor_us: Column | None = None,
) -> DataFrame:
    """Every grid step from ``start`` to ``end`` (inclusive) per key of ``spans``.

    ``fan_out`` (joined on ``fan_keys`` at day level, before expansion) multiplies the grid,
    for example one copy per input of a plant.
    """
    days = day_rows(spans, keys, start, end)
    part = list(keys)
    if fan_out is not None:
        days = days.join(fan_out, list(fan_keys))
        part = list(dict.fromkeys(part + [c for c in fan_out.columns]))
    return expand_steps(days, part, step_minutes, out=out, anchor_us=anchor_us)
