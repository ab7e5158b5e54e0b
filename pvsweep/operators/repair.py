"""Repaired inverter readings: one row per input and grid step, with power derived per plant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.operators import INPUT_KEY
from pvsweep.operators.timeaxis import dedup_timestamps, drop_stray, plant_grid, plant_spans, snapped_readings


def repaired_without_power(readings: DataFrame, sites: DataFrame, inputs: DataFrame) -> DataFrame:
    """Snap, de-duplicate and complete each plant's grid; ``p`` is still the measured value.

    ``readings`` must already have NaN turned into null.
    """
    snapped = snapped_readings(drop_stray(readings), sites)
    return readings_on_grid(plant_grid(plant_spans(snapped), inputs), snapped)


def readings_on_grid(grid: DataFrame, snapped: DataFrame) -> DataFrame:
    """Every row of ``grid`` with the first-filed reading of its input and time.

    The readings are shuffled once, by the keys of the join. Picking the first-filed ones after that
    moves less than picking them before, as few readings repeat a time.
    """
    keys = INPUT_KEY + ["ts"]
    first = dedup_timestamps(snapped.select(*keys, "row_seq", "i", "v", "p").repartition(*keys))
    return grid.join(first.drop("row_seq"), keys, "left").select(*grid.columns, "i", "v", "p")


def derive_power(repaired: DataFrame, logs_power: DataFrame) -> DataFrame:
    """``p`` measured where the plant maps a power channel on any input, else ``i * v``.

    The rule is decided per plant, never per row.
    """
    return repaired.join(logs_power, "site_id", "left").withColumn(
        "p", F.when(F.coalesce(F.col("logs_power"), F.lit(False)), F.col("p")).otherwise(F.col("i") * F.col("v"))
    ).drop("logs_power")


def reshape_to_long(repaired: DataFrame) -> DataFrame:
    """One row per input, curve (I, V, P) and time, with ``input_name = inverter-mppt``."""
    return repaired.select(
        "site_id",
        F.concat_ws("-", "inverter", "mppt").alias("input_name"),
        "ts",
        F.inline(
            F.array(
                F.struct(F.lit("I").alias("curve"), F.col("i").alias("value")),
                F.struct(F.lit("V").alias("curve"), F.col("v").alias("value")),
                F.struct(F.lit("P").alias("curve"), F.col("p").alias("value")),
            )
        ),
    ).select("site_id", "input_name", "curve", "ts", "value")


def reshape_to_wide(long: DataFrame) -> DataFrame:
    """Inverse of :func:`reshape_to_long`: back to one row per input and time."""
    parts = F.split(F.col("input_name"), "-", 2)
    return (
        long.groupBy("site_id", "input_name", "ts")
        .pivot("curve", ["I", "V", "P"])
        .agg(F.first("value"))
        .select(
            "site_id",
            parts.getItem(0).alias("inverter"),
            parts.getItem(1).alias("mppt"),
            "ts",
            F.col("I").alias("i"),
            F.col("V").alias("v"),
            F.col("P").alias("p"),
        )
    )
