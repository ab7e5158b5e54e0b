"""Plausibility flags and masks for readings and weather.

Masks keep every row. The current and voltage masks blank all of a reading's values
together, because a reading with an impossible current cannot be trusted for its voltage
or power either; a missing value fails the test too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.operators import INPUT_KEY

IRRADIANCE_FLAG_LOW = 200.0
IRRADIANCE_FLAG_HIGH = 1200.0
IRRADIANCE_MASK_LOW = 0.0
IRRADIANCE_MASK_HIGH = 1200.0
KEY_TS = INPUT_KEY + ["ts"]


def irradiance_flag(weather: DataFrame, low: float = IRRADIANCE_FLAG_LOW, high: float = IRRADIANCE_FLAG_HIGH) -> DataFrame:
    """True where ``low < g < high`` (both strict); false for a null ``g``."""
    ok = F.coalesce((F.col("g") > low) & (F.col("g") < high), F.lit(False))
    return weather.select(*KEY_TS, ok.alias("ok"))


def mask_irradiance(weather: DataFrame, low: float = IRRADIANCE_MASK_LOW, high: float = IRRADIANCE_MASK_HIGH) -> DataFrame:
    """Blank ``g``, ``t_amb`` and ``t_mod`` unless ``low <= g <= high``; ``wind`` is kept."""
    ok = F.coalesce(F.col("g").between(low, high), F.lit(False))
    return weather.select(
        *KEY_TS,
        *[F.when(ok, F.col(c)).alias(c) for c in ("g", "t_amb", "t_mod")],
        "wind",
    )


def input_limits(array_inputs: DataFrame) -> DataFrame:
    """Per input the current limit ``(1.2 * i_sc) * number_of_strings`` and voltage limit ``v_oc * modules_per_string``."""
    return array_inputs.select(
        "site_id",
        F.col("ag_level_2").alias("inverter"),
        F.col("ag_level_1").alias("mppt"),
        ((F.lit(1.2) * F.col("i_sc")) * F.col("number_of_strings")).alias("i_max"),
        (F.col("v_oc") * F.col("modules_per_string")).alias("v_max"),
    )


def _with_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    return readings.join(limits, INPUT_KEY, "left")


def current_flag(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """True where ``0 < i <= i_max``; false if either is null."""
    ok = F.coalesce((F.col("i") > 0) & (F.col("i") <= F.col("i_max")), F.lit(False))
    return _with_limits(readings, limits).select(*KEY_TS, ok.alias("ok"))


def voltage_flag(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """True where ``0 < v <= v_max``; false if either is null."""
    ok = F.coalesce((F.col("v") > 0) & (F.col("v") <= F.col("v_max")), F.lit(False))
    return _with_limits(readings, limits).select(*KEY_TS, ok.alias("ok"))


def _blank_all(readings: DataFrame, limits: DataFrame, ok, keep: Sequence[str] = ()) -> DataFrame:
    ok = F.coalesce(ok, F.lit(False))
    return _with_limits(readings, limits).select(*KEY_TS, *[F.when(ok, F.col(c)).alias(c) for c in ("i", "v", "p")], *keep)


def mask_current(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Blank i, v and p unless ``0 <= i <= i_max``."""
    return _blank_all(readings, limits, F.col("i").between(F.lit(0.0), F.col("i_max")))


def mask_voltage(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Blank i, v and p unless ``0 <= v <= v_max``."""
    return _blank_all(readings, limits, F.col("v").between(F.lit(0.0), F.col("v_max")))


def mask_current_and_voltage(readings: DataFrame, limits: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Both masks in one pass over one join (same result as applying them in turn). Columns ``keep`` stay as they are."""
    ok = F.col("i").between(F.lit(0.0), F.col("i_max")) & F.col("v").between(F.lit(0.0), F.col("v_max"))
    return _blank_all(readings, limits, ok, keep)


def mask_negative(readings: DataFrame) -> DataFrame:
    """Each negative value of i, v, p becomes null on its own."""
    return readings.withColumns({c: F.when(~(F.col(c) < 0), F.col(c)) for c in ("i", "v", "p") if c in readings.columns})
