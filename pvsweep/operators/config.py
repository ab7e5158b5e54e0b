"""Typed plant and input metadata: site records, input limits and the channel mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.functions.strftime import strip_blanks


def site_config(plants: DataFrame) -> DataFrame:
    """One typed site record per plant (the sheet's "General Info" row)."""
    tz = strip_blanks(F.col("tz_name"))
    return plants.select(
        "site_id",
        strip_blanks(F.col("system_name")).alias("system_name"),
        F.replace(F.col("city"), F.lit(" "), F.lit("")).alias("city"),
        "latitude",
        "longitude",
        "altitude",
        F.col("time_zone").cast("double").alias("utc_offset_h"),
        F.when(tz != "", tz).alias("tz"),
        F.upper(strip_blanks(F.col("irradiance_type"))).alias("irradiance_type"),
        "date_format",
        "date_format_meteo",
        F.col("inv_freq").cast("int").alias("inv_step_min"),
        F.col("meteo_freq").cast("int").alias("met_step_min"),
    )


def array_config(array_inputs: DataFrame) -> DataFrame:
    """One typed row per DC input with its current and voltage limits and unit conversions.

    ``i_max`` multiplies in the order ``(1.2 * i_sc) * number_of_strings`` so that limits
    such as 21.599999999999998 reject exactly what the original formula rejects.
    """
    return array_inputs.select(
        "site_id",
        F.col("ag_level_2").alias("inverter"),
        F.col("ag_level_1").alias("mppt"),
        "input_name",
        "surface_tilt",
        "surface_azimuth",
        ((F.lit(1.2) * F.col("i_sc")) * F.col("number_of_strings")).alias("i_max"),
        (F.col("v_oc") * F.col("modules_per_string")).alias("v_max"),
        (F.col("alpha") / 100).alias("alpha"),
        (F.col("beta") / 100).alias("beta"),
        (F.col("gamma") / 100).alias("gamma"),
        (F.col("installed_capacity") * 1000).alias("installed_capacity_w"),
    )


# Mapping columns of an input row: (column, curve, sheet).
CHANNEL_COLUMNS = [
    ("current_column", "I", "inverter"),
    ("voltage_column", "V", "inverter"),
    ("power_column", "P", "inverter"),
    ("irradiance_column", "G", "weather"),
    ("temperature_column", "Tamb", "weather"),
    ("modtemperature_column", "Tmod", "weather"),
    ("windspeed_column", "W", "weather"),
]


def channel_map(array_inputs: DataFrame) -> DataFrame:
    """One row per input and mapped curve: which sheet channel feeds it."""
    entries = F.array(
        *[
            F.struct(F.lit(curve).alias("curve"), F.lit(sheet).alias("sheet"), F.col(c).cast("int").alias("channel"))
            for c, curve, sheet in CHANNEL_COLUMNS
        ]
    )
    return (
        array_inputs.select(
            "site_id", F.col("ag_level_2").alias("inverter"), F.col("ag_level_1").alias("mppt"), F.inline(entries)
        )
        .where(F.col("channel").isNotNull())
        .select("site_id", "inverter", "mppt", "curve", "sheet", "channel")
    )


def input_keys(array_inputs: DataFrame) -> DataFrame:
    """Inputs keyed as in the readings, with the mapping columns the later steps need."""
    return array_inputs.select(
        "site_id",
        F.col("ag_level_2").alias("inverter"),
        F.col("ag_level_1").alias("mppt"),
        "input_name",
        "surface_tilt",
        "surface_azimuth",
        "power_column",
        "irradiance_column",
        "temperature_column",
        "modtemperature_column",
        "windspeed_column",
    )


def plant_logs_power(array_inputs: DataFrame) -> DataFrame:
    """Per plant: true if any input maps a measured power channel."""
    return array_inputs.groupBy("site_id").agg(F.bool_or(F.col("power_column").isNotNull()).alias("logs_power"))
