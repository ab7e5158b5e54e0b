"""Series that several inputs of a plant share.

Most inputs of a plant read the same weather sensors, and many lie in the same plane. Such a series
is worked out once, under the key of the first of its inputs, and copied to the others at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvsweep.operators import INPUT_KEY

SENSORS = ["irradiance_column", "temperature_column", "modtemperature_column", "windspeed_column"]
PLANE = ["surface_tilt", "surface_azimuth"]


def first_alike(inputs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every input with ``first_inverter, first_mppt``: the first input of its plant with the same ``columns``.

    Nulls are the same as each other. Inputs are ordered by inverter, then mppt.
    """
    first = F.min(F.struct("inverter", "mppt")).over(Window.partitionBy("site_id", *columns))
    return inputs.withColumn("_first", first).select(
        *INPUT_KEY, F.col("_first.inverter").alias("first_inverter"), F.col("_first.mppt").alias("first_mppt")
    )


def only_first(inputs: DataFrame, alike: DataFrame) -> DataFrame:
    """The rows of ``inputs`` whose key carries a series."""
    firsts = alike.where("inverter = first_inverter and mppt = first_mppt")
    return inputs.join(firsts, INPUT_KEY, "left_semi").select(*inputs.columns)


def copy_to_inputs(series: DataFrame, alike: DataFrame) -> DataFrame:
    """Every input's copy of the series that :func:`first_alike` assigns to it."""
    keyed = series.withColumnsRenamed({"inverter": "first_inverter", "mppt": "first_mppt"})
    return keyed.join(alike, ["site_id", "first_inverter", "first_mppt"]).select(*series.columns)
