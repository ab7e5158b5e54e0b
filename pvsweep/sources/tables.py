"""Lazy readers for the fleet's raw tables.

A fleet directory holds one Parquet dataset per table. Nothing is read until an action
runs, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("plants", "array_inputs", "inverter_readings", "weather_log", "tmy_lines", "zone_polygons")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def null_nan(c: str):
    """NaN becomes null: the data model has a single notion of missing."""
    col = F.col(c)
    return F.when(~F.isnan(col), col).alias(c)


@dataclass
class FleetTables:
    """The six raw tables of a fleet upload."""

    plants: DataFrame
    array_inputs: DataFrame
    inverter_readings: DataFrame
    weather_log: DataFrame
    tmy_lines: DataFrame
    zone_polygons: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "FleetTables":
        return cls(**{name: read_table(spark, data_dir, name) for name in TABLES})

    def readings(self) -> DataFrame:
        """Inverter readings with NaN measurements turned into null."""
        r = self.inverter_readings
        return r.select(
            "site_id", "inverter", "mppt", "row_seq", "ts", "received_at", null_nan("i"), null_nan("v"), null_nan("p")
        )
