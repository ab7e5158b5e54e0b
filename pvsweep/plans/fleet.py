"""The cleaning job's stages for one fleet, built once and shared by every report.

Stages are memoised per :class:`Fleet`. Those that several steps read are written once as
Parquet to a folder of this run and read back. This bounds the plan each later stage compiles,
lets a lost executor read storage instead of recomputing from the raw upload, and keeps every
result to the plants of the upload it was made from. Small tables that large ones are joined with are
stored too: Spark then knows their size and need not shuffle the large side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvsweep.operators import INPUT_KEY
from pvsweep.operators.config import input_keys, plant_logs_power, site_config
from pvsweep.operators.grid import step_grid
from pvsweep.operators.irradiance import day_hours, daytime_times, enrich_weather, mark_daytime, parse_tmy_files, within_hours
from pvsweep.operators.masks import input_limits, mask_current_and_voltage, mask_irradiance
from pvsweep.operators.repair import derive_power, readings_on_grid, repaired_without_power
from pvsweep.operators.ridge import impute
from pvsweep.operators.shared_series import PLANE, SENSORS, copy_to_inputs, first_alike, only_first
from pvsweep.operators.timeaxis import drop_stray, reading_spans, snapped_readings
from pvsweep.operators.weather import fill_forward_backward, resample_mean
from pvsweep.operators.zones import plant_zones
from pvsweep.sources.storage import stage
from pvsweep.sources.tables import FleetTables
from pvsweep.sources.weather_sheets import ingest_weather_sheets, parse_timestamps, quarantine_bad_weather_rows

KEY_TS = INPUT_KEY + ["ts"]
READING_COLUMNS = KEY_TS + ["i", "v", "p"]
WEATHER_COLUMNS = KEY_TS + ["g", "t_amb", "t_mod", "wind"]


class Fleet:
    """All stages of the cleaning job over the fleet stored in ``data_dir``.

    ``nights`` says that the job reads nights too: then they are stored with the days, instead of days alone.
    """

    def __init__(self, spark: SparkSession, data_dir: str, nights: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.nights = nights
        self.tables = FleetTables.read(spark, data_dir)

    # Metadata -------------------------------------------------------------------------
    @cached_property
    def sites(self) -> DataFrame:
        return site_config(self.tables.plants)

    @cached_property
    def inputs(self) -> DataFrame:
        return input_keys(self.tables.array_inputs)

    @cached_property
    def zones(self) -> DataFrame:
        return stage(plant_zones(self.sites, self.tables.zone_polygons), "plant_zones")

    @cached_property
    def limits(self) -> DataFrame:
        return input_limits(self.tables.array_inputs)

    @cached_property
    def readings(self) -> DataFrame:
        """Inverter readings with NaN as null."""
        return self.tables.readings()

    @cached_property
    def snapped(self) -> DataFrame:
        """Non-stray readings with snapped ``ts`` and the plant step."""
        return snapped_readings(drop_stray(self.readings), self.sites)

    # Inverter side --------------------------------------------------------------------
    def repaired_plan(self) -> DataFrame:
        base = repaired_without_power(self.readings, self.sites, self.inputs)
        return derive_power(base, plant_logs_power(self.tables.array_inputs)).select(*READING_COLUMNS)

    @cached_property
    def repaired(self) -> DataFrame:
        """Repaired readings, stored."""
        return stage(self.repaired_plan(), "repaired_readings")

    @cached_property
    def marked(self) -> DataFrame:
        """Repaired readings with ``daytime``, stored: for jobs that need to tell day from night."""
        steps = mark_daytime(self.times, self.sites, self.inputs, self.zones)
        return stage(self._repaired_at(steps, self.snapped).select(*READING_COLUMNS, "daytime"), "marked_readings")

    def _repaired_at(self, steps: DataFrame, snapped: DataFrame) -> DataFrame:
        """Repaired readings at ``steps`` of the plants, which are told apart before they are copied to the inputs."""
        rows = readings_on_grid(steps.join(self.inputs.select(*INPUT_KEY), "site_id"), snapped)
        return derive_power(rows, plant_logs_power(self.tables.array_inputs))

    @cached_property
    def times(self) -> DataFrame:
        """Every step ``(site_id, ts)`` of the repaired grid once, made from the plants' spans."""
        return self._steps(reading_spans(self.readings, self.sites), "inv_step_min")

    def _steps(self, spans: DataFrame, step: str) -> DataFrame:
        plants = self.inputs.select("site_id").distinct()  # a plant without inputs has no grid
        return step_grid(spans.join(plants, "site_id", "left_semi"), ["site_id"], "start", "end", step).select("site_id", "ts")

    @cached_property
    def daytime(self) -> DataFrame:
        """Daytime ``(site_id, ts)`` of the repaired grid, stored."""
        return stage(daytime_times(self.times, self.sites, self.inputs, self.zones), "daytime")

    @cached_property
    def day_hours(self) -> DataFrame:
        """Per plant the hours that hold the daytime of all its days, stored."""
        return stage(day_hours(self.daytime, self.sites), "day_hours")

    @cached_property
    def day_rows(self) -> DataFrame:
        """Repaired readings at daytime, stored."""
        if self.nights:
            return self.marked.where("daytime").select(*READING_COLUMNS)
        # Most night readings are left out before the shuffle, and the join with the daytime steps leaves out the rest.
        snapped = snapped_readings(drop_stray(within_hours(self.readings, self.day_hours)), self.sites)
        return stage(self._repaired_at(self.daytime, snapped).select(*READING_COLUMNS), "day_readings")

    @property
    def masked(self) -> DataFrame:
        """Daytime readings after the current and voltage masks."""
        return mask_current_and_voltage(self.day_rows, self.limits)

    # Weather side ---------------------------------------------------------------------
    @cached_property
    def weather_rows(self) -> DataFrame:
        """Weather sheet data rows with their parsed local time (stored: parsed once)."""
        return stage(parse_timestamps(self.tables.weather_log, self.sites), "weather_rows")

    @cached_property
    def same_sensors(self) -> DataFrame:
        """Every input with the first input of its plant that reads the same weather sensors."""
        return stage(first_alike(self.inputs, SENSORS), "same_sensors")

    @cached_property
    def same_weather(self) -> DataFrame:
        """Every input with the first input of its plant that has the same sensors and the same plane irradiance.

        The plane makes a difference only where the plant measures horizontal irradiance.
        """
        horizontal = self.sites.select("site_id", (F.col("irradiance_type") == "GHI").alias("_turned"))
        planes = self.inputs.join(horizontal, "site_id", "left").withColumns({c: F.when(F.col("_turned"), F.col(c)) for c in PLANE})
        return stage(first_alike(planes, SENSORS + PLANE), "same_weather")

    @cached_property
    def sensor_weather(self) -> DataFrame:
        """Ingested weather (unfilled) once per set of sensors, stored."""
        inputs = only_first(self.inputs, self.same_sensors)
        return stage(ingest_weather_sheets(self.weather_rows, inputs).select(*WEATHER_COLUMNS), "weather")

    @cached_property
    def sensor_weather_filled(self) -> DataFrame:
        """Gap-filled weather once per set of sensors, stored."""
        return stage(fill_forward_backward(self.sensor_weather), "weather_filled")

    @cached_property
    def weather(self) -> DataFrame:
        """Ingested weather per input (unfilled)."""
        return copy_to_inputs(self.sensor_weather, self.same_sensors)

    @cached_property
    def weather_times(self) -> DataFrame:
        """Every step ``(site_id, ts)`` of the weather grid once."""
        spans = self.sensor_weather.groupBy("site_id").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
        return self._steps(spans.join(self.sites.select("site_id", "met_step_min"), "site_id"), "met_step_min")

    @cached_property
    def quarantine(self) -> DataFrame:
        """Unusable weather rows with their reason, written to their own table."""
        return stage(quarantine_bad_weather_rows(self.weather_rows), "weather_quarantine")

    @cached_property
    def weather_filled(self) -> DataFrame:
        """Gap-filled weather per input."""
        return copy_to_inputs(self.sensor_weather_filled, self.same_sensors)

    @cached_property
    def weather_masked(self) -> DataFrame:
        return mask_irradiance(self.weather_filled)

    @cached_property
    def tmy(self) -> DataFrame:
        return parse_tmy_files(self.tables.tmy_lines)

    @cached_property
    def plane_weather(self) -> DataFrame:
        """Plane irradiance, ambient and module temperature per filled weather row, once per sensors and plane (stored)."""
        carriers = only_first(self.same_sensors, self.same_weather)
        filled = copy_to_inputs(self.sensor_weather_filled, carriers)
        return stage(enrich_weather(filled, self.sites, self.inputs, self.zones, self.tmy), "weather_enriched")

    @cached_property
    def enriched(self) -> DataFrame:
        """Plane irradiance, ambient and module temperature per input and filled weather row."""
        return copy_to_inputs(self.plane_weather, self.same_weather)

    @cached_property
    def ambient(self) -> DataFrame:
        return self.enriched.select(*KEY_TS, "t_amb")

    @cached_property
    def operational(self) -> DataFrame:
        return self.enriched.select(*KEY_TS, "g")

    @cached_property
    def module_temp(self) -> DataFrame:
        return self.enriched.select(*KEY_TS, "t_mod")

    # Imputation -----------------------------------------------------------------------
    def aligned_plan(self) -> DataFrame:
        hours = None if self.nights else self.day_hours
        return align_weather(self.masked, self.plane_weather, self.same_weather, self.sites, hours=hours)

    @cached_property
    def aligned(self) -> DataFrame:
        """Masked daytime readings with plane irradiance and module temperature on the inverter grid."""
        return stage(self.aligned_plan(), "model_inputs")

    def cleaned_plan(self) -> DataFrame:
        return impute(self.masked, self.aligned)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Imputed daytime readings (stored: the report and the outputs read them)."""
        return stage(self.cleaned_plan(), "cleaned_readings")


def align_weather(
    masked: DataFrame, weather: DataFrame, alike: DataFrame, sites: DataFrame, keep: Sequence[str] = (), hours: DataFrame | None = None
) -> DataFrame:
    """Attach ``g`` and ``t_mod`` of ``weather``, resampled to the inverter step and gap-filled.

    Columns ``keep`` of ``masked`` stay with their rows. ``hours`` are the plants' hours of daytime, if all rows of
    ``masked`` lie within them: then the filled weather of other hours is not looked through.

    ``alike`` says whose weather each input has. A left join on input and time: readings are never
    dropped, and repeated only for an input that is listed repeatedly. The readings look up the series
    that they share, which is never copied to every input.
    """
    binned = resample_mean(weather.select(*KEY_TS, "g", "t_mod"), sites, ["g", "t_mod"])
    series = fill_forward_backward(binned, ["g", "t_mod"], once=True)
    series = series if hours is None else within_hours(series, hours)
    series = series.withColumnsRenamed({"inverter": "first_inverter", "mppt": "first_mppt"})
    listed = F.row_number().over(Window.partitionBy(*INPUT_KEY).orderBy("first_inverter", "first_mppt"))
    d = masked.select(*KEY_TS, "i", "v", "p", *keep).join(alike.withColumn("_listed", listed), INPUT_KEY, "left")
    d = d.join(series.withColumn("_found", F.lit(True)), ["site_id", "first_inverter", "first_mppt", "ts"], "left")
    return d.where(F.col("_found") | (F.coalesce("_listed", F.lit(1)) == 1)).select(*KEY_TS, "i", "v", "p", "g", "t_mod", *keep)


def weather_daytime(fleet: Fleet) -> DataFrame:
    """Daytime ``(site_id, ts)`` of the weather grid, by the same clear-sky rule as the readings."""
    return daytime_times(fleet.weather_times, fleet.sites, fleet.inputs, fleet.zones)


__all__ = ["Fleet", "align_weather", "weather_daytime"]
