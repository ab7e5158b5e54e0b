"""Named jobs over a fleet directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

They are the entry points a scheduler or notebook calls; each builds the stages it needs
from :class:`~pvsweep.plans.fleet.Fleet` and returns the lazily planned result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.operators import INPUT_KEY
from pvsweep.operators import config as cfg
from pvsweep.operators import distribution, downtime, history, holdout, irradiance, legacy_quality, masks, performance, quality, repair, restatements, ridge, timeaxis, trace, zones
from pvsweep.operators.interpolate import interpolate_to_grid as _interpolate
from pvsweep.operators.shared_series import copy_to_inputs
from pvsweep.operators.weather import resample_mean as _resample_mean
from pvsweep.plans.fleet import Fleet, weather_daytime
from pvsweep.plans.fleet import align_weather as _align_weather
from pvsweep.sources import weather_sheets
from pvsweep.sources.storage import stage, table_path
from pvsweep.sources.tables import read_table
from pvsweep.streaming.arrivals import arrival_stream, run_incremental, stage_new_arrivals
from pvsweep.streaming.hourly_quality import hourly_counts, hourly_view
from pvsweep.streaming.repair_stream import repaired_table, stream_repair

KEY_TS = INPUT_KEY + ["ts"]


# Metadata -------------------------------------------------------------------------------
def site_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).sites


def array_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return cfg.array_config(Fleet(spark, data_dir).tables.array_inputs)


def channel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cfg.channel_map(Fleet(spark, data_dir).tables.array_inputs)


def site_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Fleet(spark, data_dir).tables
    return zones.site_timezone(t.plants, t.zone_polygons)


# Time axis ------------------------------------------------------------------------------
def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return f.weather_rows.select("site_id", "row_seq", "ts")


def snap_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return timeaxis.snap_to_grid(f.tables.inverter_readings, f.sites)


def dedup_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    snapped = timeaxis.snapped_readings(f.tables.inverter_readings, f.sites)
    return timeaxis.dedup_timestamps(snapped)


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return timeaxis.complete_grid(f.snapped, f.inputs)


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return timeaxis.timestamp_audit(f.tables.inverter_readings, f.sites)


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeaxis.drop_repeated_rows(Fleet(spark, data_dir).tables.inverter_readings)


def infer_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeaxis.infer_step(Fleet(spark, data_dir).tables.inverter_readings)


def interpolate_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return _interpolate(f.readings, f.sites)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return timeaxis.outage_episodes(f.snapped, f.inputs)


def local_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return zones.local_to_utc(f.tables.inverter_readings, f.zones)


def utc_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return zones.utc_to_local(f.tables.inverter_readings, f.zones)


def shift_by_max_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return zones.shift_by_max_offset(f.tables.inverter_readings, f.zones)


# Inverter readings ----------------------------------------------------------------------
def repair_inverter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).repaired


def derive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    base = repair.repaired_without_power(f.readings, f.sites, f.inputs)
    return repair.derive_power(base, cfg.plant_logs_power(f.tables.array_inputs)).select(*KEY_TS, "p")


def reshape_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.reshape_to_long(Fleet(spark, data_dir).repaired)


def current_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return masks.current_flag(f.repaired, f.limits)


def voltage_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return masks.voltage_flag(f.repaired, f.limits)


def mask_current(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return masks.mask_current(f.repaired, f.limits)


def mask_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return masks.mask_voltage(masks.mask_current(f.repaired, f.limits), f.limits)


def mask_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return masks.mask_negative(Fleet(spark, data_dir).repaired)


def input_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.input_names(Fleet(spark, data_dir).tables.inverter_readings)


def data_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Fleet(spark, data_dir).tables
    return quality.data_points(t.inverter_readings, t.array_inputs)


def late_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return quality.late_arrival_stats(f.tables.inverter_readings, f.sites)


def clock_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return quality.clock_drift_report(f.tables.inverter_readings, f.sites)


# Weather --------------------------------------------------------------------------------
def ingest_weather_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    f.quarantine  # the quarantine table is written alongside the weather table
    return f.weather


def quarantine_bad_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).quarantine


def irradiance_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return weather_sheets.irradiance_sensors(f.weather_rows, f.inputs)


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).weather_filled


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return _resample_mean(f.weather, f.sites)


def irradiance_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return masks.irradiance_flag(Fleet(spark, data_dir).weather_filled)


def mask_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).weather_masked


def weather_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return quality.weather_missing(f.weather, f.inputs)


def weather_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.weather_density(Fleet(spark, data_dir).weather_filled)


def weather_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.weather_box_stats(Fleet(spark, data_dir).weather)


def approx_weather_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_weather_quartiles(Fleet(spark, data_dir).weather)


def parse_tmy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).tmy


def ambient_from_tmy(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).ambient


# Solar ----------------------------------------------------------------------------------
def solar_position(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return irradiance.solar_position(f.times, f.sites, f.zones)


def clearsky_horizontal(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return irradiance.clearsky_horizontal(f.times, f.sites, f.zones)


def clearsky_poa(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return irradiance.clearsky_poa(f.times, f.sites, f.inputs, f.zones)


def clearsky_given_plane(spark: SparkSession, data_dir: str, surface_tilt: float = 30.0, surface_azimuth: float = 180.0) -> DataFrame:
    f = Fleet(spark, data_dir)
    return irradiance.clearsky_plane(f.times, f.sites, f.zones, surface_tilt, surface_azimuth)


def decompose_ghi(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return irradiance.decompose_ghi(f.sensor_weather_filled, f.sites, f.inputs, f.zones).select("site_id", "ts", "ghi", "dni", "dhi")


def operational_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).operational


def module_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).module_temp


def drop_night(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).day_rows


# Imputation -----------------------------------------------------------------------------
def align_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).aligned_plan()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Fleet(spark, data_dir).aligned_plan().select(*KEY_TS, "v", "g", "t_mod")
    return ridge.standardize_features(stage(rows, "model_inputs"))


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridge.fit_ridge(Fleet(spark, data_dir).aligned_plan())  # read once, so not stored


def impute_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridge.impute_voltage(Fleet(spark, data_dir).aligned)


def impute_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridge.impute_current(Fleet(spark, data_dir).aligned)


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).cleaned


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against cleaned values for curves I, V (readings) and G (weather)."""
    f = Fleet(spark, data_dir, nights=True)
    raw = ["raw_i", "raw_v"]  # stay with their rows through the cleaning, so the two are never joined again
    masked = masks.mask_current_and_voltage(f.day_rows.withColumns({"raw_i": F.col("i"), "raw_v": F.col("v")}), f.limits, raw)
    aligned = stage(_align_weather(masked, f.plane_weather, f.same_weather, f.sites, raw), "model_inputs")
    day = ridge.impute(masked, aligned, raw).select(*KEY_TS, *raw, "i", "v")
    none = F.lit(None).cast("double")
    night = f.marked.where("not daytime").select(*KEY_TS, F.col("i").alias("raw_i"), F.col("v").alias("raw_v"), none.alias("i"), none.alias("v"))
    rv = day.unionByName(night).select(
        *KEY_TS,
        F.inline(
            F.array(
                F.struct(F.lit("I").alias("curve"), F.col("raw_i").alias("raw"), F.col("i").alias("clean")),
                F.struct(F.lit("V").alias("curve"), F.col("raw_v").alias("raw"), F.col("v").alias("clean")),
            )
        ),
    )
    # Inputs that share their sensors share the comparison too.
    g = (
        f.sensor_weather.select(*KEY_TS, F.col("g").alias("raw"))
        .join(masks.mask_irradiance(f.sensor_weather_filled).select(*KEY_TS, F.col("g").alias("masked_g")), KEY_TS, "left")
        .join(weather_daytime(f).withColumn("_day", F.lit(True)), ["site_id", "ts"], "left")
        .select(*KEY_TS, F.lit("G").alias("curve"), "raw", F.when(F.col("_day"), F.col("masked_g")).alias("clean"))
    )
    return rv.unionByName(copy_to_inputs(g, f.same_sensors))


# Quality reports ------------------------------------------------------------------------
def missing_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return quality.missing_pct(f.day_rows, f.cleaned)


def outlier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return quality.outlier_rate(f.day_rows, f.masked)


def input_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.input_availability(Fleet(spark, data_dir).day_rows)


def worst_inputs_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.worst_inputs(quality.input_availability(Fleet(spark, data_dir).day_rows), 3)


def fleet_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fleet_daily_availability(Fleet(spark, data_dir).day_rows)


def _summary(f: Fleet) -> DataFrame:
    t = f.tables
    return quality.quality_summary(
        quality.data_points(t.inverter_readings, t.array_inputs),
        quality.missing_pct(f.day_rows, f.cleaned),
        quality.outlier_rate(f.day_rows, f.masked),
        f.sites,
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(Fleet(spark, data_dir))


def quality_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_grade(_summary(Fleet(spark, data_dir)))


def legacy_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    t = f.tables
    missing = stage(quality.missing_cells(f.day_rows, "missing_before"), "missing_before")
    return legacy_quality.legacy_quality(
        quality.data_points(t.inverter_readings, t.array_inputs),
        missing,
        quality.outlier_rate(f.day_rows, f.masked),
        legacy_quality.missing_after(f.day_rows, f.aligned, missing),
        f.weather,
        f.sites,
    )


def imputation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stage(holdout.hide_readings(Fleet(spark, data_dir).aligned), "hidden_readings")
    return holdout.imputation_errors(rows)


# Performance ----------------------------------------------------------------------------
def _energy(f: Fleet) -> DataFrame:
    """Energy of the cleaned readings, whose irradiance stays with them through the imputation."""
    return performance.energy_rows(ridge.impute(f.aligned, f.aligned, ["g"]), None, f.tables.array_inputs, f.sites)


def _ac_rows(f: Fleet, by_step: bool = False) -> DataFrame:
    return performance.first_ac_rows(read_table(f.spark, f.data_dir, "inverter_ac_log"), f.sites, by_step)


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return performance.daily_performance(_energy(f), f.tables.plants)


def input_underperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.input_underperformance(_energy(Fleet(spark, data_dir)))


def conversion_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return performance.conversion_efficiency(f.masked, _ac_rows(f), f.sites)


def availability_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return performance.availability_by_status(f.daytime, _ac_rows(f, by_step=True), f.inputs)


def upload_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Fleet(spark, data_dir).tables
    return performance.upload_readiness(t.array_inputs, t.inverter_readings, t.plants, t.weather_log)


def weather_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return performance.weather_sensor_agreement(weather_sheets.irradiance_sensors(f.weather_rows, f.inputs))


def downtime_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    expected = stage(downtime.expected_power(f.aligned_plan(), f.tables.array_inputs), "expected_power")
    return downtime.downtime_cost(_ac_rows(f), expected, f.sites, f.tables.plants)


def energy_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what every input's days add to its model, and compare each day with the days before it.

    The table of days lasts from call to call.
    """
    f = Fleet(spark, data_dir)
    table = history.day_table(spark, table_path(spark, "day_moments", data_dir))
    history.add_days(table, history.day_moments(f.aligned_plan()))
    return history.energy_against_history(table.read(), f.sites)


def energy_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add what the newly arrived days changed to the history of daily energies, and return the history.

    The history lasts from call to call.
    """
    f = Fleet(spark, data_dir)
    table = restatements.history_table(spark, table_path(spark, "energy_history", data_dir))
    power = restatements.usable_power(f.snapped, f.limits, cfg.plant_logs_power(f.tables.array_inputs))
    days = f.readings.groupBy(restatements.arrival_day().alias("day")).count().collect()  # one row per day
    restatements.add_arrivals(table, restatements.energy_history(power, f.sites), {r["day"]: r["count"] for r in days})
    return restatements.with_previous(table.read().drop("age"))


def trace_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Fleet(spark, data_dir)
    return trace.trace_readings(f.readings, f.sites, f.limits, f.daytime)


# Streams --------------------------------------------------------------------------------
def _arrivals(f: Fleet) -> DataFrame:
    """A stream over the fleet's readings as they arrived; readings that are new since the last call come last."""
    path = table_path(f.spark, "arrivals", f.data_dir)
    stage_new_arrivals(f.tables.inverter_readings, path)
    return arrival_stream(f.spark, path)


def stream_repair_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the de-duplicated table up to date with all readings that have arrived, and return it.

    The table and the stream's checkpoint last: a call after a stop, or after new readings came,
    goes on where the last one ended.
    """
    f = Fleet(spark, data_dir)
    path = table_path(spark, "stream_repair", data_dir)
    table = repaired_table(spark, f"{path}/table")
    stream_repair(_arrivals(f), f.sites, table, f"{path}/checkpoint")
    return table.read()


def hourly_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the hourly counts up to date with all readings that have arrived, and return them.

    Goes on from its own checkpoint, as :func:`stream_repair_readings` does.
    """
    path = table_path(spark, "hourly_quality", data_dir)
    run_incremental(_arrivals(Fleet(spark, data_dir)), hourly_counts, f"{path}/table", f"{path}/checkpoint")
    return hourly_view(spark, f"{path}/table")
