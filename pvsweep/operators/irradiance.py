"""Solar enrichment of telemetry: sun position, clear-sky and plane-of-array irradiance,
GHI decomposition, module and ambient temperature, and the daylight filter.

Sun position depends only on the plant and the instant, so it is computed once per
``(site_id, ts)`` and only then joined to the plant's inputs. ``times`` holds each of a plant's
times once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.functions import solar, timecol
from pvsweep.operators import INPUT_KEY, first_by
from pvsweep.operators.grid import spread

NIGHT_THRESHOLD = 10.0
SECONDS_PER_DAY = 86_400
KEY_TS = INPUT_KEY + ["ts"]


def with_sun(times: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``ts_utc``, ``zenith``, ``apparent_zenith``, ``azimuth``, ``altitude`` to ``(site_id, ts, ...)`` rows."""
    d = times.join(sites.select("site_id", "latitude", "longitude", "altitude"), "site_id").join(zones, "site_id")
    d = d.withColumn("ts_utc", timecol.local_to_utc(F.col("ts"), F.col("zone")))
    d = solar.add_sun_position(d, timecol.epoch_seconds(F.col("ts_utc")), F.col("latitude"), F.col("longitude"), F.col("altitude"))
    return d.drop("latitude", "longitude", "zone", "elevation")


def solar_position(times: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Zenith, apparent zenith and azimuth per ``(site_id, ts)``."""
    return with_sun(times, sites, zones).select(
        "site_id", "ts", "zenith", "apparent_zenith", "azimuth"
    )


def _e0(ts_utc) -> F.Column:
    return solar.extraterrestrial_irradiance(F.dayofyear(F.to_date(ts_utc)))


def with_clearsky(sun: DataFrame) -> DataFrame:
    """Add simplified-Solis ``cs_ghi``, ``cs_dni``, ``cs_dhi`` to rows from :func:`with_sun`."""
    return solar.add_solis_clearsky(
        sun, F.col("apparent_zenith"), solar.pressure_from_altitude(F.col("altitude")), _e0(F.col("ts_utc"))
    )


def clearsky_horizontal(times: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Clear-sky GHI, DNI and DHI per ``(site_id, ts)``."""
    return with_clearsky(with_sun(times, sites, zones)).select(
        "site_id", "ts", "cs_ghi", "cs_dni", "cs_dhi"
    )


def _cs_poa(tilt: str = "surface_tilt", azimuth: str = "surface_azimuth") -> F.Column:
    return solar.isotropic_poa(
        F.col("cs_ghi"), F.col("cs_dni"), F.col("cs_dhi"), F.col("apparent_zenith"), F.col("azimuth"), F.col(tilt), F.col(azimuth)
    )


def clearsky_poa(times: DataFrame, sites: DataFrame, inputs: DataFrame, zones: DataFrame) -> DataFrame:
    """Clear-sky irradiance transposed onto the plane of every input of the plant, at every time."""
    cs = with_clearsky(with_sun(times, sites, zones))
    planes = inputs.select(*INPUT_KEY, "surface_tilt", "surface_azimuth")
    return cs.join(planes, "site_id").select(*KEY_TS, _cs_poa().alias("cs_g"))


def clearsky_plane(times: DataFrame, sites: DataFrame, zones: DataFrame, tilt: float, azimuth: float) -> DataFrame:
    """Clear-sky irradiance on one given plane per ``(site_id, ts)``, whatever planes the inputs have."""
    cs = with_clearsky(with_sun(times, sites, zones))
    plane = cs.withColumns({"surface_tilt": F.lit(float(tilt)), "surface_azimuth": F.lit(float(azimuth))})
    return plane.select("site_id", "ts", _cs_poa().alias("csky_gpoa"))


def mark_daytime(times: DataFrame, sites: DataFrame, inputs: DataFrame, zones: DataFrame, threshold: float = NIGHT_THRESHOLD) -> DataFrame:
    """``(site_id, ts, daytime)``: whether the largest clear-sky plane irradiance over the plant's inputs exceeds ``threshold``.

    Inputs sharing a plane give the same value, so the maximum is taken over each plant's
    distinct (tilt, azimuth) pairs.
    """
    cs = with_clearsky(with_sun(times, sites, zones))
    planes = inputs.select("site_id", "surface_tilt", "surface_azimuth").distinct()
    highest = cs.join(planes, "site_id").groupBy("site_id", "ts").agg(F.max(_cs_poa()).alias("cs_g_max"))
    return highest.select("site_id", "ts", F.coalesce(F.col("cs_g_max") > threshold, F.lit(False)).alias("daytime"))


def daytime_times(times: DataFrame, sites: DataFrame, inputs: DataFrame, zones: DataFrame, threshold: float = NIGHT_THRESHOLD) -> DataFrame:
    """The daytime ``(site_id, ts)`` among ``times``, by :func:`mark_daytime`."""
    return mark_daytime(times, sites, inputs, zones, threshold).where("daytime").select("site_id", "ts")


def day_hours(daytime: DataFrame, sites: DataFrame) -> DataFrame:
    """Per plant the hours of the day that hold its daytime ``(site_id, ts)``: they begin at ``from_s`` and last ``for_s`` seconds.

    They are a logging step longer at both ends, for readings that are not snapped yet.
    """
    second, step = F.pmod(F.unix_timestamp("ts"), F.lit(SECONDS_PER_DAY)), F.col("inv_step_min") * 60
    ends = daytime.groupBy("site_id").agg(F.min(second).alias("first"), F.max(second).alias("last"))
    return ends.join(sites.select("site_id", "inv_step_min"), "site_id").select(
        "site_id", (F.col("first") - step).alias("from_s"), (F.col("last") - F.col("first") + 2 * step).alias("for_s")
    )


def within_hours(rows: DataFrame, hours: DataFrame) -> DataFrame:
    """Rows within the :func:`day_hours` of their plant: all of its daytime, and some of its night."""
    since = F.pmod(F.unix_timestamp("ts") - F.col("from_s"), F.lit(SECONDS_PER_DAY))
    return rows.join(hours, "site_id").where(since <= F.col("for_s")).select(*rows.columns)


def drop_night(rows: DataFrame, daytime: DataFrame) -> DataFrame:
    """Rows at daytime ``(site_id, ts)`` only, for all inputs, unchanged (a semi join)."""
    return rows.join(daytime, ["site_id", "ts"], "left_semi").select(*rows.columns)


def first_inputs(inputs: DataFrame) -> DataFrame:
    """Per plant its input with the smallest (inverter, mppt)."""
    k = inputs.groupBy("site_id").agg(F.min(F.struct("inverter", "mppt")).alias("k"))
    return k.select("site_id", F.col("k.inverter").alias("inverter"), F.col("k.mppt").alias("mppt"))


def decompose_ghi(filled_weather: DataFrame, sites: DataFrame, inputs: DataFrame, zones: DataFrame) -> DataFrame:
    """Erbs split of measured GHI at GHI plants; the plant's GHI is that of its first input.

    ``filled_weather`` needs rows of that input only. It has one at every weather time, so it is
    chosen from the input table and the weather rows are filtered by a join to it.
    """
    ghi_sites = sites.where(F.col("irradiance_type") == "GHI").select("site_id")
    w = filled_weather.join(ghi_sites, "site_id", "left_semi")
    ghi = w.join(first_inputs(inputs), INPUT_KEY).select("site_id", "ts", F.col("g").alias("ghi"))
    s = solar.add_erbs(with_sun(ghi, sites, zones), F.col("ghi"), F.col("zenith"), _e0(F.col("ts_utc")))
    return s.select("site_id", "ts", "ghi", "dni", "dhi", "apparent_zenith", "azimuth")


def parse_tmy_files(tmy_lines: DataFrame) -> DataFrame:
    """Hourly air temperature from raw TMY text: data lines after the ``time(UTC)`` header.

    Repeated (month, day, hour) in one file keep the lowest line number.
    """
    header = tmy_lines.where(F.col("line").startswith("time(UTC)")).groupBy("site_id").agg(F.min("line_no").alias("header_no"))
    fields = F.split(F.col("line"), ",")
    stamp = F.trim(fields.getItem(0))
    d = tmy_lines.join(header, "site_id").where(
        (F.col("line_no") > F.col("header_no")) & stamp.rlike(r"^[0-9]{8}:[0-9]{4}$")
    )
    d = d.select(
        "site_id",
        "line_no",
        F.substring(stamp, 5, 2).cast("int").alias("month"),
        F.substring(stamp, 7, 2).cast("int").alias("day"),
        F.substring(stamp, 10, 2).cast("int").alias("hour"),
        F.substring(stamp, 1, 4).cast("int").alias("source_year"),
        F.trim(F.try_element_at(fields, F.lit(2))).alias("t2m_text"),
    )
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    d = d.withColumn("t2m", F.when(F.col("t2m_text").rlike(number), F.col("t2m_text").cast("double")))
    first = first_by(d, ["site_id", "month", "day", "hour"], "line_no", ["source_year", "t2m"])
    return first.select("site_id", "month", "day", "hour", "source_year", "t2m")


def _tmy_at(rows: DataFrame, zones: DataFrame, tmy: DataFrame) -> DataFrame:
    """``t2m`` of the TMY hour of every ``(site_id, ts)`` in ``rows``, looked up once for all inputs of a plant."""
    utc = F.col("_utc")
    leap = (F.month(utc) == 2) & (F.dayofmonth(utc) == 29)
    times = spread(rows.select("site_id", "ts"), ["site_id", "ts"]).distinct().join(zones, "site_id")
    hours = times.withColumn("_utc", timecol.local_to_utc(F.col("ts"), F.col("zone"))).select(
        "site_id",
        "ts",
        F.month(utc).alias("month"),
        F.when(leap, F.lit(28)).otherwise(F.dayofmonth(utc)).alias("day"),
        F.when(leap, F.lit(23)).otherwise(F.hour(utc)).alias("hour"),
    )
    return hours.join(tmy.select("site_id", "month", "day", "hour", "t2m"), ["site_id", "month", "day", "hour"]).select("site_id", "ts", "t2m")


def enrich_weather(
    filled_weather: DataFrame, sites: DataFrame, inputs: DataFrame, zones: DataFrame, tmy: DataFrame
) -> DataFrame:
    """Plane irradiance ``g``, ambient ``t_amb`` and module ``t_mod`` per filled weather row, in one pass.

    ``g`` is transposed from GHI at GHI plants and passed through at POA plants. ``t_amb`` is the
    filled sensor value where mapped, else the TMY hour's ``T2m``; 29 February uses 28 February
    23:00. ``t_mod`` is measured where mapped, else ``g·exp(−3.56) + t_amb``.
    """
    parts = decompose_ghi(filled_weather, sites, inputs, zones)
    unmeasured = filled_weather.join(inputs.where("temperature_column is null").select("site_id").distinct(), "site_id", "left_semi")
    kinds = sites.select("site_id", "irradiance_type")
    meta = inputs.select(*INPUT_KEY, "surface_tilt", "surface_azimuth", "temperature_column", "modtemperature_column")
    d = (
        filled_weather.select(*KEY_TS, F.col("g").alias("g_in"), F.col("t_amb").alias("t_amb_in"), F.col("t_mod").alias("t_mod_in"))
        .join(kinds, "site_id")
        .join(meta, INPUT_KEY, "left")
        .join(parts, ["site_id", "ts"], "left")
        .join(_tmy_at(unmeasured, zones, tmy), ["site_id", "ts"], "left")
    )
    poa = solar.isotropic_poa(
        F.col("ghi"), F.col("dni"), F.col("dhi"), F.col("apparent_zenith"), F.col("azimuth"), F.col("surface_tilt"), F.col("surface_azimuth")
    )
    d = d.withColumn("g", F.when(F.col("irradiance_type") == "GHI", poa).otherwise(F.col("g_in")))
    d = d.withColumn("t_amb", F.when(F.col("temperature_column").isNotNull(), F.col("t_amb_in")).otherwise(F.col("t2m")))
    t_mod = F.when(F.col("modtemperature_column").isNotNull(), F.col("t_mod_in")).otherwise(
        solar.sapm_module_temperature(F.col("g"), F.col("t_amb"))
    )
    return d.select(*KEY_TS, "g", "t_amb", t_mod.alias("t_mod"))
