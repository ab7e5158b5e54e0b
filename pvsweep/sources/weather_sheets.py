"""Raw weather-logger sheets: timestamp parsing, quarantine of unusable rows and routing of
sensor channels to inputs.

A sheet arrives as rows ``(site_id, row_seq, ts_text, cells)``: row 0 holds sensor names,
row 1 channel labels, data rows follow with channel k at position k of ``cells``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.functions.strftime import compiled_pattern, parse_timestamp_text, strip_blanks
from pvsweep.operators import INPUT_KEY
from pvsweep.operators.grid import step_grid

# A cell counts as a number when, trimmed, it is a plain decimal such as -1.5, 20 or .5.
DECIMAL_CELL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FIRST_DATA_ROW = 2


def parse_cell(cell) -> F.Column:
    t = strip_blanks(cell)
    return F.when(t.rlike(DECIMAL_CELL), t.cast("double"))


def site_patterns(sites: DataFrame) -> DataFrame:
    """Compiled weather-timestamp pattern and weather step per plant (one small row per plant)."""
    return sites.select(
        "site_id",
        compiled_pattern(F.col("date_format_meteo")).alias("pattern"),
        "met_step_min",
    )


def parse_timestamps(weather_log: DataFrame, sites: DataFrame) -> DataFrame:
    """Data rows with ``ts`` parsed from ``ts_text`` by the plant's weather pattern (null if it does not match)."""
    rows = weather_log.where(F.col("row_seq") >= FIRST_DATA_ROW).join(site_patterns(sites), "site_id")
    parsed = parse_timestamp_text(rows, "ts_text", "pattern", "ts")
    return parsed.select("site_id", "row_seq", "ts_text", "cells", "met_step_min", "ts")


def classify_rows(parsed: DataFrame) -> DataFrame:
    """First reason each data row is unusable: bad_time, stray_time, duplicate_time or bad_cell (null if usable)."""
    snapped = parsed.withColumn(
        "ts_snapped", F.when(F.col("ts").isNotNull(), timecol.snap(F.col("ts"), F.col("met_step_min")))
    )
    valid = snapped.where(F.col("ts").isNotNull() & (F.col("ts") >= timecol.stray_before()))
    first_per_time = valid.groupBy("site_id", "ts_snapped").agg(F.min("row_seq").alias("first_row"))
    d = snapped.join(first_per_time, ["site_id", "ts_snapped"], "left")
    any_bad = F.exists(F.col("cells"), lambda c: ~F.coalesce(strip_blanks(c).rlike(DECIMAL_CELL), F.lit(False)))
    reason = (
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("ts") < timecol.stray_before(), F.lit("stray_time"))
        .when(F.col("row_seq") > F.col("first_row"), F.lit("duplicate_time"))
        .when(F.coalesce(any_bad, F.lit(False)), F.lit("bad_cell"))
    )
    return d.withColumn("reason", reason)


def quarantine_bad_weather_rows(parsed: DataFrame) -> DataFrame:
    """Data rows (from :func:`parse_timestamps`) that cannot be used, with the first reason."""
    c = classify_rows(parsed)
    return c.where(F.col("reason").isNotNull()).select("site_id", "row_seq", "reason")


def kept_weather_rows(parsed: DataFrame) -> DataFrame:
    """Per plant and snapped weather time the first-filed row, with its cells parsed to numbers."""
    p = parsed.where(F.col("ts").isNotNull() & (F.col("ts") >= timecol.stray_before()))
    p = p.withColumn("ts", timecol.snap(F.col("ts"), F.col("met_step_min")))
    # The row carries an array, so the first-filed row is picked by a window rather than an aggregate.
    w = Window.partitionBy("site_id", "ts").orderBy("row_seq")
    first = p.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
    return first.select("site_id", "ts", "met_step_min", F.transform("cells", parse_cell).alias("values"))


def weather_spans(kept: DataFrame) -> DataFrame:
    return kept.groupBy("site_id").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.first("met_step_min").alias("met_step_min")
    )


def _channel(values, idx):
    return F.when(idx.isNotNull() & (idx >= 1), F.try_element_at(values, idx.cast("int")))


def ingest_weather_sheets(parsed: DataFrame, inputs: DataFrame) -> DataFrame:
    """Typed weather per input and weather grid step: g, t_amb, t_mod and wind, unfilled.

    ``parsed`` holds the sheet rows with their parsed times (:func:`parse_timestamps`).
    """
    kept = kept_weather_rows(parsed)
    mapping = inputs.select(
        *INPUT_KEY, "irradiance_column", "temperature_column", "modtemperature_column", "windspeed_column"
    )
    grid = step_grid(weather_spans(kept), ["site_id"], "start", "end", "met_step_min", fan_out=mapping, fan_keys=["site_id"])
    d = grid.join(kept.select("site_id", "ts", "values"), ["site_id", "ts"], "left")
    return d.select(
        *INPUT_KEY,
        "ts",
        _channel(F.col("values"), F.col("irradiance_column")).alias("g"),
        _channel(F.col("values"), F.col("temperature_column")).alias("t_amb"),
        _channel(F.col("values"), F.col("modtemperature_column")).alias("t_mod"),
        _channel(F.col("values"), F.col("windspeed_column")).alias("wind"),
    )


def irradiance_sensors(parsed: DataFrame, inputs: DataFrame) -> DataFrame:
    """Each plant's distinct irradiance channels once, numbered Irr1..IrrN by channel, with their readings."""
    channels = inputs.select("site_id", F.col("irradiance_column").cast("int").alias("channel")).where(
        F.col("channel").isNotNull()
    ).distinct()
    channels = channels.withColumn(
        "sensor", F.concat(F.lit("Irr"), F.dense_rank().over(Window.partitionBy("site_id").orderBy("channel")).cast("string"))
    )
    kept = kept_weather_rows(parsed)
    grid = step_grid(weather_spans(kept), ["site_id"], "start", "end", "met_step_min", fan_out=channels, fan_keys=["site_id"])
    d = grid.join(kept.select("site_id", "ts", "values"), ["site_id", "ts"], "left")
    return d.select("site_id", "sensor", "channel", "ts", _channel(F.col("values"), F.col("channel")).alias("g"))
