"""Reports on how well plants perform: energy, performance ratios, conversion and operating status,
and checks of an upload's readiness and of its irradiance sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.functions.rounding import percent, round_half_even
from pvsweep.functions.strftime import strip_blanks
from pvsweep.operators import INPUT_KEY, first_by
from pvsweep.operators.config import array_config
from pvsweep.operators.grid import spread
from pvsweep.sources.storage import stage
from pvsweep.sources.weather_sheets import FIRST_DATA_ROW, parse_cell

KEY_TS = INPUT_KEY + ["ts"]
INVERTER_KEY = ["site_id", "inverter"]
HIGHEST_IRRADIANCE = 1200.0  # W/m²; readings above it say nothing about the expected energy
LARGEST_SPREAD_PCT = 3.0  # a day's median difference between sensors that is still normal


def energy_rows(cleaned: DataFrame, aligned: DataFrame | None, array_inputs: DataFrame, sites: DataFrame) -> DataFrame:
    """Cleaned readings with their energy, and delivered and expected energy where both are known (kWh).

    The irradiance ``g`` comes from ``aligned``, or is a column of ``cleaned`` if that is None.
    """
    capacity = array_inputs.select("site_id", F.col("ag_level_2").alias("inverter"), F.col("ag_level_1").alias("mppt"), "installed_capacity")
    d = (
        (cleaned.select(*KEY_TS, "p", "g") if aligned is None else cleaned.select(*KEY_TS, "p").join(aligned.select(*KEY_TS, "g"), KEY_TS, "left"))
        .join(capacity, INPUT_KEY, "left")
        .join(sites.select("site_id", (F.col("inv_step_min") / 60).alias("hours")), "site_id", "left")
    )
    energy = F.col("p") * F.col("hours") / 1000
    known = F.col("p").isNotNull() & F.col("installed_capacity").isNotNull() & F.col("g").between(0.0, HIGHEST_IRRADIANCE)
    return d.select(
        *KEY_TS,
        energy.alias("energy"),
        F.when(known, energy).alias("delivered"),
        F.when(known, F.col("installed_capacity") * F.col("g") / 1000 * F.col("hours")).alias("expected"),
    )


def performance_ratio() -> Column:
    """Delivered over expected energy of a group; null without expected energy."""
    return F.when(F.sum("expected") != 0, F.sum("delivered") / F.sum("expected"))


def daily_performance(energy: DataFrame, plants: DataFrame) -> DataFrame:
    """Energy, revenue, avoided CO2 and performance ratio per plant and local date."""
    days = energy.groupBy("site_id", F.to_date("ts").alias("date")).agg(
        F.sum("energy").alias("energy_kwh"), performance_ratio().alias("performance_ratio")
    )
    return days.join(plants.select("site_id", "electricity_price", "kg_co2_per_kwh"), "site_id", "left").select(
        "site_id",
        "date",
        "energy_kwh",
        (F.col("energy_kwh") * F.col("electricity_price")).alias("revenue"),
        (F.col("energy_kwh") * F.col("kg_co2_per_kwh")).alias("co2_avoided_kg"),
        "performance_ratio",
    )


def input_underperformance(energy: DataFrame) -> DataFrame:
    """Performance ratio of every input, relative to the median input of its plant."""
    ratios = stage(energy.groupBy(*INPUT_KEY).agg(performance_ratio().alias("performance_ratio")), "performance_ratios")
    medians = ratios.groupBy("site_id").agg(F.median("performance_ratio").alias("plant_median"))
    relative = F.when(F.col("plant_median") != 0, F.col("performance_ratio") / F.col("plant_median"))
    return ratios.join(medians, "site_id").select(*INPUT_KEY, "performance_ratio", "plant_median", relative.alias("relative"))


def first_ac_rows(ac_log: DataFrame, sites: DataFrame, by_step: bool = False) -> DataFrame:
    """The first-filed AC row per inverter and grid step, with its status in lower case without blanks.

    ``by_step`` deals the rows by plant and step, for reports that join them with a plant's steps.
    """
    rows = ac_log.join(sites.select("site_id", "inv_step_min"), "site_id").withColumns(
        {"ts": timecol.snap(F.col("ts"), F.col("inv_step_min")), "status": F.lower(strip_blanks(F.col("status")))}
    )
    rows = spread(rows, ["site_id", "ts"]) if by_step else rows
    return first_by(rows, [*INVERTER_KEY, "ts"], "row_seq", ["status", "ac_power"]).select(*INVERTER_KEY, "ts", "status", "ac_power")


def conversion_efficiency(masked: DataFrame, ac_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """AC over DC energy per inverter and local date, over the steps at which it ran and both are known."""
    dc = masked.groupBy(*INVERTER_KEY, "ts").agg(F.when(F.count_if(F.col("p").isNull()) == 0, F.sum("p")).alias("dc"))
    running = ac_rows.where((F.col("status") == "running") & F.col("ac_power").isNotNull() & ~F.isnan("ac_power"))
    days = (
        dc.where(F.col("dc").isNotNull())
        .join(running, [*INVERTER_KEY, "ts"])
        .groupBy(*INVERTER_KEY, F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n_steps"), F.sum("dc").alias("dc"), F.sum("ac_power").alias("ac"))
        .join(sites.select("site_id", (F.col("inv_step_min") / 60000).alias("kwh")), "site_id")
    )
    return days.select(
        *INVERTER_KEY,
        "date",
        "n_steps",
        (F.col("dc") * F.col("kwh")).alias("dc_kwh"),
        (F.col("ac") * F.col("kwh")).alias("ac_kwh"),
        F.when(F.col("dc") != 0, F.lit(100.0) * F.col("ac") / F.col("dc")).alias("efficiency_pct"),
    )


def availability_by_status(daytime: DataFrame, ac_rows: DataFrame, inputs: DataFrame) -> DataFrame:
    """Daytime steps that every inverter spent in each status; steps without a status are ``unlogged``.

    Unlogged steps are the plant's daytime steps less the logged ones, so the steps are never
    copied to every inverter. ``daytime`` holds distinct ``(site_id, ts)``.
    """
    steps = daytime.groupBy("site_id").agg(F.count(F.lit(1)).alias("steps"))
    inverters = inputs.select(*INVERTER_KEY).distinct().join(steps, "site_id")
    logged = (
        ac_rows.where(F.col("status").isNotNull())
        .join(daytime, ["site_id", "ts"], "left_semi")
        .groupBy(*INVERTER_KEY, "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*INVERTER_KEY)
        .agg(F.collect_list(F.struct("status", "n")).alias("statuses"), F.sum("n").alias("n_logged"))
    )
    rest = F.struct(F.lit("unlogged").alias("status"), (F.col("steps") - F.coalesce("n_logged", F.lit(0))).alias("n"))
    counted = inverters.join(logged, INVERTER_KEY, "left").select(
        *INVERTER_KEY, "steps", F.inline(F.concat(F.coalesce("statuses", F.array().cast("array<struct<status:string,n:bigint>>")), F.array(rest)))
    )
    # The log itself may say "unlogged"; such steps are added to the missing ones.
    total = counted.where("n > 0").groupBy(*INVERTER_KEY, "status", "steps").agg(F.sum("n").alias("n_steps"))
    return total.select(*INVERTER_KEY, "status", "n_steps", round_half_even(percent(F.col("n_steps"), F.col("steps"))).alias("share_pct"))


def upload_readiness(array_inputs: DataFrame, readings: DataFrame, plants: DataFrame, weather_log: DataFrame) -> DataFrame:
    """For every input listed or read: whether cleaning can give it values, and what it lacks."""
    rated = array_config(array_inputs).groupBy(*INPUT_KEY).agg(F.bool_or(F.col("i_max").isNotNull() & F.col("v_max").isNotNull()).alias("rated"))
    filled = (
        weather_log.where(F.col("row_seq") >= FIRST_DATA_ROW)
        .select("site_id", F.posexplode("cells").alias("at", "cell"))
        .where(parse_cell(F.col("cell")).isNotNull())
        .select("site_id", (F.col("at") + 1).alias("irradiance_column"))
        .distinct()
    )
    sensed = (
        array_inputs.join(filled, ["site_id", "irradiance_column"])
        .select("site_id", F.col("ag_level_2").alias("inverter"), F.col("ag_level_1").alias("mppt"), F.lit(True).alias("sensed"))
        .distinct()
    )
    known = plants.select("site_id", F.lit(True).alias("known")).distinct()
    counts = readings.groupBy(*INPUT_KEY).agg(F.count(F.lit(1)).alias("n"))
    d = rated.join(counts, INPUT_KEY, "full").join(sensed, INPUT_KEY, "left").join(known, "site_id", "left")
    no = F.lit(False)
    flags = d.select(
        *INPUT_KEY,
        F.coalesce("n", F.lit(0)).cast("long").alias("n_readings"),
        (F.col("rated").isNotNull() & F.coalesce("known", no)).alias("listed"),
        F.coalesce("rated", no).alias("rated"),
        F.coalesce("sensed", no).alias("has_irradiance"),
    )
    return flags.withColumn("ready", F.expr("listed AND rated AND has_irradiance AND n_readings > 0"))


def weather_sensor_agreement(sensors: DataFrame) -> DataFrame:
    """Difference between a plant's irradiance sensors per time, and whether it lasts over the day."""
    usable = sensors.where((F.col("g") > 200) & (F.col("g") < HIGHEST_IRRADIANCE))
    times = (
        usable.groupBy("site_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_sensors"),
            F.min("g").alias("g_min"),
            F.max("g").alias("g_max"),
            F.min_by("sensor", F.struct("g", "channel")).alias("low_sensor"),
        )
        .where("n_sensors > 1")
        .withColumn("spread_pct", F.lit(100.0) * (F.col("g_max") - F.col("g_min")) / F.col("g_max"))
    )
    day = Window.partitionBy("site_id", F.to_date("ts"))
    d = times.withColumn("day_spread_pct", F.median("spread_pct").over(day))
    return d.select(
        "site_id", "ts", "n_sensors", "g_min", "g_max", "spread_pct", "low_sensor", "day_spread_pct",
        (F.col("day_spread_pct") > LARGEST_SPREAD_PCT).alias("flagged"),
    )
