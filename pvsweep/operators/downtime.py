"""Energy and revenue lost while inverters were faulty, under maintenance or derated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.operators.performance import HIGHEST_IRRADIANCE, INVERTER_KEY
from pvsweep.operators.scan import day_chunk, previous_row, running_max_before

DOWN = ("fault", "maintenance", "derated")
KEY_TS = INVERTER_KEY + ["ts"]


def expected_power(aligned: DataFrame, array_inputs: DataFrame) -> DataFrame:
    """``expected`` (kW) per inverter and step: installed capacity times irradiance over its inputs.

    Null if the capacity or a plausible irradiance of one of its inputs is unknown.
    """
    capacity = array_inputs.select("site_id", F.col("ag_level_2").alias("inverter"), F.col("ag_level_1").alias("mppt"), "installed_capacity")
    power = F.when(F.col("g").between(0.0, HIGHEST_IRRADIANCE), F.col("installed_capacity") * F.col("g") / 1000)
    rows = aligned.join(capacity, [*INVERTER_KEY, "mppt"], "left").select(*KEY_TS, power.alias("power"))
    return rows.groupBy(*KEY_TS).agg(F.when(F.count("power") == F.count(F.lit(1)), F.sum("power")).alias("expected"))


def downtime_cost(ac_rows: DataFrame, expected: DataFrame, sites: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per episode: a run of daytime steps of an inverter with the same status of :data:`DOWN`.

    ``expected`` has a row for every inverter and daytime step, so the night drops out, and steps
    without a logged status are skipped; neither ends an episode. An inverter's yield is its output per
    expected power over the steps at which it ran. The loss is null where that yield, or the output
    or irradiance of all steps of the episode, is unknown.
    """
    logged = ac_rows.where("status is not null and status <> 'unlogged'").withColumn("ac", F.nanvl("ac_power", F.lit(None).cast("double")) / 1000)
    d = logged.join(expected, KEY_TS).select(*KEY_TS, "status", F.when(F.col("expected").isNotNull(), F.col("ac")).alias("ac"), "expected")
    ran = d.where("status = 'running' and ac is not null").groupBy(*INVERTER_KEY).agg(F.sum("ac").alias("ac"), F.sum("expected").alias("expected"))
    yields = ran.select(*INVERTER_KEY, F.when(F.col("expected") != 0, F.col("ac") / F.col("expected")).alias("yield"))

    steps = previous_row(d, INVERTER_KEY, "ts", ["status"])
    steps = steps.withColumn("_opened", F.when(~F.col("status").eqNullSafe(F.col("prev_status")), F.col("ts")))
    steps = running_max_before(steps, INVERTER_KEY, "ts", "_opened", day_chunk(F.col("ts")), "_before")
    steps = steps.withColumn("start_ts", F.coalesce("_opened", "_before")).where(F.col("status").isin(*DOWN))
    # Yield is the same for all steps of an inverter, so the sums come first and meet it afterwards.
    episodes = steps.groupBy(*INVERTER_KEY, "status", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_steps"),
        F.sum("ac").alias("ac"),
        F.sum(F.when(F.col("ac").isNotNull(), F.col("expected"))).alias("expected"),
    )
    hours = sites.select("site_id", (F.col("inv_step_min") / 60).alias("hours"))
    d = episodes.join(yields, INVERTER_KEY, "left").join(hours, "site_id").join(plants.select("site_id", "electricity_price"), "site_id", "left")
    d = d.withColumn("lost_kwh", (F.col("yield") * F.col("expected") - F.col("ac")) * F.col("hours"))
    return d.select(*INVERTER_KEY, "status", "start_ts", "end_ts", "n_steps", "lost_kwh", (F.col("lost_kwh") * F.col("electricity_price")).alias("lost_revenue"))
