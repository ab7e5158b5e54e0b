"""Time-axis repair of logger series: snapping, de-duplication, grid completion and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.operators import INPUT_KEY, first_by
from pvsweep.operators.grid import step_grid
from pvsweep.operators.scan import day_chunk, previous_row, running_max_before


def with_inverter_step(readings: DataFrame, sites: DataFrame) -> DataFrame:
    return readings.join(sites.select("site_id", "inv_step_min"), "site_id")


def snap_to_grid(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Every reading's ``ts`` rounded to the nearest step of its plant's grid (ties to even)."""
    return with_inverter_step(readings, sites).select(
        "site_id", "row_seq", timecol.snap(F.col("ts"), F.col("inv_step_min")).alias("ts_snapped")
    )


def drop_stray(readings: DataFrame) -> DataFrame:
    """Discard readings stamped before 2020-01-01: reset logger clocks."""
    return readings.where(F.col("ts") >= timecol.stray_before())


def snapped_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings with ``ts`` replaced by its snapped value and the plant step attached."""
    return with_inverter_step(readings, sites).withColumn("ts", timecol.snap(F.col("ts"), F.col("inv_step_min")))


def dedup_timestamps(snapped: DataFrame) -> DataFrame:
    """First-filed reading per input and snapped time, nulls included.

    A hash aggregate with ``min_by``: partial aggregation collapses repeats before the
    shuffle and the key includes the time, so no input lands whole in one task.
    """
    return first_by(snapped, INPUT_KEY + ["ts"], "row_seq", ["i", "v", "p"]).select(
        *INPUT_KEY, "ts", "row_seq", "i", "v", "p"
    )


def plant_spans(snapped: DataFrame) -> DataFrame:
    """Per plant the first and last snapped time over all its readings, with its step."""
    return snapped.groupBy("site_id").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.first("inv_step_min").alias("inv_step_min")
    )


def reading_spans(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """:func:`plant_spans` of readings that are not snapped yet: only each plant's first and last time are snapped."""
    ends = drop_stray(readings).groupBy("site_id").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    snapped = {c: timecol.snap(F.col(c), F.col("inv_step_min")) for c in ("start", "end")}
    return with_inverter_step(ends, sites).withColumns(snapped)


def plant_grid(spans: DataFrame, inputs: DataFrame) -> DataFrame:
    """One row per input of each plant and per step of the plant's span."""
    return step_grid(
        spans,
        ["site_id"],
        "start",
        "end",
        "inv_step_min",
        fan_out=inputs.select(*INPUT_KEY),
        fan_keys=["site_id"],
    ).select(*INPUT_KEY, "ts")


def complete_grid(snapped: DataFrame, inputs: DataFrame) -> DataFrame:
    """Every step of each plant's span for each of its inputs, flagged when a reading was snapped to it."""
    grid = plant_grid(plant_spans(snapped), inputs)
    seen = snapped.select(*INPUT_KEY, "ts").distinct().withColumn("observed", F.lit(True))
    return grid.join(seen, INPUT_KEY + ["ts"], "left").select(
        *INPUT_KEY, "ts", F.coalesce(F.col("observed"), F.lit(False)).alias("observed")
    )


def timestamp_audit(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Out-of-order, duplicate, missing and stray timestamp counts per input."""
    r = with_inverter_step(readings, sites)
    totals = r.groupBy(*INPUT_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ts") < timecol.stray_before()).alias("n_stray"),
    )
    good = r.where(F.col("ts") >= timecol.stray_before())
    # Out of order in upload order: ts earlier than the maximum of the input's earlier rows.
    chunk = F.floor(F.col("row_seq") / F.lit(1 << 16)).cast("long")
    ooo = running_max_before(good, INPUT_KEY, "row_seq", "ts", chunk, "_max_before")
    ooo = ooo.groupBy(*INPUT_KEY).agg(F.count_if(F.col("ts") < F.col("_max_before")).alias("n_out_of_order"))

    snapped = good.withColumn("ts", timecol.snap(F.col("ts"), F.col("inv_step_min")))
    per_slot = snapped.groupBy(*INPUT_KEY, "ts").agg(F.count(F.lit(1)).alias("n"), F.first("inv_step_min").alias("step"))
    gaps = previous_row(per_slot, INPUT_KEY, "ts", ["ts"], prefix="prev_")
    step_us = F.col("step").cast("long") * timecol.MICROS_PER_MINUTE
    gap_steps = (timecol.epoch_micros(F.col("ts")) - timecol.epoch_micros(F.col("prev_ts"))) / step_us - 1
    slots = gaps.groupBy(*INPUT_KEY).agg(
        F.sum("n").alias("n_good"),
        F.count(F.lit(1)).alias("n_slots"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.first("step").alias("step"),
        F.max(gap_steps).cast("long").alias("longest"),
    )
    span_steps = (timecol.epoch_micros(F.col("last")) - timecol.epoch_micros(F.col("first"))) / step_us + 1
    slots = slots.select(
        *INPUT_KEY,
        (F.col("n_good") - F.col("n_slots")).alias("n_duplicate"),
        (span_steps.cast("long") - F.col("n_slots")).alias("n_missing"),
        F.coalesce(F.col("longest"), F.lit(0)).cast("long").alias("longest_gap_steps"),
    )
    out = totals.join(ooo, INPUT_KEY, "left").join(slots, INPUT_KEY, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        *INPUT_KEY,
        "n_rows",
        F.col("n_stray").cast("long").alias("n_stray"),
        F.coalesce(F.col("n_out_of_order").cast("long"), zero).alias("n_out_of_order"),
        F.coalesce(F.col("n_duplicate").cast("long"), zero).alias("n_duplicate"),
        F.coalesce(F.col("n_missing").cast("long"), zero).alias("n_missing"),
        F.coalesce(F.col("longest_gap_steps"), zero).alias("longest_gap_steps"),
    )


def drop_repeated_rows(readings: DataFrame) -> DataFrame:
    """Drop readings whose (i, v, p) repeat an earlier reading of the input, then readings
    repeating an earlier survivor's raw ``ts``. Null equals null and NaN equals NaN.

    Both steps are grouped ``min_by`` aggregates, combined map-side, so a long run of
    identical night rows never gathers in one task.
    """
    survivors = first_by(readings, INPUT_KEY + ["i", "v", "p"], "row_seq", ["ts"])
    first_time = first_by(survivors, INPUT_KEY + ["ts"], "row_seq", ["i", "v", "p"])
    return first_time.select(*INPUT_KEY, "row_seq", "ts", "i", "v", "p")


def infer_step(readings: DataFrame) -> DataFrame:
    """Logging step of each input from its first ten distinct timestamps; null if irregular.

    Only the ten earliest days of an input can hold its ten earliest timestamps, so each
    input contributes at most ten values per day from at most ten days.
    """
    day = day_chunk(F.col("ts"))
    per_day = readings.select(*INPUT_KEY, "ts", day.alias("day")).groupBy(*INPUT_KEY, "day").agg(
        F.slice(F.array_sort(F.collect_set("ts")), 1, 10).alias("first_ts")
    )
    w = Window.partitionBy(*INPUT_KEY).orderBy("day")
    early = per_day.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= 10)
    merged = early.groupBy(*INPUT_KEY).agg(F.slice(F.array_sort(F.flatten(F.collect_list("first_ts"))), 1, 10).alias("t"))
    secs = F.transform(F.col("t"), lambda x: timecol.epoch_micros(x))
    merged = merged.withColumn("us", secs)
    n = F.size("us")
    diffs = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))), lambda k: F.try_element_at("us", k) - F.try_element_at("us", k - 1))
    regular = F.array_min(diffs) == F.array_max(diffs)
    step = F.when((n >= 3) & regular, (F.element_at(diffs, 1) / F.lit(1_000_000)).cast("long"))
    return merged.select(*INPUT_KEY, n.cast("int").alias("n_used"), step.alias("step_seconds"))


def outage_episodes(snapped: DataFrame, inputs: DataFrame) -> DataFrame:
    """Every maximal run of consecutive missing grid steps per input, from its plant's span.

    Runs are derived from the observed steps alone (gap to the previous observed step,
    plus the leading and trailing gaps), so the full grid is never materialised.
    """
    spans = plant_spans(snapped)
    keys = inputs.select(*INPUT_KEY)
    obs = snapped.join(keys, INPUT_KEY, "left_semi").select(*INPUT_KEY, "ts").distinct()
    step_us = F.col("inv_step_min").cast("long") * timecol.MICROS_PER_MINUTE
    us = timecol.epoch_micros

    inner = previous_row(obs, INPUT_KEY, "ts", ["ts"]).where(F.col("prev_ts").isNotNull())
    inner = inner.join(spans.select("site_id", "inv_step_min"), "site_id").where(
        us(F.col("ts")) - us(F.col("prev_ts")) > step_us
    )
    inner = inner.select(
        *INPUT_KEY,
        timecol.from_epoch_micros(us(F.col("prev_ts")) + step_us).alias("start_ts"),
        timecol.from_epoch_micros(us(F.col("ts")) - step_us).alias("end_ts"),
        "inv_step_min",
    )
    ends = obs.groupBy(*INPUT_KEY).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    edges = keys.join(spans, "site_id").join(ends, INPUT_KEY, "left")
    whole = edges.where(F.col("first").isNull()).select(
        *INPUT_KEY, F.col("start").alias("start_ts"), F.col("end").alias("end_ts"), "inv_step_min"
    )
    lead = edges.where(F.col("first") > F.col("start")).select(
        *INPUT_KEY, F.col("start").alias("start_ts"), timecol.from_epoch_micros(us(F.col("first")) - step_us).alias("end_ts"), "inv_step_min"
    )
    trail = edges.where(F.col("last") < F.col("end")).select(
        *INPUT_KEY, timecol.from_epoch_micros(us(F.col("last")) + step_us).alias("start_ts"), F.col("end").alias("end_ts"), "inv_step_min"
    )
    ep = inner.unionByName(whole).unionByName(lead).unionByName(trail)
    n = ((us(F.col("end_ts")) - us(F.col("start_ts"))) / step_us + 1).cast("long")
    return ep.select(*INPUT_KEY, "start_ts", "end_ts", n.alias("n_steps"))
