"""Cases at the edge of the rules: short series, uneven steps, mixed plants, restarts and reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pvsweep.operators import weather
from pvsweep.operators.irradiance import drop_night
from pvsweep.operators.timeaxis import infer_step
from pvsweep.plans.fleet import Fleet
from pvsweep.sources.tables import read_table
from pvsweep.streaming.arrivals import arrival_stream, run_incremental, stage_arrivals
from pvsweep.streaming.hourly_quality import hourly_counts, hourly_view

T0 = dt.datetime(2024, 3, 1)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_step_of_an_input_with_one_time_is_unknown(spark):
    rows = [(1, "A", "1", at(0)), (1, "B", "1", at(0)), (1, "B", "1", at(5)), (1, "B", "1", at(10))]
    found = infer_step(spark.createDataFrame(rows, "site_id long, inverter string, mppt string, ts timestamp_ntz"))
    assert {r.inverter: r.step_seconds for r in found.collect()} == {"A": None, "B": 300}


def test_equal_steps_that_do_not_divide_a_day_pass_through(spark):
    first = -(-1_709_251_200 // 420) * 420 - 1_709_251_200  # first multiple of 7 minutes since the epoch
    times = [T0 + dt.timedelta(seconds=first + 420 * k) for k in range(400)]
    rows = spark.createDataFrame(
        [(1, "A", "1", t, float(k), 1.0, 2.0, 3.0) for k, t in enumerate(times)],
        "site_id long, inverter string, mppt string, ts timestamp_ntz, g double, t_amb double, t_mod double, wind double",
    )
    sites = spark.createDataFrame([(1, 7, 7)], "site_id long, inv_step_min int, met_step_min int")
    found = weather.resample_mean(rows, sites).orderBy("ts").collect()
    assert [(r.ts, r.g) for r in found] == [(t, float(k)) for k, t in enumerate(times)]


def test_dropping_the_night_keeps_the_column_order(spark):
    rows = spark.createDataFrame([(1, "A", "1", at(0), 1.0), (1, "A", "1", at(5), 2.0)], "site_id long, inverter string, mppt string, ts timestamp_ntz, i double")
    day = spark.createDataFrame([(1, at(5))], "site_id long, ts timestamp_ntz")
    found = drop_night(rows, day)
    assert found.columns == rows.columns
    assert [tuple(r) for r in found.collect()] == [(1, "A", "1", at(5), 2.0)]


def test_a_stream_resumes_without_losing_or_doubling_rows(spark, sf_small, tmp_path):
    readings = read_table(spark, sf_small, "inverter_readings").where("site_id % 5 = 0")
    middle = readings.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    source, table, checkpoint = (str(tmp_path / x) for x in ("source", "table", "checkpoint"))
    stage_arrivals(readings.where(F.col("received_at") < middle), f"{source}/part=1")
    run_incremental(arrival_stream(spark, source), hourly_counts, table, checkpoint)
    stage_arrivals(readings.where(F.col("received_at") >= middle), f"{source}/part=2")
    run_incremental(arrival_stream(spark, source), hourly_counts, table, checkpoint)
    run_incremental(arrival_stream(spark, source), hourly_counts, table, checkpoint)
    want = hourly_counts(readings)
    found = hourly_view(spark, table)
    assert dict(found.dtypes)["hour_start"] == "timestamp_ntz"
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_a_rerun_holds_only_the_plants_of_its_own_upload(spark, sf_small, tmp_path):
    folder = str(tmp_path / "upload")
    names = ("plants", "array_inputs", "inverter_readings", "weather_log", "tmy_lines", "zone_polygons")

    def upload(most: int) -> None:
        sites = read_table(spark, sf_small, "plants").orderBy("site_id").limit(most).select("site_id")
        for name in names:
            rows = read_table(spark, sf_small, name)
            rows = rows.join(sites, "site_id", "left_semi") if "site_id" in rows.columns else rows
            rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    upload(3)
    before = Fleet(spark, folder).repaired
    assert before.select("site_id").distinct().count() == 3
    upload(1)
    assert Fleet(spark, folder).repaired.select("site_id").distinct().count() == 1
    assert before.select("site_id").distinct().count() == 3  # the first result stays readable
