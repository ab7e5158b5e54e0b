"""Reports read what stays with the cleaned readings instead of joining them again. All readings are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pvsweep.operators import holdout, irradiance, masks, performance, ridge, scan, zones
from pvsweep.plans import jobs
from pvsweep.plans.fleet import Fleet

KEY = ["site_id", "inverter", "mppt", "ts"]
ROW = "site_id long, inverter string, mppt string, ts timestamp_ntz"


def noon(minute=0):
    return datetime(2024, 5, 1, 12) + timedelta(minutes=minute)


def exchanges(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_raw_values_and_irradiance_stay_with_both_fill_methods(spark):
    whole = [(1, "A", "x", noon(k), 1.0 + k, 10.0, 10.0, 500.0 + k, 20.0, float(k)) for k in range(6)]
    gappy = [(2, "A", "x", noon(k), None if k == 2 else 1.0 + k, 10.0, 10.0, 500.0 + k, 20.0, float(k)) for k in range(6)]
    rows = spark.createDataFrame(whole + gappy, f"{ROW}, i double, v double, p double, g double, t_mod double, raw_i double")
    out = ridge.impute(rows, rows, ["g", "raw_i"]).collect()
    assert {r.fill_method for r in out} == {"fill", "ridge"} and len(out) == 12
    assert all(r.g == 500.0 + r.ts.minute and r.raw_i == r.ts.minute and r.i is not None for r in out)


def test_masks_leave_raw_values(spark):
    rows = spark.createDataFrame([(1, "A", "x", noon(), 99.0, 10.0, 10.0, 99.0)], f"{ROW}, i double, v double, p double, raw_i double")
    limits = spark.createDataFrame([(1, "A", "x", 9.0, 90.0)], "site_id long, inverter string, mppt string, i_max double, v_max double")
    row = masks.mask_current_and_voltage(rows, limits, ["raw_i"]).first()
    assert (row.i, row.v, row.p, row.raw_i) == (None, None, None, 99.0)


def test_before_after_pairs_raw_with_cleaned_values(spark, sf_small):
    f = Fleet(spark, sf_small)
    clean = f.cleaned.select(*KEY, F.col("i").alias("clean"))
    expected = {tuple(r[:4]): (r.i, r.clean) for r in f.marked.select(*KEY, "i").join(clean, KEY, "left").collect()}
    both = jobs.before_after(spark, sf_small).cache()
    found = {tuple(r[:4]): (r.raw, r.clean) for r in both.where("curve = 'I'").select(*KEY, "raw", "clean").collect()}
    assert found.keys() == expected.keys()
    for key, (raw, value) in expected.items():
        assert found[key][0] == raw and found[key][1] == (None if value is None else pytest.approx(value))
    weather = f.weather_masked.select(*KEY, F.col("g").alias("masked")).join(f.weather.select(*KEY, "g"), KEY)
    paired = both.where("curve = 'G'").join(weather, KEY)
    assert both.where("curve = 'G'").count() == weather.count() == paired.where("raw <=> g and (clean is null or clean = masked)").count()


def test_days_are_stored_without_nights(spark, sf_small):
    f = Fleet(spark, sf_small)
    stored = spark.read.parquet(*f.day_rows.inputFiles())
    days = f.marked.where("daytime").drop("daytime")
    assert stored.count() == days.count() < f.marked.count()
    assert stored.exceptAll(days).isEmpty()


def test_readings_outside_the_daytime_hours_are_left_out_first(spark):
    sites = spark.createDataFrame([(1, 15), (2, 15)], "site_id long, inv_step_min int")
    light = [(1, noon()), (1, noon(60)), (2, datetime(2024, 5, 1)), (2, datetime(2024, 5, 1, 0, 15))]
    hours = irradiance.day_hours(spark.createDataFrame(light, "site_id long, ts timestamp_ntz"), sites)
    near = [(1, noon(-8)), (1, noon(1440)), (1, noon(68)), (2, datetime(2024, 4, 30, 23, 53))]
    far = [(1, noon(-16)), (1, noon(600)), (2, noon())]
    rows = spark.createDataFrame(near + far, "site_id long, ts timestamp_ntz")
    assert sorted(tuple(r) for r in irradiance.within_hours(rows, hours).collect()) == sorted(near)


def test_gaps_are_filled_without_a_backward_scan(spark):
    rows = spark.createDataFrame([(1, noon(1440 * k), v) for k, v in enumerate([None, None, 3.0, None, 5.0, None])], "site_id long, ts timestamp_ntz, g double")
    for once in (False, True):
        filled = scan.fill_gaps(rows, ["site_id"], "ts", ["g"], once=once)
        assert "DESC" not in filled._jdf.queryExecution().executedPlan().toString()
        assert [r.g for r in filled.orderBy("ts").collect()] == [3.0, 3.0, 3.0, 3.0, 5.0, 5.0]


def test_hidden_readings_stay_with_their_rows(spark):
    rows = [(1, "A", "x", noon(k), 1.0 + k, 10.0 + k, 10.0, 500.0 + k, 20.0) for k in range(10)]
    hidden = holdout.hide_readings(spark.createDataFrame(rows, f"{ROW}, i double, v double, p double, g double, t_mod double"))
    assert [r.ts for r in hidden.where("true_v is not null").orderBy("ts").collect()] == [noon(4), noon(9)]
    assert not [line for line in exchanges(hidden) + exchanges(holdout.imputation_errors(hidden)) if " ts#" in line]


def test_energy_uses_the_irradiance_of_cleaned_readings(spark):
    rows = spark.createDataFrame([(1, "A", "x", noon(), 8000.0, 1000.0), (1, "A", "x", noon(1), 8000.0, None)], f"{ROW}, p double, g double")
    inputs = spark.createDataFrame([(1, "A", "x", 10.0)], "site_id long, ag_level_2 string, ag_level_1 string, installed_capacity double")
    sites = spark.createDataFrame([(1, 60)], "site_id long, inv_step_min int")
    energy = performance.energy_rows(rows, None, inputs, sites).orderBy("ts").collect()
    assert [(r.energy, r.delivered, r.expected) for r in energy] == [(8.0, 8.0, 10.0), (8.0, None, None)]


def test_clock_shift_does_not_gather_a_plant_in_one_task(spark, sf_small):
    f = Fleet(spark, sf_small)
    assert exchanges(zones.shift_by_max_offset(f.tables.inverter_readings, f.zones)) == []


def test_ac_rows_meet_the_steps_of_their_plant_where_they_lie(spark):
    log = spark.createDataFrame([(1, "A", 0, noon(), "fault", 1.0)], "site_id long, inverter string, row_seq long, ts timestamp_ntz, status string, ac_power double")
    sites = spark.createDataFrame([(1, 1)], "site_id long, inv_step_min int")
    rows = performance.first_ac_rows(log, sites, by_step=True)
    assert sum("site_id" in line and "ts" in line for line in exchanges(rows)) == 1
