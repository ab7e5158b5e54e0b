"""Performance reports against hand-worked rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pvsweep.operators import performance

INPUTS = "site_id long, ag_level_2 string, ag_level_1 string, installed_capacity double"


def noon(minute=0, day=1):
    return datetime(2024, 5, day, 12, minute)


@pytest.fixture()
def sites(spark):
    return spark.createDataFrame([(1, 60)], "site_id long, inv_step_min int")


def test_performance_ratio_skips_rows_without_irradiance(spark, sites):
    inputs = spark.createDataFrame([(1, "A", m, 10.0) for m in ("x", "y", "z")], INPUTS)
    keys = "site_id long, inverter string, mppt string, ts timestamp_ntz"
    p = spark.createDataFrame([(1, "A", "x", noon(), 8000.0), (1, "A", "y", noon(), 8000.0), (1, "A", "z", noon(), 6000.0), (1, "A", "x", noon(1), 5000.0), (1, "A", "y", noon(1), None)], f"{keys}, p double")
    g = spark.createDataFrame([(1, "A", m, noon(), 1000.0) for m in ("x", "y", "z")] + [(1, "A", "x", noon(1), 1300.0)], f"{keys}, g double")
    energy = performance.energy_rows(p, g, inputs, sites)
    plants = spark.createDataFrame([(1, 0.5, None)], "site_id long, electricity_price double, kg_co2_per_kwh double")
    day = performance.daily_performance(energy, plants).first()
    assert (day.date, day.energy_kwh, day.revenue, day.co2_avoided_kg) == (date(2024, 5, 1), 27.0, 13.5, None)
    assert day.performance_ratio == pytest.approx(22 / 30)
    relative = {r.mppt: r.relative for r in performance.input_underperformance(energy).collect()}
    assert relative == pytest.approx({"x": 1.0, "y": 1.0, "z": 0.75})


def ac_rows(spark, sites):
    rows = [
        (1, "A", 0, noon(), " RUNNING", 900.0),
        (1, "A", 1, noon(1), "fault", 1.0),  # snaps to the same step, filed later
        (1, "A", 2, noon(day=2), None, 900.0),
        (1, "A", 3, noon(day=3), "Fault ", 0.0),
    ]
    log = spark.createDataFrame(rows, "site_id long, inverter string, row_seq long, ts timestamp_ntz, status string, ac_power double")
    return performance.first_ac_rows(log, sites)


def test_status_shares_add_up_with_unlogged_steps(spark, sites):
    daytime = spark.createDataFrame([(1, noon(day=d)) for d in (1, 2, 3)], "site_id long, ts timestamp_ntz")
    inputs = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B")], "site_id long, inverter string")
    found = performance.availability_by_status(daytime, ac_rows(spark, sites), inputs).collect()
    assert {(r.inverter, r.status, r.n_steps, r.share_pct) for r in found} == {
        ("A", "running", 1, 33.33), ("A", "fault", 1, 33.33), ("A", "unlogged", 1, 33.33), ("B", "unlogged", 3, 100.0)
    }


def test_conversion_counts_running_steps_with_all_inputs(spark, sites):
    rows = [(1, "A", "x", noon(), 400.0), (1, "A", "y", noon(), 600.0), (1, "A", "x", noon(day=3), 5.0)]
    masked = spark.createDataFrame(rows, "site_id long, inverter string, mppt string, ts timestamp_ntz, p double")
    found = performance.conversion_efficiency(masked, ac_rows(spark, sites), sites).collect()
    assert [(r.n_steps, r.dc_kwh, r.ac_kwh, r.efficiency_pct) for r in found] == [(1, pytest.approx(1.0), pytest.approx(0.9), pytest.approx(90.0))]
    missing = masked.withColumn("p", F.when(F.col("mppt") == "x", F.col("p")))
    assert performance.conversion_efficiency(missing, ac_rows(spark, sites), sites).count() == 0


def test_sensor_spread_names_the_low_sensor(spark):
    rows = [(1, "Irr1", 1, noon(), 1000.0), (1, "Irr2", 2, noon(), 900.0), (1, "Irr1", 1, noon(1), 500.0), (1, "Irr2", 2, noon(1), 500.0), (1, "Irr1", 1, noon(2), 700.0), (1, "Irr2", 2, noon(2), 1200.0)]
    sensors = spark.createDataFrame(rows, "site_id long, sensor string, channel int, ts timestamp_ntz, g double")
    found = performance.weather_sensor_agreement(sensors).orderBy("ts").collect()
    assert [(r.spread_pct, r.low_sensor, r.day_spread_pct, r.flagged) for r in found] == [(10.0, "Irr2", 5.0, True), (0.0, "Irr1", 5.0, True)]


def test_readiness_says_what_an_input_lacks(spark):
    inputs = spark.createDataFrame(
        [(1, "A", "x", 9.0, 1), (1, "A", "y", None, 2), (2, "A", "x", 9.0, 1)], "site_id long, ag_level_2 string, ag_level_1 string, i_sc double, irradiance_column int"
    ).selectExpr("*", "'n' input_name", "0D surface_tilt", "0D surface_azimuth", "2 number_of_strings", "40D v_oc", "10 modules_per_string", "0D alpha", "0D beta", "0D gamma", "1D installed_capacity")
    readings = spark.createDataFrame([(1, "A", "x"), (1, "A", "x"), (1, "a", "x")], "site_id long, inverter string, mppt string")
    plants = spark.createDataFrame([(1,)], "site_id long")
    log = spark.createDataFrame([(1, 1, ["1", "2"]), (1, 2, [" 5.5", "NaN"])], "site_id long, row_seq long, cells array<string>")
    found = performance.upload_readiness(inputs, readings, plants, log).collect()
    assert {tuple(r) for r in found} == {
        (1, "A", "x", 2, True, True, True, True),
        (1, "A", "y", 0, True, False, False, False),
        (1, "a", "x", 1, False, False, False, False),
        (2, "A", "x", 0, False, True, False, False),
    }
