"""Interpolation over several days. All readings are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from pvsweep.operators.interpolate import interpolate_to_grid

START = datetime(2024, 5, 1, 22)
READING = "site_id long, inverter string, mppt string, row_seq long, ts timestamp_ntz, i double, v double"


def hour(k: float) -> datetime:
    return START + timedelta(hours=k)


def interpolated(spark, values):
    sites = spark.createDataFrame([(1, 60)], "site_id long, inv_step_min int")
    rows = [(1, "A", "x", n, hour(k), i, v) for n, (k, i, v) in enumerate(values)]
    return interpolate_to_grid(spark.createDataFrame(rows, READING), sites)


def test_points_of_other_days_are_found_for_each_column(spark):
    # Voltage is null on both sides of midnight; half hours lie off the grid; the second reading of hour 0 was filed later.
    values = [(0, 0.0, 0.0), (0, 9.0, 9.0), (1, 1.0, None), (2.5, 2.5, None), (3, 3.0, 3.0), (4, 4.0, 6.0), (30, 30.0, 30.0), (31, 31.0, 31.0)]
    got = {(r.ts - START).total_seconds() / 3600: (r.i, r.v) for r in interpolated(spark, values).collect()}
    assert sorted(got) == list(range(32))
    assert [got[k][0] for k in (0, 1, 2, 3, 4, 30, 31)] == pytest.approx([0, 1, 2, 3, 4, 30, 31])
    # The median spacing of the voltages is two hours, so the gap of three across midnight is filled.
    assert [got[k][1] for k in (0, 1, 2, 3, 4, 30, 31)] == pytest.approx([0, 1, 2, 3, 6, 30, 31])
    assert all(got[k] == (None, None) for k in range(5, 30))


def test_readings_are_dealt_by_day_alone(spark):
    plan = interpolated(spark, [(0, 0.0, 0.0), (1, 1.0, 1.0)])._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("ts#" in line or "_order#" in line for line in moved)
