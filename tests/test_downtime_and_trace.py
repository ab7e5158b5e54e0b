"""Cost of downtime and the fate of raw readings, on hand-worked rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from pvsweep.operators import downtime
from pvsweep.operators.trace import trace_readings

HOUR = "site_id long, inverter string, ts timestamp_ntz"


def at(hour, minute=0, day=1):
    return datetime(2024, 5, day, hour, minute)


def test_episodes_pass_over_nights_and_unlogged_steps(spark):
    log = [
        (1, "A", at(9), "running", 8000.0),
        (1, "A", at(10), "fault", 0.0),
        (1, "A", at(11), None, 5.0),
        (1, "A", at(12), "fault", None),
        (1, "A", at(23), "running", 9.0),  # at night: there is no expected power
        (1, "A", at(9, day=2), "fault", 1000.0),
        (1, "A", at(10, day=2), "derated", 2000.0),
        (1, "A", at(11, day=2), "running", 4000.0),
        (1, "A", at(12, day=2), "derated", float("nan")),
        (1, "B", at(9), "maintenance", 0.0),
    ]
    ac = spark.createDataFrame(log, f"{HOUR}, status string, ac_power double")
    power = [(1, "A", at(h, day=d), 10.0) for d in (1, 2) for h in (9, 10, 11, 12)] + [(1, "B", at(9), 10.0)]
    expected = spark.createDataFrame(power, f"{HOUR}, expected double")
    sites = spark.createDataFrame([(1, 60)], "site_id long, inv_step_min int")
    plants = spark.createDataFrame([(1, 0.5)], "site_id long, electricity_price double")
    found = downtime.downtime_cost(ac, expected, sites, plants).orderBy("inverter", "start_ts").collect()
    # Inverter A gives 12 of 20 kW while it runs, so 6 kW are expected of it at every step.
    assert [tuple(r)[1:6] for r in found] == [
        ("A", "fault", at(10), at(9, day=2), 3),
        ("A", "derated", at(10, day=2), at(10, day=2), 1),
        ("A", "derated", at(12, day=2), at(12, day=2), 1),
        ("B", "maintenance", at(9), at(9), 1),
    ]
    assert [r.lost_kwh for r in found] == [pytest.approx(11.0), pytest.approx(4.0), None, None]
    assert [r.lost_revenue for r in found] == [pytest.approx(5.5), pytest.approx(2.0), None, None]


def test_expected_power_needs_every_input(spark):
    rows = [(1, "A", "x", at(9), 1000.0), (1, "A", "y", at(9), 500.0), (1, "A", "x", at(10), 1000.0), (1, "A", "y", at(10), 1201.0)]
    aligned = spark.createDataFrame(rows, "site_id long, inverter string, mppt string, ts timestamp_ntz, g double")
    inputs = spark.createDataFrame([(1, "A", "x", 10.0), (1, "A", "y", 4.0)], "site_id long, ag_level_2 string, ag_level_1 string, installed_capacity double")
    found = {r.ts: r.expected for r in downtime.expected_power(aligned, inputs).collect()}
    assert found == {at(9): 12.0, at(10): None}


def test_every_reading_has_the_first_fate_that_applies(spark):
    rows = [
        (1, "A", "x", 0, at(12), 5.0, 300.0, "kept"),
        (1, "A", "x", 1, at(12, 1), 5.0, 300.0, "duplicate"),
        (1, "A", "x", 2, at(1), 5.0, 300.0, "night"),
        (1, "A", "x", 3, at(13), None, 300.0, "missing"),
        (1, "A", "x", 4, at(14), 11.0, 500.0, "current"),
        (1, "A", "x", 5, at(15), 10.0, 401.0, "voltage"),
        (1, "A", "x", 6, datetime(2019, 12, 31, 12), 5.0, 300.0, "stray_time"),
        (1, "A", "y", 7, at(12), 5.0, 300.0, "current"),  # no rating
        (1, "a", "x", 8, at(12), 5.0, 300.0, "unlisted"),
        (2, "A", "x", 9, at(12), 5.0, 300.0, "unlisted"),
    ]
    readings = spark.createDataFrame([r[:7] for r in rows], "site_id long, inverter string, mppt string, row_seq long, ts timestamp_ntz, i double, v double")
    sites = spark.createDataFrame([(1, 60)], "site_id long, inv_step_min int")
    limits = spark.createDataFrame([(1, "A", "x", 10.0, 400.0), (1, "A", "y", None, 400.0), (2, "A", "x", 10.0, 400.0)], "site_id long, inverter string, mppt string, i_max double, v_max double")
    daytime = spark.createDataFrame([(1, at(h)) for h in range(8, 18)], "site_id long, ts timestamp_ntz")
    found = {r.row_seq: r.fate for r in trace_readings(readings, sites, limits, daytime).collect()}
    assert found == {r[3]: r[7] for r in rows}
