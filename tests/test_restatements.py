"""History of daily energies on hand-worked arrivals."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from pvsweep.operators import restatements
from pvsweep.sources.storage import new_path

POWER = "site_id long, inverter string, mppt string, ts timestamp_ntz, row_seq long, known_on date, value double"
MAY = [None, date(2024, 5, 1), date(2024, 5, 2), date(2024, 5, 3), date(2024, 5, 4)]


def at(hour):
    return datetime(2024, 5, 1, hour)


ROWS = [
    (1, "A", "x", at(9), 5, MAY[1], 1000.0),
    (1, "A", "x", at(10), 6, MAY[1], None),
    (1, "A", "x", at(9), 3, MAY[2], 4000.0),  # filed earlier, arrives later: replaces the first
    (1, "A", "x", at(9), 9, MAY[3], 9000.0),  # filed later: changes nothing
    (1, "A", "x", at(9), 1, MAY[4], None),  # replaces the value by none
]


@pytest.fixture()
def sites(spark):
    return spark.createDataFrame([(1, 60)], "site_id long, inv_step_min int")


def rows(found):
    return [(r.known_on.day, r.n_values, r.energy_kwh, r.previous_kwh) for r in found.orderBy("known_on").collect()]


def test_new_arrival_days_only_add_rows(spark, sites):
    table = restatements.history_table(spark, new_path(spark, "history"))
    for last in (2, 2, 4):  # the second call has nothing new
        known = [r for r in ROWS if r[5] <= MAY[last]]
        history = restatements.energy_history(spark.createDataFrame(known, POWER), sites)
        restatements.add_arrivals(table, history, {day: sum(r[5] == day for r in known) for day in MAY[1 : last + 1]})
    assert len(table.commits()) == 2 and not table.replaced()
    assert rows(restatements.with_previous(table.read())) == [(1, 1, 1.0, None), (2, 1, 4.0, 1.0), (3, 1, 4.0, 4.0), (4, 0, None, 4.0)]
