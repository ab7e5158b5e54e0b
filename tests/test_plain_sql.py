"""Every job that plain SQL can state is compared with DuckDB over the sample fleets."""

from __future__ import annotations

import pytest

from oracle import duckdb_result
from pvsweep.plans import jobs
from pvsweep.plans.plain_sql import PLAIN_SQL


def test_approximate_quartiles_stay_within_rank_bound(spark, sf_small):
    import numpy as np

    weather = duckdb_result(PLAIN_SQL["ingest_weather_sheets"], sf_small)
    weather = weather[weather["g"].notna()]
    got = jobs.approx_weather_quartiles(spark, sf_small).toPandas()
    assert len(got) == weather.groupby(["site_id", "inverter", "mppt"]).ngroups
    for (site, inv, mppt), part in weather.groupby(["site_id", "inverter", "mppt"]):
        values = np.sort(part["g"].to_numpy())
        n = len(values)
        row = got[(got.site_id == site) & (got.inverter == inv) & (got.mppt == mppt)].iloc[0]
        assert row["n"] == n
        bound = max(1.0, 0.01 * n)
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = row[col]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert hi > lo, (site, inv, mppt, col, v)
            target = p * n
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= bound, (site, inv, mppt, col, v, lo, hi, target)
