"""Quality reports and imputation errors on hand-worked rows. All readings are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from pvsweep.operators import holdout

START = datetime(2024, 4, 1, 6)
KEY = "site_id long, inverter string, mppt string, ts timestamp_ntz"


def readings(spark, site, cells):
    """One input's rows of ``(i, v, p)``, a minute apart."""
    rows = [(site, "A", "1", START + timedelta(minutes=k), *c) for k, c in enumerate(cells)]
    return spark.createDataFrame(rows, f"{KEY}, i double, v double, p double")


def predict(x, y, known, rows):
    """Ridge regression on standardised features, solved directly."""
    mean, scale = x[known].mean(axis=0), x[known].std(axis=0)
    scale[scale == 0] = 1
    z = (x - mean) / scale
    w = np.linalg.solve(z[known].T @ z[known] + np.eye(x.shape[1]), z[known].T @ (y[known] - y[known].mean()))
    return y[known].mean() + z[rows] @ w


def test_errors_of_hidden_readings(spark):
    rng = np.random.default_rng(6)
    n = 3000  # over two days, so that places run on across midnight
    g, t = rng.uniform(0, 900, n), rng.uniform(10, 50, n)
    v = 600 - 2 * t + g / 50 + rng.normal(0, 3, n)
    i = g / 100 + rng.normal(0, 0.1, n)
    gone = rng.random(n) < 0.1
    times = [START + timedelta(minutes=k) for k in range(n)]
    rows = [(1, "A", "1", ts, *([None] * 3 if gone[k] else [float(i[k]), float(v[k]), float(i[k] * v[k])]), float(g[k]), float(t[k])) for k, ts in enumerate(times)]
    rows += [(2, "B", "1", times[k], 1.0, 2.0, 2.0, 5.0, 5.0) for k in range(4)]  # too few rows to hide one
    aligned = spark.createDataFrame(rows, f"{KEY}, i double, v double, p double, g double, t_mod double")
    found = {(r.curve, r.method): r for r in holdout.imputation_errors(holdout.hide_readings(aligned)).collect()}

    seen = np.flatnonzero(~gone)
    hidden = seen[4::5]
    known = np.setdiff1d(seen, hidden)
    secs = np.arange(n) * 60.0
    filled = v.copy()
    rest = np.setdiff1d(np.arange(n), known)
    filled[rest] = predict(np.column_stack((g, t, secs)), v, known, rest)
    before = known[np.maximum(np.searchsorted(known, hidden) - 1, 0)]
    expected = {
        ("V", "ridge"): filled[hidden] - v[hidden],
        ("I", "ridge"): predict(np.column_stack((filled, g, t, secs)), i, known, hidden) - i[hidden],
        ("V", "fill"): v[before] - v[hidden],
        ("I", "fill"): i[before] - i[hidden],
    }
    assert set(found) == set(expected)
    for key, error in expected.items():
        row = found[key]
        assert (row.site_id, row.n_hidden, row.n_filled) == (1, len(hidden), len(hidden))
        assert row.mae == pytest.approx(np.abs(error).mean(), rel=1e-6)
        assert row.rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-6)
