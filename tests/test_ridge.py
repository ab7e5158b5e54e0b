"""Per-input ridge fits checked against a direct penalised least-squares solve in NumPy."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from pvsweep.operators import ridge

SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("inverter", T.StringType()),
        T.StructField("mppt", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("i", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("g", T.DoubleType()),
        T.StructField("t_mod", T.DoubleType()),
    ]
)


def direct_fit(x: np.ndarray, y: np.ndarray, alpha: float = 1.0):
    """Standardise with population deviation (1 for a constant column), solve the ridge normal equations."""
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    const = x.min(axis=0) == x.max(axis=0)
    sd = np.where(const, 1.0, sd)
    z = (x - mu) / sd
    yc = y - y.mean()
    w = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ yc)
    b = w / sd
    return y.mean() - (b * mu).sum(), b


def made_up_rows(seed: int = 7) -> pd.DataFrame:
    """Invented readings of two inputs; one has a constant module temperature."""
    rng = np.random.default_rng(seed)
    frames = []
    for inv, const_t in (("Inv01", False), ("Inv02", True)):
        n = 60
        t0 = pd.Timestamp("2024-03-01 06:00")
        ts = [t0 + pd.Timedelta(minutes=15 * k) for k in range(n)]
        g = rng.uniform(50, 1000, n)
        tm = np.full(n, 25.0) if const_t else rng.uniform(10, 60, n)
        v = 600 - 0.8 * tm + 0.02 * g + rng.normal(0, 3, n)
        i = 0.01 * g + rng.normal(0, 0.2, n)
        v[[3, 10, 20]] = np.nan
        i[[5, 10, 33]] = np.nan
        g[[40]] = np.nan
        frames.append(pd.DataFrame({"site_id": 1, "inverter": inv, "mppt": "M1", "ts": ts, "i": i, "v": v, "p": i * v, "g": g, "t_mod": tm}))
    return pd.concat(frames, ignore_index=True)


def to_spark(spark, pdf):
    rows = [tuple(None if isinstance(x, float) and np.isnan(x) else x for x in r) for r in pdf.itertuples(index=False, name=None)]
    return spark.createDataFrame([(r[0], r[1], r[2], r[3].to_pydatetime(), *r[4:]) for r in rows], SCHEMA)


def test_one_feature_example(spark):
    df = spark.createDataFrame(
        [(1, "I", "M", pd.Timestamp("2024-03-01 10:00").to_pydatetime(), -1.0, 0.0), (1, "I", "M", pd.Timestamp("2024-03-01 10:15").to_pydatetime(), 1.0, 6.0)],
        "site_id long, inverter string, mppt string, ts timestamp_ntz, x double, y double",
    )
    m = ridge.fit_models(df, "y", ["x"]).collect()[0]
    assert m["w"][0] == pytest.approx(2.0) and m["mu_y"] == pytest.approx(3.0)


def test_voltage_model_matches_direct_solve(spark):
    pdf = made_up_rows()
    got = {r["inverter"]: r for r in ridge.fit_ridge(to_spark(spark, pdf)).collect()}
    for inv, part in pdf.groupby("inverter"):
        part = part.assign(secs=(part["ts"] - pd.Timestamp("1970-01-01")).dt.total_seconds())
        train = part.dropna(subset=["v", "g", "t_mod"])
        b0, b = direct_fit(train[["g", "t_mod", "secs"]].to_numpy(), train["v"].to_numpy())
        r = got[inv]
        assert r["n_train"] == len(train)
        assert r["b_g"] == pytest.approx(b[0], rel=1e-6, abs=1e-9)
        assert r["b_t_mod"] == pytest.approx(b[1], rel=1e-6, abs=1e-9)
        assert r["b_secs"] == pytest.approx(b[2], rel=1e-6, abs=1e-12)
        pred = b0 + train[["g", "t_mod", "secs"]].to_numpy() @ b
        pred_spark = r["b0"] + train[["g", "t_mod", "secs"]].to_numpy() @ np.array([r["b_g"], r["b_t_mod"], r["b_secs"]])
        assert np.allclose(pred, pred_spark, rtol=1e-6)


def test_imputation_fills_only_what_it_can(spark):
    pdf = made_up_rows()
    out = ridge.impute_current(to_spark(spark, pdf)).toPandas().sort_values(["inverter", "ts"]).reset_index(drop=True)
    src = pdf.sort_values(["inverter", "ts"]).reset_index(drop=True)
    observed_v = src["v"].notna()
    assert np.allclose(out.loc[observed_v, "v_filled"], src.loc[observed_v, "v"])
    # Missing v with complete features is predicted; row 40 has no irradiance and stays empty.
    assert out.loc[~observed_v & src["g"].notna(), "v_filled"].notna().all()
    assert out.loc[src["g"].isna() & src["v"].isna(), "v_filled"].isna().all()
    both = src["i"].notna() & src["v"].notna()
    assert np.allclose(out.loc[both, "p_filled"], src.loc[both, "p"])
    filled = ~both & out["i_filled"].notna() & out["v_filled"].notna()
    assert np.allclose(out.loc[filled, "p_filled"], out.loc[filled, "i_filled"] * out.loc[filled, "v_filled"])


def test_models_meet_the_readings_without_a_shuffle(spark, capsys):
    columns = "site_id long, inverter string, mppt string, ts timestamp_ntz, i double, v double, p double, g double, t_mod double"
    rows = [(1, "A", "x", datetime(2024, 6, 1, 12, n), 1.0 + n, None if n == 3 else 600.0 + n, 1.0, 500.0 + n * n, 20.0) for n in range(8)]
    filled = ridge.impute_voltage(spark.createDataFrame(rows, columns))
    filled.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert filled.where("imputed").count() == 1
