"""Hand-built rows for the boundaries, ties and worked examples of each rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvsweep.functions import solar, timecol
from pvsweep.functions.strftime import compiled_pattern, parse_with_pattern
from pvsweep.operators import masks, ridge, weather
from pvsweep.operators.interpolate import interpolate_to_grid
from pvsweep.operators.irradiance import drop_night

KEY = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("inverter", T.StringType()),
        T.StructField("mppt", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)


def ts(h, m=0, s=0, day=1):
    return dt.datetime(2024, 3, day, h, m, s)


def rows_with(spark, cols, rows):
    schema = T.StructType(KEY.fields + [T.StructField(c, T.DoubleType()) for c in cols])
    return spark.createDataFrame(rows, schema)


def test_snap_ties_go_to_even_multiple(spark):
    df = spark.createDataFrame(
        [(ts(0, 5),), (ts(0, 15),), (ts(0, 25),), (ts(0, 4, 59),), (ts(0, 5, 1),)], "t timestamp_ntz"
    )
    got = [r[0] for r in df.select(timecol.snap(F.col("t"), F.lit(10))).collect()]
    assert got == [ts(0, 0), ts(0, 20), ts(0, 20), ts(0, 0), ts(0, 10)]


@pytest.mark.parametrize(
    "text, fmt, expected",
    [
        ("05/08/2024 07:45 PM", "%m/%d/%Y %I:%M %p", dt.datetime(2024, 5, 8, 19, 45)),
        ("05/08/2024 12:05 am", "%m/%d/%Y %I:%M %p", dt.datetime(2024, 5, 8, 0, 5)),
        ("20240405 1130", "%Y%m%d %H%M", dt.datetime(2024, 4, 5, 11, 30)),
        ("  1.3.2024  7:05 ", "%d.%m.%Y %H:%M", dt.datetime(2024, 3, 1, 7, 5)),
        ("2024-03-01 07:05:09", "%Y-%m-%d %H:%M:%S", dt.datetime(2024, 3, 1, 7, 5, 9)),
        ("2000-01-01 00:00:00", "%Y-%m-%d %H:%M:%S", dt.datetime(2000, 1, 1)),
        ("1.3.2024 7:05x", "%d.%m.%Y %H:%M", None),
        ("31.02.2024 07:05", "%d.%m.%Y %H:%M", None),
        ("#N/A", "%d.%m.%Y %H:%M", None),
        ("", "%d.%m.%Y %H:%M", None),
    ],
)
def test_strftime_parsing(spark, text, fmt, expected):
    df = spark.createDataFrame([(text, fmt)], "t string, f string")
    got = df.select(parse_with_pattern(F.col("t"), compiled_pattern(F.col("f")))).collect()[0][0]
    assert got == expected


def test_current_limit_keeps_the_multiplication_order(spark):
    inputs = spark.createDataFrame(
        [(1, "Inv01", "M1", 9.0, 2, 40.0, 20)],
        "site_id long, ag_level_2 string, ag_level_1 string, i_sc double, number_of_strings int, v_oc double, modules_per_string int",
    )
    limits = masks.input_limits(inputs)
    assert limits.collect()[0]["i_max"] == 21.599999999999998
    readings = rows_with(
        spark,
        ["i", "v", "p"],
        [
            (1, "Inv01", "M1", ts(10), 21.6, 500.0, 1.0),
            (1, "Inv01", "M1", ts(11), 0.0, 500.0, 1.0),
            (1, "Inv01", "M1", ts(12), 10.0, 800.0, 1.0),
            (1, "Inv01", "M1", ts(13), None, 500.0, 1.0),
            (1, "Inv01", "M1", ts(14), 21.599999999999998, 800.0, 2.0),
        ],
    )
    flag = {r["ts"].hour: r["ok"] for r in masks.current_flag(readings, limits).collect()}
    assert flag == {10: False, 11: False, 12: True, 13: False, 14: True}
    masked = {r["ts"].hour: (r["i"], r["v"], r["p"]) for r in masks.mask_current(readings, limits).collect()}
    assert masked[10] == (None, None, None)
    assert masked[11] == (0.0, 500.0, 1.0)
    assert masked[13] == (None, None, None)
    both = {r["ts"].hour: (r["i"], r["v"], r["p"]) for r in masks.mask_current_and_voltage(readings, limits).collect()}
    assert both[12] == (10.0, 800.0, 1.0)
    assert both[14] == (21.599999999999998, 800.0, 2.0)
    vflag = {r["ts"].hour: r["ok"] for r in masks.voltage_flag(readings, limits).collect()}
    assert vflag[12] is True and vflag[14] is True


def test_irradiance_flag_and_mask_bounds(spark):
    w = rows_with(
        spark,
        ["g", "t_amb", "t_mod", "wind"],
        [(1, "I", "M", ts(h), g, 20.0, 30.0, 2.0) for h, g in enumerate([200.0, 1200.0, 0.0, -1.0, 1200.5, 600.0])]
        + [(1, "I", "M", ts(7), None, 20.0, 30.0, 2.0)],
    )
    flag = {r["ts"].hour: r["ok"] for r in masks.irradiance_flag(w).collect()}
    assert flag == {0: False, 1: False, 2: False, 3: False, 4: False, 5: True, 7: False}
    m = {r["ts"].hour: (r["g"], r["t_amb"], r["t_mod"], r["wind"]) for r in masks.mask_irradiance(w).collect()}
    assert m[1] == (1200.0, 20.0, 30.0, 2.0)
    assert m[2] == (0.0, 20.0, 30.0, 2.0)
    assert m[3] == (None, None, None, 2.0)
    assert m[7] == (None, None, None, 2.0)


def test_fill_forward_backward_example(spark):
    w = rows_with(
        spark,
        ["g", "t_amb", "t_mod", "wind"],
        [(1, "I", "M", ts(h), g, None, None, None) for h, g in enumerate([None, 2.0, None, 5.0, None])]
        + [(2, "I", "M", ts(0), None, 1.0, None, None)],
    )
    got = weather.fill_forward_backward(w).orderBy("site_id", "ts").collect()
    assert [r["g"] for r in got[:5]] == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert got[5]["g"] is None and got[5]["t_amb"] == 1.0


def test_fill_crosses_days(spark):
    w = rows_with(
        spark,
        ["g", "t_amb", "t_mod", "wind"],
        [(1, "I", "M", ts(10, day=1), 7.0, None, None, None)]
        + [(1, "I", "M", ts(10, day=d), None, None, None, None) for d in range(2, 6)]
        + [(1, "I", "M", ts(10, day=6), 9.0, None, None, None)],
    )
    first = rows_with(spark, ["g", "t_amb", "t_mod", "wind"], [(1, "I", "M", ts(10, day=d), None, None, None, None) for d in range(1, 4)] + [(1, "I", "M", ts(10, day=4), 3.0, None, None, None)])
    assert [r["g"] for r in weather.fill_forward_backward(w).orderBy("ts").collect()] == [7.0] * 5 + [9.0]
    assert [r["g"] for r in weather.fill_forward_backward(first).orderBy("ts").collect()] == [3.0] * 4


def test_resample_mean_example(spark):
    sites = spark.createDataFrame([(1, 15, 5)], "site_id long, inv_step_min int, met_step_min int")
    w = rows_with(
        spark,
        ["g", "t_amb", "t_mod", "wind"],
        [
            (1, "I", "M", ts(10, 0), 100.0, None, None, None),
            (1, "I", "M", ts(10, 5), None, None, None, None),
            (1, "I", "M", ts(10, 10), 200.0, None, None, None),
            (1, "I", "M", ts(10, 40), 50.0, None, None, None),
        ],
    )
    got = {r["ts"]: r["g"] for r in weather.resample_mean(w, sites).collect()}
    assert got == {ts(10, 0): 150.0, ts(10, 15): None, ts(10, 30): 50.0}


def test_interpolation_example(spark):
    sites = spark.createDataFrame([(1, 10)], "site_id long, inv_step_min int")
    pts = [(0, 0.0), (10, 1.0), (30, 3.0), (40, 4.0), (50, 5.0), (90, 9.0)]
    readings = spark.createDataFrame(
        [(1, "I", "M", k, ts(8) + dt.timedelta(minutes=m), x, x) for k, (m, x) in enumerate(pts)],
        "site_id long, inverter string, mppt string, row_seq long, ts timestamp_ntz, i double, v double",
    )
    got = {(r["ts"] - ts(8)).seconds // 60: r["i"] for r in interpolate_to_grid(readings, sites).collect()}
    assert got[20] == pytest.approx(2.0)
    assert got[0] == 0.0 and got[90] == 9.0
    assert got[60] is None and got[70] is None and got[80] is None


def test_clearsky_anchor(spark):
    df = spark.createDataFrame([(10.0, 101325.0, 1364.0)], "z double, p double, e0 double")
    ghi, dni, dhi = solar.solis_clearsky(F.col("z"), F.col("p"), F.col("e0"))
    r = df.select(ghi, dni, dhi).collect()[0]
    assert r[0] == pytest.approx(1064.653, abs=1e-3)
    assert r[1] == pytest.approx(959.335, abs=1e-3)
    assert r[2] == pytest.approx(129.126, abs=1e-3)


def test_transposition_and_module_temperature_anchors(spark):
    df = spark.createDataFrame([(792.82, 800.0, 100.0, 30.0, 180.0, 30.0, 180.0)], "ghi double, dni double, dhi double, z double, az double, tilt double, saz double")
    poa = solar.isotropic_poa(*[F.col(c) for c in ("ghi", "dni", "dhi", "z", "az", "tilt", "saz")])
    assert df.select(poa).collect()[0][0] == pytest.approx(906.58, abs=0.01)
    t = spark.range(1).select(solar.sapm_module_temperature(F.lit(800.0), F.lit(20.0))).collect()[0][0]
    assert t == pytest.approx(42.751, abs=1e-3)


def test_erbs_edges(spark):
    df = spark.createDataFrame([(None, 30.0, 1367.0), (500.0, 88.0, 1367.0), (-3.0, 30.0, 1367.0)], "ghi double, z double, e0 double")
    dni, dhi = solar.erbs(F.col("ghi"), F.col("z"), F.col("e0"))
    got = df.select(dni, dhi).collect()
    assert tuple(got[0]) == (None, None)
    assert tuple(got[1]) == (0.0, 500.0)
    assert tuple(got[2]) == (0.0, -3.0)


def test_drop_night_threshold_is_strict(spark):
    readings = rows_with(spark, ["i", "v", "p"], [(1, "A", "M1", ts(6), 1.0, 1.0, 1.0), (1, "B", "M1", ts(6), 1.0, 1.0, 1.0), (1, "A", "M1", ts(7), 1.0, 1.0, 1.0), (1, "B", "M1", ts(7), 1.0, 1.0, 1.0)])
    cs = spark.createDataFrame(
        [(1, "A", ts(6), 10.0), (1, "B", ts(6), 10.0), (1, "A", ts(7), 0.0), (1, "B", ts(7), 10.1)],
        "site_id long, inverter string, ts timestamp_ntz, cs_g double",
    )
    daytime = cs.groupBy("site_id", "ts").agg(F.max("cs_g").alias("m")).where(F.col("m") > 10.0).select("site_id", "ts")
    got = drop_night(readings, daytime).collect()
    assert {r["ts"] for r in got} == {ts(7)} and len(got) == 2


def test_rounding_is_half_even(spark):
    from pvsweep.functions.rounding import round_half_even

    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (3.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == [0.12, 0.38, 2.5, 3.5]
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()] == [0.0, 0.0, 2.0, 4.0]


def test_plant_fill_method_threshold(spark):
    def plant(site, nulls_per_600):
        rows = []
        for k in range(200):
            miss = k < nulls_per_600
            rows.append((site, "I", "M", ts(0) + dt.timedelta(minutes=k), None if miss else 1.0, 1.0, 1.0))
        return rows

    masked = rows_with(spark, ["i", "v", "p"], plant(1, 3) + plant(2, 4))
    got = {r["site_id"]: r["fill_method"] for r in ridge.plant_fill_method(masked).collect()}
    assert got == {1: "fill", 2: "ridge"}
