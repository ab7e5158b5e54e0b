"""Compare a Spark result with the same question asked of DuckDB in plain SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("plants", "array_inputs", "inverter_readings", "weather_log", "tmy_lines", "zone_polygons")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the expected rows, matched as multisets."""
    cols = list(spark_df.columns)
    missing_cols = [c for c in cols if c not in expected.columns]
    if missing_cols or len(cols) != len(expected.columns):
        return [f"columns differ: spark {cols} vs sql {list(expected.columns)}"]
    got = spark_df.toPandas()
    exp = expected[cols]
    rows_g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    rows_e = [tuple(_norm(v) for v in r) for r in exp.itertuples(index=False, name=None)]
    problems = []
    if len(rows_g) != len(rows_e):
        problems.append(f"row count {len(rows_g)} vs {len(rows_e)}")

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)

    def key_part(r):
        return tuple(
            round(x, 6) if isinstance(x, float) else x for x in r
        )

    rows_g.sort(key=lambda r: sort_key(key_part(r)))
    rows_e.sort(key=lambda r: sort_key(key_part(r)))
    for g, e in zip(rows_g, rows_e):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            problems.append(f"spark {g} vs sql {e}")
            if len(problems) >= max_report:
                break
    return problems
