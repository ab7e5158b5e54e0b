"""Plain-SQL statements of what the jobs compute, for checking them with DuckDB.

Each constant is one SELECT over the raw tables registered as views under their own
names (``plants``, ``array_inputs``, ``inverter_readings``, ``weather_log``,
``tmy_lines``, ``zone_polygons``). They restate the jobs' rules row by row, with no
regard for scale, so that a test can compare a job's result with an independent
formulation. Shared steps (snapping, the repaired grid, weather parsing, sun position)
are common table expressions assembled below.
"""

from __future__ import annotations


def _snap(us: str, s: str) -> str:
    """Nearest multiple of ``s`` to ``us`` (both microseconds); exact halves to the even multiple."""
    rem = f"(((({us}) % ({s})) + ({s})) % ({s}))"
    lo = f"((({us}) - {rem}) // ({s}))"
    return f"(({lo} + CASE WHEN 2 * {rem} > ({s}) OR (2 * {rem} = ({s}) AND {lo} % 2 <> 0) THEN 1 ELSE 0 END) * ({s}))"


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _round2(x: str) -> str:
    """Two decimals, exact halves to even (NumPy's rint)."""
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


STRAY = "TIMESTAMP '2020-01-01 00:00:00'"

# Readings with NaN as null, the plant step ``s`` and the snapped time ``tus`` (µs since the epoch).
_READINGS = f"""
rd AS (
  SELECT r.site_id, r.inverter, r.mppt, r.row_seq, r.ts, r.received_at,
    {_nn('r.i')} AS i, {_nn('r.v')} AS v, {_nn('r.p')} AS p,
    CAST(pl.inv_freq AS BIGINT) * 60000000 AS s, epoch_us(r.ts) AS us, pl.time_zone AS off_h
  FROM inverter_readings r JOIN plants pl USING (site_id)
),
rs AS (SELECT *, {_snap('us', 's')} AS tus FROM rd),
good AS (SELECT * FROM rs WHERE ts >= {STRAY})"""

# The repaired grid: first-filed reading per input and step, every input of the plant on every step.
_REPAIRED = f"""{_READINGS},
first AS (
  SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY site_id, inverter, mppt, tus ORDER BY row_seq) = 1
),
spans AS (SELECT site_id, min(tus) AS a, max(tus) AS b, any_value(s) AS s FROM good GROUP BY site_id),
grid AS (
  SELECT sp.site_id, ai.ag_level_2 AS inverter, ai.ag_level_1 AS mppt, unnest(range(sp.a, sp.b + 1, sp.s)) AS tus
  FROM spans sp JOIN array_inputs ai USING (site_id)
),
logs AS (SELECT site_id, bool_or(power_column IS NOT NULL) AS logs_power FROM array_inputs GROUP BY site_id),
repaired AS (
  SELECT g.site_id, g.inverter, g.mppt, make_timestamp(g.tus) AS ts, f.i, f.v,
    CASE WHEN coalesce(lg.logs_power, false) THEN f.p ELSE f.i * f.v END AS p
  FROM grid g
  LEFT JOIN first f ON f.site_id = g.site_id AND f.inverter = g.inverter AND f.mppt = g.mppt AND f.tus = g.tus
  LEFT JOIN logs lg ON lg.site_id = g.site_id
)"""

# Polygon lookup of each plant's zone (even-odd rule, holes excluded, smallest polygon_id).
_TZ_LOOKUP = """
polys AS (SELECT * FROM zone_polygons QUALIFY row_number() OVER (PARTITION BY polygon_id) = 1),
rings AS (SELECT polygon_id, tz, generate_subscripts(rings, 1) AS ri, unnest(rings) AS ring FROM polys),
edges AS (
  SELECT polygon_id, tz, ri, ring[k] AS a, ring[k + 1] AS b
  FROM (SELECT *, unnest(range(1, len(ring))) AS k FROM rings)
),
crossings AS (
  SELECT p.site_id, e.polygon_id, e.tz, e.ri,
    sum(CASE WHEN ((e.a.lat > p.latitude) <> (e.b.lat > p.latitude))
         AND p.longitude < (e.b.lon - e.a.lon) * (p.latitude - e.a.lat) / (e.b.lat - e.a.lat) + e.a.lon
        THEN 1 ELSE 0 END) AS n
  FROM plants p, edges e GROUP BY ALL
),
inside AS (
  SELECT site_id, polygon_id, any_value(tz) AS tz,
    bool_or(ri = 1 AND n % 2 = 1) AS in_outer, bool_or(ri > 1 AND n % 2 = 1) AS in_hole
  FROM crossings GROUP BY site_id, polygon_id
),
tzhit AS (SELECT site_id, arg_min(tz, polygon_id) AS tz FROM inside WHERE in_outer AND NOT in_hole GROUP BY site_id),
zone AS (
  SELECT pl.site_id, coalesce(nullif(regexp_replace(pl.tz_name, '^\\s+|\\s+$', '', 'g'), ''), th.tz) AS zname,
    pl.time_zone AS off_h, pl.latitude, pl.longitude, pl.altitude
  FROM plants pl LEFT JOIN tzhit th USING (site_id)
)"""


def _to_utc(ts: str) -> str:
    """UTC wall time of local ``ts`` in the plant's zone (``zname``, else the fixed offset ``off_h``)."""
    later = f"timezone('UTC', timezone(zname, {ts}))"
    # A repeated wall time takes the earlier of its two instants.
    earlier = f"({later} - INTERVAL 1 HOUR)"
    return (
        f"CASE WHEN zname IS NULL THEN {ts} - to_microseconds(CAST(round(off_h * 3600000000) AS BIGINT)) "
        f"WHEN timezone(zname, timezone('UTC', {earlier})) = {ts} THEN {earlier} "
        f"ELSE {later} END"
    )


def _sun(t: str, p: str = "sun") -> str:
    """Sun position columns for relation ``t`` carrying ts_utc, latitude, longitude and altitude."""
    return f"""
{p}0 AS (SELECT *, (epoch_us(ts_utc) / 1e6) / 86400.0 - 10957.5 AS n FROM {t}),
{p}1 AS (
  SELECT *, 357.528 + 0.9856003 * n AS mm, 23.439 - 4e-7 * n AS eps FROM {p}0
),
{p}2 AS (
  SELECT *, 280.460 + 0.9856474 * n + 1.915 * sin(radians(mm)) + 0.020 * sin(radians(2 * mm)) AS lam FROM {p}1
),
{p}3 AS (
  SELECT *, degrees(atan2(cos(radians(eps)) * sin(radians(lam)), cos(radians(lam)))) AS ra,
    degrees(asin(sin(radians(eps)) * sin(radians(lam)))) AS dec FROM {p}2
),
{p}4 AS (SELECT *, 280.46061837 + 360.98564736629 * n + longitude - ra AS hh FROM {p}3),
{p}5 AS (
  SELECT *, degrees(asin(sin(radians(latitude)) * sin(radians(dec))
      + cos(radians(latitude)) * cos(radians(dec)) * cos(radians(hh)))) AS el,
    100 * pow((44331.514 - altitude) / 11880.516, 1 / 0.1902632) AS press FROM {p}4
),
{p} AS (
  SELECT *, 90 - el AS zenith,
    90 - el - CASE WHEN el >= -0.83337
      THEN (press / 101000) * (283.0 / 285.0) * 1.02 / (60 * tan(radians(el + 10.3 / (el + 5.11)))) ELSE 0 END
      AS apparent_zenith,
    (((degrees(atan2(sin(radians(hh)), cos(radians(hh)) * sin(radians(latitude))
        - tan(radians(dec)) * cos(radians(latitude)))) + 180) % 360) + 360) % 360 AS azimuth,
    1366.1 * (1.00011 + 0.034221 * cos(radians(360.0 * (dayofyear(ts_utc) - 1) / 365))
      + 0.00128 * sin(radians(360.0 * (dayofyear(ts_utc) - 1) / 365))
      + 0.000719 * cos(2 * radians(360.0 * (dayofyear(ts_utc) - 1) / 365))
      + 0.000077 * sin(2 * radians(360.0 * (dayofyear(ts_utc) - 1) / 365))) AS e0
  FROM {p}5
)"""


# Clear-sky horizontal components (simplified Solis) over ``sun``.
_CLEARSKY = """
cs0 AS (
  SELECT *, ln(press / 101325) AS q, greatest(cos(radians(apparent_zenith)), 1e-30) AS sc FROM sun
),
cs AS (
  SELECT *, e0 * (1.1782 + 0.071 * q) * exp(-(0.394 + 0.1079 * q) / pow(sc, 0.405181)) * sc AS cs_ghi,
    e0 * (1.1782 + 0.071 * q) * exp(-(0.512 + 0.1389 * q) / pow(sc, 0.498705)) AS cs_dni,
    e0 * (1.1782 + 0.071 * q) * exp(-(2.514609 - 0.169968355 * q) / pow(sc, 0.17563 + q / 33.2)) AS cs_dhi
  FROM cs0
)"""


def _poa(ghi: str, dni: str, dhi: str, z: str, az: str, tilt: str, saz: str) -> str:
    cos_aoi = f"(cos(radians({tilt})) * cos(radians({z})) + sin(radians({tilt})) * sin(radians({z})) * cos(radians({az} - {saz})))"
    return (
        f"(greatest({dni} * {cos_aoi}, 0) + {dhi} * (1 + cos(radians({tilt}))) / 2 "
        f"+ 0.25 * {ghi} * (1 - cos(radians({tilt}))) / 2)"
    )


# Daytime (site_id, ts) of the repaired grid: any input's clear-sky plane irradiance above 10 W/m2.
_DAYTIME = f"""{_REPAIRED},{_TZ_LOOKUP},
times AS (
  SELECT t.site_id, t.ts, {_to_utc('t.ts')} AS ts_utc, z.latitude, z.longitude, z.altitude
  FROM (SELECT DISTINCT site_id, ts FROM repaired) t JOIN zone z USING (site_id)
),{_sun('times')},{_CLEARSKY},
csg AS (
  SELECT cs.site_id, cs.ts, ai.ag_level_2 AS inverter, ai.ag_level_1 AS mppt,
    {_poa('cs.cs_ghi', 'cs.cs_dni', 'cs.cs_dhi', 'cs.apparent_zenith', 'cs.azimuth', 'ai.surface_tilt', 'ai.surface_azimuth')} AS cs_g
  FROM cs JOIN array_inputs ai USING (site_id)
),
daytime AS (SELECT site_id, ts FROM csg GROUP BY site_id, ts HAVING max(cs_g) > 10),
day_rows AS (SELECT r.* FROM repaired r SEMI JOIN daytime d ON r.site_id = d.site_id AND r.ts = d.ts),
limits AS (
  SELECT site_id, ag_level_2 AS inverter, ag_level_1 AS mppt,
    (1.2 * i_sc) * number_of_strings AS i_max, v_oc * modules_per_string AS v_max
  FROM array_inputs
),
masked AS (
  SELECT d.site_id, d.inverter, d.mppt, d.ts,
    CASE WHEN ok THEN d.i END AS i, CASE WHEN ok THEN d.v END AS v, CASE WHEN ok THEN d.p END AS p
  FROM (
    SELECT d.*, coalesce(d.i BETWEEN 0 AND l.i_max AND d.v BETWEEN 0 AND l.v_max, false) AS ok
    FROM day_rows d LEFT JOIN limits l USING (site_id, inverter, mppt)
  ) d
)"""


def _cell(k: str) -> str:
    t = f"regexp_replace(f.cells[{k}], '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {k} >= 1 AND regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END"


# strptime field patterns for the supported directives (as Python's strptime reads them).
_FIELD_PATTERNS = [
    ("%d", r"(3[01]|[12]\d|0[1-9]|[1-9]| [1-9])"),
    ("%m", r"(1[0-2]|0[1-9]|[1-9])"),
    ("%Y", r"(\d\d\d\d)"),
    ("%H", r"(2[0-3]|[0-1]\d|\d)"),
    ("%I", r"(1[0-2]|0[1-9]|[1-9])"),
    ("%M", r"([0-5]\d|\d)"),
    ("%S", r"(6[0-1]|[0-5]\d|\d)"),
    ("%p", r"(am|pm)"),
]


def _pattern_regex(fmt: str) -> str:
    rx = f"regexp_replace(regexp_replace({fmt}, '([\\\\.\\[\\]{{}}()*+?^$|])', '\\\\\\1', 'g'), '\\s+', '\\\\s+', 'g')"
    for d, pat in _FIELD_PATTERNS:
        rx = f"replace({rx}, '{d}', '{pat}')"
    return f"('^' || {rx} || '$')"


def _field(d: str) -> str:
    return f"trim(grp[list_position(dirs, '{d}')])"


# Parsed, snapped, de-duplicated weather rows and the per-plant weather grid.
_WEATHER_ROWS = f"""
wp0 AS (
  SELECT w.site_id, w.row_seq, w.cells, regexp_replace(w.ts_text, '^\\s+|\\s+$', '', 'g') AS txt,
    pl.date_format_meteo AS fmt, CAST(pl.meteo_freq AS BIGINT) * 60000000 AS s
  FROM weather_log w JOIN plants pl USING (site_id)
  WHERE w.row_seq >= 2
),
wp1 AS (SELECT *, {_pattern_regex('fmt')} AS rx, regexp_extract_all(fmt, '%[dmYHIMSp]') AS dirs FROM wp0),
wp2 AS (
  SELECT *, CASE WHEN NOT regexp_matches(fmt, '%[^dmYHIMSp]|%$') AND length(txt) > 0 AND regexp_full_match(txt, rx, 'i')
    THEN string_split(regexp_replace(txt, rx || '()()()()()()()()', '\\1|\\2|\\3|\\4|\\5|\\6|\\7|\\8', 'i'), '|') END AS grp
  FROM wp1
),
wp3 AS (
  SELECT *, coalesce(CAST({_field('%Y')} AS INTEGER), 1900) AS yy, coalesce(CAST({_field('%m')} AS INTEGER), 1) AS mo,
    coalesce(CAST({_field('%d')} AS INTEGER), 1) AS dd,
    CASE WHEN list_position(dirs, '%I') IS NOT NULL
      THEN CAST({_field('%I')} AS INTEGER) % 12 + CASE WHEN lower({_field('%p')}) = 'pm' THEN 12 ELSE 0 END
      ELSE coalesce(CAST({_field('%H')} AS INTEGER), 0) END AS hh,
    coalesce(CAST({_field('%M')} AS INTEGER), 0) AS mi, coalesce(CAST({_field('%S')} AS INTEGER), 0) AS ss
  FROM wp2
),
wparsed AS (
  SELECT site_id, row_seq, cells, s,
    CASE WHEN grp IS NOT NULL AND ss < 60
      THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', yy, mo, dd, hh, mi, ss), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM wp3
),
wsnapped AS (SELECT *, {_snap('epoch_us(ts)', 's')} AS tus FROM wparsed WHERE ts IS NOT NULL),
wgood AS (SELECT * FROM wsnapped WHERE ts >= {STRAY}),
wfirst AS (SELECT * FROM wgood QUALIFY row_number() OVER (PARTITION BY site_id, tus ORDER BY row_seq) = 1),
wspan AS (SELECT site_id, min(tus) AS a, max(tus) AS b, any_value(s) AS s FROM wgood GROUP BY site_id),
wgrid AS (SELECT site_id, unnest(range(a, b + 1, s)) AS tus FROM wspan)"""

_WEATHER = f"""{_WEATHER_ROWS},
weather AS (
  SELECT g.site_id, ai.ag_level_2 AS inverter, ai.ag_level_1 AS mppt, make_timestamp(g.tus) AS ts,
    {_cell('ai.irradiance_column')} AS g, {_cell('ai.temperature_column')} AS t_amb,
    {_cell('ai.modtemperature_column')} AS t_mod, {_cell('ai.windspeed_column')} AS wind
  FROM wgrid g JOIN array_inputs ai USING (site_id)
  LEFT JOIN wfirst f ON f.site_id = g.site_id AND f.tus = g.tus
)"""


def _ffill(c: str) -> str:
    return (
        f"coalesce({c}, last_value({c} IGNORE NULLS) OVER wf, first_value({c} IGNORE NULLS) OVER wb) AS {c}"
    )


_FILL_WINDOWS = """WINDOW wf AS (PARTITION BY site_id, inverter, mppt ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  wb AS (PARTITION BY site_id, inverter, mppt ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

_FILLED = f"""{_WEATHER},
filled AS (
  SELECT site_id, inverter, mppt, ts, {_ffill('g')}, {_ffill('t_amb')}, {_ffill('t_mod')}, {_ffill('wind')}
  FROM weather {_FILL_WINDOWS}
)"""

# ---------------------------------------------------------------------------------------
SITE_CONFIG_SQL = """
SELECT site_id, regexp_replace(system_name, '^\\s+|\\s+$', '', 'g') AS system_name, replace(city, ' ', '') AS city,
  latitude, longitude, altitude, time_zone AS utc_offset_h,
  nullif(regexp_replace(tz_name, '^\\s+|\\s+$', '', 'g'), '') AS tz,
  upper(regexp_replace(irradiance_type, '^\\s+|\\s+$', '', 'g')) AS irradiance_type,
  date_format, date_format_meteo, CAST(inv_freq AS INTEGER) AS inv_step_min, CAST(meteo_freq AS INTEGER) AS met_step_min
FROM plants"""

ARRAY_CONFIG_SQL = """
SELECT site_id, ag_level_2 AS inverter, ag_level_1 AS mppt, input_name, surface_tilt, surface_azimuth,
  (1.2 * i_sc) * number_of_strings AS i_max, v_oc * modules_per_string AS v_max,
  alpha / 100 AS alpha, beta / 100 AS beta, gamma / 100 AS gamma, installed_capacity * 1000 AS installed_capacity_w
FROM array_inputs"""

CHANNEL_MAP_SQL = """
SELECT * FROM (
  SELECT site_id, ag_level_2 AS inverter, ag_level_1 AS mppt, 'I' AS curve, 'inverter' AS sheet, current_column AS channel FROM array_inputs
  UNION ALL SELECT site_id, ag_level_2, ag_level_1, 'V', 'inverter', voltage_column FROM array_inputs
  UNION ALL SELECT site_id, ag_level_2, ag_level_1, 'P', 'inverter', power_column FROM array_inputs
  UNION ALL SELECT site_id, ag_level_2, ag_level_1, 'G', 'weather', irradiance_column FROM array_inputs
  UNION ALL SELECT site_id, ag_level_2, ag_level_1, 'Tamb', 'weather', temperature_column FROM array_inputs
  UNION ALL SELECT site_id, ag_level_2, ag_level_1, 'Tmod', 'weather', modtemperature_column FROM array_inputs
  UNION ALL SELECT site_id, ag_level_2, ag_level_1, 'W', 'weather', windspeed_column FROM array_inputs
) WHERE channel IS NOT NULL"""

SITE_TIMEZONE_SQL = f"""WITH {_TZ_LOOKUP}
SELECT p.site_id, t.tz FROM plants p LEFT JOIN tzhit t USING (site_id)"""

SNAP_TO_GRID_SQL = f"""WITH {_READINGS}
SELECT site_id, row_seq, make_timestamp(tus) AS ts_snapped FROM rs"""

DEDUP_TIMESTAMPS_SQL = f"""WITH {_READINGS}
SELECT site_id, inverter, mppt, make_timestamp(tus) AS ts, row_seq, i, v, p FROM rs
QUALIFY row_number() OVER (PARTITION BY site_id, inverter, mppt, tus ORDER BY row_seq) = 1"""

COMPLETE_GRID_SQL = f"""WITH {_REPAIRED},
seen AS (SELECT DISTINCT site_id, inverter, mppt, tus FROM good)
SELECT g.site_id, g.inverter, g.mppt, make_timestamp(g.tus) AS ts, s.tus IS NOT NULL AS observed
FROM grid g LEFT JOIN seen s ON s.site_id = g.site_id AND s.inverter = g.inverter AND s.mppt = g.mppt AND s.tus = g.tus"""

OUTAGE_EPISODES_SQL = f"""WITH {_REPAIRED},
seen AS (SELECT DISTINCT site_id, inverter, mppt, tus FROM good),
cg AS (
  SELECT g.site_id, g.inverter, g.mppt, g.tus, g.tus // sp.s AS k, s.tus IS NOT NULL AS observed
  FROM grid g JOIN spans sp USING (site_id)
  LEFT JOIN seen s ON s.site_id = g.site_id AND s.inverter = g.inverter AND s.mppt = g.mppt AND s.tus = g.tus
),
missing AS (
  SELECT *, k - row_number() OVER (PARTITION BY site_id, inverter, mppt ORDER BY k) AS run FROM cg WHERE NOT observed
)
SELECT site_id, inverter, mppt, make_timestamp(min(tus)) AS start_ts, make_timestamp(max(tus)) AS end_ts, count(*) AS n_steps
FROM missing GROUP BY site_id, inverter, mppt, run"""

TIMESTAMP_AUDIT_SQL = f"""WITH {_READINGS},
tot AS (
  SELECT site_id, inverter, mppt, count(*) AS n_rows, count(*) FILTER (WHERE ts < {STRAY}) AS n_stray
  FROM rs GROUP BY ALL
),
ooo AS (
  SELECT site_id, inverter, mppt, count(*) FILTER (WHERE ts < mb) AS n_out_of_order FROM (
    SELECT *, max(ts) OVER (PARTITION BY site_id, inverter, mppt ORDER BY row_seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM good
  ) GROUP BY ALL
),
slots AS (SELECT site_id, inverter, mppt, tus, any_value(s) AS s, count(*) AS n FROM good GROUP BY ALL),
gaps AS (
  SELECT *, (tus - lag(tus) OVER (PARTITION BY site_id, inverter, mppt ORDER BY tus)) // s - 1 AS gap FROM slots
),
agg AS (
  SELECT site_id, inverter, mppt, sum(n) - count(*) AS n_duplicate,
    (max(tus) - min(tus)) // any_value(s) + 1 - count(*) AS n_missing, coalesce(max(gap), 0) AS longest_gap_steps
  FROM gaps GROUP BY ALL
)
SELECT t.site_id, t.inverter, t.mppt, t.n_rows, t.n_stray, coalesce(o.n_out_of_order, 0) AS n_out_of_order,
  coalesce(a.n_duplicate, 0) AS n_duplicate, coalesce(a.n_missing, 0) AS n_missing,
  coalesce(a.longest_gap_steps, 0) AS longest_gap_steps
FROM tot t LEFT JOIN ooo o USING (site_id, inverter, mppt) LEFT JOIN agg a USING (site_id, inverter, mppt)"""

DROP_REPEATED_ROWS_SQL = """
WITH a AS (
  SELECT * FROM inverter_readings
  QUALIFY row_number() OVER (PARTITION BY site_id, inverter, mppt, i, v, p ORDER BY row_seq) = 1
)
SELECT site_id, inverter, mppt, row_seq, ts, i, v, p FROM a
QUALIFY row_number() OVER (PARTITION BY site_id, inverter, mppt, ts ORDER BY row_seq) = 1"""

INFER_STEP_SQL = """
WITH d AS (SELECT DISTINCT site_id, inverter, mppt, ts FROM inverter_readings),
f AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, inverter, mppt ORDER BY ts) AS rk FROM d
),
g AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY site_id, inverter, mppt ORDER BY ts)) AS diff
  FROM f WHERE rk <= 10
)
SELECT site_id, inverter, mppt, CAST(count(*) AS INTEGER) AS n_used,
  CASE WHEN count(*) >= 3 AND min(diff) = max(diff) THEN CAST(min(diff) // 1000000 AS BIGINT) END AS step_seconds
FROM g GROUP BY ALL"""

LOCAL_TO_UTC_SQL = f"""WITH {_TZ_LOOKUP}
SELECT r.site_id, r.row_seq, {_to_utc('r.ts')} AS ts_utc FROM inverter_readings r JOIN zone USING (site_id)"""

UTC_TO_LOCAL_SQL = f"""WITH {_TZ_LOOKUP}
SELECT r.site_id, r.row_seq,
  CASE WHEN zname IS NOT NULL THEN timezone(zname, r.received_at)
  ELSE timezone('UTC', r.received_at) + to_microseconds(CAST(round(off_h * 3600000000) AS BIGINT)) END AS received_local
FROM inverter_readings r JOIN zone USING (site_id)"""

SHIFT_BY_MAX_OFFSET_SQL = f"""WITH {_TZ_LOOKUP},
loc AS (
  SELECT r.site_id, r.row_seq, r.ts,
    CASE WHEN zname IS NOT NULL THEN timezone(zname, timezone('UTC', r.ts))
    ELSE r.ts + to_microseconds(CAST(round(off_h * 3600000000) AS BIGINT)) END AS local
  FROM inverter_readings r JOIN zone USING (site_id)
),
o AS (SELECT *, (epoch_us(local) - epoch_us(ts)) // 1000000 AS off FROM loc),
mx AS (SELECT site_id, arg_max(off, 2 * abs(off) + CASE WHEN off > 0 THEN 1 ELSE 0 END) AS o FROM o GROUP BY site_id)
SELECT o.site_id, o.row_seq, o.local - to_seconds(2 * mx.o) AS ts_shifted FROM o JOIN mx USING (site_id)"""

REPAIR_INVERTER_READINGS_SQL = f"""WITH {_REPAIRED}
SELECT site_id, inverter, mppt, ts, i, v, p FROM repaired"""

DERIVE_POWER_SQL = f"""WITH {_REPAIRED}
SELECT site_id, inverter, mppt, ts, p FROM repaired"""

RESHAPE_TO_LONG_SQL = f"""WITH {_REPAIRED}
SELECT site_id, inverter || '-' || mppt AS input_name, curve, ts, value FROM (
  SELECT site_id, inverter, mppt, ts, 'I' AS curve, i AS value FROM repaired
  UNION ALL SELECT site_id, inverter, mppt, ts, 'V', v FROM repaired
  UNION ALL SELECT site_id, inverter, mppt, ts, 'P', p FROM repaired
)"""

_WITH_LIMITS = f"""WITH {_REPAIRED},
lim AS (
  SELECT r.*, (1.2 * a.i_sc) * a.number_of_strings AS i_max, a.v_oc * a.modules_per_string AS v_max
  FROM repaired r LEFT JOIN array_inputs a
    ON a.site_id = r.site_id AND a.ag_level_2 = r.inverter AND a.ag_level_1 = r.mppt
)"""

CURRENT_FLAG_SQL = f"""{_WITH_LIMITS}
SELECT site_id, inverter, mppt, ts, coalesce(i > 0 AND i <= i_max, false) AS ok FROM lim"""

VOLTAGE_FLAG_SQL = f"""{_WITH_LIMITS}
SELECT site_id, inverter, mppt, ts, coalesce(v > 0 AND v <= v_max, false) AS ok FROM lim"""

MASK_CURRENT_SQL = f"""{_WITH_LIMITS}
SELECT site_id, inverter, mppt, ts,
  CASE WHEN i BETWEEN 0 AND i_max THEN i END AS i, CASE WHEN i BETWEEN 0 AND i_max THEN v END AS v,
  CASE WHEN i BETWEEN 0 AND i_max THEN p END AS p
FROM lim"""

MASK_VOLTAGE_SQL = f"""{_WITH_LIMITS},
mc AS (
  SELECT site_id, inverter, mppt, ts, v_max,
    CASE WHEN i BETWEEN 0 AND i_max THEN i END AS i, CASE WHEN i BETWEEN 0 AND i_max THEN v END AS v,
    CASE WHEN i BETWEEN 0 AND i_max THEN p END AS p
  FROM lim
)
SELECT site_id, inverter, mppt, ts,
  CASE WHEN v BETWEEN 0 AND v_max THEN i END AS i, CASE WHEN v BETWEEN 0 AND v_max THEN v END AS v,
  CASE WHEN v BETWEEN 0 AND v_max THEN p END AS p
FROM mc"""

MASK_NEGATIVE_SQL = f"""WITH {_REPAIRED}
SELECT site_id, inverter, mppt, ts, CASE WHEN i < 0 THEN NULL ELSE i END AS i,
  CASE WHEN v < 0 THEN NULL ELSE v END AS v, CASE WHEN p < 0 THEN NULL ELSE p END AS p
FROM repaired"""

INPUT_NAMES_SQL = """
WITH f AS (SELECT site_id, inverter, mppt, min(row_seq) AS first_row FROM inverter_readings GROUP BY ALL)
SELECT site_id, inverter || '-' || mppt AS input_name,
  CAST(rank() OVER (PARTITION BY site_id ORDER BY first_row) AS INTEGER) AS position,
  rank() OVER (PARTITION BY site_id ORDER BY first_row) = 1 AS is_default
FROM f"""

DATA_POINTS_SQL = """
WITH n AS (SELECT site_id, count(*) AS n_rows FROM inverter_readings GROUP BY site_id),
c AS (SELECT site_id, CASE WHEN bool_or(power_column IS NOT NULL) THEN 3 ELSE 2 END AS curves FROM array_inputs GROUP BY site_id)
SELECT n.site_id, n.n_rows, n.n_rows * coalesce(c.curves, 2) AS data_points, n.n_rows * coalesce(c.curves, 2) / 1000.0 AS data_points_k
FROM n LEFT JOIN c USING (site_id)"""

LATE_ARRIVAL_STATS_SQL = f"""WITH {_READINGS},
d AS (
  SELECT site_id, (epoch_us(received_at) - (us - CAST(round(off_h * 3600000000) AS BIGINT))) AS delay_us FROM good
)
SELECT site_id, count(*) AS n_rows, count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
  CAST(floor(max(delay_us) / 1e6) AS BIGINT) AS max_delay_s,
  {_round2('100.0 * count(*) FILTER (WHERE delay_us > 3600000000) / count(*)')} AS late_pct
FROM d GROUP BY site_id"""

CLOCK_DRIFT_REPORT_SQL = f"""WITH {_READINGS}
SELECT site_id, inverter, mppt, count(*) AS n_rows, count(*) FILTER (WHERE us <> tus) AS n_off_grid,
  coalesce(max(abs(us - tus)) // 1000000, 0) AS max_abs_offset_s
FROM good GROUP BY ALL"""

PARSE_TIMESTAMPS_SQL = f"""WITH {_WEATHER_ROWS}
SELECT site_id, row_seq, ts FROM wparsed"""

QUARANTINE_BAD_WEATHER_ROWS_SQL = f"""WITH {_WEATHER_ROWS},
firsts AS (SELECT site_id, tus, min(row_seq) AS first_row FROM wgood GROUP BY ALL),
c AS (
  SELECT p.site_id, p.row_seq,
    CASE WHEN p.ts IS NULL THEN 'bad_time'
      WHEN p.ts < {STRAY} THEN 'stray_time'
      WHEN p.row_seq > f.first_row THEN 'duplicate_time'
      WHEN list_bool_or(list_transform(p.cells, lambda x: NOT coalesce(regexp_full_match(
        regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false))) THEN 'bad_cell'
    END AS reason
  FROM wparsed p
  LEFT JOIN firsts f ON f.site_id = p.site_id AND f.tus = {_snap('epoch_us(p.ts)', 'p.s')}
)
SELECT site_id, row_seq, reason FROM c WHERE reason IS NOT NULL"""

INGEST_WEATHER_SHEETS_SQL = f"""WITH {_WEATHER}
SELECT site_id, inverter, mppt, ts, g, t_amb, t_mod, wind FROM weather"""

IRRADIANCE_SENSORS_SQL = f"""WITH {_WEATHER_ROWS},
ch AS (
  SELECT site_id, channel, 'Irr' || CAST(dense_rank() OVER (PARTITION BY site_id ORDER BY channel) AS VARCHAR) AS sensor
  FROM (SELECT DISTINCT site_id, irradiance_column AS channel FROM array_inputs WHERE irradiance_column IS NOT NULL)
)
SELECT g.site_id, ch.sensor, ch.channel, make_timestamp(g.tus) AS ts, {_cell('ch.channel')} AS g
FROM wgrid g JOIN ch USING (site_id) LEFT JOIN wfirst f ON f.site_id = g.site_id AND f.tus = g.tus"""

FILL_FORWARD_BACKWARD_SQL = f"""WITH {_FILLED}
SELECT site_id, inverter, mppt, ts, g, t_amb, t_mod, wind FROM filled"""

RESAMPLE_MEAN_SQL = f"""WITH {_WEATHER},
b AS (
  SELECT w.*, CAST(pl.inv_freq AS BIGINT) * 60000000 AS st, pl.inv_freq = pl.meteo_freq AS same,
    epoch_us(CAST(w.ts AS DATE)) + ((epoch_us(w.ts) - epoch_us(CAST(w.ts AS DATE))) // (CAST(pl.inv_freq AS BIGINT) * 60000000))
      * (CAST(pl.inv_freq AS BIGINT) * 60000000) AS bus
  FROM weather w JOIN plants pl USING (site_id)
),
m AS (SELECT site_id, inverter, mppt, bus, avg(g) AS g, avg(t_amb) AS t_amb, avg(t_mod) AS t_mod, avg(wind) AS wind FROM b GROUP BY ALL),
sp AS (SELECT site_id, inverter, mppt, min(bus) AS a, max(bus) AS z, any_value(st) AS st FROM b GROUP BY ALL),
days AS (SELECT site_id, inverter, mppt, a, z, st, unnest(range(a // 86400000000, z // 86400000000 + 1)) AS dn FROM sp),
gr AS (
  SELECT site_id, inverter, mppt, unnest(range(dn * 86400000000, (dn + 1) * 86400000000, st)) AS bus, a, z FROM days
)
SELECT gr.site_id, gr.inverter, gr.mppt, make_timestamp(gr.bus) AS ts, m.g, m.t_amb, m.t_mod, m.wind
FROM gr LEFT JOIN m USING (site_id, inverter, mppt, bus) WHERE gr.bus BETWEEN gr.a AND gr.z"""

IRRADIANCE_FLAG_SQL = f"""WITH {_FILLED}
SELECT site_id, inverter, mppt, ts, coalesce(g > 200 AND g < 1200, false) AS ok FROM filled"""

MASK_IRRADIANCE_SQL = f"""WITH {_FILLED}
SELECT site_id, inverter, mppt, ts, CASE WHEN g BETWEEN 0 AND 1200 THEN g END AS g,
  CASE WHEN g BETWEEN 0 AND 1200 THEN t_amb END AS t_amb, CASE WHEN g BETWEEN 0 AND 1200 THEN t_mod END AS t_mod, wind
FROM filled"""

WEATHER_MISSING_SQL = f"""WITH {_WEATHER},
d AS (
  SELECT w.*, m.irradiance_column, m.temperature_column, m.modtemperature_column
  FROM weather w JOIN (
    SELECT site_id, max(irradiance_column) AS irradiance_column, max(temperature_column) AS temperature_column,
      max(modtemperature_column) AS modtemperature_column
    FROM array_inputs GROUP BY site_id
  ) m USING (site_id)
  WHERE hour(w.ts) * 3600 + minute(w.ts) * 60 + second(w.ts) BETWEEN 6 * 3600 AND 20 * 3600
),
l AS (
  SELECT site_id, 'G' AS curve, g AS value FROM d WHERE irradiance_column IS NOT NULL
  UNION ALL SELECT site_id, 'Tamb', t_amb FROM d WHERE temperature_column IS NOT NULL
  UNION ALL SELECT site_id, 'Tmod', t_mod FROM d WHERE modtemperature_column IS NOT NULL
)
SELECT site_id, curve, {_round2('100.0 * count(*) FILTER (WHERE value IS NULL) / count(*)')} AS missing_pct
FROM l GROUP BY site_id, curve"""

WEATHER_BOX_STATS_SQL = f"""WITH {_WEATHER},
l AS (
  SELECT site_id, inverter, mppt, 'G' AS curve, g AS value FROM weather WHERE g IS NOT NULL
  UNION ALL SELECT site_id, inverter, mppt, 'Tmod', t_mod FROM weather WHERE t_mod IS NOT NULL
),
q AS (
  SELECT site_id, inverter, mppt, curve, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY ALL
)
SELECT q.site_id, q.inverter, q.mppt, q.curve, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN l USING (site_id, inverter, mppt, curve) GROUP BY ALL"""

WEATHER_DENSITY_SQL = f"""WITH {_FILLED},
c AS (
  SELECT site_id, inverter, mppt, g / 50.0 AS x, t_amb / 2.0 AS y FROM filled WHERE g > 10 AND t_amb IS NOT NULL
),
d AS (
  SELECT *, ceil(x - 0.5) AS ax, ceil(y - 0.5) AS ay, ceil(x) - 0.5 AS bx, ceil(y) - 0.5 AS b_y FROM c
),
e AS (
  SELECT *, (x - ax) * (x - ax) + (y - ay) * (y - ay) <= (x - bx) * (x - bx) + (y - b_y) * (y - b_y) AS use_a FROM d
)
SELECT site_id, inverter, mppt, CASE WHEN use_a THEN ax ELSE bx END * 50.0 AS g_centre,
  CASE WHEN use_a THEN ay ELSE b_y END * 2.0 AS t_centre, count(*) AS n
FROM e GROUP BY ALL"""

PARSE_TMY_FILES_SQL = """
WITH h AS (SELECT site_id, min(line_no) AS hn FROM tmy_lines WHERE starts_with(line, 'time(UTC)') GROUP BY site_id),
d AS (
  SELECT t.site_id, t.line_no, trim(split_part(t.line, ',', 1)) AS stamp, trim(split_part(t.line, ',', 2)) AS t2m_text
  FROM tmy_lines t JOIN h USING (site_id)
  WHERE t.line_no > h.hn AND regexp_full_match(trim(split_part(t.line, ',', 1)), '[0-9]{8}:[0-9]{4}')
)
SELECT site_id, CAST(substr(stamp, 5, 2) AS INTEGER) AS month, CAST(substr(stamp, 7, 2) AS INTEGER) AS day,
  CAST(substr(stamp, 10, 2) AS INTEGER) AS hour, CAST(substr(stamp, 1, 4) AS INTEGER) AS source_year,
  TRY_CAST(t2m_text AS DOUBLE) AS t2m
FROM d
QUALIFY row_number() OVER (PARTITION BY site_id, substr(stamp, 5, 2), substr(stamp, 7, 2), substr(stamp, 10, 2) ORDER BY line_no) = 1"""

SOLAR_POSITION_SQL = f"""{_DAYTIME.replace('WITH', '', 0)}
SELECT site_id, ts, zenith, apparent_zenith, azimuth FROM sun"""

CLEARSKY_HORIZONTAL_SQL = f"""SELECT site_id, ts, cs_ghi, cs_dni, cs_dhi FROM cs"""

CLEARSKY_POA_SQL = """SELECT r.site_id, r.inverter, r.mppt, r.ts, c.cs_g FROM repaired r
JOIN csg c USING (site_id, inverter, mppt, ts)"""

DROP_NIGHT_SQL = """SELECT site_id, inverter, mppt, ts, i, v, p FROM day_rows"""

INPUT_AVAILABILITY_SQL = f"""SELECT site_id, inverter, mppt, inverter || '-' || mppt AS input_name,
  {_round2('100.0 * ((count(*) FILTER (WHERE i IS NULL) + count(*) FILTER (WHERE v IS NULL)) / 2.0) / count(*)')} AS missing_pct,
  100.0 - {_round2('100.0 * ((count(*) FILTER (WHERE i IS NULL) + count(*) FILTER (WHERE v IS NULL)) / 2.0) / count(*)')} AS available_pct
FROM day_rows GROUP BY ALL"""

WORST_INPUTS_TOP3_SQL = f"""SELECT site_id, CAST(rk AS INTEGER) AS rank, input_name, missing_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY missing_pct DESC, input_name) AS rk FROM (
    SELECT site_id, inverter || '-' || mppt AS input_name,
      {_round2('100.0 * ((count(*) FILTER (WHERE i IS NULL) + count(*) FILTER (WHERE v IS NULL)) / 2.0) / count(*)')} AS missing_pct
    FROM day_rows GROUP BY site_id, inverter, mppt
  )
) WHERE rk <= 3"""

FLEET_DAILY_AVAILABILITY_SQL = f"""SELECT site_id, CAST(ts AS DATE) AS day, count(*) AS expected,
  count(*) FILTER (WHERE i IS NOT NULL AND v IS NOT NULL) AS present,
  {_round2('100.0 * count(*) FILTER (WHERE i IS NOT NULL AND v IS NOT NULL) / count(*)')} AS availability_pct
FROM day_rows GROUP BY site_id, CAST(ts AS DATE)"""

_NULLS = "(CASE WHEN i IS NULL THEN 1 ELSE 0 END + CASE WHEN v IS NULL THEN 1 ELSE 0 END + CASE WHEN p IS NULL THEN 1 ELSE 0 END)"

OUTLIER_RATE_SQL = f"""SELECT a.site_id,
  CASE WHEN a.a <> 0 THEN {_round2('b.b / a.a')} END AS outlier_ratio,
  {_round2('100.0 * (b.b - a.a) / a.cells')} AS outlier_pct
FROM (SELECT site_id, sum({_NULLS}) AS a, 3 * count(*) AS cells FROM day_rows GROUP BY site_id) a
JOIN (SELECT site_id, sum({_NULLS}) AS b FROM masked GROUP BY site_id) b USING (site_id)"""

STREAM_REPAIR_READINGS_SQL = f"""WITH {_READINGS}
SELECT site_id, inverter, mppt, make_timestamp(tus) AS ts, row_seq, i, v, p FROM good
QUALIFY row_number() OVER (PARTITION BY site_id, inverter, mppt, tus ORDER BY row_seq) = 1"""

UPSERT_REPAIRED_READINGS_SQL = f"""WITH {_READINGS}
SELECT site_id, inverter, mppt, make_timestamp(tus) AS ts, row_seq, received_at, i, v, p FROM good
QUALIFY row_number() OVER (PARTITION BY site_id, inverter, mppt, tus ORDER BY row_seq) = 1"""

HOURLY_QUALITY_STREAM_SQL = """
SELECT site_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows,
  count(*) FILTER (WHERE i IS NULL OR isnan(i)) AS n_null_i, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_null_v
FROM inverter_readings GROUP BY ALL"""


def _daytime(select: str) -> str:
    return f"WITH {_DAYTIME}\n{select}"


SOLAR_POSITION_SQL = _daytime("SELECT site_id, ts, zenith, apparent_zenith, azimuth FROM sun")
CLEARSKY_HORIZONTAL_SQL = _daytime("SELECT site_id, ts, cs_ghi, cs_dni, cs_dhi FROM cs")
CLEARSKY_POA_SQL = _daytime(CLEARSKY_POA_SQL)
DROP_NIGHT_SQL = _daytime(DROP_NIGHT_SQL)
INPUT_AVAILABILITY_SQL = _daytime(INPUT_AVAILABILITY_SQL)
WORST_INPUTS_TOP3_SQL = _daytime(WORST_INPUTS_TOP3_SQL)
FLEET_DAILY_AVAILABILITY_SQL = _daytime(FLEET_DAILY_AVAILABILITY_SQL)
OUTLIER_RATE_SQL = _daytime(OUTLIER_RATE_SQL)

# Filled weather with the GHI split, plane irradiance, TMY ambient and module temperature.
_ENRICHED_STEPS = f"""
kinds AS (SELECT site_id, upper(regexp_replace(irradiance_type, '^\\s+|\\s+$', '', 'g')) AS kind FROM plants),
first_in AS (SELECT site_id, arg_min(ag_level_2, (ag_level_2, ag_level_1)) AS inverter,
  arg_min(ag_level_1, (ag_level_2, ag_level_1)) AS mppt FROM array_inputs GROUP BY site_id),
wtimes AS (
  SELECT f.site_id, f.ts, f.g AS ghi, {_to_utc('f.ts')} AS ts_utc, z.latitude, z.longitude, z.altitude
  FROM filled f JOIN first_in USING (site_id, inverter, mppt) JOIN kinds k USING (site_id) JOIN zone z USING (site_id)
  WHERE k.kind = 'GHI'
),{_sun('wtimes', 'wsun')},
erbs0 AS (
  SELECT *, least(greatest(ghi / (e0 * greatest(cos(radians(zenith)), 0.065)), 0), 1) AS kt FROM wsun
),
erbs1 AS (
  SELECT *, ghi * CASE WHEN kt <= 0.22 THEN 1 - 0.09 * kt
    WHEN kt <= 0.8 THEN 0.9511 - 0.1604 * kt + 4.388 * kt * kt - 16.638 * pow(kt, 3) + 12.336 * pow(kt, 4)
    ELSE 0.165 END AS dhi0 FROM erbs0
),
parts AS (
  SELECT site_id, ts, ghi, apparent_zenith, azimuth,
    CASE WHEN ghi IS NULL THEN NULL WHEN zenith > 87 OR ghi < 0 OR (ghi - dhi0) / cos(radians(zenith)) < 0 THEN 0
      ELSE (ghi - dhi0) / cos(radians(zenith)) END AS dni,
    CASE WHEN ghi IS NULL THEN NULL WHEN zenith > 87 OR ghi < 0 OR (ghi - dhi0) / cos(radians(zenith)) < 0 THEN ghi
      ELSE dhi0 END AS dhi
  FROM erbs1
),
tmy0 AS (
  SELECT t.site_id, t.line_no, trim(split_part(t.line, ',', 1)) AS stamp, TRY_CAST(trim(split_part(t.line, ',', 2)) AS DOUBLE) AS t2m
  FROM tmy_lines t JOIN (SELECT site_id, min(line_no) AS hn FROM tmy_lines WHERE starts_with(line, 'time(UTC)') GROUP BY site_id) h
    USING (site_id)
  WHERE t.line_no > h.hn AND regexp_full_match(trim(split_part(t.line, ',', 1)), '[0-9]{{8}}:[0-9]{{4}}')
),
tmy AS (
  SELECT site_id, CAST(substr(stamp, 5, 2) AS INTEGER) AS mo, CAST(substr(stamp, 7, 2) AS INTEGER) AS dd,
    CAST(substr(stamp, 10, 2) AS INTEGER) AS hh, t2m
  FROM tmy0 QUALIFY row_number() OVER (PARTITION BY site_id, substr(stamp, 5, 7) ORDER BY line_no) = 1
),
e0 AS (
  SELECT f.*, k.kind, ai.surface_tilt, ai.surface_azimuth, ai.temperature_column, ai.modtemperature_column,
    {_to_utc('f.ts')} AS u
  FROM filled f JOIN kinds k USING (site_id) JOIN zone z USING (site_id)
  JOIN array_inputs ai ON ai.site_id = f.site_id AND ai.ag_level_2 = f.inverter AND ai.ag_level_1 = f.mppt
),
e1 AS (
  SELECT e0.*,
    CASE WHEN e0.kind = 'GHI' THEN {_poa('p.ghi', 'p.dni', 'p.dhi', 'p.apparent_zenith', 'p.azimuth', 'e0.surface_tilt', 'e0.surface_azimuth')}
      ELSE e0.g END AS g_poa,
    CASE WHEN e0.temperature_column IS NOT NULL THEN e0.t_amb ELSE tm.t2m END AS t_amb_x
  FROM e0 LEFT JOIN parts p ON p.site_id = e0.site_id AND p.ts = e0.ts
  LEFT JOIN tmy tm ON tm.site_id = e0.site_id AND tm.mo = month(e0.u)
    AND tm.dd = CASE WHEN month(e0.u) = 2 AND day(e0.u) = 29 THEN 28 ELSE day(e0.u) END
    AND tm.hh = CASE WHEN month(e0.u) = 2 AND day(e0.u) = 29 THEN 23 ELSE hour(e0.u) END
),
enriched AS (
  SELECT site_id, inverter, mppt, ts, g_poa AS g, t_amb_x AS t_amb,
    CASE WHEN modtemperature_column IS NOT NULL THEN t_mod ELSE g_poa * exp(-3.56) + t_amb_x END AS t_mod
  FROM e1
)"""

_ENRICHED = f"""{_FILLED},{_TZ_LOOKUP},{_ENRICHED_STEPS}"""

DECOMPOSE_GHI_SQL = f"""WITH {_ENRICHED}
SELECT site_id, ts, ghi, dni, dhi FROM parts"""

OPERATIONAL_IRRADIANCE_SQL = f"""WITH {_ENRICHED}
SELECT site_id, inverter, mppt, ts, g FROM enriched"""

AMBIENT_FROM_TMY_SQL = f"""WITH {_ENRICHED}
SELECT site_id, inverter, mppt, ts, t_amb FROM enriched"""

MODULE_TEMPERATURE_SQL = f"""WITH {_ENRICHED}
SELECT site_id, inverter, mppt, ts, t_mod FROM enriched"""



def _interpolated(c: str) -> str:
    """CTEs giving ``iv_{c}``: the interpolated value of column ``c`` at every grid time."""
    return f"""
p_{c} AS (SELECT site_id, inverter, mppt, epoch_us(ts) AS us, {c} AS x FROM pts WHERE {c} IS NOT NULL),
lim_{c} AS (
  SELECT site_id, inverter, mppt, 2 * median(gap) AS lim FROM (
    SELECT *, us - lag(us) OVER (PARTITION BY site_id, inverter, mppt ORDER BY us) AS gap FROM p_{c}
  ) WHERE gap IS NOT NULL GROUP BY ALL
),
prev_{c} AS (
  SELECT g.site_id, g.inverter, g.mppt, g.gus, p.us AS pus, p.x AS px FROM grid g
  ASOF LEFT JOIN p_{c} p ON g.site_id = p.site_id AND g.inverter = p.inverter AND g.mppt = p.mppt AND g.gus >= p.us
),
next_{c} AS (
  SELECT g.site_id, g.inverter, g.mppt, g.gus, p.us AS nus, p.x AS nx FROM grid g
  ASOF LEFT JOIN p_{c} p ON g.site_id = p.site_id AND g.inverter = p.inverter AND g.mppt = p.mppt AND g.gus <= p.us
),
iv_{c} AS (
  SELECT a.site_id, a.inverter, a.mppt, a.gus,
    CASE WHEN a.pus = a.gus THEN a.px WHEN b.nus = a.gus THEN b.nx
      WHEN a.pus IS NOT NULL AND b.nus IS NOT NULL AND b.nus - a.pus <= l.lim
      THEN a.px + (b.nx - a.px) * (a.gus - a.pus) / (b.nus - a.pus) END AS {c}
  FROM prev_{c} a JOIN next_{c} b USING (site_id, inverter, mppt, gus)
  LEFT JOIN lim_{c} l USING (site_id, inverter, mppt)
)"""


INTERPOLATE_TO_GRID_SQL = f"""WITH
pts AS (
  SELECT site_id, inverter, mppt, ts, {_nn('i')} AS i, {_nn('v')} AS v FROM inverter_readings WHERE ts >= {STRAY}
  QUALIFY row_number() OVER (PARTITION BY site_id, inverter, mppt, ts ORDER BY row_seq) = 1
),
sp AS (SELECT site_id, inverter, mppt, epoch_us(min(ts)) AS a, epoch_us(max(ts)) AS b FROM pts GROUP BY ALL),
grid AS (
  SELECT sp.site_id, sp.inverter, sp.mppt, unnest(range(sp.a, sp.b + 1, CAST(pl.inv_freq AS BIGINT) * 60000000)) AS gus
  FROM sp JOIN plants pl USING (site_id)
),{_interpolated('i')},{_interpolated('v')}
SELECT site_id, inverter, mppt, make_timestamp(gus) AS ts, iv_i.i, iv_v.v
FROM iv_i JOIN iv_v USING (site_id, inverter, mppt, gus)"""

# Masked daytime readings with plane irradiance and module temperature averaged onto the
# inverter step and gap-filled per input.
_ALIGNED = f"""{_DAYTIME},{_FILLED},{_ENRICHED_STEPS},
al0 AS (
  SELECT e.site_id, e.inverter, e.mppt, e.g, e.t_mod, CAST(pl.inv_freq AS BIGINT) * 60000000 AS st,
    CASE WHEN pl.inv_freq = pl.meteo_freq THEN epoch_us(e.ts)
      ELSE epoch_us(CAST(e.ts AS DATE)) + ((epoch_us(e.ts) - epoch_us(CAST(e.ts AS DATE))) // (CAST(pl.inv_freq AS BIGINT) * 60000000))
        * (CAST(pl.inv_freq AS BIGINT) * 60000000) END AS bus
  FROM enriched e JOIN plants pl USING (site_id)
),
al_m AS (SELECT site_id, inverter, mppt, bus, avg(g) AS g, avg(t_mod) AS t_mod FROM al0 GROUP BY ALL),
al_sp AS (SELECT site_id, inverter, mppt, min(bus) AS a, max(bus) AS z, any_value(st) AS st FROM al0 GROUP BY ALL),
al_days AS (SELECT *, unnest(range(a // 86400000000, z // 86400000000 + 1)) AS dn FROM al_sp),
al_gr AS (SELECT site_id, inverter, mppt, a, z, unnest(range(dn * 86400000000, (dn + 1) * 86400000000, st)) AS bus FROM al_days),
al_rs AS (
  SELECT gr.site_id, gr.inverter, gr.mppt, make_timestamp(gr.bus) AS ts, m.g, m.t_mod
  FROM al_gr gr LEFT JOIN al_m m USING (site_id, inverter, mppt, bus) WHERE gr.bus BETWEEN gr.a AND gr.z
),
al_f AS (SELECT site_id, inverter, mppt, ts, {_ffill('g')}, {_ffill('t_mod')} FROM al_rs {_FILL_WINDOWS}),
aligned AS (
  SELECT m.site_id, m.inverter, m.mppt, m.ts, m.i, m.v, m.p, f.g, f.t_mod
  FROM masked m LEFT JOIN al_f f USING (site_id, inverter, mppt, ts)
)"""

ALIGN_WEATHER_SQL = f"""WITH {_ALIGNED}
SELECT site_id, inverter, mppt, ts, i, v, p, g, t_mod FROM aligned"""

STANDARDIZE_FEATURES_SQL = f"""WITH {_ALIGNED},
st0 AS (SELECT *, epoch_us(ts) / 1e6 AS secs FROM aligned),
mom AS (
  SELECT site_id, inverter, mppt,
    avg(g) AS mg, CASE WHEN min(g) = max(g) THEN 1 ELSE stddev_pop(g) END AS sg,
    avg(t_mod) AS mt, CASE WHEN min(t_mod) = max(t_mod) THEN 1 ELSE stddev_pop(t_mod) END AS stm,
    avg(secs) AS msec, CASE WHEN min(secs) = max(secs) THEN 1 ELSE stddev_pop(secs) END AS ssec
  FROM st0 WHERE v IS NOT NULL AND g IS NOT NULL AND t_mod IS NOT NULL GROUP BY ALL
)
SELECT s.site_id, s.inverter, s.mppt, s.ts, (s.g - m.mg) / m.sg AS z_g, (s.t_mod - m.mt) / m.stm AS z_t_mod,
  (s.secs - m.msec) / m.ssec AS z_secs
FROM st0 s LEFT JOIN mom m USING (site_id, inverter, mppt)"""


def _det3(m: list[list[str]]) -> str:
    return (
        f"(({m[0][0]}) * (({m[1][1]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][1]}))"
        f" - ({m[0][1]}) * (({m[1][0]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][0]}))"
        f" + ({m[0][2]}) * (({m[1][0]}) * ({m[2][1]}) - ({m[1][1]}) * ({m[2][0]})))"
    )


_FEATS = ["g", "t_mod", "secs"]


def _ridge_cells() -> tuple[list[list[str]], list[str]]:
    """Entries of (R + I/n) and of the right-hand side c, on standardised features."""
    mat = []
    for i, fi in enumerate(_FEATS):
        row = []
        for j, fj in enumerate(_FEATS):
            if i == j:
                cell = f"CASE WHEN k_{fi} THEN 0 ELSE 1 END + 1.0 / n_train"
            else:
                lo, hi = sorted((i, j))
                cell = f"CASE WHEN k_{fi} OR k_{fj} THEN 0 ELSE c_{_FEATS[lo]}_{_FEATS[hi]} / (sc_{fi} * sc_{fj}) END"
            row.append(cell)
        mat.append(row)
    rhs = [f"CASE WHEN k_{f} THEN 0 ELSE cy_{f} / sc_{f} END" for f in _FEATS]
    return mat, rhs


def _ridge_weights() -> str:
    mat, rhs = _ridge_cells()
    det = _det3(mat)
    out = []
    for j, f in enumerate(_FEATS):
        mj = [[rhs[r] if c == j else mat[r][c] for c in range(3)] for r in range(3)]
        out.append(f"{_det3(mj)} / {det} AS w_{f}")
    return ",\n    ".join(out)


_VOLTAGE_MODEL = f"""{_ALIGNED},
st0 AS (SELECT *, epoch_us(ts) / 1e6 AS secs FROM aligned),
mom AS (
  SELECT site_id, inverter, mppt, count(*) AS n_train, avg(v) AS my,
    {", ".join(f"avg({f}) AS mu_{f}, min({f}) = max({f}) AS k_{f}, CASE WHEN min({f}) = max({f}) THEN 1 ELSE stddev_pop({f}) END AS sc_{f}, covar_pop({f}, v) AS cy_{f}" for f in _FEATS)},
    covar_pop(g, t_mod) AS c_g_t_mod, covar_pop(g, secs) AS c_g_secs, covar_pop(t_mod, secs) AS c_t_mod_secs
  FROM st0 WHERE v IS NOT NULL AND g IS NOT NULL AND t_mod IS NOT NULL GROUP BY ALL
),
wts AS (
  SELECT *,
    {_ridge_weights()}
  FROM mom
),
model AS (
  SELECT site_id, inverter, mppt, n_train, w_g / sc_g AS b_g, w_t_mod / sc_t_mod AS b_t_mod, w_secs / sc_secs AS b_secs,
    my - (w_g / sc_g) * mu_g - (w_t_mod / sc_t_mod) * mu_t_mod - (w_secs / sc_secs) * mu_secs AS b0
  FROM wts
)"""

FIT_RIDGE_SQL = f"""WITH {_VOLTAGE_MODEL}
SELECT site_id, inverter, mppt, n_train, b0, b_g, b_t_mod, b_secs FROM model"""

IMPUTE_VOLTAGE_SQL = f"""WITH {_VOLTAGE_MODEL},
pred AS (
  SELECT s.site_id, s.inverter, s.mppt, s.ts, s.v,
    CASE WHEN s.g IS NOT NULL AND s.t_mod IS NOT NULL AND m.n_train IS NOT NULL
      THEN m.b0 + m.b_g * s.g + m.b_t_mod * s.t_mod + m.b_secs * s.secs END AS v_hat
  FROM st0 s LEFT JOIN model m USING (site_id, inverter, mppt)
)
SELECT site_id, inverter, mppt, ts, coalesce(v, v_hat) AS v_filled, v IS NULL AND v_hat IS NOT NULL AS imputed FROM pred"""

# Query name -> SQL statement of its result.
PLAIN_SQL = {
    "site_config": SITE_CONFIG_SQL,
    "array_config": ARRAY_CONFIG_SQL,
    "channel_map": CHANNEL_MAP_SQL,
    "site_timezone": SITE_TIMEZONE_SQL,
    "snap_to_grid": SNAP_TO_GRID_SQL,
    "dedup_timestamps": DEDUP_TIMESTAMPS_SQL,
    "complete_grid": COMPLETE_GRID_SQL,
    "outage_episodes": OUTAGE_EPISODES_SQL,
    "timestamp_audit": TIMESTAMP_AUDIT_SQL,
    "drop_repeated_rows": DROP_REPEATED_ROWS_SQL,
    "infer_step": INFER_STEP_SQL,
    "interpolate_to_grid": INTERPOLATE_TO_GRID_SQL,
    "local_to_utc": LOCAL_TO_UTC_SQL,
    "utc_to_local": UTC_TO_LOCAL_SQL,
    "shift_by_max_offset": SHIFT_BY_MAX_OFFSET_SQL,
    "repair_inverter_readings": REPAIR_INVERTER_READINGS_SQL,
    "derive_power": DERIVE_POWER_SQL,
    "reshape_to_long": RESHAPE_TO_LONG_SQL,
    "current_flag": CURRENT_FLAG_SQL,
    "voltage_flag": VOLTAGE_FLAG_SQL,
    "mask_current": MASK_CURRENT_SQL,
    "mask_voltage": MASK_VOLTAGE_SQL,
    "mask_negative": MASK_NEGATIVE_SQL,
    "input_names": INPUT_NAMES_SQL,
    "data_points": DATA_POINTS_SQL,
    "late_arrival_stats": LATE_ARRIVAL_STATS_SQL,
    "clock_drift_report": CLOCK_DRIFT_REPORT_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "quarantine_bad_weather_rows": QUARANTINE_BAD_WEATHER_ROWS_SQL,
    "ingest_weather_sheets": INGEST_WEATHER_SHEETS_SQL,
    "irradiance_sensors": IRRADIANCE_SENSORS_SQL,
    "fill_forward_backward": FILL_FORWARD_BACKWARD_SQL,
    "resample_mean": RESAMPLE_MEAN_SQL,
    "irradiance_flag": IRRADIANCE_FLAG_SQL,
    "mask_irradiance": MASK_IRRADIANCE_SQL,
    "weather_missing": WEATHER_MISSING_SQL,
    "weather_box_stats": WEATHER_BOX_STATS_SQL,
    "weather_density": WEATHER_DENSITY_SQL,
    "parse_tmy_files": PARSE_TMY_FILES_SQL,
    "decompose_ghi": DECOMPOSE_GHI_SQL,
    "operational_irradiance": OPERATIONAL_IRRADIANCE_SQL,
    "ambient_from_tmy": AMBIENT_FROM_TMY_SQL,
    "module_temperature": MODULE_TEMPERATURE_SQL,
    "align_weather": ALIGN_WEATHER_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "fit_ridge": FIT_RIDGE_SQL,
    "impute_voltage": IMPUTE_VOLTAGE_SQL,
    "solar_position": SOLAR_POSITION_SQL,
    "clearsky_horizontal": CLEARSKY_HORIZONTAL_SQL,
    "clearsky_poa": CLEARSKY_POA_SQL,
    "drop_night": DROP_NIGHT_SQL,
    "input_availability": INPUT_AVAILABILITY_SQL,
    "worst_inputs_top3": WORST_INPUTS_TOP3_SQL,
    "fleet_daily_availability": FLEET_DAILY_AVAILABILITY_SQL,
    "outlier_rate": OUTLIER_RATE_SQL,
    "stream_repair_readings": STREAM_REPAIR_READINGS_SQL,
    "hourly_quality_stream": HOURLY_QUALITY_STREAM_SQL,
}
