"""Shared settings of the ready-made reports and reusable SQL fragments of their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelkpi.functions.periods import Period
from panelkpi.sources.tables import PanelTables

# The standard report: panel 1, calendar year 2024, product segments on axis 11.
PANEL = 1
YEAR = 2024
YEAR_START = dt.date(2024, 1, 1)
YEAR_END = dt.date(2025, 1, 1)
PERIOD_2024 = Period.calendar_year(YEAR)
SEGMENT_AXIS = 11
BRAND_AXIS = 12
CHAIN_AXIS = 21
LIFESTAGE_AXIS = 31
# Deliveries loaded on or after this instant are the late batch of the refresh reports.
LATE_LOAD_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def tables(spark: SparkSession, data_dir: str, *names: str) -> PanelTables:
    return PanelTables.load(spark, data_dir, list(names))


def drop_period(df: DataFrame) -> DataFrame:
    return df.drop("month_end", "duration")


# --- reference SQL fragments (DuckDB dialect, tables registered under their own names) ---------

CURRENT_LINES_SQL = """
cur AS (
    SELECT id_rec, movedate, hhkey, article, id_shop, valuetot, volumeto, number, recordau, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY movedate, id_rec ORDER BY loaded_at DESC) AS rn
        FROM movements WHERE movedate IS NOT NULL
    ) WHERE rn = 1
)"""

LINES_2024_SQL = CURRENT_LINES_SQL + """,
lines AS (
    SELECT * FROM cur WHERE movedate >= DATE '2024-01-01' AND movedate < DATE '2025-01-01'
)"""

WEIGHTED_2024_SQL = LINES_2024_SQL + """,
mw AS (
    SELECT DISTINCT hhkey, dt_start, dt_end, rwbasis, continuo FROM monthly_weights WHERE id_panel = 1
),
fac AS (SELECT movedate, id_rec, rwcompen FROM movement_factors WHERE id_panel = 1),
wl AS (
    SELECT l.*, w.continuo AS f, fac.rwcompen AS c
    FROM lines l
    JOIN mw w ON w.hhkey = l.hhkey AND l.movedate BETWEEN w.dt_start AND w.dt_end
    LEFT JOIN fac ON fac.movedate = l.movedate AND fac.id_rec = l.id_rec
),
hh AS (
    SELECT hhkey, sum(continuo) / 12.0 AS w, arg_max(rwbasis, dt_start) AS stratum,
           max(dt_start) AS last_month, count(*) AS months
    FROM mw WHERE dt_start >= DATE '2024-01-01' AND dt_end < DATE '2025-01-01'
    GROUP BY hhkey
),
pp AS (SELECT projectc / 1000.0 AS p FROM panels WHERE id_panel = 1)"""

SEGMENT_CELLS_SQL = WEIGHTED_2024_SQL + """,
ax AS (
    SELECT DISTINCT id_axis, position_number, id_rec, movedate
    FROM axis_purchase WHERE id_axis = 11
),
cl AS (
    SELECT a.position_number, wl.*
    FROM wl JOIN ax a ON a.movedate = wl.movedate AND a.id_rec = wl.id_rec
),
trip AS (
    SELECT position_number, hhkey, movedate, id_shop,
           avg(f) * coalesce(avg(c), 0) AS fm
    FROM cl GROUP BY position_number, hhkey, movedate, id_shop
),
buyer AS (
    SELECT t.position_number, t.hhkey, count(*) AS n_trips, sum(fm) AS fm, hh.w, hh.stratum
    FROM trip t JOIN hh ON hh.hhkey = t.hhkey
    GROUP BY t.position_number, t.hhkey, hh.w, hh.stratum
),
strata AS (
    SELECT b.position_number, b.stratum,
           count(*) AS buyers_raw, (SELECT p FROM pp) * sum(b.w) AS buyers_wave,
           sum(b.n_trips) AS trips_raw, (SELECT p FROM pp) * sum(b.w * b.n_trips) AS trips_wave,
           (SELECT p FROM pp) * sum(b.fm) AS trips_fullmass
    FROM buyer b GROUP BY b.position_number, b.stratum
),
popul AS (
    SELECT stratum, (SELECT p FROM pp) * sum(w) AS population FROM hh GROUP BY stratum
),
model AS (
    SELECT s.*, pop.population AS n,
           1 - s.buyers_wave / nullif(pop.population, 0) AS p0,
           s.trips_wave / nullif(pop.population, 0) AS m
    FROM strata s LEFT JOIN popul pop ON pop.stratum = s.stratum
),
branched AS (
    SELECT *, CASE
        WHEN n IS NULL OR n = 0 OR buyers_wave = 0 THEN 'empty'
        WHEN round(p0, 8) <= 0 THEN 'saturated'
        WHEN m < -ln(p0) THEN 'linear'
        ELSE 'nbd' END AS branch
    FROM model
),
bisect(position_number, stratum, i, lo, hi) AS (
    SELECT position_number, stratum, 0, 0.0::DOUBLE, 100.0::DOUBLE FROM branched WHERE branch = 'nbd'
    UNION ALL
    SELECT b.position_number, b.stratum, b.i + 1,
           CASE WHEN exp(-((b.lo + b.hi) / 2) * ln(1 + r.m / ((b.lo + b.hi) / 2))) > r.p0 THEN (b.lo + b.hi) / 2 ELSE b.lo END,
           CASE WHEN exp(-((b.lo + b.hi) / 2) * ln(1 + r.m / ((b.lo + b.hi) / 2))) > r.p0 THEN b.hi ELSE (b.lo + b.hi) / 2 END
    FROM bisect b JOIN branched r ON r.position_number = b.position_number AND r.stratum = b.stratum
    WHERE b.i < 80
),
shape AS (
    SELECT r.position_number, r.stratum,
           CASE WHEN exp(-100.0 * ln(1 + r.m / 100.0)) > r.p0 THEN 100.0 ELSE (b.lo + b.hi) / 2 END AS k
    FROM branched r JOIN bisect b ON b.position_number = r.position_number AND b.stratum = r.stratum AND b.i = 80
),
corrected AS (
    SELECT r.*, s.k,
        CASE r.branch
            WHEN 'empty' THEN 0.0
            WHEN 'saturated' THEN r.n
            WHEN 'linear' THEN r.buyers_wave * r.trips_fullmass / nullif(r.trips_wave, 0)
            ELSE CASE
                WHEN isnan(r.n * (1 - exp(-s.k * ln(1 + (r.trips_fullmass / r.n) / s.k))))
                  OR r.n * (1 - exp(-s.k * ln(1 + (r.trips_fullmass / r.n) / s.k))) > r.n THEN r.n
                ELSE r.n * (1 - exp(-s.k * ln(1 + (r.trips_fullmass / r.n) / s.k))) END
        END AS buyers_rp
    FROM branched r LEFT JOIN shape s ON s.position_number = r.position_number AND s.stratum = r.stratum
)"""
