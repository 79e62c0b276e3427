"""Line-level reports: scans, slices, current lines, factors, weights and axes attached to lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.functions.periods import Period, month_ends, periods_column
from panelkpi.functions.periods import reporting_periods as period_grid
from panelkpi.jobs.common import (
    CHAIN_AXIS, CURRENT_LINES_SQL, LINES_2024_SQL, PANEL, PERIOD_2024, WEIGHTED_2024_SQL, YEAR_END, YEAR_START,
    drop_period, tables,
)
from panelkpi.operators import axes, lines, weights
from panelkpi.sources import schemas
from panelkpi.sources.tables import scan, table_path

SCAN_COLUMNS = ["id_rec", "movedate", "hhkey", "article", "id_shop", "valuetot", "volumeto", "number", "recordau"]


def panel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase feed with only the columns a report needs, after a schema check."""
    return scan(spark, table_path(data_dir, "movements"), schemas.MOVEMENTS, SCAN_COLUMNS)


PANEL_SCAN_SQL = "SELECT " + ", ".join(SCAN_COLUMNS) + " FROM movements"


def period_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of the first quarter of 2024 (half-open range)."""
    mv = tables(spark, data_dir, "movements").movements
    return lines.period_slice(mv, dt.date(2024, 1, 1), dt.date(2024, 4, 1))


PERIOD_SLICE_SQL = """
SELECT * FROM movements WHERE movedate >= DATE '2024-01-01' AND movedate < DATE '2024-04-01'
"""


def panel_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weights of panel 2."""
    return weights.panel_slice(tables(spark, data_dir, "monthly_weights").monthly_weights, 2)


PANEL_SLICE_SQL = "SELECT * FROM monthly_weights WHERE id_panel = 2"


def position_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand axis rows at positions 1 to 3."""
    return axes.position_select(tables(spark, data_dir, "axis_purchase").axis_purchase, 12, [1, 2, 3])


POSITION_SELECT_SQL = "SELECT * FROM axis_purchase WHERE id_axis = 12 AND position_number IN (1, 2, 3)"


def unflagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows without an audit flag."""
    return lines.unflagged_records(tables(spark, data_dir, "movements").movements)


UNFLAGGED_RECORDS_SQL = "SELECT * FROM movements WHERE recordau IS NULL"


def column_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest line value in the feed."""
    return lines.column_max(tables(spark, data_dir, "movements").movements, "valuetot")


COLUMN_MAX_SQL = "SELECT max(valuetot) AS max_valuetot FROM movements"


def projection_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection constant and thousands multiplier of every panel."""
    return weights.projection(tables(spark, data_dir, "panels").panels)


PROJECTION_CONSTANT_SQL = "SELECT id_panel, projectc, projectc / 1000.0 AS factor FROM panels"


def quarter_periods() -> list[Period]:
    """3- and 12-month periods ending on the quarters March 2021 to September 2024."""
    return period_grid(month_ends(dt.date(2021, 3, 1), dt.date(2024, 9, 1)), [3, 12])


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel's reporting periods (generated per panel row, no join)."""
    panels = tables(spark, data_dir, "panels").panels
    return panels.select("id_panel", F.explode(periods_column(quarter_periods())).alias("p")).select(
        "id_panel", "p.month_end", "p.duration", "p.start", "p.end", "p.months")


REPORTING_PERIODS_SQL = """
WITH me AS (SELECT unnest(generate_series(DATE '2021-03-01', DATE '2024-09-01', INTERVAL 3 MONTH))::DATE AS month_end),
du AS (SELECT unnest([3, 12]) AS duration)
SELECT id_panel, month_end, duration,
       (month_end - to_months(duration - 1))::DATE AS start,
       (month_end + INTERVAL 1 MONTH)::DATE AS "end", duration AS months
FROM panels, me, du
"""


def trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips (household, day, shop) over current lines, with their line counts."""
    return lines.trip_key(lines.current_lines(tables(spark, data_dir, "movements").movements, columns=["hhkey", "id_shop"]))


TRIP_KEY_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT hhkey, movedate, id_shop, count(*) AS lines FROM cur GROUP BY hhkey, movedate, id_shop
"""


def validity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article versions valid at some point of 2024."""
    arts = tables(spark, data_dir, "articles").articles
    return axes.validity_overlap(arts, YEAR_START, YEAR_END).select("article", "reporting_from", "to_date")


VALIDITY_OVERLAP_SQL = """
SELECT article, reporting_from, to_date FROM articles
WHERE reporting_from <= DATE '2024-12-31' AND to_date >= DATE '2024-01-01'
"""


def scope_versions(articles: DataFrame, product_groups: DataFrame, imputation_codes: list[int],
                   group_prefix: str) -> DataFrame:
    """Article versions with an allowed imputation code in product groups named ``group_prefix...``."""
    groups = product_groups.where(F.col("product_group").startswith(group_prefix)).select("id_pg")
    return (
        articles.where(F.col("imputati").isin(imputation_codes))
        .join(groups, "id_pg", "left_semi")
        .select("article", "reporting_from", "to_date", "id_pg", "imputati")
    )


def article_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope versions: imputation code 0 or 1, product group 'Baby purees...'."""
    t = tables(spark, data_dir, "articles", "product_groups")
    return scope_versions(t.articles, t.product_groups, [0, 1], "Baby purees")


ARTICLE_SCOPE_SQL = """
SELECT article, reporting_from, to_date, id_pg, imputati FROM articles
WHERE imputati IN (0, 1)
  AND id_pg IN (SELECT id_pg FROM product_groups WHERE starts_with(product_group, 'Baby purees'))
"""


def _lines_2024(spark: SparkSession, data_dir: str, table: str, *columns: str):
    """The tables and the current lines of 2024 with the line key and ``columns``."""
    t = tables(spark, data_dir, "movements", table)
    return t, lines.current_lines(t.movements, YEAR_START, YEAR_END, list(columns))


def article_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 lines matched to the article versions valid on the purchase date."""
    t, cur = _lines_2024(spark, data_dir, "articles", "article")
    versions = axes.validity_overlap(t.articles, YEAR_START, YEAR_END)
    return axes.article_versions(cur, versions, []).select("id_rec", "movedate", "article", "reporting_from")


ARTICLE_VERSION_SQL = "WITH " + LINES_2024_SQL + """
SELECT l.id_rec, l.movedate, l.article, a.reporting_from
FROM lines l JOIN articles a ON a.article = l.article AND l.movedate BETWEEN a.reporting_from AND a.to_date
"""


def su_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-unit volume factor (pgsufac1) of the valid version of every 2024 line."""
    t, cur = _lines_2024(spark, data_dir, "articles", "article")
    versions = axes.validity_overlap(t.articles, YEAR_START, YEAR_END)
    return axes.su_factor(cur, versions, volume_factor="pgsufac1").select(
        "id_rec", "movedate", "reporting_from", "su_factor_vol")


SU_FACTORS_SQL = "WITH " + LINES_2024_SQL + """
SELECT l.id_rec, l.movedate, a.reporting_from,
       CASE WHEN a.article IS NULL THEN NULL ELSE 1000.0 * coalesce(a.pgsufac1, 1.0) END AS su_factor_vol
FROM lines l LEFT JOIN articles a ON a.article = l.article AND l.movedate BETWEEN a.reporting_from AND a.to_date
"""


def purchase_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 lines attached to every purchase-axis position they sit in."""
    t, cur = _lines_2024(spark, data_dir, "axis_purchase", "hhkey", "valuetot")
    ax = lines.period_slice(t.axis_purchase, YEAR_START, YEAR_END)
    return axes.purchase_axis(cur, ax).select(
        "id_axis", "position_number", "autolabel", "id_rec", "movedate", "hhkey", "valuetot")


PURCHASE_AXIS_SQL = "WITH " + LINES_2024_SQL + """
SELECT a.id_axis, a.position_number, a.autolabel, l.id_rec, l.movedate, l.hhkey, l.valuetot
FROM lines l JOIN (SELECT DISTINCT * FROM axis_purchase) a ON a.movedate = l.movedate AND a.id_rec = l.id_rec
"""


def panel_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 lines with their panel-1 compensation factor (null when missing)."""
    t, cur = _lines_2024(spark, data_dir, "movement_factors")
    return lines.panel_factors(cur, t.movement_factors, PANEL).select("id_rec", "movedate", "rwcompen")


PANEL_FACTORS_SQL = "WITH " + LINES_2024_SQL + """
SELECT l.id_rec, l.movedate, f.rwcompen
FROM lines l LEFT JOIN (SELECT * FROM movement_factors WHERE id_panel = 1) f
  ON f.movedate = l.movedate AND f.id_rec = l.id_rec
"""


def monthly_weight_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 lines with the household's monthly weight valid on the purchase date."""
    t, cur = _lines_2024(spark, data_dir, "monthly_weights", "hhkey")
    w = weights.panel_weights(t.monthly_weights, PANEL)
    return weights.attach_monthly_weight(cur, w).select("id_rec", "movedate", "hhkey", "fullmasw", "rwbasis")


MONTHLY_WEIGHT_ATTACH_SQL = "WITH " + WEIGHTED_2024_SQL + """
SELECT l.id_rec, l.movedate, l.hhkey, w.continuo AS fullmasw, w.rwbasis
FROM lines l JOIN mw w ON w.hhkey = l.hhkey AND l.movedate BETWEEN w.dt_start AND w.dt_end
"""


def wave_weight_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted 2024 lines with their household's wave weight and stratum."""
    t, cur = _lines_2024(spark, data_dir, "monthly_weights", "hhkey")
    w = weights.panel_weights(t.monthly_weights, PANEL)
    wl = weights.attach_monthly_weight(cur, w)
    hh = drop_period(weights.household_periods(spark, w, [PERIOD_2024]))
    return wl.join(hh, "hhkey").select("id_rec", "movedate", "hhkey", "weight_wave", "stratum")


WAVE_WEIGHT_ATTACH_SQL = "WITH " + WEIGHTED_2024_SQL + """
SELECT wl.id_rec, wl.movedate, wl.hhkey, hh.w AS weight_wave, hh.stratum
FROM wl JOIN hh ON hh.hhkey = wl.hhkey
"""


def shop_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 lines attached to their chain positions (axis 21)."""
    t, cur = _lines_2024(spark, data_dir, "axis_shop", "id_shop")
    return axes.shop_axis(cur, t.axis_shop, CHAIN_AXIS).select(
        "id_rec", "movedate", "id_axis_shop", "position_number_shop", "autolabel_shop")


SHOP_AXIS_SQL = "WITH " + LINES_2024_SQL + """
SELECT l.id_rec, l.movedate, s.id_axis AS id_axis_shop, s.position_number AS position_number_shop,
       s.autolabel AS autolabel_shop
FROM lines l JOIN (SELECT DISTINCT * FROM axis_shop WHERE id_axis = 21) s ON s.id_shop = l.id_shop
"""
