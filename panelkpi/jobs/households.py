"""Household-level reports: wave weights, population, continuous sample, snapshots and filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.functions.names import filter_name as filter_name_expr
from panelkpi.functions.periods import PERIOD_KEY, Period
from panelkpi.jobs.common import LIFESTAGE_AXIS, PANEL, PERIOD_2024, tables
from panelkpi.operators import axes, households as hh_ops, weights
from panelkpi.operators.catalog import build_filter
from panelkpi.sources.storage import fresh_dir

VILLAGE = "community_size = 'Village'"

HH_2024_SQL = """
mw AS (SELECT DISTINCT hhkey, dt_start, dt_end, rwbasis, continuo FROM monthly_weights WHERE id_panel = 1),
hh AS (
    SELECT hhkey, sum(continuo) / 12.0 AS w, arg_max(rwbasis, dt_start) AS stratum,
           max(dt_start) AS last_month, count(*) AS months
    FROM mw WHERE dt_start >= DATE '2024-01-01' AND dt_end < DATE '2025-01-01'
    GROUP BY hhkey
)"""


def households_2024(spark: SparkSession, data_dir: str, *more: str):
    """Panel tables plus the households weighted in 2024 (wave weight, stratum, last month)."""
    t = tables(spark, data_dir, "monthly_weights", *more)
    w = weights.panel_weights(t.monthly_weights, PANEL)
    return t, weights.household_periods(spark, w, [PERIOD_2024])


def wave_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 wave weight, stratum and weighted months of every household."""
    _, hh = households_2024(spark, data_dir)
    return hh.select("hhkey", "weight_wave", "stratum", "months")


WAVE_WEIGHTS_SQL = "WITH " + HH_2024_SQL + """
SELECT hhkey, w AS weight_wave, stratum, months::INTEGER AS months FROM hh
"""


def latest_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratum of every household's last weighted month of 2024."""
    _, hh = households_2024(spark, data_dir)
    return hh.select("hhkey", "last_month", F.col("stratum").alias("rwbasis"))


LATEST_STRATUM_SQL = "WITH " + HH_2024_SQL + """
SELECT hhkey, last_month, stratum AS rwbasis FROM hh
"""


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households and projected population (thousands) per stratum, 2024."""
    t, hh = households_2024(spark, data_dir, "panels")
    pop = weights.population(hh)
    pop = weights.with_projection(pop, t.panels, PANEL)
    return pop.select(F.col("stratum").alias("rwbasis"), "households", (F.col("_P") * F.col("_wsum")).alias("population"))


POPULATION_SQL = "WITH " + HH_2024_SQL + """
SELECT stratum AS rwbasis, count(*) AS households,
       (SELECT projectc / 1000.0 FROM panels WHERE id_panel = 1) * sum(w) AS population
FROM hh GROUP BY stratum
"""


def continuous_weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous weight of every 2024 household for exactly the year 2024 (0 when missing)."""
    t, hh = households_2024(spark, data_dir, "continuous_weights")
    cw = weights.continuous_weights_for_periods(spark, t.continuous_weights, t.monthly_weights, PANEL, [PERIOD_2024])
    return hh.join(cw, PERIOD_KEY + ["hhkey"], "left").select("hhkey", F.coalesce("continuo_cs", F.lit(0.0)).alias("continuo_cs"))


CONTINUOUS_WEIGHT_LOOKUP_SQL = "WITH " + HH_2024_SQL + """
SELECT hh.hhkey, coalesce(c.continuo, 0.0) AS continuo_cs
FROM hh LEFT JOIN (
    SELECT DISTINCT hhkey, continuo FROM continuous_weights
    WHERE id_panel = 1 AND dt_start = DATE '2024-01-01' AND dt_end = DATE '2024-12-31'
) c ON c.hhkey = hh.hhkey
"""


def continuous_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous sample behind each quarter of 2024 and the year itself."""
    t = tables(spark, data_dir, "continuous_weights")
    periods = [Period(dt.date(2024, m, 1), 3) for m in (3, 6, 9, 12)] + [PERIOD_2024]
    return weights.continuous_sample_size(spark, t.continuous_weights, PANEL, periods)


CONTINUOUS_SAMPLE_SIZE_SQL = """
WITH p(start, "end") AS (VALUES
    (DATE '2024-01-01', DATE '2024-04-01'), (DATE '2024-04-01', DATE '2024-07-01'),
    (DATE '2024-07-01', DATE '2024-10-01'), (DATE '2024-10-01', DATE '2025-01-01'),
    (DATE '2024-01-01', DATE '2025-01-01'))
SELECT p.start, p."end", count(c.hhkey) AS sample
FROM p LEFT JOIN continuous_weights c
  ON c.id_panel = 1 AND c.dt_start = p.start AND c.dt_end = p."end" - INTERVAL 1 DAY
GROUP BY p.start, p."end"
"""


def weights_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel and month: rows, repeats, households, zero weights, stratum switches, weight sum."""
    mw = tables(spark, data_dir, "monthly_weights").monthly_weights
    raw = mw.groupBy("id_panel", "dt_start").agg(F.count(F.lit(1)).alias("rows"))
    distinct = mw.distinct()
    # previous calendar month's stratum of the same household (rows are unique per month once distinct)
    prev = distinct.select(
        "id_panel", "hhkey", F.add_months("dt_start", 1).alias("dt_start"), F.col("rwbasis").alias("_prev"))
    switched = (
        distinct.select("id_panel", "hhkey", "dt_start", "rwbasis")
        .join(prev, ["id_panel", "hhkey", "dt_start"])
        .where(F.col("rwbasis") != F.col("_prev"))
        .groupBy("id_panel", "dt_start").agg(F.count_distinct("hhkey").alias("switched"))
    )
    per = distinct.groupBy("id_panel", "dt_start").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("hhkey").alias("households"),
        F.count(F.when(F.col("continuo") == 0, 1)).alias("zero_weights"),
        F.sum("continuo").alias("weight_sum"),
    )
    return (
        raw.join(per, ["id_panel", "dt_start"])
        .join(switched, ["id_panel", "dt_start"], "left")
        .select("id_panel", "dt_start", "rows", (F.col("rows") - F.col("_distinct")).alias("repeats"),
                "households", "zero_weights", F.coalesce("switched", F.lit(0)).cast("bigint").alias("switched"),
                "weight_sum")
    )


WEIGHTS_QUALITY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM monthly_weights),
raw AS (SELECT id_panel, dt_start, count(*) AS rows FROM monthly_weights GROUP BY ALL),
per AS (
    SELECT id_panel, dt_start, count(*) AS n, count(DISTINCT hhkey) AS households,
           count(*) FILTER (WHERE continuo = 0) AS zero_weights, sum(continuo) AS weight_sum
    FROM d GROUP BY ALL
),
sw AS (
    SELECT a.id_panel, a.dt_start, count(DISTINCT a.hhkey) AS switched
    FROM d a JOIN d b ON b.id_panel = a.id_panel AND b.hhkey = a.hhkey
     AND b.dt_start = (a.dt_start - INTERVAL 1 MONTH)::DATE
    WHERE a.rwbasis <> b.rwbasis GROUP BY ALL
)
SELECT raw.id_panel, raw.dt_start, raw.rows, raw.rows - per.n AS repeats, per.households, per.zero_weights,
       coalesce(sw.switched, 0) AS switched, per.weight_sum
FROM raw JOIN per USING (id_panel, dt_start) LEFT JOIN sw USING (id_panel, dt_start)
"""


# --- demographic selections ----------------------------------------------------------------------

def _households(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "households").households


def hh_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots in the largest community-size classes."""
    cond = hh_ops.in_list("community_size", ["City over 1m", "Capital north", "Capital south"])
    return _households(spark, data_dir).where(cond).select("hhkey", "dt_record", "community_size")


HH_IN_LIST_SQL = """
SELECT hhkey, dt_record, community_size FROM households
WHERE community_size IN ('City over 1m', 'Capital north', 'Capital south')
"""


def hh_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots split into rural (villages) and urban; unknown community size is neither."""
    h = _households(spark, data_dir)
    settlement = (F.when(hh_ops.equals("community_size", "Village"), "rural")
                  .when(hh_ops.not_equals("community_size", "Village"), "urban"))
    return h.select("hhkey", "dt_record", settlement.alias("settlement")).where(F.col("settlement").isNotNull())


HH_EQUALS_SQL = """
SELECT hhkey, dt_record, CASE WHEN community_size = 'Village' THEN 'rural' ELSE 'urban' END AS settlement
FROM households WHERE community_size IS NOT NULL
"""


def hh_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with a baby aged 12 to 18 months."""
    h = _households(spark, data_dir)
    return h.where(hh_ops.month_range("baby_age", 12, 18)).select("hhkey", "dt_record", "baby_age")


HH_MONTH_RANGE_SQL = """
SELECT hhkey, dt_record, baby_age FROM households
WHERE regexp_matches(baby_age, '^[0-9]{2} ') AND CAST(substr(baby_age, 1, 2) AS INTEGER) BETWEEN 12 AND 18
"""


def hh_any_member_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots where some member from the second to the tenth is 0 to 3 years old."""
    h = _households(spark, data_dir)
    return (
        h.select("hhkey", "dt_record", hh_ops.member_age_matches(0, 3).alias("members"))
        .where(F.col("members") > 0)
    )


HH_ANY_MEMBER_AGE_SQL = """
SELECT hhkey, dt_record, members FROM (
    SELECT hhkey, dt_record, (""" + " + ".join(
    f"(CASE WHEN regexp_matches(age_{j}, '^[0-9]+$') AND TRY_CAST(age_{j} AS INTEGER) BETWEEN 0 AND 3 THEN 1 ELSE 0 END)"
    for j in range(2, 11)) + """)::INTEGER AS members
    FROM households
) WHERE members > 0
"""


def hh_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with its housewife-age band."""
    return _households(spark, data_dir).select("hhkey", "dt_record", hh_ops.housewife_band().alias("hw_band"))


HH_BAND_SQL = """
SELECT hhkey, dt_record, CASE housewife_age
    WHEN 'under 20 yrs' THEN 'up to 29' WHEN '20-29 yrs' THEN 'up to 29'
    WHEN '30-39 yrs' THEN '30-39' WHEN '40-49 yrs' THEN '40-49'
    WHEN '50-65  yrs' THEN '50-65' WHEN '66 yrs and over' THEN '65+' END AS hw_band
FROM households
"""

SOUTHERN_NO_MATERNITY = "district = 'Southern' and income is not null and maternity in ('N/A', 'NA')"


def hh_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots meeting an arbitrary SQL condition over the attributes."""
    return hh_ops.matching_snapshots(_households(spark, data_dir), SOUTHERN_NO_MATERNITY).select("hhkey", "dt_record")


HH_CONDITION_SQL = "SELECT hhkey, dt_record FROM households WHERE " + SOUTHERN_NO_MATERNITY


def filter_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households with a 50-65 year old housewife in any snapshot."""
    return hh_ops.filter_size(_households(spark, data_dir), "housewife_age = '50-65  yrs'")


FILTER_SIZE_SQL = "SELECT count(DISTINCT hhkey) AS households FROM households WHERE housewife_age = '50-65  yrs'"


def filter_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter names of the product-group labels, flagging labels whose names collide."""
    pg = tables(spark, data_dir, "product_groups").product_groups
    labels = pg.select("product_group").distinct().withColumn("flt_name", filter_name_expr(F.col("product_group")))
    return labels.withColumn(
        "collision", F.count(F.lit(1)).over(Window.partitionBy("flt_name")) > 1)


FILTER_NAME_SQL = """
WITH l AS (
    SELECT DISTINCT product_group, 'flth_' || regexp_replace(lower(product_group), '[^a-z0-9]+', '_', 'g') AS flt_name
    FROM product_groups
)
SELECT product_group, flt_name, count(*) OVER (PARTITION BY flt_name) > 1 AS collision FROM l
"""


# --- snapshots and filter membership of weighted households --------------------------------------

def hh_snapshot_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community size of every 2024 household at its last weighted month (exact date only)."""
    t, hh = households_2024(spark, data_dir, "households")
    s = hh_ops.snapshot_at(hh, t.households, ["community_size"], "month")
    return s.select("hhkey", "last_month", "found", "community_size")


HH_SNAPSHOT_MONTH_SQL = "WITH " + HH_2024_SQL + """
SELECT hh.hhkey, hh.last_month, h.hhkey IS NOT NULL AS found, h.community_size
FROM hh LEFT JOIN households h ON h.hhkey = hh.hhkey AND h.dt_record = hh.last_month
"""


def hh_snapshot_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community size of every 2024 household at 1 January of its last weighted month's year."""
    t, hh = households_2024(spark, data_dir, "households")
    s = hh_ops.snapshot_at(hh, t.households, ["community_size"], "year")
    return s.select("hhkey", "snapshot_date", "found", "community_size")


HH_SNAPSHOT_YEAR_SQL = "WITH " + HH_2024_SQL + """
SELECT hh.hhkey, date_trunc('year', hh.last_month)::DATE AS snapshot_date, h.hhkey IS NOT NULL AS found,
       h.community_size
FROM hh LEFT JOIN households h ON h.hhkey = hh.hhkey AND h.dt_record = date_trunc('year', hh.last_month)::DATE
"""


def household_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life-stage positions of every 2024 household; unclassified households get a null position."""
    t, hh = households_2024(spark, data_dir, "axis_household")
    placed = axes.household_positions(hh, t.axis_household, LIFESTAGE_AXIS)
    return placed.select("hhkey", "id_axis_hh", "position_number_hh", "autolabel_hh")


HOUSEHOLD_AXIS_SQL = "WITH " + HH_2024_SQL + """
SELECT hh.hhkey, a.id_axis AS id_axis_hh, a.position_number AS position_number_hh, a.autolabel AS autolabel_hh
FROM hh LEFT JOIN (SELECT DISTINCT * FROM axis_household WHERE id_axis = 31) a
  ON a.hhkey = hh.hhkey AND a.dt_record = hh.last_month
"""


def _village_members(households: DataFrame) -> DataFrame:
    return hh_ops.publish_members(households, 0, VILLAGE)


def hh_filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2024 household flagged when its last-month snapshot is a village."""
    t, hh = households_2024(spark, data_dir, "households")
    return hh_ops.filter_flag(hh, _village_members(t.households)).select("hhkey", "flth")


HH_FILTER_FLAG_SQL = "WITH " + HH_2024_SQL + """
SELECT hh.hhkey, coalesce(h.community_size = 'Village', false) AS flth
FROM hh LEFT JOIN households h ON h.hhkey = hh.hhkey AND h.dt_record = hh.last_month
"""


def hh_filter_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 village households (at their last weighted month) with wave weight and stratum."""
    t, hh = households_2024(spark, data_dir, "households")
    return hh_ops.filter_restrict(hh, _village_members(t.households)).select("hhkey", "weight_wave", "stratum")


HH_FILTER_RESTRICT_SQL = "WITH " + HH_2024_SQL + """
SELECT hh.hhkey, hh.w AS weight_wave, hh.stratum
FROM hh JOIN households h ON h.hhkey = hh.hhkey AND h.dt_record = hh.last_month
WHERE h.community_size = 'Village'
"""


def filter_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the village filter, number 7, under its name (create or replace) and read it back."""
    from panelkpi.functions.names import filter_name_py
    from panelkpi.sources.sinks import publish_table

    members = hh_ops.publish_members(_households(spark, data_dir), 7, VILLAGE)
    return publish_table(spark, members, f"{fresh_dir(spark, 'filter_publish')}/{filter_name_py('Village')}")


FILTER_PUBLISH_SQL = """
SELECT 7::BIGINT AS id_flt, hhkey, dt_record AS dt_year FROM households WHERE community_size = 'Village'
"""


def filter_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 'Village households' filter for client_a: size, register, publish, recount."""
    root = fresh_dir(spark, "filter_build")
    return build_filter(
        spark, _households(spark, data_dir), namespace="client_a", label="Village households", condition=VILLAGE,
        catalog_path=f"{root}/catalog", publish_root=f"{root}/published", allowed=["client_a", "client_b"],
    )


FILTER_BUILD_SQL = """
SELECT 1::BIGINT AS id_flth, 'flth_village_households' AS flt_name, count(DISTINCT hhkey) AS households,
       count(DISTINCT hhkey) AS published_households,
       CASE WHEN count(DISTINCT hhkey) > 0 THEN 'ok' ELSE 'rejected' END AS status
FROM households WHERE community_size = 'Village'
"""
