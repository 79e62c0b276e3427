"""Reports on the whole market: a stored base, article positions, all shop and household positions, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.functions.periods import Period
from panelkpi.functions.ratios import DERIVED, derived_kpis, ratio
from panelkpi.jobs.common import CHAIN_AXIS, LIFESTAGE_AXIS, PANEL, PERIOD_2024, SEGMENT_AXIS, SEGMENT_CELLS_SQL, WEIGHTED_2024_SQL, tables
from panelkpi.operators import axes
from panelkpi.operators import households as hh_ops
from panelkpi.operators.labels import position_name, visible_positions
from panelkpi.operators.reports import kpi_pivot
from panelkpi.plans.base import store_base, weighted_lines
from panelkpi.plans.kpi import KpiPlan, KpiSpec
from panelkpi.sources.sinks import export
from panelkpi.sources.storage import fresh_dir

PACK_SIZE_AXIS = 42
CHANNEL_AXIS = 22
FILTER_AXIS = 92
LINE_TABLES = ("movements", "movement_factors", "monthly_weights", "panels")


def report_base_build(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The weighted purchases of 2024 with all weights and unit factors, stored for later reports."""
    t = tables(spark, data_dir, "movements", "movement_factors", "monthly_weights", "continuous_weights", "articles")
    path = fresh_dir(spark, "report_base")
    return store_base(weighted_lines(spark, t, PERIOD_2024, PANEL), table or path.rsplit("/", 1)[-1].replace("-", "_"), path,
                      buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))


REPORT_BASE_BUILD_SQL = "WITH " + WEIGHTED_2024_SQL + """
SELECT wl.id_rec, wl.movedate, wl.hhkey, wl.article, wl.id_shop, wl.valuetot, wl.volumeto, wl.number, a.reporting_from,
       wl.f AS fullmasw, wl.c AS rwcompen, hh.w AS weight_wave, hh.stratum, coalesce(u.continuo, 0) AS continuo,
       CASE WHEN a.article IS NOT NULL THEN 1000 * coalesce(a.pgsufac1, 1) END AS su_factor_vol,
       CASE WHEN a.article IS NOT NULL THEN coalesce(a.suinstan, 1) END AS su_factor_volpacks
FROM wl LEFT JOIN hh ON hh.hhkey = wl.hhkey
LEFT JOIN articles a ON a.article = wl.article AND wl.movedate BETWEEN a.reporting_from AND a.to_date
LEFT JOIN (SELECT DISTINCT hhkey, continuo FROM continuous_weights
           WHERE id_panel = 1 AND dt_start = DATE '2024-01-01' AND dt_end = DATE '2024-12-31') u ON u.hhkey = wl.hhkey
"""


def article_axis_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """All KPIs of every pack-size position of the article axis, 2024.

    An article counts where its version stood on the day of purchase, once per position.
    """
    t = tables(spark, data_dir, *LINE_TABLES, "continuous_weights", "axis_article", "articles")
    t = t.replace(axis_article=axes.merged_validity(t.axis_article, PACK_SIZE_AXIS))
    spec = KpiSpec(panel=PANEL, article_axis=PACK_SIZE_AXIS, standard_units=True, su_volume_factor="pgsufac1", repeat_rate=True)
    report = derived_kpis(KpiPlan(spark, t, [PERIOD_2024], spec).cells)
    return report.select(F.col("position_number_art").alias("position_number"), "value", "volume_gl", "volume_su", "volume_pack",
                         "trips_raw", "trips", "buyers_raw", "buyers", "population", *DERIVED, "repeat_rate")


_PURCHASE_POSITIONS = """ax AS (
    SELECT DISTINCT id_axis, position_number, id_rec, movedate
    FROM axis_purchase WHERE id_axis = 11
)"""
ARTICLE_AXIS_KPIS_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL.replace(_PURCHASE_POSITIONS, """ax AS (
    SELECT DISTINCT x.id_axis, x.position_number, l.id_rec, l.movedate
    FROM lines l JOIN axis_article x ON x.article = l.article AND l.movedate BETWEEN x.reporting_from AND x.to_date
    WHERE x.id_axis = 42
)""") + """,
vol AS (
    SELECT position_number, (SELECT p FROM pp) * coalesce(sum(valuetot * c * f), 0) AS value,
           (SELECT p FROM pp) * coalesce(sum(volumeto * c * f), 0) AS volume_gl,
           (SELECT p FROM pp) * coalesce(sum(number * c * f), 0) AS volume_pack
    FROM cl GROUP BY position_number
),
su AS (
    SELECT cl.position_number, (SELECT p FROM pp) * sum(cl.volumeto * cl.c * cl.f * coalesce(a.pgsufac1, 1)) AS volume_su
    FROM cl JOIN articles a ON a.article = cl.article AND cl.movedate BETWEEN a.reporting_from AND a.to_date
    GROUP BY cl.position_number
),
rep AS (
    SELECT position_number, 100.0 * sum(CASE WHEN n_trips >= 2 THEN continuo END) / nullif(sum(continuo), 0) AS repeat_rate
    FROM buyer LEFT JOIN (SELECT DISTINCT hhkey, continuo FROM continuous_weights
        WHERE id_panel = 1 AND dt_start = DATE '2024-01-01' AND dt_end = DATE '2024-12-31') USING (hhkey) GROUP BY position_number
),
base AS (
    SELECT position_number, sum(buyers_raw)::BIGINT AS buyers_raw, sum(buyers_rp) AS buyers, sum(trips_raw)::BIGINT AS trips_raw,
           sum(trips_fullmass) AS trips, (SELECT sum(population) FROM popul) AS population
    FROM corrected GROUP BY position_number
)
SELECT position_number, value, volume_gl, coalesce(volume_su, 0) AS volume_su, volume_pack, trips_raw, trips, buyers_raw, buyers, population,
       100 * buyers / nullif(population, 0) AS penetration, trips / nullif(buyers, 0) AS frequency,
       value / nullif(buyers, 0) AS spend_per_buyer, value / nullif(trips, 0) AS spend_per_trip,
       volume_gl / nullif(buyers, 0) AS volume_per_buyer_g, coalesce(volume_su, 0) / nullif(buyers, 0) AS volume_per_buyer_su,
       volume_pack / nullif(buyers, 0) AS volume_per_buyer_pack, volume_gl / nullif(trips, 0) AS volume_per_trip_g,
       coalesce(volume_su, 0) / nullif(trips, 0) AS volume_per_trip_su, volume_pack / nullif(trips, 0) AS volume_per_trip_pack,
       value / nullif(volume_gl, 0) AS avg_price_g, value / nullif(volume_su, 0) AS avg_price_su,
       value / nullif(volume_pack, 0) AS avg_price_pack, volume_gl / nullif(volume_pack, 0) AS avg_pack_size, repeat_rate
FROM base JOIN vol USING (position_number) LEFT JOIN su USING (position_number) LEFT JOIN rep USING (position_number)
"""

PROFILE = ["value", "trips_raw", "trips", "buyers_raw", "buyers", "population"]


def market_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of the whole market for every visible shop and household position, 2024.

    One pass over the lines totals chains, channels and the market itself; the market's corrected buyers
    are then shared out among household positions. Positions where nobody bought are listed with zeros.
    """
    t = tables(spark, data_dir, *LINE_TABLES, "axis_shop", "axis_household", "axis_data")
    shown = visible_positions(t.axis_data, (CHAIN_AXIS, CHANNEL_AXIS, LIFESTAGE_AXIS))
    labels = t.axis_shop.unionByName(t.axis_household, allowMissingColumns=True) \
        .groupBy("id_axis", "position_number").agg(F.max("autolabel").alias("autolabel"))
    plain = t.replace(**{n: getattr(t, n).withColumn("autolabel", F.lit("")) for n in ("axis_shop", "axis_household")})
    plan = KpiPlan(spark, plain, [PERIOD_2024], KpiSpec(panel=PANEL, shop_axis=(CHAIN_AXIS, CHANNEL_AXIS), shop_total=True,
                                                         household_axis=LIFESTAGE_AXIS))
    shops = plan.totals.where(F.col("id_axis_shop").isNotNull()) \
        .select(F.col("id_axis_shop").alias("id_axis"), F.col("position_number_shop").alias("position_number"), *PROFILE)
    groups = plan.cells.where(F.col("id_axis_shop").isNull() & F.col("id_axis_hh").isNotNull()) \
        .select(F.col("id_axis_hh").alias("id_axis"), F.col("position_number_hh").alias("position_number"), *PROFILE)
    found = shops.unionByName(groups).withColumn("penetration", ratio(F.col("buyers"), F.col("population"), 100.0))
    key = ["id_axis", "position_number"]
    kpis = [*PROFILE, "penetration"]
    full = shown.join(found.withColumn("_bought", F.lit(True)), key, "left").join(labels, key, "left")
    filled = [F.when(F.col("_bought"), F.col(c)).otherwise(0).cast(found.schema[c].dataType).alias(c) for c in kpis]
    return full.select(*key, "level", position_name(F.col("value_group_name"), F.col("autolabel")).alias("position_name"), *filled)


def filter_comparison_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Product segments by household filter and year, 2022 to 2024: value, buyers and penetration, pivoted by end month.

    A household may belong to several filters. They form one household axis, so all filters and years are one
    plan. The merged rows and the pivot are saved under ``folder`` as datasets of their own.
    """
    t = tables(spark, data_dir, *LINE_TABLES, "axis_purchase", "households")
    conditions = {"rural": hh_ops.equals("community_size", "Village"), "urban": hh_ops.not_equals("community_size", "Village"),
                  "baby": hh_ops.month_range("baby_age", 12, 18), "child": hh_ops.any_member_age(0, 3)}
    t = t.replace(axis_household=axes.conditions_axis(t.households, conditions, FILTER_AXIS))
    years = [Period.calendar_year(y) for y in (2022, 2023, 2024)]
    spec = KpiSpec(panel=PANEL, purchase_axis=SEGMENT_AXIS, household_axis=FILTER_AXIS, cell_labels=False)
    cells = KpiPlan(spark, t, years, spec).cells.where(F.col("position_number_hh").isNotNull())
    rows = cells.select("month_end", F.col("autolabel_hh").alias("hh_filter"), "position_number", "value", "buyers",
                        ratio(F.col("buyers"), F.col("population"), 100.0).alias("penetration"))
    folder = folder or fresh_dir(spark, "filter_comparison")
    export(rows, f"{folder}/rows")
    saved = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    export(kpi_pivot(saved, ["value", "buyers", "penetration"], [p.month_end for p in years], ["hh_filter", "position_number"]), f"{folder}/pivot")
    return spark.read.parquet(f"{folder}/pivot")
