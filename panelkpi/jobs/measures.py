"""Panel measures per report cell: volumes, trips, buyers, strata, NBD correction and KPIs.

All of them are views of one :class:`panelkpi.plans.kpi.KpiPlan`; each job only picks the stage
and columns it reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.functions.periods import PERIOD_KEY, Period, month_ends, reporting_periods
from panelkpi.functions.ratios import derived_kpis as add_ratios, ratio
from panelkpi.jobs.common import (
    BRAND_AXIS, CHAIN_AXIS, CURRENT_LINES_SQL, LIFESTAGE_AXIS, LINES_2024_SQL, PANEL, PERIOD_2024, SEGMENT_AXIS,
    SEGMENT_CELLS_SQL, WEIGHTED_2024_SQL, YEAR_END, YEAR_START, tables,
)
from panelkpi.operators import households as hh_ops, lines
from panelkpi.plans.kpi import KpiPlan, KpiSpec, null_safe_join

CORE = ("movements", "movement_factors", "monthly_weights", "axis_purchase", "panels")


def segment_plan(spark: SparkSession, data_dir: str, *more: str, periods: list[Period] | None = None,
                 **spec) -> KpiPlan:
    """The standard plan: panel 1, product segments (axis 11), calendar 2024 unless ``periods``."""
    t = tables(spark, data_dir, *CORE, *more)
    spec.setdefault("cell_labels", False)
    return KpiPlan(spark, t, periods or [PERIOD_2024], KpiSpec(panel=PANEL, purchase_axis=SEGMENT_AXIS, **spec))


def volumetrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected value, volume and packs per product segment, 2024."""
    p = segment_plan(spark, data_dir)
    return p.cells.select("position_number", "value", "volume_gl", "volume_pack")


VOLUMETRICS_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """
SELECT position_number,
       (SELECT p FROM pp) * coalesce(sum(valuetot * c * f), 0) AS value,
       (SELECT p FROM pp) * coalesce(sum(volumeto * c * f), 0) AS volume_gl,
       (SELECT p FROM pp) * coalesce(sum(number * c * f), 0) AS volume_pack
FROM cl WHERE hhkey IN (SELECT hhkey FROM hh) GROUP BY position_number
"""


def volume_su(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected volume in standard units (factor pgsufac1) per product segment, 2024."""
    p = segment_plan(spark, data_dir, "articles", standard_units=True, su_volume_factor="pgsufac1")
    return p.cells.select("position_number", F.coalesce("volume_su", F.lit(0.0)).alias("volume_su"))


VOLUME_SU_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """,
su AS (
    SELECT cl.position_number, cl.volumeto * cl.c * cl.f * 1000.0 * coalesce(a.pgsufac1, 1.0) AS term
    FROM cl JOIN articles a ON a.article = cl.article AND cl.movedate BETWEEN a.reporting_from AND a.to_date
    WHERE cl.hhkey IN (SELECT hhkey FROM hh)
)
SELECT c.position_number, (SELECT p FROM pp) * coalesce(sum(su.term), 0) / 1000.0 AS volume_su
FROM (SELECT DISTINCT position_number FROM cl WHERE hhkey IN (SELECT hhkey FROM hh)) c
LEFT JOIN su ON su.position_number = c.position_number
GROUP BY c.position_number
"""


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, wave-weighted and monthly-weighted trips per product segment, 2024."""
    p = segment_plan(spark, data_dir)
    return p.cells.select("position_number", "trips_raw", "trips_wave", F.col("trips").alias("trips_fullmass"))


TRIPS_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """
SELECT position_number, sum(trips_raw)::BIGINT AS trips_raw, sum(trips_wave) AS trips_wave,
       sum(trips_fullmass) AS trips_fullmass
FROM strata GROUP BY position_number
"""


def wave_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying households per product segment, raw and wave-weighted, 2024."""
    p = segment_plan(spark, data_dir)
    return p.cells.select("position_number", "buyers_raw", "buyers_wave")


WAVE_BUYERS_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """
SELECT position_number, sum(buyers_raw)::BIGINT AS buyers_raw, sum(buyers_wave) AS buyers_wave
FROM strata GROUP BY position_number
"""


def strata_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and buyers per product segment and stratum, plus their sums over strata (null stratum)."""
    p = segment_plan(spark, data_dir)
    cols = ["trips_raw", "trips_wave", "buyers_raw", "buyers_wave"]
    per = p.strata.select("position_number", "stratum", *cols)
    total = per.groupBy("position_number").agg(*[F.sum(c).alias(c) for c in cols]).select(
        "position_number", F.lit(None).cast("int").alias("stratum"), *cols)
    return per.unionByName(total)


STRATA_ROLLUP_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """
SELECT position_number, stratum, trips_raw::BIGINT AS trips_raw, trips_wave, buyers_raw::BIGINT AS buyers_raw,
       buyers_wave FROM strata
UNION ALL
SELECT position_number, NULL, sum(trips_raw)::BIGINT, sum(trips_wave), sum(buyers_raw)::BIGINT, sum(buyers_wave)
FROM strata GROUP BY position_number
"""


def nbd_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted NBD shape per product segment and stratum (rows where the model applies), 2024."""
    p = segment_plan(spark, data_dir)
    return p.strata.where(F.col("branch") == "nbd").select("position_number", "stratum", "p0", "m", "k")


NBD_SHAPE_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """
SELECT r.position_number, r.stratum, r.p0, r.m, s.k
FROM branched r JOIN shape s ON s.position_number = r.position_number AND s.stratum = r.stratum
"""


def corrected_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected buyers per product segment and stratum with the rule that produced them, 2024."""
    p = segment_plan(spark, data_dir)
    return p.strata.select("position_number", "stratum", "branch", "buyers_rp")


CORRECTED_BUYERS_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """
SELECT position_number, stratum, branch, buyers_rp FROM corrected
"""


def product_type_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimum report: value, corrected buyers, penetration and frequency per segment, 2024."""
    p = segment_plan(spark, data_dir)
    c = p.cells
    return c.select(
        "position_number", "value", "buyers_raw", "trips_raw", "buyers", "trips", "population",
        ratio(F.col("buyers"), F.col("population"), 100.0).alias("penetration"),
        ratio(F.col("trips"), F.col("buyers")).alias("frequency"),
    )


PRODUCT_TYPE_KPIS_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """,
vol AS (
    SELECT position_number, (SELECT p FROM pp) * coalesce(sum(valuetot * c * f), 0) AS value
    FROM cl WHERE hhkey IN (SELECT hhkey FROM hh) GROUP BY position_number
),
cell AS (
    SELECT position_number, sum(buyers_raw)::BIGINT AS buyers_raw, sum(trips_raw)::BIGINT AS trips_raw,
           sum(buyers_rp) AS buyers, sum(trips_fullmass) AS trips
    FROM corrected GROUP BY position_number
)
SELECT cell.position_number, vol.value, cell.buyers_raw, cell.trips_raw, cell.buyers, cell.trips,
       (SELECT sum(population) FROM popul) AS population,
       100.0 * cell.buyers / nullif((SELECT sum(population) FROM popul), 0) AS penetration,
       cell.trips / nullif(cell.buyers, 0) AS frequency
FROM cell JOIN vol USING (position_number)
"""


def derived_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penetration, frequency, spend, volume-per and price ratios per segment, 2024."""
    p = segment_plan(spark, data_dir, "articles", standard_units=True, su_volume_factor="pgsufac1")
    cells = p.cells.withColumn("volume_su", F.coalesce("volume_su", F.lit(0.0)))
    out = add_ratios(cells)
    return out.select("position_number", "penetration", "frequency", "spend_per_buyer", "spend_per_trip",
                      "volume_per_buyer_g", "volume_per_buyer_su", "volume_per_buyer_pack", "volume_per_trip_g",
                      "volume_per_trip_su", "volume_per_trip_pack", "avg_price_g", "avg_price_su", "avg_price_pack",
                      "avg_pack_size")


DERIVED_KPIS_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """,
vol AS (
    SELECT position_number,
           (SELECT p FROM pp) * coalesce(sum(valuetot * c * f), 0) AS value,
           (SELECT p FROM pp) * coalesce(sum(volumeto * c * f), 0) AS volume_gl,
           (SELECT p FROM pp) * coalesce(sum(number * c * f), 0) AS volume_pack
    FROM cl WHERE hhkey IN (SELECT hhkey FROM hh) GROUP BY position_number
),
su AS (
    SELECT cl.position_number,
           (SELECT p FROM pp) * coalesce(sum(cl.volumeto * cl.c * cl.f * 1000.0 * coalesce(a.pgsufac1, 1.0)), 0) / 1000.0 AS volume_su
    FROM cl JOIN articles a ON a.article = cl.article AND cl.movedate BETWEEN a.reporting_from AND a.to_date
    WHERE cl.hhkey IN (SELECT hhkey FROM hh) GROUP BY cl.position_number
),
cell AS (
    SELECT position_number, sum(buyers_rp) AS buyers, sum(trips_fullmass) AS trips
    FROM corrected GROUP BY position_number
),
base AS (
    SELECT cell.position_number, vol.value, vol.volume_gl, vol.volume_pack, coalesce(su.volume_su, 0) AS volume_su,
           cell.buyers, cell.trips, (SELECT sum(population) FROM popul) AS population
    FROM cell JOIN vol USING (position_number) LEFT JOIN su USING (position_number)
)
SELECT position_number,
       100.0 * buyers / nullif(population, 0) AS penetration,
       trips / nullif(buyers, 0) AS frequency,
       value / nullif(buyers, 0) AS spend_per_buyer,
       value / nullif(trips, 0) AS spend_per_trip,
       volume_gl / nullif(buyers, 0) AS volume_per_buyer_g,
       volume_su / nullif(buyers, 0) AS volume_per_buyer_su,
       volume_pack / nullif(buyers, 0) AS volume_per_buyer_pack,
       volume_gl / nullif(trips, 0) AS volume_per_trip_g,
       volume_su / nullif(trips, 0) AS volume_per_trip_su,
       volume_pack / nullif(trips, 0) AS volume_per_trip_pack,
       value / nullif(volume_gl, 0) AS avg_price_g,
       value / nullif(volume_su, 0) AS avg_price_su,
       value / nullif(volume_pack, 0) AS avg_price_pack,
       volume_gl / nullif(volume_pack, 0) AS avg_pack_size
FROM base
"""


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of continuous buyers with two or more trips per segment, 2024."""
    p = segment_plan(spark, data_dir, "continuous_weights", repeat_rate=True)
    return p.cells.select("position_number", "repeat_rate")


REPEAT_RATE_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """,
cw AS (
    SELECT DISTINCT hhkey, continuo FROM continuous_weights
    WHERE id_panel = 1 AND dt_start = DATE '2024-01-01' AND dt_end = DATE '2024-12-31'
),
bt AS (
    SELECT cl.position_number, cl.hhkey, count(DISTINCT (cl.movedate, cl.id_shop)) AS n
    FROM cl WHERE cl.hhkey IN (SELECT hhkey FROM hh) GROUP BY cl.position_number, cl.hhkey
)
SELECT bt.position_number,
       CASE WHEN sum(coalesce(cw.continuo, 0)) = 0 THEN NULL
            ELSE 100.0 * sum(CASE WHEN bt.n >= 2 THEN coalesce(cw.continuo, 0) ELSE 0 END)
                 / sum(coalesce(cw.continuo, 0)) END AS repeat_rate
FROM bt LEFT JOIN cw ON cw.hhkey = bt.hhkey GROUP BY bt.position_number
"""


def rolling_periods() -> list[Period]:
    """12-month periods ending on each quarter from December 2021 to December 2024."""
    return reporting_periods(month_ends(dt.date(2021, 12, 1), dt.date(2024, 12, 1)), [12])


def rolling_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and wave buyers per segment for 13 overlapping 12-month periods, in one plan."""
    p = segment_plan(spark, data_dir, periods=rolling_periods())
    return p.cells.select("month_end", "position_number", "value", "buyers_raw", "buyers_wave")


ROLLING_YEAR_KPIS_SQL = "WITH " + CURRENT_LINES_SQL + """,
per AS (
    SELECT unnest(generate_series(DATE '2021-12-01', DATE '2024-12-01', INTERVAL 3 MONTH))::DATE AS month_end
),
pr AS (SELECT month_end, (month_end - INTERVAL 11 MONTH)::DATE AS start, (month_end + INTERVAL 1 MONTH)::DATE AS "end" FROM per),
mw AS (SELECT DISTINCT hhkey, dt_start, dt_end, rwbasis, continuo FROM monthly_weights WHERE id_panel = 1),
fac AS (SELECT movedate, id_rec, rwcompen FROM movement_factors WHERE id_panel = 1),
ax AS (SELECT DISTINCT position_number, id_rec, movedate FROM axis_purchase WHERE id_axis = 11),
wl AS (
    SELECT pr.month_end, a.position_number, l.hhkey, l.valuetot, w.continuo AS f, fac.rwcompen AS c
    FROM cur l
    JOIN pr ON l.movedate >= pr.start AND l.movedate < pr."end"
    JOIN mw w ON w.hhkey = l.hhkey AND l.movedate BETWEEN w.dt_start AND w.dt_end
    JOIN ax a ON a.movedate = l.movedate AND a.id_rec = l.id_rec
    LEFT JOIN fac ON fac.movedate = l.movedate AND fac.id_rec = l.id_rec
),
hh AS (
    SELECT pr.month_end, mw.hhkey, sum(mw.continuo) / 12.0 AS w
    FROM mw JOIN pr ON mw.dt_start >= pr.start AND mw.dt_end < pr."end"
    GROUP BY pr.month_end, mw.hhkey
),
pp AS (SELECT projectc / 1000.0 AS p FROM panels WHERE id_panel = 1),
val AS (
    SELECT month_end, position_number, (SELECT p FROM pp) * coalesce(sum(valuetot * c * f), 0) AS value
    FROM wl WHERE (month_end, hhkey) IN (SELECT (month_end, hhkey) FROM hh)
    GROUP BY month_end, position_number
),
buy AS (
    SELECT b.month_end, b.position_number, count(*) AS buyers_raw, (SELECT p FROM pp) * sum(hh.w) AS buyers_wave
    FROM (SELECT DISTINCT month_end, position_number, hhkey FROM wl) b
    JOIN hh ON hh.month_end = b.month_end AND hh.hhkey = b.hhkey
    GROUP BY b.month_end, b.position_number
)
SELECT buy.month_end, buy.position_number, val.value, buy.buyers_raw, buy.buyers_wave
FROM buy JOIN val USING (month_end, position_number)
"""


def brand_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of projected value within the segments 1+2 total (axis 12), 2024."""
    t = tables(spark, data_dir, *CORE)
    p = KpiPlan(spark, t, [PERIOD_2024], KpiSpec(panel=PANEL, purchase_axis=BRAND_AXIS, cell_labels=False))
    v = p.cells.select(*PERIOD_KEY, "position_number", "value")
    total = v.where(F.col("position_number") == 1).select(*PERIOD_KEY, F.col("value").alias("_total"))
    return (
        v.where(F.col("position_number") != 1).join(total, PERIOD_KEY, "left")
        .select("position_number", "value", ratio(F.col("value"), F.col("_total"), 100.0).alias("share"))
    )


BRAND_VALUE_SHARE_SQL = "WITH " + WEIGHTED_2024_SQL + """,
ax AS (SELECT DISTINCT position_number, id_rec, movedate FROM axis_purchase WHERE id_axis = 12),
v AS (
    SELECT a.position_number, (SELECT p FROM pp) * coalesce(sum(wl.valuetot * wl.c * wl.f), 0) AS value
    FROM wl JOIN ax a ON a.movedate = wl.movedate AND a.id_rec = wl.id_rec
    WHERE wl.hhkey IN (SELECT hhkey FROM hh)
    GROUP BY a.position_number
)
SELECT position_number, value, 100.0 * value / nullif((SELECT value FROM v WHERE position_number = 1), 0) AS share
FROM v WHERE position_number <> 1
"""


def kpi_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, value and buyers per life-stage group (unclassified households in the null group)."""
    t = tables(spark, data_dir, "movements", "movement_factors", "monthly_weights", "axis_household", "panels")
    p = KpiPlan(spark, t, [PERIOD_2024], KpiSpec(panel=PANEL, household_axis=LIFESTAGE_AXIS))
    keys = PERIOD_KEY + p.group_cols
    measures = p.group_measures().select(*[F.col(k).alias(f"_m_{k}") for k in keys], "value", "buyers_raw")
    j = null_safe_join(p.group_population, measures, keys, "_m_")
    return j.select(
        "position_number_hh", "population",
        F.coalesce("value", F.lit(0.0)).alias("value"),
        F.coalesce("buyers_raw", F.lit(0)).cast("bigint").alias("buyers_raw"),
    )


KPI_ASSEMBLE_SQL = "WITH " + WEIGHTED_2024_SQL + """,
grp AS (
    SELECT hh.hhkey, hh.w, a.position_number AS position_number_hh
    FROM hh LEFT JOIN (SELECT DISTINCT * FROM axis_household WHERE id_axis = 31) a
      ON a.hhkey = hh.hhkey AND a.dt_record = hh.last_month
),
pop AS (SELECT position_number_hh, (SELECT p FROM pp) * sum(w) AS population FROM grp GROUP BY ALL),
val AS (
    SELECT g.position_number_hh, (SELECT p FROM pp) * coalesce(sum(wl.valuetot * wl.c * wl.f), 0) AS value,
           count(DISTINCT wl.hhkey) AS buyers_raw
    FROM wl JOIN grp g ON g.hhkey = wl.hhkey GROUP BY ALL
)
SELECT pop.position_number_hh, pop.population, coalesce(val.value, 0) AS value,
       coalesce(val.buyers_raw, 0)::BIGINT AS buyers_raw
FROM pop LEFT JOIN val ON val.position_number_hh IS NOT DISTINCT FROM pop.position_number_hh
"""


def shop_by_household_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, trips and buyers for every chain position crossed with every life-stage group, 2024."""
    t = tables(spark, data_dir, "movements", "movement_factors", "monthly_weights", "axis_shop", "axis_household",
               "panels")
    p = KpiPlan(spark, t, [PERIOD_2024], KpiSpec(panel=PANEL, shop_axis=CHAIN_AXIS, household_axis=LIFESTAGE_AXIS))
    m = p.group_measures()
    return m.select("position_number_shop", "position_number_hh", "value", "trips_raw", "buyers_raw")


SHOP_BY_HOUSEHOLD_KPIS_SQL = "WITH " + WEIGHTED_2024_SQL + """,
grp AS (
    SELECT hh.hhkey, a.position_number AS position_number_hh
    FROM hh LEFT JOIN (SELECT DISTINCT * FROM axis_household WHERE id_axis = 31) a
      ON a.hhkey = hh.hhkey AND a.dt_record = hh.last_month
),
sh AS (SELECT DISTINCT position_number, id_shop FROM axis_shop WHERE id_axis = 21)
SELECT s.position_number AS position_number_shop, g.position_number_hh,
       (SELECT p FROM pp) * coalesce(sum(wl.valuetot * wl.c * wl.f), 0) AS value,
       count(DISTINCT (wl.hhkey, wl.movedate, wl.id_shop)) AS trips_raw,
       count(DISTINCT wl.hhkey) AS buyers_raw
FROM wl JOIN sh s ON s.id_shop = wl.id_shop JOIN grp g ON g.hhkey = wl.hhkey
GROUP BY ALL
"""


def subgroup_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected buyers of each segment split among life-stage groups by their share of wave buyers."""
    p = segment_plan(spark, data_dir, "axis_household", household_axis=LIFESTAGE_AXIS)
    c = p.cells
    return c.select("position_number", "position_number_hh", "buyers", "population",
                    ratio(F.col("buyers"), F.col("population"), 100.0).alias("penetration"))


SUBGROUP_ALLOCATION_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """,
grp AS (
    SELECT hh.hhkey, hh.w, a.position_number AS position_number_hh
    FROM hh LEFT JOIN (SELECT DISTINCT * FROM axis_household WHERE id_axis = 31) a
      ON a.hhkey = hh.hhkey AND a.dt_record = hh.last_month
),
gb AS (
    SELECT b.position_number, g.position_number_hh, b.stratum, (SELECT p FROM pp) * sum(b.w) AS bw
    FROM buyer b JOIN grp g ON g.hhkey = b.hhkey GROUP BY ALL
),
alloc AS (
    SELECT gb.position_number, gb.position_number_hh,
           sum(CASE WHEN c.buyers_wave = 0 THEN 0 ELSE c.buyers_rp * gb.bw / c.buyers_wave END) AS buyers
    FROM gb JOIN corrected c ON c.position_number = gb.position_number AND c.stratum = gb.stratum
    GROUP BY ALL
),
gpop AS (SELECT position_number_hh, (SELECT p FROM pp) * sum(w) AS population FROM grp GROUP BY ALL)
SELECT a.position_number, a.position_number_hh, a.buyers, gpop.population,
       100.0 * a.buyers / nullif(gpop.population, 0) AS penetration
FROM alloc a JOIN gpop ON gpop.position_number_hh IS NOT DISTINCT FROM a.position_number_hh
"""


VILLAGE = "community_size = 'Village'"


def subgroup_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Village households only: the buyer model refitted on the subgroup, per segment, 2024."""
    hh_tab = tables(spark, data_dir, "households").households
    members = hh_ops.publish_members(hh_tab, 0, VILLAGE)
    p = segment_plan(spark, data_dir, filter_members=members, filter_mode="restrict")
    c = p.cells
    return c.select("position_number", "population", "buyers",
                    ratio(F.col("buyers"), F.col("population"), 100.0).alias("penetration"))


SUBGROUP_REFIT_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL.replace(
    """    FROM mw WHERE dt_start >= DATE '2024-01-01' AND dt_end < DATE '2025-01-01'
    GROUP BY hhkey
),""", """    FROM mw WHERE dt_start >= DATE '2024-01-01' AND dt_end < DATE '2025-01-01'
    GROUP BY hhkey
),
hh AS (
    SELECT hh0.* FROM hh0 JOIN households h ON h.hhkey = hh0.hhkey AND h.dt_record = hh0.last_month
    WHERE h.community_size = 'Village'
),""").replace("\nhh AS (\n    SELECT hhkey, sum(continuo)", "\nhh0 AS (\n    SELECT hhkey, sum(continuo)") + """
SELECT position_number, (SELECT sum(population) FROM popul) AS population, sum(buyers_rp) AS buyers,
       100.0 * sum(buyers_rp) / nullif((SELECT sum(population) FROM popul), 0) AS penetration
FROM corrected GROUP BY position_number
"""


def approx_wave_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying households per segment and month of 2024, from mergeable sketches.

    Theta sketches count exactly while a group holds fewer distinct keys than the sketch's nominal
    size (2^16) and stay within about 0.4% (one standard error) above it.  Per-month sketches can
    be unioned later into any longer range without touching the lines again.
    """
    t = tables(spark, data_dir, "movements", "axis_purchase")
    cur = lines.current_lines(t.movements, YEAR_START, YEAR_END, ["hhkey"])
    ax = lines.period_slice(t.axis_purchase, YEAR_START, YEAR_END).where(F.col("id_axis") == SEGMENT_AXIS)
    cells = cur.select("movedate", "id_rec", "hhkey").join(
        ax.select("movedate", "id_rec", "position_number").distinct(), ["movedate", "id_rec"])
    return (
        cells.groupBy(F.trunc("movedate", "month").alias("month"), "position_number")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("hhkey", 16)).alias("buyers_est"))
        .withColumn("buyers_est", F.col("buyers_est").cast("bigint"))
    )


APPROX_WAVE_BUYERS_SQL = "WITH " + LINES_2024_SQL + """
SELECT date_trunc('month', l.movedate)::DATE AS month, a.position_number, count(DISTINCT l.hhkey) AS buyers_est
FROM lines l JOIN (SELECT DISTINCT position_number, id_rec, movedate FROM axis_purchase WHERE id_axis = 11) a
  ON a.movedate = l.movedate AND a.id_rec = l.id_rec
GROUP BY ALL
"""


FREQUENCY_CLASSES = 5


def buyer_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying households per segment by number of trips in 2024 (1, 2, 3, 4, and 5 or more),
    raw and wave-weighted, with each class's share of the segment's wave buyers."""
    p = segment_plan(spark, data_dir)
    b = p.buyers.withColumn("trips_class", F.least(F.col("trips_raw"), F.lit(FREQUENCY_CLASSES)).cast("int"))
    dist = b.groupBy("position_number", "trips_class").agg(
        F.count(F.lit(1)).alias("buyers_raw"), F.sum("weight_wave").alias("_bw"))
    total = dist.groupBy("position_number").agg(F.sum("_bw").alias("_total"))
    return dist.join(total, "position_number").select(
        "position_number", "trips_class", "buyers_raw",
        (F.lit(p.projection) * F.col("_bw")).alias("buyers_wave"),
        ratio(F.col("_bw"), F.col("_total"), 100.0).alias("share"),
    )


BUYER_FREQUENCY_DISTRIBUTION_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """
SELECT position_number, least(n_trips, 5)::INTEGER AS trips_class, count(*) AS buyers_raw,
       (SELECT p FROM pp) * sum(w) AS buyers_wave,
       100.0 * sum(w) / nullif(sum(sum(w)) OVER (PARTITION BY position_number), 0) AS share
FROM buyer GROUP BY 1, 2
"""


def segment_value_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected value per segment for calendar 2024 against calendar 2023 (both in one plan),
    with the growth in percent (null when the segment had no value in 2023)."""
    prev, cur = Period.calendar_year(2023), PERIOD_2024
    p = segment_plan(spark, data_dir, periods=[prev, cur])
    v = p.cells.select("month_end", "position_number", "value")
    now = v.where(F.col("month_end") == F.lit(cur.month_end)).select("position_number", "value")
    before = v.where(F.col("month_end") == F.lit(prev.month_end)).select(
        "position_number", F.col("value").alias("value_prev"))
    return now.join(before, "position_number", "full").select(
        "position_number", "value", "value_prev",
        (ratio(F.col("value"), F.col("value_prev"), 100.0) - F.lit(100.0)).alias("growth"))


SEGMENT_VALUE_GROWTH_SQL = "WITH " + CURRENT_LINES_SQL + """,
mw AS (SELECT DISTINCT hhkey, dt_start, dt_end, rwbasis, continuo FROM monthly_weights WHERE id_panel = 1),
fac AS (SELECT movedate, id_rec, rwcompen FROM movement_factors WHERE id_panel = 1),
ax AS (SELECT DISTINCT position_number, id_rec, movedate FROM axis_purchase WHERE id_axis = 11),
hh AS (
    SELECT year(dt_start) AS y, hhkey FROM mw
    WHERE dt_start >= DATE '2023-01-01' AND dt_end < DATE '2025-01-01' GROUP BY 1, 2
),
v AS (
    SELECT year(l.movedate) AS y, a.position_number,
           (SELECT projectc / 1000.0 FROM panels WHERE id_panel = 1) * coalesce(sum(l.valuetot * fac.rwcompen * w.continuo), 0) AS value
    FROM cur l
    JOIN mw w ON w.hhkey = l.hhkey AND l.movedate BETWEEN w.dt_start AND w.dt_end
    JOIN ax a ON a.movedate = l.movedate AND a.id_rec = l.id_rec
    LEFT JOIN fac ON fac.movedate = l.movedate AND fac.id_rec = l.id_rec
    WHERE l.movedate >= DATE '2023-01-01' AND l.movedate < DATE '2025-01-01'
      AND (year(l.movedate), l.hhkey) IN (SELECT (y, hhkey) FROM hh)
    GROUP BY 1, 2
)
SELECT coalesce(c.position_number, p.position_number) AS position_number, c.value, p.value AS value_prev,
       100.0 * c.value / nullif(p.value, 0) - 100.0 AS growth
FROM (SELECT * FROM v WHERE y = 2024) c FULL JOIN (SELECT * FROM v WHERE y = 2023) p
  ON p.position_number = c.position_number
"""


DISTRICT_AXIS = 91


def segment_penetration_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected buyers, population and penetration of each segment by district, 2024.

    Districts form a household axis built from the snapshots (the district at each household's
    last weighted month); corrected buyers are shared out by wave buyers as for any household axis.
    """
    from panelkpi.operators.axes import attribute_axis

    t = tables(spark, data_dir, *CORE, "households")
    t = t.replace(axis_household=attribute_axis(t.households, "district", DISTRICT_AXIS))
    spec = KpiSpec(panel=PANEL, purchase_axis=SEGMENT_AXIS, household_axis=DISTRICT_AXIS, cell_labels=False)
    c = KpiPlan(spark, t, [PERIOD_2024], spec).cells
    return c.select("position_number", F.col("autolabel_hh").alias("district"), "buyers", "population",
                    ratio(F.col("buyers"), F.col("population"), 100.0).alias("penetration"))


SEGMENT_PENETRATION_BY_DISTRICT_SQL = "WITH RECURSIVE " + SEGMENT_CELLS_SQL + """,
grp AS (
    SELECT hh.hhkey, hh.w, h.district
    FROM hh LEFT JOIN households h ON h.hhkey = hh.hhkey AND h.dt_record = hh.last_month
),
gb AS (
    SELECT b.position_number, g.district, b.stratum, (SELECT p FROM pp) * sum(b.w) AS bw
    FROM buyer b JOIN grp g ON g.hhkey = b.hhkey GROUP BY ALL
),
alloc AS (
    SELECT gb.position_number, gb.district,
           sum(CASE WHEN c.buyers_wave = 0 THEN 0 ELSE c.buyers_rp * gb.bw / c.buyers_wave END) AS buyers
    FROM gb JOIN corrected c ON c.position_number = gb.position_number AND c.stratum = gb.stratum
    GROUP BY ALL
),
gpop AS (SELECT district, (SELECT p FROM pp) * sum(w) AS population FROM grp GROUP BY ALL)
SELECT a.position_number, a.district, a.buyers, gpop.population,
       100.0 * a.buyers / nullif(gpop.population, 0) AS penetration
FROM alloc a JOIN gpop ON gpop.district IS NOT DISTINCT FROM a.district
"""


def brand_share_of_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each brand (axis 12, 2024): its buyers, its projected value, what those same buyers
    spent in the segments 1+2 total (position 1), and the brand's share of that requirement."""
    t = tables(spark, data_dir, *CORE)
    p = KpiPlan(spark, t, [PERIOD_2024], KpiSpec(panel=PANEL, purchase_axis=BRAND_AXIS, cell_labels=False))
    b = p.buyers.select(*PERIOD_KEY, "position_number", "hhkey", F.coalesce("value", F.lit(0.0)).alias("value"))
    total = b.where(F.col("position_number") == 1).select(*PERIOD_KEY, "hhkey", F.col("value").alias("_req"))
    brands = b.where(F.col("position_number") != 1).join(total, PERIOD_KEY + ["hhkey"], "left")
    P = F.lit(p.projection)
    return brands.groupBy("position_number").agg(
        F.count(F.lit(1)).alias("buyers_raw"),
        (P * F.sum("value")).alias("value"),
        (P * F.coalesce(F.sum("_req"), F.lit(0.0))).alias("category_value"),
    ).withColumn("share_of_requirement", ratio(F.col("value"), F.col("category_value"), 100.0))


BRAND_SHARE_OF_REQUIREMENT_SQL = "WITH " + WEIGHTED_2024_SQL + """,
ax AS (SELECT DISTINCT position_number, id_rec, movedate FROM axis_purchase WHERE id_axis = 12),
hv AS (
    SELECT a.position_number, wl.hhkey, coalesce(sum(wl.valuetot * wl.c * wl.f), 0) AS v
    FROM wl JOIN ax a ON a.movedate = wl.movedate AND a.id_rec = wl.id_rec
    WHERE wl.hhkey IN (SELECT hhkey FROM hh)
    GROUP BY ALL
)
SELECT b.position_number, count(*) AS buyers_raw, (SELECT p FROM pp) * sum(b.v) AS value,
       (SELECT p FROM pp) * coalesce(sum(t.v), 0) AS category_value,
       100.0 * sum(b.v) / nullif(coalesce(sum(t.v), 0), 0) AS share_of_requirement
FROM hv b LEFT JOIN (SELECT hhkey, v FROM hv WHERE position_number = 1) t ON t.hhkey = b.hhkey
WHERE b.position_number <> 1
GROUP BY b.position_number
"""
