"""Who buys which brands: brands bought together, buyers kept, gained and lost, volume moved between brands, new buyers over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.functions.ratios import ratio
from panelkpi.jobs.common import BRAND_AXIS, CURRENT_LINES_SQL, PANEL, PERIOD_2024, WEIGHTED_2024_SQL, tables
from panelkpi.operators import axes, lines, weights
from panelkpi.plans.kpi import KpiPlan, KpiSpec

ALL_BRANDS = 1  # the position of the brand axis that totals them


def brand_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two brands, the share of the first one's buyers who also bought the other in 2024.

    Each household brings the short list of its brands, so lines never meet lines. A brand paired with
    itself gives its own buyers, the base of its shares.
    """
    t = tables(spark, data_dir, "movements", "movement_factors", "monthly_weights", "axis_purchase", "panels")
    plan = KpiPlan(spark, t, [PERIOD_2024], KpiSpec(panel=PANEL, purchase_axis=BRAND_AXIS, cell_labels=False))
    bought = plan.buyers.where(F.col("position_number") != ALL_BRANDS) \
        .groupBy("hhkey", "weight_wave").agg(F.sort_array(F.collect_set("position_number")).alias("brands"))
    pairs = F.flatten(F.transform("brands", lambda a: F.transform(
        F.filter("brands", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    met = bought.select("weight_wave", F.inline(pairs)).groupBy("a", "b") \
        .agg(F.count(F.lit(1)).alias("buyers_both_raw"), (F.sum("weight_wave") * plan.projection).alias("buyers_both"))
    both = F.array_distinct(F.array(F.struct(F.col("a").alias("position_number"), F.col("b").alias("position_number_other")),
                                    F.struct(F.col("b").alias("position_number"), F.col("a").alias("position_number_other"))))
    own = F.max(F.when(F.col("position_number") == F.col("position_number_other"), F.col("buyers_both"))) \
        .over(Window.partitionBy("position_number"))
    return met.select(F.inline(both), "buyers_both_raw", "buyers_both") \
        .withColumn("duplication", ratio(F.col("buyers_both"), own, 100.0)).where("position_number != position_number_other")


BRAND_DUPLICATION_SQL = "WITH " + WEIGHTED_2024_SQL + """,
b AS (
    SELECT DISTINCT a.position_number, wl.hhkey, hh.w
    FROM wl JOIN axis_purchase a ON a.movedate = wl.movedate AND a.id_rec = wl.id_rec JOIN hh ON hh.hhkey = wl.hhkey
    WHERE a.id_axis = 12 AND a.position_number <> 1
),
own AS (SELECT position_number, sum(w) AS w FROM b GROUP BY position_number)
SELECT x.position_number, y.position_number AS position_number_other, count(*) AS buyers_both_raw,
       (SELECT p FROM pp) * sum(x.w) AS buyers_both, 100 * sum(x.w) / nullif(max(own.w), 0) AS duplication
FROM b x JOIN b y ON x.hhkey = y.hhkey AND x.position_number <> y.position_number
JOIN own ON own.position_number = x.position_number
GROUP BY x.position_number, y.position_number
"""


def _lines_of_two_years(spark: SparkSession, data_dir: str, year: int, columns: list[str]) -> tuple[DataFrame, float]:
    """Weighted brand lines of ``year`` and the year before, of households present in both, and the projection factor.

    ``u`` is the household's continuous weight of ``year``; ``now`` tells the years apart.
    """
    t = tables(spark, data_dir, "movements", "monthly_weights", "continuous_weights", "axis_purchase", "panels")
    before, start, end = (dt.date(y, 1, 1) for y in (year - 1, year, year + 1))

    def in_year(first: dt.date, after: dt.date):
        return (F.col("dt_start") == F.lit(first)) & (F.col("dt_end") == F.lit(after - dt.timedelta(days=1)))

    present = weights.panel_slice(t.continuous_weights, PANEL).where("continuo != 0").groupBy("hhkey") \
        .agg(F.max(F.when(in_year(before, start), F.col("continuo"))).alias("earlier"), F.max(F.when(in_year(start, end), F.col("continuo"))).alias("u")) \
        .where("earlier is not null and u is not null").select("hhkey", "u")
    current = axes.purchase_axis(lines.current_lines(t.movements, before, end, ["hhkey", *columns]), lines.period_slice(t.axis_purchase, before, end),
                                 BRAND_AXIS, with_label=False).where(F.col("position_number") != ALL_BRANDS)
    weighted = weights.attach_monthly_weight(current.join(present, "hhkey"), weights.panel_weights(t.monthly_weights, PANEL))
    return weighted.withColumn("now", F.col("movedate") >= F.lit(start)), weights.projection_factor(t.panels, PANEL)


def brand_buyer_flow(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """How many buyers each brand kept, gained and lost since the year before, among households present in both.

    One pass over two years of lines leaves two flags per household and brand: bought before, bought now.
    """
    weighted, factor = _lines_of_two_years(spark, data_dir, year, [])
    bought = weighted.groupBy("hhkey", "u", "position_number").agg(F.max("now").alias("now"), F.max(~F.col("now")).alias("before"))
    groups = {"kept": F.col("now") & F.col("before"), "gained": ~F.col("before"), "lost": ~F.col("now")}
    return bought.groupBy("position_number").agg(
        *[F.count_if(cond).alias(f"{name}_raw") for name, cond in groups.items()],
        *[(F.sum(F.when(cond, F.col("u")).otherwise(0.0)) * factor).alias(name) for name, cond in groups.items()])


BRAND_BUYER_FLOW_SQL = "WITH " + CURRENT_LINES_SQL + """,
present AS (
    SELECT n.hhkey, n.continuo AS u
    FROM (SELECT DISTINCT hhkey, continuo FROM continuous_weights
          WHERE id_panel = 1 AND dt_start = DATE '2024-01-01' AND dt_end = DATE '2024-12-31' AND continuo <> 0) n
    WHERE n.hhkey IN (SELECT hhkey FROM continuous_weights
          WHERE id_panel = 1 AND dt_start = DATE '2023-01-01' AND dt_end = DATE '2023-12-31' AND continuo <> 0)
),
b AS (
    SELECT DISTINCT a.position_number, cur.hhkey, present.u, year(cur.movedate) AS y
    FROM cur JOIN present ON present.hhkey = cur.hhkey
    JOIN monthly_weights w ON w.id_panel = 1 AND w.hhkey = cur.hhkey AND cur.movedate BETWEEN w.dt_start AND w.dt_end
    JOIN axis_purchase a ON a.movedate = cur.movedate AND a.id_rec = cur.id_rec
    WHERE a.id_axis = 12 AND a.position_number <> 1 AND year(cur.movedate) IN (2023, 2024)
),
s AS (SELECT position_number, hhkey, u, count(*) AS years, max(y) AS last FROM b GROUP BY ALL)
SELECT position_number, count(*) FILTER (years = 2) AS kept_raw, count(*) FILTER (years = 1 AND last = 2024) AS gained_raw,
       count(*) FILTER (years = 1 AND last = 2023) AS lost_raw,
       p * coalesce(sum(u) FILTER (years = 2), 0) AS kept, p * coalesce(sum(u) FILTER (years = 1 AND last = 2024), 0) AS gained,
       p * coalesce(sum(u) FILTER (years = 1 AND last = 2023), 0) AS lost
FROM s, (SELECT projectc / 1000.0 AS p FROM panels WHERE id_panel = 1) GROUP BY position_number, p
"""


def brand_switching_volume(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Where each brand's volume went since the year before: from and to other brands, or to more or less buying overall.

    Within a household, what one brand lost is dealt to the brands that gained, by their share of the gains. The
    difference between all gains and all losses joins in as one more brand, null, so both sides add up to the same.
    """
    weighted, factor = _lines_of_two_years(spark, data_dir, year, ["volumeto"])

    def volume(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("volumeto"))), F.lit(0.0))

    change = weighted.groupBy("hhkey", "u", "position_number").agg((volume(F.col("now")) - volume(~F.col("now"))).alias("change"))
    sides = change.groupBy("hhkey", "u").agg(
        F.sum("change").alias("net"), F.sum(F.abs("change")).alias("moved"),
        *[F.collect_list(F.when(cond, F.struct("position_number", F.abs("change").alias("v")))).alias(name)
          for name, cond in (("losses", F.col("change") < 0), ("gains", F.col("change") > 0))])
    rest = F.array(F.struct(F.lit(None).cast("int").alias("position_number"), F.abs("net").alias("v")))
    losses = F.when(F.col("net") > 0, F.concat("losses", rest)).otherwise(F.col("losses"))
    gains = F.when(F.col("net") < 0, F.concat("gains", rest)).otherwise(F.col("gains"))
    total = (F.col("moved") + F.abs("net")) / 2  # the larger of all gains and all losses
    flows = F.flatten(F.transform("losses", lambda a: F.transform("gains", lambda b: F.struct(
        a["position_number"].alias("position_from"), b["position_number"].alias("position_to"), (a["v"] * b["v"]).alias("product")))))
    return sides.where("moved > 0").select("u", total.alias("total"), losses.alias("losses"), gains.alias("gains")) \
        .select("u", "total", F.inline(flows)).groupBy("position_from", "position_to") \
        .agg((F.sum(F.col("u") * F.col("product") / F.col("total")) * factor).alias("volume")).where("volume > 0.001")


BRAND_SWITCHING_VOLUME_SQL = "WITH " + CURRENT_LINES_SQL + """,
present AS (
    SELECT hhkey, max(continuo) FILTER (dt_start = DATE '2024-01-01' AND dt_end = DATE '2024-12-31') AS u
    FROM continuous_weights WHERE id_panel = 1 AND continuo <> 0 GROUP BY hhkey
    HAVING u IS NOT NULL AND count(*) FILTER (dt_start = DATE '2023-01-01' AND dt_end = DATE '2023-12-31') > 0
),
ax AS (SELECT DISTINCT position_number, movedate, id_rec FROM axis_purchase WHERE id_axis = 12 AND position_number <> 1),
mw AS (SELECT DISTINCT hhkey, dt_start, dt_end, continuo FROM monthly_weights WHERE id_panel = 1),
d AS (
    SELECT cur.hhkey, u, position_number AS b,
           coalesce(sum(volumeto) FILTER (year(cur.movedate) = 2024), 0) - coalesce(sum(volumeto) FILTER (year(cur.movedate) = 2023), 0) AS x
    FROM cur JOIN present USING (hhkey) JOIN ax USING (movedate, id_rec)
    JOIN mw ON mw.hhkey = cur.hhkey AND cur.movedate BETWEEN mw.dt_start AND mw.dt_end
    WHERE year(cur.movedate) IN (2023, 2024) GROUP BY ALL
),
tot AS (SELECT hhkey, u, coalesce(sum(x) FILTER (x > 0), 0) AS g, coalesce(-sum(x) FILTER (x < 0), 0) AS l FROM d GROUP BY ALL),
flow AS (
    SELECT i.b AS position_from, j.b AS position_to, t.u * least(g, l) * (-i.x / l) * (j.x / g) AS v
    FROM tot t JOIN d i ON i.hhkey = t.hhkey AND i.x < 0 JOIN d j ON j.hhkey = t.hhkey AND j.x > 0
    UNION ALL SELECT NULL, d.b, t.u * d.x * (1 - l / g) FROM tot t JOIN d ON d.hhkey = t.hhkey AND d.x > 0 WHERE g > l
    UNION ALL SELECT d.b, NULL, t.u * -d.x * (1 - g / l) FROM tot t JOIN d ON d.hhkey = t.hhkey AND d.x < 0 WHERE l > g
)
SELECT position_from, position_to, sum(v) * (SELECT projectc / 1000.0 FROM panels WHERE id_panel = 1) AS volume
FROM flow GROUP BY ALL HAVING volume > 0.001
"""


def brand_buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a brand's new buyers, by the quarter of their first purchase, still buy it in each later quarter.

    A household counts in the quarters in which it has a weight, so leaving the panel does not look like leaving the
    brand. Lines shrink to one list of quarters per household and brand before anything is compared.
    """
    t = tables(spark, data_dir, "movements", "monthly_weights", "axis_purchase", "panels")
    panel = weights.panel_weights(t.monthly_weights, PANEL)
    current = axes.purchase_axis(lines.current_lines(t.movements, columns=["hhkey"]), t.axis_purchase, BRAND_AXIS, with_label=False) \
        .where(F.col("position_number") != ALL_BRANDS)
    bought = weights.attach_monthly_weight(current, panel).groupBy("hhkey", "position_number").agg(
        F.trunc(F.min("movedate"), "quarter").alias("cohort"), F.min_by("fullmasw", "movedate").alias("v"),
        F.collect_set(F.trunc("movedate", "quarter")).alias("active"))
    present = panel.groupBy("hhkey").agg(F.collect_set(F.trunc("dt_start", "quarter")).alias("present"))
    followed = bought.join(present, "hhkey").withColumn("quarter", F.explode("present")).where("quarter >= cohort") \
        .withColumn("buys", F.array_contains("active", F.col("quarter")))
    active = F.sum(F.when(F.col("buys"), F.col("v")).otherwise(0.0))
    return followed.groupBy("position_number", "cohort", "quarter").agg(
        F.count(F.lit(1)).alias("present_raw"), F.count_if("buys").alias("active_raw"),
        (active * weights.projection_factor(t.panels, PANEL)).alias("active"), ratio(active, F.sum("v"), 100.0).alias("retention"))


BRAND_BUYER_COHORTS_SQL = "WITH " + CURRENT_LINES_SQL + """,
mw AS (SELECT DISTINCT hhkey, dt_start, dt_end, continuo FROM monthly_weights WHERE id_panel = 1),
b AS (
    SELECT DISTINCT a.position_number, cur.hhkey, cur.movedate, mw.continuo AS f
    FROM cur JOIN mw ON mw.hhkey = cur.hhkey AND cur.movedate BETWEEN mw.dt_start AND mw.dt_end
    JOIN axis_purchase a ON a.movedate = cur.movedate AND a.id_rec = cur.id_rec
    WHERE a.id_axis = 12 AND a.position_number <> 1
),
firsts AS (SELECT position_number, hhkey, date_trunc('quarter', min(movedate)) AS cohort, arg_min(f, movedate) AS v FROM b GROUP BY ALL),
act AS (SELECT DISTINCT position_number, hhkey, date_trunc('quarter', movedate) AS quarter FROM b),
pres AS (SELECT DISTINCT hhkey, date_trunc('quarter', dt_start) AS quarter FROM mw)
SELECT f.position_number, f.cohort::DATE AS cohort, p.quarter::DATE AS quarter, count(*) AS present_raw, count(a.hhkey) AS active_raw,
       coalesce(sum(v) FILTER (a.hhkey IS NOT NULL), 0) * (SELECT projectc / 1000.0 FROM panels WHERE id_panel = 1) AS active,
       100 * coalesce(sum(v) FILTER (a.hhkey IS NOT NULL), 0) / nullif(sum(v), 0) AS retention
FROM firsts f JOIN pres p ON p.hhkey = f.hhkey AND p.quarter >= f.cohort
LEFT JOIN act a ON a.hhkey = f.hhkey AND a.position_number = f.position_number AND a.quarter = p.quarter
GROUP BY f.position_number, f.cohort, p.quarter
"""
