"""A household key holding a third of all lines (made up for the test) is spread out by bucketing."""

import datetime as dt

from pyspark.sql import functions as F

from panelkpi.functions.ratios import derived_kpis
from panelkpi.plans.kpi import KpiPlan, KpiSpec
from panelkpi.sources import schemas
from panelkpi.testing import compare

from panel_fixture import PERIOD, tables

UTC = dt.timezone.utc


def skewed_tables(spark):
    """The six-household panel plus made-up lines: household 1 gets as many lines as all others
    together twice over, spread over days and shops."""
    t = tables(spark)
    hot = spark.range(3000).select(
        (F.col("id") + 1000).alias("id_rec"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 59).cast("int")).alias("movedate"),
        F.lit(1).cast("bigint").alias("hhkey"), F.lit(7).cast("bigint").alias("article"),
        (F.col("id") % 13).alias("id_shop"), F.lit(10.0).alias("valuetot"), F.lit(5.0).alias("volumeto"),
        F.lit(1.0).alias("number"), F.lit(None).cast("string").alias("recordau"),
        F.lit(dt.datetime(2024, 4, 1, tzinfo=UTC)).alias("loaded_at"))
    cold = spark.range(1500).select(
        (F.col("id") + 10000).alias("id_rec"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 59).cast("int")).alias("movedate"),
        (F.col("id") % 5 + 2).cast("bigint").alias("hhkey"), F.lit(7).cast("bigint").alias("article"),
        (F.col("id") % 13).alias("id_shop"), F.lit(3.0).alias("valuetot"), F.lit(2.0).alias("volumeto"),
        F.lit(1.0).alias("number"), F.lit(None).cast("string").alias("recordau"),
        F.lit(dt.datetime(2024, 4, 1, tzinfo=UTC)).alias("loaded_at"))
    extra = hot.unionByName(cold)
    mv = t.movements.unionByName(extra.select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.MOVEMENTS.fields]))
    factors = t.movement_factors.unionByName(extra.select(
        F.lit(1).alias("id_panel"), "id_rec", "movedate", F.lit(1.0).alias("rwcompen"),
        F.lit(None).cast("double").alias("rwbalanc")))
    axis = t.axis_purchase.unionByName(extra.select(
        F.lit(1).alias("id_axis"), F.lit(1).alias("position_number"), F.lit("").alias("autolabel"), "id_rec", "movedate"))
    return t.replace(movements=mv, movement_factors=factors, axis_purchase=axis)


def test_hot_household_spreads_and_results_hold(spark):
    t = skewed_tables(spark)
    plain = KpiPlan(spark, t, [PERIOD], KpiSpec(purchase_axis=1, household_axis=6, repeat_rate=True))
    salted = KpiPlan(spark, t, [PERIOD], KpiSpec(purchase_axis=1, household_axis=6, repeat_rate=True,
                                                   household_buckets=8))
    # the static plan (no runtime re-planning, no broadcast) shows where the hot household's trips go
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def spread(p):
            return p.trips.where(F.col("hhkey") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
        hot_plain, hot_salted = spread(plain), spread(salted)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert hot_plain == 1 and hot_salted >= 3
    a = derived_kpis(plain.cells).toPandas()
    b = derived_kpis(salted.cells).toPandas()
    assert compare(b[a.columns], a) is None
