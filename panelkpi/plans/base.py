"""A stored table of weighted purchase lines, from which many reports of a period can start.

Each current line of a weighted household stands there with every weight and unit factor, once per
article version valid on its date. The table is bucketed and sorted by household, so totals per household
read it without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.functions.periods import Period
from panelkpi.operators import axes, lines, weights
from panelkpi.sources.tables import PanelTables

LINE_COLUMNS = ["id_rec", "movedate", "hhkey", "article", "id_shop", "valuetot", "volumeto", "number"]
BASE_COLUMNS = [*LINE_COLUMNS, "reporting_from", "fullmasw", "rwcompen", "weight_wave", "stratum", "continuo",
                "su_factor_vol", "su_factor_volpacks"]


def weighted_lines(spark: SparkSession, t: PanelTables, period: Period, panel: int = 1, volume_factor: str = "pgsufac1",
                   pack_factor: str = "suinstan") -> DataFrame:
    """Rows of the base table for one period.

    Lines outside the panel's monthly weights are left out; one without a valid article version keeps a
    row with null factors. ``continuo`` is 0 for households without a continuous weight for the period.
    """
    panel_weights = weights.panel_weights(t.monthly_weights, panel).where(
        (F.col("dt_end") >= F.lit(period.start)) & (F.col("dt_start") < F.lit(period.end)))
    current = lines.current_lines(t.movements, period.start, period.end, LINE_COLUMNS)
    factors = lines.period_slice(t.movement_factors, period.start, period.end)
    priced = axes.su_factor(lines.panel_factors(current, factors, panel), axes.validity_overlap(t.articles, period.start, period.end),
                            volume_factor, pack_factor)
    household = weights.household_periods(spark, panel_weights, [period]).select("hhkey", "weight_wave", "stratum")
    steady = weights.continuous_weights_for_periods(spark, t.continuous_weights, t.monthly_weights, panel, [period]) \
        .select("hhkey", "continuo_cs")
    return weights.attach_monthly_weight(priced, panel_weights).drop("rwbasis").join(household, "hhkey", "left").join(steady, "hhkey", "left") \
        .withColumn("continuo", F.coalesce("continuo_cs", F.lit(0.0))) \
        .withColumnRenamed("su_factor_pack", "su_factor_volpacks").select(*BASE_COLUMNS)


def store_base(rows: DataFrame, table: str, path: str, buckets: int = 200) -> DataFrame:
    """Write ``rows`` as the catalog table ``table`` at ``path``, replacing an earlier one, and read it back."""
    rows.repartition(buckets, "hhkey").write.mode("overwrite").bucketBy(buckets, "hhkey").sortBy("hhkey").option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)


def base_lines(base: DataFrame) -> DataFrame:
    """One row per line of a base table, with the unit factors of its article versions summed in ``su``."""
    own = ["hhkey", "movedate", "id_rec"]
    others = [c for c in LINE_COLUMNS if c not in own]
    return base.groupBy(*own).agg(*[F.first(c).alias(c) for c in others], F.first("rwcompen").alias("c"),
                                  F.first("fullmasw").alias("fullmasw"), F.sum("su_factor_vol").alias("su"))
