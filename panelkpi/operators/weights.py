"""Household weights: monthly, wave (period average), continuous, and the projected population.

Three weights drive different measures and must not be swapped:

* the **monthly** weight ``f`` of the month of purchase drives volumes and monthly-weighted trips;
* the **wave** weight ``w`` (monthly weights averaged over the period) drives buyers, trips at the
  wave level and the population;
* the **continuous** weight ``u`` of households present all period drives the repeat rate.

Household-level frames are hash-partitioned by ``hhkey`` so that every join and aggregation keyed
by the household reuses one exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.functions.periods import PERIOD_KEY, Period, period_months


def panel_slice(weights: DataFrame, panel: int) -> DataFrame:
    """One panel's rows, unchanged."""
    return weights.where(F.col("id_panel") == panel)


def panel_weights(monthly_weights: DataFrame, panel: int) -> DataFrame:
    """Distinct monthly weight rows of one panel (exact repeats count once)."""
    return (
        panel_slice(monthly_weights, panel)
        .select("hhkey", "dt_start", "dt_end", "rwbasis", "continuo")
        .distinct()
    )


def household_periods(spark: SparkSession, weights: DataFrame, periods: list[Period]) -> DataFrame:
    """Per period and household weighted in it: wave weight, stratum, last month and months.

    ``weights`` are distinct rows of one panel.  A row belongs to a period when
    ``dt_start >= start`` and ``dt_end < end``; absent months count as zero in the average.  The
    stratum is the ``rwbasis`` of the household's latest row.
    """
    pm = period_months(spark, periods).withColumnRenamed("month", "_m")
    rows = weights.join(
        pm,
        (F.trunc("dt_start", "month") == pm["_m"]) & (F.col("dt_start") >= pm["start"]) & (F.col("dt_end") < pm["end"]),
    )
    return (
        rows.repartition("hhkey")
        .groupBy(*PERIOD_KEY, "hhkey")
        .agg(
            F.sum("continuo").alias("_sum"),
            F.first("months").alias("_months"),
            F.first("start").alias("start"),
            F.first("end").alias("end"),
            F.max_by("rwbasis", "dt_start").alias("stratum"),
            F.max("dt_start").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
        )
        .withColumn("weight_wave", F.col("_sum") / F.col("_months"))
        .drop("_sum", "_months")
    )


def projection(panels: DataFrame, scale: float = 1000.0) -> DataFrame:
    """Per panel: ``projectc`` and the factor ``projectc / scale`` that projects weighted sums."""
    return panels.select("id_panel", "projectc", (F.col("projectc") / F.lit(scale)).alias("factor"))


class UnknownPanel(ValueError):
    """The requested panel has no row in the panels table."""


def projection_factor(panels: DataFrame, panel: int, scale: float = 1000.0) -> float:
    """The panel's ``projectc / scale``, looked up once (one row of a dimension table)."""
    row = panels.where(F.col("id_panel") == panel).select("projectc").limit(2).collect()
    if len(row) != 1 or row[0]["projectc"] is None:
        raise UnknownPanel(f"panel {panel}: expected one projection constant, found {len(row)}")
    return float(row[0]["projectc"]) / scale


def with_projection(df: DataFrame, panels: DataFrame, panel: int, scale: float = 1000.0,
                    factor: float | None = None) -> DataFrame:
    """Add the panel's projection factor ``P`` as the literal column ``_P``."""
    p = projection_factor(panels, panel, scale) if factor is None else factor
    return df.withColumn("_P", F.lit(p))


def population(hh_periods: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Weighted households per period, groups and stratum: ``households`` and ``_wsum``.

    Multiply ``_wsum`` by the projection factor to get the population in thousands.
    """
    keys = PERIOD_KEY + list(group_cols or []) + ["stratum"]
    return hh_periods.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("households"), F.sum("weight_wave").alias("_wsum")
    )


def weights_by_month(weights: DataFrame) -> DataFrame:
    """Each weight row once per calendar month it touches, as ``_wmonth``.

    The month turns "purchase date within the row's range" into an equi-join on
    ``(hhkey, month)`` plus a residual range test, whatever the ranges look like.
    """
    return weights.withColumn(
        "_wmonth",
        F.explode(F.sequence(F.trunc("dt_start", "month"), F.trunc("dt_end", "month"), F.expr("interval 1 month"))),
    )


def weights_of_household(weights: DataFrame) -> DataFrame:
    """One row per household: ``_weights`` maps each calendar month to the weight rows that touch it.

    A purchase line then meets one row of its household, however long the reported range is.
    """
    by_month = weights_by_month(weights).repartition("hhkey").groupBy("hhkey", "_wmonth") \
        .agg(F.collect_list(F.struct("dt_start", "dt_end", "continuo")).alias("_rows"))
    return by_month.groupBy("hhkey").agg(F.map_from_entries(F.collect_list(F.struct("_wmonth", "_rows"))).alias("_weights"))


def attach_monthly_weight(df: DataFrame, weights: DataFrame, date_col: str = "movedate") -> DataFrame:
    """Inner-join rows to the household's weight row covering ``date_col``: adds ``fullmasw``, ``rwbasis``.

    Rows without a covering weight leave the panel.
    """
    w = weights_by_month(weights).select(
        F.col("hhkey").alias("_whh"), "_wmonth", F.col("dt_start").alias("_ws"), F.col("dt_end").alias("_we"),
        F.col("continuo").alias("fullmasw"), "rwbasis",
    )
    d = F.col(date_col)
    joined = df.join(
        w,
        (F.col("hhkey") == w["_whh"]) & (F.trunc(d, "month") == w["_wmonth"]) & (d >= w["_ws"]) & (d <= w["_we"]),
    )
    return joined.drop("_whh", "_wmonth", "_ws", "_we")


def continuous_weights_for_periods(
    spark: SparkSession, continuous_weights: DataFrame, monthly_weights: DataFrame, panel: int,
    periods: list[Period],
) -> DataFrame:
    """Per period and household: ``continuo_cs``, the weight stored for exactly that period.

    Rows must be dated ``start`` to ``end - 1 day``.  Periods of 31 days or less take the
    monthly table, longer ones the continuous table.
    """
    short = [p for p in periods if (p.end - p.start).days <= 31]
    long_ = [p for p in periods if (p.end - p.start).days > 31]
    parts = []
    for chosen, table in ((short, monthly_weights), (long_, continuous_weights)):
        if not chosen:
            continue
        exact = F.broadcast(spark.createDataFrame(
            [(p.month_end, p.duration, p.start, p.end - dt.timedelta(days=1)) for p in chosen],
            "month_end date, duration int, _s date, _e date",
        ))
        rows = (
            table.where(F.col("id_panel") == panel)
            .select("hhkey", "dt_start", "dt_end", "continuo").distinct()
        )
        parts.append(
            rows.join(exact, (rows["dt_start"] == exact["_s"]) & (rows["dt_end"] == exact["_e"]))
            .select(*PERIOD_KEY, "hhkey", F.col("continuo").alias("continuo_cs"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def continuous_sample_size(spark: SparkSession, continuous_weights: DataFrame, panel: int,
                           periods: list[Period]) -> DataFrame:
    """Rows of the continuous sample per period (dated exactly start to end - 1 day); 0 when none."""
    per = spark.createDataFrame(
        [(p.start, p.end, p.end - dt.timedelta(days=1)) for p in periods], "start date, end date, _e date"
    )
    counts = (
        continuous_weights.where(F.col("id_panel") == panel)
        .groupBy("dt_start", "dt_end").agg(F.count(F.lit(1)).alias("sample"))
    )
    return (
        F.broadcast(per).join(counts, (per["start"] == counts["dt_start"]) & (per["_e"] == counts["dt_end"]), "left")
        .select("start", "end", F.coalesce(F.col("sample"), F.lit(0)).cast("bigint").alias("sample"))
    )
