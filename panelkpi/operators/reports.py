"""Merging, pivoting and inspecting saved KPI reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_INDEX = ["position_number", "position_name", "hh_filter"]


def union_reports(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name; repeats are kept and missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def dimension_columns(df: DataFrame, metrics: list[str]) -> DataFrame:
    """The report rows without their metric columns."""
    return df.drop(*[m for m in metrics if m in df.columns])


def period_coverage(df: DataFrame, tag: str = "hh_filter") -> DataFrame:
    """Distinct end months per filter tag."""
    return df.groupBy(tag).agg(F.count_distinct("month_end").alias("months"))


def kpi_pivot(df: DataFrame, metrics: list[str], month_ends: list, index: list[str] = REPORT_INDEX,
              drop_empty_columns: bool = False) -> DataFrame:
    """Rows by ``index``, one column ``<metric>_<yyyyMM>`` per metric and end month.

    Repeated keys are averaged; rows with a null key part and rows whose metrics are all null are
    dropped.  ``month_ends`` are passed explicitly so the pivot needs no extra pass.  With
    ``drop_empty_columns`` metric columns without any value are removed too (one small count
    over the pivoted rows decides which).
    """
    labels = [m.strftime("%Y%m") for m in month_ends]
    keys_present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in index])
    src = df.where(keys_present).withColumn("_m", F.date_format("month_end", "yyyyMM"))
    for m in metrics:
        if m not in src.columns:
            src = src.withColumn(m, F.lit(None).cast("double"))
    wide = src.groupBy(*index).pivot("_m", labels).agg(*[F.avg(m).alias(m) for m in metrics])
    renames = {}
    for label in labels:
        for m in metrics:
            renames[f"{label}_{m}" if len(metrics) > 1 else label] = f"{m}_{label}"
    wide = wide.withColumnsRenamed(renames)
    value_cols = [f"{m}_{label}" for m in metrics for label in labels]
    any_value = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in value_cols])
    out = wide.where(any_value).select(*index, *value_cols)
    if drop_empty_columns:
        counts = out.agg(*[F.count(c).alias(c) for c in value_cols]).first().asDict()
        out = out.select(*index, *[c for c in value_cols if counts[c] > 0])
    return out


def pending_periods(periods: DataFrame, done: DataFrame, key: list[str] = ["duration", "month_end"]) -> DataFrame:
    """Periods with no row yet in the report table ``done``."""
    return periods.join(done.select(*key).distinct(), key, "left_anti")
