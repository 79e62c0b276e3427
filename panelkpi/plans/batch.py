"""Batch reports over many periods, written per period, computing only what is missing.

The output table is partitioned by ``duration`` and ``month_end``.  A run first reads which
periods the table already holds (partition columns only), then builds one plan for all missing
periods together and writes them with dynamic partition overwrite, so a rerun after a failure or
with new periods never recomputes or rewrites finished ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.functions.periods import Period, periods_frame
from panelkpi.operators.reports import pending_periods
from panelkpi.sources.sinks import write_period_reports


def done_periods(spark: SparkSession, path: str) -> DataFrame:
    """``(duration, month_end)`` already present in the report table at ``path`` (empty if none)."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], "duration int, month_end date")
    return table.select(F.col("duration").cast("int"), F.col("month_end").cast("date")).distinct()


def missing_periods(spark: SparkSession, periods: list[Period], path: str) -> list[Period]:
    """The requested periods that the report table does not hold yet (one row per period reaches
    the driver, bounded by the request)."""
    rows = pending_periods(periods_frame(spark, periods), done_periods(spark, path)).select(
        "month_end", "duration").collect()
    return sorted(Period(r["month_end"], r["duration"]) for r in rows)


def write_missing(spark: SparkSession, periods: list[Period], path: str,
                  build: Callable[[list[Period]], DataFrame]) -> list[Period]:
    """Compute ``build(missing)`` for the missing periods only and write it per period.

    ``build`` returns report rows tagged with ``month_end`` and ``duration``.  Returns the periods
    that were written (empty when everything was already there).
    """
    todo = missing_periods(spark, periods, path)
    if todo:
        write_period_reports(build(todo), path)
    return todo
