"""Reporting periods.

A period is a half-open range ``[start, end)`` of whole months.  It is named by ``month_end``,
the *first* day of its last month, and ``duration`` in months::

    start = month_end - (duration - 1) months
    end   = month_end + 1 month

Periods are parameters, so their number is known on the driver; the frames built here are
always small and safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD_KEY = ["month_end", "duration"]


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on first-of-month dates."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True, order=True)
class Period:
    month_end: dt.date
    duration: int

    @property
    def start(self) -> dt.date:
        return add_months(self.month_end, -(self.duration - 1))

    @property
    def end(self) -> dt.date:
        return add_months(self.month_end, 1)

    @classmethod
    def calendar_year(cls, year: int) -> "Period":
        return cls(dt.date(year, 12, 1), 12)

    @classmethod
    def between(cls, start: dt.date, end: dt.date) -> "Period":
        """The whole-month period ``[start, end)``."""
        months = (end.year - start.year) * 12 + end.month - start.month
        return cls(add_months(end, -1), months)


def month_ends(first: dt.date, last: dt.date, step: int = 3) -> list[dt.date]:
    """Every ``step``-th month from ``first`` to ``last`` inclusive (first days of months)."""
    out, day = [], first
    while day <= last:
        out.append(day)
        day = add_months(day, step)
    return out


def reporting_periods(ends: list[dt.date], durations: list[int]) -> list[Period]:
    """All combinations of end months and durations."""
    return [Period(m, d) for m in ends for d in durations]


PERIODS_SCHEMA = T.StructType([
    T.StructField("month_end", T.DateType(), False),
    T.StructField("duration", T.IntegerType(), False),
    T.StructField("start", T.DateType(), False),
    T.StructField("end", T.DateType(), False),
    T.StructField("months", T.IntegerType(), False),
])


def periods_frame(spark: SparkSession, periods: list[Period]) -> DataFrame:
    """One row per period: month_end, duration, start, end, months (small by construction)."""
    rows = [(p.month_end, p.duration, p.start, p.end, p.duration) for p in sorted(set(periods))]
    return spark.createDataFrame(rows, PERIODS_SCHEMA)


def periods_column(periods: list[Period]) -> Column:
    """The periods as an array of structs, for exploding onto another frame without a join."""
    return F.array(*[
        F.struct(
            F.lit(p.month_end).alias("month_end"),
            F.lit(p.duration).alias("duration"),
            F.lit(p.start).alias("start"),
            F.lit(p.end).alias("end"),
            F.lit(p.duration).alias("months"),
        )
        for p in sorted(set(periods))
    ])


def period_months(spark: SparkSession, periods: list[Period]) -> DataFrame:
    """One row per period and calendar month it covers: period columns plus ``month``.

    Joining on ``month`` turns "date within period" into an equi-join with a residual range test.
    """
    return F.broadcast(
        periods_frame(spark, periods).withColumn(
            "month",
            F.explode(F.sequence(F.col("start"), F.add_months(F.col("end"), -1), F.expr("interval 1 month"))),
        )
    )


def bounds(periods: list[Period]) -> tuple[dt.date, dt.date]:
    """The smallest range covering every period, for literal date filters that reach the scan."""
    return min(p.start for p in periods), max(p.end for p in periods)
