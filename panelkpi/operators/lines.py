"""Purchase lines: current versions, slices, flags, trips and compensation factors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["movedate", "id_rec"]
TRIP_KEY = ["hhkey", "movedate", "id_shop"]


def period_slice(df: DataFrame, start: dt.date | None, end: dt.date | None, date_col: str = "movedate") -> DataFrame:
    """Rows with ``start <= date < end``; a null date never qualifies.

    Literal bounds reach the Parquet scan as pushed filters.
    """
    d = F.col(date_col)
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d < F.lit(end))
    return df.where(cond)


def current_lines(movements: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """The latest-loaded row of every line ``(movedate, id_rec)``; rows with null date are dropped.

    ``columns`` names what a report needs beside the line key, so the scan reads nothing else.  One
    aggregation on the line key: copies collapse before the shuffle, and the output stays
    partitioned by that key, so later joins on it add no exchange.  Columns of fixed width (all but
    ``recordau``) are hashed, not sorted.  Rows of one line with equal ``loaded_at`` are taken to be
    copies; a null ``loaded_at`` counts as the oldest.
    """
    columns = [c for c in movements.columns if columns is None or c in columns or c in LINE_KEY]
    age = F.coalesce("loaded_at", F.timestamp_seconds(F.lit(-62135596800)))
    latest = period_slice(movements, start, end).groupBy(*LINE_KEY).agg(
        F.max("loaded_at").alias("loaded_at"),
        *[F.max_by(c, age).alias(c) for c in columns if c not in LINE_KEY and c != "loaded_at"])
    return latest.select(*columns)


def unflagged_records(movements: DataFrame) -> DataFrame:
    """Rows without an audit flag; an empty or blank flag still counts as a flag."""
    return movements.where(F.col("recordau").isNull())


def trip_key(lines: DataFrame) -> DataFrame:
    """One row per trip (one household, one day, one shop) with its number of lines."""
    return lines.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).alias("lines"))


def panel_factors(lines: DataFrame, movement_factors: DataFrame, panel: int) -> DataFrame:
    """Attach the panel's compensation factor ``rwcompen`` to each line; null when it has none."""
    factors = (
        movement_factors.where(F.col("id_panel") == panel)
        .select(*LINE_KEY, "rwcompen")
    )
    return lines.join(factors, LINE_KEY, "left")


def column_max(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row: the maximum of ``column`` (nulls ignored)."""
    return df.agg(F.max(column).alias(alias or f"max_{column}"))
