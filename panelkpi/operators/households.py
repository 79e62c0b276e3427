"""Household filters: demographic predicates over monthly snapshots and filter membership.

Text attributes match exactly: case, spaces and script count and nothing is trimmed.  A null
attribute never matches (SQL three-valued logic does this for free in ``where``).

Joins with snapshots sort both sides.  Snapshot files compress so well that Spark would take tens of
millions of rows for a small table and copy them to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkpi.functions.periods import PERIOD_KEY

MEMBER_AGE_COLUMNS = [f"age_{j}" for j in range(2, 11)]

# Housewife-age classes merged into five bands (the class texts are matched exactly).
HOUSEWIFE_BANDS = {
    "under 20 yrs": "up to 29",
    "20-29 yrs": "up to 29",
    "30-39 yrs": "30-39",
    "40-49 yrs": "40-49",
    "50-65  yrs": "50-65",
    "66 yrs and over": "65+",
}


def in_list(column: str, values: list[str]) -> Column:
    """Attribute is one of ``values``."""
    return F.col(column).isin(list(values))


def equals(column: str, value: str) -> Column:
    return F.col(column) == F.lit(value)


def not_equals(column: str, value: str) -> Column:
    """Attribute is present and differs from ``value``."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(value))


def whole_number(column: Column) -> Column:
    """The text as an integer when it is only digits, else null ('N/A', blanks, decimals...)."""
    return F.when(column.rlike("^[0-9]+$"), column.try_cast("int"))


def month_label_number(column: str) -> Column:
    """The number of a label like ``'07 months'``: two digits, a space and a word; else null."""
    c = F.col(column)
    return F.when(c.rlike("^[0-9]{2} "), F.substring(c, 1, 2).try_cast("int"))


def month_range(column: str, low: int, high: int) -> Column:
    """Month label in the inclusive range ``[low, high]``."""
    return month_label_number(column).between(low, high)


def member_age_matches(low: int, high: int, columns: list[str] = MEMBER_AGE_COLUMNS) -> Column:
    """How many of the member-age columns hold a whole number in ``[low, high]``."""
    ages = F.array(*[whole_number(F.col(c)) for c in columns])
    return F.size(F.filter(ages, lambda a: a.between(low, high))).cast("int")


def any_member_age(low: int, high: int, columns: list[str] = MEMBER_AGE_COLUMNS) -> Column:
    return member_age_matches(low, high, columns) > 0


def housewife_band(column: str = "housewife_age") -> Column:
    """Five bands from the six classes; other text or null gives null."""
    c = F.col(column)
    out = None
    for cls, band in HOUSEWIFE_BANDS.items():
        out = (F.when(c == cls, band) if out is None else out.when(c == cls, band))
    return out


def condition(cond: str | Column) -> Column:
    """An arbitrary boolean condition as a Column (SQL text is parsed by Spark)."""
    return F.expr(cond) if isinstance(cond, str) else cond


def matching_snapshots(households: DataFrame, cond: str | Column) -> DataFrame:
    """Snapshots meeting a condition."""
    return households.where(condition(cond))


def filter_size(households: DataFrame, cond: str | Column) -> DataFrame:
    """One row: distinct households meeting the condition in any snapshot."""
    return matching_snapshots(households, cond).agg(F.count_distinct("hhkey").alias("households"))


def snapshot_at(hh_periods: DataFrame, households: DataFrame, attributes: list[str],
                grain: str = "month") -> DataFrame:
    """Each household's snapshot at its last weighted month (``grain="month"``) or at 1 January
    of that month's year (``grain="year"``), exact date only: ``snapshot_date``, ``found`` and the
    chosen attributes (null when not found).
    """
    date = F.col("last_month") if grain == "month" else F.trunc("last_month", "year")
    snaps = households.select(
        F.col("hhkey").alias("_shh"), F.col("dt_record").alias("_sdt"), *attributes, F.lit(True).alias("_found")
    )
    df = hh_periods.withColumn("snapshot_date", date)
    cond = (F.col("hhkey") == snaps["_shh"]) & (F.col("snapshot_date") == snaps["_sdt"])
    return (
        df.join(snaps.hint("merge"), cond, "left")
        .withColumn("found", F.coalesce(F.col("_found"), F.lit(False)))
        .drop("_shh", "_sdt", "_found")
    )


def filter_members(hh_periods: DataFrame, members: DataFrame, grain: str = "month") -> DataFrame:
    """Per period, the weighted households whose snapshot at the chosen date is in ``members``.

    ``members`` holds published filter rows ``(hhkey, dt_year)``; exact repeats count once.
    """
    date = F.col("last_month") if grain == "month" else F.trunc("last_month", "year")
    m = members.select(F.col("hhkey").alias("_mhh"), F.col("dt_year").alias("_mdt")).distinct()
    cond = (F.col("hhkey") == m["_mhh"]) & (date == m["_mdt"])
    return hh_periods.join(m.hint("merge"), cond, "left_semi")


def filter_flag(hh_periods: DataFrame, members: DataFrame, grain: str = "month") -> DataFrame:
    """Every weighted household with ``flth`` true for filter members, false otherwise."""
    inside = filter_members(hh_periods, members, grain).select(*PERIOD_KEY, "hhkey", F.lit(True).alias("flth"))
    return (
        hh_periods.join(inside.hint("merge"), PERIOD_KEY + ["hhkey"], "left")
        .withColumn("flth", F.coalesce(F.col("flth"), F.lit(False)))
    )


def filter_restrict(hh_periods: DataFrame, members: DataFrame, grain: str = "month") -> DataFrame:
    """Only the weighted households that are filter members."""
    return filter_members(hh_periods, members, grain)


def publish_members(households: DataFrame, filter_id: int, cond: str | Column) -> DataFrame:
    """Member snapshots of a filter as ``(id_flt, hhkey, dt_year)``."""
    return matching_snapshots(households, cond).select(
        F.lit(filter_id).cast("bigint").alias("id_flt"), "hhkey", F.col("dt_record").alias("dt_year")
    )
