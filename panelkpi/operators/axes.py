"""Reporting axes: bridges from purchases, article versions, shops and households to positions.

An axis maps entities to numbered positions ``(id_axis, position_number, autolabel)``.  Axis joins
never deduplicate across positions: a purchase can sit in a total and in one of its brands, so
positions do not add up and a total is a position of its own.  Exact repeated axis rows count
once.  Columns of the article, shop and household axes take the suffixes ``_art``, ``_shop`` and
``_hh``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


AXIS_COLS = ["id_axis", "position_number", "autolabel"]


def suffixed(suffix: str) -> list[str]:
    return [f"{c}{suffix}" for c in AXIS_COLS]


def position_select(axis: DataFrame, id_axis: int | tuple[int, ...] | None = None, positions: list[int] | None = None) -> DataFrame:
    """Rows of one axis or several (all when ``id_axis`` is None) at the chosen positions."""
    if isinstance(id_axis, tuple):
        axis = axis.where(F.col("id_axis").isin(list(id_axis)))
    elif id_axis is not None:
        axis = axis.where(F.col("id_axis") == id_axis)
    if positions is not None:
        axis = axis.where(F.col("position_number").isin(list(positions)))
    return axis


def purchase_axis(lines: DataFrame, axis_purchase: DataFrame, id_axis: int | None = None,
                  positions: list[int] | None = None, with_label: bool = True) -> DataFrame:
    """Attach lines to purchase-axis positions (inner: unmapped lines drop).

    Distinct axis rows are joined on the line key, so the join reuses the partitioning of
    :func:`panelkpi.operators.lines.current_lines`.  Without ``with_label`` the label is dropped
    first, so a line sits once in each of its positions.
    """
    keep = AXIS_COLS if with_label else AXIS_COLS[:2]
    axis = position_select(axis_purchase, id_axis, positions).select(*keep, "movedate", "id_rec").distinct()
    return lines.join(axis, ["movedate", "id_rec"])


def validity_overlap(articles: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Article versions whose closed range ``[reporting_from, to_date]`` meets period ``[start, end)``."""
    last = end - dt.timedelta(days=1)
    return articles.where((F.col("reporting_from") <= F.lit(last)) & (F.col("to_date") >= F.lit(start)))


def valid_on(date_col: str, versions: DataFrame, prefix: str = "_v") -> "F.Column":
    return (F.col(date_col) >= versions[f"{prefix}from"]) & (F.col(date_col) <= versions[f"{prefix}to"])


def article_versions(lines: DataFrame, versions: DataFrame, keep: list[str], how: str = "inner") -> DataFrame:
    """Join lines to the versions of their article valid on the purchase date.

    One row per matching version (overlapping versions give two); ``keep`` names version columns
    to carry along.  With ``how="left"`` lines without a valid version keep one row with nulls.
    """
    v = versions.select(
        F.col("article").alias("_varticle"), F.col("reporting_from").alias("_vfrom"),
        F.col("to_date").alias("_vto"), *keep,
    )
    cond = (F.col("article") == v["_varticle"]) & valid_on("movedate", v)
    return lines.join(v, cond, how).drop("_varticle", "_vto").withColumnRenamed("_vfrom", "reporting_from")


def article_axis(lines: DataFrame, axis_article: DataFrame, id_axis: int | None = None) -> DataFrame:
    """Attach lines to article-axis positions through the version valid on the purchase date."""
    axis = position_select(axis_article, id_axis).distinct()
    v = axis.select(
        F.col("article").alias("_varticle"), F.col("reporting_from").alias("_vfrom"), F.col("to_date").alias("_vto"),
        *[F.col(c).alias(f"{c}_art") for c in AXIS_COLS],
    )
    cond = (F.col("article") == v["_varticle"]) & valid_on("movedate", v)
    return lines.join(v, cond).drop("_varticle", "_vfrom", "_vto")


def merged_validity(axis_article: DataFrame, id_axis: int | None = None) -> DataFrame:
    """An article axis without labels whose rows of one article and position never overlap.

    A line then meets one row per position, however many versions are valid on its date.
    """
    axis = position_select(axis_article, id_axis).select("id_axis", "position_number", "article", "reporting_from", "to_date")
    key = ["id_axis", "position_number", "article"]
    order = Window.partitionBy(*key).orderBy("reporting_from", "to_date")
    before = F.max("to_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("_before").isNull() | (F.col("reporting_from") > F.col("_before")), 1).otherwise(0)
    runs = axis.withColumn("_before", before).withColumn("_run", F.sum(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*key, "_run").agg(F.min("reporting_from").alias("reporting_from"), F.max("to_date").alias("to_date")) \
        .drop("_run").withColumn("autolabel", F.lit(""))


def shop_axis(df: DataFrame, axis_shop: DataFrame, id_axis: int | tuple[int, ...] | None = None, total: bool = False) -> DataFrame:
    """Attach rows with ``id_shop`` to shop-axis positions (inner: unmapped shops drop).

    With ``total`` every row, unmapped shops included, also counts in a position of its own with null
    columns: the whole market. Shop axes are dimensions, which Spark broadcasts while they are small.
    """
    columns = suffixed("_shop")
    axis = position_select(axis_shop, id_axis).select(
        F.col("id_shop").alias("_sshop"), *[F.col(c).alias(f"{c}_shop") for c in AXIS_COLS]
    ).distinct()
    if not total:
        return df.join(axis, F.col("id_shop") == axis["_sshop"]).drop("_sshop")
    places = axis.groupBy("_sshop").agg(F.collect_set(F.struct(*columns)).alias("_places"))
    market = F.array(F.struct(*[F.lit(None).cast(axis.schema[c].dataType).alias(c) for c in columns]))
    found = df.join(places, F.col("id_shop") == places["_sshop"], "left").drop("_sshop")
    return found.withColumn("_place", F.explode(F.concat(market, F.coalesce("_places", F.slice(market, 1, 0))))) \
        .select("*", "_place.*").drop("_place", "_places")


def su_factor(lines: DataFrame, articles: DataFrame, volume_factor: str | None = None,
              pack_factor: str | None = None, how: str = "left") -> DataFrame:
    """Attach ``su_factor_vol`` and ``su_factor_pack`` from the article version valid on the purchase date.

    The factor follows the chosen options: with a volume factor it is ``1000 * factor`` (1000 when
    the factor is null), with only a pack factor it is 1000, and with neither it is 1.  A line with
    no valid version keeps one row with null ``reporting_from`` and null factors (``how="left"``).
    The pack factor is the chosen column, or 1 where that is null or none is chosen.
    """
    packs = F.lit(1.0) if pack_factor is None else F.coalesce(F.col(pack_factor), F.lit(1.0))
    versions = articles.select("article", "reporting_from", "to_date", packs.alias("su_factor_pack"),
                               unit_factor(volume_factor, pack_factor).alias("su_factor_vol"))
    return article_versions(lines, versions, ["su_factor_vol", "su_factor_pack"], how)


def unit_factor(volume_factor: str | None, pack_factor: str | None) -> Column:
    """The volume factor of an article version; see :func:`su_factor`."""
    if volume_factor is not None:
        return F.coalesce(F.col(volume_factor), F.lit(1.0)) * F.lit(1000.0)
    return F.lit(1.0 if pack_factor is None else 1000.0)


def summed_unit_factors(articles: DataFrame, volume_factor: str | None = None, pack_factor: str | None = None) -> DataFrame:
    """``(article, reporting_from, to_date, su_factor_vol)`` in ranges that never overlap.

    Where versions of an article overlap, the range they share carries the sum of their factors.
    """
    versions = articles.select("article", "reporting_from", "to_date", unit_factor(volume_factor, pack_factor).alias("_f"))
    changes = versions.select(
        F.col("article").alias("_a"), F.explode(F.array("reporting_from", F.date_add("to_date", 1))).alias("_day")).distinct()
    spans = changes.withColumn("_next", F.lead("_day").over(Window.partitionBy("_a").orderBy("_day")))
    valid = (F.col("_a") == F.col("article")) & (F.col("reporting_from") <= F.col("_day")) & (F.col("to_date") >= F.col("_day"))
    return spans.join(versions, valid).groupBy("article", "_day", "_next").agg(F.sum("_f").alias("su_factor_vol")).select(
        "article", F.col("_day").alias("reporting_from"), F.date_sub("_next", 1).alias("to_date"), "su_factor_vol")


def household_positions(hh_periods: DataFrame, axis_household: DataFrame, id_axis: int | None = None,
                        snapshot_col: str = "last_month") -> DataFrame:
    """Household-axis positions of each household at its snapshot date (exact match only).

    Left join: a household with no position keeps one row with null ``_hh`` columns, the
    unclassified group.  Both sides are sorted: the axis has rows for every household and month,
    though its well-compressed files look small enough to copy to every executor.
    """
    axis = position_select(axis_household, id_axis).select(
        F.col("hhkey").alias("_ahh"), F.col("dt_record").alias("_adt"),
        *[F.col(c).alias(f"{c}_hh") for c in AXIS_COLS],
    ).distinct()
    cond = (F.col("hhkey") == axis["_ahh"]) & (F.col(snapshot_col) == axis["_adt"])
    return hh_periods.join(axis.hint("merge"), cond, "left").drop("_ahh", "_adt")


def attribute_axis(households: DataFrame, attribute: str, id_axis: int) -> DataFrame:
    """A household axis from a demographic attribute: one position per distinct non-null value
    (numbered in text order, the value as label), holding every snapshot with that value.

    The distinct values form a dimension-sized frame; only they are numbered in one task, never the
    snapshots themselves.
    """
    values = households.select(attribute).where(F.col(attribute).isNotNull()).distinct()
    numbered = values.withColumn(
        "position_number", F.dense_rank().over(Window.orderBy(attribute)).cast("int"))
    return households.join(numbered, attribute).select(
        F.lit(id_axis).cast("int").alias("id_axis"), "position_number", F.col(attribute).alias("autolabel"),
        "hhkey", "dt_record")


def conditions_axis(households: DataFrame, conditions: dict[str, Column], id_axis: int) -> DataFrame:
    """A household axis from named conditions: a snapshot sits in the position of each one it meets.

    Positions are numbered from 1 in the given order and labelled by name. The snapshots are read once.
    """
    met = [F.when(cond, F.struct(F.lit(n).alias("position_number"), F.lit(name).alias("autolabel")))
           for n, (name, cond) in enumerate(conditions.items(), 1)]
    return households.select("hhkey", "dt_record", F.inline(F.array_compact(F.array(*met)))).select(
        F.lit(id_axis).cast("int").alias("id_axis"), "position_number", "autolabel", "hhkey", "dt_record")
