"""Position labels from the axis registry (``axis_data``).

A position's name is its registry group name, or its automatic label when the group name is null
or empty.  Positions whose ``hide_concat`` is exactly ``'hide only'`` are hidden; a null or empty
flag is visible.  The registry is dimension-sized and joined by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


HIDDEN = "hide only"


def is_visible(flag: Column) -> Column:
    return flag.isNull() | (flag != F.lit(HIDDEN))


def position_name(group_name: Column, autolabel: Column) -> Column:
    return F.when(group_name.isNull() | (group_name == ""), autolabel).otherwise(group_name)


def registry(axis_data: DataFrame) -> DataFrame:
    """The registry prepared for label joins: distinct rows, broadcast after a size check."""
    return axis_data.select(
        F.col("id_axis").alias("_rid"), F.col("position_number").alias("_rpos"),
        "level", "hide_concat", F.col("value_group_name").alias("_rname"),
    ).distinct()


def add_labels(df: DataFrame, axis_data: DataFrame, suffix: str = "", keep_hidden: bool = False,
               prepared: DataFrame | None = None) -> DataFrame:
    """Add ``level``, ``hide_concat`` and ``name`` for the axis columns ``id_axis{suffix}``,
    ``position_number{suffix}``; rows of hidden positions are dropped unless ``keep_hidden``.

    ``prepared`` is :func:`registry` of ``axis_data`` when several axes are labelled in a row.
    """
    base = prepared if prepared is not None else registry(axis_data)
    reg = base.select("_rid", "_rpos", F.col("level").alias(f"level{suffix}"),
                      F.col("hide_concat").alias(f"hide_concat{suffix}"), "_rname")
    cond = (F.col(f"id_axis{suffix}") == reg["_rid"]) & (F.col(f"position_number{suffix}") == reg["_rpos"])
    out = df.join(reg, cond, "left").withColumn(
        f"name{suffix}", position_name(F.col("_rname"), F.col(f"autolabel{suffix}"))).drop("_rid", "_rpos", "_rname")
    if not keep_hidden:
        out = out.where(is_visible(F.col(f"hide_concat{suffix}")))
    return out


def visible_positions(axis_data: DataFrame, id_axis: int | tuple[int, ...]) -> DataFrame:
    """Registry rows of one axis or several that are not hidden."""
    chosen = id_axis if isinstance(id_axis, tuple) else (id_axis,)
    return axis_data.where(F.col("id_axis").isin(list(chosen)) & is_visible(F.col("hide_concat"))).distinct()


def fill_empty_positions(report: DataFrame, axis_data: DataFrame, id_axis: int, key: str, metrics: list[str],
                         extra_keys: list[str] | None = None) -> DataFrame:
    """Every visible position of an axis, left-joined to the report; absent metrics become 0.

    Only metric columns are filled; other keys of absent positions stay null.
    """
    shown = visible_positions(axis_data, id_axis).select(F.col("position_number").alias(key))
    out = shown.join(report, key, "left")
    return out.fillna(0, subset=[m for m in metrics if m in out.columns])
