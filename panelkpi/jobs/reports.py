"""Full KPI reports: the axis report, the product-scope report and the multi-period batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.functions.periods import Period, month_ends, reporting_periods
from panelkpi.functions.ratios import WITHOUT_SU, derived_kpis
from panelkpi.jobs.common import (
    BRAND_AXIS, CHAIN_AXIS, LIFESTAGE_AXIS, PANEL, PERIOD_2024, SEGMENT_AXIS, tables,
)
from panelkpi.jobs.lines import scope_versions
from panelkpi.operators import households as hh_ops
from panelkpi.operators.labels import add_labels, registry
from panelkpi.plans.kpi import KpiPlan, KpiSpec
from panelkpi.plans.batch import write_missing
from panelkpi.sources.sinks import read_partitioned
from panelkpi.sources.storage import fresh_dir
from panelkpi.sources.tables import PanelTables

VILLAGE = "community_size = 'Village'"
CHANNEL_AXIS = 22

AXIS_TABLES = ("movements", "movement_factors", "monthly_weights", "continuous_weights", "axis_purchase",
               "axis_shop", "axis_household", "axis_data", "articles", "households", "panels")


def core_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """All base KPIs per product segment and life-stage group, 2024 (no ratios, no labels)."""
    t = tables(spark, data_dir, "movements", "movement_factors", "monthly_weights", "axis_purchase",
               "axis_household", "panels")
    p = KpiPlan(spark, t, [PERIOD_2024], KpiSpec(panel=PANEL, purchase_axis=SEGMENT_AXIS,
                                                  household_axis=LIFESTAGE_AXIS))
    return p.cells


def labelled(df: DataFrame, axis_data: DataFrame, suffixes: list[str]) -> DataFrame:
    """Label every listed axis of a report from one prepared registry."""
    reg = registry(axis_data)
    for s in suffixes:
        df = add_labels(df, axis_data, s, prepared=reg)
    return df


def axis_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments x channels x life-stage groups for village households (flagged), 2024, with
    standard units (pgsufac1), repeat rate, derived KPIs and position labels."""
    t = tables(spark, data_dir, *AXIS_TABLES)
    members = hh_ops.publish_members(t.households, 0, VILLAGE)
    spec = KpiSpec(panel=PANEL, purchase_axis=SEGMENT_AXIS, shop_axis=CHANNEL_AXIS, household_axis=LIFESTAGE_AXIS,
                   filter_members=members, filter_mode="flag", standard_units=True, su_volume_factor="pgsufac1",
                   repeat_rate=True)
    report = derived_kpis(KpiPlan(spark, t, [PERIOD_2024], spec).cells)
    return labelled(report, t.axis_data, ["", "_shop"])


def scope_kpi_report(spark: SparkSession, data_dir: str, shop_axis: int | None = CHAIN_AXIS) -> DataFrame:
    """Baby purees (imputation codes 0 and 1) by chain, unflagged lines, village households refitted
    at their January snapshot, 2024, with derived KPIs. One row in total without a ``shop_axis``."""
    t = tables(spark, data_dir, "movements", "movement_factors", "monthly_weights", "articles", "product_groups",
               "axis_shop", "households", "panels")
    scope = scope_versions(t.articles, t.product_groups, [0, 1], "Baby purees")
    members = hh_ops.publish_members(t.households, 0, VILLAGE)
    spec = KpiSpec(panel=PANEL, shop_axis=shop_axis, filter_members=members, filter_mode="restrict",
                   snapshot_grain="year", unflagged_only=True, article_scope=scope)
    return derived_kpis(KpiPlan(spark, t, [PERIOD_2024], spec).cells, WITHOUT_SU)


def scope_kpi_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product scope of ``scope_kpi_report`` over all shops: one row."""
    return scope_kpi_report(spark, data_dir, shop_axis=None)


def article_axis_report(spark: SparkSession, t: PanelTables, article_axis: int, positions: tuple[int, ...] | None = None
                        ) -> DataFrame:
    """Article positions within product segments (``positions``, or all), 2024, with derived KPIs.

    An article counts at the position its version had on the day of purchase.
    """
    spec = KpiSpec(panel=PANEL, purchase_axis=SEGMENT_AXIS, positions=positions, article_axis=article_axis)
    return labelled(derived_kpis(KpiPlan(spark, t, [PERIOD_2024], spec).cells, WITHOUT_SU), t.axis_data, [""])


def batch_periods() -> list[Period]:
    """The batch: 12-month periods ending each quarter from March 2021 to September 2024."""
    return reporting_periods(month_ends(dt.date(2021, 3, 1), dt.date(2024, 9, 1)), [12])


def multi_period_plan(spark: SparkSession, data_dir: str, periods: list[Period] | None = None) -> tuple:
    t = tables(spark, data_dir, *AXIS_TABLES)
    spec = KpiSpec(panel=PANEL, purchase_axis=BRAND_AXIS, shop_axis=CHAIN_AXIS, household_axis=LIFESTAGE_AXIS,
                   repeat_rate=True, show_empty_positions=True)
    return t, KpiPlan(spark, t, periods or batch_periods(), spec)


def multi_period_rows(spark: SparkSession, data_dir: str, periods: list[Period] | None = None) -> DataFrame:
    """Brands x chains x life-stage groups with repeat rate, derived KPIs and labels, for every
    period of the batch in one plan, tagged by ``month_end`` and ``duration``; brand positions
    without purchases in a period are listed with zero measures."""
    t, p = multi_period_plan(spark, data_dir, periods)
    return labelled(derived_kpis(p.cells, WITHOUT_SU), t.axis_data, ["", "_shop", "_hh"])


def multi_period_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The batch written per period (partitions by duration and end month), read back.

    Only periods missing from the table at ``path`` are computed, so rerunning into the same
    table after a failure or with new quarters finishes the batch without redoing it.
    """
    path = path or fresh_dir(spark, "multi_period_report")
    write_missing(spark, batch_periods(), path, lambda todo: multi_period_rows(spark, data_dir, todo))
    return read_partitioned(spark, path)
