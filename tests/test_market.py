"""Whole-market reports against the same figures worked out one axis, filter or year at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkpi.functions.periods import Period
from panelkpi.jobs import market
from panelkpi.jobs.common import PERIOD_2024, tables
from panelkpi.operators import axes
from panelkpi.operators import households as hh_ops
from panelkpi.plans.base import store_base, weighted_lines
from panelkpi.plans.kpi import KpiPlan, KpiSpec
from panelkpi.sources import schemas

from panel_fixture import PERIOD
from panel_fixture import tables as small_panel


def close(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected, strict=True):
        assert g == pytest.approx(e, rel=1e-9) if isinstance(e, float) else g == e


def test_market_profile_matches_single_axes(spark, small_dir):
    got = {(r.id_axis, r.position_number): r for r in market.market_profile_report(spark, small_dir).collect()}
    t = tables(spark, small_dir, "movements", "movement_factors", "monthly_weights", "panels", "axis_shop", "axis_household", "axis_data")
    shown = {(r.id_axis, r.position_number) for r in t.axis_data.collect() if r.id_axis in (21, 22, 31) and r.hide_concat != "hide only"}
    assert set(got) == shown
    bought = set()
    for axis, spec in ((21, {"shop_axis": 21}), (22, {"shop_axis": 22}), (31, {"household_axis": 31})):
        end = "_hh" if axis == 31 else "_shop"
        for r in KpiPlan(spark, t, [PERIOD_2024], KpiSpec(**spec)).cells.collect():
            key = (axis, r[f"position_number{end}"])
            if key in got:
                bought.add(key)
                close([got[key][c] for c in market.PROFILE], [r[c] for c in market.PROFILE])
                assert got[key].penetration == pytest.approx(100 * r.buyers / r.population)
    assert len(bought) > 10
    for key in shown - bought:
        assert [got[key][c] for c in [*market.PROFILE, "penetration"]] == [0] * 7


def test_filters_match_separate_runs(spark, small_dir, tmp_path):
    got = {(r.hh_filter, r.position_number): r for r in market.filter_comparison_report(spark, small_dir, str(tmp_path)).collect()}
    assert {k[0] for k in got} == {"rural", "urban", "baby", "child"}
    t = tables(spark, small_dir, "movements", "movement_factors", "monthly_weights", "panels", "axis_purchase", "households")
    for name, year, condition in (("rural", 2022, hh_ops.equals("community_size", "Village")), ("child", 2024, hh_ops.any_member_age(0, 3))):
        spec = KpiSpec(purchase_axis=11, cell_labels=False, filter_members=hh_ops.publish_members(t.households, 1, condition))
        rows = KpiPlan(spark, t, [Period.calendar_year(year)], spec).cells.where("flth").collect()
        assert rows
        for r in rows:
            g = got[name, r.position_number]
            close([g[f"value_{year}12"], g[f"buyers_{year}12"], g[f"penetration_{year}12"]], [r.value, r.buyers, 100 * r.buyers / r.population])
    assert spark.read.parquet(f"{tmp_path}/rows").count() >= len(got)


def test_reports_start_from_a_stored_base(spark, small_dir, tmp_path):
    names = ("movements", "movement_factors", "monthly_weights", "continuous_weights", "panels", "articles", "axis_shop", "axis_purchase")
    t = tables(spark, small_dir, *names)
    for _ in range(2):  # building it again replaces it
        base = store_base(weighted_lines(spark, t, PERIOD_2024), "base_of_test", str(tmp_path / "base"), buckets=4)
    for axis in ({"shop_axis": 21}, {"purchase_axis": 11}):
        spec = KpiSpec(**axis, standard_units=True, su_volume_factor="pgsufac1", repeat_rate=True)
        raw = KpiPlan(spark, t, [PERIOD_2024], spec).cells
        key = [c for c in raw.columns if c.startswith(("id_axis", "position_number", "autolabel"))]
        stored = KpiPlan(spark, t.replace(movements=None, movement_factors=None), [PERIOD_2024], spec, base=base).cells
        for g, e in zip(stored.orderBy(*key).collect(), raw.orderBy(*key).collect(), strict=True):
            close([g[c] for c in raw.columns], list(e))
    trips = KpiPlan(spark, t, [PERIOD_2024], KpiSpec(), base=base).trips
    assert "Exchange hashpartitioning(hhkey" not in trips._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE base_of_test")


def test_whole_market_counts_unmapped_shops(spark):
    t = small_panel(spark)
    t = t.replace(axis_shop=spark.createDataFrame([(5, 1, "", 1), (6, 1, "", 1)], schemas.AXIS_SHOP))
    totals = KpiPlan(spark, t, [PERIOD], KpiSpec(shop_axis=(5, 6), shop_total=True)).totals
    trips = {r.id_axis_shop: r.trips_raw for r in totals.collect()}
    assert trips == {None: 6, 5: 3, 6: 3}


def test_overlapping_versions_of_a_position_merge(spark):
    day = dt.date(2024, 1, 1)
    rows = [(9, 1, "a", 7, day, day + dt.timedelta(9)), (9, 1, "b", 7, day + dt.timedelta(5), day + dt.timedelta(20)),
            (9, 1, "a", 7, day + dt.timedelta(30), day + dt.timedelta(40)), (9, 2, "a", 7, day, day + dt.timedelta(9))]
    merged = axes.merged_validity(spark.createDataFrame(rows, schemas.AXIS_ARTICLE), 9).orderBy("position_number", "reporting_from")
    spans = [(r.position_number, (r.reporting_from - day).days, (r.to_date - day).days) for r in merged.collect()]
    assert spans == [(1, 0, 20), (1, 30, 40), (2, 0, 9)]
    assert merged.where(F.col("autolabel") != "").count() == 0
