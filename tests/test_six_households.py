"""The KPI engine on the hand-sized six-household panel."""

import pytest
from pyspark.sql import functions as F

from panelkpi.functions.ratios import derived_kpis
from panelkpi.plans.kpi import KpiPlan, KpiSpec

from panel_fixture import PERIOD, tables

approx = pytest.approx


def plan(spark, **spec):
    return KpiPlan(spark, tables(spark, spec.pop("projectc", 2000.0)), [PERIOD], KpiSpec(purchase_axis=1, **spec))


def test_strata(spark):
    st = {r["stratum"]: r for r in plan(spark).strata.collect()}
    one, two = st[1], st[2]
    assert (one["population"], one["buyers_raw"], one["buyers_wave"]) == (approx(13), 2, approx(5))
    assert (one["trips_raw"], one["trips_wave"], one["trips_fullmass"]) == (5, approx(13), approx(15))
    assert (one["value"], one["volume_gl"], one["volume_pack"]) == (approx(1560), approx(7800), approx(22))
    assert one["branch"] == "nbd" and one["k"] == approx(0.371998, rel=1e-5)
    assert one["buyers_rp"] == approx(5.310116, rel=1e-6)
    assert (two["population"], two["buyers_raw"], two["buyers_wave"]) == (approx(6), 1, approx(2))
    assert (two["trips_raw"], two["trips_wave"], two["trips_fullmass"]) == (1, approx(2), approx(2.5))
    assert (two["value"], two["volume_gl"], two["volume_pack"]) == (approx(100), approx(500), approx(2.5))
    assert two["branch"] == "linear" and two["buyers_rp"] == approx(2.5)


def test_cell_totals_and_ratios(spark):
    p = plan(spark, repeat_rate=True, standard_units=True)
    row = derived_kpis(p.cells).collect()
    assert len(row) == 1
    r = row[0]
    assert r["population"] == approx(19)
    assert (r["buyers_raw"], r["buyers_wave"], r["trips_raw"]) == (3, approx(7), 6)
    assert (r["trips_wave"], r["trips"], r["value"]) == (approx(15), approx(17.5), approx(1660))
    assert (r["volume_gl"], r["volume_pack"], r["volume_su"]) == (approx(8300), approx(24.5), approx(8.3))
    assert r["buyers"] == approx(7.810116, rel=1e-6)
    assert r["penetration"] == approx(41.105875, rel=1e-6)
    assert r["frequency"] == approx(2.240684, rel=1e-6)
    assert r["repeat_rate"] == approx(60.0)


def test_subgroup_allocation(spark):
    p = plan(spark, household_axis=6)
    got = {r["position_number_hh"]: r for r in p.cells.collect()}
    g1, g2 = got[1], got[2]
    assert (g1["population"], g1["value"], g1["trips"]) == (approx(9), approx(1400), approx(13))
    assert g1["buyers"] == approx(3.186070, rel=1e-6)
    assert 100 * g1["buyers"] / g1["population"] == approx(35.400775, rel=1e-6)
    assert (g2["population"], g2["value"], g2["trips"]) == (approx(6), approx(260), approx(4.5))
    assert g2["buyers"] == approx(4.624047, rel=1e-6)
    # the unclassified household 6 bought nothing: no cell row
    assert None not in got


def test_subgroup_refit(spark):
    members = tables(spark).households.where(F.col("community_size") == "Village").select(
        "hhkey", F.col("dt_record").alias("dt_year"))
    p = plan(spark, filter_members=members, filter_mode="restrict")
    r = p.cells.collect()[0]
    assert (r["population"], r["value"], r["trips"]) == (approx(9), approx(1400), approx(13))
    assert r["buyers"] == approx(3.444784, rel=1e-6)
    assert 100 * r["buyers"] / r["population"] == approx(38.275372, rel=1e-6)


def test_filter_flag_is_a_group(spark):
    members = tables(spark).households.where(F.col("community_size") == "Village").select(
        "hhkey", F.col("dt_record").alias("dt_year"))
    got = {r["flth"]: r for r in plan(spark, filter_members=members).cells.collect()}
    assert got[True]["buyers"] == approx(3.186070, rel=1e-6)
    assert got[True]["buyers"] + got[False]["buyers"] == approx(7.810116, rel=1e-6)


def test_projection_constant_scales_counts_not_ratios(spark):
    base = derived_kpis(plan(spark).cells).collect()[0]
    scaled = derived_kpis(plan(spark, projectc=6000.0).cells).collect()[0]
    assert scaled["value"] == approx(3 * base["value"])
    assert scaled["buyers"] == approx(3 * base["buyers"])
    for ratio in ["penetration", "frequency", "spend_per_buyer", "avg_price_g"]:
        assert scaled[ratio] == approx(base[ratio])


def test_household_buckets_do_not_change_results(spark):
    base = derived_kpis(plan(spark, household_axis=6, repeat_rate=True).cells).toPandas()
    salted = derived_kpis(plan(spark, household_axis=6, repeat_rate=True, household_buckets=4).cells).toPandas()
    from panelkpi.testing import compare
    assert compare(salted[base.columns], base) is None


def test_empty_positions_are_listed_once(spark):
    from panelkpi.sources import schemas

    t = tables(spark)
    # made-up registry: position 1 has purchases, 2 none, 3 is hidden
    reg = spark.createDataFrame([(1, 1, 0, "show", "Total"), (1, 2, 1, None, "Empty"), (1, 3, 1, "hide only", "x")],
                                schemas.AXIS_DATA)
    p = KpiPlan(spark, t.replace(axis_data=reg), [PERIOD],
                KpiSpec(purchase_axis=1, household_axis=6, show_empty_positions=True))
    rows = p.cells.collect()
    empty = [r for r in rows if r["position_number"] == 2]
    assert len(empty) == 1 and empty[0]["value"] == 0 and empty[0]["buyers"] == 0
    assert empty[0]["position_number_hh"] is None
    assert not [r for r in rows if r["position_number"] == 3]


def test_plan_releases_its_persisted_tables(spark):
    from panel_fixture import tables as fixture_tables

    with KpiPlan(spark, fixture_tables(spark), [PERIOD], KpiSpec(purchase_axis=1, household_axis=6)) as p:
        p.cells.collect()
        assert p.hh.storageLevel.useMemory or p.hh.storageLevel.useDisk
    assert not (p.hh.storageLevel.useMemory or p.hh.storageLevel.useDisk)
