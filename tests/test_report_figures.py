"""Report options on the six-household panel, against figures worked out by hand.

Projected value of a line: 2 * value * compensation factor * monthly weight. All rows are made up.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkpi.operators.axes import su_factor
from panelkpi.plans.kpi import KpiPlan, KpiSpec
from panelkpi.sources import schemas

from panel_fixture import PERIOD, tables

D = dt.date
approx = pytest.approx
# two versions of article 7, both valid on 10 February; a missing factor counts as 1
OLD, NEW = (D(2024, 1, 1), D(2024, 2, 10)), (D(2024, 2, 10), D(2024, 12, 31))


@pytest.fixture(scope="module")
def panel(spark):
    articles = [(7, *OLD, 1, 0, 0.5) + (None,) * 6, (7, *NEW, 1, 0, None) + (None,) * 6]
    return tables(spark).replace(
        articles=spark.createDataFrame(articles, schemas.ARTICLES),
        axis_article=spark.createDataFrame([(5, 1, "", 7, *OLD), (5, 2, "", 7, *NEW)], schemas.AXIS_ARTICLE),
        axis_shop=spark.createDataFrame([(2, 1, "", 1), (2, 2, "", 2)], schemas.AXIS_SHOP))


def cells(spark, panel, key=None, **spec):
    rows = KpiPlan(spark, panel, [PERIOD], KpiSpec(**spec)).cells.collect()
    return {r[key] if key else None: r for r in rows}


def figures(row, *names):
    return tuple(row[n] for n in names)


def test_shops_with_standard_units_of_overlapping_versions(spark, panel):
    got = cells(spark, panel, "position_number_shop", shop_axis=2, standard_units=True, su_volume_factor="pgsufac1")
    names = ["value", "volume_su", "trips_raw", "buyers_raw", "buyers_wave", "population"]
    assert figures(got[1], *names) == approx((560, 1400, 3, 2, 5, 19))
    assert figures(got[2], *names) == approx((1100, 6500, 3, 2, 5, 19))


def test_unit_factors_of_volume_and_packs(spark, panel):
    line = panel.movements.where("id_rec = 1")
    both = su_factor(line, panel.articles, "suinstan", "pgsufac1").first()
    packs = su_factor(line, panel.articles, None, "pgsufac1").first()
    assert figures(both, "su_factor_vol", "su_factor_pack") == (1000, 0.5)
    assert figures(packs, "su_factor_vol", "su_factor_pack") == (1000, 0.5)
    assert figures(su_factor(line, panel.articles, "pgsufac1").first(), "su_factor_vol", "su_factor_pack") == (500, 1)


def test_article_positions_follow_the_version_of_the_day(spark, panel):
    got = cells(spark, panel, "position_number_art", article_axis=5)
    names = ["value", "trips_raw", "buyers_raw", "buyers_wave"]
    assert figures(got[1], *names) == approx((960, 3, 2, 5))
    assert figures(got[2], *names) == approx((1100, 4, 3, 7))


def test_chosen_positions_only(spark, panel):
    more = spark.createDataFrame([(1, 2, "", 1, D(2024, 1, 5)), (1, 3, "", 5, D(2024, 1, 20))], schemas.AXIS_PURCHASE)
    t = panel.replace(axis_purchase=panel.axis_purchase.unionByName(more))
    got = cells(spark, t, "position_number", purchase_axis=1, positions=(2, 3))
    assert {k: r["value"] for k, r in got.items()} == {2: approx(200), 3: approx(160)}


def test_scope_in_total_without_flagged_lines(spark, panel):
    scope = panel.articles.where(F.col("pgsufac1").isNotNull())
    # an empty flag is still a flag: line 3 drops out
    flagged = panel.replace(movements=panel.movements.withColumn("recordau", F.when(F.col("id_rec") == 3, F.lit(""))))
    names = ["value", "trips_raw", "buyers_raw"]
    assert figures(cells(spark, flagged, article_scope=scope)[None], *names) == approx((960, 3, 2))
    assert figures(cells(spark, flagged, article_scope=scope, unflagged_only=True)[None], *names) == approx((560, 2, 2))


def test_snapshot_of_january_or_of_the_last_month(spark, panel):
    members = spark.createDataFrame([(1, D(2024, 1, 1)), (5, D(2024, 2, 1))], "hhkey long, dt_year date")
    spec = {"filter_members": members, "filter_mode": "restrict"}
    january = cells(spark, panel, snapshot_grain="year", **spec)[None]
    last = cells(spark, panel, snapshot_grain="month", **spec)[None]
    assert figures(january, "value", "population") == approx((1400, 3))
    assert figures(last, "value", "population") == approx((100, 2))


def test_null_group_of_a_filtered_household_axis_holds_all_others(spark, panel):
    members = spark.createDataFrame([(1, D(2024, 2, 1)), (6, D(2024, 2, 1))], "hhkey long, dt_year date")
    got = cells(spark, panel, "position_number_hh", household_axis=6, filter_members=members)
    assert figures(got[1], "value", "population") == approx((1400, 3))
    assert figures(got[None], "value", "population") == approx((260, 16))


def test_empty_positions_of_every_axis(spark, panel):
    registry = [(a, p, 1, None, f"{a}-{p}") for a, p in [(2, 1), (2, 2), (2, 3), (6, 1), (6, 2), (6, 9)]]
    t = panel.replace(axis_data=spark.createDataFrame(registry, schemas.AXIS_DATA))
    rows = KpiPlan(spark, t, [PERIOD], KpiSpec(shop_axis=2, household_axis=6, show_empty_positions=True)).cells.collect()
    empty = {(r["position_number_shop"], r["position_number_hh"]) for r in rows if r["buyers_raw"] == 0}
    assert empty == {(3, None), (None, 9)}
