"""The open reports: round trips through their writers and invariants against plain recomputation."""

import datetime as dt

from pyspark.sql import functions as F

from panelkpi.functions.periods import Period
from panelkpi.jobs import measures, reports
from panelkpi.testing import compare


def test_multi_period_report_round_trip(spark, small_dir):
    periods = [Period(dt.date(2023, 12, 1), 12), Period(dt.date(2024, 3, 1), 12)]
    rows = reports.multi_period_rows(spark, small_dir, periods)
    expected = rows.toPandas()
    from panelkpi.sources.sinks import read_partitioned, write_period_reports
    from panelkpi.sources.storage import fresh_dir
    path = fresh_dir(spark, "test_multi")
    write_period_reports(rows, path)
    back = read_partitioned(spark, path).withColumn("duration", F.col("duration").cast("int")).toPandas()
    assert compare(back[expected.columns], expected) is None
    assert sorted(set(back.month_end.astype(str))) == ["2023-12-01", "2024-03-01"]


def test_multi_period_rows_match_single_period_runs(spark, small_dir):
    per = Period(dt.date(2024, 3, 1), 12)
    many = reports.multi_period_rows(spark, small_dir, [Period(dt.date(2023, 12, 1), 12), per])
    one = reports.multi_period_rows(spark, small_dir, [per])
    cols = ["position_number", "position_number_shop", "position_number_hh", "value", "buyers", "trips",
            "repeat_rate", "penetration", "name", "name_shop"]
    a = many.where(F.col("month_end") == F.lit(per.month_end)).select(*cols).toPandas()
    assert compare(a, one.select(*cols).toPandas()) is None


def test_core_kpis_totals_match_segment_report(spark, small_dir):
    core = reports.core_kpis(spark, small_dir)
    seg = measures.volumetrics(spark, small_dir).toPandas().set_index("position_number")
    # every household sits in at least one group (the null group included), so summing the value over
    # disjoint group rows is at least the segment value and equals it where groups do not overlap
    by_cell = core.groupBy("position_number").agg(F.sum("value").alias("v")).toPandas().set_index("position_number")
    for pos, row in seg.iterrows():
        assert by_cell.loc[pos, "v"] >= row["value"] - 1e-6 * abs(row["value"])


def test_full_reports_hold_the_totals_of_plain_ones(spark, small_dir):
    chains = reports.scope_kpi_report(spark, small_dir)
    total = reports.scope_kpi_total(spark, small_dir).collect()
    assert len(total) == 1 and total[0]["value"] > 0
    # a shop has one chain at most, so chains never hold more than the total
    assert chains.where("autolabel_shop is not null").agg(F.max("value")).first()[0] <= total[0]["value"] * (1 + 1e-9)
    axis = reports.axis_kpi_report(spark, small_dir).toPandas()
    assert len(axis) > 0 and axis["name"].notna().all() and axis.repeat_rate.dropna().between(0, 100 + 1e-9).all()


def test_batch_writes_only_missing_periods(spark, small_dir):
    from panelkpi.plans.batch import missing_periods, write_missing
    from panelkpi.sources.storage import fresh_dir

    path = fresh_dir(spark, "test_batch")
    first = [Period(dt.date(2024, 3, 1), 12)]
    both = first + [Period(dt.date(2024, 6, 1), 12)]
    built = []

    def build(periods):
        built.append(list(periods))
        return reports.multi_period_rows(spark, small_dir, periods)

    assert write_missing(spark, first, path, build) == first
    assert missing_periods(spark, both, path) == both[1:]
    assert write_missing(spark, both, path, build) == both[1:]
    assert write_missing(spark, both, path, build) == []
    assert built == [first, both[1:]]
    table = spark.read.parquet(path)
    assert sorted(str(r[0]) for r in table.select("month_end").distinct().collect()) == ["2024-03-01", "2024-06-01"]
