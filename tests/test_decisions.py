"""Behaviour decisions: idempotent loads, merges and streams, labels, catalog, pivot, periods."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkpi.functions.periods import PERIOD_KEY, Period, periods_frame
from panelkpi.jobs import measures
from panelkpi.operators import labels, reports
from panelkpi.operators.catalog import build_filter, read_catalog, upsert_catalog
from panelkpi.plans.kpi import KpiPlan, KpiSpec
from panelkpi.sources import files, ingest, schemas
from panelkpi.sources.sinks import publish_table, read_published
from panelkpi.sources.storage import fresh_dir
from panelkpi.streaming import movements
from panelkpi.streaming.movements import start_line_stream
from panelkpi.testing import compare

from panel_fixture import PERIOD, tables

UTC = dt.timezone.utc


def feed(spark):
    """A made-up purchase feed: a re-delivery, a restatement, a null date and an incomplete line."""
    t1, t2 = dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 5, 1, tzinfo=UTC)
    d = dt.date(2024, 2, 3)
    rows = [
        (1, d, 10, 100, 1, 5.0, 50.0, 1.0, None, t1),
        (1, d, 10, 100, 1, 5.0, 50.0, 1.0, None, t1),      # exact re-delivery
        (2, d, 10, 100, 1, 7.0, 70.0, 1.0, "X", t1),
        (2, d, 10, 100, 1, 9.0, 90.0, 1.0, "X", t2),       # restatement: latest wins
        (3, None, 11, 100, 2, 1.0, 1.0, 1.0, None, t1),    # no purchase date
        (4, d, 11, None, 2, 1.0, 1.0, 1.0, None, t1),      # latest load lacks the article
        (5, dt.date(2024, 4, 9), 12, 101, 3, -2.0, -20.0, -1.0, " x", t2),  # a return, flag kept as is
    ]
    return spark.createDataFrame(rows, schemas.MOVEMENTS)


def test_ingest_is_idempotent_and_quarantines(spark):
    root = fresh_dir(spark, "test_ingest")
    first = ingest.ingest_movements(spark, feed(spark), f"{root}/clean", f"{root}/bad").toPandas()
    again = ingest.ingest_movements(spark, feed(spark), f"{root}/clean", f"{root}/bad").toPandas()
    assert compare(first, again) is None
    assert sorted(first.id_rec) == [1, 2, 5]
    assert first.loc[first.id_rec == 2, "valuetot"].item() == 9.0
    assert first.loc[first.id_rec == 5, "recordau"].item() == " x"
    bad = spark.read.parquet(f"{root}/bad").toPandas()
    assert sorted(bad.id_rec) == [3, 4] and bad.reason.notna().all()


def test_merge_replay_changes_nothing(spark):
    root = fresh_dir(spark, "test_merge")
    rows = feed(spark).where(F.col("movedate").isNotNull())
    early = rows.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 4, 1, tzinfo=UTC)))
    late = rows.where(F.col("loaded_at") >= F.lit(dt.datetime(2024, 4, 1, tzinfo=UTC)))
    ingest.merge_latest_lines(spark, root, early)
    changes = {r["id_rec"]: r["change"] for r in ingest.merge_latest_lines(spark, root, late).collect()}
    assert changes == {2: "update", 5: "insert"}
    before = spark.read.parquet(root).toPandas()
    assert ingest.merge_latest_lines(spark, root, late).count() == 0
    assert compare(spark.read.parquet(root).toPandas(), before) is None


def test_merge_stopped_halfway_is_finished_by_the_next(spark, monkeypatch):
    root = fresh_dir(spark, "test_stopped")
    rows = feed(spark).where(F.col("movedate").isNotNull())
    ingest.merge_latest_lines(spark, root, rows.where("id_rec != 2"))
    write = ingest.write_partitions

    def stop_halfway(df, path, *args, **kwargs):
        write(df.where("id_rec = 2"), path, *args, **kwargs)  # the month's other lines are gone
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest, "write_partitions", stop_halfway)
    with pytest.raises(RuntimeError):
        ingest.merge_latest_lines(spark, root, rows.where("id_rec = 2"))
    monkeypatch.setattr(ingest, "write_partitions", write)
    assert sorted(r["id_rec"] for r in spark.read.parquet(root).collect()) == [2, 5]
    assert ingest.merge_latest_lines(spark, root, rows.where("id_rec = 2")).count() == 0
    assert sorted(r["id_rec"] for r in spark.read.parquet(root).collect()) == [1, 2, 4, 5]


def test_stream_restart_gives_latest_rows(spark):
    root = fresh_dir(spark, "test_stream")
    data = feed(spark)
    data.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 4, 1, tzinfo=UTC))).write.parquet(f"{root}/feed/a")
    args = (f"{root}/feed/*", f"{root}/clean", f"{root}/cp", f"{root}/dead")
    start_line_stream(spark, *args).awaitTermination()
    # a later delivery arrives; the restarted query resumes from its checkpoint
    data.where(F.col("loaded_at") >= F.lit(dt.datetime(2024, 4, 1, tzinfo=UTC))).write.parquet(f"{root}/feed/b")
    start_line_stream(spark, *args).awaitTermination()
    out = spark.read.parquet(f"{root}/clean").toPandas()
    assert sorted(out.id_rec) == [1, 2, 4, 5]
    assert out.loc[out.id_rec == 2, "valuetot"].item() == 9.0
    assert spark.read.parquet(f"{root}/dead").count() == 1


def test_scheduled_stream_merges_its_backlog_once(spark, monkeypatch):
    root = fresh_dir(spark, "test_backlog")
    for k in range(3):
        feed(spark).where(F.col("id_rec") % 3 == k).coalesce(1).write.parquet(f"{root}/feed/{k}")
    args = (f"{root}/feed/*", f"{root}/clean", f"{root}/cp", f"{root}/dead")
    merge, merges = movements.merge_latest_lines, []

    def stopped(*_):
        raise RuntimeError("stopped")

    def counted(*given):
        merges.append(given)
        return merge(*given)

    monkeypatch.setattr(movements, "merge_latest_lines", stopped)
    with pytest.raises(Exception, match="stopped"):
        start_line_stream(spark, *args).awaitTermination()
    monkeypatch.setattr(movements, "merge_latest_lines", counted)
    for _ in range(2):  # the next run merges what was set aside, the one after it finds nothing to do
        start_line_stream(spark, *args).awaitTermination()
        assert len(merges) == 1
        assert sorted(r["id_rec"] for r in spark.read.parquet(f"{root}/clean").collect()) == [1, 2, 4, 5]


def test_labels_hide_and_fall_back(spark):
    reg = spark.createDataFrame(
        [(1, 1, 0, "show", "Total"), (1, 2, 1, "hide only", "Hidden"), (1, 3, 1, None, ""), (1, 4, 1, "", None)],
        schemas.AXIS_DATA)
    rows = spark.createDataFrame([(1, p, f"auto{p}") for p in (1, 2, 3, 4, 5)], "id_axis int, position_number int, autolabel string")
    got = {r["position_number"]: r["name"] for r in labels.add_labels(rows, reg).collect()}
    assert got == {1: "Total", 3: "auto3", 4: "auto4", 5: "auto5"}
    filled = labels.fill_empty_positions(spark.createDataFrame([(1, 7.0)], "position_number int, value double"),
                                         reg, 1, "position_number", ["value"])
    assert sorted((r[0], r[1]) for r in filled.collect()) == [(1, 7.0), (3, 0.0), (4, 0.0)]


def test_catalog_ids_collisions_and_rejections(spark):
    catalog = spark.createDataFrame([(1, "Old", "a", "flth_old", None)], schemas.FILTER_CATALOG)
    # made-up labels: two collide on one name, one namespace is not allowed
    req = spark.createDataFrame([("a", "Old"), ("a", "Zed  one"), ("a", "zed-one"), ("a", "Beta"), ("z", "Beta")],
                                "client_schema string, flt_label string")
    resolved, new_rows, rejected = upsert_catalog(catalog, req, ["a"])
    ids = {(r["flt_label"]): r["id_flth"] for r in resolved.collect()}
    assert ids == {"Old": 1, "Beta": 2, "Zed  one": 3}
    assert new_rows.count() == 2
    assert {(r["client_schema"], r["flt_label"]) for r in rejected.collect()} == {("z", "Beta"), ("a", "zed-one")}


def test_build_filter_rejects_before_writing(spark):
    hh = tables(spark).households
    root = fresh_dir(spark, "test_build")
    empty = build_filter(spark, hh, "a", "Nobody", "community_size = 'Castle'", f"{root}/cat", f"{root}/pub", ["a"])
    assert empty.first()["status"] == "rejected"
    assert read_catalog(spark, f"{root}/cat").count() == 0
    ok = build_filter(spark, hh, "a", "Village homes", "community_size = 'Village'", f"{root}/cat", f"{root}/pub", ["a"])
    r = ok.first()
    assert (r["status"], r["id_flth"], r["households"], r["published_households"]) == ("ok", 1, 2, 2)
    # a label that would get the same name cannot replace the first one's members
    other = build_filter(spark, hh, "a", "Village-homes", "hhkey > 0", f"{root}/cat", f"{root}/pub", ["a"])
    assert other.first()["status"] == "rejected"
    assert read_published(spark, f"{root}/pub/a/flth_village_homes").select("hhkey").distinct().count() == 2


def test_publishing_again_replaces(spark):
    path = f"{fresh_dir(spark, 'test_publish')}/flth_some"
    publish_table(spark, spark.range(5), path)
    assert publish_table(spark, spark.range(3), path).count() == 3


def test_stopped_publishing_leaves_the_table(spark):
    path = f"{fresh_dir(spark, 'test_publish')}/flth_some"
    publish_table(spark, spark.range(5), path)
    broken = spark.range(0, 100, 1, 4).withColumn("id", F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        publish_table(spark, broken, path)
    assert read_published(spark, path).count() == 5
    # the table may be made from its own earlier version
    assert publish_table(spark, read_published(spark, path).where("id > 1"), path).count() == 3


def test_headers_reach_every_part_of_a_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up report files; the first is read in many parts and holds a line equal to its header
    with open(os.path.join(folder, "r1__a.csv"), "w") as f:
        f.write("\nposition_number,value\n" + "".join(f"{i},{i / 2}\n" for i in range(3000)) + "position_number,value\n")
    with open(os.path.join(folder, "r2__b.csv"), "w") as f:
        f.write("value,position_number\n1.5,7\nmany,8\n9\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.read_report_csv(spark, folder)
        got = rows.where("hh_filter = 'a.csv'").agg(F.count("*"), F.count("value"), F.sum("position_number"), F.sum("value")).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert tuple(got) == (3001, 3000, 4498500, 2249250.0)
    small = rows.where("hh_filter = 'b.csv'").select("position_number", "value").collect()
    assert sorted(map(tuple, small), key=str) == [(7, 1.5), (8, None), (None, 9.0)]


def test_report_folder_with_differing_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up report files; one lacks a metric, one has a space in its name
    with open(os.path.join(folder, "r1__f a.csv"), "w") as f:
        f.write("position_number,position_name,month_end,value,buyers\n1,One,2024-06-01,10,2\n1,One,2024-06-01,20,4\n")
    with open(os.path.join(folder, "r2__g.csv"), "w") as f:
        f.write("month_end,position_number,value,position_name\n2024-12-01,1,30,One\n2024-12-01,,5,Nobody\n")
    rows = files.read_report_csv(spark, folder)
    assert sorted(r["hh_filter"] for r in rows.collect()) == ["f a.csv", "f a.csv", "g.csv", "g.csv"]
    pivot = reports.kpi_pivot(rows, ["value", "buyers"], [dt.date(2024, 6, 1), dt.date(2024, 12, 1)]).collect()
    got = {r["hh_filter"]: r for r in pivot}
    assert got["f a.csv"]["value_202406"] == 15.0 and got["f a.csv"]["buyers_202406"] == 3.0
    assert got["g.csv"]["value_202412"] == 30.0 and got["g.csv"]["buyers_202412"] is None
    assert len(pivot) == 2
    slim = reports.kpi_pivot(rows, ["value", "buyers"], [dt.date(2024, 6, 1), dt.date(2024, 12, 1)],
                             drop_empty_columns=True)
    assert "buyers_202412" not in slim.columns and "value_202412" in slim.columns


def test_pending_periods(spark):
    periods = [Period(dt.date(2024, 3, 1), 3), Period(dt.date(2024, 6, 1), 3), Period(dt.date(2024, 6, 1), 12)]
    done = spark.createDataFrame([(3, dt.date(2024, 3, 1), 1.0)], "duration int, month_end date, value double")
    left = reports.pending_periods(periods_frame(spark, periods), done).select(*PERIOD_KEY).collect()
    assert sorted((r["month_end"], r["duration"]) for r in left) == [(dt.date(2024, 6, 1), 3), (dt.date(2024, 6, 1), 12)]


def test_many_periods_equal_separate_runs(spark, small_dir):
    many = measures.segment_plan(spark, small_dir, periods=measures.rolling_periods()).cells
    one = measures.segment_plan(spark, small_dir, periods=[Period(dt.date(2023, 6, 1), 12)]).cells
    cols = ["position_number", "value", "buyers_raw", "buyers_wave", "buyers", "trips", "population"]
    a = many.where(F.col("month_end") == F.lit(dt.date(2023, 6, 1))).select(*cols).toPandas()
    assert compare(a, one.select(*cols).toPandas()) is None


def test_partition_count_does_not_matter(spark, small_dir):
    cols = ["position_number", "value", "buyers", "trips", "penetration"]
    base = measures.product_type_kpis(spark, small_dir).select(*cols).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = measures.product_type_kpis(spark, small_dir).select(*cols).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert compare(base, one) is None


def test_empty_input_keeps_schema(spark):
    t = tables(spark)
    empty = t.replace(movements=t.movements.limit(0))
    cells = KpiPlan(spark, empty, [PERIOD], KpiSpec(purchase_axis=1)).cells
    assert cells.count() == 0 and {"value", "buyers", "population"} <= set(cells.columns)


def test_household_buckets_on_real_tables(spark, small_dir):
    cols = ["position_number", "value", "buyers_raw", "trips_raw", "buyers", "trips", "population"]
    base = measures.segment_plan(spark, small_dir).cells.select(*cols).toPandas()
    salted = measures.segment_plan(spark, small_dir, household_buckets=8).cells.select(*cols).toPandas()
    assert compare(salted, base) is None


def test_filter_names_and_exact_text(spark):
    from panelkpi.functions.names import filter_name, filter_name_py
    from panelkpi.operators import households as hh_ops

    # made-up labels: a leading space, Cyrillic text, a case-only duplicate
    labels = ["  Dairy", "Напитки / порфен", "Cheese snacks", "cheese snacks", "A-B"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in labels], "l string").select(
        filter_name(F.col("l"))).collect()]
    assert got == [filter_name_py(x) for x in labels]
    assert got == ["flth__dairy", "flth__", "flth_cheese_snacks", "flth_cheese_snacks", "flth_a_b"]
    df = spark.createDataFrame([("Capital south",), ("Capital south ",), (None,), ("capital south",)], "c string")
    assert df.where(hh_ops.in_list("c", ["Capital south"])).count() == 1
    assert df.where(hh_ops.not_equals("c", "Capital south")).count() == 2


def test_approximate_buyers_accuracy(spark, test_data_dir):
    import os

    from panelkpi.operators import lines as line_ops

    d = os.path.join(test_data_dir, "sf0.1")
    est = measures.approx_wave_buyers(spark, d)
    t = measures.tables(spark, d, "movements", "axis_purchase")
    cur = line_ops.current_lines(t.movements, dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    ax = t.axis_purchase.where(F.col("id_axis") == 11).select("movedate", "id_rec", "position_number").distinct()
    exact = cur.join(ax, ["movedate", "id_rec"]).groupBy(
        F.trunc("movedate", "month").alias("month"), "position_number").agg(F.count_distinct("hhkey").alias("n"))
    rows = est.join(exact, ["month", "position_number"], "full").collect()
    assert rows
    for r in rows:
        assert r["buyers_est"] is not None and r["n"] is not None
        if r["n"] < 100:
            assert r["buyers_est"] == r["n"]
        else:
            assert abs(r["buyers_est"] - r["n"]) <= 0.02 * r["n"]
