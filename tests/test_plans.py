"""Physical plans: no Python in the hot path, no cartesian products, filters reach the scan."""

import pytest

from panelkpi.jobs import households, measures, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_report_plan(spark, small_dir):
    text = plan_text(measures.product_type_kpis(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in text
    assert "PushedFilters: [IsNotNull(movedate), GreaterThanOrEqual(movedate,2024-01-01)" in text


def test_multi_period_plan_has_no_python_and_no_cartesian(spark, small_dir):
    text = plan_text(reports.multi_period_rows(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(measures.approx_wave_buyers(spark, small_dir))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "movements.parquet" in line]
    assert scans and "SortAggregate" not in text
    for line in scans:
        columns = line.split("ReadSchema: struct<")[1].split(">")[0]
        assert {c.split(":")[0] for c in columns.split(",")} == {"id_rec", "movedate", "hhkey", "loaded_at"}


@pytest.mark.parametrize("report", [
    households.hh_snapshot_month,
    households.hh_snapshot_year,
    households.household_axis,
])
def test_household_snapshots_are_never_copied_to_every_executor(spark, small_dir, report):
    text = plan_text(report(spark, small_dir))
    assert "SortMergeJoin [hhkey" in text and "BroadcastHashJoin [hhkey" not in text
