"""Loaders neither lose rows nor hide a broken table."""

import datetime as dt

import pytest

from panelkpi.jobs.lines import panel_scan
from panelkpi.sources.files import read_report_csv
from panelkpi.sources.ingest import clean_weights
from panelkpi.sources.tables import SchemaMismatch


def test_weights_with_nulls_go_to_quarantine(spark):
    good = (1, 7, dt.date(2024, 1, 1), dt.date(2024, 1, 31), 3, 1.5)
    rows = [good, *[tuple(None if i == k else 10 + k if i == 1 else v for i, v in enumerate(good)) for k in (0, 1, 2, 3, 5)]]
    raw = spark.createDataFrame(rows, "id_panel int, hhkey bigint, dt_start date, dt_end date, rwbasis int, continuo double")
    clean, bad = clean_weights(raw)
    assert [tuple(r) for r in clean.collect()] == [good]
    assert bad.count() == len(rows) - 1


def test_scan_fails_when_a_column_is_missing(spark, tmp_path):
    spark.sql("SELECT 1L AS id_rec, DATE'2024-01-01' AS movedate").write.parquet(str(tmp_path / "movements.parquet"))
    with pytest.raises(SchemaMismatch):
        panel_scan(spark, str(tmp_path))


def test_report_names_may_hold_quotes_and_commas(spark, tmp_path):
    (tmp_path / "flth_a.csv").write_text('position_name,value_thousands\n"Size 5"" pack, blue",2.5\n')
    row = read_report_csv(spark, str(tmp_path)).first().asDict()
    assert row["value_thousands"] == 2.5 and row["position_name"] == 'Size 5" pack, blue'
