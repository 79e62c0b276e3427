"""Run a ready-made report and save it.

usage: python -m panelkpi REPORT DATA_DIR OUTPUT [--format parquet|csv]
       python -m panelkpi --list

DATA_DIR holds one Parquet dataset per panel table; OUTPUT is replaced.  On a cluster, submit
with spark-submit and set spark.checkpoint.dir to shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from panelkpi.session import DEFAULTS

from panelkpi.jobs import households, ingest, labels, lines, measures, reports

REPORTS = {
    "product_type_kpis": measures.product_type_kpis,
    "volumetrics": measures.volumetrics,
    "volume_su": measures.volume_su,
    "trips": measures.trips,
    "wave_buyers": measures.wave_buyers,
    "strata_rollup": measures.strata_rollup,
    "corrected_buyers": measures.corrected_buyers,
    "derived_kpis": measures.derived_kpis,
    "repeat_rate": measures.repeat_rate,
    "rolling_year_kpis": measures.rolling_year_kpis,
    "brand_value_share": measures.brand_value_share,
    "subgroup_allocation": measures.subgroup_allocation,
    "subgroup_refit": measures.subgroup_refit,
    "buyer_frequency_distribution": measures.buyer_frequency_distribution,
    "segment_value_growth": measures.segment_value_growth,
    "approx_wave_buyers": measures.approx_wave_buyers,
    "core_kpis": reports.core_kpis,
    "axis_kpi_report": reports.axis_kpi_report,
    "scope_kpi_report": reports.scope_kpi_report,
    "multi_period_report": reports.multi_period_rows,
    "population": households.population,
    "wave_weights": households.wave_weights,
    "weights_quality_audit": households.weights_quality_audit,
    "empty_positions": labels.empty_positions,
    "trip_key": lines.trip_key,
    "movements_ingest": ingest.movements_ingest,
}


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="panelkpi", description=__doc__.splitlines()[0])
    ap.add_argument("report", nargs="?")
    ap.add_argument("data_dir", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    ap.add_argument("--list", action="store_true", help="list the reports")
    args = ap.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(REPORTS)))
        return 0
    if args.report not in REPORTS or not args.data_dir or not args.output:
        ap.error("need a known REPORT, DATA_DIR and OUTPUT (see --list)")
    spark = SparkSession.builder.appName(f"panelkpi-{args.report}").config(map=DEFAULTS).getOrCreate()
    df = REPORTS[args.report](spark, args.data_dir)
    writer = df.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
