"""Ingestion reports: clean, quarantined loads of the raw deliveries, read back after writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkpi.sources import ingest, schemas
from panelkpi.sources.storage import fresh_dir
from panelkpi.sources.tables import read_table


def movements_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean line table (latest load per line, bad rows quarantined), partitioned by month."""
    root = fresh_dir(spark, "movements_ingest")
    raw = read_table(spark, data_dir, "movements")
    return ingest.ingest_movements(spark, raw, f"{root}/clean", f"{root}/quarantine").select(
        *schemas.MOVEMENTS.fieldNames())


MOVEMENTS_INGEST_SQL = """
SELECT id_rec, movedate, hhkey, article, id_shop, valuetot, volumeto, number, recordau, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY movedate, id_rec ORDER BY loaded_at DESC) AS rn
    FROM movements WHERE movedate IS NOT NULL
) WHERE rn = 1 AND article IS NOT NULL AND valuetot IS NOT NULL AND volumeto IS NOT NULL AND number IS NOT NULL
"""


def weights_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated monthly weights, one row per panel, household and month."""
    root = fresh_dir(spark, "weights_ingest")
    raw = read_table(spark, data_dir, "monthly_weights")
    return ingest.ingest_weights(spark, raw, f"{root}/clean", f"{root}/quarantine")


WEIGHTS_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM monthly_weights),
ok AS (
    SELECT * FROM d WHERE dt_start = date_trunc('month', dt_start) AND dt_end = last_day(dt_start) AND continuo >= 0
)
SELECT * FROM ok WHERE (id_panel, hhkey, dt_start) NOT IN (
    SELECT (id_panel, hhkey, dt_start) FROM d GROUP BY id_panel, hhkey, dt_start HAVING count(*) > 1)
"""


def households_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated monthly household snapshots, exactly as delivered."""
    root = fresh_dir(spark, "households_ingest")
    raw = read_table(spark, data_dir, "households")
    return ingest.ingest_households(spark, raw, f"{root}/clean", f"{root}/quarantine")


HOUSEHOLDS_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM households)
SELECT * FROM d WHERE dt_record = date_trunc('month', dt_record) AND (hhkey, dt_record) NOT IN (
    SELECT (hhkey, dt_record) FROM d GROUP BY hhkey, dt_record HAVING count(*) > 1)
"""
