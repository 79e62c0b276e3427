"""Loading raw panel deliveries into clean, month-partitioned tables.

Every loader validates rows, sends unusable ones to a quarantine table with a reason, and writes
the clean table partitioned by month with dynamic partition overwrite: a rerun or a restart
rewrites the same partitions with the same rows, so keys never repeat.

Merges never read and overwrite the same files in one job. The merged months are first written to a
journal folder beside the table and only then replace the old ones. If a run stops in between, the next
merge repeats the replacement from the journal before it does anything else.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.operators.lines import LINE_KEY, current_lines, period_slice
from panelkpi.sources import schemas
from panelkpi.sources.sinks import write_partitions
from panelkpi.sources.storage import checkpoint_root, file_system, fresh_dir

MONTH = "month"
REQUIRED_LINE_VALUES = ["article", "valuetot", "volumeto", "number"]


def _quarantine(df: DataFrame, reason: Column | str) -> DataFrame:
    r = F.lit(reason) if isinstance(reason, str) else reason
    return df.withColumn("reason", r)


def _write_quarantine(df: DataFrame, path: str | None) -> None:
    if path is not None:
        df.write.mode("overwrite").parquet(path)


def judged_movements(raw: DataFrame) -> DataFrame:
    """A raw purchase feed with a ``reason`` where a row is unusable, null where it is clean.

    Rows with a null date are bad.  Of every other line ``(movedate, id_rec)`` only the latest
    load counts; if that row lacks article, value, volume or packs the line is quarantined and has
    no clean row.  Returns, outliers, unknown articles and flag texts are kept as delivered.
    """
    no_date = _quarantine(raw.where(F.col("movedate").isNull()), "null movedate")
    missing = F.greatest(*[F.col(c).isNull() for c in REQUIRED_LINE_VALUES])
    return _quarantine(current_lines(raw), F.when(missing, "latest load lacks article, value, volume or packs")).unionByName(no_date)


def ingest_movements(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str | None = None
                     ) -> DataFrame:
    """Write the clean line table partitioned by purchase month; return it as read back.

    The feed is judged once and stored; clean table and quarantine both start from that.
    """
    staged = fresh_dir(spark, "judged-lines")
    judged_movements(raw).write.parquet(staged)
    judged = spark.read.parquet(staged)
    clean = judged.where(F.col("reason").isNull()).drop("reason")
    write_partitions(clean.withColumn(MONTH, F.trunc("movedate", "month")), clean_path, [MONTH],
                     cluster_by=["movedate", "id_rec"])
    _write_quarantine(judged.where(F.col("reason").isNotNull()), quarantine_path)
    return spark.read.parquet(clean_path).drop(MONTH)


def clean_weights(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of monthly weights.

    Malformed: ``dt_start`` not a month's first day, ``dt_end`` not that month's last day, a
    negative weight, or a null in any of these or in the key.  Exact repeats collapse; distinct rows
    sharing ``(id_panel, hhkey, dt_start)`` conflict and every row of such a key is rejected.  Zero
    weights are kept.
    """
    key = ["id_panel", "hhkey", "dt_start"]
    malformed = F.coalesce(
        (F.col("dt_start") != F.trunc("dt_start", "month"))
        | (F.col("dt_end") != F.last_day("dt_start"))
        | (F.col("continuo") < 0),
        F.lit(True),
    ) | F.col("id_panel").isNull() | F.col("hhkey").isNull()
    distinct = raw.distinct()
    conflicts = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    bad_shape = _quarantine(distinct.where(malformed), "malformed month bounds or negative weight")
    conflicting = _quarantine(distinct.where(~malformed).join(conflicts, key, "left_semi"), "conflicting rows for key")
    clean = distinct.where(~malformed).join(conflicts, key, "left_anti")
    return clean, bad_shape.unionByName(conflicting)


def ingest_weights(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str | None = None
                   ) -> DataFrame:
    clean, bad = clean_weights(raw)
    write_partitions(clean.withColumn(MONTH, F.col("dt_start")), clean_path, [MONTH],
                     cluster_by=["dt_start", "id_panel", "hhkey"])
    _write_quarantine(bad, quarantine_path)
    return spark.read.parquet(clean_path).drop(MONTH).select(*schemas.MONTHLY_WEIGHTS.fieldNames())


def clean_households(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of household snapshots: keyed ``(hhkey, dt_record)``, dated on a
    month's first day; conflicting repeats of a key are rejected, exact repeats collapse.  Text is
    kept exactly as delivered."""
    key = ["hhkey", "dt_record"]
    distinct = raw.distinct()
    bad_date = F.col("dt_record").isNull() | (F.col("dt_record") != F.trunc("dt_record", "month"))
    conflicts = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    bad = _quarantine(distinct.where(bad_date), "snapshot date not a month's first day").unionByName(
        _quarantine(distinct.where(~bad_date).join(conflicts, key, "left_semi"), "conflicting snapshot"))
    clean = distinct.where(~bad_date).join(conflicts, key, "left_anti")
    return clean, bad


def ingest_households(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str | None = None
                      ) -> DataFrame:
    clean, bad = clean_households(raw)
    write_partitions(clean.withColumn(MONTH, F.col("dt_record")), clean_path, [MONTH],
                     cluster_by=["dt_record", "hhkey"])
    _write_quarantine(bad, quarantine_path)
    return spark.read.parquet(clean_path).drop(MONTH).select(*schemas.HOUSEHOLDS.fieldNames())


# --- merging later deliveries --------------------------------------------------------------------

def read_lines(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _replace_months(spark: SparkSession, target_path: str, staged: str) -> None:
    merged = spark.read.parquet(staged).select(*schemas.MOVEMENTS.fieldNames(), MONTH)
    write_partitions(merged, target_path, [MONTH], cluster_by=["movedate", "id_rec"])


def _journal(target_path: str) -> str:
    return f"{target_path.rstrip('/')}_merges"


def finish_merge(spark: SparkSession, target_path: str) -> None:
    """Complete a merge that stopped after its rows were staged; does nothing if there is none.

    A staged folder is whole once it has Spark's ``_SUCCESS`` file. Repeating a replacement is
    harmless, and it is marked by a ``.done`` file so that it happens once.
    """
    fs, journal = file_system(spark, _journal(target_path))
    if not fs.exists(journal):
        return
    names = {entry.getPath().getName() for entry in fs.listStatus(journal)}
    for name in sorted(n for n in names if not n.endswith(".done") and f"{n}.done" not in names):
        staged = f"{_journal(target_path)}/{name}"
        if fs.exists(file_system(spark, f"{staged}/_SUCCESS")[1]):
            _replace_months(spark, target_path, staged)
            fs.create(file_system(spark, f"{staged}.done")[1]).close()


def merge_latest_lines(spark: SparkSession, target_path: str, batch: DataFrame) -> DataFrame:
    """Merge a delivery into the month-partitioned clean line table at ``target_path``, in place.

    A key new to the table is inserted; an existing key takes the delivery's row when its
    ``loaded_at`` is later; nothing is deleted and exact repeats count once.  Only the months the
    delivery touches are rewritten.  Returns the changed keys ``(movedate, id_rec, change)`` with
    change ``insert`` or ``update``; replaying a delivery changes nothing.
    """
    checkpoint_root(spark)
    finish_merge(spark, target_path)
    cols = schemas.MOVEMENTS.fieldNames()
    new = current_lines(batch.select(*cols)).withColumn(MONTH, F.trunc("movedate", "month"))
    new = new.checkpoint(eager=True)
    months = [r[MONTH] for r in new.select(MONTH).distinct().collect()]  # literals prune the table's partitions
    old = read_lines(spark, target_path)
    if old is None:
        merged = new.withColumn("change", F.lit("insert"))
    else:
        prev = old.where(F.col(MONTH).isin(months)).select(*cols, MONTH)
        both = prev.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        best = both.groupBy(*LINE_KEY).agg(
            F.max(F.struct("loaded_at", (-F.col("_new")).alias("_old_first"),
                           *[c for c in cols if c not in LINE_KEY and c != "loaded_at"], MONTH, "_new")
                  ).alias("_w"),
            F.max(F.when(F.col("_new") == 0, 1).otherwise(0)).alias("_had"),
        )
        merged = best.select(*LINE_KEY, "_w.*", "_had").withColumn(
            "change",
            F.when(F.col("_had") == 0, "insert").when(F.col("_new") == 1, "update").otherwise("unchanged"),
        ).drop("_old_first", "_new", "_had")
    staged = f"{_journal(target_path)}/{uuid.uuid4().hex}"
    merged.write.parquet(staged)
    changes = spark.read.parquet(staged).where(F.col("change") != "unchanged").select(*LINE_KEY, "change").checkpoint(eager=True)
    _replace_months(spark, target_path, staged)
    fs, own = file_system(spark, staged)
    fs.delete(own, True)
    return changes


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Per purchase month: number of lines and their summed value (null when all values are null)."""
    return lines.groupBy(F.trunc("movedate", "month").alias(MONTH)).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("valuetot").alias("value"))


def touched_months(movements: DataFrame, since) -> DataFrame:
    """Purchase months with any delivery loaded at or after ``since``."""
    return (
        movements.where(F.col("movedate").isNotNull() & (F.col("loaded_at") >= F.lit(since)))
        .select(F.trunc("movedate", "month").alias(MONTH)).distinct()
    )


def refresh_monthly_totals(spark: SparkSession, movements: DataFrame, totals_path: str, since) -> DataFrame:
    """Recompute the monthly totals at ``totals_path`` for the months touched by loads since
    ``since`` only, overwriting just those month partitions.  Returns the touched months."""
    touched = touched_months(movements, since).checkpoint(eager=True)
    months = [r[MONTH] for r in touched.collect()]
    if not months:
        return touched
    after_last = (max(months) + dt.timedelta(days=31)).replace(day=1)  # the date range reaches the scan
    rows = period_slice(movements, min(months), after_last).where(F.trunc("movedate", "month").isin(months))
    write_partitions(monthly_totals(current_lines(rows)), totals_path, [MONTH], cluster_by=[MONTH])
    return touched
