"""Writing reports and published tables.

Report tables are partitioned by ``duration`` and ``month_end``; rewriting a period replaces only
its own partitions (dynamic partition overwrite), so a rerun never loses other periods.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkpi.sources.storage import file_system

PERIOD_PARTITIONS = ["duration", "month_end"]


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the published versions of a table, oldest first."""
    files, where = file_system(spark, f"{path}/version-*")
    return sorted(str(found.getPath()) for found in files.globStatus(where) or [])


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current version of the table published at ``path``."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.format(fmt).load(versions[-1])


def publish_table(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace the table at ``path`` with ``df`` and return it as read back.

    The rows are written aside and become the current version by one rename, so a job that stops halfway
    leaves readers the version before it, and ``df`` may read the table that it replaces. Readers that have
    begun keep their version: earlier ones stay until the owner of the table removes them. One writer at a
    time is assumed, on storage that renames folders in one step.
    """
    staged = f"{path}/_staged-{uuid.uuid4().hex}"
    df.write.format(fmt).save(staged)
    last = _versions(spark, path)[-1:]
    number = int(last[0].rsplit("-", 1)[1]) + 1 if last else 1
    files, source = file_system(spark, staged)
    if not files.rename(source, file_system(spark, f"{path}/version-{number:08d}")[1]):
        raise OSError(f"version {number} of {path} could not be made current")
    return read_published(spark, path, fmt)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                     cluster_by: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    With ``cluster_by`` (unique or near-unique keys led by the partition column) rows are first
    range-partitioned on them, so each task writes one or two table partitions instead of every
    task writing a small file into every partition.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def write_period_reports(df: DataFrame, path: str) -> None:
    """Write report rows partitioned by duration and end month (dynamic overwrite)."""
    write_partitions(df, path, PERIOD_PARTITIONS)


def read_partitioned(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def export(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save one dataset of an export (one folder per dataset, replaced on rerun)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
