"""Folders of files: household lists and saved KPI reports.

Each folder is read by one parallel scan; the file a row came from is taken from Spark's hidden
``_metadata.file_name`` column, never by listing files on the driver.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkpi.sources.storage import fresh_dir

HOUSEHOLD_LIST = T.StructType([T.StructField("HH", T.StringType())])

REPORT_KEYS = T.StructType([
    T.StructField("position_number", T.IntegerType()),
    T.StructField("position_name", T.StringType()),
    T.StructField("month_end", T.DateType()),
])


def read_household_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One-column CSV lists: one row per data line (header dropped, repeats kept) as ``HH``, and
    ``file``, the file name with its extension. Lists in subfolders count too, so a long list may
    come as several files of one name."""
    df = spark.read.schema(HOUSEHOLD_LIST).options(header=True, escape='"', recursiveFileLookup=True).csv(folder)
    return df.select("HH", file_name().alias("file"))


def file_name() -> F.Column:
    """The name of the file a row was read from, with percent-escapes of the path decoded."""
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def filter_tag(file_name: F.Column) -> F.Column:
    """The household-filter tag of a report file: its name after the last ``__``, extension included."""
    return F.substring_index(file_name, "__", -1)


def _report_type(name: str, metric_type: T.DataType) -> T.DataType:
    for f in REPORT_KEYS.fields:
        if f.name == name:
            return f.dataType
    return metric_type


def read_report_csv(spark: SparkSession, folder: str, metric_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Read a folder of report CSV files whose headers may differ, matching columns by name.

    Every file is read once, as lines kept in a working table; its first line then names the values of its
    other lines. Key columns keep their declared types, every other column is a metric; a column missing
    from a file, and a value that does not fit its type, is null. Rows are tagged ``hh_filter``. Only the
    distinct header lines reach the driver, however many files there are. Files in subfolders count too,
    and ``folder`` may be a pattern. A value may not hold a line end.
    """
    store = fresh_dir(spark, "report-lines")
    spark.read.option("recursiveFileLookup", True).text(folder).where(F.col("value").rlike(r"[^\x00-\x20]")).select(
        "value", F.col("_metadata.file_path").alias("path"), filter_tag(file_name()).alias("hh_filter"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
    ).write.parquet(store)
    lines = spark.read.parquet(store)
    heads = lines.where("block = 0").groupBy("path").agg(F.min("line").alias("first"), F.min_by("value", "line").alias("header"))
    headers = {r["header"]: next(csv.reader([r["header"]])) for r in heads.select("header").distinct().collect()}
    names = list(dict.fromkeys(n for h in sorted(headers) for n in headers[h] if n != "hh_filter"))
    if not names:
        return spark.createDataFrame([], T.StructType(REPORT_KEYS.fields + [T.StructField("hh_filter", T.StringType())]))
    width = max(map(len, headers.values()))
    cells = F.from_csv("value", F.lit(", ".join(f"c{i} string" for i in range(width))), {"escape": '"'})
    rows = lines.join(heads, "path").where("line != first").withColumn("cells", cells) \
        .select("header", "hh_filter", F.array(*[F.col(f"cells.c{i}") for i in range(width)]).alias("cells"))

    def column(name: str) -> F.Column:
        places = [F.lit(x) for h, found in headers.items() if name in found for x in (h, found.index(name))]
        value = F.get("cells", F.try_element_at(F.create_map(*places), F.col("header")))
        return value.try_cast(_report_type(name, metric_type)).alias(name)

    return rows.select(*map(column, names), "hh_filter")
