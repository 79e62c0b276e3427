"""The household-filter catalog: stable ids per (namespace, filter name), and building a filter.

The catalog is an append-only Parquet folder of rows ``(id_flth, flt_label, client_schema,
flt_name, flt_path)``.  Plain Parquet has no transactions, so one writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.functions.names import filter_name, filter_name_py
from panelkpi.operators import households as hh_ops
from panelkpi.sources.schemas import FILTER_CATALOG
from panelkpi.sources.sinks import publish_table
from panelkpi.sources.storage import checkpoint_root, fresh_dir


def dense_index(df: DataFrame, order: list[str], start: Column | int = 1, name: str = "idx") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without funnelling them into one task.

    Rows are range-partitioned by the order, numbered within their partition, and each partition
    is offset by the row counts of the partitions before it (a frame of one row per partition).
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
        .withColumn(name, (base + F.col("_off") + F.col("_local") - 1).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog at ``path``, or an empty one when nothing was written yet."""
    try:
        return spark.read.schema(FILTER_CATALOG).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], FILTER_CATALOG)


def upsert_catalog(catalog: DataFrame, requests: DataFrame, allowed: list[str]
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve ``requests`` ``(client_schema, flt_label)`` to catalog ids.

    Returns ``(resolved, new_rows, rejected)``: one resolved row per allowed request
    ``(client_schema, flt_label, flt_name, id_flth)``; catalog rows to append for names not yet
    registered, numbered after the largest id in ascending ``flt_name`` order; and rejected requests
    with a reason: a namespace outside ``allowed``, no label, or a label whose name already belongs to
    another label. Of new labels that share a name the first in text order gets it.
    """
    names = ["client_schema", "flt_name"]
    req = requests.select("client_schema", "flt_label").withColumn("flt_name", filter_name(F.col("flt_label")))
    reason = F.when(~F.coalesce(F.col("client_schema").isin(list(allowed)), F.lit(False)), "namespace not allowed") \
        .when(F.col("flt_label").isNull(), "no label")
    checked = req.withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull()).drop("reason")
    existing = catalog.groupBy(*names).agg(F.min(F.struct("id_flth", "flt_label")).alias("entry")) \
        .select(*names, "entry.id_flth", F.col("entry.flt_label").alias("owner"))
    fresh = ok.join(existing, names, "left_anti").groupBy(*names).agg(F.min("flt_label").alias("flt_label"))
    top = catalog.agg(F.max("id_flth")).first()[0] or 0
    numbered = dense_index(fresh, ["flt_name", "client_schema"], start=top + 1, name="id_flth")
    new_rows = numbered.select("id_flth", "flt_label", *names, F.lit(None).cast("string").alias("flt_path"))
    owners = existing.unionByName(new_rows.select(*names, "id_flth", F.col("flt_label").alias("owner")))
    owned = ok.join(owners, names)
    own = F.col("flt_label").eqNullSafe(F.col("owner"))
    resolved = owned.where(own).select("client_schema", "flt_label", "flt_name", "id_flth")
    taken = owned.where(~own).select(*req.columns, F.lit("name belongs to another label").alias("reason"))
    return resolved, new_rows, checked.where(F.col("reason").isNotNull()).unionByName(taken)


AUDIT_SCHEMA = "id_flth bigint, flt_name string, households bigint, published_households bigint, status string"


def build_filter(spark: SparkSession, households: DataFrame, namespace: str, label: str, condition: str | Column,
                 catalog_path: str, publish_root: str, allowed: list[str]) -> DataFrame:
    """Size a condition, stage and recount its members, then publish and register them.

    Returns one audit row.  An empty filter, a namespace outside ``allowed`` or a label whose name
    belongs to another one is rejected before anything is registered or published. Members are
    published under ``publish_root/namespace/name``; ``read_published`` reads them.
    """
    name = filter_name_py(label)
    if namespace not in allowed:
        return spark.createDataFrame([(None, name, None, None, "rejected")], AUDIT_SCHEMA)
    size = hh_ops.filter_size(households, condition).first()["households"]
    if not size:
        return spark.createDataFrame([(None, name, 0, None, "rejected")], AUDIT_SCHEMA)
    catalog = read_catalog(spark, catalog_path)
    requests = spark.createDataFrame([(namespace, label)], "client_schema string, flt_label string")
    resolved, new_rows, _ = upsert_catalog(catalog, requests, allowed)
    entry = resolved.first()
    if entry is None:  # the name belongs to another label, whose filter stays as it is
        return spark.createDataFrame([(None, name, size, None, "rejected")], AUDIT_SCHEMA)
    id_flth = entry["id_flth"]
    # members are staged and recounted first; publishing and registering follow only when both
    # counts agree, so a failed check leaves catalog and published filters as they were
    staged = fresh_dir(spark, f"filter-{name}")
    hh_ops.publish_members(households, id_flth, condition).write.parquet(staged)
    published = spark.read.parquet(staged).agg(F.count_distinct("hhkey")).first()[0]
    status = "ok" if published == size and size > 0 else "rejected"
    if status == "ok":
        publish_table(spark, spark.read.parquet(staged), f"{publish_root}/{namespace}/{name}")
        new_rows.write.mode("append").parquet(catalog_path)
    return spark.createDataFrame([(id_flth, name, size, published, status)], AUDIT_SCHEMA)
