"""Judge urls by allow and block rules on domains and path prefixes, longest rule first.

With a host's labels reversed, ``www.example.org/es/1`` becomes the key ``org.example.www/es/1``
and every rule is an interval of keys: all that start with the rule's own. Intervals of prefixes are
nested or apart, never crossing. So rules and urls are sorted together by key and swept once: each
rule carries the stack of the rules it is nested in, and a url looks at the last rule before it and
goes up that stack past the intervals that have ended. A url enters the sweep once for each domain
level that can have a rule, as a rule for ``example.org/es/`` also covers ``/es/`` on subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.llm.common import kept_table

RULE_SCHEMA = "host string, path string, verdict string"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z in lower case) and ``path`` (without query)."""
    rest = F.substring_index(F.col(url), "://", 1)
    rest = F.when(F.contains(url, F.lit("://")), F.substring(F.col(url), F.length(rest) + 4, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def url_key(host: Column, path: Column) -> Column:
    """The reversed-host key; a host without path ends in no slash and so precedes its paths."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), path)


def with_stacks(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: each rule with the rules it is nested in and itself, shortest first.

    Of rules with the same host and path, one that blocks wins.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")) \
        .select(url_key(F.col("host"), F.col("path")).alias("key"), F.length("host").alias("host_length"),
                F.concat("host", "path").alias("rule"), "verdict")
    prefixes = rules.select("key", F.explode(F.transform(
        F.sequence(F.instr("key", "/"), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))).alias("outer"))
    outer = rules.select(F.col("key").alias("outer"), F.struct(F.col("key").alias("start"), "host_length", "rule", "verdict").alias("of"))
    return prefixes.join(outer, "outer").groupBy("key").agg(F.sort_array(F.collect_list("of")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host, path, verdict``; each path starts with a slash. A rule covers its host and
    all subdomains where the url's path starts with the rule's; the longest host wins, then the
    longest path. Where none fits, ``rule`` is null and the verdict is ``default``, as for null and
    malformed urls. Repeated urls are judged once and every row is returned. Columns of ``pages``
    named like an added one are replaced; ``u_host`` and ``u_path`` are reserved.
    """
    stacks = kept_table(with_stacks(rules), "url-rules")
    parts = with_url_parts(pages.drop("rule", "verdict"), url)
    urls = parts.select("host", "path").distinct()
    levels = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("levels")).first()["levels"] or 0
    labels = F.split("host", r"\.")
    at = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(levels))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    points = urls.where(F.lit(levels > 0)).select("host", "path", F.explode(at).alias("at")) \
        .select(url_key(F.col("at"), F.col("path")).alias("key"), F.lit(1).alias("is_url"), "host", "path",
                F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    events = stacks.select("key", F.lit(0).alias("is_url"), F.lit(None).cast("string").alias("host"),
                           F.lit(None).cast("string").alias("path"), "stack").unionByName(points)
    order = ["key", "is_url", "host"]
    swept = kept_table(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "url-sweep")
    # what stands open where a range begins: the last rule of the ranges before it
    ends = swept.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("stack"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opened = ends.select(F.col("part").alias("o_part"), F.last("stack", ignorenulls=True).over(before).alias("opened"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    met = swept.withColumn("last", F.last("stack", ignorenulls=True).over(so_far)).where("is_url = 1") \
        .join(opened, F.col("part") == F.col("o_part"))
    active = F.filter(F.coalesce("last", "opened"), lambda r: F.startswith(F.col("key"), r["start"]))
    hits = met.select("host", "path", F.try_element_at(active, F.lit(-1)).alias("hit")).where("hit is not null")
    best = hits.groupBy(F.col("host").alias("u_host"), F.col("path").alias("u_path")) \
        .agg(F.max_by("hit", "hit.host_length").alias("hit")).select("u_host", "u_path", "hit.rule", "hit.verdict")
    same = (F.col("host") == F.col("u_host")) & (F.col("path") == F.col("u_path"))
    return parts.join(best, same, "left").withColumn("verdict", F.coalesce("verdict", F.lit(default))).drop("u_host", "u_path")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given in code, as the table ``judge_urls`` takes."""
    return spark.createDataFrame(rules, RULE_SCHEMA)
