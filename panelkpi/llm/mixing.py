"""Mix sources to target weights by cutting each source, in random order, at its word budget.

Every document gets a random key from its id. Within a source, documents stand in key order; the
running total of their sizes says where the budget is used up, and everything up to that key is
taken. A budget above the source's size repeats the source in whole epochs first. The outcome is
one cut key per source, so the texts themselves are never moved or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkpi.llm.common import kept_table, word_count
from panelkpi.operators.catalog import dense_index

RANGE_BITS = 16  # each source's key space is cut into this many bits' worth of ranges
KEY_BITS = 63


def mix_key(doc_id: Column, seed: int = 0) -> Column:
    """A random but repeatable number from 0 to 2^63 - 1."""
    return F.xxhash64(doc_id, F.lit(seed)).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def source_targets(sizes: DataFrame, weights: list[int], max_epochs: int) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, source_size``.

    Sources in code-point order (null last) take the weights in turn and share the total size. A
    target stops at ``max_epochs`` times its source's size and the excess goes to the others by
    weight, until none is above. Each step is one small aggregate over the source table.
    """
    ranked = dense_index(sizes.withColumn("missing", F.col("source").isNull()), ["missing", "source"], 0, "rank")
    turn = F.array(*[F.lit(w) for w in weights])
    cap = max_epochs * F.col("source_size")
    table = kept_table(ranked.select("source", "source_size", F.get(turn, (F.col("rank") % len(weights)).cast("int")).alias("weight")),
                       "source-weights")
    level, capped = 0.0, -1  # words per unit of weight
    while True:
        full = cap <= level * F.col("weight")
        now = table.agg(F.sum("source_size").alias("total"), F.count_if(full).alias("capped"),
                        F.coalesce(F.sum(F.when(full, cap)), F.lit(0)).alias("fixed"),
                        F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if now["capped"] == capped or not now["weight"]:
            break
        capped, level = now["capped"], (now["total"] - now["fixed"]) / now["weight"]
    return table.select("source", "source_size",
                        F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def source_cuts(items: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs`` and the last ``(cut_key, cut_id)`` of the partial one.

    ``items`` has ``source, key, id, size``. Sizes are summed over ranges of the key; the running
    total over a source's ranges finds the one where the budget ends, and only that range is
    looked at document by document. The document on the border is taken if at least half of it fits.
    """
    targets = targets.withColumn("epochs", F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))) \
        .withColumn("epochs", F.coalesce("epochs", F.lit(0)).cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    ranged = items.withColumn("range", F.shiftright("key", KEY_BITS - RANGE_BITS))
    order = Window.partitionBy("source").orderBy("range")
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size")) \
        .withColumn("before", F.sum("range_size").over(order) - F.col("range_size"))
    budgets = targets.select(F.col("source").alias("t_source"), "rest")
    last = ranges.join(budgets, same("source", "t_source")).where(F.col("before") <= F.col("rest")) \
        .groupBy(F.col("source").alias("l_source"), "rest") \
        .agg(F.max_by(F.struct("range", "before"), "range").alias("last")) \
        .select("l_source", "rest", F.col("last.range").alias("l_range"), F.col("last.before").alias("l_before"))
    inside = ranged.join(last, same("source", "l_source") & (F.col("range") == F.col("l_range")))
    by_key = Window.partitionBy("l_source", "l_range").orderBy("key", "id")
    before = F.col("l_before") + F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    taken = inside.withColumn("fits", before + F.col("size") / 2 <= F.col("rest")).groupBy("l_source", "l_range") \
        .agg(F.max(F.when(F.col("fits") & (F.col("rest") > 0), F.struct("key", "id"))).alias("cut"))
    cuts = taken.select("l_source",
                        F.coalesce("cut.key", F.shiftleft("l_range", KEY_BITS - RANGE_BITS) - 1).alias("cut_key"),
                        F.coalesce("cut.id", F.lit(-(1 << 63))).alias("cut_id"))
    return targets.join(cuts, same("source", "l_source"), "left") \
        .select(F.col("source").alias("c_source"), "source_size", "target", "epochs",
                F.coalesce("cut_key", F.lit(-1)).alias("cut_key"), "cut_id")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` words.

    ``copies`` is how often the mix repeats the document, from 0 to ``max_epochs``. The same rows
    and seed give the same mix in any order or partitioning. Null sources are one source, a null
    text has size 0, rows equal in id share one fate, and columns of ``docs`` named like an added
    one are replaced. An empty table gives an empty result.
    """
    given = docs.withColumn("size", word_count(F.col(text)))
    ident = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-(1 << 63)))
    items = kept_table(given.select(F.col(source).alias("source"), mix_key(ident, seed).alias("key"),
                                    ident.alias("id"), "size"), "mix-sizes")
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = kept_table(source_cuts(items, source_targets(sizes, list(weights), max_epochs)), "mix-cuts")
    key = mix_key(ident, seed)
    partly = (key < F.col("cut_key")) | ((key == F.col("cut_key")) & (ident <= F.col("cut_id")))
    copies = F.least(F.col("epochs") + partly.cast("int"), F.lit(max_epochs))
    joined = given.drop("source_size", "target", "copies", "taken", "epochs", "cut_key", "cut_id", "c_source") \
        .join(cuts, F.col(source).eqNullSafe(F.col("c_source")), "left")
    return joined.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")) \
        .drop("c_source", "epochs", "cut_key", "cut_id")
