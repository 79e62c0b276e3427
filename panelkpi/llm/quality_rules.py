"""Rule-based quality filter with thresholds that follow each language and source.

A fixed cutoff that suits one source rejects half of another. Here every (language, source) group
is summarised by small quantile sketches of a few text measures, and a document is rejected when
it lies far outside its own group. Sketches merge, so a group with few documents borrows the
sketch of its whole language.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkpi.llm.common import SPACE_CHARS, kept_table, word_array

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MEASURED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


@dataclass(frozen=True)
class Fence:
    """An outlier test: above the upper quartile by ``reach`` times the quartile distance.

    ``least`` is the smallest distance assumed, so that a group in which nearly all documents
    agree does not reject one for a single odd character.
    """

    measure: str
    value: Column
    least: float
    both_sides: bool = False


def _fences() -> list[Fence]:
    words = F.nullif(F.col("n_words"), F.lit(0))
    return [
        Fence("symbols_per_word", F.col("n_symbols") / words, 0.05),
        Fence("repeated_line_share", F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)), 0.2),
        Fence("repeated_word_share", F.col("n_repeat_words") / words, 0.1),
        Fence("mean_word_length", F.col("word_chars") / words, 1.0, both_sides=True),
    ]


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules look at; same-named columns of ``docs`` are replaced.

    ``n_repeat_words`` counts the words lying in a three-word window that occurs at least twice in
    the text. Each window becomes one long: a hash in the high bits, its position in the low ones.
    After one sort, repeated windows are neighbours, at n log n for a text of n words. The hash
    keeps 63 bits less those of the position. A null or empty text has zero everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_body", body).withColumn("_words", word_array(F.col(text)))
    words, n = F.col("_words"), F.size("_words")
    docs = docs.withColumn("_low", F.expr("shiftleft(1L, length(bin(size(_words)))) - 1L"))
    docs = docs.withColumn("_high", F.lit((1 << 63) - 1).bitwiseXOR(F.col("_low")))
    low, high = F.col("_low"), F.col("_high")
    windows = F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        .bitwiseAND(high).bitwiseOR(i.cast("bigint")))
    docs = docs.withColumn("_windows", F.when(n >= 4, F.sort_array(windows)))
    ordered = F.col("_windows")
    pairs = F.filter(F.sequence(F.lit(0), F.size(ordered) - 2),
                     lambda j: F.get(ordered, j).bitwiseXOR(F.get(ordered, j + 1)) <= low)
    docs = docs.withColumn("_pairs", F.when(n >= 4, pairs))
    places = F.sort_array(F.array_union(
        F.transform("_pairs", lambda j: F.get(ordered, j).bitwiseAND(low)),
        F.transform("_pairs", lambda j: F.get(ordered, j + 1).bitwiseAND(low))))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + 3 - F.greatest(a["end"] - p, F.lit(0))).alias("n")),
        lambda a: a["n"])
    lines = F.filter(F.split("_body", "\n"), lambda x: F.trim(x, F.lit(SPACE_CHARS)) != "")
    docs = docs.withColumn("_lines", lines)
    return docs.withColumns({
        "n_words": n.cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count("_body", F.lit(f"[{SYMBOLS}]")).cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("bigint"),
    }).drop("_body", "_words", "_low", "_high", "_windows", "_pairs", "_lines")


def group_sketches(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per (lang, source): document count and a mergeable quantile sketch per measure."""
    return measured.groupBy(F.col(lang).alias("g_lang"), F.col(source).alias("g_source")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        *[F.kll_sketch_agg_double(f.value.cast("double")).alias(f.measure) for f in _fences()])


def thresholds(sketches: DataFrame, reach: float = 3.0, min_docs: int = 100) -> DataFrame:
    """Lower and upper limits per (lang, source); groups under ``min_docs`` use their language's."""
    by_lang = sketches.groupBy(F.col("g_lang").alias("l_lang")).agg(
        *[F.kll_merge_agg_double(f.measure).alias(f"l_{f.measure}") for f in _fences()])
    both = sketches.join(by_lang, F.col("g_lang").eqNullSafe(F.col("l_lang")))
    limits = []
    for f in _fences():
        sketch = F.when(F.col("n_docs") >= min_docs, F.col(f.measure)).otherwise(F.col(f"l_{f.measure}"))
        quartiles = F.when(F.kll_sketch_get_n_double(sketch) > 0,
                           F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75))))
        low, high = F.get(quartiles, F.lit(0)), F.get(quartiles, F.lit(1))
        distance = reach * F.greatest(high - low, F.lit(f.least))
        limits.append((high + distance).alias(f"{f.measure}_max"))
        if f.both_sides:
            limits.append((low - distance).alias(f"{f.measure}_min"))
    return both.select("g_lang", "g_source", *limits)


def group_limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The limits of every (lang, source) among rows from ``with_measures``."""
    return kept_table(thresholds(group_sketches(measured, lang, source)), "quality-limits")


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows from ``with_measures`` with ``base_failed`` and ``kept``; see ``quality_rules``."""
    judged = measured.join(
        limits, F.col(lang).eqNullSafe(F.col("g_lang")) & F.col(source).eqNullSafe(F.col("g_source")), "left")
    outlier = F.lit(False)
    for f in _fences():
        outlier = outlier | F.coalesce(f.value > F.col(f"{f.measure}_max"), F.lit(False))
        if f.both_sides:
            outlier = outlier | F.coalesce(f.value < F.col(f"{f.measure}_min"), F.lit(False))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & ~outlier}).drop(*limits.columns)


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated three-word windows.
    ``kept``: neither that nor an outlier of its (lang, source) group. Null languages and sources
    form groups of their own; repeated rows are judged alike; an empty table gives an empty
    result. Columns of ``docs`` named like an added one are replaced, and names starting with an
    underscore are reserved for working columns.

    The measured rows are written before the verdict. A filter on it would otherwise be pushed below
    the measures, and the planner would repeat their work inside every word.
    """
    measured = kept_table(with_measures(docs, text), "quality-measures")
    return judge(measured, group_limits(measured, lang, source), lang, source)
