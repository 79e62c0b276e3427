"""Phrases whose words stand together far more often than their parts suggest.

Only the longest word windows are counted: each word opens one window of itself and the words after it, padded
where its piece of text ends. The count of a shorter phrase is the sum over all windows that begin with it, so a
rollup over the leading columns yields every shorter phrase without going through the texts again.

Windows are counted per batch of texts before they are shuffled, dealt by all their words but the last. Where all
windows with one beginning have met, rare ones give up their last words, which changes no count that matters and
leaves little to roll up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkpi.llm.common import kept_table, split_words, text_slices
from panelkpi.llm.text_features import mix, string_keys

PIECE_ENDS = r"[.,;:!?\n\x0b\x0c\r]+"
END = "."  # no word holds it, so it can stand for the end of a piece and for padding
GROUP_BYTES = 8 << 20  # text whose windows one group counts, on average
MOST_PENDING = 1_500_000  # windows gathered before equal ones are added up


def distinct_windows(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``codes`` in order, and how often each occurs."""
    if not codes.shape[1]:
        return codes, times
    base = int(codes.max()) + 1
    key, limit = codes[0].astype(np.int64), base
    for column in codes[1:]:
        if limit > 2**62 // base:
            key, limit = np.unique(key, return_inverse=True)[1], codes.shape[1]
        key, limit = key * base + column, limit * base
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return codes[:, order[first]], np.add.reduceat(times[order], first)


def batch_windows(langs: pa.Array, texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """``(lang, bucket, words, windows)`` of a batch: word positions by column, the last row holds the counts."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), END, " ")
    codes, starts, words = split_words(pc.replace_substring_regex(pc.ascii_lower(ended), PIECE_ENDS, f" {END} "))
    spelled, end = words.to_numpy(zero_copy_only=False), pc.index(words, pa.scalar(END, words.type)).as_py()
    hashes, names = string_keys(words), langs.dictionary_encode()
    lang = np.repeat(names.indices.to_numpy(), np.diff(starts))
    for number, name in enumerate(names.dictionary.to_pylist()):
        opens = np.flatnonzero((lang == number) & (codes != end))
        columns = [codes[opens]]
        for n in range(1, longest):
            columns.append(np.where(columns[-1] == end, end, codes[np.minimum(opens + n, len(codes) - 1)]))
        windows, times = distinct_windows(np.array(columns), np.ones(len(opens), np.int64))
        dealt = np.zeros(windows.shape[1], np.uint64)
        for column in windows[:-1]:
            dealt = mix(dealt + hashes[column])
        dealt = (dealt % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(dealt, kind="stable")
        bounds = np.searchsorted(dealt[order], np.arange(buckets + 1))
        for bucket in np.flatnonzero(np.diff(bounds)).tolist():
            own = order[bounds[bucket]:bounds[bucket + 1]]
            used, places = np.unique(windows[:, own], return_inverse=True)
            yield name, bucket, spelled[used], np.vstack([places.reshape(longest, -1), times[own]])


def shorten_rare(codes: np.ndarray, times: np.ndarray, least: int, padding: int) -> None:
    """Pad windows from the first word on with which their beginning occurs fewer than ``least`` times."""
    for n in range(len(codes) - 1, 0, -1):
        changes = (codes[:n + 1, 1:] != codes[:n + 1, :-1]).any(axis=0)
        first = np.flatnonzero(np.concatenate([[True], changes]))
        rare = np.add.reduceat(times, first) < least
        codes[n:, np.repeat(rare, np.diff(np.append(first, len(times))))] = padding


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, phrase, size, f)``: phrases of up to ``longest`` words found ``least`` times or more, and all words
    of a language under an empty phrase of size 0. Words are joined by spaces.

    A-Z count as small letters. Words end at spaces and tabs, phrases never run over a line end or one of
    ``. , ; : ! ?``. A null language is ``und``; a null text has no words.
    """
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    buckets = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    columns = [f"w{n}" for n in range(1, longest + 1)]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, 4 << 20):
            if batch.num_rows:
                rows = [(name, bucket, " ".join(words), windows.astype("<i4").tobytes())
                        for name, bucket, words, windows in batch_windows(batch.column(0), batch.column(1), longest, buckets)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int32(), pa.string(), pa.binary()))],
                    ["lang", "bucket", "words", "windows"])

    def counted(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, parts, pending = {END: 0}, [], 0
        for batch in batches:
            for words, windows in zip(batch["words"].to_pylist(), batch["windows"].to_pylist(), strict=True):
                places = np.array([index.setdefault(w, len(index)) for w in words.split(" ")])
                found = np.frombuffer(windows, "<i4").reshape(longest + 1, -1)
                parts.append((places[found[:-1]], found[-1].astype(np.int64)))
                pending += found.shape[1]
                if pending > MOST_PENDING:
                    parts = [distinct_windows(*(np.concatenate(x, axis=-1) for x in zip(*parts, strict=True)))]
                    pending = 0
        codes, times = distinct_windows(*(np.concatenate(x, axis=-1) for x in zip(*parts, strict=True)))
        shorten_rare(codes, times, least, 0)
        codes, times = distinct_windows(codes, times)
        spelled = pa.array(["", *list(index)[1:]])
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()] * len(times), pa.string()), *[spelled.take(pa.array(c)) for c in codes], pa.array(times)],
            ["lang", *columns, "n"])

    windows = source.mapInArrow(dealt, "lang string, bucket int, words string, windows binary").groupBy("lang", "bucket") \
        .applyInArrow(counted, f"lang string, {', '.join(f'{c} string' for c in columns)}, n bigint")
    summed = windows.rollup("lang", *columns).agg(F.sum("n").alias("f")).where(F.col("lang").isNotNull())
    size = sum(F.col(c).isNotNull().cast("int") for c in columns)
    # a padded window repeats what the next shorter beginning counts
    padded = F.coalesce(*[F.when(F.col(c) == "", True) for c in columns], F.lit(False))
    return summed.select("lang", F.concat_ws(" ", *columns).alias("phrase"), size.alias("size"), "f") \
        .where(~padded & ((F.col("f") >= least) | (F.col("size") == 0)))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, cover: int = 50, top: int = 2000,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` strongest phrases of two words or more.

    ``a`` counts the phrase, ``n`` all words of the language. A cut after any word leaves two parts, found ``l`` and
    ``r`` times; the score is ``1000000 * a * a / (l * r)``, rounded down, at the cut where it is lowest (the
    first of equals). A phrase goes if a longer one holds it and accounts for ``cover`` per cent of its
    occurrences. Scores are exact up to 10^15 occurrences of a phrase. An empty table gives no rows.
    """
    counts = kept_table(phrase_counts(docs, longest, least, lang, text), "phrase-counts")
    found = counts.where("size > 1").withColumnRenamed("f", "a")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({
        "first": F.call_function("substring_index", "phrase", F.lit(" "), F.col("k")),
        "rest": F.call_function("substring_index", "phrase", F.lit(" "), F.col("k") - F.col("size"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    a, both = F.col("a").cast("decimal(15,0)"), F.col("l").cast("decimal(15,0)") * F.col("r").cast("decimal(15,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(30,0)"), both)
    best = cuts.withColumn("place", score * longest + F.col("k") - 1).groupBy("lang", "phrase", "a") \
        .agg(F.min("place").alias("place"), F.min_by("l", "place").alias("l"), F.min_by("r", "place").alias("r"))

    def inside(start: int, size: int) -> Column:
        """``size`` words of the phrase from the word ``start`` on; null unless they are a true part of it."""
        upto = F.substring_index("phrase", " ", start + size - 1)
        return F.when((F.col("size") > size) & (F.col("size") >= start + size - 1), F.substring_index(upto, " ", -size))

    parts = [inside(start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    held = found.select("lang", "a", F.explode(F.array(F.lit(None).cast("string"), *parts)).alias("phrase")) \
        .where(F.col("phrase").isNotNull()).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = best.join(held, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("score", F.floor(F.col("place") / longest).cast("bigint")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
