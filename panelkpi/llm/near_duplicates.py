"""Near-duplicate documents by min-max hashing, with every link confirmed on the full word sets.

A document is the set of its shingles (runs of a few words). Of every hash function both the
smallest and the largest value over the set are kept, which gives two independent-looking samples for
one evaluation. Signatures are cut into bands; documents that agree on a whole band are candidates.

1. Documents with equal sets are one class, represented by the smallest id.
2. Classes that share a band are chained to the smallest class of that band; the connected clusters
   of these chains hold every possible link.
3. Clusters are dealt into groups of bounded size and all sets of a group are compared exactly. A
   cluster too large for one group is cut into parts and every two parts meet in a group. Only links
   that join something new are returned, never all pairs.
4. Connected components of the links give every document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkpi.llm.common import kept_table, split_words, text_slices
from panelkpi.llm.text_features import mix, string_keys

HASHES, BANDS = 48, 24  # 4 values a band: a pair at similarity 0.8 is missed about 3 times in a million
GROUP_SHINGLES = 500_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A shingle is ``width`` words in a row, A-Z in lower case; a shorter text is one shingle, and one
    without words has none.
    """
    codes, starts, words = split_words(pc.ascii_lower(texts))
    keys = mix(string_keys(words))[codes]
    last = len(keys) - width + 1
    runs = np.zeros(max(last, 0), np.uint64)
    for n in range(width if last > 0 else 0):
        runs = mix(runs * _GOLDEN + keys[n:n + last])
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        else:
            short = np.zeros(1, np.uint64)
            for k in keys[a:b]:
                short = mix(short * _GOLDEN + k) + np.uint64(1)
            yield short[:b > a]


def min_max(shingles: np.ndarray, block: int = 1 << 15) -> np.ndarray:
    """The smallest and the largest value of each hash function over a set, side by side."""
    low, high = np.full(HASHES, ~np.uint64(0)), np.zeros(HASHES, np.uint64)
    for i in range(0, len(shingles), block):
        values = _FACTORS[:, None] * shingles[i:i + block]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def signatures(docs: DataFrame, width: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, same, also, bands)``: ``same`` and ``also`` identify the whole set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.arange(BANDS, dtype=np.uint64)
        for batch in text_slices(batches, 1):
            sizes, same, also, bands = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                same.append(s.sum(dtype=np.uint64))
                also.append(mix(s).sum(dtype=np.uint64))
                band = seeds
                for value in min_max(s).reshape(BANDS, -1).T:
                    band = mix(band * _GOLDEN + value)
                bands.append(band)
            flat = np.concatenate(bands).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(np.array(same, np.uint64).view(np.int64)),
                 pa.array(np.array(also, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), pa.array(flat))],
                ["doc_id", "n_shingles", "same", "also", "bands"])

    return docs.select(doc_id, text).mapInArrow(
        rows, "doc_id bigint, n_shingles bigint, same bigint, also bigint, bands array<bigint>")


def components(links: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node reachable from every node of ``links (a, b)`` but the roots.

    Each round hangs the larger neighbours of a node, then the node and its smaller neighbours, on
    the smallest of them, until nothing changes. Rounds grow with the logarithm of the path lengths.
    """
    edges = kept_table(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                       .where("node != root").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.min("node")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(lowest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = kept_table(small.unionByName(lowest.withColumnRenamed("least", "root")).distinct(), "links")


def exact_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs at least ``percent`` similar that connect what no earlier pair connected.

    An index from shingle to documents gives one document's overlap with all later ones at once.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owners = owner[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle))
    starts, last = np.concatenate([[0], ends[:-1]]), np.cumsum(sizes)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        own = shingle[last[i] - sizes[i]:last[i]]
        own = own[ends[own] - starts[own] > 1]
        if not len(own):
            continue
        counts = ends[own] - starts[own]
        places = np.repeat(starts[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[places], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        for j in near[group[near] != group[i]].tolist():
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def confirmed_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Links ``(a, b)`` within ``clusters (id, n_shingles, cluster)``, compared on the full sets."""
    sizes = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    clusters = clusters.join(sizes, "cluster").withColumn("parts", F.ceil(F.col("total") / GROUP_SHINGLES))
    small = clusters.where("parts = 1").agg(F.sum("n_shingles")).first()[0] or 0
    shared = F.lit(int(small // GROUP_SHINGLES) + 1)
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    others = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                         lambda p: F.struct(F.col("cluster").alias("own"), F.least(p, part).alias("i"), F.greatest(p, part).alias("j")))
    none = F.lit(None).cast("bigint")
    together = F.array(F.struct(none.alias("own"), F.pmod(F.xxhash64("cluster"), shared).alias("i"), F.lit(0).cast("bigint").alias("j")))
    members = clusters.select("id", F.when(F.col("parts") == 1, together).otherwise(others).alias("groups"))
    # cluster members grow with the corpus, so they are never broadcast
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).join(members.hint("merge"), "id")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sets = [s for b in rows.select(["text"]).to_batches() for s in shingle_sets(b.column(0), width)]
        links = exact_links(rows["id"].to_numpy(), sets, percent)
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return texts.select("id", "text", F.explode("groups").alias("g")).select("id", "text", "g.*") \
        .groupBy("own", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when their sets share at least ``percent`` per cent of their union.
    ``component_id`` is the smallest id reachable over links, ``kept`` whether it is the row's own. Texts
    that are null or without words have no shingles and link with nothing. Rows with one id count
    as one document, rows with a null id as unlinked and kept. An empty table gives an empty result.
    """
    signed = kept_table(signatures(docs, width, doc_id, text), "signatures")
    real = signed.where("n_shingles > 0 and doc_id is not null")
    content = ["same", "also", "n_shingles"]
    classes = kept_table(real.groupBy(*content).agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")), "text-classes")
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    chained = components(banded.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    roots = chained.select(F.col("root").alias("id"), F.col("root").alias("cluster")).distinct()
    clusters = chained.select(F.col("node").alias("id"), F.col("root").alias("cluster")).unionByName(roots) \
        .join(classes.select("id", "n_shingles"), "id")
    found = components(confirmed_links(docs, kept_table(clusters, "clusters"), width, percent, doc_id, text))
    merged = classes.select(*[F.col(c).alias(f"c_{c}") for c in content], "id") \
        .join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id")).drop("id")
    same = [F.col(c) == F.col(f"c_{c}") for c in content]
    out = signed.drop("bands").join(merged, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
