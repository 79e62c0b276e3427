"""Exact nearest vectors by inner product, pruning candidates while dimensions are added up.

Queries and candidates are dealt into blocks of bounded size and every query block meets every
candidate block once. Inside a block the vectors lie dimension by dimension. A query adds up its
products one slice of dimensions at a time; what the remaining dimensions can still add is bounded
by the remaining length of both vectors. Candidates that cannot reach the query's current k-th
score any more leave, so later slices touch few of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS, CANDIDATE_ROWS, SLICE = 4096, 8192, 16
_RESULT = "query_id bigint, vec_id bigint, score bigint"


def usable_vectors(vectors: DataFrame, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, v)`` with every component ``x`` as ``floor(scale * x)``.

    Vectors that are null, empty or hold a null or non-finite component are left out, as are null ids.
    """
    def bad(x: Column) -> Column:
        x = x.cast("double")
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    v = F.col(vector)
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col(vec_id).isNotNull() & (F.size(v) > 0) & ~F.exists(v, bad)) \
        .select(F.col(vec_id).cast("bigint").alias("id"), whole.alias("v"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors with one row per dimension."""
    ids = table["id"].to_numpy()
    values = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], np.ascontiguousarray(values[order].T)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> list[tuple]:
    """The ``k`` best rows of a candidate block for every query: ``(query ids, row ids, scores)``."""
    ids, columns = rows
    cuts = range(0, len(columns), SLICE)

    def mass(m: np.ndarray) -> np.ndarray:
        """Length of each vector over the slices after the first, second, ..."""
        each = np.array([np.square(m[c:c + SLICE]).sum(axis=0) for c in cuts])
        return np.sqrt(np.cumsum(each[::-1], axis=0)[::-1] - each)

    row_mass, query_mass, found = mass(columns), mass(queries[1]), []
    first = queries[1][:SLICE].T @ columns[:SLICE]
    for q, query_id in enumerate(queries[0]):
        query, alive, total = queries[1][:, q], np.flatnonzero(ids != query_id), first[q]
        total = total[alive]
        if len(alive) > k:  # whole scores of the most promising rows give the first bar
            likely = alive[np.argpartition(total, len(total) - k)[-k:]]
            bar = (query @ columns[:, likely]).min()
        else:
            bar = -np.inf
        for s, c in enumerate(cuts):
            if s:
                total = total + query[c:c + SLICE] @ columns[c:c + SLICE, alive]
            reach = total + query_mass[s, q] * row_mass[s, alive] * (1 + 1e-9) + 1e-6
            stay = reach >= bar
            alive, total = alive[stay], total[stay]
        best = _best(total, ids[alive], k)
        found.append((np.full(len(best), query_id), ids[alive[best]], total[best]))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
          vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product per query.

    Scores are whole numbers (see ``usable_vectors``), exact while a score stays under 2^53; ties
    go to the smaller id and a row never meets its own id. Vectors are compared with those of their own
    length. Repeated rows count as rows among the candidates, but a repeated query is answered once. An empty table, or one without queries, gives no rows.
    """
    ready = usable_vectors(vectors, scale, vec_id, vector).withColumn("dims", F.size("v"))
    asked = usable_vectors(vectors.where(is_query), scale, vec_id, vector).groupBy("id").agg(F.min("v").alias("v")) \
        .withColumn("dims", F.size("v"))
    rows, queries = vectors.count(), vectors.where(is_query).count()
    down, across = max(1, math.ceil(queries / QUERY_ROWS)), max(1, math.ceil(rows / CANDIDATE_ROWS))
    # a grid of blocks: a query goes to every column of its grid row, a candidate to every row of its column
    left = asked.withColumn("down", F.pmod(F.xxhash64("id"), F.lit(down))) \
        .withColumn("across", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(across - 1).cast("bigint"))))
    right = ready.withColumn("across", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(across))) \
        .withColumn("down", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(down - 1).cast("bigint"))))
    cell = ["dims", "down", "across"]

    def meet(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = search_block(_matrix(queries), _matrix(rows), k) if len(queries) and len(rows) else []
        joined = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(np.asarray(x, np.int64)) for x in joined], ["query_id", "vec_id", "score"])

    near = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(meet, _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
