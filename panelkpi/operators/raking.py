"""Re-weighting a panel so that the shares of its classes match another panel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def raking_factors(weight: np.ndarray, model: np.ndarray, classes: list[np.ndarray], rounds: int) -> np.ndarray:
    """The factor of each cell after ``rounds`` of fitting its weight to the shares of ``model``.

    Each of ``classes`` numbers the cells by the classes of one grouping. A class without weight stays as it is.
    """
    total, now, targets = weight.sum(), weight.copy(), []
    for of in classes:
        share = np.where(np.bincount(of, weight) > 0, np.bincount(of, model), 0.0)
        targets.append(total * share / share.sum() if share.sum() else share)
    factor = np.ones(len(weight))
    for _ in range(rounds):
        for of, target in zip(classes, targets, strict=True):
            held = np.bincount(of, now)
            step = np.divide(target, held, out=np.ones_like(held), where=held != 0)[of]
            now, factor = now * step, factor * step
    return factor


def reweight(rows: DataFrame, model: DataFrame, by: str, groupings: list[str], weight: str, rounds: int = 20) -> DataFrame:
    """``rows`` with ``<weight>_new``: weights fitted to the class shares of ``model``, each value of ``by`` alone.

    Rows of equal classes get the same factor, so only the total weight of every combination of classes is fitted:
    one small table per value of ``by``, however many rows there are.
    """
    keys = [by, *groupings]
    both = rows.select(*keys, F.col(weight).alias("held"), F.lit(0.0).alias("model")) \
        .unionByName(model.select(*keys, F.lit(0.0).alias("held"), F.col(weight).alias("model")))
    cells = both.groupBy(*keys).agg(F.sum("held").alias("held"), F.sum("model").alias("model"))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(groupings, ignore_index=True)
        classes = [pd.factorize(part[g], use_na_sentinel=False)[0] for g in groupings]
        part["factor"] = raking_factors(part["held"].to_numpy(), part["model"].to_numpy(), classes, rounds)
        return part[[*keys, "factor"]]

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.select(*keys).schema)
    factors = cells.groupBy(by).applyInPandas(fit, f"{kinds}, factor double")
    fits = [rows[k].eqNullSafe(factors[k]) for k in keys]
    return rows.join(F.broadcast(factors), fits).select(*[rows[c] for c in rows.columns], (rows[weight] * factors["factor"]).alias(f"{weight}_new"))
