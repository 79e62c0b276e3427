"""Negative binomial (NBD) buyer correction as column expressions.

The NBD model (Ehrenberg, 1959) gives the share of non-buyers among ``N`` households with mean
purchase rate ``m`` and shape ``k`` as ``Z(m, k) = (1 + m/k)^(-k)``.  ``Z`` falls steadily in
``k`` from 1 towards ``exp(-m)``, so the shape that reproduces an observed non-buyer share ``p0``
is unique and a bisection finds it.

The bisection runs inside Spark as an ``aggregate`` fold over a fixed sequence, so every cell and
stratum is solved in parallel on the executors with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper end of the searched shape range; a root beyond it is clamped here.
K_MAX = 100.0
# Halvings of (0, K_MAX]: 100 / 2^80 is far below double precision of any shape of interest.
ITERATIONS = 80


def zero_share(m: Column, k: Column) -> Column:
    """``Z(m, k) = (1 + m/k)^(-k)``, computed as ``exp(-k * log1p(m / k))``."""
    return F.exp(-k * F.log1p(m / k))


def shape(p0: Column, m: Column, k_max: float = K_MAX, iterations: int = ITERATIONS) -> Column:
    """Shape ``k`` in ``(0, k_max]`` with ``Z(m, k) = p0``, or ``k_max`` if ``Z(m, k_max) > p0``.

    Valid where ``0 < p0 < 1`` and ``m >= -ln(p0)``.
    """
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(float(k_max)).alias("hi"))

    def halve(acc: Column, _step: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        above = zero_share(m, mid) > p0  # Z too high: the root lies at larger k
        return F.struct(
            F.when(above, mid).otherwise(acc["lo"]).alias("lo"),
            F.when(above, acc["hi"]).otherwise(mid).alias("hi"),
        )

    solved = F.aggregate(
        F.sequence(F.lit(1), F.lit(iterations)), start, halve, lambda acc: (acc["lo"] + acc["hi"]) / 2.0
    )
    return F.when(zero_share(m, F.lit(float(k_max))) > p0, F.lit(float(k_max))).otherwise(solved)


def non_buyer_share(buyers: Column, population: Column) -> Column:
    return F.lit(1.0) - F.try_divide(buyers, population)


def purchase_rate(trips: Column, population: Column) -> Column:
    return F.try_divide(trips, population)


def branch(buyers: Column, trips_wave: Column, population: Column) -> Column:
    """Which rule corrects a cell: 'empty', 'saturated', 'linear' or 'nbd'."""
    p0 = non_buyer_share(buyers, population)
    m = purchase_rate(trips_wave, population)
    return (
        F.when(population.isNull() | (population == 0) | buyers.isNull() | (buyers == 0), F.lit("empty"))
        .when(F.round(p0, 8) <= 0, F.lit("saturated"))
        .when(m < -F.log(p0), F.lit("linear"))
        .otherwise(F.lit("nbd"))
    )


def corrected(
    branch_col: Column, buyers: Column, trips_wave: Column, trips_fullmass: Column,
    population: Column, k: Column,
) -> Column:
    """Buyers moved from the wave-weighted to the monthly-weighted trip level.

    * empty: 0
    * saturated: the population
    * linear: ``B * Tf / Tw``, not capped
    * nbd: ``N * (1 - Z(Tf / N, k))``, or ``N`` when larger than ``N`` or not a number
    """
    nbd = population * (F.lit(1.0) - zero_share(F.try_divide(trips_fullmass, population), k))
    return (
        F.when(branch_col == "empty", F.lit(0.0))
        .when(branch_col == "saturated", population)
        .when(branch_col == "linear", F.try_divide(buyers * trips_fullmass, trips_wave))
        .otherwise(F.when(F.isnan(nbd) | nbd.isNull() | (nbd > population), population).otherwise(nbd))
    )


def with_correction(df, buyers="buyers_wave", trips_wave="trips_wave", trips_fullmass="trips_fullmass",
                    population="population"):
    """Add ``p0``, ``m``, ``branch``, ``k`` (NBD rows only) and ``buyers_rp`` to a strata frame."""
    b, tw, tf, n = F.col(buyers), F.col(trips_wave), F.col(trips_fullmass), F.col(population)
    df = df.withColumns({
        "p0": non_buyer_share(b, n),
        "m": purchase_rate(tw, n),
        "branch": branch(b, tw, n),
    })
    df = df.withColumn("k", F.when(F.col("branch") == "nbd", shape(F.col("p0"), F.col("m"))))
    return df.withColumn("buyers_rp", corrected(F.col("branch"), b, tw, tf, n, F.col("k")))
