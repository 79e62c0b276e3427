"""The buyer correction on hand-computed vectors."""

import pytest
from pyspark.sql import functions as F

from panelkpi.functions import nbd

# B, Tw, Tf, N, branch, k (None when no shape is fitted), corrected buyers
VECTORS = [
    (100, 300, 330, 100, "saturated", None, 100.0),
    (10, 10, 12, 100, "linear", None, 12.0),
    (90, 100, 150, 100, "linear", None, 135.0),
    (50, 100, 300, 100, "nbd", 1.0, 75.0),
    (75, 200, 600, 100, "nbd", 2.0, 93.75),
    (30, 90, 90, 100, "nbd", 0.218348, 30.0),
    (30, 90, 120, 100, "nbd", 0.218348, 33.539548),
    (50, 69.4, 80, 100, "nbd", 100.0, 54.923853),
    (1, 20, 30, 1000, "nbd", 0.000221679, 1.088979),
    (0, 0, 0, 100, "empty", None, 0.0),
    (5, 5, 5, 0, "empty", None, 0.0),
]


def test_correction_vectors(spark):
    df = spark.createDataFrame(
        [(float(b), float(tw), float(tf), float(n)) for b, tw, tf, n, *_ in VECTORS],
        "buyers_wave double, trips_wave double, trips_fullmass double, population double",
    )
    got = nbd.with_correction(df).select("branch", "k", "buyers_rp").collect()
    for (b, tw, tf, n, branch, k, result), row in zip(VECTORS, got):
        assert row["branch"] == branch, (b, tw, tf, n)
        assert row["buyers_rp"] == pytest.approx(result, rel=1e-6, abs=1e-9)
        if k is None:
            assert row["k"] is None
        else:
            assert row["k"] == pytest.approx(k, rel=1e-5)


def test_shape_reproduces_non_buyer_share(spark):
    df = spark.createDataFrame([(0.7, 0.9), (0.5, 3.0), (0.99, 0.02)], "p0 double, m double")
    rows = df.select("p0", "m", nbd.shape(F.col("p0"), F.col("m")).alias("k")).collect()
    for r in rows:
        z = (1 + r["m"] / r["k"]) ** (-r["k"])
        if r["k"] < nbd.K_MAX:
            assert z == pytest.approx(r["p0"], rel=1e-9)
