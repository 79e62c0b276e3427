"""Derived KPIs: ratios of the base measures of one report cell.

``buyers`` is the corrected buyer count and ``trips`` the monthly-weighted trip count.  A ratio
over zero or null is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ratio name -> (numerator, denominator, multiplier), over base measure columns.
DERIVED = {
    "penetration": ("buyers", "population", 100.0),
    "frequency": ("trips", "buyers", 1.0),
    "spend_per_buyer": ("value", "buyers", 1.0),
    "spend_per_trip": ("value", "trips", 1.0),
    "volume_per_buyer_g": ("volume_gl", "buyers", 1.0),
    "volume_per_buyer_su": ("volume_su", "buyers", 1.0),
    "volume_per_buyer_pack": ("volume_pack", "buyers", 1.0),
    "volume_per_trip_g": ("volume_gl", "trips", 1.0),
    "volume_per_trip_su": ("volume_su", "trips", 1.0),
    "volume_per_trip_pack": ("volume_pack", "trips", 1.0),
    "avg_price_g": ("value", "volume_gl", 1.0),
    "avg_price_su": ("value", "volume_su", 1.0),
    "avg_price_pack": ("value", "volume_pack", 1.0),
    "avg_pack_size": ("volume_gl", "volume_pack", 1.0),
}

# The ratios that need no standard-unit volume.
WITHOUT_SU = [name for name, (num, den, _) in DERIVED.items() if "volume_su" not in (num, den)]


def ratio(numerator: Column, denominator: Column, multiplier: float = 1.0) -> Column:
    """``multiplier * numerator / denominator``, null when the denominator is 0 or null."""
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    q = F.when(denominator != 0, q)
    return q * F.lit(multiplier) if multiplier != 1.0 else q


def derived_kpis(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add the derived ratios whose inputs are present in ``df``."""
    names = names or list(DERIVED)
    have = set(df.columns)
    cols = {}
    for name in names:
        num, den, mult = DERIVED[name]
        if num in have and den in have:
            cols[name] = ratio(F.col(num), F.col(den), mult)
    return df.withColumns(cols)
