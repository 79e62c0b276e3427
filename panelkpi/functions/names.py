"""Catalog names of household filters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = "flth_"
# Every maximal run of characters other than ASCII lower-case letters and digits.
_OTHER = "[^a-z0-9]+"


def filter_name(label: Column) -> Column:
    """``flth_`` + the lower-cased label with each run of other characters replaced by ``_``."""
    return F.concat(F.lit(PREFIX), F.regexp_replace(F.lower(label), _OTHER, "_"))


def filter_name_py(label: str) -> str:
    """The same rule for a single label on the driver (request validation)."""
    return PREFIX + re.sub(_OTHER, "_", label.lower())
