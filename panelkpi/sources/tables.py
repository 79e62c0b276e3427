"""Scanning panel tables with a declared schema.

``scan`` reads only the file footers to check the schema, then returns a lazy, column-pruned
DataFrame: Spark pushes later filters and projections into the Parquet reader.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkpi.sources import schemas


class SchemaMismatch(ValueError):
    """A requested column is missing from a table or has another type."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return os.path.join(folder, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, columns: list[str]) -> list[str]:
    """Return human-readable problems with ``columns`` of ``actual`` against ``declared``."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name in columns:
        if name not in want:
            problems.append(f"{name}: not a declared column")
        elif name not in have:
            problems.append(f"{name}: missing")
        elif have[name] != want[name]:
            problems.append(f"{name}: {have[name].simpleString()} instead of {want[name].simpleString()}")
    return problems


def scan(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    columns: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table with its declared schema and keep only ``columns``.

    The file schema is checked first (footer only).  On a mismatch the scan raises
    :class:`SchemaMismatch`.
    """
    columns = list(columns or declared.fieldNames())
    df = spark.read.format(fmt).load(path)
    problems = check_schema(df.schema, declared, columns)
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    # the file's own schema matches the declaration on every requested column
    return df.select(*columns)


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan panel table ``name`` from ``folder`` with its declared schema."""
    return scan(spark, table_path(folder, name), schemas.TABLES[name], columns)


@dataclass(frozen=True)
class PanelTables:
    """The tables a panel report reads, as lazy DataFrames.

    Any table may be ``None`` when a report does not need it.
    """

    movements: DataFrame | None = None
    movement_factors: DataFrame | None = None
    monthly_weights: DataFrame | None = None
    continuous_weights: DataFrame | None = None
    panels: DataFrame | None = None
    households: DataFrame | None = None
    axis_purchase: DataFrame | None = None
    axis_household: DataFrame | None = None
    axis_shop: DataFrame | None = None
    axis_article: DataFrame | None = None
    axis_data: DataFrame | None = None
    articles: DataFrame | None = None
    product_groups: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, names: list[str] | None = None) -> "PanelTables":
        """Scan the named tables (all that exist when ``names`` is None) from ``folder``."""
        # each schema check reads a file footer in a small Spark job; run them side by side
        wanted = list(names) if names is not None else list(cls.__dataclass_fields__)

        def one(name: str):
            try:
                return name, read_table(spark, folder, name)
            except AnalysisException:
                if names is not None:
                    raise
                return name, None

        with ThreadPoolExecutor(max_workers=min(8, max(1, len(wanted)))) as pool:
            found = {n: df for n, df in pool.map(one, wanted) if df is not None}
        return cls(**found)

    def replace(self, **changes: DataFrame) -> "PanelTables":
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return PanelTables(**values)
