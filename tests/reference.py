"""Pairs of (report job, reference SQL) found beside each other in the job modules."""

import duckdb

from panelkpi.jobs import households, lines

TABLES = ["movements", "movement_factors", "monthly_weights", "continuous_weights", "households", "axis_purchase",
          "axis_household", "axis_shop", "axis_article", "articles", "product_groups", "panels", "axis_data"]

RENAMED: dict[str, str] = {}


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
