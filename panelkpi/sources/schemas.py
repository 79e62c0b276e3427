"""Declared schemas of the panel tables.

Reports never infer schemas: every table is read with the types below, and a scan checks the
file's own schema against them before any row is read.
"""

from __future__ import annotations

from pyspark.sql import types as T

AXIS_FIELDS = [
    T.StructField("id_axis", T.IntegerType()),
    T.StructField("position_number", T.IntegerType()),
    T.StructField("autolabel", T.StringType()),
]

MOVEMENTS = T.StructType([
    T.StructField("id_rec", T.LongType()),
    T.StructField("movedate", T.DateType()),
    T.StructField("hhkey", T.LongType()),
    T.StructField("article", T.LongType()),
    T.StructField("id_shop", T.LongType()),
    T.StructField("valuetot", T.DoubleType()),
    T.StructField("volumeto", T.DoubleType()),
    T.StructField("number", T.DoubleType()),
    T.StructField("recordau", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MOVEMENT_FACTORS = T.StructType([
    T.StructField("id_panel", T.IntegerType()),
    T.StructField("id_rec", T.LongType()),
    T.StructField("movedate", T.DateType()),
    T.StructField("rwcompen", T.DoubleType()),
    T.StructField("rwbalanc", T.DoubleType()),
])

MONTHLY_WEIGHTS = T.StructType([
    T.StructField("id_panel", T.IntegerType()),
    T.StructField("hhkey", T.LongType()),
    T.StructField("dt_start", T.DateType()),
    T.StructField("dt_end", T.DateType()),
    T.StructField("rwbasis", T.IntegerType()),
    T.StructField("continuo", T.DoubleType()),
])

CONTINUOUS_WEIGHTS = T.StructType([
    T.StructField("id_panel", T.IntegerType()),
    T.StructField("hhkey", T.LongType()),
    T.StructField("dt_start", T.DateType()),
    T.StructField("dt_end", T.DateType()),
    T.StructField("continuo", T.DoubleType()),
])

HOUSEHOLD_ATTRIBUTES = [
    "community_size", "subject", "district", "baby_age", "maternity",
    "age_2", "age_3", "age_4", "age_5", "age_6", "age_7", "age_8", "age_9", "age_10",
    "housewife_age", "income",
]

HOUSEHOLDS = T.StructType(
    [T.StructField("hhkey", T.LongType()), T.StructField("dt_record", T.DateType())]
    + [T.StructField(name, T.StringType()) for name in HOUSEHOLD_ATTRIBUTES]
)

AXIS_PURCHASE = T.StructType(AXIS_FIELDS + [
    T.StructField("id_rec", T.LongType()),
    T.StructField("movedate", T.DateType()),
])

AXIS_HOUSEHOLD = T.StructType(AXIS_FIELDS + [
    T.StructField("hhkey", T.LongType()),
    T.StructField("dt_record", T.DateType()),
])

AXIS_SHOP = T.StructType(AXIS_FIELDS + [T.StructField("id_shop", T.LongType())])

AXIS_ARTICLE = T.StructType(AXIS_FIELDS + [
    T.StructField("article", T.LongType()),
    T.StructField("reporting_from", T.DateType()),
    T.StructField("to_date", T.DateType()),
])

# The five standard-unit factors an article version may carry.
SU_FACTORS = ["pgsufac1", "suinstan", "henkelde", "henkeld0", "dwl_washload_num"]

ARTICLES = T.StructType([
    T.StructField("article", T.LongType()),
    T.StructField("reporting_from", T.DateType()),
    T.StructField("to_date", T.DateType()),
    T.StructField("id_pg", T.IntegerType()),
    T.StructField("imputati", T.IntegerType()),
] + [T.StructField(name, T.DoubleType()) for name in SU_FACTORS] + [
    T.StructField("brand", T.StringType()),
    T.StructField("description", T.StringType()),
])

PRODUCT_GROUPS = T.StructType([
    T.StructField("id_pg", T.IntegerType()),
    T.StructField("product_group", T.StringType()),
])

PANELS = T.StructType([
    T.StructField("id_panel", T.IntegerType()),
    T.StructField("projectc", T.DoubleType()),
    T.StructField("panel_name", T.StringType()),
])

AXIS_DATA = T.StructType([
    T.StructField("id_axis", T.IntegerType()),
    T.StructField("position_number", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("hide_concat", T.StringType()),
    T.StructField("value_group_name", T.StringType()),
])

HOUSEHOLD_FILTER = T.StructType([
    T.StructField("id_flt", T.LongType()),
    T.StructField("hhkey", T.LongType()),
    T.StructField("dt_year", T.DateType()),
])

FILTER_CATALOG = T.StructType([
    T.StructField("id_flth", T.LongType()),
    T.StructField("flt_label", T.StringType()),
    T.StructField("client_schema", T.StringType()),
    T.StructField("flt_name", T.StringType()),
    T.StructField("flt_path", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "movements": MOVEMENTS,
    "movement_factors": MOVEMENT_FACTORS,
    "monthly_weights": MONTHLY_WEIGHTS,
    "continuous_weights": CONTINUOUS_WEIGHTS,
    "households": HOUSEHOLDS,
    "axis_purchase": AXIS_PURCHASE,
    "axis_household": AXIS_HOUSEHOLD,
    "axis_shop": AXIS_SHOP,
    "axis_article": AXIS_ARTICLE,
    "articles": ARTICLES,
    "product_groups": PRODUCT_GROUPS,
    "panels": PANELS,
    "axis_data": AXIS_DATA,
    "household_filter": HOUSEHOLD_FILTER,
    "filter_catalog": FILTER_CATALOG,
}
