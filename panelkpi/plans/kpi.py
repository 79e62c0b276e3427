"""The KPI engine: one lazy plan from raw purchase lines to report cells, for any number of periods.

Stages (each a lazily built DataFrame on :class:`KpiPlan`):

1. ``lines``   current purchase lines over the covering date range, with the panel's
               compensation factor ``c`` and the purchase / article axes.  Partitioned by the
               line key, so the factor and axis joins add no exchange for the line side.
2. ``trips``   one row per cell and trip (household, day, shop).  Lines move once, to ``hhkey``
               partitions, meet the household's monthly weight ``f`` there and are summed per
               trip in place; every later household-keyed step reuses that partitioning.
3. ``hh``      per period and weighted household: period bounds, wave weight ``w``, stratum,
               last month, continuous weight and household groups; partitioned by ``hhkey``
               like the trips and persisted once.
4. ``buyers``  per period, cell and buying household: trip counts and weighted sums.  Monthly sums
               of trips meet ``hh`` on ``hhkey`` with "date within the period" as the range condition,
               so overlapping periods share stages 1-2 and "many periods" is just a longer key.
5. ``strata``  per period, cell and stratum, with the population and the NBD correction; one
               aggregation also yields the household-group rows.
6. ``cells``   summed over strata, with household groups allocated by share of wave buyers.

Formulas, with ``P = projectc / scale``:

* value, volume_gl, volume_pack = ``P * sum(x * c * f)``; volume_su adds the unit factor / 1000
* trips_raw = trips; trips_wave = ``P * sum(w)`` over trips;
  trips (monthly-weighted) = ``P * sum(mean f * mean c)`` over trips
* buyers_raw = buying households; buyers_wave = ``P * sum(w)`` over them;
  buyers = NBD-corrected buyers summed over strata
* population = ``P * sum(w)`` over all weighted households
* repeat_rate = ``100 * sum(u | trips >= 2) / sum(u)`` over buyers, ``u`` the continuous weight
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.functions import nbd
from panelkpi.functions.periods import PERIOD_KEY, Period, bounds, periods_column
from panelkpi.functions.ratios import derived_kpis
from panelkpi.operators import axes, households, lines as lines_ops, weights as weights_ops
from panelkpi.operators.labels import visible_positions
from panelkpi.plans.base import base_lines
from panelkpi.sources.tables import PanelTables

HH_AXIS = axes.suffixed("_hh")

# Measures an absent position reports as zero; ratios and the repeat rate stay null.
ZERO_FILLED = ["value", "volume_gl", "volume_pack", "volume_su", "trips_raw", "trips_wave", "trips",
               "buyers_raw", "buyers_wave", "buyers", "population"]

BASE_MEASURES = [
    "value", "volume_gl", "volume_pack", "volume_su", "trips_raw", "trips_wave", "trips",
    "buyers_raw", "buyers_wave", "buyers", "population", "repeat_rate",
]


@dataclass(frozen=True, eq=False)
class KpiSpec:
    """What a KPI report is broken down by and which options it uses.

    * ``purchase_axis`` / ``positions``: purchase-axis id and the positions to keep (all if None).
    * ``article_axis``: article-axis id in ``tables.axis_article``.
    * ``shop_axis``: shop-axis id in ``tables.axis_shop``, or several, each totalled by itself in the
      same pass; with ``shop_total`` the whole market is one more position, with null shop columns.
    * ``household_axis``: household-axis id in ``tables.axis_household``; households are placed
      at their snapshot (``snapshot_grain`` "month": last weighted month, "year": 1 January of it).
    * ``filter_members``: published filter rows ``(hhkey, dt_year)``.  ``filter_mode`` "flag"
      keeps the whole panel for the model and reports the filter as a group (or, with a household
      axis, restricts the axis to members: its null group then holds all non-members beside the
      members without a position); "restrict" drops non-members first and refits.
    * ``su_volume_factor`` / ``su_pack_factor``: article columns for standard units
      (``volume_su``); ``standard_units`` turns the measure on.
    * ``repeat_rate``: add the continuous-sample repeat rate.
    * ``unflagged_only``: drop lines with an audit flag.
    * ``article_scope``: article versions ``(article, reporting_from, to_date)`` in scope.
    * ``cell_labels``: a purchase-axis cell is ``(id_axis, position_number, autolabel)``; with
      False it is the position alone and a line counts once per position whatever its labels.
    * ``household_buckets``: above 1, each household's trips are spread over that many buckets
      (by day and shop) for the household-keyed joins, with the household tables replicated per
      bucket and the buyer totals summed in two steps.  Use it when one household key may hold
      a large share of all lines (for example a catch-all key for unidentified buyers).
    * ``show_empty_positions``: list every visible position of the report's axes in the registry
      (``tables.axis_data``), with zero measures where no purchase fell.
    """

    panel: int = 1
    scale: float = 1000.0
    purchase_axis: int | None = None
    positions: tuple[int, ...] | None = None
    article_axis: int | None = None
    shop_axis: int | tuple[int, ...] | None = None
    shop_total: bool = False
    household_axis: int | None = None
    snapshot_grain: str = "month"
    filter_members: DataFrame | None = None
    filter_mode: str = "flag"
    standard_units: bool = False
    su_volume_factor: str | None = None
    su_pack_factor: str | None = None
    repeat_rate: bool = False
    unflagged_only: bool = False
    article_scope: DataFrame | None = None
    cell_labels: bool = True
    household_buckets: int = 1
    show_empty_positions: bool = False


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], prefix: str, how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null (the unclassified household group is a null key);
    ``right`` carries the keys renamed with ``prefix``, which are dropped afterwards."""
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = c if cond is None else cond & c
    return left.join(right, cond, how).drop(*[f"{prefix}{k}" for k in keys])


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


class KpiPlan:
    """Lazily built stages of one KPI report over ``periods``; see the module docstring.

    Use it as a context manager when writing a report, so the persisted household and strata
    tables are dropped afterwards::

        with KpiPlan(spark, tables, periods, spec) as plan:
            plan.report().write.parquet(path)
    """

    def __init__(self, spark: SparkSession, tables: PanelTables, periods: list[Period], spec: KpiSpec,
                 base: DataFrame | None = None):
        """``base`` is a stored table of weighted lines (:mod:`panelkpi.plans.base`) covering the periods;
        with it neither purchase lines nor their factors are read again."""
        self.spark = spark
        self.base = base
        self.t = tables
        self.periods = sorted(set(periods))
        self.spec = spec
        self.lo, self.hi = bounds(self.periods)

    # -- cells ---------------------------------------------------------------------------------
    @property
    def line_cells(self) -> list[str]:
        out = []
        if self.spec.purchase_axis is not None:
            out += axes.AXIS_COLS if self.spec.cell_labels else axes.AXIS_COLS[:2]
        if self.spec.article_axis is not None:
            out += axes.suffixed("_art")
        return out

    @property
    def cell_cols(self) -> list[str]:
        out = list(self.line_cells)
        if self.spec.shop_axis is not None:
            out += axes.suffixed("_shop")
        return out

    @property
    def group_cols(self) -> list[str]:
        if self.spec.household_axis is not None:
            return list(HH_AXIS)
        if self.spec.filter_members is not None and self.spec.filter_mode == "flag":
            return ["flth"]
        return []

    # -- stage 1: lines ------------------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        """Current lines over the covering range (latest load per line key)."""
        cols = ["id_rec", "movedate", "hhkey", "article", "id_shop", "valuetot", "volumeto", "number", "loaded_at"]
        if self.spec.unflagged_only:
            cols.append("recordau")
        # only the columns the report uses travel through the sort of the latest-load aggregation
        return lines_ops.current_lines(self.t.movements.select(*cols), self.lo, self.hi)

    @cached_property
    def lines(self) -> DataFrame:
        s = self.spec
        if self.base is not None:
            df = base_lines(lines_ops.period_slice(self.base, self.lo, self.hi))
        else:
            df = self.current
            if s.unflagged_only:
                df = lines_ops.unflagged_records(df)
            df = df.select("movedate", "id_rec", "hhkey", "article", "id_shop", "valuetot", "volumeto", "number")
            factors = lines_ops.period_slice(self.t.movement_factors, self.lo, self.hi)
            df = lines_ops.panel_factors(df, factors, s.panel).withColumnRenamed("rwcompen", "c")
        if s.article_scope is not None:
            scope = s.article_scope.select(
                F.col("article").alias("_sa"), F.col("reporting_from").alias("_sf"), F.col("to_date").alias("_st"))
            df = df.join(scope, (F.col("article") == scope["_sa"]) & (F.col("movedate") >= scope["_sf"])
                         & (F.col("movedate") <= scope["_st"]), "left_semi")
        if s.standard_units and self.base is None:
            df = self._with_su_factor(df)
        if s.purchase_axis is not None:
            axis = lines_ops.period_slice(self.t.axis_purchase, self.lo, self.hi)
            df = axes.purchase_axis(df, axis, s.purchase_axis, list(s.positions) if s.positions else None,
                                    with_label=s.cell_labels)
        if s.article_axis is not None:
            df = axes.article_axis(df, self.t.axis_article, s.article_axis)
        return df

    def _with_su_factor(self, df: DataFrame) -> DataFrame:
        """Sum of the unit factors of the article versions valid on the date, per line (null if none).

        With no factor chosen the factor is the constant 1 and no article is looked up.  Overlaps are
        resolved among the articles, so a line meets at most one row and is never regrouped.
        """
        s = self.spec
        if s.su_volume_factor is None and s.su_pack_factor is None:
            return df.withColumn("su", F.lit(1.0))
        versions = axes.validity_overlap(self.t.articles, self.lo, self.hi)
        factors = axes.summed_unit_factors(versions, s.su_volume_factor, s.su_pack_factor)
        found = axes.article_versions(df, factors, ["su_factor_vol"], "left")
        return found.drop("reporting_from").withColumnRenamed("su_factor_vol", "su")

    # -- stage 2: trips ------------------------------------------------------------------------
    @cached_property
    def weights(self) -> DataFrame:
        """Distinct monthly weights of the panel that can touch the covering range."""
        w = weights_ops.panel_weights(self.t.monthly_weights, self.spec.panel)
        return w.where((F.col("dt_end") >= F.lit(self.lo)) & (F.col("dt_start") < F.lit(self.hi)))

    @property
    def buckets(self) -> int:
        return max(1, int(self.spec.household_buckets))

    def _bucket(self):
        """A trip's bucket: a hash of its day and shop, so one household's trips spread out."""
        return F.pmod(F.xxhash64("movedate", "id_shop"), F.lit(self.buckets)).cast("int")

    def _weighted(self, df: DataFrame) -> DataFrame:
        """Lines with the monthly weight ``fullmasw`` valid on their date; others leave the panel."""
        w, keys = weights_ops.weights_of_household(self.weights), ["hhkey"]
        if self.buckets > 1:
            w = w.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(self.buckets - 1))))
            keys = ["hhkey", "_bucket"]
        found = F.try_element_at("_weights", F.trunc("movedate", "month"))
        met = df.join(w, keys).withColumn("_w", F.explode(found)).drop("_weights")
        return met.where("movedate between _w.dt_start and _w.dt_end") \
            .withColumn("fullmasw", F.col("_w.continuo")).drop("_w")

    @cached_property
    def trips(self) -> DataFrame:
        """One row per cell and trip with its monthly-weighted sums; hash-partitioned by ``hhkey``.

        Lines move once, to ``hhkey`` partitions, where each meets the one row that maps its household's
        months to weights.  The trip totals, the period and
        household join and the buyer aggregation then reuse that partitioning.  The exchange is
        left to the planner, so AQE's skew-join handling can split a hot household's partition;
        ``household_buckets`` spreads such a household explicitly.
        """
        has_su = self.spec.standard_units
        pre = self.lines
        if self.spec.shop_axis is not None:
            pre = axes.shop_axis(pre, self.t.axis_shop, self.spec.shop_axis, self.spec.shop_total)
        cells = self.cell_cols
        if self.buckets > 1:
            pre = pre.withColumn("_bucket", self._bucket())
            cells = cells + ["_bucket"]
        joined = pre if self.base is not None else self._weighted(pre)
        c, f = F.col("c"), F.col("fullmasw")
        outs = [
            F.sum(F.col("valuetot") * c * f).alias("value"),
            F.sum(F.col("volumeto") * c * f).alias("volume_gl"),
            F.sum(F.col("number") * c * f).alias("volume_pack"),
            F.avg(f).alias("_fbar"),
            F.avg(c).alias("_cbar"),
        ]
        if has_su:
            outs.append((F.sum(F.col("volumeto") * c * f * F.col("su")) / F.lit(1000.0)).alias("volume_su"))
        trips = joined.groupBy(*cells, *lines_ops.TRIP_KEY).agg(*outs)
        return trips.withColumn("fullmass", F.col("_fbar") * F.coalesce(F.col("_cbar"), F.lit(0.0))).drop(
            "_fbar", "_cbar")

    # -- stage 3: households -------------------------------------------------------------------
    @cached_property
    def hh_base(self) -> DataFrame:
        """Every weighted household per period, before any filter (partitioned by ``hhkey``)."""
        return weights_ops.household_periods(self.spark, self.weights, self.periods)

    @cached_property
    def members(self) -> DataFrame | None:
        if self.spec.filter_members is None:
            return None
        return households.filter_members(self.hh_base, self.spec.filter_members, self.spec.snapshot_grain)

    def _groups(self, hh: DataFrame) -> DataFrame | None:
        """Per period and household, the array of its groups (a null group for the unclassified).

        The array holds at most the positions of one household axis, so it is bounded by a
        dimension table, not by the data.
        """
        s = self.spec
        group = F.struct(*[F.col(c) for c in self.group_cols])
        null_group = F.array(F.struct(*[F.lit(None).cast(t).alias(c) for c, t in
                                        zip(self.group_cols, self._group_types)]))
        if s.household_axis is not None:
            snap = "last_month" if s.snapshot_grain == "month" else "_snap"
            source = hh.select(*PERIOD_KEY, "hhkey", "last_month")
            if s.filter_members is not None and s.filter_mode == "flag":
                source = self.members.select(*PERIOD_KEY, "hhkey", "last_month")
            if snap == "_snap":
                source = source.withColumn("_snap", F.trunc("last_month", "year"))
            axis = lines_ops.period_slice(self.t.axis_household, dt.date(self.lo.year, 1, 1), self.hi, "dt_record")
            placed = axes.household_positions(source, axis, s.household_axis, snap).where(
                F.col("id_axis_hh").isNotNull())
            grouped = placed.groupBy(*PERIOD_KEY, "hhkey").agg(F.collect_set(group).alias("_groups"))
        elif s.filter_members is not None and s.filter_mode == "flag":
            grouped = self.members.select(*PERIOD_KEY, "hhkey", F.array(F.struct(F.lit(True).alias("flth"))).alias(
                "_groups"))
            null_group = F.array(F.struct(F.lit(False).alias("flth")))
        else:
            return None
        return grouped, null_group

    @property
    def _group_types(self) -> list[str]:
        return ["int", "int", "string"] if self.spec.household_axis is not None else ["boolean"]

    @cached_property
    def hh(self) -> DataFrame:
        """The households the model sees, one row per period and household, with everything the
        buyer and population steps need: ``start``/``end`` of the period, wave weight, stratum,
        last month, continuous weight ``u`` (repeat rate) and ``groups`` (household groups).

        Household-level joins happen here, once; the table is then hash-partitioned by ``hhkey``
        like the trips, persisted (memory and disk, one row per household and period, small next
        to the lines) and read by every later branch.  :meth:`release` drops it.
        """
        s = self.spec
        hh = self.hh_base
        if s.filter_members is not None and s.filter_mode == "restrict":
            hh = self.members
        if s.repeat_rate:
            cw = weights_ops.continuous_weights_for_periods(
                self.spark, self.t.continuous_weights, self.t.monthly_weights, s.panel, self.periods)
            hh = hh.join(cw, PERIOD_KEY + ["hhkey"], "left").withColumn(
                "u", F.coalesce(F.col("continuo_cs"), F.lit(0.0))).drop("continuo_cs")
        groups = self._groups(hh)
        if groups is not None:
            grouped, null_group = groups
            hh = hh.join(grouped, PERIOD_KEY + ["hhkey"], "left").withColumn(
                "groups", F.coalesce(F.col("_groups"), null_group)).drop("_groups")
        return hh.repartition("hhkey").persist(StorageLevel.MEMORY_AND_DISK)

    # -- stage 4: buyers -----------------------------------------------------------------------
    def _monthly(self, measures: list[str]) -> DataFrame:
        """Trips counted and summed per cell, household and month, dated the first of the month.

        Periods are whole months, so each period adds up months: overlapping periods copy these sums,
        not the trips.  A single period takes the trips as they are.
        """
        if len(self.periods) == 1:
            return self.trips.withColumn("trips_raw", F.lit(1).cast("bigint"))
        cells = self.cell_cols + (["_bucket"] if self.buckets > 1 else [])
        months = self.trips.withColumn("movedate", F.trunc("movedate", "month"))
        return months.groupBy(*cells, "hhkey", "movedate").agg(
            F.count(F.lit(1)).alias("trips_raw"), *[F.sum(m).alias(m) for m in ["fullmass", *measures]])

    @cached_property
    def buyers(self) -> DataFrame:
        """Per period, cell and buying household: trips and weighted sums, plus the household's
        wave weight, stratum, continuous weight and groups.

        Monthly sums of trips meet the household table on ``hhkey`` with "month within the period" as a
        range condition: one join both assigns periods (overlapping periods give a month one row
        each) and keeps only households weighted in them.  Both sides are already partitioned by
        ``hhkey``, so neither this join nor the aggregation shuffles.
        """
        cells = self.cell_cols
        extra = (["u"] if self.spec.repeat_rate else []) + (["groups"] if self.group_cols else [])
        hh = self.hh.select(
            F.col("hhkey").alias("_hk"), *PERIOD_KEY, F.col("start").alias("_start"), F.col("end").alias("_end"),
            "weight_wave", "stratum", *extra)
        d = F.col("movedate")
        cond = (F.col("hhkey") == hh["_hk"]) & (d >= hh["_start"]) & (d < hh["_end"])
        measures = ["value", "volume_gl", "volume_pack"] + (["volume_su"] if self.spec.standard_units else [])
        keys = [*PERIOD_KEY, *cells, "hhkey", "weight_wave", "stratum", *extra]
        if self.buckets > 1:
            hh = hh.withColumn("_hbucket", F.explode(F.sequence(F.lit(0), F.lit(self.buckets - 1)))).repartition(
                "_hk", "_hbucket")
            cond = cond & (F.col("_bucket") == hh["_hbucket"])
            partial = self._monthly(measures).join(hh, cond).groupBy(*keys, "_bucket").agg(
                *[F.sum(m).alias(m) for m in ["trips_raw", "fullmass", *measures]])
            return partial.groupBy(*keys).agg(
                F.sum("trips_raw").alias("trips_raw"), F.sum("fullmass").alias("fullmass"),
                *[F.sum(m).alias(m) for m in measures])
        sums = [F.sum(m).alias(m) for m in ["trips_raw", "fullmass", *measures]]
        tp = self._monthly(measures).join(hh, cond)
        # the household attributes depend on (period, hhkey) only; as keys they ride along for free
        return tp.groupBy(*keys).agg(*sums)

    def _explode_groups(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_g", F.explode("groups")).select("*", "_g.*").drop("_g", "groups")

    # -- stage 5: strata -----------------------------------------------------------------------
    def _strata_sums(self, buyers: DataFrame, keys: list[str]) -> DataFrame:
        w = F.col("weight_wave")
        aggs = [
            F.count(F.lit(1)).alias("buyers_raw"),
            F.sum(w).alias("_bw"),
            F.sum("trips_raw").alias("trips_raw"),
            F.sum(w * F.col("trips_raw")).alias("_tw"),
            _sum0(F.col("fullmass")).alias("_tf"),
        ]
        for m in ["value", "volume_gl", "volume_pack"] + (["volume_su"] if self.spec.standard_units else []):
            aggs.append(_sum0(F.col(m)).alias(f"_{m}"))
        if self.spec.repeat_rate:
            aggs += [F.sum("u").alias("_u"), F.sum(F.when(F.col("trips_raw") >= 2, F.col("u")).otherwise(0.0)).alias("_u2")]
        return buyers.groupBy(*keys).agg(*aggs)

    def _project(self, df: DataFrame) -> DataFrame:
        P = F.col("_P")
        cols = {
            "buyers_wave": P * F.col("_bw"),
            "trips_wave": P * F.col("_tw"),
            "trips_fullmass": P * F.col("_tf"),
        }
        for m in ["value", "volume_gl", "volume_pack"] + (["volume_su"] if self.spec.standard_units else []):
            cols[m] = P * F.col(f"_{m}")
        return df.withColumns(cols)

    @cached_property
    def population_strata(self) -> DataFrame:
        """Population per period and stratum (all weighted households the model sees)."""
        pop = weights_ops.population(self.hh)
        pop = self._with_p(pop)
        return pop.withColumn("population", F.col("_P") * F.col("_wsum")).drop("_wsum", "_P")

    @cached_property
    def strata_sums(self) -> DataFrame:
        """Projected sums per period, cell, stratum and (with groups) household group.

        With household groups every buyer row is also counted once in a "total" row (``_total``
        true, null group), so one aggregation over the buyers yields both the stratum totals the
        model is fitted on and the group rows that share them out.  That small result is
        persisted: both branches read it instead of re-running the pass over the lines.
        """
        keys = PERIOD_KEY + self.cell_cols + ["stratum"]
        buyers = self.buyers
        if self.group_cols:
            total = F.struct(*[F.lit(None).cast(t).alias(c) for c, t in zip(self.group_cols, self._group_types)],
                             F.lit(True).alias("_total"))
            tagged = F.transform("groups", lambda g: F.struct(*[g[c].alias(c) for c in self.group_cols],
                                                               F.lit(False).alias("_total")))
            buyers = buyers.withColumn("_g", F.explode(F.concat(F.array(total), tagged))).select(
                "*", "_g.*").drop("_g", "groups")
            keys = keys + self.group_cols + ["_total"]
        st = self._strata_sums(buyers, keys)
        st = self._project(self._with_p(st))
        return st.persist(StorageLevel.MEMORY_AND_DISK) if self.group_cols else st

    @cached_property
    def strata(self) -> DataFrame:
        """Per period, cell and stratum: base measures, population and the corrected buyers."""
        st = self.strata_sums
        if self.group_cols:
            st = st.where(F.col("_total")).drop("_total", *self.group_cols)
        pop = self.population_strata.select(*PERIOD_KEY, "stratum", "population")
        st = st.join(pop, PERIOD_KEY + ["stratum"], "left")
        return nbd.with_correction(st)

    # -- stage 6: cells ------------------------------------------------------------------------
    def _cells_from_strata(self, st: DataFrame, keys: list[str], buyers_col: str) -> DataFrame:
        aggs = [
            F.sum("buyers_raw").alias("buyers_raw"),
            F.sum("buyers_wave").alias("buyers_wave"),
            F.sum(buyers_col).alias("buyers"),
            F.sum("trips_raw").alias("trips_raw"),
            F.sum("trips_wave").alias("trips_wave"),
            F.sum("trips_fullmass").alias("trips"),
        ]
        for m in ["value", "volume_gl", "volume_pack"] + (["volume_su"] if self.spec.standard_units else []):
            aggs.append(F.sum(m).alias(m))
        if self.spec.repeat_rate:
            aggs += [F.sum("_u").alias("_u"), F.sum("_u2").alias("_u2")]
        out = st.groupBy(*keys).agg(*aggs)
        if self.spec.repeat_rate:
            out = out.withColumn("repeat_rate", F.when(F.col("_u") != 0, F.lit(100.0) * F.col("_u2") / F.col("_u"))
                                 ).drop("_u", "_u2")
        return out

    @cached_property
    def group_strata(self) -> DataFrame:
        """Per period, cell, household group and stratum: the group's share of corrected buyers."""
        gs = self.strata_sums.where(~F.col("_total")).drop("_total")
        keys_t = PERIOD_KEY + self.cell_cols + ["stratum"]
        tot = self.strata.select(*[F.col(k).alias(f"_t_{k}") for k in keys_t],
                                 F.col("buyers_wave").alias("_bw_total"), F.col("buyers_rp").alias("_rp_total"))
        j = null_safe_join(gs, tot, keys_t, "_t_")
        share = F.when(F.col("_bw_total") != 0, F.col("_rp_total") * F.col("buyers_wave") / F.col("_bw_total"))
        return j.withColumn("buyers_alloc", F.coalesce(share, F.lit(0.0)))

    def group_measures(self) -> DataFrame:
        """Per period, cell and household group: uncorrected measures (no buyer model)."""
        keys = PERIOD_KEY + self.cell_cols + self.group_cols
        sums = self._with_p(self._strata_sums(self._explode_groups(self.buyers), keys))
        return self._project(sums).drop("_P")

    @cached_property
    def group_population(self) -> DataFrame:
        groups = self.group_cols
        pop = self._explode_groups(self.hh.select(*PERIOD_KEY, "weight_wave", "groups")).groupBy(
            *PERIOD_KEY, *groups).agg(F.sum("weight_wave").alias("_wsum"))
        pop = self._with_p(pop)
        return pop.withColumn("population", F.col("_P") * F.col("_wsum")).drop("_wsum", "_P")

    @cached_property
    def totals(self) -> DataFrame:
        """One row per period and cell over all household groups: base measures."""
        out = self._cells_from_strata(self.strata, PERIOD_KEY + self.cell_cols, "buyers_rp")
        pop = self.population_strata.groupBy(*PERIOD_KEY).agg(F.sum("population").alias("population"))
        return out.join(pop, PERIOD_KEY, "left")

    @cached_property
    def cells(self) -> DataFrame:
        """One row per period and cell (and household group): base measures."""
        keys = PERIOD_KEY + self.cell_cols
        if not self.group_cols:
            out = self.totals
        else:
            groups = self.group_cols
            out = self._cells_from_strata(self.group_strata, keys + groups, "buyers_alloc")
            pop = self.group_population.select(*[F.col(k).alias(f"_g_{k}") for k in PERIOD_KEY + groups],
                                               "population")
            out = null_safe_join(out, pop, PERIOD_KEY + groups, "_g_")
        if self.spec.show_empty_positions and (self.cell_cols or self.spec.household_axis is not None):
            out = self._with_empty_positions(out)
        return out

    def _with_empty_positions(self, cells: DataFrame) -> DataFrame:
        """Add one row per period and visible position, of any axis of the report, that no purchase
        reached: zero measures and null keys on the other axes (no cross product of axes).

        Household positions keep their population.  Visible positions come from the registry;
        periods are parameters, exploded onto them.
        """
        s = self.spec
        used_axes = {sfx: i for sfx, i in (("", s.purchase_axis), ("_art", s.article_axis), ("_shop", s.shop_axis),
                                           ("_hh", s.household_axis)) if i is not None}
        key = PERIOD_KEY + ["_axis", "position_number"]
        shown = None
        for sfx, id_axis in used_axes.items():
            part = visible_positions(self.t.axis_data, id_axis)
            if sfx == "" and s.positions:
                part = part.where(F.col("position_number").isin(list(s.positions)))
            part = part.select(F.lit(sfx).alias("_axis"), "id_axis", "position_number").distinct()
            shown = part if shown is None else shown.unionByName(part)
        shown = shown.withColumn("_p", F.explode(periods_column(self.periods))).select(
            "_p.month_end", "_p.duration", "_axis", "id_axis", "position_number")
        reached = F.array(*[F.struct(F.lit(sfx).alias("_axis"), F.col(f"position_number{sfx}").alias("position_number"))
                            for sfx in used_axes])
        absent = shown.join(cells.select(*PERIOD_KEY, F.inline(reached)).distinct(), key, "left_anti")
        places = [F.when(F.col("_axis") == sfx, F.col(c)).alias(f"{c}{sfx}")
                  for sfx in used_axes for c in ("id_axis", "position_number")]
        zero = [F.lit(0).cast(cells.schema[c].dataType).alias(c) for c in cells.columns if c in ZERO_FILLED]
        filler = absent.select(*PERIOD_KEY, *places, *zero)
        if s.household_axis is not None:
            pop = self.group_population.groupBy(*PERIOD_KEY, "position_number_hh").agg(F.sum("population").alias("_pop"))
            filler = filler.join(pop, PERIOD_KEY + ["position_number_hh"], "left").withColumn(
                "population", F.coalesce("_pop", "population")).drop("_pop")
        return cells.unionByName(filler, allowMissingColumns=True)

    @cached_property
    def projection(self) -> float:
        """``P = projectc / scale`` of the panel (one dimension-table row read on the driver)."""
        return weights_ops.projection_factor(self.t.panels, self.spec.panel, self.spec.scale)

    def _with_p(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_P", F.lit(self.projection))

    def __enter__(self) -> "KpiPlan":
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    def release(self) -> None:
        """Drop the persisted household table once the report has been written."""
        for name in ("hh", "strata_sums"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    def report(self) -> DataFrame:
        """Cells with derived KPIs."""
        return derived_kpis(self.cells)
