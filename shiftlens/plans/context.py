"""One report's shared lazy DataFrames, built once per run and reused by every table.

Each property is a lazy DataFrame; nothing is computed until a result is
written or returned, except the stored frames: the member totals (always) and
the campaign map and details (when several results reuse them) are written
once to the checkpoint folder, so the fact scans are never repeated.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import CHANGE_PCT, SEGMENT, TOP_SEGMENTS, Periods
from shiftlens.functions.exprs import join_segments
from shiftlens.operators import breakdown, country, detect, diagnose, edits, market
from shiftlens.sources.sinks import store_once
from shiftlens.sources.tables import Sources
from shiftlens.sources.unify import campaign_daily_unified, coverage_check, region_daily_unified


FACT_TABLES = {"campaign": "fact_core", "media": "fact_core", "creative": "fact_creative", "bundle": "fact_publisher"}


class Report:
    """Inputs and derived frames of one period-over-period report.

    top_n: number of flagged segments broken down; None breaks down every
    flagged segment.
    materialize: store the details, which several results reuse; the campaign map and the member totals are stored in any case.
    kinds: the kinds of members to break down; only their fact tables are read.
    """

    def __init__(self, spark: SparkSession, source_dir: str, periods: Periods = Periods(),
                 top_n: int | None = TOP_SEGMENTS, threshold: float = CHANGE_PCT, materialize: bool = True,
                 carry_impressions: bool = False, kinds: tuple[str, ...] = breakdown.KINDS):
        self.kinds = kinds
        self.materialize = materialize
        self.carry_impressions = carry_impressions
        self.spark = spark
        self.source_dir = source_dir
        self.periods = periods
        self.top_n = top_n
        self.threshold = threshold
        self.src = Sources(spark, source_dir)

    @cached_property
    def region_unified(self) -> DataFrame:
        return region_daily_unified(self.src.android_region_daily, self.src.ios_region_daily, self.periods)

    @cached_property
    def campaign_unified(self) -> DataFrame:
        return campaign_daily_unified(self.src.android_campaign_daily, self.src.ios_campaign_daily, self.periods)

    @cached_property
    def coverage(self) -> DataFrame:
        return coverage_check(self.src.android_region_daily, self.src.ios_region_daily, self.periods.curr_end)

    @cached_property
    def totals(self) -> DataFrame:
        return detect.segment_period_totals(self.region_unified)

    @cached_property
    def flags_raw(self) -> DataFrame:
        """Flagged segments, unrounded."""
        return detect.flag_segments(detect.eligible_segments(self.totals), self.threshold)

    @cached_property
    def flags(self) -> DataFrame:
        """The rounded flags table (unordered; jobs that return it sort it)."""
        return detect.round_flags(self.flags_raw)

    @cached_property
    def top(self) -> DataFrame:
        """Segments that get breakdowns: the top n by current spend, or all flagged ones."""
        if self.top_n is None:
            return self.flags_raw.select("segment_key", "region", "os", "app_id", "curr_spend", "cpi_chg_pct")
        return detect.top_segments(self.flags_raw, self.top_n)

    def _stored(self, df: DataFrame, always: bool = False) -> DataFrame:
        """Write a frame that several results reuse as a Parquet table in the session's shared
        checkpoint folder and read it back: consumers plan against the stored rows (with file
        statistics), the fact scans behind it run once, and a lost executor recomputes from the
        stored copy instead of from the sources."""
        if not (self.materialize or always):
            return df
        return store_once(df)

    @cached_property
    def campaign_map(self) -> DataFrame:
        return self._stored(breakdown.campaign_map(self.top, self.campaign_unified), always=True)

    def facts_for(self, *kinds: str) -> dict[str, DataFrame]:
        """The fact table of each kind; kinds of the same table share one DataFrame, so it is scanned once."""
        names = {k: FACT_TABLES[breakdown.check_kind(k)] for k in kinds}
        tables = {name: getattr(self.src, name) for name in set(names.values())}
        return {k: tables[name] for k, name in names.items()}

    def member_totals_for(self, *kinds: str) -> DataFrame:
        """Stored per-segment member period sums of the given kinds (the only fact scans)."""
        totals = breakdown.member_period_totals(self.facts_for(*kinds), self.campaign_map, self.periods)
        # Always stored: the member rows and their per-segment totals both read it, and
        # without the stored copy each would rescan the fact tables.
        return self._stored(totals, always=True)

    @cached_property
    def member_totals(self) -> DataFrame:
        return self.member_totals_for(*self.kinds)

    @cached_property
    def all_members(self) -> DataFrame:
        return breakdown.member_metrics(self.member_totals)

    @cached_property
    def details(self) -> DataFrame:
        """The details table (all four kinds), rounded, unordered."""
        return self._stored(breakdown.breakdown_details(self.all_members))

    def kind_breakdown(self, kind: str) -> DataFrame:
        """One kind's breakdown rows, scanning only that kind's fact table."""
        metrics = breakdown.member_metrics(self.member_totals_for(kind))
        return breakdown.breakdown_details(metrics).select(*breakdown.DETAIL_COLUMNS)

    def kind_details(self, kind: str) -> DataFrame:
        return self.details.filter(F.col("detail_type") == breakdown.check_kind(kind))

    @cached_property
    def events(self) -> DataFrame:
        """Campaign rows regrouped by event; with carry_impressions, events get real CPM and IPM."""
        rows = self.kind_details("campaign")
        if self.carry_impressions:
            rows = breakdown.with_impressions(rows, self.all_members)
        return breakdown.event_rollup(rows, self.carry_impressions)

    # ------------------------------------------------------------ attribution

    @cached_property
    def modes(self) -> DataFrame:
        return diagnose.attribution_mode(self.flags)

    @cached_property
    def scored(self) -> DataFrame:
        """Breakdown and event rows with mode and driver score."""
        return diagnose.driver_scores(diagnose.driver_rows(self.details, self.events), self.modes)

    @cached_property
    def best(self) -> DataFrame:
        return diagnose.best_drivers(self.scored)

    @cached_property
    def reasons_frame(self) -> DataFrame:
        """One row per flag with its best drivers, reasons and scale signal."""
        return diagnose.main_reasons_frame(self.flags, diagnose.drivers_wide(self.best))

    @cached_property
    def exits(self) -> DataFrame:
        return diagnose.suspected_exits(self.details, self.flags)

    @cached_property
    def ops(self) -> DataFrame:
        return diagnose.operation_evidence(self.exits)

    @cached_property
    def items(self) -> DataFrame:
        """Reasons frame plus the ordered evidence items of each flag."""
        return diagnose.evidence_items(self.reasons_frame, self.ops, diagnose.event_counts(self.events))

    @cached_property
    def diagnosis(self) -> DataFrame:
        return diagnose.segment_diagnosis(self.items)

    # ------------------------------------------------------------ market and edits

    @cached_property
    def market_metrics(self) -> DataFrame:
        return market.market_period_metrics(self.src.market_daily, self.periods)

    @cached_property
    def comparison(self) -> DataFrame:
        return market.market_comparison(self.flags, self.market_metrics)

    @cached_property
    def competition(self) -> DataFrame:
        return market.competition_signal(self.details, self.all_members, self.comparison)

    @cached_property
    def matches(self) -> DataFrame:
        names = edits.edited_names(self.ops, self.details, self.src.fact_creative, self.campaign_map, self.periods)
        return edits.edit_matches(self.ops, names, self.src.edit_log, self.periods)

    @cached_property
    def grades(self) -> DataFrame:
        return edits.evidence_grades(self.ops, self.matches, self.flags)

    @cached_property
    def advice_frame(self) -> DataFrame:
        """Reasons frame with the market gap and the competition signal, for actions and sentences."""
        comp = self.comparison.select(*SEGMENT, "market_cpi_chg_pct", "market_cpm_chg_pct", "gap_pp", "near_market")
        competition = self.competition.select(*SEGMENT, "competition")
        return join_segments(join_segments(self.reasons_frame, comp), competition)

    @cached_property
    def country_figures(self) -> DataFrame:
        """The figures of every flagged country, over all of its flagged segments."""
        cmap = self.campaign_map if self.top_n is None else self._stored(breakdown.campaign_map(self.flags_raw, self.campaign_unified), always=True)
        return country.country_figures(self.flags_raw, cmap, self.src.fact_core, self.src.market_daily, self.periods)

    def share(self, *names: str) -> "Report":
        """Store the named derived frames now, for a result that reads each of them several times."""
        for name in names:
            self.__dict__[name] = self._stored(getattr(self, name), always=True)
        return self

    def use(self, **frames: DataFrame) -> "Report":
        """Replace derived frames (e.g. flags, details) with tables already written and read back,
        so later results build on stored data instead of recomputing the whole lineage."""
        allowed = {"flags", "flags_raw", "details", "top", "campaign_map", "all_members", "events"}
        for name, df in frames.items():
            if name not in allowed:
                raise KeyError(name)
            self.__dict__[name] = df
        return self
