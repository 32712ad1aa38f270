"""Named report jobs: each takes (spark, source_dir) and returns a lazy DataFrame.

`source_dir` is a folder holding the input tables as <name>.parquet. Jobs
that must write (unified tables, snapshots, history) write under the session's
shared output folder (see shiftlens.sources.sinks) and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT_CURR_END, DEFAULT_RUN_DATE, SEGMENT, TOP_SEGMENTS, Periods
from shiftlens.functions.exprs import join_segments
from shiftlens.operators import advice, breakdown, cohorts, country, delivery, detect, diagnose, edits, market, report, weekly
from shiftlens.plans.context import Report
from shiftlens.sources.sinks import result_path, stream_checkpoint, write_partitions
from shiftlens.streaming import jobs as streams
from shiftlens.sources.unify import assert_coverage, coverage_check, drop_empty_measures, unify_campaign_sources, unify_region_sources

# ---------------------------------------------------------------- sources


def region_daily_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both OS region sources in one daily table for the compared periods, written and read back."""
    r = Report(spark, source_dir)
    path = result_path(spark, "region_daily_unified", source_dir)
    r.region_unified.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def campaign_daily_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both OS campaign sources in one daily table for the compared periods, written and read back."""
    r = Report(spark, source_dir)
    path = result_path(spark, "campaign_daily_unified", source_dir)
    r.campaign_unified.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def data_coverage_check(spark: SparkSession, source_dir: str, required_end: dt.date = DEFAULT_CURR_END) -> DataFrame:
    """Latest loaded date per region source and whether both reach required_end (the current period end)."""
    src = Report(spark, source_dir).src
    return coverage_check(src.android_region_daily, src.ios_region_daily, required_end)


# ---------------------------------------------------------------- detect


def segment_period_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: period sums, CPI, changes and eligibility, unrounded."""
    return Report(spark, source_dir).totals


def eligible_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments with spend of at least 100 and some new users in both periods."""
    return detect.eligible_segments(Report(spark, source_dir).totals)


def segment_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments whose CPI or new users moved 10% or more, largest current spend first."""
    return Report(spark, source_dir).flags.orderBy(*detect.segment_order())


def top_flagged_segments(spark: SparkSession, source_dir: str, n: int = TOP_SEGMENTS) -> DataFrame:
    """The n (default 100) flagged segments with the largest current spend, ranked."""
    return Report(spark, source_dir, top_n=n).top


def filtered_segments(spark: SparkSession, source_dir: str, os: str | None = None, app_id: str | None = None) -> DataFrame:
    """Flags narrowed by optional OS and app filters (none given: all flags)."""
    return detect.filter_segments(Report(spark, source_dir).flags, os, app_id).orderBy(*detect.segment_order())


def attribution_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flag: 'up', 'down' or 'volume' from the rounded CPI change."""
    return diagnose.attribution_mode(Report(spark, source_dir).flags)


def volume_mechanic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flag: the budget-or-cost explanation of its new-user move."""
    return diagnose.volume_mechanic(Report(spark, source_dir).flags)


def scale_mechanic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flag: how its spend move relates to its CPI move."""
    return diagnose.scale_mechanic(Report(spark, source_dir).flags)


# ---------------------------------------------------------------- breakdowns


def campaign_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top flagged segments mapped to the campaign names that spent in them."""
    return _once(spark, source_dir).campaign_map


def _shared(spark: SparkSession, source_dir: str, **options: Any) -> Report:
    """A report whose steps all read one stored flags table, so the region tables are read once."""
    return Report(spark, source_dir, **options).share("flags_raw")


def _once(spark: SparkSession, source_dir: str) -> Report:
    """A report whose frames feed a single result: only the member totals are stored on the way."""
    return Report(spark, source_dir, materialize=False)


def _single(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return _once(spark, source_dir).kind_breakdown(kind)


def campaign_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 12 campaigns (title and conversion event) per top flagged segment."""
    return _single(spark, source_dir, "campaign")


def media_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 12 exchanges per top flagged segment."""
    return _single(spark, source_dir, "media")


def creative_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 12 creative groups (with format and placement) per top flagged segment."""
    return _single(spark, source_dir, "creative")


def bundle_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 12 publisher app bundles per top flagged segment."""
    return _single(spark, source_dir, "bundle")


def breakdown_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four breakdowns in one details table, ordered by segment, kind and rank."""
    return breakdown.order_details(_once(spark, source_dir).details)


def all_member_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every material member of every kind, without the top-12 cut, unrounded."""
    return _once(spark, source_dir).all_members.select(*breakdown.ALL_MEMBER_COLUMNS)


def event_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top campaign rows regrouped by conversion event per segment."""
    return Report(spark, source_dir, kinds=("campaign",), materialize=False).events


# ---------------------------------------------------------------- attribution


def driver_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each breakdown member and event scored as a driver of its segment's move."""
    return _shared(spark, source_dir).scored.select(
        "detail_type", *SEGMENT, "dim_name", "dim_sub", "dim_extra", "member_rank", "mode", "score"
    )


def best_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment and kind, the member most likely to drive the move."""
    return _shared(spark, source_dir).best.select(
        "detail_type", *SEGMENT, "dim_name", "dim_sub", "dim_extra", "member_rank", "score", "curr_share"
    )


def cost_mechanic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per breakdown member: price, conversion or mix explanation of its CPI move."""
    return diagnose.cost_mechanic(_once(spark, source_dir).details)


def delivery_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per breakdown member: stopped, newly started or continuing."""
    return diagnose.delivery_status(_once(spark, source_dir).details)


def top_spender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment and kind, the member with the highest current spend."""
    return diagnose.top_spender(_once(spark, source_dir).details)


def suspected_exits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment and kind, the largest stopped member that was unusually dear or cheap."""
    return _once(spark, source_dir).exits.select(
        "detail_type", *SEGMENT, "cost_mode", "dim_name", "member_rank", "prev_spend", "prev_share", "prev_cpi"
    )


def operation_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to two suspected operations per segment with their likely effect."""
    return _once(spark, source_dir).ops.drop("cost_mode", "member_rank")


def main_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to three gated main reasons per flag, a structural mark and the scale signal."""
    return diagnose.main_reasons(_shared(spark, source_dir).reasons_frame)


def evidence_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered evidence items behind each flag's diagnosis (at most seven)."""
    return diagnose.evidence_list(_shared(spark, source_dir).items)


def segment_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One diagnosis per flag: headline figures, reasons, evidence and sentences."""
    return _shared(spark, source_dir).diagnosis


def diagnosis_all_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breakdowns and diagnosis for every flagged segment, not only the top 100."""
    return _shared(spark, source_dir, top_n=None).diagnosis


# ---------------------------------------------------------------- report tables


def segments_with_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flag with per-kind detail counts and a has_details mark."""
    r = _once(spark, source_dir)
    return report.segments_with_details(r.flags, r.details)


def nested_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Details as one row per segment: kind -> ordered member rows."""
    return report.nested_details(_once(spark, source_dir).details)


def summary_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts: flagged, CPI up, CPI down, large new-user moves."""
    return report.summary_counts(Report(spark, source_dir).flags)


def summary_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts for every OS and app filter choice, 'all' included."""
    return report.summary_cube(Report(spark, source_dir).flags)


def filter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct OS and app filter values in text order."""
    return report.filter_values(Report(spark, source_dir).flags)


def report_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the flags and details tables."""
    r = _once(spark, source_dir)
    return report.report_row_counts(r.flags, r.details)


def change_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of the flags and details classed up, down or flat."""
    r = _once(spark, source_dir)
    return report.change_classes(r.flags, r.details)


def metric_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display labels of the flags table."""
    return report.metric_labels(Report(spark, source_dir).flags)


def overview_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The overview display table, one row per flag in report order."""
    return report.overview_table(Report(spark, source_dir).flags)


def detail_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The detail display table: first ten members per segment and kind."""
    return report.detail_table(_once(spark, source_dir).details)


# ---------------------------------------------------------------- market and edit history


def market_period_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry CPI and CPM per country and OS in both periods, with changes."""
    return Report(spark, source_dir).market_metrics


def market_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flag's CPI change against its market's, as a gap in points."""
    return Report(spark, source_dir).comparison


def competition_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether CPM evidence supports a 'more competition' reading per segment."""
    return _shared(spark, source_dir, kinds=("media",)).competition


def budget_values_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget and bid edits with their text values read as numbers."""
    return edits.budget_values_numeric(Report(spark, source_dir).src.edit_log)


def edit_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each suspected operation tied to the logged status edit that explains it."""
    return _shared(spark, source_dir).matches


def budget_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged budget moves from A to B per flagged segment and campaign or ad group."""
    r = Report(spark, source_dir)
    return edits.budget_changes(r.flags, r.src.edit_log, r.periods)


def evidence_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each suspected operation graded confirmed, likely or correlated."""
    return _shared(spark, source_dir).grades


def recommended_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered actions per flagged segment, each naming its object."""
    return advice.recommended_actions(_shared(spark, source_dir).advice_frame)


def client_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy-ready sentence per flagged country."""
    r = _shared(spark, source_dir, top_n=None).share("country_figures")
    return country.country_sentences(r.country_figures, r.advice_frame)


# ---------------------------------------------------------------- weekly report and cohorts


def _weekly_report(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, top_n: int | None = TOP_SEGMENTS) -> Report:
    periods = weekly.weekly_periods(run_date)
    r = Report(spark, source_dir, periods=periods, top_n=top_n)
    assert_coverage(coverage_check(r.src.android_region_daily, r.src.ios_region_daily, periods.curr_end))
    return r


def weekly_flags(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Flags of the last full week before a Monday run date against the week before it."""
    r = _weekly_report(spark, source_dir, run_date)
    return weekly.weekly_flags(r.src.android_region_daily, r.src.ios_region_daily, run_date)


def _common_days(r: Report) -> tuple[dt.date | None, dt.date | None]:
    """First and last day of the span that both region tables hold; None if one of them has no dated rows."""
    sources = (r.src.android_region_daily, r.src.ios_region_daily)
    lows, highs = zip(*(df.agg(F.min("p_date"), F.max("p_date")).first() for df in sources))
    return (None, None) if None in lows else (max(lows), min(highs))


def _weekly_history(r: Report, name: str, history: Callable[[list[dt.date]], DataFrame]) -> DataFrame:
    """history(run_dates) for every Monday whose two weeks lie inside the data, written per run_date and read back."""
    first, last = _common_days(r)
    run_dates = [] if first is None else weekly.backfill_run_dates(first, last)
    if not run_dates:
        return history([DEFAULT_RUN_DATE]).limit(0)
    rows = history(run_dates)
    path = result_path(r.spark, name, r.source_dir)
    write_partitions(rows, path, "run_date", run_dates)
    return r.spark.read.parquet(path).filter(F.col("run_date").isin(*run_dates)).select(*rows.columns)


def weekly_flag_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly flags for every Monday whose two weeks lie inside the data, written per run_date."""
    r = Report(spark, source_dir)
    return _weekly_history(r, "weekly_flag_backfill", lambda run_dates: weekly.weekly_flag_history(
        r.src.android_region_daily, r.src.ios_region_daily, run_dates
    ))


def flag_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the move behind each weekly flag lasted, ended or reversed, for the flags whose next week is inside the data."""
    r = Report(spark, source_dir)
    android, ios = r.src.android_region_daily, r.src.ios_region_daily
    day = dt.timedelta(days=1)
    first, last = _common_days(r)
    run_dates = [] if first is None else [d for d in weekly.backfill_run_dates(first, last) if d + 5 * day <= last]
    shown = run_dates or [DEFAULT_RUN_DATE]
    history = weekly.weekly_flag_history(android, ios, shown)
    rows = drop_empty_measures(unify_region_sources(android, ios)).where(F.col("p_date").between(F.lit(shown[0] - 15 * day), F.lit(shown[-1] + 5 * day)))
    followed = weekly.flag_followup(history, rows)
    return followed if run_dates else followed.limit(0)


def cohort_country_weekly_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohort performance per country for every Monday whose two weeks lie inside the data, written per run_date."""
    r = Report(spark, source_dir)
    campaigns = unify_campaign_sources(r.src.android_campaign_daily, r.src.ios_campaign_daily)
    regions = unify_region_sources(r.src.android_region_daily, r.src.ios_region_daily)
    return _weekly_history(r, "cohort_country_weekly_history", lambda run_dates: cohorts.cohort_country_history(campaigns, regions, run_dates))


def weekly_client_report(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The weekly report per flagged segment: diagnosis, market gap, graded findings, actions, and its country's sentence."""
    r = _weekly_report(spark, source_dir, run_date).share("flags_raw", "reasons_frame", "country_figures")
    frame = r.advice_frame
    sentences = country.country_sentences(r.country_figures, frame).select(F.col("region").alias("_region"), F.col("summary").alias("client_sentence"))

    def listed(rows: DataFrame, name: str, *fields: str) -> DataFrame:
        return rows.groupBy(*SEGMENT).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))

    out = frame.select(
        *SEGMENT, "mode", "market_cpi_chg_pct", "market_cpm_chg_pct", "gap_pp", "near_market",
        F.transform(advice.action_array(frame), lambda a: a["text"]).alias("actions"),
    ).join(sentences, F.expr("region <=> _region"), "left").drop("_region")
    matches = r.matches
    moves = edits.budget_changes(r.flags, r.src.edit_log, r.periods)
    for part in (
        r.diagnosis.select(*SEGMENT, "headline", "reason_line"),
        r.items.select(*SEGMENT, F.col("evidence_items").alias("evidence")),
        listed(r.grades, "findings", *(c for c in r.grades.columns if c not in SEGMENT)),
        listed(matches, "edits", *(c for c in matches.columns if c not in SEGMENT)),
        listed(moves, "budget_moves", *(c for c in moves.columns if c not in SEGMENT)),
    ):
        out = join_segments(out, part)
    return out.select(F.lit(r.periods.curr_start).alias("week_start"), "*")


def country_report_figures(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The figures behind each flagged country's sentence in the weekly report."""
    return _weekly_report(spark, source_dir, run_date, top_n=None).share("flags_raw").country_figures


def weekly_report_evidence(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """What lies behind each weekly flag: member and event figures, the market's cost, and logged edits."""
    r = _weekly_report(spark, source_dir, run_date, top_n=None).share("flags_raw")
    in_weeks = r.src.market_daily.where(r.periods.covers("p_date"))
    return weekly.weekly_evidence(
        r.flags, r.details, r.events, market.market_period_metrics(in_weeks, r.periods), r.src.edit_log, r.periods
    )


def _cohort_inputs(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE):
    """The weekly report context and its unified campaign and region rows for one run date."""
    r = Report(spark, source_dir, periods=weekly.weekly_periods(run_date))
    return r, r.campaign_unified, r.region_unified


def cohort_by_country(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Weekly cohort-campaign new users, spend and CPI per segment against the country."""
    _, camp, reg = _cohort_inputs(spark, source_dir, run_date)
    return cohorts.cohort_by_country(camp, reg)


def cohort_by_campaign(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Weekly cost per cohort campaign, test and reuse apart, with scale-or-adjust advice."""
    _, camp, reg = _cohort_inputs(spark, source_dir, run_date)
    return cohorts.cohort_by_campaign(camp, reg)


def cpi_with_fallback(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per campaign and week: reported CPI, else platform spend over new users."""
    r, camp, _ = _cohort_inputs(spark, source_dir, run_date)
    return cohorts.cpi_with_fallback(camp, r.src.fact_core, r.periods)


def _max_common_date(r: Report):
    return r.coverage.first()["max_common_date"]


def top_creatives(spark: SparkSession, source_dir: str, as_of: dt.date = cohorts.DEFAULT_AS_OF,
                  k: int = cohorts.TOP_CREATIVES) -> DataFrame:
    """Top k single creatives of cohort campaigns by spend in the week to as_of, with their latest asset details."""
    r = Report(spark, source_dir)
    return cohorts.top_creatives(r.src.fact_creative, r.src.creative_assets, _max_common_date(r), as_of, k)


def cohort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort tab as one long table: country rows, campaign rows (test and reuse apart), top creatives."""
    r, camp, reg = _cohort_inputs(spark, source_dir)
    country = cohorts.cohort_by_country(camp, reg).select(
        F.lit("country").alias("section"), *SEGMENT, F.col("cohort_spend").alias("spend"), F.col("cohort_dnu").alias("dnu"),
        F.col("cohort_cpi").alias("cpi"), F.col("cohort_cpi_chg_pct").alias("cpi_chg_pct"), "country_cpi", F.col("dnu_share").alias("share"),
    )
    campaign = cohorts.cohort_by_campaign(camp, reg).select(
        F.lit("campaign").alias("section"), *SEGMENT, F.col("campaign_name").alias("name"), "cohort_group",
        F.col("curr_spend").alias("spend"), F.col("curr_dnu").alias("dnu"), "cpi", "cpi_chg_pct", "country_cpi", "advice",
    )
    creative = cohorts.top_creatives(r.src.fact_creative, r.src.creative_assets, _max_common_date(r)).select(
        F.lit("creative").alias("section"), F.col("creative_id").alias("name"), "*"
    ).drop("creative_id")
    return country.unionByName(campaign, allowMissingColumns=True).unionByName(creative, allowMissingColumns=True)


# ---------------------------------------------------------------- streaming


def streaming_segment_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags kept current by a stream over the region files arriving in source_dir."""
    name = "streaming_segment_flags"
    return streams.streaming_segment_flags(
        spark, source_dir, result_path(spark, name, source_dir), stream_checkpoint(spark, name, source_dir)
    )


def streaming_coverage_watch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest loaded date per region source, tracked by a stream over arriving files."""
    name = "streaming_coverage_watch"
    return streams.streaming_coverage_watch(
        spark, source_dir, result_path(spark, name, source_dir), stream_checkpoint(spark, name, source_dir)
    )


def streaming_member_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign and exchange period totals for the top flagged segments, kept by a stream over delivery files."""
    name = "streaming_member_totals"
    out = result_path(spark, name, source_dir)
    cmap_path = f"{out}/campaign_map"
    # The sums that the stream has kept so far belong to the first map, so a restart goes on with that one.
    Report(spark, source_dir).campaign_map.write.mode("ignore").parquet(cmap_path)
    cmap = spark.read.parquet(cmap_path)
    return streams.streaming_member_totals(spark, source_dir, cmap, out, stream_checkpoint(spark, name, source_dir))


def edit_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean edit table, one row per edit, appended by a stream over arriving edit-log files."""
    name = "edit_log_ingest"
    return streams.edit_log_ingest(
        spark, source_dir, result_path(spark, name, source_dir), stream_checkpoint(spark, name, source_dir)
    )


# ---------------------------------------------------------------- further views


def weekly_segment_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-segment diagnosis for the weekly periods: one row per weekly flag."""
    return _weekly_report(spark, source_dir).share("flags_raw").diagnosis


def event_rollup_with_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events of the top campaign rows with their impressions carried, so event CPM and IPM are real."""
    return Report(spark, source_dir, carry_impressions=True, kinds=("campaign",)).events


def flag_data_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each flag's move is real or comes from days loaded twice or missing."""
    r = Report(spark, source_dir)
    return detect.flag_data_faults(r.flags, r.region_unified)


def unmatched_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform spend whose campaign title is no advertiser campaign name, with the name it probably means."""
    src = Report(spark, source_dir).src
    facts = {"core": src.fact_core, "creative": src.fact_creative, "publisher": src.fact_publisher}
    return delivery.unmatched_delivery(facts, unify_campaign_sources(src.android_campaign_daily, src.ios_campaign_daily))


def spend_reconciliation(spark: SparkSession, source_dir: str, periods: Periods = Periods()) -> DataFrame:
    """Spend that advertisers report and spend in each platform table, per campaign and day, to find missing and doubled loads."""
    src = Report(spark, source_dir).src
    reported = [(src.android_campaign_daily, "spend"), (src.ios_campaign_daily, "rebate_cost_daily_avg")]
    return delivery.spend_reconciliation(reported, {"core": src.fact_core, "creative": src.fact_creative, "publisher": src.fact_publisher}, periods)


def bundle_blocklist(spark: SparkSession, source_dir: str, periods: Periods = Periods()) -> DataFrame:
    """Publisher bundles that cost an app clearly more than its campaigns pay elsewhere, as candidates for blocking."""
    src = Report(spark, source_dir).src
    return delivery.bundle_blocklist(src.fact_publisher, unify_campaign_sources(src.android_campaign_daily, src.ios_campaign_daily), src.edit_log, periods)


def creative_fatigue(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_CURR_END) -> DataFrame:
    """Creatives whose installs per thousand impressions keep falling, as candidates for removal."""
    return delivery.creative_fatigue(Report(spark, source_dir).src.fact_creative, as_of)


def new_creative_results(spark: SparkSession, source_dir: str, periods: Periods = Periods()) -> DataFrame:
    """Creatives newly added to running campaigns against those already there, to decide which tests to keep."""
    return delivery.new_creative_results(Report(spark, source_dir).src.fact_creative, periods)


def daily_budget_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of its budget each campaign spent per day, to tell a budget limit or cut from a cost problem."""
    src = Report(spark, source_dir).src
    return edits.daily_budget_use(unify_campaign_sources(src.android_campaign_daily, src.ios_campaign_daily), src.edit_log)


def move_onset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day on which each flagged move began, and the account changes logged just then."""
    r = _shared(spark, source_dir)
    return edits.move_onset(r.flags, r.region_unified, r.src.edit_log, r.periods)


def cost_mix_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flag's change in cost per install, split by member into dearer traffic and a shifted mix."""
    return delivery.cost_mix_split(Report(spark, source_dir, top_n=None).member_totals)


def cohort_cost_levels(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Cost per new user of country, cohort and cohort campaigns, per segment and week."""
    r, camp, reg = _cohort_inputs(spark, source_dir, run_date)
    return cohorts.cohort_cost_levels(camp, reg, r.src.fact_core, r.periods)


def edit_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each logged change did: its object's spend and its segment's cost in the week before and after."""
    r = Report(spark, source_dir)
    src = r.src
    return edits.edit_impact(
        src.edit_log, {"campaign": src.fact_core, "creative": src.fact_creative, "bundle": src.fact_publisher},
        unify_campaign_sources(src.android_campaign_daily, src.ios_campaign_daily),
        unify_region_sources(src.android_region_daily, src.ios_region_daily), *_common_days(r),
    )
