"""Weekly flags: the last full Sunday-to-Saturday week before a Monday run against the week before.

The backfill computes every run date in one pass: each daily row belongs to
exactly two run dates (as the current week of one Monday and the previous
week of the Monday after), so rows are exploded twice and aggregated once per
(run_date, segment) instead of re-reading the sources per week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.config import CHANGE_PCT, CURRENT, DEFAULT_RUN_DATE, DIMS, MIN_SEGMENT_SPEND, PREVIOUS, SEGMENT, Periods
from shiftlens.functions.exprs import exact_sum, pct_change, ratio
from shiftlens.operators import detect
from shiftlens.operators.edits import clean_edits, in_window
from shiftlens.sources.unify import drop_empty_measures, unify_region_sources

EVIDENCE_FIGURES = (
    "prev_spend", "curr_spend", "curr_share", "share_chg_pp", "curr_cpi", "cpi_chg_pct", "curr_cpm", "cpm_chg_pct", "curr_ipm", "ipm_chg_pct",
)


def weekly_periods(run_date: dt.date = DEFAULT_RUN_DATE) -> Periods:
    """The two weeks compared on a Monday run date; any other weekday is an error."""
    if run_date.weekday() != 0:
        raise ValueError(f"weekly run date {run_date} is not a Monday")
    return Periods.weekly(run_date)


def weekly_flags(android: DataFrame, ios: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE,
                 threshold: float = CHANGE_PCT) -> DataFrame:
    """Flags of one weekly run (coverage must be checked by the caller first)."""
    periods = weekly_periods(run_date)
    flags = detect.segment_flags(android, ios, periods, threshold)
    return flags.select(F.lit(periods.curr_start).alias("week_start"), *detect.FLAG_COLUMNS)


def backfill_run_dates(first_common_day: dt.date, max_common_date: dt.date) -> list[dt.date]:
    """Mondays R with R-15 on or after first_common_day and R-2 on or before max_common_date."""
    day = dt.timedelta(days=1)
    r = first_common_day + 15 * day
    r += ((7 - r.weekday()) % 7) * day
    out = []
    while r - 2 * day <= max_common_date:
        out.append(r)
        r += 7 * day
    return out


def tag_run_dates(rows: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Each daily row with run_date and period: once as part of a run's current week, once as part of the next run's previous week."""
    first = min(run_dates) - dt.timedelta(days=15)
    last = max(run_dates) - dt.timedelta(days=2)
    # Sunday that starts the row's week (dayofweek: Sunday = 1).
    week_start = F.date_sub(F.col("p_date"), F.dayofweek("p_date") - 1)
    member = F.array(
        F.struct(F.date_add(week_start, 8).alias("run_date"), F.lit(CURRENT).alias("period")),
        F.struct(F.date_add(week_start, 15).alias("run_date"), F.lit(PREVIOUS).alias("period")),
    )
    inside = rows.where(F.col("p_date").between(F.lit(first), F.lit(last)))
    return inside.select("*", F.inline(member)).filter(F.col("run_date").isin(*run_dates))


def weekly_flag_history(android: DataFrame, ios: DataFrame, run_dates: list[dt.date],
                        threshold: float = CHANGE_PCT, min_spend: float = MIN_SEGMENT_SPEND) -> DataFrame:
    """Weekly flags for all given Monday run dates, with run_date, from one scan and one aggregate."""
    if not run_dates:
        raise ValueError("no run dates")
    tagged = tag_run_dates(drop_empty_measures(unify_region_sources(android, ios)), run_dates)
    sums = tagged.groupBy("run_date", *SEGMENT).agg(
        detect.period_sum("spend", PREVIOUS).alias("prev_spend"),
        detect.period_sum("spend", CURRENT).alias("curr_spend"),
        detect.period_sum("dnu", PREVIOUS).alias("prev_dnu"),
        detect.period_sum("dnu", CURRENT).alias("curr_dnu"),
    )
    scored = detect.segment_metrics(sums).filter(detect.eligible_expr(min_spend))
    flagged = detect.round_flags(detect.flag_segments(scored, threshold, keep=("run_date",)))
    return flagged.select("run_date", F.date_sub("run_date", 8).alias("week_start"), *detect.FLAG_COLUMNS)


def flag_followup(history: DataFrame, rows: DataFrame, threshold: float = CHANGE_PCT) -> DataFrame:
    """What became of each weekly flag: its measure in the week before, in the flagged week and in the next one, with the outcome.

    `history` comes from weekly_flag_history, `rows` are unified region rows. The measure is the one that the flag's direction names. Outcomes: `stopped` without
    new users in the next week, `lasting` if the measure is still off the first week by the threshold, `reversed` if it is so the other way, else `ended`.
    """
    week = F.date_sub("p_date", F.dayofweek("p_date") - 1)
    sums = rows.groupBy(*(F.col(c).alias(f"_{c}") for c in SEGMENT), week.alias("week")).agg(exact_sum("spend").alias("spend"), exact_sum("dnu").alias("dnu"))
    first_days = {"base": 15, "flag": 8, "next": 1}
    weeks = F.array(*(F.struct(F.lit(name).alias("name"), F.date_sub("run_date", back).alias("week")) for name, back in first_days.items()))
    listed = history.select("run_date", *SEGMENT, "direction", F.inline(weeks))
    same = " and ".join(f"{c} <=> _{c}" for c in SEGMENT)
    held = listed.join(sums.withColumnRenamed("week", "_week"), F.expr(f"week = _week and {same}"), "left")
    new_users = F.coalesce("dnu", F.lit(0.0))
    value = F.when(F.col("direction").startswith("cpi"), ratio(F.coalesce("spend", F.lit(0.0)), new_users)).otherwise(new_users)
    out = held.groupBy("run_date", *SEGMENT, "direction").agg(
        *(F.max(F.when(F.col("name") == name, value)).alias(f"{name}_value") for name in first_days), F.max(F.when(F.col("name") == "next", new_users)).alias("users")
    ).withColumn("next_chg_pct", pct_change("next_value", "base_value"))
    onwards = F.when(F.col("direction").endswith("up"), F.col("next_chg_pct")).otherwise(-F.col("next_chg_pct"))
    outcome = F.when(F.col("users") == 0, "stopped").when(onwards >= threshold, "lasting").when(onwards <= -threshold, "reversed").otherwise("ended")
    return out.select("run_date", *SEGMENT, "direction", *(f"{name}_value" for name in first_days), "next_chg_pct", outcome.alias("outcome"))


def weekly_evidence(flags: DataFrame, details: DataFrame, events: DataFrame, market: DataFrame, edit_log: DataFrame,
                    periods: Periods) -> DataFrame:
    """The evidence under each flag, one row per item; `section` says what it is.

    Sections: the four kinds of members (from details), `event`, `market` (the cost of the flag's country and OS)
    and `edit` (every logged change to the segment within the periods, values as stored). Columns that a section
    has no figures for are NULL. A flag without region or app has no members and no edits.
    """
    segments = flags.select(*SEGMENT)
    members = details.select(*SEGMENT, F.col("detail_type").alias("section"), *DIMS, "member_rank", *EVIDENCE_FIGURES)
    by_event = events.select(
        *SEGMENT, F.lit("event").alias("section"), F.col("event").alias("dim_name"), F.lit("event").alias("dim_sub"),
        F.col("event_rank").alias("member_rank"), "prev_spend", "curr_spend", "curr_share", "share_chg_pp", "curr_cpi", "cpi_chg_pct",
    )
    of_market = segments.join(market, ["region", "os"]).select(
        *SEGMENT, F.lit("market").alias("section"), "curr_cpi", "cpi_chg_pct", "curr_cpm", "cpm_chg_pct"
    )
    edits = clean_edits(edit_log.where(in_window(periods))).join(segments, list(SEGMENT)).select(
        *SEGMENT, F.lit("edit").alias("section"), F.col("entity_name").alias("dim_name"), F.col("entity_type").alias("dim_sub"),
        "edit_id", "edit_ts", "field", "old_value", "new_value",
    )
    rows = members
    for part in (by_event, of_market, edits):
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows
