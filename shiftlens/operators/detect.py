"""Detect: which (region, os, app_id) segments moved between the two periods.

One partial-plus-final hash aggregate over the unified daily rows produces the
per-segment period sums; everything after it is row-wise on one row per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.config import (
    CHANGE_PCT,
    CURRENT,
    MIN_SEGMENT_SPEND,
    PREVIOUS,
    SEGMENT,
    TOP_SEGMENTS,
    Periods,
)
from shiftlens.functions.exprs import exact_sum, join_segments, pct_change, ratio, round_half_away, segment_key
from shiftlens.sources.unify import region_daily_unified

FLAG_COLUMNS = (
    "segment_key", "region", "os", "app_id", "prev_spend", "curr_spend", "prev_dnu", "curr_dnu",
    "prev_cpi", "curr_cpi", "cpi_chg_pct", "dnu_chg_pct", "trigger_metric", "direction",
)
METRIC_COLUMNS = (
    "region", "os", "app_id", "prev_spend", "curr_spend", "prev_dnu", "curr_dnu",
    "prev_cpi", "curr_cpi", "cpi_chg_pct", "dnu_chg_pct",
)
# Output rounding of the flags table: digits per column.
FLAG_DIGITS = {
    "prev_spend": 2, "curr_spend": 2, "prev_dnu": 2, "curr_dnu": 2,
    "prev_cpi": 4, "curr_cpi": 4, "cpi_chg_pct": 1, "dnu_chg_pct": 1,
}


def period_sum(measure: str, period: str) -> F.Column:
    """Sum of a measure over one period's rows; NULL adds nothing and an absent period is 0."""
    return F.coalesce(exact_sum(F.when(F.col("period") == period, F.col(measure))), F.lit(0.0))


def segment_metrics(df: DataFrame) -> DataFrame:
    """CPI per period as a ratio of sums, and CPI and DNU changes in percent."""
    return (
        df.withColumn("prev_cpi", ratio("prev_spend", "prev_dnu"))
        .withColumn("curr_cpi", ratio("curr_spend", "curr_dnu"))
        .withColumn("cpi_chg_pct", pct_change("curr_cpi", "prev_cpi"))
        .withColumn("dnu_chg_pct", pct_change("curr_dnu", "prev_dnu"))
    )


def eligible_expr(min_spend: float = MIN_SEGMENT_SPEND) -> F.Column:
    """Spend of at least min_spend and some new users in both periods."""
    return (
        (F.col("prev_spend") >= min_spend)
        & (F.col("curr_spend") >= min_spend)
        & (F.col("prev_dnu") > 0)
        & (F.col("curr_dnu") > 0)
    )


def segment_period_totals(unified: DataFrame, min_spend: float = MIN_SEGMENT_SPEND) -> DataFrame:
    """Per segment: period sums of spend and DNU, CPI, changes and eligibility, unrounded.

    `unified` is the output of region_daily_unified (rows already tagged and
    restricted to the periods). NULL segment parts group together.
    """
    sums = unified.groupBy(*SEGMENT).agg(
        period_sum("spend", PREVIOUS).alias("prev_spend"),
        period_sum("spend", CURRENT).alias("curr_spend"),
        period_sum("dnu", PREVIOUS).alias("prev_dnu"),
        period_sum("dnu", CURRENT).alias("curr_dnu"),
    )
    return segment_metrics(sums).withColumn("eligible", eligible_expr(min_spend))


def eligible_segments(totals: DataFrame) -> DataFrame:
    """Segments with enough spend and some new users in both periods."""
    return totals.filter(F.col("eligible")).select(*METRIC_COLUMNS)


def flag_segments(eligible: DataFrame, threshold: float = CHANGE_PCT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep segments whose CPI or DNU moved by threshold percent or more (tested unrounded),
    and label the trigger and direction. `keep` names extra leading columns to carry."""
    cpi, dnu = F.col("cpi_chg_pct"), F.col("dnu_chg_pct")
    cpi_moved, dnu_moved = F.abs(cpi) >= threshold, F.abs(dnu) >= threshold
    return (
        eligible.filter(cpi_moved | dnu_moved)
        .withColumn("segment_key", segment_key())
        .withColumn(
            "trigger_metric",
            F.when(cpi_moved & dnu_moved, F.lit("CPI & DNU")).when(cpi_moved, F.lit("CPI")).otherwise(F.lit("DNU")),
        )
        .withColumn(
            "direction",
            F.when(cpi >= threshold, F.lit("cpi_up"))
            .when(cpi <= -threshold, F.lit("cpi_down"))
            .when(dnu >= threshold, F.lit("dnu_up"))
            .otherwise(F.lit("dnu_down")),
        )
        .select(*keep, *FLAG_COLUMNS)
    )


def round_flags(flags: DataFrame) -> DataFrame:
    """Round the flags table for output, half away from zero."""
    return flags.withColumns({c: round_half_away(c, d) for c, d in FLAG_DIGITS.items()})


def segment_order() -> list[F.Column]:
    """Largest current spend first, then the largest CPI move, then the segment itself."""
    return [
        F.col("curr_spend").desc(),
        F.abs(F.col("cpi_chg_pct")).desc(),
        F.col("region").asc_nulls_last(),
        F.col("os").asc_nulls_last(),
        F.col("app_id").asc_nulls_last(),
    ]


def flags_unrounded(android: DataFrame, ios: DataFrame, periods: Periods = Periods(),
                    threshold: float = CHANGE_PCT, min_spend: float = MIN_SEGMENT_SPEND) -> DataFrame:
    """Flagged segments before output rounding (used for ranking)."""
    totals = segment_period_totals(region_daily_unified(android, ios, periods), min_spend)
    return flag_segments(eligible_segments(totals), threshold)


def segment_flags(android: DataFrame, ios: DataFrame, periods: Periods = Periods(),
                  threshold: float = CHANGE_PCT, min_spend: float = MIN_SEGMENT_SPEND) -> DataFrame:
    """The flags table: one rounded row per flagged segment, largest current spend first."""
    return round_flags(flags_unrounded(android, ios, periods, threshold, min_spend)).orderBy(*segment_order())


def flag_data_faults(flags: DataFrame, unified: DataFrame, threshold: float = CHANGE_PCT) -> DataFrame:
    """Whether each flag's move holds once repeated loads count once and new users are taken per loaded day."""
    loads = unified.groupBy(*unified.columns).agg(F.count("*").alias("loads"))

    def days(period: str) -> F.Column:
        return F.count_distinct(F.when(F.col("period") == period, F.col("p_date")))

    def repeats(period: str) -> F.Column:
        return F.sum(F.when(F.col("period") == period, F.col("loads") - 1).otherwise(0))

    sums = loads.groupBy(*SEGMENT).agg(
        days(PREVIOUS).alias("prev_days"), days(CURRENT).alias("curr_days"),
        repeats(PREVIOUS).alias("prev_repeats"), repeats(CURRENT).alias("curr_repeats"),
        *(period_sum(m, p).alias(f"{short}_{m}") for m in ("spend", "dnu") for short, p in (("prev", PREVIOUS), ("curr", CURRENT))),
    )
    per_day = pct_change(ratio("curr_dnu", "curr_days"), ratio("prev_dnu", "prev_days"))
    changes = segment_metrics(sums).withColumn("dnu_per_day_chg_pct", per_day)
    holds = F.greatest(F.abs("cpi_chg_pct"), F.abs("dnu_per_day_chg_pct")) >= threshold  # greatest skips NULL
    return join_segments(flags.select(*SEGMENT), changes).select(
        *SEGMENT, "prev_days", "curr_days", "prev_repeats", "curr_repeats", "cpi_chg_pct", "dnu_per_day_chg_pct",
        F.coalesce(holds, F.lit(False)).alias("holds"),
    )


def top_segments(flags: DataFrame, n: int = TOP_SEGMENTS) -> DataFrame:
    """The n flagged segments with the largest current spend (unrounded), ranked 1..n.

    `orderBy().limit(n)` plans as a single TakeOrderedAndProject, so at most n
    rows leave the map side; the rank window then runs over those n rows only.
    """
    top = flags.orderBy(*segment_order()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*segment_order()))).select(
        "rank", "segment_key", "region", "os", "app_id", "curr_spend", "cpi_chg_pct"
    )


def filter_segments(flags: DataFrame, os: str | None = None, app_id: str | None = None) -> DataFrame:
    """Flags narrowed by optional exact OS and app filters; NULL or empty means no filter."""
    out = flags
    if os:
        out = out.filter(F.col("os") == F.lit(os))
    if app_id:
        out = out.filter(F.col("app_id") == F.lit(app_id))
    return out
