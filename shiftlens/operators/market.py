"""Market context: industry-wide cost per country and OS, and each segment's gap to it.

market_daily has a fixed size (one row per day, country and OS), so its
per-(region, os) aggregate is small by construction and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.config import CHANGE_PCT, CURRENT, PREVIOUS, SEGMENT, Periods
from shiftlens.functions.exprs import exact_sum, pct_change, per_mille, ratio

# A segment whose CPI change is within this many points of a rising market is "near market".
NEAR_MARKET_PP = 5.0
# An exchange counts toward "several major media rising" with at least this current share.
MAJOR_MEDIA_SHARE = 5.0
RISING_MEDIA_MIN = 2


def market_period_metrics(market: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Per (region, os) present in the table: market CPI and CPM per period and their changes."""
    tag = periods.tag("p_date")

    def psum(col: str, period: str, zero):
        value = F.when(tag == period, F.col(col))
        return F.coalesce(exact_sum(value) if col == "spend" else F.sum(value), zero)

    sums = market.groupBy("region", "os").agg(
        psum("spend", PREVIOUS, F.lit(0.0)).alias("prev_spend"),
        psum("spend", CURRENT, F.lit(0.0)).alias("curr_spend"),
        psum("installs", PREVIOUS, F.lit(0)).alias("prev_installs"),
        psum("installs", CURRENT, F.lit(0)).alias("curr_installs"),
        psum("impressions", PREVIOUS, F.lit(0)).alias("prev_impressions"),
        psum("impressions", CURRENT, F.lit(0)).alias("curr_impressions"),
    )
    out = sums
    for p in ("prev", "curr"):
        out = out.withColumn(f"{p}_cpi", ratio(f"{p}_spend", f"{p}_installs")).withColumn(
            f"{p}_cpm", per_mille(f"{p}_spend", f"{p}_impressions")
        )
    out = out.withColumn("cpi_chg_pct", pct_change("curr_cpi", "prev_cpi")).withColumn(
        "cpm_chg_pct", pct_change("curr_cpm", "prev_cpm")
    )
    return out.select("region", "os", "prev_cpi", "curr_cpi", "cpi_chg_pct", "prev_cpm", "curr_cpm", "cpm_chg_pct")


def market_comparison(flags: DataFrame, market_metrics: DataFrame) -> DataFrame:
    """Each flag's CPI change against the market's in its country and OS, as a gap in points."""
    m = market_metrics.select(
        "region", "os", F.col("cpi_chg_pct").alias("market_cpi_chg_pct"), F.col("cpm_chg_pct").alias("market_cpm_chg_pct")
    )
    joined = flags.join(F.broadcast(m), ["region", "os"], "left")
    gap = F.col("cpi_chg_pct") - F.col("market_cpi_chg_pct")
    near = F.coalesce((F.col("market_cpi_chg_pct") >= CHANGE_PCT) & (F.abs(gap) <= NEAR_MARKET_PP), F.lit(False))
    return joined.select(
        *SEGMENT, "cpi_chg_pct", "market_cpi_chg_pct", "market_cpm_chg_pct", gap.alias("gap_pp"), near.alias("near_market")
    )


def competition_signal(details: DataFrame, all_members: DataFrame, comparison: DataFrame) -> DataFrame:
    """Whether rising prices support a 'more competition' reading for a segment.

    Needs CPM evidence: the segment's own CPM (over all its exchanges) rose
    clearly and faster than the market's, or several major exchanges rose
    together. A CPI rise alone never qualifies.
    """
    media = all_members.filter(F.col("detail_type") == "media").groupBy(*SEGMENT).agg(
        exact_sum("prev_spend").alias("ps"), exact_sum("curr_spend").alias("cs"),
        F.sum("prev_impressions").alias("pi"), F.sum("curr_impressions").alias("ci"),
    )
    seg_cpm = media.select(
        *SEGMENT, pct_change(per_mille("cs", "ci"), per_mille("ps", "pi")).alias("seg_cpm_chg_pct")
    )
    rising = details.filter(F.col("detail_type") == "media").groupBy(*SEGMENT).agg(
        F.count_if((F.col("curr_share") >= MAJOR_MEDIA_SHARE) & (F.col("cpm_chg_pct") >= CHANGE_PCT)).alias("rising_media")
    )
    out = rising.join(seg_cpm, list(SEGMENT), "left").join(
        comparison.select(*SEGMENT, "market_cpm_chg_pct"), list(SEGMENT), "left"
    )
    s = F.col("seg_cpm_chg_pct")
    competition = F.coalesce((s >= CHANGE_PCT) & (s > F.col("market_cpm_chg_pct")), F.lit(False)) | (
        F.col("rising_media") >= RISING_MEDIA_MIN
    )
    return out.select(*SEGMENT, "seg_cpm_chg_pct", F.col("rising_media").cast("long").alias("rising_media"), competition.alias("competition"))
