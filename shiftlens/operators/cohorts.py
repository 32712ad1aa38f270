"""Cohort campaigns: country-level cohort performance, per-campaign cost, and top creatives.

A cohort campaign is one whose name contains one of the cohort patterns
(case-sensitive substrings; a pattern holds '_', so plain `contains`, not LIKE).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.config import CURRENT, PREVIOUS, SEGMENT, Periods
from shiftlens.functions.exprs import exact_sum, pct_change, ratio
from shiftlens.sources.sinks import store_once
from shiftlens.operators.edits import ntz
from shiftlens.operators.weekly import tag_run_dates

# Name patterns of cohort campaigns: test campaigns and reuse campaigns.
COHORT_PATTERNS = ("cohort_test", "cohortreuse")
TEST_PATTERN = "cohort_test"
TOP_CREATIVES = 10
# Default statistics date of the top-creative view (a possibly unfinished day).
DEFAULT_AS_OF = dt.date(2026, 7, 12)


def is_cohort(name: Column, patterns: tuple[str, ...] = COHORT_PATTERNS) -> Column:
    """True when a campaign name contains one of the cohort patterns (case-sensitive)."""
    return reduce(lambda a, b: a | b, [name.contains(p) for p in patterns])


def _psum(col: str, period: str) -> Column:
    return exact_sum(F.when(F.col("period") == period, F.col(col)))


def cohort_by_country(campaigns_weekly: DataFrame, regions_weekly: DataFrame,
                      patterns: tuple[str, ...] = COHORT_PATTERNS, keys: tuple[str, ...] = SEGMENT) -> DataFrame:
    """Per segment with cohort rows: cohort new users and spend, their share of the country, and
    cohort CPI against the country's CPI.

    Inputs are unified daily rows tagged with the weekly periods; `keys` may name further columns to keep apart.
    """
    cohort = campaigns_weekly.filter(is_cohort(F.col("campaign_name"), patterns)).groupBy(*keys).agg(
        F.coalesce(_psum("dnu", CURRENT), F.lit(0.0)).alias("cohort_dnu"),
        F.coalesce(_psum("spend", CURRENT), F.lit(0.0)).alias("cohort_spend"),
        F.coalesce(_psum("dnu", PREVIOUS), F.lit(0.0)).alias("_prev_dnu"),
        F.coalesce(_psum("spend", PREVIOUS), F.lit(0.0)).alias("_prev_spend"),
    )
    country = regions_weekly.filter(F.col("period") == CURRENT).groupBy(*keys).agg(
        F.coalesce(exact_sum("dnu"), F.lit(0.0)).alias("country_dnu"),
        F.coalesce(exact_sum("spend"), F.lit(0.0)).alias("_country_spend"),
    )
    out = cohort.join(country, list(keys), "left")
    return out.select(
        *keys,
        "cohort_dnu",
        "country_dnu",
        (F.lit(100.0) * ratio("cohort_dnu", "country_dnu")).alias("dnu_share"),
        "cohort_spend",
        ratio("cohort_spend", "cohort_dnu").alias("cohort_cpi"),
        pct_change(ratio("cohort_spend", "cohort_dnu"), ratio("_prev_spend", "_prev_dnu")).alias("cohort_cpi_chg_pct"),
        ratio("_country_spend", "country_dnu").alias("country_cpi"),
    )


def cohort_country_history(campaigns: DataFrame, regions: DataFrame, run_dates: list[dt.date],
                           patterns: tuple[str, ...] = COHORT_PATTERNS) -> DataFrame:
    """cohort_by_country for each of several Monday run dates, from one scan of the unified daily rows."""
    rows = cohort_by_country(tag_run_dates(campaigns, run_dates), tag_run_dates(regions, run_dates), patterns, ("run_date", *SEGMENT))
    return rows.select(
        "run_date", F.date_sub("run_date", 8).alias("week_start"), *SEGMENT, "cohort_dnu", F.coalesce("country_dnu", F.lit(0.0)).alias("country_dnu"),
        "dnu_share", "cohort_spend", "cohort_cpi", "cohort_cpi_chg_pct", "country_cpi",
    )


def cohort_by_campaign(campaigns_weekly: DataFrame, regions_weekly: DataFrame,
                       patterns: tuple[str, ...] = COHORT_PATTERNS, test_pattern: str = TEST_PATTERN) -> DataFrame:
    """Per cohort campaign (test and reuse kept apart): weekly spend, new users, CPI, its change,
    the country CPI, and 'scale' when the campaign is no dearer than the country, else 'adjust'."""
    rows = campaigns_weekly.filter(is_cohort(F.col("campaign_name"), patterns)).withColumn(
        "cohort_group", F.when(F.col("campaign_name").contains(test_pattern), F.lit("test")).otherwise(F.lit("reuse"))
    )
    per = rows.groupBy("cohort_group", *SEGMENT, "campaign_name").agg(
        F.coalesce(_psum("spend", CURRENT), F.lit(0.0)).alias("curr_spend"),
        F.coalesce(_psum("dnu", CURRENT), F.lit(0.0)).alias("curr_dnu"),
        F.coalesce(_psum("spend", PREVIOUS), F.lit(0.0)).alias("_prev_spend"),
        F.coalesce(_psum("dnu", PREVIOUS), F.lit(0.0)).alias("_prev_dnu"),
    )
    country = regions_weekly.filter(F.col("period") == CURRENT).groupBy(*SEGMENT).agg(
        ratio(exact_sum("spend"), exact_sum("dnu")).alias("country_cpi")
    )
    out = per.join(country, list(SEGMENT), "left").withColumn("cpi", ratio("curr_spend", "curr_dnu"))
    advice = F.when(F.col("cpi") <= F.col("country_cpi"), F.lit("scale")).when(
        F.col("cpi") > F.col("country_cpi"), F.lit("adjust")
    )
    return out.select(
        "cohort_group", *SEGMENT, "campaign_name", "curr_spend", "curr_dnu", "cpi",
        pct_change("cpi", ratio("_prev_spend", "_prev_dnu")).alias("cpi_chg_pct"), "country_cpi", advice.alias("advice"),
    )


def cpi_with_fallback(campaigns_weekly: DataFrame, fact_core: DataFrame, periods: Periods) -> DataFrame:
    """Per campaign name and week: advertiser-reported CPI, else platform spend over new users.

    Installs are never used. The platform spend is pre-aggregated per title and
    week before the join, so a hot title is one row per week.
    """
    per = campaigns_weekly.groupBy("campaign_name", F.col("period").alias("week")).agg(
        exact_sum("dnu").alias("dnu"), exact_sum("spend").alias("_spend"), F.count("spend").alias("_n_spend")
    )
    fact = fact_core.filter(periods.covers("date_utc")).select(
        F.col("campaign.title").alias("campaign_name"), periods.tag("date_utc").alias("week"),
        F.col("gross_spend_usd").alias("spend"),
    ).filter(F.col("week").isNotNull() & F.col("campaign_name").isNotNull())
    platform = fact.groupBy("campaign_name", "week").agg(exact_sum("spend").alias("_platform_spend"))
    out = per.join(platform, ["campaign_name", "week"], "left")
    reported = F.when((F.col("_n_spend") > 0) & (F.col("dnu") > 0), ratio("_spend", "dnu"))
    fallback = F.when(F.col("dnu") > 0, ratio("_platform_spend", "dnu"))
    return out.select(
        "campaign_name", "week", "dnu",
        F.coalesce(reported, fallback).alias("cpi"),
        F.when(reported.isNotNull(), F.lit("reported")).when(fallback.isNotNull(), F.lit("platform")).alias("source"),
    )


def cohort_cost_levels(campaigns_weekly: DataFrame, regions_weekly: DataFrame, fact_core: DataFrame, periods: Periods,
                       patterns: tuple[str, ...] = COHORT_PATTERNS) -> DataFrame:
    """Cost per new user of each segment and week with cohort campaigns: of the country, the cohort and each campaign.

    Spend is what advertisers report, or else the platform's spend on the level's campaign names; installs are never used.
    """
    keys = (*SEGMENT, "week")
    platform = fact_core.where(periods.covers("date_utc")).groupBy(
        F.col("campaign.title").alias("campaign_name"), periods.tag("date_utc").alias("week")
    ).agg(exact_sum("gross_spend_usd").alias("platform"))
    sums = [exact_sum("dnu").alias("dnu"), exact_sum("spend").alias("reported")]
    named = campaigns_weekly.withColumnRenamed("period", "week").groupBy(*keys, "campaign_name").agg(*sums)
    named = store_once(named.join(platform, ["campaign_name", "week"], "left"))
    campaign = named.where(is_cohort(F.col("campaign_name"), patterns))
    cohort = campaign.groupBy(*keys).agg(*(exact_sum(c).alias(c) for c in ("dnu", "reported", "platform")))
    region = regions_weekly.withColumnRenamed("period", "week").groupBy(*keys).agg(*sums)
    country = cohort.select(*keys).join(named.groupBy(*keys).agg(exact_sum("platform").alias("platform")), list(keys)).join(region, list(keys), "left")
    levels = campaign.withColumn("level", F.lit("campaign")).unionByName(
        cohort.withColumn("level", F.lit("cohort")).unionByName(country.withColumn("level", F.lit("country"))), allowMissingColumns=True
    )
    source = F.when(F.col("reported").isNotNull(), F.lit("reported")).when(F.col("platform").isNotNull(), F.lit("platform"))
    return levels.withColumn("spend", F.coalesce("reported", "platform")).select(
        *keys, "level", "campaign_name", "dnu", "spend", source.alias("source"), F.when(F.col("dnu") > 0, ratio("spend", "dnu")).alias("cpi"),
    )


def top_creatives(fact_creative: DataFrame, assets: DataFrame, max_common_date: dt.date | None,
                  as_of: dt.date = DEFAULT_AS_OF, k: int = TOP_CREATIVES,
                  patterns: tuple[str, ...] = COHORT_PATTERNS) -> DataFrame:
    """The k single creatives of cohort campaigns with the largest spend in the 7 days to as_of,
    with group, placement and their latest asset snapshot; no CPI (no new-user data per creative)."""
    start = as_of - dt.timedelta(days=6)
    rows = fact_creative.filter(F.col("date_utc").between(F.lit(start), F.lit(as_of))).filter(
        is_cohort(F.col("campaign.title"), patterns) & F.col("creative.id").isNotNull()
    ).groupBy(
        F.col("creative.id").alias("creative_id"), F.col("creative.group_title").alias("group_title"),
        F.col("creative.inventory_format").alias("placement"),
    ).agg(exact_sum("gross_spend_usd").alias("spend"))
    rows = store_once(rows)  # the delivery rows are read once; the rankings below all start from these sums

    def largest(value: str) -> DataFrame:
        by_value = rows.groupBy("creative_id", value).agg(F.coalesce(exact_sum("spend"), F.lit(0.0)).alias("s"))
        return by_value.groupBy("creative_id").agg(
            F.min_by(value, F.struct((-F.col("s")).alias("neg"), F.col(value).isNull().alias("nul"), F.col(value).alias("v"))).alias(value)
        )

    spend = rows.groupBy("creative_id").agg(F.coalesce(exact_sum("spend"), F.lit(0.0)).alias("spend"))
    top = spend.orderBy(F.col("spend").desc(), F.col("creative_id")).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("creative_id"))))
    top = top.join(largest("group_title"), "creative_id", "left").join(largest("placement"), "creative_id", "left")

    cutoff = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    snaps = assets.filter(F.col("snapshot_ts") < ntz(cutoff)).join(
        F.broadcast(top.select("creative_id")), "creative_id", "left_semi"
    )
    latest = snaps.groupBy("creative_id").agg(
        F.max_by(F.struct("theme", "theme_source", "duration_s", "aspect_ratio", "screenshot_uri"), "snapshot_ts").alias("a")
    )
    unfinished = max_common_date is None or as_of > max_common_date
    out = top.join(latest, "creative_id", "left")
    return out.select(
        F.col("rank").cast("int").alias("rank"), "creative_id", "group_title", "spend", F.col("a.theme").alias("theme"),
        F.when(F.col("a").isNotNull(), F.coalesce(F.col("a.theme_source") == "name", F.lit(False))).alias("name_inferred"),
        F.col("a.duration_s").alias("duration_s"), F.col("a.aspect_ratio").alias("aspect_ratio"), "placement",
        F.col("a.screenshot_uri").alias("screenshot_uri"), F.lit(as_of).alias("stats_date"), F.lit(unfinished).alias("unfinished"),
    )
