"""Views of the platform's delivery rows: spend that no breakdown sees or no report confirms, tiring creatives, dear bundles, and price against mix."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT_CURR_END, DIMS, MIN_MEMBER_SPEND, SEGMENT, Periods
from shiftlens.functions.exprs import exact_sum, pct_change, per_mille, ratio, round_half_away
from shiftlens.sources.sinks import store_once


def _sum_or_zero(name: str) -> F.Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long")


def unmatched_delivery(facts: Mapping[str, DataFrame], campaigns: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Delivery of titles that equal no advertiser campaign name, with the name each probably means.

    `facts` maps a source's name to its delivery rows. A candidate is a name that differs from the title only
    in case and outer blanks. Rows are summed per title before any join; rows without a title count as one title.
    """
    by_title = None
    for source, fact in facts.items():
        rows = fact.where(periods.covers("date_utc")).groupBy(F.lit(source).alias("source"), F.col("campaign.title").alias("title")).agg(
            F.count("*").alias("n_rows"), F.coalesce(exact_sum("gross_spend_usd"), F.lit(0.0)).alias("spend"), _sum_or_zero("installs").alias("installs")
        )
        by_title = rows if by_title is None else by_title.unionByName(rows)
    by_title = store_once(by_title)
    totals = by_title.groupBy("source").agg(exact_sum("spend").alias("total"))
    names = campaigns.select(F.col("campaign_name").alias("title")).where("title <> ''").distinct()
    candidates = names.groupBy(F.lower(F.trim("title")).alias("plain")).agg(F.count("*").alias("n"), F.min("title").alias("name"))
    unmatched = by_title.join(names, "title", "left_anti").join(totals, "source")
    return unmatched.join(candidates, F.lower(F.trim("title")) == F.col("plain"), "left").select(
        "source", "title", "n_rows", "spend", "installs", (100 * ratio("spend", "total")).alias("spend_share"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_candidates"), F.when(F.col("n") == 1, F.col("name")).alias("candidate"),
    )


def creative_fatigue(fact_creative: DataFrame, as_of: dt.date = DEFAULT_CURR_END) -> DataFrame:
    """Creatives of the last full week, with the number of weeks in a row in which their installs per thousand impressions fell.

    Weeks run from Sunday to Saturday; the table's first, partial week is left out. A week without
    rows or impressions ends a run of falls.
    """
    last = as_of - dt.timedelta(days=(as_of.weekday() + 2) % 7 + 6)
    earliest = fact_creative.agg(F.min("date_utc")).first()[0] or as_of
    first = earliest + dt.timedelta(days=(6 - earliest.weekday()) % 7)
    used = F.col("date_utc").between(F.lit(first), F.lit(last + dt.timedelta(days=6)))
    weeks = fact_creative.where(used & F.col("creative.id").isNotNull()).groupBy(
        F.col("creative.id").alias("creative_id"), F.date_sub("date_utc", F.dayofweek("date_utc") - 1).alias("week")
    ).agg(
        F.coalesce(exact_sum("gross_spend_usd"), F.lit(0.0)).alias("spend"),
        _sum_or_zero("installs").alias("installs"), _sum_or_zero("impressions").alias("impressions"),
    ).withColumn("ipm", per_mille("installs", "impressions"))
    history = Window.partitionBy("creative_id").orderBy("week")
    fell = (F.lag("week").over(history) == F.date_sub("week", 7)) & (F.col("ipm") < F.lag("ipm").over(history))
    latest = F.max(F.when(F.col("week") == F.lit(last), F.struct("spend", "installs", "ipm")))
    runs = weeks.withColumn("fell", F.coalesce(fell, F.lit(False))).groupBy("creative_id").agg(
        latest.alias("latest"), F.max(F.when(~F.col("fell"), F.struct("week", "ipm"))).alias("before"),  # the week before the run
    ).where("latest IS NOT NULL").withColumn("weeks_falling", (F.date_diff(F.lit(last), "before.week") / 7).cast("int"))
    return runs.select(
        "creative_id", "latest.spend", ratio("latest.spend", "latest.installs").alias("cpi"), "latest.ipm", "weeks_falling",
        F.when(F.col("weeks_falling") > 0, pct_change("latest.ipm", "before.ipm")).alias("ipm_chg_pct"),
    )


def cost_mix_split(member_totals: DataFrame) -> DataFrame:
    """Each member's part in its segment's change in cost per install: dearer or cheaper traffic, and a shifted mix.

    The parts of a segment's members add up to the change. Segments without installs in one of the periods have no rows.
    """
    keys = ["detail_type", *SEGMENT]
    totals = member_totals.groupBy(*keys).agg(
        exact_sum("prev_spend").alias("S0"), exact_sum("curr_spend").alias("S1"), F.sum("prev_installs").alias("N0"), F.sum("curr_installs").alias("N1"),
    ).where("N0 <> 0 AND N1 <> 0")
    share_change = "(curr_installs / N1 - prev_installs / N0)"
    rate = "(curr_spend / curr_installs - prev_spend / prev_installs) * (prev_installs / N0 + curr_installs / N1) / 2"
    split = member_totals.join(totals, keys).withColumns({
        "change": F.expr("S1 / N1 - S0 / N0"),
        "total": F.expr(f"curr_spend / N1 - prev_spend / N0 - {share_change} * (S0 / N0 + S1 / N1) / 2"),
        "rate": F.expr(f"CASE WHEN prev_installs = 0 OR curr_installs = 0 THEN 0D ELSE {rate} END"),
    })
    return split.select(
        *keys, *DIMS, round_half_away("change", 6).alias("cpi_change"), round_half_away("total", 6).alias("total_effect"),
        round_half_away("rate", 6).alias("rate_effect"), round_half_away("total - rate", 6).alias("mix_effect"),
    )


def spend_reconciliation(reported: Sequence[tuple[DataFrame, str]], facts: Mapping[str, DataFrame], periods: Periods = Periods()) -> DataFrame:
    """Per campaign name and day, the spend that advertisers report beside that of each delivery table.

    `reported` holds the campaign tables and the names of their spend columns; they count as one source. `facts` maps a source's name to
    its delivery rows, the first of which the report is compared with. `missing` lists the sources without a row, and `repeats` counts exact
    copies of rows. Equal rows are merged before anything is shuffled further. Rows without a name are left out; a spend is NULL where no row has one.
    """
    first, last = F.lit(periods.first_day), F.lit(periods.last_day)
    tables = [("reported", rows, "campaign_name", "p_date", spend) for rows, spend in reported]
    tables += [(source, rows, "campaign.title", "date_utc", "gross_spend_usd") for source, rows in facts.items()]
    daily = None
    for source, rows, name, date, spend in tables:
        distinct = rows.where((F.col(name) != "") & F.col(date).between(first, last)).groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
        part = distinct.groupBy(F.col(name).alias("campaign_name"), F.col(date).alias("stat_date")).agg(
            exact_sum(F.col(spend) * F.col("_copies")).alias("spend"), F.sum(F.col("_copies") - 1).alias("repeats")
        ).withColumn("source", F.lit(source))
        daily = part if daily is None else daily.unionByName(part)
    sources = ["reported", *facts]
    return daily.groupBy("campaign_name", "stat_date").agg(
        *(exact_sum(F.when(F.col("source") == s, F.col("spend"))).alias(f"{s}_spend") for s in sources),
        F.array_except(F.array(*map(F.lit, sources)), F.collect_set("source")).alias("missing"), F.sum("repeats").alias("repeats"),
    ).withColumn("gap_pct", pct_change("reported_spend", f"{sources[1]}_spend"))


def bundle_blocklist(fact_publisher: DataFrame, campaigns: DataFrame, edit_log: DataFrame, periods: Periods = Periods(),
                     min_spend: float = MIN_MEMBER_SPEND, dearer: float = 1.1) -> DataFrame:
    """Publisher bundles that cost an app at least `dearer` times what the same campaigns pay on average, with the money lost.

    The expected spend of a bundle is what its installs would have cost at each campaign's average over the current period. Delivery is summed per campaign
    and bundle before it meets the apps, so a bundle in all campaigns makes few rows. `last_blocked` is the last logged block up to the period's end.
    """
    rows = fact_publisher.where(F.col("date_utc").between(F.lit(periods.curr_start), F.lit(periods.curr_end)))
    delivered = store_once(rows.groupBy(F.col("campaign.title").alias("campaign_name"), F.col("publisher.app_market_bundle").alias("bundle")).agg(
        F.coalesce(exact_sum("gross_spend_usd"), F.lit(0.0)).alias("spend"), _sum_or_zero("installs").alias("installs")
    ))
    average = delivered.groupBy("campaign_name").agg(F.coalesce(ratio(exact_sum("spend"), F.sum("installs")), F.lit(0.0)).alias("average"))
    apps = campaigns.where("campaign_name <> ''").select("os", "app_id", "campaign_name").distinct()
    judged = delivered.where("bundle is not null").join(average, "campaign_name").join(apps, "campaign_name").groupBy("os", "app_id", "bundle").agg(
        exact_sum("spend").alias("spend"), F.sum("installs").alias("installs"), F.sum(F.col("installs") * F.col("average")).alias("expected_spend")
    ).where((F.col("spend") >= min_spend) & (F.col("spend") >= dearer * F.col("expected_spend")))
    blocks = edit_log.where(
        (F.col("entity_type") == "bundle") & (F.col("field") == "status") & (F.col("new_value") == "blocked")
        & (F.col("edit_ts") < F.lit(periods.curr_end + dt.timedelta(days=1)).cast("timestamp_ntz"))
    ).groupBy(F.lower("os").alias("_os"), "app_id", F.col("entity_name").alias("bundle")).agg(F.max("edit_ts").alias("last_blocked"))
    return judged.withColumn("_os", F.lower("os")).join(blocks, ["_os", "app_id", "bundle"], "left").select(
        "os", "app_id", "bundle", "spend", "installs", "expected_spend", (F.col("spend") - F.col("expected_spend")).alias("excess_spend"), "last_blocked"
    )


def new_creative_results(fact_creative: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Each creative that joined a running campaign in the current period, against the creatives that were there before.

    `z` is the test statistic of two shares of impressions that led to installs being equal: beyond 2 either way, the difference is hardly chance.
    Creatives and campaigns go by their exact texts; rows after the period are ignored, and undefined figures are NULL.
    """
    title, creative = F.col("campaign.title").alias("title"), F.col("creative.id").alias("creative_id")
    rows = fact_creative.where(F.col("date_utc") <= F.lit(periods.curr_end)).where("campaign.title is not null and creative.id is not null")
    counts = ("installs", "impressions")
    shown = store_once(rows.groupBy(title, creative).agg(
        F.min("date_utc").alias("first_date"), F.coalesce(exact_sum("gross_spend_usd"), F.lit(0.0)).alias("spend"), *(_sum_or_zero(c).alias(c) for c in counts)
    ))
    is_new = F.col("first_date") >= F.lit(periods.curr_start)
    old = shown.where(~is_new).groupBy("title").agg(exact_sum("spend").alias("old_spend"), *(F.sum(c).alias(f"old_{c}") for c in counts))
    a, m, b, n = (F.col(c).cast("double") for c in ("installs", "impressions", "old_installs", "old_impressions"))
    share = F.try_divide(a + b, m + n)
    variance = share * (1 - share) * (F.try_divide(F.lit(1.0), m) + F.try_divide(F.lit(1.0), n))
    ipm, old_ipm = per_mille("installs", "impressions"), per_mille("old_installs", "old_impressions")
    return shown.where(is_new).join(old, "title").select(
        "title", "creative_id", "first_date", "spend", *counts, ratio("spend", "installs").alias("cpi"), ipm.alias("ipm"),
        ratio("old_spend", "old_installs").alias("old_cpi"), old_ipm.alias("old_ipm"), pct_change(ipm, old_ipm).alias("ipm_lift_pct"),
        F.when(variance > 0, (a / m - b / n) / F.sqrt(variance)).alias("z"),
    )
