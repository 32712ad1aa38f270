"""The report per country: what its flagged segments add up to, what drove the move, and one sentence for the client.

A country's figures are sums over its flagged segments, so large segments weigh more. Its drivers are chosen among
events and exchanges over all of its campaigns, each delivery row counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.config import SEGMENT, Periods
from shiftlens.functions.exprs import exact_sum, pct_change
from shiftlens.functions.labels import percent_label, points_label, rate_label
from shiftlens.operators import advice, breakdown, detect
from shiftlens.operators.diagnose import VOLUME_TEXT, lookup, mode_expr, score_expr, spend_change, volume_mechanic_expr
from shiftlens.operators.market import market_period_metrics

SUMS = ("prev_spend", "curr_spend", "prev_dnu", "curr_dnu")


def country_totals(flags: DataFrame) -> DataFrame:
    """Per region, NULL included: number of flags, sums, costs and changes over its flagged segments, with mode and dnu_cause. Unrounded."""
    sums = flags.groupBy("region").agg(F.count("*").alias("n_flags"), *(exact_sum(c).alias(c) for c in SUMS))
    return detect.segment_metrics(sums).withColumns({
        "spend_chg_pct": spend_change(), "mode": mode_expr("cpi_chg_pct"), "dnu_cause": volume_mechanic_expr(spend_change()),
    })


def country_drivers(totals: DataFrame, cmap: DataFrame, fact_core: DataFrame, periods: Periods) -> DataFrame:
    """Per region with members, the event and the exchange (struct columns) most likely to drive its move.

    `cmap` gives the campaigns of the flagged segments. Members with too little spend are left out; equal scores go to the lower name, NULL last.
    """
    # A country is a segment of its own here, with all systems and apps together.
    campaigns = cmap.select(F.col("region").alias("segment_key"), "region", F.lit("").alias("os"), F.lit("").alias("app_id"), "campaign_name").distinct()
    delivery = breakdown.member_period_totals({"campaign": fact_core, "media": fact_core}, campaigns, periods)
    counts = [c for c in delivery.columns if c.startswith(("prev_", "curr_")) and "spend" not in c]
    member = F.when(F.col("detail_type") == "media", F.col("dim_name")).otherwise(F.col("dim_sub"))
    kind = F.when(F.col("detail_type") == "media", "exchange").otherwise("event")
    members = delivery.groupBy(kind.alias("detail_type"), *SEGMENT, member.alias("dim_name")).agg(
        *(exact_sum(f"{p}_spend").alias(f"{p}_spend") for p in ("prev", "curr")), *(F.sum(c).alias(c) for c in counts)
    )
    scored = breakdown.member_metrics(members).join(totals.select("region", "mode"), "region").withColumn("score", score_expr(F.col("mode")))
    rank = F.struct(F.col("curr_spend") <= 0, -F.col("score"), F.col("dim_name").isNull(), "dim_name")
    figures = F.struct("dim_name", "curr_share", "cpi_chg_pct", "curr_cpm", "cpm_chg_pct")
    return scored.where("curr_spend > 0 or prev_spend > 0").groupBy("region").agg(*(
        F.min_by(figures, F.when(F.col("detail_type") == kind, rank)).alias(kind) for kind in ("event", "exchange")
    ))


def country_figures(flags: DataFrame, cmap: DataFrame, fact_core: DataFrame, market_daily: DataFrame, periods: Periods) -> DataFrame:
    """One row per region with flags: its totals, the driving event and exchange, and the market of its flagged systems. Unrounded.

    `flags` are unrounded, and `cmap` covers all of them.
    """
    totals = country_totals(flags)
    flagged = flags.select("region", "os").distinct()
    market = market_period_metrics(market_daily.join(flagged, ["region", "os"], "left_semi").withColumn("os", F.lit("")), periods)
    market = market.select("region", F.col("cpi_chg_pct").alias("market_cpi_chg_pct"), F.col("cpm_chg_pct").alias("market_cpm_chg_pct"))
    return totals.join(country_drivers(totals, cmap, fact_core, periods), "region", "left").join(market, "region", "left").select(
        "region", "n_flags", "prev_spend", "curr_spend", "spend_chg_pct", "prev_dnu", "curr_dnu", "dnu_chg_pct", "prev_cpi", "curr_cpi", "cpi_chg_pct",
        "mode", "dnu_cause",
        *(c for k in ("event", "exchange") for c in (F.col(f"{k}.dim_name").alias(k), *(F.col(f"{k}.{m}").alias(f"{k}_{m}") for m in ("curr_share", "cpi_chg_pct")))),
        F.col("exchange.curr_cpm").alias("exchange_curr_cpm"), F.col("exchange.cpm_chg_pct").alias("exchange_cpm_chg_pct"),
        "market_cpi_chg_pct", "market_cpm_chg_pct", (F.col("cpi_chg_pct") - F.col("market_cpi_chg_pct")).alias("gap_pp"),
    )


def _heaviest(frame: DataFrame, name: str, text: Column) -> DataFrame:
    """Per region, the text that the segments with most of the current spend agree on; ties go to the first in order."""
    spent = frame.select("region", text.alias(name), "curr_spend").where(F.col(name).isNotNull()).groupBy("region", name).agg(exact_sum("curr_spend").alias("spend"))
    return spent.groupBy("region").agg(F.min_by(name, F.struct(-F.col("spend"), name)).alias(name))


def country_sentences(figures: DataFrame, frame: DataFrame) -> DataFrame:
    """region, n_flags, mode and summary: one sentence to copy per flagged country.

    It names in turn new users and their cause, CPI and its cause, the main event and exchange, the market and the next action. `frame` is the advice frame of the
    segments: the cause is the one behind most of the spend in segments whose CPI moved as the country's did, and the action the
    one first in order for most of the spend.
    """
    rose = F.col("cpi_chg_pct") > 0
    same_way = frame.join(figures.select(F.col("region").alias("_region"), rose.alias("_rose")), F.expr("region <=> _region"))
    causes = _heaviest(same_way, "cause", F.when(rose == F.col("_rose"), advice.cost_cause(frame)))
    actions = _heaviest(frame, "next", F.try_element_at(advice.action_array(frame), F.lit(1))["text"])
    rows = figures
    for part in (causes, actions):
        rows = rows.join(part.withColumnRenamed("region", "_region"), F.expr("region <=> _region"), "left").drop("_region")

    def member(kind: str, label: str, *more: Column) -> Column:
        shown = F.format_string(label + " %s %.1f%% of spend, CPI %s", F.coalesce(F.col(kind), F.lit("(none)")), f"{kind}_curr_share", percent_label(f"{kind}_cpi_chg_pct"))
        return F.when(F.col(f"{kind}_curr_share").isNotNull(), F.concat(shown, *more))

    cpm = F.concat(F.lit(", CPM "), rate_label("exchange_curr_cpm"), F.lit(" ("), percent_label("exchange_cpm_chg_pct"), F.lit(")"))
    market = F.format_string("market CPI %s, %s against it", percent_label("market_cpi_chg_pct"), points_label("gap_pp"))
    sentence = F.concat_ws(
        "; ",
        F.format_string("%s: new users %s (%s)", F.coalesce(F.col("region"), F.lit("(no country)")), percent_label("dnu_chg_pct"), lookup(VOLUME_TEXT, F.col("dnu_cause"))),
        F.format_string("CPI %s (%s)", percent_label("cpi_chg_pct"), F.coalesce("cause", F.lit("many small shifts"))),
        member("event", "event"), member("exchange", "exchange", cpm),
        F.when(F.col("gap_pp").isNotNull(), market).otherwise("no market figures"),
        F.concat(F.lit("next: "), F.coalesce("next", F.lit("Watch another week."))),
    )
    return rows.select("region", "n_flags", "mode", sentence.alias("summary"))
