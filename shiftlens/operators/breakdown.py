"""Break down: split each chosen segment's delivery by campaign, exchange, creative and bundle.

Plan, per fact table (a fact serving two kinds is scanned once):

1. scan only the compared days and the needed (nested) columns;
2. drop rows of unmapped titles by a semi-join with the stored campaign map, which
   the planner broadcasts while the map is small;
3. pre-aggregate by (title, member, period) *before* any shuffle, so a hot
   title or bundle collapses to one row per member on the map side;
4. join the aggregated rows to the campaign map (one title may serve several
   segments and counts in full in each), then sum per segment and member.

The member totals are stored once by the caller; shares use per-segment totals
from an aggregate joined back (not a window), so no task ever holds all members
of one large segment; the top-12 cut is a `row_number` filter that Spark turns
into a partial WindowGroupLimit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.config import (
    CURRENT,
    DIMS,
    KINDS,
    MIN_MEMBER_SPEND,
    PREVIOUS,
    SEGMENT,
    TOP_MEMBERS,
    Periods,
)
from shiftlens.functions.exprs import Expr, exact_sum, pct_change, per_mille, ratio, round_half_away

UNKNOWN = "(unknown)"

DETAIL_COLUMNS = (
    "segment_key", "region", "os", "app_id", "dim_name", "dim_sub", "dim_extra", "member_rank",
    "prev_spend", "curr_spend", "prev_share", "curr_share", "share_chg_pp", "prev_installs", "curr_installs",
    "prev_cpi", "curr_cpi", "cpi_chg_pct", "prev_cpm", "curr_cpm", "cpm_chg_pct",
    "prev_ipm", "curr_ipm", "ipm_chg_pct",
)
# Output rounding of breakdown rows: digits per column.
DETAIL_DIGITS = {
    "prev_spend": 2, "curr_spend": 2, "prev_share": 2, "curr_share": 2, "share_chg_pp": 2,
    "prev_cpi": 4, "curr_cpi": 4, "cpi_chg_pct": 1, "prev_cpm": 4, "curr_cpm": 4, "cpm_chg_pct": 1,
    "prev_ipm": 4, "curr_ipm": 4, "ipm_chg_pct": 1,
}
ALL_MEMBER_COLUMNS = (
    "detail_type", "region", "os", "app_id", "dim_name", "dim_sub", "dim_extra",
    "prev_spend", "curr_spend", "prev_installs", "curr_installs", "prev_impressions", "curr_impressions",
    "prev_share", "curr_share", "prev_cpi", "curr_cpi", "prev_cpm", "curr_cpm", "prev_ipm", "curr_ipm",
)


def check_kind(kind: str) -> str:
    """The kind itself, or ValueError for an unknown detail type."""
    if kind not in KINDS:
        raise ValueError(f"unknown detail type {kind!r}; expected one of {KINDS}")
    return kind


def member_dims(kind: str) -> tuple[Column, Column, Column]:
    """(dim_name, dim_sub, dim_extra) of a fact row for one kind of member."""
    check_kind(kind)
    none = F.lit(None).cast("string")
    if kind == "campaign":
        return (
            F.col("campaign.title"),
            F.coalesce(F.col("campaign.payout_event"), F.col("campaign.kpi_actions"), F.lit("n/a")),
            none,
        )
    if kind == "media":
        return F.col("exchange"), F.lit("exchange"), none
    if kind == "creative":
        return (
            F.coalesce(F.col("creative.group_title"), F.col("creative.title"), F.col("creative.id"), F.lit(UNKNOWN)),
            F.coalesce(F.col("creative.format"), F.lit(UNKNOWN)),
            F.coalesce(F.col("creative.inventory_format"), F.lit(UNKNOWN)),
        )
    return F.coalesce(F.col("publisher.app_market_bundle"), F.lit(UNKNOWN)), F.lit("bundle"), none


def project_dimension(fact: DataFrame, kinds: tuple[str, ...] | str) -> DataFrame:
    """Fact rows as (detail_type, title, date_utc, dim_name, dim_sub, dim_extra, measures).

    With several kinds, each row is emitted once per kind from a single scan.
    """
    kinds = (kinds,) if isinstance(kinds, str) else tuple(kinds)
    measures = [
        F.col("gross_spend_usd").cast("double").alias("spend"),
        F.col("installs").cast("long").alias("installs"),
        F.col("impressions").cast("long").alias("impressions"),
    ]
    if len(kinds) == 1:
        name, sub, extra = member_dims(kinds[0])
        return fact.select(
            F.lit(kinds[0]).alias("detail_type"), F.col("campaign.title").alias("title"), "date_utc",
            name.alias("dim_name"), sub.alias("dim_sub"), extra.alias("dim_extra"), *measures,
        )
    members = F.array(*[
        F.struct(F.lit(k).alias("detail_type"), *[c.alias(n) for c, n in zip(member_dims(k), DIMS)])
        for k in kinds
    ])
    return fact.select(
        F.col("campaign.title").alias("title"), "date_utc", F.explode(members).alias("m"), *measures
    ).select("m.detail_type", "title", "date_utc", "m.dim_name", "m.dim_sub", "m.dim_extra", "spend", "installs", "impressions")


def campaign_map(top: DataFrame, campaigns_unified: DataFrame) -> DataFrame:
    """Distinct (segment, campaign_name) pairs of the segments in `top`: non-empty names with positive spend."""
    spent = campaigns_unified.filter(
        F.col("campaign_name").isNotNull()
        & (F.col("campaign_name") != "")
        & (F.coalesce(F.col("spend"), F.lit(0.0)) > 0)
    ).select(*SEGMENT, "campaign_name")
    segments = top.select("segment_key", *SEGMENT)
    return spent.join(segments, list(SEGMENT), "inner").select(
        "segment_key", *SEGMENT, "campaign_name"
    ).distinct()


def _sum(measure: str, value: Expr) -> Column:
    return exact_sum(value) if measure == "spend" else F.sum(value)


def _period_sums(measures: tuple[str, ...]) -> list[Column]:
    """Partial sums of each period."""
    periods = {"prev": PREVIOUS, "curr": CURRENT}
    return [_sum(m, F.when(F.col("period") == period, F.col(m))).alias(f"{p}_{m}") for m in measures for p, period in periods.items()]


MEASURES = ("spend", "installs", "impressions")


def member_period_totals(facts: Mapping[str, DataFrame], cmap: DataFrame, periods: Periods) -> DataFrame:
    """Per detail_type, segment and member: period sums of spend, installs and impressions.

    `facts` maps each kind to its fact DataFrame; kinds given the same
    DataFrame object are read in one scan. Sums are 0 for an absent period.
    Rows of unmapped titles are dropped by a semi-join, which the planner broadcasts where the stored map is small.
    """
    by_source: dict[int, tuple[DataFrame, list[str]]] = {}
    for kind, fact in facts.items():
        check_kind(kind)
        by_source.setdefault(id(fact), (fact, []))[1].append(kind)

    titles = cmap.select(F.col("campaign_name").alias("title")).distinct()
    parts = []
    for fact, kinds in by_source.values():
        rows = project_dimension(fact.filter(periods.covers("date_utc")), tuple(kinds))
        rows = rows.withColumn("period", periods.tag("date_utc")).filter(F.col("period").isNotNull())
        rows = rows.join(titles, "title", "left_semi")
        parts.append(rows.groupBy("detail_type", "title", *DIMS).agg(*_period_sums(MEASURES)))
    pre = parts[0]
    for p in parts[1:]:
        pre = pre.unionByName(p)

    joined = pre.join(cmap, pre["title"] == cmap["campaign_name"], "inner")
    zero = {m: F.lit(0.0) if m == "spend" else F.lit(0).cast("long") for m in MEASURES}
    sums = [F.coalesce(_sum(m, f"{p}_{m}"), zero[m]).alias(f"{p}_{m}") for m in MEASURES for p in ("prev", "curr")]
    return joined.groupBy("detail_type", "segment_key", *SEGMENT, *DIMS).agg(*sums)


def material_members(df: DataFrame, min_spend: float = MIN_MEMBER_SPEND) -> DataFrame:
    """Members with spend of at least min_spend in either period."""
    return df.filter((F.col("prev_spend") >= min_spend) | (F.col("curr_spend") >= min_spend))


def spend_share(df: DataFrame) -> DataFrame:
    """Member share of its segment's spend per period (percent) and the change in points.

    Segment totals come from an aggregate joined back on (detail_type, segment).
    """
    keys = ["detail_type", *SEGMENT]
    totals = df.groupBy(*keys).agg(
        exact_sum("prev_spend").alias("_prev_total"), exact_sum("curr_spend").alias("_curr_total")
    )
    cond = (
        (df["detail_type"] == totals["detail_type"])
        & (df["region"] == totals["region"])
        & (df["os"] == totals["os"])
        & (df["app_id"] == totals["app_id"])
    )
    out = df.join(totals, cond, "inner").drop(totals["detail_type"], totals["region"], totals["os"], totals["app_id"])
    return (
        out.withColumn("prev_share", F.lit(100.0) * ratio("prev_spend", "_prev_total"))
        .withColumn("curr_share", F.lit(100.0) * ratio("curr_spend", "_curr_total"))
        .withColumn("share_chg_pp", F.col("curr_share") - F.col("prev_share"))
        .drop("_prev_total", "_curr_total")
    )


def unit_metrics(df: DataFrame) -> DataFrame:
    """CPI, CPM and IPM per period and their percent changes, from unrounded sums."""
    out = df
    for p in ("prev", "curr"):
        out = (
            out.withColumn(f"{p}_cpi", ratio(f"{p}_spend", f"{p}_installs"))
            .withColumn(f"{p}_cpm", per_mille(f"{p}_spend", f"{p}_impressions"))
            .withColumn(f"{p}_ipm", per_mille(f"{p}_installs", f"{p}_impressions"))
        )
    for m in ("cpi", "cpm", "ipm"):
        out = out.withColumn(f"{m}_chg_pct", pct_change(f"curr_{m}", f"prev_{m}"))
    return out


def member_order() -> list[Column]:
    """Larger of the two periods' spend first; ties by the member's names, NULLs last."""
    return [
        F.greatest(F.col("prev_spend"), F.col("curr_spend")).desc(),
        F.col("dim_name").asc_nulls_last(),
        F.col("dim_sub").asc_nulls_last(),
        F.col("dim_extra").asc_nulls_last(),
    ]


def top_members(df: DataFrame, k: int = TOP_MEMBERS) -> DataFrame:
    """The first k members per kind and segment, with member_rank 1..k."""
    w = Window.partitionBy("detail_type", *SEGMENT).orderBy(*member_order())
    return df.withColumn("member_rank", F.row_number().over(w)).filter(F.col("member_rank") <= k)


def member_metrics(member_totals: DataFrame, min_spend: float = MIN_MEMBER_SPEND) -> DataFrame:
    """Every material member of every kind, unrounded, with shares, rates and changes."""
    return unit_metrics(spend_share(material_members(member_totals, min_spend)))


def breakdown_details(metrics: DataFrame, k: int = TOP_MEMBERS) -> DataFrame:
    """The details table from member_metrics: top k members per kind and segment, rounded for output."""
    ranked = top_members(metrics, k)
    rounded = ranked.withColumns({c: round_half_away(c, d) for c, d in DETAIL_DIGITS.items()})
    return rounded.select("detail_type", *DETAIL_COLUMNS)


def order_details(details: DataFrame) -> DataFrame:
    """Details in display order: segment, kind, member rank."""
    return details.orderBy(
        *[F.col(c).asc_nulls_last() for c in SEGMENT], F.col("detail_type"), F.col("member_rank")
    )


def with_impressions(campaign_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Campaign breakdown rows with their period impressions, looked up in the unrounded member
    table (one row per member, so the join keeps the row count)."""
    keys = ["detail_type", *SEGMENT, *DIMS]
    imps = members.select(*keys, "prev_impressions", "curr_impressions")
    cond = None
    for k in keys:
        c = campaign_rows[k].eqNullSafe(imps[k])
        cond = c if cond is None else cond & c
    joined = campaign_rows.join(imps, cond, "left")
    return joined.select(campaign_rows["*"], imps["prev_impressions"], imps["curr_impressions"])


def event_rollup(campaign_rows: DataFrame, carry_impressions: bool = False) -> DataFrame:
    """Regroup each segment's campaign rows by conversion event.

    Input: rounded campaign breakdown rows (at most k per segment), so the
    per-segment windows here see a bounded number of rows. A zero installs
    count gives CPI 0, and a zero previous CPI gives a NULL change. Breakdown
    rows carry no impressions, so event CPM and IPM are 0; with
    carry_impressions the rows must hold prev/curr_impressions (see
    with_impressions) and the events also get CPM and IPM per period and
    their changes.
    """
    event = F.when(
        F.col("dim_sub").isNull() | (F.col("dim_sub") == "") | (F.col("dim_sub") == "NULL"), F.lit("n/a")
    ).otherwise(F.col("dim_sub"))
    grouped = campaign_rows.withColumn("event", event).groupBy(*SEGMENT, "event").agg(
        F.min("member_rank").alias("event_rank"),
        exact_sum(F.coalesce(F.col("prev_spend"), F.lit(0.0))).alias("prev_spend"),
        exact_sum(F.coalesce(F.col("curr_spend"), F.lit(0.0))).alias("curr_spend"),
        F.sum(F.coalesce(F.col("prev_installs"), F.lit(0))).cast("long").alias("prev_installs"),
        F.sum(F.coalesce(F.col("curr_installs"), F.lit(0))).cast("long").alias("curr_installs"),
        *([F.sum(F.coalesce(F.col(f"{p}_impressions"), F.lit(0))).cast("long").alias(f"{p}_impressions") for p in ("prev", "curr")]
          if carry_impressions else []),
    )
    seg = Window.partitionBy(*SEGMENT)
    zero = F.lit(0.0)

    def share(p: str) -> Column:
        return F.coalesce(F.lit(100.0) * ratio(f"{p}_spend", exact_sum(f"{p}_spend", seg)), zero)

    def cpi(p: str) -> Column:
        return F.coalesce(ratio(f"{p}_spend", f"{p}_installs"), zero)

    out = (
        grouped.withColumn("prev_share", share("prev"))
        .withColumn("curr_share", share("curr"))
        .withColumn("share_chg_pp", F.col("curr_share") - F.col("prev_share"))
        .withColumn("prev_cpi", cpi("prev"))
        .withColumn("curr_cpi", cpi("curr"))
        .withColumn("cpi_chg_pct", pct_change("curr_cpi", "prev_cpi"))
    )
    cols = [
        *SEGMENT, "event", F.col("event_rank").cast("int").alias("event_rank"), "prev_spend", "curr_spend",
        "prev_installs", "curr_installs", "prev_share", "curr_share", "share_chg_pp",
        "prev_cpi", "curr_cpi", "cpi_chg_pct",
    ]
    if not carry_impressions:
        return out.withColumns({"curr_cpm": zero, "curr_ipm": zero}).select(*cols, "curr_cpm", "curr_ipm")
    for p in ("prev", "curr"):
        out = out.withColumns({
            f"{p}_cpm": F.coalesce(per_mille(f"{p}_spend", f"{p}_impressions"), zero),
            f"{p}_ipm": F.coalesce(per_mille(f"{p}_installs", f"{p}_impressions"), zero),
        })
    out = out.withColumns({m: pct_change(f"curr_{m[:3]}", f"prev_{m[:3]}") for m in ("cpm_chg_pct", "ipm_chg_pct")})
    return out.select(*cols, "curr_cpm", "curr_ipm", "prev_impressions", "curr_impressions",
                      "prev_cpm", "cpm_chg_pct", "prev_ipm", "ipm_chg_pct")
