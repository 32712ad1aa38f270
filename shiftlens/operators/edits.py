"""Edit history: clean budget values, tie stopped traffic to logged edits, grade findings.

The edit log grows with campaigns. Joins go from the bounded side (at most two
suspected operations per chosen segment) to the log, and the per-operation
choice of edit is a `max_by` aggregate, never a sort of the log.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.config import CHANGE_PCT, DIMS, SEGMENT, Periods
from shiftlens.functions.exprs import exact_sum, join_segments, pct_change, ratio, round_half_away
from shiftlens.operators.breakdown import member_dims
from shiftlens.sources.sinks import store_once
from shiftlens.sources.unify import clean_numeric

EDIT_COLUMNS = (
    "edit_id", "edit_ts", "logged_at", "region", "os", "app_id", "entity_type", "entity_name",
    "field", "old_value", "new_value", "actor",
)
# Status values that stop delivery.
STOP_STATUSES = ("paused", "removed", "blocked")
BUDGET_FIELDS = ("daily_budget", "bid")
BUDGET_ENTITIES = ("campaign", "ad_group")


def normalize_os(c: Column) -> Column:
    """'android' / 'ios' in any case become 'Android' / 'iOS'; other values stay as stored."""
    low = F.lower(c)
    return F.when(low == "android", F.lit("Android")).when(low == "ios", F.lit("iOS")).otherwise(c)


def clean_edits(edit_log: DataFrame) -> DataFrame:
    """One row per edit_id (repeated rows are copies), os normalised, columns as stored."""
    return edit_log.withColumn("os", normalize_os(F.col("os"))).dropDuplicates(["edit_id"]).select(*EDIT_COLUMNS)


def budget_values_numeric(edit_log: DataFrame) -> DataFrame:
    """Budget and bid edits with their old and new values read as numbers (unreadable -> 0)."""
    return edit_log.filter(F.col("field").isin(*BUDGET_FIELDS)).select(
        "edit_id", "field", "old_value", "new_value",
        clean_numeric("old_value").alias("old_num"), clean_numeric("new_value").alias("new_num"),
    )


def edit_window(periods: Periods) -> tuple[dt.datetime, dt.datetime]:
    """[first day 00:00, day after the last day 00:00) of the compared periods."""
    start = dt.datetime.combine(periods.first_day, dt.time())
    end = dt.datetime.combine(periods.last_day + dt.timedelta(days=1), dt.time())
    return start, end


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def in_window(periods: Periods) -> Column:
    """Whether an edit was made within the compared periods."""
    start, end = edit_window(periods)
    ts = F.col("edit_ts")
    return (ts >= ntz(start)) & (ts < ntz(end))


def edited_names(ops: DataFrame, details: DataFrame, fact_creative: DataFrame, cmap: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """The names under which the edit log may know each suspected operation's object, as entity_name.

    Bundles and campaigns go by their own name. A creative member is a group, and edits name its single creatives.
    """
    groups = ops.where("detail_type = 'creative'").select(*SEGMENT, "position", "detail_type", "member_rank").join(
        details.select(*SEGMENT, "detail_type", "member_rank", *DIMS), [*SEGMENT, "detail_type", "member_rank"]
    ).join(cmap.select(*SEGMENT, F.col("campaign_name").alias("title")), list(SEGMENT))
    rows = fact_creative.where(periods.covers("date_utc") & periods.tag("date_utc").isNotNull()).select(
        F.col("campaign.title").alias("title"), *(c.alias(n) for c, n in zip(member_dims("creative"), DIMS)), F.col("creative.id").alias("entity_name")
    ).distinct()  # an index of names, so no delivery row is shuffled
    creatives = rows.join(groups, ["title", *DIMS]).select(*SEGMENT, "position", "detail_type", "entity_name").distinct()
    others = ops.where("detail_type <> 'creative'").select(*SEGMENT, "position", "detail_type", F.col("dim_name").alias("entity_name"))
    return others.unionByName(creatives)


def edit_matches(ops: DataFrame, names: DataFrame, edit_log: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Each suspected operation with the latest status edit that stopped its object (or NULLs).

    `names` comes from edited_names.
    """
    edits = edit_log.filter(
        (F.col("field") == "status") & F.col("new_value").isin(*STOP_STATUSES) & in_window(periods)
    ).select(
        F.col("region").alias("e_region"), F.lower("os").alias("e_os"), F.col("app_id").alias("e_app"),
        "entity_type", F.col("entity_name").alias("e_name"), "edit_id", "edit_ts", "old_value", "new_value",
    )
    keys = ops.select(*SEGMENT, "position", "detail_type", "dim_name")
    cond = (
        (F.col("e_region") == F.col("region")) & (F.col("e_app") == F.col("app_id")) & (F.col("e_os") == F.lower("os"))
        & (F.col("entity_type") == F.col("detail_type")) & (F.col("e_name") == F.col("entity_name"))
    )
    matched = edits.join(names, cond, "inner").groupBy(*SEGMENT, "position").agg(
        F.max_by(F.struct("edit_id", "edit_ts", "old_value", "new_value"), F.struct("edit_ts", "edit_id")).alias("m")
    )
    return keys.join(matched, [*SEGMENT, "position"], "left").select(
        *SEGMENT, "position", "detail_type", "dim_name", "m.edit_id", "m.edit_ts", "m.old_value", "m.new_value"
    )


def budget_changes(flags: DataFrame, edit_log: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Per flagged segment and edited campaign or ad group: budget from A (first edit) to B (last edit)."""
    edits = edit_log.filter(
        (F.col("field") == "daily_budget") & F.col("entity_type").isin(*BUDGET_ENTITIES) & in_window(periods)
    ).dropDuplicates(["edit_id"]).select(
        F.col("region").alias("e_region"), F.lower("os").alias("e_os"), F.col("app_id").alias("e_app"),
        "entity_type", "entity_name", "edit_id", "edit_ts",
        clean_numeric("old_value").alias("old_num"), clean_numeric("new_value").alias("new_num"),
    )
    segs = flags.select(*SEGMENT)
    cond = (F.col("e_region") == F.col("region")) & (F.col("e_app") == F.col("app_id")) & (F.col("e_os") == F.lower("os"))
    order = F.struct("edit_ts", "edit_id")
    return edits.join(segs, cond, "inner").groupBy(*SEGMENT, "entity_type", "entity_name").agg(
        F.min_by("old_num", order).alias("budget_from"),
        F.max_by("new_num", order).alias("budget_to"),
        F.count(F.lit(1)).alias("n_edits"),
    )


def evidence_grades(ops: DataFrame, matches: DataFrame, flags: DataFrame) -> DataFrame:
    """confirmed (edit found, direction agrees), likely (no edit, agrees) or correlated.

    Agreement: a dear exit while CPI fell, or a cheap exit while CPI rose.
    """
    f = flags.select(*SEGMENT, F.col("cpi_chg_pct").alias("seg_cpi_chg"))
    m = matches.select(*SEGMENT, "position", "edit_id")
    rows = ops.join(m, [*SEGMENT, "position"], "left").join(f, list(SEGMENT), "left")
    cpi = F.coalesce(F.col("seg_cpi_chg"), F.lit(0.0))
    agrees = ((F.col("cost_mode") == "high") & (cpi <= -CHANGE_PCT)) | ((F.col("cost_mode") == "low") & (cpi >= CHANGE_PCT))
    grade = (
        F.when(F.col("edit_id").isNotNull() & agrees, F.lit("confirmed"))
        .when(F.col("edit_id").isNull() & agrees, F.lit("likely"))
        .otherwise(F.lit("correlated"))
    )
    return rows.select(*SEGMENT, "position", agrees.alias("agrees"), grade.alias("grade"))


def edit_impact(edit_log: DataFrame, facts: dict[str, DataFrame], campaigns: DataFrame, regions: DataFrame,
                first_day: dt.date | None, last_day: dt.date | None, days: int = 7) -> DataFrame:
    """Per edit, the edited object's spend and its segment's cost per new user in the `days` days before and after.

    `facts` maps each entity type to its delivery rows; other types have no object spend. Every edit lists its days, and the daily
    sums of objects and segments are joined to them by equal keys. `complete` tells whether first_day to last_day, the
    days that all region tables hold, span both weeks.
    """
    edits = store_once(clean_edits(edit_log).withColumn("day", F.to_date("edit_ts")))
    around = F.expr(f"filter(transform(sequence(-{days}, {days}), n -> struct(date_add(day, n) AS on, n > 0 AS later)), d -> d.on <> day)")
    nearby = edits.where("region is not null").select("edit_id", *SEGMENT, "entity_type", "entity_name", F.inline(around))
    first, last = edits.agg(F.date_sub(F.min("day"), days), F.date_add(F.max("day"), days)).first()

    entity = ["entity_type", "entity_name"]
    own_name = {"campaign": F.col("campaign.title"), "creative": F.col("creative.id"), "bundle": F.col("publisher.app_market_bundle")}
    spent = reduce(DataFrame.unionByName, (
        fact.where(F.col("date_utc").between(F.lit(first), F.lit(last)))
        .select(F.lit(kind).alias("entity_type"), own_name[kind].alias("entity_name"), F.col("campaign.title").alias("campaign_name"),
                F.col("date_utc").alias("on"), "gross_spend_usd")
        .groupBy(*entity, "campaign_name", "on").agg(exact_sum("gross_spend_usd").alias("spend"))
        for kind, fact in facts.items()
    )).join(nearby.select(*entity, "on").distinct(), [*entity, "on"], "left_semi")
    titles = campaigns.select(*SEGMENT, "campaign_name").distinct()
    objects = nearby.select(*SEGMENT, *entity).distinct()
    of_object = spent.join(titles, "campaign_name").join(objects, [*SEGMENT, *entity], "left_semi").groupBy(*SEGMENT, *entity, "on").agg(
        exact_sum("spend").alias("spend")
    )
    of_segment = regions.where(F.col("p_date").between(F.lit(first), F.lit(last))).groupBy(*SEGMENT, F.col("p_date").alias("on")).agg(
        exact_sum("spend").alias("cost"), exact_sum("dnu").alias("dnu")
    )
    daily = nearby.join(of_object, [*SEGMENT, *entity, "on"], "left").join(of_segment, [*SEGMENT, "on"], "left")
    sums = daily.groupBy("edit_id").agg(*(
        exact_sum(F.when(F.col("later") == later, F.col(name))).alias(f"{name}_{label}")
        for name in ("spend", "cost", "dnu") for label, later in (("before", False), ("after", True))
    ))
    has_object = F.col("region").isNotNull() & F.col("entity_type").isin(*facts)
    cpi = {w: ratio(F.coalesce(f"cost_{w}", F.lit(0.0)), f"dnu_{w}") for w in ("before", "after")}
    covered = (F.date_sub("day", days) >= F.lit(first_day)) & (F.date_add("day", days) <= F.lit(last_day))
    return edits.join(sums, "edit_id", "left").select(
        "edit_id", "edit_ts", *SEGMENT, "entity_type", "entity_name", "field", "old_value", "new_value",
        *(F.when(has_object, F.coalesce(f"spend_{w}", F.lit(0.0))).alias(f"object_spend_{w}") for w in cpi),
        *(c.alias(f"segment_cpi_{w}") for w, c in cpi.items()), pct_change(cpi["after"], cpi["before"]).alias("segment_cpi_chg_pct"),
        F.coalesce(covered, F.lit(False)).alias("complete"),
    )


def daily_budget_use(campaigns: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Per campaign and day, the spend, the daily budget in force and the share of it that was spent.

    In force is what the last edit up to that day set (`set_at` tells when), or before the first edit the value that it replaced. Days and edits of a campaign
    meet in one order of time, so each day finds its edits without a join. Unreadable and zero budgets are NULL; edits without region or app fit no campaign.
    """
    name = [*SEGMENT, "campaign_name"]
    days = campaigns.where("campaign_name <> ''").groupBy(*name, "p_date").agg(exact_sum("spend").alias("spend"))
    wanted = edit_log.where((F.col("field") == "daily_budget") & (F.col("entity_type") == "campaign") & F.col("region").isNotNull() & F.col("app_id").isNotNull())
    changes = clean_edits(wanted).select(*SEGMENT, F.col("entity_name").alias("campaign_name"), F.to_date("edit_ts").alias("p_date"), F.struct(
        "edit_ts", "edit_id", clean_numeric("old_value").alias("old"), clean_numeric("new_value").alias("new")
    ).alias("edit"))
    in_time = Window.partitionBy(*name).orderBy("p_date", F.col("edit").isNull(), "edit.edit_ts", "edit.edit_id")
    earlier, later = in_time.rowsBetween(Window.unboundedPreceding, 0), in_time.rowsBetween(0, Window.unboundedFollowing)
    both = days.withColumn("is_day", F.lit(True)).unionByName(changes, allowMissingColumns=True).select(
        "*", F.last("edit", ignorenulls=True).over(earlier).alias("last"), F.first("edit", ignorenulls=True).over(later).alias("next")
    )
    budget = F.nullif(F.when(F.col("last").isNotNull(), F.col("last.new")).otherwise(F.col("next.old")), F.lit(0.0))
    return both.where("is_day").select(*name, "p_date", "spend", budget.alias("budget"), F.col("last.edit_ts").alias("set_at"),
                                       (100 * ratio("spend", budget)).alias("use_pct"))


def move_onset(flags: DataFrame, rows: DataFrame, edit_log: DataFrame, periods: Periods = Periods(), days: int = 7) -> DataFrame:
    """When each flagged move began: the day whose `days` days from it on differ most from those before, in the flag's direction, and the edits made then.

    `rows` are unified region rows of the periods. Every day of a segment counts for the onsets near it, so the windows are sums over equal keys.
    Edits count from the day before the onset on. Without a defined change all figures are NULL.
    """
    first, last = periods.first_day + dt.timedelta(days=days), periods.last_day - dt.timedelta(days=days - 1)
    daily = rows.groupBy(*SEGMENT, "p_date").agg(exact_sum("spend").alias("spend"), exact_sum("dnu").alias("dnu"))
    near = F.expr(f"transform(sequence({1 - days}, {days}), n -> struct(date_add(p_date, n) AS onset_date, n > 0 AS is_before))")
    sides = join_segments(flags.select(*SEGMENT, "direction"), daily).select("*", F.inline(near)).where(F.col("onset_date").between(F.lit(first), F.lit(last)))
    sums = sides.groupBy(*SEGMENT, "direction", "onset_date").agg(*(
        F.coalesce(exact_sum(F.when(F.col("is_before") == before, F.col(m))), F.lit(0.0)).alias(f"{side}_{m}")
        for side, before in (("before", True), ("after", False)) for m in ("spend", "dnu")
    ))
    value = {s: F.when(F.col("direction").startswith("cpi"), ratio(f"{s}_spend", f"{s}_dnu")).otherwise(F.col(f"{s}_dnu")) for s in ("before", "after")}
    changes = sums.select(*SEGMENT, "onset_date", *(v.alias(f"{s}_value") for s, v in value.items()), F.col("direction").endswith("up").alias("is_up"))
    changes = changes.withColumn("change_pct", pct_change("after_value", "before_value")).where("change_pct is not null")
    size = round_half_away(F.when(F.col("is_up"), F.col("change_pct")).otherwise(-F.col("change_pct")), 6)
    figures = ("onset_date", "before_value", "after_value", "change_pct")
    onsets = changes.groupBy(*SEGMENT).agg(F.min_by(F.struct(*figures), F.struct(-size, "onset_date")).alias("onset"))
    found = join_segments(flags.select(*SEGMENT, "direction"), onsets).select(*SEGMENT, "direction", *(F.col(f"onset.{c}").alias(c) for c in figures))
    made = edit_log.select(*SEGMENT, "edit_id", F.explode(F.array(F.to_date("edit_ts"), F.date_add(F.to_date("edit_ts"), 1))).alias("onset_date"))
    edits = made.withColumn("os", normalize_os(F.col("os"))).groupBy(*SEGMENT, "onset_date").agg(F.sort_array(F.collect_set("edit_id")).alias("edit_ids"))
    return found.join(edits, [*SEGMENT, "onset_date"], "left").select(
        *SEGMENT, "direction", *figures, F.coalesce("edit_ids", F.array().cast("array<bigint>")).alias("edit_ids")
    )
