"""Recommended actions and the one-sentence client summary per flagged segment.

Both are row-wise expressions over one row per flagged segment that already
carries its best drivers (struct columns per kind), its volume mechanic and its
market comparison; no extra shuffle beyond those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.config import CHANGE_PCT, SEGMENT
from shiftlens.functions.exprs import zero_if_null
from shiftlens.functions.labels import percent_label, points_label
from shiftlens.operators.diagnose import VOLUME_TEXT, lookup, spend_change, volume_mechanic_expr

z = zero_if_null
T = CHANGE_PCT
# A creative group carrying at least this share is the main placement; when it decays, test new ones.
MAIN_CREATIVE_SHARE = 50.0
MAJOR_SHARE = 5.0


def _d(kind: str, field: str) -> Column:
    return z(f"{kind}.{field}")


def _action(code: str, present: Column, kind: str | None, name: Column, text: Column) -> Column:
    return F.when(present, F.struct(
        F.lit(code).alias("action"), F.lit(kind).cast("string").alias("object_kind"),
        name.cast("string").alias("object_name"), text.alias("text"),
    ))


def action_array(frame: DataFrame) -> Column:
    """Ordered action structs (action, object_kind, object_name, text) for one segment row.

    `frame` must carry the flag columns, driver structs per kind (campaign,
    media, creative, bundle, event) and near_market / market_cpi_chg_pct.
    """
    vm = volume_mechanic_expr(spend_change())
    dnu = z("dnu_chg_pct")
    keep_scaling = vm == "budget_up"
    has = {k: F.col(k).isNotNull() for k in ("campaign", "media", "creative", "bundle", "event")}
    creative_decay = has["creative"] & (_d("creative", "cpi_chg_pct") >= T) & (_d("creative", "ipm_chg_pct") <= -T)
    main_placement_tired = has["creative"] & (_d("creative", "curr_share") >= MAIN_CREATIVE_SHARE) & (_d("creative", "ipm_chg_pct") <= -T)

    def about(kind: str, template: str, *fields: str) -> Column:
        """The template with the driver's name and the changes of the given figures."""
        name = F.coalesce(F.col(f"{kind}.dim_name"), F.lit("(none)"))
        return F.format_string(template, name, *(percent_label(f"{kind}.{f}_chg_pct") for f in fields))

    def driver(code: str, present: Column, kind: str, text: Column) -> Column:
        return _action(code, has[kind] & present, kind, F.col(f"{kind}.dim_name"), text)

    fell = dnu <= -T
    items = [
        _action("keep_scaling", keep_scaling, None, F.lit(None), F.lit("Raise the budget further while CPI holds.")),
        driver("cut_dear_event", ~keep_scaling & (_d("event", "cpi_chg_pct") >= T), "event", about("event", "Spend less on event %s: CPI %s.", "cpi")),
        driver("cut_dear_campaign", ~keep_scaling & (_d("campaign", "cpi_chg_pct") >= T), "campaign",
               about("campaign", "Spend less on campaign %s: CPI %s.", "cpi")),
        _action("address_dnu_drop", fell & vm.isin("budget_down", "budget_down_cost_up"), None, F.lit(None),
                F.lit("Ask the account owner if the smaller budget was intended.")),
        _action("address_dnu_drop", fell & (vm == "cost_up"), None, F.lit(None), F.lit("Win back users by shifting budget to the cheapest sources.")),
        driver("block_dear_media", (_d("media", "cpm_chg_pct") >= T) | (_d("media", "cpi_chg_pct") >= T), "media",
               about("media", "Limit exchange %s: CPI %s, CPM %s.", "cpi", "cpm")),
        driver("block_dear_bundle", (_d("bundle", "cpi_chg_pct") >= T) & (_d("bundle", "curr_share") >= MAJOR_SHARE), "bundle",
               about("bundle", "Limit publisher app %s: CPI %s.", "cpi")),
        driver("remove_decaying_creative", creative_decay, "creative", about("creative", "Retire creative %s: CPI %s, IPM %s.", "cpi", "ipm")),
        _action("test_new_creatives", creative_decay | main_placement_tired, "creative", F.col("creative.dim_extra"),
                F.format_string("Test fresh creatives in placement %s.", F.coalesce(F.col("creative.dim_extra"), F.lit("(unknown)")))),
        _action("note_market_rise", F.coalesce(F.col("near_market"), F.lit(False)), None, F.lit(None),
                F.format_string("Expect part of the rise to stay: the whole market moved by %s.", percent_label("market_cpi_chg_pct"))),
    ]
    return F.array_compact(F.array(*items))


def recommended_actions(frame: DataFrame) -> DataFrame:
    """One row per flagged segment and action, in priority order (position 1..n)."""
    return frame.select(*SEGMENT, F.posexplode(action_array(frame)).alias("pos", "a")).select(
        *SEGMENT, (F.col("pos") + 1).cast("int").alias("position"), "a.action", "a.object_kind", "a.object_name", "a.text"
    )


def cost_cause(frame: DataFrame) -> Column:
    """What moved CPI, among the figures that moved it in the direction it went."""
    rose = z("cpi_chg_pct") > 0

    def pushes(kind: str, field: str, up: Column = rose) -> Column:
        change = _d(kind, field)
        return F.col(kind).isNotNull() & F.when(up, change >= T).otherwise(change <= -T)

    return (
        F.when(rose & F.coalesce(F.col("competition"), F.lit(False)), F.lit("competition for traffic"))
        .when(pushes("event", "cpi_chg_pct"), F.concat(F.lit("event "), F.col("event.dim_name")))
        .when(pushes("media", "cpm_chg_pct"), F.concat(F.lit("prices on exchange "), F.coalesce(F.col("media.dim_name"), F.lit("(none)"))))
        .when(pushes("creative", "ipm_chg_pct", ~rose), F.concat(F.lit("response to creative "), F.col("creative.dim_name")))
        .otherwise(F.lit("many small shifts"))
    )


def client_sentence(frame: DataFrame) -> Column:
    """New users and their cause, CPI and its cause, event and exchange figures, market gap, and the first action."""
    users = lookup(VOLUME_TEXT, volume_mechanic_expr(spend_change()))

    def figures(kind: str, label: str) -> Column:
        return F.when(F.col(kind).isNotNull(), F.format_string(
            label + " %s %.0f%% of spend at CPI %s", F.coalesce(F.col(f"{kind}.dim_name"), F.lit("(none)")), _d(kind, "curr_share"),
            percent_label(f"{kind}.cpi_chg_pct"),
        ))

    market = F.when(F.col("market_cpi_chg_pct").isNotNull(), F.format_string("%s against the market", points_label("gap_pp")))
    first_action = F.try_element_at(action_array(frame), F.lit(1))
    return F.concat_ws(
        "; ",
        F.format_string("%s %s: new users %s (%s)", F.coalesce(F.col("region"), F.lit("(no country)")), F.col("os"), percent_label("dnu_chg_pct"), users),
        F.format_string("CPI %s (%s)", percent_label("cpi_chg_pct"), cost_cause(frame)),
        figures("event", "event"), figures("media", "exchange"), F.coalesce(market, F.lit("no market figures")),
        F.concat(F.lit("next: "), F.coalesce(first_action["text"], F.lit("Watch another week."))),
    )


def client_summary(frame: DataFrame) -> DataFrame:
    """One sentence per flagged segment (country, OS and app)."""
    return frame.select(*SEGMENT, "mode", client_sentence(frame).alias("summary"))
