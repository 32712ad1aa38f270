"""DuckDB statements that state what the jobs return, used to test them.

Each constant is one self-contained SELECT over the input tables registered as
views under their own names, for the default periods. They are written
independently of the Spark code (plain SQL, window functions instead of the
aggregate-and-join plans), and share the same rounding rule: half away from
zero on the binary value.
"""

from __future__ import annotations

PREV_START, PREV_END, CURR_START, CURR_END = "2026-06-14", "2026-06-27", "2026-06-28", "2026-07-11"


def rnd(x: str, n: int) -> str:
    return f"(sign({x}) * floor(abs({x}) * {10 ** n}.0 + 0.5) / {10 ** n}.0 + 0.0)"


def div(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def chg(c: str, p: str) -> str:
    return f"(({div(c, p)} - 1) * 100)"


def period(col: str, ps: str = PREV_START, pe: str = PREV_END, cs: str = CURR_START, ce: str = CURR_END) -> str:
    return (f"CASE WHEN {col} BETWEEN DATE '{cs}' AND DATE '{ce}' THEN 'current' "
            f"WHEN {col} BETWEEN DATE '{ps}' AND DATE '{pe}' THEN 'previous' END")


def micro(col: str) -> str:
    """A double measure as whole micro-units, summed exactly."""
    return f"CAST(floor(CAST({col} AS DOUBLE) * 1000000.0 + 0.5) AS BIGINT)"


def isum(col: str, p: str) -> str:
    """Period sum of an integer measure."""
    return f"CAST(COALESCE(SUM(CASE WHEN f.period = '{p}' THEN {col} END), 0) AS BIGINT)"


def psum(col: str, p: str) -> str:
    """Period sum; double measures are summed as exact micro-unit integers, then read back as doubles."""
    return f"COALESCE(SUM(CASE WHEN period = '{p}' THEN {micro(col)} END) / 1000000.0, 0)"


def xsum(col: str, over: str = "") -> str:
    """Exact sum of a double column (optionally a window sum), read back as a double."""
    window = f" OVER ({over})" if over else ""
    return f"(SUM({micro(col)}){window} / 1000000.0)"


def region_src(ps: str = PREV_START, ce: str = CURR_END) -> str:
    return f"""
region_src AS (
  SELECT region, 'Android' AS os, CAST(app_id AS VARCHAR) AS app_id, p_date, spend, dnu FROM android_region_daily
  UNION ALL
  SELECT region, 'iOS', CAST(app_id AS VARCHAR), p_date, rebate_cost_daily_avg, bs_ios_dc_new_user_daily_avg FROM ios_region_daily
)"""


def totals_ctes(ps=PREV_START, pe=PREV_END, cs=CURR_START, ce=CURR_END) -> str:
    return f"""{region_src()},
region_u AS (
  SELECT region, os, app_id, p_date, {period('p_date', ps, pe, cs, ce)} AS period, spend, dnu
  FROM region_src
  WHERE p_date BETWEEN DATE '{min(ps, cs)}' AND DATE '{max(pe, ce)}' AND (spend IS NOT NULL OR dnu IS NOT NULL)
),
sums AS (
  SELECT region, os, app_id,
    {psum('spend', 'previous')} AS prev_spend, {psum('spend', 'current')} AS curr_spend,
    {psum('dnu', 'previous')} AS prev_dnu, {psum('dnu', 'current')} AS curr_dnu
  FROM region_u WHERE period IS NOT NULL GROUP BY region, os, app_id
),
cpis AS (
  SELECT *, {div('prev_spend', 'prev_dnu')} AS prev_cpi, {div('curr_spend', 'curr_dnu')} AS curr_cpi FROM sums
),
totals AS (
  SELECT *, {chg('curr_cpi', 'prev_cpi')} AS cpi_chg_pct, {chg('curr_dnu', 'prev_dnu')} AS dnu_chg_pct,
    (prev_spend >= 100 AND curr_spend >= 100 AND prev_dnu > 0 AND curr_dnu > 0) AS eligible
  FROM cpis
),
flags_raw AS (
  SELECT region || '|' || os || '|' || app_id AS segment_key, region, os, app_id,
    prev_spend, curr_spend, prev_dnu, curr_dnu, prev_cpi, curr_cpi, cpi_chg_pct, dnu_chg_pct,
    CASE WHEN abs(cpi_chg_pct) >= 10 AND abs(dnu_chg_pct) >= 10 THEN 'CPI & DNU'
         WHEN abs(cpi_chg_pct) >= 10 THEN 'CPI' ELSE 'DNU' END AS trigger_metric,
    CASE WHEN cpi_chg_pct >= 10 THEN 'cpi_up' WHEN cpi_chg_pct <= -10 THEN 'cpi_down'
         WHEN dnu_chg_pct >= 10 THEN 'dnu_up' ELSE 'dnu_down' END AS direction
  FROM totals WHERE eligible AND (abs(cpi_chg_pct) >= 10 OR abs(dnu_chg_pct) >= 10)
),
flags AS (
  SELECT segment_key, region, os, app_id,
    {rnd('prev_spend', 2)} AS prev_spend, {rnd('curr_spend', 2)} AS curr_spend,
    {rnd('prev_dnu', 2)} AS prev_dnu, {rnd('curr_dnu', 2)} AS curr_dnu,
    {rnd('prev_cpi', 4)} AS prev_cpi, {rnd('curr_cpi', 4)} AS curr_cpi,
    {rnd('cpi_chg_pct', 1)} AS cpi_chg_pct, {rnd('dnu_chg_pct', 1)} AS dnu_chg_pct, trigger_metric, direction
  FROM flags_raw
)"""


FLAG_COLS = ("segment_key, region, os, app_id, prev_spend, curr_spend, prev_dnu, curr_dnu, prev_cpi, curr_cpi, "
             "cpi_chg_pct, dnu_chg_pct, trigger_metric, direction")

SEGMENT_FLAGS_SQL = f"WITH {totals_ctes()}\nSELECT {FLAG_COLS} FROM flags ORDER BY curr_spend DESC, abs(cpi_chg_pct) DESC"

SEGMENT_PERIOD_TOTALS_SQL = f"""WITH {totals_ctes()}
SELECT region, os, app_id, prev_spend, curr_spend, prev_dnu, curr_dnu, prev_cpi, curr_cpi, cpi_chg_pct, dnu_chg_pct, eligible
FROM totals"""

ELIGIBLE_SEGMENTS_SQL = f"""WITH {totals_ctes()}
SELECT region, os, app_id, prev_spend, curr_spend, prev_dnu, curr_dnu, prev_cpi, curr_cpi, cpi_chg_pct, dnu_chg_pct
FROM totals WHERE eligible"""

TOP_CTE = """
top AS (
  SELECT row_number() OVER (ORDER BY curr_spend DESC, abs(cpi_chg_pct) DESC, region NULLS LAST, os NULLS LAST, app_id NULLS LAST) AS rank,
    segment_key, region, os, app_id, curr_spend, cpi_chg_pct
  FROM flags_raw
  QUALIFY rank <= 100
)"""

TOP_FLAGGED_SEGMENTS_SQL = f"WITH {totals_ctes()},{TOP_CTE}\nSELECT * FROM top"

REGION_DAILY_UNIFIED_SQL = f"""WITH {totals_ctes()}
SELECT region, os, app_id, p_date, period, spend, dnu FROM region_u"""

CAMPAIGN_CTE = f"""
campaign_u AS (
  SELECT region, os, app_id, p_date, campaign_name, {period('p_date')} AS period, spend, dnu FROM (
    SELECT region, 'Android' AS os, CAST(app_id AS VARCHAR) AS app_id, p_date, campaign_name, spend, dnu FROM android_campaign_daily
    UNION ALL
    SELECT region, 'iOS', CAST(app_id AS VARCHAR), p_date, campaign_name, rebate_cost_daily_avg, bs_ios_dc_new_user_daily_avg
    FROM ios_campaign_daily
  ) WHERE p_date BETWEEN DATE '{PREV_START}' AND DATE '{CURR_END}'
)"""

CAMPAIGN_DAILY_UNIFIED_SQL = f"WITH {CAMPAIGN_CTE}\nSELECT region, os, app_id, p_date, campaign_name, period, spend, dnu FROM campaign_u"

MAP_CTE = """
cmap AS (
  SELECT DISTINCT t.segment_key, t.region, t.os, t.app_id, c.campaign_name
  FROM top t JOIN campaign_u c ON c.region = t.region AND c.os = t.os AND c.app_id = t.app_id
  WHERE c.campaign_name IS NOT NULL AND c.campaign_name <> '' AND COALESCE(c.spend, 0) > 0
)"""

CAMPAIGN_MAP_SQL = f"WITH {totals_ctes()},{TOP_CTE},{CAMPAIGN_CTE},{MAP_CTE}\nSELECT * FROM cmap"

DATA_COVERAGE_CHECK_SQL = f"""
WITH m AS (
  SELECT (SELECT max(p_date) FROM android_region_daily) AS android_max_date,
         (SELECT max(p_date) FROM ios_region_daily) AS ios_max_date
)
SELECT android_max_date, ios_max_date,
  CASE WHEN android_max_date IS NOT NULL AND ios_max_date IS NOT NULL THEN least(android_max_date, ios_max_date) END AS max_common_date,
  DATE '{CURR_END}' AS required_end,
  COALESCE(least(android_max_date, ios_max_date) >= DATE '{CURR_END}' AND android_max_date IS NOT NULL AND ios_max_date IS NOT NULL, false) AS is_complete
FROM m"""

DIMS_SQL = {
    "campaign": ("fact_core", "struct_extract(campaign, 'title')",
                 "COALESCE(struct_extract(campaign, 'payout_event'), struct_extract(campaign, 'kpi_actions'), 'n/a')",
                 "CAST(NULL AS VARCHAR)"),
    "media": ("fact_core", "exchange", "'exchange'", "CAST(NULL AS VARCHAR)"),
    "creative": ("fact_creative",
                 "COALESCE(struct_extract(creative, 'group_title'), struct_extract(creative, 'title'), struct_extract(creative, 'id'), '(unknown)')",
                 "COALESCE(struct_extract(creative, 'format'), '(unknown)')",
                 "COALESCE(struct_extract(creative, 'inventory_format'), '(unknown)')"),
    "bundle": ("fact_publisher", "COALESCE(struct_extract(publisher, 'app_market_bundle'), '(unknown)')", "'bundle'",
               "CAST(NULL AS VARCHAR)"),
}


def members_cte(kind: str) -> str:
    table, name, sub, extra = DIMS_SQL[kind]
    return f"""
m_{kind} AS (
  SELECT '{kind}' AS detail_type, m.segment_key, m.region, m.os, m.app_id, f.dim_name, f.dim_sub, f.dim_extra,
    {psum('f.spend', 'previous').replace('period', 'f.period')} AS prev_spend,
    {psum('f.spend', 'current').replace('period', 'f.period')} AS curr_spend,
    {isum('f.installs', 'previous')} AS prev_installs,
    {isum('f.installs', 'current')} AS curr_installs,
    {isum('f.impressions', 'previous')} AS prev_impressions,
    {isum('f.impressions', 'current')} AS curr_impressions
  FROM (
    SELECT struct_extract(campaign, 'title') AS title, {period('date_utc')} AS period,
      {name} AS dim_name, {sub} AS dim_sub, {extra} AS dim_extra,
      CAST(gross_spend_usd AS DOUBLE) AS spend, installs, impressions
    FROM {table} WHERE date_utc BETWEEN DATE '{PREV_START}' AND DATE '{CURR_END}'
  ) f JOIN cmap m ON f.title = m.campaign_name
  GROUP BY ALL
)"""


METRICS_CTE = f"""
material AS (
  SELECT * FROM members WHERE prev_spend >= 30 OR curr_spend >= 30
),
shared AS (
  SELECT *,
    100 * {div('prev_spend', xsum('prev_spend', 'PARTITION BY detail_type, region, os, app_id'))} AS prev_share,
    100 * {div('curr_spend', xsum('curr_spend', 'PARTITION BY detail_type, region, os, app_id'))} AS curr_share,
    {div('prev_spend', 'prev_installs')} AS prev_cpi, {div('curr_spend', 'curr_installs')} AS curr_cpi,
    {div('prev_spend', 'prev_impressions')} * 1000 AS prev_cpm, {div('curr_spend', 'curr_impressions')} * 1000 AS curr_cpm,
    {div('prev_installs', 'prev_impressions')} * 1000 AS prev_ipm, {div('curr_installs', 'curr_impressions')} * 1000 AS curr_ipm
  FROM material
),
metrics AS (
  SELECT *, curr_share - prev_share AS share_chg_pp,
    {chg('curr_cpi', 'prev_cpi')} AS cpi_chg_pct, {chg('curr_cpm', 'prev_cpm')} AS cpm_chg_pct, {chg('curr_ipm', 'prev_ipm')} AS ipm_chg_pct
  FROM shared
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY detail_type, region, os, app_id
    ORDER BY greatest(prev_spend, curr_spend) DESC, dim_name NULLS LAST, dim_sub NULLS LAST, dim_extra NULLS LAST) AS INTEGER) AS member_rank
  FROM metrics
),
details AS (
  SELECT detail_type, segment_key, region, os, app_id, dim_name, dim_sub, dim_extra, member_rank,
    {rnd('prev_spend', 2)} AS prev_spend, {rnd('curr_spend', 2)} AS curr_spend,
    {rnd('prev_share', 2)} AS prev_share, {rnd('curr_share', 2)} AS curr_share, {rnd('share_chg_pp', 2)} AS share_chg_pp,
    prev_installs, curr_installs,
    {rnd('prev_cpi', 4)} AS prev_cpi, {rnd('curr_cpi', 4)} AS curr_cpi, {rnd('cpi_chg_pct', 1)} AS cpi_chg_pct,
    {rnd('prev_cpm', 4)} AS prev_cpm, {rnd('curr_cpm', 4)} AS curr_cpm, {rnd('cpm_chg_pct', 1)} AS cpm_chg_pct,
    {rnd('prev_ipm', 4)} AS prev_ipm, {rnd('curr_ipm', 4)} AS curr_ipm, {rnd('ipm_chg_pct', 1)} AS ipm_chg_pct
  FROM ranked WHERE member_rank <= 12
)"""

DETAIL_COLS = ("segment_key, region, os, app_id, dim_name, dim_sub, dim_extra, member_rank, prev_spend, curr_spend, "
               "prev_share, curr_share, share_chg_pp, prev_installs, curr_installs, prev_cpi, curr_cpi, cpi_chg_pct, "
               "prev_cpm, curr_cpm, cpm_chg_pct, prev_ipm, curr_ipm, ipm_chg_pct")


def details_ctes(kinds: tuple[str, ...]) -> str:
    members = ",".join(members_cte(k) for k in kinds)
    union = " UNION ALL ".join(f"SELECT * FROM m_{k}" for k in kinds)
    return f"{totals_ctes()},{TOP_CTE},{CAMPAIGN_CTE},{MAP_CTE},{members},\nmembers AS ({union}),{METRICS_CTE}"


ALL_KINDS = ("campaign", "media", "creative", "bundle")
DETAILS_WITH = f"WITH {details_ctes(ALL_KINDS)}"

CAMPAIGN_BREAKDOWN_SQL = f"WITH {details_ctes(('campaign',))}\nSELECT {DETAIL_COLS} FROM details"
MEDIA_BREAKDOWN_SQL = f"WITH {details_ctes(('media',))}\nSELECT {DETAIL_COLS} FROM details"
CREATIVE_BREAKDOWN_SQL = f"WITH {details_ctes(('creative',))}\nSELECT {DETAIL_COLS} FROM details"
BUNDLE_BREAKDOWN_SQL = f"WITH {details_ctes(('bundle',))}\nSELECT {DETAIL_COLS} FROM details"
BREAKDOWN_DETAILS_SQL = f"{DETAILS_WITH}\nSELECT detail_type, {DETAIL_COLS} FROM details ORDER BY region, os, app_id, detail_type, member_rank"

ALL_MEMBER_METRICS_SQL = f"""{DETAILS_WITH}
SELECT detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, prev_spend, curr_spend, prev_installs, curr_installs,
  prev_impressions, curr_impressions, prev_share, curr_share, prev_cpi, curr_cpi, prev_cpm, curr_cpm, prev_ipm, curr_ipm
FROM metrics"""

EVENTS_CTE = f"""
ev AS (
  SELECT region, os, app_id,
    CASE WHEN dim_sub IS NULL OR dim_sub = '' OR dim_sub = 'NULL' THEN 'n/a' ELSE dim_sub END AS event,
    CAST(min(member_rank) AS INTEGER) AS event_rank,
    {xsum('prev_spend')} AS prev_spend, {xsum('curr_spend')} AS curr_spend,
    CAST(sum(prev_installs) AS BIGINT) AS prev_installs, CAST(sum(curr_installs) AS BIGINT) AS curr_installs
  FROM details WHERE detail_type = 'campaign' GROUP BY ALL
),
ev2 AS (
  SELECT *,
    COALESCE(100 * {div('prev_spend', xsum('prev_spend', 'PARTITION BY region, os, app_id'))}, 0) AS prev_share,
    COALESCE(100 * {div('curr_spend', xsum('curr_spend', 'PARTITION BY region, os, app_id'))}, 0) AS curr_share,
    COALESCE({div('prev_spend', 'prev_installs')}, 0) AS prev_cpi, COALESCE({div('curr_spend', 'curr_installs')}, 0) AS curr_cpi
  FROM ev
),
events AS (
  SELECT region, os, app_id, event, event_rank, prev_spend, curr_spend, prev_installs, curr_installs, prev_share, curr_share,
    curr_share - prev_share AS share_chg_pp, prev_cpi, curr_cpi, {chg('curr_cpi', 'prev_cpi')} AS cpi_chg_pct,
    0.0 AS curr_cpm, 0.0 AS curr_ipm
  FROM ev2
)"""

EVENT_ROLLUP_SQL = f"{DETAILS_WITH},{EVENTS_CTE}\nSELECT * FROM events"

MODE = "CASE WHEN COALESCE(cpi_chg_pct, 0) >= 10 THEN 'up' WHEN COALESCE(cpi_chg_pct, 0) <= -10 THEN 'down' ELSE 'volume' END"
SPEND_CHG = chg("COALESCE(curr_spend, 0)", "COALESCE(prev_spend, 0)")

ATTRIBUTION_MODE_SQL = f"WITH {totals_ctes()}\nSELECT region, os, app_id, cpi_chg_pct, {MODE} AS mode FROM flags"

VOLUME_MECHANIC_SQL = f"""WITH {totals_ctes()},
v AS (SELECT region, os, app_id, {SPEND_CHG} AS s, COALESCE(cpi_chg_pct, 0) AS cpi, COALESCE(dnu_chg_pct, 0) AS dnu FROM flags)
SELECT region, os, app_id, s AS spend_chg_pct,
  CASE WHEN dnu < 0 AND s <= -10 AND cpi >= 5 THEN 'budget_down_cost_up'
       WHEN dnu < 0 AND s <= -10 THEN 'budget_down'
       WHEN dnu < 0 AND cpi >= 10 THEN 'cost_up'
       WHEN dnu < 0 AND s > 0 THEN 'extra_spend_offset'
       WHEN dnu < 0 THEN 'drop_unexplained'
       WHEN dnu > 0 AND s >= 10 AND cpi <= 5 THEN 'budget_up'
       WHEN dnu > 0 AND cpi <= -10 THEN 'cost_down'
       WHEN dnu > 0 AND s >= 10 AND cpi > 5 THEN 'budget_up_cost_up'
       WHEN dnu > 0 THEN 'growth_mixed'
       ELSE 'flat' END AS mechanic
FROM v"""

SCALE_MECHANIC_SQL = f"""WITH {totals_ctes()},
v AS (SELECT region, os, app_id, {SPEND_CHG} AS s, COALESCE(cpi_chg_pct, 0) AS cpi, {MODE} AS mode FROM flags)
SELECT region, os, app_id,
  CASE WHEN s IS NULL OR abs(s) < 10 THEN NULL
       WHEN s >= 10 AND cpi >= 10 THEN 'marginal_cost_up'
       WHEN s <= -10 AND cpi <= -10 THEN 'inefficient_volume_left'
       WHEN s <= -10 AND cpi >= 10 THEN 'shrunk_but_dearer'
       WHEN s >= 10 AND cpi <= -10 THEN 'healthy_scale_up'
       WHEN mode = 'volume' THEN CASE WHEN s > 0 THEN 'scale_up' ELSE 'scale_down' END
  END AS mechanic
FROM v"""

STATUS = ("CASE WHEN COALESCE(prev_spend, 0) >= 30 AND COALESCE(curr_spend, 0) <= greatest(1.0, COALESCE(prev_spend, 0) * 0.05) THEN 'exit' "
          "WHEN COALESCE(curr_spend, 0) >= 30 AND COALESCE(prev_spend, 0) <= greatest(1.0, COALESCE(curr_spend, 0) * 0.05) THEN 'new' "
          "ELSE 'continuing' END")

DELIVERY_STATUS_SQL = f"{DETAILS_WITH}\nSELECT detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, {STATUS} AS status FROM details"

COST_MECHANIC_SQL = f"""{DETAILS_WITH},
v AS (SELECT *, COALESCE(cpi_chg_pct, 0) AS c, COALESCE(cpm_chg_pct, 0) AS m, COALESCE(ipm_chg_pct, 0) AS i,
  COALESCE(share_chg_pp, 0) AS d FROM details)
SELECT detail_type, region, os, app_id, dim_name, dim_sub, dim_extra,
  CASE WHEN c >= 10 AND m >= 10 AND i <= -10 THEN 'price_and_conversion_worse'
       WHEN c >= 10 AND m >= 10 THEN 'price_up'
       WHEN c >= 10 AND i <= -10 THEN 'conversion_down'
       WHEN c >= 10 THEN 'mix_up'
       WHEN c <= -10 AND m <= -10 AND i >= 10 THEN 'price_and_conversion_better'
       WHEN c <= -10 AND m <= -10 THEN 'price_down'
       WHEN c <= -10 AND i >= 10 THEN 'conversion_up'
       WHEN c <= -10 THEN 'mix_down'
       WHEN abs(d) >= 5 THEN 'share_shift'
       ELSE 'main_carrier' END AS mechanic
FROM v"""

TOP_SPENDER_SQL = f"""{DETAILS_WITH}
SELECT detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, member_rank, curr_spend FROM (
  SELECT *, row_number() OVER (PARTITION BY detail_type, region, os, app_id ORDER BY curr_spend DESC, member_rank) AS rn FROM details
) WHERE rn = 1"""

SCORED_CTE = f"""
drows AS (
  SELECT detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, member_rank, prev_spend, curr_spend,
    curr_share, share_chg_pp, cpi_chg_pct, cpm_chg_pct, ipm_chg_pct FROM details
  UNION ALL
  SELECT 'event', region, os, app_id, event, 'event', CAST(NULL AS VARCHAR), event_rank, prev_spend, curr_spend,
    curr_share, share_chg_pp, cpi_chg_pct, NULL, NULL FROM events
),
scored AS (
  SELECT d.*, {MODE.replace('cpi_chg_pct', 'f.cpi_chg_pct')} AS mode,
    CASE WHEN {MODE.replace('cpi_chg_pct', 'f.cpi_chg_pct')} = 'up' THEN
      2 * COALESCE(d.curr_share, 0) + 3 * greatest(COALESCE(d.share_chg_pp, 0), 0) + 0.45 * greatest(COALESCE(d.cpi_chg_pct, 0), 0)
      + 0.35 * greatest(COALESCE(d.cpm_chg_pct, 0), 0) + 0.35 * greatest(-COALESCE(d.ipm_chg_pct, 0), 0)
    WHEN {MODE.replace('cpi_chg_pct', 'f.cpi_chg_pct')} = 'down' THEN
      2 * COALESCE(d.curr_share, 0) + 1.5 * greatest(-COALESCE(d.share_chg_pp, 0), 0) + 0.45 * greatest(-COALESCE(d.cpi_chg_pct, 0), 0)
      + 0.35 * greatest(-COALESCE(d.cpm_chg_pct, 0), 0) + 0.35 * greatest(COALESCE(d.ipm_chg_pct, 0), 0)
    ELSE COALESCE(d.curr_share, 0) + 2 * abs(COALESCE(d.share_chg_pp, 0)) END AS score
  FROM drows d JOIN flags f ON d.region = f.region AND d.os = f.os AND d.app_id = f.app_id
)"""

DRIVER_SCORES_SQL = f"""{DETAILS_WITH},{EVENTS_CTE},{SCORED_CTE}
SELECT detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, member_rank, mode, score FROM scored"""

BEST_DRIVERS_SQL = f"""{DETAILS_WITH},{EVENTS_CTE},{SCORED_CTE}
SELECT detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, member_rank, score, curr_share FROM (
  SELECT *, row_number() OVER (PARTITION BY detail_type, region, os, app_id
    ORDER BY (COALESCE(curr_spend, 0) > 0) DESC, score DESC, member_rank) AS rn
  FROM scored WHERE COALESCE(curr_spend, 0) > 0 OR COALESCE(prev_spend, 0) > 0
) WHERE rn = 1"""

SUMMARY_COUNTS_SQL = f"""WITH {totals_ctes()}
SELECT CAST(count(*) AS BIGINT) AS flagged,
  CAST(count(*) FILTER (WHERE COALESCE(cpi_chg_pct, 0) >= 10) AS BIGINT) AS cpi_up,
  CAST(count(*) FILTER (WHERE COALESCE(cpi_chg_pct, 0) <= -10) AS BIGINT) AS cpi_down,
  CAST(count(*) FILTER (WHERE abs(COALESCE(dnu_chg_pct, 0)) >= 10) AS BIGINT) AS dnu_moved
FROM flags"""

FILTER_VALUES_SQL = f"""WITH {totals_ctes()},
v AS (SELECT DISTINCT 'os' AS filter, os AS value FROM flags WHERE os IS NOT NULL
      UNION SELECT DISTINCT 'app_id', app_id FROM flags WHERE app_id IS NOT NULL)
SELECT filter, value, CAST(row_number() OVER (PARTITION BY filter ORDER BY value COLLATE "C") AS INTEGER) AS position FROM v"""

REPORT_ROW_COUNTS_SQL = f"""{DETAILS_WITH}
SELECT 'flags' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM flags
UNION ALL SELECT 'details', CAST(count(*) AS BIGINT) FROM details"""

SEGMENTS_WITH_DETAILS_SQL = f"""{DETAILS_WITH},
c AS (SELECT region, os, app_id,
  count(*) FILTER (WHERE detail_type = 'campaign') AS n_campaign, count(*) FILTER (WHERE detail_type = 'media') AS n_media,
  count(*) FILTER (WHERE detail_type = 'creative') AS n_creative, count(*) FILTER (WHERE detail_type = 'bundle') AS n_bundle
  FROM details GROUP BY ALL)
SELECT f.segment_key, f.region, f.os, f.app_id,
  COALESCE(c.n_campaign + c.n_media + c.n_creative + c.n_bundle, 0) > 0 AS has_details,
  CAST(COALESCE(c.n_campaign, 0) AS BIGINT) AS n_campaign, CAST(COALESCE(c.n_media, 0) AS BIGINT) AS n_media,
  CAST(COALESCE(c.n_creative, 0) AS BIGINT) AS n_creative, CAST(COALESCE(c.n_bundle, 0) AS BIGINT) AS n_bundle
FROM flags f LEFT JOIN c ON f.region = c.region AND f.os = c.os AND f.app_id = c.app_id"""

MARKET_CTE = f"""
mk AS (
  SELECT region, os,
    COALESCE(sum(CASE WHEN {period('p_date')} = 'previous' THEN {micro('spend')} END) / 1000000.0, 0) AS ps,
    COALESCE(sum(CASE WHEN {period('p_date')} = 'current' THEN {micro('spend')} END) / 1000000.0, 0) AS cs,
    COALESCE(sum(CASE WHEN {period('p_date')} = 'previous' THEN installs END), 0) AS pi,
    COALESCE(sum(CASE WHEN {period('p_date')} = 'current' THEN installs END), 0) AS ci,
    COALESCE(sum(CASE WHEN {period('p_date')} = 'previous' THEN impressions END), 0) AS pm,
    COALESCE(sum(CASE WHEN {period('p_date')} = 'current' THEN impressions END), 0) AS cm
  FROM market_daily GROUP BY region, os
),
market AS (
  SELECT region, os, {div('ps', 'pi')} AS prev_cpi, {div('cs', 'ci')} AS curr_cpi,
    {chg(div('cs', 'ci'), div('ps', 'pi'))} AS cpi_chg_pct,
    {div('ps', 'pm')} * 1000 AS prev_cpm, {div('cs', 'cm')} * 1000 AS curr_cpm,
    {chg(div('cs', 'cm') + ' * 1000', div('ps', 'pm') + ' * 1000')} AS cpm_chg_pct
  FROM mk
)"""

MARKET_PERIOD_METRICS_SQL = f"WITH {MARKET_CTE}\nSELECT * FROM market"

MARKET_COMPARISON_SQL = f"""WITH {totals_ctes()},{MARKET_CTE}
SELECT f.region, f.os, f.app_id, f.cpi_chg_pct, m.cpi_chg_pct AS market_cpi_chg_pct, m.cpm_chg_pct AS market_cpm_chg_pct,
  f.cpi_chg_pct - m.cpi_chg_pct AS gap_pp,
  COALESCE(m.cpi_chg_pct >= 10 AND abs(f.cpi_chg_pct - m.cpi_chg_pct) <= 5, false) AS near_market
FROM flags f LEFT JOIN market m ON f.region = m.region AND f.os = m.os"""


def clean_num(col: str) -> str:
    parsed = f"TRY_CAST(replace(regexp_replace(trim({col}), '^\\$', ''), ',', '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({parsed}) THEN {parsed} ELSE 0.0 END)"


BUDGET_VALUES_NUMERIC_SQL = f"""
SELECT edit_id, field, old_value, new_value, COALESCE({clean_num('old_value')}, 0.0) AS old_num,
  COALESCE({clean_num('new_value')}, 0.0) AS new_num
FROM edit_log WHERE field IN ('daily_budget', 'bid')"""

WEEKLY_FLAGS_SQL = (
    f"WITH {totals_ctes('2026-06-28', '2026-07-04', '2026-07-05', '2026-07-11')}\n"
    f"SELECT DATE '2026-07-05' AS week_start, {FLAG_COLS} FROM flags"
)


# ---------------------------------------------------------------- labels (DuckDB)


def fixed(x: str, n: int) -> str:
    return f"printf('%.{n}f', {rnd(x, n)})"


def zsql(x: str) -> str:
    return f"COALESCE(CAST({x} AS DOUBLE), 0.0)"


def count_lbl(x: str) -> str:
    z = zsql(x)
    return (f"CASE WHEN abs({z}) >= 1000000 THEN {fixed(z + ' / 1000000.0', 2)} || 'M' "
            f"WHEN abs({z}) >= 1000 THEN {fixed(z + ' / 1000.0', 1)} || 'K' ELSE {fixed(z, 0)} END")


def money_lbl(x: str) -> str:
    return f"'$' || ({count_lbl(x)})"


def rate_lbl(x: str) -> str:
    return f"'$' || {fixed(zsql(x), 2)}"


def pct_lbl(x: str, null_text: str = "-") -> str:
    v = f"CAST({x} AS DOUBLE)"
    return (f"CASE WHEN {v} IS NULL THEN '{null_text}' WHEN {v} > 0 THEN '+' || {fixed(v, 1)} || '%' "
            f"ELSE {fixed(v, 1)} || '%' END")


def pp_lbl(x: str) -> str:
    z = zsql(x)
    return f"CASE WHEN {z} > 0 THEN '+' || {fixed(z, 1)} || 'pp' ELSE {fixed(z, 1)} || 'pp' END"


def cls(x: str) -> str:
    return f"CASE WHEN {x} >= 10 THEN 'up' WHEN {x} <= -10 THEN 'down' ELSE 'flat' END"


STREAMING_MEMBER_TOTALS_SQL = f"""WITH {details_ctes(('campaign', 'media'))}
SELECT detail_type, region, os, app_id, dim_name, dim_sub, prev_spend, curr_spend, prev_installs, curr_installs,
  prev_impressions, curr_impressions FROM members"""

EDIT_LOG_INGEST_SQL = """
SELECT edit_id, edit_ts, logged_at, region,
  CASE WHEN lower(os) = 'android' THEN 'Android' WHEN lower(os) = 'ios' THEN 'iOS' ELSE os END AS os,
  app_id, entity_type, entity_name, field, old_value, new_value, actor
FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS rn FROM edit_log) WHERE rn = 1"""

REPORT_SNAPSHOT_WRITE_SQL = f"WITH {totals_ctes()}\nSELECT DATE '{CURR_END}' AS period_end, {FLAG_COLS} FROM flags"

COUNTS = ("CAST(count(*) AS BIGINT) AS flagged, "
          "CAST(count(*) FILTER (WHERE COALESCE(cpi_chg_pct, 0) >= 10) AS BIGINT) AS cpi_up, "
          "CAST(count(*) FILTER (WHERE COALESCE(cpi_chg_pct, 0) <= -10) AS BIGINT) AS cpi_down, "
          "CAST(count(*) FILTER (WHERE abs(COALESCE(dnu_chg_pct, 0)) >= 10) AS BIGINT) AS dnu_moved")

SUMMARY_CUBE_SQL = f"""WITH {totals_ctes()},
c AS (SELECT os, app_id, GROUPING(os) AS go, GROUPING(app_id) AS ga, {COUNTS} FROM flags GROUP BY CUBE (os, app_id))
SELECT CASE WHEN go = 1 THEN 'all' ELSE os END AS os_filter, CASE WHEN ga = 1 THEN 'all' ELSE app_id END AS app_filter,
  flagged, cpi_up, cpi_down, dnu_moved FROM c WHERE NOT (go = 1 AND ga = 1)
UNION ALL SELECT 'all', 'all', {COUNTS.replace(' AS flagged', ' AS flagged')} FROM flags"""

METRIC_LABELS_SQL = f"""WITH {totals_ctes()}
SELECT region, os, app_id, {money_lbl('prev_spend')} AS prev_spend_label, {money_lbl('curr_spend')} AS curr_spend_label,
  {count_lbl('curr_dnu')} AS curr_dnu_label, {rate_lbl('prev_cpi')} AS prev_cpi_label, {rate_lbl('curr_cpi')} AS curr_cpi_label,
  {pct_lbl('cpi_chg_pct')} AS cpi_chg_label, {pct_lbl('dnu_chg_pct')} AS dnu_chg_label
FROM flags"""

OVERVIEW_TABLE_SQL = f"""WITH {totals_ctes()},
o AS (SELECT *, {SPEND_CHG} AS s FROM flags)
SELECT CAST(row_number() OVER (ORDER BY curr_spend DESC, abs(cpi_chg_pct) DESC, region NULLS LAST, os NULLS LAST,
  app_id NULLS LAST) AS INTEGER) AS position, region, os, app_id, trigger_metric, s AS spend_chg_pct,
  {pct_lbl('s', 'new')} AS spend_chg_label, {cls('s')} AS spend_class, {cls('cpi_chg_pct')} AS cpi_class,
  {cls('dnu_chg_pct')} AS dnu_class
FROM o"""


def shown(m: str) -> str:
    return f"CASE WHEN status = 'exit' THEN prev_{m} ELSE curr_{m} END"


def chg_lbl(m: str) -> str:
    return f"CASE WHEN status = 'exit' THEN '-' WHEN status = 'new' THEN 'new' ELSE {pct_lbl(m + '_chg_pct')} END"


def part(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND {c} <> '' AND {c} <> 'NULL' THEN {c} END"


DETAIL_TABLE_SQL = f"""{DETAILS_WITH},
s AS (SELECT *, {STATUS} AS status FROM details WHERE member_rank <= 10)
SELECT detail_type, region, os, app_id, member_rank, dim_name,
  COALESCE(concat_ws(' · ', {part('dim_sub')}, {part('dim_extra')}), '') AS subline, status, curr_spend, curr_share,
  {pp_lbl('share_chg_pp')} AS share_chg_label,
  {shown('cpi')} AS shown_cpi, {chg_lbl('cpi')} AS cpi_change_label,
  {shown('cpm')} AS shown_cpm, {chg_lbl('cpm')} AS cpm_change_label,
  {shown('ipm')} AS shown_ipm, {chg_lbl('ipm')} AS ipm_change_label
FROM s"""

CHANGE_CLASSES_SQL = f"""{DETAILS_WITH},
u AS (
  SELECT 'flags' AS source, CAST(NULL AS VARCHAR) AS detail_type, region, os, app_id, CAST(NULL AS VARCHAR) AS dim_name,
    CAST(NULL AS VARCHAR) AS dim_sub, CAST(NULL AS VARCHAR) AS dim_extra, m.metric, m.value
  FROM flags, (SELECT unnest([{{'metric': 'cpi_chg_pct', 'value': cpi_chg_pct}}, {{'metric': 'dnu_chg_pct', 'value': dnu_chg_pct}}]) AS m)
  UNION ALL
  SELECT 'details', detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, m.metric, m.value
  FROM details, (SELECT unnest([{{'metric': 'share_chg_pp', 'value': share_chg_pp}}, {{'metric': 'cpi_chg_pct', 'value': cpi_chg_pct}},
    {{'metric': 'cpm_chg_pct', 'value': cpm_chg_pct}}, {{'metric': 'ipm_chg_pct', 'value': ipm_chg_pct}}]) AS m)
)
SELECT source, detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, metric, value, {cls('value')} AS class FROM u"""

EXITS_CTE = f"""
fseg AS (SELECT region, os, app_id, {MODE} AS mode, COALESCE(prev_cpi, 0) AS seg_cpi,
  CASE WHEN {MODE} = 'up' THEN 'low' ELSE 'high' END AS cost_mode FROM flags),
cand AS (
  SELECT d.*, f.mode, f.cost_mode FROM details d JOIN fseg f ON d.region = f.region AND d.os = f.os AND d.app_id = f.app_id
  WHERE d.detail_type IN ('bundle', 'creative', 'campaign')
    AND {STATUS.replace('prev_spend', 'd.prev_spend').replace('curr_spend', 'd.curr_spend')} = 'exit'
    AND (COALESCE(d.prev_share, 0) >= 1 OR COALESCE(d.prev_spend, 0) >= 100)
    AND COALESCE(d.prev_cpi, 0) > 0 AND f.seg_cpi > 0
    AND CASE WHEN f.cost_mode = 'high' THEN COALESCE(d.prev_cpi, 0) >= f.seg_cpi * 1.10e0
             ELSE COALESCE(d.prev_cpi, 0) <= f.seg_cpi * 0.90e0 END
),
exits AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY detail_type, region, os, app_id
    ORDER BY COALESCE(prev_spend, 0) DESC, member_rank) AS rn FROM cand) WHERE rn = 1
),
ops AS (
  SELECT region, os, app_id, CAST(row_number() OVER (PARTITION BY region, os, app_id
      ORDER BY CASE detail_type WHEN 'bundle' THEN 1 WHEN 'creative' THEN 2 ELSE 3 END) AS INTEGER) AS position,
    detail_type, dim_name, prev_spend, prev_share, prev_cpi,
    CASE mode WHEN 'up' THEN 'cheap_traffic_left' WHEN 'down' THEN 'dear_traffic_left' ELSE 'volume_or_mix' END AS effect, cost_mode
  FROM exits QUALIFY position <= 2
)"""

SUSPECTED_EXITS_SQL = f"""{DETAILS_WITH},{EXITS_CTE}
SELECT detail_type, region, os, app_id, cost_mode, dim_name, member_rank, prev_spend, prev_share, prev_cpi FROM exits"""

OPERATION_EVIDENCE_SQL = f"""{DETAILS_WITH},{EXITS_CTE}
SELECT region, os, app_id, position, detail_type, dim_name, prev_spend, prev_share, prev_cpi, effect FROM ops"""

EDIT_WINDOW = f"edit_ts >= TIMESTAMP '{PREV_START} 00:00:00' AND edit_ts < TIMESTAMP '2026-07-12 00:00:00'"

MATCHES_CTE = f"""
names AS (
  SELECT region, os, app_id, position, dim_name AS name FROM ops WHERE detail_type <> 'creative'
  UNION
  SELECT x.region, x.os, x.app_id, o.position, struct_extract(f.creative, 'id')
  FROM exits x JOIN ops o ON o.detail_type = 'creative' AND x.detail_type = 'creative' AND o.region = x.region AND o.os = x.os AND o.app_id = x.app_id
  JOIN cmap m ON m.region = x.region AND m.os = x.os AND m.app_id = x.app_id
  JOIN fact_creative f ON struct_extract(f.campaign, 'title') = m.campaign_name AND f.date_utc BETWEEN DATE '{PREV_START}' AND DATE '{CURR_END}'
    AND {DIMS_SQL['creative'][1]} = x.dim_name AND {DIMS_SQL['creative'][2]} = x.dim_sub AND {DIMS_SQL['creative'][3]} = x.dim_extra
),
em AS (
  SELECT o.region, o.os, o.app_id, o.position, e.edit_id, e.edit_ts, e.old_value, e.new_value,
    row_number() OVER (PARTITION BY o.region, o.os, o.app_id, o.position ORDER BY e.edit_ts DESC, e.edit_id DESC) AS rn
  FROM ops o JOIN names n ON n.region = o.region AND n.os = o.os AND n.app_id = o.app_id AND n.position = o.position
  JOIN edit_log e ON e.entity_type = o.detail_type AND e.entity_name = n.name AND e.region = o.region
    AND e.app_id = o.app_id AND lower(e.os) = lower(o.os)
  WHERE e.field = 'status' AND e.new_value IN ('paused', 'removed', 'blocked') AND {EDIT_WINDOW.replace('edit_ts', 'e.edit_ts')}
),
matches AS (
  SELECT o.region, o.os, o.app_id, o.position, o.detail_type, o.dim_name, em.edit_id, em.edit_ts, em.old_value, em.new_value
  FROM ops o LEFT JOIN em ON em.rn = 1 AND em.region = o.region AND em.os = o.os AND em.app_id = o.app_id AND em.position = o.position
)"""

EDIT_MATCHES_SQL = f"{DETAILS_WITH},{EXITS_CTE},{MATCHES_CTE}\nSELECT * FROM matches"

EVIDENCE_GRADES_SQL = f"""{DETAILS_WITH},{EXITS_CTE},{MATCHES_CTE},
g AS (
  SELECT o.region, o.os, o.app_id, o.position, m.edit_id,
    (o.cost_mode = 'high' AND COALESCE(f.cpi_chg_pct, 0) <= -10) OR (o.cost_mode = 'low' AND COALESCE(f.cpi_chg_pct, 0) >= 10) AS agrees
  FROM ops o JOIN matches m ON m.region = o.region AND m.os = o.os AND m.app_id = o.app_id AND m.position = o.position
  LEFT JOIN flags f ON f.region = o.region AND f.os = o.os AND f.app_id = o.app_id
)
SELECT region, os, app_id, position, agrees,
  CASE WHEN edit_id IS NOT NULL AND agrees THEN 'confirmed' WHEN edit_id IS NULL AND agrees THEN 'likely' ELSE 'correlated' END AS grade
FROM g"""

BUDGET_CHANGES_SQL = f"""WITH {totals_ctes()},
e AS (
  SELECT *, COALESCE({clean_num('old_value')}, 0.0) AS old_num, COALESCE({clean_num('new_value')}, 0.0) AS new_num
  FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS rn FROM edit_log) WHERE rn = 1
    AND field = 'daily_budget' AND entity_type IN ('campaign', 'ad_group') AND {EDIT_WINDOW}
)
SELECT f.region, f.os, f.app_id, e.entity_type, e.entity_name,
  arg_min(e.old_num, (e.edit_ts, e.edit_id)) AS budget_from, arg_max(e.new_num, (e.edit_ts, e.edit_id)) AS budget_to,
  CAST(count(*) AS BIGINT) AS n_edits
FROM e JOIN flags f ON e.region = f.region AND e.app_id = f.app_id AND lower(e.os) = lower(f.os)
GROUP BY ALL"""

WEEK_PS, WEEK_PE, WEEK_CS, WEEK_CE = "2026-06-28", "2026-07-04", "2026-07-05", "2026-07-11"

WEEKLY_CTE = f"""
cw AS (
  SELECT region, os, app_id, campaign_name, {period('p_date', WEEK_PS, WEEK_PE, WEEK_CS, WEEK_CE)} AS period, spend, dnu FROM (
    SELECT region, 'Android' AS os, CAST(app_id AS VARCHAR) AS app_id, p_date, campaign_name, spend, dnu FROM android_campaign_daily
    UNION ALL
    SELECT region, 'iOS', CAST(app_id AS VARCHAR), p_date, campaign_name, rebate_cost_daily_avg, bs_ios_dc_new_user_daily_avg
    FROM ios_campaign_daily
  ) WHERE p_date BETWEEN DATE '{WEEK_PS}' AND DATE '{WEEK_CE}'
),
rw AS (
  SELECT region, os, app_id, {period('p_date', WEEK_PS, WEEK_PE, WEEK_CS, WEEK_CE)} AS period, spend, dnu
  FROM region_src WHERE p_date BETWEEN DATE '{WEEK_PS}' AND DATE '{WEEK_CE}' AND (spend IS NOT NULL OR dnu IS NOT NULL)
),
country AS (
  SELECT region, os, app_id, COALESCE({xsum('dnu')}, 0) AS country_dnu, COALESCE({xsum('spend')}, 0) AS country_spend
  FROM rw WHERE period = 'current' GROUP BY ALL
)"""

COHORT_FILTER = "(campaign_name LIKE '%cohort\\_test%' ESCAPE '\\' OR campaign_name LIKE '%cohortreuse%')"

COHORT_BY_COUNTRY_SQL = f"""WITH {region_src()},{WEEKLY_CTE},
c AS (
  SELECT region, os, app_id, {psum('dnu', 'current')} AS cohort_dnu, {psum('spend', 'current')} AS cohort_spend,
    {psum('dnu', 'previous')} AS pd, {psum('spend', 'previous')} AS ps
  FROM cw WHERE {COHORT_FILTER} GROUP BY ALL
)
SELECT c.region, c.os, c.app_id, c.cohort_dnu, k.country_dnu, 100 * {div('c.cohort_dnu', 'k.country_dnu')} AS dnu_share,
  c.cohort_spend, {div('c.cohort_spend', 'c.cohort_dnu')} AS cohort_cpi,
  {chg(div('c.cohort_spend', 'c.cohort_dnu'), div('c.ps', 'c.pd'))} AS cohort_cpi_chg_pct,
  {div('k.country_spend', 'k.country_dnu')} AS country_cpi
FROM c LEFT JOIN country k ON c.region = k.region AND c.os = k.os AND c.app_id = k.app_id"""

COHORT_BY_CAMPAIGN_SQL = f"""WITH {region_src()},{WEEKLY_CTE},
c AS (
  SELECT CASE WHEN contains(campaign_name, 'cohort_test') THEN 'test' ELSE 'reuse' END AS cohort_group,
    region, os, app_id, campaign_name, {psum('spend', 'current')} AS curr_spend, {psum('dnu', 'current')} AS curr_dnu,
    {psum('spend', 'previous')} AS ps, {psum('dnu', 'previous')} AS pd
  FROM cw WHERE {COHORT_FILTER} GROUP BY ALL
),
k AS (SELECT region, os, app_id, {div('country_spend', 'country_dnu')} AS country_cpi FROM country)
SELECT c.cohort_group, c.region, c.os, c.app_id, c.campaign_name, c.curr_spend, c.curr_dnu,
  {div('c.curr_spend', 'c.curr_dnu')} AS cpi, {chg(div('c.curr_spend', 'c.curr_dnu'), div('c.ps', 'c.pd'))} AS cpi_chg_pct,
  k.country_cpi,
  CASE WHEN {div('c.curr_spend', 'c.curr_dnu')} <= k.country_cpi THEN 'scale'
       WHEN {div('c.curr_spend', 'c.curr_dnu')} > k.country_cpi THEN 'adjust' END AS advice
FROM c LEFT JOIN k ON c.region = k.region AND c.os = k.os AND c.app_id = k.app_id"""

CPI_WITH_FALLBACK_SQL = f"""WITH {region_src()},{WEEKLY_CTE},
c AS (SELECT campaign_name, period AS week, {xsum('dnu')} AS dnu, {xsum('spend')} AS spend, count(spend) AS n_spend
      FROM cw GROUP BY ALL),
p AS (SELECT struct_extract(campaign, 'title') AS campaign_name,
        {period('date_utc', WEEK_PS, WEEK_PE, WEEK_CS, WEEK_CE)} AS week, {xsum('gross_spend_usd')} AS platform
      FROM fact_core WHERE date_utc BETWEEN DATE '{WEEK_PS}' AND DATE '{WEEK_CE}' AND struct_extract(campaign, 'title') IS NOT NULL
      GROUP BY ALL),
j AS (SELECT c.*, p.platform,
        CASE WHEN c.n_spend > 0 AND c.dnu > 0 THEN {div('c.spend', 'c.dnu')} END AS reported,
        CASE WHEN c.dnu > 0 THEN {div('p.platform', 'c.dnu')} END AS fallback
      FROM c LEFT JOIN p ON p.campaign_name = c.campaign_name AND p.week = c.week)
SELECT campaign_name, week, dnu, COALESCE(reported, fallback) AS cpi,
  CASE WHEN reported IS NOT NULL THEN 'reported' WHEN fallback IS NOT NULL THEN 'platform' END AS source
FROM j"""

WEEKLY_FLAG_BACKFILL_SQL = f"""WITH {region_src()},
b AS (
  SELECT greatest((SELECT min(p_date) FROM android_region_daily), (SELECT min(p_date) FROM ios_region_daily)) AS lo,
         least((SELECT max(p_date) FROM android_region_daily), (SELECT max(p_date) FROM ios_region_daily)) AS hi
),
runs AS (
  SELECT CAST(r AS DATE) AS run_date FROM b, generate_series(CAST(lo AS TIMESTAMP) + INTERVAL 15 DAY,
    CAST(hi AS TIMESTAMP) + INTERVAL 2 DAY, INTERVAL 1 DAY) AS g(r)
  WHERE dayofweek(r) = 1
),
rows AS (
  SELECT r.run_date, s.region, s.os, s.app_id,
    CASE WHEN s.p_date BETWEEN r.run_date - 8 AND r.run_date - 2 THEN 'current' ELSE 'previous' END AS period, s.spend, s.dnu
  FROM region_src s JOIN runs r ON s.p_date BETWEEN r.run_date - 15 AND r.run_date - 2
  WHERE s.spend IS NOT NULL OR s.dnu IS NOT NULL
),
sums AS (
  SELECT run_date, region, os, app_id, {psum('spend', 'previous')} AS prev_spend, {psum('spend', 'current')} AS curr_spend,
    {psum('dnu', 'previous')} AS prev_dnu, {psum('dnu', 'current')} AS curr_dnu
  FROM rows GROUP BY ALL
),
m AS (SELECT *, {div('prev_spend', 'prev_dnu')} AS prev_cpi, {div('curr_spend', 'curr_dnu')} AS curr_cpi FROM sums),
m2 AS (SELECT *, {chg('curr_cpi', 'prev_cpi')} AS cpi_chg_pct, {chg('curr_dnu', 'prev_dnu')} AS dnu_chg_pct FROM m
       WHERE prev_spend >= 100 AND curr_spend >= 100 AND prev_dnu > 0 AND curr_dnu > 0)
SELECT run_date, CAST(run_date - 8 AS DATE) AS week_start, region || '|' || os || '|' || app_id AS segment_key, region, os, app_id,
  {rnd('prev_spend', 2)} AS prev_spend, {rnd('curr_spend', 2)} AS curr_spend, {rnd('prev_dnu', 2)} AS prev_dnu,
  {rnd('curr_dnu', 2)} AS curr_dnu, {rnd('prev_cpi', 4)} AS prev_cpi, {rnd('curr_cpi', 4)} AS curr_cpi,
  {rnd('cpi_chg_pct', 1)} AS cpi_chg_pct, {rnd('dnu_chg_pct', 1)} AS dnu_chg_pct,
  CASE WHEN abs(cpi_chg_pct) >= 10 AND abs(dnu_chg_pct) >= 10 THEN 'CPI & DNU' WHEN abs(cpi_chg_pct) >= 10 THEN 'CPI' ELSE 'DNU' END
    AS trigger_metric,
  CASE WHEN cpi_chg_pct >= 10 THEN 'cpi_up' WHEN cpi_chg_pct <= -10 THEN 'cpi_down' WHEN dnu_chg_pct >= 10 THEN 'dnu_up'
    ELSE 'dnu_down' END AS direction
FROM m2 WHERE abs(cpi_chg_pct) >= 10 OR abs(dnu_chg_pct) >= 10"""

COMPETITION_SIGNAL_SQL = f"""{DETAILS_WITH},{MARKET_CTE},
segm AS (SELECT region, os, app_id, {xsum('prev_spend')} AS ps, {xsum('curr_spend')} AS cs,
           sum(prev_impressions) AS pi, sum(curr_impressions) AS ci FROM metrics WHERE detail_type = 'media' GROUP BY ALL),
rising AS (SELECT region, os, app_id, CAST(count(*) FILTER (WHERE curr_share >= 5 AND cpm_chg_pct >= 10) AS BIGINT) AS rising_media
           FROM details WHERE detail_type = 'media' GROUP BY ALL),
j AS (SELECT r.*, {chg(div('s.cs', 's.ci') + ' * 1000', div('s.ps', 's.pi') + ' * 1000')} AS seg_cpm, m.cpm_chg_pct AS mkt
      FROM rising r LEFT JOIN segm s ON s.region = r.region AND s.os = r.os AND s.app_id = r.app_id
      LEFT JOIN market m ON m.region = r.region AND m.os = r.os)
SELECT region, os, app_id, seg_cpm AS seg_cpm_chg_pct, rising_media,
  COALESCE(seg_cpm >= 10 AND seg_cpm > mkt, false) OR rising_media >= 2 AS competition
FROM j"""

TOP_CREATIVES_SQL = f"""WITH {region_src()},
r AS (SELECT struct_extract(creative, 'id') AS creative_id, struct_extract(creative, 'group_title') AS group_title,
        struct_extract(creative, 'inventory_format') AS placement, gross_spend_usd AS spend
      FROM fact_creative WHERE date_utc BETWEEN DATE '2026-07-06' AND DATE '2026-07-12'
        AND (contains(struct_extract(campaign, 'title'), 'cohort_test') OR contains(struct_extract(campaign, 'title'), 'cohortreuse'))
        AND struct_extract(creative, 'id') IS NOT NULL),
tot AS (SELECT creative_id, COALESCE({xsum('spend')}, 0) AS spend FROM r GROUP BY ALL),
gt AS (SELECT creative_id, group_title FROM (SELECT creative_id, group_title, row_number() OVER (PARTITION BY creative_id
         ORDER BY COALESCE({xsum('spend')}, 0) DESC, group_title NULLS LAST) AS rn FROM r GROUP BY creative_id, group_title) WHERE rn = 1),
pl AS (SELECT creative_id, placement FROM (SELECT creative_id, placement, row_number() OVER (PARTITION BY creative_id
         ORDER BY COALESCE({xsum('spend')}, 0) DESC, placement NULLS LAST) AS rn FROM r GROUP BY creative_id, placement) WHERE rn = 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY spend DESC, creative_id) AS INTEGER) AS rank, * FROM tot QUALIFY rank <= 10),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY creative_id ORDER BY snapshot_ts DESC) AS rn FROM creative_assets
        WHERE snapshot_ts < TIMESTAMP '2026-07-13 00:00:00') WHERE rn = 1),
cov AS (SELECT least((SELECT max(p_date) FROM android_region_daily), (SELECT max(p_date) FROM ios_region_daily)) AS mcd)
SELECT t.rank, t.creative_id, g.group_title, t.spend, a.theme,
  CASE WHEN a.creative_id IS NOT NULL THEN COALESCE(a.theme_source = 'name', false) END AS name_inferred,
  a.duration_s, a.aspect_ratio, p.placement, a.screenshot_uri, DATE '2026-07-12' AS stats_date,
  COALESCE(DATE '2026-07-12' > (SELECT mcd FROM cov), true) AS unfinished
FROM top t LEFT JOIN gt g ON g.creative_id = t.creative_id LEFT JOIN pl p ON p.creative_id = t.creative_id
LEFT JOIN a ON a.creative_id = t.creative_id"""


BEST_CTE = """
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_type, region, os, app_id
      ORDER BY (COALESCE(curr_spend, 0) > 0) DESC, score DESC, member_rank) AS rn
    FROM scored WHERE COALESCE(curr_spend, 0) > 0 OR COALESCE(prev_spend, 0) > 0
  ) WHERE rn = 1
),
wide AS (
  SELECT f.region, f.os, f.app_id, f.cpi_chg_pct, f.prev_spend, f.curr_spend, """ + MODE.replace("cpi_chg_pct", "f.cpi_chg_pct") + """ AS mode,
    c.dim_name AS c_name, COALESCE(c.cpi_chg_pct, 0) AS c_cpi, c.region IS NOT NULL AS has_c,
    m.dim_name AS m_name, COALESCE(m.cpm_chg_pct, 0) AS m_cpm, COALESCE(m.ipm_chg_pct, 0) AS m_ipm,
      COALESCE(m.share_chg_pp, 0) AS m_d, m.region IS NOT NULL AS has_m,
    r.dim_name AS r_name, COALESCE(r.cpi_chg_pct, 0) AS r_cpi, COALESCE(r.curr_share, 0) AS r_s, r.region IS NOT NULL AS has_r,
    b.dim_name AS b_name, COALESCE(b.cpi_chg_pct, 0) AS b_cpi, COALESCE(b.curr_share, 0) AS b_s, b.region IS NOT NULL AS has_b,
    e.dim_name AS e_name, COALESCE(e.share_chg_pp, 0) AS e_d, e.region IS NOT NULL AS has_e
  FROM flags f
  LEFT JOIN best c ON c.detail_type = 'campaign' AND c.region = f.region AND c.os = f.os AND c.app_id = f.app_id
  LEFT JOIN best m ON m.detail_type = 'media' AND m.region = f.region AND m.os = f.os AND m.app_id = f.app_id
  LEFT JOIN best r ON r.detail_type = 'creative' AND r.region = f.region AND r.os = f.os AND r.app_id = f.app_id
  LEFT JOIN best b ON b.detail_type = 'bundle' AND b.region = f.region AND b.os = f.os AND b.app_id = f.app_id
  LEFT JOIN best e ON e.detail_type = 'event' AND e.region = f.region AND e.os = f.os AND e.app_id = f.app_id
),
gated AS (
  SELECT *, list_filter([
      CASE WHEN has_c AND ((mode = 'up' AND c_cpi >= 10) OR (mode = 'down' AND c_cpi <= -10) OR mode = 'volume')
        THEN {'k': 'campaign', 'n': c_name} END,
      CASE WHEN has_m AND ((mode = 'up' AND (m_cpm >= 10 OR m_ipm <= -10 OR m_d >= 3)) OR (mode = 'down' AND (m_cpm <= -10 OR m_ipm >= 10)))
        THEN {'k': 'media', 'n': m_name} END,
      CASE WHEN has_r AND ((mode = 'up' AND r_cpi >= 10) OR (mode = 'down' AND r_cpi <= -10)) AND r_s >= 5
        THEN {'k': 'creative', 'n': r_name} END,
      CASE WHEN has_b AND ((mode = 'up' AND b_cpi >= 10) OR (mode = 'down' AND b_cpi <= -10)) AND b_s >= 5
        THEN {'k': 'bundle', 'n': b_name} END
    ], lambda x: x IS NOT NULL)[1:3] AS passing
  FROM wide
)"""

MAIN_REASONS_SQL = f"""{DETAILS_WITH},{EVENTS_CTE},{SCORED_CTE},{BEST_CTE}
SELECT region, os, app_id, list_transform(passing, lambda x: x.k) AS reasons, list_transform(passing, lambda x: x.n) AS reason_names,
  len(passing) = 0 AS is_structural,
  CASE WHEN {SPEND_CHG} IS NULL OR abs({SPEND_CHG}) < 10 THEN NULL
       WHEN {SPEND_CHG} >= 10 AND COALESCE(cpi_chg_pct, 0) >= 10 THEN 'marginal_cost_up'
       WHEN {SPEND_CHG} <= -10 AND COALESCE(cpi_chg_pct, 0) <= -10 THEN 'inefficient_volume_left'
       WHEN {SPEND_CHG} <= -10 AND COALESCE(cpi_chg_pct, 0) >= 10 THEN 'shrunk_but_dearer'
       WHEN {SPEND_CHG} >= 10 AND COALESCE(cpi_chg_pct, 0) <= -10 THEN 'healthy_scale_up'
       WHEN mode = 'volume' THEN CASE WHEN {SPEND_CHG} > 0 THEN 'scale_up' ELSE 'scale_down' END END AS scale
FROM gated"""

EVIDENCE_LIST_SQL = f"""{DETAILS_WITH},{EVENTS_CTE},{SCORED_CTE},{BEST_CTE},{EXITS_CTE},
nev AS (SELECT region, os, app_id, count(*) AS n FROM events GROUP BY ALL),
items AS (
  SELECT w.region, w.os, w.app_id, list_filter(
      [CASE WHEN {SPEND_CHG.replace('curr_spend', 'w.curr_spend').replace('prev_spend', 'w.prev_spend')} IS NOT NULL
        THEN {{'item': 'budget', 'dim_name': CAST(NULL AS VARCHAR)}} END]
      || COALESCE((SELECT list({{'item': 'exit', 'dim_name': o.dim_name}} ORDER BY o.position) FROM ops o
                   WHERE o.region = w.region AND o.os = w.os AND o.app_id = w.app_id), [])
      || [CASE WHEN w.has_e AND (COALESCE(n.n, 0) > 1 OR abs(w.e_d) >= 2) THEN {{'item': 'event', 'dim_name': w.e_name}} END,
          CASE WHEN w.has_c THEN {{'item': 'campaign', 'dim_name': w.c_name}} END,
          CASE WHEN w.has_m THEN {{'item': 'media', 'dim_name': w.m_name}} END,
          CASE WHEN w.has_r THEN {{'item': 'creative', 'dim_name': w.r_name}} END,
          CASE WHEN w.has_b THEN {{'item': 'bundle', 'dim_name': w.b_name}} END],
      lambda x: x IS NOT NULL) AS all_items
  FROM wide w LEFT JOIN nev n ON n.region = w.region AND n.os = w.os AND n.app_id = w.app_id
),
kept AS (
  SELECT region, os, app_id, CASE WHEN len(all_items) = 0 THEN [{{'item': 'not_enough_data', 'dim_name': CAST(NULL AS VARCHAR)}}]
    ELSE all_items[1:7] END AS ev FROM items
)
SELECT region, os, app_id, CAST(p AS INTEGER) AS position, ev[p].item AS item, ev[p].dim_name AS dim_name
FROM kept, range(1, len(ev) + 1) AS r(p)"""

ATTRIBUTION_REPORT_RUN_SQL = f"""{DETAILS_WITH}
SELECT 'flags' AS table_name, DATE '{CURR_END}' AS period_end, CAST(count(*) AS BIGINT) AS row_count FROM flags
UNION ALL SELECT 'details', DATE '{CURR_END}', CAST(count(*) AS BIGINT) FROM details
UNION ALL SELECT 'diagnosis', DATE '{CURR_END}', CAST(count(*) AS BIGINT) FROM flags
UNION ALL SELECT 'overview', DATE '{CURR_END}', CAST(count(*) AS BIGINT) FROM flags
UNION ALL SELECT 'detail_view', DATE '{CURR_END}', CAST(count(*) AS BIGINT) FROM details WHERE member_rank <= 10"""

FLAG_DATA_FAULTS_SQL = f"""WITH {totals_ctes()},
sets AS (SELECT region, os, app_id, p_date, period, spend, dnu, count(*) - 1 AS again FROM region_u GROUP BY ALL),
s AS (
  SELECT region, os, app_id, count(DISTINCT p_date) FILTER (period = 'previous') AS d0, count(DISTINCT p_date) FILTER (period = 'current') AS d1,
    CAST(COALESCE(sum(again) FILTER (period = 'previous'), 0) AS BIGINT) AS r0, CAST(COALESCE(sum(again) FILTER (period = 'current'), 0) AS BIGINT) AS r1,
    {psum('spend', 'previous')} AS s0, {psum('spend', 'current')} AS s1, {psum('dnu', 'previous')} AS n0, {psum('dnu', 'current')} AS n1
  FROM sets GROUP BY ALL
),
c AS (SELECT *, {chg(div('s1', 'n1'), div('s0', 'n0'))} AS cpi, {chg(div('n1', 'd1'), div('n0', 'd0'))} AS per_day FROM s)
SELECT f.region, f.os, f.app_id, d0 AS prev_days, d1 AS curr_days, r0 AS prev_repeats, r1 AS curr_repeats, cpi AS cpi_chg_pct,
  per_day AS dnu_per_day_chg_pct, COALESCE(abs(cpi) >= 10, false) OR COALESCE(abs(per_day) >= 10, false) AS holds
FROM flags f JOIN c ON f.region IS NOT DISTINCT FROM c.region AND f.os = c.os AND f.app_id IS NOT DISTINCT FROM c.app_id"""

UNMATCHED_DELIVERY_SQL = f"""
WITH names AS (
  SELECT campaign_name AS name FROM android_campaign_daily WHERE campaign_name <> '' UNION SELECT campaign_name FROM ios_campaign_daily WHERE campaign_name <> ''
),
rows_ AS (
  SELECT 'core' AS source, struct_extract(campaign, 'title') AS title, date_utc, gross_spend_usd AS spend, installs FROM fact_core
  UNION ALL SELECT 'creative', struct_extract(campaign, 'title'), date_utc, gross_spend_usd, installs FROM fact_creative
  UNION ALL SELECT 'publisher', struct_extract(campaign, 'title'), date_utc, gross_spend_usd, installs FROM fact_publisher
),
f AS (SELECT * FROM rows_ WHERE date_utc BETWEEN DATE '{PREV_START}' AND DATE '{CURR_END}'),
t AS (SELECT source, {xsum('spend')} AS total FROM f GROUP BY source),
u AS (
  SELECT source, title, count(*) AS n_rows, COALESCE({xsum('spend')}, 0) AS spend, CAST(COALESCE(sum(installs), 0) AS BIGINT) AS installs
  FROM f WHERE title IS NULL OR title NOT IN (SELECT name FROM names) GROUP BY ALL
)
SELECT u.source, u.title, n_rows, spend, installs, 100 * {div('spend', 'total')} AS spend_share, count(n.name) AS n_candidates,
  CASE WHEN count(n.name) = 1 THEN min(n.name) END AS candidate
FROM u JOIN t ON t.source = u.source LEFT JOIN names n ON lower(trim(n.name, ' ')) = lower(trim(u.title, ' '))
GROUP BY ALL"""

CREATIVE_FATIGUE_SQL = f"""
WITH RECURSIVE w AS (
  SELECT struct_extract(creative, 'id') AS id, CAST(date_utc - CAST(dayofweek(date_utc) AS INTEGER) AS DATE) AS week,
    COALESCE({xsum('gross_spend_usd')}, 0) AS spend, COALESCE(sum(installs), 0) AS installs,
    1000 * {div('COALESCE(sum(installs), 0)', 'COALESCE(sum(impressions), 0)')} AS ipm
  FROM fact_creative WHERE date_utc <= DATE '{CURR_END}' AND struct_extract(creative, 'id') IS NOT NULL GROUP BY ALL
),
used AS (SELECT * FROM w WHERE week >= (SELECT min(date_utc) FROM fact_creative)),
run AS (
  SELECT id, week, ipm, 0 AS n FROM used WHERE week = DATE '{CURR_END}' - 6
  UNION ALL
  SELECT r.id, u.week, u.ipm, r.n + 1 FROM run r JOIN used u ON u.id = r.id AND u.week = r.week - 7 AND r.ipm < u.ipm
),
longest AS (SELECT id, max(n) AS n, arg_max(ipm, n) AS base FROM run GROUP BY id)
SELECT u.id AS creative_id, u.spend, {div('u.spend', 'u.installs')} AS cpi, u.ipm, CAST(COALESCE(l.n, 0) AS INTEGER) AS weeks_falling,
  CASE WHEN l.n > 0 THEN {chg('u.ipm', 'l.base')} END AS ipm_chg_pct
FROM used u JOIN longest l ON l.id = u.id WHERE u.week = DATE '{CURR_END}' - 6"""

COST_MIX_SPLIT_SQL = f"""{DETAILS_WITH},
t AS (
  SELECT *, {xsum('prev_spend', 'PARTITION BY detail_type, region, os, app_id')} AS s0, {xsum('curr_spend', 'PARTITION BY detail_type, region, os, app_id')} AS s1,
    sum(prev_installs) OVER (PARTITION BY detail_type, region, os, app_id) AS n0, sum(curr_installs) OVER (PARTITION BY detail_type, region, os, app_id) AS n1
  FROM members
),
e AS (
  SELECT *, s1 / n1 - s0 / n0 AS change,
    curr_spend / n1 - prev_spend / n0 - (curr_installs / n1 - prev_installs / n0) * (s0 / n0 + s1 / n1) / 2 AS total,
    CASE WHEN prev_installs = 0 OR curr_installs = 0 THEN 0
      ELSE (curr_spend / curr_installs - prev_spend / prev_installs) * (prev_installs / n0 + curr_installs / n1) / 2 END AS rate
  FROM t WHERE n0 <> 0 AND n1 <> 0
)
SELECT detail_type, region, os, app_id, dim_name, dim_sub, dim_extra, {rnd('change', 6)} AS cpi_change, {rnd('total', 6)} AS total_effect,
  {rnd('rate', 6)} AS rate_effect, {rnd('total - rate', 6)} AS mix_effect
FROM e"""

COHORT_COST_LEVELS_SQL = f"""WITH {region_src()},{WEEKLY_CTE},
p AS (SELECT struct_extract(campaign, 'title') AS title, {period('date_utc', WEEK_PS, WEEK_PE, WEEK_CS, WEEK_CE)} AS week, {xsum('gross_spend_usd')} AS spend
      FROM fact_core WHERE date_utc BETWEEN DATE '{WEEK_PS}' AND DATE '{WEEK_CE}' GROUP BY ALL),
cohort AS (SELECT * FROM cw WHERE {COHORT_FILTER}),
own AS (
  SELECT region, os, app_id, period AS week, 'campaign' AS level, campaign_name, spend, dnu FROM cohort
  UNION ALL SELECT region, os, app_id, period, 'cohort', NULL, spend, dnu FROM cohort
  UNION ALL SELECT k.region, k.os, k.app_id, k.period, 'country', NULL, r.spend, r.dnu
  FROM (SELECT DISTINCT region, os, app_id, period FROM cohort) k
  LEFT JOIN rw r ON r.region = k.region AND r.os = k.os AND r.app_id = k.app_id AND r.period = k.period
),
named AS (
  SELECT DISTINCT region, os, app_id, period AS week, 'campaign' AS level, campaign_name, campaign_name AS title FROM cohort
  UNION SELECT region, os, app_id, period, 'cohort', NULL, campaign_name FROM cohort
  UNION SELECT region, os, app_id, period, 'country', NULL, campaign_name FROM cw
),
a AS (SELECT region, os, app_id, week, level, campaign_name, {xsum('dnu')} AS dnu, {xsum('spend')} AS reported FROM own GROUP BY ALL),
b AS (SELECT n.region, n.os, n.app_id, n.week, n.level, n.campaign_name, {xsum('p.spend')} AS platform
      FROM named n JOIN p ON p.title = n.title AND p.week = n.week GROUP BY ALL)
SELECT a.region, a.os, a.app_id, a.week, a.level, a.campaign_name, a.dnu, COALESCE(reported, platform) AS spend,
  CASE WHEN reported IS NOT NULL THEN 'reported' WHEN platform IS NOT NULL THEN 'platform' END AS source,
  CASE WHEN a.dnu > 0 THEN COALESCE(reported, platform) / a.dnu END AS cpi
FROM a LEFT JOIN b ON b.region = a.region AND b.os = a.os AND b.app_id = a.app_id AND b.week = a.week AND b.level = a.level
  AND b.campaign_name IS NOT DISTINCT FROM a.campaign_name"""

EDIT_IMPACT_SQL = f"""WITH {region_src()},
e AS (
  SELECT DISTINCT ON (edit_id) * REPLACE (CASE lower(os) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE os END AS os),
    CAST(edit_ts AS DATE) AS d FROM edit_log
),
names AS (
  SELECT region, 'Android' AS os, CAST(app_id AS VARCHAR) AS app_id, campaign_name AS title FROM android_campaign_daily
  UNION SELECT region, 'iOS', CAST(app_id AS VARCHAR), campaign_name FROM ios_campaign_daily
),
f AS (
  SELECT 'campaign' AS kind, struct_extract(campaign, 'title') AS title, struct_extract(campaign, 'title') AS name, date_utc, gross_spend_usd AS spend FROM fact_core
  UNION ALL SELECT 'creative', struct_extract(campaign, 'title'), struct_extract(creative, 'id'), date_utc, gross_spend_usd FROM fact_creative
  UNION ALL SELECT 'bundle', struct_extract(campaign, 'title'), struct_extract(publisher, 'app_market_bundle'), date_utc, gross_spend_usd FROM fact_publisher
),
o AS (
  SELECT e.edit_id, {xsum('CASE WHEN date_utc < d THEN f.spend END')} AS s0, {xsum('CASE WHEN date_utc > d THEN f.spend END')} AS s1
  FROM e JOIN names n ON n.region = e.region AND n.os = e.os AND n.app_id = e.app_id
  JOIN f ON f.kind = e.entity_type AND f.name = e.entity_name AND f.title = n.title AND date_utc BETWEEN d - 7 AND d + 7
  GROUP BY e.edit_id
),
s AS (
  SELECT e.edit_id, {div('COALESCE(' + xsum('CASE WHEN p_date < d THEN r.spend END') + ', 0)', xsum('CASE WHEN p_date < d THEN r.dnu END'))} AS c0,
    {div('COALESCE(' + xsum('CASE WHEN p_date > d THEN r.spend END') + ', 0)', xsum('CASE WHEN p_date > d THEN r.dnu END'))} AS c1
  FROM e JOIN region_src r ON r.region = e.region AND r.os = e.os AND r.app_id = e.app_id AND p_date BETWEEN d - 7 AND d + 7
  GROUP BY e.edit_id
),
b AS (SELECT greatest((SELECT min(p_date) FROM android_region_daily), (SELECT min(p_date) FROM ios_region_daily)) AS lo,
        least((SELECT max(p_date) FROM android_region_daily), (SELECT max(p_date) FROM ios_region_daily)) AS hi)
SELECT e.edit_id, e.edit_ts, e.region, e.os, e.app_id, e.entity_type, e.entity_name, e.field, e.old_value, e.new_value,
  CASE WHEN e.region IS NOT NULL AND e.entity_type IN ('campaign', 'creative', 'bundle') THEN COALESCE(s0, 0) END AS object_spend_before,
  CASE WHEN e.region IS NOT NULL AND e.entity_type IN ('campaign', 'creative', 'bundle') THEN COALESCE(s1, 0) END AS object_spend_after,
  c0 AS segment_cpi_before, c1 AS segment_cpi_after, {chg('c1', 'c0')} AS segment_cpi_chg_pct, lo <= d - 7 AND hi >= d + 7 AS complete
FROM e LEFT JOIN o ON o.edit_id = e.edit_id LEFT JOIN s ON s.edit_id = e.edit_id CROSS JOIN b"""



def weekly_all_flags(sql: str) -> str:
    """A statement over the two periods, for the two weeks and for every flag instead of the largest ones."""
    for old, new in ((CURR_START, WEEK_CS), (PREV_START, WEEK_PS), (PREV_END, WEEK_PE), ("QUALIFY rank <= 100", "")):
        sql = sql.replace(old, new)
    return sql


WEEKLY_REPORT_EVIDENCE_SQL = weekly_all_flags(f"""{DETAILS_WITH},{EVENTS_CTE},{MARKET_CTE},
e AS (SELECT DISTINCT ON (edit_id) * FROM edit_log WHERE {EDIT_WINDOW})
SELECT region, os, app_id, detail_type AS section, dim_name, dim_sub, dim_extra, member_rank, prev_spend, curr_spend, curr_share, share_chg_pp,
  curr_cpi, cpi_chg_pct, curr_cpm, cpm_chg_pct, curr_ipm, ipm_chg_pct,
  NULL AS edit_id, NULL AS edit_ts, NULL AS field, NULL AS old_value, NULL AS new_value
FROM details
UNION ALL
SELECT region, os, app_id, 'event', event, 'event', NULL, event_rank, prev_spend, curr_spend, curr_share, share_chg_pp, curr_cpi, cpi_chg_pct,
  NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM events
UNION ALL
SELECT f.region, f.os, f.app_id, 'market', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, m.curr_cpi, m.cpi_chg_pct, m.curr_cpm, m.cpm_chg_pct,
  NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM flags f JOIN market m ON m.region = f.region AND m.os = f.os
UNION ALL
SELECT f.region, f.os, f.app_id, 'edit', e.entity_name, e.entity_type, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  e.edit_id, e.edit_ts, e.field, e.old_value, e.new_value
FROM flags f JOIN e ON e.region = f.region AND e.app_id = f.app_id AND lower(e.os) = lower(f.os)""")

WEEKS = ("2026-06-28", "2026-07-04", "2026-07-05", "2026-07-11")


def side(measure: str, p: str) -> str:
    """Sum of a measure over one period."""
    return f"COALESCE(SUM({measure}) FILTER (WHERE period = '{p}'), 0)"


COUNTRY_REPORT_FIGURES_SQL = f"""WITH {totals_ctes(*WEEKS)},
country AS (
  SELECT region, count(*) AS n_flags, {', '.join(f"{xsum(c)} AS {c}" for c in ('prev_spend', 'curr_spend', 'prev_dnu', 'curr_dnu'))}
  FROM flags_raw GROUP BY region
),
moved AS (
  SELECT *, {SPEND_CHG} AS spend_chg_pct, {chg('curr_dnu', 'prev_dnu')} AS dnu_chg_pct, {div('prev_spend', 'prev_dnu')} AS prev_cpi,
    {div('curr_spend', 'curr_dnu')} AS curr_cpi, {chg(div('curr_spend', 'curr_dnu'), div('prev_spend', 'prev_dnu'))} AS cpi_chg_pct
  FROM country
),
judged AS (
  SELECT *, {MODE} AS mode,
    CASE WHEN dnu_chg_pct < 0 AND spend_chg_pct <= -10 AND cpi_chg_pct >= 5 THEN 'budget_down_cost_up'
         WHEN dnu_chg_pct < 0 AND spend_chg_pct <= -10 THEN 'budget_down'
         WHEN dnu_chg_pct < 0 AND cpi_chg_pct >= 10 THEN 'cost_up'
         WHEN dnu_chg_pct < 0 AND spend_chg_pct > 0 THEN 'extra_spend_offset'
         WHEN dnu_chg_pct < 0 THEN 'drop_unexplained'
         WHEN dnu_chg_pct > 0 AND spend_chg_pct >= 10 AND cpi_chg_pct <= 5 THEN 'budget_up'
         WHEN dnu_chg_pct > 0 AND cpi_chg_pct <= -10 THEN 'cost_down'
         WHEN dnu_chg_pct > 0 AND spend_chg_pct >= 10 THEN 'budget_up_cost_up'
         WHEN dnu_chg_pct > 0 THEN 'growth_mixed' ELSE 'flat' END AS dnu_cause
  FROM moved
),
named AS (
  SELECT region, 'Android' AS os, CAST(app_id AS VARCHAR) AS app_id, p_date, campaign_name, spend FROM android_campaign_daily
  UNION ALL SELECT region, 'iOS', CAST(app_id AS VARCHAR), p_date, campaign_name, rebate_cost_daily_avg FROM ios_campaign_daily
),
titles AS (
  SELECT DISTINCT region, campaign_name FROM named JOIN flags_raw USING (region, os, app_id)
  WHERE p_date BETWEEN DATE '{WEEKS[0]}' AND DATE '{WEEKS[3]}' AND campaign_name <> '' AND named.spend > 0
),
delivered AS (
  SELECT t.region, {period('date_utc', *WEEKS)} AS period, exchange, {DIMS_SQL['campaign'][2]} AS event,
    {micro('gross_spend_usd')} AS spend, installs, impressions
  FROM fact_core JOIN titles t ON struct_extract(campaign, 'title') = t.campaign_name
  WHERE date_utc BETWEEN DATE '{WEEKS[0]}' AND DATE '{WEEKS[3]}'
),
both_kinds AS (
  SELECT 'event' AS kind, event AS name, region, period, spend, installs, impressions FROM delivered
  UNION ALL SELECT 'exchange', exchange, region, period, spend, installs, impressions FROM delivered
),
members AS (
  SELECT kind, name, region, {side('spend', 'previous')} / 1000000.0 AS s0, {side('spend', 'current')} / 1000000.0 AS s1,
    {side('installs', 'previous')} AS i0, {side('installs', 'current')} AS i1, {side('impressions', 'previous')} AS m0, {side('impressions', 'current')} AS m1
  FROM both_kinds GROUP BY ALL HAVING s0 >= 30 OR s1 >= 30
),
rated AS (
  SELECT *, 100 * {div('s1', 'SUM(s1) OVER k')} AS share, 100 * {div('s1', 'SUM(s1) OVER k')} - 100 * {div('s0', 'SUM(s0) OVER k')} AS shift,
    {chg(div('s1', 'i1'), div('s0', 'i0'))} AS cpi, 1000 * {div('s1', 'm1')} AS cost, {chg(div('s1', 'm1'), div('s0', 'm0'))} AS cpm,
    {chg(div('i1', 'm1'), div('i0', 'm0'))} AS ipm
  FROM members WINDOW k AS (PARTITION BY kind, region)
),
scored AS (
  SELECT r.*, COALESCE(share, 0) AS s, COALESCE(shift, 0) AS d, COALESCE(r.cpi, 0) AS c, COALESCE(cpm, 0) AS p, COALESCE(ipm, 0) AS v, mode
  FROM rated r JOIN judged USING (region) WHERE s1 > 0 OR s0 > 0
),
best AS (
  SELECT * FROM scored QUALIFY 1 = row_number() OVER (PARTITION BY kind, region ORDER BY s1 > 0 DESC,
    CASE mode WHEN 'up' THEN 2 * s + 3 * greatest(d, 0) + 0.45 * greatest(c, 0) + 0.35 * greatest(p, 0) + 0.35 * greatest(-v, 0)
              WHEN 'down' THEN 2 * s + 1.5 * greatest(-d, 0) + 0.45 * greatest(-c, 0) + 0.35 * greatest(-p, 0) + 0.35 * greatest(v, 0)
              ELSE s + 2 * abs(d) END DESC, name NULLS LAST)
),
market AS (
  SELECT region, {', '.join(f"{side(m, p)} AS {n}" for m, p, n in (
      (micro('spend'), 'previous', 's0'), (micro('spend'), 'current', 's1'), ('installs', 'previous', 'i0'), ('installs', 'current', 'i1'),
      ('impressions', 'previous', 'm0'), ('impressions', 'current', 'm1')))}
  FROM (SELECT *, {period('p_date', *WEEKS)} AS period FROM market_daily) SEMI JOIN flags_raw USING (region, os) GROUP BY region
)
SELECT j.region, n_flags, prev_spend, curr_spend, spend_chg_pct, prev_dnu, curr_dnu, dnu_chg_pct, prev_cpi, curr_cpi, cpi_chg_pct, j.mode, dnu_cause,
  e.name AS event, e.share AS event_curr_share, e.cpi AS event_cpi_chg_pct,
  x.name AS exchange, x.share AS exchange_curr_share, x.cpi AS exchange_cpi_chg_pct, x.cost AS exchange_curr_cpm, x.cpm AS exchange_cpm_chg_pct,
  {chg(div('m.s1', 'm.i1'), div('m.s0', 'm.i0'))} AS market_cpi_chg_pct, {chg(div('m.s1', 'm.m1'), div('m.s0', 'm.m0'))} AS market_cpm_chg_pct,
  cpi_chg_pct - market_cpi_chg_pct AS gap_pp
FROM judged j LEFT JOIN best e ON e.region = j.region AND e.kind = 'event' LEFT JOIN best x ON x.region = j.region AND x.kind = 'exchange'
LEFT JOIN market m ON m.region = j.region"""

FLAG_FOLLOWUP_SQL = f"""WITH past AS ({WEEKLY_FLAG_BACKFILL_SQL}),
{region_src()},
held AS (
  SELECT f.run_date, f.region, f.os, f.app_id, f.direction,
    {', '.join(f"COALESCE(SUM({micro(m)}) FILTER (WHERE p_date BETWEEN run_date - {a} AND run_date + {b}), 0) / 1000000.0 AS {m[0]}{i}"
               for i, (a, b) in enumerate(((15, -9), (8, -2), (1, 5))) for m in ('spend', 'dnu'))}
  FROM past f JOIN region_src r ON r.region IS NOT DISTINCT FROM f.region AND r.os = f.os AND r.app_id IS NOT DISTINCT FROM f.app_id
  WHERE run_date + 5 <= least((SELECT max(p_date) FROM android_region_daily), (SELECT max(p_date) FROM ios_region_daily))
  GROUP BY ALL
),
measured AS (
  SELECT *, {', '.join(f"CASE WHEN direction LIKE 'cpi%' THEN {div(f's{i}', f'd{i}')} ELSE d{i} END AS v{i}" for i in range(3))} FROM held
)
SELECT run_date, region, os, app_id, direction, v0 AS base_value, v1 AS flag_value, v2 AS next_value, {chg('v2', 'v0')} AS next_chg_pct,
  CASE WHEN d2 = 0 THEN 'stopped' WHEN next_chg_pct * CASE WHEN direction LIKE '%up' THEN 1 ELSE -1 END >= 10 THEN 'lasting'
       WHEN next_chg_pct * CASE WHEN direction LIKE '%up' THEN 1 ELSE -1 END <= -10 THEN 'reversed' ELSE 'ended' END AS outcome
FROM measured"""


SPEND_TABLES = (
    ("reported", "android_campaign_daily", "campaign_name", "p_date", "spend"), ("reported", "ios_campaign_daily", "campaign_name", "p_date", "rebate_cost_daily_avg"),
    *((source, f"fact_{source}", "struct_extract(campaign, 'title')", "date_utc", "gross_spend_usd") for source in ("core", "creative", "publisher")),
)

SPEND_RECONCILIATION_SQL = f"""WITH loaded AS (
  {' UNION ALL '.join(f"""SELECT '{source}' AS source, {name} AS campaign_name, {date} AS stat_date, {spend} AS spend,
    row_number() OVER (PARTITION BY t) > 1 AS again FROM {table} t""" for source, table, name, date, spend in SPEND_TABLES)}
),
sides AS (
  SELECT campaign_name, stat_date,
    {', '.join(f"SUM({micro('spend')}) FILTER (WHERE source = '{s}') / 1000000.0 AS {s}_spend" for s in ('reported', 'core', 'creative', 'publisher'))},
    list_filter(['reported', 'core', 'creative', 'publisher'], lambda s: NOT list_contains(list(source), s)) AS missing,
    CAST(count(*) FILTER (WHERE again) AS BIGINT) AS repeats
  FROM loaded WHERE campaign_name <> '' AND stat_date BETWEEN DATE '{PREV_START}' AND DATE '{CURR_END}' GROUP BY campaign_name, stat_date
)
SELECT *, {chg('reported_spend', 'core_spend')} AS gap_pct FROM sides"""

BUNDLE_BLOCKLIST_SQL = f"""WITH delivered AS (
  SELECT struct_extract(campaign, 'title') AS title, struct_extract(publisher, 'app_market_bundle') AS bundle, {micro('gross_spend_usd')} AS spend, installs
  FROM fact_publisher WHERE date_utc BETWEEN DATE '{CURR_START}' AND DATE '{CURR_END}'
),
average AS (SELECT title, COALESCE({div('SUM(spend) / 1000000.0', 'SUM(installs)')}, 0) AS cost FROM delivered GROUP BY title),
apps AS (
  SELECT 'Android' AS os, CAST(app_id AS VARCHAR) AS app_id, campaign_name AS title FROM android_campaign_daily WHERE campaign_name <> ''
  UNION SELECT 'iOS', CAST(app_id AS VARCHAR), campaign_name FROM ios_campaign_daily WHERE campaign_name <> ''
),
judged AS (
  SELECT os, app_id, bundle, COALESCE(SUM(spend), 0) / 1000000.0 AS spend, CAST(COALESCE(SUM(installs), 0) AS BIGINT) AS installs,
    SUM(COALESCE(installs, 0) * cost) AS expected_spend
  FROM delivered JOIN average USING (title) JOIN apps USING (title) WHERE bundle IS NOT NULL GROUP BY os, app_id, bundle
)
SELECT j.os, j.app_id, bundle, spend, installs, expected_spend, spend - expected_spend AS excess_spend,
  (SELECT max(edit_ts) FROM edit_log e WHERE entity_type = 'bundle' AND field = 'status' AND new_value = 'blocked' AND e.app_id = j.app_id
    AND entity_name = bundle AND lower(e.os) = lower(j.os) AND edit_ts < TIMESTAMP '2026-07-12 00:00:00') AS last_blocked
FROM judged j WHERE spend >= 30 AND spend >= 1.1 * expected_spend"""


NEW_CREATIVE_RESULTS_SQL = f"""WITH shown AS (
  SELECT struct_extract(campaign, 'title') AS title, struct_extract(creative, 'id') AS creative_id, min(date_utc) AS first_date,
    COALESCE({xsum('gross_spend_usd')}, 0) AS spend, CAST(COALESCE(SUM(installs), 0) AS BIGINT) AS installs, CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions
  FROM fact_creative WHERE date_utc <= DATE '{CURR_END}' GROUP BY 1, 2 HAVING title IS NOT NULL AND creative_id IS NOT NULL
),
old AS (SELECT title, {xsum('spend')} AS s, SUM(installs) AS b, SUM(impressions) AS n FROM shown WHERE first_date < DATE '{CURR_START}' GROUP BY title),
both_sides AS (SELECT *, {div('installs + b', 'impressions + n')} AS p FROM shown JOIN old USING (title) WHERE first_date >= DATE '{CURR_START}')
SELECT title, creative_id, first_date, spend, installs, impressions, {div('spend', 'installs')} AS cpi, {div('installs', 'impressions')} * 1000 AS ipm,
  {div('s', 'b')} AS old_cpi, {div('b', 'n')} * 1000 AS old_ipm, {chg(div('installs', 'impressions'), div('b', 'n'))} AS ipm_lift_pct,
  CASE WHEN p > 0 AND p < 1 THEN ({div('installs', 'impressions')} - {div('b', 'n')}) / sqrt(p * (1 - p) * ({div('1', 'impressions')} + {div('1', 'n')})) END AS z
FROM both_sides"""

DAILY_BUDGET_USE_SQL = f"""WITH days AS (
  SELECT region, os, app_id, campaign_name, p_date, {xsum('spend')} AS spend FROM (
    SELECT region, 'Android' AS os, CAST(app_id AS VARCHAR) AS app_id, campaign_name, p_date, spend FROM android_campaign_daily
    UNION ALL SELECT region, 'iOS', CAST(app_id AS VARCHAR), campaign_name, p_date, rebate_cost_daily_avg FROM ios_campaign_daily
  ) WHERE campaign_name <> '' GROUP BY ALL
),
e AS (
  SELECT DISTINCT ON (edit_id) region, lower(os) AS os, app_id, entity_name, edit_ts, edit_id, COALESCE({clean_num('old_value')}, 0) AS old_num,
    COALESCE({clean_num('new_value')}, 0) AS new_num
  FROM edit_log WHERE field = 'daily_budget' AND entity_type = 'campaign'
),
found AS (
  SELECT d.*, max_by(new_num, (edit_ts, edit_id)) FILTER (WHERE CAST(edit_ts AS DATE) <= p_date) AS set_to, max(edit_ts) FILTER (WHERE CAST(edit_ts AS DATE) <= p_date) AS set_at,
    min_by(old_num, (edit_ts, edit_id)) AS first_old
  FROM days d LEFT JOIN e ON e.region = d.region AND e.os = lower(d.os) AND e.app_id = d.app_id AND entity_name = campaign_name
  GROUP BY ALL
)
SELECT region, os, app_id, campaign_name, p_date, spend, NULLIF(CASE WHEN set_at IS NULL THEN first_old ELSE set_to END, 0) AS budget, set_at,
  100 * {div('spend', 'budget')} AS use_pct
FROM found"""

MOVE_ONSET_SQL = f"""WITH {totals_ctes()},
tried AS (
  SELECT f.region, f.os, f.app_id, f.direction, CAST(d AS DATE) AS onset,
    {', '.join(f"COALESCE({xsum(f'CASE WHEN p_date {when} d THEN r.{m} END')}, 0) AS {m[0]}{i}" for i, when in enumerate(('<', '>=')) for m in ('spend', 'dnu'))}
  FROM flags f CROSS JOIN generate_series(TIMESTAMP '2026-06-21', TIMESTAMP '2026-07-05', INTERVAL 1 DAY) AS g(d)
  JOIN region_u r ON r.region IS NOT DISTINCT FROM f.region AND r.os = f.os AND r.app_id IS NOT DISTINCT FROM f.app_id
    AND p_date BETWEEN CAST(d AS DATE) - 7 AND CAST(d AS DATE) + 6
  GROUP BY ALL
),
valued AS (SELECT *, {', '.join(f"CASE WHEN direction LIKE 'cpi%' THEN {div(f's{i}', f'd{i}')} ELSE d{i} END AS v{i}" for i in range(2))} FROM tried),
best AS (
  SELECT *, {chg('v1', 'v0')} AS change FROM valued WHERE change IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY region, os, app_id ORDER BY {rnd('change', 6)} * CASE WHEN direction LIKE '%up' THEN -1 ELSE 1 END, onset)
)
SELECT f.region, f.os, f.app_id, f.direction, b.onset AS onset_date, b.v0 AS before_value, b.v1 AS after_value, b.change AS change_pct,
  COALESCE((SELECT list(DISTINCT edit_id ORDER BY edit_id) FROM edit_log e WHERE e.region = f.region AND e.app_id = f.app_id AND lower(e.os) = lower(f.os)
    AND CAST(edit_ts AS DATE) BETWEEN b.onset - 1 AND b.onset), []) AS edit_ids
FROM flags f LEFT JOIN best b ON b.region IS NOT DISTINCT FROM f.region AND b.os = f.os AND b.app_id IS NOT DISTINCT FROM f.app_id"""


ORACLE_SQL = {
    "new_creative_results": NEW_CREATIVE_RESULTS_SQL,
    "daily_budget_use": DAILY_BUDGET_USE_SQL,
    "move_onset": MOVE_ONSET_SQL,
    "spend_reconciliation": SPEND_RECONCILIATION_SQL,
    "bundle_blocklist": BUNDLE_BLOCKLIST_SQL,
    "country_report_figures": COUNTRY_REPORT_FIGURES_SQL,
    "flag_followup": FLAG_FOLLOWUP_SQL,
    "weekly_report_evidence": WEEKLY_REPORT_EVIDENCE_SQL,
    "cost_mix_split": COST_MIX_SPLIT_SQL,
    "cohort_cost_levels": COHORT_COST_LEVELS_SQL,
    "edit_impact": EDIT_IMPACT_SQL,
    "flag_data_faults": FLAG_DATA_FAULTS_SQL,
    "unmatched_delivery": UNMATCHED_DELIVERY_SQL,
    "creative_fatigue": CREATIVE_FATIGUE_SQL,
    "segment_flags": SEGMENT_FLAGS_SQL,
    "segment_period_totals": SEGMENT_PERIOD_TOTALS_SQL,
    "eligible_segments": ELIGIBLE_SEGMENTS_SQL,
    "top_flagged_segments": TOP_FLAGGED_SEGMENTS_SQL,
    "filtered_segments": SEGMENT_FLAGS_SQL,
    "region_daily_unified": REGION_DAILY_UNIFIED_SQL,
    "campaign_daily_unified": CAMPAIGN_DAILY_UNIFIED_SQL,
    "campaign_map": CAMPAIGN_MAP_SQL,
    "data_coverage_check": DATA_COVERAGE_CHECK_SQL,
    "campaign_breakdown": CAMPAIGN_BREAKDOWN_SQL,
    "media_breakdown": MEDIA_BREAKDOWN_SQL,
    "creative_breakdown": CREATIVE_BREAKDOWN_SQL,
    "bundle_breakdown": BUNDLE_BREAKDOWN_SQL,
    "breakdown_details": BREAKDOWN_DETAILS_SQL,
    "all_member_metrics": ALL_MEMBER_METRICS_SQL,
    "event_rollup": EVENT_ROLLUP_SQL,
    "attribution_mode": ATTRIBUTION_MODE_SQL,
    "volume_mechanic": VOLUME_MECHANIC_SQL,
    "scale_mechanic": SCALE_MECHANIC_SQL,
    "delivery_status": DELIVERY_STATUS_SQL,
    "cost_mechanic": COST_MECHANIC_SQL,
    "top_spender": TOP_SPENDER_SQL,
    "driver_scores": DRIVER_SCORES_SQL,
    "best_drivers": BEST_DRIVERS_SQL,
    "summary_counts": SUMMARY_COUNTS_SQL,
    "filter_values": FILTER_VALUES_SQL,
    "report_row_counts": REPORT_ROW_COUNTS_SQL,
    "segments_with_details": SEGMENTS_WITH_DETAILS_SQL,
    "market_period_metrics": MARKET_PERIOD_METRICS_SQL,
    "market_comparison": MARKET_COMPARISON_SQL,
    "budget_values_numeric": BUDGET_VALUES_NUMERIC_SQL,
    "weekly_flags": WEEKLY_FLAGS_SQL,
    "streaming_segment_flags": SEGMENT_FLAGS_SQL,
    "streaming_coverage_watch": DATA_COVERAGE_CHECK_SQL,
    "streaming_member_totals": STREAMING_MEMBER_TOTALS_SQL,
    "edit_log_ingest": EDIT_LOG_INGEST_SQL,
    "report_snapshot_write": REPORT_SNAPSHOT_WRITE_SQL,
    "summary_cube": SUMMARY_CUBE_SQL,
    "metric_labels": METRIC_LABELS_SQL,
    "overview_table": OVERVIEW_TABLE_SQL,
    "detail_table": DETAIL_TABLE_SQL,
    "change_classes": CHANGE_CLASSES_SQL,
    "suspected_exits": SUSPECTED_EXITS_SQL,
    "operation_evidence": OPERATION_EVIDENCE_SQL,
    "edit_matches": EDIT_MATCHES_SQL,
    "evidence_grades": EVIDENCE_GRADES_SQL,
    "budget_changes": BUDGET_CHANGES_SQL,
    "cohort_by_country": COHORT_BY_COUNTRY_SQL,
    "cohort_by_campaign": COHORT_BY_CAMPAIGN_SQL,
    "cpi_with_fallback": CPI_WITH_FALLBACK_SQL,
    "weekly_flag_backfill": WEEKLY_FLAG_BACKFILL_SQL,
    "competition_signal": COMPETITION_SIGNAL_SQL,
    "top_creatives": TOP_CREATIVES_SQL,
    "main_reasons": MAIN_REASONS_SQL,
    "evidence_list": EVIDENCE_LIST_SQL,
    "attribution_report_run": ATTRIBUTION_REPORT_RUN_SQL,
}
