"""Hand cases for every rule branch: flags, rounding, mechanics, status, exits, drivers, labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftlens.config import Periods
from shiftlens.functions.exprs import round_half_away
from shiftlens.functions.labels import count_label, money_label, percent_label, points_label, rate_label
from shiftlens.operators import breakdown, detect
from shiftlens.sources.unify import clean_numeric, coverage_check, region_daily_unified

PREV = dt.date(2026, 6, 20)
CURR = dt.date(2026, 7, 2)
REGION_SCHEMA = "app_id long, region string, p_date date, spend double, dnu double"
IOS_SCHEMA = "app_id long, region string, p_date date, rebate_cost_daily_avg double, bs_ios_dc_new_user_daily_avg double"


def _flags(spark, android_rows, ios_rows=()):
    a = spark.createDataFrame(list(android_rows), REGION_SCHEMA)
    i = spark.createDataFrame(list(ios_rows), IOS_SCHEMA)
    return detect.segment_flags(a, i, Periods())


def test_ten_percent_up_flags_but_ten_percent_down_does_not(spark):
    rows = [
        # CPI 1.00 -> 1.10 (+10.000000000000009 in doubles): flags.
        (1, "US", PREV, 100.0, 100.0), (1, "US", CURR, 110.0, 100.0),
        # CPI 1.00 -> 0.90 (-9.999999999999998): does not flag.
        (2, "US", PREV, 100.0, 100.0), (2, "US", CURR, 90.0, 100.0),
    ]
    out = {r["app_id"]: r for r in _flags(spark, rows).collect()}
    assert set(out) == {"1"}
    assert out["1"]["trigger_metric"] == "CPI" and out["1"]["direction"] == "cpi_up"
    assert out["1"]["segment_key"] == "US|Android|1"


def test_eligibility_needs_both_periods(spark):
    rows = [
        (3, "DE", PREV, 99.99, 10.0), (3, "DE", CURR, 500.0, 10.0),   # previous spend below 100
        (4, "DE", PREV, 500.0, 0.0), (4, "DE", CURR, 500.0, 10.0),    # no previous new users
        (5, "DE", CURR, 500.0, 10.0),                                   # new segment
        (6, "DE", PREV, 200.0, 10.0), (6, "DE", CURR, 200.0, 20.0),   # DNU +100%, CPI -50%
    ]
    out = _flags(spark, rows).collect()
    assert [r["app_id"] for r in out] == ["6"]
    assert out[0]["trigger_metric"] == "CPI & DNU" and out[0]["direction"] == "cpi_down"


def test_repeated_rows_count_and_null_measures_add_nothing(spark):
    rows = [
        (7, "FR", PREV, 100.0, 10.0), (7, "FR", PREV, 100.0, 10.0),   # a repeated load counts twice
        (7, "FR", PREV, None, None),
        (7, "FR", CURR, 200.0, None), (7, "FR", CURR, 100.0, 10.0),
        (7, "FR", dt.date(2026, 6, 13), 1e6, 1.0),                     # outside the periods
    ]
    out = _flags(spark, rows).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["prev_spend"], r["curr_spend"], r["prev_dnu"], r["curr_dnu"]) == (200.0, 300.0, 20.0, 10.0)
    assert r["direction"] == "cpi_up" and r["cpi_chg_pct"] == 200.0 and r["dnu_chg_pct"] == -50.0


def test_ios_measures_are_renamed_and_null_parts_group_together(spark):
    ios = [(8, None, PREV, 100.0, 10.0), (8, None, CURR, 150.0, 10.0)]
    out = _flags(spark, [], ios).collect()
    assert len(out) == 1 and out[0]["os"] == "iOS" and out[0]["region"] is None
    assert out[0]["segment_key"] is None


def test_dnu_only_move_gets_dnu_trigger(spark):
    rows = [(9, "JP", PREV, 1000.0, 100.0), (9, "JP", CURR, 1095.0, 110.0)]
    r = _flags(spark, rows).collect()[0]
    assert r["trigger_metric"] == "DNU" and r["direction"] == "dnu_up"


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (-0.0,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got[:2] == [3.0, -3.0] and got[3] == 0.0 and got[4] is None
    assert df.select(round_half_away("x", 2)).collect()[2][0] == 0.13


def test_labels(spark):
    df = spark.createDataFrame([(999.6,), (1500.0,), (2500000.0,), (-1500.0,), (None,)], "x double")
    money = [r[0] for r in df.select(money_label("x")).collect()]
    assert money == ["$1000", "$1.5K", "$2.50M", "$-1.5K", "$0"]
    assert [r[0] for r in df.select(count_label("x")).collect()][:3] == ["1000", "1.5K", "2.50M"]
    assert [r[0] for r in df.select(rate_label("x")).collect()][0] == "$999.60"
    pct = spark.createDataFrame([(12.3,), (0.0,), (-4.0,), (None,)], "x double")
    assert [r[0] for r in pct.select(percent_label("x")).collect()] == ["+12.3%", "0.0%", "-4.0%", "-"]
    assert [r[0] for r in pct.select(points_label("x")).collect()] == ["+12.3pp", "0.0pp", "-4.0pp", "0.0pp"]


def test_clean_numeric(spark):
    # Made-up budget texts as an operator might type them.
    df = spark.createDataFrame([("1.5",), ("$1,200",), (" 80 ",), ("n/a",), (None,), ("",), ("NULL",), ("NaN",), ("nan",), ("inf",)], "v string")
    assert [r[0] for r in df.select(clean_numeric("v")).collect()] == [1.5, 1200.0, 80.0] + [0.0] * 7


FLAG_SCHEMA = ("region string, os string, app_id string, prev_spend double, curr_spend double, prev_dnu double, "
               "curr_dnu double, prev_cpi double, curr_cpi double, cpi_chg_pct double, dnu_chg_pct double")


DETAIL_SCHEMA = ("detail_type string, region string, os string, app_id string, dim_name string, dim_sub string, dim_extra string, "
                 "member_rank int, prev_spend double, curr_spend double, prev_share double, curr_share double, share_chg_pp double, "
                 "prev_installs long, curr_installs long, prev_cpi double, curr_cpi double, cpi_chg_pct double, prev_cpm double, "
                 "curr_cpm double, cpm_chg_pct double, prev_ipm double, curr_ipm double, ipm_chg_pct double")


def _detail(kind="media", name="X", rank=1, prev=100.0, curr=100.0, prev_share=10.0, curr_share=10.0, d=0.0,
            prev_cpi=1.0, cpi=0.0, cpm=0.0, ipm=0.0, region="US"):
    def f(x):
        return None if x is None else float(x)

    return (kind, region, "iOS", "1", name, "exchange", None, rank, f(prev), f(curr), f(prev_share), f(curr_share), f(d),
            10, 10, f(prev_cpi), 1.0, f(cpi), 1.0, 1.0, f(cpm), 1.0, 1.0, f(ipm))


def test_event_rollup_zero_installs_and_na_event(spark):
    rows = [
        ("campaign", "US", "iOS", "1", "c1", None, None, 1, 100.0, 50.0, 50.0, 50.0, 0.0, 10, 0, 10.0, None, None, 0.0, 0.0, None, 0.0, 0.0, None),
        ("campaign", "US", "iOS", "1", "c2", "NULL", None, 2, 100.0, 50.0, 50.0, 50.0, 0.0, 10, 5, 10.0, 10.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, None),
    ]
    ev = breakdown.event_rollup(spark.createDataFrame(rows, DETAIL_SCHEMA)).collect()
    assert len(ev) == 1 and ev[0]["event"] == "n/a" and ev[0]["event_rank"] == 1
    assert ev[0]["curr_cpi"] == 20.0 and ev[0]["curr_share"] == 100.0


def test_unknown_kind_is_rejected():
    with pytest.raises(ValueError):
        breakdown.check_kind("exchange")


def test_coverage_check(spark):
    a = spark.createDataFrame([(1, "US", dt.date(2026, 7, 12), 1.0, 1.0)], REGION_SCHEMA)
    i = spark.createDataFrame([(1, "US", dt.date(2026, 7, 10), 1.0, 1.0)], IOS_SCHEMA)
    r = coverage_check(a, i).collect()[0]
    assert r["max_common_date"] == dt.date(2026, 7, 10) and r["is_complete"] is False
    empty = spark.createDataFrame([], IOS_SCHEMA)
    r = coverage_check(a, empty).collect()[0]
    assert r["max_common_date"] is None and r["is_complete"] is False


def test_region_unified_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "US", PREV, 1.0, 1.0)] * 2 + [(1, "US", PREV, None, None)], REGION_SCHEMA)
    i = spark.createDataFrame([], IOS_SCHEMA)
    assert region_daily_unified(a, i, Periods()).count() == 2


def test_clean_numeric_columns_and_clean_edits(spark):
    from shiftlens.operators.edits import clean_edits
    from shiftlens.sources.unify import clean_numeric_columns

    # Made-up export rows: text measures with a currency sign, a blank and junk.
    raw = spark.createDataFrame([("$1,000.50", " 7 "), ("junk", None)], "spend string, dnu string")
    assert [tuple(r) for r in clean_numeric_columns(raw, ["spend", "dnu"]).collect()] == [(1000.5, 7.0), (0.0, 0.0)]
    ts = dt.datetime(2026, 7, 1, 9, 30)
    # Made-up edit-log rows: one edit sent twice, os in mixed case.
    log = spark.createDataFrame(
        [(1, ts, ts, "US", "ANDROID", "1", "campaign", "c", "status", "active", "paused", "ops_1")] * 2
        + [(2, ts, ts, "US", "ios", "1", "bundle", "b", "status", "active", "blocked", "ops_2")],
        "edit_id long, edit_ts timestamp_ntz, logged_at timestamp_ntz, region string, os string, app_id string, "
        "entity_type string, entity_name string, field string, old_value string, new_value string, actor string",
    )
    out = sorted((r["edit_id"], r["os"]) for r in clean_edits(log).collect())
    assert out == [(1, "Android"), (2, "iOS")]


def test_event_rollup_can_carry_impressions(spark):
    rows = [
        ("campaign", "US", "iOS", "1", "c1", "install", None, 1, 100.0, 200.0, 50.0, 50.0, 0.0, 10, 20, 10.0, 10.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, None),
        ("campaign", "US", "iOS", "1", "c2", "install", None, 2, 100.0, 200.0, 50.0, 50.0, 0.0, 10, 20, 10.0, 10.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, None),
    ]
    details = spark.createDataFrame(rows, DETAIL_SCHEMA)
    members = details.select("detail_type", "region", "os", "app_id", "dim_name", "dim_sub", "dim_extra").withColumns(
        {"prev_impressions": F.lit(1000).cast("long"), "curr_impressions": F.lit(1000).cast("long")})
    ev = breakdown.event_rollup(breakdown.with_impressions(details, members), carry_impressions=True).collect()[0]
    assert ev["curr_cpm"] == 200.0 and ev["prev_cpm"] == 100.0 and ev["cpm_chg_pct"] == 100.0
    assert ev["curr_ipm"] == 20.0 and ev["ipm_chg_pct"] == 100.0
    plain = breakdown.event_rollup(details).collect()[0]
    assert plain["curr_cpm"] == 0.0 and plain["curr_ipm"] == 0.0


def test_with_position_numbers_across_many_partitions(spark):
    from shiftlens.functions.exprs import with_position

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id")).repartition(13)
        got = with_position(df, [F.col("k").desc(), F.col("id")]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    expected = sorted(((r["k"], r["id"]) for r in got), key=lambda t: (-t[0], t[1]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, 5001))
    assert [(r["k"], r["id"]) for r in by_pos] == expected


def test_backfill_run_dates_follow_the_data_bounds():
    from shiftlens.operators.weekly import backfill_run_dates, weekly_periods

    got = backfill_run_dates(dt.date(2026, 6, 7), dt.date(2026, 7, 11))
    assert got == [dt.date(2026, 6, 22), dt.date(2026, 6, 29), dt.date(2026, 7, 6), dt.date(2026, 7, 13)]
    assert backfill_run_dates(dt.date(2026, 6, 8), dt.date(2026, 7, 10))[0] == dt.date(2026, 6, 29)
    assert backfill_run_dates(dt.date(2026, 6, 8), dt.date(2026, 7, 10))[-1] == dt.date(2026, 7, 6)
    p = weekly_periods(dt.date(2026, 7, 13))
    assert (p.prev_start, p.prev_end, p.curr_start, p.curr_end) == (
        dt.date(2026, 6, 28), dt.date(2026, 7, 4), dt.date(2026, 7, 5), dt.date(2026, 7, 11))
    with pytest.raises(ValueError):
        weekly_periods(dt.date(2026, 7, 14))


def test_non_adjacent_periods_leave_the_gap_out(spark):
    p = Periods("2026-06-01", "2026-06-07", "2026-06-20", "2026-06-26")
    days = spark.createDataFrame([(dt.date(2026, 6, d),) for d in (1, 7, 10, 19, 20, 26, 27)], "p_date date")
    got = [(r["p_date"].day, r["tag"]) for r in days.filter(p.covers("p_date")).select("p_date", p.tag("p_date").alias("tag")).collect()]
    assert sorted(got) == [(1, "previous"), (7, "previous"), (20, "current"), (26, "current")]
    overlap = Periods("2026-06-01", "2026-06-10", "2026-06-08", "2026-06-14")
    assert days.select(overlap.tag(F.lit(dt.date(2026, 6, 9))).alias("t")).first()["t"] == "current"
