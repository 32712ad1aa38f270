"""Whole-job properties at sf0.01 and on the odd tables: invariants, plans, writes, streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftlens.config import Periods
from shiftlens.operators import breakdown
from shiftlens.plans import jobs, report_run
from shiftlens.plans.context import Report
from shiftlens.sources.tables import SCHEMAS
from shiftlens.sources.unify import IncompleteDataError
from shiftlens.streaming import jobs as streams
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def report(spark, sf001):
    return Report(spark, sf001)


def test_shares_sum_to_100_before_the_top_cut(report):
    sums = report.all_members.groupBy("detail_type", "region", "os", "app_id").agg(
        F.sum("prev_share").alias("p"), F.sum("curr_share").alias("c"),
        F.sum("prev_spend").alias("ps"), F.sum("curr_spend").alias("cs"),
    ).collect()
    assert sums
    for r in sums:
        if r["ps"] > 0:
            assert r["p"] == pytest.approx(100.0)
        if r["cs"] > 0:
            assert r["c"] == pytest.approx(100.0)


def test_cpi_equals_cpm_over_ipm(report):
    rows = report.all_members.filter("curr_cpi IS NOT NULL AND curr_ipm > 0").select("curr_cpi", "curr_cpm", "curr_ipm").collect()
    assert rows
    for r in rows:
        assert r["curr_cpi"] == pytest.approx(r["curr_cpm"] / r["curr_ipm"])


def test_bounds_per_segment(report):
    assert report.details.groupBy("detail_type", "region", "os", "app_id").count().agg(F.max("count")).first()[0] <= 12
    diag = report.diagnosis
    assert diag.count() == report.flags.count()
    assert diag.agg(F.max(F.size("reasons")), F.max(F.size("evidence"))).first() is not None
    assert diag.filter(F.size("reasons") > 3).count() == 0
    assert diag.filter(F.size("evidence") > 7).count() == 0


def test_top_ranks_are_dense(report):
    ranks = [r["rank"] for r in report.top.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_repartitioned_input_gives_same_flags(spark, sf001):
    base = rows_of(jobs.segment_flags(spark, sf001))
    r = Report(spark, sf001, materialize=False)
    r.__dict__["region_unified"] = r.region_unified.repartition(7, "p_date")
    assert_same_rows(rows_of(r.flags), base, r.flags.columns)


def test_overview_positions_follow_flag_order(spark, sf001):
    flags = [(r["region"], r["os"], r["app_id"]) for r in jobs.segment_flags(spark, sf001).collect()]
    over = jobs.overview_table(spark, sf001).orderBy("position").collect()
    assert [r["position"] for r in over] == list(range(1, len(flags) + 1))
    assert [(r["region"], r["os"], r["app_id"]) for r in over] == flags


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for name in ("breakdown_details", "segment_diagnosis", "weekly_flags", "cohort_report"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} plans {bad}"


def test_fact_scan_prunes_columns_and_pushes_dates(spark, sf001):
    r = Report(spark, sf001, materialize=False)
    totals = breakdown.member_period_totals(r.facts_for("bundle"), r.campaign_map, r.periods)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_utc), GreaterThanOrEqual(date_utc,2026-06-14)" in plan
    assert "clicks" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_incomplete_sources_stop_the_run(spark, sf001):
    later = Periods("2026-06-21", "2026-07-04", "2026-07-05", "2026-07-18")
    out = tempfile.mkdtemp(prefix="report-")
    with pytest.raises(IncompleteDataError):
        report_run.run_report(spark, sf001, out, later)
    assert os.listdir(out) == []


def test_report_run_and_rerun_replace_only_their_period(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    first = {r["table_name"]: r["row_count"] for r in report_run.run_report(spark, sf001, out).collect()}
    assert first["flags"] == jobs.segment_flags(spark, sf001).count()
    assert first["diagnosis"] == first["flags"] and first["overview"] == first["flags"]
    other = Periods("2026-06-07", "2026-06-20", "2026-06-21", "2026-07-04")
    report_run.run_report(spark, sf001, out, other)
    again = {r["table_name"]: r["row_count"] for r in report_run.run_report(spark, sf001, out).collect()}
    assert again == first
    ends = {r[0] for r in spark.read.parquet(f"{out}/flags").select("period_end").distinct().collect()}
    assert ends == {dt.date(2026, 7, 11), dt.date(2026, 7, 4)}


def test_snapshot_write_keeps_other_periods(spark, sf001):
    out = tempfile.mkdtemp(prefix="snap-")
    n = report_run.write_flag_snapshot(spark, sf001, out).count()
    report_run.write_flag_snapshot(spark, sf001, out, Periods("2026-06-07", "2026-06-20", "2026-06-21", "2026-07-04"))
    snap = report_run.write_flag_snapshot(spark, sf001, out)
    assert snap.filter(F.col("period_end") == dt.date(2026, 7, 11)).count() == n
    assert snap.select("period_end").distinct().count() == 2


def test_weekly_backfill_run_dates(spark, sf001):
    hist = jobs.weekly_flag_backfill(spark, sf001)
    dates = sorted(r[0] for r in hist.select("run_date").distinct().collect())
    assert set(dates) <= {dt.date(2026, 6, 22), dt.date(2026, 6, 29), dt.date(2026, 7, 6), dt.date(2026, 7, 13)}
    last = hist.filter(F.col("run_date") == dt.date(2026, 7, 13)).drop("run_date")
    weekly = jobs.weekly_flags(spark, sf001)
    assert_same_rows(rows_of(last), rows_of(weekly), weekly.columns)


def _split_into_arrivals(spark, src, names, folder):
    """Write each table as several files, earliest days first and one late file of early days last."""
    for name in names:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{src}/{name}.parquet")
        date_col = "date_utc" if name.startswith("fact") else ("edit_ts" if name == "edit_log" else "p_date")
        d = F.to_date(F.col(date_col))
        parts = [
            df.filter(d < F.lit(dt.date(2026, 6, 21))).filter(F.hash(*df.columns) % 2 == 0),
            df.filter((d >= F.lit(dt.date(2026, 6, 21))) & (d < F.lit(dt.date(2026, 7, 4)))),
            df.filter(d >= F.lit(dt.date(2026, 7, 4))),
            df.filter(d < F.lit(dt.date(2026, 6, 21))).filter(F.hash(*df.columns) % 2 != 0),
            df.filter(d.isNull()),
        ]
        yield name, parts


def test_streaming_flags_resume_without_double_counting(spark, sf001):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out, ckpt = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-ckpt-")
    batches = dict(_split_into_arrivals(spark, sf001, ["android_region_daily", "ios_region_daily"], folder))

    def land(i):
        for name, parts in batches.items():
            pq.write_table(parts[i].toArrow(), f"{folder}/{name}-{i}.parquet")

    land(0)
    land(1)
    streams.streaming_segment_flags(spark, folder, out, ckpt)     # first run, then a stop
    for i in (2, 3, 4):
        land(i)
    result = streams.streaming_segment_flags(spark, folder, out, ckpt)   # restart picks up only new files
    again = streams.streaming_segment_flags(spark, folder, out, ckpt)    # nothing new: unchanged
    expected = rows_of(jobs.segment_flags(spark, sf001))
    assert_same_rows(rows_of(result), expected, result.columns)
    assert_same_rows(rows_of(again), expected, result.columns)


def test_edit_ingest_keeps_each_edit_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="edits-")
    out, ckpt = tempfile.mkdtemp(prefix="edit-out-"), tempfile.mkdtemp(prefix="edit-ckpt-")
    log = spark.read.schema(SCHEMAS["edit_log"]).parquet(f"{sf001}/edit_log.parquet")
    pq.write_table(log.toArrow(), f"{folder}/edit_log-0.parquet")
    first = streams.edit_log_ingest(spark, folder, out, ckpt).count()
    pq.write_table(log.limit(50).toArrow(), f"{folder}/edit_log-1.parquet")   # re-sent copies arrive later
    clean = streams.edit_log_ingest(spark, folder, out, ckpt)
    distinct_ids = log.select("edit_id").distinct().count()
    assert first == distinct_ids and clean.count() == distinct_ids
    assert clean.filter(~F.col("os").isin("Android", "iOS")).count() == log.filter(~F.lower("os").isin("android", "ios")).count()


@pytest.mark.parametrize("name", ["segment_flags", "breakdown_details", "segment_diagnosis", "nested_details",
                                  "detail_table", "client_summary", "cohort_report", "budget_changes", "top_creatives"])
def test_jobs_run_on_odd_tables(spark, data_root, name):
    odd = f"{data_root}/../odd" if not os.path.isdir(f"{data_root}/odd") else f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    assert df.count() > 0


def test_coverage_watch_keeps_maxima_across_restarts(spark, sf001):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out, ckpt = tempfile.mkdtemp(prefix="cov-out-"), tempfile.mkdtemp(prefix="cov-ckpt-")
    batches = dict(_split_into_arrivals(spark, sf001, ["android_region_daily", "ios_region_daily"], folder))
    for name, parts in batches.items():
        pq.write_table(parts[2].toArrow(), f"{folder}/{name}-late-days.parquet")
    first = streams.streaming_coverage_watch(spark, folder, out, ckpt).collect()[0]
    for name, parts in batches.items():
        pq.write_table(parts[0].toArrow(), f"{folder}/{name}-early-days.parquet")   # older days arrive after a restart
    again = streams.streaming_coverage_watch(spark, folder, out, ckpt).collect()[0]
    batch = jobs.data_coverage_check(spark, sf001).collect()[0]
    assert tuple(first) == tuple(again) == tuple(batch)


def test_member_totals_stream_matches_batch_sums(spark, sf001):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out, ckpt = tempfile.mkdtemp(prefix="mem-out-"), tempfile.mkdtemp(prefix="mem-ckpt-")
    batches = dict(_split_into_arrivals(spark, sf001, ["fact_core"], folder))
    r = Report(spark, sf001)
    cmap = r.campaign_map
    for i in (0, 1):
        pq.write_table(batches["fact_core"][i].toArrow(), f"{folder}/fact_core-{i}.parquet")
    streams.streaming_member_totals(spark, folder, cmap, out, ckpt)
    for i in (2, 3, 4):
        pq.write_table(batches["fact_core"][i].toArrow(), f"{folder}/fact_core-{i}.parquet")
    got = streams.streaming_member_totals(spark, folder, cmap, out, ckpt)
    cols = ["detail_type", "region", "os", "app_id", "dim_name", "dim_sub", "prev_spend", "curr_spend",
            "prev_installs", "curr_installs", "prev_impressions", "curr_impressions"]
    expected = r.member_totals_for("campaign", "media").select(*cols)
    assert_same_rows(rows_of(got.select(*cols)), rows_of(expected), cols)


def test_streams_before_any_file_arrives_are_empty(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    # An empty landing folder: nothing has arrived yet.
    out, ckpt = tempfile.mkdtemp(prefix="empty-out-"), tempfile.mkdtemp(prefix="empty-ckpt-")
    assert streams.streaming_segment_flags(spark, folder, out, ckpt).count() == 0
    assert streams.edit_log_ingest(spark, folder, out, ckpt).count() == 0
    row = streams.streaming_coverage_watch(spark, folder, out, ckpt).collect()[0]
    assert row["max_common_date"] is None and row["is_complete"] is False


def test_command_line_writes_a_job_and_stops_on_incomplete_data(spark, sf001):
    from shiftlens.__main__ import job_names, main

    assert "segment_flags" in job_names() and "attribution_report_run" in job_names()
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["job", "summary_counts", sf001, f"{out}/counts"]) == 0
    assert spark.read.parquet(f"{out}/counts").count() == 1
    assert main(["report", sf001, f"{out}/late", "--curr", "2026-06-28:2026-07-18"]) == 2


def test_cohort_history_agrees_with_each_weekly_run(spark, sf001):
    """A run date's rows are those of the single weekly report, and a second run leaves the table as it was."""
    columns = ["region", "os", "app_id", "cohort_dnu", "cohort_spend", "cohort_cpi", "cohort_cpi_chg_pct", "country_cpi"]
    history = jobs.cohort_country_weekly_history(spark, sf001)
    rows = rows_of(history)
    run_dates = sorted({r[0] for r in rows})
    assert len(run_dates) > 1
    for run_date in run_dates[-2:]:
        expected = jobs.cohort_by_country(spark, sf001, run_date).select(*columns)
        assert_same_rows(rows_of(history.where(F.col("run_date") == F.lit(run_date)).select(*columns)), rows_of(expected), columns)
    assert_same_rows(rows_of(jobs.cohort_country_weekly_history(spark, sf001)), rows, history.columns)
