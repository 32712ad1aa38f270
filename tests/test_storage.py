"""Sums of tiny amounts, positions, partition writes, number texts and streams over folders."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftlens.functions.exprs import exact_sum, with_position
from shiftlens.plans import jobs
from shiftlens.sources.sinks import source_tag, write_partition, write_partitions
from shiftlens.sources.unify import clean_numeric
from shiftlens.streaming import jobs as streams
from tests.conftest import rows_of


def test_tiny_amounts_sum_to_what_they_are(spark):
    rows = spark.range(1_000_000).select(F.lit(0.0000004).alias("spend"))
    assert abs(rows.agg(exact_sum("spend")).first()[0] - 0.4) < 1e-12
    assert spark.createDataFrame([(float("nan"),), (0.1,), (0.2,), (None,)], "x double").agg(exact_sum("x")).first()[0] == 0.3


def test_positions_are_complete_with_columns_beside_the_sort_key(spark):
    n = 400_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("pad"), "id")
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        out = with_position(df, [F.col("k")])
        lowest, highest, distinct = out.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
        assert (lowest, highest, distinct) == (1, n, n)
        pairs = out.where("position <= 1000").orderBy("position").collect()
        assert [r.k for r in pairs] == sorted(r.k for r in pairs)
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_partition_without_rows_replaces_its_old_rows(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.range(3)
    write_partition(rows.limit(0), path, "day", dt.date(2026, 1, 5))
    assert spark.read.parquet(path).count() == 0
    for day in (5, 12):
        write_partition(rows, path, "day", dt.date(2026, 1, day))
    write_partition(rows.limit(0), path, "day", dt.date(2026, 1, 5))
    assert {r.day for r in spark.read.parquet(path).collect()} == {dt.date(2026, 1, 12)}


def test_a_write_that_fails_leaves_the_old_rows(spark, tmp_path):
    path, day = str(tmp_path / "t"), dt.date(2026, 1, 5)
    write_partition(spark.range(3), path, "day", day)
    failing = spark.range(1000).repartition(8).select(F.when(F.col("id") == 999, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        write_partition(failing, path, "day", day)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_one_write_replaces_several_partitions_and_empties_those_without_rows(spark, tmp_path):
    path, days = str(tmp_path / "t"), [dt.date(2026, 1, d) for d in (5, 12, 19, 26)]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id long, day date")
    write_partitions(rows, path, "day", days)
    write_partitions(rows.where("id = 1").withColumn("id", F.lit(7).cast("long")), path, "day", days[:3])
    assert {tuple(r) for r in spark.read.parquet(path).select("id", "day").collect()} == {(7, days[1]), (3, days[3])}


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(50_000).select(((F.pmod(F.xxhash64("id"), F.lit(10**9)) - 3 * 10**8) / 1000 + 0.0000001).alias("x"), (F.col("id") % 2).alias("k"))
    sums = {rows.repartition(n, F.rand(n)).agg(exact_sum("x")).first()[0] for n in (1, 3, 16)}
    assert len(sums) == 1
    exact = sum((Decimal(repr(r.x)) for r in rows.collect()), Decimal(0))
    assert abs(Decimal(sums.pop()) - exact) < Decimal("1e-6")
    both = rows.groupBy("k").agg(exact_sum("x").alias("x")).select(exact_sum("x", Window.partitionBy(F.lit(1)))).first()[0]
    assert abs(Decimal(both) - exact) < Decimal("1e-6")


def test_only_decimal_numbers_are_read(spark):
    texts = {"80d": 0.0, "1.5f": 0.0, "0x1p3": 0.0, " $1,200.50 ": 1200.5, "1e3": 1000.0, "-.5": -0.5, "1e999": 0.0, "Infinity": 0.0, "": 0.0, None: 0.0}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_numeric("t").alias("x"))
    assert [r.x for r in df.collect()] == list(texts.values())


def test_addresses_keep_their_tag_in_every_working_directory(tmp_path, monkeypatch):
    before = source_tag("s3a://bucket/ads/")
    monkeypatch.chdir(tmp_path)
    assert source_tag("s3a://bucket/ads") == before


def test_streams_over_tables_stored_as_folders_equal_the_batch_results(spark, sf0001, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name in ("android_region_daily", "ios_region_daily", "android_campaign_daily", "ios_campaign_daily", "fact_core", "edit_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    assert sorted(rows_of(jobs.streaming_segment_flags(spark, str(folder)))) == sorted(rows_of(jobs.segment_flags(spark, sf0001)))
    assert rows_of(jobs.streaming_coverage_watch(spark, str(folder))) == rows_of(jobs.data_coverage_check(spark, sf0001))
    assert jobs.streaming_member_totals(spark, str(folder)).count() == jobs.streaming_member_totals(spark, sf0001).count() > 0
    assert jobs.edit_log_ingest(spark, str(folder)).count() == jobs.edit_log_ingest(spark, sf0001).count() > 0


def test_jobs_read_only_the_tables_they_need(spark, sf0001, tmp_path):
    for name in ("android_region_daily", "ios_region_daily", "android_campaign_daily", "ios_campaign_daily", "fact_core", "market_daily"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    for job in (jobs.event_rollup, jobs.event_rollup_with_impressions, jobs.competition_signal):
        assert rows_of(job(spark, str(tmp_path))) is not None


def test_weekly_report_covers_every_flag_with_its_figures(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        report = jobs.weekly_client_report(spark, folder).cache()
        assert report.count() == jobs.weekly_flags(spark, folder).count() > 0
        assert report.where("headline IS NULL OR client_sentence IS NULL OR size(evidence) = 0").count() == 0


def test_cohort_report_has_asset_columns(spark, sf001):
    report = jobs.cohort_report(spark, sf001)
    assert {"duration_s", "screenshot_uri", "aspect_ratio", "theme", "group_title"} <= set(report.columns)
    assert {r.section for r in report.select("section").distinct().collect()} == {"country", "campaign", "creative"}


def test_one_sentence_per_flagged_country_with_market_and_prices(spark, sf001):
    sentences = jobs.client_summary(spark, sf001).collect()
    regions = {r.region for r in jobs.segment_flags(spark, sf001).select("region").distinct().collect()}
    assert len(sentences) == len(regions) and {r.region for r in sentences} == regions
    for r in sentences:
        parts = r.summary.split("; ")
        assert parts[0].startswith(f"{r.region or '(no country)'}: new users ") and parts[1].startswith("CPI ") and parts[-1].startswith("next: ")
        if r.region:
            assert parts[2].startswith("event ") and ", CPM $" in parts[3] and parts[4].startswith("market CPI ")


def test_a_stream_goes_on_from_its_snapshot(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "SNAPSHOT_EVERY", 1)
    folder, out = tmp_path / "landing", str(tmp_path / "out")
    folder.mkdir()
    for part, condition in enumerate(("p_date < '2026-07-01'", "p_date >= '2026-07-01'", "p_date is null")):
        for name in ("android_region_daily", "ios_region_daily"):
            spark.read.parquet(f"{sf0001}/{name}.parquet").where(condition).coalesce(1).write.parquet(str(folder / f"{name}-{part}.parquet"))
        streams.streaming_segment_flags(spark, str(folder), out, f"{out}/progress")
    log = f"{out}/segment_totals_log"
    write_partition(spark.read.parquet(f"{log}/batch_id=0").limit(0), log, "batch_id", 0)  # the snapshot has what this batch held
    flags = streams.streaming_segment_flags(spark, str(folder), out, f"{out}/progress")
    assert sorted(rows_of(flags)) == sorted(rows_of(jobs.segment_flags(spark, sf0001)))
