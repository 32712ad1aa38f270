"""The report run: gate on coverage, compute and write one period's tables, report row counts.

Flags and details are written first and read back, so the diagnosis and the
display tables build on stored tables: the fact scans run once, and a lost
executor late in the run recomputes from those tables rather than from the
raw facts. Every table is partitioned by period_end, and a run replaces its own
period only, also where it has no rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import TOP_SEGMENTS, Periods
from shiftlens.operators import report
from shiftlens.plans.context import Report
from shiftlens.sources.sinks import result_path, write_partition
from shiftlens.sources.unify import assert_coverage

PARTITION = "period_end"
REPORT_TABLES = ("flags", "details", "diagnosis", "overview", "detail_view")


def _write_period(df: DataFrame, path: str, period_end) -> None:
    write_partition(df, path, PARTITION, period_end)


def _write_all(tables: dict[str, DataFrame], paths: dict[str, str], period_end) -> None:
    """Write independent tables as concurrent Spark jobs (one driver thread each)."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(_write_period, df, paths[name], period_end) for name, df in tables.items()]
        for f in futures:
            f.result()


def _read_period(spark: SparkSession, path: str, period_end) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(PARTITION) == F.lit(period_end)).drop(PARTITION)


def run_report(spark: SparkSession, source_dir: str, out_dir: str, periods: Periods = Periods(),
               top_n: int | None = TOP_SEGMENTS) -> DataFrame:
    """Run the whole report for one period pair and write its tables under out_dir/<table>.

    Raises IncompleteDataError (writing nothing) when the sources do not reach
    the current period end. Returns (table_name, period_end, row_count) read
    from the written tables.
    """
    # The written flags and details tables are this run's lineage cut; before them, only the unrounded flags are stored.
    r = Report(spark, source_dir, periods, top_n, materialize=False)
    assert_coverage(r.coverage)
    r.share("flags_raw")
    end = periods.curr_end
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in REPORT_TABLES}

    _write_all({"flags": r.flags, "details": r.details}, paths, end)
    r.use(flags=_read_period(spark, paths["flags"], end), details=_read_period(spark, paths["details"], end))
    _write_all({
        "diagnosis": r.diagnosis,
        "overview": report.overview_table(r.flags),
        "detail_view": report.detail_table(r.details),
    }, paths, end)

    counts = [
        spark.read.parquet(paths[name]).filter(F.col(PARTITION) == F.lit(end)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(end).alias(PARTITION), "row_count")
        for name in REPORT_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def attribution_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default biweekly report run, written under the session's output folder."""
    return run_report(spark, source_dir, result_path(spark, "attribution_report", source_dir))


def write_flag_snapshot(spark: SparkSession, source_dir: str, out_dir: str, periods: Periods = Periods()) -> DataFrame:
    """Write one period's flags into a folder partitioned by period_end; returns every period written so far."""
    flags = Report(spark, source_dir, periods).flags
    _write_period(flags, out_dir, periods.curr_end)
    snap = spark.read.parquet(out_dir)
    return snap.select(PARTITION, *[c for c in snap.columns if c != PARTITION])


def report_snapshot_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flags snapshot table with the default period written (or rewritten) into it."""
    return write_flag_snapshot(spark, source_dir, result_path(spark, "report_snapshot", source_dir))
