"""Structured Streaming versions of the report's inputs and totals.

Sources are folders that receive appended Parquet files; a file-name glob picks
one table's files out of a shared folder. Every query keeps its progress and
state in a checkpoint folder, so a restart after a stop resumes without losing
or double counting a file.

Running aggregates use the state store and emit, per micro-batch, the groups
whose totals changed ("update" mode). The sink writes those rows into the
partition batch_id=N with a dynamic overwrite, so replaying a batch after a
failure replaces its own partition instead of appending twice. The current
value of a group is its row from the highest batch_id; snapshots keep the log that must be read for it short.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from shiftlens.config import CURRENT, DEFAULT_CURR_END, PREVIOUS, SEGMENT, Periods
from shiftlens.functions.exprs import exact_sum
from shiftlens.operators import breakdown, detect
from shiftlens.operators.edits import EDIT_COLUMNS, clean_edits
from shiftlens.sources.sinks import write_partition
from shiftlens.sources.tables import SCHEMAS
from shiftlens.sources.unify import drop_empty_measures, unify_region_sources

BATCH_COL = "batch_id"
# Batches after which the change log is summed up in a snapshot.
SNAPSHOT_EVERY = 20


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream what arrives in `folder` as <name>*.parquet, files and folders of part files alike."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(path)
        )
    return write


def run_update_stream(agg: DataFrame, changelog_path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Run a streaming aggregate over everything available now, recording changed groups per batch."""
    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(changelog_path))
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    q.awaitTermination()
    return q


def _schema(df: DataFrame) -> StructType:
    """A copy of a frame's schema that can be extended."""
    return StructType(list(df.schema.fields))


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at path, or no rows with the given schema when nothing has arrived yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def _batches(spark: SparkSession, path: str, schema: StructType) -> list[int]:
    """The batch ids that a change log or its snapshots hold, from the names of their folders."""
    files = _read_or_empty(spark, path, schema).inputFiles()
    return sorted({int(found.group(1)) for found in (re.search(rf"/{BATCH_COL}=(\d+)/", file) for file in files) if found})


def latest_per_key(spark: SparkSession, changelog_path: str, keys: list[str], schema: StructType, every: int | None = None) -> DataFrame:
    """Current value of every group: its row from the most recent batch.

    Once `every` (SNAPSHOT_EVERY) batches have gathered, the current values are written beside the log as a snapshot. Later calls
    read the newest snapshot and the batches after it, so a long history costs no more than a short one.
    """
    snapshots = f"{changelog_path}_snapshots"
    values = [f.name for f in schema.fields if f.name not in keys]
    logged = StructType([*schema.fields]).add(BATCH_COL, "long")
    newest, done = (max(_batches(spark, path, logged), default=-1) for path in (changelog_path, snapshots))
    log = _read_or_empty(spark, changelog_path, logged).where(F.col(BATCH_COL) > done)
    held = _read_or_empty(spark, snapshots, logged).where(F.col(BATCH_COL) == done)
    current = log.unionByName(held).groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v")).select(*keys, "v.*")
    if newest - done < (every or SNAPSHOT_EVERY):
        return current
    write_partition(current, snapshots, BATCH_COL, newest)
    return _read_or_empty(spark, snapshots, logged).where(F.col(BATCH_COL) == newest).drop(BATCH_COL)


def _period_sum(col: str, period: str) -> Column:
    value = F.when(F.col("period") == period, F.col(col))
    return exact_sum(value) if col in ("spend", "dnu") else F.sum(value)


def segment_totals_stream(android: DataFrame, ios: DataFrame, periods: Periods) -> DataFrame:
    """Streaming per-segment period sums. Rows outside the periods are dropped whenever they
    arrive; a late row for an earlier day counts in its own period (no watermark drops it)."""
    rows = drop_empty_measures(unify_region_sources(android, ios))
    rows = rows.filter(periods.covers("p_date")).withColumn("period", periods.tag("p_date"))
    return rows.groupBy(*SEGMENT).agg(
        _period_sum("spend", PREVIOUS).alias("prev_spend"),
        _period_sum("spend", CURRENT).alias("curr_spend"),
        _period_sum("dnu", PREVIOUS).alias("prev_dnu"),
        _period_sum("dnu", CURRENT).alias("curr_dnu"),
    )


def streaming_segment_flags(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                            periods: Periods = Periods()) -> DataFrame:
    """Maintain segment period totals from arriving region files and return the flags over them."""
    a = stream_table(spark, folder, "android_region_daily")
    i = stream_table(spark, folder, "ios_region_daily")
    totals_log = f"{out_dir}/segment_totals_log"
    agg = segment_totals_stream(a, i, periods)
    run_update_stream(agg, totals_log, f"{checkpoint_dir}/segment_totals", "segment_totals")
    totals = latest_per_key(spark, totals_log, list(SEGMENT), _schema(agg)).select(
        *SEGMENT, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("prev_spend", "curr_spend", "prev_dnu", "curr_dnu")]
    )
    scored = detect.segment_metrics(totals).filter(detect.eligible_expr())
    return detect.round_flags(detect.flag_segments(scored)).orderBy(*detect.segment_order())


def streaming_coverage_watch(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                             required_end: dt.date = DEFAULT_CURR_END) -> DataFrame:
    """Track the latest loaded date of each region source; one row like the batch coverage check."""
    a = stream_table(spark, folder, "android_region_daily").select(F.lit("Android").alias("src"), "p_date")
    i = stream_table(spark, folder, "ios_region_daily").select(F.lit("iOS").alias("src"), "p_date")
    agg = a.unionByName(i).groupBy("src").agg(F.max("p_date").alias("max_date"))
    log = f"{out_dir}/coverage_log"
    run_update_stream(agg, log, f"{checkpoint_dir}/coverage", "coverage_watch")
    latest = latest_per_key(spark, log, ["src"], _schema(agg))
    one = latest.agg(
        F.max(F.when(F.col("src") == "Android", F.col("max_date"))).alias("android_max_date"),
        F.max(F.when(F.col("src") == "iOS", F.col("max_date"))).alias("ios_max_date"),
    )
    common = F.when(F.col("android_max_date").isNotNull() & F.col("ios_max_date").isNotNull(),
                    F.least("android_max_date", "ios_max_date"))
    return one.select(
        "android_max_date", "ios_max_date", common.alias("max_common_date"), F.lit(required_end).alias("required_end")
    ).withColumn("is_complete", F.coalesce(F.col("max_common_date") >= F.col("required_end"), F.lit(False)))


def streaming_member_totals(spark: SparkSession, folder: str, cmap: DataFrame, out_dir: str, checkpoint_dir: str,
                            periods: Periods = Periods()) -> DataFrame:
    """Per segment, campaign and exchange period sums from arriving delivery rows.

    The stream sums the rows of mapped campaigns by title and member; only those sums are joined to the campaign map, a
    static DataFrame computed once from the batch tables.
    """
    fact = stream_table(spark, folder, "fact_core").filter(periods.covers("date_utc"))
    rows = breakdown.project_dimension(fact, ("campaign", "media")).withColumn("period", periods.tag("date_utc"))
    titles = cmap.select(*SEGMENT, F.col("campaign_name").alias("title"))
    sums = {f"{p}_{m}": (m, period) for m in ("spend", "installs", "impressions") for p, period in (("prev", PREVIOUS), ("curr", CURRENT))}
    member = ["detail_type", "title", "dim_name", "dim_sub"]
    agg = rows.join(titles.select("title").distinct(), "title", "left_semi").groupBy(*member).agg(*(_period_sum(*of).alias(name) for name, of in sums.items()))
    log = f"{out_dir}/member_totals_log"
    run_update_stream(agg, log, f"{checkpoint_dir}/member_totals", "member_totals")
    latest = latest_per_key(spark, log, member, _schema(agg))
    return latest.join(titles, "title").groupBy("detail_type", *SEGMENT, "dim_name", "dim_sub").agg(*(
        F.coalesce(exact_sum(name), F.lit(0.0)).alias(name) if m == "spend" else F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
        for name, (m, _) in sums.items()
    ))


def edit_log_ingest(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append each new edit once to a clean edit table (os normalised), whatever its delay.

    Deduplication by edit_id keeps the seen ids in the state store; no
    watermark is set because late entries must never be dropped.
    """
    target = f"{out_dir}/edits"
    q = (
        clean_edits(stream_table(spark, folder, "edit_log"))
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/edits")
        .trigger(availableNow=True)
        .queryName("edit_log_ingest")
        .start(target)
    )
    q.awaitTermination()
    return _read_or_empty(spark, target, SCHEMAS["edit_log"]).select(*EDIT_COLUMNS)
