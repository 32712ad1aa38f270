"""Where results are written, and how a rerun replaces only its own partition."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Optional session setting naming the folder for written results; defaults to
# a folder inside spark.checkpoint.dir, the cluster's shared storage.
OUTPUT_DIR_CONF = "spark.shiftlens.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in spark.checkpoint.dir.

    Only a local session without one gets a fresh temporary folder, as in tests;
    on a cluster the setting must exist, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running report jobs")
        root = tempfile.mkdtemp(prefix="shiftlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for written results: spark.shiftlens.outputDir, else <checkpoint dir>/shiftlens."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (configured or f"{checkpoint_root(spark)}/shiftlens").rstrip("/")


def source_tag(source_dir: str) -> str:
    """A short stable tag of a source folder, so results of different inputs never mix."""
    address = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(address.encode()).hexdigest()[:12]


def result_path(spark: SparkSession, name: str, source_dir: str) -> str:
    """Folder of one job's written result for one source folder."""
    return f"{output_root(spark)}/{name}/{source_tag(source_dir)}"


def write_partitions(df: DataFrame, path: str, partition_col: str, values: Iterable[object]) -> None:
    """Replace the partitions `values` of the table at path by the rows of df, in one write.

    Spark writes the rows aside and exchanges the partitions after the last task has succeeded, so a write
    that fails leaves the old rows in place. Partitions without new rows are emptied afterwards.
    """
    spark, schema = df.sparkSession, StructType([f for f in df.schema if f.name != partition_col])
    folders = [f"{path}/{partition_col}={value}" for value in values]
    before = [_files(spark, folder, schema) for folder in folders]
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    for folder, files in zip(folders, before):
        if _files(spark, folder, schema) == files:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def write_partition(df: DataFrame, path: str, partition_col: str, value: object) -> None:
    """Write df as one partition of the table at path, replacing what that partition held, also by no rows (see write_partitions)."""
    write_partitions(df.withColumn(partition_col, F.lit(value)), path, partition_col, [value])


def _files(spark: SparkSession, folder: str, schema: StructType) -> set[str]:
    """The data files of a folder, none if it does not exist."""
    try:
        return set(spark.read.schema(schema).parquet(folder).inputFiles())
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return set()


def store_once(df: DataFrame) -> DataFrame:
    """df written to the shared checkpoint folder and read back.

    What several results read then runs once, and a lost executor recomputes from the stored rows.
    """
    path = f"{checkpoint_root(df.sparkSession)}/shiftlens-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_checkpoint(spark: SparkSession, name: str, source_dir: str) -> str:
    """Checkpoint folder of a streaming job over one source folder (progress and state)."""
    return f"{output_root(spark)}/_streams/{name}/{source_tag(source_dir)}"
