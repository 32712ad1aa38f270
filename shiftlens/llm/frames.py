"""Small helpers shared by the corpus operators: reading, storing and sampling frames."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.sources.sinks import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """df written once to the shared checkpoint folder and read back.

    Later steps then start from stored rows: nothing upstream runs twice, and the
    loss of an executor costs no more than a reread.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def crc_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id's text, modulo the number of folds (0 for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def text_key() -> Column:
    """128-bit hash that names a document by its id and text; a null id or text counts as empty."""
    return F.unhex(F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")))


def bounded_sample(df: DataFrame, rows: int, seed: int = 11) -> DataFrame:
    """All of df, or a uniform sample of about `rows` rows if it holds more."""
    total = df.count()
    return df if total <= rows else df.sample(fraction=rows / total, seed=seed)


def broadcast(model: Any) -> Broadcast:
    """A model of bounded size, sent to each executor once; a Python worker keeps it over all its tasks."""
    return SparkSession.active().sparkContext.broadcast(model)


# Texts that a Python worker holds at a time; Spark's default of 10,000 suits short values, not long texts.
TEXTS_PER_BATCH = 500


def small_batches() -> None:
    """Let whole texts reach the Python workers in batches of TEXTS_PER_BATCH rows at most, for the rest of the session."""
    conf = SparkSession.active().conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > TEXTS_PER_BATCH:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def text_udf(returns: str) -> Callable:
    """A pandas UDF over whole texts, in small batches."""
    small_batches()
    return F.pandas_udf(returns)
