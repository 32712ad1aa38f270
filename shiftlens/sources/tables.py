"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference, fails fast on a changed
layout, and lets Catalyst prune nested struct fields and push date filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _DT, _TS, _I = T.StringType(), T.DoubleType(), T.LongType(), T.DateType(), T.TimestampNTZType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAMPAIGN_STRUCT = _schema(("title", _S), ("payout_event", _S), ("kpi_actions", _S))
CREATIVE_STRUCT = _schema(("id", _S), ("title", _S), ("group_title", _S), ("format", _S), ("inventory_format", _S))
PUBLISHER_STRUCT = _schema(("app_market_bundle", _S))

SCHEMAS: dict[str, T.StructType] = {
    "android_region_daily": _schema(("app_id", _L), ("region", _S), ("p_date", _DT), ("spend", _D), ("dnu", _D)),
    "ios_region_daily": _schema(
        ("app_id", _L), ("region", _S), ("p_date", _DT),
        ("rebate_cost_daily_avg", _D), ("bs_ios_dc_new_user_daily_avg", _D),
    ),
    "android_campaign_daily": _schema(
        ("app_id", _L), ("region", _S), ("p_date", _DT), ("campaign_name", _S), ("spend", _D), ("dnu", _D),
    ),
    "ios_campaign_daily": _schema(
        ("app_id", _L), ("region", _S), ("p_date", _DT), ("campaign_name", _S),
        ("rebate_cost_daily_avg", _D), ("bs_ios_dc_new_user_daily_avg", _D),
    ),
    "fact_core": _schema(
        ("date_utc", _DT), ("campaign", CAMPAIGN_STRUCT), ("exchange", _S),
        ("gross_spend_usd", _D), ("installs", _L), ("impressions", _L), ("clicks", _L),
    ),
    "fact_creative": _schema(
        ("date_utc", _DT), ("campaign", CAMPAIGN_STRUCT), ("creative", CREATIVE_STRUCT),
        ("gross_spend_usd", _D), ("installs", _L), ("impressions", _L), ("clicks", _L),
    ),
    "fact_publisher": _schema(
        ("date_utc", _DT), ("campaign", CAMPAIGN_STRUCT), ("publisher", PUBLISHER_STRUCT),
        ("gross_spend_usd", _D), ("installs", _L), ("impressions", _L), ("clicks", _L),
    ),
    "market_daily": _schema(
        ("p_date", _DT), ("region", _S), ("os", _S), ("spend", _D), ("installs", _L), ("impressions", _L),
    ),
    "edit_log": _schema(
        ("edit_id", _L), ("edit_ts", _TS), ("logged_at", _TS), ("region", _S), ("os", _S), ("app_id", _S),
        ("entity_type", _S), ("entity_name", _S), ("field", _S), ("old_value", _S), ("new_value", _S), ("actor", _S),
    ),
    "creative_assets": _schema(
        ("creative_id", _S), ("snapshot_ts", _TS), ("theme", _S), ("theme_source", _S),
        ("duration_s", _I), ("aspect_ratio", _S), ("screenshot_uri", _S),
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Path of one input table in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy access to the input tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
