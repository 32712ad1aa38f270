"""Unify the per-OS sources, check data freshness, and clean numeric text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT_CURR_END, Periods


def _unify(df: DataFrame, os_name: str, spend: str, dnu: str, extra: tuple[str, ...]) -> DataFrame:
    return df.select(
        F.col("region"),
        F.lit(os_name).alias("os"),
        F.col("app_id").cast("string").alias("app_id"),
        F.col("p_date"),
        *[F.col(c) for c in extra],
        F.col(spend).cast("double").alias("spend"),
        F.col(dnu).cast("double").alias("dnu"),
    )


def unify_region_sources(android: DataFrame, ios: DataFrame) -> DataFrame:
    """One daily region table: os literal, app_id as text, iOS measures renamed; duplicates kept."""
    return _unify(android, "Android", "spend", "dnu", ()).unionByName(
        _unify(ios, "iOS", "rebate_cost_daily_avg", "bs_ios_dc_new_user_daily_avg", ())
    )


def unify_campaign_sources(android: DataFrame, ios: DataFrame) -> DataFrame:
    """The same for the campaign tables, keeping campaign_name."""
    return _unify(android, "Android", "spend", "dnu", ("campaign_name",)).unionByName(
        _unify(ios, "iOS", "rebate_cost_daily_avg", "bs_ios_dc_new_user_daily_avg", ("campaign_name",))
    )


def tag_period(df: DataFrame, date_col: str, periods: Periods) -> DataFrame:
    """Keep rows inside the periods and add `period` ('previous' or 'current').

    The raw date range is filtered first so that it reaches the Parquet scan.
    """
    return (
        df.filter(periods.covers(date_col))
        .withColumn("period", periods.tag(date_col))
        .filter(F.col("period").isNotNull())
    )


def drop_empty_measures(df: DataFrame, measures: tuple[str, ...] = ("spend", "dnu")) -> DataFrame:
    """Keep a row if any measure is not NULL."""
    return df.dropna(how="all", subset=list(measures))


def region_daily_unified(android: DataFrame, ios: DataFrame, periods: Periods) -> DataFrame:
    """Daily region rows of both OSes in the compared periods, with a period tag."""
    rows = tag_period(unify_region_sources(android, ios), "p_date", periods)
    rows = drop_empty_measures(rows)
    return rows.select("region", "os", "app_id", "p_date", "period", "spend", "dnu")


def campaign_daily_unified(android: DataFrame, ios: DataFrame, periods: Periods) -> DataFrame:
    """Daily campaign rows of both OSes in the compared periods; NULL measures and names kept."""
    rows = tag_period(unify_campaign_sources(android, ios), "p_date", periods)
    return rows.select("region", "os", "app_id", "p_date", "campaign_name", "period", "spend", "dnu")


def coverage_check(android: DataFrame, ios: DataFrame, required_end: dt.date | str = DEFAULT_CURR_END) -> DataFrame:
    """One row: each source's latest date, the earlier of the two, and whether it reaches required_end.

    A source without dated rows gives NULL and makes the check fail.
    """
    required = required_end if isinstance(required_end, dt.date) else dt.date.fromisoformat(required_end)
    dates = android.select(F.lit("Android").alias("src"), "p_date").unionByName(
        ios.select(F.lit("iOS").alias("src"), "p_date")
    )
    both = dates.agg(
        F.max(F.when(F.col("src") == "Android", F.col("p_date"))).alias("android_max_date"),
        F.max(F.when(F.col("src") == "iOS", F.col("p_date"))).alias("ios_max_date"),
    )
    common = F.when(
        F.col("android_max_date").isNotNull() & F.col("ios_max_date").isNotNull(),
        F.least("android_max_date", "ios_max_date"),
    )
    return both.select(
        "android_max_date",
        "ios_max_date",
        common.alias("max_common_date"),
        F.lit(required).alias("required_end"),
    ).withColumn(
        "is_complete",
        F.coalesce(F.col("max_common_date") >= F.col("required_end"), F.lit(False)),
    )


class IncompleteDataError(RuntimeError):
    """Raised when the sources do not reach the end of the current period."""


def assert_coverage(coverage: DataFrame) -> dt.date:
    """Stop the run unless the one-row coverage result is complete; returns max_common_date."""
    row = coverage.first()
    if row is None or not row["is_complete"]:
        common = None if row is None else row["max_common_date"]
        required = None if row is None else row["required_end"]
        raise IncompleteDataError(
            f"source data incomplete: max common date is {common}, but the report needs data through {required}"
        )
    return row["max_common_date"]


# A plain decimal number, with an exponent or without; casts alone also read texts such as "80d".
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_numeric(value: Column | str, default: float = 0.0) -> Column:
    """Text to double: blanks trimmed, a leading '$' and thousands commas removed.

    NULL, empty, 'NULL', any case of 'nan', unreadable text and non-finite
    values become `default`.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = F.regexp_replace(F.regexp_replace(F.trim(v.cast("string")), r"^\$", ""), ",", "")
    num = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(num) != F.lit(float("inf")), num).otherwise(F.lit(float(default)))


def clean_numeric_columns(df: DataFrame, cols: list[str], default: float = 0.0) -> DataFrame:
    """Apply clean_numeric to several text columns of a table read from CSV or a text export."""
    return df.withColumns({c: clean_numeric(c, default) for c in cols})
