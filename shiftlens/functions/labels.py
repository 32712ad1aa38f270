"""Display labels built from Spark expressions (no Python formatting per row).

Each label rounds half away from zero to the digits it shows before formatting,
so a label never depends on the engine's own rounding of a tie. Given a column
name or SQL text, a label is one SQL expression; given a Column, it is built
node by node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlens.functions.exprs import Expr, round_half_away, round_sql, zero_if_null, zero_sql


def _fixed_sql(x: str, digits: int) -> str:
    return f"format_string('%.{digits}f', {round_sql(x, digits)})"


def count_label_sql(x: str) -> str:
    z = zero_sql(x)
    return (
        f"CASE WHEN abs({z}) >= 1000000.0D THEN concat({_fixed_sql(f'{z} / 1000000.0D', 2)}, 'M') "
        f"WHEN abs({z}) >= 1000.0D THEN concat({_fixed_sql(f'{z} / 1000.0D', 1)}, 'K') "
        f"ELSE {_fixed_sql(z, 0)} END"
    )


def percent_label_sql(x: str, null_text: str = "-") -> str:
    v = f"CAST({x} AS DOUBLE)"
    body = f"concat({_fixed_sql(v, 1)}, '%')"
    return f"CASE WHEN {v} IS NULL THEN '{null_text}' WHEN {v} > 0 THEN concat('+', {body}) ELSE {body} END"


def points_label_sql(x: str) -> str:
    z = zero_sql(x)
    body = f"concat({_fixed_sql(z, 1)}, 'pp')"
    return f"CASE WHEN {z} > 0 THEN concat('+', {body}) ELSE {body} END"


def rate_label_sql(x: str) -> str:
    return f"concat('$', {_fixed_sql(zero_sql(x), 2)})"


def _fixed(x: Column, digits: int) -> Column:
    return F.format_string(f"%.{digits}f", round_half_away(x, digits))


def count_label(c: Expr) -> Column:
    """1234567 -> '1.23M', 1500 -> '1.5K', 999.6 -> '1000'; NULL reads as 0."""
    if isinstance(c, str):
        return F.expr(count_label_sql(c))
    x = zero_if_null(c)
    return (
        F.when(F.abs(x) >= 1e6, F.concat(_fixed(x / F.lit(1e6), 2), F.lit("M")))
        .when(F.abs(x) >= 1e3, F.concat(_fixed(x / F.lit(1e3), 1), F.lit("K")))
        .otherwise(_fixed(x, 0))
    )


def money_label(c: Expr) -> Column:
    """'$' followed by the count label: 1500 -> '$1.5K', -1500 -> '$-1.5K'."""
    if isinstance(c, str):
        return F.expr(f"concat('$', {count_label_sql(c)})")
    return F.concat(F.lit("$"), count_label(c))


def rate_label(c: Expr) -> Column:
    """Unit cost with two decimals: 1.2345 -> '$1.23'; NULL reads as 0."""
    if isinstance(c, str):
        return F.expr(rate_label_sql(c))
    return F.concat(F.lit("$"), _fixed(zero_if_null(c), 2))


def percent_label(c: Expr, null_text: str = "-") -> Column:
    """'+12.3%', '0.0%', '-4.0%'; NULL gives null_text."""
    if isinstance(c, str):
        return F.expr(percent_label_sql(c, null_text))
    x = c.cast("double")
    body = F.concat(_fixed(x, 1), F.lit("%"))
    return F.when(x.isNull(), F.lit(null_text)).when(x > 0, F.concat(F.lit("+"), body)).otherwise(body)


def points_label(c: Expr) -> Column:
    """Share change in points: '+1.5pp', '0.0pp', '-2.0pp'; NULL reads as 0."""
    if isinstance(c, str):
        return F.expr(points_label_sql(c))
    x = zero_if_null(c)
    body = F.concat(_fixed(x, 1), F.lit("pp"))
    return F.when(x > 0, F.concat(F.lit("+"), body)).otherwise(body)
