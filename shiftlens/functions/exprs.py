"""Column expressions shared by every operator: ratios, changes, exact sums, rounding, classes.

Helpers accept a column name (or any Spark SQL expression text) or a Column.
Given text, they compose SQL text and return a single `F.expr`, so a large
expression costs one call into the JVM instead of one call per node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftlens.config import CHANGE_PCT, SEGMENT
from shiftlens.sources.sinks import store_once

Expr = Column | str


def col(c: Expr) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def dbl(x: float) -> str:
    """A double literal in Spark SQL (a bare 1.5 would be a decimal)."""
    return f"{float(x)!r}D"


# Amounts are summed in millionths. What an amount has beyond whole ones, and is not the rounding of the
# double itself, is summed apart in millionths of those.
FINITE = 1e18
NOISE = 5e-10


def exact_sum(c: Expr, over: WindowSpec | None = None) -> Column:
    """Sum of a double measure that does not depend on the order of the rows; NULL if no input is a finite number.

    Both sums add whole numbers, which doubles hold exactly up to 2^53 millionths. `over` makes it a window sum.
    """
    if isinstance(c, str) and over is None:
        x = f"CAST({c} AS DOUBLE)"
        whole, finite = f"rint({x} * 1e6D)", f"abs({x}) < {FINITE}D"
        rest = f"({x} * 1e6D - {whole})"
        return F.expr(
            f"(sum(CASE WHEN {finite} THEN {whole} END) + coalesce(sum(CASE WHEN {finite} AND abs({rest}) > abs({x}) * {NOISE}D "
            f"THEN rint({rest} * 1e6D) END), 0D) / 1e6D) / 1e6D"
        )
    x = col(c).cast("double")
    whole, finite = F.rint(x * 1e6), F.abs(x) < FINITE
    rest = x * 1e6 - whole
    sums = [F.sum(F.when(finite, whole)), F.sum(F.when(finite & (F.abs(rest) > F.abs(x) * NOISE), F.rint(rest * 1e6)))]
    main, small = (s.over(over) for s in sums) if over is not None else sums
    return (main + F.coalesce(small, F.lit(0.0)) / 1e6) / 1e6


def ratio_sql(num: str, den: str) -> str:
    return f"try_divide(CAST({num} AS DOUBLE), CAST({den} AS DOUBLE))"


def ratio(num: Expr, den: Expr) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(ratio_sql(num, den))
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def per_mille(num: Expr, den: Expr) -> Column:
    """num / den * 1000 (CPM, IPM); NULL on a zero denominator."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(f"{ratio_sql(num, den)} * 1000.0D")
    return ratio(num, den) * F.lit(1000.0)


def pct_change_sql(curr: str, prev: str) -> str:
    return f"(({ratio_sql(curr, prev)} - 1.0D) * 100.0D)"


def pct_change(curr: Expr, prev: Expr) -> Column:
    """(curr / prev - 1) * 100; NULL when prev is 0 or either side is NULL."""
    if isinstance(curr, str) and isinstance(prev, str):
        return F.expr(pct_change_sql(curr, prev))
    return (ratio(curr, prev) - F.lit(1.0)) * F.lit(100.0)


def pos(c: Column) -> Column:
    """max(c, 0)."""
    return F.greatest(c, F.lit(0.0))


def zero_sql(x: str) -> str:
    return f"coalesce(CAST({x} AS DOUBLE), 0.0D)"


def zero_if_null(c: Expr) -> Column:
    if isinstance(c, str):
        return F.expr(zero_sql(c))
    return F.coalesce(c.cast("double"), F.lit(0.0))


def round_sql(x: str, digits: int) -> str:
    """sign(x) * floor(|x| * 10^n + 0.5) / 10^n + 0.0 as Spark SQL text."""
    scale = dbl(10**digits)
    v = f"CAST({x} AS DOUBLE)"
    return f"(signum({v}) * CAST(floor(abs({v}) * {scale} + 0.5D) AS DOUBLE) / {scale} + 0.0D)"


def round_half_away(c: Expr, digits: int) -> Column:
    """Round half away from zero on the binary value: sign(x) * floor(|x| * 10^n + 0.5) / 10^n.

    The same formula is used by the DuckDB test SQL, so both engines agree to the
    last digit; adding 0.0 turns a negative zero into zero.
    """
    if isinstance(c, str):
        return F.expr(round_sql(c, digits))
    x = c.cast("double")
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale) + F.lit(0.0)


def change_class(c: Expr, threshold: float = CHANGE_PCT) -> Column:
    """'up' at or above +threshold, 'down' at or below -threshold, else 'flat' (NULL too)."""
    if isinstance(c, str):
        t = dbl(threshold)
        return F.expr(f"CASE WHEN {c} >= {t} THEN 'up' WHEN {c} <= -{t} THEN 'down' ELSE 'flat' END")
    return F.when(c >= threshold, F.lit("up")).when(c <= -threshold, F.lit("down")).otherwise(F.lit("flat"))


def segment_key(region: str = "region", os: str = "os", app_id: str = "app_id") -> Column:
    """region|os|app_id; NULL if any part is NULL (display only, never a join key)."""
    return F.expr(f"concat({region}, '|', {os}, '|', {app_id})")


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without funnelling them through one task.

    The rows are sorted once and stored with their partition and their place in it; a
    row's position is that place plus the sizes of all earlier partitions. Only one
    row per partition goes through the small offset window.
    """
    ordered = store_once(df.orderBy(*order).withColumns({
        "_part": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    joined = ordered.join(F.broadcast(offsets), "_part")
    pos_col = (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, pos_col).drop("_part", "_mid", "_first", "_before")


def join_segments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the segment columns in which a NULL country or app matches itself."""
    other = right.withColumnsRenamed({c: f"_{c}" for c in SEGMENT})
    same = F.lit(True)
    for c in SEGMENT:
        same = same & left[c].eqNullSafe(other[f"_{c}"])
    return left.join(other, same, "left").drop(*(f"_{c}" for c in SEGMENT))
