"""Daily series: gap filling and trailing means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def densify_daily(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    fill: dict[str, object],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the missing days between each group's own first and last day.

    Added days take the values in ``fill``; columns in ``carry`` are constant
    per group and are copied to the added days. NULL keys form groups.
    """
    spans = df.groupBy(*keys).agg(
        F.min(day).alias("_first"),
        F.max(day).alias("_last"),
        *[F.first(c, ignorenulls=True).alias(c) for c in carry],
    )
    grid = spans.select(*keys, *carry, F.explode(F.sequence("_first", "_last")).alias(day))
    measures = [c for c in df.columns if c not in (*keys, day, *carry)]
    right = df.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(day).alias("_r_day"), *measures)
    cond = F.col("_r_day") == F.col(day)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    joined = grid.join(right, cond, "left")
    out = joined.select(
        *keys,
        day,
        *[F.coalesce(F.col(m), F.lit(fill[m])).alias(m) if m in fill else F.col(m) for m in measures],
        *carry,
    )
    return out.select(*df.columns)


def trailing_mean(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, k: int = 7) -> DataFrame:
    """Add ``out``: mean of ``value`` over this row and the k-1 before; 0 on the first k-1 rows."""
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(1 - k, 0)
    return df.withColumn(
        out,
        F.when(F.row_number().over(w) < k, F.lit(0.0)).otherwise(F.avg(F.col(value).cast("double")).over(frame)),
    )


def fill_down_up(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """Replace NULLs of ``value`` by the last value before them, or else by the first one after."""
    rows = Window.partitionBy(*keys).orderBy(*order)
    before = F.last(value, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(value, ignorenulls=True).over(rows.rowsBetween(0, Window.unboundedFollowing))
    return df.withColumn(value, F.coalesce(before, after))
