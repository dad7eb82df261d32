"""Column expressions shared by the operators.

All are built from Spark's built-in functions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_list(c: str | Column, values: Iterable[str]) -> Column:
    """Membership that is never NULL: a NULL value is simply not in the list."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(col(c).isin(values), F.lit(False))


def thousands(c: str | Column) -> Column:
    """Whole number with comma thousands separators, e.g. 1,234."""
    return F.format_number(col(c).cast("long"), 0)


def organisation(c: str | Column) -> Column:
    """Text between the first '(' and the last ')', exclusive; NULL if absent."""
    x = col(c)
    return F.when(x.rlike(r"\(.*\)"), F.regexp_extract(x, r"\((.*)\)", 1))


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of ``one_row`` (a global aggregate: exactly one row) to each row of ``df``.

    The aggregate becomes one scalar subquery, run once and its value inlined
    into the projection, so no join is planned and nothing is paired.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_one")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in one_row.columns])


def join_lookup(df: DataFrame, lookup: DataFrame, key: str, spread_by: Iterable[str], slices: int = 32) -> DataFrame:
    """Left join to a small lookup on a key of which one value may hold a large share of ``df``.

    The rows of each key are dealt over ``slices`` by the columns ``spread_by``
    and every lookup row is repeated once per slice, so no task gets all rows of
    a frequent key, neither here nor when they are grouped afterwards. Only the
    lookup is held in memory; the rows of ``df`` are not sorted.
    """
    dealt = df.withColumn("_slice", F.pmod(F.hash(*spread_by), F.lit(slices)))
    repeated = lookup.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return dealt.join(repeated.hint("shuffle_hash"), [key, "_slice"], "left").drop("_slice")
