"""Ranking, cumulative shares, lumping and histograms.

Global orderings are computed without moving every row to one task: the
rank of a category is derived from counts per distinct measure value (a table
as small as the number of distinct values), and rows only sort within their
own value.
"""

from __future__ import annotations

from collections.abc import Sequence

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.sources.tables import work_dir

OTHER = "Other"

BINS_PER_BLOCK = 100_000


def competition_rank(df: DataFrame, value: str, rank_col: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows (of the same ``by`` group) with a strictly greater ``value``.

    NULL values rank after all others.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    above = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *[F.col(k).alias(f"_by_{k}") for k in by],
        F.col(value).alias("_v"),
        (F.lit(1) + F.coalesce(F.sum("_cnt").over(above), F.lit(0))).cast("long").alias(rank_col),
    )
    cond = df[value].eqNullSafe(ranks["_v"])
    for k in by:
        cond = cond & df[k].eqNullSafe(ranks[f"_by_{k}"])
    return df.join(ranks, cond).drop("_v", *[f"_by_{k}" for k in by])


def numbered(df: DataFrame, order: Sequence[Column], number: str, out_dir: str | None = None) -> DataFrame:
    """Add ``number`` = 1, 2, ... in ``order`` over all rows, and store the rows in that order.

    Rows are range-partitioned and sorted, so equal leading values still
    spread over tasks; each partition then starts after the rows of those
    before it, which takes one count per partition.
    """
    spark = df.sparkSession
    path = os.path.join(out_dir or work_dir(spark, "numbered"), "rows")
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition above bit 33 and the row within it below.
    ordered.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_at") - F.shiftleft("_part", 33) + 1
    return stored.join(F.broadcast(starts), "_part").withColumn(number, position).drop("_part", "_at", "_before")


def pareto(df: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """Add ``rank``, ``share`` and ``share_cum`` to one row per category.

    Rank orders by ``n`` descending, then the keys ascending with NULLs last;
    ``share`` is n over the grand total and ``share_cum`` the running share up
    to this rank (the last is exactly 1). Offsets come from the per-value
    table, so many categories with the same ``n`` are ranked by several tasks.
    """
    per_value = df.groupBy(n).agg(F.count(F.lit(1)).alias("_cnt"))
    above = Window.orderBy(F.col(n).desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    per_value = per_value.select(
        F.col(n).alias("_n"),
        F.coalesce(F.sum("_cnt").over(above), F.lit(0)).alias("_cats_above"),
        F.coalesce(F.sum(F.col(n) * F.col("_cnt")).over(above), F.lit(0)).alias("_sum_above"),
        F.sum(F.col(n) * F.col("_cnt")).over(everything).alias("_total"),
    )
    ranked = numbered(df, [F.col(n).desc(), *[F.col(k).asc_nulls_last() for k in keys]], "_rank")
    joined = ranked.join(per_value, ranked[n] == per_value["_n"]).withColumn("_within", F.col("_rank") - F.col("_cats_above"))
    return joined.select(
        *df.columns,
        F.col("_rank").alias("rank"),
        F.try_divide(F.col(n).cast("double"), F.col("_total").cast("double")).alias("share"),
        F.try_divide(
            (F.col("_sum_above") + F.col(n) * F.col("_within")).cast("double"),
            F.col("_total").cast("double"),
        ).alias("share_cum"),
    )


def lump_top_n(df: DataFrame, column: str, n: int, weight: str) -> DataFrame:
    """Keep the ``n`` heaviest values of ``column`` (all ties at n-th kept), else "Other".

    NULL stays NULL. Weights are summed per value first.
    """
    return lump_top_n_each(df, [column], n, weight)


def lump_top_n_each(df: DataFrame, columns: Sequence[str], n: int, weight: str) -> DataFrame:
    """``lump_top_n`` applied to each of ``columns`` independently, in one pass.

    Each column's values are ranked by their own summed weight over all rows,
    so lumping one column never changes another's ranking. The per-value
    totals of every column come from a single grouping-sets aggregate and are
    ranked per column on that small table; the rows then join the kept values.
    """
    gid = {c: i for i, c in enumerate(columns)}
    sets = [[c] for c in columns]
    totals = df.groupingSets(sets, *columns).agg(F.sum(weight).alias("_w"), F.grouping_id().alias("_gid"))
    full = (1 << len(columns)) - 1
    which = F.lit(None).cast("string")
    key = F.lit(None).cast("string")
    for c, i in gid.items():
        mask = full ^ (1 << (len(columns) - 1 - i))
        which = F.when(F.col("_gid") == mask, F.lit(c)).otherwise(which)
        key = F.when(F.col("_gid") == mask, F.col(c).cast("string")).otherwise(key)
    totals = totals.select(which.alias("_dim"), key.alias("_key"), "_w").where(F.col("_key").isNotNull())
    kept = competition_rank(totals, "_w", "_r", by=["_dim"]).where(F.col("_r") <= n)
    out = df
    for c in columns:
        keep = kept.where(F.col("_dim") == c).select(F.col("_key").alias(f"_keep_{c}"), F.lit(True).alias(f"_kept_{c}"))
        out = out.join(keep, out[c].cast("string") == keep[f"_keep_{c}"], "left")
        lumped = (
            F.when(F.col(c).isNull(), F.lit(None).cast("string"))
            .when(F.col(f"_kept_{c}"), F.col(c))
            .otherwise(F.lit(OTHER))
        )
        out = out.withColumn(c, lumped).drop(f"_keep_{c}", f"_kept_{c}")
    return out


def lump_min(df: DataFrame, column: str, minimum: int) -> DataFrame:
    """Rename values of ``column`` that occur on fewer than ``minimum`` rows to "Other".

    NULL stays NULL.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    small = counts.where(F.col("_c") < minimum).select(F.col(column).alias("_small"), F.lit(True).alias("_is_small"))
    joined = df.join(small, df[column] == small["_small"], "left")
    return joined.withColumn(
        column, F.when(F.coalesce(F.col("_is_small"), F.lit(False)), F.lit(OTHER)).otherwise(F.col(column))
    ).drop("_small", "_is_small")


def rank_categories(
    df: DataFrame, category: str, measure: Column, descending: bool = False, first: Column | None = None
) -> DataFrame:
    """The order in which a chart shows its categories: ``category``, ``measure`` and ``position``.

    ``measure`` is an aggregate over a category's rows. Ties go by name; a
    category for which the aggregate ``first`` is true comes before all others.
    """
    pinned = F.lit(False) if first is None else F.coalesce(first, F.lit(False))
    totals = df.groupBy(F.col(category).alias("category")).agg(measure.cast("long").alias("measure"), pinned.alias("_first"))
    by_measure = F.col("measure").desc() if descending else F.col("measure").asc()
    order = Window.orderBy(F.col("_first").desc(), by_measure, "category")
    return totals.withColumn("position", F.row_number().over(order).cast("long")).drop("_first")


def histogram(df: DataFrame, value: str, width: float = 1.0, measure: str | None = None) -> DataFrame:
    """Frequency table of ``value`` in bins centred on multiples of ``width``.

    Value v falls in bin round(v / width) * width (half to even). One row per
    bin from the smallest to the greatest occupied bin, empty bins with n = 0;
    bins are made in blocks, so a wide range spreads over tasks.
    """
    idx = F.bround(F.col(value).cast("double") / F.lit(float(width))).cast("long")
    counts = df.where(F.col(value).isNotNull()).groupBy(idx.alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
    blocks = bounds.where(F.col("_lo").isNotNull()).select(
        "_hi", F.explode(F.sequence("_lo", "_hi", F.lit(BINS_PER_BLOCK))).alias("_first")
    )
    last = F.least(F.col("_first") + BINS_PER_BLOCK - 1, F.col("_hi"))
    bins = blocks.repartition("_first").select(F.explode(F.sequence("_first", last)).alias("_k"))
    out = bins.join(counts, "_k", "left").select(
        (F.col("_k") * F.lit(float(width))).cast("double").alias("bin"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    if measure is not None:
        out = out.select(F.lit(measure).alias("measure"), "bin", "n")
    return out
