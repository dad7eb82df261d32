"""Usage-report measures: sessions per day, tab and workbook use, downloads,
audiences and session depth.

Each function takes the frames built by ``scoping``, ``sessions`` and
``catalog`` and returns a small report table. One-row results (medians,
thresholds) are attached as scalar subqueries, never via collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_CONFIG, UsageConfig
from usagelens.functions.columns import attach, thousands
from usagelens.operators.ranking import lump_min
from usagelens.operators.scoping import not_cover
from usagelens.operators.sessions import session_sizes


def not_owner():
    """Predicate: the user is known not to own the workbook (NULL counts as an owner)."""
    return F.coalesce(~F.col("is_workbook_owner"), F.lit(False))


def full_outer_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on null-safe keys, with the keys coalesced into one column each."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, "full")
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys], *rest)


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Session starts per UTC day with at least one access row."""
    return sessions.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_if(F.col("unique_session")).alias("n_sessions")
    )


def view_interactions(unique_views: DataFrame, tabs: DataFrame, exclude_owner: bool = False) -> DataFrame:
    """Debounced opens per (workbook, tab); current tabs never opened show 0."""
    counted = F.col("unique_view") & not_owner() if exclude_owner else F.col("unique_view")
    counts = unique_views.groupBy("workbook_name", "view_name").agg(F.count_if(counted).alias("n_unique_views"))
    joined = full_outer_on(counts, tabs.select("workbook_name", "view_name"), ["workbook_name", "view_name"])
    return joined.select(
        "workbook_name", "view_name", F.coalesce("n_unique_views", F.lit(0)).cast("long").alias("n_unique_views")
    )


def view_usage_summary(interactions: DataFrame) -> DataFrame:
    """One row: median opens per tab, tab count, tabs with 0 and 1, share with at most 1."""
    n = F.col("n_unique_views")
    return interactions.agg(
        F.median(n).cast("double").alias("median_unique_views"),
        F.count(F.lit(1)).alias("n_views"),
        F.count_if(n == 0).alias("n_zero"),
        F.count_if(n == 1).alias("n_one"),
    ).select(
        "*",
        F.try_divide((F.col("n_zero") + F.col("n_one")).cast("double"), F.col("n_views").cast("double")).alias(
            "share_le_one"
        ),
    )


def workbook_usage_summary(interactions: DataFrame, low: int = 10, months: int = 6) -> DataFrame:
    """One row over per-workbook totals: medians, the top workbook, little-used and never-opened ones."""
    totals = interactions.groupBy("workbook_name").agg(F.sum("n_unique_views").cast("long").alias("total"))
    top = F.min(F.struct((-F.col("total")).alias("neg"), F.col("workbook_name").alias("wb")))
    never = F.array_join(F.sort_array(F.collect_list(F.when(F.col("total") == 0, F.col("workbook_name")))), ", ")
    agg = totals.agg(
        F.median("total").cast("double").alias("median_views"),
        top.alias("_top"),
        F.count_if(F.col("total") <= low).alias("n_low"),
        never.alias("never_opened"),
    )
    return agg.select(
        "median_views",
        F.bround(F.col("median_views") / F.lit(float(months)), 1).alias("median_per_month"),
        F.col("_top.wb").alias("top_workbook"),
        (-F.col("_top.neg")).cast("long").alias("top_views"),
        "n_low",
        F.coalesce(F.col("never_opened"), F.lit("")).alias("never_opened"),
    )


def workbook_downloads(scoped: DataFrame, min_downloads: int = 3) -> DataFrame:
    """Distinct downloads per workbook, rare workbooks lumped as "Other", with user counts."""
    downloads = (
        scoped.where(F.col("event_type_name") == "Download Workbook")
        .select("user_name", "created_at", "workbook_name")
        .distinct()
    )
    lumped = lump_min(downloads, "workbook_name", min_downloads)
    out = lumped.groupBy("workbook_name").agg(
        F.count(F.lit(1)).alias("n_distinct_downloads"),
        F.count_distinct(F.struct("user_name")).alias("n_distinct_users"),
    )
    return out.withColumn(
        "label",
        F.format_string("%s (%d)", F.coalesce(F.col("workbook_name"), F.lit("NA")), F.col("n_distinct_users")),
    )


def weekly_view_sessions(sessions: DataFrame, config: UsageConfig = DEFAULT_CONFIG, flag: str = "unique_session") -> DataFrame:
    """Session starts per Monday week and tab, owners and covers excluded.

    Only a session's entry tab scores. ``distinct_views_period`` sums the
    pair's weeks; the per-pair totals are an aggregate joined back.
    """
    starts = sessions.where(F.col(flag) & not_owner() & not_cover(config))
    weekly = starts.groupBy(
        F.date_trunc("week", F.col("created_at")).cast("date").alias("week"), "workbook_name", "view_name"
    ).agg(F.count(F.lit(1)).alias("distinct_views"))
    period = Window.partitionBy("workbook_name", "view_name")
    return weekly.select(
        "week",
        "workbook_name",
        "view_name",
        "distinct_views",
        F.sum("distinct_views").over(period).cast("long").alias("distinct_views_period"),
        F.concat_ws("/", "workbook_name", "view_name").alias("label"),
    )


def period_totals(weekly: DataFrame) -> DataFrame:
    return weekly.select("workbook_name", "view_name", "label", "distinct_views_period").distinct()


def view_period_totals(weekly: DataFrame, pattern: str | None = None) -> DataFrame:
    """Each tab's period total with the median over all tabs; optionally filtered by label."""
    totals = period_totals(weekly)
    med = totals.agg(F.median("distinct_views_period").cast("double").alias("median_period"))
    out = attach(totals, med)
    if pattern is not None:
        out = out.where(F.col("label").rlike(pattern))
    return out


def min_view_rate(access: DataFrame) -> DataFrame:
    """One row: first and last UTC day and floor(days between / 14)."""
    days = access.agg(
        F.min(F.to_date("created_at")).alias("first_day"), F.max(F.to_date("created_at")).alias("last_day")
    )
    return days.select(
        "first_day",
        "last_day",
        F.floor(F.datediff("last_day", "first_day") / F.lit(14)).cast("long").alias("min_view_rate"),
    )


def _tab_totals(weekly: DataFrame, tabs: DataFrame) -> DataFrame:
    totals = period_totals(weekly).select(
        F.col("workbook_name").alias("_wb"), F.col("view_name").alias("_vw"), "distinct_views_period"
    )
    cond = tabs["workbook_name"].eqNullSafe(totals["_wb"]) & tabs["view_name"].eqNullSafe(totals["_vw"])
    return tabs.join(totals, cond, "left").drop("_wb", "_vw")


def tab_utilization(weekly: DataFrame, tabs: DataFrame, rate: DataFrame) -> DataFrame:
    """Per workbook: current tabs, those at or above the threshold, and the share."""
    joined = attach(_tab_totals(weekly, tabs), rate.select("min_view_rate"))
    above = F.coalesce(F.col("distinct_views_period"), F.lit(0)) >= F.col("min_view_rate")
    out = joined.groupBy("workbook_name").agg(
        F.count(F.lit(1)).alias("n_tabs"), F.count_if(above).alias("n_above_min_view_rate")
    )
    return out.withColumn(
        "share_above_min_view_rate",
        F.try_divide(F.col("n_above_min_view_rate").cast("double"), F.col("n_tabs").cast("double")),
    )


def tab_position_usage(weekly: DataFrame, tabs: DataFrame, rate: DataFrame) -> DataFrame:
    """Per current tab: position, period total (NULL kept on tab 1), workbook total, below threshold."""
    joined = attach(_tab_totals(weekly, tabs), rate.select("min_view_rate"))
    total = F.when(
        (F.col("tab_order") == 1) & F.col("distinct_views_period").isNull(), F.lit(None).cast("long")
    ).otherwise(F.coalesce(F.col("distinct_views_period"), F.lit(0)).cast("long"))
    with_total = joined.withColumn("total", total)
    wb_total = F.coalesce(F.sum("total").over(Window.partitionBy("workbook_name")), F.lit(0)).cast("long")
    return with_total.select(
        "workbook_name",
        "view_name",
        "tab_order",
        "total",
        wb_total.alias("wkbk_total"),
        (F.col("total") < F.col("min_view_rate")).alias("below_min_rate"),
    )


def popular_views_weekly(weekly: DataFrame, threshold: int = 100) -> DataFrame:
    """Weekly rows of tabs with a period total above ``threshold``, labelled."""
    popular = weekly.where(F.col("distinct_views_period") > threshold)
    stats = popular.agg(
        F.max("distinct_views_period").alias("_top"),
        F.count_distinct(F.struct("workbook_name", "view_name")).alias("n_popular_views"),
    )
    joined = attach(popular, stats)
    pair = F.concat_ws("/", F.coalesce("workbook_name", F.lit("NA")), F.coalesce("view_name", F.lit("NA")))
    label = F.when(
        F.col("distinct_views_period") == F.col("_top"),
        F.format_string("%s [total views: %d]", pair, F.col("distinct_views_period")),
    ).otherwise(F.format_string("%s [%d]", pair, F.col("distinct_views_period")))
    return joined.select(
        "week",
        "workbook_name",
        "view_name",
        "distinct_views",
        "distinct_views_period",
        label.alias("label_total"),
        "n_popular_views",
    )


def release_dates(calendar: DataFrame, access: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Release dates (entry close + 7 days) within the log's days, pivoted by type per quarter."""
    bounds = access.agg(
        F.min(F.to_date("created_at")).alias("_lo"), F.max(F.to_date("created_at")).alias("_hi")
    )
    rel = attach(
        calendar.select(
            "fiscal_year", "quarter", "type", F.date_add("entry_close", config.release_lag_days).alias("release")
        ),
        bounds,
    )
    kept = rel.where(F.col("release").between(F.col("_lo"), F.col("_hi")))
    return (
        kept.where(F.col("type").isin("initial", "clean"))
        .groupBy("fiscal_year", "quarter")
        .agg(
            F.min(F.when(F.col("type") == "initial", F.col("release"))).alias("initial"),
            F.min(F.when(F.col("type") == "clean", F.col("release"))).alias("clean"),
        )
    )


def audience_users(classified: DataFrame) -> DataFrame:
    """Distinct users per workbook and audience (owners and Other HQ included)."""
    return classified.groupBy("workbook_name", "user_type_disp").agg(
        F.count_distinct(F.struct("user_name")).alias("n_users")
    )


def audience_sessions(classified_sessions: DataFrame) -> DataFrame:
    """Session starts per workbook and audience, without owners, Other HQ or unknown audiences."""
    rows = classified_sessions.where(
        F.col("unique_session")
        & not_owner()
        & F.col("user_type_disp").isNotNull()
        & (F.col("user_type_disp") != "Other HQ")
    )
    return rows.groupBy("workbook_name", "user_type_disp").agg(F.count(F.lit(1)).alias("n_uniq_sess"))


def audience_share(sessions_by_audience: DataFrame) -> DataFrame:
    """Each audience's share of its workbook's sessions."""
    w = Window.partitionBy("workbook_name")
    return sessions_by_audience.withColumn(
        "share_uniq_sess",
        F.try_divide(F.col("n_uniq_sess").cast("double"), F.sum("n_uniq_sess").over(w).cast("double")),
    )


def session_depth(access: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per workbook: login sessions, and the exact median and mean of tabs seen per session."""
    sizes = session_sizes(access, config)
    return sizes.groupBy("workbook_name").agg(
        F.count(F.lit(1)).alias("n_uniq_sess"),
        F.median("n").cast("double").alias("median_views"),
        F.avg("n").cast("double").alias("mean_views"),
    )


def session_depth_overall(access: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """The same three measures over all sessions of all workbooks."""
    sizes = session_sizes(access, config)
    return sizes.agg(
        F.count(F.lit(1)).alias("n_uniq_sess"),
        F.median("n").cast("double").alias("median_views"),
        F.avg("n").cast("double").alias("mean_views"),
    )


def depth_vs_tabs(depth: DataFrame, tabs: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Session depth beside the count of non-cover current tabs, with chart labels."""
    sheets = (
        tabs.where(not_cover(config))
        .groupBy("workbook_name")
        .agg(F.count(F.lit(1)).alias("wkbk_tot_shts"))
    )
    joined = full_outer_on(depth, sheets, ["workbook_name"])
    filled = joined.select(
        "workbook_name",
        F.coalesce("n_uniq_sess", F.lit(0)).cast("long").alias("n_uniq_sess"),
        F.coalesce("median_views", F.lit(0.0)).alias("median_views"),
        F.coalesce("mean_views", F.lit(0.0)).alias("mean_views"),
        F.coalesce("wkbk_tot_shts", F.lit(0)).cast("long").alias("wkbk_tot_shts"),
    )
    top = filled.agg(F.max("n_uniq_sess").alias("_top"))
    with_top = attach(filled, top)
    wb = F.coalesce(F.col("workbook_name"), F.lit("NA"))
    label = F.when(
        F.col("n_uniq_sess") == F.col("_top"),
        F.format_string("%s [total workbook views: %s]", wb, thousands("n_uniq_sess")),
    ).otherwise(F.format_string("%s [%s]", wb, thousands("n_uniq_sess")))
    return with_top.select(
        "workbook_name", "n_uniq_sess", "median_views", "mean_views", "wkbk_tot_shts", label.alias("label")
    )


def period_summary(scoped: DataFrame) -> DataFrame:
    """One row: first and last event, a date-range label, distinct workbooks and users."""
    agg = scoped.agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count_distinct(F.struct("workbook_name")).alias("n_workbooks"),
        F.count_distinct(F.struct("user_name")).alias("n_users"),
    )
    fmt = "MMMM dd, yyyy"
    return agg.select(
        "first_at",
        "last_at",
        F.concat_ws(" to ", F.date_format("first_at", fmt), F.date_format("last_at", fmt)).alias("range_label"),
        "n_workbooks",
        "n_users",
    )


def release_window_activity(sessions: DataFrame, releases: DataFrame, days: int = 7) -> DataFrame:
    """Session starts per workbook in the ``days`` days before and after each release.

    ``releases`` is ``release_dates`` (one row per fiscal quarter with its
    initial and clean release days). Before = the ``days`` days ahead of the
    release day; after = the release day and the ``days - 1`` days following.
    Each release becomes its window days (a small table), and daily starts
    per workbook join it on the day, so no range join is needed. One row per
    workbook and release with at least one start in the window.
    """
    rel = releases.select(
        "fiscal_year", "quarter", F.stack(F.lit(2), F.lit("initial"), "initial", F.lit("clean"), "clean").alias("type", "release")
    ).where(F.col("release").isNotNull())
    window_days = rel.select(
        "fiscal_year",
        "quarter",
        "type",
        "release",
        F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset"),
    ).select("*", F.date_add("release", F.col("offset")).alias("_day"))
    daily = sessions.where(F.col("unique_session")).groupBy(
        "workbook_name", F.to_date("created_at").alias("_day")
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = daily.join(window_days, "_day")
    out = joined.groupBy("workbook_name", "fiscal_year", "quarter", "type", "release").agg(
        F.sum(F.when(F.col("offset") < 0, F.col("_n")).otherwise(0)).cast("long").alias("n_before"),
        F.sum(F.when(F.col("offset") >= 0, F.col("_n")).otherwise(0)).cast("long").alias("n_after"),
    )
    return out.withColumn("change", F.col("n_after") - F.col("n_before"))
