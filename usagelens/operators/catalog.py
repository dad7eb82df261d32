"""The tab catalog: which tabs each workbook has in its latest published version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_CONFIG, UsageConfig
from usagelens.functions.columns import attach


def publish_view_rows(log: DataFrame) -> DataFrame:
    return log.where(
        (F.col("event_type_name") == "Publish View")
        & F.col("created_at").isNotNull()
        & F.col("view_name").isNotNull()
    )


def current_tabs(log: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each workbook's tabs published within ``tab_tolerance_s`` of its latest publish.

    ``tab_order`` numbers the tabs by their smallest event id (as numbers),
    ties broken by name. The latest time per workbook is an aggregate joined
    back, so a workbook with many publishes never forms one large window.
    """
    pv = publish_view_rows(log).select("workbook_name", "view_name", "created_at", "hist_event_id")
    latest = pv.groupBy(F.col("workbook_name").alias("_wb")).agg(F.max("created_at").alias("_latest"))
    kept = (
        pv.join(latest, pv["workbook_name"].eqNullSafe(latest["_wb"]))
        .where(F.unix_seconds("created_at") >= F.unix_seconds("_latest") - config.tab_tolerance_s)
        .select("workbook_name", "view_name", "hist_event_id")
    )
    tabs = kept.groupBy("workbook_name", "view_name").agg(F.min("hist_event_id").alias("_first_id"))
    order = Window.partitionBy("workbook_name").orderBy(F.col("_first_id").asc_nulls_last(), "view_name")
    return tabs.select("workbook_name", "view_name", F.row_number().over(order).cast("long").alias("tab_order"))


def published_tabs(log: DataFrame) -> DataFrame:
    """Every (workbook, tab) ever published."""
    rows = log.where((F.col("event_type_name") == "Publish View") & F.col("view_name").isNotNull())
    return rows.select("workbook_name", "view_name").distinct()


def tabs_per_workbook(tabs: DataFrame) -> DataFrame:
    """Current tabs per workbook, and the median over workbooks on every row."""
    counts = tabs.groupBy("workbook_name").agg(F.count(F.lit(1)).alias("n_views"))
    med = counts.agg(F.median("n_views").cast("double").alias("median_n_views"))
    return attach(counts, med)


def workbook_versions(log: DataFrame, gap_s: int = 5) -> DataFrame:
    """Each workbook's published versions: ``version``, ``published_at`` and its ``tabs``.

    Publishing writes one row per tab within seconds, so a row more than
    ``gap_s`` seconds after the workbook's previous one starts a new version.
    Rows are first put together per workbook and publish time: the windows
    order publish times, however many rows each has.
    """
    published = (
        publish_view_rows(log)
        .where(F.col("workbook_name").isNotNull())
        .groupBy("workbook_name", "created_at")
        .agg(F.collect_set("view_name").alias("views"))
    )
    in_time = Window.partitionBy("workbook_name").orderBy("created_at")
    gap = F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(in_time))
    starts = published.withColumn("_starts", F.coalesce(gap > gap_s * 1_000_000, F.lit(True)).cast("long"))
    numbered = starts.withColumn("version", F.sum("_starts").over(in_time))
    return numbered.groupBy("workbook_name", "version").agg(
        F.min("created_at").alias("published_at"),
        F.array_distinct(F.flatten(F.collect_list("views"))).alias("tabs"),
    )


def tab_history(versions: DataFrame) -> DataFrame:
    """Per version, the tabs it added, kept or removed against the one before."""
    in_order = Window.partitionBy("workbook_name").orderBy("version")
    before = F.coalesce(F.lag("tabs").over(in_order), F.array().cast("array<string>"))

    def marked(tabs, status: str):
        return F.transform(tabs, lambda tab: F.struct(tab.alias("view_name"), F.lit(status).alias("status")))

    changes = F.concat(
        marked(F.array_except("tabs", "before"), "added"),
        marked(F.array_intersect("tabs", "before"), "kept"),
        marked(F.array_except("before", "tabs"), "removed"),
    )
    return versions.withColumn("before", before).select("workbook_name", "version", "published_at", F.inline(changes))
