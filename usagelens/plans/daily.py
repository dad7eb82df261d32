"""The daily activity report and the log profile queries."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import catalog, daily, people, ranking
from usagelens.operators.sessions import session_sizes
from usagelens.plans.usage import UsageFrames
from usagelens.sources.sinks import stage, write_tables
from usagelens.sources.tables import UsageTables, work_dir

# The workbook whose tabs the trend chart follows by default: the busiest one.
TREND_WORKBOOK = "Program Results Explorer"

# Time first, then the event id, then the rest, so that no two events tie.
EVENT_ORDER = (
    "created_at",
    "hist_event_id",
    "action_type",
    "event_type_name",
    "project_name",
    "workbook_name",
    "view_name",
    "datasource_name",
    "user_name",
    "friendly_name",
    "user_login_at",
    "user_logout_at",
)


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageTables.load(spark, table_dir).usage_log


def event_type_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return daily.event_type_counts(_log(spark, table_dir))


def find_workbooks(
    spark: SparkSession, table_dir: str, pattern: str | None = "Results", user: str | None = None
) -> DataFrame:
    return daily.find_workbooks(_log(spark, table_dir), pattern, user)


def daily_workbook_users(spark: SparkSession, table_dir: str, since: str | None = None) -> DataFrame:
    return daily.daily_workbook_users(_log(spark, table_dir), since)


def workbook_total_views(spark: SparkSession, table_dir: str) -> DataFrame:
    return daily.workbook_total_views(daily.daily_workbook_users(_log(spark, table_dir)))


def top_workbooks_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    return daily.top_workbooks_daily(daily.daily_workbook_users(_log(spark, table_dir)))


def daily_view_users(spark: SparkSession, table_dir: str, since: str | None = None) -> DataFrame:
    return daily.daily_view_users(_log(spark, table_dir), since)


def view_activity_trend(
    spark: SparkSession, table_dir: str, workbook: str = TREND_WORKBOOK, exclude_views: Iterable[str] = ()
) -> DataFrame:
    t = UsageTables.load(spark, table_dir)
    # Only this workbook's rows are counted, not the whole log's. The counts are
    # stored: the trend reads them more than once, each time for other columns.
    users = daily.daily_view_users(daily.filter_events(t.usage_log, workbooks=[workbook]))
    users = stage(users, work_dir(spark, "view_activity_trend"))
    return daily.view_activity_trend(users, t.release_calendar, workbook, exclude_views)


def filter_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tab opens of the busiest workbook since September, without two reference tabs."""
    return daily.filter_events(
        _log(spark, table_dir),
        types=["Access View"],
        workbooks=[TREND_WORKBOOK],
        exclude_views=["Glossary", "Annex"],
        since="2026-09-01",
    )


def order_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the de-duplicated events in time order, numbered from 1."""
    events = people.dedupe_events(_log(spark, table_dir))
    ordered = ranking.numbered(
        events,
        [F.col(c).asc_nulls_last() for c in EVENT_ORDER],
        "position",
        out_dir or work_dir(spark, "order_report"),
    )
    return ordered.select("position", *events.columns)


def workbook_daily_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    return daily.workbook_daily_trend(daily.daily_workbook_users(_log(spark, table_dir)))


def tab_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which tabs each publish of a workbook added, kept or removed."""
    return catalog.tab_history(catalog.workbook_versions(_log(spark, table_dir)))


def fill_down_up(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily users of every workbook beside the number of tabs it had, to see whether more tabs help."""
    log = _log(spark, table_dir)
    trend = daily.workbook_daily_trend(daily.daily_workbook_users(log))
    return daily.daily_users_and_tabs(trend, catalog.workbook_versions(log))


def approx_daily_workbook_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return daily.approx_daily_workbook_users(_log(spark, table_dir))


def approx_session_depth(spark: SparkSession, table_dir: str) -> DataFrame:
    f = UsageFrames.load(spark, table_dir)
    return daily.approx_session_depth(session_sizes(f.access, f.config))


def daily_activity_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily series, totals, top workbooks, tab series and tab trend; returns the manifest.

    The per-day tables are written first and the later tables read them back,
    so the access rows are scanned and de-duplicated once per grain.
    """
    out_dir = out_dir or work_dir(spark, "daily_activity_report")
    t = UsageTables.load(spark, table_dir)
    first = write_tables(
        {
            "daily_workbook_users": daily.daily_workbook_users(t.usage_log),
            "daily_view_users": daily.daily_view_users(t.usage_log),
        },
        out_dir,
    )
    wb_daily = spark.read.parquet(os.path.join(out_dir, "daily_workbook_users"))
    tab_daily = spark.read.parquet(os.path.join(out_dir, "daily_view_users"))
    rest = write_tables(
        {
            "workbook_total_views": daily.workbook_total_views(wb_daily),
            "top_workbooks_daily": daily.top_workbooks_daily(wb_daily),
            "view_activity_trend": daily.view_activity_trend(tab_daily, t.release_calendar, TREND_WORKBOOK),
        },
        out_dir,
    )
    return first.unionByName(rest)
