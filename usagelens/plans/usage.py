"""The monthly usage report: one function per report table, and the whole report.

Each query function takes a session and the folder of stored tables and
returns a lazy DataFrame. ``UsageFrames`` builds the shared intermediate
frames (scoped log, access rows, flags, tab catalog) once per report, in the
stage order that matters: owners before scoping, flags before owners and
covers are removed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_CONFIG, UsageConfig
from usagelens.operators import catalog, scoping, sessions, utilization
from usagelens.operators.ranking import histogram
from usagelens.sources.sinks import write_tables
from usagelens.sources.tables import UsageTables, work_dir


# Event types and columns of the scoped log that the usage-report tables read.
REPORT_EVENT_TYPES = ("Access View", "Publish View", "Download Workbook")
REPORT_COLUMNS = (*sessions.ACCESS_COLUMNS, "event_type_name", "hist_event_id")


class UsageFrames:
    """Lazily built frames shared by the usage-report tables."""

    def __init__(self, tables: UsageTables, config: UsageConfig = DEFAULT_CONFIG):
        self.tables = tables
        self.config = config

    @classmethod
    def load(cls, spark: SparkSession, table_dir: str, config: UsageConfig = DEFAULT_CONFIG) -> "UsageFrames":
        return cls(UsageTables.load(spark, table_dir), config)

    @cached_property
    def scoped(self) -> DataFrame:
        t = self.tables
        return scoping.scoped_log(
            t.usage_log, t.focal_workbooks, t.user_locations, t.user_divisions, self.config.extra_focal, self.config
        )

    @cached_property
    def access(self) -> DataFrame:
        return sessions.access_events(self.scoped)

    @cached_property
    def unique_views(self) -> DataFrame:
        return sessions.flag_unique_views(self.access, self.config)

    @cached_property
    def sessions(self) -> DataFrame:
        return sessions.flag_sessions(self.access, self.config)

    @cached_property
    def tabs(self) -> DataFrame:
        return catalog.current_tabs(self.scoped, self.config)

    @cached_property
    def weekly(self) -> DataFrame:
        return utilization.weekly_view_sessions(self.sessions, self.config)

    @cached_property
    def rate(self) -> DataFrame:
        return utilization.min_view_rate(self.access)

    @cached_property
    def interactions(self) -> DataFrame:
        return utilization.view_interactions(self.unique_views, self.tabs)

    @cached_property
    def classified_sessions(self) -> DataFrame:
        return sessions.classify_audience(self.sessions, self.config)

    @cached_property
    def audience_sessions(self) -> DataFrame:
        return utilization.audience_sessions(self.classified_sessions)

    @cached_property
    def depth(self) -> DataFrame:
        return utilization.session_depth(self.access, self.config)

    def report_tables(self) -> dict[str, DataFrame]:
        u = utilization
        return {
            "daily_sessions": u.daily_sessions(self.sessions),
            "view_interactions": self.interactions,
            "view_usage_summary": u.view_usage_summary(self.interactions),
            "workbook_usage_summary": u.workbook_usage_summary(self.interactions),
            "workbook_downloads": u.workbook_downloads(self.scoped),
            "weekly_view_sessions": self.weekly,
            "view_period_totals": u.view_period_totals(self.weekly),
            "min_view_rate": self.rate,
            "tab_utilization": u.tab_utilization(self.weekly, self.tabs, self.rate),
            "tab_position_usage": u.tab_position_usage(self.weekly, self.tabs, self.rate),
            "popular_views_weekly": u.popular_views_weekly(self.weekly),
            "release_dates": u.release_dates(self.tables.release_calendar, self.access, self.config),
            "audience_users": u.audience_users(sessions.classify_audience(self.access, self.config)),
            "audience_sessions": self.audience_sessions,
            "audience_share": u.audience_share(self.audience_sessions),
            "session_depth": self.depth,
            "session_depth_overall": u.session_depth_overall(self.access, self.config),
            "depth_vs_tabs": u.depth_vs_tabs(self.depth, self.tabs, self.config),
            "dwell_times": sessions.dwell_times(self.access),
        }


# -- per-table queries --------------------------------------------------------


def workbook_owners(spark: SparkSession, table_dir: str) -> DataFrame:
    return scoping.workbook_owners(UsageTables.load(spark, table_dir).usage_log)


def flag_owner(spark: SparkSession, table_dir: str) -> DataFrame:
    log = UsageTables.load(spark, table_dir).usage_log
    return scoping.flag_owner(log, scoping.workbook_owners(log))


def keep_focal(spark: SparkSession, table_dir: str) -> DataFrame:
    t = UsageTables.load(spark, table_dir)
    return scoping.keep_focal(t.usage_log, t.focal_workbooks)


def drop_nonproduction(spark: SparkSession, table_dir: str) -> DataFrame:
    return scoping.drop_nonproduction(UsageTables.load(spark, table_dir).usage_log)


def user_directory(spark: SparkSession, table_dir: str) -> DataFrame:
    t = UsageTables.load(spark, table_dir)
    return scoping.user_directory(t.user_locations, t.user_divisions)


def enrich_users(spark: SparkSession, table_dir: str) -> DataFrame:
    t = UsageTables.load(spark, table_dir)
    return scoping.enrich_users(t.usage_log, scoping.user_directory(t.user_locations, t.user_divisions))


def directory_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    t = UsageTables.load(spark, table_dir)
    return scoping.directory_duplicates(t.user_locations, t.user_divisions)


def flag_cover_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    return scoping.flag_cover_pages(UsageTables.load(spark, table_dir).usage_log)


def scoped_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).scoped


def access_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).access


def exclude_owner(spark: SparkSession, table_dir: str, keep_unknown: bool = True) -> DataFrame:
    """Access rows without the owners' own, workbooks of unknown owner included."""
    return scoping.exclude_owner(UsageFrames.load(spark, table_dir).access, keep_unknown)


def classify_audience(spark: SparkSession, table_dir: str) -> DataFrame:
    f = UsageFrames.load(spark, table_dir)
    return sessions.classify_audience(f.access, f.config)


def flag_unique_views(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).unique_views


def flag_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).sessions


def flag_user_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    log = UsageTables.load(spark, table_dir).usage_log
    owned = scoping.flag_owner(log, scoping.workbook_owners(log))
    return sessions.flag_user_sessions(sessions.user_access_events(owned))


def current_tabs(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).tabs


def tabs_per_workbook(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.tabs_per_workbook(UsageFrames.load(spark, table_dir).tabs)


def daily_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return utilization.daily_sessions(UsageFrames.load(spark, table_dir).sessions)


def dwell_times(spark: SparkSession, table_dir: str) -> DataFrame:
    return sessions.dwell_times(UsageFrames.load(spark, table_dir).access)


def session_depth(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).depth


def session_depth_overall(spark: SparkSession, table_dir: str) -> DataFrame:
    f = UsageFrames.load(spark, table_dir)
    return utilization.session_depth_overall(f.access, f.config)


def depth_vs_tabs(spark: SparkSession, table_dir: str) -> DataFrame:
    f = UsageFrames.load(spark, table_dir)
    return utilization.depth_vs_tabs(f.depth, f.tabs, f.config)


def view_interactions(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).interactions


def view_usage_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return utilization.view_usage_summary(UsageFrames.load(spark, table_dir).interactions)


def workbook_usage_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return utilization.workbook_usage_summary(UsageFrames.load(spark, table_dir).interactions)


def workbook_downloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return utilization.workbook_downloads(UsageFrames.load(spark, table_dir).scoped)


def weekly_view_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).weekly


def view_period_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return utilization.view_period_totals(UsageFrames.load(spark, table_dir).weekly)


def min_view_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).rate


def tab_utilization(spark: SparkSession, table_dir: str) -> DataFrame:
    f = UsageFrames.load(spark, table_dir)
    return utilization.tab_utilization(f.weekly, f.tabs, f.rate)


def tab_position_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    f = UsageFrames.load(spark, table_dir)
    return utilization.tab_position_usage(f.weekly, f.tabs, f.rate)


def popular_views_weekly(spark: SparkSession, table_dir: str) -> DataFrame:
    return utilization.popular_views_weekly(UsageFrames.load(spark, table_dir).weekly)


def release_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    f = UsageFrames.load(spark, table_dir)
    return utilization.release_dates(f.tables.release_calendar, f.access, f.config)


def workbook_dwell_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long each tab holds attention: median and upper-quartile dwell seconds."""
    f = UsageFrames.load(spark, table_dir)
    return sessions.dwell_summary(sessions.dwell_times(f.access), f.config)


def release_window_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether releases drive access: session starts per workbook a week before and after each release."""
    f = UsageFrames.load(spark, table_dir)
    releases = utilization.release_dates(f.tables.release_calendar, f.access, f.config)
    return utilization.release_window_activity(f.sessions, releases)


def audience_users(spark: SparkSession, table_dir: str) -> DataFrame:
    f = UsageFrames.load(spark, table_dir)
    return utilization.audience_users(sessions.classify_audience(f.access, f.config))


def audience_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return UsageFrames.load(spark, table_dir).audience_sessions


def audience_share(spark: SparkSession, table_dir: str) -> DataFrame:
    return utilization.audience_share(UsageFrames.load(spark, table_dir).audience_sessions)


def period_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return utilization.period_summary(UsageFrames.load(spark, table_dir).scoped)


def interaction_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Histograms of opens per tab, distinct users per published tab and tabs per workbook."""
    from usagelens.plans.distribution import reach_frames

    f = UsageFrames.load(spark, table_dir)
    reach = reach_frames(f.tables.usage_log, f.config)
    return (
        histogram(f.interactions, "n_unique_views", measure="n_unique_views")
        .unionByName(histogram(reach, "n_unique_users", measure="n_unique_users"))
        .unionByName(histogram(catalog.tabs_per_workbook(f.tabs), "n_views", measure="n_views"))
    )


def usage_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole usage report and store its tables; returns the manifest.

    Stages, each written once and read back so that later stages start from
    stored, lineage-free inputs (a lost executor costs only its own tasks):

    1. the scoped log, and the access rows with both flags;
    2. the small shared frames: tab catalog, weekly session starts, the
       threshold, debounced opens per tab, session depth and sessions per
       audience;
    3. every report table, written as concurrent jobs.
    """
    out_dir = out_dir or work_dir(spark, "usage_report")
    f = staged_frames(spark, UsageFrames.load(spark, table_dir), out_dir)
    return write_tables(f.report_tables(), out_dir)


def staged_frames(spark: SparkSession, f: UsageFrames, out_dir: str) -> UsageFrames:
    """Materialise the scoped log, the flagged access rows and the shared small frames."""
    import os

    from usagelens.sources.sinks import stage

    def path(name: str) -> str:
        return os.path.join(out_dir, "_stage", name)

    staged = UsageFrames(f.tables, f.config)
    # Only the event types and columns the report tables read are stored.
    needed = f.scoped.where(F.col("event_type_name").isin(*REPORT_EVENT_TYPES)).select(*REPORT_COLUMNS)
    staged.__dict__["scoped"] = stage(needed, path("scoped_log"))
    flagged = sessions.flag_sessions(sessions.flag_unique_views(staged.access, f.config), f.config)
    stored = stage(flagged, path("access"))
    cols = list(sessions.ACCESS_COLUMNS)
    staged.__dict__["access"] = stored.select(*cols)
    staged.__dict__["unique_views"] = stored.select(*cols, "unique_view")
    staged.__dict__["sessions"] = stored.select(*cols, "unique_session")
    # Stored before the other small frames, as one of them reads it.
    staged.__dict__["tabs"] = stage(staged.tabs, path("_stage_tabs"))
    small = {
        "weekly": staged.weekly,
        "rate": staged.rate,
        "interactions": staged.interactions,
        "depth": staged.depth,
        "audience_sessions": staged.audience_sessions,
    }
    write_tables({f"_stage_{k}": v for k, v in small.items()}, os.path.join(out_dir, "_stage"))
    for key in small:
        staged.__dict__[key] = spark.read.parquet(path(f"_stage_{key}"))
    return staged
