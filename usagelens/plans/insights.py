"""How people use and return to workbooks, and whether the log is fit to report on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import adoption, checks, people, privacy, reach, scoping, server, utilization, visits
from usagelens.plans.usage import UsageFrames
from usagelens.sources.sinks import stage
from usagelens.sources.tables import UsageTables, work_dir


def workbook_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per visit of a person to a workbook."""
    f = UsageFrames.load(spark, table_dir)
    return visits.workbook_sessions(visits.session_opens(f.access, f.config))


def tab_transitions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where people enter a workbook, which tab follows which, and where they stop."""
    f = UsageFrames.load(spark, table_dir)
    return visits.tab_transitions(visits.session_opens(f.access, f.config))


def user_cohorts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Of each month's new users, how many are active in every later month."""
    return adoption.user_cohorts(UsageTables.load(spark, table_dir).usage_log)


def email_response(spark: SparkSession, table_dir: str) -> DataFrame:
    """Opens of a workbook in the day after its subscription e-mails against the day before."""
    return adoption.email_response(UsageTables.load(spark, table_dir).usage_log)


def session_peaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Days that stand out from their weekday, and how long after a release they fall."""
    f = UsageFrames.load(spark, table_dir)
    return adoption.session_peaks(utilization.daily_sessions(f.sessions), f.tables.release_calendar)


def workbook_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """All that decides whether to keep, fix or retire a key workbook, on one line."""
    f = UsageFrames.load(spark, table_dir)
    return adoption.workbook_scorecard(
        f.tables.focal_workbooks,
        utilization.tab_utilization(f.weekly, f.tabs, f.rate).select("workbook_name", "n_tabs", "share_above_min_view_rate"),
        f.sessions,
        f.scoped,
        scoping.workbook_owners(f.tables.usage_log),
    )


def user_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per person with user type and division."""
    t = UsageTables.load(spark, table_dir)
    return people.user_dimension(t.usage_log, t.user_locations, t.user_divisions)


def validate_usage_log(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the log rows that break a rule of the codebook and count them per rule."""
    broken = checks.broken_rules(UsageTables.load(spark, table_dir).usage_log)
    return checks.rule_counts(stage(broken, out_dir or work_dir(spark, "validate_usage_log")))


def related_workbooks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which workbooks share an audience, and how much of it."""
    return reach.related_workbooks(UsageTables.load(spark, table_dir).usage_log)


def pseudonymous_log(spark: SparkSession, table_dir: str, secret: str) -> DataFrame:
    """A copy of the event log to share for analysis; the same secret gives joinable copies."""
    return privacy.pseudonymous_log(UsageTables.load(spark, table_dir).usage_log, secret)


def audience_reach(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which audiences a key workbook fails to reach."""
    f = UsageFrames.load(spark, table_dir)
    return reach.audience_reach(f.access, user_dimension(spark, table_dir), f.tables.focal_workbooks)


def peak_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many people use the server at the same moment, hour by hour."""
    return server.peak_load(UsageTables.load(spark, table_dir).usage_log)


def group_access_review(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many users of a workbook would lose a permission if a group were taken off it."""
    return server.group_access_review(UsageTables.load(spark, table_dir).usage_log)
