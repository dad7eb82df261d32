"""The heavy-usage report: genuine views ranked by workbook, tab and person."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from usagelens.config import DEFAULT_CONFIG, UsageConfig
from usagelens.operators import heavy, people
from usagelens.sources.sinks import stage, write_tables
from usagelens.sources.tables import UsageTables, work_dir


def genuine_frame(t: UsageTables, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    return people.genuine_views(t.usage_log, t.team_rosters, t.focal_workbooks, t.release_calendar, config)


def dedupe_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return people.dedupe_events(UsageTables.load(spark, table_dir).usage_log)


def person_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    return people.person_dimension(UsageTables.load(spark, table_dir).usage_log)


def stack_rosters(spark: SparkSession, table_dir: str) -> DataFrame:
    return people.stack_rosters(UsageTables.load(spark, table_dir).team_rosters)


def flag_membership(spark: SparkSession, table_dir: str) -> DataFrame:
    t = UsageTables.load(spark, table_dir)
    return people.flag_membership(people.dedupe_events(t.usage_log), t.team_rosters, t.focal_workbooks)


def flag_publish_views(spark: SparkSession, table_dir: str) -> DataFrame:
    log = UsageTables.load(spark, table_dir).usage_log
    dim = people.person_dimension(log)
    events = people.with_name_full(people.dedupe_events(log), dim)
    return people.flag_publish_views(events, windows=people.publish_windows(log, dim))


def flag_qc_window(spark: SparkSession, table_dir: str) -> DataFrame:
    t = UsageTables.load(spark, table_dir)
    return people.flag_qc_window(people.dedupe_events(t.usage_log), t.release_calendar)


def genuine_views(spark: SparkSession, table_dir: str) -> DataFrame:
    return genuine_frame(UsageTables.load(spark, table_dir))


def pareto_workbooks(spark: SparkSession, table_dir: str) -> DataFrame:
    return heavy.pareto_workbooks(genuine_views(spark, table_dir))


def pareto_views(spark: SparkSession, table_dir: str) -> DataFrame:
    return heavy.pareto_views(genuine_views(spark, table_dir))


def pareto_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return heavy.pareto_users(genuine_views(spark, table_dir))


def top_viewers(spark: SparkSession, table_dir: str) -> DataFrame:
    return heavy.top_viewers(pareto_users(spark, table_dir))


def user_workbook_views(spark: SparkSession, table_dir: str) -> DataFrame:
    return heavy.user_workbook_views(genuine_views(spark, table_dir))


def user_workbook_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """The matrix of the top workbooks and people; its counts are stored, as it ranks and sums them in several passes."""
    per_cell = stage(user_workbook_views(spark, table_dir), work_dir(spark, "user_workbook_matrix"))
    return heavy.user_workbook_matrix(per_cell)


def heavy_usage_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build genuine views once, store them, and store every ranking; returns the manifest."""
    out_dir = out_dir or work_dir(spark, "heavy_usage_report")
    genuine_path = os.path.join(out_dir, "_stage", "genuine_views")
    genuine_frame(UsageTables.load(spark, table_dir)).write.parquet(genuine_path)
    genuine = spark.read.parquet(genuine_path)
    users = heavy.pareto_users(genuine)
    per_cell = heavy.user_workbook_views(genuine)
    return write_tables(
        {
            "pareto_workbooks": heavy.pareto_workbooks(genuine),
            "pareto_views": heavy.pareto_views(genuine),
            "pareto_users": users,
            "top_viewers": heavy.top_viewers(users),
            "user_workbook_views": per_cell,
            "user_workbook_matrix": heavy.user_workbook_matrix(per_cell),
        },
        out_dir,
    )
