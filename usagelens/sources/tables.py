"""The stored tables the reports read, and the session settings they assume.

A table folder holds one Parquet dataset per table (``usage_log.parquet``,
``focal_workbooks.parquet``, ...). Reading is lazy: nothing is scanned until a
report runs, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

USAGE_LOG = "usage_log"
EXPORT_FILES = "export_files"
USER_LOCATIONS = "user_locations"
USER_DIVISIONS = "user_divisions"
TEAM_ROSTERS = "team_rosters"
FOCAL_WORKBOOKS = "focal_workbooks"
RELEASE_CALENDAR = "release_calendar"

TABLE_NAMES = (
    USAGE_LOG,
    EXPORT_FILES,
    USER_LOCATIONS,
    USER_DIVISIONS,
    TEAM_ROSTERS,
    FOCAL_WORKBOOKS,
    RELEASE_CALENDAR,
)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: days, weeks and labels are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(table_dir, name))


@dataclass(frozen=True)
class UsageTables:
    """Lazy handles on the audit log and its lookups."""

    usage_log: DataFrame
    user_locations: DataFrame
    user_divisions: DataFrame
    team_rosters: DataFrame
    focal_workbooks: DataFrame
    release_calendar: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, table_dir: str, usage_log: DataFrame | None = None) -> "UsageTables":
        """The tables of a folder; ``usage_log`` takes the place of the stored log."""
        return cls(
            usage_log=read_table(spark, table_dir, USAGE_LOG) if usage_log is None else usage_log,
            user_locations=read_table(spark, table_dir, USER_LOCATIONS),
            user_divisions=read_table(spark, table_dir, USER_DIVISIONS),
            team_rosters=read_table(spark, table_dir, TEAM_ROSTERS),
            focal_workbooks=read_table(spark, table_dir, FOCAL_WORKBOOKS),
            release_calendar=read_table(spark, table_dir, RELEASE_CALENDAR),
        )


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for stored results and streaming progress.

    It lies under the shared folder named by ``spark.checkpoint.dir``, which a
    cluster sets so that every executor sees it. Only a local session without
    that setting gets a private folder, created here and recorded in the
    session so that later calls share it.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="usagelens-"))
        base = sc.getCheckpointDir()
    return os.path.join(base, purpose, uuid.uuid4().hex)
