"""Builders for small, hand-made audit logs used by the tests.

All names, handles and times in these logs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from usagelens.config import USAGE_LOG_COLUMNS

LOG_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in USAGE_LOG_COLUMNS)
T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


DEFAULTS = {
    "action_type": "Access",
    "event_type_name": "Access View",
    "project_name": "Reports",
    "workbook_name": "Sales",
    "view_name": "Summary",
    "user_name": "ann",
    "friendly_name": "Lee, Ann",
    "user_login_at": T0,
    "user_or_group_name": "All Users",
    "is_failure": False,
}


def log(spark: SparkSession, rows: list[dict], with_defaults: bool = True) -> DataFrame:
    """A usage log from partial rows; ``hist_event_id`` defaults to the row number."""
    full = []
    for i, row in enumerate(rows):
        values = dict(DEFAULTS) if with_defaults else {}
        values.setdefault("hist_event_id", i + 1)
        values.update(row)
        full.append(tuple(values.get(name) for name, _ in USAGE_LOG_COLUMNS))
    return spark.createDataFrame(full, LOG_SCHEMA)


def publish(workbook: str, user: str, seconds: float, **extra) -> dict:
    row = {
        "action_type": "Publish",
        "event_type_name": "Publish Workbook",
        "workbook_name": workbook,
        "user_name": user,
        "view_name": None,
        "created_at": at(seconds),
    }
    row.update(extra)
    return row
