"""Sliding windows, shared audiences and pseudonyms against direct counts. All log rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from tests.logs import at, log
from usagelens.operators import privacy, server


def open_row(event, user, workbook, seconds, **more):
    return {"hist_event_id": event, "user_name": user, "workbook_name": workbook, "created_at": at(seconds), "view_name": "A", **more}


def test_pseudonyms_need_the_secret(spark):
    rows = [
        open_row(1, "ann", "Sales", 0, user_or_group_name="All Users", friendly_name="Ann"),
        open_row(1, "ann", "Sales", 0, user_or_group_name="ANN", user_id=4),
        open_row(2, "Ann", "Sales", 0, user_or_group_name="bo"),
        open_row(3, None, "Sales", 0, user_or_group_name=None),
    ]
    full = log(spark, rows)
    # A secret made up for this test, longer than a block of the digest.
    secret = "made up " * 12
    shared = privacy.pseudonymous_log(full, secret)
    assert shared.columns == [c for c in full.columns if c not in privacy.PERSONAL_COLUMNS] + ["group_name", "user_key"]

    def key(name):
        return hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest()

    got = sorted(((r.hist_event_id, r.group_name, r.user_key) for r in shared.collect()), key=str)
    assert got == sorted([(1, "All Users", key("ann")), (1, None, key("ann")), (2, "bo", key("Ann")), (3, None, None)], key=str)
    plan = shared._jdf.queryExecution().toString()
    inner, outer = privacy._key_pads(secret)
    assert not any(text.lower() in plan.lower() for text in (secret, inner.hex(), outer.hex(), secret.encode().hex(), str(list(inner))[:20]))
    with pytest.raises(ValueError):
        privacy.pseudonymous_log(full, "")


def test_a_group_of_all_users_is_spread_over_tasks(spark, shuffled_joins):
    rows = [open_row(i, f"u{i % 9}", "Sales", i, user_or_group_name="All Users" if i else "u1") for i in range(200)]
    # A secret made up for this test.
    shared = privacy.pseudonymous_log(log(spark, rows), "made up")
    per_task = [r.n for r in shared.groupBy(F.spark_partition_id()).agg(F.count("group_name").alias("n")).collect()]
    assert sum(per_task) == 199 and max(per_task) < 100


def test_people_present_at_the_same_moment(spark):
    # Ten o'clock is 3600 seconds after the first test time. Ann leaves as Bo comes; Cy stays over the full hour.
    opens = [("ann", 0), ("ann", 300), ("bo", 1200), ("cy", 3000), ("dan", 3599), ("eve", 3900), ("eve", 3 * 3600)]
    got = server.peak_load(log(spark, [open_row(i, user, "Sales", s) for i, (user, s) in enumerate(opens * 2)])).orderBy("hour").collect()
    assert [tuple(r) for r in got] == [(at(0), 2, 4), (at(3600), 2, 3), (at(7200), 0, 0), (at(10800), 1, 1)]
    assert server.peak_load(log(spark, [])).count() == 0


def test_users_who_lose_a_permission_with_a_group(spark):
    grants = [
        ("ann", "Allow by Group", "All", "View, Filter"),
        ("ann", "Allow by Group", "Staff", "Filter,View"),
        ("bo", "Allow by Group", "All", "View"),
        ("bo", "Allow by Group", "Staff", "View, Export"),
        ("cy", "Allow by Group", "All", "View"),
        ("cy", "Allow to User", "cy", "View"),
        ("dan", "Allow by Group", "All", None),
        ("eve", "Allow by Group", "All", " View ,"),
        ("eve", "Deny to User", "eve", "View"),
        ("fay", "Allow to User", "All", "View"),
    ]
    rows = [
        open_row(i, user, "Sales", i, grant_allowed_by=by, user_or_group_name=name, permissions_granted=what)
        for i, (user, by, name, what) in enumerate(grants * 2)
    ]
    got = {tuple(r) for r in server.group_access_review(log(spark, rows)).collect()}
    assert got == {("Sales", "All", 5, 1), ("Sales", "Staff", 2, 1)}
