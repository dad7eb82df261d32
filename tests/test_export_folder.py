"""Exports read from files in a folder. All files are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from usagelens.sources.export_folder import latest_exports, list_exports, read_usage_csv

NAME = "usage_export - site {} - 2026-{:02}-01.csv"


def write(folder, name, text, written=None):
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_bytes(text.encode())
    if written:
        os.utime(path, (written.timestamp(), written.timestamp()))


@pytest.fixture()
def small_splits(spark):
    """Files are cut into pieces of a kilobyte."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "1024")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_files_of_any_layout_load_alike(spark, tmp_path):
    folder = tmp_path / "exports"
    write(folder / "a", NAME.format("1+é", 1), 'hist_event_id,User Name,workbook_name\r\n1,ann,"Sales, ""new"""\r\n2,NA,\r\n')
    write(folder / "b", NAME.format("1+é", 1), "workbook_name,other,hist_event_id,other,user_name,user_name\nOps\rWest,x,3,y, cy ,no")
    write(folder, NAME.format(2, 1), "hist_event_id,user_name\n4,dan\n5,short,long\n6\n\nhist_event_id,user_name\n7,eve\n")
    write(folder, "notes.csv", "hist_event_id\n99\n")
    write(folder, NAME.format(3, 1), "")
    write(folder, NAME.format(4, 1), "hist_event_id,user_name\n")
    got = read_usage_csv(spark, str(folder), str(tmp_path / "headers")).select("source_file", "hist_event_id", "user_name", "workbook_name")
    assert sorted([tuple(r) for r in got.collect()], key=str) == sorted(
        [
            (NAME.format("1+é", 1), 1, "ann", 'Sales, "new"'),
            (NAME.format("1+é", 1), 2, None, None),
            (NAME.format("1+é", 1), 3, " cy ", "Ops\rWest"),
            (NAME.format(2, 1), 4, "dan", None),
            (NAME.format(2, 1), None, "user_name", None),
            (NAME.format(2, 1), 7, "eve", None),
        ],
        key=str,
    )


def test_one_large_file_is_parsed_by_several_tasks(spark, tmp_path, small_splits):
    lines = [f"{i},user{i % 7},2026-01-01" for i in range(2000)]
    write(tmp_path / "in", NAME.format(1, 1), "hist_event_id,user_name,note\n" + "\n".join(lines))
    rows = read_usage_csv(spark, str(tmp_path / "in"), str(tmp_path / "headers"))
    assert rows.rdd.getNumPartitions() > 10
    assert sorted((r.hist_event_id, r.user_name) for r in rows.collect()) == [(i, f"user{i % 7}") for i in range(2000)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_newest_files_come_from_the_listing_alone(spark, tmp_path):
    first, second = dt.datetime(2026, 2, 3, 4, 5, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 3, 4, 5, tzinfo=dt.timezone.utc)
    write(tmp_path, NAME.format(1, 2), "x", first)
    write(tmp_path / "sub", NAME.format(1, 3), "xy", second)
    write(tmp_path, NAME.format(2, 3), "xyz", second)
    write(tmp_path, "other.csv", "x", dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))
    listed = list_exports(spark, str(tmp_path))
    assert sorted((r.file_name, r.n_bytes) for r in listed.collect()) == [(NAME.format(1, 2), 1), (NAME.format(1, 3), 2), (NAME.format(2, 3), 3)]
    assert "content" not in listed._jdf.queryExecution().executedPlan().toString()
    newest = latest_exports(spark, str(tmp_path)).select("file_name", "modified_time", "file_date", "short_name").collect()
    time = second.replace(tzinfo=None)
    assert sorted(tuple(r) for r in newest) == [
        (NAME.format(site, 3), time, time.date(), f"usage_export_site-{site}_2026-03-01.csv") for site in (1, 2)
    ]
