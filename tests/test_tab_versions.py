"""Tab versions, values carried between days and chart orders, with rows written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.logs import at, log, publish
from usagelens.operators import catalog, ranking
from usagelens.operators.timeseries import fill_down_up

DAY = 86400


def tab(name: str | None, seconds: float, workbook: str | None = "Sales") -> dict:
    return publish(workbook, "own", seconds, event_type_name="Publish View", view_name=name)


def versions(spark):
    rows = [tab("A", 0), tab("B", 5), tab("B", 5), tab("A", 10.5), tab("C", 11), tab("B", 2 * DAY), tab("X", 0, None), tab(None, 3 * DAY)]
    return catalog.workbook_versions(log(spark, rows))


def test_a_gap_of_more_than_five_seconds_starts_a_version(spark):
    got = {(r.version, r.view_name, r.status) for r in catalog.tab_history(versions(spark)).collect()}
    assert got == {
        (1, "A", "added"),
        (1, "B", "added"),
        (2, "A", "kept"),
        (2, "B", "removed"),
        (2, "C", "added"),
        (3, "A", "removed"),
        (3, "B", "added"),
        (3, "C", "removed"),
    }
    assert {r.version: r.published_at for r in versions(spark).collect()} == {1: at(0), 2: at(10.5), 3: at(2 * DAY)}


def test_gaps_are_filled_downwards_first(spark):
    rows = spark.createDataFrame([("g", 1, None), ("g", 2, 5), ("g", 3, None), ("g", 4, 7), ("h", 1, None)], "k string, at int, v int")
    got = fill_down_up(rows, ["k"], [F.col("at")], "v").orderBy("k", "at").collect()
    assert [r.v for r in got] == [5, 5, 5, 7, None]


def test_categories_are_ordered_by_measure_then_name(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 1), ("a", 1), ("Z", 2), ("Other", 9)], "name string, n int")
    up = ranking.rank_categories(rows, "name", F.sum("n"), first=F.max(F.col("name") == "Other")).orderBy("position")
    assert [tuple(r) for r in up.collect()] == [("Other", 9, 1), ("Z", 2, 2), ("a", 2, 3), ("b", 2, 4)]
    down = ranking.rank_categories(rows, "name", F.max("n"), descending=True).orderBy("position")
    assert [r.category for r in down.collect()] == ["Other", "Z", "b", "a"]
