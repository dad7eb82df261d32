"""Properties of the operators and checks on the physical plans Spark chooses."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.logs import at, log
from usagelens.operators import heavy, ranking, sessions, utilization
from usagelens.plans import daily, heavy as heavy_plans, usage
from usagelens.plans.usage import UsageFrames
from usagelens.sources.tables import UsageTables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def brute_force_starts(times: list[int], gap: int) -> list[bool]:
    ordered = sorted(times)
    first = ordered[0]
    out = []
    for i, t in enumerate(ordered):
        out.append(t == first or (i > 0 and t - ordered[i - 1] > gap))
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3 * 86400), min_size=1, max_size=12, unique=True))
def test_gap_flags_match_a_direct_scan(spark, times):
    df = spark.createDataFrame([(1, at(t)) for t in times], "g int, created_at timestamp")
    got = sessions.gap_starts(df, ["g"], "f", gap_s=900, bucket_s=7200)
    flags = [r.f for r in got.orderBy("created_at").collect()]
    assert flags == brute_force_starts(times, 900)


def test_gap_flags_hold_no_table_of_buckets_in_memory(spark):
    df = spark.createDataFrame([(1, at(0)), (1, at(1000)), (2, at(90_000))], "g int, created_at timestamp")
    assert "HashAggregate" not in plan_text(sessions.gap_starts(df, ["g"], "f"))


def test_gap_flags_shuffle_the_rows_once_for_both_of_their_uses(spark, tiny_dir, shuffled_joins):
    opens = UsageTables.load(spark, tiny_dir).usage_log.select("user_name", "view_name", "created_at")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shared shuffles then show before the query has run
    try:
        plan = plan_text(sessions.gap_starts(opens, ["user_name"], "f", tie_order=["view_name"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("\nLocation: ") == 1


def test_gap_flags_keep_null_groups_equal_rows_and_the_order_of_columns(spark):
    rows = [("a", at(0), None), ("b", at(60), None), ("b", at(60), None), ("c", at(30), 1), ("d", None, 1)]
    df = spark.createDataFrame(rows, "note string, created_at timestamp, g int")
    got = sessions.gap_starts(df, ["g"], "f")
    assert got.columns == ["note", "created_at", "g", "f"]
    expected = [("a", at(0), None, True), ("b", at(60), None, False), ("b", at(60), None, False), ("c", at(30), 1, True)]
    assert sorted(map(tuple, got.collect())) == expected


def test_series_and_matrix_read_stored_counts_and_not_the_log_again(spark, tiny_dir):
    for df in (daily.view_activity_trend(spark, tiny_dir), heavy_plans.user_workbook_matrix(spark, tiny_dir)):
        assert "usage_log.parquet" not in plan_text(df)


def test_results_do_not_depend_on_partitioning_or_order(spark, tiny_dir):
    t = UsageTables.load(spark, tiny_dir)
    base = usage.daily_sessions(spark, tiny_dir).collect()
    shuffled = UsageTables(
        t.usage_log.repartition(13).orderBy(F.rand(7)),
        t.user_locations,
        t.user_divisions,
        t.team_rosters,
        t.focal_workbooks,
        t.release_calendar,
    )
    again = utilization.daily_sessions(UsageFrames(shuffled).sessions).collect()
    assert sorted(base) == sorted(again)


def test_wider_gap_never_adds_sessions(spark, tiny_dir):
    f = UsageFrames.load(spark, tiny_dir)
    narrow = sessions.gap_starts(f.access, ["user_name", "workbook_name", "user_login_at"], "s", gap_s=900)
    wide = sessions.gap_starts(f.access, ["user_name", "workbook_name", "user_login_at"], "s", gap_s=3600)
    assert wide.where("s").count() <= narrow.where("s").count()


def test_flags_keep_row_counts(spark, tiny_dir):
    f = UsageFrames.load(spark, tiny_dir)
    n = f.access.count()
    assert f.sessions.count() == n
    assert f.unique_views.count() == n
    assert usage.flag_owner(spark, tiny_dir).count() == f.tables.usage_log.count()


def test_cumulative_share_ends_at_one_and_lumping_keeps_totals(spark, tiny_dir):
    ranked = heavy_plans.pareto_users(spark, tiny_dir).orderBy(F.col("rank").desc()).first()
    assert abs(ranked.share_cum - 1.0) < 1e-12
    cells = heavy_plans.user_workbook_views(spark, tiny_dir)
    total = cells.agg(F.sum("views")).first()[0]
    matrix = heavy.user_workbook_matrix(cells)
    by_level = {r.level: r.v for r in matrix.groupBy("level").agg(F.sum("views").alias("v")).collect()}
    assert by_level == {"cell": total, "workbook": total, "person": total}


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, tiny_dir):
    text = plan_text(daily.daily_workbook_users(spark, tiny_dir))
    scan = text[text.index("Scan parquet") :]
    read_schema = scan[scan.index("ReadSchema:") :].splitlines()[0]
    assert "permissions_granted" not in read_schema and "user_or_group_name" not in read_schema
    pushed = scan[scan.index("PushedFilters:") :].splitlines()[0]
    assert "event_type_name" in pushed and "created_at" in pushed


def test_reports_run_without_python_workers(spark, tiny_dir):
    frames = UsageFrames.load(spark, tiny_dir).report_tables()
    frames["genuine_views"] = heavy_plans.genuine_views(spark, tiny_dir)
    frames["daily_view_users"] = daily.daily_view_users(spark, tiny_dir)
    for name, df in frames.items():
        text = plan_text(df)
        for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in text, (name, marker)


def test_window_partitions_are_never_global_over_events(spark, tiny_dir):
    """Windows over event rows always have partition keys (no single-task window)."""
    f = UsageFrames.load(spark, tiny_dir)
    for df in (f.sessions, f.unique_views, sessions.dwell_times(f.access)):
        text = plan_text(df)
        assert "SinglePartition" not in text


def test_many_equal_counts_are_ranked_without_one_sort_per_count(spark):
    df = spark.range(0, 5000).selectExpr("lpad(cast(id as string), 5, '0') as k", "cast(id % 2 as bigint) as n")
    ranked = ranking.pareto(df, ["k"], "n")
    assert "row_number" not in plan_text(ranked)
    got = [(r.k, r["rank"], r.share_cum) for r in ranked.orderBy("rank").collect()]
    want = [f"{i:05d}" for i in [*range(1, 5000, 2), *range(0, 5000, 2)]]
    assert [k for k, _, _ in got] == want
    assert [rank for _, rank, _ in got] == list(range(1, 5001))
    assert got[0][2] == 1 / 2500 and got[2499][2] == got[-1][2] == 1.0


def test_wide_histograms_fill_their_empty_bins_in_blocks(spark):
    df = spark.createDataFrame([(1,), (250_001,)], "v bigint")
    bins = ranking.histogram(df, "v")
    assert bins.count() == 250_001
    assert [tuple(r) for r in bins.where("n > 0").orderBy("bin").collect()] == [(1.0, 1), (250001.0, 1)]


def test_hand_log_has_expected_day(spark):
    df = log(spark, [{"created_at": at(0)}])
    assert utilization.daily_sessions(
        sessions.flag_sessions(
            sessions.access_events(
                df.withColumn("is_workbook_owner", F.lit(None).cast("boolean"))
                .withColumn("user_type", F.lit(None).cast("string"))
                .withColumn("user_hq_div", F.lit(None).cast("string"))
            )
        )
    ).first().day == dt.date(2026, 3, 2)


def test_name_parser_stays_out_of_filters(spark, tiny_dir):
    """The display-name parser runs in its own projection, never as a copied filter."""
    for df in (heavy_plans.genuine_views(spark, tiny_dir), heavy_plans.flag_publish_views(spark, tiny_dir)):
        conditions = [line for line in plan_text(df).splitlines() if line.startswith("Condition :")]
        assert not any("regexp_extract" in line for line in conditions)


def test_report_plans_pair_no_rows(spark, tiny_dir):
    frames = UsageFrames.load(spark, tiny_dir).report_tables()
    frames["user_workbook_matrix"] = heavy_plans.user_workbook_matrix(spark, tiny_dir)
    for name, df in frames.items():
        text = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text, name
