"""Hand-made boundary cases for the definitions the reports rest on.

Every log here is made up for the test: a few rows with chosen times, users
and tab names that sit exactly on a rule's edge.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.logs import T0, at, log, publish
from usagelens.operators import catalog, heavy, people, ranking, scoping, sessions, timeseries, utilization


def access_of(df):
    """Access rows of an unscoped test log (owners flagged from the log itself)."""
    owned = scoping.flag_owner(df, scoping.workbook_owners(df))
    enriched = owned.withColumn("user_type", F.lit(None).cast("string")).withColumn(
        "user_hq_div", F.lit(None).cast("string")
    )
    return sessions.access_events(enriched)


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).select(*cols).collect()]


def test_group_repeats_collapse_but_distinct_events_stay(spark):
    rows = [
        {"hist_event_id": 7, "created_at": at(0), "user_or_group_name": "All Users"},
        {"hist_event_id": 7, "created_at": at(0), "user_or_group_name": "Analysts"},
        {"hist_event_id": 8, "created_at": at(0)},
    ]
    df = log(spark, rows)
    assert people.dedupe_events(df).count() == 2
    assert access_of(df).count() == 1


def test_nonproduction_rules(spark):
    names = ["Test", "Testing", "Q1 QC", None]
    df = log(spark, [{"workbook_name": n, "project_name": None, "created_at": at(i)} for i, n in enumerate(names)])
    df = df.unionByName(log(spark, [{"workbook_name": "Kept", "project_name": "Archive", "created_at": at(9)}]))
    kept = [r[0] for r in scoping.drop_nonproduction(df).select("workbook_name").collect()]
    assert kept == ["Testing"]


@pytest.mark.parametrize(
    "view,expected",
    [
        ("Cover", True),
        ("Cover 2", True),
        ("0.Home", True),
        ("Release Notes", True),
        ("Cover Page", True),
        ("Coverage Notes", True),
        ("Coverage", False),
        ("cover", False),
        ("Title", False),
        (None, None),
    ],
)
def test_cover_pages(spark, view, expected):
    df = log(spark, [{"view_name": view, "created_at": at(0)}])
    assert scoping.flag_cover_pages(df).select("is_cover").first()[0] is expected


def test_audience_from_unit_when_directory_is_silent(spark):
    names = ["Doe, A (HQ/DAO/A)", "Doe, B (M/B)", "Doe, C (HQ/X)", "Doe, D"]
    rows = [{"friendly_name": n, "user_name": f"u{i}", "created_at": at(i)} for i, n in enumerate(names)]
    got = sessions.classify_audience(access_of(log(spark, rows)))
    assert ordered(got, "user_name", "user_type_disp") == [
        ("u0", "Rest of DAO"),
        ("u1", "Other HQ"),
        ("u2", "Field"),
        ("u3", "Field"),
    ]


def test_audience_uses_directory_and_division_first(spark):
    rows = [{"user_name": "u1", "created_at": at(0)}, {"user_name": "u2", "created_at": at(1)}]
    access = access_of(log(spark, rows))
    access = access.withColumn("user_type", F.when(F.col("user_name") == "u1", "field").otherwise("DAO"))
    access = access.withColumn("user_hq_div", F.when(F.col("user_name") == "u2", "SIU"))
    got = sessions.classify_audience(access)
    assert ordered(got, "user_name", "user_type_disp") == [("u1", None), ("u2", "SIU")]


def test_tied_latest_editors_are_all_owners_and_add_no_rows(spark):
    rows = [
        publish("Sales", "a", 0),
        {"action_type": "Update", "event_type_name": "Update Workbook", "user_name": "b", "created_at": at(50)},
        {"action_type": "Update", "event_type_name": "Update Workbook", "user_name": "c", "created_at": at(50)},
        {"user_name": "a", "created_at": at(100)},
        {"user_name": "b", "created_at": at(101)},
        {"user_name": "c", "created_at": at(102)},
    ]
    df = log(spark, rows)
    owners = scoping.workbook_owners(df)
    assert sorted(tuple(r) for r in owners.collect()) == [("Sales", "b"), ("Sales", "c")]
    flagged = scoping.flag_owner(df, owners)
    assert flagged.count() == df.count()
    views = flagged.where(F.col("event_type_name") == "Access View")
    assert ordered(views, "user_name", "is_workbook_owner") == [("a", False), ("b", True), ("c", True)]


def test_a_busy_workbook_is_spread_over_tasks(spark, shuffled_joins):
    """Opens of one workbook are flagged and de-duplicated by many tasks."""
    opens = [{"user_name": f"u{i % 40}", "created_at": at(i)} for i in range(200)]
    access = access_of(log(spark, [publish("Sales", "a", 0), *opens]))
    per_task = [r["count"] for r in access.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 200 and max(per_task) < 100


def test_unowned_workbook_is_null_and_dropped_by_owner_filter(spark):
    df = log(spark, [{"workbook_name": "Never Published", "created_at": at(0)}])
    flagged = scoping.flag_owner(df, scoping.workbook_owners(df))
    assert flagged.first()["is_workbook_owner"] is None
    assert scoping.exclude_owner(flagged).count() == 0


def test_unique_views_gap_is_strict_and_against_previous_row(spark):
    df = log(spark, [{"created_at": at(s)} for s in (0, 600, 1500, 2401)])
    got = sessions.flag_unique_views(access_of(df))
    assert [r[0] for r in got.orderBy("created_at").select("unique_view").collect()] == [True, False, False, True]


def test_sessions_count_ties_at_start_and_use_previous_row(spark):
    rows = [
        {"view_name": "A", "created_at": at(0)},
        {"view_name": "B", "created_at": at(0)},
        {"view_name": "A", "created_at": at(600)},
        {"view_name": "A", "created_at": at(1500)},
        {"view_name": "A", "created_at": at(2401)},
        {"view_name": "B", "created_at": at(2401)},
    ]
    got = sessions.flag_sessions(access_of(log(spark, rows)))
    assert ordered(got, "created_at", "view_name", "unique_session") == [
        (at(0), "A", True),
        (at(0), "B", True),
        (at(600), "A", False),
        (at(1500), "A", False),
        (at(2401), "A", True),
        (at(2401), "B", False),
    ]


def test_new_login_starts_a_session_but_not_a_visit(spark):
    rows = [{"created_at": at(0)}, {"created_at": at(60), "user_login_at": at(55)}]
    access = access_of(log(spark, rows))
    views = sessions.flag_unique_views(access).orderBy("created_at").select("unique_view").collect()
    sess = sessions.flag_sessions(access).orderBy("created_at").select("unique_session").collect()
    assert [r[0] for r in views] == [True, False]
    assert [r[0] for r in sess] == [True, True]


def test_null_logins_form_one_group(spark):
    rows = [{"created_at": at(0), "user_login_at": None}, {"created_at": at(60), "user_login_at": None}]
    got = sessions.flag_sessions(access_of(log(spark, rows)))
    assert [r[0] for r in got.orderBy("created_at").select("unique_session").collect()] == [True, False]


def test_gap_flags_cross_time_buckets(spark):
    """A group split over day buckets still compares each row with its true predecessor."""
    rows = [{"created_at": T0 + dt.timedelta(seconds=s)} for s in (0, 86000, 86500, 87401, 3 * 86400)]
    access = access_of(log(spark, rows))
    got = sessions.gap_starts(access, ["user_name", "workbook_name", "view_name"], "f", bucket_s=3600)
    assert [r[0] for r in got.orderBy("created_at").select("f").collect()] == [True, True, False, True, True]


def test_current_tabs_use_tolerance_and_numeric_order(spark):
    rows = [
        {"event_type_name": "Publish View", "hist_event_id": hid, "view_name": v, "created_at": at(s)}
        for hid, v, s in ((10, "Old", 0), (98, "X", 994), (99, "A", 995), (100, "B", 1000))
    ]
    got = catalog.current_tabs(log(spark, rows))
    assert ordered(got, "tab_order", "view_name") == [(1, "A"), (2, "B")]


def test_publish_triggered_opens(spark):
    rows = [publish("Sales", "ann", 100)] + [{"created_at": at(s)} for s in (97, 98, 160, 161)]
    events = people.with_name_full(people.dedupe_events(log(spark, rows)))
    got = people.flag_publish_views(events).where(F.col("event_type_name") == "Access View")
    assert [r[0] for r in got.orderBy("created_at").select("is_publish_view").collect()] == [False, True, True, False]


def test_checking_window_ends_at_first_instant_of_day_seven(spark):
    calendar = spark.createDataFrame(
        [(2026, 2, "initial", dt.date(2026, 2, 8), dt.date(2026, 2, 15))],
        "fiscal_year int, quarter int, type string, entry_close date, msd_release date",
    )
    times = [
        dt.datetime(2026, 2, 15, 23, 59, 59),
        dt.datetime(2026, 2, 16, 0, 0, 0),
        dt.datetime(2026, 2, 22, 0, 0, 0),
        dt.datetime(2026, 2, 22, 0, 0, 1),
    ]
    events = people.dedupe_events(log(spark, [{"created_at": t} for t in times]))
    got = people.flag_qc_window(events, calendar)
    assert [r[0] for r in got.orderBy("created_at").select("is_qc_window").collect()] == [False, True, True, False]


def test_tab_summary_measures(spark):
    df = spark.createDataFrame([("W", "A", 3), ("W", "B", 1), ("W", "C", 0)], "workbook_name string, view_name string, n_unique_views bigint")
    row = utilization.view_usage_summary(df).first()
    assert (row.median_unique_views, row.n_views, row.n_zero, row.n_one) == (1.0, 3, 1, 1)
    assert row.share_le_one == pytest.approx(2 / 3)


def test_rare_downloads_are_lumped_after_counting_rows(spark):
    rows = [
        {"event_type_name": "Download Workbook", "workbook_name": w, "view_name": None, "created_at": at(i)}
        for i, w in enumerate(["A", "A", "A", "B", "B", "C"])
    ]
    got = utilization.workbook_downloads(log(spark, rows))
    assert ordered(got, "workbook_name", "n_distinct_downloads", "n_distinct_users", "label") == [
        ("A", 3, 1, "A (1)"),
        ("Other", 3, 1, "Other (1)"),
    ]


def test_session_starting_on_cover_scores_nothing(spark):
    rows = [publish("Sales", "owner", -10), {"view_name": "Cover", "created_at": at(0)}, {"view_name": "A", "created_at": at(10)}]
    flagged = sessions.flag_sessions(access_of(log(spark, rows)))
    assert utilization.weekly_view_sessions(flagged).count() == 0


def test_threshold_share_and_tab_positions(spark):
    tabs = spark.createDataFrame(
        [("W", "Cover", 1), ("W", "A", 2), ("W", "B", 3), ("W", "C", 4)],
        "workbook_name string, view_name string, tab_order bigint",
    )
    weekly = spark.createDataFrame(
        [(dt.date(2026, 3, 2), "W", "A", 2, 2, "W/A"), (dt.date(2026, 3, 2), "W", "B", 1, 1, "W/B")],
        "week date, workbook_name string, view_name string, distinct_views bigint, distinct_views_period bigint, label string",
    )
    rows = [{"created_at": at(0)}, {"created_at": at(28 * 86400)}]
    rate = utilization.min_view_rate(access_of(log(spark, rows)))
    assert rate.first().min_view_rate == 2
    util = utilization.tab_utilization(weekly, tabs, rate).first()
    assert (util.n_tabs, util.n_above_min_view_rate, util.share_above_min_view_rate) == (4, 1, 0.25)
    pos = utilization.tab_position_usage(weekly, tabs, rate)
    assert ordered(pos, "tab_order", "total", "wkbk_total", "below_min_rate") == [
        (1, None, 3, None),
        (2, 2, 3, False),
        (3, 1, 3, True),
        (4, 0, 3, True),
    ]


def test_session_depth_counts_repeat_visits_and_skips_covers(spark):
    second = T0 + dt.timedelta(hours=2)
    rows = [publish("Sales", "owner", -10)] + [
        {"view_name": v, "created_at": at(s)} for v, s in (("Cover", 0), ("A", 10), ("A", 20), ("B", 30))
    ] + [{"view_name": "A", "created_at": second, "user_login_at": second}]
    row = utilization.session_depth(access_of(log(spark, rows))).first()
    assert (row.n_uniq_sess, row.median_views, row.mean_views) == (2, 2.0, 2.0)


def test_cumulative_shares_and_ranks(spark):
    df = spark.createDataFrame([("A", 5), ("B", 2), ("C", 2), ("D", 1)], "workbook_name string, n bigint")
    got = ranking.pareto(df, ["workbook_name"], "n").orderBy("rank").collect()
    assert [r.workbook_name for r in got] == ["A", "B", "C", "D"]
    assert [round(r.share_cum, 9) for r in got] == [0.5, 0.7, 0.9, 1.0]


def test_top_n_keeps_ties_and_lumps_the_rest(spark):
    df = spark.createDataFrame([("A", 5), ("B", 2), ("C", 2), ("D", 1), (None, 4)], "wb string, views bigint")
    lumped = ranking.lump_top_n(df, "wb", 2, "views")
    sums = {r.wb: r.s for r in lumped.groupBy("wb").agg(F.sum("views").alias("s")).collect()}
    assert sums == {"A": 5, "B": 2, "C": 2, "Other": 1, None: 4}


def test_matrix_margins_agree(spark):
    df = spark.createDataFrame(
        [("W1", " Ann Lee ", False, 3), ("W2", "Bo Ng", True, 1), ("W1", "Bo Ng", True, 1)],
        "workbook_name string, name_full string, is_data_comm boolean, views bigint",
    )
    got = heavy.user_workbook_matrix(df, n=1)
    totals = {r.level: r.t for r in got.groupBy("level").agg(F.sum("views").alias("t")).collect()}
    assert totals == {"cell": 5, "workbook": 5, "person": 5}
    persons = {r.name_full for r in got.where(F.col("level") == "person").collect()}
    assert persons == {"Ann Lee", "Other"}


def test_dwell_times(spark):
    rows = [{"created_at": at(s)} for s in (0, 30, 100)]
    got = sessions.dwell_times(access_of(log(spark, rows)))
    assert [r[0] for r in got.orderBy("created_at").select("dwell_s").collect()] == [30, 70, None]


@pytest.mark.parametrize(
    "name,first,last,org",
    [
        ("Doe, Jan (HQ/A)", "Jan", "Doe", "HQ/A"),
        ("Doe, Jan", "Jan", "Doe", None),
        ("Jan Doe (HQ/A)", "Jan", "Doe", "HQ/A"),
        ("Zoë Doe", "Zoë", "Doe", None),
        ("Doe, Jr., Jan (HQ/A)", "Jan", "Doe Jr.", "HQ/A"),
        ("Doe, Jan (JD) (HQ/A)", "Jan (JD)", "Doe", "JD) (HQ/A"),
        ("guest", "guest", None, None),
        ("Jan  Doe ", "Jan", "Doe", None),
    ],
)
def test_name_parts(spark, name, first, last, org):
    row = people.person_dimension(log(spark, [{"friendly_name": name, "created_at": at(0)}])).first()
    assert (row.name_first, row.name_last, row.org_unit) == (first, last, org)
    expected_full = " ".join(p for p in (first, last) if p) or None
    assert row.name_full == expected_full


def test_roster_domain_removed_once_and_exactly(spark):
    rosters = spark.createDataFrame(
        [("data_comm", "ann@agency.example"), ("siu", "Bo@agency.example "), ("siu", "x@AGENCY.example")],
        "roster string, email string",
    )
    got = [tuple(r) for r in people.stack_rosters(rosters).collect()]
    assert got == [("data_comm", "ann"), ("siu", "Bo "), ("siu", "x@AGENCY.example")]


def test_histogram_fills_empty_bins(spark):
    df = spark.createDataFrame([(1,), (1,), (4,)], "v bigint")
    got = [tuple(r) for r in ranking.histogram(df, "v").orderBy("bin").collect()]
    assert got == [(1.0, 2), (2.0, 0), (3.0, 0), (4.0, 1)]


def test_competition_rank_ties(spark):
    df = spark.createDataFrame([("A", 5), ("B", 5), ("C", 3), ("D", None)], "k string, v bigint")
    got = dict((r.k, r.rank) for r in ranking.competition_rank(df, "v").collect())
    assert got == {"A": 1, "B": 1, "C": 3, "D": 4}


def test_user_directory_folds_only_location_handles(spark):
    locations = spark.createDataFrame([("ANN", "Field"), (None, "DAO")], "user_name string, user_type string")
    divisions = spark.createDataFrame([("ann", "SIU"), ("Bo", "EPI"), (None, "FO")], "user_name string, division string")
    got = sorted(scoping.user_directory(locations, divisions).collect(), key=lambda r: str(r))
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [("ann", "Field", "SIU"), ("Bo", None, "EPI"), (None, "DAO", "FO")], key=str
    )


def test_timeseries_keeps_null_keys_apart(spark):
    df = spark.createDataFrame(
        [(None, dt.date(2026, 1, 1), 1), (None, dt.date(2026, 1, 3), 2), ("x", dt.date(2026, 1, 1), 5)],
        "k string, day date, n bigint",
    )
    got = timeseries.densify_daily(df, ["k"], "day", {"n": 0})
    assert got.where(F.col("k").isNull()).count() == 3
    assert got.where(F.col("k") == "x").count() == 1


def test_dwell_summary_drops_long_gaps_and_matches_linear_percentiles(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = [int(v) for v in rng.integers(0, 1200, 300)] + [900, 901, None]
    df = spark.createDataFrame([("Sales", "Summary", v) for v in values], "workbook_name string, view_name string, dwell_s bigint")
    row = sessions.dwell_summary(df).first()
    kept = np.array([v for v in values if v is not None and v <= 900])
    assert row.n_dwells == len(kept)
    assert row.median_dwell_s == pytest.approx(np.percentile(kept, 50))
    assert row.p75_dwell_s == pytest.approx(np.percentile(kept, 75))


def test_release_window_counts_a_week_each_side(spark):
    day = dt.datetime(2026, 3, 10, 12, 0, 0)
    starts = [(-8, True), (-7, True), (-1, True), (0, True), (0, False), (6, True), (7, True)]
    sess = spark.createDataFrame(
        [("Sales", day + dt.timedelta(days=d), flag) for d, flag in starts],
        "workbook_name string, created_at timestamp, unique_session boolean",
    )
    releases = spark.createDataFrame(
        [(2026, 2, dt.date(2026, 3, 10), None)], "fiscal_year int, quarter int, initial date, clean date"
    )
    got = [tuple(r) for r in utilization.release_window_activity(sess, releases).collect()]
    assert got == [("Sales", 2026, 2, "initial", dt.date(2026, 3, 10), 2, 2, 0)]


def test_attach_adds_one_row_aggregate_to_every_row(spark):
    from usagelens.functions.columns import attach

    df = spark.createDataFrame([(1,), (2,), (6,)], "v bigint")
    got = sorted(tuple(r) for r in attach(df, df.agg(F.max("v").alias("top"), F.median("v").alias("mid"))).collect())
    assert got == [(1, 6, 2.0), (2, 6, 2.0), (6, 6, 2.0)]
    empty = df.where(F.col("v") > 10)
    got = [tuple(r) for r in attach(df, empty.agg(F.max("v").alias("top"))).orderBy("v").collect()]
    assert got == [(1, None), (2, None), (6, None)]


def test_lumping_each_column_ranks_it_over_all_rows(spark):
    # Made-up cells: person "p" has few views in each workbook but the most in total.
    # Each column is ranked by its own totals over all rows, ties at the cut kept.
    cells = [("w1", "p", 3), ("w2", "p", 3), ("w3", "p", 3), ("w1", "q", 5), ("w9", "r", 8), (None, "q", 1), ("w2", None, 4)]
    df = spark.createDataFrame(cells, "wb string, person string, views bigint")
    got = sorted(
        (tuple(r) for r in ranking.lump_top_n_each(df, ["wb", "person"], 1, "views").collect()), key=str
    )
    # Workbook totals: w1 8, w2 7, w9 8, w3 3 -> ties at the top keep w1 and w9.
    # Person totals: p 9, r 8, q 6 -> only p is kept.
    want = sorted(
        [("w1", "p", 3), ("Other", "p", 3), ("Other", "p", 3), ("w1", "Other", 5), ("w9", "Other", 8), (None, "Other", 1), ("Other", None, 4)],
        key=str,
    )
    assert got == want


def test_rows_of_unknown_owner_stay_on_request(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, is_workbook_owner boolean")
    assert [r.id for r in scoping.exclude_owner(df).collect()] == [2]
    assert [r.id for r in scoping.exclude_owner(df, keep_unknown=True).collect()] == [2, 3]


def test_events_are_numbered_in_time_order(spark, tiny_dir):
    from usagelens.plans import daily as daily_plans

    rows = daily_plans.order_report(spark, tiny_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.created_at is None, r.created_at or at(0), r.hist_event_id) for r in rows]
    assert keys == sorted(keys)


def test_usage_report_stores_its_nineteen_tables(spark, tiny_dir, tmp_path):
    from usagelens.plans import usage

    tables = {r[0] for r in usage.usage_report(spark, tiny_dir, str(tmp_path)).collect()}
    assert len(tables) == 19 and not tables & {"workbook_dwell_summary", "release_window_activity"}
