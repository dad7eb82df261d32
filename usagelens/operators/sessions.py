"""Access rows, visit and session flags, audiences and dwell times.

A visit or session starts at a group's earliest time or after a gap of more
than 15 minutes since the group's previous row. The flags are computed with
ordered windows, split by time bucket so that one hot user or workbook never
lands in a single task (see ``gap_starts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_CONFIG, UsageConfig
from usagelens.functions.columns import organisation

ACCESS_COLUMNS = (
    "project_name",
    "workbook_name",
    "user_name",
    "friendly_name",
    "user_type",
    "user_hq_div",
    "view_name",
    "created_at",
    "user_login_at",
    "is_workbook_owner",
)


def access_events(scoped: DataFrame) -> DataFrame:
    """Distinct tab opens ("Access View") of the scoped log.

    The event id is not in the key, so per-group repeats, exact copies and
    two opens of one tab in one second collapse; NULLs are equal values.
    """
    return (
        scoped.where((F.col("event_type_name") == "Access View") & F.col("created_at").isNotNull())
        .select(*ACCESS_COLUMNS)
        .distinct()
    )


def gap_starts(
    df: DataFrame,
    keys: Sequence[str],
    flag: str,
    gap_s: int = DEFAULT_CONFIG.session_gap_s,
    tie_order: Sequence[str] = (),
    ts: str = "created_at",
    bucket_s: int = DEFAULT_CONFIG.session_bucket_s,
) -> DataFrame:
    """Add ``flag``: the row starts a new run within its group.

    True if the row's time equals the group's earliest time, or is strictly
    more than ``gap_s`` seconds after the previous row of the group (rows
    ordered by time, then ``tie_order``). NULL keys form their own groups.

    A group's rows are spread over (group, time bucket) partitions, so a hot
    group is split across tasks. Within a bucket ``lag`` gives the previous
    row; the first row of a bucket takes the last time of the group's previous
    non-empty bucket from a small per-bucket summary joined back on the same
    keys. Rows tied in time share a bucket, so ties behave as in one window.
    The summary is each bucket's first row, taken from the sorted rows: most
    buckets hold few rows, so counting them up in memory would hold nearly all.
    """
    cols = df.columns
    t = F.col(ts)
    # Filtered before the join, and with the keys in the group only: both sides of the join then hold the same columns and share one shuffle.
    rows = df.select(
        F.struct(*keys).alias("_g"),
        F.floor(F.unix_seconds(t) / F.lit(bucket_s)).alias("_b"),
        *[c for c in cols if c not in keys],
    ).where(F.col("_b").isNotNull())
    in_bucket = Window.partitionBy("_g", "_b").orderBy(t, *[F.col(c).asc_nulls_last() for c in tie_order])
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("_prev", F.lag(t).over(in_bucket))
    first_rows = rows.withColumn("_bmax", F.last(t).over(whole_bucket)).where(F.col("_prev").isNull())
    summary = first_rows.select("_g", "_b", t.alias("_bmin"), "_bmax")
    by_group = Window.partitionBy("_g").orderBy("_b")
    summary = summary.select(
        "_g",
        "_b",
        F.lag("_bmax").over(by_group).alias("_prev_bucket"),
        F.min("_bmin").over(Window.partitionBy("_g")).alias("_gmin"),
    )
    joined = rows.join(summary, on=["_g", "_b"], how="inner")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    is_start = (t == F.col("_gmin")) | F.coalesce(
        (F.unix_seconds(t) - F.unix_seconds(prev)) > F.lit(gap_s), F.lit(False)
    )
    return joined.select(*[F.col("_g")[c].alias(c) if c in keys else c for c in cols], is_start.alias(flag))


def flag_unique_views(access: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``unique_view``: a fresh visit to a tab by a user in a workbook."""
    return gap_starts(
        access,
        ["user_name", "workbook_name", "view_name"],
        "unique_view",
        gap_s=config.session_gap_s,
        tie_order=[c for c in access.columns if c not in ("user_name", "workbook_name", "view_name", "created_at")],
        bucket_s=config.session_bucket_s,
    )


def flag_sessions(access: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``unique_session``: a new session of a user in a workbook and login.

    A new login starts a new group; all NULL logins form one group.
    """
    rest = [c for c in access.columns if c not in ("user_name", "workbook_name", "user_login_at", "created_at", "view_name")]
    return gap_starts(
        access,
        ["user_name", "workbook_name", "user_login_at"],
        "unique_session",
        gap_s=config.session_gap_s,
        tie_order=["view_name", *rest],
        bucket_s=config.session_bucket_s,
    )


def user_access_events(log_with_owner: DataFrame) -> DataFrame:
    """Distinct tab opens of the whole log, keyed as the earlier session rule reads them."""
    return (
        log_with_owner.where((F.col("event_type_name") == "Access View") & F.col("created_at").isNotNull())
        .select(
            "project_name",
            "workbook_name",
            "user_name",
            "friendly_name",
            "view_name",
            "created_at",
            "is_workbook_owner",
        )
        .distinct()
    )


def flag_user_sessions(user_access: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``new_session``: a session of a user across all workbooks.

    The earlier session rule, ordered by time (then workbook and tab).
    """
    return gap_starts(
        user_access,
        ["user_name"],
        "new_session",
        gap_s=config.session_gap_s,
        tie_order=["workbook_name", "view_name", "project_name", "friendly_name", "is_workbook_owner"],
        bucket_s=config.session_bucket_s,
    )


def classify_audience(access: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fill a missing user type from the display name's unit and derive the audience.

    ``user_type``: the directory value; else the HQ type if the unit starts
    with the HQ prefix; else Other HQ for other headquarters units; else
    Field. ``user_type_disp``: the focus division, then the rest of the HQ
    type, then the user type; values outside the audience levels are NULL.
    """
    org = organisation("friendly_name")
    inferred = (
        F.when(F.coalesce(org.rlike(config.hq_unit_pattern), F.lit(False)), F.lit(config.hq_type))
        .when(F.coalesce(org.rlike(config.other_hq_unit_pattern), F.lit(False)), F.lit("Other HQ"))
        .otherwise(F.lit("Field"))
    )
    user_type = F.coalesce(F.col("user_type"), inferred)
    disp = (
        F.when(F.coalesce(F.col("user_hq_div") == config.focus_division, F.lit(False)), F.lit(config.focus_division))
        .when(F.coalesce(F.col("user_type") == config.hq_type, F.lit(False)), F.lit(config.hq_rest_label))
        .otherwise(F.col("user_type"))
    )
    ordered = [
        "project_name",
        "workbook_name",
        "user_name",
        "friendly_name",
        "view_name",
        "created_at",
        "user_login_at",
        "is_workbook_owner",
    ]
    extra = [c for c in access.columns if c not in ordered and c not in ("user_type", "user_hq_div")]
    typed = access.withColumn("user_type", user_type)
    return typed.select(
        *ordered,
        "user_type",
        "user_hq_div",
        F.when(disp.isin(list(config.audience_levels)), disp).alias("user_type_disp"),
        *extra,
    )


def dwell_times(access: DataFrame) -> DataFrame:
    """Seconds from each tab open to the same user's next open in that workbook that day.

    NULL on a group's last row and not capped; the day bounds each window
    partition, so a hot user or workbook is split by day.
    """
    day = F.to_date("created_at")
    w = Window.partitionBy("user_name", "workbook_name", day).orderBy(
        "created_at", F.col("view_name").asc_nulls_last()
    )
    nxt = F.lead("created_at").over(w)
    return access.select(
        "user_name",
        "workbook_name",
        "view_name",
        "created_at",
        (F.unix_seconds(nxt) - F.unix_seconds(F.col("created_at"))).alias("dwell_s"),
    )


def session_sizes(access: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tabs seen per login session: distinct (tab, time) per (workbook, user, login).

    Owners and covers excluded; the 15-minute rule does not apply and repeat
    visits count. Partial aggregation keeps hot groups cheap.
    """
    from usagelens.operators.scoping import not_cover

    base = access.where(F.coalesce(~F.col("is_workbook_owner"), F.lit(False)) & not_cover(config))
    return (
        base.select("workbook_name", "user_name", "user_login_at", "view_name", "created_at")
        .distinct()
        .groupBy("workbook_name", "user_name", "user_login_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )



def dwell_summary(dwells: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median and upper quartile of seconds spent per tab, from ``dwell_times``.

    A gap longer than the session gap ends the visit, so it is not time on
    the tab; such gaps and a day's last open (no next open) are left out.
    Percentiles interpolate linearly between ranks. Dwell seconds are first
    counted per (tab, seconds): a tab's aggregate then holds at most one
    entry per distinct second up to the gap, however many opens it has.
    """
    kept = dwells.where(F.col("dwell_s").isNotNull() & (F.col("dwell_s") <= config.session_gap_s))
    counted = kept.groupBy("workbook_name", "view_name", "dwell_s").agg(F.count(F.lit(1)).alias("_n"))
    q = F.percentile(F.col("dwell_s"), [0.5, 0.75], F.col("_n"))
    out = counted.groupBy("workbook_name", "view_name").agg(
        F.sum("_n").cast("long").alias("n_dwells"), q.alias("_q")
    )
    return out.select(
        "workbook_name",
        "view_name",
        "n_dwells",
        F.col("_q")[0].cast("double").alias("median_dwell_s"),
        F.col("_q")[1].cast("double").alias("p75_dwell_s"),
    )
