"""Events, people and the flags that separate genuine use from noise.

These serve the heavy-usage report: one row per event, a person dimension
parsed from display names, roster and key-workbook membership, opens that a
publish triggers, and opens made while the data team checks a release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_CONFIG, EVENT_COLUMNS, UsageConfig
from usagelens.functions.columns import organisation


def dedupe_events(log: DataFrame) -> DataFrame:
    """One row per event: the per-group columns dropped and repeated rows collapsed."""
    return log.select(*EVENT_COLUMNS).distinct()


def parse_names(names: DataFrame, column: str = "friendly_name") -> DataFrame:
    """Add first name, last name, full name and unit of each display name.

    With two or more commas only the first comma is deleted. With a comma the
    first name follows ", " up to the last "(" and the last name precedes the
    last comma; without one the first name is the leading run of letters,
    digits or "_" and the last name follows the first space, up to the last
    "(". Both are trimmed and empty parts are NULL.

    Each step is its own projection over named columns, so the cleaned name
    is computed once per row and referenced, not copied into every branch:
    the plan stays small to optimise and compile.
    """
    raw = F.col(column)
    n_commas = F.length(raw) - F.length(F.regexp_replace(raw, ",", ""))
    step = names.withColumns(
        {
            "_s": F.when(n_commas >= 2, F.regexp_replace(raw, r"^([^,]*),", "$1")).otherwise(raw),
            "org_unit": organisation(raw),
        }
    )
    s = F.col("_s")
    up_to_last_paren = r"\([^(]*$"
    first_comma = F.regexp_replace(
        F.when(s.contains(", "), F.regexp_extract(s, r"^.*?, (.*)$", 1)), up_to_last_paren, ""
    )
    last_comma = F.regexp_extract(s, r"^(.*),", 1)
    first_plain = F.regexp_extract(s, r"^[\p{L}\p{Nd}_]+", 0)
    last_plain = F.regexp_replace(
        F.when(s.contains(" "), F.regexp_extract(s, r"^.*? (.*)$", 1)), up_to_last_paren, ""
    )
    step = step.withColumns(
        {
            "_first": F.trim(F.when(s.contains(","), first_comma).otherwise(first_plain)),
            "_last": F.trim(F.when(s.contains(","), last_comma).otherwise(last_plain)),
        }
    )
    step = step.withColumns(
        {
            "name_first": F.when(F.col("_first") != "", F.col("_first")),
            "name_last": F.when(F.col("_last") != "", F.col("_last")),
        }
    )
    first, last = F.col("name_first"), F.col("name_last")
    step = step.withColumn("name_full", F.when(first.isNotNull() | last.isNotNull(), F.concat_ws(" ", first, last)))
    return step.drop("_s", "_first", "_last")


def person_dimension(log: DataFrame) -> DataFrame:
    """One row per distinct display name with its parsed parts.

    Built over distinct names only, so the parsing runs once per person, not
    once per event; events join back to it by name.
    """
    names = log.select("friendly_name").where(F.col("friendly_name").isNotNull()).distinct()
    return parse_names(names).select("friendly_name", "name_first", "name_last", "name_full", "org_unit")


def with_name_full(events: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """Add ``name_full`` by joining the person dimension on the display name.

    ``people`` defaults to the dimension of ``events`` itself; pass one built
    from a narrow scan of the log to avoid recomputing ``events``.
    """
    people = person_dimension(events) if people is None else people
    dim = people.select(F.col("friendly_name").alias("_fn"), "name_full")
    return events.join(dim, events["friendly_name"] == dim["_fn"], "left").drop("_fn")


def stack_rosters(rosters: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Roster members as user handles: the first occurrence of the domain removed."""
    pattern = r"(?s)^(.*?)\Q" + config.roster_domain + r"\E"
    return rosters.select(
        F.col("roster").alias("type"), F.regexp_replace(F.col("email"), pattern, "$1").alias("user_name")
    )


def flag_membership(events: DataFrame, rosters: DataFrame, focal: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``is_data_comm``, ``is_siu`` and ``is_key_wkbk``; never NULL, never adds rows."""
    members = (
        stack_rosters(rosters, config)
        .where(F.col("user_name").isNotNull())
        .groupBy(F.col("user_name").alias("_member"))
        .agg(
            F.max(F.col("type") == "data_comm").alias("_dc"),
            F.max(F.col("type") == "siu").alias("_siu"),
        )
    )
    key = focal.where(F.col("workbook_name").isNotNull()).select(F.col("workbook_name").alias("_key")).distinct()
    joined = events.join(members, events["user_name"] == members["_member"], "left").join(
        key, events["workbook_name"] == key["_key"], "left"
    )
    return joined.select(
        *events.columns,
        F.coalesce(F.col("_dc"), F.lit(False)).alias("is_data_comm"),
        F.coalesce(F.col("_siu"), F.lit(False)).alias("is_siu"),
        F.col("_key").isNotNull().alias("is_key_wkbk"),
    )


PUBLISH_BUCKET_S = 60


def publish_windows(log: DataFrame, people: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish times per (workbook, person, minute bucket) whose window reaches that bucket.

    Each "Publish Workbook" at p opens the window [p - before, p + after];
    it is listed under every minute bucket the window touches, so a row is
    tested only against the few publishes of its own workbook, person and
    minute. One row per key, so joining it never adds rows.
    """
    width = PUBLISH_BUCKET_S
    pubs = log.where(
        (F.col("event_type_name") == "Publish Workbook")
        & F.col("created_at").isNotNull()
        & F.col("workbook_name").isNotNull()
    ).select("workbook_name", "friendly_name", F.unix_seconds("created_at").alias("_p_t"))
    # Publishes without a parsed name stay in: a NULL name never equals an
    # event's name in the join, and filtering here would let the optimizer
    # copy the whole name parser onto the log scan as an inferred filter.
    named = with_name_full(pubs, people)
    spread = named.select(
        F.col("workbook_name").alias("_p_wb"),
        F.col("name_full").alias("_p_name"),
        "_p_t",
        F.explode(
            F.sequence(
                F.floor((F.col("_p_t") - config.publish_before_s) / width),
                F.floor((F.col("_p_t") + config.publish_after_s) / width),
            )
        ).alias("_p_bucket"),
    )
    return spread.groupBy("_p_wb", "_p_name", "_p_bucket").agg(F.collect_set("_p_t").alias("_p_times"))


def flag_publish_views(
    events: DataFrame, config: UsageConfig = DEFAULT_CONFIG, windows: DataFrame | None = None
) -> DataFrame:
    """Add ``is_publish_view``: opened by the publisher around a workbook publish.

    True if a "Publish Workbook" event of the same workbook and person
    (``name_full``) lies at p with p - before <= t <= p + after; NULLs never
    match. ``events`` must carry ``name_full``; ``windows`` (from
    ``publish_windows``) defaults to the publishes among ``events``. The
    range test runs on the short list of publish times joined by workbook,
    person and minute.
    """
    if windows is None:
        people = events.select("friendly_name", "name_full").where(F.col("friendly_name").isNotNull()).distinct()
        windows = publish_windows(events, people, config)
    t = F.unix_seconds(F.col("created_at"))
    bucket = F.floor(t / PUBLISH_BUCKET_S)
    # The name is compared null-safely with an explicit non-NULL test on the
    # event side: same result as plain equality (NULLs never match), but the
    # optimizer infers no NOT NULL filter on the parsed name, which it would
    # otherwise push down as a copy of the whole parser.
    joined = events.join(
        windows,
        (events["workbook_name"] == windows["_p_wb"])
        & events["name_full"].isNotNull()
        & events["name_full"].eqNullSafe(windows["_p_name"])
        & (bucket == windows["_p_bucket"]),
        "left",
    )
    hit = F.exists(
        F.col("_p_times"),
        lambda p: (t >= p - config.publish_before_s) & (t <= p + config.publish_after_s),
    )
    return joined.select(*events.columns, F.coalesce(hit, F.lit(False)).alias("is_publish_view"))


def qc_days(calendar: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per calendar day touched by a checking window: whether the whole day is in a window,
    or only its first instant (windows end at midnight, inclusive)."""
    days = calendar.select(
        F.explode(
            F.sequence(
                F.date_add("msd_release", config.qc_start_days), F.date_add("msd_release", config.qc_end_days)
            )
        ).alias("_day"),
        F.date_add("msd_release", config.qc_end_days).alias("_end_day"),
    )
    return days.groupBy("_day").agg(
        F.max(F.col("_day") < F.col("_end_day")).alias("_whole_day"),
        F.max(F.col("_day") == F.col("_end_day")).alias("_first_instant"),
    )


def flag_qc_window(events: DataFrame, calendar: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``is_qc_window``: the event falls in a window from release + 1 day to
    release + 7 days, both at midnight UTC, inclusive.

    Windows are turned into one row per day, so the range test becomes an
    equi-join on the event's day with no fan-out.
    """
    days = qc_days(calendar, config)
    joined = events.join(days, F.to_date(events["created_at"]) == days["_day"], "left")
    midnight = F.col("created_at") == F.to_timestamp(F.col("_day"))
    flag = F.coalesce(F.col("_whole_day") | (F.col("_first_instant") & midnight), F.lit(False))
    return joined.select(*events.columns, flag.alias("is_qc_window"))


def genuine_views(
    log: DataFrame,
    rosters: DataFrame,
    focal: DataFrame,
    calendar: DataFrame,
    config: UsageConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Tab opens that reflect real use.

    Key workbooks only; no publish-triggered opens; no covers (a NULL tab is
    not a cover); no opens by the data team during a checking window. Owners
    stay and repeat opens are not debounced.

    The log is read three times, each scan narrow and filtered: display names
    for the person dimension, publishes for their windows, and the opens
    themselves. Only the opens are de-duplicated and shuffled at full width;
    the other inputs are small and join without fan-out.
    """
    people = person_dimension(log)
    windows = publish_windows(log, people, config)
    opens = dedupe_events(log.where(F.col("event_type_name") == "Access View"))
    flagged = flag_publish_views(with_name_full(opens, people), config, windows)
    flagged = flag_membership(flagged, rosters, focal, config)
    flagged = flag_qc_window(flagged, calendar, config)
    keep = (
        F.col("is_key_wkbk")
        & ~F.col("is_publish_view")
        & ~F.coalesce(F.col("view_name").rlike(config.cover_pattern), F.lit(False))
        & ~(F.col("is_data_comm") & F.col("is_qc_window"))
    )
    return flagged.where(keep).select(*EVENT_COLUMNS, "name_full", "is_data_comm")


def user_dimension(log: DataFrame, locations: DataFrame, divisions: DataFrame) -> DataFrame:
    """One row per lower-cased handle of the log or a lookup, with its user type and division.

    A handle listed with several types or divisions gets NULL for it and is
    marked, so a join to this table never multiplies rows.
    """
    handle = F.lower("user_name").alias("user_name")
    entries = (
        log.select(handle, F.lit(True).alias("in_log"))
        .unionByName(locations.select(handle, "user_type"), allowMissingColumns=True)
        .unionByName(divisions.select(handle, "division"), allowMissingColumns=True)
    )
    people = entries.where("user_name is not null").groupBy("user_name").agg(
        F.min("user_type").alias("_type"),
        F.min("division").alias("_division"),
        F.coalesce(F.min("user_type") < F.max("user_type"), F.lit(False)).alias("_types"),
        F.coalesce(F.min("division") < F.max("division"), F.lit(False)).alias("_divisions"),
        F.coalesce(F.max("in_log"), F.lit(False)).alias("in_log"),
    )
    return people.select(
        "user_name",
        F.when(~F.col("_types"), F.col("_type")).alias("user_type"),
        F.when(~F.col("_divisions"), F.col("_division")).alias("user_hq_div"),
        (F.col("_types") | F.col("_divisions")).alias("has_conflict"),
        "in_log",
    )
