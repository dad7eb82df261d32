"""For those who run the server: how many people it carries at once, and who has access through which group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_CONFIG

HOUR_S = 3600


def peak_load(log: DataFrame, idle_s: int = DEFAULT_CONFIG.session_gap_s) -> DataFrame:
    """Per UTC hour, the most people present at one moment, and all that were present.

    A person is present from each tab open until ``idle_s`` seconds later. That
    stretch is cut at full hours, so each hour is counted on its own, and one
    at the person's next open, so nobody counts twice. Arrivals and departures
    are summed per instant before they are put in order: who leaves at the
    instant another one comes has left.
    """
    opens = log.where("event_type_name = 'Access View' and created_at is not null and user_name is not null")
    opens = opens.select("user_name", F.unix_micros("created_at").alias("at")).distinct()
    hour_us, idle_us = HOUR_S * 1_000_000, idle_s * 1_000_000
    hours = F.sequence(F.floor(F.col("at") / hour_us), F.floor((F.col("at") + idle_us - 1) / hour_us))
    stays = opens.select("user_name", "at", F.explode(hours).alias("hour"))
    start, end = F.greatest("at", F.col("hour") * hour_us), F.least(F.col("at") + idle_us, (F.col("hour") + 1) * hour_us)
    stays = stays.select("user_name", "hour", "at", start.alias("start"), end.alias("end"))
    following = F.lead("start").over(Window.partitionBy("user_name", "hour").orderBy("at"))
    stays = stays.withColumn("end", F.least("end", following))

    comes, goes = (F.struct(F.col(time).alias("at"), F.lit(n).alias("n")) for time, n in (("start", 1), ("end", -1)))
    moves = stays.select("hour", F.inline(F.array(comes, goes))).groupBy("hour", "at").agg(F.sum("n").alias("n"))
    present = F.sum("n").over(Window.partitionBy("hour").orderBy("at"))
    peaks = moves.select("hour", present.alias("present")).groupBy("hour").agg(F.max("present").alias("peak_users"))
    users = stays.select("hour", "user_name").distinct().groupBy("hour").agg(F.count("*").alias("n_users"))

    span = users.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("hour"))
    out = every.join(peaks, "hour", "left").join(users, "hour", "left").fillna(0)
    return out.select(F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour"), "peak_users", "n_users")


def group_access_review(log: DataFrame) -> DataFrame:
    """Per workbook and user group, its users and those who would lose a permission without the group.

    Every open lists what its user was allowed, and through which group or
    direct grant. A permission is lost if no other source gives it to the user
    on that workbook.
    """
    grants = log.where(
        "event_type_name = 'Access View' and workbook_name is not null and user_name is not null "
        "and user_or_group_name is not null and grant_allowed_by in ('Allow by Group', 'Allow to User')"
    )
    source = F.struct("grant_allowed_by", "user_or_group_name").alias("source")
    grants = grants.select("workbook_name", "user_name", source, "permissions_granted").distinct()
    by_group = F.col("source.grant_allowed_by") == "Allow by Group"
    group = F.col("source.user_or_group_name").alias("group_name")

    given = grants.select("workbook_name", "user_name", "source", F.explode(F.split("permissions_granted", ",")).alias("permission"))
    given = given.withColumn("permission", F.trim("permission")).where("permission <> ''")
    sources = given.groupBy("workbook_name", "user_name", "permission").agg(F.min("source").alias("source"), F.max("source").alias("other"))
    losing = sources.where((F.col("source") == F.col("other")) & by_group).select("workbook_name", group, "user_name").distinct()
    users = grants.where(by_group).select("workbook_name", group, "user_name").distinct()
    both = users.withColumn("loses", F.lit(0)).unionByName(losing.withColumn("loses", F.lit(1)))
    return both.groupBy("workbook_name", "group_name").agg(
        F.count_if(F.col("loses") == 0).alias("n_users"), F.count_if(F.col("loses") == 1).alias("n_losing")
    )
