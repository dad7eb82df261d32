"""Owners, focal workbooks, production scope and user enrichment.

These build the scoped log that the usage report works on. Owners are
inferred from the whole log before any filter; the filters and the lookups
then commute, so the filters run first to shrink what the joins move.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_CONFIG, UsageConfig
from usagelens.functions.columns import in_list, join_lookup


def workbook_owners(log: DataFrame) -> DataFrame:
    """Per workbook, the distinct user(s) of its latest Publish or Update action.

    Ties at the latest time are all owners, a NULL user included; a NULL
    workbook name is one workbook. Only publish and update rows reach the
    window, so even the busiest workbook gives it few rows.
    """
    edits = (
        log.where(F.col("action_type").isin("Publish", "Update") & F.col("created_at").isNotNull())
        .select("workbook_name", "user_name", "created_at")
        .distinct()
    )
    latest = Window.partitionBy("workbook_name").orderBy(F.col("created_at").desc())
    return (
        edits.withColumn("_rank", F.rank().over(latest))
        .where(F.col("_rank") == 1)
        .select("workbook_name", "user_name")
        .distinct()
    )


def owner_sets(owners: DataFrame) -> DataFrame:
    """One row per owned workbook with the set of its (non-NULL) owners."""
    return (
        owners.where(F.col("workbook_name").isNotNull())
        .groupBy("workbook_name")
        .agg(F.collect_set("user_name").alias("_owners"))
    )


def flag_owner(log: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``is_workbook_owner``: the row's user is an owner of its workbook.

    NULL when the workbook has no owner or the user or workbook is NULL. The
    owner side is one row per workbook, so tied owners never add rows. A busy
    workbook's rows are spread over tasks by user and time.
    """
    joined = join_lookup(log, owner_sets(owners), "workbook_name", ["user_name", "created_at"])
    flag = (
        F.when(F.col("user_name").isNull() | F.col("_owners").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.array_contains(F.col("_owners"), F.col("user_name")))
    )
    return joined.withColumn("is_workbook_owner", flag).select(*log.columns, "is_workbook_owner")


def keep_focal(log: DataFrame, focal: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Rows of key workbooks: an exact name in the focal list or in ``extra``.

    A left semi join, so a name listed twice never repeats rows.
    """
    spark = log.sparkSession
    names = focal.select("workbook_name").where(F.col("workbook_name").isNotNull())
    extra = [e for e in extra if e is not None]
    if extra:
        names = names.unionByName(
            spark.createDataFrame([(e,) for e in extra], "workbook_name string")
        )
    return log.join(names.distinct(), on="workbook_name", how="left_semi").select(*log.columns)


def drop_nonproduction(log: DataFrame, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Remove rows of non-production folders and of draft/QC/dummy/test workbooks.

    A NULL project stays; a NULL workbook name goes.
    """
    keep = ~in_list("project_name", config.nonproduction_projects) & ~F.coalesce(
        F.lower(F.col("workbook_name")).rlike(config.draft_pattern), F.lit(True)
    )
    return log.where(keep)


def user_directory(locations: DataFrame, divisions: DataFrame) -> DataFrame:
    """Full outer join of the user-type and division lookups on the user handle.

    Only the locations handle is lower-cased, so capitalised division handles
    stay apart; NULL handles match each other and repeated handles multiply.
    """
    loc = locations.select(
        F.lower(F.col("user_name")).alias("_loc_user"), F.col("user_type")
    )
    div = divisions.select(F.col("user_name").alias("_div_user"), F.col("division").alias("user_hq_div"))
    joined = loc.join(div, loc["_loc_user"].eqNullSafe(div["_div_user"]), "full")
    return joined.select(
        F.coalesce(F.col("_loc_user"), F.col("_div_user")).alias("user_name"),
        "user_type",
        "user_hq_div",
    )


def enrich_users(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join that adds ``user_type`` and ``user_hq_div`` by exact handle.

    NULL matches NULL. A handle listed k times yields k rows; the directory
    is small next to the log, so Spark broadcasts it when its size allows.
    """
    d = directory.select(
        F.col("user_name").alias("_dir_user"), "user_type", "user_hq_div"
    )
    joined = log.join(d, log["user_name"].eqNullSafe(d["_dir_user"]), "left")
    return joined.select(*log.columns, "user_type", "user_hq_div")


def directory_duplicates(locations: DataFrame, divisions: DataFrame) -> DataFrame:
    """Directory rows whose handle occurs more than once in its own lookup."""

    def dupes(df: DataFrame, source: str, handle, value: str) -> DataFrame:
        counted = df.select(handle.alias("user_name"), F.col(value).alias("value"))
        n_rows = F.count(F.lit(1)).over(Window.partitionBy("user_name"))
        return (
            counted.select(F.lit(source).alias("source"), "user_name", "value", n_rows.alias("n_rows"))
            .where(F.col("n_rows") > 1)
        )

    return dupes(locations, "user_locations", F.lower(F.col("user_name")), "user_type").unionByName(
        dupes(divisions, "user_divisions", F.col("user_name"), "division")
    )


def flag_cover_pages(df: DataFrame, remove: bool = False, config: UsageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``is_cover``: the tab name matches the cover pattern (NULL for no tab).

    With ``remove`` the cover rows and the rows without a tab are dropped.
    """
    out = df.withColumn("is_cover", F.col("view_name").rlike(config.cover_pattern))
    if remove:
        out = out.where(~F.col("is_cover")).drop("is_cover")
    return out


def not_cover(config: UsageConfig = DEFAULT_CONFIG):
    """Predicate: the row has a tab and it is not a cover (NULL tabs drop)."""
    return F.coalesce(~F.col("view_name").rlike(config.cover_pattern), F.lit(False))


def exclude_owner(df: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Keep rows whose user does not own the workbook.

    Where that is unknown (no publish in the log, or no user) the flag is NULL;
    such rows stay with ``keep_unknown`` and go without it.
    """
    return df.where(F.coalesce(~F.col("is_workbook_owner"), F.lit(keep_unknown)))


def scoped_log(
    log: DataFrame,
    focal: DataFrame,
    locations: DataFrame,
    divisions: DataFrame,
    extra_focal: Iterable[str] = (),
    config: UsageConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The log the usage report works on.

    Owner-flagged with owners taken from the whole log, limited to key
    production workbooks, with user type and division.
    """
    owners = workbook_owners(log)
    narrowed = drop_nonproduction(keep_focal(log, focal, extra_focal), config)
    flagged = flag_owner(narrowed, owners)
    return enrich_users(flagged, user_directory(locations, divisions))
