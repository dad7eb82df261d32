"""Heavy-usage rankings over genuine views: by workbook, tab and person, and
the person-by-workbook matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.ranking import lump_top_n_each, pareto


def pareto_workbooks(genuine: DataFrame) -> DataFrame:
    """Workbooks by distinct genuine views, with share and cumulative share."""
    views = genuine.select("hist_event_id", "name_full", "workbook_name", "created_at").distinct()
    counts = views.groupBy("workbook_name").agg(F.count(F.lit(1)).alias("n"))
    return pareto(counts, ["workbook_name"], "n")


def pareto_views(genuine: DataFrame) -> DataFrame:
    """Tabs by distinct genuine views, shares of the grand total."""
    views = genuine.select("hist_event_id", "name_full", "workbook_name", "view_name", "created_at").distinct()
    counts = views.groupBy("workbook_name", "view_name").agg(F.count(F.lit(1)).alias("n"))
    return pareto(counts, ["workbook_name", "view_name"], "n")


def pareto_users(genuine: DataFrame) -> DataFrame:
    """People (and data-team membership) by distinct genuine views."""
    views = genuine.select("hist_event_id", "name_full", "workbook_name", "created_at", "is_data_comm").distinct()
    counts = views.groupBy("name_full", "is_data_comm").agg(F.count(F.lit(1)).alias("views"))
    return pareto(counts, ["name_full", "is_data_comm"], "views")


def top_viewers(ranked_users: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` ranks of ``pareto_users``; a top-n report by design."""
    return ranked_users.where(F.col("rank") <= n)


def user_workbook_views(genuine: DataFrame) -> DataFrame:
    """Distinct genuine views per workbook, person and data-team membership."""
    views = genuine.select("hist_event_id", "name_full", "workbook_name", "created_at", "is_data_comm").distinct()
    return views.groupBy("workbook_name", "name_full", "is_data_comm").agg(F.count(F.lit(1)).alias("views"))


def user_workbook_matrix(per_user_workbook: DataFrame, n: int = 25) -> DataFrame:
    """Person-by-workbook matrix of views, the top ``n`` of each kept (ties included),
    the rest lumped as "Other", with both margins as extra levels."""
    cells = per_user_workbook.select("workbook_name", F.trim(F.col("name_full")).alias("name_full"), "views")
    cells = lump_top_n_each(cells, ["workbook_name", "name_full"], n, "views")
    grouped = cells.groupingSets(
        [["workbook_name", "name_full"], ["workbook_name"], ["name_full"]], "workbook_name", "name_full"
    ).agg(F.sum("views").cast("long").alias("views"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "workbook").otherwise("person")
    return grouped.select(level.alias("level"), "workbook_name", "name_full", "views")
