"""DuckDB SQL stating what the daily-activity and log-profile queries return."""

from __future__ import annotations

ACCESS_DAYS_CTE = """
ad AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day FROM usage_log
  WHERE event_type_name = 'Access View' AND created_at IS NOT NULL),
wd AS (
  SELECT workbook_name, day, count(DISTINCT coalesce(user_name, chr(0))) AS distinct_daily_users
  FROM ad GROUP BY ALL)"""

EVENT_TYPE_COUNTS_SQL = "SELECT action_type, event_type_name, count(*) AS n FROM usage_log GROUP BY ALL"

DAILY_WORKBOOK_USERS_SQL = f"WITH {ACCESS_DAYS_CTE} SELECT * FROM wd"

WORKBOOK_TOTAL_VIEWS_SQL = f"""
WITH {ACCESS_DAYS_CTE},
t AS (SELECT workbook_name, sum(distinct_daily_users)::BIGINT AS total_views FROM wd GROUP BY 1)
SELECT workbook_name, total_views, rank() OVER (ORDER BY total_views DESC)::BIGINT AS rank FROM t"""

TOP_WORKBOOKS_DAILY_SQL = f"""
WITH {ACCESS_DAYS_CTE},
t AS (SELECT workbook_name, rank() OVER (ORDER BY sum(distinct_daily_users) DESC) AS r FROM wd GROUP BY 1)
SELECT wd.* FROM wd JOIN t ON wd.workbook_name IS NOT DISTINCT FROM t.workbook_name WHERE t.r <= 20"""

DAILY_VIEW_USERS_SQL = f"""
WITH {ACCESS_DAYS_CTE}
SELECT workbook_name, view_name, day, count(DISTINCT coalesce(user_name, chr(0))) AS distinct_daily_users,
       (SELECT count(DISTINCT coalesce(a2.user_name, chr(0))) FROM ad a2
        WHERE a2.workbook_name IS NOT DISTINCT FROM ad.workbook_name
          AND a2.view_name IS NOT DISTINCT FROM ad.view_name) AS distinct_total_users
FROM ad GROUP BY ALL"""

WORKBOOK_DAILY_TREND_SQL = f"""
WITH {ACCESS_DAYS_CTE},
spans AS (SELECT workbook_name, min(day) AS lo, max(day) AS hi FROM wd GROUP BY 1),
grid AS (SELECT workbook_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
filled AS (
  SELECT g.workbook_name, g.day, coalesce(wd.distinct_daily_users, 0)::BIGINT AS distinct_daily_users
  FROM grid g LEFT JOIN wd ON g.workbook_name IS NOT DISTINCT FROM wd.workbook_name AND g.day = wd.day)
SELECT workbook_name, day, distinct_daily_users,
       CASE WHEN row_number() OVER (PARTITION BY workbook_name ORDER BY day) < 7 THEN 0.0
            ELSE avg(distinct_daily_users) OVER (PARTITION BY workbook_name ORDER BY day
                                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_7
FROM filled"""

FIND_WORKBOOKS_SQL = """
SELECT workbook_name,
       CASE WHEN bool_or(coalesce(regexp_matches(workbook_name, 'Results'), false)) THEN 'pattern' END AS matched_by
FROM usage_log WHERE workbook_name IS NOT NULL AND regexp_matches(workbook_name, 'Results')
GROUP BY 1"""

VIEW_ACTIVITY_TREND_SQL = f"""
WITH {ACCESS_DAYS_CTE},
vd AS (
  SELECT view_name, day, count(DISTINCT coalesce(user_name, chr(0))) AS distinct_daily_users
  FROM ad WHERE workbook_name = 'Program Results Explorer' GROUP BY ALL),
vt AS (
  SELECT view_name, count(DISTINCT coalesce(user_name, chr(0))) AS distinct_total_users, min(day) AS lo, max(day) AS hi
  FROM ad WHERE workbook_name = 'Program Results Explorer' GROUP BY 1),
grid AS (SELECT view_name, distinct_total_users, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM vt),
filled AS (
  SELECT g.view_name, g.day, coalesce(vd.distinct_daily_users, 0)::BIGINT AS distinct_daily_users,
         g.distinct_total_users::BIGINT AS distinct_total_users
  FROM grid g LEFT JOIN vd ON g.view_name IS NOT DISTINCT FROM vd.view_name AND g.day = vd.day)
SELECT view_name, day, distinct_daily_users, distinct_total_users,
       CASE WHEN row_number() OVER (PARTITION BY view_name ORDER BY day) < 7 THEN 0.0
            ELSE avg(distinct_daily_users) OVER (PARTITION BY view_name ORDER BY day
                                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_7,
       coalesce(view_name, 'NA') || ' distinct users=' || distinct_total_users AS label,
       day IN (SELECT msd_release FROM release_calendar WHERE msd_release IS NOT NULL) AS is_release
FROM filled"""

SQL = {
    "event_type_counts": EVENT_TYPE_COUNTS_SQL,
    "daily_workbook_users": DAILY_WORKBOOK_USERS_SQL,
    "workbook_total_views": WORKBOOK_TOTAL_VIEWS_SQL,
    "top_workbooks_daily": TOP_WORKBOOKS_DAILY_SQL,
    "daily_view_users": DAILY_VIEW_USERS_SQL,
    "workbook_daily_trend": WORKBOOK_DAILY_TREND_SQL,
    "find_workbooks": FIND_WORKBOOKS_SQL,
    "view_activity_trend": VIEW_ACTIVITY_TREND_SQL,
}
