"""DuckDB SQL stating what the usage-report queries return.

The tables are DuckDB views named like the stored tables. Days are UTC days
(``timezone('UTC', ts)``). These statements are slow, single-node restatements
used to check the Spark plans on small tables; they share the CTEs below.
"""

from __future__ import annotations

from usagelens.config import COVER_PATTERN, DRAFT_PATTERN, NONPRODUCTION_PROJECTS

_PROJECTS = ", ".join("'" + p + "'" for p in NONPRODUCTION_PROJECTS)

OWNERS_CTE = """
owners AS (
  SELECT DISTINCT workbook_name, user_name FROM (
    SELECT workbook_name, user_name,
           rank() OVER (PARTITION BY workbook_name ORDER BY created_at DESC) AS r
    FROM usage_log
    WHERE action_type IN ('Publish', 'Update') AND created_at IS NOT NULL) AS e
  WHERE r = 1),
owner_sets AS (
  SELECT workbook_name, coalesce(list(user_name) FILTER (WHERE user_name IS NOT NULL), []) AS owners
  FROM owners WHERE workbook_name IS NOT NULL GROUP BY workbook_name),
owned AS (
  SELECT g.*,
         CASE WHEN g.user_name IS NULL OR o.workbook_name IS NULL THEN NULL
              ELSE list_contains(o.owners, g.user_name) END AS is_workbook_owner
  FROM usage_log g LEFT JOIN owner_sets o ON g.workbook_name = o.workbook_name)"""

DIRECTORY_CTE = """
directory AS (
  SELECT coalesce(l.u, d.u) AS user_name, l.user_type, d.division AS user_hq_div
  FROM (SELECT lower(user_name) AS u, user_type FROM user_locations) AS l
  FULL OUTER JOIN (SELECT user_name AS u, division FROM user_divisions) AS d
    ON l.u IS NOT DISTINCT FROM d.u)"""

SCOPE_FILTER = f"""
  workbook_name IN (SELECT workbook_name FROM focal_workbooks WHERE workbook_name IS NOT NULL)
  AND NOT coalesce(project_name IN ({_PROJECTS}), false)
  AND NOT coalesce(regexp_matches(lower(workbook_name), '{DRAFT_PATTERN}'), true)"""

SCOPED_CTE = f"""
{OWNERS_CTE},
{DIRECTORY_CTE},
scoped AS (
  SELECT w.*, dir.user_type, dir.user_hq_div
  FROM (SELECT * FROM owned WHERE {SCOPE_FILTER}) AS w
  LEFT JOIN directory dir ON w.user_name IS NOT DISTINCT FROM dir.user_name)"""

ACCESS_CTE = f"""
{SCOPED_CTE},
access AS (
  SELECT DISTINCT project_name, workbook_name, user_name, friendly_name, user_type, user_hq_div,
         view_name, created_at, user_login_at, is_workbook_owner
  FROM scoped WHERE event_type_name = 'Access View' AND created_at IS NOT NULL),
flagged AS (
  SELECT *,
    created_at = min(created_at) OVER (PARTITION BY user_name, workbook_name, view_name)
    OR coalesce(epoch(created_at) - epoch(lag(created_at) OVER (
         PARTITION BY user_name, workbook_name, view_name
         ORDER BY created_at, project_name NULLS LAST, friendly_name NULLS LAST, user_type NULLS LAST,
                  user_hq_div NULLS LAST, user_login_at NULLS LAST, is_workbook_owner NULLS LAST)) > 900, false)
      AS unique_view,
    created_at = min(created_at) OVER (PARTITION BY user_name, workbook_name, user_login_at)
    OR coalesce(epoch(created_at) - epoch(lag(created_at) OVER (
         PARTITION BY user_name, workbook_name, user_login_at
         ORDER BY created_at, view_name NULLS LAST, project_name NULLS LAST, friendly_name NULLS LAST,
                  user_type NULLS LAST, user_hq_div NULLS LAST, is_workbook_owner NULLS LAST)) > 900, false)
      AS unique_session
  FROM access)"""

COVER = f"regexp_matches(view_name, '{COVER_PATTERN}')"

TABS_CTE = """
pv AS (
  SELECT workbook_name, view_name, created_at, hist_event_id FROM scoped
  WHERE event_type_name = 'Publish View' AND created_at IS NOT NULL AND view_name IS NOT NULL),
tabs AS (
  SELECT workbook_name, view_name,
         row_number() OVER (PARTITION BY workbook_name ORDER BY min(hist_event_id), view_name) AS tab_order
  FROM (SELECT pv.* FROM pv JOIN (SELECT workbook_name, max(created_at) AS latest FROM pv GROUP BY 1) AS m
          ON pv.workbook_name IS NOT DISTINCT FROM m.workbook_name
        WHERE epoch(pv.created_at) >= epoch(m.latest) - 5) AS k
  GROUP BY workbook_name, view_name)"""

WEEKLY_CTE = f"""
weekly AS (
  SELECT week, workbook_name, view_name, distinct_views,
         sum(distinct_views) OVER (PARTITION BY workbook_name, view_name)::BIGINT AS distinct_views_period,
         concat_ws('/', workbook_name, view_name) AS label
  FROM (SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week, workbook_name, view_name,
               count(*) AS distinct_views
        FROM flagged
        WHERE unique_session AND coalesce(NOT is_workbook_owner, false) AND coalesce(NOT {COVER}, false)
        GROUP BY ALL) AS w)"""

RATE_CTE = """
rate AS (
  SELECT min(CAST(timezone('UTC', created_at) AS DATE)) AS first_day,
         max(CAST(timezone('UTC', created_at) AS DATE)) AS last_day,
         CAST(floor((max(CAST(timezone('UTC', created_at) AS DATE)) - min(CAST(timezone('UTC', created_at) AS DATE))) / 14) AS BIGINT) AS min_view_rate
  FROM access)"""

SIZES_CTE = f"""
sizes AS (
  SELECT workbook_name, user_name, user_login_at, count(*) AS n FROM (
    SELECT DISTINCT workbook_name, user_name, user_login_at, view_name, created_at FROM access
    WHERE coalesce(NOT is_workbook_owner, false) AND coalesce(NOT {COVER}, false)) AS d
  GROUP BY ALL)"""

INTERACTIONS_CTE = """
interactions AS (
  SELECT coalesce(c.workbook_name, t.workbook_name) AS workbook_name,
         coalesce(c.view_name, t.view_name) AS view_name,
         coalesce(c.n, 0)::BIGINT AS n_unique_views
  FROM (SELECT workbook_name, view_name, count(*) FILTER (WHERE unique_view) AS n FROM flagged GROUP BY ALL) AS c
  FULL OUTER JOIN tabs t
    ON c.workbook_name IS NOT DISTINCT FROM t.workbook_name AND c.view_name IS NOT DISTINCT FROM t.view_name)"""

AUDIENCE_CTE = """
classified AS (
  SELECT *, CASE WHEN disp IN ('Field', 'Rest of DAO', 'SIU', 'Other HQ') THEN disp END AS user_type_disp
  FROM (
    SELECT *, CASE WHEN user_hq_div = 'SIU' THEN 'SIU'
                   WHEN user_type_raw = 'DAO' THEN 'Rest of DAO'
                   ELSE user_type_raw END AS disp
    FROM (
      SELECT f.*, coalesce(f.user_type,
               CASE WHEN coalesce(regexp_matches(org, '^HQ/DAO'), false) THEN 'DAO'
                    WHEN coalesce(regexp_matches(org, '^(HQ?HMC|LAB|M/)'), false) THEN 'Other HQ'
                    ELSE 'Field' END) AS user_type_raw
      FROM (SELECT *, CASE WHEN regexp_matches(friendly_name, '\\(.*\\)')
                           THEN regexp_extract(friendly_name, '\\((.*)\\)', 1) END AS org
            FROM flagged) AS f) AS t) AS d)"""

REACH_CTE = """
reach_opens AS (
  SELECT *,
    created_at = min(created_at) OVER (PARTITION BY user_name, workbook_name, view_name)
    OR coalesce(epoch(created_at) - epoch(lag(created_at) OVER (
         PARTITION BY user_name, workbook_name, view_name
         ORDER BY created_at, project_name NULLS LAST, friendly_name NULLS LAST, is_workbook_owner NULLS LAST)) > 900,
       false) AS unique_view
  FROM (SELECT DISTINCT project_name, workbook_name, user_name, friendly_name, view_name, created_at, is_workbook_owner
        FROM owned WHERE event_type_name = 'Access View' AND created_at IS NOT NULL) AS o),
reach_counts AS (
  SELECT workbook_name, view_name,
         count(*) FILTER (WHERE unique_view AND coalesce(NOT is_workbook_owner, false)) AS n_unique_views,
         count(DISTINCT coalesce(user_name, chr(0)))
           FILTER (WHERE unique_view AND coalesce(NOT is_workbook_owner, false)) AS n_unique_users
  FROM reach_opens GROUP BY ALL),
reach_tabs AS (
  SELECT DISTINCT workbook_name, view_name FROM usage_log
  WHERE event_type_name = 'Publish View' AND view_name IS NOT NULL),
reach AS (
  SELECT coalesce(c.workbook_name, t.workbook_name) AS workbook_name, coalesce(c.view_name, t.view_name) AS view_name,
         coalesce(c.n_unique_views, 0)::BIGINT AS n_unique_views, coalesce(c.n_unique_users, 0)::BIGINT AS n_unique_users
  FROM reach_counts c FULL OUTER JOIN reach_tabs t
    ON c.workbook_name IS NOT DISTINCT FROM t.workbook_name AND c.view_name IS NOT DISTINCT FROM t.view_name)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


WORKBOOK_OWNERS_SQL = f"WITH {OWNERS_CTE} SELECT workbook_name, user_name FROM owners"

USER_DIRECTORY_SQL = f"WITH {DIRECTORY_CTE} SELECT * FROM directory"

DROP_NONPRODUCTION_SQL = f"SELECT * FROM usage_log WHERE {SCOPE_FILTER.split('AND', 1)[1]}"

KEEP_FOCAL_SQL = """
SELECT * FROM usage_log
WHERE workbook_name IN (SELECT workbook_name FROM focal_workbooks WHERE workbook_name IS NOT NULL)"""

ACCESS_EVENTS_SQL = f"WITH {ACCESS_CTE} SELECT * FROM access"

DAILY_SESSIONS_SQL = f"""
WITH {ACCESS_CTE}
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) FILTER (WHERE unique_session) AS n_sessions
FROM flagged GROUP BY 1"""

CURRENT_TABS_SQL = f"WITH {SCOPED_CTE}, {TABS_CTE} SELECT workbook_name, view_name, tab_order::BIGINT AS tab_order FROM tabs"

TABS_PER_WORKBOOK_SQL = f"""
WITH {SCOPED_CTE}, {TABS_CTE},
counts AS (SELECT workbook_name, count(*) AS n_views FROM tabs GROUP BY 1)
SELECT workbook_name, n_views, (SELECT median(n_views)::DOUBLE FROM counts) AS median_n_views FROM counts"""

WEEKLY_VIEW_SESSIONS_SQL = f"WITH {ACCESS_CTE}, {WEEKLY_CTE} SELECT * FROM weekly"

MIN_VIEW_RATE_SQL = f"WITH {ACCESS_CTE}, {RATE_CTE} SELECT * FROM rate"

SESSION_DEPTH_SQL = f"""
WITH {ACCESS_CTE}, {SIZES_CTE}
SELECT workbook_name, count(*) AS n_uniq_sess, median(n)::DOUBLE AS median_views, avg(n)::DOUBLE AS mean_views
FROM sizes GROUP BY 1"""

SESSION_DEPTH_OVERALL_SQL = f"""
WITH {ACCESS_CTE}, {SIZES_CTE}
SELECT count(*) AS n_uniq_sess, median(n)::DOUBLE AS median_views, avg(n)::DOUBLE AS mean_views FROM sizes"""

VIEW_INTERACTIONS_SQL = f"WITH {ACCESS_CTE}, {TABS_CTE}, {INTERACTIONS_CTE} SELECT * FROM interactions"

VIEW_USAGE_SUMMARY_SQL = f"""
WITH {ACCESS_CTE}, {TABS_CTE}, {INTERACTIONS_CTE}
SELECT median(n_unique_views)::DOUBLE AS median_unique_views, count(*) AS n_views,
       count(*) FILTER (WHERE n_unique_views = 0) AS n_zero, count(*) FILTER (WHERE n_unique_views = 1) AS n_one,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n_unique_views <= 1))::DOUBLE / count(*) END AS share_le_one
FROM interactions"""

TAB_UTILIZATION_SQL = f"""
WITH {ACCESS_CTE}, {TABS_CTE}, {WEEKLY_CTE}, {RATE_CTE},
totals AS (SELECT DISTINCT workbook_name, view_name, distinct_views_period FROM weekly)
SELECT t.workbook_name, count(*) AS n_tabs,
       count(*) FILTER (WHERE coalesce(p.distinct_views_period, 0) >= (SELECT min_view_rate FROM rate)) AS n_above_min_view_rate,
       (count(*) FILTER (WHERE coalesce(p.distinct_views_period, 0) >= (SELECT min_view_rate FROM rate)))::DOUBLE / count(*)
         AS share_above_min_view_rate
FROM tabs t LEFT JOIN totals p
  ON t.workbook_name IS NOT DISTINCT FROM p.workbook_name AND t.view_name IS NOT DISTINCT FROM p.view_name
GROUP BY 1"""

TAB_POSITION_USAGE_SQL = f"""
WITH {ACCESS_CTE}, {TABS_CTE}, {WEEKLY_CTE}, {RATE_CTE},
totals AS (SELECT DISTINCT workbook_name, view_name, distinct_views_period FROM weekly),
joined AS (
  SELECT t.workbook_name, t.view_name, t.tab_order::BIGINT AS tab_order,
         CASE WHEN t.tab_order = 1 AND p.distinct_views_period IS NULL THEN NULL
              ELSE coalesce(p.distinct_views_period, 0) END::BIGINT AS total
  FROM tabs t LEFT JOIN totals p
    ON t.workbook_name IS NOT DISTINCT FROM p.workbook_name AND t.view_name IS NOT DISTINCT FROM p.view_name)
SELECT workbook_name, view_name, tab_order, total,
       coalesce(sum(total) OVER (PARTITION BY workbook_name), 0)::BIGINT AS wkbk_total,
       total < (SELECT min_view_rate FROM rate) AS below_min_rate
FROM joined"""

AUDIENCE_USERS_SQL = f"""
WITH {ACCESS_CTE}, {AUDIENCE_CTE}
SELECT workbook_name, user_type_disp, count(DISTINCT coalesce(user_name, chr(0))) AS n_users
FROM classified GROUP BY ALL"""

AUDIENCE_SESSIONS_SQL = f"""
WITH {ACCESS_CTE}, {AUDIENCE_CTE}
SELECT workbook_name, user_type_disp, count(*) AS n_uniq_sess FROM classified
WHERE unique_session AND coalesce(NOT is_workbook_owner, false)
  AND user_type_disp IS NOT NULL AND user_type_disp <> 'Other HQ'
GROUP BY ALL"""

PERIOD_SUMMARY_SQL = f"""
WITH {SCOPED_CTE}
SELECT min(created_at) AS first_at, max(created_at) AS last_at,
       strftime(timezone('UTC', min(created_at)), '%B %d, %Y') || ' to ' ||
       strftime(timezone('UTC', max(created_at)), '%B %d, %Y') AS range_label,
       count(DISTINCT coalesce(workbook_name, chr(0))) AS n_workbooks,
       count(DISTINCT coalesce(user_name, chr(0))) AS n_users
FROM scoped"""

WORKBOOK_DOWNLOADS_SQL = f"""
WITH {SCOPED_CTE},
d AS (SELECT DISTINCT user_name, created_at, workbook_name FROM scoped WHERE event_type_name = 'Download Workbook'),
c AS (SELECT workbook_name, count(*) AS n FROM d WHERE workbook_name IS NOT NULL GROUP BY 1),
l AS (SELECT CASE WHEN c.n < 3 THEN 'Other' ELSE d.workbook_name END AS workbook_name, d.user_name
      FROM d LEFT JOIN c ON d.workbook_name = c.workbook_name)
SELECT workbook_name, count(*) AS n_distinct_downloads, count(DISTINCT coalesce(user_name, chr(0))) AS n_distinct_users,
       coalesce(workbook_name, 'NA') || ' (' || count(DISTINCT coalesce(user_name, chr(0))) || ')' AS label
FROM l GROUP BY 1"""

RELEASE_DATES_SQL = f"""
WITH {ACCESS_CTE},
b AS (SELECT min(CAST(timezone('UTC', created_at) AS DATE)) AS lo, max(CAST(timezone('UTC', created_at) AS DATE)) AS hi FROM access),
r AS (SELECT fiscal_year, quarter, type, CAST(entry_close + INTERVAL 7 DAY AS DATE) AS release FROM release_calendar)
SELECT fiscal_year, quarter,
       min(release) FILTER (WHERE type = 'initial') AS initial,
       min(release) FILTER (WHERE type = 'clean') AS clean
FROM r, b WHERE release BETWEEN b.lo AND b.hi AND type IN ('initial', 'clean')
GROUP BY 1, 2"""

DWELL_TIMES_SQL = f"""
WITH {ACCESS_CTE}
SELECT user_name, workbook_name, view_name, created_at,
       (epoch(lead(created_at) OVER (PARTITION BY user_name, workbook_name, CAST(timezone('UTC', created_at) AS DATE)
                                      ORDER BY created_at, view_name NULLS LAST)) - epoch(created_at))::BIGINT AS dwell_s
FROM access"""

FLAG_OWNER_SQL = f"WITH {OWNERS_CTE} SELECT * FROM owned"

ENRICH_USERS_SQL = f"""
WITH {DIRECTORY_CTE}
SELECT g.*, dir.user_type, dir.user_hq_div
FROM usage_log g LEFT JOIN directory dir ON g.user_name IS NOT DISTINCT FROM dir.user_name"""

DIRECTORY_DUPLICATES_SQL = """
SELECT 'user_locations' AS source, user_name, user_type AS value, n_rows FROM (
  SELECT lower(user_name) AS user_name, user_type,
         count(*) OVER (PARTITION BY lower(user_name)) AS n_rows FROM user_locations) AS l
WHERE n_rows > 1
UNION ALL
SELECT 'user_divisions', user_name, division, n_rows FROM (
  SELECT user_name, division, count(*) OVER (PARTITION BY user_name) AS n_rows FROM user_divisions) AS d
WHERE n_rows > 1"""

SCOPED_LOG_SQL = f"WITH {SCOPED_CTE} SELECT * FROM scoped"

FLAG_COVER_PAGES_SQL = f"SELECT *, {COVER} AS is_cover FROM usage_log"

CLASSIFY_AUDIENCE_SQL = f"""
WITH {ACCESS_CTE}, {AUDIENCE_CTE}
SELECT project_name, workbook_name, user_name, friendly_name, view_name, created_at, user_login_at,
       is_workbook_owner, user_type_raw AS user_type, user_hq_div, user_type_disp
FROM classified"""

FLAG_UNIQUE_VIEWS_SQL = f"WITH {ACCESS_CTE} SELECT * EXCLUDE (unique_session) FROM flagged"

FLAG_SESSIONS_SQL = f"WITH {ACCESS_CTE} SELECT * EXCLUDE (unique_view) FROM flagged"

FLAG_USER_SESSIONS_SQL = f"""
WITH {OWNERS_CTE},
ua AS (
  SELECT DISTINCT project_name, workbook_name, user_name, friendly_name, view_name, created_at, is_workbook_owner
  FROM owned WHERE event_type_name = 'Access View' AND created_at IS NOT NULL)
SELECT *,
  created_at = min(created_at) OVER (PARTITION BY user_name)
  OR coalesce(epoch(created_at) - epoch(lag(created_at) OVER (
       PARTITION BY user_name
       ORDER BY created_at, workbook_name NULLS LAST, view_name NULLS LAST, project_name NULLS LAST,
                friendly_name NULLS LAST, is_workbook_owner NULLS LAST)) > 900, false) AS new_session
FROM ua"""

AUDIENCE_SHARE_SQL = f"""
SELECT *, n_uniq_sess::DOUBLE / sum(n_uniq_sess) OVER (PARTITION BY workbook_name) AS share_uniq_sess
FROM ({AUDIENCE_SESSIONS_SQL}) AS s"""

VIEW_PERIOD_TOTALS_SQL = f"""
WITH {ACCESS_CTE}, {WEEKLY_CTE},
totals AS (SELECT DISTINCT workbook_name, view_name, label, distinct_views_period FROM weekly)
SELECT *, (SELECT median(distinct_views_period)::DOUBLE FROM totals) AS median_period FROM totals"""

POPULAR_VIEWS_WEEKLY_SQL = f"""
WITH {ACCESS_CTE}, {WEEKLY_CTE},
popular AS (SELECT * FROM weekly WHERE distinct_views_period > 100)
SELECT week, workbook_name, view_name, distinct_views, distinct_views_period,
       coalesce(workbook_name, 'NA') || '/' || coalesce(view_name, 'NA') ||
       CASE WHEN distinct_views_period = (SELECT max(distinct_views_period) FROM popular)
            THEN ' [total views: ' ELSE ' [' END || distinct_views_period || ']' AS label_total,
       (SELECT count(*) FROM (SELECT DISTINCT workbook_name, view_name FROM popular) AS p) AS n_popular_views
FROM popular"""

DEPTH_VS_TABS_SQL = f"""
WITH {ACCESS_CTE}, {SIZES_CTE}, {TABS_CTE},
depth AS (SELECT workbook_name, count(*) AS n_uniq_sess, median(n)::DOUBLE AS median_views,
                 avg(n)::DOUBLE AS mean_views FROM sizes GROUP BY 1),
sheets AS (SELECT workbook_name, count(*) AS wkbk_tot_shts FROM tabs
           WHERE coalesce(NOT {COVER}, false) GROUP BY 1),
joined AS (
  SELECT coalesce(d.workbook_name, s.workbook_name) AS workbook_name,
         coalesce(d.n_uniq_sess, 0)::BIGINT AS n_uniq_sess, coalesce(d.median_views, 0.0) AS median_views,
         coalesce(d.mean_views, 0.0) AS mean_views, coalesce(s.wkbk_tot_shts, 0)::BIGINT AS wkbk_tot_shts
  FROM depth d FULL OUTER JOIN sheets s ON d.workbook_name IS NOT DISTINCT FROM s.workbook_name)
SELECT *,
       coalesce(workbook_name, 'NA') ||
       CASE WHEN n_uniq_sess = (SELECT max(n_uniq_sess) FROM joined) THEN ' [total workbook views: ' ELSE ' [' END ||
       format('{{:,}}', n_uniq_sess) || ']' AS label
FROM joined"""

WORKBOOK_USAGE_SUMMARY_SQL = f"""
WITH {ACCESS_CTE}, {TABS_CTE}, {INTERACTIONS_CTE},
totals AS (SELECT workbook_name, sum(n_unique_views)::BIGINT AS total FROM interactions GROUP BY 1),
top AS (SELECT workbook_name, total FROM totals ORDER BY total DESC, workbook_name ASC NULLS FIRST LIMIT 1)
SELECT median(total)::DOUBLE AS median_views, round_even(median(total)::DOUBLE / 6.0, 1) AS median_per_month,
       (SELECT workbook_name FROM top) AS top_workbook, (SELECT total FROM top) AS top_views,
       count(*) FILTER (WHERE total <= 10) AS n_low,
       coalesce(string_agg(workbook_name, ', ' ORDER BY workbook_name) FILTER (WHERE total = 0), '') AS never_opened
FROM totals"""

INTERACTION_HISTOGRAM_SQL = f"""
WITH {ACCESS_CTE}, {TABS_CTE}, {INTERACTIONS_CTE}, {REACH_CTE},
vals AS (
  SELECT 'n_unique_views' AS measure, n_unique_views AS v FROM interactions
  UNION ALL SELECT 'n_unique_users', n_unique_users FROM reach
  UNION ALL SELECT 'n_views', count(*) FROM tabs GROUP BY workbook_name),
counts AS (SELECT measure, round_even(v::DOUBLE, 0)::BIGINT AS k, count(*) AS n FROM vals WHERE v IS NOT NULL GROUP BY ALL),
bins AS (SELECT measure, unnest(generate_series(min(k), max(k))) AS k FROM counts GROUP BY 1)
SELECT b.measure, b.k::DOUBLE AS bin, coalesce(c.n, 0)::BIGINT AS n
FROM bins b LEFT JOIN counts c ON b.measure = c.measure AND b.k = c.k"""

WORKBOOK_DWELL_SUMMARY_SQL = f"""
SELECT workbook_name, view_name, count(*) AS n_dwells,
       quantile_cont(dwell_s, 0.5)::DOUBLE AS median_dwell_s, quantile_cont(dwell_s, 0.75)::DOUBLE AS p75_dwell_s
FROM ({DWELL_TIMES_SQL}) AS d
WHERE dwell_s IS NOT NULL AND dwell_s <= 900
GROUP BY 1, 2"""

RELEASE_WINDOW_ACTIVITY_SQL = f"""
WITH {ACCESS_CTE},
rd AS ({RELEASE_DATES_SQL}),
rel AS (
  SELECT fiscal_year, quarter, 'initial' AS type, initial AS release FROM rd WHERE initial IS NOT NULL
  UNION ALL SELECT fiscal_year, quarter, 'clean', clean FROM rd WHERE clean IS NOT NULL),
daily AS (
  SELECT workbook_name, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n
  FROM flagged WHERE unique_session GROUP BY ALL),
w AS (
  SELECT d.workbook_name, r.fiscal_year, r.quarter, r.type, r.release,
         sum(CASE WHEN d.day < r.release THEN d.n ELSE 0 END)::BIGINT AS n_before,
         sum(CASE WHEN d.day >= r.release THEN d.n ELSE 0 END)::BIGINT AS n_after
  FROM daily d JOIN rel r ON d.day >= r.release - 7 AND d.day < r.release + 7
  GROUP BY ALL)
SELECT *, n_after - n_before AS change FROM w"""

SQL = {
    "workbook_owners": WORKBOOK_OWNERS_SQL,
    "user_directory": USER_DIRECTORY_SQL,
    "keep_focal": KEEP_FOCAL_SQL,
    "drop_nonproduction": DROP_NONPRODUCTION_SQL,
    "access_events": ACCESS_EVENTS_SQL,
    "daily_sessions": DAILY_SESSIONS_SQL,
    "current_tabs": CURRENT_TABS_SQL,
    "tabs_per_workbook": TABS_PER_WORKBOOK_SQL,
    "weekly_view_sessions": WEEKLY_VIEW_SESSIONS_SQL,
    "min_view_rate": MIN_VIEW_RATE_SQL,
    "session_depth": SESSION_DEPTH_SQL,
    "session_depth_overall": SESSION_DEPTH_OVERALL_SQL,
    "view_interactions": VIEW_INTERACTIONS_SQL,
    "view_usage_summary": VIEW_USAGE_SUMMARY_SQL,
    "tab_utilization": TAB_UTILIZATION_SQL,
    "tab_position_usage": TAB_POSITION_USAGE_SQL,
    "audience_users": AUDIENCE_USERS_SQL,
    "audience_sessions": AUDIENCE_SESSIONS_SQL,
    "period_summary": PERIOD_SUMMARY_SQL,
    "workbook_downloads": WORKBOOK_DOWNLOADS_SQL,
    "release_dates": RELEASE_DATES_SQL,
    "dwell_times": DWELL_TIMES_SQL,
    "flag_owner": FLAG_OWNER_SQL,
    "enrich_users": ENRICH_USERS_SQL,
    "directory_duplicates": DIRECTORY_DUPLICATES_SQL,
    "scoped_log": SCOPED_LOG_SQL,
    "flag_cover_pages": FLAG_COVER_PAGES_SQL,
    "classify_audience": CLASSIFY_AUDIENCE_SQL,
    "flag_unique_views": FLAG_UNIQUE_VIEWS_SQL,
    "flag_sessions": FLAG_SESSIONS_SQL,
    "flag_user_sessions": FLAG_USER_SESSIONS_SQL,
    "audience_share": AUDIENCE_SHARE_SQL,
    "view_period_totals": VIEW_PERIOD_TOTALS_SQL,
    "popular_views_weekly": POPULAR_VIEWS_WEEKLY_SQL,
    "depth_vs_tabs": DEPTH_VS_TABS_SQL,
    "workbook_usage_summary": WORKBOOK_USAGE_SUMMARY_SQL,
    "interaction_histogram": INTERACTION_HISTOGRAM_SQL,
    "workbook_dwell_summary": WORKBOOK_DWELL_SUMMARY_SQL,
    "release_window_activity": RELEASE_WINDOW_ACTIVITY_SQL,
}
