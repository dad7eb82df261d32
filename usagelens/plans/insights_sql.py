"""DuckDB SQL stating what the queries on visits, return and log quality return."""

from __future__ import annotations

from usagelens.config import EVENT_COLUMNS
from usagelens.plans.usage_sql import ACCESS_CTE, OWNERS_CTE, RATE_CTE, TABS_CTE, WEEKLY_CTE

VISITS_CTE = f"""
{ACCESS_CTE},
opens AS (
  SELECT DISTINCT user_name, workbook_name, user_login_at, view_name, created_at, is_workbook_owner FROM access),
gaps AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER v > INTERVAL 15 MINUTE, true) AS starts FROM opens
  WINDOW v AS (PARTITION BY user_name, workbook_name, user_login_at ORDER BY created_at, view_name NULLS LAST)),
visits AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_name, workbook_name, user_login_at
                                   ORDER BY created_at, view_name NULLS LAST ROWS UNBOUNDED PRECEDING) AS visit
  FROM gaps)"""

WORKBOOK_SESSIONS_SQL = f"""
WITH {VISITS_CTE}
SELECT user_name, workbook_name, user_login_at, min(created_at) AS started_at, max(created_at) AS ended_at,
       CAST(epoch(max(created_at)) - epoch(min(created_at)) AS BIGINT) AS duration_s, count(*) AS n_opens,
       count(DISTINCT view_name) + max((view_name IS NULL)::INT) AS n_tabs,
       (list(view_name ORDER BY created_at, view_name NULLS LAST))[1] AS entry_view,
       (list(view_name ORDER BY created_at, view_name NULLS LAST))[-1] AS exit_view,
       bool_or(is_workbook_owner) AS is_workbook_owner
FROM visits GROUP BY user_name, workbook_name, user_login_at, visit"""

TAB_TRANSITIONS_SQL = f"""
WITH {VISITS_CTE},
placed AS (
  SELECT workbook_name, view_name, row_number() OVER v AS place, count(*) OVER p AS n, lead(view_name) OVER v AS following
  FROM visits WHERE NOT is_workbook_owner
  WINDOW p AS (PARTITION BY user_name, workbook_name, user_login_at, visit),
         v AS (PARTITION BY user_name, workbook_name, user_login_at, visit ORDER BY created_at, view_name NULLS LAST)),
steps AS (
  SELECT workbook_name, 'enter' AS step, NULL AS from_view, view_name AS to_view FROM placed WHERE place = 1
  UNION ALL SELECT workbook_name, 'move', view_name, following FROM placed WHERE place < n
  UNION ALL SELECT workbook_name, 'exit', view_name, NULL FROM placed WHERE place = n),
counted AS (SELECT workbook_name, step, from_view, to_view, count(*) AS n FROM steps GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY workbook_name, step = 'enter', from_view) AS share FROM counted"""

USER_COHORTS_SQL = """
WITH a AS (
  SELECT DISTINCT user_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month FROM usage_log
  WHERE event_type_name = 'Access View' AND created_at IS NOT NULL AND user_name IS NOT NULL),
firsts AS (SELECT user_name, min(month) AS cohort_month FROM a GROUP BY 1),
grid AS (
  SELECT cohort_month, n_users,
         CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM a), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT cohort_month, count(*) AS n_users FROM firsts GROUP BY 1) AS c)
SELECT g.cohort_month, g.month, g.n_users, count(f.user_name) AS n_active, count(f.user_name) / g.n_users AS share_active
FROM grid g LEFT JOIN (SELECT * FROM a JOIN firsts USING (user_name)) AS f
  ON g.cohort_month = f.cohort_month AND g.month = f.month
GROUP BY g.cohort_month, g.month, g.n_users"""

EMAIL_RESPONSE_SQL = """
WITH l AS (SELECT * FROM usage_log WHERE created_at IS NOT NULL AND workbook_name IS NOT NULL),
e AS (
  SELECT workbook_name, created_at AS sent, hist_event_id FROM l
  WHERE event_type_name IN ('Send Subscription E-Mail For Workbook', 'Send Subscription E-Mail For View')),
o AS (SELECT DISTINCT workbook_name, created_at AS t, hist_event_id FROM l WHERE event_type_name = 'Access View'),
m AS (SELECT workbook_name, count(DISTINCT hist_event_id) AS n_emails FROM e GROUP BY 1),
near AS (
  SELECT o.workbook_name,
         count(DISTINCT o.hist_event_id) FILTER (WHERE t < sent) AS opens_before,
         count(DISTINCT o.hist_event_id) FILTER (WHERE t > sent) AS opens_after
  FROM o JOIN (SELECT DISTINCT workbook_name, sent FROM e) AS s ON o.workbook_name = s.workbook_name
   AND t >= sent - INTERVAL 24 HOUR AND t <= sent + INTERVAL 24 HOUR
  GROUP BY 1)
SELECT workbook_name, n_emails, coalesce(opens_before, 0) AS opens_before, coalesce(opens_after, 0) AS opens_after,
       CASE WHEN opens_before > 0 THEN opens_after / opens_before END AS ratio
FROM m LEFT JOIN near USING (workbook_name)"""

SESSION_PEAKS_SQL = f"""
WITH {ACCESS_CTE},
d AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) FILTER (WHERE unique_session) AS n_sessions
  FROM flagged GROUP BY 1),
w AS (SELECT dayofweek(day) AS weekday, median(n_sessions)::DOUBLE AS weekday_median FROM d GROUP BY 1)
SELECT day, n_sessions, weekday_median, CASE WHEN weekday_median <> 0 THEN n_sessions / weekday_median END AS ratio,
       day - (SELECT max(msd_release) FROM release_calendar WHERE msd_release <= day) AS days_since_release
FROM d JOIN w ON dayofweek(day) = weekday"""

WORKBOOK_SCORECARD_SQL = f"""
WITH {ACCESS_CTE}, {TABS_CTE}, {WEEKLY_CTE}, {RATE_CTE},
periods AS (SELECT DISTINCT workbook_name, view_name, distinct_views_period FROM weekly),
used AS (
  SELECT t.workbook_name, count(*) AS n_tabs,
         avg((coalesce(p.distinct_views_period, 0) >= (SELECT min_view_rate FROM rate))::INT) AS share
  FROM tabs t LEFT JOIN periods p ON t.workbook_name = p.workbook_name AND t.view_name = p.view_name
  GROUP BY 1),
visited AS (
  SELECT workbook_name, count(*) FILTER (WHERE unique_session) AS n_sessions,
         count(DISTINCT user_name) + max((user_name IS NULL)::INT) AS n_users, max(created_at) AS last_opened
  FROM flagged WHERE is_workbook_owner IS NOT TRUE GROUP BY 1),
downloaded AS (
  SELECT workbook_name, count(*) AS n_downloads
  FROM (SELECT DISTINCT workbook_name, user_name, created_at FROM scoped WHERE event_type_name = 'Download Workbook') AS d
  GROUP BY 1)
SELECT f.workbook_name, coalesce(n_tabs, 0) AS n_tabs, share AS share_above_min_view_rate,
       coalesce(n_sessions, 0) AS n_sessions, coalesce(n_users, 0) AS n_users, last_opened,
       coalesce(n_downloads, 0) AS n_downloads,
       f.workbook_name IN (SELECT workbook_name FROM owners WHERE user_name IS NOT NULL AND workbook_name IS NOT NULL) AS has_owner
FROM (SELECT DISTINCT workbook_name FROM focal_workbooks WHERE workbook_name IS NOT NULL) AS f
LEFT JOIN used USING (workbook_name) LEFT JOIN visited USING (workbook_name) LEFT JOIN downloaded USING (workbook_name)"""

USER_DIMENSION_SQL = """
WITH t AS (SELECT lower(user_name) AS u, list(DISTINCT user_type) FILTER (WHERE user_type IS NOT NULL) AS v FROM user_locations GROUP BY 1),
d AS (SELECT lower(user_name) AS u, list(DISTINCT division) FILTER (WHERE division IS NOT NULL) AS v FROM user_divisions GROUP BY 1),
l AS (SELECT DISTINCT lower(user_name) AS u FROM usage_log),
p AS (SELECT u FROM t UNION SELECT u FROM d UNION SELECT u FROM l)
SELECT p.u AS user_name, CASE WHEN len(t.v) = 1 THEN t.v[1] END AS user_type,
       CASE WHEN len(d.v) = 1 THEN d.v[1] END AS user_hq_div,
       coalesce(len(t.v) > 1, false) OR coalesce(len(d.v) > 1, false) AS has_conflict, l.u IS NOT NULL AS in_log
FROM p LEFT JOIN t ON p.u = t.u LEFT JOIN d ON p.u = d.u LEFT JOIN l ON p.u = l.u WHERE p.u IS NOT NULL"""

VALIDATE_USAGE_LOG_SQL = f"""
WITH {OWNERS_CTE},
events AS (SELECT DISTINCT {", ".join(EVENT_COLUMNS)} FROM usage_log),
broken AS (
  SELECT 'action_type' AS rule, hist_event_id FROM usage_log
  WHERE action_type IS NULL OR action_type NOT IN ('Access', 'Create', 'Delete', 'Publish', 'Send E-Mail', 'Update')
  UNION ALL SELECT 'failure', hist_event_id FROM usage_log WHERE is_failure
  UNION ALL SELECT 'duration', hist_event_id FROM usage_log WHERE duration_in_ms IS NOT NULL
  UNION ALL SELECT 'missing_time', hist_event_id FROM usage_log WHERE created_at IS NULL
  UNION ALL SELECT 'event_conflict', hist_event_id FROM usage_log
  WHERE hist_event_id IN (SELECT hist_event_id FROM events GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'shared_name', hist_event_id FROM usage_log
  WHERE workbook_name IN (SELECT workbook_name FROM usage_log GROUP BY 1 HAVING count(DISTINCT workbook_id) > 1)
  UNION ALL SELECT 'no_owner', hist_event_id FROM usage_log
  WHERE workbook_name NOT IN (SELECT workbook_name FROM owners WHERE workbook_name IS NOT NULL))
SELECT r.rule, count(b.rule) AS n_rows, count(DISTINCT hist_event_id) AS n_events
FROM (SELECT unnest(['action_type', 'failure', 'duration', 'missing_time', 'event_conflict', 'shared_name', 'no_owner']) AS rule) AS r
LEFT JOIN broken b ON r.rule = b.rule GROUP BY 1"""

RELATED_WORKBOOKS_SQL = """
WITH used AS (SELECT DISTINCT workbook_name AS w, user_name AS u FROM usage_log
              WHERE event_type_name = 'Access View' AND workbook_name IS NOT NULL AND user_name IS NOT NULL),
sizes AS (SELECT w, count(*) AS n FROM used GROUP BY 1),
shared AS (SELECT a.w AS wa, b.w AS wb, count(*) AS n FROM used a JOIN used b ON a.u = b.u AND a.w < b.w GROUP BY 1, 2)
SELECT wa AS workbook_a, wb AS workbook_b, shared.n AS n_shared_users, a.n AS n_users_a, b.n AS n_users_b,
       shared.n / (a.n + b.n - shared.n) AS similarity
FROM shared JOIN sizes a ON a.w = wa JOIN sizes b ON b.w = wb"""

# Present are those with an open in the 15 minutes up to a moment; the count can only rise at an open or a full hour.
PEAK_LOAD_SQL = """
WITH opens AS (SELECT DISTINCT user_name AS u, created_at AS t FROM usage_log
               WHERE event_type_name = 'Access View' AND created_at IS NOT NULL AND user_name IS NOT NULL),
hours AS (SELECT unnest(generate_series((SELECT date_trunc('hour', min(t)) FROM opens),
          (SELECT date_trunc('hour', max(t) + INTERVAL 15 MINUTE - INTERVAL 1 MICROSECOND) FROM opens), INTERVAL 1 HOUR)) AS h),
moments AS (SELECT DISTINCT t FROM opens UNION SELECT h FROM hours),
present AS (SELECT m.t, count(DISTINCT u) AS n FROM moments m JOIN opens o ON o.t <= m.t AND o.t > m.t - INTERVAL 15 MINUTE GROUP BY 1),
users AS (SELECT h, count(DISTINCT u) AS n FROM hours JOIN opens o ON o.t < h + INTERVAL 1 HOUR AND o.t > h - INTERVAL 15 MINUTE GROUP BY 1)
SELECT hours.h AS hour, coalesce(max(p.n), 0) AS peak_users, coalesce(any_value(users.n), 0) AS n_users
FROM hours LEFT JOIN present p ON date_trunc('hour', p.t) = hours.h LEFT JOIN users ON users.h = hours.h GROUP BY 1"""

GROUP_ACCESS_REVIEW_SQL = """
WITH g AS (SELECT DISTINCT workbook_name AS w, user_name AS u, grant_allowed_by AS a, user_or_group_name AS s, permissions_granted AS p
           FROM usage_log WHERE event_type_name = 'Access View' AND workbook_name IS NOT NULL AND user_name IS NOT NULL
           AND user_or_group_name IS NOT NULL AND grant_allowed_by IN ('Allow by Group', 'Allow to User')),
given AS (SELECT DISTINCT w, u, a, s, trim(x) AS p FROM (SELECT w, u, a, s, unnest(string_split(p, ',')) AS x FROM g) WHERE trim(x) <> ''),
losing AS (SELECT DISTINCT w, s, u FROM given o WHERE a = 'Allow by Group' AND NOT EXISTS (
           SELECT 1 FROM given i WHERE i.w = o.w AND i.u = o.u AND i.p = o.p AND (i.a <> o.a OR i.s <> o.s)))
SELECT g.w AS workbook_name, g.s AS group_name, count(DISTINCT g.u) AS n_users, count(DISTINCT losing.u) AS n_losing
FROM g LEFT JOIN losing ON losing.w = g.w AND losing.s = g.s AND losing.u = g.u WHERE a = 'Allow by Group' GROUP BY 1, 2"""

SQL = {
    "workbook_sessions": WORKBOOK_SESSIONS_SQL,
    "tab_transitions": TAB_TRANSITIONS_SQL,
    "user_cohorts": USER_COHORTS_SQL,
    "email_response": EMAIL_RESPONSE_SQL,
    "session_peaks": SESSION_PEAKS_SQL,
    "workbook_scorecard": WORKBOOK_SCORECARD_SQL,
    "user_dimension": USER_DIMENSION_SQL,
    "validate_usage_log": VALIDATE_USAGE_LOG_SQL,
    "related_workbooks": RELATED_WORKBOOKS_SQL,
    "peak_load": PEAK_LOAD_SQL,
    "group_access_review": GROUP_ACCESS_REVIEW_SQL,
}
