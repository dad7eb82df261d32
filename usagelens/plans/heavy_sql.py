"""DuckDB SQL stating what the heavy-usage queries return."""

from __future__ import annotations

from usagelens.config import COVER_PATTERN

EVENTS_CTE = """
events AS (
  SELECT DISTINCT hist_event_id, action_type, event_type_name, created_at, project_name, workbook_name,
         view_name, datasource_name, user_name, friendly_name, user_login_at, user_logout_at
  FROM usage_log)"""

PEOPLE_CTE = """
s1 AS (
  SELECT DISTINCT friendly_name,
         CASE WHEN length(friendly_name) - length(replace(friendly_name, ',', '')) >= 2
              THEN regexp_replace(friendly_name, '^([^,]*),', '\\1') ELSE friendly_name END AS s
  FROM usage_log WHERE friendly_name IS NOT NULL),
s2 AS (
  SELECT friendly_name,
         CASE WHEN regexp_matches(friendly_name, '\\(.*\\)') THEN regexp_extract(friendly_name, '\\((.*)\\)', 1) END AS org_unit,
         CASE WHEN contains(s, ',')
              THEN CASE WHEN contains(s, ', ') THEN regexp_replace(regexp_extract(s, '^.*?, (.*)$', 1), '\\([^(]*$', '') END
              ELSE regexp_extract(s, '^[\\pL\\p{Nd}_]+', 0) END AS f,
         CASE WHEN contains(s, ',') THEN regexp_extract(s, '^(.*),', 1)
              ELSE CASE WHEN contains(s, ' ') THEN regexp_replace(regexp_extract(s, '^.*? (.*)$', 1), '\\([^(]*$', '') END
              END AS l
  FROM s1),
people AS (
  SELECT friendly_name, name_first, name_last,
         CASE WHEN name_first IS NOT NULL OR name_last IS NOT NULL THEN concat_ws(' ', name_first, name_last) END AS name_full,
         org_unit
  FROM (SELECT friendly_name, org_unit,
               nullif(trim(f, ' '), '') AS name_first, nullif(trim(l, ' '), '') AS name_last FROM s2) AS p)"""

GENUINE_CTE = f"""
{EVENTS_CTE},
{PEOPLE_CTE},
named AS (SELECT e.*, p.name_full FROM events e LEFT JOIN people p ON e.friendly_name = p.friendly_name),
pubs AS (SELECT DISTINCT workbook_name, name_full, created_at AS p FROM named
         WHERE event_type_name = 'Publish Workbook' AND created_at IS NOT NULL
           AND workbook_name IS NOT NULL AND name_full IS NOT NULL),
rosters AS (SELECT roster AS type, regexp_replace(email, '^(.*?)@agency\\.example', '\\1') AS user_name FROM team_rosters),
qc AS (SELECT msd_release + INTERVAL 1 DAY AS lo, msd_release + INTERVAL 7 DAY AS hi FROM release_calendar),
flags AS (
  SELECT n.*,
    EXISTS (SELECT 1 FROM pubs WHERE pubs.workbook_name = n.workbook_name AND pubs.name_full = n.name_full
            AND timezone('UTC', n.created_at) BETWEEN timezone('UTC', pubs.p) - INTERVAL 2 SECOND
                                                  AND timezone('UTC', pubs.p) + INTERVAL 60 SECOND) AS is_publish_view,
    coalesce(n.user_name IN (SELECT user_name FROM rosters WHERE type = 'data_comm' AND user_name IS NOT NULL), false) AS is_data_comm,
    coalesce(n.workbook_name IN (SELECT workbook_name FROM focal_workbooks WHERE workbook_name IS NOT NULL), false) AS is_key_wkbk,
    EXISTS (SELECT 1 FROM qc WHERE timezone('UTC', n.created_at) BETWEEN qc.lo AND qc.hi) AS is_qc_window
  FROM named n WHERE event_type_name = 'Access View'),
genuine AS (
  SELECT * FROM flags
  WHERE is_key_wkbk AND NOT is_publish_view
    AND NOT coalesce(regexp_matches(view_name, '{COVER_PATTERN}'), false)
    AND NOT (is_data_comm AND is_qc_window))"""

DEDUPE_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"

PERSON_DIMENSION_SQL = f"WITH {PEOPLE_CTE} SELECT * FROM people"

STACK_ROSTERS_SQL = """
SELECT roster AS type, regexp_replace(email, '^(.*?)@agency\\.example', '\\1') AS user_name FROM team_rosters"""

FLAG_QC_WINDOW_SQL = f"""
WITH {EVENTS_CTE},
qc AS (SELECT msd_release + INTERVAL 1 DAY AS lo, msd_release + INTERVAL 7 DAY AS hi FROM release_calendar)
SELECT e.*, EXISTS (SELECT 1 FROM qc WHERE timezone('UTC', e.created_at) BETWEEN qc.lo AND qc.hi) AS is_qc_window
FROM events e"""


def _pareto(keys: str, n: str, distinct_cols: str) -> str:
    order = ", ".join(f"{k} ASC NULLS LAST" for k in keys.split(", "))
    return f"""
WITH {GENUINE_CTE},
c AS (SELECT {keys}, count(*) AS {n} FROM (SELECT DISTINCT {distinct_cols} FROM genuine) AS d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY {n} DESC, {order}) AS rank FROM c)
SELECT {keys}, {n}, rank::BIGINT AS rank, {n}::DOUBLE / sum({n}) OVER () AS share,
       (sum({n}) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / sum({n}) OVER () AS share_cum
FROM r"""


PARETO_WORKBOOKS_SQL = _pareto("workbook_name", "n", "hist_event_id, name_full, workbook_name, created_at")
PARETO_VIEWS_SQL = _pareto("workbook_name, view_name", "n", "hist_event_id, name_full, workbook_name, view_name, created_at")
PARETO_USERS_SQL = _pareto(
    "name_full, is_data_comm", "views", "hist_event_id, name_full, workbook_name, created_at, is_data_comm"
)
TOP_VIEWERS_SQL = f"SELECT * FROM ({PARETO_USERS_SQL}) AS p WHERE rank <= 25"

USER_WORKBOOK_VIEWS_SQL = f"""
WITH {GENUINE_CTE}
SELECT workbook_name, name_full, is_data_comm, count(*) AS views
FROM (SELECT DISTINCT hist_event_id, name_full, workbook_name, created_at, is_data_comm FROM genuine) AS d
GROUP BY ALL"""

FLAG_MEMBERSHIP_SQL = f"""
WITH {EVENTS_CTE},
rosters AS (SELECT roster AS type, regexp_replace(email, '^(.*?)@agency\\.example', '\\1') AS user_name FROM team_rosters)
SELECT e.*,
  coalesce(e.user_name IN (SELECT user_name FROM rosters WHERE type = 'data_comm' AND user_name IS NOT NULL), false) AS is_data_comm,
  coalesce(e.user_name IN (SELECT user_name FROM rosters WHERE type = 'siu' AND user_name IS NOT NULL), false) AS is_siu,
  coalesce(e.workbook_name IN (SELECT workbook_name FROM focal_workbooks WHERE workbook_name IS NOT NULL), false) AS is_key_wkbk
FROM events e"""

FLAG_PUBLISH_VIEWS_SQL = f"""
WITH {EVENTS_CTE},
{PEOPLE_CTE},
named AS (SELECT e.*, p.name_full FROM events e LEFT JOIN people p ON e.friendly_name = p.friendly_name),
pubs AS (SELECT DISTINCT workbook_name, name_full, created_at AS p FROM named
         WHERE event_type_name = 'Publish Workbook' AND created_at IS NOT NULL
           AND workbook_name IS NOT NULL AND name_full IS NOT NULL)
SELECT n.*,
  EXISTS (SELECT 1 FROM pubs WHERE pubs.workbook_name = n.workbook_name AND pubs.name_full = n.name_full
          AND timezone('UTC', n.created_at) BETWEEN timezone('UTC', pubs.p) - INTERVAL 2 SECOND
                                                AND timezone('UTC', pubs.p) + INTERVAL 60 SECOND) AS is_publish_view
FROM named n"""

GENUINE_VIEWS_SQL = f"""
WITH {GENUINE_CTE}
SELECT hist_event_id, action_type, event_type_name, created_at, project_name, workbook_name, view_name,
       datasource_name, user_name, friendly_name, user_login_at, user_logout_at, name_full, is_data_comm
FROM genuine"""

USER_WORKBOOK_MATRIX_SQL = f"""
WITH cells AS (
  SELECT workbook_name, trim(name_full, ' ') AS name_full, views FROM ({USER_WORKBOOK_VIEWS_SQL}) AS v),
wk AS (SELECT workbook_name AS k, rank() OVER (ORDER BY sum(views) DESC) AS r
       FROM cells WHERE workbook_name IS NOT NULL GROUP BY 1),
pk AS (SELECT name_full AS k, rank() OVER (ORDER BY sum(views) DESC) AS r
       FROM cells WHERE name_full IS NOT NULL GROUP BY 1),
lumped AS (
  SELECT CASE WHEN c.workbook_name IS NULL THEN NULL WHEN w.r <= 25 THEN c.workbook_name ELSE 'Other' END AS workbook_name,
         CASE WHEN c.name_full IS NULL THEN NULL WHEN p.r <= 25 THEN c.name_full ELSE 'Other' END AS name_full,
         c.views
  FROM cells c LEFT JOIN wk w ON c.workbook_name = w.k LEFT JOIN pk p ON c.name_full = p.k)
SELECT 'cell' AS level, workbook_name, name_full, sum(views)::BIGINT AS views FROM lumped GROUP BY 2, 3
UNION ALL
SELECT 'workbook', workbook_name, NULL, sum(views)::BIGINT FROM lumped GROUP BY 2
UNION ALL
SELECT 'person', NULL, name_full, sum(views)::BIGINT FROM lumped GROUP BY 3"""

SQL = {
    "dedupe_events": DEDUPE_EVENTS_SQL,
    "person_dimension": PERSON_DIMENSION_SQL,
    "stack_rosters": STACK_ROSTERS_SQL,
    "flag_qc_window": FLAG_QC_WINDOW_SQL,
    "pareto_workbooks": PARETO_WORKBOOKS_SQL,
    "pareto_views": PARETO_VIEWS_SQL,
    "pareto_users": PARETO_USERS_SQL,
    "top_viewers": TOP_VIEWERS_SQL,
    "user_workbook_views": USER_WORKBOOK_VIEWS_SQL,
    "flag_membership": FLAG_MEMBERSHIP_SQL,
    "flag_publish_views": FLAG_PUBLISH_VIEWS_SQL,
    "genuine_views": GENUINE_VIEWS_SQL,
    "user_workbook_matrix": USER_WORKBOOK_MATRIX_SQL,
}
