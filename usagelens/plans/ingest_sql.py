"""DuckDB SQL stating what the export-listing queries return."""

from __future__ import annotations

from usagelens.config import EXPORT_FILE_PATTERN

LATEST_SNAPSHOT_SQL = f"""
WITH m AS (SELECT file_id, file_name, modified_time FROM export_files
           WHERE regexp_matches(file_name, '{EXPORT_FILE_PATTERN}'))
SELECT file_id, file_name, modified_time, CAST(timezone('UTC', modified_time) AS DATE) AS file_date,
       replace(replace(file_name, ' - ', '_'), ' ', '-') AS short_name
FROM m WHERE modified_time = (SELECT max(modified_time) FROM m)"""

SQL = {
}
