"""All DuckDB SQL restatements of the queries, by query name."""

from __future__ import annotations

from usagelens.plans import daily_sql, distribution_sql, heavy_sql, ingest_sql, insights_sql, usage_sql


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (usage_sql, daily_sql, heavy_sql, distribution_sql, ingest_sql, insights_sql):
        out.update(module.SQL)
    return out
