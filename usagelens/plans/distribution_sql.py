"""DuckDB SQL stating what the tab-reach query returns."""

from __future__ import annotations

from usagelens.plans.usage_sql import OWNERS_CTE, REACH_CTE

VIEW_REACH_SQL = f"WITH {OWNERS_CTE}, {REACH_CTE} SELECT * FROM reach"

SQL = {
    "view_reach": VIEW_REACH_SQL,
}
