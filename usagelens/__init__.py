"""usagelens: usage analytics for dashboard-server audit logs, on Spark.

The library turns an audit-log export (one row per event and user group) into
de-duplicated, enriched and sessionised DataFrames, and builds the reports a
dashboard team reads: which workbooks and tabs are used or neglected, which
audiences use them, how deep sessions go, what is downloaded, who the heavy
users are and how activity moves around data releases.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans it and it runs distributed. ``usagelens.plans``
wires the operators to the stored tables and exposes one function per report.
"""

from usagelens.config import UsageConfig, DEFAULT_CONFIG

__all__ = ["UsageConfig", "DEFAULT_CONFIG"]
