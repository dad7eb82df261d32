"""Rule sets and thresholds of the usage reports.

They describe one organisation's server, so every operator takes them as
parameters; ``DEFAULT_CONFIG`` holds the values the reports use by default.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Tab names that mark cover, intro and notes pages (case-sensitive, matched
# anywhere). "$Title" can never match; it is kept as written so that results
# stay comparable with earlier reports.
COVER_PATTERN = (
    r"^Cover |^Cover$|CoverPage|Intro|Contents|0\.Home|Country Overview|"
    r"Introduction|Notes|$Title"
)

# Lower-cased workbook names matching this are drafts, QC copies, dummies or tests.
DRAFT_PATTERN = r"(draft|qc|dummy|^test$)"

# Folders that hold no production content (exact, case-sensitive names).
NONPRODUCTION_PROJECTS = (
    "Administrator",
    "Archive",
    "Draft",
    "DRAFT",
    "Draft Workbooks",
    "Drafts",
    "Drafts/QC",
    "Workbook in Progress/QC",
)

# Organisational-unit prefixes used to infer a missing user type.
HQ_UNIT_PATTERN = r"^HQ/DAO"
OTHER_HQ_UNIT_PATTERN = r"^(HQ?HMC|LAB|M/)"

# Audience levels, in display order.
AUDIENCE_LEVELS = ("Field", "Rest of DAO", "SIU", "Other HQ")

# Name pattern of the monthly usage exports in a file listing.
EXPORT_FILE_PATTERN = r"^usage_export .*\.csv$"

# The 24 columns of the usage log export, in the order of the stored table.
USAGE_LOG_COLUMNS = (
    ("action_type", "string"),
    ("created_at", "timestamp"),
    ("datasource_name", "string"),
    ("event_type_name", "string"),
    ("friendly_name", "string"),
    ("grant_allowed_by", "string"),
    ("hist_event_id", "bigint"),
    ("is_failure", "boolean"),
    ("permissions_granted", "string"),
    ("project_name", "string"),
    ("user_login_at", "timestamp"),
    ("user_logout_at", "timestamp"),
    ("user_name", "string"),
    ("user_or_group_name", "string"),
    ("view_name", "string"),
    ("workbook_name", "string"),
    ("worker", "string"),
    ("datasource_id", "bigint"),
    ("duration_in_ms", "double"),
    ("project_id", "bigint"),
    ("type_id", "bigint"),
    ("user_id", "bigint"),
    ("view_id", "bigint"),
    ("workbook_id", "bigint"),
)

# Columns that identify an event once the per-group repetition is removed.
EVENT_COLUMNS = (
    "hist_event_id",
    "action_type",
    "event_type_name",
    "created_at",
    "project_name",
    "workbook_name",
    "view_name",
    "datasource_name",
    "user_name",
    "friendly_name",
    "user_login_at",
    "user_logout_at",
)


@dataclass(frozen=True)
class UsageConfig:
    """Parameters shared by the operators; override per call or per report."""

    cover_pattern: str = COVER_PATTERN
    draft_pattern: str = DRAFT_PATTERN
    nonproduction_projects: tuple[str, ...] = NONPRODUCTION_PROJECTS
    hq_unit_pattern: str = HQ_UNIT_PATTERN
    other_hq_unit_pattern: str = OTHER_HQ_UNIT_PATTERN
    hq_type: str = "DAO"
    hq_rest_label: str = "Rest of DAO"
    focus_division: str = "SIU"
    audience_levels: tuple[str, ...] = AUDIENCE_LEVELS
    session_gap_s: int = 15 * 60
    tab_tolerance_s: int = 5
    publish_before_s: int = 2
    publish_after_s: int = 60
    qc_start_days: int = 1
    qc_end_days: int = 7
    release_lag_days: int = 7
    roster_domain: str = "@agency.example"
    export_pattern: str = EXPORT_FILE_PATTERN
    # Width of a time bucket used to split long session groups across tasks.
    session_bucket_s: int = 86400
    extra_focal: tuple[str, ...] = field(default_factory=tuple)


DEFAULT_CONFIG = UsageConfig()
