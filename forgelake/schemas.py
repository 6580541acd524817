"""Table definitions. Schemas are never inferred from files."""

from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql.types import StructType

PUSH = "PushEvent"
WATCH = "WatchEvent"
FORK = "ForkEvent"
ISSUES = "IssuesEvent"
PULL_REQUEST = "PullRequestEvent"
MEMBER = "MemberEvent"


class DayPartition(NamedTuple):
    """A partition column that holds the UTC date of the timestamp or date column ``source``."""

    column: str
    source: str


class RangePartition(NamedTuple):
    """A partition column that buckets ``source`` into ranges of ``width`` consecutive ids.

    Bucket numbers wrap around after ``folders`` ranges, which bounds the partition count for sparse ids.
    """

    column: str
    source: str
    width: int
    folders: int


TYPE_KEY = "type_key"
"""The partition column that encodes the event type in tables partitioned by type."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, primary key and storage layout."""

    name: str
    ddl: str
    key: tuple[str, ...]
    partition: DayPartition | RangePartition | None = None
    split_by_type: bool = False
    """Whether to subpartition by event type, so that a read of one type can prune the others."""
    defaults: dict[str, object] = field(default_factory=dict)
    """Default values for columns that were added after the table already had rows."""
    references: "TableSpec | None" = None
    """The parent table in a foreign key constraint: every key in this table must exist there."""
    is_journal: bool = False
    """Whether updates are appended as new row versions, which suits a small table that is read during writes."""
    row_group_bytes: int | None = None
    """Row group size. One task reads a whole group, so costly rows need far smaller groups than Parquet's default."""

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]


BY_EVENT_DATE = DayPartition("event_date", "created_at")
BY_ARCHIVE_DATE = DayPartition("archive_date", "archive_hour")

INGEST_LOG = TableSpec(
    "ingest_log",
    """archive_hour timestamp not null, archive_url string not null, status string not null,
       event_count int not null, inserted_count int not null, raw_inserted_count int not null,
       error_message string, started_at timestamp not null, finished_at timestamp""",
    key=("archive_hour",),
    defaults={"raw_inserted_count": 0},
    is_journal=True,
)
ATTEMPTED_FILES = replace(
    INGEST_LOG, ddl=f"{INGEST_LOG.ddl}, file_size bigint, file_landed_at timestamp"
)
"""The load log, extended with metadata that identifies the file read by a finished attempt."""

EVENT_RAW = TableSpec(
    "event_raw",
    """id bigint not null, archive_hour timestamp not null, type string, created_at timestamp not null,
       raw_event string not null, ingested_at timestamp not null""",
    key=("id",),
    partition=BY_ARCHIVE_DATE,
    split_by_type=True,
    row_group_bytes=2 << 20,
)

EVENT_FACT = TableSpec(
    "event_fact",
    """id bigint not null, actor_id bigint, actor_login string, repo_id bigint, repo_name string,
       org_id bigint, org_login string, type string, created_at timestamp not null, action string,
       commit_id string, member_id bigint, language string""",
    key=("id",),
    partition=BY_EVENT_DATE,
)


def _detail_table(name: str, payload_ddl: str) -> TableSpec:
    ddl = f"""event_id bigint not null, repo_id bigint, repo_name string, actor_id bigint, actor_login string,
              created_at timestamp not null, {payload_ddl}, parsed_at timestamp not null"""
    return TableSpec(
        name, ddl, key=("event_id",), partition=BY_EVENT_DATE, references=EVENT_FACT
    )


PUSH_DETAIL = _detail_table(
    "push_detail",
    """push_id bigint, ref string, head string, before string, commit_count int not null,
       distinct_commit_count int, commit_shas array<string>""",
)
WATCH_DETAIL = _detail_table("watch_detail", "action string")
FORK_DETAIL = _detail_table(
    "fork_detail",
    "forkee_id bigint, forkee_full_name string, forkee_owner_login string, forkee_html_url string",
)
ISSUES_DETAIL = _detail_table(
    "issues_detail",
    """action string, issue_id bigint, issue_number int, issue_title string, issue_state string,
       issue_author_login string, comments_count int, labels string""",
)
PULL_REQUEST_DETAIL = _detail_table(
    "pull_request_detail",
    """action string, pull_request_id bigint, pull_request_number int, pull_request_title string,
       pull_request_state string, pull_request_author_login string, merged boolean, merged_at timestamp,
       additions int, deletions int, changed_files int, commits_count int, review_comments_count int,
       requested_reviewers_count int""",
)

DETAIL_TABLES = {
    PUSH: PUSH_DETAIL,
    WATCH: WATCH_DETAIL,
    FORK: FORK_DETAIL,
    ISSUES: ISSUES_DETAIL,
    PULL_REQUEST: PULL_REQUEST_DETAIL,
}

CORE_TABLES = (INGEST_LOG, EVENT_RAW, EVENT_FACT, *DETAIL_TABLES.values())

REPLAYED_HOURS = TableSpec(
    "replayed_hours",
    """archive_hour timestamp not null, raw_count bigint not null, fact_count bigint not null,
       id_digest bigint not null, inserted bigint not null, updated bigint not null, refused bigint not null,
       replayed_at timestamp not null""",
    key=("archive_hour",),
    is_journal=True,
)
"""The latest scheduled replay per archive hour, with counts of raw rows, rows with a matching fact, and outcomes."""

JOURNALS = (ATTEMPTED_FILES, REPLAYED_HOURS)

# Quarantine tables: archive lines rejected by a tolerant load, and raw events rejected by a replay.
REJECTED_LINES = TableSpec(
    "rejected_lines",
    """archive_hour timestamp not null, file_name string not null, line_no bigint not null,
       line string not null, reason string not null, rejected_at timestamp not null""",
    key=("archive_hour", "line_no", "line"),
    partition=BY_ARCHIVE_DATE,
)
REFUSED_EVENTS = TableSpec(
    "refused_events",
    """event_id bigint not null, type string not null, created_at timestamp not null,
       reason string not null, refused_at timestamp not null""",
    key=("event_id",),
    partition=BY_EVENT_DATE,
)

# Events polled from the site's live feed, one row per delivery. Load jobs do not read this table.
LIVE_EVENTS = TableSpec(
    "live_events",
    """id bigint not null, type string, action string, actor_id bigint, actor_login string, repo_id bigint,
       repo_name string, created_at timestamp not null, polled_at timestamp not null""",
    key=("id", "polled_at"),
)

# A snapshot stores the landing folder as two tables: the file listing and the file contents.
ARCHIVE_FILES = TableSpec(
    "archive_files",
    "file_name string not null, is_complete boolean not null, landed_at timestamp not null",
    key=("file_name",),
)
ARCHIVE_LINES = TableSpec(
    "archive_lines",
    "file_name string not null, line_no bigint not null, line string not null",
    key=("file_name", "line_no"),
)


def referencing_tables(parent: TableSpec) -> list[TableSpec]:
    """Return the core tables that reference ``parent``, matching by name since its schema may have gained columns."""
    return [
        spec
        for spec in CORE_TABLES
        if spec.references and spec.references.name == parent.name
    ]
