"""Extract typed rows for the five detail tables from stored raw JSON."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from forgelake.functions.events import filter_by_types
from forgelake.functions.json_values import (
    JsonValue,
    extract_lossless_json,
    has_oversized_key,
    with_parsed_json,
)
from forgelake.functions.times import timestamp_or_now, parse_iso_timestamp
from forgelake.operators.merge import union_by_name
from forgelake.schemas import DETAIL_TABLES, FORK, ISSUES, PULL_REQUEST, PUSH, WATCH

MALFORMED_MERGED_AT = "malformed_merged_at"
MISSING_FACT = "missing_fact"
OVERSIZED_LABEL_KEY = "oversized_label_key"

# Detail columns mapped to their source JSON paths. Each value is cast to the column's declared type.
_COMMON_PATHS = {
    "repo_id": "repo.id",
    "repo_name": "repo.name",
    "actor_id": "actor.id",
    "actor_login": "actor.login",
}
_PAYLOAD_PATHS = {
    PUSH: {
        "push_id": "push_id",
        "ref": "ref",
        "head": "head",
        "before": "before",
        "distinct_commit_count": "distinct_size",
    },
    WATCH: {"action": "action"},
    FORK: {
        "forkee_id": "forkee.id",
        "forkee_full_name": "forkee.full_name",
        "forkee_owner_login": "forkee.owner.login",
        "forkee_html_url": "forkee.html_url",
    },
    ISSUES: {
        "action": "action",
        "issue_id": "issue.id",
        "issue_number": "issue.number",
        "issue_title": "issue.title",
        "issue_state": "issue.state",
        "issue_author_login": "issue.user.login",
        "comments_count": "issue.comments",
    },
    PULL_REQUEST: {
        "action": "action",
        "pull_request_id": "pull_request.id",
        "pull_request_number": "pull_request.number",
        "pull_request_title": "pull_request.title",
        "pull_request_state": "pull_request.state",
        "pull_request_author_login": "pull_request.user.login",
        "merged": "pull_request.merged",
        "additions": "pull_request.additions",
        "deletions": "pull_request.deletions",
        "changed_files": "pull_request.changed_files",
        "commits_count": "pull_request.commits",
        "review_comments_count": "pull_request.review_comments",
    },
}


def replayable_types(event_types: Iterable[str] | None = None) -> list[str]:
    """Validate and deduplicate the requested event types, defaulting to all five."""
    requested_types = set(event_types or DETAIL_TABLES)
    if unknown := requested_types - DETAIL_TABLES.keys():
        raise ValueError(
            f"no detail table for {sorted(unknown)}; choose from {list(DETAIL_TABLES)}"
        )
    return [event_type for event_type in DETAIL_TABLES if event_type in requested_types]


def raw_replay(
    raw: DataFrame, event_types: Iterable[str] | None = None, limit: int | None = None
) -> DataFrame:
    """Return raw events of the given types, optionally only the oldest ``limit`` across those types.

    The oldest events are selected using only ids and timestamps. Filtering on their maximum timestamp lets
    the scan skip the JSON of all later events.
    """
    if limit is not None and limit < 0:
        raise ValueError("the limit must not be negative")
    filtered = filter_by_types(raw, replayable_types(event_types))
    if limit is None:
        return filtered
    oldest_keys = (
        filtered.select("created_at", "id").orderBy("created_at", "id").limit(limit)
    )
    cutoff_time = oldest_keys.agg(F.max("created_at")).scalar()
    return filtered.filter(col("created_at") <= cutoff_time).join(
        oldest_keys.select("id"), "id", "left_semi"
    )


def extract_details(
    raw: DataFrame,
    event_type: str,
    parsed_at: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert raw events of one type to detail table rows. Supports batch and streaming DataFrames.

    Unlike a load, a replay parses leniently: values that do not match the schema become null. The extra
    ``refusal`` column holds the rejection reason, or null if the row can be stored. The raw columns listed
    in ``keep`` are appended after it.
    """
    spec = DETAIL_TABLES[event_type]
    parsed, event = with_parsed_json(filter_by_types(raw, [event_type]), "raw_event")
    paths = _COMMON_PATHS | {
        column: f"payload.{path}" for column, path in _PAYLOAD_PATHS[event_type].items()
    }
    extracted_fields = event.pick(
        {
            path: spec.schema[column].dataType.simpleString()
            for column, path in paths.items()
        }
    )
    columns = {
        "event_id": col("id"),
        "created_at": col("created_at"),
        "parsed_at": timestamp_or_now(parsed_at),
        "refusal": lit(None).cast("string"),
        **{column: col(f"picked.{path}") for column, path in paths.items()},
        **(
            _DERIVED_COLUMN_EXTRACTORS[event_type](event["payload"])
            if event_type in _DERIVED_COLUMN_EXTRACTORS
            else {}
        ),
    }
    output_columns = [columns[name].alias(name) for name in [*spec.columns, "refusal"]]
    return parsed.withColumn("picked", extracted_fields).select(*output_columns, *keep)


def extract_valid_details(
    raw: DataFrame, event_type: str, parsed_at: datetime | None = None
) -> DataFrame:
    """Extract detail rows and drop those with a rejection reason."""
    return (
        extract_details(raw, event_type, parsed_at)
        .filter(isnull("refusal"))
        .drop("refusal")
    )


def union_details(tables_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five detail tables, keyed by event type, into a common actor, action and subject schema."""
    events = union_by_name(
        df.withColumn("type", lit(event_type))
        for event_type, df in tables_by_type.items()
    )
    return events.select(
        "event_id",
        "type",
        "repo_id",
        "actor_login",
        "created_at",
        "action",
        coalesce("push_id", "forkee_id", "issue_id", "pull_request_id").alias(
            "subject_id"
        ),
        coalesce("issue_title", "pull_request_title").alias("title"),
        "commit_count",
    )


def _extract_commits(payload: JsonValue) -> dict[str, Column]:
    """Extract and count non-empty commit SHAs, preserving order and duplicates.

    The payload's ``size`` field is not used because it also counts unlisted commits.
    """
    shas = transform(
        payload["commits"].elements(), lambda commit: JsonValue(commit)["sha"].text()
    )
    non_empty_shas = coalesce(F.filter(shas, lambda sha: sha != ""), array())
    return {"commit_shas": non_empty_shas, "commit_count": size(non_empty_shas)}


def _extract_issue_labels(payload: JsonValue) -> dict[str, Column]:
    labels = payload["issue.labels"]
    labels_json = extract_lossless_json(
        col("raw_event"), "payload.issue.labels", labels.to_json()
    )
    rejection_reason = when(
        has_oversized_key(col("raw_event"), "payload.issue.labels", labels.to_json()),
        OVERSIZED_LABEL_KEY,
    )
    return {
        "labels": when(labels.is_empty(), "[]").otherwise(labels_json),
        "refusal": rejection_reason,
    }


def _extract_merge_status(payload: JsonValue) -> dict[str, Column]:
    raw_merged_at = payload["pull_request.merged_at"]
    merged_at = parse_iso_timestamp(raw_merged_at.text())
    requested_reviewers = payload["pull_request.requested_reviewers"].elements()
    return {
        "merged_at": merged_at,
        "requested_reviewers_count": zeroifnull(array_size(requested_reviewers)),
        "refusal": when(
            merged_at.isNull() & ~raw_merged_at.is_empty(), MALFORMED_MERGED_AT
        ),
    }


_DERIVED_COLUMN_EXTRACTORS = {
    PUSH: _extract_commits,
    ISSUES: _extract_issue_labels,
    PULL_REQUEST: _extract_merge_status,
}
