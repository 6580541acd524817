"""Parse archive lines into validated events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, nullif, when

from forgelake.functions.json_values import (
    JsonValue,
    parse_json_lenient,
    with_column_no_pushdown,
    with_parsed_json,
    strip_nul_escapes,
)
from forgelake.functions.times import timestamp_or_now, parse_iso_timestamp
from forgelake.schemas import EVENT_FACT, EVENT_RAW

BLANK = "blank"

CHECKS = {
    "json": "the line is not exactly one JSON object, or is nested 1,000 levels deep",
    "id": "id is not a 64-bit integer",
    "created_at": "created_at is not an ISO-8601 date and time",
    "shape": "actor, repo, org, payload, member or repository is neither an object nor empty",
    "entity_id": "the id of the actor, repo, org or member is not a 64-bit integer",
}
"""Line validation checks in evaluation order, mapped to their error messages."""

# Fact columns mapped to their source JSON paths.
_ENTITY_ID_PATHS = {
    "actor_id": "actor.id",
    "repo_id": "repo.id",
    "org_id": "org.id",
    "member_id": "payload.member.id",
}
_STRING_FIELD_PATHS = {
    "actor_login": "actor.login",
    "repo_name": "repo.name",
    "org_login": "org.login",
    "type": "type",
    "action": "payload.action",
    "language": "payload.repository.language",
}
_PARENT_PATHS = (
    "actor",
    "repo",
    "org",
    "payload",
    "payload.member",
    "payload.repository",
)


def is_blank(column: str = "line") -> Column:
    return ~col(column).rlike(r"\S")


def is_valid() -> Column:
    return col("error").isNull()


def is_invalid() -> Column:
    return col("error").isin(*CHECKS)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each row's ``line`` once and validate it. Supports batch and streaming DataFrames.

    Adds ``raw_event``, the line without NUL characters; ``error``, which is null for a valid line,
    ``blank`` for a blank line and otherwise the first failed check in ``CHECKS``; and the fact table columns,
    which are null unless the line is valid.
    """
    parsed, event = with_parsed_json(
        lines.withColumn("raw_event", strip_nul_escapes(col("line"))), "raw_event"
    )
    paths = [
        "id",
        "created_at",
        *_ENTITY_ID_PATHS.values(),
        *_STRING_FIELD_PATHS.values(),
    ]
    fields = {
        "id": _parse_long(event, "id"),
        "created_at": parse_iso_timestamp(_extracted_field("created_at")),
        "commit_id": nullif(event["payload.commits[0].sha"].text(), lit("")),
        **{
            column: _parse_long(event, path)
            for column, path in _ENTITY_ID_PATHS.items()
        },
        **{
            column: _extracted_field(path)
            for column, path in _STRING_FIELD_PATHS.items()
        },
    }
    extracted = parsed.withColumn(
        "_picked", event.pick(dict.fromkeys(paths, "string"))
    ).withColumns(fields)
    validated = with_column_no_pushdown(extracted, "error", _validation_error(event))
    is_valid_line = is_valid()
    fact_columns = (
        when(is_valid_line, col(column)).alias(column) for column in EVENT_FACT.columns
    )
    return validated.select(*lines.columns, "raw_event", "error", *fact_columns)


def _extracted_field(path: str) -> Column:
    return col(f"_picked.{path}")


def _parse_long(event: JsonValue, path: str) -> Column:
    """Parse a 64-bit integer from a digit string or an integral JSON number, such as 1.0 or 1e3.

    Numbers with an exponent are parsed as doubles, so they are accepted only in the range where doubles are exact.
    """
    text = _extracted_field(path)
    double_value = text.try_cast("double")
    long_value = when(
        (double_value % 1 == 0) & (F.abs(double_value) < 2**53),
        double_value.try_cast("bigint"),
    )
    return (
        when(text.isNull() | text.rlike(r"^\d+\z"), text.try_cast("bigint"))
        .when(event[path].is_double(), long_value)
        .when(
            text.rlike(r"^-\d+\z") & event[path].strict_text().isNull(),
            text.try_cast("bigint"),
        )
    )


def _validation_error(event: JsonValue) -> Column:
    # Check the original line: stripping a NUL escape outside a string could make malformed JSON valid.
    is_original_valid = parse_json_lenient(col("line")).isNotNull() & col("line").rlike(
        r"\}\s*\z"
    )
    malformed_before_strip = (col("raw_event") != col("line")) & ~is_original_valid
    error = (
        when(is_blank(), BLANK)
        .when(~event.is_object() | malformed_before_strip, "json")
        .when(isnull("id"), "id")
        .when(isnull("created_at"), "created_at")
    )
    for path in _PARENT_PATHS:
        error = error.when(
            _extracted_field(path).isNull() & ~event[path].is_empty(), "shape"
        )
    for column, path in _ENTITY_ID_PATHS.items():
        error = error.when(
            isnull(column) & _extracted_field(path).isNotNull(), "entity_id"
        )
    return error


def valid_events(lines: DataFrame) -> DataFrame:
    """Decode lines, dropping only those that are blank or invalid."""
    return decode_lines(lines).filter(is_valid())


def event_facts(decoded: DataFrame) -> DataFrame:
    """Project valid lines of every event type to the fact table schema."""
    return decoded.filter(is_valid()).select(EVENT_FACT.columns)


def raw_events(decoded: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Project valid lines to the raw table schema, which retains the full JSON for replays."""
    return (
        decoded.filter(is_valid())
        .withColumn("ingested_at", timestamp_or_now(ingested_at))
        .select(EVENT_RAW.columns)
    )
