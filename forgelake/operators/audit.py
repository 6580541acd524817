"""Source data audits: duplicates, ingestion lag, table reconciliation, and payload schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    flatten,
    inline,
    isnull,
    struct,
    transform,
)

from forgelake.functions.events import row_count
from forgelake.functions.json_values import JsonValue, with_parsed_json
from forgelake.functions.times import HOUR, seconds_between, add_interval, utc_hour
from forgelake.operators.decode import valid_events
from forgelake.operators.timeline import exact_percentiles

_COMPARED_COLUMNS = [
    "type",
    "created_at",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
]


def duplicate_deliveries(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Find duplicate events across the input lines and the fact table, and flag those whose copies conflict.

    A load silently keeps the first copy, so this is the only place where conflicts are reported.
    """
    compared_values = struct(*_COMPARED_COLUMNS)
    delivered = (
        valid_events(lines)
        .groupBy("id")
        .agg(
            row_count("line_count"),
            count_distinct("file_name").alias("file_count"),
            F.min(compared_values).alias("least"),
            F.max(compared_values).alias("greatest"),
        )
    )
    is_stored = col("stored").isNotNull()
    conflicting = (col("least") != col("greatest")) | (
        is_stored & (col("least") != col("stored"))
    )
    return (
        delivered.join(
            facts.select("id", compared_values.alias("stored")), "id", "left"
        )
        .filter(is_stored | (col("line_count") > 1))
        .select(
            "id",
            "line_count",
            "file_count",
            is_stored.alias("already_stored"),
            conflicting.alias("conflicting"),
        )
    )


def ingest_lag(raw: DataFrame) -> DataFrame:
    """Return late and early event counts and ingestion lag percentiles per archive hour."""
    lags = raw.select(
        "archive_hour",
        "created_at",
        seconds_between("created_at", "ingested_at").alias("lag"),
    )
    percentiles = {
        "median_lag_seconds": 50,
        "p95_lag_seconds": 95,
        "max_lag_seconds": 100,
    }
    return (
        lags.groupBy("archive_hour")
        .agg(
            row_count(),
            count_if(col("created_at") < col("archive_hour")).alias("late_count"),
            count_if(col("created_at") >= add_interval("archive_hour", HOUR)).alias(
                "early_count"
            ),
        )
        .join(
            exact_percentiles(lags, ["archive_hour"], "lag", percentiles),
            "archive_hour",
        )
    )


def raw_fact_reconciliation(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the fact-only, raw-only, mismatched and matched events per event hour."""
    parsed, event = with_parsed_json(raw, "raw_event")
    action = event["payload.action"].text().alias("action")
    raw_records = parsed.select("id", struct("type", "created_at", action).alias("raw"))
    fact_records = facts.select(
        "id", struct("type", "created_at", "action").alias("fact")
    )
    is_match = col("raw") == col("fact")
    return (
        fact_records.join(raw_records, "id", "full")
        .groupBy(
            utc_hour(coalesce("fact.created_at", "raw.created_at")).alias("event_hour")
        )
        .agg(
            count_if(isnull("raw")).alias("fact_only_count"),
            count_if(isnull("fact")).alias("raw_only_count"),
            count_if(~is_match).alias("mismatched_count"),
            count_if(is_match).alias("matched_count"),
        )
    )


def payload_field_profile(raw: DataFrame) -> DataFrame:
    """Profile payload fields two levels deep, by event type and JSON type, with the first and last hour seen."""

    def describe_field(path: Column, value: Column) -> Column:
        return struct(
            path.alias("field_path"), JsonValue(value).kind().alias("json_kind")
        )

    def flatten_field(field: Column) -> Column:
        subfields = transform(
            JsonValue(field.value).fields(),
            lambda sub: describe_field(concat_ws(".", field.key, sub.key), sub.value),
        )
        return concat(
            array(describe_field(field.key, field.value)), coalesce(subfields, array())
        )

    parsed, event = with_parsed_json(raw, "raw_event")
    # A key containing a dot can collide with a subfield's path; deduplicate so that its event counts once.
    field_entries = array_distinct(
        flatten(transform(event["payload"].fields(), flatten_field))
    )
    return (
        parsed.select("type", "archive_hour", inline(field_entries))
        .groupBy("type", "field_path", "json_kind")
        .agg(
            row_count(),
            F.min("archive_hour").alias("first_hour"),
            F.max("archive_hour").alias("last_hour"),
        )
    )
