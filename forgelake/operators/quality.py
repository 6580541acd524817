"""Data quality checks for stored tables: load status, null rates, coverage and constraint violations."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    count_if,
    desc,
    element_at,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from forgelake.functions.events import (
    developer_count,
    all_not_null,
    repo_count,
    row_count,
)
from forgelake.functions.times import timestamp_or_now, seconds_between, utc_hour
from forgelake.operators.load_log import COUNTERS, FAILED
from forgelake.operators.merge import conform_to_schema, union_by_name
from forgelake.schemas import DETAIL_TABLES, EVENT_FACT, INGEST_LOG, TableSpec

DESCRIPTIVE_COLUMNS = "actor_id actor_login repo_id repo_name org_id org_login action commit_id member_id language".split()
KEY_COLUMNS = ["actor_id", "repo_id", "type"]


def ingest_hourly_status(ingest_log: DataFrame) -> DataFrame:
    """Return the latest ingest attempt per archive hour, newest first. Running attempts have a null duration."""
    duration = seconds_between("started_at", "finished_at").alias("duration_seconds")
    time_columns = ["started_at", "finished_at", duration]
    attempts = conform_to_schema(ingest_log, INGEST_LOG)
    return attempts.select(
        "archive_hour",
        "archive_url",
        "status",
        *COUNTERS,
        *time_columns,
        "error_message",
    ).orderBy(desc("archive_hour"))


def failed_ingest_hours(ingest_log: DataFrame) -> DataFrame:
    """Return the archive hours whose latest ingest attempt failed, newest first."""
    return (
        conform_to_schema(ingest_log.filter(col("status") == FAILED), INGEST_LOG)
        .select(
            "archive_hour",
            "archive_url",
            *COUNTERS,
            "error_message",
            "started_at",
            "finished_at",
        )
        .orderBy(desc("archive_hour"))
    )


def event_hourly_quality(facts: DataFrame) -> DataFrame:
    """Report volume, uniqueness and null key counts for each hour with events, newest first."""
    return hourly_figures(facts, KEY_COLUMNS).orderBy(desc("event_hour"))


def hourly_figures(facts: DataFrame, nullable_columns: Sequence[str]) -> DataFrame:
    """Count events, distinct ids, developers, repositories and nulls in ``nullable_columns`` per event hour."""
    null_counts = [
        count_if(isnull(column)).alias(f"missing_{column}_count")
        for column in nullable_columns
    ]
    distinct_events = count_distinct("id").alias("distinct_event_count")
    by_hour = facts.groupBy(utc_hour().alias("event_hour"))
    return by_hour.agg(
        row_count(), distinct_events, developer_count(), repo_count(), *null_counts
    )


def _null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute ``field_name``, ``null_count`` and ``total_count`` for each column in a single scan."""
    counts = df.agg(
        row_count("total_count"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    return counts.unpivot("total_count", columns, "field_name", "null_count")


def event_field_null_rate(facts: DataFrame) -> DataFrame:
    """Compute the null rate of each descriptive fact column, rounded half up to four decimal places."""
    return null_rates(_null_counts(facts, DESCRIPTIVE_COLUMNS))


def null_rates(counts: DataFrame) -> DataFrame:
    """Compute each field's rounded ``null_rate`` from its ``null_count`` and ``total_count``, highest first."""
    # Use integer arithmetic: floating-point division can land just below an exact half and round down.
    basis_points = expr(
        "(null_count * 20000 + total_count) div (2 * greatest(total_count, 1))"
    )
    rates = counts.select(
        "field_name",
        "null_count",
        "total_count",
        (basis_points / 10000).alias("null_rate"),
    )
    return rates.orderBy(desc("null_rate"), "field_name")


def column_inventory(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Profile the declared columns of each table: ordinal position, data type, row count and null count."""

    def profile_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        names, types = zip(
            *((name, dtype) for name, dtype in df.dtypes if name in spec.columns),
            strict=True,
        )
        position = array_position(lit(list(names)), col("field_name")).cast("int")
        return _null_counts(df, list(names)).select(
            lit(spec.name).alias("table_name"),
            col("field_name").alias("column_name"),
            position.alias("position"),
            element_at(lit(list(types)), position).alias("data_type"),
            col("total_count").alias("row_count"),
            "null_count",
        )

    return union_by_name(profile_table(spec, df) for spec, df in tables.items())


def event_detail_parse_coverage(
    raw: DataFrame, details: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Count raw events per replayable event type, and their matching rows in each detail table."""
    return coverage_figures(raw, details).orderBy(desc("raw_event_count"), "type")


def coverage_figures(
    raw: DataFrame, details: Mapping[TableSpec, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``event_detail_parse_coverage`` counts, grouped by type and the ``by`` columns of ``raw``."""
    supported = raw.filter(col("type").isin(*DETAIL_TABLES)).select(
        col("id").alias("event_id"), "type", *by
    )
    detail_ids = union_by_name(
        df.select("event_id", lit(True).alias(spec.name))
        for spec, df in details.items()
    )
    # Union the raw events with one row per match, so a single join covers all detail tables.
    combined = union_by_name(
        [
            supported.withColumn("is_raw", lit(True)),
            supported.join(detail_ids, "event_id"),
        ]
    )
    detail_counts = [F.count(spec.name).alias(f"{spec.name}_count") for spec in details]
    return combined.groupBy(*by, "type").agg(
        F.count("is_raw").alias("raw_event_count"), *detail_counts
    )


def replay_progress(
    details: Mapping[TableSpec, DataFrame], replayed_at: datetime
) -> DataFrame:
    """Count total rows and rows written by the replay at ``replayed_at``, per detail table and event hour.

    Also counts logins and commits, because parser bugs show up as nulls and zeros in those columns.
    """
    return (
        union_by_name(
            df.withColumn("table_name", lit(spec.name)) for spec, df in details.items()
        )
        .groupBy("table_name", utc_hour().alias("event_hour"))
        .agg(
            row_count("row_count"),
            count_if(col("parsed_at") == timestamp_or_now(replayed_at)).alias(
                "replayed_count"
            ),
            count_distinct("actor_login").alias("login_count"),
            F.sum("commit_count").alias("commit_count"),
        )
    )


def constraint_violations(
    tables: Mapping[TableSpec, DataFrame],
    batches: Mapping[TableSpec, DataFrame] | None = None,
) -> DataFrame:
    """Count violations that file storage cannot prevent: duplicate keys, nulls in required columns, orphaned details.

    ``tables`` must include the fact table. ``batches`` holds the keys of rows that are about to be appended,
    which are included in the uniqueness and referential integrity checks.
    """

    def select_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
        (key,) = spec.key
        numeric_key = (
            unix_micros(key) if dict(df.dtypes)[key] == "timestamp" else col(key)
        )
        return df.select(numeric_key.alias("key"), lit(spec.name).alias("table_name"))

    def check(spec: TableSpec, rule: str, count: Column) -> Column:
        labels = lit(spec.name).alias("table_name"), lit(rule).alias("rule")
        return struct(*labels, zeroifnull(count).alias("violation_count"))

    def evaluate_checks(df: DataFrame, checks: list[Column]) -> DataFrame:
        return df.agg(array(*checks).alias("findings")).select(inline("findings"))

    # Count rows per key and table in one shuffle, which covers both key checks without a join.
    key_counts = (
        union_by_name(
            select_keys(*table) for table in [*tables.items(), *(batches or {}).items()]
        )
        .groupBy("key")
        .agg(
            *(
                count_if(col("table_name") == spec.name).alias(spec.name)
                for spec in tables
            )
        )
    )
    duplicates = [
        check(spec, "duplicate_key", F.sum(greatest(col(spec.name) - 1, lit(0))))
        for spec in tables
    ]
    orphans = [
        check(
            spec, "missing_fact", F.sum(when(col(EVENT_FACT.name) == 0, col(spec.name)))
        )
        for spec in DETAIL_TABLES.values()
        if spec in tables
    ]
    null_violations = [
        evaluate_checks(
            df.filter(~all_not_null(*spec.required)),
            [check(spec, "null_required", F.count("*"))],
        )
        for spec, df in tables.items()
    ]
    return union_by_name(
        [evaluate_checks(key_counts, duplicates + orphans), *null_violations]
    )
