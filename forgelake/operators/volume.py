"""Event volume by time and by dashboard filter."""

import math
from collections.abc import Iterable
from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    stack,
    struct,
    when,
)

from forgelake.functions.events import (
    developer_count,
    all_not_null,
    repo_count,
    row_count,
)
from forgelake.functions.times import (
    DASHBOARD_ZONE,
    HOUR,
    WEEK,
    hour_of_day,
    hour_sequence,
    timestamp_or_now,
    local_day,
    utc_hour,
)
from forgelake.operators.dashboard import FEED_SIZE
from forgelake.operators.merge import union_by_name
from forgelake.operators.periods import before, filter_since
from forgelake.operators.skew import top_per_group

FEED_FILTERS = ("language", "type", "repo_id", "actor_id")

CUBE_EVENTS_PER_TASK = 200_000
"""Target number of events per cube sort task, which bounds task memory regardless of table size."""

# Maps each cube dimension to the flag that distinguishes a rolled-up value from an actual null.
_CUBE_FILTERS = {"day": "all_days", "type": "all_types", "language": "all_languages"}


def hourly_summary(facts: DataFrame) -> DataFrame:
    """Count events, developers and repositories per UTC hour and event type."""
    return facts.groupBy(utc_hour().alias("event_hour"), "type").agg(
        row_count(), developer_count(), repo_count()
    )


def filter_cube(facts: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Compute exact metrics for every combination of the day, event type and language filters.

    ``cube`` with two distinct counts would shuffle up to 24 copies of each event. Instead, events are pre-aggregated
    per entity (developer or repository) and cube cell. Exactly one row per entity is flagged in each rolled-up cell,
    so distinct counts become counts of flags. Tasks only sort their own pre-aggregated rows, and keep one counter
    per cell instead of one per cell and entity. ``facts`` is counted eagerly to choose the number of partitions.
    """
    num_tasks = max(
        math.ceil(facts.count() / CUBE_EVENTS_PER_TASK),
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    entity_counts = (
        facts.select(
            local_day(zone=zone).alias("day"),
            "type",
            "language",
            stack(lit(2), lit(True), "actor_id", lit(False), "repo_id").alias(
                "is_developer", "entity_id"
            ),
        )
        # An aggregation that spills sorts by its grouping keys, which is fastest with a high-cardinality key first.
        .groupBy("entity_id", "is_developer", *_CUBE_FILTERS)
        .agg(row_count("events"))
        .repartition(num_tasks, "entity_id", "is_developer")
    )
    grouping_sets = [
        struct(
            *(
                lit(name not in dimensions).alias(flag)
                for name, flag in _CUBE_FILTERS.items()
            ),
            col(_first_visit_flag_name(dimensions)).alias("is_first"),
        )
        for size in range(len(_CUBE_FILTERS) + 1)
        for dimensions in combinations(_CUBE_FILTERS, size)
    ]
    is_developer = col("is_developer")
    is_counted = col("is_first") & all_not_null("entity_id")
    return (
        _mark_first_visits(entity_counts)
        .select("*", inline(array(*grouping_sets)))
        .withColumns(
            {name: when(~col(flag), col(name)) for name, flag in _CUBE_FILTERS.items()}
        )
        .groupBy(*_CUBE_FILTERS, *_CUBE_FILTERS.values())
        .agg(
            F.sum(when(is_developer, col("events"))).alias("event_count"),
            count_if(is_developer & is_counted).alias("developer_count"),
            count_if(~is_developer & is_counted).alias("repo_count"),
        )
    )


def _mark_first_visits(entity_counts: DataFrame) -> DataFrame:
    """Add a flag per grouping set that is true for exactly one row per entity in each group.

    A sort order covers every grouping set that is a prefix of it, so three sorts cover all of them.
    """
    flagged = entity_counts.withColumn(_first_visit_flag_name(_CUBE_FILTERS), lit(True))
    for primary, secondary in (
        ("day", "type"),
        ("type", "language"),
        ("language", "day"),
    ):
        window = Window.partitionBy("entity_id", "is_developer").orderBy(
            primary, secondary
        )
        changed = {
            name: ~col(name).eqNullSafe(lag(name).over(window))
            for name in (primary, secondary)
        }
        is_first_row = row_number().over(window) == 1
        flagged = flagged.withColumns(
            {
                _first_visit_flag_name([]): is_first_row,
                _first_visit_flag_name([primary]): is_first_row | changed[primary],
                _first_visit_flag_name([primary, secondary]): is_first_row
                | changed[primary]
                | changed[secondary],
            }
        )
    return flagged


def _first_visit_flag_name(dimensions: Iterable[str]) -> str:
    return "_".join(["first", *sorted(dimensions)])


def filtered_feeds(facts: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the latest events for each language, event type, repository and developer."""

    def build_feeds(column: str) -> DataFrame:
        events = facts.filter(all_not_null(column)).select(column, "id", "created_at")
        return top_per_group(
            events, [column], [desc("created_at"), desc("id")], size
        ).select(
            lit(column).alias("filter_name"),
            col(column).cast("string").alias("filter_value"),
            "position",
            "id",
            "created_at",
        )

    return union_by_name(map(build_feeds, FEED_FILTERS))


def hourly_anomalies(
    facts: DataFrame,
    first_hour: datetime,
    hours: int = 168,
    factor: int = 2,
    slack: int = 5,
) -> DataFrame:
    """Compare each event type's hourly volume with its median for the same hour over the previous seven days.

    An hour is a ``spike`` if its count exceeds ``factor`` times the median plus ``slack``, or a ``drop`` if the
    reverse holds. Every type ever seen gets a row for every hour, since zero volume is the most important anomaly.
    """
    start = timestamp_or_now(first_hour - WEEK)
    typed_events = facts.filter(all_not_null("type"))
    events_in_range = before(
        filter_since(typed_events, start), timestamp_or_now(first_hour + HOUR * hours)
    )
    counts = events_in_range.groupBy("type", utc_hour().alias("event_hour")).agg(
        row_count()
    )
    hour_spine = hour_sequence(start, WEEK // HOUR + hours)
    type_hours = (
        typed_events.select("type")
        .distinct()
        .withColumn("event_hour", explode(hour_spine))
    )

    prior_week = (
        Window.partitionBy("type", hour_of_day("event_hour"))
        .orderBy("event_hour")
        .rowsBetween(-7, -1)
    )
    count = col("event_count")
    baseline = col("baseline")
    anomaly = when(count > factor * baseline + slack, "spike").when(
        baseline > factor * count + slack, "drop"
    )
    return (
        type_hours.join(counts, ["type", "event_hour"], "left")
        .fillna(0, "event_count")
        .withColumn(
            "baseline", get(sort_array(collect_list(count).over(prior_week)), 3)
        )
        .filter(col("event_hour") >= timestamp_or_now(first_hour))
        .withColumn("anomaly", anomaly)
    )
