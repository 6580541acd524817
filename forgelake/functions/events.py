"""Event predicates and aggregates shared by reports: stars, bots, and earliest and latest values by event time."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    replace,
    struct,
    substring,
    url_encode,
    when,
    xxhash64,
)

from forgelake.schemas import PULL_REQUEST, PUSH, TYPE_KEY, WATCH

BOT_SUFFIX = "[bot]"


def has_action(action: str) -> Column:
    return col("action") == action


def has_type(event_type: str) -> Column:
    return col("type") == event_type


def type_partition_key(event_type: Column) -> Column:
    """Build a path-safe partition key. A hash suffix distinguishes null, empty, and types differing only in case.

    Avoids regular expressions because Spark's constant folding of them is not thread-safe.
    """
    prefix = replace(substring(url_encode(event_type), 1, 40), lit("%"))
    return concat(coalesce(prefix, lit("")), lit("_"), F.hex(xxhash64(event_type)))


def filter_by_types(events_df: DataFrame, types: Collection[str]) -> DataFrame:
    """Filter events to the given types, with partition pruning if the table is partitioned by type."""
    if TYPE_KEY in events_df.columns:
        events_df = events_df.filter(
            col(TYPE_KEY).isin(
                [type_partition_key(lit(event_type)) for event_type in types]
            )
        )
    return events_df.filter(col("type").isin(*types))


def is_star() -> Column:
    """Return whether an event is a star. The site reports stars as watch events with the action ``started``."""
    return has_type(WATCH) & has_action("started")


def is_code_contribution() -> Column:
    return col("type").isin(PUSH, PULL_REQUEST)


def is_bot_login(login_column: str = "actor_login") -> Column:
    return col(login_column).endswith(BOT_SUFFIX)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    condition = col(columns[0]).isNotNull()
    for column in columns[1:]:
        condition &= col(column).isNotNull()
    return condition


def latest_value(value: Column | str, id_column: str) -> Column:
    """Aggregate to the value from the latest event, even if null. Timestamp ties are broken by event id."""
    return max_by(value, struct("created_at", id_column))


def latest_non_null(column: str, id_column: str = "id") -> Column:
    """Aggregate to the latest non-null value by event time."""
    return max_by(column, when(all_not_null(column), struct("created_at", id_column)))


def earliest_value(
    value: Column | str, id_column: str, where: Column | None = None
) -> Column:
    """Aggregate to the value from the earliest event, optionally among those matching ``where``."""
    sort_key = struct("created_at", id_column)
    return min_by(value, sort_key if where is None else when(where, sort_key))


def max_by_weight(column: str, weight_column: str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by smallest value."""
    return min_by(
        column, when(all_not_null(column), struct(-col(weight_column), column))
    )


def developer_count(name: str = "developer_count") -> Column:
    return count_distinct("actor_id").alias(name)


def repo_count(name: str = "repo_count") -> Column:
    return count_distinct("repo_id").alias(name)


def row_count(name: str = "event_count") -> Column:
    return count("*").alias(name)
