"""Streaming jobs that track pull request state and star-to-fork conversions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.events import has_action, all_not_null
from forgelake.functions.times import DAY, add_interval, truncate_timestamp
from forgelake.operators.merge import union_by_name
from forgelake.operators.periods import filter_matching_periods
from forgelake.operators.pull_requests import combine_states, current_state
from forgelake.operators.skew import tiled_join
from forgelake.schemas import BY_EVENT_DATE, DayPartition, RangePartition, TableSpec
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming.runner import start_foreach_batch

PULL_REQUEST_STATE = TableSpec(
    "live_pull_request_state",
    """pull_request_id bigint not null, repo_id bigint, pull_request_state string, last_action string,
       updated_at timestamp not null, opened_at timestamp, ever_merged boolean not null, event_count bigint,
       last_event_id bigint, batch_id bigint""",
    key=("pull_request_id",),
    partition=RangePartition(
        "id_range", "pull_request_id", width=1 << 21, folders=2048
    ),
)
"""``batch_id`` is the last batch that updated the row. Ids increase over time, so most updates hit few partitions."""

STAR_THEN_FORK = TableSpec(
    "live_star_then_fork",
    """star_event_id bigint not null, fork_event_id bigint not null, actor_id bigint, repo_id bigint,
       starred_at timestamp, forked_at timestamp not null""",
    key=("star_event_id", "fork_event_id"),
    partition=DayPartition("fork_date", "forked_at"),
)
_STARS_AND_FORKS = TableSpec(
    "live_stars_and_forks",
    """created_at timestamp not null, is_star boolean not null, event_id bigint not null, actor_id bigint,
       repo_id bigint""",
    key=("is_star", "created_at", "event_id"),
    partition=BY_EVENT_DATE,
)
_ACTOR_REPO_KEY = ["actor_id", "repo_id"]


def stream_pull_request_state(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per pull request. Each batch is merged into the table, which is the job's only state."""

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        table = warehouse.table(PULL_REQUEST_STATE)
        table.recover()
        incoming = scratch.table(current_state(batch_df))
        existing = table.lookup(incoming)
        # Avoid double counting: rows with this batch id were already updated by a run that failed before the commit.
        unapplied = incoming.join(
            existing.filter(col("batch_id") == batch_id), "pull_request_id", "left_anti"
        )
        table.upsert(
            scratch.table(
                combine_states(union_by_name([existing, unapplied])).withColumn(
                    "batch_id", lit(batch_id)
                )
            )
        )

    input_columns = [
        "pull_request_id",
        "event_id",
        "created_at",
        "repo_id",
        "action",
        "pull_request_state",
        "merged",
    ]
    return start_foreach_batch(
        events.select(input_columns),
        process_batch,
        warehouse,
        PULL_REQUEST_STATE.name,
        every,
    )


def join_stars_to_forks(stars: DataFrame, forks: DataFrame) -> DataFrame:
    """Join each star to every fork of the same repository by the same developer at most a day later.

    The day is part of the join key, so a fork is compared with two days of stars instead of the full history.
    Skewed keys with many stars, many forks or both are spread across tasks.
    """
    day = truncate_timestamp("created_at", DAY)
    keyed_stars = stars.select(
        *_ACTOR_REPO_KEY,
        day.alias("day"),
        col("event_id").alias("star_event_id"),
        col("created_at").alias("starred_at"),
    )
    keyed_forks = forks.select(
        *_ACTOR_REPO_KEY,
        explode(array(day, add_interval(day, -DAY))).alias("day"),
        col("event_id").alias("fork_event_id"),
        col("created_at").alias("forked_at"),
    )
    within_one_day = col("forked_at").between(
        col("starred_at"), add_interval("starred_at", DAY)
    )
    return (
        tiled_join(keyed_stars, keyed_forks, [*_ACTOR_REPO_KEY, "day"])
        .filter(within_one_day)
        .select(STAR_THEN_FORK.columns)
    )


def stream_star_then_fork(
    warehouse: Warehouse, watches: DataFrame, forks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append matches between the star and fork streams, regardless of arrival order.

    Without a watermark, a stream-stream join would accumulate unbounded state on the executors. Instead, stars
    and forks are stored in a table, and each batch is joined against only the same and adjacent days.
    """
    is_star = col("is_star")

    def process_batch(batch_df: DataFrame, _batch_id: int, scratch: Scratch) -> None:
        incoming = scratch.table(batch_df)
        history = warehouse.table(_STARS_AND_FORKS)
        history.insert_missing(incoming)

        day_range = array(
            *(add_interval("created_at", DAY, offset) for offset in (-1, 0, 1))
        )
        required_days = incoming.select(explode(day_range).alias("created_at"))
        candidates = filter_matching_periods(
            history.read(),
            required_days,
            truncate_timestamp("created_at", DAY),
            BY_EVENT_DATE,
            DAY,
        )
        existing_stars = candidates.filter(is_star).join(
            incoming.filter(is_star), "event_id", "left_anti"
        )
        new_star_matches = join_stars_to_forks(
            incoming.filter(is_star), candidates.filter(~is_star)
        )
        new_fork_matches = join_stars_to_forks(
            existing_stars, incoming.filter(~is_star)
        )
        warehouse.table(STAR_THEN_FORK).insert_missing(
            scratch.table(new_star_matches.unionByName(new_fork_matches))
        )

    stars = watches.filter(has_action("started")).withColumn("is_star", lit(True))
    events = union_by_name([stars, forks.withColumn("is_star", lit(False))]).filter(
        all_not_null(*_ACTOR_REPO_KEY)
    )
    return start_foreach_batch(
        events.select(_STARS_AND_FORKS.columns),
        process_batch,
        warehouse,
        STAR_THEN_FORK.name,
        every,
    )
