"""Streaming jobs for the dashboard's live feed and star leaderboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, lit
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.events import has_action, all_not_null, row_count
from forgelake.functions.times import HOUR, hour_sequence, add_interval, utc_hour
from forgelake.operators.dashboard import (
    LEADERBOARD_SIZE,
    FEED_COLUMNS,
    FEED_SIZE,
    latest_events,
)
from forgelake.operators.periods import filter_matching_periods
from forgelake.operators.skew import top_per_group
from forgelake.schemas import DayPartition, TableSpec
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming.runner import start_foreach_batch

WINDOW_HOURS = 24

LATEST_EVENTS = TableSpec(
    "live_latest_events",
    """id bigint not null, type string, action string, actor_id bigint, actor_login string, repo_id bigint,
       repo_name string, org_id bigint, org_login string, language string, created_at timestamp not null""",
    key=("id",),
)
STAR_RANKING = TableSpec(
    "live_star_ranking",
    """window_end timestamp not null, position int not null, repo_id bigint, star_count bigint,
       latest_star_at timestamp""",
    key=("window_end", "position"),
    partition=DayPartition("window_date", "window_end"),
)
_HOURLY_STARS = TableSpec(
    "live_hourly_stars",
    """star_hour timestamp not null, repo_id bigint not null, batch_id bigint not null, star_count bigint,
       latest_star_at timestamp""",
    key=("star_hour", "repo_id", "batch_id"),
    partition=DayPartition("star_date", "star_hour"),
)


def stream_latest_events(
    warehouse: Warehouse,
    facts: DataFrame,
    every: str | None = None,
    size: int = FEED_SIZE,
) -> StreamingQuery:
    """Maintain the feed of the latest events. The feed table is the job's only state."""

    def process_batch(batch_df: DataFrame, _batch_id: int, _scratch: Scratch) -> None:
        feed = warehouse.table(LATEST_EVENTS)
        feed.recover()
        feed.overwrite(
            latest_events(
                feed.read().unionByName(latest_events(batch_df, size)).distinct(), size
            )
        )

    return start_foreach_batch(
        facts.select(FEED_COLUMNS), process_batch, warehouse, LATEST_EVENTS.name, every
    )


def stream_star_ranking(
    warehouse: Warehouse,
    watches: DataFrame,
    every: str | None = None,
    size: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Maintain the star leaderboard over a 24-hour window that slides hourly.

    Each batch appends its counts per repository and hour to a table keyed by batch id, so replays are idempotent.
    That table is the only state. Only windows that contain a changed hour are re-aggregated and re-ranked.
    """

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_end",
            explode(hour_sequence(add_interval("star_hour", HOUR), WINDOW_HOURS)),
        )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        batch_counts = scratch.table(
            batch_df.groupBy(utc_hour().alias("star_hour"), "repo_id")
            .agg(row_count("star_count"), F.max("created_at").alias("latest_star_at"))
            .withColumn("batch_id", lit(batch_id))
        )
        hourly_table = warehouse.table(_HOURLY_STARS)
        hourly_table.insert_missing(batch_counts)

        changed_hours = batch_counts.select("star_hour").distinct()
        hour_range = hour_sequence(
            add_interval("star_hour", HOUR, 1 - WINDOW_HOURS), 2 * WINDOW_HOURS - 1
        )
        required_hours = changed_hours.select(explode(hour_range).alias("star_hour"))
        # Safe to broadcast: one timestamp per hour is under 10,000 rows even for a year of backlog.
        stale_windows = broadcast(
            explode_windows(changed_hours).select("window_end").distinct()
        )
        window_counts = (
            explode_windows(
                filter_matching_periods(
                    hourly_table.read(),
                    required_hours,
                    col("star_hour"),
                    _HOURLY_STARS.partition,
                )
            )
            .join(stale_windows, "window_end", "left_semi")
            .groupBy("window_end", "repo_id")
            .agg(
                F.sum("star_count").alias("star_count"),
                F.max("latest_star_at").alias("latest_star_at"),
            )
        )
        rank_order = [desc("star_count"), desc("latest_star_at"), "repo_id"]
        warehouse.table(STAR_RANKING).upsert(
            scratch.table(
                top_per_group(window_counts, ["window_end"], rank_order, size)
            )
        )

    stars = watches.filter(has_action("started") & all_not_null("repo_id")).select(
        "repo_id", "created_at"
    )
    return start_foreach_batch(
        stars, process_batch, warehouse, STAR_RANKING.name, every
    )
