"""Registry of named streaming jobs that read from a warehouse's raw table.

The raw table is append-only. The fact and detail tables have their files rewritten, which a file stream
source would treat as new rows, so their streams are derived from the raw JSON instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from forgelake.operators import decode, details
from forgelake.schemas import EVENT_RAW, FORK, PULL_REQUEST, WATCH
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming import boards, lifecycles, loading, sessions, totals
from forgelake.streaming.runner import read_table_stream


def _identity(raw: DataFrame) -> DataFrame:
    return raw


def _select_lines(raw: DataFrame) -> DataFrame:
    return raw.select(col("raw_event").alias("line"))


def _extract_facts(raw: DataFrame) -> DataFrame:
    return decode.event_facts(decode.decode_lines(_select_lines(raw)))


def _make_details_extractor(event_type: str) -> Callable[[DataFrame], DataFrame]:
    return lambda raw: details.extract_valid_details(raw, event_type)


# Maps each name to its job, followed by one transform per input that derives it from the raw events.
STREAMS = {
    "details": (loading.stream_details, _identity),
    "hourly_trend": (totals.stream_hourly_trend, _select_lines),
    "daily_kpis": (totals.stream_daily_kpis, _extract_facts),
    "latest_events": (boards.stream_latest_events, _extract_facts),
    "star_ranking": (boards.stream_star_ranking, _make_details_extractor(WATCH)),
    "developer_sessions": (sessions.stream_sessions, _extract_facts),
    "pull_request_state": (
        lifecycles.stream_pull_request_state,
        _make_details_extractor(PULL_REQUEST),
    ),
    "star_then_fork": (
        lifecycles.stream_star_then_fork,
        _make_details_extractor(WATCH),
        _make_details_extractor(FORK),
    ),
}


def start_warehouse_stream(
    warehouse: Warehouse, name: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume one of ``STREAMS`` on the events that loads add to the warehouse."""
    job, *transforms = STREAMS[name]
    raw_table = warehouse.table(EVENT_RAW)
    raw_table.create()
    warehouse.add_follower(name)
    streams = [
        transform(read_table_stream(warehouse.spark, raw_table.path, EVENT_RAW))
        for transform in transforms
    ]
    return job(warehouse, *streams, every=every)
