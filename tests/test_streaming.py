"""Every streaming job must converge to the batch result, regardless of arrival order or point of failure."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from forgelake.functions.times import DAY, HOUR
from forgelake.jobs.ingest import ingest
from forgelake.operators import dashboard
from forgelake.operators.manifest import HourSelection
from forgelake.schemas import (
    ARCHIVE_LINES,
    EVENT_FACT,
    EVENT_RAW,
    FORK_DETAIL,
    INGEST_LOG,
    LIVE_EVENTS,
    PULL_REQUEST_DETAIL,
    PUSH,
    REFUSED_EVENTS,
    WATCH,
    WATCH_DETAIL,
)
from forgelake.sources import files
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming import (
    boards,
    lifecycles,
    live_feed,
    loading,
    runner,
    sessions,
    totals,
)
from tests.samples import at, make_facts_df, line, rows, table

METADATA_COLUMNS = ("batch_id", "last_event_id", "delivered_at", "line_no")


class FailAfterWriteScratch(Scratch):
    """Fails a micro-batch after all of its writes, so that Spark has to replay it."""

    def close(self):
        super().close()
        raise OSError("a made-up failure before the batch is committed")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to a table's source folder and returns a stream over that folder."""

    def append_batch(spec, records):
        folder = str(tmp_path / spec.name)
        table(spark, spec, records).coalesce(1).write.mode("append").parquet(folder)
        return runner.read_table_stream(spark, folder, spec)

    return append_batch


@pytest.fixture
def run_through(warehouse, feed, monkeypatch):
    """Run a job once per input batch. The last batch is written, fails before its checkpoint commit, and is replayed."""

    def run(job, spec, *batches, **options):
        for records in batches[:-1]:
            job(warehouse, feed(spec, records), **options).awaitTermination()
        stream = feed(spec, batches[-1])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(runner, "Scratch", FailAfterWriteScratch)
            job(warehouse, stream, **options).awaitTermination()
        job(warehouse, stream, **options).awaitTermination()

    return run


def read_rows(warehouse, spec):
    return rows(
        warehouse.read(spec),
        *(name for name in spec.columns if name not in METADATA_COLUMNS)
    )


def generate_events(count=240):
    """Generate out-of-order events over three days, aligned to ten minutes to hit window boundaries exactly."""
    rng = random.Random(1)
    return [
        {
            "id": n,
            "event_id": n,
            "created_at": at(minutes=10 * rng.randrange(432)),
            "actor_id": rng.choice([1, 1, 1, 2, 3, None]),
            "repo_id": rng.choice([1, 2, 3, 4, None]),
            "pull_request_id": rng.choice([None, *range(30)]),
            "type": rng.choice([PUSH, WATCH, None]),
            "action": rng.choice(["started", "started", "opened", None]),
            "merged": rng.choice([True, *[False] * 8, None]),
        }
        for n in range(count)
    ]


EVENTS = generate_events()
EVENT_BATCHES = EVENTS[:100], EVENTS[100:200], EVENTS[200:]


def group_events(events, key):
    groups = defaultdict(list)
    for event in sorted(events, key=lambda event: (event["created_at"], event["id"])):
        groups[key(event)].append(event)
    groups.pop(None, None)
    return groups


def distinct(events, column):
    return len({event[column] for event in events} - {None})


def test_streaming_ingest_matches_batch_ingest(spark, warehouse, landing, tmp_path):
    landing.put("2024-01-01-9", [line(1), line(2)])
    landing.put("2024-01-01-10", [line(1, PUSH), line(3)])
    # Deliberately invalid input: a malformed line and a truncated file.
    landing.put("2024-01-01-11", [line(4), "{cut"])
    landing.put("2024-01-01-12", [line(5)], cut_bytes=5)
    loading.stream_ingest(warehouse, landing).awaitTermination()
    landing.put(
        "2024-01-01-13",
        [line(2, PUSH), line(4, PUSH), line(6, created_at="2020-01-01T00:00:00Z")],
    )
    landing.put("2024-01-01-14", [])
    landing.put("2024-01-01-15", [line(7)], suffix=".json.gz.tmp")
    loading.stream_ingest(warehouse, landing).awaitTermination()

    batch_warehouse = Warehouse(spark, tmp_path / "batch")
    ingest(batch_warehouse, landing, HourSelection(start=at(9), end=at(14)))
    assert [event[0] for event in read_rows(warehouse, EVENT_FACT)] == [1, 2, 3, 4, 6]
    assert read_rows(warehouse, EVENT_FACT) == read_rows(batch_warehouse, EVENT_FACT)
    assert [row[:7] for row in read_rows(warehouse, INGEST_LOG)] == [
        row[:7] for row in read_rows(batch_warehouse, INGEST_LOG)
    ]


def test_failed_hour_is_retried_only_after_its_file_is_replaced(warehouse, landing):
    def ingest_and_read_log():
        loading.stream_ingest(warehouse, landing).awaitTermination()
        return rows(warehouse.read(INGEST_LOG), "archive_hour", "status", "started_at")

    # This line is deliberately malformed.
    landing.put("2024-01-01-0", ["{cut"])
    landing.put("2024-01-01-1", [line(1)])
    initial_log = ingest_and_read_log()
    assert [status for _, status, _ in initial_log] == [
        "failed",
        "success",
    ] and ingest_and_read_log() == initial_log

    landing.put("2024-01-01-0", [line(2)])
    landing.put("2024-01-01-1", [line(3)])
    retried, already_loaded = ingest_and_read_log()
    assert (retried[1], already_loaded) == ("success", initial_log[1]) and rows(
        warehouse.read(EVENT_FACT), "id"
    ) == [(1,), (2,)]


def test_streamed_raw_events_are_upserted_or_rejected(spark, warehouse, run_through):
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, [{}, {}]))
    warehouse.table(WATCH_DETAIL).append(
        table(spark, WATCH_DETAIL, [{"event_id": 2, "created_at": at(-1)}])
    )
    events = [{"id": n, "type": WATCH, "raw_event": line(n)} for n in (1, 2, 3)]
    run_through(loading.stream_details, EVENT_RAW, events[:1], events[1:])
    assert rows(warehouse.read(WATCH_DETAIL), "event_id", "actor_login") == [
        (1, "dev10"),
        (2, "dev10"),
    ]
    assert rows(warehouse.read(REFUSED_EVENTS), "event_id") == [(3,)]


def test_hourly_trend_deduplicates_redelivered_events(warehouse, run_through):
    def to_json_line(event):
        entities = {
            "actor": {"id": event["actor_id"]},
            "repo": {"id": event["repo_id"]},
        }
        return line(event["id"], created_at=event["created_at"].isoformat(), **entities)

    def to_archive_lines(events):
        lines = [*map(to_json_line, events), "", "{"]
        return [
            {"file_name": "f", "line_no": n, "line": text}
            for n, text in enumerate(lines)
        ]

    run_through(
        totals.stream_hourly_trend,
        ARCHIVE_LINES,
        to_archive_lines(EVENTS[:150]),
        to_archive_lines(EVENTS[100:]),
    )
    events_by_hour = group_events(
        EVENTS, lambda event: event["created_at"].replace(minute=0)
    )
    expected = [
        (hour, len(e), distinct(e, "actor_id"), distinct(e, "repo_id"))
        for hour, e in events_by_hour.items()
    ]
    assert read_rows(warehouse, totals.HOURLY_TREND) == expected


def test_daily_totals_are_exact(warehouse, run_through):
    run_through(totals.stream_daily_kpis, EVENT_FACT, *EVENT_BATCHES)
    assert read_rows(warehouse, totals.DAILY_KPIS) == [
        (
            day,
            len(e),
            distinct(e, "actor_id"),
            distinct(e, "repo_id"),
            e[0]["created_at"],
            e[-1]["created_at"],
        )
        for day, e in group_events(
            EVENTS, lambda event: (event["created_at"] + 8 * HOUR).date()
        ).items()
    ]


def test_late_event_does_not_evict_newer_event(spark, warehouse, run_through):
    run_through(boards.stream_latest_events, EVENT_FACT, *EVENT_BATCHES, size=30)
    assert read_rows(warehouse, boards.LATEST_EVENTS) == rows(
        dashboard.latest_events(make_facts_df(spark, EVENTS), 30)
    )


def test_late_star_updates_all_24_sliding_windows(warehouse, run_through):
    late_stars = [
        {
            "id": n,
            "event_id": n,
            "created_at": at(30),
            "repo_id": 9,
            "action": "started",
        }
        for n in range(500, 520)
    ]
    run_through(
        boards.stream_star_ranking,
        WATCH_DETAIL,
        EVENTS[:100],
        EVENTS[100:],
        late_stars,
        size=2,
    )
    expected = []
    for end in map(at, range(100)):
        stars = [
            e
            for e in EVENTS + late_stars
            if e["action"] == "started" and end - DAY <= e["created_at"] < end
        ]
        scores = [
            (len(e), e[-1]["created_at"], -repo)
            for repo, e in group_events(stars, lambda e: e["repo_id"]).items()
        ]
        top_scores = sorted(scores, reverse=True)[:2]
        expected += [
            (end, rank, -repo, count, last)
            for rank, (count, last, repo) in enumerate(top_scores, 1)
        ]
    assert read_rows(warehouse, boards.STAR_RANKING) == expected
    assert not list(Path(warehouse.root).glob("_checkpoints/*/state"))


def test_streamed_sessions_match_event_time_sessionization(warehouse, run_through):
    run_through(sessions.stream_sessions, EVENT_FACT, *EVENT_BATCHES)
    expected = []
    for actor, events in sorted(
        group_events(EVENTS, lambda event: event["actor_id"]).items()
    ):
        actor_sessions = []
        for event in events:
            if not actor_sessions or event["created_at"] - actor_sessions[-1][-1][
                "created_at"
            ] > timedelta(minutes=30):
                actor_sessions.append([])
            actor_sessions[-1].append(event)
        expected += [
            (
                actor,
                session[0]["created_at"],
                session[-1]["created_at"],
                len(session),
                sum(e["type"] == PUSH for e in session),
            )
            for session in actor_sessions
        ]
    assert read_rows(warehouse, sessions.SESSIONS) == expected


def test_late_event_merges_two_sessions_across_midnight(warehouse, run_through):
    first_event, last_event, late_event = (
        {"actor_id": 1, "created_at": at(24, minutes=minutes)}
        for minutes in (-30, 30, 0)
    )
    run_through(
        sessions.stream_sessions,
        EVENT_FACT,
        [first_event, last_event],
        [{}],
        [late_event],
    )
    assert read_rows(warehouse, sessions.SESSIONS) == [(1, at(23.5), at(24.5), 3, 0)]


def test_sessions_recover_from_partial_write(warehouse, feed, monkeypatch):
    original_move = files.move

    def fail_after_first_partition(spark_session, source, target):
        original_move(spark_session, source, target)
        if "end_date=" in target:
            raise OSError("a made-up failure between two partitions")

    stream = feed(
        EVENT_FACT, [{"actor_id": 1, "created_at": at(days=day)} for day in (0, 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(files, "move", fail_after_first_partition)
        sessions.stream_sessions(warehouse, stream).awaitTermination()
    assert len(read_rows(warehouse, sessions.SESSIONS)) == 1
    sessions.stream_sessions(warehouse, stream).awaitTermination()
    assert read_rows(warehouse, sessions.SESSIONS) == [
        (1, at(days=day), at(days=day), 1, 0) for day in (0, 1)
    ]


def test_pull_request_state_uses_event_time_not_arrival_order(warehouse, run_through):
    run_through(
        lifecycles.stream_pull_request_state, PULL_REQUEST_DETAIL, *EVENT_BATCHES
    )
    expected = []
    for pull_request_id, events in sorted(
        group_events(EVENTS, lambda event: event["pull_request_id"]).items()
    ):
        latest = events[-1]
        opened_at = next(
            (event["created_at"] for event in events if event["action"] == "opened"),
            None,
        )
        merged = any(event["merged"] for event in events)
        latest_fields = latest["repo_id"], None, latest["action"], latest["created_at"]
        expected.append(
            (pull_request_id, *latest_fields, opened_at, merged, len(events))
        )
    assert read_rows(warehouse, lifecycles.PULL_REQUEST_STATE) == expected
    assert not list(Path(warehouse.root).glob("_checkpoints/*/state"))


def test_pull_request_batch_rewrites_only_affected_id_range_partition(warehouse, feed):
    spec = lifecycles.PULL_REQUEST_STATE
    initial_events = [
        {"pull_request_id": n * spec.partition.width, "created_at": at(days=n)}
        for n in range(4)
    ]
    file_listings = []
    for events in (initial_events, [initial_events[3] | {"created_at": at(days=9)}]):
        lifecycles.stream_pull_request_state(
            warehouse, feed(PULL_REQUEST_DETAIL, events)
        ).awaitTermination()
        file_listings.append(set(Path(warehouse.table(spec).path).rglob("*.parquet")))
    assert {path.parent.name for path in file_listings[0] ^ file_listings[1]} == {
        "id_range=3"
    }
    assert rows(warehouse.read(spec), "event_count") == [(1,), (1,), (1,), (2,)]


def test_live_event_is_served_immediately_then_replaced_by_earliest_archive_record(
    spark, warehouse, feed, run_through
):
    def make_live_event(event_id, hour, login):
        return {
            "id": event_id,
            "polled_at": at(hour),
            "actor_login": login,
            "created_at": at(days=3),
        }

    def start_query(target, live_stream):
        return live_feed.stream_served_events(
            target, live_stream, feed(ARCHIVE_LINES, next(archive_batches, []))
        )

    def read_served_events():
        return rows(
            warehouse.read(live_feed.SERVED_EVENTS),
            "id",
            "source",
            "actor_login",
            "first_polled_at",
        )

    lines_by_file = {
        "2024-01-01-10.json.gz": [line(2), line(4)],
        "2024-01-01-9.json.gz": ["{", line(2, actor=None)],
    }
    lines_by_file["notes.txt"] = [line(3)]
    file_records = [
        [
            {"file_name": name, "line_no": n, "line": text}
            for n, text in enumerate(lines_by_file[name])
        ]
        for name in lines_by_file
    ]
    archive_batches = iter([[], file_records[0], file_records[1] + file_records[2]])
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, [{"actor_login": "fact"}]))

    start_query(
        warehouse,
        feed(LIVE_EVENTS, [make_live_event(n, 5, "polled") for n in (1, 2, 3)]),
    ).awaitTermination()
    assert read_served_events() == [
        (1, "stored", "fact", at(5)),
        (2, "live", "polled", at(5)),
        (3, "live", "polled", at(5)),
    ]
    run_through(
        start_query,
        LIVE_EVENTS,
        [make_live_event(3, 6, "later")],
        [make_live_event(2, 4, "earlier"), make_live_event(3, 4, None)],
    )
    assert read_served_events()[1:] == [
        (2, "archive", None, at(4)),
        (3, "live", None, at(4)),
        (4, "archive", "dev10", None),
    ]


@pytest.mark.parametrize(("stars", "forks"), [(1, 400), (400, 1), (30, 30)])
def test_star_fork_join_distributes_hot_key_across_tasks(
    spark, as_if_huge, stars, forks
):
    stars_df, forks_df = (
        table(spark, WATCH_DETAIL, [{"actor_id": 1, "repo_id": 1}] * count)
        for count in (stars, forks)
    )
    joined_df = lifecycles.join_stars_to_forks(stars_df, forks_df).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(task for *_, task in set(rows(joined_df)))
    assert (
        rows_per_task.total() == stars * forks
        and max(rows_per_task.values()) <= stars * forks / 2
    )


def test_fork_matches_star_regardless_of_arrival_order(warehouse, feed, run_through):
    boundary_events = [
        {"actor_id": 8, "repo_id": 8, "event_id": 900 + n, "created_at": at(n)}
        for n in (4, 5, 29, 30)
    ]
    stars = [*EVENTS[:120], boundary_events[1] | {"action": "started"}]
    forks = boundary_events + EVENTS[120:]
    fork_batches = iter([forks[:60], forks[60:], []])

    def start_query(target, watch_stream):
        return lifecycles.stream_star_then_fork(
            target, watch_stream, feed(FORK_DETAIL, next(fork_batches))
        )

    run_through(start_query, WATCH_DETAIL, stars[:60], stars[60:])

    def get_join_key(event):
        return event["actor_id"], event["repo_id"]

    assert read_rows(warehouse, lifecycles.STAR_THEN_FORK) == sorted(
        (
            star["event_id"],
            fork["event_id"],
            *get_join_key(star),
            star["created_at"],
            fork["created_at"],
        )
        for star in stars
        for fork in forks
        if star["action"] == "started"
        and None not in get_join_key(star)
        and get_join_key(star) == get_join_key(fork)
        if timedelta() <= fork["created_at"] - star["created_at"] <= DAY
    )
