"""Tests for backfills, repairs, summary refreshes and fact table schema evolution."""

import pytest

from forgelake.jobs import evolve, repair, summaries
from forgelake.jobs.backfill import backfill, find_unprocessed_events
from forgelake.schemas import (
    EVENT_FACT,
    EVENT_RAW,
    FORK,
    ISSUES,
    PULL_REQUEST,
    PUSH,
    REFUSED_EVENTS,
    WATCH,
    WATCH_DETAIL,
)
from forgelake.sources.literals import create_literal_df
from forgelake.sources.warehouse import Warehouse
from tests.samples import at, column, make_facts_df, line, rows, table


def raw_event(event_id, event_type, hour, payload=None):
    raw_json = line(event_id, event_type, payload=payload)
    return {
        "id": event_id,
        "type": event_type,
        "created_at": at(hour),
        "archive_hour": at(hour),
        "raw_event": raw_json,
    }


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse where event 3 has no fact row and event 4 has a synthetic malformed merge timestamp."""
    events = [
        raw_event(1, WATCH, 0, {"action": "started"}),
        raw_event(2, WATCH, 5, {"action": "stopped"}),
        raw_event(3, WATCH, 2),
        raw_event(4, PULL_REQUEST, 3, {"pull_request": {"merged_at": "soon"}}),
        raw_event(5, PUSH, 1),
        raw_event(6, "MemberEvent", 0),
    ]
    warehouse.table(EVENT_RAW).append(table(spark, EVENT_RAW, events))
    warehouse.table(EVENT_FACT).append(
        make_facts_df(spark, [{"id": n} for n in (1, 2, 4, 5, 6)])
    )
    stale_details = [
        {"event_id": 1, "created_at": at(-3), "action": ""},
        {"event_id": 9},
    ]
    warehouse.table(WATCH_DETAIL).adopt(table(spark, WATCH_DETAIL, stale_details))
    return warehouse


def test_backfill_upserts_details_and_quarantines_rejects_until_resolved(spark, loaded):
    assert rows(find_unprocessed_events(loaded), "id") == [(2,), (3,), (4,), (5,)]
    assert rows(backfill(loaded, clock=at(9))) == [
        (FORK, 0, 0, 0, 0),
        (ISSUES, 0, 0, 0, 0),
        (PULL_REQUEST, 0, 0, 1, 0),
        (PUSH, 1, 1, 0, 1),
        (WATCH, 2, 1, 1, 3),
    ]
    assert rows(
        loaded.read(WATCH_DETAIL), "event_id", "created_at", "action", "parsed_at"
    ) == [
        (1, at(0), "started", at(9)),
        (2, at(5), "stopped", at(9)),
        (9, at(0), None, at(0)),
    ]
    assert rows(loaded.read(REFUSED_EVENTS), "event_id", "reason") == [
        (3, "missing_fact"),
        (4, "malformed_merged_at"),
    ]
    assert find_unprocessed_events(loaded).isEmpty()

    loaded.table(EVENT_FACT).append(make_facts_df(spark, [{"id": 3}]))
    assert rows(backfill(loaded, [WATCH])) == [(WATCH, 3, 1, 0, 4)]
    assert rows(loaded.read(REFUSED_EVENTS), "event_id") == [(4,)]


def test_partial_backfill_leaves_other_rows_unchanged(loaded):
    assert rows(backfill(loaded, [WATCH], limit=0)) == [(WATCH, 0, 0, 0, 2)]
    report_df = backfill(loaded, [WATCH, PUSH, WATCH], limit=3, clock=at(9))
    assert rows(report_df) == [(PUSH, 1, 1, 0, 1), (WATCH, 1, 0, 1, 2)]
    backfill(loaded, [WATCH], from_hour=at(5), clock=at(10))
    assert rows(loaded.read(WATCH_DETAIL), "event_id", "parsed_at") == [
        (1, at(9)),
        (2, at(10)),
        (9, at(0)),
    ]


def test_backfill_sums_counts_across_batches(spark, warehouse):
    events = [
        raw_event(n, WATCH, 0) | {"archive_hour": at(days=n // 2)} for n in (1, 2, 3)
    ]
    warehouse.table(EVENT_RAW).append(table(spark, EVENT_RAW, events))
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, [{}, {}]))
    assert rows(backfill(warehouse, [WATCH], days_per_wave=1)) == [(WATCH, 2, 2, 1, 2)]


def test_repair_inserts_rows_and_fills_nulls_preserving_values_and_added_columns(
    spark, warehouse
):
    # Events 4 and 5 have synthetic invalid records: truncated JSON and a mismatched ID.
    raw_lines = [line(1), line(2), line(3), "{cut", line(99)]
    warehouse.table(EVENT_RAW).append(
        table(spark, EVENT_RAW, [{"raw_event": text} for text in raw_lines])
    )
    complete_fact = {
        "actor_id": 1,
        "actor_login": "",
        "repo_id": 1,
        "repo_name": "kept/x",
        "type": PUSH,
    }
    warehouse.table(EVENT_FACT).append(
        make_facts_df(
            spark,
            [complete_fact, {"actor_login": ""}, {"id": 4}, complete_fact | {"id": 6}],
        )
    )
    evolve.enrich_facts(warehouse)

    assert rows(
        repair.repair_facts(warehouse), "id", "outcome", "actor_login", "repo_name"
    ) == [
        (1, "unchanged", "", "kept/x"),
        (2, "filled", "", "org7/repo7"),
        (3, "inserted", "dev10", "org7/repo7"),
        (4, "refused", None, None),
        (5, "refused", None, None),
    ]
    assert column(warehouse.read(evolve.EXTENDED_FACT), "repo_owner", by="id") == [
        "kept",
        None,
        None,
        None,
        "kept",
    ]
    repaired_rows = rows(warehouse.read(evolve.EXTENDED_FACT))
    assert set(rows(repair.repair_facts(warehouse), "outcome")) == {
        ("unchanged",),
        ("refused",),
    }
    assert rows(warehouse.read(evolve.EXTENDED_FACT)) == repaired_rows
    assert rows(warehouse.read(repair.UNUSABLE_RAW), "id", "reason") == [
        (4, "json"),
        (5, "other_id"),
    ]


def test_repair_result_is_independent_of_batch_size(spark, tmp_path):
    events = [raw_event(n, WATCH, 24 * n) for n in (1, 2)]
    results = []
    for days_per_batch in (1, 2):
        warehouse = Warehouse(spark, tmp_path / str(days_per_batch))
        assert rows(repair.repair_facts(warehouse)) == []
        warehouse.table(EVENT_RAW).append(table(spark, EVENT_RAW, events))
        warehouse.table(EVENT_FACT).append(make_facts_df(spark, [{"id": 2}]))
        outcomes = rows(repair.repair_facts(warehouse, days_per_wave=days_per_batch))
        results.append((outcomes, rows(warehouse.read(EVENT_FACT))))
    assert results[0] == results[1] and [row[1] for row in results[0][0]] == [
        "inserted",
        "filled",
    ]


def test_refresh_fully_recomputes_only_the_local_day_of_a_late_event(spark, warehouse):
    def append_facts(first_id, *hours):
        records = [
            {"id": n, "repo_id": 1, "created_at": at(hour)}
            for n, hour in enumerate(hours, first_id)
        ]
        warehouse.table(EVENT_FACT).append(make_facts_df(spark, records))

    append_facts(1, 15, 16, 39, 40)
    summaries.build_summary(warehouse, summaries.REPO_DAILY)
    append_facts(5, 20, 41)
    warehouse.table(EVENT_RAW).append(
        table(spark, EVENT_RAW, [raw_event(5, PUSH, 20) | {"archive_hour": at(90)}])
    )
    summaries.refresh_summaries(warehouse, from_hour=at(90))
    assert column(
        warehouse.read(summaries.REPO_DAILY.table), "event_count", by="day"
    ) == [1, 3, 1]


def test_late_arriving_events_update_hourly_summary_idempotently(spark, warehouse):
    existing_facts = [{"actor_id": 10}, {"actor_id": 11}, {"created_at": at(days=3)}]
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, existing_facts))
    summaries.build_summary(warehouse, summaries.HOURLY)
    raw_lines = [line(1, None), line(7, None), line(7, PUSH), "{cut", line(8, WATCH)]
    schema = "archive_hour timestamp, line_order bigint, line string"
    lines_df = create_literal_df(
        spark, [(at(days=3), n, text) for n, text in enumerate(raw_lines)], schema
    )
    assert rows(summaries.ingest_archive_lines(warehouse, lines_df)) == [
        (at(0), WATCH, 1),
        (at(0), None, 1),
    ]
    assert rows(summaries.ingest_archive_lines(warehouse, lines_df)) == []
    assert rows(
        warehouse.read(summaries.HOURLY.table), *summaries.HOURLY.table.columns
    ) == [
        (at(0), WATCH, 1, 1, 1),
        (at(0), None, 3, 2, 1),
        (at(days=3), None, 1, 0, 0),
    ]


def test_summary_rebuild_replaces_all_existing_rows(spark, warehouse):
    for day in (0, 1):
        events_df = make_facts_df(spark, [{"repo_id": day, "created_at": at(days=day)}])
        assert rows(
            summaries.build_summary(warehouse, summaries.REPO_DAILY, events_df),
            "repo_id",
        ) == [(day,)]


def test_fact_schema_evolution_is_in_place_and_idempotent(spark, warehouse):
    existing_facts = [
        {"repo_id": 1, "repo_name": "/x"},
        {"repo_id": 1, "repo_name": " Own er/a/b", "language": "Go", "org_id": 5},
        {"repo_id": 1, "repo_name": "plain"},
        {"repo_id": 1, "created_at": at(days=1)},
        {"language": ""},
        {},
    ]
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, existing_facts))
    payloads = {3: {"forkee": {"language": "C"}}, 4: {"forkee": {"language": 7}}}
    warehouse.table(EVENT_RAW).append(
        table(spark, EVENT_RAW, [raw_event(n, FORK, 0, p) for n, p in payloads.items()])
    )

    states = []
    for _ in range(2):
        evolve.enrich_facts(warehouse)
        evolve.fill_languages(warehouse)
        states.append(rows(warehouse.read(evolve.EXTENDED_FACT)))
    assert states[0] == states[1]
    evolved_df = warehouse.read(evolve.EXTENDED_FACT)
    assert column(evolved_df, "language", by="id") == [None, "Go", "C", "Go", "", None]
    assert column(evolved_df, "language_source", by="id") == [
        None,
        "stored",
        "raw",
        "repo",
        "stored",
        None,
    ]
    assert column(evolved_df, "repo_owner", by="id") == [
        None,
        " Own er",
        None,
        None,
        None,
        None,
    ]
    assert column(evolved_df, "is_org_repo", by="id") == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert column(evolved_df, "ingested_at", by="id") == [
        None,
        None,
        at(0),
        at(0),
        None,
        None,
    ]
    unchanged_columns = [name for name in EVENT_FACT.columns if name != "language"]
    assert rows(warehouse.read(EVENT_FACT), *unchanged_columns) == rows(
        make_facts_df(spark, existing_facts), *unchanged_columns
    )
