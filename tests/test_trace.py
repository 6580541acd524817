"""Event lookups by id: state classification and pruning of unrelated date partitions."""

from pathlib import Path

from forgelake.jobs.trace import trace_events
from forgelake.schemas import (
    EVENT_FACT,
    EVENT_RAW,
    FORK_DETAIL,
    REFUSED_EVENTS,
    WATCH,
    WATCH_DETAIL,
)
from forgelake.sources.literals import create_literal_df
from tests.samples import at, make_facts_df, files_listed, rows, corrupt_files, table

ID_BLOCK_SIZE = 1 << 24


def run_trace(warehouse, ids):
    return trace_events(
        warehouse,
        create_literal_df(
            warehouse.spark, [(key, "") for key in ids], "id long, state string"
        ),
    )


def test_trace_classifies_every_event_state(spark, warehouse):
    type_overrides = {5: "MemberEvent", 6: None}
    ids_by_table = {
        EVENT_RAW: [2, 3, 4, 5, 7],
        EVENT_FACT: [3, 4, 5, 6, 7, 8],
        WATCH_DETAIL: [3, 4, 9],
        FORK_DETAIL: [7],
        REFUSED_EVENTS: [3],
    }
    rejection_fields = {"reason": "too odd", "refused_at": at(0)}
    for spec, ids in ids_by_table.items():
        records = [
            {"id": key, "event_id": key, "type": type_overrides.get(key, WATCH)}
            | rejection_fields
            for key in ids
        ]
        warehouse.table(spec).adopt(table(spark, spec, records))
    assert rows(
        run_trace(warehouse, [*range(1, 10), 4, None]),
        "id",
        "state",
        "archive_hour",
        "parsed_at",
        "refusal",
    ) == [
        (1, "unknown", None, None, None),
        (2, "missing_fact", at(0), None, None),
        (3, "refused", at(0), at(0), "too odd"),
        (4, "replayed", at(0), at(0), None),
        (5, "loaded", at(0), None, None),
        (6, "loaded", None, None, None),
        (7, "awaiting_replay", at(0), None, None),
        (8, "raw_purged", None, None, None),
        (9, "missing_fact", None, None, None),
    ]


def test_trace_reads_only_partitions_of_requested_ids(spark, warehouse):
    history = [
        {"id": day * ID_BLOCK_SIZE, "created_at": at(days=day)}
        for day in (0, 1, 2, 30, 60, 61, 62)
    ]
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, history))
    required_partitions = ("event_date=2024-01-01", "event_date=2024-03-02")
    corrupt_files(
        path
        for path in Path(warehouse.root).rglob("*.parquet")
        if path.parent.name not in required_partitions
    )
    with files_listed(spark) as count_listed_files:
        result = rows(
            run_trace(warehouse, [-(2**63), 0, 61 * ID_BLOCK_SIZE, 2**63 - 1]),
            "id",
            "created_at",
        )
    assert result == [
        (-(2**63), None),
        (0, at(0)),
        (61 * ID_BLOCK_SIZE, at(days=61)),
        (2**63 - 1, None),
    ]
    assert count_listed_files() < len(history)


def test_trace_handles_empty_id_list_and_empty_warehouse(warehouse):
    assert rows(run_trace(warehouse, [])) == []
    assert rows(run_trace(warehouse, [1]), "id", "state") == [(1, "unknown")]
    assert not warehouse.exists()
