"""Tests that the day index prunes partitions without missing stored ids, even if it is lost or corrupt."""

import shutil
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.jobs.ingest import ingest
from forgelake.operators.manifest import HourSelection
from forgelake.operators.merge import coalesce_ranges
from forgelake.schemas import EVENT_FACT, EVENT_RAW
from forgelake.sources import files
from forgelake.sources.day_index import DayPartitionIndex
from tests.samples import (
    at,
    make_facts_df,
    files_listed,
    line,
    rows,
    corrupt_files,
    table,
)

ID_BLOCK_SIZE = 1 << 24


def make_records_for_day(day, *ids):
    return [
        {"id": event_id, "created_at": at(days=day), "archive_hour": at(days=day)}
        for event_id in ids
    ]


def find_ids_near(stored_table, min_id, max_id=None):
    return [
        event_id
        for (event_id,) in rows(stored_table.near([(min_id, max_id or min_id)]), "id")
    ]


@pytest.fixture
def stored(spark, warehouse):
    fact_table = warehouse.table(EVENT_FACT)
    fact_table.append(
        make_facts_df(
            spark, make_records_for_day(0, 100, 199) + make_records_for_day(1, 200, 299)
        )
    )
    return fact_table


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-30, 30), st.integers(0, 5)), max_size=12),
    st.integers(1, 6),
)
def test_coalesced_ranges_respect_limit_and_cover_all_ids(spans, max_ranges):
    ranges = [(low, low + length) for low, length in spans]
    result = coalesce_ranges(ranges, max_ranges)
    covered_ids, input_ids = (
        [n for low, high in id_ranges for n in range(low, high + 1)]
        for id_ranges in (result, ranges)
    )
    assert (
        len(result) <= max_ranges
        and covered_ids == sorted(set(covered_ids))
        and set(input_ids) <= set(covered_ids)
    )
    assert len(result) == max_ranges or set(input_ids) == set(covered_ids)


def test_ingest_prunes_unrelated_partitions_and_deduplicates_across_days(
    spark, warehouse, landing
):
    history = [
        record
        for day in range(-20, 0)
        for record in make_records_for_day(
            day, (day + 21) * ID_BLOCK_SIZE, (day + 21) * ID_BLOCK_SIZE + 9
        )
    ]
    for spec in (EVENT_RAW, EVENT_FACT):
        warehouse.table(spec).append(table(spark, spec, history))
    corrupt_files(
        path
        for path in Path(warehouse.root).rglob("*.parquet")
        if "=2023-12-12" not in str(path)
    )
    landing.put(
        "2024-01-01-0",
        [
            line(30 * ID_BLOCK_SIZE),
            line(ID_BLOCK_SIZE + 9),
            line(30 * ID_BLOCK_SIZE + 1),
        ],
    )
    with files_listed(spark) as get_listed_count:
        (attempt,) = ingest(warehouse, landing, HourSelection([at(0)])).attempts
    assert (
        attempt.event_count,
        attempt.inserted_count,
        attempt.raw_inserted_count,
    ) == (3, 2, 2)
    assert get_listed_count() < 20
    assert warehouse.table(EVENT_FACT).index.days_with(
        [(30 * ID_BLOCK_SIZE, 30 * ID_BLOCK_SIZE)]
    ) == ["2024-01-01"]


def test_finds_min_and_max_int64_ids(spark, stored):
    stored.append(make_facts_df(spark, make_records_for_day(1, -(2**63), 2**63 - 1)))
    assert find_ids_near(stored, -(2**63)) == [-(2**63)] and find_ids_near(
        stored, 2**63 - 1
    ) == [2**63 - 1]
    assert (
        stored.index.days_with([(150, 160)]) == ["2024-01-01"]
        and stored.index.days_with([]) == []
    )


@pytest.mark.parametrize(
    "harm", [Path.unlink, lambda path: path.write_bytes(path.read_bytes()[:30])]
)
def test_missing_or_truncated_index_falls_back_to_full_scan_and_is_rebuilt(
    spark, warehouse, stored, harm
):
    harm(Path(warehouse.root, "_index", "event_fact.json"))
    assert len(stored.index.days_with([(100, 100)])) == 2 and find_ids_near(
        stored, 100
    ) == [100]
    stored.append(make_facts_df(spark, make_records_for_day(0, 400)))
    assert stored.index.days_with([(100, 100)]) == ["2024-01-01"] and find_ids_near(
        stored, 199, 400
    ) == [199, 200, 299, 400]


def test_externally_added_partition_is_scanned(spark, stored):
    make_facts_df(spark, make_records_for_day(5, 150)).write.parquet(
        f"{stored.path}/event_date=2024-01-06"
    )
    assert find_ids_near(stored, 150) == [150]


def test_ids_are_indexed_as_soon_as_rows_are_visible(
    spark, warehouse, stored, monkeypatch
):
    original_record = DayPartitionIndex.record

    def crash_before_finishing(index, ranges, *, finished):
        if finished:
            raise KeyboardInterrupt
        original_record(index, ranges, finished=finished)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DayPartitionIndex, "record", crash_before_finishing)
        stored.append(make_facts_df(spark, make_records_for_day(0, 7)))
    assert find_ids_near(stored, 7) == [7]
    warehouse.bookmark("job", [EVENT_FACT]).advance()
    assert warehouse.bookmark("job", [EVENT_FACT]).changed_days(EVENT_FACT) == {
        "2024-01-01"
    }


def test_append_interrupted_between_partitions_recovers_without_duplicates(
    spark, stored, monkeypatch
):
    original_move, moved_files = files.move, []

    def move_one_data_file(session, source, target):
        if moved_files and source.endswith(".parquet"):
            raise KeyboardInterrupt
        moved_files.extend([source] * source.endswith(".parquet"))
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", move_one_data_file)
        stored.append(
            make_facts_df(
                spark, make_records_for_day(0, 1) + make_records_for_day(1, 2)
            )
        )
    assert len(find_ids_near(stored, 1, 2)) == 1
    stored.insert_missing(
        make_facts_df(spark, make_records_for_day(0, 1) + make_records_for_day(1, 2))
    )
    assert rows(stored.read(), "id") == [(n,) for n in (1, 2, 100, 199, 200, 299)]


def test_bookmark_reports_written_and_purged_partitions_until_advanced(
    spark, warehouse, stored
):
    def load_bookmark():
        return warehouse.bookmark("job", [EVENT_FACT, EVENT_RAW])

    warehouse.table(EVENT_RAW).append(
        table(
            spark,
            EVENT_RAW,
            make_records_for_day(7, 150) + make_records_for_day(8, 250),
        )
    )
    assert load_bookmark().changed_days(EVENT_FACT) == {"2024-01-01", "2024-01-02"}
    load_bookmark().advance()
    stored.insert_missing(make_facts_df(spark, make_records_for_day(1, 200)))
    assert load_bookmark().changed_days(EVENT_FACT) == set()

    stale_bookmark = load_bookmark()
    stored.append(make_facts_df(spark, make_records_for_day(0, 150)))
    stale_bookmark.advance()
    assert load_bookmark().changed_days(EVENT_FACT) == {"2024-01-01"}
    assert load_bookmark().days_reached(EVENT_RAW, by=[EVENT_FACT]) == {"2024-01-08"}

    load_bookmark().advance()
    shutil.rmtree(Path(stored.path, "event_date=2024-01-02"))
    assert load_bookmark().changed_days(EVENT_FACT) == {"2024-01-02"}
    assert load_bookmark().days_reached(EVENT_RAW, by=[EVENT_FACT]) == {"2024-01-09"}
