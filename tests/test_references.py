"""Tests for referential integrity: a fact row cannot be deleted while a detail row references it."""

from pathlib import Path

import pytest

from forgelake.schemas import EVENT_FACT, WATCH_DETAIL
from forgelake.sources.table import ConstraintError
from tests.samples import at, make_facts_df, rows, corrupt_files, table


def make_event(event_id, day):
    return {"id": event_id, "event_id": event_id, "created_at": at(days=day)}


@pytest.fixture
def stored(spark, warehouse):
    fact_table = warehouse.table(EVENT_FACT)
    fact_table.append(
        make_facts_df(spark, [make_event(1, 0), make_event(2, 0), make_event(3, 1)])
    )
    warehouse.table(WATCH_DETAIL).append(table(spark, WATCH_DETAIL, [make_event(1, 9)]))
    return fact_table


def test_writes_that_delete_a_referenced_fact_are_rejected(spark, warehouse, stored):
    index_before = stored.index.days()
    writes = [
        lambda: stored.upsert(
            make_facts_df(spark, [make_event(4, 1)]),
            remove=make_facts_df(spark, [make_event(1, 0)]),
        ),
        lambda: stored.overwrite(make_facts_df(spark, [make_event(2, 0)])),
        lambda: stored.rebuild(make_facts_df(spark, [])),
    ]
    for write in writes:
        with pytest.raises(ConstraintError, match="watch_detail refers to"):
            write()
    stored.recover()
    assert (
        rows(stored.read(), "id") == [(1,), (2,), (3,)]
        and stored.index.days() == index_before
    )


def test_rebuild_moves_referenced_and_deletes_unreferenced_facts_without_reading_details(
    spark, warehouse, stored
):
    corrupt_files(Path(warehouse.root, WATCH_DETAIL.name).rglob("*.parquet"))
    stored.rebuild(make_facts_df(spark, [make_event(1, 5)]))
    assert rows(stored.read(), "id", "created_at") == [(1, at(days=5))]
