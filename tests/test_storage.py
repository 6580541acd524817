"""Stored tables: key constraints, upserts, and crash recovery."""

import random
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from forgelake.operators import merge
from forgelake.schemas import (
    CORE_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    INGEST_LOG,
    WATCH_DETAIL,
)
from forgelake.sources.literals import create_literal_df
from forgelake.sources.scratch import Scratch, get_shared_folder
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.table import ConstraintError, StoredTable
from forgelake.sources.working_copy import WorkingCopy
from tests.samples import at, make_facts_df, rows, table


def make_watch_details_df(spark, *records):
    return table(
        spark,
        WATCH_DETAIL,
        [{"event_id": n, "created_at": at(days=d), "action": a} for n, d, a in records],
    )


def read_rows(stored_table):
    return [
        (n, time.day - 1, action)
        for n, time, action in rows(
            stored_table.read(), "event_id", "created_at", "action"
        )
    ]


def list_data_files(stored_table):
    return set(Path(stored_table.path).rglob("*.parquet"))


@pytest.fixture
def stored(spark, warehouse):
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, [{}] * 9))
    watch_table = warehouse.table(WATCH_DETAIL)
    watch_table.append(
        make_watch_details_df(spark, (1, 0, "a"), (2, 0, "b"), (3, 1, "c"), (4, 2, "d"))
    )
    return watch_table


def test_new_tables_are_empty_and_persist_their_schema(spark, warehouse):
    warehouse.set_up()
    for spec in CORE_TABLES:
        on_disk = spark.read.parquet(warehouse.table(spec).path)
        assert (
            on_disk.schema.fields[: len(spec.columns)]
            == spec.schema.toNullable().fields
        )
        assert warehouse.read(spec).isEmpty()


def test_added_column_uses_default_for_existing_rows(spark, warehouse):
    log = warehouse.table(INGEST_LOG)
    old_spec = replace(
        INGEST_LOG,
        ddl=INGEST_LOG.ddl.replace("raw_inserted_count int not null,", ""),
        defaults={},
    )
    warehouse.table(old_spec).append(table(spark, old_spec, [{"status": "success"}]))
    assert rows(log.read(), "status", "raw_inserted_count") == [("success", 0)]


def test_upsert_replaces_whole_rows_without_rewriting_other_partitions(spark, stored):
    other_partition_files = {
        path for path in list_data_files(stored) if "2024-01-01" not in str(path)
    }
    stored.upsert(make_watch_details_df(spark, (1, 0, None), (5, 0, "e")))
    assert read_rows(stored) == [
        (1, 0, None),
        (2, 0, "b"),
        (3, 1, "c"),
        (4, 2, "d"),
        (5, 0, "e"),
    ]
    assert len(other_partition_files) == 2 and other_partition_files < list_data_files(
        stored
    )


def test_upsert_inserts_new_keys_without_rewriting_existing_files(spark, stored):
    files_before = list_data_files(stored)
    assert stored.upsert(make_watch_details_df(spark, (5, 0, "e"), (6, 7, "f"))) == {
        (False,): 2
    }
    assert files_before < list_data_files(stored)

    other_partition_files = {
        path for path in list_data_files(stored) if "2024-01-02" not in str(path)
    }
    counts = stored.upsert(
        make_watch_details_df(spark, (3, 0, "x"), (7, 1, "x"), (8, 2, "y")),
        count_by=["action"],
    )
    assert counts == {
        ("x", True): 1,
        ("x", False): 1,
        ("y", False): 1,
    } and other_partition_files < list_data_files(stored)
    assert [row[:2] for row in read_rows(stored)] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 2),
        (5, 0),
        (6, 7),
        (7, 1),
        (8, 2),
    ]


def test_writes_reject_detail_rows_without_parent_fact(spark, warehouse, stored):
    files_before = list_data_files(stored)
    for write in (
        stored.append,
        stored.insert_missing,
        stored.upsert,
        stored.overwrite,
        stored.rebuild,
    ):
        with pytest.raises(ConstraintError, match="a key that event_fact lacks"):
            write(
                make_watch_details_df(spark, (9, 3, "has a fact"), (10, 3, "has none"))
            )
    assert list_data_files(stored) == files_before and not list(
        Path(warehouse.root).glob("_staging/*/*")
    )
    stored.adopt(make_watch_details_df(spark, (10, 3, "stored elsewhere")))
    assert read_rows(stored)[-1] == (10, 3, "stored elsewhere")


def test_upsert_rejects_rows_missing_from_supplied_parent_keys(
    spark, warehouse, stored
):
    rows_before = read_rows(stored)
    fact_ids = warehouse.read(EVENT_FACT).select("id")
    with pytest.raises(ConstraintError, match="a key that event_fact lacks"):
        stored.upsert(
            make_watch_details_df(spark, (9, 3, "has a fact"), (10, 3, "has none")),
            parent_keys=fact_ids,
        )
    stored.upsert(
        make_watch_details_df(spark, (8, 3, "has a fact")), parent_keys=fact_ids
    )
    assert read_rows(stored) == [*rows_before, (8, 3, "has a fact")]


def test_single_raw_data_file_is_split_across_read_tasks(spark, warehouse, settings):
    # The synthetic payloads are random so that they compress poorly.
    rng = random.Random(1)
    raw_table = warehouse.table(EVENT_RAW)
    raw_table.append(
        table(
            spark,
            EVENT_RAW,
            [{"raw_event": rng.randbytes(1000).hex()} for _ in range(5000)],
        )
    )
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    assert len(list_data_files(raw_table)) == 1
    assert raw_table.read().select(spark_partition_id()).distinct().count() > 1


def test_journal_returns_latest_row_per_key_without_invalidating_readers(
    spark, warehouse
):
    def log_status(status, *hours):
        log.append(
            table(
                spark,
                INGEST_LOG,
                [{"archive_hour": at(hour), "status": status} for hour in hours],
            )
        )

    log = warehouse.table(INGEST_LOG)
    log_status("running", 0, 1)
    earlier_df = log.read()
    log_status("success", 0)
    log_status("failed", 1)
    assert rows(earlier_df, "status") == [("running",)] * 2
    assert rows(log.read(), "archive_hour", "status") == [
        (at(0), "success"),
        (at(1), "failed"),
    ]
    log.fold()
    log_status("running", 1)
    for current_df in (log.read(), spark.sql(f"SELECT * FROM {log.relation()}")):
        assert rows(current_df, "archive_hour", "status") == [
            (at(0), "success"),
            (at(1), "running"),
        ]
    assert len(list_data_files(log)) == 2


def test_upsert_across_partitions_leaves_no_stale_row_even_in_emptied_partition(
    spark, stored
):
    stored.upsert(make_watch_details_df(spark, (3, 5, "moved"), (1, 5, "moved")))
    assert read_rows(stored) == [
        (1, 5, "moved"),
        (2, 0, "b"),
        (3, 5, "moved"),
        (4, 2, "d"),
    ]
    assert rows(spark.read.parquet(stored.path), "event_id") == [(1,), (2,), (3,), (4,)]
    stored.upsert(
        make_watch_details_df(spark, (3, 1, "back")),
        remove=make_watch_details_df(spark, (4, 2, None), (9, 2, None)),
    )
    assert read_rows(stored) == [(1, 5, "moved"), (2, 0, "b"), (3, 1, "back")]


def test_constraint_violations_are_rejected(spark, stored):
    rows_before = read_rows(stored)
    for write in (stored.upsert, stored.insert_missing):
        with pytest.raises(ValueError, match="repeat"):
            write(make_watch_details_df(spark, (7, 0, "x"), (7, 1, "y")))
    with pytest.raises(Exception, match="parsed_at must not be null"):
        stored.upsert(table(spark, WATCH_DETAIL, [{"parsed_at": None}]))
    with pytest.raises(ValueError, match="requires the column parsed_at"):
        stored.append(make_watch_details_df(spark, (7, 0, "x")).drop("parsed_at"))
    assert read_rows(stored) == rows_before


def test_crash_during_partition_swap_loses_no_data(spark, stored, monkeypatch):
    def crash_after_deleting_partition(self, *_):
        shutil.rmtree(Path(self.path, "event_date=2024-01-01"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "_publish", crash_after_deleting_partition)
        stored.upsert(make_watch_details_df(spark, (1, 0, "new")))
    stored.upsert(make_watch_details_df(spark, (2, 0, "newer")))
    stored.recover()
    assert read_rows(stored) == [
        (1, 0, "new"),
        (2, 0, "newer"),
        (3, 1, "c"),
        (4, 2, "d"),
    ]


def test_recovery_clears_old_partition_of_moved_row(spark, stored, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_write_empty", lambda *_: 1 / 0)
        stored.upsert(make_watch_details_df(spark, (3, 5, "moved")))
    stored.recover()
    assert read_rows(stored) == [(1, 0, "a"), (2, 0, "b"), (3, 5, "moved"), (4, 2, "d")]


def test_range_filter_with_many_ranges_excludes_gap_after_outlier_id(spark):
    ranges = [
        (7, 7),
        *((9000 + 10 * day, 9005 + 10 * day) for day in range(40)),
        (9001, 9002),
    ]
    matched_ids = {
        event_id
        for (event_id,) in rows(
            spark.range(10_000).filter(merge.range_filter("id", ranges))
        )
    }
    assert (
        {event_id for low, high in ranges for event_id in range(low, high + 1)}
        <= matched_ids
        <= {7, *range(9000, 9396)}
    )


def test_recovery_with_older_schema_preserves_added_columns(
    spark, warehouse, stored, monkeypatch
):
    evolved_table = warehouse.table(
        replace(WATCH_DETAIL, ddl=f"{WATCH_DETAIL.ddl}, note string")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_publish", lambda *_: 1 / 0)
        evolved_table.overwrite(stored.read().selectExpr("*", "'added' as note"))
    stored.recover()
    assert rows(evolved_table.read(), "note") == [("added",)] * 4


def test_rebuild_replaces_all_rows_and_preserves_unrelated_files(
    spark, warehouse, stored
):
    log = warehouse.table(INGEST_LOG)
    log.append(table(spark, INGEST_LOG, [{"status": "success"}]))
    for target, new_rows in [
        (stored, make_watch_details_df(spark, (9, 1, "x"))),
        (log, table(spark, INGEST_LOG, [])),
    ]:
        unrelated_file = Path(target.path, "_notes.txt")
        unrelated_file.touch()
        target.rebuild(new_rows)
        assert (
            rows(target.read(), *new_rows.columns) == rows(new_rows)
            and unrelated_file.exists()
        )


def test_append_does_not_commit_orphaned_output_of_killed_append(spark, stored):
    orphaned_task_dir = Path(
        stored.path,
        "_temporary/0/task_202401010000_0001_m_000000/event_date=2024-01-01",
    )
    make_watch_details_df(spark, (5, 0, "e")).write.parquet(str(orphaned_task_dir))
    stored.append(make_watch_details_df(spark, (5, 0, "e")))
    assert [event_id for event_id, _, _ in read_rows(stored)] == [1, 2, 3, 4, 5]


def test_insert_new_keeps_earliest_row_per_new_key(spark):
    existing = create_literal_df(spark, [(1,)], "id int")
    records = [
        (1, 0, 0, "stored"),
        (2, 1, 0, "later"),
        (2, 0, 9, "first"),
        (3, 2, 2, "later"),
        (3, 2, 1, "first"),
    ]
    incoming = create_literal_df(
        spark, records, "id int, hour int, line int, note string"
    )
    inserted = merge.insert_new(existing, incoming, "id", ["hour", "line"])
    assert rows(inserted, "id", "note") == [(2, "first"), (3, "first")]


def test_working_copy_appends_to_snapshot_facts_without_copying_them(spark, tmp_path):
    make_facts_df(spark, [{}, {}]).write.parquet(str(tmp_path / "event_fact.parquet"))
    fact_table = WorkingCopy(Snapshot(spark, tmp_path), [EVENT_FACT]).table(EVENT_FACT)
    fact_table.append(make_facts_df(spark, [{"id": 3}]))
    assert rows(fact_table.read(), "id") == [(1,), (2,), (3,)]
    assert spark.read.parquet(fact_table.path).count() == 1
    with pytest.raises(ValueError, match="only be appended"):
        fact_table.upsert(make_facts_df(spark, [{}]))


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(shared_folder.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        assert len(set(shared_folder.iterdir()) - entries_before) == 1
    assert set(shared_folder.iterdir()) == entries_before


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
