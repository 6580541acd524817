"""Ingestion tests using real gzip files. The malformed lines and truncated files are synthetic."""

import gzip
import json
import random
from pathlib import Path

import pytest

from forgelake.jobs.ingest import ingest, ingest_permissive
from forgelake.operators.manifest import HourSelection
from forgelake.schemas import EVENT_FACT, EVENT_RAW, INGEST_LOG, REJECTED_LINES
from forgelake.sources import landing as landing_module
from forgelake.sources.table import StoredTable
from tests.samples import at, make_facts_df, line, rows


def hours(start_hour, end_hour):
    return HourSelection(start=at(start_hour), end=at(end_hour))


def get_outcomes(report):
    return [
        (a.status, a.event_count, a.inserted_count, a.raw_inserted_count)
        for a in report.attempts
    ]


def ids(warehouse, spec):
    return [event_id for (event_id,) in rows(warehouse.read(spec), "id")]


def make_actor_line(login, event_id):
    return line(event_id, actor={"id": 1, "login": login})


def test_ingest_is_logged_and_reruns_preserve_existing_events_even_when_forced(
    warehouse, landing
):
    landing.put(
        "2024-01-01-0",
        [
            make_actor_line("first\0", 1),
            " \t",
            line(2).replace(", ", ",\r"),
            make_actor_line("second", 1),
        ],
    )
    assert get_outcomes(ingest(warehouse, landing, hours(0, 0), clock=at(9))) == [
        ("success", 3, 2, 2)
    ]
    expected_log = [
        (
            at(0),
            f"{landing.folder}/2024-01-01-0.json.gz",
            "success",
            3,
            2,
            2,
            None,
            at(9),
            at(9),
        )
    ]
    assert rows(warehouse.read(INGEST_LOG)) == expected_log

    landing.put("2024-01-01-0", [make_actor_line("republished", 1), line(3)])
    assert get_outcomes(ingest(warehouse, landing, hours(0, 0))) == []
    assert rows(warehouse.read(INGEST_LOG)) == expected_log
    assert get_outcomes(ingest(warehouse, landing, hours(0, 0), force=True)) == [
        ("success", 2, 1, 1)
    ]

    assert rows(warehouse.read(EVENT_FACT), "id", "actor_login") == [
        (1, "first"),
        (2, "dev10"),
        (3, "dev10"),
    ]
    _, hour, ingested_at, raw_event = rows(
        warehouse.read(EVENT_RAW), "id", "archive_hour", "ingested_at", "raw_event"
    )[0]
    assert (hour, ingested_at, json.loads(raw_event)) == (
        at(0),
        at(9),
        json.loads(make_actor_line("first", 1)),
    )


def test_failed_hour_writes_no_events_is_isolated_and_can_be_retried(
    warehouse, landing
):
    landing.put(
        "2024-01-01-0",
        [make_actor_line("failed hour", 1), "", line(2), "{cut", line(3), line("x")],
    )
    landing.put("2024-01-01-1", [])
    landing.put("2024-01-01-2", [line(4)], suffix=".json.gz.tmp")
    landing.put("2024-01-01-3", [line(5)], cut_bytes=3)
    landing.put("2024-01-01-4", [make_actor_line("good hour", 1)])
    report = ingest(warehouse, landing, hours(0, 4))
    failed = ("failed", 0, 0, 0)
    assert get_outcomes(report) == [
        ("failed", 2, 0, 0),
        ("success", 0, 0, 0),
        failed,
        failed,
        ("success", 1, 1, 1),
    ]
    reasons = [
        "line 4 fails the json check",
        "has not landed",
        "cannot be read to its end",
    ]
    assert all(
        reason in attempt.error_message
        for reason, attempt in zip(reasons, report.failed, strict=True)
    )
    assert rows(warehouse.read(EVENT_FACT), "id", "actor_login") == [(1, "good hour")]

    landing.put("2024-01-01-0", [line(1), line(2)])
    landing.put("2024-01-01-3", [line(5)])
    report = ingest(warehouse, landing, HourSelection(retry_failed=True))
    assert get_outcomes(report) == [("success", 2, 1, 1), failed, ("success", 1, 1, 1)]
    assert rows(
        warehouse.read(INGEST_LOG).filter("error_message is not null"), "archive_hour"
    ) == [(at(2),)]
    assert ids(warehouse, EVENT_FACT) == ids(warehouse, EVENT_RAW) == [1, 2, 5]


def test_detects_all_truncated_files_and_decompresses_valid_files_once(
    warehouse, landing, monkeypatch
):
    truncated_bytes_by_hour = {1: 1, 2: 8, 4: 20, 5: 60, 7: 9}
    files_read = []
    original_text = landing._text
    monkeypatch.setattr(
        landing,
        "_text",
        lambda hour_files, strict: files_read.extend(hour_files)
        or original_text(hour_files, strict),
    )
    for hour in range(8):
        landing.put(
            f"2024-01-01-{hour}",
            [line(hour)],
            cut_bytes=truncated_bytes_by_hour.get(hour, 0),
        )
    report = ingest(warehouse, landing, hours(0, 7))
    assert [attempt.archive_hour for attempt in report.failed] == list(
        map(at, truncated_bytes_by_hour)
    )
    assert ids(warehouse, EVENT_FACT) == [0, 3, 6]
    assert [
        [file.hour for file in files_read].count(at(hour)) for hour in (0, 3, 6)
    ] == [1, 1, 1]


def test_loads_valid_gzip_edge_cases_and_rejects_corrupt_files(warehouse, landing):
    def compress_lines(*lines, end="\n"):
        return gzip.compress(("\n".join(lines) + end).encode())

    rng = random.Random(1)
    large_gzip = compress_lines(
        *(make_actor_line(rng.randbytes(200).hex(), n) for n in range(100, 2100))
    )
    small_gzip = compress_lines(line(9))
    valid_gzips = [
        compress_lines(line(1)) + compress_lines(line(2)),
        compress_lines(line(3), end=""),
        compress_lines(line(4), "", "", end="\r\n"),
    ]
    bad_checksum_gzips = [
        content[:-8] + bytes(4) + content[-4:] for content in (large_gzip, small_gzip)
    ]
    corrupt_gzips = [
        *bad_checksum_gzips,
        large_gzip[: len(large_gzip) // 2],
        small_gzip + small_gzip[:30],
        bytes(50),
        b"\x1f",
    ]
    for hour, content in enumerate(valid_gzips + corrupt_gzips):
        Path(landing.folder, f"2024-01-01-{hour}.json.gz").write_bytes(content)
    report = ingest(warehouse, landing, hours(0, 8))
    assert get_outcomes(report)[3:] == [("failed", 0, 0, 0)] * 6 and ids(
        warehouse, EVENT_FACT
    ) == [1, 2, 3, 4]


def test_detects_checksum_mismatch_when_trailer_crosses_read_buffer_boundary(
    warehouse, landing
):
    def make_padded_gzip(event_id, size):
        unpadded = gzip.compress(f"{line(event_id)}\n".encode(), compresslevel=0)
        # Set the FNAME header flag and add a file name that pads the file to the requested size.
        return (
            unpadded[:3]
            + b"\x08"
            + unpadded[4:10]
            + b"n" * (size - len(unpadded) - 1)
            + b"\0"
            + unpadded[10:]
        )

    buffer_size = 1 << 16
    corrupt_gzips = [
        make_padded_gzip(9, buffer_size + extra_bytes).replace(b"dev10", b"dev11")
        for extra_bytes in (0, 5, 8, 9)
    ]
    for hour, content in enumerate(
        [make_padded_gzip(1, buffer_size + 6), *corrupt_gzips]
    ):
        Path(landing.folder, f"2024-01-01-{hour}.json.gz").write_bytes(content)
    report = ingest(warehouse, landing, hours(0, 4))
    assert get_outcomes(report) == [("success", 1, 1, 1), *[("failed", 0, 0, 0)] * 4]


def test_interrupted_read_fails_hour_even_if_file_is_valid(landing):
    landing.put("2024-01-01-0", [line(1), line(2)])
    assert (
        "interrupted"
        in landing.damage(landing.hour_files(), {at(0): len(line(1)) + 1})[at(0)]
    )
    assert landing.damage(landing.hour_files(), {at(0): 2 * len(line(1)) + 2}) == {}


@pytest.mark.parametrize("hours_per_wave", [1, 10])
def test_deduplication_keeps_earliest_hour_regardless_of_file_name_order(
    warehouse, landing, hours_per_wave
):
    landing.put("2024-01-01-10", [make_actor_line("ten", 1)])
    landing.put("2024-01-01-9", [line(2), make_actor_line("nine", 1)])
    report = ingest(warehouse, landing, hours(9, 10), hours_per_wave=hours_per_wave)
    assert get_outcomes(report) == [("success", 2, 2, 2), ("success", 1, 0, 0)]
    assert rows(warehouse.read(EVENT_FACT).filter("id = 1"), "actor_login") == [
        ("nine",)
    ]


def test_large_file_is_parsed_in_parallel_and_preserves_line_order(
    warehouse, landing, monkeypatch
):
    monkeypatch.setattr(landing_module, "BYTES_PER_TASK", 1)
    landing.put(
        "2024-01-01-0", [make_actor_line(f"line {n}", n % 3) for n in range(300)]
    )
    assert landing.lines(landing.hour_files()).rdd.getNumPartitions() > 1
    ingest(warehouse, landing, hours(0, 0))
    assert rows(warehouse.read(EVENT_FACT), "id", "actor_login") == [
        (n, f"line {n}") for n in range(3)
    ]


def test_ids_are_deduplicated_across_partitions_independently_per_table(
    spark, warehouse, landing
):
    warehouse.table(EVENT_FACT).append(
        make_facts_df(spark, [{"id": 1, "created_at": at(days=-400)}])
    )
    landing.put("2024-01-01-0", [line(1)])
    assert get_outcomes(ingest(warehouse, landing, hours(0, 0))) == [
        ("success", 1, 0, 1)
    ]


@pytest.mark.parametrize(
    ("failure", "status"), [(KeyboardInterrupt, "running"), (OSError, "failed")]
)
def test_rerun_recovers_from_failure_between_raw_and_fact_writes(
    warehouse, landing, monkeypatch, failure, status
):
    original_append = StoredTable.append

    def fail_on_fact_append(table, df):
        if table.spec is EVENT_FACT:
            raise failure
        original_append(table, df)

    landing.put("2024-01-01-0", [line(1), line(2)])
    with monkeypatch.context() as patch, pytest.raises(failure):
        patch.setattr(StoredTable, "append", fail_on_fact_append)
        ingest(warehouse, landing, hours(0, 0))
    assert rows(warehouse.read(INGEST_LOG), "status") == [(status,)]
    assert (ids(warehouse, EVENT_RAW), ids(warehouse, EVENT_FACT)) == ([1, 2], [])

    assert get_outcomes(ingest(warehouse, landing, hours(0, 0))) == [
        ("success", 2, 2, 0)
    ]
    assert ids(warehouse, EVENT_RAW) == ids(warehouse, EVENT_FACT) == [1, 2]


def test_single_hour_ingest_has_bounded_spark_job_count(spark, warehouse, landing):
    for hour in (0, 1):
        landing.put(f"2024-01-01-{hour}", [line(hour)])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"load of hour {hour}")
        ingest(warehouse, landing, hours(hour, hour))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("load of hour 1"))
        <= 30
    )


def test_default_hour_fails_when_landing_folder_is_empty(warehouse, landing):
    (attempt,) = ingest(warehouse, landing, clock=at(5, minutes=1)).failed
    assert attempt.archive_hour == at(4)


def test_permissive_ingest_quarantines_invalid_lines_and_is_idempotent(
    warehouse, landing
):
    invalid_id_line = line("x\0")
    landing.put(
        "2024-01-01-0", [line(1), "", "{cut", line(1), invalid_id_line, line(2)]
    )
    landing.put("2024-01-01-1", [])
    landing.put("2024-01-01-2", [line(3)], cut_bytes=4)
    assert rows(ingest_permissive(warehouse, landing)) == [
        (at(0), 6, 1, 2, 2, 1, 2),
        (at(1), 0, 0, 0, 0, 0, 0),
    ]
    assert rows(ingest_permissive(warehouse, landing, [at(0)])) == [
        (at(0), 6, 1, 2, 0, 3, 0)
    ]
    assert rows(
        warehouse.read(REJECTED_LINES), "file_name", "line_no", "line", "reason"
    ) == [
        ("2024-01-01-0.json.gz", 3, "{cut", "json"),
        ("2024-01-01-0.json.gz", 5, invalid_id_line, "id"),
    ]
    assert ids(warehouse, EVENT_FACT) == ids(warehouse, EVENT_RAW) == [1, 2]
    assert not warehouse.table(INGEST_LOG).exists()
