"""Tests for selecting the archive hours to ingest."""

import pytest
from pyspark.sql.functions import col

from forgelake.functions.hour_names import parse_hour_file_name
from forgelake.operators.manifest import HourSelection, hour_manifest, pending_hours
from forgelake.schemas import INGEST_LOG
from forgelake.sources.literals import create_literal_df
from tests.samples import at, column, rows, table

CLOCK = at(10, minutes=30)


def make_ingest_log_df(spark, statuses):
    return table(
        spark,
        INGEST_LOG,
        [{"archive_hour": at(hour), "status": s} for hour, s in enumerate(statuses)],
    )


def get_selected_hours(log_df, force=False, **selection):
    manifest_df = hour_manifest(
        log_df, HourSelection(**selection), "base/", force, CLOCK
    )
    return {
        hour.hour: pending
        for hour, pending in rows(manifest_df, "archive_hour", "pending")
    }


def test_manifest_is_union_of_all_selection_criteria(spark):
    log_df = make_ingest_log_df(
        spark, ["success", "failed", "running", "Success", "running"]
    )
    criteria = {
        "hours": ["2024-01-01-0", at(3)],
        "start": "2024-01-01-2",
        "end": at(3),
        "last_hours": 2,
    }
    assert get_selected_hours(log_df, retry_failed=True, **criteria) == {
        0: False,
        1: True,
        2: True,
        3: True,
        8: True,
        9: True,
    }
    assert get_selected_hours(log_df, force=True, hours=[at(0)]) == {0: True}


def test_empty_selection_defaults_to_last_completed_hour(spark):
    assert get_selected_hours(make_ingest_log_df(spark, ["failed"])) == {9: True}
    assert get_selected_hours(
        make_ingest_log_df(spark, ["running"]), retry_failed=True
    ) == {9: True}
    assert get_selected_hours(
        make_ingest_log_df(spark, ["failed"]), retry_failed=True
    ) == {0: True}


def test_archive_url_zero_pads_month_and_day_but_not_hour(spark):
    manifest_df = hour_manifest(
        make_ingest_log_df(spark, []), HourSelection([at(5)]), "base/"
    )
    assert rows(manifest_df, "archive_url") == [("base/2024-01-01-5.json.gz",)]


@pytest.mark.parametrize(
    "selection",
    [
        {"hours": ["2024-01-01"]},
        {"hours": ["2024-01-01-24"]},
        {"hours": [at(minutes=5)]},
        {"start": "2024-01-01-0"},
        {"end": "2024-01-01-0"},
        {"start": "2024-01-01-1", "end": "2024-01-01-0"},
        {"last_hours": -1},
    ],
)
def test_invalid_selection_raises_value_error(selection):
    with pytest.raises(ValueError):
        HourSelection(**selection)


def test_only_successful_hours_are_filtered_out(spark):
    log_df = make_ingest_log_df(spark, ["success", "failed", "running"])
    hours_df = create_literal_df(
        spark, [(at(hour),) for hour in range(4)], "archive_hour timestamp"
    )
    assert rows(pending_hours(hours_df, log_df)) == [(at(1),), (at(2),), (at(3),)]
    assert pending_hours(hours_df, log_df, force=True).count() == 4


def test_parse_hour_file_name_requires_exact_format(spark):
    invalid_names = [
        "2024-01-01-05.json.gz",
        "2024-01-01-24.json.gz",
        "2024-02-30-1.json.gz",
        "2024-01-01-5.json.gz.tmp",
        "",
    ]
    names = ["2024-01-01-5.json.gz", "2024-01-01-23.json.gz", *invalid_names]
    hours_df = create_literal_df(
        spark, enumerate(names), "n int, name string"
    ).withColumn("hour", parse_hour_file_name(col("name")))
    assert column(hours_df, "hour", by="n") == [at(5), at(23)] + [None] * len(
        invalid_names
    )
