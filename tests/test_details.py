"""Tests for extracting detail tables from raw JSON. The edge case payloads are synthetic."""

import pytest

from forgelake.operators import details
from forgelake.schemas import EVENT_RAW, FORK, ISSUES, PULL_REQUEST, PUSH, WATCH
from tests.samples import at, column, line, make_raw_df, rows, table


def extract_payload_details(spark, event_type, payloads):
    return details.extract_details(
        make_raw_df(spark, event_type, payloads), event_type, at(5)
    )


def test_push_keeps_valid_shas_in_order_including_duplicates(spark):
    commits = [{"sha": "b"}, {"sha": ""}, {}, 7, None, {"sha": "a"}, {"sha": "b"}]
    payloads = [
        {"commits": commits, "size": 99, "distinct_size": 25},
        {"commits": {"sha": "a"}},
        {"commits": []},
        "x",
    ]
    pushes_df = extract_payload_details(spark, PUSH, payloads)
    assert rows(
        pushes_df, "event_id", "commit_shas", "commit_count", "distinct_commit_count"
    ) == [
        (1, ["b", "a", "b"], 3, 25),
        (2, [], 0, None),
        (3, [], 0, None),
        (4, [], 0, None),
    ]


def test_integer_fields_are_coerced_or_set_to_null(spark):
    values = ["12", " 12 ", 3.9, -3.9, True, "3.9", "abc", "", [1], {}, None, 2**31]
    issues_df = extract_payload_details(
        spark,
        ISSUES,
        [{"issue": {"comments": value, "title": "kept"}} for value in values],
    )
    assert (
        column(issues_df, "comments_count", by="event_id")
        == [12, 12, 3, -3, 1] + [None] * 7
    )
    assert set(rows(issues_df, "issue_title")) == {("kept",)}


def test_labels_are_preserved_as_compact_json_with_sorted_keys(spark):
    empty_labels = [None, False, 0, "", [], {}]
    non_empty_labels = [[{"name": "缺陷", "color": "f"}], {"name": "x"}, "0", 7]
    issues_df = extract_payload_details(
        spark,
        ISSUES,
        [
            {},
            *(
                {"issue": {"labels": labels}}
                for labels in empty_labels + non_empty_labels
            ),
        ],
    )
    expected = ["[]"] * 7 + [
        '[{"color":"f","name":"缺陷"}]',
        '{"name":"x"}',
        '"0"',
        "7",
    ]
    assert column(issues_df, "labels", by="event_id") == expected


def test_labels_preserve_numeric_literals_and_sort_keys_by_code_point(spark):
    large_number = "123456789012345678901234567890123456789012"
    expected = {
        f"[{large_number}, 1e999, 1.0, -0, 2.50E-3]": f"[{large_number},1e999,1.0,-0,2.50E-3]",
        '{"😀": true, "～": null}': '{"～":null,"😀":true}',
        r'{"\ud83d\ude00": "\uffff#1", "\uFFFF": 7, "a": "1.0"}': '{"a":"1.0","\uffff":7,"😀":"\uffff#1"}',
        r'["\\", 1.50, "\" 2.0 \\ud83d"]': r'["\\",1.50,"\" 2.0 \\ud83d"]',
        "0.0": "[]",
    }
    raw_events = [
        line(1, ISSUES, payload={"issue": {"labels": "L"}}).replace('"L"', labels)
        for labels in expected
    ]
    raw_df = table(
        spark,
        EVENT_RAW,
        [{"type": ISSUES, "raw_event": raw_event} for raw_event in raw_events],
    )
    assert column(
        details.extract_details(raw_df, ISSUES), "labels", by="event_id"
    ) == list(expected.values())


def test_labels_with_oversized_key_are_rejected_rather_than_modified(spark):
    oversized_key = "k" * 60_000
    issues = [
        {"labels": [{oversized_key: 1}]},
        {"labels": [{"": 1}], oversized_key: 1},
        {"labels": [oversized_key], oversized_key: 1},
    ]
    details_df = details.extract_details(
        make_raw_df(spark, ISSUES, [{"issue": issue} for issue in issues]), ISSUES
    )
    assert column(details_df, "refusal", by="event_id") == [
        details.OVERSIZED_LABEL_KEY,
        None,
        None,
    ]
    assert column(details_df, "labels", by="event_id")[1:] == [
        '[{"":1}]',
        f'["{oversized_key}"]',
    ]


def test_pull_request_number_and_merge_status_come_from_nested_object(spark):
    merged_pr = {
        "number": 2,
        "merged": True,
        "merged_at": "2024-01-01T09:00:00+08:00",
        "requested_reviewers": [1, None],
    }
    variants = [
        merged_pr,
        {"merged_at": "", "requested_reviewers": "x"},
        {"merged_at": "yesterday"},
        {"merged_at": 5},
        7,
    ]
    details_df = extract_payload_details(
        spark,
        PULL_REQUEST,
        [{"number": 1, "pull_request": variant} for variant in variants],
    )
    columns = [
        "event_id",
        "pull_request_number",
        "merged",
        "merged_at",
        "requested_reviewers_count",
        "refusal",
    ]
    assert rows(details_df, *columns) == [
        (1, 2, True, at(1), 2, None),
        (2, None, None, None, 0, None),
        (3, None, None, None, 0, details.MALFORMED_MERGED_AT),
        (4, None, None, None, 0, details.MALFORMED_MERGED_AT),
        (5, None, None, None, 0, None),
    ]


def test_fork_details_include_forkee_fields(spark):
    forkee = {
        "id": "70",
        "full_name": "me/repo7",
        "html_url": "https://example.test/r",
        "owner": {"login": "me"},
    }
    assert rows(extract_payload_details(spark, FORK, [{"forkee": forkee}])) == [
        (
            1,
            7,
            "org7/repo7",
            10,
            "dev10",
            at(),
            70,
            "me/repo7",
            "me",
            "https://example.test/r",
            at(5),
            None,
        )
    ]


def test_malformed_json_and_non_object_parents_yield_rows_with_nulls(spark):
    raw_events = ["{cut", line(2) + "x", line(3, actor="x", repo=[1], payload=7)]
    raw_df = table(
        spark,
        EVENT_RAW,
        [
            {"type": WATCH, "raw_event": raw_event, "created_at": at(2)}
            for raw_event in raw_events
        ],
    )
    details_df = details.extract_valid_details(raw_df, WATCH)
    assert rows(
        details_df, "event_id", "created_at", "actor_id", "repo_name", "action"
    ) == [(event_id, at(2), None, None, None) for event_id in (1, 2, 3)]


def test_replay_limit_returns_oldest_events_across_selected_types(spark):
    types_and_hours = [
        (PUSH, 3),
        (WATCH, 0),
        (FORK, 1),
        (PUSH, 1),
        ("pushevent", 0),
        (None, 0),
    ]
    raw_df = table(
        spark,
        EVENT_RAW,
        [
            {"type": event_type, "created_at": at(hour)}
            for event_type, hour in types_and_hours
        ],
    )
    assert rows(details.raw_replay(raw_df, [PUSH, FORK, PUSH], 2), "id") == [(3,), (4,)]
    assert rows(details.raw_replay(raw_df, limit=0)) == []
    assert details.raw_replay(raw_df).count() == 4
    with pytest.raises(ValueError, match="no detail table"):
        details.raw_replay(raw_df, ["MemberEvent"])
    with pytest.raises(ValueError, match="negative"):
        details.raw_replay(raw_df, limit=-1)
