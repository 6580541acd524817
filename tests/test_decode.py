"""Tests for line validation and fact extraction. All malformed lines are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from forgelake.operators import decode
from forgelake.sources.literals import create_literal_df
from tests.samples import at, column, line, rows


def decode_test_lines(spark, lines):
    return decode.decode_lines(
        create_literal_df(spark, enumerate(lines), "n int, line string")
    )


VALID_LINE = line(1)
ACTOR_ID_TEMPLATE = line(1, actor={"id": "N"})

LINES_BY_ERROR = {
    None: [
        VALID_LINE,
        f" \t{VALID_LINE}\r",
        '{"id":-5,"created_at":"2024-01-01T00:00:00Z"}',
        line(2**63 - 1),
        line("007", None),
        line(1, actor=None, repo=False, org=0, payload=""),
        line(
            1, actor=[], repo={}, org=0.0, payload={"member": [], "repository": False}
        ),
        line(1, actor={"id": "12"}, repo={"id": None}, org={"login": "x"}),
        line("1\0", created_at="2024-01-01\0T00:00:00Z"),
        '{"id":"x","id":"1","created_at":"2024-01-01T00:00:00Z"}',
    ],
    "blank": ["", " ", "\t \r\f\v"],
    "json": [
        VALID_LINE[:-1],
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        f"{VALID_LINE} trailing",
        f"{VALID_LINE}] trailing",
        f"{VALID_LINE},1]",
        f"[{VALID_LINE}]",
        "null",
        '"text"',
        " ",
        "<html></html>",
        VALID_LINE.replace('"', "'"),
        VALID_LINE.replace("{", r"{\u0000", 1),
        VALID_LINE + r"\u0000",
    ],
    "id": [
        "{}",
        *(
            line(1, id=invalid, created_at=None)
            for invalid in (
                None,
                "abc",
                "",
                " 1",
                "1\n",
                "-1",
                "+1",
                1.5,
                -1.5,
                True,
                [1],
            )
        ),
        line(1, id=2**63),
        line(2**63),
    ],
    "created_at": [
        line(1, created_at=invalid, actor="x")
        for invalid in (
            None,
            "",
            "2024",
            "2024-01-01",
            "2024-02-30T00:00:00Z",
            "2024-01-01T25:00:00Z",
            1704067200,
            "soon",
        )
    ],
    "shape": [
        *(
            line(1, actor=invalid, repo={"id": "x"})
            for invalid in ("x", "0", "[]", 1, True, [0])
        ),
        line(1, repo=1),
        line(1, org="x"),
        line(1, payload=[1]),
        line(1, payload={"member": "x"}),
        line(1, payload={"repository": 7}),
    ],
    "entity_id": [
        *(
            line(1, actor={"id": invalid})
            for invalid in ("x", "", 1.5, False, {}, 2**63)
        ),
        line(1, repo={"id": "x"}),
        line(1, org={"id": "x"}),
        line(1, payload={"member": {"id": "x"}}),
    ],
}


@pytest.mark.parametrize("verdict", LINES_BY_ERROR)
def test_error_reports_first_failed_check(spark, verdict):
    lines = LINES_BY_ERROR[verdict]
    assert dict(
        rows(decode_test_lines(spark, lines), "line", "error")
    ) == dict.fromkeys(lines, verdict)


def test_ids_accept_integral_numbers_in_any_notation(spark):
    expected = {
        "1.0": 1,
        "1e3": 1000,
        "-2.50E1": -25,
        "9223372036854775807.0": 2**63 - 1,
    }
    expected |= dict.fromkeys(
        ["1e-1", '"1.0"', '"1e3"', "1e19", "1e999", "1.0000000000000000001"]
    )
    event_id_lines, actor_id_lines = (
        [template.replace('"N"', number) for number in expected]
        for template in (line("N"), ACTOR_ID_TEMPLATE)
    )
    assert column(decode_test_lines(spark, event_id_lines), "id", by="n") == list(
        expected.values()
    )
    assert column(decode_test_lines(spark, actor_id_lines), "actor_id", by="n") == list(
        expected.values()
    )
    assert set(
        rows(decode_test_lines(spark, event_id_lines[4:] + actor_id_lines[4:]), "error")
    ) == {("id",), ("entity_id",)}


def test_oversized_numbers_and_keys_in_unused_fields_do_not_invalidate_line(spark):
    digits, key = "7" * 1100, '"' + "k" * 60_000 + '"'
    prefix = line(1, actor={"login": digits})[:-1]
    valid_lines = [
        f'{prefix},"x":{digits}}}',
        f'{prefix},"x":[-0.{digits}e5]}}',
        f'{prefix},{key} :{key},"y":"\\u0000"}}',
    ]
    malformed_lines = [
        f'{prefix},"x":0{digits}}}',
        f'{prefix},{key[:-1]}\\x":1}}',
        f'{prefix},"x":{digits}',
    ]
    decoded_df = decode_test_lines(spark, valid_lines + malformed_lines)
    assert column(decoded_df, "error", by="n") == [None] * 3 + ["json"] * 3
    assert column(decoded_df, "actor_login", by="n")[:3] == [digits] * 3
    assert column(decoded_df, "raw_event", by="n")[0] == valid_lines[0]


def test_invalid_lines_have_null_event_fields(spark):
    assert set(
        rows(
            decode_test_lines(spark, LINES_BY_ERROR["entity_id"]),
            "id",
            "type",
            "created_at",
        )
    ) == {(None, None, None)}


def test_timestamp_parsing_ignores_session_timezone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    expected = {
        "2024-01-01T08:00:01+08:00": at(seconds=1),
        "2023-12-31T19:30:00-0530": at(1),
        "2024-01-01T03:00:00": at(3),
        "2024-01-01T03:15Z": at(3, minutes=15),
        "2024-01-01T03+01": at(2),
        "20240101T031500Z": at(3, minutes=15),
        "2024-01-01T00:00:00,25Z": at(milliseconds=250),
        "2024-01-01T00:00:00.1234567Z": at(microseconds=123456),
    }
    lines = [line(1, created_at=timestamp) for timestamp in expected]
    assert column(decode_test_lines(spark, lines), "created_at", by="n") == list(
        expected.values()
    )


def test_fact_columns_are_extracted_from_json_paths(spark):
    payload = {
        "action": "added",
        "member": {"id": "12"},
        "repository": {"language": "Go"},
        "commits": [{"sha": "a"}],
    }
    event = line(6, "MemberEvent", org={"id": 3, "login": "org7"}, payload=payload)
    assert rows(decode.event_facts(decode_test_lines(spark, [event, "", "{"]))) == [
        (
            6,
            10,
            "dev10",
            7,
            "org7/repo7",
            3,
            "org7",
            "MemberEvent",
            at(minutes=10),
            "added",
            "a",
            12,
            "Go",
        )
    ]


def test_commit_id_uses_only_first_commit(spark):
    commit_variants = [
        [7, {"sha": "b"}],
        [{"sha": ""}, {"sha": "b"}],
        [],
        {"sha": "b"},
        None,
    ]
    lines = [line(1, payload={"commits": commits}) for commits in commit_variants]
    assert set(rows(decode_test_lines(spark, lines), "error", "commit_id")) == {
        (None, None)
    }


@hypothesis_settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text(alphabet='\0\\u0"é ', max_size=12), min_size=50, max_size=100))
def test_strips_only_nul_characters(spark, logins):
    logins = [*logins, "x\0y", r"x\u0000y", "\\\0"]
    result = (
        decode_test_lines(spark, [line(1, actor={"login": login}) for login in logins])
        .orderBy("n")
        .collect()
    )
    expected = [login.replace("\0", "") for login in logins]
    assert [row.actor_login for row in result] == expected
    assert [json.loads(row.raw_event)["actor"]["login"] for row in result] == expected


def test_each_column_can_be_selected_individually(spark):
    valid_df = decode_test_lines(spark, [VALID_LINE, "{"]).filter(decode.is_valid())
    assert all(len(valid_df.select(name).collect()) == 1 for name in valid_df.columns)
