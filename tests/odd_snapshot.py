"""Generate a small synthetic snapshot that satisfies only the declared key and required-column constraints.

All other values exercise edge cases: frequent nulls, low-cardinality and extreme IDs, tied and boundary
timestamps, names that differ only in case or Unicode normalisation form, and JSON with an unexpected schema.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forgelake import schemas
from forgelake.plans.defaults import DASHBOARD_TIME

IDS = [0, 1, 1, 1, 2, 3, 4, 5, 6, 7, -1, 2**63 - 1, -(2**63)]
COUNTS = [0, 1, 1, 2, 5, 9, 10, 99, 1000, -3, 2**31 - 1]
NAMES = ["a/b", "A/b", "a/b ", "/b", "b", "", "é/x", "é/x", "～", "😀", "x[bot]y"]
TYPES = [
    *schemas.DETAIL_TABLES,
    *schemas.DETAIL_TABLES,
    schemas.MEMBER,
    "watchevent",
    "",
]
ACTIONS = [
    "started",
    "started",
    "started",
    "opened",
    "opened",
    "closed",
    "closed",
    "reopened",
    "added",
    "Started",
    "",
]
LABELS = [
    [{"name": "Bug"}, {"name": " bug "}],
    [{"name": "\tx"}, {"name": 7}, "bug", None],
    [{"name": " "}],
    {"name": "x"},
]
INVALID_VALUES = [None, False, 0, "", [], {}]
HOURS = [
    datetime(2025, 3, 17, 10, tzinfo=UTC) + timedelta(hours=4 * n) for n in range(9)
]


class EdgeCaseSnapshot:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)
        self.pick = self.dice.choice

    def write(self, output_dir: Path) -> str:
        file_names = [f"{hour:%Y-%m-%d}-{hour.hour}.json.gz" for hour in HOURS] + [
            "2025-03-17-05.json.gz",
            "notes:1",
        ]
        raw_rows = [self.row(schemas.EVENT_RAW, id=n) for n in self.event_ids(300)]
        tables = {
            schemas.ARCHIVE_FILES: [
                self.row(schemas.ARCHIVE_FILES, file_name=name, is_complete=n != 3)
                for n, name in enumerate(file_names[1:])
            ],
            schemas.ARCHIVE_LINES: [
                {
                    "file_name": name,
                    "line_no": 3 * n - 9,
                    "line": self.line(may_be_invalid=index % 3 == 0),
                }
                for index, name in enumerate(file_names)
                for n in range(0 if index == 2 else 40)
            ],
            schemas.INGEST_LOG: [
                self.row(schemas.INGEST_LOG, archive_hour=hour, status=status)
                for hour, status in zip(
                    HOURS[5:], ["failed", "failed", "running", "success"], strict=True
                )
            ],
            schemas.EVENT_RAW: [
                row | {"raw_event": self.line(True).replace("\\u0000", "")}
                for row in raw_rows
            ],
            schemas.EVENT_FACT: [
                self.row(schemas.EVENT_FACT, id=n) for n in self.event_ids(600)
            ],
        }
        for spec in schemas.DETAIL_TABLES.values():
            tables[spec] = [self.row(spec, event_id=n) for n in self.event_ids(200)]
        for spec, records in tables.items():
            self.store(output_dir, spec, records)
        live_events = [
            self.row(schemas.LIVE_EVENTS, id=self.pick(range(750, 950)))
            for _ in range(300)
        ]
        self.store(
            output_dir,
            schemas.LIVE_EVENTS,
            [
                *{
                    (event["id"], event["polled_at"]): event for event in live_events
                }.values()
            ],
        )
        return str(output_dir)

    def store(
        self, output_dir: Path, spec: schemas.TableSpec, records: list[dict]
    ) -> None:
        self.dice.shuffle(records)
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(spec.schema.toNullable())
        )
        pq.write_table(arrow_table, output_dir / f"{spec.name}.parquet")

    def event_ids(self, count: int) -> list[int]:
        return self.dice.sample([*range(-5, 800), 2**63 - 1], count)

    def time(self) -> datetime:
        if self.dice.random() < 0.01:
            return self.pick(
                [
                    datetime(1, 1, 1, tzinfo=UTC),
                    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
                ]
            )
        days = self.pick([0, 0, 1, 1, 2, 7, 8])
        half_hours = self.pick([-9, -1, 0, 0, 1, 2, 7])
        return DASHBOARD_TIME + timedelta(
            -days, minutes=30 * half_hours, microseconds=self.pick([0, 0, 0, -1])
        )

    def row(self, spec: schemas.TableSpec, **overrides) -> dict:
        row = {}
        for field in spec.schema:
            is_null = (
                field.nullable or field.name in spec.defaults
            ) and self.dice.random() < 0.2
            row[field.name] = (
                None
                if is_null
                else self.value(field.name, field.dataType.simpleString())
            )
        return row | overrides

    def value(self, column_name: str, data_type: str):
        values_by_column = {
            "type": TYPES,
            "action": ACTIONS,
            "archive_hour": HOURS,
            "issue_state": ["open", "Open", "closed"],
            "labels": [*map(json.dumps, LABELS), "[{", '[{"name":"x"}] x'],
            "ref": ["main", "Main"],
            **dict.fromkeys(["issue_id", "pull_request_id"], range(-1, 30)),
            "forkee_id": range(4, 60),
        }
        values_by_type = {
            "bigint": IDS,
            "int": COUNTS,
            "string": NAMES,
            "boolean": [True, False],
            "timestamp": [self.time()],
            "array<string>": [
                self.dice.choices(
                    [None, *NAMES, *map(str, range(60))], k=self.pick(range(4))
                )
            ],
        }
        return self.pick(values_by_column.get(column_name) or values_by_type[data_type])

    def line(self, may_be_invalid: bool) -> str:
        def maybe_replace(default, *alternatives):
            return self.pick(alternatives) if self.dice.random() < 0.15 else default

        def generate_number():
            return maybe_replace(
                self.pick(COUNTS),
                "12",
                " 7 ",
                "3.9",
                -3.9,
                True,
                [1],
                2**40,
                1e30,
                None,
            )

        def generate_timestamp():
            return (
                self.time()
                .isoformat()
                .replace("+00:00", self.pick(["Z", "-05:30", ""]))
            )

        def generate_entity(name_field):
            return maybe_replace(
                {
                    "id": maybe_replace(self.pick(IDS), "5", None),
                    name_field: self.pick(NAMES) + "\0",
                },
                *INVALID_VALUES,
            )

        resource = {
            **{
                key: generate_number()
                for key in ("id", "number", "comments", "additions", "commits")
            },
            "title": self.pick(NAMES),
            "user": maybe_replace({"login": "u"}, "u", *INVALID_VALUES),
            "labels": self.pick(LABELS + INVALID_VALUES),
            "merged": self.pick([True, False, None]),
            "merged_at": maybe_replace(
                generate_timestamp(), "soon", 5, *INVALID_VALUES
            ),
            "requested_reviewers": self.pick([[1, None], "x", {"a": 1}, None]),
            "language": self.pick(["Go", "", 7, None]),
        }
        payload = {
            "action": self.pick(ACTIONS),
            "commits": maybe_replace(
                self.dice.choices([{"sha": "a"}, {"sha": ""}, {}, 7, None], k=3),
                *INVALID_VALUES,
            ),
            "distinct_size": generate_number(),
            "member": generate_entity("login"),
            "repository": generate_entity("language"),
            "issue.id": 1,
            **{
                key: maybe_replace(resource, "x", [resource], *INVALID_VALUES)
                for key in ("issue", "pull_request", "forkee")
            },
        }
        event_id = self.pick(range(700, 900))
        event = {
            "id": self.pick([event_id, str(event_id)]),
            "type": maybe_replace(self.pick(TYPES), None),
            "created_at": generate_timestamp(),
            **{
                "actor": generate_entity("login"),
                "repo": generate_entity("name"),
                "org": generate_entity("login"),
            },
            "payload": maybe_replace(payload, *INVALID_VALUES),
        }
        if may_be_invalid:
            event |= maybe_replace(
                {},
                {"id": "x"},
                {"created_at": "2025"},
                {"actor": "x"},
                {"repo": {"id": 1.5}},
            )
        text = json.dumps(event, ensure_ascii=self.pick([True, False]))
        variants = (
            [text[:-1], text + text, "[]", ""]
            if may_be_invalid
            else [" \t", text + "\r"]
        )
        return maybe_replace(text, *variants)
