"""An index of id ranges and revisions per day partition, for partition pruning and change detection without a scan.

Event ids are globally unique, but tables are partitioned by day. The index lets a job select the few partitions that
may contain its ids before listing any files, and lets an incremental job find those written since its last run.

The index is one small JSON file per table. It is conservative: an inaccuracy can only cause extra work. A write
widens a partition's ranges before its rows become visible, and an unindexed partition may contain any id and counts
as changed. Losing the file is therefore always safe; the table's next writer rebuilds it. Partitions modified by
external tools must be reindexed with ``jobs.indexing``.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from forgelake.operators.merge import IdRange, coalesce_ranges
from forgelake.schemas import TableSpec
from forgelake.sources import files

RANGES_PER_DAY = 8

_FULL_ID_RANGE = [(-(1 << 63), (1 << 63) - 1)]


class DayIndexEntry(NamedTuple):
    """The ``ranges`` covering a partition's ids, and a ``revision`` that is None during a write and new after it."""

    ranges: list[IdRange] = _FULL_ID_RANGE
    revision: str | None = None


class DayPartitionIndex:
    def __init__(
        self, spark: SparkSession, path: str, list_days: Callable[[], Iterable[str]]
    ):
        self._spark = spark
        self._path = path
        self._list_days = list_days

    def days(self) -> dict[str, DayIndexEntry]:
        """Return an entry for every existing partition, keyed by the date as it appears in the folder name."""
        entries = _parse_day_entries(_read_json_or_empty(self._spark, self._path))
        return {day: entries.get(day, DayIndexEntry()) for day in self._list_days()}

    def days_with(self, ranges: Sequence[IdRange]) -> list[str]:
        """Return the partitions that may contain an id in the given ranges."""
        return _find_overlapping_days(self.days(), ranges)

    def unknown_days(self) -> list[str]:
        return [
            day for day, entry in self.days().items() if entry.ranges == _FULL_ID_RANGE
        ]

    def widened(
        self, new_ranges_by_day: Mapping[str, Sequence[IdRange]]
    ) -> dict[str, list[IdRange]]:
        """Return each given partition's current id ranges merged with its new ones, without updating the index."""
        entries = self.days()
        return {
            day: coalesce_ranges(
                [*entries.get(day, DayIndexEntry([])).ranges, *ranges], RANGES_PER_DAY
            )
            for day, ranges in new_ranges_by_day.items()
        }

    def record(
        self, ranges_by_day: Mapping[str, Sequence[IdRange]], *, finished: bool
    ) -> None:
        """Record a write to the given partitions. Call this before it starts, and again once it is ``finished``."""
        if ranges_by_day:
            revision = uuid4().hex if finished else None
            updates = {
                day: (coalesce_ranges(ranges, RANGES_PER_DAY), revision)
                for day, ranges in ranges_by_day.items()
            }
            files.write_json(
                self._spark,
                self._path,
                _read_json_or_empty(self._spark, self._path) | updates,
            )


class Bookmark:
    """A checkpoint that compares the current partitions of some tables with those an incremental job last processed.

    Create it before reading the tables, and call ``advance`` after writing the results. If the job stops in between,
    or runs concurrently with a write, its next run sees the same partitions as changed again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        indexes: Mapping[TableSpec, DayPartitionIndex],
        start_over: bool,
    ):
        self._spark = spark
        self._path = path
        if start_over:
            files.write_json(spark, path, {})
        checkpoint = _read_json_or_empty(spark, path)
        self._seen = {
            spec.name: _parse_day_entries(checkpoint.get(spec.name, {}))
            for spec in indexes
        }
        self._now = {spec.name: index.days() for spec, index in indexes.items()}

    def changed_days(self, spec: TableSpec) -> set[str]:
        """Return the partitions written or purged since the last checkpoint, regardless of their age."""
        previous = self._seen[spec.name]
        current = self._now[spec.name]
        modified = {
            day
            for day, entry in current.items()
            if entry.revision is None or entry != previous.get(day)
        }
        return modified | (previous.keys() - current.keys())

    def days_reached(self, spec: TableSpec, by: Iterable[TableSpec]) -> set[str]:
        """Return the partitions of ``spec`` whose id ranges overlap a changed partition of any table in ``by``."""
        changed_ranges = []
        for source_spec in by:
            entries = self._seen[source_spec.name] | self._now[source_spec.name]
            changed_ranges += [
                id_range
                for day in self.changed_days(source_spec)
                for id_range in entries[day].ranges
            ]
        return set(_find_overlapping_days(self._now[spec.name], changed_ranges))

    def advance(self) -> None:
        if self._now != self._seen:
            files.write_json(self._spark, self._path, self._now)


def _find_overlapping_days(
    entries: Mapping[str, DayIndexEntry], ranges: Sequence[IdRange]
) -> list[str]:
    query_ranges = coalesce_ranges(ranges, len(ranges))

    def overlaps_query(low: int, high: int) -> bool:
        position = bisect_left(query_ranges, low, key=lambda id_range: id_range[1])
        return position < len(query_ranges) and query_ranges[position][0] <= high

    return [
        day
        for day, entry in entries.items()
        if any(overlaps_query(*id_range) for id_range in entry.ranges)
    ]


def _parse_day_entries(raw_entries: Mapping[str, Sequence]) -> dict[str, DayIndexEntry]:
    return {
        day: DayIndexEntry([*map(tuple, ranges)], revision)
        for day, (ranges, revision) in raw_entries.items()
    }


def _read_json_or_empty(spark: SparkSession, path: str) -> dict:
    """Read a JSON file, or return an empty dict if it is unreadable, e.g. truncated by a crash or being written."""
    try:
        return files.read_json(spark, path)
    except (json.JSONDecodeError, Py4JJavaError):
        return {}
