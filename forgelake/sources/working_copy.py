"""A writable warehouse initialized from a snapshot."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from forgelake.operators.merge import IdRange, range_filter
from forgelake.schemas import EVENT_FACT, EVENT_RAW, TableSpec
from forgelake.sources.day_index import Bookmark
from forgelake.sources.scratch import Scratch
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.table import StoredTable
from forgelake.sources.warehouse import Warehouse


class WorkingCopy(Warehouse):
    """A copy of a snapshot's ``tables`` for running jobs without modifying the snapshot. Other tables start empty.

    The raw and fact tables are large and loads only append to them, so by default they are read ``in_place`` instead of
    copied, and unioned with the rows appended here. ``location`` defaults to scratch space.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        tables: Collection[TableSpec] = (),
        location: str | None = None,
        in_place: Collection[TableSpec] = (EVENT_RAW, EVENT_FACT),
    ):
        super().__init__(
            snapshot.spark, location or Scratch(snapshot.spark).path("warehouse")
        )
        self._inherited = {
            spec: snapshot.read(spec) for spec in tables if spec in in_place
        }
        self.set_up(snapshot, [spec for spec in tables if spec not in in_place])

    def table(self, spec: TableSpec) -> StoredTable:
        if spec in self._inherited:
            return _AppendOnlyOverlayTable(self._inherited[spec], self.root, spec)
        return super().table(spec)

    def bookmark(
        self, job: str, tables: Iterable[TableSpec], start_over: bool = False
    ) -> Bookmark:
        if self._inherited:
            raise ValueError(
                "changes cannot be followed in a working copy that reads tables in place"
            )
        return super().bookmark(job, tables, start_over)

    def appended(self, spec: TableSpec) -> DataFrame:
        """Return the rows appended to the raw or fact table in this working copy."""
        return super().table(spec).read().select(spec.columns)


class _AppendOnlyOverlayTable(StoredTable):
    def __init__(self, snapshot_df: DataFrame, root: str, spec: TableSpec):
        super().__init__(snapshot_df.sparkSession, root, spec)
        self._inherited = snapshot_df

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        snapshot_df = self.layout.placed(self._inherited)
        filtered_df = (
            snapshot_df
            if partitions is None
            else snapshot_df.filter(self.layout.spelled().isin(*partitions))
        )
        return filtered_df.unionByName(super().read(partitions))

    def near(self, ranges: Sequence[IdRange]) -> DataFrame:
        snapshot_df = self._inherited.filter(range_filter(self.spec.key[0], ranges))
        return self.layout.placed(snapshot_df).unionByName(super().near(ranges))

    def relation(self, first_day: date | None = None) -> str:
        """Return the SQL ``FROM`` expression. It uses a temporary view of the snapshot, so it is session-scoped."""
        snapshot_df = self.layout.placed(self._inherited)
        view = f"inherited_{self.spec.name}"
        snapshot_df.createOrReplaceTempView(view)
        return f"(TABLE {view} UNION ALL SELECT {', '.join(snapshot_df.columns)} FROM {super().relation(first_day)})"

    def _refuse_rewrite(self, *_: object, **__: object) -> None:
        raise ValueError(
            f"{self.spec.name} is shared with a snapshot and can only be appended to"
        )

    upsert = overwrite = rebuild = _refuse_rewrite
