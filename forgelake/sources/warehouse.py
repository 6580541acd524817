"""A warehouse stored as a root folder with one subfolder per table, on any file system that Spark can write to."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from forgelake.schemas import CORE_TABLES, TableSpec
from forgelake.session import configure, run_concurrently
from forgelake.sources import files
from forgelake.sources.day_index import Bookmark
from forgelake.sources.journal import Journal
from forgelake.sources.snapshot import TableSource
from forgelake.sources.table import StoredTable


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root)

    def exists(self) -> bool:
        return files.exists(self.spark, self.root)

    def table(self, spec: TableSpec) -> StoredTable:
        table_cls = Journal if spec.is_journal else StoredTable
        return table_cls(
            self.spark, self.root, spec, spec.references and self.table(spec.references)
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def set_up(
        self,
        source: TableSource | None = None,
        tables: Iterable[TableSpec] = CORE_TABLES,
    ) -> None:
        """Create missing tables and, if ``source`` is given, import any missing rows from it.

        Existing rows are never modified, so this is idempotent and safe to retry after an interrupted run. Detail rows
        without a matching fact row are imported too, and are reported by ``operators.quality.constraint_violations``.
        """

        def set_up_table(spec: TableSpec) -> None:
            table = self.table(spec)
            if source:
                table.adopt(source.read(spec))
            else:
                table.recover()
                table.create()

        run_concurrently(self.spark, set_up_table, tables)

    def bookmark(
        self, job: str, tables: Iterable[TableSpec], start_over: bool = False
    ) -> Bookmark:
        """Return a bookmark of the changes to ``tables`` since the job's last completed run.

        With ``start_over``, all data is treated as changed.
        """
        indexes = {spec: self.table(spec).index for spec in tables}
        return Bookmark(
            self.spark,
            files.join_path(self.root, "_bookmarks", f"{job}.json"),
            indexes,
            start_over,
        )

    def followers(self) -> list[str]:
        """Return the names of the streams that consume new files from the raw table."""
        return files.names(self.spark, files.join_path(self.root, "_followers"))

    def add_follower(self, stream_name: str) -> None:
        files.make_folder(
            self.spark, files.join_path(self.root, "_followers", stream_name)
        )

    def checkpoint_location(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, which is inside the warehouse so that it is copied with the tables."""
        return files.join_path(self.root, "_checkpoints", stream_name)
