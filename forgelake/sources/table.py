"""A warehouse table stored as plain partitioned Parquet that any tool can read. Assumes a single writer at a time.

Each write is first staged next to the table, in the same layout, and validated there. Files that only add rows are then
moved in, while partitions with changed rows are overwritten through Spark's writer. The next writer completes any fully
staged write that was interrupted, so writes are all-or-nothing. The table's root folder is never cleared.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from secrets import randbits
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, isnotnull, lit, raise_error
from pyspark.sql.types import StructType

from forgelake.operators import merge
from forgelake.operators.merge import IdRange
from forgelake.schemas import TableSpec, referencing_tables
from forgelake.session import run_concurrently, whole_file_session
from forgelake.sources import files
from forgelake.sources.catalog import CatalogTables, file_relation
from forgelake.sources.day_index import DayPartitionIndex
from forgelake.sources.layout import PartitionLayout
from forgelake.sources.literals import create_literal_df

IdRangesByDay = Mapping[str, Sequence[IdRange]]
"""Maps each partition in a set of rows to the ranges covering its ids. The ranges are empty for unindexed tables."""

_DRAFT = "_DRAFT"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


class ConstraintError(ValueError):
    """Raised when a write violates a constraint. The entire write is rejected and the table is unchanged."""


class StoredTable:
    """A Parquet table that enforces referential integrity on write.

    ``parent`` is the table for ``spec.references``. Writes are rejected if they add a key that is missing from the
    parent, or delete a key that a child table still references.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        parent: "StoredTable | None" = None,
    ):
        self.spark = spark
        self.spec = spec
        self.layout = PartitionLayout(spec)
        self.path = files.join_path(root, spec.name)
        self.catalog_tables = CatalogTables(
            spark,
            files.join_path(root, "_catalog", f"{spec.name}.json"),
            spec,
            self.path,
        )
        index_file = files.join_path(root, "_index", f"{spec.name}.json")
        self.index = (
            DayPartitionIndex(spark, index_file, self.partitions)
            if self.layout.rows_can_move
            else None
        )
        self._root = root
        self._parent = parent
        self._staging = files.join_path(root, "_staging", spec.name)
        self._key = list(spec.key)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def partitions(self) -> list[str]:
        """Return the partition values from the folder names, without listing data files."""
        return self.layout.partitions(self.spark, self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the declared columns followed by the partition columns. A table that was never written reads as empty.

        If ``partitions`` is given, only the files in those partitions are listed and read.
        """
        existing_partitions = (
            None
            if partitions is None
            else set(partitions).intersection(self.partitions())
        )
        return self._stored_rows(existing_partitions).select(
            self.layout.visible_columns
        )

    def near(self, ranges: Sequence[IdRange]) -> DataFrame:
        """Return a superset of the rows with an id in ``ranges``, using the index to prune day partitions."""
        return self._stored_rows(self.index.days_with(ranges)).filter(
            merge.range_filter(self._key[0], ranges)
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the stored rows that match a key in ``df``, which must also include the partition source column."""
        candidates_df = self._candidates(self._extents(self.layout.placed(df)))
        return merge.null_safe_filter_join(
            candidates_df, df, self._key, "left_semi"
        ).select(self.spec.columns)

    def relation(self, first_day: date | None = None) -> str:
        """Return the table's SQL ``FROM`` expression. Each query re-lists its files, from roughly ``first_day`` on."""
        if first_day is None:
            return file_relation(self.path)
        # A glob that matches no folder raises an error, so clamp the start to the latest partition.
        return file_relation(
            self.path,
            self.layout.column,
            min(first_day.isoformat(), max(self.partitions())),
        )

    def create(self) -> None:
        """Write an empty file with the declared schema if the table has no partitions yet."""
        if not self.partitions():
            self._write_empty(self.layout.nominal_partition, "append")
            if self.index:
                self.index.record({self.layout.nominal_partition: []}, finished=True)

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure that their keys are new and unique."""
        self.recover()
        self._store(self._storable(df))

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose keys are not in the table yet. Duplicate keys in ``df`` fail the entire write."""
        self._insert_missing(df, check_parents=True)

    def adopt(self, df: DataFrame) -> None:
        """``insert_missing`` for rows that were stored elsewhere, which are taken over even if they have no parent."""
        self._insert_missing(df, check_parents=False)

    def upsert(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        count_by: Sequence[str] = (),
        parent_keys: DataFrame | None = None,
    ) -> Counter[tuple]:
        """Upsert ``df`` by key. After a crash and the next ``recover``, the write is applied fully or not at all.

        Indexed tables rewrite only the day partitions that contain a matching key and append files to the others. They
        return row counts keyed by the ``count_by`` values followed by whether the row was an update. Unindexed tables
        skip the key lookup, rewrite every partition the input touches, and return no counts.

        ``remove`` identifies additional rows to delete, by key and partition source column.
        Both inputs are evaluated more than once, so they should be cheap to compute or already materialized.

        ``parent_keys`` lets several writes share one parent table lookup. It must contain only keys that were just
        found in the parent, and rows with any other key are rejected.
        """
        self.recover()
        incoming_df = self._storable(df)
        upsert_extents = self._extents(incoming_df, refuse_repeats=not self.index)
        delete_extents = (
            self._extents(self.layout.placed(remove))
            if remove is not None and self.exists()
            else {}
        )
        if self.index:
            remove = (
                remove
                if delete_extents
                and self.index.days_with(_flatten_ranges(delete_extents))
                else None
            )
            to_overwrite, counts = self._match(
                df, remove, upsert_extents, delete_extents, count_by, parent_keys
            )
        else:
            to_overwrite = {*upsert_extents, *delete_extents}.intersection(
                self.partitions()
            )
            counts = Counter()
        if upsert_extents or to_overwrite:
            base_df = self._stored_rows(to_overwrite)
            base_df = (
                base_df
                if remove is None
                else merge.null_safe_filter_join(
                    base_df, remove, self._key, "left_anti"
                )
            )
            merged_df = merge.upsert(base_df, incoming_df, self._key)
            self._store(
                merged_df,
                to_overwrite,
                upsert_extents,
                check_parents=False,
                check_children=remove is not None,
            )
        return counts

    def overwrite(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``partitions``. ``df`` may read this table."""
        self._store(self._storable(df), partitions, replace_touched=True)

    def rebuild(self, df: DataFrame) -> None:
        """Fully refresh a derived table, replacing its contents with ``df``."""
        self.recover()
        self.overwrite(df, self.partitions())

    def rearrange(self, df: DataFrame, verify: Callable[[DataFrame], None]) -> None:
        """Rewrite whole partitions with the same rows, producing one file per folder and Spark partition of ``df``.

        ``verify`` receives the staged rows while the old files are still in place, and can raise to abort the rewrite.
        The data is unchanged, so incremental jobs see no changes.
        """
        with self._new_staging_folder() as staging_dir:
            self._writer(df).option("maxRecordsPerFile", 0).parquet(staging_dir)
            staged_partitions = self.layout.partitions(self.spark, staging_dir)
            verify(
                self.layout.read(self.spark, staging_dir, df.schema, staged_partitions)
            )
            self._commit(
                staging_dir, df.schema, staged_partitions, {}, file_by_file=True
            )

    def recover(self) -> None:
        """Publish fully staged writes left by a failed run, then index any unindexed day partitions."""
        for name in files.names(self.spark, self._staging):
            if files.exists(self.spark, files.join_path(self._staging, name, _READY)):
                self._publish(files.join_path(self._staging, name))
        if self.index and (unindexed_days := self.index.unknown_days()):
            self._index_days(unindexed_days)

    def reindex(self, days: Collection[str] | None = None) -> list[str]:
        """Rebuild the index for ``days`` (default: all) from the data files, and return the days that exist."""
        self.recover()
        existing_days = [
            day for day in self.partitions() if days is None or day in days
        ]
        if existing_days:
            self._index_days(existing_days)
        return existing_days

    def _index_days(self, days: Collection[str]) -> None:
        extents = self._extents(self._stored_rows(days))
        self.catalog_tables.add_days(days)
        self.index.record({day: extents.get(day, []) for day in days}, finished=True)

    def _insert_missing(self, df: DataFrame, check_parents: bool) -> None:
        self.recover()
        incoming_df = self._storable(df)
        if extents := self._extents(incoming_df, refuse_repeats=True):
            new_df = merge.null_safe_filter_join(
                incoming_df, self._candidates(extents), self._key, "left_anti"
            )
            self._store(new_df, extents=extents, check_parents=check_parents)
        else:
            self.create()

    def _extents(self, df: DataFrame, refuse_repeats: bool = False) -> IdRangesByDay:
        partition_col = self.layout.column
        id_col = self._key[0]
        if refuse_repeats:
            df = df.groupBy(self._key).agg(
                count("*").alias("_copies"), F.max(partition_col).alias(partition_col)
            )
        groups = (
            df.groupBy(partition_col, merge.id_bucket(id_col))
            if self.index
            else df.groupBy(partition_col)
        )
        bounds = array(F.min(id_col), F.max(id_col)) if self.index else lit(None)
        stats_df = groups.agg(
            bounds.alias("bounds"),
            F.max("_copies" if refuse_repeats else lit(1)).alias("copies"),
        )
        extents = defaultdict(list)
        for partition, bounds, rows_per_key in stats_df.select(
            self.layout.spelled(), "bounds", "copies"
        ).collect():
            self._refuse_repeats(rows_per_key)
            extents[partition] += [tuple(bounds)] if bounds else []
        return dict(extents)

    def _candidates(self, extents: IdRangesByDay) -> DataFrame:
        """Return the stored rows whose keys could match a row within ``extents``."""
        return self.near(_flatten_ranges(extents)) if self.index else self.read(extents)

    def _match(
        self,
        df: DataFrame,
        remove: DataFrame | None,
        upsert_extents: IdRangesByDay,
        delete_extents: IdRangesByDay,
        count_by: Sequence[str],
        parent_keys: DataFrame | None,
    ) -> tuple[set[str], Counter[tuple]]:
        """Return the day partitions that contain an upserted or deleted key, and the upsert's row counts.

        The same shuffle of the keys also validates the unique and foreign key constraints.
        """
        matched_days = set()
        counts = Counter()
        partition_col = self.layout.column
        if not upsert_extents and remove is None:
            return matched_days, counts
        has_parent = lit(self._parent is None).alias("_has_parent")
        key_dfs = [
            df.select(*self._key, lit(1).alias("_copies"), has_parent, *count_by),
            self.near(
                _flatten_ranges(upsert_extents) + _flatten_ranges(delete_extents)
            ).select(*self._key, partition_col),
        ]
        if remove is not None:
            key_dfs.append(remove.select(*self._key, lit(0).alias("_copies")))
        if self._parent:
            parent_keys_df = (
                self._parent_keys(upsert_extents)
                if parent_keys is None
                else parent_keys.toDF(*self._key)
            )
            key_dfs.append(parent_keys_df.withColumn("_has_parent", lit(True)))
        max_exprs = [
            F.max(column).alias(column)
            for column in (partition_col, "_has_parent", *count_by)
        ]
        per_key_df = (
            merge.union_by_name(key_dfs)
            .groupBy(self._key)
            .agg(F.sum("_copies").alias("_copies"), *max_exprs)
        )
        groups = per_key_df.filter(isnotnull("_copies")).groupBy(
            self.layout.spelled(), "_has_parent", *count_by
        )
        for row in (
            groups.agg(F.max("_copies").alias("_most"), F.sum("_copies").alias("_rows"))
            .toArrow()
            .to_pylist()
        ):
            self._refuse_repeats(row["_most"])
            self._refuse_orphans(row["_rows"] > 0 and not row["_has_parent"])
            matched_days.add(row[partition_col])
            counts[
                (*(row[column] for column in count_by), row[partition_col] is not None)
            ] += row["_rows"]
        return matched_days - {None}, +counts

    def _parent_keys(self, extents: IdRangesByDay) -> DataFrame:
        return (
            self._parent.near(_flatten_ranges(extents))
            .select(*self._parent.spec.key)
            .toDF(*self._key)
        )

    def _refuse_repeats(self, rows_per_key: int) -> None:
        if rows_per_key > 1:
            raise ConstraintError(
                f"rows for {self.spec.name} repeat a value of its key {self.spec.key}"
            )

    def _refuse_orphans(self, has_orphans: bool) -> None:
        if has_orphans:
            raise ConstraintError(
                f"rows for {self.spec.name} have a key that {self._parent.spec.name} lacks"
            )

    def _refuse_lost_parents(
        self, staged_df: DataFrame, to_overwrite: Collection[str]
    ) -> None:
        """Raise if the write would delete a key that a child table references.

        Only keys are compared, and child table scans are pruned to the id ranges of the deleted keys.
        """
        children = [
            StoredTable(self.spark, self._root, spec)
            for spec in referencing_tables(self.spec)
        ]
        if not any(child.exists() for child in children):
            return
        deleted_df = merge.anti_join_stored(
            staged_df, self._stored_rows(to_overwrite).select(self._key), self._key[0]
        )
        ranges = merge.undated_id_ranges(deleted_df, self._key[0])
        for child in children if ranges else ():
            child_keys_df = child.near(ranges).select(*child.spec.key).toDF(*self._key)
            if not child_keys_df.join(
                deleted_df.hint("merge"), self._key, "left_semi"
            ).isEmpty():
                raise ConstraintError(
                    f"{self.spec.name} would lose a key that {child.spec.name} refers to"
                )

    def _store(
        self,
        df: DataFrame,
        to_overwrite: Collection[str] = (),
        extents: IdRangesByDay | None = None,
        *,
        replace_touched: bool = False,
        check_parents: bool = True,
        check_children: bool = True,
    ) -> None:
        """Stage, validate and commit ``df``, replacing the partitions in ``to_overwrite`` and appending to the others.

        ``extents`` must cover all new rows. If omitted, it is computed by scanning the staged files.
        """
        with self._new_staging_folder() as staging_dir:
            self._writer(self.layout.balanced(df)).parquet(staging_dir)
            written, ranges = self.layout.partitions(self.spark, staging_dir), {}
            to_overwrite = {*to_overwrite, *(written if replace_touched else ())}
            to_overwrite = to_overwrite and to_overwrite.intersection(self.partitions())
            if self.index and to_overwrite and check_children:
                self._refuse_lost_parents(
                    self.layout.read(self.spark, staging_dir, df.schema, written),
                    to_overwrite,
                )
            if self.index and (written or to_overwrite):
                if extents is None or (check_parents and self._parent):
                    extents = self._survey(
                        self.layout.read(self.spark, staging_dir, df.schema),
                        check_parents,
                    )
                ranges = self.index.widened(
                    {day: extents.get(day, []) for day in {*written, *to_overwrite}}
                )
            self._commit(staging_dir, df.schema, to_overwrite, ranges)

    def _survey(self, staged_df: DataFrame, check_parents: bool) -> IdRangesByDay:
        extents = self._extents(staged_df)
        if check_parents and self._parent:
            orphans_df = merge.anti_join_stored(
                self._parent_keys(extents), staged_df.select(self._key), self._key[0]
            )
            self._refuse_orphans(not orphans_df.isEmpty())
        return extents

    @contextmanager
    def _new_staging_folder(self) -> Iterator[str]:
        """Yield a new staging path and delete it on exit, unless it holds a committed but unpublished write."""
        staging_dir = files.join_path(self._staging, uuid4().hex)
        try:
            yield staging_dir
        finally:
            file_system, location = files.resolve_hadoop_path(self.spark, staging_dir)
            if not file_system.exists(location.suffix(f"/{_READY}")):
                file_system.delete(location, True)

    def _commit(
        self,
        staging_dir: str,
        schema: StructType,
        replaced: Collection[str],
        ranges: IdRangesByDay,
        file_by_file: bool = False,
    ) -> None:
        """Write the manifest and publish. The manifest stores the schema, as a recovery run may know fewer columns."""
        manifest = {
            "schema": schema.jsonValue(),
            "replaced": [*replaced],
            "ranges": ranges,
            "file_by_file": file_by_file,
        }
        files.write_json(self.spark, files.join_path(staging_dir, _DRAFT), manifest)
        files.move(
            self.spark,
            files.join_path(staging_dir, _DRAFT),
            files.join_path(staging_dir, _READY),
        )
        self._publish(staging_dir)

    def _publish(self, staging_dir: str) -> None:
        """Apply a staged write to the table. Every step is idempotent.

        Replacement data stays in staging, because Spark deletes a partition before the new one is in place.
        """
        spark = self.spark
        manifest = files.read_json(self.spark, files.join_path(staging_dir, _READY))
        written = set(self.layout.partitions(spark, staging_dir))
        to_overwrite = set(manifest["replaced"])
        files.make_folder(spark, self.path)
        if self.index:
            self.index.record(manifest["ranges"], finished=False)
        if replacements := written & to_overwrite:
            read_session = (
                whole_file_session(spark) if manifest["file_by_file"] else spark
            )
            df = self.layout.read(
                read_session,
                staging_dir,
                StructType.fromJson(manifest["schema"]),
                replacements,
            )
            self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(self.path)
        run_concurrently(
            spark,
            lambda partition: self._write_empty(partition, "overwrite"),
            to_overwrite - written,
        )
        for partition in written - to_overwrite:
            files.move(
                spark,
                self.layout.folder(staging_dir, partition),
                self.layout.folder(self.path, partition),
            )
        if self.index:
            self.catalog_tables.add_days(manifest["ranges"])
            self.index.record(manifest["ranges"], finished=True)
        files.move(
            spark,
            files.join_path(staging_dir, _READY),
            files.join_path(staging_dir, _PUBLISHED),
        )

    def _write_empty(self, partition: str, mode: str) -> None:
        create_literal_df(self.spark, [], self._file_schema()).write.mode(mode).parquet(
            self.layout.leaf(self.path, partition)
        )

    def _file_schema(self) -> StructType:
        return self.spec.schema

    def _stored_rows(self, partitions: Collection[str] | None) -> DataFrame:
        """Read the given existing partitions (all if ``None``), including the partition columns."""
        schema = StructType([*self._file_schema(), *self.layout.fields])
        stored_df = self.layout.read(
            self.spark, self.path, schema, partitions if self.exists() else ()
        )
        return stored_df.fillna(self.spec.defaults) if self.spec.defaults else stored_df

    def _storable(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema and add the partition columns. A null in a required column fails the write."""

        def require_not_null(column: str) -> Column:
            return coalesce(
                column, raise_error(f"{self.spec.name}.{column} must not be null")
            )

        null_checks = {
            column: require_not_null(column) for column in self.spec.required
        }
        return self.layout.placed(
            merge.conform_to_schema(df, self.spec).withColumns(null_checks)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = self.layout.folder_columns
        options = {
            # With the default attempt id, a commit would also publish leftover task output from a killed run.
            "mapreduce.job.application.attempt.id": randbits(30),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        if self.spec.row_group_bytes:
            options["parquet.block.size"] = self.spec.row_group_bytes
        return (
            df.sortWithinPartitions(*partition_cols, *self._key)
            .write.partitionBy(partition_cols)
            .options(**options)
        )


def _flatten_ranges(extents: IdRangesByDay) -> list[IdRange]:
    return [id_range for ranges in extents.values() for id_range in ranges]
