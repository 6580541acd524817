"""Two ways to expose a date-partitioned table to SQL, so that queries on recent days do not list older files.

A catalog table supports partition pruning, but only sees the partitions that writers have registered, so all
writers must share the catalog. A path glob needs no catalog and discovers new partitions written by any process,
but its start date is fixed.
"""

from collections.abc import Collection
from zlib import crc32

from pyspark.sql import SparkSession

from forgelake.schemas import TableSpec
from forgelake.sources import files

READER_SETTINGS = {
    # By default a session caches the file listings of a catalog table's partitions, and misses later writes to them.
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
}


class CatalogTables:
    """The external catalog tables that point to one table's folder. A small JSON registry tracks their names."""

    def __init__(
        self, spark: SparkSession, registry_path: str, spec: TableSpec, folder: str
    ):
        self._spark = spark
        self._register = registry_path
        self._spec = spec
        self._folder = folder

    def create(self, database: str, days: Collection[str]) -> str:
        """Register the folder as an external table with the given day partitions, and return its qualified name.

        The name includes a hash of the location, so no other table has to be dropped because of a name conflict.
        """
        file_system, path = files.resolve_hadoop_path(self._spark, self._folder)
        uri = file_system.makeQualified(path).toString()
        partition_column = self._spec.partition.column
        name = f"{quote_identifier(database)}.{self._spec.name}_days_{crc32(uri.encode()):08x}"
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in self._spec.schema
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, {partition_column} date) USING parquet "
            f"PARTITIONED BY ({partition_column}) LOCATION {_quote_literal(uri)}"
        )
        files.write_json(
            self._spark,
            self._register,
            files.read_json(self._spark, self._register) | {database: name},
        )
        self.add_days(days)
        return name

    def add_days(self, days: Collection[str]) -> None:
        """Add day partitions to each registered table that exists in this session's catalog."""
        partitions = " ".join(
            f"PARTITION ({self._spec.partition.column} = '{day}')" for day in days
        )
        for name in files.read_json(self._spark, self._register).values():
            if days and self._spark.catalog.tableExists(name):
                self._spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")


def file_relation(folder: str, partition_column: str = "", start_date: str = "") -> str:
    """Build a SQL relation over the Parquet files in ``folder``, limited to partitions from ``start_date`` if given."""
    if not start_date[:1].isdigit():
        return f"parquet.{quote_identifier(folder)}"
    pattern = files.join_path(
        folder, f"{partition_column}={date_glob_from(start_date)}"
    )
    return f"parquet.{quote_identifier(pattern)} WITH (basePath = {_quote_literal(folder)})"


def date_glob_from(start_date: str) -> str:
    """Build a glob for an ISO date and all later ones: those with a greater first differing digit or a year > 9999."""
    later_globs = [
        f"{start_date[:i]}[{int(char) + 1}-9]*"
        for i, char in enumerate(start_date)
        if char in "012345678"
    ]
    return "{" + ",".join([start_date, *later_globs, "+*"]) + "}"


def quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
