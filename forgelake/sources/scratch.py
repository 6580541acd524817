"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of an iterative job, and tells the optimizer its
true size.
"""

import tempfile
from pathlib import Path
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forgelake.session import configure, is_single_machine
from forgelake.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Single-machine sessions fall back to the temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


class Scratch:
    """A uniquely named temporary folder, deleted when its ``with`` block ends or the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = configure(spark)
        self._root = files.join_path(
            get_shared_folder(spark), f"forgelake-{uuid4().hex}"
        )
        self._file_system, self._location = files.resolve_hadoop_path(spark, self._root)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def path(self, name: str) -> str:
        return files.join_path(self._root, name)

    def table(self, rows: DataFrame) -> DataFrame:
        """Eagerly write ``rows`` to Parquet and return a DataFrame that reads the result."""
        path = self.path(uuid4().hex)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def close(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


def materialize(rows: DataFrame) -> DataFrame:
    """Store ``rows`` in scratch space until the application exits, for results that the caller reads lazily."""
    return Scratch(rows.sparkSession).table(rows)


class IterationState:
    """The checkpointed state of an iterative job. Saving a new state deletes the previous one."""

    def __init__(self) -> None:
        self._current: Scratch | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        previous, self._current = self._current, Scratch(rows.sparkSession)
        state_df = self._current.table(rows)
        if previous:
            previous.close()
        return state_df
