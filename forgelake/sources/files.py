"""Hadoop file system helpers for operations that DataFrame readers and writers do not support."""

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can read."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = resolve_hadoop_path(spark, path)
    return file_system.exists(location)


def join_path(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, location = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)


def names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the direct children of ``folder`` in one call. Return an empty list if it does not exist."""
    file_system, location = resolve_hadoop_path(spark, folder)
    if not file_system.exists(location):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(location)
    )
    if not len(paths):
        return []
    # ArrayUtils.toString formats the array as "{path1,path2,...}".
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(
        f",{joined_paths}".split(f",{paths[0].toString().rpartition('/')[0]}/")[1:]
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or a folder's contents without overwriting existing files. Safe to retry if interrupted."""
    (file_system, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if not file_system.exists(dst_path):
        if not file_system.rename(src_path, dst_path):
            raise OSError(f"could not move {source} to {target}")
    elif file_system.getFileStatus(src_path).isDirectory():
        for name in names(spark, source):
            move(spark, join_path(source, name), join_path(target, name))


def get_read_buffer_size(spark: SparkSession) -> int:
    """Return the buffer size, in bytes, that a task uses to read a compressed file."""
    return (
        spark._jsparkSession.sessionState()
        .newHadoopConf()
        .getInt("io.file.buffer.size", 4096)
    )


def read_last_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    file_system, location = resolve_hadoop_path(spark, path)
    return _read_from_offset(
        file_system,
        location,
        max(file_system.getFileStatus(location).getLen() - count, 0),
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON metadata file. Return an empty dict if it does not exist."""
    file_system, location = resolve_hadoop_path(spark, path)
    return (
        json.loads(_read_from_offset(file_system, location, 0))
        if file_system.exists(location)
        else {}
    )


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    file_system, location = resolve_hadoop_path(spark, path)
    stream = file_system.create(location)
    try:
        stream.write(json.dumps(content, sort_keys=True).encode())
    finally:
        stream.close()


def _read_from_offset(
    file_system: JavaObject, location: JavaObject, offset: int
) -> bytes:
    stream = file_system.open(location)
    try:
        stream.seek(offset)
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
