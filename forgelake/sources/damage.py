"""Detect and skip corrupt or truncated compressed files."""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from forgelake.session import run_concurrently

File = TypeVar("File")
Result = TypeVar("Result")

_FAILED_READ = re.compile(r"\[FAILED_READ_FILE[\w.]*\][^\n]*")


def read_skipping_corrupt_files(
    spark: SparkSession,
    files_by_name: Mapping[str, File],
    read: Callable[[Sequence[File]], Result],
) -> tuple[list[Result], dict[File, str]]:
    """Return the results of ``read`` on batches covering each readable file once, and the error for each corrupt file.

    Each name must be a suffix of its file's URI. A failed read identifies only one file, so the remaining files are
    retried in two halves to limit the cost of many corrupt files. Errors that name none of the files are re-raised.
    """
    if not files_by_name:
        return [], {}
    try:
        return [read(list(files_by_name.values()))], {}
    except Py4JJavaError as error:
        match = _FAILED_READ.search(str(error))
        corrupt_name = max(
            (name for name in files_by_name if match and name in match[0]),
            key=len,
            default=None,
        )
        if corrupt_name is None:
            raise
        cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    remaining = [entry for entry in files_by_name.items() if entry[0] != corrupt_name]
    results = []
    failures = {files_by_name[corrupt_name]: cause.getMessage()}
    retry_outcomes = run_concurrently(
        spark,
        lambda batch: read_skipping_corrupt_files(spark, dict(batch), read),
        [remaining[::2], remaining[1::2]],
    )
    for batch_results, batch_failures in retry_outcomes:
        results += batch_results
        failures |= batch_failures
    return results, failures
