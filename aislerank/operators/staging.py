"""Materialize reused intermediate results to the cluster's shared storage.

A staged table survives executor loss, needs no unpersisting, allows downstream column pruning, and
gives the optimizer accurate size statistics. It is deleted when the application ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aislerank.sinks.folders import NO_SUCCESS_MARKER, ScratchFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# On a mounted file system, Hadoop writes a checksum file next to each file and, without its native
# library, spawns a process per file to set permissions. Use Parquet's page checksums instead.
NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

_scope: ContextVar[ScratchFolder | None] = ContextVar("scratch_scope", default=None)
_session_scratch = lru_cache(maxsize=8)(ScratchFolder)


def stage(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `frame` to Parquet and read it back in `spark`, by default its own session."""
    spark = spark or frame.sparkSession
    scratch = _scope.get() or _session_scratch(spark)
    path = f"{scratch.path}/{uuid.uuid4().hex}"
    with releasing_shuffles(frame.sparkSession):
        frame.write.options(**NO_SUCCESS_MARKER, **NO_CHECKSUM_FILE_OPTIONS).parquet(
            path
        )
    return (
        spark.read.schema(frame.schema).options(**PAGE_CHECKSUM_OPTIONS).parquet(path)
    )


def stage_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `frame` and also return the named aggregates, collected during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return stage(frame.observe(observation, *metric_cols)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit. Intended for long-running sessions."""
    scratch = ScratchFolder(spark)
    token = _scope.set(scratch)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write, unless the session already configures it.

    The files are never read again, but by default they occupy executor disk space until a later
    garbage collection triggers their removal.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
