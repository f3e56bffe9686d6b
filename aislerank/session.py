"""Spark session creation, task sizing and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Reduce planning overhead, which is significant because these jobs run many short queries.
SESSION_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# MIN_TASK_ROWS avoids the overhead of tiny tasks; DEFAULT_TASK_ROWS bounds per-task hash table size.
MIN_TASK_ROWS = 40_000
DEFAULT_TASK_ROWS = 400_000
TASK_ROWS_SETTING = "spark.aislerank.taskRows"


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; master, memory and parallelism come from Spark's defaults."""
    spark_conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=spark_conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate aggregation tasks by scaling the shuffle partition count down or up for `row_count`."""
    max_task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        min(row_count // MIN_TASK_ROWS + 2, get_shuffle_partitions(spark)),
        -(-row_count // max_task_rows),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, scheduler pool and context variables. If one fails,
    its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
