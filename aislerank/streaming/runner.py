"""Shared streaming utilities: file sources, exactly-once writes and query execution.

Each job stores its checkpoint and tables in one folder and resumes when called with that folder
again. Spark then replays any unfinished batch. This is safe because each step is either idempotent
or records the batch number in the table's commit and is skipped on replay.

Sales can arrive months late and must not be dropped, so nothing could ever be evicted from Spark's
state store. State is kept in narrow Parquet tables instead, and each batch reads only the months
or keys it affects.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from aislerank.operators.staging import scratch_scope, stage
from aislerank.sinks.folders import HadoopFolder, Journal
from aislerank.sinks.keyed import KeyedTable
from aislerank.sinks.tables import Table
from aislerank.sources.schemas import SCHEMAS, conform_to_schema

BATCHES_PER_START = 1 << 32


@dataclass(frozen=True)
class StreamConfig:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum number of new files to read from a table per micro-batch.
        interval: Trigger interval, such as "5 minutes". If None, process available data and stop.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


DEFAULT_STREAM_CONFIG = StreamConfig()


class Batch(NamedTuple):
    """A micro-batch whose `number` increases monotonically, even across full reprocessing runs.

    When a stream is reprocessed from its first file, the first batch overwrites the tables.
    """

    number: int

    @property
    def is_first(self) -> bool:
        return self.number % BATCHES_PER_START == 0

    def is_in(self, table: Table | KeyedTable) -> bool:
        return table.head().tags.get("batch", -1) >= self.number

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append the batch's rows unless a previous attempt already committed them."""
        if not self.is_in(table):
            (table.replace if self.is_first else table.append)(rows, batch=self.number)
            table.compact()

    def merge(
        self,
        table: KeyedTable,
        rows: DataFrame,
        removed: DataFrame | None = None,
        **tags: Any,
    ) -> None:
        if self.is_first:
            table.replace(rows, batch=self.number, **tags)
        else:
            table.merge(rows, removed, batch=self.number, **tags)

    def accumulate(
        self, table: KeyedTable, increments: DataFrame, *aggregations: Column
    ) -> None:
        """Aggregate `increments` with the stored rows by key and upsert them, once per batch."""
        if self.is_in(table):
            return
        totals = increments.groupBy(*table.keys).agg(*aggregations)
        if not self.is_first:
            staged = stage(totals)
            totals = (
                staged.unionByName(table.rows_for(staged))
                .groupBy(*table.keys)
                .agg(*aggregations)
            )
        self.merge(table, totals)


def read_table_stream(
    spark: SparkSession, source: str, table: str, config: StreamConfig
) -> DataFrame:
    """Read `<source>/<table>.parquet` as a stream using the table's declared schema."""
    path = f"{source}/{table}.parquet"
    landing_folder = HadoopFolder(spark, path)
    if landing_folder.names() or not landing_folder.exists():
        conform_to_schema(spark.read.parquet(path), table)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", config.files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob, so use a glob for single-file tables.
    input_path = path if landing_folder.exists() else f"{source}/{{{table}}}.parquet"
    return conform_to_schema(reader.parquet(input_path), table)


def run_stream(
    stream: DataFrame,
    folder: str,
    config: StreamConfig,
    state_settings: Any,
    preprocess: Callable[[DataFrame], DataFrame],
    batch_handler: Callable[[DataFrame, Batch], None],
) -> None:
    """Preprocess and stage each micro-batch, then pass it to `batch_handler`.

    `state_settings` lists the settings that the job's tables depend on. If they have changed since
    the last run, the stream is reprocessed from its first file and the tables are rebuilt. Staged
    data is cleaned up after each batch.
    """
    spark = stream.sparkSession
    journal = Journal(spark, f"{folder}/starts")
    settings_json = json.dumps(state_settings, default=str)
    generation = journal.last_number()
    if not generation or journal.read(generation) != settings_json:
        generation += 1
        journal.add(settings_json, generation)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(
                stage(preprocess(batch_df), spark),
                Batch(generation * BATCHES_PER_START + batch_id),
            )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", f"{folder}/checkpoints/{generation}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
