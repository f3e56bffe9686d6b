"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure loses the previous data and readers
can see partial results. Here each write goes to a new directory and becomes visible only when a
small commit file listing the table's directories is added. A table supports one writer at a time.
Data is never deleted: `Table.unused_folders` lists the directories a retention job can remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aislerank.sinks.folders import NO_SUCCESS_MARKER, HadoopFolder, Journal

# Maps each partition value to its data directories; unpartitioned tables use the single key "".
PartitionPaths = dict[str, list[str]]

MAX_APPENDED_FOLDERS = 16


@dataclass(frozen=True)
class Commit:
    """A table snapshot. `tags` holds job metadata, committed atomically with the data."""

    version: int = 0
    schema: dict | None = None
    pieces: PartitionPaths = field(default_factory=dict)
    tags: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table stored at `path`, optionally partitioned by a non-null integer column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rows_per_file: int = 0,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._rows_per_file = rows_per_file
        self._commits = Journal(spark, f"{path}/commits")

    def head(self) -> Commit:
        """Return the latest commit, or an empty commit with version 0 if there is none."""
        version = self._commits.last_number()
        return Commit(**self._commits.read(version)) if version else Commit()

    def exists(self) -> bool:
        return self._commits.last_number() > 0

    def partitions(self) -> list[int]:
        """Return the committed partition values, including those of empty partitions."""
        return sorted(int(partition) for partition in self.head().pieces)

    def read(
        self, partitions: Iterable[int] | None = None, at: Commit | None = None
    ) -> DataFrame:
        """Read the snapshot as of commit `at` (default: latest). Later commits do not affect it."""
        snapshot = at or self.head()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        schema = StructType.fromJson(snapshot.schema)
        selected = (
            snapshot.pieces
            if partitions is None
            else {str(partition) for partition in partitions}
        )
        data_dir = f"{self.path}/data"
        paths = [
            f"{data_dir}/{path}"
            for partition in selected
            for path in snapshot.pieces.get(partition, [])
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*paths).selectExpr(*schema.names)

    def replace(self, df: DataFrame, **tags: Any) -> None:
        """Overwrite the table with `df`."""
        head = self.head()
        self.commit(head, df.schema, self.write(df), tags)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[int], **tags: Any
    ) -> None:
        """Truncate the given partitions and append `df` in a single commit."""
        head = self.head()
        retained_paths = head.pieces | {str(partition): [] for partition in partitions}
        self.commit(
            head,
            df.schema,
            merge_partition_paths([retained_paths, self.write(df)]),
            tags,
        )

    def append(self, df: DataFrame, **tags: Any) -> None:
        self.replace_partitions(df, [], **tags)

    def tag(self, **tags: Any) -> None:
        """Update tags in a metadata-only commit."""
        head = self.head()
        self.commit(head, StructType.fromJson(head.schema), head.pieces, tags)

    def compact(self, max_folders: int = MAX_APPENDED_FOLDERS) -> None:
        """Merge the smaller half of the directories in each partition exceeding `max_folders`."""
        head, data_dir = self.head(), f"{self.path}/data"
        paths_to_compact = {}
        retained_paths = dict(head.pieces)
        for partition, paths in head.pieces.items():
            if len(paths) > max_folders:
                sizes = {
                    path: HadoopFolder(self.spark, f"{data_dir}/{path}").size()
                    for path in paths
                }
                by_size = sorted(paths, key=sizes.get)
                cutoff = len(paths) // 2 + 1
                paths_to_compact[partition], retained_paths[partition] = (
                    by_size[:cutoff],
                    by_size[cutoff:],
                )
        if paths_to_compact:
            df = self.read(at=replace(head, pieces=paths_to_compact))
            compacted_paths = self.write(
                df.hint("rebalance", *filter(None, [self._partition_by]))
            )
            self.commit(
                head,
                df.schema,
                merge_partition_paths([retained_paths, compacted_paths]),
                {},
            )

    def expose(self, view: str, partitions: Iterable[int] | None = None) -> None:
        """Create or replace a catalog view over the current files, for plain Spark SQL readers."""
        head = self.head()
        dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(head.schema)
        }
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in dtypes.items()
        )
        selects = [f"SELECT {null_columns} WHERE false"]
        data_dir = HadoopFolder(self.spark, f"{self.path}/data").qualified_path()
        for partition in head.pieces if partitions is None else map(str, partitions):
            columns = ", ".join(
                partition if c == self._partition_by else f"`{c}`" for c in dtypes
            )
            for path in head.pieces[partition]:
                selects.append(f"SELECT {columns} FROM parquet.`{data_dir}/{path}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}"
        )

    def write(self, df: DataFrame) -> PartitionPaths:
        """Write data files that stay invisible to readers until they are passed to `commit`."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        target_path = f"{self.path}/data/{write_dir}"
        writer = df.write.options(
            maxRecordsPerFile=self._rows_per_file, **NO_SUCCESS_MARKER
        )
        if self._partition_by is None:
            writer.parquet(target_path)
            return {"": [write_dir]}
        writer.partitionBy(self._partition_by).parquet(target_path)
        partition_dirs = HadoopFolder(self.spark, target_path).names()
        return {name.split("=")[1]: [f"{write_dir}/{name}"] for name in partition_dirs}

    def commit(
        self,
        base: Commit,
        schema: StructType,
        partition_paths: PartitionPaths,
        tags: dict,
    ) -> None:
        """Commit the version after `base`. Fail if another writer has already committed it."""
        commit = Commit(
            base.version + 1, schema.jsonValue(), partition_paths, base.tags | tags
        )
        self._commits.add(asdict(commit), commit.version)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories, safe to delete while no job is running."""
        referenced = {
            path.split("/")[0]
            for paths in self.head().pieces.values()
            for path in paths
        }
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in HadoopFolder(self.spark, data_dir).names()
            if name not in referenced
        ]


def merge_partition_paths(writes: Iterable[PartitionPaths]) -> PartitionPaths:
    """Combine the paths from multiple writes by partition."""
    merged: PartitionPaths = {}
    for partition_paths in writes:
        for partition, paths in partition_paths.items():
            merged.setdefault(partition, []).extend(paths)
    return merged


def publish(
    df: DataFrame, path: str, partition_by: str | None = None, view: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `df`, refresh `view` if given, and read the table back."""
    table = Table(df.sparkSession, path, partition_by)
    table.replace(df)
    if view:
        table.expose(view)
    return table.read()


def publish_daily_partition(df: DataFrame, path: str, run_date_id: int) -> DataFrame:
    """Overwrite one run date's partition with `df` and return it without the partition column."""
    table = Table(df.sparkSession, path, partition_by="run_date_id")
    table.replace_partitions(
        df.withColumn("run_date_id", lit(run_date_id)), [run_date_id]
    )
    return table.read([run_date_id]).drop("run_date_id")
