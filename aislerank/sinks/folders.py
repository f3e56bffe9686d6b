"""Directory utilities for the cluster's shared file system (HDFS, an object store, NFS)."""

from __future__ import annotations

import json
import tempfile
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

# Skip the _SUCCESS marker for directories that are only read after the write job has returned.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def qualified_path(self) -> str:
        """Return the fully qualified path, for use by other applications."""
        return self._fs.makeQualified(self._path).toString()


class Journal(HadoopFolder):
    """An append-only log of JSON documents, with sequence numbers starting at 1."""

    def last_number(self) -> int:
        """Return the last sequence number (0 if empty). Binary search avoids a slow listing."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def read(self, seq_num: int) -> Any:
        stream = self._fs.open(self._file(seq_num))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, document: Any, seq_num: int | None = None) -> None:
        """Append a document atomically. Raise FileExistsError if `seq_num` already exists."""
        temp_path = self._path.suffix(f"/.{uuid.uuid4().hex}")
        target_path = self._file(seq_num or self.last_number() + 1)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was added by another writer"
            )

    def _file(self, seq_num: int) -> Any:
        return self._path.suffix(f"/{seq_num:012d}.json")

    def _lacks(self, seq_num: int) -> bool:
        return not self._fs.exists(self._file(seq_num))


class ScratchFolder(HadoopFolder):
    """A temporary directory under the shared root, deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        self.path = new_shared_path(spark, "scratch")
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislerank-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/aislerank-{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new shared path for a one-off run."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, "output")
    )
