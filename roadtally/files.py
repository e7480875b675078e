"""Utilities for folders and small files on the cluster's shared file system."""

import json
import tempfile
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that cannot resolve Hadoop's default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def parquet_rows(self, name: str) -> int:
        """Count the rows in a subfolder's Parquet files using their footer metadata."""
        parquet = self._jvm.org.apache.parquet.hadoop
        row_count = 0
        for status in self._fs.globStatus(self._at(f"{name}/*.parquet")):
            file = parquet.util.HadoopInputFile.fromStatus(status, self._fs.getConf())
            with closing(parquet.ParquetFileReader.open(file)) as reader:
                row_count += reader.getRecordCount()
        return row_count

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._at(pattern)) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make(self, name: str) -> str:
        self._fs.mkdirs(self._at(name))
        return self / name

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return self / name

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final path, which must not already exist."""
        target = self._at(name)
        if self._fs.exists(target):
            raise FileExistsError(self / name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._at(staging_name), target):
            raise OSError(f"could not rename {self / staging_name} to {self / name}")

    def write_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def discard(self, name: str) -> None:
        """Delete a file or subfolder that the caller wrote earlier in this run."""
        self._fs.delete(self._at(name), True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data, setting it as the checkpoint directory if there is none.

    `spark.checkpoint.dir` is optional only in local mode: on a cluster, a local temporary folder would
    be visible to a single node and be lost if that node failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="roadtally-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"roadtally-{purpose}"
    )
