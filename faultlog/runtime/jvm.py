"""Hadoop path operations and size estimates that PySpark exposes only via the JVM gateway."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A Hadoop path whose file system is resolved from Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def resolved(self) -> str:
        """Return this existing path's full URI, with mount points resolved, for other libraries."""
        return self._fs.resolvePath(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """List the names of this folder's direct children; empty if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def move_to(self, target: HadoopPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}.")

    def write_note(self, text: str) -> None:
        """Write a short metadata string to this file, overwriting any existing content."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self) -> str:
        """Read the metadata written by ``write_note``; empty if the file does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(HadoopPath):
    """A new, uniquely named folder. Only folders of this kind can be removed by the library."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the total input size of ``df``; very large if unknown.

    No job is triggered: the estimate comes from the file listings already in the plan.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def single_task_threshold_bytes(spark: SparkSession) -> int:
    """Return the largest table size that Spark both broadcasts and coalesces to one partition."""
    sql_conf = spark._jconf
    if not (
        sql_conf.adaptiveExecutionEnabled()
        and sql_conf.coalesceShufflePartitionsEnabled()
    ):
        return 0
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    partition_bytes = to_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return min(sql_conf.autoBroadcastJoinThreshold(), partition_bytes)
