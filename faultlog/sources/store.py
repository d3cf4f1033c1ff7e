"""Idempotent table writes that let any job be safely interrupted and rerun.

A table is a plain directory of Parquet (or CSV) files that any Spark job can read. Concurrent
writers are not supported.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultlog.functions.columns import deterministic_bucket
from faultlog.runtime.jvm import ManagedFolder, HadoopPath, estimate_input_bytes
from faultlog.runtime.scratch import materialize
from faultlog.runtime.session import limit_listing_parallelism
from faultlog.runtime.sizing import is_small

# Use standard quoting and preserve whitespace and line breaks inside fields. Spark reads empty
# strings as null, so CSV readers convert null strings back to empty strings.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_MAX_NAMED_PARTITIONS = 10_000
_WRITERS_PER_PARTITION = 4
_SMALL_FILES_PER_FOLDER = 60
_FILE_BYTES = 8 << 20


def hash_bucket(num_buckets: int, *columns: str) -> str:
    """Return a SQL partition expression that hashes ``columns`` into ``num_buckets`` buckets."""
    return f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


@dataclass(frozen=True)
class Table:
    """A file-backed table with an explicit schema.

    Attributes:
        path: Table directory. Rewrites are staged in ``<path>.staging``.
        schema: Table schema as a DDL string.
        partitions: Partition column names mapped to the SQL expressions that compute them.
        sort_by: Sort order within each file, which lets filters skip row groups.
        file_format: ``parquet`` or ``csv``.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def exists(self) -> bool:
        return HadoopPath(self.spark, self.path).exists() or bool(
            self._pointer.read_note()
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return self._current_rows().select(*self.columns)

    def read_folders(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Read matching top-level partitions without listing others. May return extra rows."""
        return self._current_rows(partition_filter).select(*self.columns)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` would be written to."""
        if not self.partitions:
            return self.read()
        partition_exprs = (f"string({sql})" for sql in self.partitions.values())
        partition_rows = (
            df.selectExpr(*partition_exprs).distinct().take(_MAX_NAMED_PARTITIONS + 1)
        )
        if len(partition_rows) > _MAX_NAMED_PARTITIONS:
            return self.read()
        specs = [[value or "" for value in row] for row in partition_rows]
        top_level = {spec[0] for spec in specs}
        predicate = F.concat_ws("/", *self.partitions).isin(
            ["/".join(spec) for spec in specs]
        )
        return (
            self._current_rows(top_level.__contains__)
            .filter(predicate)
            .select(*self.columns)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._finish_rewrite()
        # A unique attempt ID prevents this write from committing output left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        self._writer(df).options(**attempt_options).save(self.path, mode="append")

    def append_missing(
        self, df: DataFrame, key: Sequence[str], among: Column | None = None
    ) -> None:
        """Append only rows whose ``key`` is not already in the table, making reruns idempotent.

        ``among`` is an optional filter on the existing rows to check against.
        """
        if self.exists():
            self._finish_rewrite()
            df = _null_safe_anti_join(
                df, self.read() if among is None else self.read().filter(among), key
            )
        self.append(df)

    def append_batch(self, df: DataFrame, key: Sequence[str]) -> None:
        """Like ``append_missing``, for small and frequent batches that are cheap to read twice.

        Only the partitions affected by the batch are checked. Once they accumulate too many small
        files, they are compacted together with the batch.
        """
        if not self.exists():
            self.append(df)
            return
        self._finish_rewrite()
        existing_df = self.read_near(df)
        new_df = _null_safe_anti_join(df.select(*self.columns), existing_df, key)
        if _is_fragmented(existing_df):
            self._rewrite(existing_df.unionByName(new_df), "dynamic")
        else:
            self.append(new_df)

    def append_and_fold(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append a small batch to a table whose readers apply ``merge_fn``, e.g. latest per key.

        Only the batch is written. Once fragmented, its partitions are compacted with ``merge_fn``.
        """
        self.append(df)
        if _is_fragmented(existing_df := self.read_near(df)):
            self._rewrite(
                merge_fn(existing_df), "dynamic" if self.partitions else "static"
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. A rerun must be able to recompute ``df`` from other data."""
        self._finish_rewrite()
        self._overwrite(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._finish_rewrite()
        self._overwrite(df, "dynamic")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with rows derived from it. No data is lost if interrupted."""
        self._rewrite(df, "static")

    def merge(
        self, df: DataFrame, key: Sequence[str], cheap_to_reread: bool = False
    ) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key.

        Only affected partitions are rewritten, so the key must determine the partition. ``df`` is
        read several times, so it is materialized first unless ``cheap_to_reread`` is set.
        """
        if not self.exists():
            self.append(df)
            return
        df = df.select(*self.columns)
        df = df if cheap_to_reread else materialize(df)
        self._finish_rewrite()
        unchanged_df = _null_safe_anti_join(
            self.read_near(df), df.select(*key).distinct(), key
        )
        self._rewrite(unchanged_df.unionByName(df), "dynamic")

    @cached_property
    def _pointer(self) -> HadoopPath:
        """Marker file pointing to a rewrite that is fully staged but not yet fully committed."""
        return HadoopPath(self.spark, f"{self.path}.staging/PENDING")

    def _rewrite(self, df: DataFrame, mode: str) -> None:
        """Stage ``df``, then commit it, as an overwrite deletes old files before moving new ones."""
        staging = ManagedFolder(self.spark, f"{self.path}.staging", mode)
        df.select(*self.columns).write.parquet(f"{staging.path}/rows")
        self._finish_rewrite()
        self._pointer.write_note(staging.name)
        self._finish_rewrite()
        staging.remove()

    def _staged(self) -> tuple[DataFrame, str] | None:
        name = self._pointer.read_note()
        if not name:
            return None
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}.staging/{name}/rows"
        )
        return staged_df, name.partition("-")[0]

    def _finish_rewrite(self) -> None:
        if staged := self._staged():
            self._overwrite(*staged)
            self._pointer.write_note("")

    def _current_rows(
        self, partition_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read rows with their partition columns, as if any pending rewrite were committed."""
        staged = self._staged()
        if staged is None:
            return self._files(partition_filter)
        staged_df = self._with_partitions(staged[0])
        mode = staged[1]
        if mode == "static" or not self.partitions:
            return staged_df
        partitions_df = staged_df.select(*self.partitions).distinct()
        return _null_safe_anti_join(
            self._files(partition_filter), partitions_df, partitions_df.columns
        ).unionByName(staged_df)

    def _files(self, partition_filter: Callable[[str], bool] | None) -> DataFrame:
        root = HadoopPath(self.spark, self.path)
        if partition_filter is None:
            paths = [self.path] if root.exists() else []
        else:
            partition_dirs = (name for name in root.children() if "=" in name)
            paths = [
                f"{self.path}/{name}"
                for name in partition_dirs
                if partition_filter(_parse_partition_value(name))
            ]

        # Declare partition columns as strings so that a value like 007 is not inferred as 7.
        partition_ddl = "".join(
            f", {name} string" for name in self.partitions if name not in self.columns
        )
        if not paths:
            return empty_frame(self.spark, self.schema + partition_ddl)
        reader = self.spark.read.schema(self.schema + partition_ddl).options(
            **self._options
        )
        with limit_listing_parallelism(self.spark):
            df = reader.load(paths, self.file_format, basePath=self.path)
        return df.fillna("", self.columns) if self.file_format == "csv" else df

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        self._writer(df).option("partitionOverwriteMode", mode).save(
            self.path, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._with_partitions(df.select(*self.columns))
        if self.partitions and is_small(df):
            # Opening files dominates the cost of small writes, so spread it across all cores.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partitions
            )
        elif self.partitions:
            # Salt each partition across a few tasks; rebalancing adds more for large partitions.
            salted_df = df.withColumn(
                "_share", deterministic_bucket(df, _WRITERS_PER_PARTITION)
            )
            df = salted_df.hint("rebalance", *self.partitions, "_share").drop("_share")
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partitions, *self.sort_by)
        writer = df.write.format(self.file_format).options(**self._options)
        return writer.partitionBy(*self.partitions) if self.partitions else writer

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        derived_cols = (name for name in self.partitions if name not in self.columns)
        return df.selectExpr(
            "*", *(f"string({self.partitions[n]}) AS {n}" for n in derived_cols)
        )

    @property
    def _options(self) -> Mapping[str, str]:
        return CSV_OPTIONS if self.file_format == "csv" else {}


def _parse_partition_value(dir_name: str) -> str:
    """Parse a partition directory's value. Nulls and empty strings share the default partition."""
    value = unquote(dir_name.partition("=")[2])
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else value


def _is_fragmented(df: DataFrame) -> bool:
    files = df.inputFiles()
    partition_dirs = {file.rpartition("/")[0] for file in files}
    return (
        len(files)
        > _SMALL_FILES_PER_FOLDER * len(partition_dirs)
        + estimate_input_bytes(df) // _FILE_BYTES
    )


def _null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of ``left_df`` with no matching key in ``right_df``, treating nulls as equal."""
    right_keys_df = right_df.selectExpr(*(f"{name} AS _taken_{name}" for name in key))
    join_condition = " AND ".join(f"{name} <=> _taken_{name}" for name in key)
    return left_df.join(right_keys_df, F.expr(join_condition), "left_anti")
