"""Schemas and readers for the fleet's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "machines": (
        "machine_id bigint, host string, log_dir string, desired_types array<string>, "
        "site string, model string"
    ),
    "log_types": "log_type string, subsystem string",
    "remote_files": (
        "machine_id bigint, polled_at timestamp_ntz, file_name string, size_bytes bigint, "
        "modified_at timestamp_ntz"
    ),
    "log_copies": (
        "copy_id bigint, machine_id bigint, file_name string, polled_at timestamp_ntz, "
        "content string"
    ),
    "log_lines": (
        "seq bigint, machine_id bigint, file_name string, line string, received_at timestamp_ntz"
    ),
    "error_events": (
        "seq bigint, machine_id bigint, cause string, event_ts timestamp_ntz, file_name string, "
        "received_at timestamp_ntz"
    ),
    "resume_events": "machine_id bigint, resume_ts timestamp_ntz, received_at timestamp_ntz",
    "history_files": "file_id bigint, machine_id bigint, file_name string, content string",
    "downtime_history": (
        "seq bigint, machine_id bigint, cause string, event_ts timestamp_ntz, downtime_min double"
    ),
}


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files using the schema of the named input table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the error feed and the resume feed."""
    return read_table(spark, data_dir, "error_events"), read_table(
        spark, data_dir, "resume_events"
    )


def read_log_types(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map each ingested log type to its subsystem. This small config table is safe to collect."""
    return dict(read_table(spark, data_dir, "log_types").collect())
