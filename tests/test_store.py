"""Tests for table storage, including idempotent writes and crash recovery."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from faultlog.runtime.scratch import materialize, create_scratch_folder, scratch_scope
from faultlog.sources.store import Table
from tests.support import assert_same_rows, frame, write_table

SCHEMA = "id int, value string"
ROWS = [(1, "one"), (2, "two"), (3, "three"), (4, "four")]
PARITY_PARTITION_SPEC = {"parity": "id % 2"}


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


class CrashOnOverwrite(Table):
    """A table that crashes after deleting the old files but before writing the new ones."""

    def _overwrite(self, df, mode):
        shutil.rmtree(self.path if mode == "static" else f"{self.path}/parity=1")
        raise SimulatedCrash


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, PARITY_PARTITION_SPEC)
    seeded_table.append(frame(spark, SCHEMA, ROWS))
    return seeded_table


def test_merge_rewrites_only_affected_partitions(spark, table):
    even_files = set(Path(table.path).glob("parity=0/*"))
    table.merge(frame(spark, SCHEMA, [(1, "new"), (5, "five")]), ["id"])
    assert_same_rows(table.read(), [(1, "new"), *ROWS[1:], (5, "five")])
    assert set(Path(table.path).glob("parity=0/*")) == even_files
    assert not list(Path(f"{table.path}.staging").glob("*/rows"))


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_sort_by_orders_rows_within_each_file(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    df = frame(
        spark, SCHEMA, [(row_id, str(row_id * 37 % 101)) for row_id in range(100)]
    )
    Table(
        spark, str(tmp_path / "table"), SCHEMA, PARITY_PARTITION_SPEC, sort_by=["value"]
    ).append(df)
    values_per_file = [
        pq.read_table(file)["value"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, values_per_file)) == 100
    assert all(values == sorted(values) for values in values_per_file)


def test_crash_during_merge_loses_no_data(spark, table):
    crashing_table = CrashOnOverwrite(spark, table.path, SCHEMA, PARITY_PARTITION_SPEC)
    with pytest.raises(SimulatedCrash):
        crashing_table.merge(frame(spark, SCHEMA, [(1, "new")]), ["id"])
    assert_same_rows(table.read(), [(1, "new"), *ROWS[1:]])

    table.append(frame(spark, SCHEMA, [(7, "seven")]))
    on_disk_df = spark.read.parquet(table.path).drop("parity")
    assert_same_rows(on_disk_df, [(1, "new"), *ROWS[1:], (7, "seven")])


def test_crash_during_rewrite_loses_no_data(spark, table):
    crashing_table = CrashOnOverwrite(spark, table.path, SCHEMA, PARITY_PARTITION_SPEC)
    with pytest.raises(SimulatedCrash):
        crashing_table.rewrite(crashing_table.read().filter("id > 1"))
    table.rewrite(table.read().filter("id != 3"))
    assert_same_rows(spark.read.parquet(table.path).drop("parity"), [ROWS[1], ROWS[3]])


def test_append_ignores_uncommitted_files_from_failed_write(spark, table):
    uncommitted_file = (
        "_temporary/0/task_202401010000_0001_m_000000/parity=1/part-0.parquet"
    )
    write_table(Path(table.path, uncommitted_file), SCHEMA, [(5, "five")])
    table.append_missing(frame(spark, SCHEMA, [(1, "again"), (5, "five")]), ["id"])
    assert_same_rows(table.read(), [*ROWS, (5, "five")])


def test_append_batch_compacts_small_files(spark, table):
    existing_rows = [(row_id, "odd") for row_id in range(5, 151, 2)]
    for row in existing_rows:
        write_table(Path(table.path, f"parity=1/batch-{row[0]}.parquet"), SCHEMA, [row])
    table.append_batch(frame(spark, SCHEMA, [(1, "again"), (201, "new")]), ["id"])
    assert_same_rows(table.read(), [*ROWS, *existing_rows, (201, "new")])
    assert len(list(Path(table.path).glob("parity=1/*.parquet"))) == 1


def test_scratch_folder_is_created_in_checkpoint_dir_and_removed_on_scope_exit(spark):
    with scratch_scope():
        folder = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert_same_rows(materialize(frame(spark, SCHEMA, ROWS)), ROWS)
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert folder.parent.samefile(checkpoint_dir.removeprefix("file:"))
    assert not folder.exists()


def test_scratch_folder_requires_shared_storage_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="all executors share"):
        create_scratch_folder(mock_spark, "test")


def test_append_and_fold_aggregates_rows_when_small_files_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("faultlog.sources.store._SMALL_FILES_PER_FOLDER", 2)
    table = Table(spark, str(tmp_path / "t"), "key int, n int", {"parity": "key % 2"})
    for row in [(1, 0), (2, 1), (2, 2), (2, 3)]:
        batch_df = frame(spark, table.schema, [row])
        table.append_and_fold(
            batch_df, lambda df: df.groupBy("key").max("n").toDF("key", "n")
        )
    assert_same_rows(table.read(), [(1, 0), (2, 3)])
