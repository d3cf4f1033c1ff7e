"""Fixtures that concurrently run the queries required by the selected tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from faultlog.queries.catalog import QUERIES
from faultlog.sources.tables import SCHEMAS
from tests.queries.awkward_fleet import LOG_TYPES, make_edge_case_tables
from tests.support import get_physical_plan, make_low_threshold_session, write_table

FLEETS = ("sample", "awkward", "empty")

_RUN_NAME_KEY = "spark.faultlog.test.run"


@dataclass(frozen=True)
class QueryRun:
    """A query's result, its physical plan, and the plans of its intermediate writes."""

    result: pa.Table
    plan: str
    write_plans: list[str]


@pytest.fixture(scope="package")
def folder_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], str]:
    """Return a lookup from fleet name to data directory. Only the sample needs external data."""
    fleet_dirs = {}
    for fleet, tables in {
        "awkward": make_edge_case_tables(),
        "empty": {"log_types": LOG_TYPES},
    }.items():
        fleet_dir = tmp_path_factory.mktemp(fleet)
        for name in SCHEMAS:
            write_table(fleet_dir / f"{name}.parquet", name, tables.get(name, []))
        fleet_dirs[fleet] = str(fleet_dir)
    return (
        lambda fleet: fleet_dirs.get(fleet) or f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    )


@pytest.fixture(scope="package")
def runs(
    request: pytest.FixtureRequest, spark: SparkSession, folder_of: Callable[[str], str]
) -> Iterator[dict[tuple[str, str], Future[QueryRun]]]:
    """Submit one run per fleet and query. The edge-case fleet uses the oversized-group code path."""
    write_plans: dict[str, list[str]] = {}

    def with_plan_recording(write: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            if run_name := writer._df.sparkSession.conf.get(_RUN_NAME_KEY, None):
                write_plans[run_name].append(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write

    def run_query(fleet: str, query: str) -> QueryRun:
        session = (
            make_low_threshold_session(spark)
            if fleet == "awkward"
            else spark.newSession()
        )
        plans = write_plans[f"{fleet} {query}"] = []
        session.conf.set(_RUN_NAME_KEY, f"{fleet} {query}")
        result_df = QUERIES[query](session, folder_of(fleet))
        return QueryRun(
            plan=get_physical_plan(result_df),
            result=result_df.toArrow(),
            write_plans=plans,
        )

    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    run_keys = dict.fromkeys(
        (p["fleet"], p["query"]) for p in test_params if "query" in p
    )
    pool = ThreadPoolExecutor(max_workers=os.cpu_count())
    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_recording(getattr(DataFrameWriter, method)),
            )
        yield {key: pool.submit(run_query, *key) for key in run_keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=FLEETS)
def fleet(request: pytest.FixtureRequest) -> str:
    return request.param


@pytest.fixture
def data_dir(folder_of: Callable[[str], str], fleet: str) -> str:
    return folder_of(fleet)


@pytest.fixture
def run(
    runs: dict[tuple[str, str], Future[QueryRun]], fleet: str, query: str
) -> QueryRun:
    return runs[fleet, query].result()


@pytest.fixture
def result(run: QueryRun) -> pa.Table:
    return run.result
