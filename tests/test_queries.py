"""Compare each named query with its reference SQL on typical, edge-case and empty data."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flagfall.plans.registry import named_queries, sql_of
from tests.awkward import write_snapshot
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows, sql_dtypes

QUERIES = named_queries()
CASES = [
    (snapshot, name)
    for snapshot in ("ordinary", "awkward", "empty")
    for name in QUERIES
]


@pytest.fixture(scope="module")
def folders(
    snapshots: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    return {
        "ordinary": snapshots / "sf0.001",
        "awkward": write_snapshot(tmp_path_factory.mktemp("awkward")),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, Path]
) -> Iterator[dict]:
    """Submit the selected cases to a thread pool up front and yield their futures.

    Queries on such small inputs spend most of their time waiting, so they benefit from running concurrently.
    """

    def run_query(
        snapshot: str, name: str
    ) -> tuple[list[tuple[str, str]], list[tuple]]:
        result_df = QUERIES[name](spark, str(folders[snapshot]))
        return result_df.dtypes, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["snapshot"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_documentation_lists_every_query() -> None:
    documented_queries = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_queries) == sorted(QUERIES)


@pytest.mark.parametrize(("snapshot", "name"), CASES)
def test_query(
    snapshot: str,
    name: str,
    results: dict[tuple[str, str], Future],
    folders: dict[str, Path],
) -> None:
    """Check the query's schema and rows against its reference SQL.

    Queries without reference SQL are only smoke-tested here; dedicated tests check their output.
    """
    dtypes, rows = results[snapshot, name].result()
    if sql := sql_of(QUERIES[name]):
        connection = connect_duckdb(folders[snapshot])
        assert dtypes == sql_dtypes(connection, sql)
        assert_same_rows(rows, connection.execute(sql).fetchall())
