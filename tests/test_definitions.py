"""Tests that query results match their reference SQL definitions."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql_definition
from trailerlake.catalog import all_queries
from trailerlake.definitions import has_definition

QUERIES = all_queries()

# Other test modules check these queries against brute-force implementations or error bounds.
WITHOUT_DEFINITION = {
    "monitoring_document",
    "brake_model_fit",
    "brake_performance_scores",
    "brake_incremental_scoring",
    "brake_health_report",
    "arrival_delay_quantiles",
    "tire_pressure_quantiles",
    "fleet_distinct_counts",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons in a thread pool, since each mostly waits on Spark."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def assert_matches_definition(name: str, fleet: str) -> None:
        expected = run_sql_definition(name, data_dirs[fleet])
        assert expected, "An empty result would prove nothing."
        assert_same_rows(QUERIES[name](spark, data_dirs[fleet]), expected)

    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(assert_matches_definition, **test.callspec.params)
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["sample", "awkward"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITHOUT_DEFINITION))
def test_query_matches_sql_definition(request, comparisons, name, fleet):
    comparisons[request.node.name].result()


def test_only_exempt_queries_lack_sql_definition():
    assert {name for name in QUERIES if not has_definition(name)} == WITHOUT_DEFINITION
