"""Compare every job that has an exact result with its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmart.cli import find_jobs
from fleetmart.definitions import load_sql_definitions
from tests.comparison import assert_same_tables, run_sql

JOBS = find_jobs()
SQL_DEFINITIONS = load_sql_definitions()
# These jobs return a row per column or rule even for an empty table; their SQL omits that case.
DATA_QUALITY_JOBS = ("measure_completeness", "measure_consistency")


def submit_selected_jobs(request, spark, source):
    """Run a test class's selected jobs concurrently, as one small job underutilizes the machine."""
    items = [item for item in request.session.items if item.cls is request.cls]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, source).toArrow(), JOBS[name])
            for name in (item.callspec.params["name"] for item in items)
        }


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
class TestOnSampleExtracts:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, sample):
        yield from submit_selected_jobs(request, spark, sample)

    def test_job_matches_sql_and_returns_rows(self, results, sample, name):
        result = results[name].result()
        assert result.num_rows > 0
        assert_same_tables(result, run_sql(sample, SQL_DEFINITIONS[name]))


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
class TestOnAwkwardExtracts:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward):
        yield from submit_selected_jobs(request, spark, awkward)

    def test_job_matches_sql(self, results, awkward, name):
        assert_same_tables(
            results[name].result(), run_sql(awkward, SQL_DEFINITIONS[name])
        )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
class TestOnEmptyExtracts:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty):
        yield from submit_selected_jobs(request, spark, empty)

    def test_job_matches_sql(self, results, empty, name):
        result = results[name].result()
        if name in DATA_QUALITY_JOBS:
            assert {tuple(row.values())[2:] for row in result.to_pylist()} == {
                (0, 0, None)
            }
        else:
            assert_same_tables(result, run_sql(empty, SQL_DEFINITIONS[name]))
