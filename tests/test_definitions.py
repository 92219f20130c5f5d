"""Every job runs on sample, edge-case and empty tables, and matches its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.definitions import has_sql
from ledgerloom.jobs import JOBS
from tests.compare import assert_same_rows, run_reference_sql

SESSION_FIXTURE_BY_SOURCE = {
    "sample_source": "spark",
    "awkward_source": "strained_spark",
    "empty_source": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""

    def run_job(name, session, source):
        return JOBS[name](session, source).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    batch_pool = ThreadPoolExecutor(6)
    streaming_pool = ThreadPoolExecutor(1)
    yield {
        (case["name"], case["tables"]): (
            streaming_pool if case["name"].startswith("stream_") else batch_pool
        ).submit(
            run_job,
            case["name"],
            request.getfixturevalue(SESSION_FIXTURE_BY_SOURCE[case["tables"]]),
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    for pool in (batch_pool, streaming_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_SOURCE)
def test_job_matches_reference_sql(request, results, tables, name):
    actual = results[name, tables].result()
    assert actual.num_rows or tables == "empty_source"
    if has_sql(name):
        assert_same_rows(
            actual, run_reference_sql(name, request.getfixturevalue(tables))
        )
