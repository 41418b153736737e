"""Compare each job with its reference SQL, where defined, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelhouse.jobs import JOBS
from tests.comparing import assert_same_table, expected_sql, run_sql


@pytest.fixture(scope="module")
def outcomes(request, spark, strained_spark, sample_dir, awkward_dir, empty_dir):
    """Submit the selected cases to a thread pool up front, since each is too small to use all cores."""
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_case(tables: str, job: str):
        session, data_dir = setups[tables]
        return JOBS[job](session, data_dir).toArrow(), run_sql(
            data_dir, expected_sql(job)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["job"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if expected_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(outcomes, tables, job):
    assert_same_table(*outcomes.pop((tables, job)).result())
