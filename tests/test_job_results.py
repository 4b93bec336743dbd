"""Compare every job that has an exact result with its SQL or brute-force reference implementation."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.plans import sql
from patronage.plans.catalogue import JOBS
from tests import brute_force
from tests.support import assert_same_rows, get_expected_rows, collect_rows

SQL_REFERENCE_JOBS = [name for name in JOBS if name in sql.names()]
BRUTE_FORCE_JOBS = [name for name in JOBS if hasattr(brute_force, name)]
# These jobs fit models or compute estimates; see test_models.py, test_sketches.py and test_refresh.py.
APPROXIMATE_JOBS = {
    "bgnbd_fit",
    "gamma_gamma_fit",
    "clv_model",
    "clv_net_of_returns",
    "clv_rolling_cutoff",
    "clv_split_sensitivity",
    "full_refresh",
    "approx_rfm_segments",
    "approx_rfm_quantiles",
    "approx_distinct_profile",
    "approx_active_buyers",
}
SHOPS = ("awkward", "sample", "uniform", "empty")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures of the selected jobs' rows. Jobs on small data are mostly idle, so they run concurrently."""

    def run_job(job, data_dir):
        return collect_rows(JOBS[job](spark, data_dir))

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["shop"])
        for test in selected_tests
    ]
    cases = [
        case for case in cases if case[1] != "sample" or "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (job, shop): pool.submit(run_job, job, request.getfixturevalue(shop))
        for job, shop in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SHOPS)
@pytest.mark.parametrize("job", SQL_REFERENCE_JOBS)
def test_job_matches_sql_reference(request, results, job, shop):
    expected = get_expected_rows(request.getfixturevalue(shop), job)
    assert_same_rows(results[job, shop].result(), expected)


@pytest.mark.parametrize("shop", SHOPS)
@pytest.mark.parametrize("job", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force_reference(request, results, job, shop):
    expected = list(getattr(brute_force, job)(request.getfixturevalue(shop)))
    assert_same_rows(results[job, shop].result(), expected, tolerance=1e-8)


def test_every_job_is_covered():
    assert set(JOBS) == {*SQL_REFERENCE_JOBS, *BRUTE_FORCE_JOBS, *APPROXIMATE_JOBS}


@pytest.mark.parametrize(
    "other",
    [
        [],
        [{"a": 2, "b": 1.0}],
        [{"a": 1, "b": 1.0001}],
        [{"a": 1, "b": None}],
        [{"b": 1.0, "a": 1}],
        [{"a": 1, "b": 1.0}] * 2,
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 1.0}], other)
