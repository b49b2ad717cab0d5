"""Compare each job's output with its reference SQL on typical, edge-case and empty datasets."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    get_shop_jobs,
    drop_processing_time,
)

JOBS = get_shop_jobs()
SESSION_FIXTURES = {"small_dir": "spark", "odd_dir": "strained", "empty_dir": "spark"}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected jobs in a thread pool, since each is mostly idle on inputs this small."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def run_job(job, spark, data_dir):
        df = job(spark, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas", get_physical_plan(df)
        )
        return df.toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_job,
                JOBS[case["name"]][0],
                request.getfixturevalue(SESSION_FIXTURES[case["data"]]),
                request.getfixturevalue(case["data"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", SESSION_FIXTURES)
def test_job_output_matches_reference_sql(request, results, name, data):
    actual = drop_processing_time(results[name, data].result())
    sql = JOBS[name][1]
    if sql:
        assert_same_table(actual, run_sql(sql, request.getfixturevalue(data)))
