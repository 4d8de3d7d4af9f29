"""Tests that every job with a SQL spec returns exactly the spec's results on both clean and dirty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from merchlake.jobs import JOBS
from merchlake.specs import SPEC_FILES, build_spec_sql
from tests.executions import TRACKED_JOB_KEY, plans_run
from tests.lakes import write_dirty_lake
from tests.results import assert_same_rows, run_typed_sql

UNWANTED_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.fixture(scope="module")
def setups(spark, strained, small_lake, tiny_lake, tmp_path_factory):
    return {
        "clean": (spark, small_lake),
        "rough": (
            strained,
            write_dirty_lake(tiny_lake, tmp_path_factory.mktemp("rough")),
        ),
    }


@pytest.fixture(scope="module")
def plans(spark):
    with plans_run(spark) as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def outcomes(request, spark, setups, plans):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small data."""

    def run_job(name, setup):
        spark.sparkContext.setLocalProperty(TRACKED_JOB_KEY, f"{name}-{setup}")
        result_df = JOBS[name](*setups[setup])
        return result_df, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["setup"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["clean", "rough"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in SPEC_FILES])
def test_job_matches_sql_spec(outcomes, setups, plans, name, setup):
    result_df, actual = outcomes[name, setup].result()
    _, lake = setups[setup]
    expected_dtypes, expected = run_typed_sql(lake, build_spec_sql(name))

    assert result_df.dtypes == expected_dtypes
    assert expected or setup == "rough"
    assert_same_rows(actual, expected)
    job_plans = "".join(plan for job, plan in plans if job == f"{name}-{setup}")
    assert "Scan" in job_plans
    assert not [operator for operator in UNWANTED_OPERATORS if operator in job_plans]
