"""Tests comparing each job with its reference SQL on ordinary, messy and empty data.

These small jobs underutilize the CPU cores, so a fixture runs the selected jobs concurrently and each
test reports the result of one job.
"""

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderloom.plain_sql import build_job_sql
from orderloom.registry import discover_jobs
from orderloom.session import overriding
from tests.support import (
    LARGE_DATA_CONF,
    DST_TIMEZONE_CONF,
    assert_matches_sql,
    get_query_plan,
)

JOBS = discover_jobs()
SQL = {name: sql for name, job in JOBS.items() if (sql := build_job_sql(job))}


def run_checks_concurrently(
    request, check_job: Callable[[str], None]
) -> dict[str, Future]:
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check_job, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_ordinary_data(request, spark, data_dir):
    return run_checks_concurrently(
        request,
        lambda name: assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, SQL[name]
        ),
    )


@pytest.fixture(scope="module")
def on_messy_data(request, spark, messy_dir):
    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, messy_dir)
        assert not re.search(
            "Cartesian|NestedLoop|BroadcastHashJoin|Python", get_query_plan(result_df)
        )
        assert_matches_sql(result_df, messy_dir, SQL[name])

    with overriding(spark, LARGE_DATA_CONF | DST_TIMEZONE_CONF):
        return run_checks_concurrently(request, check_job)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, empty_dir)
        if name in SQL:
            assert_matches_sql(result_df, empty_dir, SQL[name])
        else:
            assert result_df.count() == {
                "approx_extract_overlap": 3,
                "recommendation_hit_rate": 2,
            }.get(name, 0)

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", SQL)
def test_job_matches_sql_on_ordinary_data(on_ordinary_data, name):
    on_ordinary_data[name].result()


@pytest.mark.parametrize("name", SQL)
def test_job_matches_sql_on_messy_data_without_broadcasts_in_dst_timezone(
    on_messy_data, name
):
    on_messy_data[name].result()
