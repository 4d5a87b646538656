"""Verify that every job with a reference SQL query returns the same rows as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.plans.catalog import PLANS
from kerbflow.session import session_settings
from tests.compare import assert_same_rows, get_physical_plan, run_duckdb_query


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark, any_dir):
    """Run the selected jobs concurrently in one session and return (plan, rows) futures by name."""

    def run_job(name):
        result_df = PLANS[name].run(spark, any_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    tests = [test for test in request.session.items if "outcomes" in test.fixturenames]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", [name for name, plan in PLANS.items() if plan.sql])
def test_job_matches_sql_without_cross_joins_or_python_udfs(
    spark, any_dir, outcomes, name
):
    physical_plan, rows = outcomes[name].result()
    assert_same_rows(rows, run_duckdb_query(any_dir, PLANS[name].sql))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", physical_plan
    )
    assert not spark.streams.active


@pytest.mark.parametrize("name", [name for name, plan in PLANS.items() if not plan.sql])
def test_job_without_sql_handles_empty_tables(spark, name, empty_dir):
    assert PLANS[name].run(spark, empty_dir).collect() == []
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name",
    [
        "courier_sessions",
        "delivery_summary",
        "feed_freshness",
        "hourly_orders_revenue",
        "open_order_backlog",
        "stream_revenue_windows",
        "trip_travel_metrics",
    ],
)
def test_result_is_independent_of_session_config(spark, name, awkward_dir):
    config_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.parquet.outputTimestampType": "INT96",
    }
    with session_settings(spark, config_overrides):
        assert_same_rows(
            PLANS[name].run(spark, awkward_dir),
            run_duckdb_query(awkward_dir, PLANS[name].sql),
        )
