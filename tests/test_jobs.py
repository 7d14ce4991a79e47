"""Compare job results with their equivalent SQL and check physical plans for slow operators."""

from functools import partial

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillworks.catalog import get_equivalent_sql, discover_jobs
from tillworks.session import run_concurrently

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_job(data_dir):
        result = JOBS[name](spark, data_dir)
        assert_matches_sql(result, get_equivalent_sql(JOBS[name]), data_dir)
        assert not [
            operator
            for operator in SLOW_OPERATORS
            if operator in get_physical_plan(result)
        ]

    run_concurrently(
        spark,
        [
            partial(check_job, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        ],
    )
    # Results must not depend on persisted blocks that exist only on an executor.
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "customer_rfm_scores",
        "high_value_orders",
        "order_surrogate_keys",
        "orders_priced_as_of",
        "product_abc_classes",
        "product_families",
        "publish_processed_sales",
        "stream_copy_match",
        "stream_spend_alerts",
    ],
)
def test_job_matches_equivalent_sql_on_large_table_code_paths(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_equivalent_sql(JOBS[name]), awkward_dir
    )
