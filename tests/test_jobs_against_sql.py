"""Run every job on realistic, edge-case and empty tables, and compare it with its reference SQL."""

import threading

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import SqlResults, assert_same_rows, side_by_side
from tidegate import crosscheck
from tidegate.jobs import JOBS

# Physical plan operators that would not scale on a large cluster.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Jobs with a column that SQL cannot reproduce, such as processing time, mapped to the reference
# query for their remaining columns.
PARTIAL_STATEMENTS = {
    "quality_window_stream": "closed_window_counts",
    "quality_window_backfill": "window_counts",
    "compact_raw_table": "raw_partition_contents",
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return SqlResults(folder)


@pytest.fixture(scope="module")
def runs(request, spark, folder):
    """Yield a future per job with its rows and the physical plans of its result and all its writes."""
    thread_local = threading.local()
    original_write = DataFrameWriter.parquet

    def get_physical_plan(df):
        return df._jdf.queryExecution().sparkPlan().toString()

    def record_plan_and_write(writer, *args):
        getattr(thread_local, "plans", []).append(get_physical_plan(writer._df))
        original_write(writer, *args)

    def run_job(job):
        thread_local.plans = []
        result_df = job(spark, folder)
        return result_df.toArrow(), "".join(
            [*thread_local.plans, get_physical_plan(result_df)]
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        with side_by_side(request, run_job) as futures:
            yield futures


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_has_scalable_plan_and_matches_reference_sql(job, runs, expected):
    actual_table, plan = runs[job].result()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    if crosscheck.exists(job.__name__):
        expected_table = expected[job.__name__]
        assert actual_table.column_names == expected_table.column_names
        assert_same_rows(actual_table, expected_table)
    elif job.__name__ in PARTIAL_STATEMENTS:
        assert_same_rows(actual_table, expected[PARTIAL_STATEMENTS[job.__name__]])
