"""Query plans prune columns, push down filters, parse each payload once and avoid extra shuffles."""

import re

import pytest

from tidegate.plans.consumers import lag
from tidegate.plans.dead_letters import reasons
from tidegate.plans.gating import outcomes
from tidegate.plans.lake import time_travel
from tidegate.plans.monitoring import job_metrics
from tidegate.plans.payloads import conformance, reading
from tidegate.plans.windowing import backfill
from tidegate.session import forced_settings


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    """Return a function that captures a job's formatted physical plan.

    The input tables are directories of files, matching the layout of large tables.
    """

    def explain(job):
        with forced_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
            job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (reading.parse_events, 0),
        (outcomes.gate_outcomes, 0),
        (conformance.strict_schema_violations, 0),
        (outcomes.gate_summary, 1),
        (conformance.defect_profile, 1),
        (backfill.window_counts, 2),
    ],
)
def test_payload_is_parsed_once(plan_of, job, shuffles):
    plan = plan_of(job)
    assert plan.count("from_json(StructField(items,ArrayType(StructType(") == 1
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)


def test_partition_lag_prunes_payload_column(plan_of):
    assert "payload" not in plan_of(lag.partition_lag)


def test_metric_name_filter_is_pushed_down(plan_of):
    assert "EqualTo(metric_name,records_out)" in plan_of(job_metrics.events_per_second)


def test_time_travel_pushes_down_file_id_range(plan_of):
    plan = plan_of(time_travel.table_as_of_read)
    assert "GreaterThanOrEqual(file_id," in plan and "LessThanOrEqual(file_id," in plan


def test_sample_limits_are_applied_before_shuffle(plan_of):
    assert (
        count_plan_nodes(plan_of(reasons.dlq_latest_sample), "TakeOrderedAndProject")
        == 1
    )
    assert "100, Partial" in plan_of(reasons.dlq_stratified_sample)
