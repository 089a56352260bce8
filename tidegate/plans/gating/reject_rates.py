"""Detect segments and time windows whose reject rate exceeds a threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.defaults import WARNING_RATE, WINDOW_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import quote_literal
from tidegate.operators.gates import READABLE, STANDARD_GATES, Gate
from tidegate.operators.parsing import client
from tidegate.sources import tables


def rate_by_segment(validated: DataFrame, threshold: float = WARNING_RATE) -> DataFrame:
    """Compute parseable messages' reject rate and top failed gate per device, country and client."""
    segments = (
        "'device_type', device_type, 'country_code', country_code, 'client', client"
    )
    return (
        validated.where("error IS NULL")
        .selectExpr(
            "device_type", "country_code", f"{client()} AS client", "gate", "passed"
        )
        .selectExpr(f"stack(3, {segments}) AS (dimension, segment)", "gate", "passed")
        .groupBy("dimension", "segment", "gate", "passed")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("dimension", "segment")
        .agg(
            *aliased_columns(
                messages="sum(n)",
                rejected="sum(if(passed, 0, n))",
                top_gate="min_by(gate, struct(-n, gate)) FILTER (WHERE NOT passed)",
            )
        )
        .selectExpr(
            "* EXCEPT (top_gate)",
            "rejected / messages AS reject_rate",
            f"rejected / messages > {threshold}D AS exceeded",
            "top_gate",
        )
    )


def reject_rate_by_segment(
    spark: SparkSession, data_dir: str, threshold: float = WARNING_RATE
) -> DataFrame:
    """Report reject rates per client, device and country, flagging those above the threshold."""
    return rate_by_segment(tables.judged_messages(spark, data_dir), threshold)


def find_incidents(
    validated: DataFrame,
    threshold: float = WARNING_RATE,
    chain: Sequence[Gate] = STANDARD_GATES,
) -> DataFrame:
    """Merge consecutive five-minute windows with a reject rate above the threshold into incidents.

    Sessionization runs on one row per window: about 100,000 rows a year, regardless of volume.
    """
    gate_names = {
        f"stopped_{index}": quote_literal(gate.name)
        for index, gate in enumerate([READABLE, *chain])
    }
    reject_counts = {
        column: f"count_if(gate = {name})" for column, name in gate_names.items()
    }
    breaches = (
        validated.groupBy(
            *aliased_columns(window_start=clock.period_start("arrived_at", WINDOW_MS))
        )
        .agg(
            *aliased_columns(
                total="count(*)", failed="count_if(NOT passed)", **reject_counts
            )
        )
        .where(f"failed / total > {threshold}D")
    )
    gate_sort_keys = ", ".join(
        f"struct(-sum({column}), {name} AS gate)" for column, name in gate_names.items()
    )
    return (
        breaches.groupBy(
            F.session_window("window_start", clock.format_duration(WINDOW_MS)).alias(
                "run"
            )
        )
        .agg(
            *aliased_columns(
                window_count="count(*)",
                messages="sum(total)",
                rejected="sum(failed)",
                peak_rate="max(failed / total)",
                top_gate=f"array_min(array({gate_sort_keys})).gate",
            )
        )
        .selectExpr("run.start AS started_at", "run.end AS ended_at", "* EXCEPT (run)")
    )


def reject_rate_incidents(
    spark: SparkSession, data_dir: str, threshold: float = WARNING_RATE
) -> DataFrame:
    """Return the main topic's reject-rate incidents, each with its peak rate and top failed gate."""
    return find_incidents(tables.judged_messages(spark, data_dir), threshold)
