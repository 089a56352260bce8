"""Distinct user rollups, which are non-additive and cannot be summed from the five-minute table."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import quote_literals
from tidegate.operators.windows import EVENT_DATE
from tidegate.sources.snapshot_table import save
from tidegate.sources.storage import resolve_output_folder
from tidegate.sources.tables import read_valid_events

DIMENSIONS = ("event_date", "event_type", "country_code")
GRAINS = ("day_type_country", "day_type", "day", "total")
WEEK_DAYS = 7

# A sketch has 2^14 registers: 16 KiB at most, for a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_exact_rollups(events: DataFrame) -> DataFrame:
    """Count events, distinct users and distinct sessions at each grain in a single scan.

    User and session ids are unpivoted into one column and pre-aggregated by id, so even the grand
    total is distributed across tasks.
    """
    unpivot_expr = "stack(2, true, user_id, false, session_id) AS (is_user, id)"
    grouping_sets = [
        ["is_user", "id", *DIMENSIONS[:depth]] for depth in range(len(DIMENSIONS) + 1)
    ]
    counts_by_id = (
        events.selectExpr(
            f"{EVENT_DATE} AS event_date", "event_type", "country_code", unpivot_expr
        )
        .groupingSets(grouping_sets, "is_user", "id", *DIMENSIONS)
        .agg(*aliased_columns(left_out="bit_count(grouping_id())", events="count(*)"))
    )
    grand_total_placeholder = events.sparkSession.range(1).selectExpr(
        f"{len(DIMENSIONS)} AS left_out"
    )
    return (
        counts_by_id.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(
            *aliased_columns(grain=f"array({quote_literals(GRAINS)})[left_out]"),
            *DIMENSIONS,
        )
        .agg(
            *aliased_columns(
                event_count="sum(if(is_user, events, 0))",
                unique_users="count_if(is_user)",
                unique_sessions="count_if(NOT is_user)",
            )
        )
    )


def exact_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact event, user and session counts by day, type and country, plus their rollups."""
    return compute_exact_rollups(read_valid_events(spark, data_dir))


def sketch_users(events: DataFrame) -> DataFrame:
    """Count events and build a mergeable HyperLogLog user sketch per day, type and country."""
    return events.groupBy(
        *aliased_columns(event_date=EVENT_DATE), "event_type", "country_code"
    ).agg(
        *aliased_columns(
            event_count="count(*)", users=f"hll_sketch_agg(user_id, {_SKETCH_BITS})"
        )
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users per day and event type from sketches."""
    estimate_template = "hll_sketch_estimate(hll_union_agg({}))"
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {WEEK_DAYS - 1})) AS age")
        .groupBy(*aliased_columns(event_date="date_add(event_date, age)"), "event_type")
        .agg(
            *aliased_columns(
                event_count="sum(event_count) FILTER (WHERE age = 0)",
                day_users=estimate_template.format("if(age = 0, users, NULL)"),
                week_users=estimate_template.format("users"),
            )
        )
        .where("event_count IS NOT NULL")
    )


def approx_users_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `user_sketches` table and estimate daily and seven-day distinct users from it."""
    path = (
        f"{resolve_output_folder(spark, 'approx_users_rollup', output)}/user_sketches"
    )
    return estimate_users(save(sketch_users(read_valid_events(spark, data_dir)), path))
