"""Session summaries, top error pages and identity resolution through shared sessions."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.clock import from_epoch_millis
from tidegate.functions.columns import aliased_columns
from tidegate.operators.components import connected_components
from tidegate.operators.joins import join_summary
from tidegate.operators.ordered import top_per_group
from tidegate.operators.windows import EVENT_DATE
from tidegate.sources.storage import materialize
from tidegate.sources.tables import read_valid_events

TOP_PAGES = 10

# An empty session id or a stringified null ('None') means the event has no session.
_HAS_SESSION = "session_id NOT IN ('', 'None')"
_IS_ERROR = "event_type = 'error'"


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one summary row per session.

    Uses only aggregations, so no single task receives all the events of a very large session.
    """
    session_events = events.where(_HAS_SESSION)
    event_struct = "struct(timestamp_ms, event_id, page_url)"
    session_bounds = session_events.groupBy("session_id").agg(
        *aliased_columns(entry=f"min({event_struct})", exit=f"max({event_struct})")
    )
    unpivot_expr = "stack(3, 'event', event_id, 'user', user_id, 'page', page_url) AS (kind, value)"
    session_counts = (
        session_events.selectExpr(
            "session_id", f"{_IS_ERROR} AS is_error", unpivot_expr
        )
        .groupBy("session_id", "kind", "value")
        .agg(*aliased_columns(is_error="max(is_error)"))
        .groupBy("session_id")
        .agg(
            *aliased_columns(
                event_count="count_if(kind = 'event')",
                error_count="count_if(kind = 'event' AND is_error)",
                user_count="count_if(kind = 'user')",
                page_count="count_if(kind = 'page')",
            )
        )
    )
    return session_bounds.join(session_counts, "session_id").selectExpr(
        "session_id",
        f"{from_epoch_millis('entry.timestamp_ms')} AS started_at",
        f"{from_epoch_millis('exit.timestamp_ms')} AS ended_at",
        "event_count",
        "error_count",
        "user_count",
        "page_count",
        "entry.page_url AS entry_url",
        "exit.page_url AS exit_url",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, activity and error counts, and entry and exit pages."""
    return summarize_sessions(read_valid_events(spark, data_dir))


def rank_error_pages(events: DataFrame, limit: int = TOP_PAGES) -> DataFrame:
    """Rank each day's pages by distinct users with errors, ignoring query strings and fragments."""
    page_expr = "substring_index(substring_index(page_url, '?', 1), '#', 1)"
    error_pages = (
        events.groupBy(*aliased_columns(event_date=EVENT_DATE, page=page_expr))
        .agg(
            *aliased_columns(
                event_count="count(DISTINCT event_id)",
                error_count=f"count(DISTINCT event_id) FILTER (WHERE {_IS_ERROR})",
                error_users=f"count(DISTINCT if({_IS_ERROR}, user_id, NULL))",
            )
        )
        .where("error_count > 0")
    )
    order_by = "error_users DESC, error_count DESC, page"
    return top_per_group(error_pages, ["event_date"], order_by, limit).selectExpr(
        "event_date",
        "rank_no",
        "* EXCEPT (event_date, rank_no)",
        "error_count / event_count AS error_share",
    )


def top_error_pages(
    spark: SparkSession, data_dir: str, limit: int = TOP_PAGES
) -> DataFrame:
    """Return the top `limit` pages per day by number of users affected by errors."""
    return rank_error_pages(read_valid_events(spark, data_dir), limit)


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group users who are connected by shared sessions, directly or transitively.

    Each user in a session gets an edge to its minimum user id, which connects them all without
    generating every pair.
    """
    session_id_expr = f"if({_HAS_SESSION}, session_id, NULL) AS session_id"
    user_sessions = materialize(
        events.selectExpr("user_id", session_id_expr).distinct()
    )
    session_members = user_sessions.where("session_id IS NOT NULL")
    session_owners = session_members.groupBy("session_id").agg(
        *aliased_columns(owner="min(user_id)", users="count(*)")
    )
    shared_sessions = join_summary(
        session_members, session_owners.where("users > 1"), "session_id"
    )
    components = connected_components(shared_sessions.select("user_id", "owner"))
    user_identities = (
        user_sessions.selectExpr("user_id", "0 AS owned")
        .union(session_owners.selectExpr("owner", "1"))
        .groupBy("user_id")
        .agg(*aliased_columns(owned="sum(owned)"))
        .join(components.toDF("user_id", "component"), "user_id", "left")
        .selectExpr("user_id", "coalesce(component, user_id) AS identity_id", "owned")
    )
    identity_sizes = user_identities.groupBy("identity_id").agg(
        *aliased_columns(identity_users="count(*)", identity_sessions="sum(owned)")
    )
    return join_summary(user_identities, identity_sizes, "identity_id").selectExpr(
        "user_id", *identity_sizes.columns
    )


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's identity to measure how much distinct ids overcount the audience."""
    return resolve_identities(read_valid_events(spark, data_dir))
