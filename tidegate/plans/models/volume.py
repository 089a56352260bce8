"""Hourly volume anomaly detection and next-day forecasting based on daily seasonality.

Events are aggregated by hour first, so each seasonal group has one row per day at any volume.
"""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.functions.sql_text import quote_literals
from tidegate.schemas import EVENT_TYPES
from tidegate.sources.snapshot_table import save
from tidegate.sources.storage import materialize, resolve_output_folder
from tidegate.sources.tables import read_raw_events

ANOMALY_THRESHOLD = 3.5

# Median absolute deviation (MAD), scaled to estimate the standard deviation and floored at 1.
_ROBUST_STDDEV = "greatest(1.4826D * mad, 1)"

# Prior strength: at this many expected events, an event type's observed counts for an hour
# have the same weight as the pooled seasonality.
_SEASONALITY_PRIOR_EVENTS = 50

_SEASONAL_KEY = ["event_type", "hour"]


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count events per type and hour, zero-filling days with events up to the latest hour."""
    counts = materialize(
        events.groupBy(
            *aliased_columns(
                hour_start=clock.period_start("ingested_at", HOUR_MS),
                event_type=f"if(event_type IN ({quote_literals(EVENT_TYPES)}), event_type, NULL)",
            )
        ).agg(*aliased_columns(event_count="count(*)"))
    )
    hour_start = (
        f"cast(day AS timestamp_ntz) + hour * {clock.interval(HOUR_MS)} AS hour_start"
    )
    return (
        counts.selectExpr("date(hour_start) AS day")
        .distinct()
        .selectExpr("day", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "*",
            hour_start,
            f"explode(array({quote_literals(EVENT_TYPES)})) AS event_type",
        )
        .withColumn("last_hour", global_aggregate(counts, "max(hour_start)"))
        .where("hour_start <= last_hour")
        .join(counts, ["hour_start", "event_type"], "left")
        .selectExpr(
            "hour_start",
            *_SEASONAL_KEY,
            "coalesce(event_count, 0) AS event_count",
            "day = date(last_hour) AS is_last_day",
        )
    )


def with_median_and_mad(hourly_counts: DataFrame) -> DataFrame:
    """Add the median count and median absolute deviation per event type and hour of day."""
    seasonal_window = f"OVER (PARTITION BY {', '.join(_SEASONAL_KEY)})"
    return hourly_counts.selectExpr(
        "*", f"median(event_count) {seasonal_window} AS expected"
    ).selectExpr("*", f"median(abs(event_count - expected)) {seasonal_window} AS mad")


def volume_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Flag anomalous hourly volumes using a robust z-score per event type and hour of day."""
    score = f"(event_count - expected) / {_ROBUST_STDDEV}"
    return with_median_and_mad(
        count_hourly_events(read_raw_events(spark, data_dir))
    ).selectExpr(
        "* EXCEPT (hour, is_last_day)",
        f"{score} AS score",
        f"abs({score}) > {threshold}D AS anomalous",
    )


def fit_seasonality(hourly_counts: DataFrame) -> DataFrame:
    """Fit a `forecast` per event type and hour of day, with the simple mean as `baseline`.

    Outliers are clipped first. Each type's mean is then shrunk toward the seasonality pooled
    across all types, with stronger shrinkage when there are fewer events.
    """
    clip_margin = f"{ANOMALY_THRESHOLD} * greatest({_ROBUST_STDDEV}, sqrt(expected), 3)"
    clipped = f"least(greatest(event_count, expected - {clip_margin}), expected + {clip_margin})"
    seasonal_stats = (
        with_median_and_mad(hourly_counts)
        .groupBy(*_SEASONAL_KEY)
        .agg(
            *aliased_columns(
                baseline="avg(event_count)", days="count(*)", seen=f"sum({clipped})"
            )
        )
        .selectExpr(
            "*",
            "sum(seen) OVER (PARTITION BY hour) AS of_hour",
            "sum(seen) OVER (PARTITION BY event_type) AS of_type",
        )
    )
    pooled_estimate = (
        "of_type * of_hour / greatest(sum(of_hour) OVER (PARTITION BY event_type), 1)"
    )
    type_factor = (
        f"(seen + {_SEASONALITY_PRIOR_EVENTS}) / (shared + {_SEASONALITY_PRIOR_EVENTS})"
    )
    return seasonal_stats.selectExpr("*", f"{pooled_estimate} AS shared").selectExpr(
        *_SEASONAL_KEY, "baseline", f"shared / days * {type_factor} AS forecast"
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the last day's hourly volume from the preceding days.

    Saves the tables `volume_model` and `volume_evaluation`.
    """
    output = resolve_output_folder(spark, "volume_forecast", output)
    hourly_counts = count_hourly_events(read_raw_events(spark, data_dir))
    model = save(
        fit_seasonality(hourly_counts.where("NOT is_last_day")),
        f"{output}/volume_model",
    )
    forecasts = materialize(
        hourly_counts.where("is_last_day")
        .join(model, _SEASONAL_KEY, "left")
        .selectExpr(
            "hour_start", "event_type", "event_count AS actual", "baseline", "forecast"
        )
        .fillna(0)
    )
    errors = {
        f"{name}_error": f"sum(abs(actual - {name}))"
        for name in ("forecast", "baseline")
    }
    save(forecasts.agg(*aliased_columns(**errors)), f"{output}/volume_evaluation")
    return forecasts
