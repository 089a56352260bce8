"""Model typical event durations to impute the many missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.operators import additive_model
from tidegate.operators.gates import validate_events
from tidegate.operators.holdout import with_last_day_flag
from tidegate.operators.raw_events import RAW_COLUMNS
from tidegate.sources.snapshot_table import save
from tidegate.sources.storage import materialize, resolve_output_folder
from tidegate.sources.tables import read_raw_events

FEATURES = ("event_type", "device_type")

# A feature value with this many events has its estimated effect shrunk by half.
_SHRINKAGE_EVENTS = 3


def fit_durations(events: DataFrame) -> DataFrame:
    """Fit an additive model of ln(1 + duration), using medians for robustness to outliers.

    Durations are pre-aggregated into 1% bins, at most about 2,000 per feature combination.
    """
    histogram = materialize(
        events.where("duration_ms >= 0")
        .groupBy(
            *FEATURES,
            *aliased_columns(log_duration="rint(100 * log1p(duration_ms)) / 100"),
        )
        .agg(*aliased_columns(events="count(*)"))
    )
    shrinkage_factor = f"sum(events) / (sum(events) + {_SHRINKAGE_EVENTS})"
    return additive_model.fit(
        histogram,
        FEATURES,
        base="percentile(log_duration, 0.5, events)",
        effect=f"percentile(log_duration - score, 0.5, events) * {shrinkage_factor}",
    )


def impute_durations(events: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_ms`, use it to fill null durations, and flag those rows as `imputed`."""
    scored = additive_model.with_score(events, model, FEATURES).selectExpr(
        *events.columns,
        f"least(greatest(expm1(score), 0), {2**31 - 1}) AS predicted_ms",
        "duration_ms IS NULL AS imputed",
    )
    filled_duration = F.coalesce("duration_ms", F.rint("predicted_ms").cast("int"))
    return scored.withColumn("duration_ms", filled_duration)


def evaluate_durations(training: DataFrame, test: DataFrame) -> DataFrame:
    """Compare mean absolute log error on observed test durations with a per-type median baseline."""
    median = F.percentile_approx("duration_ms", 0.5).alias("median")
    medians = training.groupBy("event_type").agg(median)
    return test.join(medians, "event_type", "left").agg(
        *aliased_columns(
            test_events="count(*)",
            model_error=_mean_log_error("predicted_ms"),
            baseline_error=_mean_log_error("coalesce(median, 0)"),
        )
    )


def duration_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with the last day held out, then predict that day's durations and all missing ones.

    Saves the tables `duration_model`, `filled_events` and `duration_evaluation`.
    """
    output = resolve_output_folder(spark, "duration_imputation", output)
    validated = validate_events(with_last_day_flag(read_raw_events(spark, data_dir)))
    events = validated.where("passed").selectExpr(*RAW_COLUMNS, "is_last_day")
    model = save(
        fit_durations(events.where("NOT is_last_day")), f"{output}/duration_model"
    )
    filled_events = save(impute_durations(events, model), f"{output}/filled_events")
    observed = filled_events.where("NOT imputed")
    evaluation = evaluate_durations(
        observed.where("NOT is_last_day"), observed.where("is_last_day")
    )
    save(evaluation, f"{output}/duration_evaluation")
    return filled_events.where("imputed OR is_last_day").selectExpr(
        "event_id",
        "ingested_at",
        "event_type",
        "if(imputed, NULL, duration_ms) AS duration_ms",
        "predicted_ms",
    )


def _mean_log_error(prediction: Sql) -> Sql:
    return f"avg(abs(log1p({prediction}) - log1p(duration_ms)))"
