"""Predict a message's rejection probability from its client, device and country."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.functions.sql_text import Sql
from tidegate.operators import additive_model
from tidegate.operators.gates import validate_messages
from tidegate.operators.holdout import with_last_hour_flag
from tidegate.operators.parsing import client
from tidegate.schemas import POSITION_COLUMNS
from tidegate.sources import tables
from tidegate.sources.snapshot_table import save
from tidegate.sources.storage import materialize, resolve_output_folder

FEATURES = ("client", "device_type", "country_code")

# Pseudocount added to each feature value at its expected risk, to shrink the effects of rare values.
_PRIOR_MESSAGES = 30

# Clip log odds to this magnitude to keep every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 20
_RISK = f"1 / (1 + exp(-least(greatest(score, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"
_SMOOTHED_RATE = "(coalesce(sum(rejections), 0) + 1) / (coalesce(sum(messages), 0) + 2)"


def count_by_features(examples: DataFrame) -> DataFrame:
    """Count `messages` and `rejections` per feature combination and `is_last_hour` holdout flag."""
    counts = aliased_columns(messages="count(*)", rejections="count_if(rejected)")
    return examples.groupBy(*FEATURES, "is_last_hour").agg(*counts)


def fit_risk(feature_counts: DataFrame) -> DataFrame:
    """Fit an additive model of the log odds of rejection."""
    expected_rate = f"(sum(messages * {_RISK}) / sum(messages))"
    smoothed_rejections = f"sum(rejections) + {_PRIOR_MESSAGES} * {expected_rate}"
    posterior_rate = f"({smoothed_rejections}) / (sum(messages) + {_PRIOR_MESSAGES})"
    effect = f"{_log_odds(posterior_rate)} - {_log_odds(expected_rate)}"
    return additive_model.fit(
        feature_counts, FEATURES, _log_odds(_SMOOTHED_RATE), effect
    )


def with_risk(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add a `risk` column with the predicted rejection probability."""
    scored = additive_model.with_score(df, model, FEATURES)
    return scored.selectExpr(*df.columns, f"{_RISK} AS risk")


def evaluate_risk(training: DataFrame, test: DataFrame, model: DataFrame) -> DataFrame:
    """Compare the model's test log loss with overall and per-client reject rate baselines."""
    client_rates = training.groupBy("client").agg(
        *aliased_columns(client_rate=_SMOOTHED_RATE)
    )
    return (
        with_risk(test, model)
        .join(client_rates, "client", "left")
        .withColumn("overall_rate", global_aggregate(training, _SMOOTHED_RATE))
        .agg(
            *aliased_columns(
                test_messages="coalesce(sum(messages), 0)",
                model_loss=_log_loss("risk"),
                overall_baseline_loss=_log_loss("overall_rate"),
                client_baseline_loss=_log_loss("coalesce(client_rate, 0.5)"),
            )
        )
    )


def reject_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with the last hour held out, then score that hour's parseable messages.

    Saves the tables `risk_model` and `risk_evaluation`; the scores come from the saved model.
    """
    output = resolve_output_folder(spark, "reject_risk_model", output)
    validated = validate_messages(
        with_last_hour_flag(tables.read_main_topic(spark, data_dir))
    )
    examples = materialize(
        validated.where("error IS NULL").selectExpr(
            *POSITION_COLUMNS,
            f"{client()} AS client",
            "device_type",
            "country_code",
            "NOT passed AS rejected",
            "is_last_hour",
        )
    )
    feature_counts = materialize(count_by_features(examples))
    training = feature_counts.where("NOT is_last_hour")
    test = feature_counts.where("is_last_hour")
    model = save(fit_risk(training), f"{output}/risk_model")
    save(evaluate_risk(training, test, model), f"{output}/risk_evaluation")
    scored = with_risk(examples.where("is_last_hour"), model)
    return scored.selectExpr(*POSITION_COLUMNS, "client", "rejected", "risk")


def _log_odds(probability: Sql) -> Sql:
    return f"(ln({probability}) - ln(1 - {probability}))"


def _log_loss(risk: Sql) -> Sql:
    log_likelihood = (
        f"rejections * ln({risk}) + (messages - rejections) * ln(1 - {risk})"
    )
    return f"-sum({log_likelihood}) / sum(messages)"
