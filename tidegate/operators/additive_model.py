"""Additive models over categorical features, fitted and applied using aggregations and joins.

A row's `score` is an intercept plus one effect per feature. Features are fitted sequentially, each
on the residuals of the previous ones. The model is a table of `feature`, `value` and `effect`, so
it scales with feature cardinality. Unseen values have no effect.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.functions.sql_text import Sql
from tidegate.sources.storage import materialize

INTERCEPT = "(base)"


def fit(
    training_df: DataFrame, features: Sequence[str], base: Sql, effect: Sql
) -> DataFrame:
    """Fit a model to pre-aggregated training data.

    `base` aggregates all rows to compute the intercept. `effect` aggregates the rows for each
    feature value and can reference their current `score`.
    """
    intercept = training_df.selectExpr(
        f"'{INTERCEPT}' AS feature", "'' AS value", f"double({base}) AS effect"
    )
    terms = [materialize(intercept)]
    scored = _with_intercept(training_df, terms[0])
    for feature in features:
        grouped = scored.groupBy(
            *aliased_columns(feature=f"'{feature}'", value=feature)
        )
        terms.append(
            materialize(grouped.agg(*aliased_columns(effect=f"double({effect})")))
        )
        scored = _add_effect(scored, terms[-1], feature)
    return reduce(DataFrame.unionByName, terms)


def with_score(df: DataFrame, model: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the model's `score` to a DataFrame containing its feature columns."""
    scored = _with_intercept(df, model)
    for feature in features:
        scored = _add_effect(scored, model, feature)
    return scored


def _with_intercept(df: DataFrame, model: DataFrame) -> DataFrame:
    intercept = global_aggregate(
        model.where(f"feature = '{INTERCEPT}'"), "coalesce(max(effect), 0)"
    )
    return df.withColumn("score", intercept)


def _add_effect(scored: DataFrame, model: DataFrame, feature: str) -> DataFrame:
    effects = model.where(f"feature = '{feature}'").selectExpr(
        f"value AS {feature}", "effect"
    )
    return scored.join(effects, feature, "left").selectExpr(
        "* EXCEPT (score, effect)", "score + coalesce(effect, 0) AS score"
    )
