"""Skew-tolerant joins between rows and their per-key aggregates."""

from pyspark.sql import DataFrame


def join_summary(
    df: DataFrame, summary: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per `join_key`, splitting hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key and would not be reshuffled, leaving all
    rows of a hot key in one task. The rebalance hint restores that shuffle and exposes the
    aggregate's actual size, so Spark broadcasts it only when it really is small.
    """
    return df.join(summary.hint("rebalance"), join_key, how)
