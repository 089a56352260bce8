"""Find rows with duplicate hash keys in large datasets where most keys are unique."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 1 / 64
_MIN_SAMPLE_HITS = 3
# Caps the broadcast size. Any key outside this top-k accounts for a tiny fraction of the rows.
_MAX_HOT_KEYS = 2**16


def find_duplicate_key_rows(
    source_df: DataFrame, add_keys: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return exactly the rows of `add_keys(source_df)` whose `key` occurs more than once.

    `add_keys` must process each row independently. Aggregating by key and joining the counts back
    would shuffle the data twice, whereas a window count shuffles it once. Hot keys are detected from
    a sample; their rows are known duplicates and need not be co-located, so they are salted across
    all tasks to avoid skew. The sample affects only partitioning, never the result.
    """
    hot_keys_df = (
        add_keys(source_df.sample(fraction=_SAMPLE_FRACTION, seed=0))
        .groupBy("key")
        .agg(F.count("*").alias("_hits"))
        .where(F.col("_hits") >= _MIN_SAMPLE_HITS)
        .orderBy(F.desc("_hits"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    keyed_df = add_keys(source_df)
    return (
        keyed_df.join(F.broadcast(hot_keys_df), "key", "left")
        .select(
            *keyed_df.columns,
            F.when(F.isnotnull("_hits"), F.hash(*keyed_df.columns)).alias("_salt")
        )
        .withColumn("_met", F.count("*").over(Window.partitionBy("key", "_salt")))
        .where("_met > 1 OR _salt IS NOT NULL")
        .select(*keyed_df.columns)
    )
