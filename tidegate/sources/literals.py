"""Build DataFrames from small lists of records, such as a job's status."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of the record fields in `schema`. Evaluating it needs no Python worker."""
    json_col = F.lit(json.dumps(list(records), default=str))
    parsed_col = F.from_json(json_col, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed_col))
