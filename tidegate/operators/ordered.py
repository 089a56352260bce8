"""Skew-tolerant running aggregates, lag/lead lookups and ranking.

A standard window sorts all rows for a key in one task. Here each key's rows are split into
consecutive blocks. One summary row per block carries the result forward, so blocks run in parallel.
The input is read twice, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.sources.storage import materialize

# Bounds the rows per block when ordering by a unique counter, such as an offset.
BLOCK_SIZE = 2**16

RunningAggregate = tuple[Literal["sum", "min", "max"], Sql]


@dataclass(frozen=True)
class Ordering:
    """A sort order within each `keys` group. `block` must be non-decreasing in `order`.

    If a key has very many small blocks, increase `levels` to group them hierarchically.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Sql
    descending: bool = False
    levels: int = 1

    @classmethod
    def by_counter(
        cls, keys: Sequence[str], counter: str, *tiebreakers: str
    ) -> "Ordering":
        """Order by an integer column, then by `tiebreakers`."""
        return cls(keys, [counter, *tiebreakers], f"{counter} div {BLOCK_SIZE}")

    def reversed(self) -> "Ordering":
        """Return a copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)


OFFSET_ORDER = Ordering.by_counter(["partition_id"], "msg_offset")


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a running aggregate over the preceding rows for each `name=(function, value)`.

    The current row is excluded, so the first row for each key gets null.
    """
    keys = list(ordering.keys)
    rows = df.selectExpr(
        "*",
        f"{ordering.block} AS _block",
        "true AS _is_row",
        *[f"{value} AS {name}" for name, (_, value) in aggregates.items()],
    )
    agg_exprs = {
        name: f"{function}({name})" for name, (function, _) in aggregates.items()
    }

    def build_window_exprs(
        partition_cols: Sequence[str], order_by: Sequence[str]
    ) -> list[Sql]:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"{partition_clause} ORDER BY {', '.join(order_by)} {window_frame}"
        return [f"{expr} OVER ({window}) AS {name}" for name, expr in agg_exprs.items()]

    direction = "DESC" if ordering.descending else "ASC"
    summaries = rows.groupBy(*keys, "_block").agg(*aliased_columns(**agg_exprs))
    if ordering.levels == 1:
        block_prefixes = summaries.selectExpr(
            *keys, "_block", *build_window_exprs(keys, [f"_block {direction}"])
        )
    else:
        parent_ordering = replace(
            ordering,
            order=["_fine"],
            block=f"_fine div {BLOCK_SIZE}",
            levels=ordering.levels - 1,
        )
        block_prefixes = with_running_aggregates(
            summaries.toDF(
                *keys, "_fine", *(f"{name}_{ordering.levels}" for name in aggregates)
            ),
            parent_ordering,
            **{
                name: (spec[0], f"{name}_{ordering.levels}")
                for name, spec in aggregates.items()
            },
        ).selectExpr(*keys, "_fine AS _block", *aggregates)
    row_order = ["_is_row", *(f"{column} {direction}" for column in ordering.order)]
    return (
        rows.unionByName(
            block_prefixes.selectExpr("*", "false AS _is_row"), allowMissingColumns=True
        )
        .selectExpr(
            *df.columns, "_is_row", *build_window_exprs([*keys, "_block"], row_order)
        )
        .where("_is_row")
        .drop("_is_row")
    )


def with_previous_row(
    df: DataFrame, ordering: Ordering, output_col: str, *columns: str
) -> DataFrame:
    """Add the previous row's sort columns and `columns` as a struct named `output_col`.

    The ordering must have no ties. Reverse it to get the next row instead.
    """
    row = f"struct({', '.join([*ordering.order, *columns])})"
    return with_running_aggregates(
        df, ordering, **{output_col: ("min" if ordering.descending else "max", row)}
    )


def with_rank(df: DataFrame, order_by: Sql, output_col: str) -> DataFrame:
    """Add a global 1-based rank in ascending order of `order_by`, which must have no ties."""
    keyed = df.selectExpr("*", f"{order_by} AS _order")
    # Range bounds are sampled, so materialize the partitions to keep both reads consistent.
    partitioned = materialize(
        keyed.repartitionByRange("_order").selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    counted = with_running_aggregates(
        partitioned, Ordering([], ["_order"], "_slice"), _before=("sum", "1L")
    )
    return counted.selectExpr(
        *df.columns, f"int(coalesce(_before, 0) + 1) AS {output_col}"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sql, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group by `order_by`, numbered in `rank_no`.

    For limits up to 1,000, Spark applies the per-group limit before the shuffle.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank_no"
    return df.selectExpr("*", rank).where(f"rank_no <= {limit}")
