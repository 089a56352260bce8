"""Plan target file counts per partition and repartition rows to match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.defaults import TARGET_FILE_BYTES
from tidegate.functions.columns import aliased_columns


def plan_compaction(
    files: DataFrame,
    partition_cols: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return current and target file counts per partition, and whether a rewrite reduces them."""
    if target_bytes <= 0:
        raise ValueError(f"the target file size must be positive, not {target_bytes}")
    required_files = f"(total_bytes + {target_bytes - 1}) div {target_bytes}"
    return (
        files.groupBy(*partition_cols)
        .agg(
            *aliased_columns(
                files_before="count(*)",
                small_files=f"count_if(size_bytes < {target_bytes})",
                total_bytes="sum(size_bytes)",
            )
        )
        .selectExpr(
            "*", f"least(greatest({required_files}, 1), files_before) AS files_after"
        )
        .selectExpr("*", "files_after < files_before AS rewrite")
    )


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], plan: DataFrame, target_bytes: int
) -> DataFrame:
    """Repartition so that a partitioned write produces `files_after` files per partition.

    `df` must contain the partition's `files_after` and `spread`, a deterministic, well-distributed
    integer salt. Both columns are dropped. A partition's files are assigned to consecutive tasks,
    so large partitions are written in parallel and hash collisions cannot merge their files.
    """
    # Small partitions share tasks, but each file of the largest partition needs its own task.
    required_tasks = (
        f"greatest(max(files_after), ceil(sum(total_bytes) / {target_bytes}), 1)"
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(plan.selectExpr(required_tasks).first()[0], parallelism)
    first_task = f"bigint(hash({', '.join(partition_cols)}))"
    task_id = F.expr(
        f"int(pmod({first_task} + pmod(spread, files_after), {num_tasks}))"
    )
    return df.repartitionById(num_tasks, task_id).drop("spread", "files_after")
