"""Cluster similar members of each group without materializing pairs or collecting large groups.

Each group is split into blocks of bounded size, and its pivot, a member chosen by hash, is
replicated to every block. Union-find runs within each block. In a large group of near duplicates,
almost every member connects to the pivot in this pass, so the group is resolved in linear time. The
remaining members are then compared against all other blocks, so no connection is missed. Each task
outputs only a spanning forest.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from tidegate.functions.columns import aliased_columns
from tidegate.llm.tasks import Batches, rows_to_columns, map_batches, batches_to_rows
from tidegate.operators.components import connected_components
from tidegate.operators.joins import join_summary
from tidegate.sources.storage import scratch_tables

# Takes a tile's payloads and returns a predicate that compares one payload with others, by index.
Comparer = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

BLOCK_ROWS = 256
_BLOCK_BYTES = 8 * 2**20


def connect_within_groups(
    members_df: DataFrame,
    payloads_df: DataFrame,
    comparer: Comparer,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the connected components formed by linking similar members of the same group.

    `members_df` has distinct rows of `group`, `node` and `bytes` (the node's payload size), and
    `payloads_df` has `node` and `payload`. Both are read several times. The result maps each `node`
    to its `component`, identified by its smallest node. That smallest node has no row of its own.
    """
    load_expr = f"greatest(1D / {block_rows}, least(1D, bytes / {_BLOCK_BYTES}))"
    members_df = members_df.selectExpr("group", "node", f"{load_expr} AS load")
    groups_df = members_df.groupBy("group").agg(
        *aliased_columns(
            blocks="ceil(sum(load))", pivot="min_by(node, xxhash64(group, node))"
        )
    )
    with scratch_tables(members_df.sparkSession) as store:
        with_pivot_df = store(join_summary(members_df, groups_df, "group"))
        blocks_df = with_pivot_df.selectExpr(
            "group",
            "pmod(xxhash64(node), blocks) AS row",
            "0L AS col",
            "true AS leads",
            "explode(array(node, pivot)) AS node",
            "pivot",
        )
        forest_df = store(_find_tile_roots(blocks_df.distinct(), payloads_df, comparer))
        edges_df = forest_df.select("node", "root")
        multi_block_df = with_pivot_df.where("blocks > 1")
        if not multi_block_df.isEmpty():
            non_roots_df = forest_df.where("node != root").select(
                "group", "node", "root"
            )
            multi_block_df = store(
                multi_block_df.join(non_roots_df, ["group", "node"], "left").selectExpr(
                    "group", "node", "load", "coalesce(root, node) != pivot AS is_loose"
                )
            )
            cross_block_df = _find_tile_roots(
                _build_unresolved_tiles(multi_block_df), payloads_df, comparer
            )
            edges_df = edges_df.unionByName(cross_block_df.select("node", "root"))
        return connected_components(edges_df)


def _build_unresolved_tiles(multi_block_df: DataFrame) -> DataFrame:
    """Pair each block of unresolved members with itself and every other block in its group."""
    block_counts_df = multi_block_df.groupBy("group").agg(
        *aliased_columns(
            loose="ceil(sum(if(is_loose, load, 0)))",
            firm="ceil(sum(if(is_loose, 0, load)))",
        )
    )
    block_id_expr = (
        "if(is_loose, pmod(xxhash64(node), loose), loose + pmod(xxhash64(node), firm))"
    )
    paired_blocks_expr = "sequence(0L, if(is_loose, loose + firm, loose) - 1)"
    return (
        join_summary(multi_block_df, block_counts_df.where("loose > 0"), "group")
        .selectExpr(
            "group",
            "node",
            f"{block_id_expr} AS block",
            f"explode({paired_blocks_expr}) AS other",
        )
        .selectExpr(
            "group",
            "least(block, other) AS row",
            "greatest(block, other) AS col",
            "block <= other AS leads",
            "node",
            "bigint(NULL) AS pivot",
        )
    )


def _find_tile_roots(
    tiles_df: DataFrame, payloads_df: DataFrame, comparer: Comparer
) -> DataFrame:
    """Return each node's `root` within its tile. Nodes connected to the pivot have it as their root."""

    def find_roots(batches: Batches) -> Iterator[tuple]:
        for (group, *_), rows in groupby(
            batches_to_rows(batches), key=lambda row: row[:3]
        ):
            *_, is_leading, nodes, payloads = zip(*rows)
            for node, root in zip(
                nodes, _union_find(comparer(payloads), sum(is_leading), len(nodes))
            ):
                yield group, node, nodes[root]

    tile_keys = ["group", "row", "col"]
    sorted_df = (
        tiles_df.join(payloads_df, "node")
        .selectExpr("*", "node <=> pivot AS is_pivot")
        .repartition(*tile_keys)
        .sortWithinPartitions(
            *tile_keys, "leads", "is_pivot", "node", ascending=[1, 1, 1, 0, 0, 1]
        )
        .select(*tile_keys, "leads", "node", "payload")
    )
    return map_batches(
        sorted_df,
        lambda batches: rows_to_columns(find_roots(batches)),
        "group long, node long, root long",
    )


def _union_find(is_similar: Callable, num_leading: int, num_items: int) -> list[int]:
    """Union each of the first `num_leading` items with similar later items from other sets.

    Returns each item's root, which is the smallest index in its set.
    """
    roots = np.arange(num_items)
    for item in range(min(num_leading, num_items - 1)):
        candidates = item + 1 + np.flatnonzero(roots[item + 1 :] != roots[item])
        if len(candidates):
            merge_mask = np.zeros(num_items, bool)
            merge_mask[roots[candidates[is_similar(item, candidates)]]] = merge_mask[
                roots[item]
            ] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots.tolist()
