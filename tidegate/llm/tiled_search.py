"""Framework for exhaustive, block-wise top-k search of query vectors against all candidates.

Both sides are hash-partitioned into blocks of bounded size, and each block is preprocessed once. A
tile pairs a query block with a candidate block and yields only its top k results per query, which
are then merged using a heap. Neither side is broadcast, so both can be arbitrarily large.
"""

import heapq
import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.ragged import Ragged, concat_ranges
from tidegate.llm.tasks import (
    Batches,
    rows_to_columns,
    map_batches,
    batches_to_rows,
    ship_library,
)
from tidegate.sources.storage import materialize

Block = Mapping[str, np.ndarray]

# Approximate number of vector components per block.
BLOCK_VALUES = 2**19


@dataclass(frozen=True)
class SearchMethod:
    """Functions for preprocessing a block of vectors and searching a tile.

    `search` takes the query block, the candidate block (each with ascending `ids`) and `k`. For each
    query in order, it yields candidate indices and scores, which must include the tile's top `k`.
    """

    prepare_queries: Callable[[np.ndarray], Block]
    prepare_candidates: Callable[[np.ndarray], Block]
    search: Callable[[Block, Block, int], Iterable[tuple[np.ndarray, np.ndarray]]]
    score_type: str


def filter_finite_vectors(vectors_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `vec_id` and an `embedding` that contains only finite values."""
    is_finite_expr = "coalesce(abs(double(x)) < double('Infinity'), false)"
    return vectors_df.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite_expr})"
    )


def search_in_tiles(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    method: SearchMethod,
    k: int,
    block_values: int,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`."""
    if k < 1:
        raise ValueError("k must be at least 1")
    deduped_dfs = [
        materialize(df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
        for df in (queries_df, candidates_df)
    ]
    shapes = [
        df.selectExpr("count(*)", "max(size(embedding))").first() for df in deduped_dfs
    ]
    dim = max(max_dim or 1 for _, max_dim in shapes)
    num_query_blocks, num_candidate_blocks = (
        max(1, -(-count * dim // block_values)) for count, _ in shapes
    )
    tiles_df = (
        _build_blocks(deduped_dfs[0], num_query_blocks, dim, method.prepare_queries)
        .selectExpr(
            "block AS row",
            f"explode(sequence(0L, {num_candidate_blocks - 1})) AS col",
            "content AS asked",
        )
        .hint("merge")
        .join(
            _build_blocks(
                deduped_dfs[1], num_candidate_blocks, dim, method.prepare_candidates
            ).selectExpr(
                "block AS col",
                f"explode(sequence(0L, {num_query_blocks - 1})) AS row",
                "content AS offered",
            ),
            ["row", "col"],
        )
    )

    def search_partition(batches: Batches) -> Iterator[tuple]:
        for payloads in batches_to_rows(batches, step=1):
            query_block, candidate_block = (
                dict(np.load(io.BytesIO(payload))) for payload in payloads
            )
            for query_id, (indices, scores) in zip(
                query_block["ids"], method.search(query_block, candidate_block, k)
            ):
                top_k = np.lexsort([indices, -scores])[:k]
                yield query_id, candidate_block["ids"][indices[top_k]], scores[top_k]

    def merge_top_k(batches: Batches) -> Iterator[tuple]:
        for query_id, tile_results in groupby(
            batches_to_rows(batches), key=lambda row: row[0]
        ):
            hits = (hit for _, ids, scores in tile_results for hit in zip(ids, scores))
            top_k = heapq.nsmallest(k, hits, key=lambda hit: (-hit[1], hit[0]))
            for rank, (vec_id, score) in enumerate(top_k, 1):
                yield query_id, rank, vec_id, score

    tile_results_df = map_batches(
        tiles_df.select("asked", "offered"),
        lambda batches: rows_to_columns(search_partition(batches)),
        f"query_id long, ids array<long>, scores array<{method.score_type}>",
    )
    return map_batches(
        tile_results_df.repartition("query_id").sortWithinPartitions("query_id"),
        lambda batches: rows_to_columns(merge_top_k(batches)),
        f"query_id long, rank int, vec_id long, score {method.score_type}",
    )


def _build_blocks(
    vectors_df: DataFrame,
    num_blocks: int,
    dim: int,
    prepare: Callable[[np.ndarray], Block],
) -> DataFrame:
    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        embeddings = Ragged.from_lists(table["embedding"].combine_chunks())
        matrix = np.zeros((len(embeddings), dim), embeddings.values.dtype)
        matrix[embeddings.owners, concat_ranges(0, embeddings.lengths)] = (
            embeddings.values
        )
        buffer = io.BytesIO()
        np.savez(buffer, ids=table["vec_id"].to_numpy(), **prepare(matrix))
        return pa.table({"block": table["block"][:1], "content": [buffer.getvalue()]})

    ship_library(vectors_df.sparkSession)
    with_block_df = vectors_df.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_blocks}) AS block"
    )
    return with_block_df.groupBy("block").applyInArrow(
        serialize_block, "block long, content binary"
    )
