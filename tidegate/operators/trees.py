"""Traversal of parent-child hierarchies of arbitrary depth using pointer jumping."""

from pyspark.sql import DataFrame

from tidegate.sources.storage import materialize

# Each pass multiplies the jump distance by this factor, so a depth of one million takes ten passes.
_JUMPS_PER_PASS = 4


class Forest:
    """A set of trees defined by one row per `node` with its `parent` (null for a root).

    The input must be acyclic. Each pass is materialized to truncate lineage, so losing an executor
    requires recomputing at most one pass.
    """

    def __init__(self, edges: DataFrame) -> None:
        initial_jumps = edges.selectExpr(
            "node",
            "coalesce(parent, node) AS target",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS at_root",
        )
        self._passes = [materialize(initial_jumps)]
        while not self._passes[-1].where("NOT at_root").isEmpty():
            self._passes.append(materialize(_compose_jumps(self._passes[-1])))

    def roots(self) -> DataFrame:
        """Return each `node` with its `root` and `depth`."""
        return self._passes[-1].selectExpr("node", "target AS root", "depth")

    def with_ancestors(self, nodes: DataFrame) -> DataFrame:
        """Return the given nodes and all their ancestors. Expects at most one node per tree.

        Passes are applied from longest jump to shortest, each adding the intermediate nodes.
        """
        for jumps in reversed(self._passes[1:]):
            nodes = nodes.join(jumps, "node").selectExpr(
                "explode(array_distinct(stops)) AS node"
            )
        parent_edges = nodes.join(self._passes[0], "node")
        return parent_edges.selectExpr(
            "explode(array(node, target)) AS node"
        ).distinct()


def _compose_jumps(jumps: DataFrame) -> DataFrame:
    """Compose consecutive jumps into one, recording each jump's source node in `stops`."""
    next_jumps = jumps.selectExpr(
        "node AS via", "struct(target, depth, at_root) AS onward"
    )
    composed_jumps = jumps.selectExpr(
        "node", "target", "depth", "at_root", "array(node) AS stops"
    )
    for _ in range(_JUMPS_PER_PASS - 1):
        # Nodes that have reached their root join on their own id to avoid skew on the root's key.
        composed_jumps = (
            composed_jumps.selectExpr("*", "if(at_root, node, target) AS via")
            .join(next_jumps, "via")
            .selectExpr(
                "node",
                "if(at_root, target, onward.target) AS target",
                "depth + if(at_root, 0, onward.depth) AS depth",
                "at_root OR onward.at_root AS at_root",
                "array_append(stops, target) AS stops",
            )
        )
    return composed_jumps
