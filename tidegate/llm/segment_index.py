"""Pass-Join segment index (Li, Deng, Wang and Feng, VLDB 2011), built on SQL expressions and joins.

If a text is split into `max_edits + 1` segments, any text within `max_edits` edits contains at
least one of them unchanged, at a nearby offset. Each text is therefore indexed by its segments, and
probes the index with the few substrings that could be a segment of an equally long or slightly
shorter text.

Each index entry has a hash `key` and a `slot` identifying the substring it was computed from.
Entries with the same key form a bucket.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.llm.edit_distance import common_prefix_length
from tidegate.operators.joins import join_summary
from tidegate.sources.storage import Materializer


class _Probe(NamedTuple):
    """A substring of a text of `chars` code points that may be a segment of a text of `length`."""

    length: Sql
    segment: int
    begin: Sql
    size: Sql


class SegmentIndex:
    """Blocking index in which any two texts within `max_edits` edits share at least one bucket."""

    def __init__(self, max_edits: int) -> None:
        self.max_edits = max_edits
        num_segments = max_edits + 1
        # At least one matching segment has no more edits than segments on each side of it, and
        # the length difference on a side is a lower bound on that side's edit count.
        probe_specs = [
            (length_diff, segment, shift)
            for length_diff in range(num_segments)
            for segment in range(num_segments)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]
        segment_specs = [(0, segment, 0) for segment in range(num_segments)]
        self._probes = []
        for length_diff, segment, shift in dict.fromkeys(segment_specs + probe_specs):
            length = f"(chars - {length_diff})"
            begin, end = (
                f"int({length} * {i}L div {num_segments})"
                for i in (segment, segment + 1)
            )
            self._probes.append(
                _Probe(length, segment, f"{begin} + {shift}", f"{end} - {begin}")
            )

    def keys(self, text_col: str) -> Sql:
        """Return SQL for a text's keys, indexed by slot. Column `chars` must hold its length."""
        key_exprs = (
            f"xxhash64({length}, {segment}, substr({text_col}, {begin} + 1, {size}))"
            for length, segment, begin, size in self._probes
        )
        return f"array({', '.join(key_exprs)})"

    def is_segment(self, slot_col: str = "slot") -> Sql:
        """Return a SQL predicate that checks whether an entry is one of its text's own segments.

        At least one entry of a candidate pair must satisfy it.
        """
        return f"{slot_col} <= {self.max_edits}"

    def buckets(self, entries_df: DataFrame) -> DataFrame:
        """Return the entries that belong to a candidate pair, with their bucket's `size`."""
        bucket_sizes_df = (
            entries_df.groupBy("key")
            .agg(
                *aliased_columns(
                    size="count(*)", is_indexed=f"any({self.is_segment()})"
                )
            )
            .where("is_indexed AND size > 1")
        )
        return join_summary(entries_df, bucket_sizes_df.drop("is_indexed"), "key")

    def thin_out(
        self,
        entries_df: DataFrame,
        text_col: str,
        max_size: int,
        materialize: Materializer,
    ) -> DataFrame:
        """Split buckets with more than `max_size` entries without losing any matches.

        Texts generated from one template share its fixed segments and differ only in a short part,
        which skews bucket sizes. Each entry of an oversized bucket is stripped of the shared
        segment and the bucket's common prefix and suffix, none of which add to the edit distance,
        and is reindexed on the remainder. A long fixed middle section takes several iterations.

        A bucket is left unsplit if its remaining texts are too short, or if splitting would exceed
        its `slack`, which caps the pair count at twice the lowest seen so far.
        """
        columns, final_dfs = entries_df.columns, []
        entries_df = entries_df.selectExpr("*", f"{text_col} AS core", "2D AS slack")
        while not (oversized_df := entries_df.where(f"size > {max_size}")).isEmpty():
            split_df = materialize(
                self.buckets(self._entries_of_cores(oversized_df, columns))
            )
            slack = "least(2D, max(allowed_pairs) / sum(double(size)))"
            should_split = f"{slack} >= 1 AND min(length(core)) > {self.max_edits}"
            split_stats_df = split_df.groupBy("parent").agg(
                *aliased_columns(slack=slack, pays=should_split)
            )
            unsplit_keys_df = split_stats_df.where("NOT pays").selectExpr(
                "parent AS key"
            )
            final_dfs.append(entries_df.where(f"size <= {max_size}"))
            final_dfs.append(
                join_summary(oversized_df, unsplit_keys_df, "key", "left_semi")
            )
            entries_df = materialize(
                join_summary(split_df, split_stats_df.where("pays"), "parent")
            )
        return reduce(
            DataFrame.union, (df.select(columns) for df in [*final_dfs, entries_df])
        )

    def _entries_of_cores(
        self, oversized_df: DataFrame, columns: list[str]
    ) -> DataFrame:
        begins = ", ".join(probe.begin for probe in self._probes)
        ends = ", ".join(f"{probe.begin} + {probe.size}" for probe in self._probes)
        remainder = f"left(core, array({begins})[slot]) || substr(core, array({ends})[slot] + 1)"
        remainders_df = oversized_df.selectExpr(
            "*", "length(core) AS chars"
        ).selectExpr("*", f"{remainder} AS rest")
        # The common prefix of a group's lexicographic min and max is common to the whole group.
        min_max_exprs = {
            f"{name}_{agg_func}": f"{agg_func}({value})"
            for name, value in (("head", "rest"), ("tail", "reverse(rest)"))
            for agg_func in ("min", "max")
        }
        prefix_len, suffix_len = (
            common_prefix_length(f"{name}_min", f"{name}_max")
            for name in ("head", "tail")
        )
        affixes_df = (
            remainders_df.groupBy("key")
            .agg(*aliased_columns(shortest="min(length(rest))", **min_max_exprs))
            .selectExpr("*", f"least({prefix_len}, shortest) AS head")
            .selectExpr("key", "head", f"least({suffix_len}, shortest - head) AS tail")
        )
        passthrough_cols = [
            name for name in columns if name not in ("key", "slot", "size")
        ]
        parent_exprs = ("key AS parent", "slack * size * size AS allowed_pairs")
        core_expr = "substr(rest, head + 1, length(rest) - head - tail)"
        return (
            join_summary(remainders_df, affixes_df, "key")
            .selectExpr(*passthrough_cols, *parent_exprs, f"{core_expr} AS core")
            .selectExpr("*", "length(core) AS chars")
            .selectExpr(
                "* EXCEPT (chars)",
                f"posexplode({self.keys('core')}) AS (slot, own_key)",
            )
            .selectExpr("* EXCEPT (own_key)", "xxhash64(parent, own_key) AS key")
        )
