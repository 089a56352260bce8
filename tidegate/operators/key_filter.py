"""Prefilter rows by key using a Bloom filter, without shuffling the rows.

The filter has a bounded size and no false negatives. Its false positive rate grows with the number
of keys, so callers must still check the candidate rows for an exact match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql

# Maximum number of 64-bit words in the filter, one per row. This bounds the broadcast size.
_WORDS = 2**19


def key_hash(key: str) -> Sql:
    """Return the hash expression for a Bloom filter key."""
    return f"xxhash64({key})"


def build_key_filter(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter from the `key_hash` values in the `hash` column."""
    grouped = hashes.groupBy(*aliased_columns(_word=_word("hash")))
    return grouped.agg(*aliased_columns(_bits=f"bit_or({_bit_mask('hash')})"))


def split_by_filter(
    rows: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows on `key` into possible matches and definite misses in the Bloom filter `keys`."""
    word_index = _word(key_hash(key))
    mask = _bit_mask(key_hash(key))
    condition = F.expr(f"_word = {word_index} AND (_bits & {mask}) = {mask}")
    keys = F.broadcast(keys)
    return rows.join(keys, condition, "left_semi"), rows.join(
        keys, condition, "left_anti"
    )


def _word(hash_expr: Sql) -> Sql:
    return f"pmod({hash_expr}, {_WORDS})"


def _bit_mask(hash_expr: Sql) -> Sql:
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return f"({' | '.join(bits)})"
