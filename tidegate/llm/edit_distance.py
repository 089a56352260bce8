"""Bounded edit distance for small thresholds, implemented as SQL expressions.

Uses Hyyro's banded variant of Myers' bit-parallel algorithm ("A bit-vector algorithm for
computing Levenshtein and Damerau edit distances", 2003). A bit vector encodes the deltas between
adjacent cells on the `2 * max_edits + 1` diagonals reachable within the threshold, and a few
bitwise operations advance it by one character.
"""

from tidegate.functions.sql_text import Sql, let

# The band plus a carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def within_edits(left: Sql, right: Sql, max_edits: int) -> Sql:
    """Build a predicate for a Levenshtein distance of at most `max_edits`, in code points."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
    # A common prefix or suffix costs no edits. Prepending a dot keeps both remainders non-empty.
    trimmed = _strip_prefix_and_reverse(
        _strip_prefix_and_reverse(f"named_struct('a', {left}, 'b', {right})")
    )
    char_arrays = "named_struct('a', split('.' || m.a, ''), 'b', split('.' || m.b, ''))"
    is_match = f"abs(size(t.a) - size(t.b)) <= {max_edits} AND {_banded_edit_distance('t.a', 't.b', max_edits)}"
    return let("t", let("m", trimmed, char_arrays), is_match)


def common_prefix_length(left: str, right: str) -> Sql:
    """Find the common prefix length of two columns, in code points, by binary search.

    For equal strings, the result may exceed their length.
    """
    probe_length = "known + shiftleft(1, bit)"
    return f"""aggregate(
        sequence(int(log2(length({left}) + 1)), 0), 0,
        (known, bit) -> if(
            substr({left}, 1, {probe_length}) = substr({right}, 1, {probe_length}), {probe_length}, known))"""


def bigram_parity(text: Sql) -> Sql:
    """Compute a 64-bit parity sketch of hashed bigrams. One edit flips at most four bits."""
    bigrams = f"regexp_extract_all({text}, '(?s)(?=(..)).', 1)"
    return f"aggregate({bigrams}, 0L, (bits, bigram) -> bits ^ shiftleft(1L, hash(bigram) & 63))"


def passes_parity_filter(left: Sql, right: Sql, max_edits: int) -> Sql:
    """Reject a pair only if its `bigram_parity` sketches rule out a match. Null sketches pass."""
    return f"coalesce(bit_count({left} ^ {right}) <= {4 * max_edits}, true)"


def _banded_edit_distance(row_chars: Sql, col_chars: Sql, max_edits: int) -> Sql:
    """Build the banded distance check. In column `j`, bit `i` maps to row `j + i - max_edits`."""
    band_width = 2 * max_edits + 1
    band_mask = f"{2**band_width - 1}L"
    padding_mask = f"{2**max_edits - 1}L"
    length_diff = f"(size({row_chars}) - size({col_chars}))"
    match_mask = " | ".join(
        f"if(get({row_chars}, j + {bit - max_edits}) = {col_chars}[j], {2**bit}L, 0L)"
        for bit in range(band_width)
    )
    # Cells with a zero diagonal delta (equal to their upper-left neighbour), bound to `free` below.
    diagonal_zero = let(
        "eq", match_mask, f"((((eq & s.up) + s.up) ^ s.up) | eq | s.down) & {band_mask}"
    )
    horizontal_positive = "(s.down | ~(free | s.up))"
    next_state = f"""named_struct(
        'up', ((free & s.up) | ~(shiftright(free, 1) | {horizontal_positive})) & {band_mask},
        'down', shiftright(free, 1) & {horizontal_positive},
        'edits', s.edits + 1 - getbit(free, {max_edits} + {length_diff}))"""
    # Track the distance along the final cell's diagonal, where it never decreases.
    return f"""aggregate(
        sequence(0, size({col_chars}) - 1),
        named_struct(
            'up', {band_mask} ^ {padding_mask}, 'down', {padding_mask}, 'edits', abs({length_diff})),
        (s, j) -> if(s.edits > {max_edits}, s, {let("free", diagonal_zero, next_state)}),
        s -> s.edits <= {max_edits})"""


def _strip_prefix_and_reverse(pair: Sql) -> Sql:
    """Strip the common prefix from the fields `a` and `b`, and reverse the remaining suffixes."""
    reversed_pair = "named_struct('a', reverse(substr(p.a, n + 1)), 'b', reverse(substr(p.b, n + 1)))"
    return let("p", pair, let("n", common_prefix_length("p.a", "p.b"), reversed_pair))
