"""SuperMinHash signatures (Ertl, "SuperMinHash: a new minwise hashing algorithm", 2017).

Each element generates a random permutation of the signature's slots. Its candidate value for the
slot at rank `j` is `j` plus a random fraction, and each slot keeps the minimum candidate. As with
MinHash, two sets match in a slot with probability equal to their Jaccard similarity, but the slots
are negatively correlated, which lowers the variance. Values at later ranks are always larger, so a
signature is complete once every slot is filled. This takes about `n + m log m` steps for `n`
elements and `m` slots, rather than `n * m`.
"""

from math import comb

import numpy as np

from tidegate.llm.ragged import Ragged, mix64, generate_hash_seeds

NUM_SLOTS = 256

_FRACTION_BITS = 40
_PICK_BITS = 64 - _FRACTION_BITS
_UNSET = np.iinfo(np.uint64).max
_RANK_SEEDS = generate_hash_seeds(NUM_SLOTS)


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Return a signature row of `NUM_SLOTS` values for each set of 64-bit hashes."""
    signatures = np.full((len(sets), NUM_SLOTS), _UNSET)
    elements, set_indices = sets.values, sets.owners
    is_incomplete = sets.lengths > 0

    def generate_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's Fisher-Yates swap index and candidate value for this rank."""
        random_bits = mix64(elements + _RANK_SEEDS[rank])
        swap_offsets = (
            (random_bits & (2**_PICK_BITS - 1)) * (NUM_SLOTS - rank)
        ) >> _PICK_BITS
        return rank + swap_offsets.view(np.int64), (random_bits >> _PICK_BITS) | (
            rank << _FRACTION_BITS
        )

    def update_slots(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Update the slot minimums and return a mask of elements whose set still has an empty slot."""
        np.minimum.at(signatures.reshape(-1), set_indices * NUM_SLOTS + slots, values)
        is_incomplete[is_incomplete] = signatures[is_incomplete].max(axis=1) == _UNSET
        return is_incomplete[set_indices]

    swap_indices, values = generate_candidates(0)
    is_active = update_slots(swap_indices, values)
    # Large sets are already complete, so only elements of small sets need a permutation in memory.
    elements, set_indices = elements[is_active], set_indices[is_active]
    permutations = np.tile(np.arange(NUM_SLOTS, dtype=np.uint8), len(elements))
    offsets = np.arange(len(elements)) * NUM_SLOTS
    permutations[offsets + swap_indices[is_active]] = 0
    rank = 0
    while len(elements):
        rank += 1
        swap_indices, values = generate_candidates(rank)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        is_active = update_slots(slots, values)
        elements, set_indices, offsets = (
            elements[is_active],
            set_indices[is_active],
            offsets[is_active],
        )
    return signatures


def max_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate within `miss_rate`.

    A false negative is a pair of sets with the given `similarity` that shares no band.
    """
    valid_widths = (
        width
        for width in range(1, NUM_SLOTS + 1)
        if (1 - similarity**width) ** (NUM_SLOTS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def min_matching_slots(similarity: float, miss_rate: float) -> int:
    """Return the minimum number of matching slots to require of a candidate pair.

    Sets with the given `similarity` fall below this threshold with probability at most `miss_rate`.
    """
    probabilities = [
        comb(NUM_SLOTS, matches)
        * similarity**matches
        * (1 - similarity) ** (NUM_SLOTS - matches)
        for matches in range(NUM_SLOTS + 1)
    ]
    return int(np.searchsorted(np.cumsum(probabilities), miss_rate, "right"))
