"""Vectorise texts by feature hashing of byte n-grams."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegate.llm.ragged import Ragged, generate_hash_seeds, sliding_byte_view

_MAX_NGRAM_BYTES = 4
_PADDING = b" " * (_MAX_NGRAM_BYTES - 1)
_HASH_MULTIPLIERS = generate_hash_seeds(_MAX_NGRAM_BYTES + 1).astype(np.uint32)


def ngram_profiles(
    texts: pa.Array, sizes: Sequence[int], bits: int, translation: bytes | None = None
) -> np.ndarray:
    """Return `2 ** bits` features per text: the square root of each bucket's relative frequency.

    `sizes` are n-gram lengths of up to four bytes. `translation` is applied to the bytes first, and
    all-space n-grams are ignored. Each row has unit L2 norm, or is zero if the text is null or has
    no remaining n-grams.
    """
    # Padding marks the start and end of each text and stops n-grams from spanning two texts.
    filled = texts.cast(pa.binary()).fill_null(b"")
    padded = Ragged.from_binary(
        pc.binary_join_element_wise(_PADDING, filled, _PADDING, b"")
    )
    ngrams = sliding_byte_view(
        padded.values.tobytes().translate(translation) + _PADDING, "<u4"
    )
    ngrams = np.ascontiguousarray(ngrams[: len(padded.values)])
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << bits, padded.lengths
    )

    def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
        return ((values & (2 ** (8 * size) - 1)) * _HASH_MULTIPLIERS[size]) >> (
            32 - bits
        )

    counts = np.zeros((len(texts), 2**bits), np.float32)
    for size in sizes:
        histogram = np.bincount(
            row_offsets | hash_ngrams(ngrams, size), minlength=counts.size
        ).reshape(counts.shape)
        histogram[
            :, hash_ngrams(np.frombuffer(b" " * _MAX_NGRAM_BYTES, "<u4"), size)
        ] = 0
        counts += histogram
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)
