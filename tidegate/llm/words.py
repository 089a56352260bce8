"""64-bit hashing of words and word shingles.

Text is split on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidegate.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    concat_ranges,
    sliding_byte_view,
)


@dataclass(frozen=True)
class Words:
    """Word hashes per text, with each word's `[begin, end)` byte range within its text."""

    hashes: Ragged
    begins: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split Arrow strings or binaries into words and hash them. Nulls produce no words."""
    text_bytes = Ragged.from_binary(texts)
    is_whitespace = (text_bytes.values == 0x20) | (
        text_bytes.values - 0x09 <= 0x0D - 0x09
    )
    is_boundary = np.zeros(len(is_whitespace) + 1, bool)
    is_boundary[text_bytes.offsets] = True
    starts = np.flatnonzero(
        ~is_whitespace & (is_boundary[:-1] | np.roll(is_whitespace, 1))
    )
    ends = (
        np.flatnonzero(~is_whitespace & (is_boundary[1:] | np.roll(is_whitespace, -1)))
        + 1
    )
    hashes = Ragged(
        _hash_spans(text_bytes.values.tobytes().lower(), starts, ends - starts),
        np.searchsorted(starts, text_bytes.offsets),
    )
    text_starts = np.repeat(text_bytes.starts, hashes.lengths)
    return Words(hashes, starts - text_starts, ends - text_starts)


def hash_shingles(words: Ragged, size: int) -> Ragged:
    """Hash each shingle of `size` words, in order. A shorter, non-empty text yields one shingle."""
    pad_offsets = np.arange(len(words)) * (size - 1)
    padded = np.zeros(len(words.values) + (len(words) + 1) * (size - 1), np.uint64)
    padded[concat_ranges(words.starts + pad_offsets, words.lengths)] = words.values
    num_windows = len(padded) - size + 1
    hashes = padded[:num_windows]
    for step in range(1, size):
        hashes = hashes * GOLDEN_GAMMA + padded[step : step + num_windows]
    counts = np.maximum(words.lengths - size + 1, np.minimum(words.lengths, 1))
    return Ragged.of_lengths(
        mix64(hashes[concat_ranges(words.starts + pad_offsets, counts)]), counts
    )


def distinct(sequences: Ragged) -> Ragged:
    """Each sequence's different values, ascending."""
    sorted_rows = Ragged(sequences.values.copy(), sequences.offsets)
    for row in range(len(sorted_rows)):
        sorted_rows[row].sort()
    is_first_occurrence = sorted_rows.values != np.roll(sorted_rows.values, 1)
    is_first_occurrence[sorted_rows.starts[sorted_rows.lengths > 0]] = True
    return sorted_rows.where(is_first_occurrence)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the hashes of each span's 8-byte chunks, each salted with its distance to the end."""
    uint64_view = sliding_byte_view(data, "<u8")

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += Ragged.of_lengths(tail_hashes, tail_counts).sums()
    return hashes
