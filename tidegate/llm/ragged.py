"""Ragged arrays: variable-length sequences in one flat array, for vectorised NumPy operations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into consecutive sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(
        cls, array: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> "Ragged":
        """View an Arrow string or binary array as `dtype` values. Nulls become empty sequences."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array. Null lists become empty sequences."""
        lengths = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls.of_lengths(
            pc.list_flatten(array).to_numpy(zero_copy_only=False), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each sequence."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select sequences by index, in the given order."""
        lengths = self.lengths[rows]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of sequences."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def substitute(self, table: "Ragged") -> "Ragged":
        """Replace each value with the sequence at that index in `table`."""
        parts = table.take(self.values)
        return Ragged(parts.values, parts.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence."""
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.offsets]
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        offsets_buffer = pa.py_buffer(
            self.offsets.astype(np.int64) * self.values.itemsize
        )
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    positions = np.repeat(starts - (ends - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX[0]
    values = (values ^ (values >> 27)) * _SPLITMIX[1]
    return values ^ (values >> 31)


def generate_hash_seeds(count: int) -> np.ndarray:
    """Generate deterministic odd 64-bit seeds, one per function in a hash family."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def sliding_byte_view(content: bytes, dtype: str) -> np.ndarray:
    """Return the `dtype` value starting at each byte offset, zero-padding past the end."""
    padded = content + bytes(np.dtype(dtype).itemsize)
    return np.ndarray(len(content), dtype, padded, strides=(1,))
