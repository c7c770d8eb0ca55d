"""Ragged arrays stored as flat values and offsets, for vectorized batch processing in NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slices_by_budget(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices of lists with at most ``budget`` values. A longer list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of a non-null Arrow string or binary array."""
        _, offsets, data = strings.buffers()
        is_large = strings.type in (pa.large_string(), pa.large_binary())
        offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
        offsets = offsets[strings.offset : strings.offset + len(strings) + 1].astype(
            np.int64
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Create a ragged array from numeric Arrow lists, treating null lists as empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def of_one(cls, values: np.ndarray) -> "Ragged":
        """Create a ragged array containing a single list."""
        return cls(values, np.array([0, len(values)]))

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> "Ragged":
        """Create a ragged array with one list per matrix row."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def joined(cls, parts: list["Ragged"]) -> "Ragged":
        """Concatenate ragged arrays in order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the list at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at ``indices``, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list to the values for which ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def regroup(self, offsets: np.ndarray) -> "Ragged":
        """Merge the lists between each pair of consecutive ``offsets`` into one list."""
        return Ragged(self.values, self.offsets[offsets])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each list."""
        is_nonempty = self.sizes > 0
        nonempty_sums = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        totals = np.zeros(len(is_nonempty), nonempty_sums.dtype)
        totals[is_nonempty] = nonempty_sums
        return totals

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )
