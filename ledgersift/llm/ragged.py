"""Ragged arrays: variable-length rows in a flat NumPy array, used by tasks for batches of texts, words or ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True, eq=False)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets run from 0 to the number of values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """View the bytes of a string or binary column as values of ``dtype``. Nulls become empty rows."""
        column = _combine_chunks(pc.fill_null(column.cast(pa.large_binary()), b""))
        if len(column) == 0:
            return cls.of_lengths(np.empty(0, dtype), [])
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """View a numeric list column as a ragged array. Null lists become empty rows."""
        column = _combine_chunks(column)
        return cls.of_lengths(
            column.flatten().to_numpy(),
            pc.fill_null(column.value_lengths(), 0).to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary column, which Spark transfers without processing individual values."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Return the rows as an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the values replaced one for one."""
        return RaggedArray(values, self.offsets)

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce ``values``, which must align with this array's values, within each row. Empty rows yield 0."""
        totals = np.zeros(len(self), np.result_type(values.dtype, np.int64))
        non_empty_rows = np.flatnonzero(self.lengths)
        totals[non_empty_rows] = ufunc.reduceat(
            values, self.offsets[non_empty_rows], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each row to the values where ``mask`` is true, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(
            self.values.take(indices), np.searchsorted(indices, self.offsets)
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        return RaggedArray.from_binary(
            self.to_binary().take(indices), self.values.dtype
        )

    def between(self, start: int, stop: int) -> RaggedArray:
        """Slice rows from ``start`` to ``stop`` (exclusive), without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate rows from ``group_offsets[i]`` to ``group_offsets[i + 1]`` (exclusive) into row ``i``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def chunks(self, max_values: int) -> Iterator[RaggedArray]:
        """Yield chunks of consecutive rows with at most ``max_values`` values. A longer row gets its own chunk."""
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1,
            )
            yield self.between(start, stop)
            start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return a ragged array whose row ``i`` holds ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
    rows = RaggedArray.of_lengths(np.arange(lengths.sum()), lengths)
    return rows.with_values(
        rows.values + np.repeat(starts - rows.offsets[:-1], lengths)
    )


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary index of each value, and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
