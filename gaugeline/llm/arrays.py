"""NumPy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_MATRIX_COLUMNS = 4096


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread 64-bit values, one to one (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def minhash_multipliers(count: int) -> np.ndarray:
    """Odd multipliers, each of which reorders the 32-bit hashes for one MinHash value."""
    return splitmix64(np.arange(1, count + 1)).astype(np.uint32) | np.uint32(1)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and then where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from ``starts[i]``, for all i in a row."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one flat array; row i is ``values[offsets[i]:offsets[i+1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_counts(
        cls, values: np.ndarray, counts: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, counts_to_offsets(counts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> RaggedArray:
        return cls.from_counts(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> RaggedArray:
        """The bytes of each string or binary value; null gives none."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def stack(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls.from_counts(values, np.concatenate([part.counts for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Add up ``values``, which lie like this array's own, row by row."""
        totals = np.zeros(len(self), np.int64 if values.dtype == bool else values.dtype)
        filled = self.counts > 0
        totals[filled] = np.add.reduceat(
            values, self.offsets[:-1][filled], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> RaggedArray:
        counts = self.counts[rows]
        return RaggedArray.from_counts(
            self.values[ranges(self.offsets[rows], counts)], counts
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        return RaggedArray.from_counts(self.values[keep], self.sums(keep))

    def appended(self, value: int) -> RaggedArray:
        """The rows with ``value`` at the end of each."""
        return RaggedArray.from_counts(
            np.insert(self.values, self.offsets[1:], value), self.counts + 1
        )

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Each row's distinct values in ascending order, and how often each occurs in its row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        firsts = np.flatnonzero(is_first)
        return RaggedArray(
            values[firsts[:-1]], np.searchsorted(firsts, self.offsets)
        ), np.diff(firsts)

    def distinct(self) -> RaggedArray:
        return self.tally()[0]

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Each row's values as they lie in memory."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return RaggedArray.from_counts(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    ).to_binary()


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """How many values each set of ``left`` shares with each set of ``right``, as a matrix."""
    common = np.intersect1d(left.values, right.values)
    sizes = np.zeros((len(left), len(right)), np.int64)
    sides = [
        _sorted_by_value(side.where(np.isin(side.values, common)))
        for side in (left, right)
    ]
    for start in range(0, len(common), _MATRIX_COLUMNS):
        columns = common[start : start + _MATRIX_COLUMNS]
        incidence = [
            np.zeros((height, len(columns)), np.float32) for height in sizes.shape
        ]
        for matrix, (values, rows) in zip(incidence, sides):
            low = values.searchsorted(columns[0])
            high = values.searchsorted(columns[-1], "right")
            matrix[rows[low:high], columns.searchsorted(values[low:high])] = 1
        sizes += (incidence[0] @ incidence[1].T).astype(np.int64)
    return sizes


def _sorted_by_value(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(sets.values)
    return sets.values[order], sets.rows[order]


def pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays into one value, for a shuffle that rows would make far larger."""
    shape, planes = [len(arrays)], []
    for array in arrays:
        unsigned = array.astype("<u8")
        width = -(-int(unsigned.max(initial=0)).bit_length() // 8)
        shape += [len(array), width]
        planes.append(unsigned.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return np.array(shape, "<u4").tobytes() + pa.compress(
        b"".join(planes), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays given to :func:`pack`, as signed 64-bit integers."""
    count = int.from_bytes(packed[:4], "little")
    shapes = np.frombuffer(packed, "<u4", 2 * count, 4).reshape(-1, 2).astype(np.int64)
    offsets = counts_to_offsets(shapes.prod(axis=1))
    body = pa.decompress(
        memoryview(packed)[4 + 8 * count :], offsets[-1], "zstd", asbytes=True
    )
    arrays = []
    for (length, width), start in zip(shapes, offsets):
        digits = np.zeros((length, 8), np.uint8)
        for place in range(width):
            digits[:, place] = np.frombuffer(
                body, np.uint8, length, start + place * length
            )
        arrays.append(digits.view("<i8").ravel())
    return arrays
