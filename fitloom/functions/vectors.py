"""Executor-side batches of dense or sparse vectors, which share an interface and are never converted to each other.

Vectors are serialized to bytes between tasks because Spark sorts and shuffles binary columns much faster than arrays.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fitloom.functions.arrays import concat_ranges, to_matrix

# Returns the columns at the given indices of a matrix that may be too wide to fit in memory.
ColumnGetter = Callable[[np.ndarray], np.ndarray]
_ENTRY_DTYPE = np.dtype([("index", np.int32), ("value", np.float64)])


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector from ascending indices. ``from_json`` is the only built-in that can create one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(field.alias(name) for name, field in fields.items()))
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a matrix of 64-bit values to a byte string."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), buffers
    ).cast(pa.binary())


@dataclass(frozen=True)
class DenseRows:
    """A batch of dense vectors stored as the rows of a matrix."""

    values: np.ndarray

    @classmethod
    def checked(cls, list_array: pa.Array, width: int) -> tuple[Self, np.ndarray]:
        """Return a batch and its invalid-row mask. Lists that are not ``width`` finite numbers are zeroed."""
        has_valid_length = list_array.value_lengths().fill_null(-1).to_numpy() == width
        matrix = np.zeros((len(list_array), width))
        matrix[has_valid_length] = to_matrix(list_array.filter(has_valid_length), width)
        invalid = ~(has_valid_length & np.isfinite(matrix).all(axis=1))
        matrix[invalid] = 0
        return cls(matrix), invalid

    @classmethod
    def unpack(cls, packed: list[bytes]) -> Self:
        return cls(np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1))

    @classmethod
    def stacked(cls, batches: list[Self]) -> Self:
        return cls(np.concatenate([batch.values for batch in batches]))

    def pack(self) -> pa.BinaryArray:
        return pack_rows(self.values + 0.0)

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, row_indices: np.ndarray) -> Self:
        return DenseRows(self.values[row_indices])

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return row_values[:, None]

    def per_row(self, ufunc: np.ufunc, entry_values: np.ndarray) -> np.ndarray:
        return ufunc.reduce(entry_values, axis=1)

    def project(self, get_columns: ColumnGetter) -> np.ndarray:
        """Return dot products with a matrix's rows. Unlike with matmul, rounding does not depend on the batch."""
        return np.einsum(
            "ij,kj->ik",
            self.values,
            np.ascontiguousarray(get_columns(np.arange(self.values.shape[1]))),
        )

    def products(self, other: Self) -> np.ndarray:
        return self.values @ other.values.T


@dataclass(frozen=True)
class SparseRows:
    """A batch of sparse vectors in CSR format. The non-zero entries of row i are at ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def checked(cls, vectors: pa.StructArray, width: int) -> tuple[Self, np.ndarray]:
        """Return a batch and its invalid-row mask from unwrapped dense or sparse ML vectors.

        Vectors with the wrong size or non-finite values are invalid and are zeroed.
        """
        _, sizes, index_lists, values = vectors.flatten()
        lengths = values.value_lengths().fill_null(0).to_numpy()
        is_dense = index_lists.is_null().to_numpy(False)
        row_ids = np.repeat(np.arange(len(vectors)), lengths)
        indices = concat_ranges(np.zeros_like(lengths), lengths)
        indices[~is_dense[row_ids]], values = (
            index_lists.flatten().to_numpy(),
            values.flatten().to_numpy(False),
        )
        invalid = np.where(is_dense, lengths, sizes.fill_null(0).to_numpy()) != width
        invalid[row_ids[~np.isfinite(values)]] = True
        mask = ~invalid[row_ids] & (values != 0)
        return (
            cls(
                np.searchsorted(row_ids[mask], np.arange(len(vectors) + 1)),
                indices[mask],
                values[mask],
            ),
            invalid,
        )

    @classmethod
    def unpack(cls, packed: list[bytes]) -> Self:
        entries = np.frombuffer(b"".join(packed), _ENTRY_DTYPE)
        return cls(
            np.cumsum([0, *map(len, packed)]) // _ENTRY_DTYPE.itemsize,
            entries["index"],
            entries["value"],
        )

    @classmethod
    def stacked(cls, batches: list[Self]) -> Self:
        lengths, indices, values = map(
            np.concatenate,
            zip(*((np.diff(b.starts), b.indices, b.values) for b in batches)),
        )
        return cls(np.r_[0, lengths.cumsum()], indices, values)

    def pack(self) -> pa.BinaryArray:
        entries = np.rec.fromarrays([self.indices, self.values], _ENTRY_DTYPE).tobytes()
        offsets = (self.starts * _ENTRY_DTYPE.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __getitem__(self, row_indices: np.ndarray) -> Self:
        lengths = self.starts[row_indices + 1] - self.starts[row_indices]
        entry_indices = concat_ranges(self.starts[row_indices], lengths)
        return SparseRows(
            np.r_[0, lengths.cumsum()],
            self.indices[entry_indices],
            self.values[entry_indices],
        )

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    @cached_property
    def by_index(self) -> np.ndarray:
        return np.argsort(self.indices, kind="stable")

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return row_values[self.owners]

    def per_row(self, ufunc: np.ufunc, entry_values: np.ndarray) -> np.ndarray:
        ufunc.at(result := np.zeros(len(self)), self.owners, entry_values)
        return result

    def project(self, get_columns: ColumnGetter) -> np.ndarray:
        """Return dot products with a matrix's rows, fetching only the columns that this batch uses."""
        col_indices, inverse = np.unique(self.indices, return_inverse=True)
        return np.stack(
            [
                self.per_row(np.add, self.values * row[inverse])
                for row in get_columns(col_indices)
            ],
            axis=1,
        )

    def products(self, other: Self) -> np.ndarray:
        """Return pairwise dot products with the rows of ``other``, multiplying only entries with matching indices."""
        start, stop = (
            np.searchsorted(other.indices, self.indices, side, other.by_index)
            for side in ("left", "right")
        )
        left = np.repeat(np.arange(len(start)), stop - start)
        right = other.by_index[concat_ranges(start, stop - start)]
        result = np.zeros((len(self), len(other)))
        np.add.at(
            result,
            (self.owners[left], other.owners[right]),
            self.values[left] * other.values[right],
        )
        return result

    def leading_indices(self, threshold: float) -> pa.ListArray:
        """Return each unit row's prefix: the indices that start a suffix with squared norm of at least ``threshold``."""
        cumsum_sq = np.r_[0, np.cumsum(self.values**2)]
        in_prefix = (
            cumsum_sq[self.starts[1:]][self.owners] - cumsum_sq[:-1] >= threshold
        )
        return pa.ListArray.from_arrays(
            np.r_[0, in_prefix.cumsum()][self.starts].astype(np.int32),
            self.indices[in_prefix],
        )


Rows = DenseRows | SparseRows


def rescale_rows(rows: Rows) -> Rows:
    """Scale each row by a power of two so that its largest magnitude is near 1.

    The scaling is exact and keeps squared values within floating-point range.
    """
    exponents = np.frexp(rows.per_row(np.maximum, np.abs(rows.values)))[1]
    return replace(rows, values=np.ldexp(rows.values, -rows.per_entry(exponents)))


def safe_row_norms(rows: Rows) -> np.ndarray:
    """Return the L2 norms of already rescaled rows, using 1 for zero rows."""
    norms = np.sqrt(rows.per_row(np.add, rows.values**2))
    return np.where(norms > 0, norms, 1.0)


def normalize_rows(rows: Rows) -> Rows:
    """L2-normalize already rescaled rows. Zero rows stay zero, so their cosine distance to any vector is 1."""
    return replace(rows, values=rows.values / rows.per_entry(safe_row_norms(rows)))
