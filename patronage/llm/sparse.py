"""Binary matrices in compressed sparse row (CSR) format, and sparse matrix multiplication.

Products are computed row by row (Gustavson, "Two Fast Algorithms for Sparse Matrices", 1978): each
nonzero entry in a left row selects a right row, and the selected rows are summed.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from patronage.llm import ragged

# Number of terms summed per batch, which keeps the working set in cache and bounds memory use.
_TERMS_AT_ONCE = 1 << 16


class Incidence(NamedTuple):
    """A binary CSR matrix with ``width`` columns.

    Row ``i`` has ones in ``columns[bounds[i]:bounds[i + 1]]``.
    """

    bounds: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, lengths: np.ndarray) -> "Incidence":
        """Build a matrix whose rows cover consecutive column ranges of the given lengths."""
        bounds = ragged.lengths_to_bounds(lengths)
        return cls(bounds, np.arange(bounds[-1]), bounds[-1])

    @classmethod
    def of_labels(cls, labels: np.ndarray, width: int) -> "Incidence":
        """Build a one-hot matrix with one row per element of ``labels``."""
        return cls(np.arange(len(labels) + 1), labels, width)

    def column_sums(self) -> np.ndarray:
        """Return the number of ones in each column."""
        return np.bincount(self.columns, minlength=self.width)

    def transposed(self) -> "Incidence":
        """Return the transpose of the matrix."""
        rows = ragged.owners(np.diff(self.bounds))
        if not _is_sorted(self.columns):
            rows = rows[np.argsort(self.columns, kind="stable")]
        return Incidence(
            ragged.lengths_to_bounds(self.column_sums()), rows, len(self.bounds) - 1
        )


class CooMatrix(NamedTuple):
    """The nonzero entries of a matrix in coordinate (COO) format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sparse_matmul(left: Incidence, right: Incidence) -> Iterator[CooMatrix]:
    """Yield the product of ``left`` and ``right`` in batches of complete rows."""
    right_lengths = np.diff(right.bounds)[left.columns]
    term_offsets = ragged.lengths_to_bounds(right_lengths)[left.bounds]
    batch_offsets = np.arange(0, term_offsets[-1], _TERMS_AT_ONCE)
    batch_bounds = np.unique(
        np.append(np.searchsorted(term_offsets, batch_offsets), len(left.bounds) - 1)
    )
    column_bits = int(right.width).bit_length()
    for start, stop in pairwise(batch_bounds.tolist()):
        left_slice = slice(left.bounds[start], left.bounds[stop])
        right_indices = ragged.concat_ranges(
            right.bounds[left.columns[left_slice]], right_lengths[left_slice]
        )
        cell_keys = np.repeat(
            np.arange(start, stop) << column_bits,
            np.diff(term_offsets[start : stop + 1]),
        )
        cell_keys |= right.columns[right_indices]
        if not _is_sorted(cell_keys):
            cell_keys.sort()
        run_starts, sums = ragged.find_runs(cell_keys)
        cell_keys = cell_keys[run_starts]
        yield CooMatrix(
            cell_keys >> column_bits, cell_keys & (1 << column_bits) - 1, sums
        )


def _is_sorted(values: np.ndarray) -> bool:
    return (values[:-1] <= values[1:]).all()
