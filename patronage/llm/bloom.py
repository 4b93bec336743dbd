"""A bounded-memory Bloom filter for 64-bit hashes, with false positives but no false negatives."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import tasks

_KEYS_PER_CELL = 3
_MIN_CELLS = 1 << 12


class BloomFilter:
    """A Bloom filter built by applying ``hash_fn`` to each chunk of ``rows``, one hash per row.

    Each hash sets four bits in one 64-bit cell, so a lookup takes a single memory read. The filter
    is broadcast and capped at ``max_bytes``; once capped, the false positive rate grows with the
    number of rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        hash_fn: Callable[[pa.RecordBatch], np.ndarray],
        max_bytes: int,
    ):
        self.members = rows.count()
        num_cells = min(
            max(self.members // _KEYS_PER_CELL, _MIN_CELLS), max(max_bytes // 8, 1)
        )

        def compute_masks(chunk: pa.RecordBatch) -> tasks.Columns:
            return dict(
                zip(
                    ("cell", "bits"),
                    _cell_indices_and_masks(hash_fn(chunk), num_cells),
                    strict=True,
                )
            )

        cells = np.zeros(num_cells, np.int64)
        if self.members:
            masks_df = tasks.map_chunks(rows, compute_masks, "cell int, bits long")
            np.put(
                cells, *masks_df.groupBy("cell").agg(F.bit_or("bits")).toArrow().columns
            )
        self._cells = rows.sparkSession.sparkContext.broadcast(cells)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the filter."""
        cells = self._cells.value
        indices, masks = _cell_indices_and_masks(hashes, len(cells))
        return cells[indices] & masks == masks


def _cell_indices_and_masks(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 24, 6):
        masks |= 1 << (hashes >> shift & 63)
    return ((hashes >> 32) * num_cells >> 32).view(np.int64), masks.view(np.int64)
