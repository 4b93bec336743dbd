"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in which all keys are constant."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with the raw bytes of each sequence."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def find_hashes(
    hashes: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``hashes`` and in the small, sorted array ``targets``."""
    prefix_filter = np.zeros(1 << 20, bool)
    prefix_filter[targets >> 44] = True
    candidates = np.flatnonzero(prefix_filter[(hashes >> 44).view(np.int64)])
    target_indices = np.searchsorted(targets, hashes[candidates]).clip(
        max=len(targets) - 1
    )
    is_match = targets[target_indices] == hashes[candidates]
    return candidates[is_match], target_indices[is_match]


class TimeMajorLayout:
    """Time-major ordering of sequences, so that a recurrence can be vectorised across them.

    ``values[order]`` holds the first element of every sequence, then the second, and so on, and
    ``steps`` holds the slice for each time step. Longer sequences come first within a step, so the
    sequences in each step are a prefix of those in the previous one.
    """

    def __init__(self, lengths: np.ndarray, backwards: bool = False):
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        time_steps = concat_ranges(0, lengths)
        if backwards:
            time_steps = np.repeat(lengths - 1, lengths) - time_steps
        bounds = lengths_to_bounds(np.bincount(time_steps))
        self.order = np.empty(len(time_steps), np.int64)
        self.order[bounds[time_steps] + np.repeat(ranks, lengths)] = np.arange(
            len(time_steps)
        )
        self.steps = [slice(*pair) for pair in pairwise(bounds.tolist())]
