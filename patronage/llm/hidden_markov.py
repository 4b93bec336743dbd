"""The scaled forward-backward algorithm for hidden Markov models, vectorised across sequences.

The notation follows Rabiner, "A Tutorial on Hidden Markov Models" (1989).
"""

from dataclasses import dataclass

import numpy as np

from patronage.llm import ragged

# Pseudocounts that keep every probability above zero: one prior per start or transition, and one
# per state that smooths its emissions towards the corpus-wide symbol frequencies.
_MOVE_PRIOR = 0.5
_EMISSION_PRIOR = 200.0
# Minimum batch size for an efficient vectorised step, and the segment length in symbols used to
# split long sequences when there are too few to fill a batch.
_ABREAST, _SEGMENT = 16, 1024


@dataclass(frozen=True)
class Tables:
    """HMM tables: starts by state, transitions by (state, next state), emissions by (symbol, state).

    The entries are either counts or probabilities.
    """

    starts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_vector(cls, vector: np.ndarray, states: int) -> "Tables":
        """Rebuild the tables from the output of ``as_vector``."""
        rows = vector.reshape(-1, states)
        return cls(rows[0], rows[1 : 1 + states], rows[1 + states :])

    def as_vector(self) -> np.ndarray:
        """Flatten the tables into one vector, so that counts can be summed across tasks."""
        return np.vstack([self.starts, self.transitions, self.emissions]).ravel()

    def normalised(self, symbol_frequencies: np.ndarray) -> "Tables":
        """Convert counts to smoothed probabilities (the M-step)."""
        starts = self.starts + _MOVE_PRIOR
        transitions = self.transitions + _MOVE_PRIOR
        emissions = self.emissions + _EMISSION_PRIOR * symbol_frequencies[:, None]
        return Tables(
            starts / starts.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )


def log_likelihoods(
    model: Tables, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalised over all state paths."""
    segments = _SegmentedSequences(model, symbols, lengths)
    order = segments.layout.order
    _, scales = _forward(model, symbols[order], segments, keep=False)
    return np.bincount(ragged.owners(lengths)[order], np.log10(scales), len(lengths))


def expected_counts(model: Tables, symbols: np.ndarray, lengths: np.ndarray) -> Tables:
    """Compute the expected start, transition and emission counts (the E-step)."""
    segments = _SegmentedSequences(model, symbols, lengths)
    model = Tables.from_vector(model.as_vector().astype(np.float32), len(model.starts))
    steps = segments.layout.steps
    symbols = symbols[segments.layout.order].astype(np.intp)
    posterior, scales = _forward(model, symbols, segments, keep=True)

    pair_weights = posterior[segments.ends].T @ segments.onward
    transitions_t = model.transitions.T.copy()
    beta = np.where(
        segments.is_last[:, None], 1, segments.onward @ transitions_t
    ).astype(np.float32)
    weighted_beta = np.empty((0, len(model.starts)), np.float32)
    for step in reversed(steps):
        alpha = posterior[step]
        pair_weights += alpha[: len(weighted_beta)].T @ weighted_beta
        np.matmul(weighted_beta, transitions_t, out=beta[: len(weighted_beta)])
        alpha *= beta[: len(alpha)]
        weighted_beta = model.emissions.take(symbols[step], axis=0)
        weighted_beta /= scales[step, None]
        weighted_beta *= beta[: len(alpha)]

    emissions = np.zeros(model.emissions.shape[::-1])
    # Accumulate in slices so that the transposed rows fit in the CPU cache.
    for start in range(0, len(symbols), 1 << 15):
        part = slice(start, start + (1 << 15))
        for counts, weights in zip(emissions, posterior[part].T, strict=True):
            counts += np.bincount(symbols[part], weights, len(counts))
    starts = posterior[steps[0]][segments.is_first].sum(axis=0, dtype=np.float64)
    return Tables(starts, pair_weights * model.transitions, emissions.T)


class _SegmentedSequences:
    """A batch of sequences, with unusually long ones split into segments that run in parallel.

    The result is exact. A segment's transfer matrix propagates the state probabilities across it in
    one step, which gives each segment its initial state distribution (``predicted``) and the scaled
    backward probability of everything after its end (``onward``). Arrays are in ``layout`` order.
    """

    def __init__(self, model: Tables, symbols: np.ndarray, lengths: np.ndarray):
        typical_length = np.sort(lengths)[-_ABREAST] if len(lengths) >= _ABREAST else 0
        num_segments = np.where(
            lengths > 2 * max(typical_length, _SEGMENT), -(-lengths // _SEGMENT), 1
        )
        sequence_ids = ragged.owners(num_segments)
        bounds = ragged.lengths_to_bounds(num_segments)
        segment_indices = np.arange(len(sequence_ids)) - bounds[sequence_ids]
        is_last = segment_indices == num_segments[sequence_ids] - 1
        is_split = num_segments[sequence_ids] > 1
        sizes = np.where(
            is_last, lengths[sequence_ids] - segment_indices * _SEGMENT, _SEGMENT
        )

        predicted = np.tile(model.starts, (len(sizes), 1))
        backward = np.ones_like(predicted)
        split_points = np.flatnonzero(~is_last)
        if len(split_points):
            products = _transfer_matrices(
                model, symbols[is_split.repeat(sizes)], sizes[is_split]
            )
            transfer_by_segment = dict(
                zip(np.flatnonzero(is_split), products, strict=True)
            )
            for i in split_points:
                forward_probs = predicted[i] @ transfer_by_segment[i]
                predicted[i + 1] = forward_probs / forward_probs.sum()
            for i in split_points[::-1]:
                backward_probs = transfer_by_segment[i + 1] @ backward[i + 1]
                backward[i] = backward_probs / (predicted[i + 1] @ backward_probs)
        backward[is_last] = 0

        self.layout = ragged.TimeMajorLayout(sizes)
        steps = self.layout.steps
        segment_starts = ragged.lengths_to_bounds(sizes)
        segment_order = np.searchsorted(segment_starts, self.layout.order[steps[0]])
        self.predicted = predicted[segment_order]
        self.onward = backward[segment_order]
        self.is_first = segment_indices[segment_order] == 0
        self.is_last = is_last[segment_order]
        self.ends = [
            steps[size - 1].start + rank
            for rank, size in enumerate(sizes[segment_order])
        ]


def _transfer_matrices(
    model: Tables, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return P(symbols, next state | first state) for each sequence, up to a scale factor."""
    layout = ragged.TimeMajorLayout(lengths)
    states = len(model.starts)
    symbols = symbols[layout.order]
    products = np.tile(np.eye(states), (len(lengths), 1, 1))
    for step in layout.steps:
        active = products[: step.stop - step.start]
        scaled = model.emissions.take(symbols[step], axis=0) / active[:, 0].sum(
            1, keepdims=True
        )
        np.matmul(active * scaled[:, None], model.transitions, out=active)
    return products[np.argsort(layout.order[layout.steps[0]])]


def _forward(
    model: Tables, symbols: np.ndarray, segments: _SegmentedSequences, keep: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(state | symbols so far), empty unless ``keep``, and P(symbol | earlier symbols)."""
    ones = np.ones_like(model.starts)
    alphas = np.empty((len(symbols) if keep else 0, len(ones)), ones.dtype)
    scales = np.empty(len(symbols), ones.dtype)
    predicted = segments.predicted
    for step in segments.layout.steps:
        alpha = model.emissions.take(symbols[step], axis=0)
        alpha *= predicted[: len(alpha)]
        scales[step] = scale = alpha @ ones
        alpha = np.divide(alpha, scale[:, None], out=alphas[step] if keep else alpha)
        predicted = alpha @ model.transitions
    return alphas, scales
