"""A bidirectional LSTM that classifies the blocks of a page as main content or boilerplate.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). Each block is represented by the sum of its tag path embeddings, the mean of its hashed word
embeddings, and a few structural features.
"""

import zlib
from collections import deque
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from patronage.llm import ragged
from patronage.llm.page_blocks import Block
from patronage.llm.page_lessons import TrainingExample
from patronage.llm.words import Words

Weights = dict[str, np.ndarray]

_PATH_SLOTS, _PATH_WIDTH = 1 << 16, 12
_WORD_SLOTS, _WORD_WIDTH = 1 << 12, 4
_SHAPE_WIDTH, _HIDDEN = 10, 24
_INPUT_WIDTH = _PATH_WIDTH + _WORD_WIDTH + _SHAPE_WIDTH
_DIRECTIONS = ("forwards", "backwards")
_PAGES_PER_STEP, _LEARNING_RATE = 32, 0.02


class Pages:
    """Numeric block features for a batch of pages, concatenated in page order."""

    def __init__(self, pages: Sequence[list[Block]]):
        blocks = [block for page in pages for block in page]
        lengths = np.array([len(page) for page in pages], np.int64)
        self.layouts = {
            name: ragged.TimeMajorLayout(lengths, name == "backwards")
            for name in _DIRECTIONS
        }
        path_features = [_hash_path_features(block.tag, block.path) for block in blocks]
        self.path_slots = np.concatenate([np.empty(0, np.int64), *path_features])
        self.path_counts = np.fromiter(map(len, path_features), np.int64)
        words = Words.of(
            pa.array([block.text for block in blocks], pa.large_string()), lower=True
        )
        self.word_slots = (words.hashes % _WORD_SLOTS).view(np.int64)
        self.word_counts = words.counts

        page_ids = ragged.owners(lengths)
        word_counts = words.counts
        containers = np.array([block.container for block in blocks], np.int64)
        container_ids = np.unique(page_ids << 32 | containers, return_inverse=True)[1]
        page_words, container_words = (
            np.bincount(ids, word_counts)[ids] for ids in (page_ids, container_ids)
        )
        max_container_words = np.zeros(len(pages))
        np.maximum.at(max_container_words, page_ids, container_words)
        words_before = (
            words.bounds[:-1]
            - words.bounds[ragged.lengths_to_bounds(lengths)][page_ids]
        )
        self.shapes = np.column_stack(
            [
                np.log(word_counts) / 2 - 1,
                [2 * block.link_share for block in blocks],
                [block.text[-1] in ".!?" for block in blocks],
                2 * container_words / page_words - 1,
                2 * container_words / max_container_words[page_ids] - 1,
                [min(block.climb, 4) - 1 for block in blocks],
                np.diff(container_ids, prepend=-1) != 0,
                2 * words_before / page_words - 1,
                [
                    2 * is_outside
                    for page in pages
                    for is_outside in _flag_outside_title_container(page)
                ],
                np.ones(len(blocks)),
            ]
        )


def _flag_outside_title_container(page: list[Block]) -> list[bool]:
    """Flag blocks that are not in an ``article`` or ``main`` element when the title is in one."""
    title_ancestors = set().union(*(block.path for block in page if block.tag == "h1"))
    container_tag = "article" if "article" in title_ancestors else "main"
    return [
        container_tag in title_ancestors and container_tag not in block.path
        for block in page
    ]


@lru_cache(maxsize=4096)
def _hash_path_features(tag: str, path: frozenset[str]) -> np.ndarray:
    features = [f"<{tag}>", *sorted(path)]
    return np.array(
        [zlib.crc32(feature.encode()) % _PATH_SLOTS for feature in features]
    )


def initial_weights(rng: np.random.Generator) -> Weights:
    """Initialise the weights. Embeddings start at zero, so unseen features have no effect."""
    weights = {
        "paths": np.zeros((_PATH_SLOTS, _PATH_WIDTH)),
        "words": np.zeros((_WORD_SLOTS, _WORD_WIDTH)),
        "output": rng.normal(0, 0.2, 2 * _HIDDEN + _INPUT_WIDTH),
    }
    for direction in _DIRECTIONS:
        weights[direction] = rng.normal(0, 0.15, (_INPUT_WIDTH + _HIDDEN, 4 * _HIDDEN))
    return {name: values.astype(np.float32) for name, values in weights.items()}


def label(weights: Weights, pages: Sequence[list[Block]]) -> np.ndarray:
    """Predict whether each block is main content, as one flat boolean array over all pages."""
    noop_caches = [deque(maxlen=0) for _ in _DIRECTIONS]
    return _bilstm_forward(weights, Pages(pages), noop_caches) @ weights["output"] > 0


def train(examples: Sequence[TrainingExample], epochs: int, seed: int) -> Weights:
    """Minimise the cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(rng)
    order = rng.permutation(len(examples))
    batches = []
    for start in range(0, len(examples), _PAGES_PER_STEP):
        pages, labels = zip(
            *(examples[i] for i in order[start : start + _PAGES_PER_STEP])
        )
        batches.append((Pages(pages), np.concatenate(labels)))

    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    schedule = [
        batch_idx for _ in range(epochs) for batch_idx in rng.permutation(len(batches))
    ]
    for step, batch_idx in enumerate(schedule, 1):
        lr = _LEARNING_RATE * (1 - (step - 1) / len(schedule))
        lr *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name, (rows, grad) in loss_and_gradients(weights, *batches[batch_idx])[
            1
        ].items():
            first_moment, second_moment = moments[name]
            first_moment[rows] = 0.9 * first_moment[rows] + 0.1 * grad
            second_moment[rows] = 0.99 * second_moment[rows] + 0.01 * grad**2
            weights[name][rows] -= (
                lr * first_moment[rows] / (np.sqrt(second_moment[rows]) + 1e-4)
            )
    return weights


def loss_and_gradients(
    weights: Weights, pages: Pages, labels: np.ndarray
) -> tuple[float, dict]:
    """Return the mean cross-entropy and, per weight array, the rows used and their gradients."""
    caches = [deque() for _ in _DIRECTIONS]
    features = _bilstm_forward(weights, pages, caches)
    logits = features @ weights["output"]
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_features = np.outer(grad_logits, weights["output"])
    *grad_states, grad_inputs = np.hsplit(grad_features, [_HIDDEN, 2 * _HIDDEN])
    grads = {"output": (slice(None), grad_logits @ features)}
    for direction, grad_state, cache in zip(
        _DIRECTIONS, grad_states, caches, strict=True
    ):
        layout = pages.layouts[direction]
        grad, grad_lstm_inputs = _lstm_backward(
            weights[direction], grad_state[layout.order], layout.steps, cache
        )
        grads[direction] = slice(None), grad
        grad_inputs[layout.order] += grad_lstm_inputs

    grad_paths, grad_words, _ = np.hsplit(
        grad_inputs, [_PATH_WIDTH, _PATH_WIDTH + _WORD_WIDTH]
    )
    for name, slots, counts, grad in (
        ("paths", pages.path_slots, pages.path_counts, grad_paths),
        (
            "words",
            pages.word_slots,
            pages.word_counts,
            grad_words / pages.word_counts[:, None],
        ),
    ):
        rows = np.flatnonzero(np.bincount(slots))
        grad_sums = [
            np.bincount(slots, np.repeat(column, counts))[rows] for column in grad.T
        ]
        grads[name] = rows, np.column_stack(grad_sums)
    return np.logaddexp(0, np.where(labels, -logits, logits)).mean(), grads


def _bilstm_forward(weights: Weights, pages: Pages, caches: list[deque]) -> np.ndarray:
    """Return both LSTM hidden states concatenated with the input features, for each block.

    Each direction appends its activations to its own cache for the backward pass.
    """
    path_sums, word_sums = (
        np.add.reduceat(
            weights[name].take(slots, axis=0), ragged.lengths_to_bounds(counts)[:-1]
        )
        for name, slots, counts in (
            ("paths", pages.path_slots, pages.path_counts),
            ("words", pages.word_slots, pages.word_counts),
        )
    )
    inputs = np.hstack(
        [path_sums, word_sums / pages.word_counts[:, None], pages.shapes],
        dtype=path_sums.dtype,
    )
    states = np.empty((2, len(inputs), _HIDDEN), inputs.dtype)
    for direction, outputs, cache in zip(_DIRECTIONS, states, caches, strict=True):
        layout = pages.layouts[direction]
        outputs[layout.order] = _lstm_forward(
            weights[direction], inputs[layout.order], layout.steps, cache
        )
    return np.hstack([*states, inputs])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _lstm_forward(
    kernel: np.ndarray, inputs: np.ndarray, steps: list[slice], cache: deque
) -> np.ndarray:
    """Run the forward pass for one direction of the LSTM and return its hidden states."""
    states = np.empty((len(inputs), _HIDDEN), inputs.dtype)
    state = cell = np.zeros((steps[0].stop if steps else 0, _HIDDEN), inputs.dtype)
    for step in steps:
        batch_size = step.stop - step.start
        combined = np.concatenate([inputs[step], state[:batch_size]], axis=1)
        prev_cell = cell[:batch_size]
        preactivations = (
            (combined @ kernel).reshape(batch_size, 4, _HIDDEN).swapaxes(0, 1)
        )
        (input_gate, forget_gate, output_gate), candidate = _sigmoid(
            preactivations[:3]
        ), np.tanh(preactivations[3])
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        states[step] = state = output_gate * cell_tanh
        cache.append(
            (
                combined,
                prev_cell,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                cell_tanh,
            )
        )
    return states


def _lstm_backward(
    kernel: np.ndarray, grad_states: np.ndarray, steps: list[slice], cache: deque
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients for the kernel and the inputs."""
    grad_kernel = np.zeros_like(kernel)
    grad_inputs = np.empty((len(grad_states), _INPUT_WIDTH))
    grad_next_state = grad_next_cell = np.empty((0, _HIDDEN), kernel.dtype)
    for step, activations in zip(reversed(steps), reversed(cache), strict=True):
        (
            combined,
            prev_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            cell_tanh,
        ) = activations
        grad_state = grad_states[step]
        grad_state[: len(grad_next_state)] += grad_next_state
        grad_cell = grad_state * output_gate * (1 - cell_tanh**2)
        grad_cell[: len(grad_next_cell)] += grad_next_cell
        grad_gates = [
            grad_cell * candidate * input_gate * (1 - input_gate),
            grad_cell * prev_cell * forget_gate * (1 - forget_gate),
            grad_state * cell_tanh * output_gate * (1 - output_gate),
            grad_cell * input_gate * (1 - candidate**2),
        ]
        grad_preactivations = np.concatenate(grad_gates, axis=1)
        grad_kernel += combined.T @ grad_preactivations
        grad_combined = grad_preactivations @ kernel.T
        grad_inputs[step], grad_next_state = (
            grad_combined[:, :_INPUT_WIDTH],
            grad_combined[:, _INPUT_WIDTH:],
        )
        grad_next_cell = grad_cell * forget_gate
    return grad_kernel, grad_inputs
