"""Generalized suffix automaton over the word sequences of test items (Blumer et al., 1987).

It is built with dictionaries, then stored in flat arrays that use a tenth of the memory.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm import ragged
from patronage.llm.words import Words


class SuffixAutomaton:
    """Word-level suffix automaton. A *window* of item ``i`` is an n-gram of ``widths[i]`` words.

    A state represents the substrings that share the same end positions. The longest one has
    ``longest[state]`` words, and ``link[state]`` is the suffix link. ``move_bounds`` holds the
    offsets of each state's transitions, which are sorted by symbol. ``owner_bounds`` holds the
    offsets of the items that have a window in each state.
    """

    def __init__(self, items: Words, widths: np.ndarray):
        encoded = items.as_arrow().dictionary_encode()
        self.known_words = encoded.dictionary
        symbols = encoded.indices.to_pylist()
        sequences = [
            symbols[start:end] for start, end in pairwise(items.bounds.tolist())
        ]
        graph = _Graph(sequences)
        windows = [
            set(graph.window_states(*args)) for args in zip(sequences, widths.tolist())
        ]

        def flatten(groups) -> np.ndarray:
            return np.fromiter(chain.from_iterable(groups), np.int64)

        edge_counts = np.fromiter(map(len, graph.moves), np.int64)
        edge_symbols = flatten(graph.moves)
        edge_order = np.lexsort((edge_symbols, ragged.owners(edge_counts)))
        states = flatten(windows)
        owners = ragged.owners(np.fromiter(map(len, windows), np.int64))
        owner_counts = np.bincount(states, minlength=len(edge_counts))
        link = np.array(graph.link)
        link[0] = 0
        # Output links: each state's nearest suffix-link ancestor that has a window, or else the root.
        output_link = link.copy()
        while (
            unresolved := (output_link > 0) & (owner_counts[output_link] == 0)
        ).any():
            output_link[unresolved] = output_link[output_link[unresolved]]

        self.widths, self.link, self.longest = map(
            _downcast, (widths, link, graph.longest)
        )
        self.move_bounds = _downcast(ragged.lengths_to_bounds(edge_counts))
        self.symbols = _downcast(edge_symbols[edge_order])
        self.targets = _downcast(
            flatten(transitions.values() for transitions in graph.moves)[edge_order]
        )
        self.owned_link = _downcast(output_link)
        self.owner_bounds = _downcast(ragged.lengths_to_bounds(owner_counts))
        self.owners = _downcast(owners[np.argsort(states, kind="stable")])

    def matches(
        self, words: pa.Array, reset_mask: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Scan ``words`` and yield every matching window, resetting wherever ``reset_mask`` is set.

        Each result is (last word position, window width, longest match length there, item index).
        """
        link, longest, bounds, symbols, targets = map(
            memoryview,
            (self.link, self.longest, self.move_bounds, self.symbols, self.targets),
        )
        widths, owners, owner_bounds, output_link = map(
            memoryview, (self.widths, self.owners, self.owner_bounds, self.owned_link)
        )
        encoded = pc.index_in(words, self.known_words).fill_null(-1).to_pylist()
        state = match_length = 0
        for position, (symbol, reset) in enumerate(
            zip(encoded, reset_mask.tolist(), strict=True)
        ):
            if reset:
                state = match_length = 0
            while True:
                edge = bisect_left(
                    symbols, symbol, bounds[state], end := bounds[state + 1]
                )
                if edge < end and symbols[edge] == symbol:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = longest[state]
            output_state = state
            while output_state:
                for item in owners[
                    owner_bounds[output_state] : owner_bounds[output_state + 1]
                ]:
                    if widths[item] <= match_length:
                        yield position, widths[item], match_length, item
                output_state = output_link[output_state]


def _downcast(numbers) -> np.ndarray:
    numbers = np.asarray(numbers)
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


class _Graph:
    """Mutable form of the automaton, built incrementally one symbol at a time."""

    def __init__(self, sequences: list[list[int]]):
        self.moves = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def window_states(self, sequence: list[int], width: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``width`` symbols in a sequence."""
        state = 0
        for prefix_length, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if prefix_length >= width:
                yield state

    def _add_state(self, transitions: dict[int, int], link: int, longest: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.moves) - 1

    def _extend(self, last_state: int, symbol: int) -> int:
        """Append a symbol to the sequence ending in ``last_state`` and return the resulting state."""
        if symbol in self.moves[last_state]:
            return self._tight_successor(last_state, symbol)
        new_state = self._add_state({}, 0, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._tight_successor(state, symbol)
        return new_state

    def _tight_successor(self, state: int, symbol: int) -> int:
        """Return the transition's target state, cloning it if it also represents longer substrings."""
        target = self.moves[state][symbol]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone
