"""Vectorized word splitting and hashing for batches of texts, based on byte offset arrays."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from patronage.llm import ragged

# Lookup tables flagging the byte values that belong to words. Bytes from 128 up are non-ASCII.
NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Words longer than this are rare, so they are hashed individually.
_SHORT_BYTES = 32
# Hash in batches so that temporary arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every full sliding window of ``width`` consecutive values."""
    ngram_hashes = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for start in range(0, len(ngram_hashes), _HASH_BATCH_SIZE):
        batch = ngram_hashes[start : start + _HASH_BATCH_SIZE]
        for offset in range(start + 1, start + width):
            batch *= _STEP
            batch += hashes[offset : offset + len(batch)]
        batch[:] = mix64(batch)
    return ngram_hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` contains the words from ``bounds[t]`` up to ``bounds[t + 1]``, and its first byte is
    ``data[origins[t]]``. A window (word n-gram) is identified by the index of its first word.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE_TABLE, lower: bool = False
    ) -> "Words":
        """Split texts at every byte not flagged in ``alphabet``. ``lower`` lowercases ASCII only."""
        encoded = encode_utf8(texts)
        # Pad the buffer so that any word can be read eight bytes at a time.
        data = b" ".join([b"", *encoded, b" " * 8])
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_offsets = (
            ragged.lengths_to_bounds(np.fromiter(map(len, encoded), np.int64) + 1) + 1
        )
        bounds = np.searchsorted(starts, text_offsets)
        return cls(data.lower() if lower else data, starts, ends, bounds, text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        hashes = np.empty(len(self), np.uint64)
        for start in range(0, len(self), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            hashes[batch] = self._hashes_of(batch)
        return hashes

    def _hashes_of(self, batch: slice) -> np.ndarray:
        starts = self.starts[batch]
        lengths = self.ends[batch] - self.starts[batch]
        hashes = mix64(
            self._eight_bytes(starts, lengths) ^ lengths.view(np.uint64) * _STEP
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_BYTES, 8):
            block = self._eight_bytes(
                starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[lengths[pending] > offset + 8]
        long_words = self.spell(batch.start + pending)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes

    def first_bytes(self, count: int) -> np.ndarray:
        """Return up to ``count`` (at most 8) leading bytes of each word, packed into a uint64."""
        return self._eight_bytes(
            self.starts, np.minimum(self.ends - self.starts, count)
        )

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of the words longer than ``prefix_length`` bytes.

        ``prefix_length`` must be at most 16.
        """
        indices = np.flatnonzero(self.ends - self.starts > prefix_length)
        hashes = mix64(self._eight_bytes(self.starts[indices], prefix_length))
        if prefix_length > 8:
            hashes = mix64(
                hashes ^ self._eight_bytes(self.starts[indices] + 8, prefix_length - 8)
            )
        return indices, hashes

    def last_byte(self) -> np.ndarray:
        """Return the last byte of each word."""
        return np.frombuffer(self.data, np.uint8)[self.ends - 1]

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def spell(self, indices: np.ndarray, counts: np.ndarray | int = 1) -> list[bytes]:
        """Return the bytes of ``counts`` words starting at each index, with separators in between."""
        starts = self.starts[indices].tolist()
        ends = self.ends[indices + counts - 1].tolist()
        data = self.data
        return [data[start:end] for start, end in zip(starts, ends, strict=True)]

    def as_arrow(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words (all by default) as an Arrow binary array."""
        starts = self.starts[selection]
        offsets = np.full(2 * len(starts) + 1, len(self.data))
        offsets[:-1:2], offsets[1::2] = starts, self.ends[selection]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(starts), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(starts), 2))

    def single_spaced(self) -> "Words":
        """Return a copy with separators normalised to a single space after each word."""
        deltas = np.zeros(len(self.data) + 1, np.int8)
        deltas[self.starts] = 1
        deltas[self.ends + 1] -= 1
        data = np.frombuffer(self.data, np.uint8)[
            np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
        ]
        offsets = ragged.lengths_to_bounds(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        padded = data.tobytes() + b" " * 8
        return Words(
            padded, offsets[:-1], offsets[1:] - 1, self.bounds, offsets[self.bounds]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ragged.concat_ranges(self.bounds[:-1], counts), ragged.owners(counts)

    def equal_windows(
        self, windows: np.ndarray, width: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of candidate duplicates in ``windows``, and labels only equal ones share.

        Sorting by hash rules out windows with a unique hash. Each candidate is then compared word
        by word with a representative of its hash bucket, so collisions cost time but do not affect
        correctness.
        """
        index_bits = len(windows).bit_length()
        indices = np.arange(len(windows), dtype=np.uint64)
        sorted_keys = np.sort(hashes >> index_bits << index_bits | indices)
        _, bucket_sizes = ragged.find_runs(sorted_keys >> index_bits)
        colliding = sorted_keys[np.repeat(bucket_sizes > 1, bucket_sizes)] % (
            1 << index_bits
        )
        buckets = np.full(len(windows), -1)
        buckets[colliding] = ragged.owners(bucket_sizes[bucket_sizes > 1])
        candidates = np.flatnonzero(buckets >= 0)
        starts = windows[candidates]
        buckets = buckets[candidates]

        word_mask = ragged.span_mask(starts, starts + width, len(self))
        codes = np.empty(len(self), "i4")
        codes[word_mask] = self.as_arrow(word_mask).dictionary_encode().indices
        (labels, representatives), pending = np.empty(
            (2, len(starts)), np.int64
        ), np.arange(len(starts))
        while len(pending):
            representatives[buckets[pending]] = pending
            labels[pending] = representatives[buckets[pending]]
            pending_starts = starts[pending]
            representative_starts = starts[labels[pending]]
            is_mismatch = np.zeros(len(pending), bool)
            for offset in range(width):
                is_mismatch |= (
                    codes[offset:][pending_starts]
                    != codes[offset:][representative_starts]
                )
            pending = pending[is_mismatch]
        return candidates, labels

    def stretches(self, mask: np.ndarray) -> list[list[tuple[int, int]]]:
        """Return each text's maximal runs of words set in ``mask``, as half-open word index spans."""
        word_indices = np.flatnonzero(mask)
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        run_starts, lengths = ragged.find_runs(
            text_indices, word_indices - np.arange(len(word_indices))
        )
        starts = word_indices[run_starts] - self.bounds[text_indices[run_starts]]
        spans = [[] for _ in self.counts]
        for i, start, end in np.column_stack(
            [text_indices[run_starts], starts, starts + lengths]
        ).tolist():
            spans[i].append((start, end))
        return spans

    def cut(self, texts: pa.Array, spans: list[list[tuple[int, int]]]) -> pa.Array:
        """Remove the given word spans from each text, along with the separator after each span."""
        results = texts.cast(pa.large_binary()).to_pylist()
        for i, text_spans in enumerate(spans):
            if text_spans:
                text = results[i]
                starts = (
                    self.starts[self.bounds[i] : self.bounds[i + 1]] - self.origins[i]
                )
                offsets = [
                    0,
                    *np.append(starts, len(text))[np.ravel(text_spans)].tolist(),
                    len(text),
                ]
                retained_ranges = zip(offsets[::2], offsets[1::2], strict=True)
                results[i] = b"".join(
                    text[start:end] for start, end in retained_ranges
                ).strip()
        return pa.array(results, pa.binary()).view(pa.string())


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
