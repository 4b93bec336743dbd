"""Align the tokens that two tokenizers produce for the same text.

This is needed to distill a model into one with a different vocabulary, or to initialize new
embeddings from existing ones. Each tokenization is a sparse token-by-byte matrix, so the product
``A @ B.T`` has an entry for every overlapping token pair, equal to the number of bytes they share.
Token boundaries common to both tokenizers split the text into groups, and the same product over
token-by-group matrices pairs up all tokens in the same group.
"""

from collections.abc import Iterator
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronage.functions.columns import aliased_columns
from patronage.llm import documents as docs
from patronage.llm import ragged, sparse, tasks
from patronage.llm.corpus_counts import CorpusCounts
from patronage.llm.sparse import Incidence
from patronage.llm.token_bytes import byte_tokenizer, split_at_spaces
from patronage.llm.vocabulary import Vocabulary
from patronage.llm.words import mix64, encode_utf8

VocabularyPair = tuple[Vocabulary, Vocabulary]

_ID_COLUMNS = ("a_ids", "b_ids")
_CHUNK_BYTES = 2 << 20
_TOTAL_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "n_group_links",
)
_SUMMARY_SCHEMA = f"doc_id long, {', '.join(f'{name} long' for name in _TOTAL_COLUMNS)}, groups string"
_TOKENS_SCHEMA = "doc_id long, a_ids binary, b_ids binary"
_LINKS_SCHEMA = (
    "doc_id long, a_place long, b_place long, a_id int, b_id int, shared long"
)


class Alignment:
    """Token alignment of documents under tokenizers ``a`` and ``b``, encoded once at construction.

    Each tokenizer encodes the text with a leading space and no special tokens. A text has no tokens
    if it is null or empty, or if either tokenizer fails to round-trip its exact bytes. Duplicate
    rows count as separate documents, empty input produces empty results, and extra columns are
    ignored. Texts are aligned in full, regardless of length.
    """

    def __init__(self, documents: DataFrame, a: Vocabulary, b: Vocabulary):
        self._pair = a, b
        self._a_size, _ = (
            len(byte_tokenizer(vocabulary).lengths) for vocabulary in self._pair
        )
        self._chunk_bytes = min(
            _CHUNK_BYTES, tasks.get_chunk_bytes(documents.sparkSession)
        )
        text_df = docs.select_id_and_text(documents)
        encode = partial(_encode, pair=self._pair)
        self._tokens = tasks.checkpoint(
            tasks.map_chunks(text_df, encode, _TOKENS_SCHEMA, self._chunk_bytes)
        )

    def overlap_links(self) -> DataFrame:
        """Return one row per overlapping token pair, with the overlap in bytes as ``shared``.

        ``a_place`` and ``b_place`` are zero-based token positions within the document; ``a_id`` and
        ``b_id`` are token ids.
        """
        return self._links(_AlignmentBlock.overlaps)

    def group_links(self) -> DataFrame:
        """Return one row per token pair in the same group, with the schema of ``overlap_links``.

        ``shared`` is always 1. Most groups have only a few tokens, but a long one produces many
        links, so these are generated in batches.
        """
        return self._links(_AlignmentBlock.shared_groups)

    def pair_counts(self) -> DataFrame:
        """Count the ``documents`` in which each (``a_id``, ``b_id``) pair overlaps, if there are any.

        ``is_best`` flags the highest count for each ``a_id``, including ties.
        """
        is_best = aliased_columns(
            is_best="documents = max(documents) OVER (PARTITION BY a_id)"
        )
        return self._counts.select("*", *is_best)

    def summary(self, max_broadcast_pairs: int = 4_000_000) -> DataFrame:
        """Return ``doc_id``, ``groups`` and seven alignment totals for each document.

        ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``n_group_links`` count its tokens, groups
        and both link types. ``count_sum`` sums the ``pair_counts`` of its overlap links, and
        ``n_best`` counts the overlap links whose pair has ``is_best`` set. ``groups`` lists token
        ids in the format ``a1,a2|b1;a3|b2,b3``.

        The pair counts (16 bytes each) are broadcast if there are at most ``max_broadcast_pairs``.
        Otherwise each block of documents fetches only the counts it needs, with the same result.
        """
        tokens_df = self._tokens
        counts_df = self._counts
        make_block = partial(_AlignmentBlock, pair=self._pair)
        broadcast = tokens_df.sparkSession.sparkContext.broadcast
        max_counts = np.zeros(self._a_size, np.int64)
        max_counts_df = counts_df.groupBy("a_id").max("documents")
        np.put(max_counts, *max_counts_df.toArrow().columns)
        max_counts_bc = broadcast(max_counts)
        if counts_df.count() > max_broadcast_pairs:
            return CorpusCounts(tokens_df, make_block).map_blocks(
                lambda block, pair_counts: block.summary(
                    pair_counts, max_counts_bc.value
                ),
                _SUMMARY_SCHEMA,
            )

        a_ids, b_ids, doc_counts = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        keys = _hash_pairs(_pack_id_pairs(a_ids, b_ids))
        lookup_bc = broadcast((np.sort(keys), doc_counts[keys.argsort()]))

        def summarize_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
            block, (sorted_keys, pair_counts) = make_block(chunk), lookup_bc.value
            return block.summary(
                pair_counts[np.searchsorted(sorted_keys, block.keys)],
                max_counts_bc.value,
            )

        return tasks.map_chunks(
            tokens_df, summarize_chunk, _SUMMARY_SCHEMA, self._chunk_bytes
        )

    @cached_property
    def _counts(self) -> DataFrame:
        count_pairs = partial(_count_pairs, pair=self._pair)
        schema = "a_id int, b_id int, documents long"
        chunk_counts = tasks.map_chunks(
            self._tokens, count_pairs, schema, self._chunk_bytes
        )
        return tasks.checkpoint(
            chunk_counts.groupBy("a_id", "b_id").agg(
                *aliased_columns(documents="sum(documents)")
            )
        )

    def _links(self, product) -> DataFrame:
        list_links = partial(_list_links, pair=self._pair, product=product)
        return tasks.map_partitions(
            self._tokens, list_links, _LINKS_SCHEMA, self._chunk_bytes
        )


def _encode(chunk: pa.RecordBatch, pair: VocabularyPair) -> tasks.Columns:
    """Encode a chunk with both tokenizers and pack the token ids into binary columns."""
    tokenizers = list(map(byte_tokenizer, pair))
    words = split_at_spaces(
        encode_utf8(chunk["text"]), all(t.stays_within_words for t in tokenizers)
    )
    encoded = [tokenizer.encode(words) for tokenizer in tokenizers]
    is_lossless = tokenizers[0].spells(words, *encoded[0]) & tokenizers[1].spells(
        words, *encoded[1]
    )
    return {"doc_id": chunk["doc_id"]} | {
        name: ragged.as_binary(
            ids[is_lossless.repeat(counts)],
            ragged.lengths_to_bounds(counts * is_lossless),
        )
        for name, (ids, counts) in zip(_ID_COLUMNS, encoded, strict=True)
    }


def _count_pairs(chunk: pa.RecordBatch, pair: VocabularyPair) -> tasks.Columns:
    block = _AlignmentBlock(chunk, pair)
    packed_pairs = block.links.pairs
    return {
        "a_id": packed_pairs >> 32,
        "b_id": packed_pairs & 0xFFFFFFFF,
        "documents": block.counts,
    }


def _list_links(
    chunks: Iterator[pa.RecordBatch], pair: VocabularyPair, product
) -> Iterator[tasks.Columns]:
    for chunk in chunks:
        block = _AlignmentBlock(chunk, pair)
        for a_indices, b_indices, shared in product(block):
            doc_indices = np.searchsorted(block.a.bounds, a_indices, "right") - 1
            yield {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "a_place": a_indices - block.a.bounds[doc_indices],
                "b_place": b_indices - block.b.bounds[doc_indices],
                "a_id": block.a.ids[a_indices],
                "b_id": block.b.ids[b_indices],
                "shared": shared,
            }


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _hash_pairs(packed_pairs: np.ndarray) -> np.ndarray:
    """Hash packed id pairs to uniformly distributed, collision-free 64-bit keys."""
    return mix64(packed_pairs.view(np.uint64))


class _Side:
    """One tokenizer's token ids for a batch of texts. Text ``t`` starts at offset ``bounds[t]``."""

    def __init__(self, packed_ids: pa.Array, vocabulary: Vocabulary):
        tokenizer = byte_tokenizer(vocabulary)
        self.vocabulary_size = len(tokenizer.lengths)
        self.ids = np.frombuffer(b"".join(packed_ids.to_pylist()), tokenizer.id_type)
        self.bounds = (
            ragged.lengths_to_bounds(pc.binary_length(packed_ids).to_numpy())
            // self.ids.itemsize
        )
        self.by_byte = Incidence.of_spans(tokenizer.lengths[self.ids])

    def grouped_with(self, other: "_Side") -> Incidence:
        """Return the token-by-group incidence matrix, splitting at boundaries shared with ``other``."""
        is_boundary = np.zeros(self.by_byte.width + 1, bool)
        is_boundary[other.by_byte.bounds] = True
        labels = np.cumsum(is_boundary[self.by_byte.bounds]) - 1
        return Incidence.of_labels(labels[:-1], labels[-1])


class _LinkIndex(NamedTuple):
    """Distinct id pairs sorted by hash key, each link's pair index, and each text's link offsets."""

    pairs: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


class _AlignmentBlock:
    """Alignment matrices for concatenated texts. Texts share no bytes, so links never cross them."""

    def __init__(self, chunk: pa.RecordBatch, pair: VocabularyPair):
        self.doc_ids = chunk["doc_id"]
        self.a, self.b = map(_Side, chunk.select(_ID_COLUMNS).columns, pair)

    def overlaps(self) -> Iterator[sparse.CooMatrix]:
        """Return the ``a``-by-``b`` token matrix of shared byte counts, in batches."""
        return sparse.sparse_matmul(self.a.by_byte, self.b.by_byte.transposed())

    def shared_groups(self) -> Iterator[sparse.CooMatrix]:
        """Return the ``a``-by-``b`` token matrix with a 1 for tokens in the same group, in batches."""
        return sparse.sparse_matmul(
            self.a.grouped_with(self.b), self.b.grouped_with(self.a).transposed()
        )

    @cached_property
    def links(self) -> _LinkIndex:
        """The overlap links, indexed by token id pair."""
        packed_batches = [np.empty(0, np.int64)]
        bounds = np.zeros_like(self.a.bounds)
        for batch in self.overlaps():
            packed_batches.append(
                _pack_id_pairs(self.a.ids[batch.rows], self.b.ids[batch.columns])
            )
            bounds += np.searchsorted(batch.rows, self.a.bounds)
        encoded = pa.array(np.concatenate(packed_batches)).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        order = _hash_pairs(pairs).argsort()
        return _LinkIndex(pairs[order], order.argsort()[encoded.indices], bounds)

    @property
    def keys(self) -> np.ndarray:
        """The hash keys of the linked id pairs, in ascending order."""
        return _hash_pairs(self.links.pairs)

    @cached_property
    def counts(self) -> np.ndarray:
        """The document frequency of each id pair within this block."""
        doc_pair_keys = np.sort(
            ragged.owners(np.diff(self.links.bounds)) << 32 | self.links.numbers
        )
        return np.bincount(
            doc_pair_keys[ragged.find_runs(doc_pair_keys)[0]] & 0xFFFFFFFF
        )

    def summary(self, pair_counts: np.ndarray, max_counts: np.ndarray) -> tasks.Columns:
        """Build each text's summary row from the corpus pair counts and their maximum per ``a_id``."""
        a, b, (pairs, pair_indices, link_bounds) = self.a, self.b, self.links
        group_sizes = np.column_stack(
            [a.grouped_with(b).column_sums(), b.grouped_with(a).column_sums()]
        )
        group_bounds = np.searchsorted(
            ragged.lengths_to_bounds(group_sizes[:, 0]), a.bounds
        )
        return {
            "doc_id": self.doc_ids,
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(group_bounds),
            "n_links": np.diff(link_bounds),
            "n_best": ragged.segment_sums(
                (pair_counts == max_counts[pairs >> 32])[pair_indices], link_bounds
            ),
            "count_sum": ragged.segment_sums(pair_counts[pair_indices], link_bounds),
            "n_group_links": ragged.segment_sums(
                group_sizes[:, 0] * group_sizes[:, 1], group_bounds
            ),
            "groups": self._written(group_sizes.ravel()),
        }

    def _written(self, group_sizes: np.ndarray) -> pa.Array:
        """Serialize each text's groups, given their interleaved ``a`` and ``b`` token counts."""
        a, b = self.a, self.b
        from_a = np.tile([True, False], len(group_sizes) // 2).repeat(group_sizes)
        codes = np.empty(len(from_a), np.int32)
        codes[from_a], codes[~from_a] = a.ids, b.ids
        codes <<= 2
        last_indices = np.cumsum(group_sizes) - 1
        bounds = a.bounds + b.bounds
        codes[last_indices[::2]] |= 1
        codes[last_indices[1::2]] |= 2
        codes[bounds[bounds > 0] - 1] |= 3
        id_strings = _id_strings(max(a.vocabulary_size, b.vocabulary_size)).take(codes)
        offsets, data = map(
            np.frombuffer, id_strings.buffers()[1:], (np.int64, np.uint8)
        )
        return ragged.as_binary(data, offsets[bounds]).view(pa.large_string())


@cache
def _id_strings(count: int) -> pa.Array:
    """Build a lookup table of every id followed by each delimiter: token, side, group or none."""
    strings = (
        f"{token_id}{delimiter}"
        for token_id in range(count)
        for delimiter in (",", "|", ";", "")
    )
    return pa.array(strings, pa.large_string())
