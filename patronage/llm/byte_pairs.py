"""Byte-level BPE tokenization, with merges applied by a fold over Spark higher-order functions.

The fold looks up pair ranks in a map literal. Spark evaluates it in interpreted mode, which is
slow, so it only runs on distinct words. Words seen by multiple tasks are encoded once and broadcast
as a size-limited lexicon. Each task splits a chunk of texts into runs of lexicon words and the
remaining words. Spark encodes the latter and concatenates the pieces, so texts are never shuffled
and each task needs only one Python worker. The token ids match those of ``tiktoken``.
"""

import base64
import heapq
import json
import zlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.llm import documents as docs
from patronage.llm import pretokens, ragged, tasks
from patronage.llm.vocabulary import Vocabulary, parse_tiktoken_ranks
from patronage.llm.words import Words

_CHUNK_BYTES = 1 << 20
# A task flushes its buffer of seen words once it reaches this size.
_REMEMBERED_BYTES = 24 << 20
# The fold packs each part of a word into one cell: the rank of merging it with the next part, times
# this constant, plus its start offset. The minimum cell is thus the leftmost lowest-ranked pair.
_PLACES = 1 << 32
_NO_RANK = (1 << 31) - 1
_RANKS_PER_BUCKET = 3
_CUT = "doc_ids array<long>, pieces array<array<int>>, known array<array<int>>, words array<binary>"


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    lexicon_bytes: int = 6 << 20,
    fold_bytes: int = 256,
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and token ``ids``, applying BPE to each word separately.

    Null or empty text yields no ids, and special tokens are treated as plain text. Ties in rank go
    to the leftmost pair. Duplicate rows are each encoded, texts are never truncated, empty input
    produces empty output, and other columns are not read.

    The two limits only affect performance. The lexicon holds the words seen by the most tasks, up
    to ``lexicon_bytes`` in total. The fold is quadratic in word length, so words longer than
    ``fold_bytes`` use a heap-based merge, which produces the same ids.
    """
    rows = docs.select_id_and_text(documents)
    chunk_bytes = min(_CHUNK_BYTES, tasks.get_chunk_bytes(rows.sparkSession))
    ids = bpe_encode_words(F.col("words"), vocabulary, fold_bytes)
    common_words_df = _most_common_words(rows, lexicon_bytes, fold_bytes, chunk_bytes)
    lexicon = _SharedLexicon(common_words_df.select("words", ids.alias("ids")))

    def assemble_documents(piece_ids: Column) -> Column:
        def assemble_document(doc_id: Column, pieces: Column) -> Column:
            token_ids = F.flatten(F.transform(pieces, lambda piece: piece_ids[piece]))
            return F.struct(*aliased_columns(doc_id=doc_id, ids=token_ids))

        return F.zip_with("doc_ids", "pieces", assemble_document)

    pretokenize = partial(
        _pretokenize_chunk,
        lexicon=lexicon,
        vocabulary=vocabulary,
        fold_bytes=fold_bytes,
    )
    chunks_df = tasks.map_chunks(rows, pretokenize, _CUT, chunk_bytes)
    return chunks_df.select(F.inline(_let(F.concat("known", ids), assemble_documents)))


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, which may contain incomplete characters.

    An unknown or null id becomes the replacement character, and a null array stays null.
    """
    tokens = {
        rank: base64.b64encode(token).decode()
        for token, rank in _ranks(vocabulary).items()
    }
    token_list = list(map(tokens.get, range(max(tokens) + 1)))
    # Cast to strings, which Spark does not validate, so the tokens can be joined in linear time.
    token_lookup = _large_literal(token_list, "array<binary>").cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda id_: F.get(token_lookup, id_)), "", "�"
    ).cast("binary")


def bpe_encode_words(words: Column, vocabulary: Vocabulary, fold_bytes: int) -> Column:
    """Encode an array of non-empty words to token ids; words over ``fold_bytes`` yield null.

    Spark map lookups are linear scans, so the ranks are hash-bucketed into many small maps.
    Keys and words are hex-encoded, two digits per byte.
    """
    ranks = _ranks(vocabulary)
    num_buckets = len(ranks) // _RANKS_PER_BUCKET
    buckets = [{} for _ in range(num_buckets)]
    for token, rank in ranks.items():
        key = token.hex().upper()
        buckets[zlib.crc32(key.encode()) % num_buckets][key] = rank

    def encode_words(rank_buckets: Column) -> Column:
        def lookup_rank(hex_token: Column) -> Column:
            return _let(
                hex_token,
                lambda key: rank_buckets[(F.crc32(key) % num_buckets).cast("int")][key],
            )

        def encode_word(word: Column) -> Column:
            word_rank = lookup_rank(word)
            return F.when(
                word_rank.isNull(), _bpe_encode_word(word, lookup_rank)
            ).otherwise(F.array(word_rank))

        return F.transform(
            words,
            lambda word: F.when(
                F.octet_length(word) <= fold_bytes, _let(F.hex(word), encode_word)
            ),
        )

    return _let(_large_literal(buckets, "array<map<string, int>>"), encode_words)


def _bpe_encode_word(word: Column, lookup_rank: Callable[[Column], Column]) -> Column:
    """Encode a word to token ids. Each step applies one merge and ranks only the two new pairs."""
    end = F.octet_length(word)

    def lookup_span_rank(start: Column, stop: Column) -> Column:
        return lookup_rank(F.substring(word, start + 1, stop - start))

    def pack_cell(start: Column, stop: Column) -> Column:
        return (
            F.coalesce(lookup_span_rank(start, stop), F.lit(_NO_RANK)) * _PLACES + start
        )

    def get_offset(cell: Column) -> Column:
        return cell.bitwiseAND(_PLACES - 1).cast("int")

    def merge_at(cells: Column, right_index: Column) -> Column:
        def update_rank(cell: Column, index: Column) -> Column:
            updated = pack_cell(get_offset(cell), get_offset(F.get(cells, index + 3)))
            return F.when(
                (index < right_index) & (index + 2 >= right_index), updated
            ).otherwise(cell)

        return F.transform(F.array_remove(cells, cells[right_index]), update_rank)

    def merge_best_pair(cells: Column, _: Column) -> Column:
        best = F.array_min(cells)
        merged = _let(
            F.array_position(cells, best).cast("int"), partial(merge_at, cells)
        )
        return F.when(best < _NO_RANK * _PLACES, merged).otherwise(cells)

    def to_token_ids(cells: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(cells) - 1)
        return F.transform(
            indices,
            lambda i: lookup_span_rank(get_offset(cells[i - 1]), get_offset(cells[i])),
        )

    # One cell per byte, plus an end sentinel.
    starts = F.sequence(F.lit(0), end, F.lit(2))
    initial_cells = F.transform(
        starts, lambda start: pack_cell(start, F.when(start + 4 <= end, start + 4))
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), F.shiftright(end, 1) - 2),
        initial_cells,
        merge_best_pair,
        to_token_ids,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large constant that Spark folds into one literal, with no expression per entry."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


@cache
def _ranks(vocabulary: Vocabulary) -> dict[bytes, int]:
    ranks = (
        parse_tiktoken_ranks(vocabulary.content)
        if vocabulary.kind == ".tiktoken"
        else {}
    )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{vocabulary.name} is no rank file with a token for every byte"
        )
    return ranks


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each word's index into them, and the word count per text."""
    words = pretokens.split(texts)
    offsets = np.append(words.starts, words.origins[-1])
    encoded = ragged.as_binary(
        np.frombuffer(words.data, np.uint8), offsets
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.counts


def _most_common_words(
    rows: DataFrame, room: int, max_word_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Return arrays of the ``words`` seen by the most tasks (at least 2), up to ``room`` bytes."""

    def emit_distinct_words(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for batch in _batch_by_bytes(
            (_distinct_words(c["text"])[0] for c in chunks), _REMEMBERED_BYTES
        ):
            yield {"word": pa.concat_arrays(batch).unique()}

    candidates_df = tasks.checkpoint(
        tasks.map_partitions(
            rows.select("text"), emit_distinct_words, "word binary", chunk_bytes
        )
        .groupBy("word")
        .agg(*aliased_columns(spread="int(64 * log2(count(*)))"))
        .filter(f"spread > 0 AND length(word) <= {max_word_bytes}")
    )
    sizes = sorted(
        candidates_df.groupBy("spread").agg(F.sum(F.length("word"))).collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(size for _, size in sizes)
    cutoff = next(
        (spread for (spread, _), total in zip(sizes, cumulative_sizes) if total > room),
        0,
    )
    selected_df = candidates_df.filter(f"spread > {cutoff}").select("word")
    repartitioned_df = selected_df.repartition(
        2 * rows.sparkSession.sparkContext.defaultParallelism
    )
    return tasks.map_chunks(
        repartitioned_df,
        lambda chunk: {"words": [chunk["word"].to_pylist()]},
        "words array<binary>",
    )


def _batch_by_bytes(
    arrays: Iterator[pa.Array], batch_bytes: int
) -> Iterator[list[pa.Array]]:
    batch = []
    for array in arrays:
        batch.append(array)
        if sum(buffered.nbytes for buffered in batch) >= batch_bytes:
            yield batch
            batch = []
    if batch:
        yield batch


class _SharedLexicon:
    """A broadcast lookup table of pre-encoded words, built from arrays of ``words`` and ``ids``."""

    def __init__(self, encoded_df: DataFrame):
        words, ids = (
            column.combine_chunks().flatten() for column in encoded_df.toArrow().columns
        )
        hashes = _hashes_of(words)
        broadcast = encoded_df.sparkSession.sparkContext.broadcast
        order = np.argsort(hashes)
        ids, self.size = ids.take(order), len(words)
        self._words = broadcast((hashes[order], words.take(order)))
        self._ids = broadcast(
            (ids.flatten().to_numpy(), ragged.lengths_to_bounds(ids.value_lengths()))
        )

    def numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index, or -1. Searches by hash, then compares the bytes."""
        if not self.size:
            return np.full(len(words), -1)
        hashes, lexicon_words = self._words.value
        indices = np.searchsorted(hashes, _hashes_of(words)).clip(max=self.size - 1)
        return np.where(pc.equal(lexicon_words.take(indices), words), indices, -1)

    def ids_of(self, indices: np.ndarray, run_starts: np.ndarray) -> pa.Array:
        """Return the token ids for each run of lexicon ``indices``, split at ``run_starts``."""
        ids, bounds = self._ids.value
        starts = bounds[indices]
        sizes = bounds[indices + 1] - starts
        offsets = ragged.lengths_to_bounds(sizes)[np.append(run_starts, len(indices))]
        return pa.ListArray.from_arrays(
            offsets, ids[ragged.concat_ranges(starts, sizes)]
        )


def _hashes_of(words: pa.Array) -> np.ndarray:
    offsets = ragged.lengths_to_bounds(pc.binary_length(words).to_numpy())
    data = bytes(words.buffers()[2] or b"") + b" " * 8
    return Words(
        data, offsets[:-1], offsets[1:], np.arange(len(offsets)), offsets
    ).hashes


def _pretokenize_chunk(
    chunk: pa.RecordBatch,
    lexicon: _SharedLexicon,
    vocabulary: Vocabulary,
    fold_bytes: int,
) -> tasks.Columns:
    """Return one row with each text's ``pieces``, as indices into ``known`` followed by ``words``.

    ``known`` holds the token ids for each run of lexicon words and for each word longer than
    ``fold_bytes``. ``words`` holds the remaining distinct words, to be encoded by the fold.
    """
    distinct, word_indices, counts = _distinct_words(chunk["text"])
    lexicon_indices = lexicon.numbers_of(distinct)
    text_offsets = ragged.lengths_to_bounds(counts)
    in_lexicon = lexicon_indices[word_indices] >= 0
    is_boundary = np.append(~in_lexicon, True) | np.append(True, ~in_lexicon)
    is_boundary[text_offsets] = True
    piece_starts = np.flatnonzero(is_boundary[:-1])
    runs = lexicon.ids_of(
        lexicon_indices[word_indices[in_lexicon]],
        np.flatnonzero(is_boundary[:-1][in_lexicon]),
    )

    is_long = pc.binary_length(distinct).to_numpy() > fold_bytes
    long_indices = np.flatnonzero(is_long)
    rare_indices = np.flatnonzero((lexicon_indices < 0) & ~is_long)
    long_word_ids = [
        merge_by_heap(word.as_py(), _ranks(vocabulary))
        for word in distinct.take(long_indices)
    ]
    word_to_piece = np.zeros(len(distinct), np.int32)
    word_to_piece[np.append(long_indices, rare_indices)] = len(runs) + np.arange(
        len(long_indices) + len(rare_indices)
    )
    pieces = word_to_piece[word_indices[piece_starts]]
    pieces[in_lexicon[piece_starts]] = np.arange(len(runs))
    columns = {
        "doc_ids": chunk["doc_id"],
        "pieces": pa.ListArray.from_arrays(
            np.searchsorted(piece_starts, text_offsets), pieces
        ),
        "known": pa.concat_arrays([runs, pa.array(long_word_ids, runs.type)]),
        "words": distinct.take(rare_indices),
    }
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }


def merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one word to token ids in near-linear time, using a min-heap of candidate merges."""
    if word in ranks:
        return [ranks[word]]
    # A doubly linked list of parts, indexed by start offset: each part's end offset (0 once merged
    # into the previous part) and the start offset of the previous part.
    ends = [*range(1, len(word) + 1), 0]
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and (stop := ends[ends[start]]) and word[start:stop] in ranks:
            heapq.heappush(heap, (ranks[word[start:stop]], start, stop))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        if (right_start := ends[start]) and ends[right_start] == stop:
            ends[start], ends[right_start], prev_starts[stop] = stop, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]
