"""Pack documents into training sequences in order, choosing splits by dynamic programming.

The documents form a single token stream. A split has no penalty at a document boundary, a penalty
at a sentence boundary, and a higher one inside a long sentence. The stream is range-partitioned by
id into lanes, which are packed in parallel, one batch at a time. Within a batch the splits minimise
padding plus penalties exactly; the end of a batch forces a split, which pads half a sequence on
average. Partitioning depends only on the data, so a rerun on any cluster gives the same sequences.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.sequences import with_running_total
from patronage.llm import documents as docs
from patronage.llm import ragged, tasks
from patronage.llm.vocabulary import Vocabulary

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens."""

    capacity: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    # Number of tokens between candidate split points within a sentence.
    mid_sentence_step: int = 32
    lane_documents: int = 4096
    # Lanes grow to stay within this count, which limits the size of the broadcast boundary list.
    max_lanes: int = 1 << 18
    # A batch ends with the document that brings it to this many tokens, which limits memory use.
    stretch_tokens: int = 1 << 23

    def __post_init__(self):
        if (
            min(
                self.capacity,
                self.mid_sentence_step,
                self.lane_documents,
                self.max_lanes,
            )
            < 1
        ):
            raise ValueError(
                "the capacity, the step and the limits of lanes must be positive"
            )


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total; null
    or empty text yields only ``end_id``. A piece holds ``length`` tokens beginning at ``start``,
    stored in ``ids`` as little-endian 32-bit integers, and is placed at ``offset`` in its sequence.
    Sorting by ``sequence_id`` (which has gaps) and ``offset`` gives the documents in id order, null
    ids first. Duplicate rows are all packed, and text length is not limited. Ties between
    equal-cost splits go to the latest one.
    """
    salt = F.xxhash64("text", F.spark_partition_id()).alias("lot")
    rows = docs.select_id_and_text(documents, docs.text_key(), salt)
    boundaries = documents.sparkSession.sparkContext.broadcast(
        _lane_boundaries(rows, packing)
    )
    encoded_df = tasks.map_chunks(
        rows,
        lambda chunk: _encode(chunk, vocabulary, boundaries.value),
        "lane long, doc_id long, text_key long, ids binary",
    )
    sorted_df = encoded_df.repartition("lane").sortWithinPartitions(
        "lane", "doc_id", "text_key"
    )
    pack_lane = partial(_pack_lane, vocabulary=vocabulary, packing=packing)
    return tasks.map_groups(sorted_df.drop("text_key"), pack_lane, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``input_ids`` padded to ``capacity``, with ``piece_starts`` for masking."""
    sorted_parts_expr = "array_sort(collect_list(struct(offset, ids)))"
    grouped_df = pieces.groupBy("sequence_id").agg(
        *aliased_columns(n_tokens="sum(length)", parts=sorted_parts_expr)
    )
    ids_expr = "aggregate(parts.ids, X'', (before, part) -> concat(before, part))"

    def pad_sequences(chunk: pa.RecordBatch) -> tasks.Columns:
        padded = np.full((chunk.num_rows, capacity), pad_id, np.int32)
        token_mask = np.arange(capacity) < chunk["n_tokens"].to_numpy()[:, None]
        padded[token_mask] = np.frombuffer(b"".join(chunk["ids"].to_pylist()), "<u4")
        return docs.chunk_to_columns(chunk) | {"input_ids": list(padded)}

    return tasks.map_chunks(
        grouped_df.select(
            "sequence_id",
            "n_tokens",
            *aliased_columns(piece_starts="parts.offset", ids=ids_expr),
        ),
        pad_sequences,
        "sequence_id long, n_tokens long, piece_starts array<long>, input_ids array<int>",
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the minimum-cost path from the first to the last ascending position, in linear time.

    A step spans at most ``capacity`` and costs its padding plus the penalty at its end. Its start
    contributes ``cost + position`` regardless of where it ends, so the best start in range is
    always at the front of a monotonic queue ordered by that sum.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - capacity:
            queue.popleft()
        adjusted_cost, _, predecessors[index] = queue[0]
        adjusted_cost += capacity + penalties[index]
        while queue and queue[-1][0] >= adjusted_cost:
            queue.pop()
        queue.append((adjusted_cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _lane_boundaries(rows: DataFrame, packing: PackingConfig) -> np.ndarray:
    """Return the last document id of each full lane. A heavily duplicated id may end several."""
    id_counts_df = rows.groupBy(
        *aliased_columns(doc_id=f"nvl(doc_id, {np.iinfo(np.int64).min}L)")
    ).count()
    cumulative_df = with_running_total(
        id_counts_df.withColumn("all", F.lit(0)), ["all"], ["doc_id"], "count"
    )
    lane_size = max(packing.lane_documents, rows.count() // packing.max_lanes + 1)
    n_boundaries_expr = (
        f"int(running_total DIV {lane_size} - (running_total - count) DIV {lane_size})"
    )
    boundaries = cumulative_df.selectExpr(
        f"explode(array_repeat(doc_id, {n_boundaries_expr}))"
    ).collect()
    return np.sort(np.array([boundary for (boundary,) in boundaries], np.int64))


def _encode(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, boundaries: np.ndarray
) -> tasks.Columns:
    """Tokenize each row and assign its lane. Ids that fill several lanes are salted across them."""
    ids, lengths = vocabulary.encoder().encode_texts(chunk["text"])
    first, last = (
        np.searchsorted(boundaries, docs.ids_of(chunk), side)
        for side in ("left", "right")
    )
    lanes = first + chunk["lot"].to_numpy() % np.maximum(last - first, 1)
    encoded = ragged.as_binary(ids, ragged.lengths_to_bounds(lengths))
    return docs.chunk_to_columns(chunk) | {"lane": lanes, "ids": encoded}


def _batch_rows(rows: Iterator[tuple], room: int) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-1]) + 64
        if batch_bytes >= room:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _pack_lane(
    lane: int, rows: Iterator[tuple], vocabulary: Vocabulary, packing: PackingConfig
) -> Iterator[tasks.Columns]:
    encoder = vocabulary.encoder()
    next_sequence_id = lane << 32
    for batch in _batch_rows(rows, packing.stretch_tokens * encoder.id_type.itemsize):
        doc_ids, encoded = zip(*batch, strict=True)
        token_ids = np.frombuffer(b"".join(encoded), encoder.id_type)
        text_ends = np.cumsum([len(ids) for ids in encoded]) // encoder.id_type.itemsize
        stream = np.insert(token_ids.astype("<u4"), text_ends, packing.end_id)
        is_sentence_end = np.insert(encoder.ends_sentence[token_ids], text_ends, False)
        doc_bounds = np.append(0, text_ends) + np.arange(len(batch) + 1)

        splits = np.array(
            find_optimal_splits(
                *_candidate_splits(doc_bounds, is_sentence_end, packing),
                packing.capacity,
            )
        )
        piece_bounds = np.union1d(splits, doc_bounds)
        doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
        sequence_indices = np.searchsorted(splits, piece_bounds[:-1], "right") - 1
        yield {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": piece_bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": next_sequence_id + sequence_indices,
            "offset": piece_bounds[:-1] - splits[sequence_indices],
            "ids": ragged.as_binary(stream, piece_bounds),
        }
        next_sequence_id += len(splits) - 1


def _candidate_splits(
    doc_bounds: np.ndarray, is_sentence_end: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    mid_sentence, sentence, document = 1, 2, 3
    split_types = np.zeros(len(is_sentence_end) + 1, np.int8)
    split_types[1:][is_sentence_end] = sentence
    split_types[doc_bounds] = document
    boundaries = np.flatnonzero(split_types)
    step = min(packing.mid_sentence_step, packing.capacity)
    n_mid_splits = (np.diff(boundaries) - 1) // step
    split_types[
        np.repeat(boundaries[:-1], n_mid_splits)
        + step * ragged.concat_ranges(1, n_mid_splits)
    ] = mid_sentence
    positions = np.flatnonzero(split_types)
    penalties = np.array([0, packing.mid_sentence_penalty, packing.sentence_penalty, 0])
    return positions.tolist(), penalties[split_types[positions]].tolist()
