"""Exact corpus-wide counts of 64-bit keys, joined back to the documents that contain the keys.

Documents are stored in compressed blocks. Each block sends its distinct keys and their local
counts to the buckets that own them, and each bucket replies with the totals. A key is therefore
shuffled once per block regardless of its frequency, and the full key table is never broadcast.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import scalar
from patronage.llm import ragged, tasks

_MERGE_THRESHOLD_KEYS = 1 << 21
_REPLIES_PER_BATCH = 1024


class KeyCounts(Protocol):
    """The distinct keys of one block in ascending order, with a count for each."""

    keys: np.ndarray
    counts: np.ndarray


class CorpusCounts:
    """Corpus-wide totals of the keys that ``count_keys`` extracts from each block of ``rows``."""

    def __init__(
        self, rows: DataFrame, count_keys: Callable[[pa.RecordBatch], KeyCounts]
    ):
        self._tally = count_keys
        blocks = tasks.map_chunks(rows, _serialize_chunk, "bytes long, content binary")
        self._blocks = tasks.checkpoint(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        buckets = tasks.bucket_count(
            rows.sparkSession, scalar(self._blocks, "nvl(sum(bytes), 0)")
        )
        requests = tasks.map_groups(
            self._blocks.select("block", "content"),
            lambda block, group: [
                _build_requests(
                    block, count_keys(_deserialize_chunk(*next(group))), buckets
                )
            ],
            "bucket long, block long, keys binary, counts binary",
        )
        # Each bucket reads its requests twice (aggregate, then reply), so only totals stay in memory.
        two_pass_requests = tasks.repartition_by_bucket(requests, buckets).select(
            "bucket",
            *aliased_columns(answering="explode(array(false, true))"),
            "block",
            "keys",
            "counts"
        )
        self._replies = tasks.checkpoint(
            tasks.map_groups(
                two_pass_requests.sortWithinPartitions("bucket", "answering"),
                _serve_requests,
                "block long, bucket long, content binary, counted long",
            )
        )

    def total(self) -> int:
        """Return the sum of all key counts."""
        return scalar(self._replies, "nvl(sum(counted), 0)")

    def map_blocks(
        self, func: Callable[[KeyCounts, np.ndarray], tasks.Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's key counts and the corpus-wide totals of those keys."""
        count_keys = self._tally

        def process_block(_: int, parts: Iterator[tuple]) -> Iterator[tasks.Columns]:
            key_counts = count_keys(_deserialize_chunk(*next(parts)))
            yield func(
                key_counts,
                np.concatenate([_decompress_ints(reply) for (reply,) in parts]),
            )

        blocks = self._blocks.select("block", *aliased_columns(bucket="-1L"), "content")
        parts = blocks.unionByName(self._replies.drop("counted")).repartition("block")
        sorted_parts = parts.sortWithinPartitions("block", "bucket").drop("bucket")
        return tasks.map_groups(sorted_parts, process_block, schema)


def _serialize_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
        writer.write_batch(chunk)
    return {"bytes": [chunk.nbytes], "content": [sink.getvalue().to_pybytes()]}


def _deserialize_chunk(content: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(content).read_next_batch()


def _compress_ints(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int64).tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.int64)


def _build_requests(block: int, key_counts: KeyCounts, buckets: int) -> tasks.Columns:
    """Range-partition a block's keys into buckets, so replies in bucket order align with its keys."""
    bucket = (key_counts.keys // ((1 << 64) // buckets + 1)).view(np.int64)
    parts = [
        slice(start, start + length) for start, length in zip(*ragged.find_runs(bucket))
    ]
    return {
        "bucket": [bucket[part.start] for part in parts],
        "block": [block] * len(parts),
        "keys": [key_counts.keys[part].tobytes() for part in parts],
        "counts": [_compress_ints(key_counts.counts[part]) for part in parts],
    }


def _serve_requests(bucket: int, requests: Iterator[tuple]) -> Iterator[tasks.Columns]:
    passes = groupby(requests, itemgetter(0))
    keys, totals = _aggregate_requests(next(passes)[1])
    indexed_requests = enumerate(next(passes)[1])
    for _, batch in groupby(
        indexed_requests, lambda request: request[0] // _REPLIES_PER_BATCH
    ):
        replies = {"block": [], "bucket": [], "content": [], "counted": []}
        for _, (_, block, requested_keys, counts) in batch:
            indices = np.searchsorted(keys, np.frombuffer(requested_keys, np.uint64))
            reply = (
                block,
                bucket,
                _compress_ints(totals[indices]),
                _decompress_ints(counts).sum(),
            )
            for column, value in zip(replies.values(), reply, strict=True):
                column.append(value)
        yield replies


def _aggregate_requests(requests: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of the requests in ascending order, and their total counts."""
    parts, num_buffered = [], 0
    for *_, keys, counts in requests:
        parts.append((np.frombuffer(keys, np.uint64), _decompress_ints(counts)))
        num_buffered += len(parts[-1][0])
        if num_buffered > _MERGE_THRESHOLD_KEYS:
            parts, num_buffered = [_merge_counts(parts)], 0
    return _merge_counts(parts)


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts, _ = ragged.find_runs(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)
