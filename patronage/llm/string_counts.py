"""Exact counting of byte strings with a long-tailed distribution, such as corpus n-grams.

Spark's built-in aggregation would shuffle nearly one row per occurrence. Instead, each chunk
serializes its strings into one compressed payload per bucket. A string is shuffled once per chunk
regardless of its frequency. Strings are compared in full, so the hash only determines the bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from patronage.llm import ragged, tasks

# A bucket merges its partial counts whenever it has buffered this many additional bytes.
_MERGE_THRESHOLD_BYTES = 16 << 20


class StringCounts(NamedTuple):
    """Large binary ``strings``, each with a count and a hash that depends only on the string."""

    strings: pa.Array
    counts: np.ndarray
    hashes: np.ndarray


def frequent_strings(
    rows: DataFrame,
    count_fn: Callable[[pa.RecordBatch], StringCounts],
    at_least: int,
    buckets: int,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Return each ``string`` whose ``total`` count across all chunks is ``at_least`` or more."""
    payloads = tasks.map_chunks(
        rows,
        lambda chunk: _serialize_by_bucket(count_fn(chunk), buckets),
        "bucket long, strings long, content binary",
        chunk_bytes,
    )
    partitioned = tasks.repartition_by_bucket(payloads, buckets).sortWithinPartitions(
        "bucket"
    )
    return tasks.map_groups(
        partitioned, partial(_aggregate_bucket, at_least), "string binary, total long"
    )


def _serialize_by_bucket(string_counts: StringCounts, buckets: int) -> tasks.Columns:
    """Build one compressed payload per bucket, laid out as counts, lengths, then string bytes."""
    bucket_ids = (string_counts.hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, sizes = ragged.find_runs(bucket_ids[order])
    _, offsets, data = string_counts.strings.take(order).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(order) + 1)
    header = np.stack([string_counts.counts[order], np.diff(offsets)]).astype(np.int32)
    compress = zstandard.ZstdCompressor(1).compress
    payloads = [
        compress(header[:, start:end].tobytes() + data[offsets[start] : offsets[end]])
        for start, end in zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    ]
    return {"bucket": bucket_ids[order[starts]], "strings": sizes, "content": payloads}


def _aggregate_bucket(
    at_least: int, _: int, parcels: Iterator[tuple]
) -> Iterator[tasks.Columns]:
    partial_counts, buffered_bytes = [], 0
    for num_strings, compressed in parcels:
        payload = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        counts, lengths = payload[: 8 * num_strings].view(np.int32).reshape(2, -1)
        partial_counts.append(
            (
                ragged.as_binary(
                    payload[8 * num_strings :], ragged.lengths_to_bounds(lengths)
                ),
                counts,
            )
        )
        buffered_bytes += len(payload)
        if buffered_bytes > _MERGE_THRESHOLD_BYTES:
            partial_counts = [_merge_counts(partial_counts)]
            buffered_bytes = 0
    strings, totals = _merge_counts(partial_counts)
    frequent = np.flatnonzero(totals >= at_least)
    yield {"string": strings.take(frequent), "total": totals[frequent]}


def _merge_counts(
    partial_counts: list[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray]:
    strings, counts = zip(*partial_counts, strict=True)
    encoded = pa.concat_arrays(strings).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals, encoded.indices.to_numpy(), np.concatenate(counts, dtype=np.int64)
    )
    return encoded.dictionary, totals
