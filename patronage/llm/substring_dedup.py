"""Remove passages that an earlier document already holds, by super-k-mer partitioning.

A window's minimiser is the smallest hash among its short word groups, so equal windows have equal
minimisers and neighbouring windows mostly share one. Each run of such neighbours, a super-k-mer,
travels as one string to the bucket of its minimiser. That moves about three times the text where
single windows would move thirteen times. A bucket sorts its windows and compares their bytes.

Three things keep buckets small. A chunk settles its own repeats before it sends anything; word
groups with very many different surroundings are not used as minimisers; and a bucket that is still
too full passes its windows on singly, each to the bucket of its own hash.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import scalar
from patronage.llm import documents as docs
from patronage.llm import ragged, tasks
from patronage.llm.words import Words, hash_ngrams, mix64

WINDOW_WORDS = 13
_MINIMISER_WORDS = 4
# Each chunk reports n-grams with at least this many distinct contexts. Those that would skew a
# bucket are demoted to rank last, which affects partitioning but never which duplicates are found.
_HOT_GROUP_THRESHOLD = 4
_CONTEXT_BITS = 20
# Up to one super-k-mer per this many bytes of bucket capacity is not considered skew.
_NEGLIGIBLE_BYTES = 1 << 14
_MAX_DEMOTED = 1 << 16
_MAX_HASH = np.iinfo(np.uint64).max
# Location of a run of windows: its row key, the index of its first word and the window count.
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_key", "<i8"), ("first", "<i4"), ("windows", "<i4")]
)
_PAYLOAD_SCHEMA = "bucket long, places binary, strings binary"
_RESULT_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, removed_spans {docs.SPANS_TYPE}"


def cut_duplicate_spans(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove every window of ``width`` words that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and
    ``removed_spans`` as word offsets. Words are split on ASCII whitespace and compared exactly.
    Windows are matched against the original input, and a text with no removals is returned
    unchanged, including null. Duplicates within a text or among rows with the same id are kept.
    Rows with a null id cannot be ordered, so they are neither modified nor matched against.
    """
    return _remove_duplicate_windows(
        docs.select_id_and_text(documents, docs.text_key()), width
    )


def deduplicate_substrings(
    documents: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Apply ``cut_duplicate_spans`` and drop the documents whose words were all removed."""
    rows = docs.select_id_and_text(
        documents, docs.text_key(), docs.pack_other_columns(documents)
    )
    deduplicated = _remove_duplicate_windows(rows, width).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return docs.restore_columns(deduplicated, documents, edited="n_removed > 0")


def _remove_duplicate_windows(rows: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("a window has at least one word")
    rows_with_id = rows.filter("doc_id IS NOT NULL").select(
        "doc_id", "text_key", "text"
    )
    duplicate_runs = tasks.checkpoint(
        _find_duplicate_runs(rows_with_id, width)
        .groupBy("doc_id", "text_key")
        .agg(
            *aliased_columns(runs="collect_set(shiftleft(bigint(first), 32) + windows)")
        )
        .select(docs.row_key(), "runs")
    )
    rows_with_runs = (
        rows.select("*", docs.row_key())
        .join(duplicate_runs, "row_key", "left")
        .drop("row_key")
    )
    schema = docs.schema_with_others(rows, _RESULT_SCHEMA)
    return tasks.map_chunks(rows_with_runs, partial(_remove_runs, width=width), schema)


def _find_duplicate_runs(rows: DataFrame, width: int) -> DataFrame:
    """Locate all runs of windows that also occur in a document with a smaller id."""
    spark = rows.sparkSession
    chunk_stats = tasks.checkpoint(
        tasks.map_chunks(
            rows.select("text"),
            partial(_profile_chunk, width=width),
            "bytes long, minimiser array<long>, crowd array<long>",
        )
    )
    room = 4 * tasks.get_chunk_bytes(spark)
    hot_ngrams = (
        chunk_stats.select(F.inline(F.arrays_zip("minimiser", "crowd")))
        .groupBy("minimiser")
        .agg(*aliased_columns(crowd="sum(crowd)"))
        .filter(f"crowd > {room // _NEGLIGIBLE_BYTES}")
        .orderBy(F.desc("crowd"), "minimiser")
    )
    hot_hashes = np.array(
        [row.minimiser for row in hot_ngrams.take(_MAX_DEMOTED)], np.int64
    )
    demoted = spark.sparkContext.broadcast(np.sort(hot_hashes.view(np.uint64)))
    expansion_factor = 1 + (width - 1) / ((_groups_per_window(width) + 1) / 2)
    buckets = tasks.bucket_count(
        spark, expansion_factor * scalar(chunk_stats, "nvl(sum(bytes), 0)")
    )

    def map_buckets(parcels: DataFrame, func: Callable, schema: str) -> DataFrame:
        partitioned = tasks.repartition_by_bucket(parcels, buckets)
        return tasks.map_groups(
            partitioned.sortWithinPartitions("bucket"), func, schema
        )

    # A chunk's output depends on its rows, so sort to keep chunks deterministic on task retries.
    payloads = tasks.map_chunks(
        rows.sortWithinPartitions("doc_id", "text_key"),
        lambda chunk: _chunk_to_payloads(chunk, width, buckets, demoted.value),
        _PAYLOAD_SCHEMA,
    )
    first_pass = map_buckets(
        payloads,
        partial(_deduplicate_or_redistribute, width=width, room=room, buckets=buckets),
        _PAYLOAD_SCHEMA,
    )
    schema = "doc_id long, text_key long, first int, windows int"
    return map_buckets(
        first_pass, partial(_finalize_duplicates, width=width, room=room), schema
    )


def _group_hashes(words: Words, width: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word, with the low bits cleared."""
    hashes = hash_ngrams(words.hashes, min(_MINIMISER_WORDS, width))
    return hashes >> _CONTEXT_BITS << _CONTEXT_BITS


def _groups_per_window(width: int) -> int:
    return max(width - _MINIMISER_WORDS + 1, 1)


def _minimisers(words: Words, width: int, demoted: np.ndarray) -> np.ndarray:
    """Return the minimiser of the window at each word; ``_MAX_HASH`` if all n-grams are demoted."""
    min_hashes = _group_hashes(words, width)
    min_hashes[ragged.find_hashes(min_hashes, demoted)[0]] = _MAX_HASH
    span, num_ngrams = 1, _groups_per_window(width)
    while span < num_ngrams:
        step = min(span, num_ngrams - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes


def _profile_chunk(chunk: pa.RecordBatch, width: int) -> tasks.Columns:
    """Return a chunk's size in bytes and its hot n-grams with their distinct context counts."""
    words = Words.of(chunk["text"])
    ngram_hashes = _group_hashes(words, width)
    radius = _groups_per_window(width) - 1
    prefix_sums = np.cumsum(np.pad(ngram_hashes, (radius + 1, radius)))
    context_hashes = (
        prefix_sums[2 * radius + 1 :] - prefix_sums[: len(ngram_hashes)]
    ) >> (64 - _CONTEXT_BITS)
    pairs = np.sort(ngram_hashes | context_hashes)
    ngram_hashes = pairs[ragged.find_runs(pairs)[0]] >> _CONTEXT_BITS << _CONTEXT_BITS
    run_starts, context_counts = ragged.find_runs(ngram_hashes)
    return {
        "bytes": [len(words.data)],
        "minimiser": [
            ngram_hashes[run_starts[context_counts >= _HOT_GROUP_THRESHOLD]].view(
                np.int64
            )
        ],
        "crowd": [context_counts[context_counts >= _HOT_GROUP_THRESHOLD]],
    }


def _flag_duplicate_windows(
    words: Words,
    windows: np.ndarray,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the windows that match another window with a smaller document id."""
    candidates, labels = words.equal_windows(windows, width, hashes)
    min_doc_ids = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, labels, doc_ids[candidates])
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[candidates] = doc_ids[candidates] > min_doc_ids[labels]
    return is_duplicate


def _chunk_to_payloads(
    chunk: pa.RecordBatch, width: int, buckets: int, demoted: np.ndarray
) -> tasks.Columns:
    origins = np.zeros(chunk.num_rows, _LOCATION_DTYPE)
    origins["doc_id"], origins["text_key"] = chunk["doc_id"], chunk["text_key"]
    return _build_payloads(
        Words.of(chunk["text"]).single_spaced(), origins, width, buckets, demoted
    )


def _build_payloads(
    words: Words,
    origins: np.ndarray,
    width: int,
    buckets: int,
    demoted: np.ndarray | None,
) -> tasks.Columns:
    """Build per-bucket payloads of super-k-mers, or of individual windows if ``demoted`` is None.

    Windows found to be duplicates locally are sent to an arbitrary bucket without their text, so
    even a passage that occurs on a third of all pages reaches its bucket only once per chunk.
    """
    windows, text_indices = words.windows(width)
    partition_keys = hashes = hash_ngrams(words.hashes, width)[windows]
    is_duplicate = _flag_duplicate_windows(
        words, windows, hashes, origins["doc_id"][text_indices], width
    )
    if demoted is not None:
        partition_keys = _minimisers(words, width, demoted)[windows]
        partition_keys = np.where(partition_keys == _MAX_HASH, hashes, partition_keys)
    partition_keys[is_duplicate] = (origins["doc_id"] ^ origins["text_key"]).view(
        np.uint64
    )[text_indices[is_duplicate]]

    run_starts, run_lengths = ragged.find_runs(
        text_indices, is_duplicate, partition_keys
    )
    bucket_ids = (mix64(partition_keys[run_starts]) % buckets).view(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    run_starts = run_starts[order]
    run_lengths = run_lengths[order]
    bucket_ids = bucket_ids[order]
    locations = _places(
        words, origins, windows[run_starts], text_indices[run_starts], run_lengths
    )
    strings = words.spell(windows[run_starts], run_lengths + width - 1)
    for run in np.flatnonzero(is_duplicate[run_starts]):
        strings[run] = b""
    return _serialize_payloads(bucket_ids, locations, strings)


def _places(
    words: Words,
    origins: np.ndarray,
    word_offsets: np.ndarray,
    text_indices: np.ndarray,
    run_lengths: np.ndarray,
) -> np.ndarray:
    """Return the document locations of window runs, given the ``origins`` of their source texts."""
    locations = origins[text_indices]
    locations["first"] += word_offsets - words.bounds[text_indices]
    locations["windows"] = run_lengths
    return locations


def _serialize_payloads(
    bucket_ids: np.ndarray, locations: np.ndarray, strings: list[bytes]
) -> tasks.Columns:
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = [
        slice(start, start + length)
        for start, length in zip(*ragged.find_runs(bucket_ids))
    ]
    return {
        "bucket": [bucket_ids[part.start] for part in parts],
        "places": [compress(locations[part].tobytes()) for part in parts],
        "strings": [compress(b"\n".join(strings[part])) for part in parts],
    }


class _Bucket:
    """A buffer of one bucket's super-k-mers and their locations, with its ``size`` in bytes."""

    def __init__(self, width: int):
        self.width = width
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._hold(np.empty(0, _LOCATION_DTYPE), [])

    def _hold(self, locations: np.ndarray, strings: list[bytes]) -> None:
        self._places, self._strings = [locations], strings
        self.size = locations.nbytes + sum(map(len, strings))

    def receive(self, locations: bytes, strings: bytes) -> None:
        """Decompress a payload and append it to the buffer."""
        locations = self._decompress(locations)
        strings = self._decompress(strings)
        self._places.append(np.frombuffer(locations, _LOCATION_DTYPE))
        self._strings += strings.split(b"\n")
        self.size += len(locations) + len(strings)

    def take_repeats(self, keep_remaining: bool) -> np.ndarray:
        """Return the locations of the duplicate runs in the buffer.

        With ``keep_remaining``, super-k-mers that contain a non-duplicate window stay buffered.
        Everything else is cleared.
        """
        words = _parse_words(self._strings)
        origins = np.concatenate(self._places)
        windows, text_indices = words.windows(self.width)
        hashes = hash_ngrams(words.hashes, self.width)[windows]
        is_duplicate = _flag_duplicate_windows(
            words, windows, hashes, origins["doc_id"][text_indices], self.width
        )
        run_starts, run_lengths = ragged.find_runs(text_indices, is_duplicate)
        duplicates = _places(
            words, origins, windows[run_starts], text_indices[run_starts], run_lengths
        )[is_duplicate[run_starts]]
        remaining = np.flatnonzero(
            np.bincount(text_indices[~is_duplicate & keep_remaining])
        )
        locations, unique_indices = np.unique(origins[remaining], return_index=True)
        self._hold(locations, [self._strings[i] for i in remaining[unique_indices]])
        return np.concatenate([duplicates, origins[words.counts == 0]])

    def take_windows(self, buckets: int) -> Iterator[tasks.Columns]:
        """Drain the buffer as payloads of individual windows, batched because they are larger."""
        origins = np.concatenate(self._places)
        batch_size = 2 * len(self._strings) // self.width + 1
        for start in range(0, len(origins), batch_size):
            words = _parse_words(self._strings[start : start + batch_size])
            yield _build_payloads(
                words, origins[start : start + batch_size], self.width, buckets, None
            )
        self._hold(np.empty(0, _LOCATION_DTYPE), [])


def _parse_words(strings: list[bytes]) -> Words:
    return Words.of(pa.array(strings, pa.large_binary()))


def _deduplicate_or_redistribute(
    number: int, parcels: Iterator[tuple], width: int, room: int, buckets: int
) -> Iterator[tasks.Columns]:
    """Yield payloads of a bucket's duplicates, plus its other windows if they overflow ``room``."""
    bucket, overflowed = _Bucket(width), False

    def flush_duplicates(keep_remaining: bool) -> tasks.Columns:
        duplicates = bucket.take_repeats(keep_remaining)
        return _serialize_payloads(
            np.full(len(duplicates), number), duplicates, [b""] * len(duplicates)
        )

    for payload in parcels:
        bucket.receive(*payload)
        if bucket.size > room:
            yield flush_duplicates(keep_remaining=True)
            if bucket.size > 0.75 * room:
                overflowed = True
                yield from bucket.take_windows(buckets)
    yield flush_duplicates(keep_remaining=overflowed)
    yield from bucket.take_windows(buckets)


def _finalize_duplicates(
    _: int, parcels: Iterator[tuple], width: int, room: int
) -> Iterator[tasks.Columns]:
    """Yield the duplicate runs as rows.

    At this stage, distinct windows are evenly distributed and identical ones are deduplicated.
    """
    bucket = _Bucket(width)

    def flush_duplicates(keep_remaining: bool) -> tasks.Columns:
        duplicates = bucket.take_repeats(keep_remaining)
        return {name: duplicates[name].copy() for name in _LOCATION_DTYPE.names}

    for payload in parcels:
        bucket.receive(*payload)
        if bucket.size > room:
            yield flush_duplicates(keep_remaining=True)
            room = max(room, 2 * bucket.size)
    yield flush_duplicates(keep_remaining=False)


def _remove_runs(chunk: pa.RecordBatch, width: int) -> tasks.Columns:
    words = Words.of(chunk["text"])
    runs = chunk["runs"].flatten().to_numpy()
    text_indices = ragged.owners(chunk["runs"].value_lengths().fill_null(0).to_numpy())
    starts = words.bounds[text_indices] + (runs >> 32)
    removed_mask = ragged.span_mask(
        starts, starts + (runs & 0xFFFFFFFF) + width - 1, len(words)
    )
    spans = words.stretches(removed_mask)
    return docs.chunk_to_columns(chunk) | {
        "text": words.cut(chunk["text"], spans),
        "n_words": words.counts,
        "n_removed": ragged.segment_sums(removed_mask, words.bounds),
        "removed_spans": spans,
    }
