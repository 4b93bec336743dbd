"""Find and remove benchmark passages in training text with a generalised suffix automaton.

The automaton accepts every contiguous word sequence of every benchmark item. A document is scanned
once, and the state at each word gives the length of the longest match ending there. Words are
runs of letters, digits and non-ASCII characters, with ASCII letters lowercased, so matching
ignores differences in case, punctuation and spacing.

A large benchmark is sharded across several automata, which are built in parallel on the executors
and share one pass over the corpus. A prefilter limits each automaton to the spans whose word
trigrams all occur in its shard, since a qualifying match cannot lie anywhere else.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import materialize, with_observation, union_by_name
from patronage.functions.sequences import with_running_total
from patronage.llm import documents as docs
from patronage.llm import ragged, tasks
from patronage.llm.suffix_automaton import SuffixAutomaton
from patronage.llm.words import ALPHANUMERIC_TABLE, Words, hash_ngrams

_PREFILTER_WORDS = 3
_SLOTS_PER_KEY = 12
_MATCH_SCHEMA = (
    f"hit_spans {docs.SPANS_TYPE}, item_ids array<string>, longest_match long"
)
_RESULT_SCHEMA = f"doc_id long, text string, n_words long, n_hit long, {_MATCH_SCHEMA}"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Match thresholds and memory limits for decontamination.

    A match qualifies if it has at least ``match_words`` words or covers ``item_share`` of its item.
    A document is dropped if more than ``document_share`` of its words are in qualifying matches.
    Each automaton holds up to ``automaton_bytes`` of items, plus at most one more item. A pass over
    the corpus uses up to ``automata_per_pass`` automata, or 64 MB of items by default. This bounds
    the broadcast size, which is roughly seven times the size of the items.
    """

    match_words: int = 10
    item_share: float = 1.0
    document_share: float = 0.5
    automaton_bytes: int = 2 << 20
    automata_per_pass: int = 32

    def __post_init__(self):
        if (
            min(self.match_words, self.automaton_bytes) < 1
            or not 0 < self.item_share <= 1
        ):
            raise ValueError("limits must be positive, and a share at most 1")
        if not 1 <= self.automata_per_pass <= 64:
            raise ValueError("a pass takes 1 to 64 automata")


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Remove the passages of each document that match a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_hit``, ``hit_spans``
    as word offsets, the matched ``item_ids`` as sorted strings, and ``longest_match``, the length of
    the longest qualifying match. Texts without a match, including nulls, are returned unchanged.
    Items without words match nothing, and duplicate items count once. Matches of an item with a
    null id are removed but not listed. An empty benchmark leaves all documents unchanged. Match
    thresholds are inclusive, duplicate rows are each processed, and texts of any length are
    searched in full.
    """
    return _remove_matches(
        docs.select_id_and_text(documents, docs.text_key()), benchmark, limits
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Remove benchmark passages and drop documents whose contamination exceeds ``document_share``.

    All other columns are preserved, except that ``n_chars`` is recomputed for modified texts.
    """
    rows = docs.select_id_and_text(
        documents, docs.text_key(), docs.pack_other_columns(documents)
    )
    is_usable = F.col("n_hit") <= limits.document_share * F.col("n_words")
    return docs.restore_columns(
        _remove_matches(rows, benchmark, limits).filter(is_usable),
        documents,
        edited="n_hit > 0",
    )


def _remove_matches(
    rows: DataFrame, benchmark: DataFrame, limits: ContaminationThresholds
) -> DataFrame:
    """Remove matches in the last pass, which needs no shuffle; join in matches from earlier passes."""
    automata = _automata(benchmark, limits)
    pass_size = limits.automata_per_pass
    parts = sorted(row.part for row in automata.select("part").collect())
    *earlier_passes, last_pass = [
        parts[start : start + pass_size]
        for start in range(0, len(parts) or 1, pass_size)
    ]

    def find_matches(pass_parts: list[int]) -> DataFrame:
        searcher = _Searcher(automata, pass_parts)
        schema = f"doc_id long, text_key long, {_MATCH_SCHEMA}"
        scanned = _scan(rows.drop("others"), searcher, schema)
        matches = tasks.checkpoint(scanned.filter("longest_match > 0"))
        searcher.release()
        return matches

    if earlier_passes:
        earlier_matches = tasks.checkpoint(
            union_by_name(map(find_matches, earlier_passes))
            .groupBy(docs.row_key())
            .agg(
                *aliased_columns(
                    earlier="collect_set(struct(hit_spans, item_ids, longest_match))"
                )
            )
        )
        rows = (
            rows.select("*", docs.row_key())
            .join(earlier_matches, "row_key", "left")
            .drop("row_key")
        )
    return _scan(rows, _Searcher(automata, last_pass), _RESULT_SCHEMA)


def _scan(rows: DataFrame, searcher: "_Searcher", schema: str) -> DataFrame:
    scan = partial(_scan_chunk, searcher=searcher)
    return tasks.map_chunks(rows, scan, docs.schema_with_others(rows, schema))


def _automata(benchmark: DataFrame, limits: ContaminationThresholds) -> DataFrame:
    """Build one automaton per benchmark ``part``, each in its own task, serialized as ``content``."""
    items = benchmark.select(
        *aliased_columns(item_id="string(item_id)", text="string(text)")
    ).distinct()
    with_sizes = items.filter("text <> ''").select(
        "*", *aliased_columns(all="0", bytes="octet_length(text)")
    )
    part = aliased_columns(
        part=f"int((running_total - bytes) DIV {limits.automaton_bytes})"
    )
    with_totals = with_running_total(with_sizes, ["all"], ["item_id", "text"], "bytes")
    parts, observation = with_observation(
        with_totals.select(*part, "item_id", "text"), count="nvl(max(part), 0) + 1"
    )
    partitioned = materialize(parts).repartitionById(observation.get["count"], "part")
    automata = tasks.map_groups(
        partitioned, partial(_build, limits), "part int, content binary"
    )
    return tasks.checkpoint_to_parquet(automata)


def _build(
    limits: ContaminationThresholds, part: int, items: Iterator[tuple]
) -> Iterator[tasks.Columns]:
    """Build and pickle an automaton, its item ids and its prefilter keys by required run length."""
    item_ids, texts = zip(*items, strict=True)
    words = Words.of(pa.array(texts, pa.large_string()), ALPHANUMERIC_TABLE, lower=True)
    widths = (
        np.ceil(limits.item_share * words.counts)
        .astype(np.int64)
        .clip(max=limits.match_words)
    )
    run_lengths = np.where(
        widths < limits.match_words, widths.clip(max=_PREFILTER_WORDS), widths
    )
    keys = {}
    for run_length in set(run_lengths.tolist()) - {0}:
        starts, item_indices = words.windows(min(run_length, _PREFILTER_WORDS))
        keys[run_length] = _prefilter_keys(words, run_length)[
            starts[run_lengths[item_indices] == run_length]
        ]
    content = pickle.dumps((SuffixAutomaton(words, widths), item_ids, keys))
    yield {"part": [part], "content": [content]}


def _prefilter_keys(words: Words, run_length: int) -> np.ndarray:
    """Hash the n-gram that starts at each word, salted with the run length."""
    return (
        hash_ngrams(words.hashes, min(run_length, _PREFILTER_WORDS)) + run_length
    ).astype(np.uint32)


class _Searcher:
    """The broadcast automata of one pass, and a prefilter mapping keys to a bitmask of automata."""

    def __init__(self, automata: DataFrame, parts: list[int]):
        broadcast = automata.sparkSession.sparkContext.broadcast
        self._automata = []
        keys = []
        for part in parts:
            (row,) = automata.filter(f"part = {part}").collect()
            *automaton_and_ids, part_keys = pickle.loads(row.content)
            self._automata.append(broadcast(automaton_and_ids))
            keys.append(part_keys)
        max_keys = max(
            (sum(map(len, keys_by_run.values())) for keys_by_run in keys), default=0
        )
        num_slots = 1 << (_SLOTS_PER_KEY * max_keys).bit_length()
        full_mask = (1 << len(parts)) - 1
        prefilter = np.zeros(num_slots, np.min_scalar_type(full_mask))
        for index, keys_by_run in enumerate(keys):
            for hashes in keys_by_run.values():
                prefilter[hashes & num_slots - 1] |= 1 << index
        self._sieve = broadcast(prefilter)
        self._runs = set().union(*keys)

    def release(self) -> None:
        """Unpersist the broadcast variables on the executors."""
        for broadcast_var in (self._sieve, *self._automata):
            broadcast_var.unpersist()

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, int, str | None]]:
        """Yield (text index, end, width, longest match length, item id) for each matching window."""
        candidates = [self._possible(words, run_length) for run_length in self._runs]
        for index, broadcast_var in enumerate(self._automata):
            runs = [
                (run_length, starts[masks >> index & 1 > 0])
                for run_length, starts, masks in candidates
            ]
            covered = [
                (starts[:, None] + np.arange(run_length)).ravel()
                for run_length, starts in runs
                if len(starts)
            ]
            if not covered:
                continue
            positions, (automaton, item_ids) = (
                np.unique(np.concatenate(covered)),
                broadcast_var.value,
            )
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            restarts = np.diff(positions + text_indices, prepend=-2) > 1
            for offset, width, match_length, item_index in automaton.matches(
                words.as_arrow(positions), restarts
            ):
                yield text_indices[offset], positions[
                    offset
                ] + 1, width, match_length, item_ids[item_index]

    def _possible(
        self, words: Words, run_length: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return ``run_length``, the candidate start positions and their bitmasks of automata."""
        prefilter = self._sieve.value
        masks = prefilter[_prefilter_keys(words, run_length) & len(prefilter) - 1]
        for _ in range(run_length - _PREFILTER_WORDS):
            masks = masks[:-1] & masks[1:]
        starts = np.flatnonzero(masks)
        return run_length, starts, masks[starts]


def _scan_chunk(chunk: pa.RecordBatch, searcher: _Searcher) -> tasks.Columns:
    words = Words.of(chunk["text"], ALPHANUMERIC_TABLE, lower=True)
    is_hit = np.zeros(len(words), bool)
    items = [set() for _ in words.counts]
    longest = [0] * chunk.num_rows
    for text_index, end, width, match_length, item_id in searcher.matches(words):
        is_hit[end - width : end] = True
        items[text_index].add(item_id)
        longest[text_index] = max(longest[text_index], match_length)
    if "earlier" in chunk.schema.names:
        for text_index, earlier_results in enumerate(chunk["earlier"].to_pylist()):
            for result in earlier_results or ():
                for span in result["hit_spans"]:
                    is_hit[words.bounds[text_index] :][
                        span["start"] : span["end"]
                    ] = True
                items[text_index].update(result["item_ids"])
                longest[text_index] = max(longest[text_index], result["longest_match"])
    spans = words.stretches(is_hit)
    return docs.chunk_to_columns(chunk) | {
        "text": words.cut(chunk["text"], spans),
        "n_words": words.counts,
        "n_hit": ragged.segment_sums(is_hit, words.bounds),
        "hit_spans": spans,
        "item_ids": [sorted(ids - {None}) for ids in items],
        "longest_match": longest,
    }
