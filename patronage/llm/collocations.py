"""Collocation mining from exact phrase counts, using a sample to prune the candidates.

This follows Toivonen, "Sampling Large Databases for Association Rules" (1996). A sample of the
documents yields the candidate phrases. Their negative border consists of the phrases that are not
candidates although all their subphrases are. One pass over the corpus counts both sets. If a
border phrase turns out to be frequent, longer ones may have been missed, so it becomes a candidate
and another pass counts the extended border. This repeats until no such failure remains.

The candidate set grows with the corpus, so tasks receive it as Bloom filters of bounded size. A
false positive only adds a candidate, which costs extra work but does not change any count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import log
from patronage.functions.columns import aliased_columns
from patronage.functions.frames import lookup_join, scalar, union_by_name
from patronage.functions.sequences import with_running_total
from patronage.llm import documents as docs
from patronage.llm import tasks
from patronage.llm.bloom import BloomFilter
from patronage.llm.string_counts import StringCounts, frequent_strings
from patronage.llm.words import Words, mix64, encode_utf8

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"

_IS_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(byte not in PHRASE_DELIMITERS + b" \t" for byte in range(256))
_INT8_SENTINEL = np.iinfo(np.int8).max
_RANKING_COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class MiningConfig:
    """Settings for frequent phrase mining.

    A phrase is frequent if it has at most ``max_words`` words and at least ``min_count``
    occurrences. The other settings only affect performance. ``sample_share`` is the fraction of
    documents sampled, and a phrase becomes a candidate if its count in the sample reaches
    ``caution * sample_share * min_count``. The Bloom filter for each pass uses up to
    ``filter_bytes`` per task.
    """

    min_count: int = 30
    max_words: int = 4
    sample_share: float = 0.125
    caution: float = 0.5
    filter_bytes: int = 32 << 20

    def __post_init__(self):
        if (
            self.min_count < 1
            or not 1 < self.max_words < _INT8_SENTINEL
            or not 0 <= self.sample_share <= 1
        ):
            raise ValueError(
                "phrases need a count, 2 to 126 words and a share of 0 to 1"
            )


def collocations(
    documents: DataFrame,
    config: MiningConfig = MiningConfig(),
    covered_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` frequent multi-word phrases per ``lang``, with their ``rank``.

    ``a`` is the phrase count and ``n`` is the total word count of its language. For a split of the
    phrase into two parts, ``l`` and ``r`` are the counts of the parts and ``score`` is the Dice
    coefficient in integer millionths. The lowest-scoring split is used, or the first on a tie. A
    phrase is excluded if a longer frequent phrase accounts for at least ``covered_percent`` of its
    occurrences. Ranking ties are broken by ``a`` and then by the phrase's bytes. See
    ``frequent_phrases`` for tokenization and edge cases.
    """
    frequent = frequent_phrases(documents, config)
    subphrase_counts = _with_subphrase_counts(frequent)
    split_aggs = aliased_columns(
        a="max(a)",
        longer="nvl(max(longer) FILTER (WHERE side = 'whole'), 0)",
        lefts="sort_array(collect_list(struct(cut, total)) FILTER (WHERE side = 'left'))",
        rights="sort_array(collect_list(struct(cut, total)) FILTER (WHERE side = 'right'))",
    )
    score = "2000000BD * a DIV (1BD * l.total + r.total) AS score"
    split_scores = f"zip_with(lefts, rights, (l, r) -> struct({score}, l.cut, l.total l, r.total r))"
    scored = tasks.checkpoint(
        subphrase_counts.groupBy("lang", "phrase")
        .agg(*split_aggs)
        .filter(f"longer = 0 OR 100BD * longer < {covered_percent}BD * a")
        .selectExpr("lang", "phrase", "a", f"inline(array(array_min({split_scores})))")
        .select("*", *aliased_columns(by_score="-score", by_count="-a", one="1"))
    )
    ranked = with_running_total(
        scored, ["lang"], ["by_score", "by_count", "phrase"], "one"
    )
    ranked = ranked.withColumnRenamed("running_total", "rank").filter(
        F.col("rank") <= top
    )
    word_totals = frequent.filter("phrase = ''").select(
        "lang", *aliased_columns(n="occurrences")
    )
    return lookup_join(ranked, word_totals, ["lang"]).select(*_RANKING_COLUMNS)


def frequent_phrases(
    documents: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang``, its ``occurrences`` and the ``pass`` that found it.

    ASCII letters are lowercased. Words are split on spaces and tabs and joined with a single space.
    Overlapping occurrences and duplicate rows are all counted. The empty phrase holds the total
    word count. A null text has no words, a null or missing ``lang`` defaults to ``und``, empty input
    gives an empty result, and other columns are ignored. Texts are never truncated.
    """
    lang_expr = "string(lang)" if "lang" in documents.columns else "NULL"
    rows = docs.select_id_and_text(
        documents, *aliased_columns(lang=f"nvl({lang_expr}, '{UNKNOWN_LANGUAGE}')")
    )
    rows = rows.drop("doc_id")
    spark = documents.sparkSession
    # Each byte of text expands to several bytes of phrases.
    estimated_bytes = (
        config.max_words * scalar(rows, "nvl(sum(octet_length(text)), 0)") / 2
    )

    def count_phrases(
        texts: DataFrame, fraction: float, min_count: int, **tally_kwargs
    ) -> DataFrame:
        buckets = tasks.bucket_count(spark, fraction * estimated_bytes)
        chunk_bytes = min(_CHUNK_BYTES, tasks.get_chunk_bytes(spark))
        totals = frequent_strings(
            texts, partial(_tally, **tally_kwargs), min_count, buckets, chunk_bytes
        )
        parts = aliased_columns(parts=r"split(string(string), '\n', 2)")
        columns = aliased_columns(lang="parts[1]", text="parts[0]", occurrences="total")
        return tasks.checkpoint(totals.select("total", *parts).select(*columns))

    def build_filter(phrases: DataFrame) -> BloomFilter:
        """Build a Bloom filter of new candidates, skipping max-length phrases (never subphrases)."""
        hash_new_phrases = partial(
            _non_candidate_hashes, proposals=tuple(filters), widths=config.max_words - 1
        )
        hashes = tasks.checkpoint(
            tasks.map_chunks(phrases, hash_new_phrases, "hash long")
        )
        return BloomFilter(
            hashes,
            lambda chunk: chunk["hash"].to_numpy().view("u8"),
            config.filter_bytes,
        )

    filters = []
    results = []
    sample_fraction = config.sample_share
    sample_min_count = math.ceil(config.caution * sample_fraction * config.min_count)
    sample = rows.sample(fraction=float(sample_fraction), seed=0)
    filters.append(
        build_filter(
            count_phrases(
                sample, sample_fraction, sample_min_count, widths=config.max_words - 1
            )
        )
    )
    while not results or filters[-1].members:
        phrase_counts = count_phrases(
            rows, 1, config.min_count, widths=config.max_words, proposals=filters[:]
        )
        filters.append(build_filter(phrase_counts))
        results.append(phrase_counts.withColumn("pass", F.lit(len(results) + 1)))
        log.info(
            "pass %d found %d failures on the border", len(results), filters[-1].members
        )
    return union_by_name(results).withColumnRenamed("text", "phrase")


def _with_subphrase_counts(frequent: DataFrame) -> DataFrame:
    """Explode each multi-word phrase into one row per subphrase, with its count as ``total``.

    The subphrases are both sides of every split, plus the whole phrase. ``longer`` is the count of
    the most frequent phrase that has the subphrase as a prefix or suffix. Every subphrase of a
    frequent phrase is itself frequent.
    """
    left = "substring_index(phrase, ' ', k)"
    right = "substring_index(phrase, ' ', k - words)"
    sides = f"struct('left' side, k cut, {left} part), struct('right' side, k cut, {right} part)"
    splits = f"transform(slice(sequence(1, words), 1, words - 1), k -> array({sides}))"
    parts = f"array_append(flatten({splits}), struct('whole' side, 0 cut, phrase part))"
    subphrases = (
        frequent.select(
            "lang",
            "phrase",
            *aliased_columns(a="occurrences", words="size(split(phrase, ' '))"),
        )
        .selectExpr("*", f"inline({parts})")
        .withColumn("key", F.concat_ws("\n", "part", "lang"))
    )
    aggregates = {
        "total": "max(if(side = 'whole', a, NULL))",
        "longer": "max(if(cut > 0, a, NULL))",
    }
    return tasks.with_group_aggregates(
        subphrases, "key", "phrase", **aggregates
    ).filter("words > 1")


class _PhraseChunk:
    """A tokenized chunk of ``lang`` and ``text`` columns, with word hashes salted by language."""

    def __init__(self, chunk: pa.RecordBatch):
        self.words = words = Words.of(chunk["text"], _IS_WORD_BYTE, lower=True)
        encoded = chunk["lang"].cast(pa.large_binary()).dictionary_encode()
        self.languages = encoded.dictionary
        self.language = np.repeat(encoded.indices, words.counts)
        salts = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encode_utf8(self.languages)), np.uint64
        )
        self.hashes = words.hashes ^ salts[self.language]

    def longer(self, hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        """Extend each phrase hash by one word."""
        return mix64(3 * hashes + self.hashes[next_words])

    def newly_counted(
        self, widths: int, proposals: Sequence[BloomFilter] | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start indices and hashes of the phrases to count in this pass, for 1 to ``widths`` words.

        Single words are counted in the first pass, and a longer phrase as soon as all its subphrases
        are candidates. ``proposals`` has one filter per pass so far; if it is None, every phrase is
        a candidate.
        """
        words = self.words
        current_pass = len(proposals) - 1 if proposals else 0
        delimiters = np.flatnonzero(
            np.frombuffer(words.data.translate(_IS_DELIMITER), bool)
        )
        continues_phrase = np.ones(len(words) + 1, bool)
        continues_phrase[np.searchsorted(words.starts, delimiters)] = continues_phrase[
            words.bounds
        ] = False

        starts = np.arange(len(words))
        hashes = self.hashes
        count_pass = np.zeros(len(words), "i1")
        for width in range(1, widths + 1):
            to_count = np.flatnonzero(count_pass == current_pass)
            yield starts[to_count], hashes[to_count]
            if width < widths:
                candidate_pass = np.maximum(
                    count_pass, _first_matching_filter(proposals, hashes)
                )
                count_pass = np.maximum(candidate_pass[:-1], candidate_pass[1:])
                is_adjacent = (np.diff(starts) == 1) & continues_phrase[starts[1:]]
                extendable = np.flatnonzero(is_adjacent & (count_pass <= current_pass))
                starts = starts[extendable]
                count_pass = count_pass[extendable]
                hashes = self.longer(hashes[extendable], starts + width)


def _first_matching_filter(
    proposals: Sequence[BloomFilter] | None, hashes: np.ndarray
) -> np.ndarray:
    first_match = np.full(
        len(hashes), 0 if proposals is None else _INT8_SENTINEL, np.int8
    )
    for index, bloom_filter in enumerate(proposals or ()):
        unmatched = np.flatnonzero(first_match == _INT8_SENTINEL)
        first_match[unmatched[bloom_filter.holds(hashes[unmatched])]] = index
    return first_match


def _tally(
    chunk: pa.RecordBatch, widths: int, proposals: Sequence[BloomFilter] | None = None
) -> StringCounts:
    """Count this pass's phrases in a chunk, keyed by phrase and language joined with a newline."""
    phrases = _PhraseChunk(chunk)
    space, newline, empty = (
        pa.scalar(s, pa.large_binary()) for s in (b" ", b"\n", b"")
    )
    lang_suffixes = pc.binary_join_element_wise(empty, phrases.languages, newline)
    tokens, parts = phrases.words.as_arrow(), []
    for width, (starts, hashes) in enumerate(
        phrases.newly_counted(widths, proposals), 1
    ):
        language = phrases.language[starts]
        text = pc.binary_join_element_wise(
            *(tokens.take(starts + n) for n in range(width)), space
        )
        keys = pc.binary_join_element_wise(text, lang_suffixes.take(language), empty)
        encoded = keys.dictionary_encode()
        indices = encoded.indices.to_numpy()
        key_hashes = np.empty(len(encoded.dictionary), np.uint64)
        key_hashes[indices] = hashes
        parts.append((encoded.dictionary, np.bincount(indices), key_hashes))
        if width == 1:
            word_totals = np.bincount(language, minlength=len(lang_suffixes))
            parts.append(
                (lang_suffixes, word_totals, np.zeros(len(lang_suffixes), np.uint64))
            )
    strings, counts, hashes = zip(*parts, strict=True)
    return StringCounts(
        pa.concat_arrays(strings), np.concatenate(counts), np.concatenate(hashes)
    )


def _non_candidate_hashes(
    chunk: pa.RecordBatch, proposals: Sequence[BloomFilter], widths: int
) -> tasks.Columns:
    """Return the hashes of the phrases of 1 to ``widths`` words that are not in any filter."""
    phrases = _PhraseChunk(chunk)
    selected = np.flatnonzero(
        (phrases.words.counts > 0) & (phrases.words.counts <= widths)
    )
    starts = phrases.words.bounds[selected]
    lengths = phrases.words.counts[selected]
    hashes = phrases.hashes[starts]
    for offset in range(1, widths):
        has_next = lengths > offset
        hashes[has_next] = phrases.longer(hashes[has_next], starts[has_next] + offset)
    return {
        "hash": hashes[
            _first_matching_filter(proposals, hashes) == _INT8_SENTINEL
        ].view(np.int64)
    }
