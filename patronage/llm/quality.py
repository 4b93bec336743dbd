"""Quality filtering based on repetition counts and metrics from public tokenizers.

Symbol-heavy and all-caps text has few characters per token, broken encodings trigger byte fallback,
and repetitive text has low entropy. Normal ranges depend on the language, so each metric gets
outlier bounds around the quartiles of the document's language. If the language is missing or rare,
the bounds fall back to the document's script and then to the whole corpus. Bounds are computed from
the full dataset.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import lookup_join
from patronage.llm import documents as docs
from patronage.llm import ragged, tasks
from patronage.llm.vocabulary import Encoder, Vocabulary
from patronage.llm.words import Words, hash_ngrams, mix64, encode_utf8

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Entropy is computed over segments of about this many tokens to make it independent of text length.
ENTROPY_TOKENS = 128
# UTF-8 lead bytes of each script's letters. Scripts that share a lead byte are grouped.
SCRIPT_LEAD_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": range(0xCE, 0xD0),
    "cyrillic": range(0xD0, 0xD5),
    "armenian": range(0xD5, 0xD7),
    "hebrew": [0xD7],
    "arabic": range(0xD8, 0xDC),
    "brahmic": [0xE0],
    "han_kana": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
}
# Minimum interquartile range assumed for each metric, on the log(1 + value) scale.
_MIN_SPREAD = {"chars_per_token": 0.03, "byte_fallback": 0.02, "entropy": 0.012}
_HISTOGRAM_RESOLUTION = 2000
_FALLBACK_SCRIPT = "other"
# Grouping levels that have outlier bounds, in fallback order.
_GROUP_LEVELS = ("lang", "script", "corpus")
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityRules:
    """A text needs ``min_words`` words, with at most ``max_repeat_percent`` in repeated n-grams.

    Its metrics must be no more than ``fence`` interquartile ranges outside its group's quartiles.
    A language or script gets its own bounds only if at least ``min_group`` of its texts pass the
    base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group: int = 30


def evaluate_quality(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the counts, tokenizer fertility metrics and ``kept`` flag for each row.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in trigrams that occur more than once). Vocabulary ``i`` adds
    ``chars_per_token_i``, ``byte_fallback_i`` and ``entropy_i``, and ``out_of_band`` lists the
    metrics outside their bounds. A null text or one without words has null metrics and is
    ``base_failed``. ``judged_by`` gives the level whose bounds applied: ``lang`` (an optional input
    column), ``script`` or ``corpus``. Texts without a known script do not contribute to script or
    corpus bounds, and if there are no other texts, only the base rules apply. Bounds are inclusive,
    duplicate rows all count towards them, and texts are measured in full regardless of
    length.
    """
    min_spreads = {
        f"{name}_{index}": spread
        for index in range(len(vocabularies))
        for name, spread in _MIN_SPREAD.items()
    }
    schema = [f"{name} long" for name in ["doc_id", *_COUNT_COLUMNS]] + [
        "lang string",
        "script string",
    ]
    lang_columns = aliased_columns(
        lang="string(lang)" if "lang" in documents.columns else "string(NULL)"
    )
    metrics_df = tasks.map_chunks(
        docs.select_id_and_text(documents, *lang_columns),
        lambda chunk: _compute_metrics(
            chunk, [vocabulary.encoder() for vocabulary in vocabularies]
        ),
        ", ".join(schema + [f"{name} double" for name in min_spreads]),
        _CHUNK_BYTES,
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    base_failed = F.expr(f"n_words < {rules.min_words} OR {too_repetitive}")
    metrics_df = tasks.checkpoint(metrics_df.withColumn("base_failed", base_failed))

    bounds_df = tasks.checkpoint(
        _compute_outlier_bounds(
            metrics_df.filter("NOT base_failed"), min_spreads, rules
        )
    )
    corpus_bounds = bounds_df.filter("kind = 'corpus'").first()
    corpus_columns = {
        f"corpus_{name}": F.lit(corpus_bounds and corpus_bounds[name])
        for name in bounds_df.columns
    }
    joined_df = metrics_df.withColumns(corpus_columns)
    for level in ("lang", "script"):
        aliases = {
            f"{level}_{column}": column for column in bounds_df.drop("name").columns
        }
        level_bounds_df = bounds_df.filter(f"kind = '{level}'").select(
            *aliased_columns(**{level: "name"}, **aliases)
        )
        joined_df = lookup_join(joined_df, level_bounds_df, [level], "left")

    def coalesce_levels(column: str) -> str:
        return f"coalesce({', '.join(f'{level}_{column}' for level in _GROUP_LEVELS)})"

    outlier_checks = [
        f"if({name} NOT BETWEEN {coalesce_levels(f'low_{name}')} AND {coalesce_levels(f'high_{name}')}, "
        f"'{name}', NULL)"
        for name in min_spreads
    ]
    result_columns = aliased_columns(
        out_of_band=f"array_compact(array({', '.join(outlier_checks)}))",
        kept="NOT base_failed AND size(out_of_band) = 0",
        judged_by=coalesce_levels("kind"),
    )
    output_columns = "base_failed", "kept", "out_of_band", "judged_by", "lang", "script"
    return joined_df.select("*", *result_columns).select(
        "doc_id", *_COUNT_COLUMNS, *output_columns, *min_spreads
    )


def _compute_outlier_bounds(
    valid_df: DataFrame, min_spreads: dict[str, float], rules: QualityRules
) -> DataFrame:
    """Compute each metric's ``low_`` and ``high_`` bounds per group from fine-grained histograms."""
    metric_pairs = ", ".join(f"'{name}', {name}" for name in min_spreads)
    level_pairs = ", ".join(f"'{level}', {level}" for level in _GROUP_LEVELS)
    histogram_df = (
        valid_df.withColumn("script", F.nullif("script", F.lit(_FALLBACK_SCRIPT)))
        .withColumn("corpus", F.expr("nvl2(script, '', NULL)"))
        .selectExpr("*", f"stack({len(_GROUP_LEVELS)}, {level_pairs}) AS (kind, name)")
        .selectExpr(
            "kind",
            "name",
            f"stack({len(min_spreads)}, {metric_pairs}) AS (measure, value)",
        )
        .filter("name IS NOT NULL AND value IS NOT NULL")
        .groupBy(
            "kind",
            "name",
            "measure",
            *aliased_columns(step=f"rint({_HISTOGRAM_RESOLUTION} * log1p(value))"),
        )
        .agg(*aliased_columns(n="count(*)"))
    )
    partition_by = "PARTITION BY kind, name, measure"
    cumulative_df = histogram_df.select(
        "*",
        *aliased_columns(
            upto=f"sum(n) OVER ({partition_by} ORDER BY step)",
            total=f"sum(n) OVER ({partition_by})",
        ),
    )
    bound_exprs = {}
    for name, min_spread in min_spreads.items():
        q1, q3 = (
            f"min(step / {_HISTOGRAM_RESOLUTION}) FILTER (WHERE measure = '{name}' AND 4 * upto >= {k} * total)"
            for k in (1, 3)
        )
        margin = f"{rules.fence} * greatest({q3} - {q1}, {min_spread})"
        bound_exprs[f"low_{name}"] = f"expm1({q1} - {margin})"
        bound_exprs[f"high_{name}"] = f"expm1({q3} + {margin})"
    eligible_df = cumulative_df.filter(f"total >= {rules.min_group} OR kind = 'corpus'")
    return eligible_df.groupBy("kind", "name").agg(*aliased_columns(**bound_exprs))


def _compute_metrics(chunk: pa.RecordBatch, encoders: list[Encoder]) -> tasks.Columns:
    texts = encode_utf8(chunk["text"])
    words = Words.of(chunk["text"]).single_spaced()
    data = np.frombuffer(words.data, np.uint8)
    n_continuation_bytes = np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), words.origins
    )
    word_chars = np.diff(words.origins - n_continuation_bytes) - words.counts
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    columns = docs.chunk_to_columns(chunk) | {
        "script": _detect_scripts(words),
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
    }
    for index, encoder in enumerate(encoders):
        ids, tokens_per_word = encoder.encode_words(words)
        n_tokens = ragged.segment_sums(tokens_per_word, words.bounds)
        totals = {
            "chars_per_token": word_chars,
            "byte_fallback": ragged.segment_sums(
                encoder.is_byte_fallback[ids], ragged.lengths_to_bounds(n_tokens)
            ),
            "entropy": _weighted_entropy(ids, n_tokens),
        }
        for name, total in totals.items():
            columns[f"{name}_{index}"] = pa.array(
                total / n_tokens.clip(1), mask=n_tokens == 0
            )
    return columns


def _detect_scripts(words: Words) -> np.ndarray:
    """Return each text's dominant script, based on the first byte of each word."""
    script_names = np.array([_FALLBACK_SCRIPT, *SCRIPT_LEAD_BYTES])
    script_by_byte = np.zeros(256, np.int64)
    for index, lead_bytes in enumerate(SCRIPT_LEAD_BYTES.values(), 1):
        script_by_byte[lead_bytes] = index
    flat_indices = (
        ragged.owners(words.counts) * len(script_names)
        + script_by_byte[words.first_bytes(1)]
    )
    votes = np.bincount(
        flat_indices, minlength=len(words.counts) * len(script_names)
    ).reshape(-1, len(script_names))
    votes[:, 0] = 0
    return script_names[votes.argmax(axis=1)]


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, text_indices = words.windows(REPEAT_WINDOW)
    salts = mix64(np.arange(len(words.counts), dtype=np.uint64))
    hashes = (
        hash_ngrams(words.hashes, REPEAT_WINDOW)[window_starts] ^ salts[text_indices]
    )
    candidates, labels = words.equal_windows(window_starts, REPEAT_WINDOW, hashes)
    groups = np.unique_all(text_indices[candidates] << 32 | labels)
    repeat_starts = window_starts[candidates[groups.counts[groups.inverse_indices] > 1]]
    return ragged.segment_sums(
        ragged.span_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.bounds,
    )


def _weighted_entropy(ids: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return each text's sum of normalised segment entropies, weighted by segment length."""
    n_segments = -(-n_tokens // ENTROPY_TOKENS)
    text_indices = ragged.owners(n_segments)
    segment_indices = ragged.concat_ranges(0, n_segments)
    lengths = (n_tokens[text_indices] + segment_indices) // n_segments[text_indices]
    sorted_keys = np.sort(ragged.owners(lengths) << 32 | ids)
    run_starts, counts = ragged.find_runs(sorted_keys)
    run_starts = run_starts[counts > 1]
    counts = counts[counts > 1]
    entropy_deficit = np.bincount(
        sorted_keys[run_starts] >> 32, counts * np.log(counts), len(lengths)
    )
    return ragged.segment_sums(
        lengths - entropy_deficit / np.log(lengths.clip(2)),
        ragged.lengths_to_bounds(n_segments),
    )
