"""Exact histogram of document lengths in tokens, and statistics derived from its suffix sums.

The corpus is tokenized once. Totals, quantiles and truncation loss at any context limit are then
computed from the histogram, which has at most ``sqrt(2 * tokens) + 1`` rows and is worth persisting.
"""

from collections.abc import Iterable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.llm import documents as docs
from patronage.llm import tasks
from patronage.llm.vocabulary import Vocabulary

# Suffix sums are computed within length buckets of this width. A text has fewer than 2**31 bytes,
# which bounds the number of buckets whose totals must be carried over.
_LENGTH_BUCKET_WIDTH = 1 << 14


def token_counts(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, without special tokens. Null text counts as 0."""

    def count_tokens(chunk: pa.RecordBatch) -> tasks.Columns:
        _, lengths = vocabulary.encoder().encode_texts(chunk["text"])
        return {"doc_id": chunk["doc_id"], "n_tokens": lengths}

    return tasks.map_chunks(
        docs.select_id_and_text(documents_df),
        count_tokens,
        "doc_id long, n_tokens long",
    )


def length_histogram(counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` value, as ``length``. Duplicate rows are all counted.

    ``n_docs`` counts the documents of exactly that length. ``docs_at_least`` and ``tokens_at_least``
    are cumulative sums over that length and all greater ones. ``truncated_tokens`` is the corpus size
    after truncating every document to that length, and ``share_at_most`` is the fraction of documents
    left intact. ``total_docs`` and ``total_tokens`` are the same on every row. Empty input produces
    no rows.
    """
    histogram_df = tasks.checkpoint(
        counts_df.groupBy(*aliased_columns(length="n_tokens")).agg(
            *aliased_columns(n_docs="count(*)")
        )
    ).select(
        "*",
        *aliased_columns(
            n_tokens="length * n_docs", band=f"length DIV {_LENGTH_BUCKET_WIDTH}"
        ),
    )
    descending_window = Window.orderBy(F.desc("band"))
    higher_buckets = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = histogram_df.groupBy("band").agg(
        *aliased_columns(docs="sum(n_docs)", tokens="sum(n_tokens)")
    )
    bucket_offsets = bucket_totals.select(
        "band",
        *aliased_columns(
            docs_above=F.sum("docs").over(higher_buckets),
            tokens_above=F.sum("tokens").over(higher_buckets),
            total_docs=F.sum("docs").over(all_buckets),
            total_tokens=F.sum("tokens").over(all_buckets),
        ),
    )
    within_bucket = "OVER (PARTITION BY band ORDER BY length DESC)"
    suffix_sums = aliased_columns(
        docs_at_least=f"nvl(docs_above, 0) + sum(n_docs) {within_bucket}",
        tokens_at_least=f"nvl(tokens_above, 0) + sum(n_tokens) {within_bucket}",
    )
    derived_columns = aliased_columns(
        truncated_tokens="total_tokens - tokens_at_least + length * docs_at_least",
        share_at_most="(total_docs - docs_at_least + n_docs) / total_docs",
    )
    return (
        histogram_df.join(F.broadcast(bucket_offsets), "band")
        .select(
            "length", "n_docs", "n_tokens", *suffix_sums, "total_docs", "total_tokens"
        )
        .select("*", *derived_columns)
    )


def context_limit_totals(histogram_df: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Count the truncated documents and the tokens kept and lost for each ``context_limit``."""
    limit_column = F.explode(F.lit(sorted(set(limits))).cast("array<long>")).alias(
        "context_limit"
    )
    over_limit_filter = "FILTER (WHERE length > context_limit)"
    long_docs, long_doc_tokens = (
        f"nvl(max({name}_at_least) {over_limit_filter}, 0)"
        for name in ("docs", "tokens")
    )
    lost_expr = f"{long_doc_tokens} - context_limit * {long_docs}"
    return (
        histogram_df.select("*", limit_column)
        .groupBy("context_limit")
        .agg(
            *aliased_columns(
                docs_cut=long_docs,
                tokens_kept=f"max(total_tokens) - ({lost_expr})",
                tokens_lost=lost_expr,
            )
        )
    )


def length_quantiles(histogram_df: DataFrame, quantiles: Iterable[float]) -> DataFrame:
    """Return, for each quantile ``share``, the smallest ``length`` covering that share of documents."""
    quantile_structs = []
    for quantile in sorted(set(quantiles)):
        if not 0 <= quantile <= 1:
            raise ValueError("a share lies between 0 and 1")
        numerator, denominator = (
            Fraction(quantile).limit_denominator(1_000_000).as_integer_ratio()
        )
        quantile_structs.append(
            f"struct({float(quantile)}D AS share, {numerator}L AS part, {denominator}L AS whole)"
        )
    return (
        histogram_df.selectExpr("*", f"inline(array({', '.join(quantile_structs)}))")
        .filter("(total_docs - docs_at_least + n_docs) * whole >= total_docs * part")
        .groupBy("share")
        .agg(*aliased_columns(length="min(length)"))
    )
