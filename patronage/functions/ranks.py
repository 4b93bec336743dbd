"""Exact distributed ranking for datasets of any size.

A window over an entire population runs in a single task. Instead, values are split into ranges at
approximate quantiles; each range is ranked independently and offset by the size of the preceding
ranges. A heavily skewed value is always a boundary and gets its own range. The size of that range
already determines its rank, so its rows need not be co-located and are salted across all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.quantiles import Number, sql_number

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 16384
_SAMPLED_ROWS_PER_RANGE = 100


def with_rank_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    weights: Mapping[str, str],
    row_id: str | None,
) -> DataFrame:
    """Add the weight below each row's value, tied with it, and in total for its ``by`` group.

    For each column and named weight expression, adds a struct ``<column>_<weight>`` with the
    fields ``below``, ``tied`` and ``total``. Values must not be null, and ``by`` must have low
    cardinality. ``row_id`` distinguishes rows with equal values so that they can be salted; pass
    ``None`` for a DataFrame that is known to be small, which is ranked with a plain window.
    """
    if row_id is None:
        return df.withColumns(
            {
                f"{column}_{name}": _rank_stats_struct(
                    *_below_and_tied_exprs(column, weight, by),
                    f"sum({weight}) OVER (PARTITION BY {by})",
                )
                for column in columns
                for name, weight in weights.items()
            }
        )

    ranked_df = df
    for column, boundaries in zip(
        columns, _sample_range_boundaries(df, columns), strict=True
    ):
        value_range = _range_id(column, boundaries)
        range_weights_df = _range_weights(
            df.withColumn("value_range", value_range), by, weights
        )
        is_boundary = "value_range % 2 = 1"
        rank_stats = {}
        for name, weight in weights.items():
            below, tied = _below_and_tied_exprs(
                column, weight, f"{by}, value_range, spread"
            )
            rank_stats[f"{column}_{name}"] = _rank_stats_struct(
                f"{name}_before + IF({is_boundary}, 0, {below})",
                f"IF({is_boundary}, {name}_within, {tied})",
                f"{name}_total",
            )
        ranked_df = (
            ranked_df.withColumn("value_range", value_range)
            .withColumn("spread", F.expr(f"IF({is_boundary}, xxhash64({row_id}), 0)"))
            .join(F.broadcast(range_weights_df), [by, "value_range"], "left")
            .select(*ranked_df.columns, *aliased_columns(**rank_stats))
        )
    return ranked_df


def centred_rank(stats_col: str) -> str:
    """Return a SQL expression for a value's average rank minus the mean of all ranks."""
    return f"({stats_col}.below + ({stats_col}.tied - {stats_col}.total) / 2)"


def _rank_stats_struct(below: str, tied: str, total: str) -> Column:
    return F.expr(f"named_struct('below', {below}, 'tied', {tied}, 'total', {total})")


def _below_and_tied_exprs(
    column: str, weight: str, partition_by: str
) -> tuple[str, str]:
    window_prefix = (
        f"sum({weight}) OVER (PARTITION BY {partition_by} ORDER BY {column} RANGE"
    )
    tied = f"{window_prefix} CURRENT ROW)"
    return f"{window_prefix} UNBOUNDED PRECEDING) - {tied}", tied


def _sample_range_boundaries(
    df: DataFrame, columns: Sequence[str]
) -> list[list[Number]]:
    """Return boundaries that split each column into ranges of similar size.

    Boundaries only affect load balancing, never the ranks, so a bounded sample is sufficient.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(_RANGES_PER_PARTITION * num_partitions, _MAX_RANGES)
    sample_size = _SAMPLED_ROWS_PER_RANGE * num_ranges
    sample_df = df.sample(sample_size / max(df.count(), sample_size), seed=0)
    probabilities = ", ".join(sql_number(i / num_ranges) for i in range(1, num_ranges))
    quantile_exprs = [
        f"percentile_approx({column}, array({probabilities}), {4 * num_ranges})"
        for column in columns
    ]
    return [
        sorted(set(boundaries or [0]))
        for boundaries in sample_df.selectExpr(*quantile_exprs).collect()[0]
    ]


def _range_id(column: str, boundaries: Sequence[Number]) -> Column:
    """Return twice the number of boundaries below the value, plus 1 if it is itself a boundary.

    The boundaries are counted by binary search.
    """
    boundary_array = f"array({', '.join(map(sql_number, boundaries))})"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    return F.expr(f"""aggregate(
            array({strides}), 0,
            (i, stride) -> IF(get({boundary_array}, i + stride - 1) < {column}, i + stride, i),
            i -> 2 * i + IF(get({boundary_array}, i) = {column}, 1, 0))""")


def _range_weights(df: DataFrame, by: str, weights: Mapping[str, str]) -> DataFrame:
    """Compute the weight within and before each range, and the total for its group.

    Returns at most ``2 * _MAX_RANGES`` rows per group.
    """
    agg_exprs = {f"{name}_within": f"sum({weight})" for name, weight in weights.items()}
    window_exprs = {}
    for name in weights:
        window_prefix = f"sum({name}_within) OVER (PARTITION BY {by}"
        window_exprs[f"{name}_before"] = (
            f"{window_prefix} ORDER BY value_range) - {name}_within"
        )
        window_exprs[f"{name}_total"] = f"{window_prefix})"
    return (
        df.groupBy(by, "value_range")
        .agg(*aliased_columns(**agg_exprs))
        .select("*", *aliased_columns(**window_exprs))
    )
