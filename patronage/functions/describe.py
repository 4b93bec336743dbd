"""Summary statistics with exact, interpolated quartiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import create_literal_table
from patronage.functions.quantiles import QUARTILES, exact_quantiles

STATISTICS = ("n", "mean", "std", "minimum", "p25", "p50", "p75", "maximum")


def describe(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``STATISTICS`` of the double column ``value``, by low-cardinality string keys."""
    quartiles_by_key = exact_quantiles(df, ["value"], QUARTILES, by)
    quartiles_df = create_literal_table(
        df.sparkSession,
        [
            (*key[:-1], *map(float, quartiles))
            for key, quartiles in quartiles_by_key.items()
        ],
        ", ".join(
            [*(f"{name} string" for name in by), "p25 double, p50 double, p75 double"]
        ),
    )
    stats_df = df.groupBy(*by).agg(
        *aliased_columns(
            n="count(value)",
            mean="avg(value)",
            std="stddev_samp(value) * int(min(value) < max(value))",
            minimum="min(value)",
            maximum="max(value)",
        )
    )
    # Both sides have one row per group.
    return stats_df.join(F.broadcast(quartiles_df), list(by), "left").select(
        *by, *STATISTICS
    )
