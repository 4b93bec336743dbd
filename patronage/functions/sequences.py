"""Running totals that stay distributed under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.frames import materialize


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``amount_col`` per key, and ``block``.

    Rows must be unique on ``keys`` and ``order_by``, and keys must not be null. Rows are range
    partitioned into blocks of similar size, so a skewed key spans many tasks. Only the first key of
    a block can start in an earlier block, so there is at most one carry-over row per block.
    """
    # Materialize so that both uses below see the same sampled partition boundaries.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = (
        partitioned_df.groupBy(*keys, "block")
        .agg(F.sum(amount_col).alias("carried"))
        .withColumn("carried", F.sum("carried").over(preceding_blocks_window))
        .filter("carried IS NOT NULL")
    )
    block_running_total = F.sum(amount_col).over(
        Window.partitionBy(*keys, "block").orderBy(*order_by)
    )
    return (
        partitioned_df.withColumn("running_total", block_running_total)
        .join(F.broadcast(carry_over_df), [*keys, "block"], "left")
        .withColumn("running_total", F.expr("running_total + coalesce(carried, 0)"))
        .drop("carried")
    )
