"""Approximate jobs that use sketches to reduce shuffling at the cost of a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import sketches
from patronage.plans.analysis import Analysis, read_classified_lines
from patronage.settings import DEFAULT_SETTINGS, Settings


def approx_rfm_segments(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment buyers using approximate quantile edges with a rank error of at most 0.01%."""
    return sketches.assign_approx_segments(
        Analysis.of(spark, data_dir, settings).buyers, settings.scoring
    )


def approx_rfm_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each RFM measure per segment."""
    return sketches.estimate_quantiles(Analysis.of(spark, data_dir, settings).segments)


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct invoice, customer and stock code counts by month and transaction type."""
    return sketches.approx_distinct_profile(
        read_classified_lines(spark, data_dir, settings)
    )


def approx_active_buyers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the rolling count of recently active buyers for each day."""
    analysis = Analysis.of(spark, data_dir, settings)
    return sketches.approx_active_buyers(
        analysis.lines, analysis.last_day, settings.reporting
    )
