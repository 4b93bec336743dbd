"""Descriptive reports on scored buyers."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    ALL,
    explode_with_total,
    money_per_unit,
    money_sum,
    aliased_columns,
    percent,
)
from patronage.functions.describe import describe
from patronage.functions.frames import coalesce_report, fill_missing_keys
from patronage.operators.segments import SCORES, get_score_combinations, segment_label
from patronage.settings import DEFAULT_SETTINGS, ReportingSettings, ScoringSettings

METRICS = {"recency": "recency_days", "frequency": "frequency", "monetary": "monetary"}


def _aggregate_buyers_and_revenue(segments: DataFrame, *keys: str) -> DataFrame:
    return segments.groupBy(*keys).agg(
        *aliased_columns(customers="count(*)", revenue=money_sum("monetary"))
    )


def segment_revenue(
    segments: DataFrame, scoring: ScoringSettings = DEFAULT_SETTINGS.scoring
) -> DataFrame:
    """Return buyer count, net revenue and their percentages per segment, including empty segments."""
    totals = fill_missing_keys(
        _aggregate_buyers_and_revenue(segments, "segment"),
        "display_order int, segment string",
        enumerate(scoring.segments, start=1),
        zero=["customers", "revenue"],
    )
    return coalesce_report(totals).select(
        "display_order",
        "segment",
        "customers",
        "revenue",
        *aliased_columns(
            pct_of_customers=percent("customers", "sum(customers) OVER ()"),
            pct_of_revenue=percent("revenue", "sum(revenue) OVER ()"),
        ),
    )


def build_score_grid(
    segments: DataFrame, scoring: ScoringSettings = DEFAULT_SETTINGS.scoring
) -> DataFrame:
    """Return the segment, buyer count and revenue for every score combination."""
    score_grid = fill_missing_keys(
        _aggregate_buyers_and_revenue(segments, *SCORES),
        "r_score int, f_score int, m_score int",
        get_score_combinations(scoring),
        zero=["customers", "revenue"],
    )
    return score_grid.select(
        *SCORES, segment_label(scoring).alias("segment"), "customers", "revenue"
    )


def compute_score_distribution(segments: DataFrame) -> DataFrame:
    """Return the buyer count, percentage of buyers and value range per measure and score."""
    metric_structs = ", ".join(
        f"named_struct('metric', '{metric}', 'score', {score}, 'value', double({column}))"
        for (metric, column), score in zip(METRICS.items(), SCORES, strict=True)
    )
    bin_stats = (
        segments.selectExpr(f"inline(array({metric_structs}))")
        .groupBy("metric", "score")
        .agg(
            *aliased_columns(
                lowest="min(value)", highest="max(value)", customers="count(*)"
            )
        )
    )
    customer_pct = percent("customers", "sum(customers) OVER (PARTITION BY metric)")
    return coalesce_report(bin_stats).withColumn("pct_of_customers", customer_pct)


def compute_kpi_overview(
    customers: DataFrame,
    buyers: DataFrame,
    reporting: ReportingSettings = DEFAULT_SETTINGS.reporting,
) -> DataFrame:
    """Return a single row with the five headline KPIs.

    ``total_orders`` includes cancellation invoices and customers without a sale, while the average
    order value divides by sale invoices only.
    """
    order_counts = customers.select("order_count", "sale_order_count")
    kpi_inputs = order_counts.unionByName(
        buyers.select("recency_days", "monetary"), allowMissingColumns=True
    )
    active_count_expr = f"count_if(recency_days <= {reporting.active_days})"
    return kpi_inputs.agg(
        *aliased_columns(
            total_customers="count(monetary)",
            total_revenue=money_sum("monetary"),
            total_orders="coalesce(sum(order_count), 0)",
            aov=money_per_unit("sum(monetary)", "sum(sale_order_count)"),
            pct_active_90d=percent(active_count_expr, "count(monetary)"),
        )
    )


def unpivot_measures_by_segment(segments: DataFrame) -> DataFrame:
    """Unpivot the RFM measures into ``segment``, ``metric`` and ``value`` rows.

    Each buyer appears under both their own segment and the total label.
    """
    metric_columns = {
        metric: F.col(column).cast("double") for metric, column in METRICS.items()
    }
    wide_df = segments.select(
        *aliased_columns(segment=explode_with_total("segment"), **metric_columns)
    )
    return wide_df.unpivot("segment", None, "metric", "value")


def describe_measures(
    segments: DataFrame, scoring: ScoringSettings = DEFAULT_SETTINGS.scoring
) -> DataFrame:
    """Return the count, spread and exact quartiles of each RFM measure, overall and per segment."""
    return fill_missing_keys(
        describe(unpivot_measures_by_segment(segments), ["segment", "metric"]),
        "segment string, metric string",
        product((ALL, *scoring.segments), METRICS),
        zero=["n"],
    )
