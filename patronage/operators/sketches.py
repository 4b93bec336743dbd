"""Approximate reports for routine use on very large ledgers, shuffling sketches instead of keys."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    ALL,
    MONEY_TYPE,
    date_literal,
    month_start,
    aliased_columns,
    percent,
)
from patronage.functions.quantiles import equal_bin_probabilities, sql_number
from patronage.operators.reporting import unpivot_measures_by_segment
from patronage.operators.segments import SCORED_COLUMNS, Edges, assign_segments
from patronage.operators.transactions import IS_PURCHASE
from patronage.settings import DEFAULT_SETTINGS, ReportingSettings, ScoringSettings

# 2**14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000


def _approx_percentile_expr(
    column: str, probabilities: Sequence[float | Fraction]
) -> str:
    probabilities_sql = ", ".join(sql_number(float(p)) for p in probabilities)
    return f"percentile_approx({column}, array({probabilities_sql}), {_PERCENTILE_ACCURACY})"


def assign_approx_segments(
    buyers: DataFrame, scoring: ScoringSettings = DEFAULT_SETTINGS.scoring
) -> DataFrame:
    """Assign segments using bin edges estimated in a single scan, and add the edges as columns."""

    def build_edges_expr(column: str, data_type: str) -> str:
        # The sketch stores doubles, so clamp edges to the column's range when casting back.
        clamped_edge = (
            f"greatest(min({column}), least(max({column}), CAST(edge AS {data_type})))"
        )
        percentiles_expr = _approx_percentile_expr(
            f"double({column})", equal_bin_probabilities(scoring.bins)
        )
        return f"transform({percentiles_expr}, edge -> {clamped_edge})"

    edges_df = buyers.selectExpr(
        build_edges_expr("recency_days", "int"),
        build_edges_expr("monetary", MONEY_TYPE),
    )
    edges = Edges(
        *(values or [0] * (scoring.bins - 1) for values in edges_df.collect()[0])
    )
    edge_columns = [
        f"CAST({sql_number(edge)} AS {data_type}) AS {measure}_edge_{edge_number}"
        for measure, data_type in (("recency", "double"), ("monetary", MONEY_TYPE))
        for edge_number, edge in enumerate(getattr(edges, measure), start=1)
    ]
    return assign_segments(buyers, scoring, edges).selectExpr(
        *SCORED_COLUMNS, *edge_columns
    )


def estimate_quantiles(segments: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each measure, overall and per segment."""
    probabilities = (0.25, 0.5, 0.75, 0.99)
    return (
        unpivot_measures_by_segment(segments)
        .groupBy("segment", "metric")
        .agg(
            *aliased_columns(
                n="count(*)",
                minimum="min(value)",
                found=_approx_percentile_expr("value", probabilities),
                maximum="max(value)",
            )
        )
        .selectExpr(
            "segment",
            "metric",
            "n",
            "minimum",
            *(f"found[{i}] AS p{round(100 * p)}" for i, p in enumerate(probabilities)),
            "maximum",
        )
    )


def approx_distinct_profile(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct invoices, customers and stock codes by month and type.

    Subtotals and the grand total merge the per-group HLL sketches, so the lines are read once and
    are not expanded by the cube.
    """
    # Hash string columns first because the sketch ignores empty strings.
    distinct_keys = {
        "invoices": "xxhash64(invoice)",
        "customers": "customer_id",
        "stock_codes": "xxhash64(stock_code)",
    }
    monthly_sketches = lines.groupBy(
        month_start("invoice_ts").alias("month"), "transaction_type"
    ).agg(
        *aliased_columns(
            lines="count(*)",
            **{
                name: f"hll_sketch_agg({key}, {_HLL_BITS})"
                for name, key in distinct_keys.items()
            },
        )
    )
    return (
        monthly_sketches.withColumn("invoice_month", F.date_format("month", "yyyy-MM"))
        .cube("invoice_month", "transaction_type")
        .agg(
            *aliased_columns(
                line_count="sum(lines)",
                **{
                    name: f"hll_sketch_estimate(hll_union_agg({name}))"
                    for name in distinct_keys
                },
            )
        )
        .fillna(ALL)
    )


def approx_active_buyers(
    lines: DataFrame,
    last_day: date | None,
    reporting: ReportingSettings = DEFAULT_SETTINGS.reporting,
) -> DataFrame:
    """Estimate daily counts of cumulative buyers and buyers with a sale in the rolling active window.

    Lines are aggregated to one HLL sketch per day, and the calendar is split into blocks of the
    window length. Any window spans a suffix of one block and a prefix of the next, so it needs a
    single union of two cumulative sketches instead of one union per day.
    """
    window_days = reporting.active_days
    daily_sketches = (
        lines.filter(IS_PURCHASE)
        .groupBy(*aliased_columns(sale_day="date(invoice_ts)"))
        .agg(*aliased_columns(sketch=f"hll_sketch_agg(customer_id, {_HLL_BITS})"))
    )
    day_before_next_sale = F.expr(
        "date_sub(lead(sale_day) OVER (ORDER BY sale_day), 1)"
    )
    calendar = (
        daily_sketches.withColumn(
            "until", F.coalesce(day_before_next_sale, date_literal(last_day))
        )
        .selectExpr("*", "explode(sequence(sale_day, until)) AS day")
        .selectExpr(
            "day",
            "IF(day = sale_day, sketch, NULL) AS sketch",
            f"(row_number() OVER (ORDER BY day) - 1) div {window_days} AS block",
        )
    )
    cumulative_union = "hll_union_agg(sketch, true) OVER"
    window_sketch_expr = (
        "coalesce(hll_union(earlier, since_block_start, true), since_block_start)"
    )
    return (
        calendar.selectExpr(
            "day",
            f"hll_sketch_estimate({cumulative_union} (ORDER BY day)) AS buyers_to_date",
            f"{cumulative_union} (PARTITION BY block ORDER BY day) AS since_block_start",
            f"{cumulative_union} (PARTITION BY block ORDER BY day DESC) AS until_block_end",
        )
        .selectExpr(
            "*",
            f"lag(until_block_end, {window_days - 1}) OVER (ORDER BY day) AS earlier",
        )
        .selectExpr(
            "date_add(day, 1) AS snapshot_date",
            "buyers_to_date",
            f"least(buyers_to_date, hll_sketch_estimate({window_sketch_expr})) AS active_buyers_90d",
        )
        .withColumn("pct_active_90d", percent("active_buyers_90d", "buyers_to_date"))
    )
