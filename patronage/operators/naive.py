"""Measure the impact of cleaning against a naive RFM baseline on all positive-quantity lines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    date_literal,
    money_sum,
    aliased_columns,
    percent,
)
from patronage.functions.frames import materialize
from patronage.functions.quantiles import quantile_literal, exact_quantile
from patronage.functions.ranks import with_rank_stats
from patronage.operators.segments import SCORED_COLUMNS, assign_segments
from patronage.operators.transactions import IS_IDENTIFIED
from patronage.settings import DEFAULT_SETTINGS, ScoringSettings


def compute_naive_rfm(ledger: DataFrame, snapshot: date | None) -> DataFrame:
    """Compute RFM measures from all identified lines with a positive quantity, of any line type."""
    value_expr = "line_value" if "line_value" in ledger.columns else "quantity * price"
    return (
        ledger.filter(f"{IS_IDENTIFIED} AND quantity > 0")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                recency_days=F.datediff(
                    date_literal(snapshot), F.expr("date(max(invoice_ts))")
                ),
                frequency="count(DISTINCT invoice)",
                monetary=money_sum(value_expr),
            )
        )
    )


def compute_naive_segments(
    ledger: DataFrame,
    snapshot: date | None,
    scoring: ScoringSettings = DEFAULT_SETTINGS.scoring,
) -> DataFrame:
    """Segment customers on the naive measures at the snapshot date, using their own bin edges."""
    measures = materialize(compute_naive_rfm(ledger, snapshot))
    return assign_segments(measures, scoring).selectExpr(*SCORED_COLUMNS)


def join_naive_rfm(clean_rfm: DataFrame, naive_rfm: DataFrame) -> DataFrame:
    """Left-join the naive measures and any scores onto the clean ones, prefixed with ``naive_``."""
    shared_columns = [name for name in SCORED_COLUMNS[1:] if name in naive_rfm.columns]
    prefixed = naive_rfm.selectExpr(
        "customer_id", *(f"{name} AS naive_{name}" for name in shared_columns)
    )
    return clean_rfm.selectExpr("customer_id", *shared_columns).join(
        prefixed, "customer_id", "left"
    )


def compute_cleaning_impact(comparison: DataFrame) -> DataFrame:
    """Return one row with the naive baseline's overstated revenue and misclassified customers."""
    pct_diffs = comparison.select(
        *aliased_columns(gap=percent("naive_monetary - monetary", "monetary"))
    )
    mismatch_count = "count_if(naive_segment IS DISTINCT FROM segment)"
    return comparison.agg(
        *aliased_columns(
            n_customers_compared="count(*)",
            total_naive_monetary=money_sum("naive_monetary"),
            total_correct_monetary=money_sum("monetary"),
            total_revenue_diff=money_sum("naive_monetary - monetary"),
            total_revenue_diff_pct=percent(
                "sum(naive_monetary - monetary)", "sum(monetary)"
            ),
            median_pct_diff_per_customer=quantile_literal(
                exact_quantile(pct_diffs, "gap", 0.5)
            ),
            n_segment_changed=mismatch_count,
            pct_segment_changed=percent(mismatch_count, "count(*)"),
        )
    )


def compute_value_rank_shift(comparison: DataFrame) -> DataFrame:
    """Rank customers by clean and naive value; a positive shift means the naive rank is better."""
    ranked = with_rank_stats(
        comparison.selectExpr(
            "customer_id", "monetary", "naive_monetary", "0 AS everyone"
        ),
        ["monetary", "naive_monetary"],
        by="everyone",
        weights={"buyers": "1"},
        row_id="customer_id",
    )

    def descending_rank_expr(stats_column: str) -> str:
        return f"1 + {stats_column}.total - {stats_column}.below - {stats_column}.tied"

    return ranked.select(
        "customer_id",
        "monetary",
        "naive_monetary",
        *aliased_columns(
            clean_rank=descending_rank_expr("monetary_buyers"),
            naive_rank=descending_rank_expr("naive_monetary_buyers"),
        ),
    ).withColumn("rank_shift", F.expr("clean_rank - naive_rank"))
