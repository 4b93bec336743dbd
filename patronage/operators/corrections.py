"""Detect manually entered sales and cancellations that are bookkeeping corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import epoch_seconds, money_sum, aliased_columns
from patronage.operators.transactions import (
    IS_CANCELLATION,
    IS_IDENTIFIED,
    IS_MERCHANDISE,
    IS_SALE,
)
from patronage.settings import DEFAULT_SETTINGS, LedgerRules

# Break timestamp ties by invoice number; sales and cancellations share one number sequence.
_ENTRY_SORT_KEY = "struct(invoice_ts, try_cast(regexp_extract(invoice, '[0-9]+', 0) AS bigint), invoice)"


def find_correction_chains(
    lines: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> DataFrame:
    """Find chains where an amount is manually entered, reversed and re-entered for one customer.

    Manual entries are sessionized by customer and absolute amount, using the configured maximum
    gap. A session is a chain if it switches between sale and cancellation at least twice; a single
    sale and its refund are normal activity. At most one sale per chain is treated as intended, and
    none if there are at least as many cancellations as sales. ``overstated_sales`` and all of
    ``return_value`` are the excess recorded in the ledger, and a non-zero ``net_distortion`` is a
    residual error in the customer's monetary value.
    """
    max_gap = f"INTERVAL {int(rules.correction_gap_minutes)} MINUTES"
    window_clause = "OVER (PARTITION BY customer_id, amount ORDER BY slot)"
    # Lines in the same gap-sized time bucket always belong to the same session. Pre-aggregating
    # limits the window functions to one row per bucket, even for high-volume customers.
    time_buckets = (
        _merge_runs(_get_manual_entry_runs(lines, rules), "slot")
        .selectExpr(
            "*",
            f"opening.invoice_ts - lag(closing.invoice_ts) {window_clause} AS pause",
        )
        .selectExpr("*", f"count_if(pause > {max_gap}) {window_clause} AS chain")
    )
    return (
        _merge_runs(time_buckets, "chain")
        .filter("first_sale < last_cancellation AND first_cancellation < last_sale")
        .selectExpr(
            "customer_id",
            "amount",
            "opening.invoice_ts AS started_ts",
            "closing.invoice_ts AS ended_ts",
            "opening.invoice AS first_invoice",
            "closing.invoice AS last_invoice",
            "sale_lines",
            "cancellation_lines",
            "gross_value",
            "return_value",
            "gross_value - return_value AS net_value",
            "IF(sale_lines > cancellation_lines, amount, 0) AS intended_value",
            "gross_value - intended_value AS overstated_sales",
            "net_value - intended_value AS net_distortion",
        )
    )


def _get_manual_entry_runs(lines: DataFrame, rules: LedgerRules) -> DataFrame:
    """Return each manual entry as a single-line run with its time bucket (``slot``)."""
    return (
        lines.filter(F.col("stock_code").isin(*rules.hand_keyed_codes))
        .filter(f"{IS_IDENTIFIED} AND {IS_MERCHANDISE} AND line_value <> 0")
        .select(
            "customer_id",
            *aliased_columns(
                amount="abs(line_value)",
                slot=F.floor(
                    epoch_seconds("invoice_ts") / (60 * rules.correction_gap_minutes)
                ),
                sale_lines=f"int({IS_SALE})",
                cancellation_lines=f"int({IS_CANCELLATION})",
                gross_value=f"IF({IS_SALE}, line_value, 0)",
                return_value=f"IF({IS_CANCELLATION}, -line_value, 0)",
                first_sale=f"IF({IS_SALE}, {_ENTRY_SORT_KEY}, NULL)",
                last_sale="first_sale",
                first_cancellation=f"IF({IS_CANCELLATION}, {_ENTRY_SORT_KEY}, NULL)",
                last_cancellation="first_cancellation",
            ),
        )
    )


def _merge_runs(runs: DataFrame, group_col: str) -> DataFrame:
    """Aggregate runs by customer, amount and ``group_col``."""
    return runs.groupBy("customer_id", "amount", group_col).agg(
        *aliased_columns(
            sale_lines="sum(sale_lines)",
            cancellation_lines="sum(cancellation_lines)",
            gross_value=money_sum("gross_value"),
            return_value=money_sum("return_value"),
            first_sale="min(first_sale)",
            last_sale="max(last_sale)",
            first_cancellation="min(first_cancellation)",
            last_cancellation="max(last_cancellation)",
            opening="least(min(first_sale), min(first_cancellation))",
            closing="greatest(max(last_sale), max(last_cancellation))",
        )
    )
