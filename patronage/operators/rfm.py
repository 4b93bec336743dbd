"""Recency, frequency and monetary (RFM) measures for buyers (customers with at least one sale)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import date_literal
from patronage.functions.frames import scalar

MEASURES = ("recency_days", "frequency", "monetary")
RFM_COLUMNS = (
    "customer_id",
    "country",
    "first_purchase_date",
    "last_purchase_date",
    "snapshot_date",
    *MEASURES,
)
EXCLUDED_COLUMNS = (
    "customer_id",
    "country",
    "order_count",
    "cancellation_order_count",
    "item_count",
    "return_value",
    "net_revenue",
)
# Customer table columns required to compute the RFM measures.
RFM_INPUT_COLUMNS = (
    "customer_id",
    "last_purchase_date",
    "sale_order_count",
    "net_revenue",
)
IS_BUYER = "sale_order_count > 0"


def last_day(lines: DataFrame) -> date | None:
    """Return the latest invoice date, or None if the ledger is empty.

    Considers all transaction types, including lines without a customer ID.
    """
    return scalar(lines, "date(max(invoice_ts))")


def get_snapshot_date(end_date: date | None) -> date | None:
    """Return the day after the ledger's ``end_date``, so that recency is never 0."""
    return end_date and end_date + timedelta(days=1)


def compute_rfm(customers: DataFrame, snapshot: date | None) -> DataFrame:
    """Filter the customer table to buyers and add the RFM measures.

    Recency is calendar days since the last sale, frequency counts sale invoices, and monetary
    value is net revenue, which may be zero or negative.
    """
    return (
        customers.filter(IS_BUYER)
        .withColumn("snapshot_date", date_literal(snapshot))
        .selectExpr(
            "*",
            "datediff(snapshot_date, date(last_purchase_date)) AS recency_days",
            "sale_order_count AS frequency",
            "net_revenue AS monetary",
        )
    )


def excluded_customers(customers: DataFrame) -> DataFrame:
    """Return customers who cannot be scored because they have only cancellations or free items."""
    reason = F.lit("no_sale_orders_cancellation_only").alias("exclusion_reason")
    return customers.filter(f"NOT {IS_BUYER}").select(*EXCLUDED_COLUMNS, reason)
