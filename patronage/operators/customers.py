"""Aggregate classified lines to one row per customer.

The table has three parts, each built from its own column-pruned scan, so a job computes only the
parts it needs. No step collects all of a customer's lines or invoices: each part pre-aggregates
by a finer key, and Spark then combines those rows with partial aggregation.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    epoch_seconds,
    money_per_unit,
    money_sum,
    aliased_columns,
)
from patronage.functions.describe import describe
from patronage.functions.frames import union_by_name, fill_missing_keys
from patronage.operators.transactions import (
    IS_CANCELLATION,
    IS_IDENTIFIED,
    IS_ORDER_LINE,
    IS_PURCHASE,
    IS_SALE,
    line_count_expr,
)

_DATES = ("first_purchase_date", "last_purchase_date")
_NUMBERS = (
    "order_count",
    "sale_order_count",
    "cancellation_order_count",
    "item_count",
    "gross_revenue",
    "return_value",
    "net_revenue",
    "active_months",
    "average_order_value",
)
CUSTOMER_COLUMNS = ("customer_id", "country", *_DATES, *_NUMBERS)


def customer_table(
    lines: DataFrame, columns: Collection[str] = CUSTOMER_COLUMNS
) -> DataFrame:
    """Compute each customer's country, purchase dates, orders, units, revenue and active months.

    Only customers with at least one sale, cancellation or free item are included.
    """
    customers = with_net_revenue(aggregate_orders(orders(lines)))
    if "country" in columns:
        customers = customers.join(_get_primary_countries(lines), "customer_id", "left")
    if "active_months" in columns:
        customers = customers.join(
            _count_active_months(lines), "customer_id", "left"
        ).fillna(0, "active_months")
    return customers.selectExpr(*(name for name in CUSTOMER_COLUMNS if name in columns))


def orders(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by customer and invoice; ``first_sale`` is null if none is a sale.

    Cancellations are identified by invoice prefix, so ``cancels`` applies to either all of an
    order's lines or none of them.
    """
    sale_ts = f"IF({IS_SALE}, invoice_ts, NULL)"
    return (
        lines.filter(f"{IS_IDENTIFIED} AND {IS_ORDER_LINE}")
        .groupBy("customer_id", "invoice")
        .agg(
            *aliased_columns(
                cancels=f"bool_or({IS_CANCELLATION})",
                first_sale=f"min({sale_ts})",
                last_sale=f"max({sale_ts})",
                quantity="sum(quantity)",
                value="sum(line_value)",
            )
        )
    )


def aggregate_orders(placed: DataFrame) -> DataFrame:
    """Aggregate the output of ``orders`` into per-customer purchase dates, counts and totals."""
    return placed.groupBy("customer_id").agg(
        *aliased_columns(
            first_purchase_date="min(first_sale)",
            last_purchase_date="max(last_sale)",
            order_count="count(*)",
            sale_order_count="count(first_sale)",
            cancellation_order_count="count_if(cancels)",
            item_count="sum(IF(cancels, 0, quantity))",
            gross_revenue=money_sum("value", "NOT cancels"),
            return_value=money_sum("-value", "cancels"),
        )
    )


def with_net_revenue(totals: DataFrame) -> DataFrame:
    """Add net revenue and average order value (net revenue per sale order)."""
    net_revenue = "gross_revenue - return_value"
    return totals.withColumns(
        {
            "net_revenue": F.expr(net_revenue),
            "average_order_value": money_per_unit(net_revenue, "sale_order_count"),
        }
    )


def _get_primary_countries(lines: DataFrame) -> DataFrame:
    """Return each customer's most frequent country over all lines, breaking ties alphabetically."""
    return (
        lines.filter(f"{IS_IDENTIFIED} AND country IS NOT NULL")
        .groupBy("customer_id", "country")
        .agg(*aliased_columns(lines=line_count_expr(lines)))
        .groupBy("customer_id")
        .agg(*aliased_columns(country="min(struct(-lines, country)).country"))
    )


def _count_active_months(lines: DataFrame) -> DataFrame:
    """Count the distinct calendar months in which each customer had a sale."""
    return (
        lines.filter(IS_PURCHASE)
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                active_months="count(DISTINCT trunc(date(invoice_ts), 'month'))"
            )
        )
    )


def with_change_type(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Mark each customer as inserted, updated or unchanged since an earlier customer table."""
    row_struct = f"struct({', '.join(CUSTOMER_COLUMNS)})"
    change_type = (
        F.when(F.expr("was IS NULL"), "inserted")
        .when(F.expr(f"was <=> {row_struct}"), "unchanged")
        .otherwise("updated")
    )
    joined = current.join(
        earlier.selectExpr("customer_id", f"{row_struct} AS was"), "customer_id", "left"
    )
    return joined.withColumn("change_kind", change_type).drop("was")


def describe_customers(customers: DataFrame) -> DataFrame:
    """Count, spread and quartiles of each column, with dates as seconds since 1970.

    The country has its number of distinct values and its most frequent one instead.
    """
    numeric_exprs = {name: epoch_seconds(name).cast("double") for name in _DATES}
    numeric_exprs |= {name: f"double({name})" for name in _NUMBERS}
    unpivoted = customers.select(*aliased_columns(**numeric_exprs)).unpivot(
        [], None, "column_name", "value"
    )
    numeric_stats = fill_missing_keys(
        describe(unpivoted, ["column_name"]), "column_name string", numeric_exprs, ["n"]
    )
    country_stats = (
        customers.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(*aliased_columns(n="count(*)"))
        .agg(
            *aliased_columns(
                column_name="'country'",
                n="coalesce(sum(n), 0)",
                n_distinct="count(*)",
                top_value="min_by(country, struct(-n, country))",
                top_count="max(n)",
            )
        )
    )
    return union_by_name([numeric_stats, country_stats])
