"""Ledger line classification, valuation and revenue reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    MONEY_TYPE,
    date_literal,
    money_sum,
    aliased_columns,
    percent,
    time_literal,
)
from patronage.functions.frames import coalesce_report, count_by_key, union_by_name
from patronage.operators.profiling import DUPLICATE_KEY
from patronage.settings import DEFAULT_SETTINGS, Cutoff, LedgerRules, ReportingSettings
from patronage.sources import schemas

# SQL predicates for classified lines.
IS_SALE = "transaction_type = 'sale'"
IS_CANCELLATION = "transaction_type = 'cancellation'"
IS_MERCHANDISE = "transaction_type IN ('sale', 'cancellation')"
IS_ORDER_LINE = "transaction_type IN ('sale', 'cancellation', 'free_item')"
IS_UNCLASSIFIED = "transaction_type = 'unclassified'"
IS_IDENTIFIED = "customer_id IS NOT NULL"
IS_PURCHASE = f"{IS_IDENTIFIED} AND {IS_SALE}"

_IS_FEE = "transaction_type = 'non_merchandise'"
_IS_EXCLUDED = "transaction_type IN ('bad_debt_adjustment', 'stock_correction', 'stock_inbound_no_customer')"


def classify_lines(
    ledger: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> DataFrame:
    """Add ``transaction_type`` and the signed ``line_value`` to a batch or streaming ledger.

    The first matching rule takes precedence, so a refunded fee is still classified as a fee. Lines
    are not deduplicated because repeat purchases are indistinguishable from duplicate records;
    ``dedup_impact`` reports the revenue affected.
    """
    schemas.require(ledger, schemas.LINE_SCHEMA, "ledger")
    stock_code = F.col("stock_code")
    transaction_type = (
        F.when(stock_code.isin(*rules.bad_debt_codes), "bad_debt_adjustment")
        .when(stock_code.isin(*rules.non_merchandise_codes), "non_merchandise")
        .when(F.col("invoice").startswith(rules.cancellation_prefix), "cancellation")
        .when(F.expr("quantity > 0 AND price > 0"), "sale")
        .when(F.expr("quantity < 0 AND price = 0"), "stock_correction")
        .when(F.expr(f"quantity > 0 AND price = 0 AND {IS_IDENTIFIED}"), "free_item")
        .when(F.expr("quantity > 0 AND price = 0"), "stock_inbound_no_customer")
        .otherwise("unclassified")
    )
    line_value = F.expr(f"CAST(quantity * price AS {MONEY_TYPE})")
    return ledger.withColumns(
        {"transaction_type": transaction_type, "line_value": line_value}
    )


def roll_up_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines with a customer ID across products, to roughly one row per invoice.

    The result can replace the lines in any customer-level analysis, since ``merged_lines`` records
    the number of source lines in each row.
    """
    group_keys = ["customer_id", "invoice", "invoice_ts", "country", "transaction_type"]
    aggregations = aliased_columns(
        quantity="sum(quantity)", line_value="sum(line_value)", merged_lines="count(*)"
    )
    grouped = lines.filter(IS_IDENTIFIED).groupBy(
        *group_keys, *aliased_columns(outgoing="quantity > 0")
    )
    return grouped.agg(*aggregations).drop("outgoing")


def line_count_expr(lines: DataFrame) -> str:
    """Return the SQL aggregate that counts source lines, before or after ``roll_up_lines``."""
    return "sum(merged_lines)" if "merged_lines" in lines.columns else "count(*)"


def filter_by_period(
    lines: DataFrame, until: Cutoff, after: Cutoff | None = None
) -> DataFrame:
    """Filter lines to the period from ``after`` (exclusive, optional) to ``until`` (inclusive).

    Parquet predicate pushdown does not apply to timestamps without a time zone, so lines
    partitioned by ``invoice_month`` are also filtered on that column for partition pruning.
    """
    lines = lines.filter(F.col("invoice_ts") <= time_literal(until.instant))
    partition_filter = F.col("invoice_month") <= date_literal(until.day)
    if after:
        lines = lines.filter(F.col("invoice_ts") > time_literal(after.instant))
        partition_filter &= F.col("invoice_month") >= date_literal(
            after.day.replace(day=1)
        )
    return (
        lines.filter(partition_filter)
        if ("invoice_month", "date") in lines.dtypes
        else lines
    )


def summarise_transaction_types(lines: DataFrame) -> DataFrame:
    """Return line count, distinct invoices and customers, quantity and value per transaction type."""
    # Two distinct counts in one aggregation would make a task hold several copies of every invoice.
    invoice_totals = lines.groupBy("transaction_type", "invoice").agg(
        *aliased_columns(
            lines="count(*)", quantity="sum(quantity)", value="sum(line_value)"
        )
    )
    type_totals = (
        union_by_name(
            [invoice_totals, lines.select("transaction_type", "customer_id").distinct()]
        )
        .groupBy("transaction_type")
        .agg(
            *aliased_columns(
                line_count="sum(lines)",
                unique_invoices="count(invoice)",
                unique_customers="count(customer_id)",
                total_quantity="sum(quantity)",
                total_value=money_sum("value"),
            )
        )
    )
    return coalesce_report(type_totals).select(
        "transaction_type",
        "line_count",
        *aliased_columns(pct_of_lines=percent("line_count", "sum(line_count) OVER ()")),
        "unique_invoices",
        "unique_customers",
        "total_quantity",
        "total_value",
    )


def _aggregate_revenue_tiers(lines: DataFrame, *period_columns: str) -> DataFrame:
    """Aggregate revenue tiers per period. ``reconciliation_diff`` is the value of unclassified lines."""
    type_totals = lines.groupBy(*period_columns, "transaction_type").agg(
        *aliased_columns(lines="count(*)", value="sum(line_value)")
    )
    reconciled_total_expr = (
        "net_merchandise_sales + non_merchandise_charges + excluded_non_revenue_total"
    )
    return (
        coalesce_report(type_totals)
        .groupBy(*period_columns)
        .agg(
            *aliased_columns(
                line_count="sum(lines)",
                naive_raw_total=money_sum("value"),
                gross_merchandise_sales=money_sum("value", IS_SALE),
                return_value=money_sum("-value", IS_CANCELLATION),
                net_merchandise_sales=money_sum("value", IS_MERCHANDISE),
                non_merchandise_charges=money_sum("value", _IS_FEE),
                excluded_non_revenue_total=money_sum("value", _IS_EXCLUDED),
            )
        )
        .selectExpr("*", f"{reconciled_total_expr} AS reconciled_total")
        .selectExpr("*", "naive_raw_total - reconciled_total AS reconciliation_diff")
    )


def revenue_tiers(
    lines: DataFrame, reporting: ReportingSettings = DEFAULT_SETTINGS.reporting
) -> DataFrame:
    """Return a single row with the overall revenue tiers and whether they reconcile to the raw total."""
    is_reconciled = F.abs("reconciliation_diff") < reporting.tie_out_tolerance
    return (
        _aggregate_revenue_tiers(lines)
        .drop("line_count")
        .withColumn("ties_out", is_reconciled)
    )


def compute_daily_tiers(lines: DataFrame) -> DataFrame:
    """Return line count and revenue tiers per invoice date. Totals are additive across batches."""
    dated_lines = lines.selectExpr("*", "date(invoice_ts) AS invoice_date")
    return _aggregate_revenue_tiers(dated_lines, "invoice_date").drop(
        "reconciled_total"
    )


def compute_monthly_totals(lines: DataFrame) -> DataFrame:
    """Return line counts and values per ``invoice_month``. Assumes only feed lines have a ``line_id``."""
    return lines.groupBy("invoice_month").agg(
        *aliased_columns(
            line_count="count(*)",
            feed_lines="count(line_id)",
            total_value=money_sum("line_value"),
            net_sales=money_sum("line_value", IS_MERCHANDISE),
        )
    )


def dedup_impact(lines: DataFrame) -> DataFrame:
    """Return a single row comparing sales revenue before and after deduplication."""
    return (
        count_by_key(lines.filter(IS_SALE), DUPLICATE_KEY)
        .agg(
            *aliased_columns(
                sale_lines="coalesce(sum(copies), 0)",
                duplicate_lines="coalesce(sum(IF(copies > 1, copies, 0)), 0)",
                distinct_lines="count(*)",
                revenue_all=money_sum("quantity * price * copies"),
                revenue_deduplicated=money_sum("quantity * price"),
            )
        )
        .withColumn("revenue_diff", F.expr("revenue_all - revenue_deduplicated"))
        .withColumn("revenue_diff_pct", percent("revenue_diff", "revenue_all"))
    )


def find_non_order_entities(lines: DataFrame) -> DataFrame:
    """Return invoices and customers that have only fees or adjustments and no order lines."""

    def find_without_orders(entity_kind: str, key_column: str) -> DataFrame:
        return (
            lines.filter(f"{key_column} IS NOT NULL")
            .groupBy(key_column)
            .agg(
                *aliased_columns(
                    line_count="count(*)",
                    total_value=money_sum("line_value", f"NOT {IS_ORDER_LINE}"),
                    has_order=f"bool_or({IS_ORDER_LINE})",
                )
            )
            .filter("NOT has_order")
            .select(
                *aliased_columns(
                    entity_kind=F.lit(entity_kind), entity_id=f"string({key_column})"
                ),
                "line_count",
                "total_value",
            )
        )

    return union_by_name(
        [
            find_without_orders("invoice", "invoice"),
            find_without_orders("customer", "customer_id"),
        ]
    )
