"""Sales cube of buyers, orders and revenue by month, country and segment, with all subtotals."""

from pyspark.sql import DataFrame

from patronage.functions.columns import (
    ALL,
    money_per_unit,
    money_sum,
    month_start,
    aliased_columns,
)
from patronage.functions.frames import coalesce_report
from patronage.operators.transactions import (
    IS_CANCELLATION,
    IS_IDENTIFIED,
    IS_MERCHANDISE,
    IS_SALE,
)

DIMENSIONS = ("invoice_month", "country_group", "segment")


def build_sales_cube(lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Aggregate sales and cancellations over every grouping set of the dimensions.

    ``buyers`` supplies ``country_group`` and ``segment``. ``grain`` lists the dimensions a row is
    grouped by; the others are set to ``ALL``. Buyers and orders are exact distinct counts.
    They can repeat only across months, so rollups over months count each in its first month. This
    makes all measures additive and avoids expanding every line into eight grouping sets.
    """
    revenue_aggs = aliased_columns(gross="sum(gross)", returned="sum(returned)")
    by_order = (
        lines.filter(f"{IS_IDENTIFIED} AND {IS_MERCHANDISE}")
        .groupBy("customer_id", "invoice", month_start("invoice_ts").alias("month"))
        .agg(
            *aliased_columns(
                sold=f"bool_or({IS_SALE})",
                gross=money_sum("line_value", IS_SALE),
                returned=money_sum("-line_value", IS_CANCELLATION),
            )
        )
        .select(
            "*",
            *aliased_columns(is_new=_is_first_month("sold", "customer_id, invoice")),
        )
    )
    by_buyer = (
        by_order.groupBy("customer_id", "month")
        .agg(
            *aliased_columns(orders="count_if(sold)", new_orders="count_if(is_new)"),
            *revenue_aggs,
        )
        .select(
            "*", *aliased_columns(is_new=_is_first_month("orders > 0", "customer_id"))
        )
    )
    base_cells = (
        by_buyer.join(buyers.select("customer_id", *DIMENSIONS[1:]), "customer_id")
        .groupBy(
            *aliased_columns(invoice_month="left(string(month), 7)"), *DIMENSIONS[1:]
        )
        .agg(
            *aliased_columns(
                buyers="count_if(orders > 0)", new_buyers="count_if(is_new)"
            ),
            *aliased_columns(orders="sum(orders)", new_orders="sum(new_orders)"),
            *revenue_aggs,
        )
    )
    measures = base_cells.columns[len(DIMENSIONS) :]
    cube = (
        coalesce_report(base_cells)
        .cube(*DIMENSIONS)
        .agg(*aliased_columns(**{m: f"sum({m})" for m in measures}))
    )
    grain_exprs = ", ".join(f"nvl2({name}, '{name}', NULL)" for name in DIMENSIONS)
    return cube.select(
        *aliased_columns(
            grain=f"nvl(nullif(concat_ws(',', {grain_exprs}), ''), 'total')"
        ),
        *aliased_columns(**{name: f"nvl({name}, '{ALL}')" for name in DIMENSIONS}),
        *aliased_columns(
            active_buyers="nvl2(invoice_month, buyers, new_buyers)",
            sale_orders="nvl2(invoice_month, orders, new_orders)",
            gross_revenue="gross",
            return_value="returned",
            net_revenue="gross - returned",
        ),
    ).withColumn("average_order_value", money_per_unit("net_revenue", "sale_orders"))


def _is_first_month(condition: str, partition_keys: str) -> str:
    return f"month = min(IF({condition}, month, NULL)) OVER (PARTITION BY {partition_keys})"
