"""Daily purchase histories for the lifetime-value models, split into calibration and holdout."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    date_literal,
    money_per_unit,
    money_sum,
    aliased_columns,
)
from patronage.functions.frames import materialize, scalar
from patronage.operators.transactions import (
    IS_PURCHASE,
    line_count_expr,
    filter_by_period,
)
from patronage.settings import DEFAULT_SETTINGS, Cutoff, LifetimeSettings

CALIBRATION_COLUMNS = ("frequency_cal", "recency_cal", "t_cal", "monetary_value_cal")


def purchases(
    lines: DataFrame, until: Cutoff, after: Cutoff | None = None
) -> DataFrame:
    """Return the sale lines of identified customers in a period. Returns are not netted."""
    return filter_by_period(lines.filter(IS_PURCHASE), until, after)


def purchase_days(
    sales: DataFrame, excluded_sales: DataFrame | None = None
) -> DataFrame:
    """Sum purchase value by customer and calendar day.

    Lines in ``excluded_sales`` are subtracted, and days with no remaining lines are dropped.
    """
    day_expr = "date(invoice_ts) AS day"
    signed_lines = sales.selectExpr("customer_id", day_expr, "1 AS lines", "line_value")
    if excluded_sales is not None:
        signed_lines = signed_lines.union(
            excluded_sales.selectExpr("customer_id", day_expr, "-1", "-line_value")
        )
    return (
        signed_lines.groupBy("customer_id", "day")
        .agg(*aliased_columns(lines="sum(lines)", value="sum(line_value)"))
        .filter("lines > 0")
        .drop("lines")
    )


def summarise_purchase_days(purchase_days: DataFrame) -> DataFrame:
    """Aggregate to one row per customer, enough to derive model inputs for any later cutoff."""
    return purchase_days.groupBy("customer_id").agg(
        *aliased_columns(
            first_day="min(day)",
            last_day="max(day)",
            days="count(*)",
            first_day_value="min_by(value, day)",
            total_value="sum(value)",
        )
    )


def build_model_inputs(
    histories: DataFrame, as_of_date: date | None, acquired: str = "first_day"
) -> DataFrame:
    """Add the four calibration columns as of ``as_of_date`` and exclude the first cohort.

    The columns are the number of repeat purchase days, the days from the first purchase to the
    last one and to ``as_of_date``, and the mean value per repeat day (0 if there are none).
    Customers ``acquired`` in the earliest month are excluded because their true first purchase may
    predate the ledger.
    """
    cohort = F.trunc(F.expr(acquired), "month")
    first_cohort = date_literal(scalar(histories, F.min(cohort)))
    mean_repeat_value = money_per_unit("total_value - first_day_value", "days - 1")
    return histories.filter(cohort > first_cohort).select(
        "*",
        *aliased_columns(
            frequency_cal="days - 1",
            recency_cal="datediff(last_day, first_day)",
            t_cal=F.datediff(date_literal(as_of_date), "first_day"),
            monetary_value_cal=F.coalesce(mean_repeat_value, F.lit(0.0)),
        ),
    )


def calibration(
    lines: DataFrame, cutoff: Cutoff = DEFAULT_SETTINGS.lifetime.cutoff
) -> DataFrame:
    """Apply ``build_model_inputs`` to the customers' purchase histories up to the cutoff."""
    histories = summarise_purchase_days(purchase_days(purchases(lines, cutoff)))
    return build_model_inputs(materialize(histories), cutoff.day)


def build_calibration_excluding(
    lines: DataFrame, excluded_sales: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Build ``calibration`` without ``excluded_sales``, adding their value as ``removed_value``.

    An excluded sale still counts when determining whether a customer is in the first cohort.
    """
    excluded_totals = excluded_sales.groupBy("customer_id").agg(
        *aliased_columns(
            removed_value="sum(line_value)", first_removed="date(min(invoice_ts))"
        )
    )
    histories = summarise_purchase_days(
        purchase_days(purchases(lines, cutoff), excluded_sales)
    )
    all_customers = materialize(histories.join(excluded_totals, "customer_id", "full"))
    return (
        build_model_inputs(
            all_customers, cutoff.day, acquired="least(first_day, first_removed)"
        )
        .filter("days > 0")
        .withColumn("removed_value", F.expr("coalesce(removed_value, 0)"))
    )


def holdout_actuals(lines: DataFrame, cutoff: Cutoff, holdout_end: Cutoff) -> DataFrame:
    """Aggregate each customer's actual purchases after the cutoff and up to ``holdout_end``."""
    return (
        purchases(lines, until=holdout_end, after=cutoff)
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                frequency_holdout="count(DISTINCT date(invoice_ts))",
                monetary_value_holdout=money_per_unit(
                    "sum(line_value)", line_count_expr(lines)
                ),
                actual_holdout_orders="count(DISTINCT invoice)",
                actual_holdout_revenue=money_sum("line_value"),
            )
        )
    )


def with_actuals(customers: DataFrame, actuals: DataFrame, *columns: str) -> DataFrame:
    """Join ``holdout_actuals`` columns; no purchases is an observed 0, not a null."""
    joined = customers.join(
        actuals.select("customer_id", *columns), "customer_id", "left"
    )
    return joined.withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in columns}
    )


def calibration_holdout(
    lines: DataFrame, periods: LifetimeSettings = DEFAULT_SETTINGS.lifetime
) -> DataFrame:
    """Join the calibration columns with the holdout's purchase-day count and mean line value."""
    return with_actuals(
        calibration(lines, periods.cutoff).select("customer_id", *CALIBRATION_COLUMNS),
        holdout_actuals(lines, periods.cutoff, periods.holdout_end),
        "frequency_holdout",
        "monetary_value_holdout",
    ).withColumn(
        "duration_holdout", F.lit((periods.holdout_end.day - periods.cutoff.day).days)
    )
