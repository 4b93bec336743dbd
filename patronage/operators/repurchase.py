"""Repurchase interval analysis and eligibility for the second-order incentive."""

from datetime import date

from pyspark.sql import DataFrame

from patronage.functions.columns import date_literal, aliased_columns
from patronage.functions.frames import coalesce_report
from patronage.operators.transactions import IS_PURCHASE
from patronage.settings import DEFAULT_SETTINGS, SecondOrderSettings

STATUS_DUE = "due"


def compute_second_order_status(
    lines: DataFrame,
    snapshot: date | None,
    incentive: SecondOrderSettings = DEFAULT_SETTINGS.second_order,
) -> DataFrame:
    """Return each buyer's first two order timestamps and their ``status`` on the snapshot date.

    An order's timestamp is that of its earliest sale line, and two orders may tie. Buyers with a
    second order are ``repeated``; the rest are ``waiting``, ``due`` or ``missed`` when the snapshot
    is before, within or after their incentive window. Each task keeps only a buyer's two earliest
    orders before the window shuffle, regardless of how many orders the buyer has.
    """
    order_ts_aggs = aliased_columns(
        first_order_ts="min(placed)",
        second_order_ts="max(IF(number = 2, placed, NULL))",
    )
    status_expr = (
        "CASE WHEN second_order_ts IS NOT NULL THEN 'repeated'"
        f" WHEN days_since_first < {incentive.first_day} THEN 'waiting'"
        f" WHEN days_since_first <= {incentive.last_day} THEN '{STATUS_DUE}' ELSE 'missed' END"
    )
    return (
        lines.filter(IS_PURCHASE)
        .groupBy("customer_id", "invoice")
        .agg(*aliased_columns(placed="min(invoice_ts)"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY customer_id ORDER BY placed) AS number",
        )
        .filter("number <= 2")
        .groupBy("customer_id")
        .agg(*order_ts_aggs)
        .withColumn("snapshot", date_literal(snapshot))
        .selectExpr(
            "* EXCEPT (snapshot)",
            "datediff(date(second_order_ts), date(first_order_ts)) AS days_to_second",
            "datediff(snapshot, date(first_order_ts)) AS days_since_first",
            f"{status_expr} AS status",
        )
    )


def compute_purchase_intervals(lines: DataFrame, last_day: date | None) -> DataFrame:
    """Return one row per buyer and purchase date, with ``wait_days`` until the next purchase.

    Each buyer's final interval is right-censored at the ledger's last day (``ended`` is false).
    """
    customer_window = "(PARTITION BY customer_id ORDER BY day)"
    return (
        lines.filter(IS_PURCHASE)
        .selectExpr("customer_id", "date(invoice_ts) AS day")
        .distinct()
        .selectExpr(
            "*",
            f"min(day) OVER {customer_window} AS first_day",
            f"lead(day) OVER {customer_window} AS next",
        )
        .withColumn("last_day", date_literal(last_day))
        .selectExpr(
            "customer_id",
            "day",
            "trunc(first_day, 'month') AS cohort_month",
            "day = first_day AS is_first",
            "datediff(nvl(next, last_day), day) AS wait_days",
            "next IS NOT NULL AS ended",
        )
    )


def compute_repurchase_curve(intervals: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier cumulative repurchase percentage by interval length in days.

    Takes the output of ``compute_purchase_intervals``. Right-censored intervals stay in the risk
    set (``waiting``) for their observed duration, so recent buyers do not bias the cycle length or
    repurchase rate downwards. Separate curves are computed for intervals after a ``first`` purchase,
    after a ``later`` purchase, and for the ``left_censored`` earliest cohort, whose true first
    purchase is unknown.
    """
    interval_counts = intervals.groupBy("cohort_month", "is_first", "wait_days").agg(
        *aliased_columns(ended="count_if(ended)", open="count_if(NOT ended)")
    )
    interval_type_expr = (
        "CASE WHEN cohort_month = min(cohort_month) OVER () THEN 'left_censored'"
        " WHEN is_first THEN 'first' ELSE 'later' END"
    )
    duration_window = "PARTITION BY wait_kind ORDER BY wait_days"
    log_survival_expr = f"sum(log1p(-repurchased / waiting)) OVER ({duration_window})"
    repurchase_rate_expr = (
        f"IF(repurchased = waiting, 1, 0 - expm1({log_survival_expr}))"
    )
    return (
        coalesce_report(interval_counts)
        .selectExpr("*", f"{interval_type_expr} AS wait_kind")
        .groupBy("wait_kind", "wait_days")
        .agg(*aliased_columns(repurchased="sum(ended)", still_open="sum(open)"))
        .selectExpr(
            "wait_kind",
            "wait_days",
            f"sum(repurchased + still_open) OVER ({duration_window} DESC) AS waiting",
            "repurchased",
            "still_open",
        )
        .selectExpr("*", f"100 * {repurchase_rate_expr} AS cumulative_repurchase_pct")
    )
