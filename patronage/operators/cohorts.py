"""Acquisition cohorts and their monthly retention.

The first cohort is *left-censored*: it also includes customers acquired before the ledger
starts, so new-buyer metrics exclude it.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import (
    date_literal,
    money_per_unit,
    month_start,
    calendar_months_between,
    aliased_columns,
    percent,
)
from patronage.functions.frames import (
    coalesce_report,
    complete_crosstab,
    scalar,
    fill_missing_keys,
)
from patronage.operators.rfm import IS_BUYER
from patronage.operators.transactions import (
    IS_IDENTIFIED,
    IS_MERCHANDISE,
    IS_PURCHASE,
    IS_SALE,
)
from patronage.settings import DEFAULT_SETTINGS, CohortSettings, ScoringSettings

# Flag the first cohort as oversized above this multiple of the next cohorts' mean size.
_OVERSIZE_RATIO = 2
_COMPARED_COHORTS = 5


def get_purchase_months(lines: DataFrame) -> DataFrame:
    """Return distinct customer-months with a sale. Returns, gifts and fees are not activity."""
    activity_month = month_start("invoice_ts").alias("activity_month")
    return lines.filter(IS_PURCHASE).select("customer_id", activity_month).distinct()


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Return ``get_purchase_months`` with each buyer's cohort and months since first purchase."""
    return (
        get_purchase_months(lines)
        .selectExpr(
            "*", "min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
        .withColumn(
            "months_since_first_purchase",
            calendar_months_between("cohort_month", "activity_month"),
        )
    )


def with_cohort(customers: DataFrame) -> DataFrame:
    """Filter customers to buyers and add ``cohort_month``, the month of their first sale."""
    return customers.filter(IS_BUYER).withColumn(
        "cohort_month", month_start("first_purchase_date")
    )


def cohort_assignment(lines: DataFrame) -> DataFrame:
    """Assign each buyer to a cohort by the month of their first sale."""
    first_month = month_start("min(invoice_ts)").alias("cohort_month")
    return lines.filter(IS_PURCHASE).groupBy("customer_id").agg(first_month)


def compute_cohort_sizes(assignments: DataFrame) -> DataFrame:
    """Count new buyers per month and flag whether the first cohort is oversized."""
    cohort_window = Window.orderBy("cohort_month")
    next_cohorts_mean = F.avg("cohort_size").over(
        cohort_window.rowsBetween(1, _COMPARED_COHORTS)
    )
    return (
        coalesce_report(
            assignments.groupBy("cohort_month").agg(
                *aliased_columns(cohort_size="count(*)")
            )
        )
        .select(
            "cohort_month",
            F.row_number().over(cohort_window).alias("cohort_no"),
            "cohort_size",
        )
        .withColumn(
            "censoring_ratio",
            F.expr("IF(cohort_no = 1, cohort_size, NULL)") / next_cohorts_mean,
        )
        .withColumn("oversized", F.col("censoring_ratio") > _OVERSIZE_RATIO)
    )


def _with_left_censored_flag(df: DataFrame) -> DataFrame:
    is_first_cohort = "cohort_month = min(cohort_month) OVER ()"
    return coalesce_report(df).selectExpr("*", f"{is_first_cohort} AS left_censored")


def compute_size_seasonality(sizes: DataFrame) -> DataFrame:
    """Compute the mean cohort size by month of year, excluding the first cohort."""
    return (
        _with_left_censored_flag(sizes)
        .filter("NOT left_censored")
        .groupBy(*aliased_columns(month_of_year="month(cohort_month)"))
        .agg(
            *aliased_columns(n_cohorts="count(*)", mean_cohort_size="avg(cohort_size)")
        )
    )


def retention_matrix(activity: DataFrame, last_day: date | None) -> DataFrame:
    """Count active buyers per cohort and month offset, in long format.

    Months with no purchases are 0. Months after ``last_day`` are unobserved and left null so
    that they do not bias averages downward.
    """
    buyer_counts = activity.groupBy("cohort_month", "months_since_first_purchase").agg(
        *aliased_columns(buyers="count(*)")
    )
    buyers_by_offset = (
        "map_from_entries(collect_list(struct(months_since_first_purchase, buyers)))"
    )
    return (
        coalesce_report(buyer_counts)
        .groupBy("cohort_month")
        .agg(*aliased_columns(active=buyers_by_offset))
        .withColumn("last_day", date_literal(last_day))
        .withColumn("age", calendar_months_between("cohort_month", "last_day"))
        .selectExpr("*", "max(age) OVER () AS oldest")
        .selectExpr("*", "explode(sequence(0, oldest)) AS month_offset")
        .selectExpr(
            "cohort_month",
            "month_offset",
            "active[0] AS cohort_size",
            "IF(month_offset <= age, coalesce(active[month_offset], 0), NULL) AS active_customers",
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def pivot_retention(retention: DataFrame, value: str) -> DataFrame:
    """Pivot to one row per cohort and one ``month_<offset>`` column per offset."""
    offsets = range(scalar(retention, "coalesce(max(month_offset), 0)") + 1)
    pivot_exprs = {
        f"month_{n}": f"max(IF(month_offset = {n}, {value}, NULL))" for n in offsets
    }
    return (
        coalesce_report(retention)
        .groupBy("cohort_month", "cohort_size")
        .agg(*aliased_columns(**pivot_exprs))
    )


def get_observed_cells(retention: DataFrame) -> DataFrame:
    """Return the observed retention cells, with ``left_censored`` flagging the first cohort."""
    return _with_left_censored_flag(retention).filter("retention_pct IS NOT NULL")


def build_retention_curves(
    retention: DataFrame, cohorts: CohortSettings = DEFAULT_SETTINGS.cohorts
) -> DataFrame:
    """Build data for two charts: full curves for selected cohorts and milestones for all."""
    chart_labels = F.array(
        F.when(F.col("cohort_month").isin(*cohorts.curve_cohorts), "curves"),
        F.when(F.col("month_offset").isin(*cohorts.milestones), "milestones"),
    )
    return get_observed_cells(retention).select(
        F.explode(F.array_compact(chart_labels)).alias("chart"),
        "cohort_month",
        "month_offset",
        "retention_pct",
        "left_censored",
    )


def compute_retention_milestones(
    retention: DataFrame, cohorts: CohortSettings = DEFAULT_SETTINGS.cohorts
) -> DataFrame:
    """Compute mean and median retention per milestone, weighting observed cohorts equally."""
    stats_by_offset = (
        get_observed_cells(retention)
        .groupBy("month_offset")
        .agg(
            *aliased_columns(
                n_cohorts="count(*)",
                mean_pct="avg(retention_pct)",
                median_pct="median(retention_pct)",
            )
        )
    )
    return fill_missing_keys(
        stats_by_offset, "month_offset int", cohorts.milestones, zero=["n_cohorts"]
    )


def with_cohort_age(df: DataFrame, day: date | None) -> DataFrame:
    """Add ``cohort_age_months``, the calendar months from ``cohort_month`` to ``day``."""
    return (
        df.withColumn("day", date_literal(day))
        .withColumn("cohort_age_months", calendar_months_between("cohort_month", "day"))
        .drop("day")
    )


def compute_segment_mix(members: DataFrame, snapshot: date | None) -> DataFrame:
    """Compute each cohort's segment distribution from buyers labelled with cohort and segment."""
    counts = members.groupBy("cohort_month", "segment").agg(
        *aliased_columns(customers="count(*)")
    )
    cohort_size = "sum(customers) OVER (PARTITION BY cohort_month)"
    return with_cohort_age(
        complete_crosstab(counts, "cohort_month", "segment"), snapshot
    ).select(
        "cohort_month",
        "segment",
        "cohort_age_months",
        "customers",
        *aliased_columns(pct_of_cohort=percent("customers", cohort_size)),
    )


def cohort_profile(
    members: DataFrame,
    snapshot: date | None,
    scoring: ScoringSettings = DEFAULT_SETTINGS.scoring,
) -> DataFrame:
    """Compute each cohort's age, mean monetary value and shares in the top and bottom segments."""
    top_segment, *_, bottom_segment = scoring.segments
    profile = (
        members.withColumns(
            {
                "best": F.col("segment") == top_segment,
                "worst": F.col("segment") == bottom_segment,
            }
        )
        .groupBy("cohort_month")
        .agg(
            *aliased_columns(
                customers="count(*)",
                pct_champions=percent("count_if(best)", "count(*)"),
                pct_hibernating=percent("count_if(worst)", "count(*)"),
                avg_monetary=money_per_unit("sum(monetary)", "count(*)"),
            )
        )
    )
    return _with_left_censored_flag(with_cohort_age(profile, snapshot))


def compute_tenure_adjusted_value(lines: DataFrame, last_day: date | None) -> DataFrame:
    """Compute cohort revenue per active and per observed customer-month, to control for age."""
    cohort_totals = (
        lines.filter(f"{IS_IDENTIFIED} AND {IS_MERCHANDISE}")
        .groupBy(
            "customer_id",
            month_start(f"IF({IS_SALE}, invoice_ts, NULL)").alias("sale_month"),
        )
        .agg(*aliased_columns(value="sum(line_value)"))
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                cohort_month="min(sale_month)",
                months="count(sale_month)",
                value="sum(value)",
            )
        )
        .filter("months > 0")
        .groupBy("cohort_month")
        .agg(
            *aliased_columns(
                customers="count(*)", revenue="sum(value)", active_months="sum(months)"
            )
        )
    )
    return (
        with_cohort_age(cohort_totals, last_day)
        .withColumn("observed_months", F.col("cohort_age_months") + 1)
        .drop("cohort_age_months")
        .withColumns(
            {
                "revenue_per_active_month": money_per_unit("revenue", "active_months"),
                "revenue_per_customer_month": money_per_unit(
                    "revenue", "customers * observed_months"
                ),
            }
        )
    )
