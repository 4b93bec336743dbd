"""Combine segments with predicted customer lifetime value (CLV) and estimate revenue at risk.

A buyer is *covered* if the model predicts a value for them, including 0. All other buyers have a
null (unknown) value, which is excluded from sums, means and quantiles.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    explode_with_total,
    date_literal,
    money_sum,
    aliased_columns,
    percent,
)
from patronage.functions.frames import coalesce_report, fill_missing_keys
from patronage.functions.quantiles import (
    QUARTILES,
    quantile_literal,
    exact_quantile,
    exact_quantiles,
)
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Cutoff, TargetingSettings

FULL_MODEL = "full_bgnbd_gammagamma"
SINGLE_PURCHASE = "approximated_single_purchase"
NO_PREDICTION = "no_prediction"

VALUE_COLUMNS = (
    "customer_id",
    "segment",
    "recency_days",
    "frequency",
    "monetary",
    "rfm_score_sum",
    "prob_alive",
    "predicted_purchases",
    "clv_coverage",
    "predicted_clv_final",
)
_MODEL_STATUSES = (
    "modelled",
    "left_censored",
    "after_cutoff",
    "cutoff_day",
    "unexplained",
)


def customer_value(
    segments: DataFrame,
    scores: DataFrame,
    targeting: TargetingSettings = DEFAULT_SETTINGS.targeting,
) -> DataFrame:
    """Left-join predictions to all buyers, with ``clv_coverage`` indicating their reliability."""
    spend_col = (
        "first_day_value" if targeting.value_single_purchases else "monetary_value_cal"
    )
    predictions_df = scores.selectExpr(
        "customer_id",
        "frequency_cal",
        "prob_alive",
        "predicted_purchases",
        f"IF(frequency_cal > 0, '{FULL_MODEL}', '{SINGLE_PURCHASE}') AS clv_coverage",
        f"IF(frequency_cal > 0, predicted_clv, predicted_purchases * {spend_col})"
        " AS predicted_clv_final",
    )
    return segments.join(predictions_df, "customer_id", "left").fillna(
        {"clv_coverage": NO_PREDICTION}
    )


def summarise_coverage(value_df: DataFrame) -> DataFrame:
    """Aggregate buyer count, historical revenue and share of buyers by ``clv_coverage``."""
    totals_df = value_df.groupBy("clv_coverage").agg(
        *aliased_columns(customers="count(*)", historical_revenue=money_sum("monetary"))
    )
    coverage_labels = (FULL_MODEL, SINGLE_PURCHASE, NO_PREDICTION)
    summary_df = fill_missing_keys(
        totals_df,
        "clv_coverage string",
        coverage_labels,
        ["customers", "historical_revenue"],
    )
    customer_pct = percent("customers", "sum(customers) OVER ()")
    return coalesce_report(summary_df).withColumn("pct_of_customers", customer_pct)


def with_risk(
    value_df: DataFrame, targeting: TargetingSettings = DEFAULT_SETTINGS.targeting
) -> DataFrame:
    """Add ``is_at_risk``, ``clv_cap`` (a quantile over all covered buyers) and ``clv_capped``.

    Winsorising at the cap prevents a few outliers from dominating totals and rankings.
    """
    clv_col = "predicted_clv_final"
    return value_df.withColumns(
        {
            "is_at_risk": F.col("segment").isin(*targeting.at_risk_segments),
            "clv_cap": quantile_literal(
                exact_quantile(value_df, clv_col, targeting.cap_quantile)
            ),
        }
    ).withColumn("clv_capped", F.expr(f"IF({clv_col} > clv_cap, clv_cap, {clv_col})"))


def revenue_at_risk(population: DataFrame) -> DataFrame:
    """Return a one-row summary of the historical and predicted value of at-risk buyers.

    ``population`` is the output of ``with_risk``.
    """

    def sum_or_zero(column: str) -> str:
        return f"coalesce(sum({column}), 0)"

    def sum_at_risk(column: str) -> str:
        return sum_or_zero(f"IF(is_at_risk, {column}, NULL)")

    raw_col = "predicted_clv_final"
    capped_col = "clv_capped"
    covered_count = f"count_if(is_at_risk AND {raw_col} IS NOT NULL)"
    return population.agg(
        *aliased_columns(
            total_historical_revenue=sum_or_zero("monetary"),
            at_risk_population_size="count_if(is_at_risk)",
            at_risk_population_pct=percent("count_if(is_at_risk)", "count(*)"),
            at_risk_historical_revenue=sum_at_risk("monetary"),
            at_risk_historical_pct_of_total=percent(
                sum_at_risk("monetary"), sum_or_zero("monetary")
            ),
            at_risk_clv_coverage_n=covered_count,
            at_risk_clv_coverage_pct=percent(covered_count, "count_if(is_at_risk)"),
            total_predicted_future_value=sum_or_zero(raw_col),
            revenue_at_risk_raw=sum_at_risk(raw_col),
            revenue_at_risk_pct_of_predicted_raw=percent(
                sum_at_risk(raw_col), sum_or_zero(raw_col)
            ),
            winsorize_cap_99pct="max(clv_cap)",
            revenue_at_risk_winsorized=sum_at_risk(capped_col),
            total_predicted_winsorized=sum_or_zero(capped_col),
            revenue_at_risk_pct_of_predicted_winsorized=percent(
                sum_at_risk(capped_col), sum_or_zero(capped_col)
            ),
        )
    )


def segment_value_summary(
    value_df: DataFrame, targeting: TargetingSettings = DEFAULT_SETTINGS.targeting
) -> DataFrame:
    """Aggregate historical revenue, coverage, CLV and likely churn by segment, with a total row."""
    covered_count = "count(predicted_clv_final)"
    low_alive_count = f"count_if(prob_alive < {targeting.low_alive_probability})"
    return (
        value_df.withColumn("segment", explode_with_total("segment"))
        .groupBy("segment")
        .agg(
            *aliased_columns(
                customers="count(*)",
                historical_revenue=money_sum("monetary"),
                n_full=f"count_if(clv_coverage = '{FULL_MODEL}')",
                n_approximated=f"count_if(clv_coverage = '{SINGLE_PURCHASE}')",
                n_no_prediction=f"count_if(clv_coverage = '{NO_PREDICTION}')",
                clv_coverage_n=covered_count,
                clv_coverage_pct=percent(covered_count, "count(*)"),
                avg_clv_measured="avg(predicted_clv_final)",
                total_clv_measured="coalesce(sum(predicted_clv_final), 0)",
                n_low_alive=low_alive_count,
                low_alive_pct=percent(low_alive_count, covered_count),
            )
        )
    )


def value_mismatches(
    value_df: DataFrame, targeting: TargetingSettings = DEFAULT_SETTINGS.targeting
) -> DataFrame:
    """Return fully modelled buyers whose historical and predicted rankings disagree.

    Mismatch groups overlap, so a buyer gets one row for each group they belong to.
    """
    modelled_df = value_df.filter(F.col("clv_coverage") == FULL_MODEL)

    def build_quartile_conditions(col_name: str) -> tuple[Column, Column, Column]:
        """Return conditions for the bottom quartile, the bottom half and the top quartile."""
        quartiles = exact_quantiles(modelled_df, [col_name], QUARTILES)
        if not quartiles:
            return (F.lit(False),) * 3
        (p25, p50, p75), column = quartiles[col_name], F.col(col_name)
        return column < p25.high, column < p50.high, column > p75.low

    (_, is_low_spend, is_high_spend), (is_low_clv, _, is_high_clv) = run_concurrently(
        value_df.sparkSession,
        partial(build_quartile_conditions, "monetary"),
        partial(build_quartile_conditions, "predicted_clv_final"),
    )
    is_lapsed = F.col("r_score") <= targeting.lapsed_r_score
    score_sum = F.col("rfm_score_sum")
    group_conditions = {
        "high_historical_declining_recency": is_high_spend & is_lapsed,
        "low_historical_high_predicted": is_low_spend & is_high_clv,
        "high_rfm_low_clv": (score_sum >= targeting.high_score_sum) & is_low_clv,
        "low_rfm_high_clv": (score_sum <= targeting.low_score_sum) & is_high_clv,
    }
    matched_groups = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in group_conditions.items())
        )
    )
    return modelled_df.select(
        F.explode(matched_groups).alias("mismatch_group"),
        "customer_id",
        "segment",
        "monetary",
        "rfm_score_sum",
        "predicted_clv_final",
    )


def with_model_status(
    buyers_df: DataFrame,
    calibration_df: DataFrame,
    cutoff: Cutoff = DEFAULT_SETTINGS.lifetime.cutoff,
) -> DataFrame:
    """Add a ``status`` column holding either ``modelled`` or the buyer's exclusion reason.

    ``buyers_df`` must have a ``cohort_month`` column.
    """
    cohort_month = F.col("cohort_month")
    first_cohort_month = buyers_df.agg(F.min("cohort_month")).scalar()
    cutoff_month = date_literal(cutoff.day.replace(day=1))
    modelled_df = calibration_df.selectExpr("customer_id", "true AS is_modelled")
    status = (
        F.when(F.col("is_modelled"), "modelled")
        .when(cohort_month == first_cohort_month, "left_censored")
        .when(cohort_month > cutoff_month, "after_cutoff")
        .when(cohort_month == cutoff_month, "cutoff_day")
        .otherwise("unexplained")
    )
    return buyers_df.join(modelled_df, "customer_id", "left").withColumn(
        "status", status
    )


def summarise_model_exclusions(status_df: DataFrame) -> DataFrame:
    """Aggregate buyer count and revenue for every status defined by ``with_model_status``."""
    totals_df = status_df.groupBy("status").agg(
        *aliased_columns(customers="count(*)", revenue=money_sum("monetary"))
    )
    return fill_missing_keys(
        totals_df, "status string", _MODEL_STATUSES, zero=["customers", "revenue"]
    )
