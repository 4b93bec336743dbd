"""Statistical tests on cohorts. Each is one observation; the left-censored cohort is excluded."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import significance
from patronage.functions.columns import aliased_columns, ratio
from patronage.functions.frames import (
    coalesce_report,
    merge_single_rows,
    fill_missing_keys,
)
from patronage.operators.cohorts import get_observed_cells
from patronage.settings import DEFAULT_SETTINGS, Settings


def get_uncensored_cells(retention: DataFrame) -> DataFrame:
    """Return the observed retention cells, excluding the first (left-censored) cohort."""
    return (
        get_observed_cells(retention).filter("NOT left_censored").drop("left_censored")
    )


def _with_significance(test_results: DataFrame, settings: Settings) -> DataFrame:
    return test_results.withColumn(
        "significant", F.col("p_value") < settings.reporting.significance
    )


def summarise_early_churn(retention: DataFrame) -> DataFrame:
    """Return a one-row summary of retention in the month after the first purchase."""
    return (
        get_uncensored_cells(retention)
        .filter("month_offset = 1")
        .agg(
            *aliased_columns(
                mean_m1="avg(retention_pct)",
                median_m1="median(retention_pct)",
                min_m1="min(retention_pct)",
                max_m1="max(retention_pct)",
                avg_drop_pts="100 - avg(retention_pct)",
            )
        )
    )


def run_decay_test(
    retention: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a Wilcoxon signed-rank test of month 1 vs. month 12 on cohorts with both (one row)."""
    paired = (
        get_uncensored_cells(retention)
        .filter("month_offset IN (1, 12)")
        .groupBy("cohort_month", "cohort_size")
        .agg(
            *aliased_columns(
                metric="'decay'",
                m1="min_by(retention_pct, month_offset)",
                m12="max(IF(month_offset = 12, retention_pct, NULL))",
                # Divide only once so that rounding error cannot break ties between equal fractions.
                difference=ratio(
                    "sum(IF(month_offset = 1, active_customers, -active_customers))",
                    "cohort_size",
                ),
            )
        )
        .filter("m12 IS NOT NULL")
    )
    means = paired.agg(
        *aliased_columns(
            n_paired="count(*)", paired_mean_m1="avg(m1)", paired_mean_m12="avg(m12)"
        )
    )
    test_result = significance.signed_rank(paired, row_id=None)
    return _with_significance(
        merge_single_rows(
            means, test_result.selectExpr("statistic AS wilcoxon_stat", "p_value")
        ),
        settings,
    )


def run_trend_test(
    retention: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test for a retention trend across cohorts, using Spearman's rho at each configured offset."""
    pairs = get_uncensored_cells(retention).selectExpr(
        "month_offset AS metric", "cohort_month AS x", "retention_pct AS y"
    )
    test_results = fill_missing_keys(
        significance.spearman_if_testable(pairs, row_id=None),
        "metric int",
        settings.cohorts.trend_offsets,
        zero=["n"],
    )
    return _with_significance(
        test_results.withColumnRenamed("metric", "month_offset"), settings
    )


def run_seasonality_test(
    retention: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a Mann-Whitney U test of month 1 retention in holiday vs. other cohorts (one row)."""
    is_holiday = F.month("cohort_month").isin(*settings.cohorts.holiday_months)
    cohorts = (
        get_uncensored_cells(retention)
        .filter("month_offset = 1")
        .select(
            *aliased_columns(
                metric="month_offset",
                sample=F.when(is_holiday, "holiday").otherwise("other"),
                value="retention_pct",
            )
        )
    )
    sample_stats = cohorts.agg(
        *aliased_columns(
            n_holiday="count_if(sample = 'holiday')",
            n_other="count_if(sample = 'other')",
            mean_holiday="avg(value) FILTER (WHERE sample = 'holiday')",
            mean_other="avg(value) FILTER (WHERE sample = 'other')",
        )
    )
    test_result = significance.mann_whitney(
        significance.rank_sums(cohorts, "holiday", few_rows=True)
    )
    return _with_significance(
        merge_single_rows(
            sample_stats, test_result.selectExpr("statistic AS u_stat", "p_value")
        ),
        settings,
    )


def check_age_confounding(
    cohort_profile: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether cohort metrics correlate with cohort age, for all cohorts and for mature ones.

    A correlation that disappears among mature cohorts only reflects how long each had to purchase.
    """
    mature_age = settings.cohorts.mature_age_months
    full_scope = "full_sample"
    mature_scope = f"mature_only_{mature_age}mo_plus"
    measures = ["pct_champions", "avg_monetary"]
    scopes = F.array(F.lit(full_scope), F.when(F.col("x") >= mature_age, mature_scope))
    pairs = (
        coalesce_report(cohort_profile)
        .filter("NOT left_censored")
        .unpivot(F.col("cohort_age_months").alias("x"), measures, "measure", "y")
        .withColumn("scope", F.explode(F.array_compact(scopes)))
        .selectExpr("struct(scope, measure) AS metric", "x", "y")
    )
    test_results = significance.spearman_if_testable(
        coalesce_report(pairs), row_id=None
    )
    return fill_missing_keys(
        test_results.select("metric.*", "n", "rho", "p_value"),
        "scope string, measure string",
        product((full_scope, mature_scope), measures),
        zero=["n"],
    )
