"""Compare buyers by country. Country is heavily skewed, so buyers are never shuffled by it."""

from pyspark.sql import DataFrame

from patronage.functions import significance
from patronage.functions.columns import (
    ALL,
    money_per_unit,
    money_sum,
    aliased_columns,
    percent,
)
from patronage.functions.frames import (
    lookup_join,
    scalar,
    union_by_name,
    fill_missing_keys,
)
from patronage.operators.diagnostics import unpivot_observations
from patronage.settings import DEFAULT_SETTINGS, ReportingSettings

_TESTED_METRICS = ("recency_days", "monetary")


def _get_large_countries(buyers: DataFrame, reporting: ReportingSettings) -> DataFrame:
    """Return the countries that meet the minimum sample size for individual reporting."""
    buyer_counts = buyers.groupBy("country").agg(
        *aliased_columns(country_buyers="count(*)")
    )
    return buyer_counts.filter(
        f"country IS NOT NULL AND country_buyers >= {reporting.min_country_buyers}"
    )


def with_country_group(
    buyers: DataFrame, reporting: ReportingSettings = DEFAULT_SETTINGS.reporting
) -> DataFrame:
    """Add ``is_recently_active`` and ``country_group``, which pools small or unknown countries."""
    other_label = f"Other (small sample, <{reporting.min_country_buyers} customers)"
    large_countries = _get_large_countries(buyers, reporting)
    return (
        lookup_join(buyers, large_countries, ["country"], "left")
        .selectExpr(
            "*",
            f"IF(country_buyers IS NULL, '{other_label}', country) AS country_group",
            f"recency_days <= {reporting.active_days} AS is_recently_active",
        )
        .drop("country_buyers")
    )


def country_summary(buyers: DataFrame) -> DataFrame:
    """Aggregate revenue, engagement and predicted CLV by ``country_group``.

    Order counts include cancellation invoices, so average order value is below the headline KPI.
    """
    return buyers.groupBy("country_group").agg(
        *aliased_columns(
            customers="count(*)",
            total_orders="sum(order_count)",
            total_revenue=money_sum("monetary"),
            avg_order_value=money_per_unit("sum(monetary)", "sum(order_count)"),
            avg_recency_days="avg(recency_days)",
            avg_frequency="avg(frequency)",
            avg_monetary=money_per_unit("sum(monetary)", "count(*)"),
            pct_recently_active=percent("count_if(is_recently_active)", "count(*)"),
            clv_coverage_pct=percent("count(predicted_clv_final)", "count(*)"),
            avg_clv_measured="avg(predicted_clv_final)",
        )
    )


def run_country_tests(
    buyers: DataFrame, reporting: ReportingSettings = DEFAULT_SETTINGS.reporting
) -> DataFrame:
    """Run Kruskal-Wallis across large countries and Mann-Whitney for each against the largest."""
    large_countries = _get_large_countries(buyers, reporting)
    top_country = scalar(
        large_countries, "min_by(country, struct(-country_buyers, country))"
    )
    eligible = lookup_join(buyers, large_countries, ["country"])
    rank_sums = significance.rank_sums(
        unpivot_observations(eligible, "country", _TESTED_METRICS), baseline=top_country
    )
    kruskal = fill_missing_keys(
        significance.kruskal_wallis(rank_sums), "metric string", _TESTED_METRICS, ["n"]
    )
    test_results = [
        kruskal.selectExpr("*", "'kruskal' AS test_name", f"'{ALL}' AS sample"),
        significance.mann_whitney(rank_sums).selectExpr(
            "*", "'mann_whitney' AS test_name"
        ),
    ]
    return union_by_name(test_results).selectExpr(
        "metric",
        "test_name",
        "sample AS country",
        "n",
        "statistic",
        "p_value",
        f"p_value < {reporting.significance} AS significant",
    )
