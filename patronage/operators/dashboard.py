"""Build the nine dashboard sections as a JSON document or a long-format metrics table.

Spark aggregates each section to at most a few dozen rows, one per segment, milestone, strategy,
target or country group. Only those rows are collected to the driver to build the document.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from patronage.functions.columns import ALL
from patronage.functions.describe import STATISTICS
from patronage.functions.frames import create_literal_table
from patronage.operators import campaigns, cohorts, countries, reporting, value
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Settings

Reports = dict[str, list[Row]]

# JSON keys the dashboard page expects for summary statistics and campaign metrics.
_STATISTIC_KEYS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
_CAMPAIGN_KEYS = {
    "customers_targeted": "customers_targeted",
    "campaign_cost": "campaign_cost_gbp",
    "win_back_rate": "assumed_win_back_rate",
    "expected_recovered_value": "expected_recovered_value_gbp",
    "expected_net_value": "expected_net_value_gbp",
    "roi": "roi",
}


def collect_reports(
    customers: DataFrame,
    population: DataFrame,
    retention: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> Reports:
    """Run all dashboard reports concurrently and collect their rows.

    ``population`` holds the buyers from ``value.with_risk`` with their country and order count.
    """
    spark = population.sparkSession
    targeting = settings.targeting
    scenario = campaigns.build_scenario_table(
        spark, [targeting.headline_win_back_rate], targeting.cost_per_contact
    )
    report_builders = {
        "overview": lambda: reporting.compute_kpi_overview(
            customers, population, settings.reporting
        ),
        "segments": lambda: reporting.segment_revenue(population, settings.scoring),
        "milestones": lambda: cohorts.compute_retention_milestones(
            retention, settings.cohorts
        ),
        "countries": lambda: countries.country_summary(
            countries.with_country_group(population, settings.reporting)
        ),
        "risk": lambda: value.revenue_at_risk(population),
        "campaigns": lambda: campaigns.campaign_returns(
            population, scenario, targeting
        ),
        "statistics": lambda: reporting.describe_measures(population, settings.scoring),
        "targets": lambda: campaigns.top_targets(population, targeting),
    }

    def collect_report(name: str) -> list[Row]:
        return sorted(
            report_builders[name]().collect()
        )  # Key columns come first, so this sorts by key

    results = run_concurrently(
        spark, *(partial(collect_report, name) for name in report_builders)
    )
    return dict(zip(report_builders, results, strict=True))


def figures(spark: SparkSession, reports: Reports) -> DataFrame:
    """Return the unrounded dashboard metrics as (section, item, measure, figure) rows."""
    rows = [
        (section, item, measure, None if row[measure] is None else float(row[measure]))
        for section, item, row, measures in _iter_dashboard_items(reports)
        for measure in measures
    ]
    return create_literal_table(
        spark, rows, "section string, item string, measure string, figure double"
    )


def _iter_dashboard_items(reports: Reports) -> Iterator[tuple]:
    for section, report_name in (("overview", "overview"), ("revenue_at_risk", "risk")):
        (row,) = reports[report_name]
        yield section, ALL, row, row.asDict()
    for row in reports["segments"]:
        yield "segments", row.segment, row, ("customers", "revenue")
    for row in reports["milestones"]:
        yield "cohort_milestones", f"M{row.month_offset}", row, (
            "mean_pct",
            "n_cohorts",
        )
    for row in reports["countries"]:
        yield "country", row.country_group, row, (
            "customers",
            "total_revenue",
            "avg_recency_days",
        )
    for row in reports["campaigns"]:
        yield "retention_simulation", row.strategy, row, _CAMPAIGN_KEYS
    for row in reports["statistics"]:
        if row.segment == ALL:
            yield "rfm_stats", row.metric, row, STATISTICS
        else:
            yield "rfm_stats_by_segment", f"{row.segment}/{row.metric}", row, STATISTICS
    for row in reports["targets"]:
        measures = ("recency_days", "frequency", "monetary", "clv_capped")
        yield "top_at_risk_targets", str(row.target_rank), row, measures


def document(reports: Reports) -> dict[str, Any]:
    """Build the JSON document, rounded for display. Missing values are ``None``, never NaN."""
    (overview,), (risk,) = reports["overview"], reports["risk"]
    stats_by_key = {(row.segment, row.metric): row for row in reports["statistics"]}

    def format_segment_stats(segment: str) -> dict:
        return {
            metric: {
                key: _to_json_number(stats_by_key[segment, metric][name], 1)
                for key, name in zip(_STATISTIC_KEYS, STATISTICS, strict=True)
            }
            for metric in reporting.METRICS
        }

    segment_labels = [row.segment for row in reports["segments"]]
    return {
        "overview": {
            name: _to_json_number(number, 1 if name.startswith("pct_") else 2)
            for name, number in overview.asDict().items()
        },
        "segments": {
            "labels": segment_labels,
            "counts": [row.customers for row in reports["segments"]],
            "revenue": [_to_json_number(row.revenue, 2) for row in reports["segments"]],
        },
        "cohort_milestones": {
            f"M{row.month_offset}": {
                "mean": _to_json_number(row.mean_pct, 1),
                "n_cohorts": row.n_cohorts,
            }
            for row in reports["milestones"]
        },
        "country": [
            {
                "country_group": row.country_group,
                "customers": row.customers,
                "revenue": _to_json_number(row.total_revenue, 1),
                "avg_recency": _to_json_number(row.avg_recency_days, 1),
            }
            for row in reports["countries"]
        ],
        "revenue_at_risk": {
            name: _to_json_number(number) for name, number in risk.asDict().items()
        },
        "retention_simulation": [
            {
                "strategy": row.strategy,
                **{
                    key: _to_json_number(row[name])
                    for name, key in _CAMPAIGN_KEYS.items()
                },
                "win_back_rate_label": f"{100 * row.win_back_rate:g}%",
            }
            for row in reports["campaigns"]
        ],
        "rfm_stats": format_segment_stats(ALL),
        "rfm_stats_by_segment": {
            segment: format_segment_stats(segment) for segment in segment_labels
        },
        "top_at_risk_targets": [
            {
                "customer_id": row.customer_id,
                "segment": row.segment,
                "recency_days": row.recency_days,
                "frequency": row.frequency,
                "monetary": _to_json_number(row.monetary, 2),
                "clv_winsorized": _to_json_number(row.clv_capped, 2),
            }
            for row in reports["targets"]
        ],
    }


def _to_json_number(number: Any, decimals: int | None = None) -> int | float | None:
    """Convert to a JSON-serializable number, rounding half to even if ``decimals`` is given."""
    if number is None or isinstance(number, int):
        return number
    return float(number if decimals is None else round(Fraction(number), decimals))
