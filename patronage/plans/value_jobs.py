"""Jobs that turn segments and predicted value into risk metrics, campaigns and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import (
    audit,
    campaigns,
    cohorts,
    countries,
    cube,
    dashboard,
    value,
)
from patronage.operators.transactions import classify_lines
from patronage.plans.analysis import Analysis
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.dashboard_file import publish_table, write_document
from patronage.sources.store import StageStore
from patronage.sources.tables import read_table


def customer_value(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each buyer's segment and predicted value, plus the segment summary and mismatches."""
    buyers_df = Analysis.of(spark, data_dir, settings).value
    return StageStore(spark, output_dir).write_all(
        value=buyers_df.selectExpr(*value.VALUE_COLUMNS),
        segment_value_summary=lambda: value.segment_value_summary(
            buyers_df, settings.targeting
        ),
        value_mismatches=lambda: value.value_mismatches(buyers_df, settings.targeting),
    )["value"]


def segment_value_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise historical revenue, predicted value and model coverage by segment."""
    buyers_df = Analysis.of(spark, data_dir, settings).value
    return value.segment_value_summary(buyers_df, settings.targeting)


def value_mismatches(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find buyers whose historical and predicted value disagree."""
    return value.value_mismatches(
        Analysis.of(spark, data_dir, settings).value, settings.targeting
    )


def clv_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count buyers with a full, approximate or missing CLV prediction."""
    return value.summarise_coverage(Analysis.of(spark, data_dir, settings).value)


def clv_exclusions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the buyers excluded from the CLV model."""
    analysis = Analysis.of(spark, data_dir, settings, ["first_purchase_date"])
    buyers_df, calibration_df = analysis.together("buyers", "calibration")
    return value.summarise_model_exclusions(
        value.with_model_status(
            cohorts.with_cohort(buyers_df), calibration_df, settings.lifetime.cutoff
        )
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and write the predicted value of buyers in at-risk segments."""
    metrics_df = value.revenue_at_risk(
        Analysis.of(spark, data_dir, settings).population
    )
    return StageStore(spark, output_dir).write("revenue_at_risk", metrics_df)


def campaign_audiences(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the contact lists for the three win-back strategies."""
    population_df = Analysis.of(spark, data_dir, settings).population
    return campaigns.build_audiences(population_df, settings.targeting)


def campaign_roi(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and write the cost and ROI of each strategy under each campaign scenario."""
    scenarios_df = read_table(spark, data_dir, "campaign_scenarios")
    population_df = Analysis.of(spark, data_dir, settings).population
    roi_df = campaigns.campaign_returns(population_df, scenarios_df, settings.targeting)
    return StageStore(spark, output_dir).write("campaign_returns", roi_df)


def campaign_outcomes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the audiences' later purchases in the invoice feed with each scenario's assumptions."""
    scenarios_df = read_table(spark, data_dir, "campaign_scenarios")
    feed_df = classify_lines(
        read_table(spark, data_dir, "invoice_feed"), settings.ledger
    )
    required_cols = (
        "line_id",
        "customer_id",
        "invoice_ts",
        "transaction_type",
        "line_value",
    )
    analysis = Analysis.of(spark, data_dir, settings)
    population_df = analysis.population
    returning_df = campaigns.get_returning_buyers(
        feed_df.select(*required_cols).distinct(), analysis.snapshot
    )
    return campaigns.compute_campaign_outcomes(
        population_df, returning_df, scenarios_df, settings.targeting
    )


def top_at_risk_targets(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the highest-priority at-risk buyers for personal outreach."""
    population_df = Analysis.of(spark, data_dir, settings).population
    return campaigns.top_targets(population_df, settings.targeting)


def country_groups(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each buyer a country group, pooling countries with too few buyers."""
    buyers_df = Analysis.of(
        spark, data_dir, settings, ["country", "order_count"]
    ).buyers
    return countries.with_country_group(buyers_df, settings.reporting).select(
        "customer_id", "country", "country_group", "order_count", "is_recently_active"
    )


def country_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarise buyers by country, pooling small countries, and write each buyer's country group."""
    buyers_df = Analysis.of(spark, data_dir, settings, ["country", "order_count"]).value
    groups_df = countries.with_country_group(
        buyers_df.selectExpr(*value.VALUE_COLUMNS, "country", "order_count"),
        settings.reporting,
    )
    return countries.country_summary(
        StageStore(spark, output_dir).write("country_groups", groups_df)
    )


def country_tests(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether recency and spend differ between the larger countries."""
    buyers_df = Analysis.of(spark, data_dir, settings, ["country"]).buyers
    return countries.run_country_tests(buyers_df, settings.reporting)


def publish_dashboard(
    store: StageStore,
    customers: DataFrame,
    population: DataFrame,
    retention: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the dashboard document after read-back validation and return its unrounded metrics."""

    def check_totals(overview_df: DataFrame) -> None:
        audit.enforce_checks(
            audit.check_dashboard_totals(population, overview_df, settings.reporting)
        )

    reports = dashboard.collect_reports(customers, population, retention, settings)
    write_document(store, dashboard.document(reports), check_totals)
    return dashboard.figures(store.spark, reports)


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all dashboard data as a single JSON document."""
    analysis = Analysis.of(spark, data_dir, settings, ["country", "order_count"])
    input_dfs = analysis.together("customers", "population", "retention")
    return publish_dashboard(StageStore(spark, output_dir), *input_dfs, settings)


def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish buyers, orders and revenue by month, country and segment, with all subtotals."""
    analysis = Analysis.of(spark, data_dir, settings, ["country"])
    buyers_df = countries.with_country_group(analysis.segments, settings.reporting)
    cube_df = cube.build_sales_cube(analysis.lines, buyers_df)
    return publish_table(StageStore(spark, output_dir), "dashboard_cube", cube_df)
