"""Jobs for RFM scoring, segmentation, segment reporting and segment validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import report_findings
from patronage.functions.frames import materialize, with_observation
from patronage.operators import (
    audit,
    customers,
    diagnostics,
    migration,
    naive,
    reporting,
    rfm,
    segments,
    stability,
)
from patronage.plans.analysis import Analysis, read_classified_lines
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.store import StageStore
from patronage.sources.tables import read_table


def rfm_table(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store each buyer's recency, frequency and monetary value, plus the excluded customers."""
    columns = ["first_purchase_date", *rfm.EXCLUDED_COLUMNS]
    analysis = Analysis.of(spark, data_dir, settings, columns)
    store = StageStore(spark, output_dir)
    buyers, observation = with_observation(
        analysis.buyers.selectExpr(*rfm.RFM_COLUMNS), **audit.BUYER_METRICS
    )

    def validate(_: DataFrame) -> None:
        audit.validate_buyer_metrics(observation.get)

    stored_buyers, _ = run_concurrently(
        spark,
        lambda: store.write("buyers", buyers, check=validate),
        lambda: store.write(
            "excluded_customers", rfm.excluded_customers(analysis.customers)
        ),
    )
    return stored_buyers


def rfm_excluded(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the customers excluded from scoring because they have no sales."""
    lines = read_classified_lines(spark, data_dir, settings)
    return rfm.excluded_customers(customers.customer_table(lines, rfm.EXCLUDED_COLUMNS))


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score every buyer, assign a segment and store the result.

    Duplicate bin edges and undersized segments are logged and recorded in the table metadata.
    In strict mode they fail the job.
    """
    analysis = Analysis.of(spark, data_dir, settings)
    buyers, input_metrics = with_observation(analysis.buyers, **audit.CUSTOMER_METRICS)
    assigned = segments.assign_segments(buyers, settings.scoring, analysis.edges)
    scored = assigned.selectExpr(*segments.SEGMENT_COLUMNS)
    scored, output_metrics = with_observation(
        scored, **audit.build_segment_metrics(settings.scoring)
    )

    def get_findings() -> list[str]:
        size_warnings = audit.get_small_segment_warnings(
            output_metrics.get["sizes"], settings.scoring
        )
        return segments.get_duplicate_edge_warnings(analysis.edges) + size_warnings

    def validate(_: DataFrame) -> None:
        report_findings(get_findings(), strict)
        audit.require(
            buyer_labelled=output_metrics.get["buyers"] == input_metrics.get["buyers"]
        )

    store = StageStore(spark, output_dir)
    return store.write(
        "segments", scored, notes=lambda: {"findings": get_findings()}, check=validate
    )


def segment_revenue(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the buyer count and net revenue per segment."""
    scored = Analysis.of(spark, data_dir, settings).segments
    return reporting.segment_revenue(scored, settings.scoring)


def rfm_score_grid(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every score combination with its segment, buyer count and revenue."""
    return reporting.build_score_grid(
        Analysis.of(spark, data_dir, settings).segments, settings.scoring
    )


def score_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distribution of buyers across scores and the value range of each score."""
    return reporting.compute_score_distribution(
        Analysis.of(spark, data_dir, settings).segments
    )


def rfm_describe(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute summary statistics for the three RFM measures, overall and per segment."""
    scored = Analysis.of(spark, data_dir, settings).segments
    return reporting.describe_measures(scored, settings.scoring)


def kpi_overview(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute buyer count, revenue, order count, average order value and recently active share."""
    analysis = Analysis.of(spark, data_dir, settings, ["order_count"])
    return reporting.compute_kpi_overview(
        *analysis.together("customers", "buyers"), settings.reporting
    )


def custom_rule_segments(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment buyers with each user-defined rule set."""
    rules = read_table(spark, data_dir, "segment_rule_sets")
    scored = Analysis.of(spark, data_dir, settings).segments
    return segments.apply_rule_sets(scored, rules, settings.scoring)


def rfm_diagnostics(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile the RFM measures before scoring, and also store the snapshot and returns checks."""
    analysis = Analysis.of(
        spark, data_dir, settings, ["return_value", "cancellation_order_count"]
    )
    buyers = analysis.buyers
    lines = analysis.lines
    last_day = analysis.last_day
    return StageStore(spark, output_dir).write_all(
        rfm_diagnostics=lambda: diagnostics.compute_rfm_diagnostics(
            buyers, lines, settings.ledger
        ),
        snapshot_sensitivity=lambda: diagnostics.snapshot_sensitivity(
            buyers, last_day, settings
        ),
        returns_comparison=lambda: diagnostics.returns_comparison(buyers),
    )["rfm_diagnostics"]


def extreme_buyers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List outlier buyers by monetary value and frequency for review."""
    buyers = Analysis.of(
        spark, data_dir, settings, ["gross_revenue", "return_value"]
    ).buyers
    return diagnostics.extreme_buyers(buyers, settings.reporting.extreme_buyers)


def snapshot_sensitivity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that the recency ranking of buyers is stable across snapshot dates."""
    analysis = Analysis.of(spark, data_dir, settings)
    return diagnostics.snapshot_sensitivity(
        analysis.buyers, analysis.last_day, settings
    )


def returns_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare buyers with and without returns."""
    buyers = Analysis.of(spark, data_dir, settings, ["cancellation_order_count"]).buyers
    return diagnostics.returns_comparison(buyers)


def segment_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Test whether segments differ in behaviour, and also store the pairwise post-hoc tests."""
    scored = Analysis.of(spark, data_dir, settings, ["active_months"]).segments
    rank_sums, spread = run_concurrently(
        spark,
        partial(diagnostics.segment_rank_sums, scored),
        partial(diagnostics.segment_spread, scored),
    )
    return StageStore(spark, output_dir).write_all(
        segment_validation=lambda: diagnostics.segment_validation(
            rank_sums, spread, settings.reporting
        ),
        dunn_posthoc=lambda: diagnostics.compare_segment_pairs(
            rank_sums, settings.reporting
        ),
    )["segment_validation"]


def dunn_posthoc(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run Dunn's test to find segment pairs with no significant difference in a behaviour metric."""
    scored = Analysis.of(spark, data_dir, settings, ["active_months"]).segments
    return diagnostics.compare_segment_pairs(
        diagnostics.segment_rank_sums(scored), settings.reporting
    )


def _build_variant_segments(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    buyers = Analysis.of(spark, data_dir, settings, ["gross_revenue"]).buyers
    return stability.assign_variant_segments(buyers, settings)


def variant_segments(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Re-segment buyers under scoring variants: bins, revenue measure, snapshot date and capping."""
    variants = stability.exclude_baseline(
        _build_variant_segments(spark, data_dir, settings)
    )
    return variants.select("variant", "customer_id", *segments.SCORES, "segment")


def segment_stability(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the buyers who change segment under each scoring variant."""
    return stability.compute_segment_stability(
        _build_variant_segments(spark, data_dir, settings)
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the core segments' revenue share across scoring variants."""
    return stability.compute_revenue_concentration(
        _build_variant_segments(spark, data_dir, settings), settings
    )


def champion_demotion(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Identify which score causes Champions to be demoted when fewer bins are used."""
    return stability.analyse_champion_demotion(
        _build_variant_segments(spark, data_dir, settings), settings
    )


def naive_rfm(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute naive RFM measures and segments from all lines with a positive quantity."""
    analysis = Analysis.of(spark, data_dir, settings)
    scored = naive.compute_naive_segments(
        analysis.ledger, analysis.snapshot, settings.scoring
    )
    column_mapping = {name: f"naive_{name}" for name in (*rfm.MEASURES, "segment")}
    return scored.withColumnsRenamed(column_mapping)


def naive_vs_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quantify the impact of classification, and store each buyer's naive and clean results."""
    analysis = Analysis.of(spark, data_dir, settings)
    segmentations = run_concurrently(
        spark,
        lambda: analysis.segments,
        lambda: naive.compute_naive_segments(
            analysis.ledger, analysis.snapshot, settings.scoring
        ),
    )
    comparison = StageStore(spark, output_dir).write(
        "naive_comparison", naive.join_naive_rfm(*segmentations)
    )
    return naive.compute_cleaning_impact(comparison)


def value_rank_shift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank buyers by naive and clean monetary value to find top customers who cancelled orders."""
    lines = read_classified_lines(spark, data_dir, settings)
    # Recency does not affect the ranks, so no snapshot date is needed.
    comparison = naive.join_naive_rfm(
        rfm.compute_rfm(
            customers.customer_table(lines, rfm.RFM_INPUT_COLUMNS), snapshot=None
        ),
        naive.compute_naive_rfm(lines, snapshot=None),
    )
    monetary_values = comparison.select("customer_id", "monetary", "naive_monetary")
    return naive.compute_value_rank_shift(materialize(monetary_values))


def segments_as_of(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the segments as of the migration cutoff."""
    lines = read_classified_lines(spark, data_dir, settings)
    return migration.compute_segments_as_of(lines, settings.migration, settings.scoring)


def _build_migration_table(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    analysis = Analysis.of(spark, data_dir, settings)
    snapshots = run_concurrently(
        spark,
        lambda: migration.compute_segments_as_of(
            analysis.lines, settings.migration, settings.scoring
        ),
        lambda: analysis.segments,
    )
    return migration.build_migration_table(*snapshots)


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store each buyer's migration since the cutoff, plus the transition matrix and stay rates."""
    store = StageStore(spark, output_dir)
    transitions = store.write(
        "segment_migration", _build_migration_table(spark, data_dir, settings)
    )
    store.write_all(
        transition_matrix=lambda: migration.transition_matrix(transitions),
        segment_stay_rate=lambda: migration.compute_stay_rates(transitions),
    )
    return transitions


def transition_matrix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the buyer count and revenue for each segment transition."""
    return migration.transition_matrix(
        _build_migration_table(spark, data_dir, settings)
    )


def segment_stay_rate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of buyers who are in the same segment as at the migration cutoff."""
    return migration.compute_stay_rates(
        _build_migration_table(spark, data_dir, settings)
    )


def monthly_segment_migration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track month-over-month segment transitions as an early indicator of attrition."""
    analysis = Analysis.of(spark, data_dir, settings)
    monthly_snapshots = migration.build_monthly_snapshots(
        analysis.lines, analysis.last_day
    )
    return migration.compute_monthly_transitions(monthly_snapshots, settings.scoring)


def core_share_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track the core segments' revenue share by quarter."""
    analysis = Analysis.of(spark, data_dir, settings)
    monthly_snapshots = migration.build_monthly_snapshots(
        analysis.lines, analysis.last_day
    )
    return migration.compute_core_share_trend(
        monthly_snapshots, analysis.last_day, settings.scoring
    )
