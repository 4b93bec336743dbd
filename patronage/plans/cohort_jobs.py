"""Jobs that analyse acquisition cohorts, retention and time to repurchase."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.frames import materialize, with_observation, merge_single_rows
from patronage.operators import audit, cohorts, repurchase
from patronage.operators import cohort_findings as findings
from patronage.plans.analysis import Analysis, read_classified_lines
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.store import StageStore


def monthly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each buyer's cohort assignment and the months in which they made a purchase."""
    store = StageStore(spark, output_dir)
    lines_df = read_classified_lines(spark, data_dir, settings)
    assignment_df, assignment_observation = with_observation(
        cohorts.cohort_assignment(lines_df), **audit.COHORT_METRICS
    )
    activity_df, activity_observation = with_observation(
        cohorts.monthly_activity(lines_df), **audit.ACTIVITY_METRICS
    )

    def validate_member_counts(_: DataFrame) -> None:
        audit.require(
            offset_zero_once=activity_observation.get["members"]
            == assignment_observation.get["members"]
        )

    store.write("cohorts", assignment_df)
    return store.write("activity", activity_df, check=validate_member_counts)


def cohort_assignment(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each buyer to a cohort by the month of their first purchase."""
    return cohorts.cohort_assignment(read_classified_lines(spark, data_dir, settings))


def cohort_sizes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count new buyers per month, and flag a first cohort inflated by pre-existing customers."""
    return cohorts.compute_cohort_sizes(
        cohort_assignment(spark, data_dir, settings=settings)
    )


def cohort_size_seasonality(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise new buyer acquisition by month of the year."""
    return cohorts.compute_size_seasonality(
        cohort_sizes(spark, data_dir, settings=settings)
    )


def retention_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the retention matrix, spot-check its counts, and write it in long and wide format."""
    analysis = Analysis.of(spark, data_dir, settings)
    activity_df, assignment_df, last_day = run_concurrently(
        spark,
        lambda: materialize(cohorts.monthly_activity(analysis.lines)),
        lambda: materialize(cohorts.cohort_assignment(analysis.lines)),
        lambda: analysis.last_day,
    )
    retention_df = materialize(cohorts.retention_matrix(activity_df, last_day))
    recount_cohort = settings.cohorts.recount_cohort
    audit.enforce_checks(
        audit.retention_recount(
            retention_df, activity_df, assignment_df, recount_cohort
        )
    )
    return StageStore(spark, output_dir).write_all(
        retention=retention_df,
        retention_counts=lambda: cohorts.pivot_retention(
            retention_df, "active_customers"
        ),
        retention_percentages=lambda: cohorts.pivot_retention(
            retention_df, "retention_pct"
        ),
    )["retention"]


def retention_curves(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data points for the retention curves and the milestone chart."""
    retention_df = Analysis.of(spark, data_dir, settings).retention
    return cohorts.build_retention_curves(retention_df, settings.cohorts)


def retention_milestones(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise retention across cohorts at each milestone month."""
    retention_df = Analysis.of(spark, data_dir, settings).retention
    return cohorts.compute_retention_milestones(retention_df, settings.cohorts)


def cohort_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure first-month churn and test for later decay; also write trend and seasonality tables."""
    retention_df = Analysis.of(spark, data_dir, settings).retention
    return StageStore(spark, output_dir).write_all(
        cohort_findings=lambda: merge_single_rows(
            findings.summarise_early_churn(retention_df),
            findings.run_decay_test(retention_df, settings),
        ),
        cohort_time_trend=lambda: findings.run_trend_test(retention_df, settings),
        seasonal_retention_test=lambda: findings.run_seasonality_test(
            retention_df, settings
        ),
        cohort_size_seasonality=cohorts.compute_size_seasonality(
            retention_df.filter("month_offset = 0")
        ),
    )["cohort_findings"]


def cohort_time_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether later cohorts have higher or lower retention than earlier ones."""
    return findings.run_trend_test(
        Analysis.of(spark, data_dir, settings).retention, settings
    )


def seasonal_retention_test(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether retention differs between buyers acquired in the holiday season and the rest."""
    return findings.run_seasonality_test(
        Analysis.of(spark, data_dir, settings).retention, settings
    )


def segment_cohort(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each buyer's segment, monetary value, cohort and cohort age."""
    analysis = Analysis.of(spark, data_dir, settings, ["first_purchase_date"])
    members_df = cohorts.with_cohort_age(
        cohorts.with_cohort(analysis.segments), analysis.snapshot
    )
    return members_df.select(
        "customer_id", "segment", "monetary", "cohort_month", "cohort_age_months"
    )


def segment_mix_by_cohort(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each cohort's distribution across the current segments."""
    analysis = Analysis.of(spark, data_dir, settings, ["first_purchase_date"])
    return cohorts.compute_segment_mix(
        cohorts.with_cohort(analysis.segments), analysis.snapshot
    )


def cohort_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cohort's age, mean value and shares of Champions and Hibernating buyers."""
    analysis = Analysis.of(spark, data_dir, settings, ["first_purchase_date"])
    members_df = cohorts.with_cohort(analysis.segments)
    return cohorts.cohort_profile(members_df, analysis.snapshot, settings.scoring)


def cohort_age_confound(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Test whether age confounds cohort comparisons; write the cohort profile and segment mix."""
    analysis = Analysis.of(spark, data_dir, settings, ["first_purchase_date"])
    members_df = cohorts.with_cohort(analysis.segments)
    snapshot_date = analysis.snapshot
    profile_df = StageStore(spark, output_dir).write_all(
        cohort_profile=lambda: cohorts.cohort_profile(
            members_df, snapshot_date, settings.scoring
        ),
        segment_mix_by_cohort=lambda: cohorts.compute_segment_mix(
            members_df, snapshot_date
        ),
    )["cohort_profile"]
    return findings.check_age_confounding(profile_df, settings)


def tenure_adjusted_value(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare cohorts by revenue per month rather than total revenue."""
    analysis = Analysis.of(spark, data_dir, settings)
    return cohorts.compute_tenure_adjusted_value(analysis.lines, analysis.last_day)


def second_order_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each buyer's second-order status and a contact list of those due for an incentive."""
    analysis = Analysis.of(spark, data_dir, settings)
    store = StageStore(spark, output_dir)
    status_df = repurchase.compute_second_order_status(
        analysis.lines, analysis.snapshot, settings.second_order
    )
    buyers_df = store.write("second_orders", status_df)
    due_df = buyers_df.filter(buyers_df.status == repurchase.STATUS_DUE)
    store.write(
        "second_order_contacts", due_df.drop("second_order_ts", "days_to_second")
    )
    return buyers_df


def repurchase_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate time to repurchase, treating buyers who have not yet repurchased as censored."""
    analysis = Analysis.of(spark, data_dir, settings)
    return repurchase.compute_repurchase_curve(
        repurchase.compute_purchase_intervals(analysis.lines, analysis.last_day)
    )
