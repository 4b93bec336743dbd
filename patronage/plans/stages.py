"""Stage definitions for the refresh pipeline, from raw inputs to the dashboard document.

All customer-level computations start from ``customer_lines``, a much smaller aggregate of the
classified lines. A stage that fails validation is not committed.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import report_findings
from patronage.functions.columns import month_start
from patronage.functions.frames import with_observation, union_by_name
from patronage.operators import (
    audit,
    backtest,
    campaigns,
    cohorts,
    countries,
    customers,
    ingest,
    lifetime_value,
    migration,
    models,
    naive,
    purchase_history,
    rfm,
    segments,
    transactions,
    value,
)
from patronage.plans.refresh import Stage, StageOutput
from patronage.plans.value_jobs import publish_dashboard
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.dashboard_file import DOCUMENT_FILE
from patronage.sources.editions import LedgerVersion, LedgerSource
from patronage.sources.extracts import read_extracts
from patronage.sources.store import StageStore
from patronage.sources.stored_model import resolve_model_parameters


@dataclass(frozen=True)
class Inputs:
    """A typed ledger, raw extracts keyed by sheet, or both, which are unioned into one ledger."""

    ledger: LedgerSource | None = None
    extracts: Mapping[str, str] = field(default_factory=dict)


def build_all_stages(
    store: StageStore,
    inputs: Inputs,
    settings: Settings = DEFAULT_SETTINGS,
    refit: bool = True,
) -> list[Stage]:
    """Return all stages in dependency order. Input schemas are validated here, before any write.

    If ``refit`` is false, predictions use the model parameters specified by the settings.
    """
    return [
        *_build_ledger_stages(store.spark, inputs, settings),
        *_build_segment_stages(settings),
        *_build_cohort_stages(),
        *_build_model_stages(store.spark, settings, refit),
        *_build_value_stages(store, settings),
    ]


def _build_ledger_stages(
    spark: SparkSession, inputs: Inputs, settings: Settings
) -> list[Stage]:
    if inputs.ledger is None and not inputs.extracts:
        raise ValueError("a refresh needs a ledger, extracts or both")
    ledger_dfs, ledger_paths, dataframe_version = [], [], None
    if inputs.ledger is not None:
        version = LedgerVersion(spark, inputs.ledger)
        if isinstance(inputs.ledger, DataFrame):
            dataframe_version = version
        else:
            ledger_dfs, ledger_paths = [version.rows], [inputs.ledger]

    ingest_stages = []
    if inputs.extracts:
        extracts = read_extracts(spark, inputs.extracts, settings.extracts)
        accepted_df, rejected_df = ingest.split_extracts(extracts, settings.extracts)
        sheets, extract_paths = zip(*sorted(inputs.extracts.items()), strict=True)
        ingest_stages = [
            Stage(
                "rejects",
                [],
                lambda: rejected_df,
                (settings.extracts, sheets),
                extract_paths,
            ),
            Stage(
                "ledger",
                [],
                lambda: accepted_df,
                (settings.extracts, sheets),
                extract_paths,
            ),
        ]

    def with_invoice_month(df: DataFrame) -> DataFrame:
        return df.withColumn("invoice_month", month_start("invoice_ts"))

    observations = []

    def build_lines(*input_dfs: DataFrame) -> DataFrame:
        ledger_df, observation = with_observation(
            union_by_name([*ledger_dfs, *input_dfs]), rows="count(*)"
        )
        observations.append(observation)
        return with_invoice_month(
            transactions.classify_lines(ledger_df, settings.ledger)
        )

    def check_lines(output: StageOutput) -> None:
        audit.validate_line_metrics(output.figures, observations.pop().get["rows"])

    def build_customer_lines(lines_df: DataFrame) -> DataFrame:
        # Each task writes to every month partition. Repartitioning by month would shuffle the
        # aggregate a second time, and give each downstream task far more invoices to hold.
        return with_invoice_month(transactions.roll_up_lines(lines_df))

    def check_customers(output: StageOutput) -> None:
        audit.enforce_checks(audit.check_unique_customers(output.read()))

    build_revenue_tiers = partial(
        transactions.revenue_tiers, reporting=settings.reporting
    )
    return [
        *ingest_stages,
        Stage(
            "lines",
            ["ledger"] if ingest_stages else [],
            build_lines,
            depends_on=(
                settings.ledger,
                "given as rows" if dataframe_version else None,
            ),
            files=ledger_paths,
            given=dataframe_version,
            partition_by=["invoice_month"],
            figures=audit.LINE_METRICS,
            check=check_lines,
        ),
        Stage(
            "customer_lines",
            ["lines"],
            build_customer_lines,
            partition_by=["invoice_month"],
        ),
        Stage(
            "revenue_tiers",
            ["lines"],
            build_revenue_tiers,
            settings.reporting.tie_out_tolerance,
        ),
        Stage(
            "customers",
            ["customer_lines"],
            customers.customer_table,
            figures=audit.CUSTOMER_METRICS,
            check=check_customers,
        ),
    ]


def _get_last_day(line_metrics: Mapping) -> date | None:
    return line_metrics["last_day"] and date.fromisoformat(line_metrics["last_day"])


def _checksums_match(metric_name: str, left: StageOutput, right: StageOutput) -> bool:
    return left.figures[metric_name] == right.figures[metric_name]


def _build_segment_stages(settings: Settings) -> list[Stage]:
    scoring = settings.scoring
    cutoff = settings.migration

    def build_buyers(customers_df: DataFrame, line_metrics: Mapping) -> DataFrame:
        snapshot_date = rfm.get_snapshot_date(_get_last_day(line_metrics))
        return rfm.compute_rfm(customers_df, snapshot_date).selectExpr(*rfm.RFM_COLUMNS)

    def check_buyers(output: StageOutput, customers_output: StageOutput) -> None:
        audit.validate_buyer_metrics(output.figures)
        audit.require(
            customer_once=_checksums_match("buyers", output, customers_output)
        )

    def build_segments(buyers_df: DataFrame) -> DataFrame:
        edges = segments.compute_quantile_edges(buyers_df, scoring.bins)
        report_findings(segments.get_duplicate_edge_warnings(edges), strict=False)
        segments_df = segments.assign_segments(buyers_df, scoring, edges)
        return segments_df.selectExpr(*segments.SEGMENT_COLUMNS)

    def check_segments(output: StageOutput, buyers_output: StageOutput) -> None:
        audit.require(buyer_labelled=_checksums_match("buyers", output, buyers_output))
        report_findings(
            audit.get_small_segment_warnings(output.figures["sizes"], scoring),
            strict=False,
        )

    def build_naive_comparison(
        lines_df: DataFrame, current_df: DataFrame, line_metrics: Mapping
    ) -> DataFrame:
        snapshot_date = rfm.get_snapshot_date(_get_last_day(line_metrics))
        return naive.join_naive_rfm(
            current_df, naive.compute_naive_segments(lines_df, snapshot_date, scoring)
        )

    def build_migration(lines_df: DataFrame, current_df: DataFrame) -> DataFrame:
        return migration.build_migration_table(
            migration.compute_segments_as_of(lines_df, cutoff, scoring), current_df
        )

    return [
        Stage(
            "buyers",
            ["customers"],
            build_buyers,
            figures_of=["lines"],
            figures=audit.BUYER_METRICS,
            check=check_buyers,
            checked_against=["customers"],
        ),
        Stage("excluded_customers", ["customers"], rfm.excluded_customers),
        Stage(
            "segments",
            ["buyers"],
            build_segments,
            scoring,
            figures=audit.build_segment_metrics(scoring),
            check=check_segments,
            checked_against=["buyers"],
        ),
        Stage(
            "naive_comparison",
            ["customer_lines", "segments"],
            build_naive_comparison,
            scoring,
            figures_of=["lines"],
        ),
        Stage(
            "segment_migration",
            ["customer_lines", "segments"],
            build_migration,
            (scoring, cutoff),
        ),
    ]


def _build_cohort_stages() -> list[Stage]:
    def build_cohorts(customers_df: DataFrame) -> DataFrame:
        return cohorts.with_cohort(customers_df).select("customer_id", "cohort_month")

    def check_cohorts(output: StageOutput, customers_output: StageOutput) -> None:
        audit.require(
            buyer_assigned=_checksums_match("buyers", output, customers_output)
        )

    def check_activity(output: StageOutput, cohorts_output: StageOutput) -> None:
        audit.enforce_cohort_membership(
            audit.audit_cohort_membership(cohorts_output.read(), output.read())
        )

    def check_retention(output: StageOutput, activity_output: StageOutput) -> None:
        audit.require(
            retention_recount=_checksums_match("cells", output, activity_output),
            starts_in_full=output.figures["partial_starts"] == 0,
        )

    def build_retention(activity_df: DataFrame, line_metrics: Mapping) -> DataFrame:
        return cohorts.retention_matrix(activity_df, _get_last_day(line_metrics))

    return [
        Stage(
            "cohorts",
            ["customers"],
            build_cohorts,
            figures=audit.COHORT_METRICS,
            check=check_cohorts,
            checked_against=["customers"],
        ),
        Stage(
            "activity",
            ["customer_lines"],
            cohorts.monthly_activity,
            figures=audit.ACTIVITY_METRICS,
            check=check_activity,
            checked_against=["cohorts"],
        ),
        Stage(
            "retention",
            ["activity"],
            build_retention,
            figures_of=["lines"],
            figures=audit.RETENTION_METRICS,
            check=check_retention,
            checked_against=["activity"],
        ),
    ]


def _build_model_stages(
    spark: SparkSession, settings: Settings, refit: bool
) -> list[Stage]:
    cutoff = settings.lifetime.cutoff
    holdout_end = settings.lifetime.holdout_end
    horizon_days = settings.lifetime.horizon_days

    def build_model_fit(calibration_df: DataFrame) -> DataFrame:
        fitted_models = models.fit_models(calibration_df)
        return models.summarise_fits(
            spark, [fitted_models.purchases, fitted_models.spend]
        )

    def select_fitted_parameters(fit_summary_df: DataFrame) -> DataFrame:
        return fit_summary_df.selectExpr(
            "model", "parameter", "estimate AS value", "converged"
        )

    def build_scores(calibration_df: DataFrame, parameters_df: DataFrame) -> DataFrame:
        # A refresh reports a fit that did not converge, but still scores with it.
        model = models.read_parameters(parameters_df.drop("converged"))
        return lifetime_value.score(calibration_df, model, horizon_days)

    def build_validation(scores_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        actuals_df = purchase_history.holdout_actuals(lines_df, cutoff, holdout_end)
        return backtest.build_validation_table(scores_df, actuals_df)

    if refit:
        parameter_stages = [
            Stage("model_fit", ["calibration"], build_model_fit),
            Stage("model_parameters", ["model_fit"], select_fitted_parameters),
        ]
    else:
        parameters = asdict(resolve_model_parameters(spark, settings))
        build_parameters = partial(models.parameter_table, spark, parameters)
        parameter_stages = [Stage("model_parameters", [], build_parameters, parameters)]
    build_calibration = partial(purchase_history.calibration, cutoff=cutoff)
    return [
        Stage("calibration", ["customer_lines"], build_calibration, cutoff),
        *parameter_stages,
        Stage(
            "scores", ["calibration", "model_parameters"], build_scores, horizon_days
        ),
        Stage(
            "validation",
            ["scores", "customer_lines"],
            build_validation,
            (cutoff, holdout_end),
        ),
        Stage("backtest_metrics", ["validation"], backtest.backtest_metrics),
        Stage("decile_capture", ["validation"], backtest.decile_capture),
    ]


def _build_value_stages(store: StageStore, settings: Settings) -> list[Stage]:
    targeting = settings.targeting
    reporting = settings.reporting

    def build_population(buyers_df: DataFrame, customers_df: DataFrame) -> DataFrame:
        attributes_df = customers_df.select("customer_id", "country", "order_count")
        return value.with_risk(buyers_df, targeting).join(attributes_df, "customer_id")

    def build_campaign_roi(population_df: DataFrame) -> DataFrame:
        rates = targeting.win_back_rates
        cost = targeting.cost_per_contact
        scenarios_df = campaigns.build_scenario_table(store.spark, rates, cost)
        return campaigns.campaign_returns(population_df, scenarios_df, targeting)

    build_value = partial(value.customer_value, targeting=targeting)
    build_country_groups = partial(countries.with_country_group, reporting=reporting)
    publish = partial(publish_dashboard, store, settings=settings)
    return [
        Stage(
            "value",
            ["segments", "scores"],
            build_value,
            targeting.value_single_purchases,
        ),
        Stage("population", ["value", "customers"], build_population, targeting),
        Stage("revenue_at_risk", ["population"], value.revenue_at_risk),
        Stage("country_groups", ["population"], build_country_groups, reporting),
        Stage("campaign_returns", ["population"], build_campaign_roi, targeting),
        Stage(
            "dashboard",
            ["customers", "population", "retention"],
            publish,
            depends_on=settings,
            documents=[DOCUMENT_FILE],
        ),
    ]
