"""Jobs that run multi-stage pipelines into an output directory and audit the stored tables."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import CheckFailed, log
from patronage.functions.columns import MONEY_TYPE, money_sum, aliased_columns
from patronage.functions.frames import (
    materialize,
    merge_single_rows,
    create_literal_table,
    union_by_name,
)
from patronage.operators import audit, data_quality, segments
from patronage.operators.cohorts import with_cohort
from patronage.plans.analysis import Analysis
from patronage.plans.refresh import Refresh, Stage, StageOutput
from patronage.plans.stages import Inputs, build_all_stages
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.dashboard_file import read_overview
from patronage.sources.store import StageStore
from patronage.sources.tables import get_extract_paths, get_ledger_path, read_table

_CHAIN_STAGES = (
    "lines",
    "customers",
    "buyers",
    "segments",
    "activity",
    "calibration",
    "value",
)
_INVARIANT_STAGES = (
    "lines",
    "revenue_tiers",
    "buyers",
    "segments",
    "activity",
    "retention",
)

# The main stages in pipeline order, as (job name, table name, monetary column).
_MAIN_STAGES = (
    ("classify_transactions", "lines", "line_value"),
    ("customer_table", "customers", "net_revenue"),
    ("rfm_table", "buyers", "monetary"),
    ("rfm_segments", "segments", "monetary"),
    ("monthly_activity", "activity", None),
    ("retention_matrix", "retention", None),
    ("clv_scores", "scores", None),
    ("clv_validation", "validation", "actual_holdout_revenue"),
    ("customer_value", "value", "monetary"),
    ("revenue_at_risk", "revenue_at_risk", "total_historical_revenue"),
)
# Job name -> table name for the stages that ``checked_refresh`` publishes, in order.
_CHECKED_STAGES = {
    "classify_transactions": "lines",
    "customer_table": "customers",
    "rfm_table": "buyers",
    "rfm_segments": "segments",
    "cohort_assignment": "cohorts",
    "monthly_activity": "activity",
    "retention_matrix": "retention",
}


def audit_chain(store: StageStore, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Reconcile the stored stages and the dashboard file without refreshing them."""
    stages = {name: store.read(name) for name in _CHAIN_STAGES}
    return audit.reconcile_chain(stages, read_overview(store), settings)


def audit_invariants(
    store: StageStore, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count invariant violations in the stored stages without refreshing them."""
    stages = {name: store.read(name) for name in _INVARIANT_STAGES}
    return audit.stage_invariants(stages, settings)


def refresh_folder(
    store: StageStore, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh all stages with refitted models, reconcile them and return a one-row summary."""
    Refresh(store, build_all_stages(store, inputs, settings)).run()
    read = store.read
    audits = store.write_all(
        headline_figures=lambda: audit.headline_figures(
            read("lines"), read("customers"), read("population"), settings.scoring
        ),
        reconciliation=lambda: audit_chain(store, settings),
    )
    rejects = read("rejects") if inputs.extracts else read("lines").limit(0)
    return merge_single_rows(
        rejects.agg(*aliased_columns(rejected_rows="count(*)")),
        audits["headline_figures"],
        read("calibration").agg(*aliased_columns(modelled_buyers="count(*)")),
        read("model_fit").agg(*aliased_columns(converged="bool_and(converged)")),
        read("revenue_tiers").select(*aliased_columns(tiers_tie_out="ties_out")),
        audits["reconciliation"].agg(*aliased_columns(chain_ok="bool_and(ok)")),
    )


def segment_extracts(
    store: StageStore,
    extracts: Mapping[str, str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the stages up to segmentation from Parquet or CSV extracts, keyed by sheet name."""
    pipeline = Refresh(
        store, build_all_stages(store, Inputs(extracts=extracts), settings)
    )
    pipeline.run(["rejects", "revenue_tiers", "excluded_customers", "segments"])
    buyer_countries = store.read("buyers").select("customer_id", "country")
    return buyer_countries.join(
        store.read("segments").selectExpr(*segments.SCORED_COLUMNS), "customer_id"
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the ledger and extracts, including the dashboard and its audit."""
    inputs = Inputs(get_ledger_path(data_dir), get_extract_paths(data_dir))
    return refresh_folder(StageStore(spark, output_dir), inputs, settings)


def extracts_to_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and store segments from the raw extracts alone, persisting each intermediate stage."""
    return segment_extracts(
        StageStore(spark, output_dir), get_extract_paths(data_dir), settings
    )


def _build_ledger_stages(
    store: StageStore, data_dir: str, settings: Settings
) -> list[Stage]:
    """Define the stages for the ledger in ``data_dir``, scoring with the stored model."""
    return build_all_stages(
        store, Inputs(get_ledger_path(data_dir)), settings, refit=False
    )


def _prepare_audit(
    store: StageStore, data_dir: str, settings: Settings, tables: Sequence[str]
) -> None:
    Refresh(
        store, _build_ledger_stages(store, data_dir, settings)
    ).require_unless_empty(tables)


def checked_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and publish the stages up to retention in sequence, and report each one's status.

    A stage that fails its check is blocked. It and all later stages keep their previous tables.
    """
    store = StageStore(spark, output_dir)
    pipeline = Refresh(store, _build_ledger_stages(store, data_dir, settings))
    outcomes = dict.fromkeys(_CHECKED_STAGES, ("not_run", None, None))
    for job, table in _CHECKED_STAGES.items():
        try:
            pipeline.run([table])
        except CheckFailed as error:
            log.error("stage %s is blocked: %s", table, error)
            outcomes[job] = "blocked", None, None
            break
        warnings = [
            name
            for name, triggered in _get_stage_warnings(
                pipeline, table, settings
            ).items()
            if triggered
        ]
        outcomes[job] = "published", pipeline.figures(table)["rows"], ",".join(warnings)
    rows = [
        (stage_no, job, *outcomes[job])
        for stage_no, job in enumerate(outcomes, start=1)
    ]
    schema = (
        "stage_no int, stage string, status string, row_count long, warnings string"
    )
    return create_literal_table(spark, rows, schema)


def _get_stage_warnings(
    pipeline: Refresh, table: str, settings: Settings
) -> dict[str, bool]:
    """Map each non-blocking warning for a published stage to whether it was triggered."""
    read = pipeline.store.read
    scoring = settings.scoring
    if table == "lines":
        pipeline.run(["revenue_tiers"])
        return {
            "unclassified_lines": pipeline.figures(table)["unclassified"] > 0,
            "tiers_differ": not read("revenue_tiers").first().ties_out,
        }
    if table == "segments":
        edges_by_measure = vars(
            segments.compute_quantile_edges(read("buyers"), scoring.bins)
        )
        size_warnings = audit.get_small_segment_warnings(
            pipeline.figures(table)["sizes"], scoring
        )
        duplicate_edge_flags = {
            f"{measure}_edges": len({edge.exact for edge in edges}) < len(edges)
            for measure, edges in edges_by_measure.items()
        }
        return duplicate_edge_flags | {"small_segment": bool(size_warnings)}
    return {}


class _SimulatedFailure(Exception):
    """Raised to abort the first run of a recovery test."""


def _with_simulated_failure(stage: Stage) -> Stage:
    """Return a copy of the activity stage that writes partial output and fails before commit."""

    def build_partial_output(lines: DataFrame) -> DataFrame:
        return stage.build(lines).filter("months_since_first_purchase = 0")

    def raise_failure(*_: StageOutput) -> None:
        raise _SimulatedFailure

    return replace(stage, build=build_partial_output, check=raise_failure)


def resume_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Test failure recovery on cluster storage by aborting a refresh mid-stage and restarting it.

    Returns each main stage's row count and monetary total, and whether the restart reused it.
    """
    tables = [table for _, table, _ in _MAIN_STAGES]
    store = StageStore(spark, output_dir)
    stages = _build_ledger_stages(store, data_dir, settings)
    stages_with_failure = [
        _with_simulated_failure(stage) if stage.name == "activity" else stage
        for stage in stages
    ]
    with suppress(_SimulatedFailure):
        for table in tables:
            Refresh(store, stages_with_failure).run([table])

    reused = Refresh(StageStore(spark, store.root), stages).run(tables)
    return union_by_name(
        store.read(table).agg(
            *aliased_columns(
                stage_no=F.lit(stage_no),
                stage=F.lit(job),
                reused=F.lit(reused[table]),
                row_count="count(*)",
                money_total=(
                    money_sum(money_column)
                    if money_column
                    else f"CAST(NULL AS {MONEY_TYPE})"
                ),
            )
        )
        for stage_no, (job, table, money_column) in enumerate(_MAIN_STAGES, start=1)
    )


def reconcile_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reconcile counts and monetary totals across the stored stages and the dashboard.

    Stages are built only if the output directory is empty; otherwise they must exist and are
    left unchanged.
    """
    store = StageStore(spark, output_dir)
    _prepare_audit(store, data_dir, settings, [*_CHAIN_STAGES, "dashboard"])
    checks = store.write("reconciliation", audit_chain(store, settings))
    return audit.enforce_checks(checks, "link") if strict else checks


def stage_invariants(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count invariant violations in the stored stages up to retention.

    Stages are built only if the output directory is empty; otherwise they must exist and are
    left unchanged.
    """
    store = StageStore(spark, output_dir)
    _prepare_audit(store, data_dir, settings, _INVARIANT_STAGES)
    checks = store.write("invariants", audit_invariants(store, settings))
    return audit.enforce_checks(checks) if strict else checks


def cohort_membership_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the stored activity and retention matrix against the customer table, per buyer.

    Stages are built only if the output directory is empty; otherwise they must exist and are
    left unchanged.
    """
    store = StageStore(spark, output_dir)
    tables = ["customers", "activity", "retention"]
    _prepare_audit(store, data_dir, settings, tables)
    customers, activity, retention = map(store.read, tables)
    checks = materialize(
        audit.audit_cohort_membership(with_cohort(customers), activity, retention)
    )
    return audit.enforce_cohort_membership(checks) if strict else checks


def headline_figures(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the eight headline metrics used in reports."""
    return _compute_headline_metrics(Analysis.of(spark, data_dir, settings))


def _compute_headline_metrics(analysis: Analysis) -> DataFrame:
    population = analysis.population
    scoring = analysis.settings.scoring
    return audit.headline_figures(
        analysis.ledger, analysis.customers, population, scoring
    )


def headline_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Check the headline metrics for drift from the user-supplied expected values."""
    expectations = read_table(spark, data_dir, "audit_expectations")
    metrics = materialize(headline_figures(spark, data_dir, settings=settings))
    checks = audit.check_headline_drift(metrics, expectations, settings.reporting)
    return audit.enforce_checks(checks, "metric") if strict else checks


def data_quality_review(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quantify all known data quality issues in one table, and also store the headline metrics."""
    analysis = Analysis.of(
        spark, data_dir, settings, ["country", "gross_revenue", "return_value"]
    )

    def build_issue_summary() -> DataFrame:
        issues = run_concurrently(
            spark,
            lambda: data_quality.count_line_issues(analysis.lines),
            lambda: data_quality.count_bookkeeping_issues(
                analysis.buyers, analysis.lines, settings
            ),
            lambda: data_quality.count_scoring_issues(analysis.buyers, settings),
            lambda: data_quality.count_cohort_issues(analysis.retention, settings),
            lambda: data_quality.count_coverage_issues(analysis.value, settings),
        )
        return data_quality.summarise_issues(issues)

    return StageStore(spark, output_dir).write_all(
        data_quality_review=build_issue_summary,
        headline_figures=lambda: _compute_headline_metrics(analysis),
    )["data_quality_review"]
