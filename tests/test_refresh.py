"""Tests for the full refresh, its restart and rerun behaviour, and the audits of its output."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage import CheckFailed, SchemaError
from patronage.functions.frames import create_literal_table
from patronage.operators import audit, cohorts, dashboard, models
from patronage.plans import refresh_jobs, sql, value_jobs
from patronage.plans.refresh import Refresh
from patronage.plans.stages import Inputs, build_all_stages
from patronage.settings import DEFAULT_SETTINGS
from patronage.sources.store import StageStore
from patronage.sources.tables import get_extract_paths, get_table_path
from tests.shops import EDGE_CASE_LINES, write_shop
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_expected_rows,
    get_single_row,
    run_sql,
)


def make_inputs(data_dir):
    return Inputs(
        get_table_path(data_dir, "invoice_lines"), get_extract_paths(data_dir)
    )


def get_built_stages(reused_by_stage: dict) -> set:
    return {stage for stage, reused in reused_by_stage.items() if not reused}


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed")
    return output_dir, get_single_row(
        refresh_jobs.full_refresh(spark, awkward, output_dir=str(output_dir))
    )


@pytest.fixture
def copy(spark, refreshed, tmp_path):
    """Return a store backed by a copy of the refresh output, which tests can safely modify."""
    return StageStore(spark, str(shutil.copytree(refreshed[0], tmp_path / "copy")))


def test_full_refresh_matches_individual_jobs_on_combined_ledger(
    spark, awkward, refreshed, copy, tmp_path
):
    rows = get_expected_rows(awkward, "ledger") + get_expected_rows(
        awkward, "ingest_ledger"
    )
    combined_dir = write_shop(
        tmp_path / "joint", [tuple(row.values())[:9] for row in rows]
    )
    fitted_settings = replace(
        DEFAULT_SETTINGS, model=models.read_parameters(copy.read("model_parameters"))
    )
    risk = get_single_row(
        value_jobs.revenue_at_risk(spark, combined_dir, settings=fitted_settings)
    )

    expected_summary = {
        "rejected_rows": len(get_expected_rows(awkward, "ingest_rejects")),
        **get_expected_rows(combined_dir, "headline_figures")[0],
        "revenue_at_risk_winsorized": risk["revenue_at_risk_winsorized"],
        "modelled_buyers": len(get_expected_rows(combined_dir, "calibration_holdout")),
        "converged": True,
        "tiers_tie_out": False,
        "chain_ok": True,
    }
    assert fitted_settings.model != DEFAULT_SETTINGS.model
    assert_same_rows([refreshed[1]], [expected_summary])
    for table, query_name in {
        "customers": "customer_table",
        "buyers": "rfm_table",
        "excluded_customers": "rfm_excluded",
        "segments": "rfm_segments",
        "activity": "monthly_activity",
        "retention": "retention_matrix",
        "segment_migration": "segment_migration",
    }.items():
        assert_same_rows(
            copy.read(table), run_sql(combined_dir, sql.build_query(query_name))
        )
    assert {row.win_back_rate for row in copy.read("campaign_returns").collect()} == {
        0.1,
        0.2,
        0.3,
    }


def test_second_run_reuses_all_stages(copy, awkward):
    assert not get_built_stages(
        Refresh(copy, build_all_stages(copy, make_inputs(awkward))).run()
    )


def test_missing_dashboard_json_is_republished(copy, awkward):
    dashboard_path = Path(copy.path("dashboard.json"))
    dashboard_path.unlink()
    assert get_built_stages(
        Refresh(copy, build_all_stages(copy, make_inputs(awkward))).run()
    ) == {"dashboard"}
    assert dashboard_path.exists()


def test_changed_setting_rebuilds_only_dependent_stages(copy, awkward):
    settings = replace(
        DEFAULT_SETTINGS, scoring=replace(DEFAULT_SETTINGS.scoring, bins=4)
    )
    pipeline = Refresh(copy, build_all_stages(copy, make_inputs(awkward), settings))
    assert get_built_stages(pipeline.run(["value", "retention", "validation"])) == {
        "segments",
        "value",
    }


def test_rerunning_single_stage_invalidates_downstream_stages(copy, awkward):
    pipeline = Refresh(copy, build_all_stages(copy, make_inputs(awkward)))
    before_df = copy.read("activity")
    assert_same_rows(pipeline.rerun("activity"), before_df)
    assert get_built_stages(pipeline.run(["retention", "segments"])) == {"retention"}


def test_changed_input_files_rebuild_all_stages(store, tmp_path):
    def run_pipeline(rows):
        ledger_path = get_table_path(
            write_shop(tmp_path / "shop", rows), "invoice_lines"
        )
        return get_built_stages(
            Refresh(store, build_all_stages(store, Inputs(ledger_path))).run(
                ["revenue_tiers"]
            )
        )

    assert (
        run_pipeline(EDGE_CASE_LINES)
        == run_pipeline(EDGE_CASE_LINES[:3])
        == {"lines", "revenue_tiers"}
    )
    assert store.read("lines").count() == 3


def test_restart_rebuilds_failed_stage_and_reuses_completed_stages(store, awkward):
    stages = build_all_stages(store, Inputs(get_table_path(awkward, "invoice_lines")))

    def inject_failure(stage):
        assertion = F.assert_true(F.col("activity_month") < "2011-06-01").isNull()
        return replace(
            stage, build=lambda lines: stage.build(lines).withColumn("ok", assertion)
        )

    stages_with_failure = [
        inject_failure(stage) if stage.name == "activity" else stage for stage in stages
    ]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        Refresh(store, stages_with_failure).run(["retention", "customers"])

    restart_result = Refresh(store, stages).run(["retention", "customers"])

    assert get_built_stages(restart_result) == {"activity", "retention"}
    assert_same_rows(
        store.read("retention"), get_expected_rows(awkward, "retention_matrix")
    )


def test_input_schema_is_validated_before_any_write(store, awkward):
    with pytest.raises(SchemaError, match="source_sheet is absent"):
        refresh_jobs.refresh_folder(
            store, Inputs(get_table_path(awkward, "invoice_feed"))
        )
    assert not store.files.exists(store.root)


def drop_customer(customer_id):
    return lambda df: df.filter(f"customer_id IS DISTINCT FROM {customer_id}")


def duplicate_customer(customer_id):
    return lambda df: df.union(df.filter(f"customer_id = {customer_id}"))


def set_column(column, sql_expr):
    return lambda df: df.withColumn(column, F.expr(sql_expr))


@pytest.mark.parametrize(
    ("stage", "damage", "links"),
    [
        ("lines", drop_customer(9), {"transactions_to_customers"}),
        (
            "buyers",
            set_column(
                "monetary", "monetary + int(customer_id = 1) - int(customer_id = 2)"
            ),
            {"customers_to_rfm", "rfm_to_segments"},
        ),
        (
            "segments",
            duplicate_customer(9),
            {"rfm_to_segments", "segments_to_cohorts", "cohorts_to_clv"},
        ),
        ("activity", drop_customer(10), {"segments_to_cohorts"}),
        ("calibration", drop_customer(1), {"cohorts_to_clv"}),
        (
            "calibration",
            set_column("customer_id", "IF(customer_id = 9, 5, customer_id)"),
            {"cohorts_to_clv"},
        ),
        ("value", drop_customer(7), {"value_to_dashboard"}),
    ],
)
def test_reconciliation_identifies_corrupt_stage(copy, stage, damage, links):
    copy.write(stage, damage(copy.read(stage)))
    reconciliation_rows = refresh_jobs.audit_chain(copy).collect()
    assert {row.link for row in reconciliation_rows if not row.ok} == links
    assert not any(row.all_ok for row in reconciliation_rows)


def test_reconciliation_detects_malformed_dashboard_json(copy):
    copy.files.write_text(copy.path("dashboard.json"), '{"overview": {"total_cust')
    with pytest.raises(CheckFailed, match="value_to_dashboard"):
        audit.enforce_checks(refresh_jobs.audit_chain(copy), "link")


def test_invariant_checks_count_violations(copy):
    for stage, corrupt in [
        (
            "lines",
            set_column("transaction_type", "nullif(transaction_type, 'free_item')"),
        ),
        ("buyers", set_column("recency_days", "IF(customer_id = 1, 0, recency_days)")),
        (
            "buyers",
            set_column("frequency", "IF(customer_id IN (1, 2), NULL, frequency)"),
        ),
        ("segments", duplicate_customer(1)),
        ("segments", drop_customer(2)),
        ("activity", drop_customer(10)),
    ]:
        copy.write(stage, corrupt(copy.read(stage)))

    checks = index_by_key(refresh_jobs.audit_invariants(copy), "check_name")

    assert checks["line_typed"]["violations"] >= 2
    expected_violations = {
        "recency_at_least_one": 1,
        "frequency_positive": 2,
        "buyer_labelled": 2,
        "offset_zero_once": 1,
        "retention_recount": 1,
    }
    assert {
        name: checks[name]["violations"] for name in expected_violations
    } == expected_violations


def test_strict_audits_raise_with_failed_check_names(spark, awkward):
    with pytest.raises(CheckFailed, match="line_classified.*tiers_tie_out"):
        refresh_jobs.stage_invariants(spark, awkward, strict=True)
    with pytest.raises(CheckFailed, match="Raw_Rows.*champions_count"):
        refresh_jobs.headline_drift(spark, awkward, strict=True)


def test_dashboard_export_writes_expected_json(spark, awkward, store):
    path = Path(store.path("dashboard.json"))
    store.files.write_text(str(path), "an earlier document")

    metrics_df = value_jobs.dashboard_export(spark, awkward, output_dir=store.root)

    document = json.loads(path.read_text(), parse_constant=pytest.fail)
    unrounded_metrics = {tuple(row[:3]): row.figure for row in metrics_df.collect()}
    assert (
        set(document) == {section for section, _, _ in unrounded_metrics}
        and len(document) == 9
    )
    segments = sorted(
        get_expected_rows(awkward, "segment_revenue"),
        key=lambda row: row["display_order"],
    )
    assert document["segments"] == {
        "labels": [row["segment"] for row in segments],
        "counts": [row["customers"] for row in segments],
        "revenue": [float(round(row["revenue"], 2)) for row in segments],
    }
    overview = document["overview"]
    assert overview["aov"] == round(unrounded_metrics["overview", "ALL", "aov"], 2)
    assert overview["pct_active_90d"] == round(
        unrounded_metrics["overview", "ALL", "pct_active_90d"], 1
    )
    monetary_stats = document["rfm_stats_by_segment"]["Champions"]["monetary"]
    assert list(monetary_stats) == [
        "count",
        "mean",
        "std",
        "min",
        "25%",
        "50%",
        "75%",
        "max",
    ]
    assert monetary_stats["std"] == round(
        unrounded_metrics["rfm_stats_by_segment", "Champions/monetary", "std"], 1
    )
    targets = index_by_key(
        get_expected_rows(awkward, "top_at_risk_targets"), "target_rank"
    )
    customer_ids = [target["customer_id"] for target in document["top_at_risk_targets"]]
    assert customer_ids == [targets[rank]["customer_id"] for rank in range(1, 11)]


def test_dashboard_is_not_published_when_reconciliation_fails(
    spark, uniform, store, monkeypatch
):
    store.files.write_text(store.path("dashboard.json"), "an earlier document")
    monkeypatch.setattr(
        dashboard, "document", lambda _: {"overview": {"total_customers": 0}}
    )
    with pytest.raises(CheckFailed, match="value_to_dashboard"):
        value_jobs.dashboard_export(spark, uniform, output_dir=store.root)
    assert store.files.read_text(store.path("dashboard.json")) == "an earlier document"


def test_repeated_check_failures_do_not_mask_other_failures(spark):
    checks_df = create_literal_table(
        spark, [("a", False)] * 500 + [("b", False)], "metric string, ok boolean"
    )
    with pytest.raises(CheckFailed, match="a, b$"):
        audit.enforce_checks(checks_df, "metric")


def test_audit_jobs_do_not_modify_existing_stages(spark, awkward, copy):
    def snapshot_files():
        return {
            path: path.read_bytes()
            for path in Path(copy.root).rglob("*")
            if path.is_file()
        }

    files_before = snapshot_files()
    assert (
        refresh_jobs.reconcile_chain(spark, awkward, output_dir=copy.root)
        .first()
        .all_ok
    )
    refresh_jobs.stage_invariants(spark, awkward, output_dir=copy.root)
    changed_paths = {
        path.relative_to(copy.root)
        for path, _ in files_before.items() ^ snapshot_files().items()
    }
    assert {path.parts[0] for path in changed_paths} == {"reconciliation", "invariants"}

    copy.write("segments", drop_customer(9)(copy.read("segments")))
    assert (
        not refresh_jobs.reconcile_chain(spark, awkward, output_dir=copy.root)
        .first()
        .all_ok
    )


@pytest.mark.parametrize("harm", [Path.unlink, lambda file: file.write_bytes(b"PAR1")])
def test_stage_with_missing_or_truncated_file_is_rebuilt(copy, awkward, harm):
    row_count = copy.read("segments").count()
    harm(next(Path(copy.path("segments")).rglob("*.parquet")))
    pipeline = Refresh(copy, build_all_stages(copy, make_inputs(awkward)))
    with pytest.raises(CheckFailed, match="missing from the stages segments"):
        pipeline.rerun("value")
    assert get_built_stages(pipeline.run(["segments"])) == {"segments"}
    assert copy.read("segments").count() == row_count


@pytest.mark.parametrize(
    ("name", "damage"),
    [
        ("lines", drop_customer(9)),
        (
            "lines",
            set_column("transaction_type", "nullif(transaction_type, 'free_item')"),
        ),
        ("customers", duplicate_customer(9)),
        ("buyers", duplicate_customer(9)),
        ("buyers", set_column("recency_days", "IF(customer_id = 9, 0, recency_days)")),
        ("segments", duplicate_customer(9)),
        ("segments", set_column("customer_id", "IF(customer_id = 9, 1, customer_id)")),
        ("segments", set_column("segment", "IF(customer_id = 9, NULL, segment)")),
        ("cohorts", drop_customer(9)),
        ("activity", drop_customer(10)),
        (
            "retention",
            set_column("active_customers", "active_customers + month_offset"),
        ),
        (
            "retention",
            set_column(
                "month_offset", "decode(month_offset, 1, 2, 2, 1, month_offset)"
            ),
        ),
        ("retention", set_column("retention_pct", "least(retention_pct, 99)")),
    ],
)
def test_corrupt_stage_output_is_not_committed(copy, awkward, name, damage):
    pipeline = Refresh(copy, build_all_stages(copy, make_inputs(awkward)))
    original_stage = pipeline.stages[name]
    commit_before = copy.commit(name)
    pipeline.stages[name] = replace(
        original_stage, build=lambda *inputs: damage(original_stage.build(*inputs))
    )
    with pytest.raises(CheckFailed):
        pipeline.rerun(name)
    assert copy.commit(name) == commit_before


def test_audits_detect_swapped_cohorts_when_counts_match(spark, awkward, copy):
    swap_ids_expr = "CASE customer_id WHEN 1 THEN 9 WHEN 9 THEN 1 ELSE customer_id END"
    copy.write(
        "activity", set_column("customer_id", swap_ids_expr)(copy.read("activity"))
    )
    checks = index_by_key(refresh_jobs.audit_invariants(copy), "check_name")
    assert (
        checks["offset_zero_once"]["ok"]
        and checks["retention_recount"]["violations"] == 3
    )

    copy.write(
        "activity", drop_customer(10)(duplicate_customer(3)(copy.read("activity")))
    )
    audit_df = refresh_jobs.cohort_membership_audit(
        spark, awkward, output_dir=copy.root
    )
    violations = {
        (f"{row[0]:%Y-%m}", row[1]): row[5:8]
        for row in audit_df.filter("NOT ok").collect()
    }
    # Each value holds the counts of (wrong-cohort, duplicate, missing) buyers.
    assert violations == {
        ("2010-01", 0): (1, 0, 1),
        ("2010-01", 1): (1, 0, 0),
        ("2010-03", 0): (0, 1, 0),
        ("2011-06", 0): (1, 0, 2),
        ("2011-06", 6): (1, 0, 0),
    }
    with pytest.raises(CheckFailed, match="cohort 2010-01-01"):
        refresh_jobs.cohort_membership_audit(
            spark, awkward, output_dir=copy.root, strict=True
        )


def test_blocked_and_downstream_stages_are_not_overwritten(
    spark, uniform, copy, monkeypatch
):
    commits_before = [copy.commit("activity"), copy.commit("retention")]
    original_fn = cohorts.monthly_activity
    monkeypatch.setattr(
        cohorts,
        "monthly_activity",
        lambda lines: duplicate_customer(9)(original_fn(lines)),
    )
    stage_results = sorted(
        refresh_jobs.checked_refresh(spark, uniform, output_dir=copy.root).collect()
    )
    assert [row[2:4] for row in stage_results[:5]] == [("published", 64)] * 5
    assert [row[2:] for row in stage_results[5:]] == [
        ("blocked", None, None),
        ("not_run", None, None),
    ]
    assert [copy.commit("activity"), copy.commit("retention")] == commits_before


def test_refresh_logs_duplicate_bin_edges(store, uniform, caplog):
    stages = build_all_stages(store, Inputs(get_table_path(uniform, "invoice_lines")))
    Refresh(store, stages).run(["segments"])
    assert "recency edges 1 and 2 coincide" in caplog.text


@pytest.mark.parametrize(
    "job", ["cohort_membership_audit", "reconcile_chain", "stage_invariants"]
)
def test_audit_reports_uncommitted_stage_without_rebuilding(spark, awkward, copy, job):
    next(Path(copy.path("activity")).rglob("_commit.json")).unlink()
    paths_before = set(Path(copy.root).rglob("*"))
    with pytest.raises(CheckFailed, match="lacks the stages activity$"):
        getattr(refresh_jobs, job)(spark, awkward, output_dir=copy.root)
    assert set(Path(copy.root).rglob("*")) == paths_before


@pytest.mark.parametrize(
    "name", ["lines", "buyers", "segments", "cohorts", "retention"]
)
def test_metric_based_stage_check_triggers_no_spark_job(spark, copy, awkward, name):
    pipeline = Refresh(copy, build_all_stages(copy, make_inputs(awkward)))
    sc = spark.sparkContext
    original_stage = pipeline.stages[name]
    check_results = []

    def check_in_job_group(*stages):
        sc.setJobGroup(f"checking {name}", "")
        check_results.append(original_stage.check(*stages))
        sc.setJobGroup("other work", "")

    pipeline.stages[name] = replace(original_stage, check=check_in_job_group)
    assert pipeline.rerun(name).count() == pipeline.figures(name)["rows"]
    assert check_results and not sc.statusTracker().getJobIdsForGroup(
        f"checking {name}"
    )


def test_metrics_are_recomputed_for_stage_written_by_another_job(copy, awkward):
    pipeline = Refresh(copy, build_all_stages(copy, make_inputs(awkward)))
    observed_metrics = pipeline.figures("segments")
    copy.write("segments", copy.read("segments"))
    assert (
        not copy.notes("segments") and pipeline.figures("segments") == observed_metrics
    )
