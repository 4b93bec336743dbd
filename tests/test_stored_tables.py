"""Tests for the tables that jobs write to their output directory, including rerun behaviour."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from patronage.plans.analysis import Analysis
from patronage.plans.catalogue import JOBS
from patronage.sources.store import StageStore
from patronage.sources.tables import read_ledger
from tests import brute_force
from tests.support import assert_same_rows, get_expected_rows

# Secondary output tables of each job. An entry is "table:job", naming the job whose result the
# table should match, or just "table" when the two share a name.
STORED_TABLES_BY_JOB = {
    "profile_report": [
        "top_countries",
        "null_profile",
        "prefix_crosstab",
        "negative_price_rows",
        "admin_code_profile",
    ],
    "classify_transactions": ["transaction_type_summary"],
    "customer_table": ["customer_describe"],
    "rfm_table": ["excluded_customers:rfm_excluded"],
    "rfm_diagnostics": ["snapshot_sensitivity", "returns_comparison"],
    "segment_validation": ["dunn_posthoc"],
    "segment_migration": ["transition_matrix", "segment_stay_rate"],
    "monthly_activity": ["cohorts:cohort_assignment"],
    "cohort_findings": [
        "cohort_time_trend",
        "seasonal_retention_test",
        "cohort_size_seasonality",
    ],
    "cohort_age_confound": ["cohort_profile", "segment_mix_by_cohort"],
    "clv_validation": ["backtest_metrics:clv_backtest_metrics", "decile_capture"],
    "customer_value": ["segment_value_summary", "value_mismatches"],
}


@pytest.fixture(scope="module")
def shared_store(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("all jobs"))
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda job: JOBS[job](spark, awkward, output_dir=output_dir),
                STORED_TABLES_BY_JOB,
            )
        )
    return StageStore(spark, output_dir)


@pytest.mark.parametrize(
    "entry", [entry for tables in STORED_TABLES_BY_JOB.values() for entry in tables]
)
def test_secondary_table_matches_standalone_job(shared_store, awkward, entry):
    table, job = entry.split(":") if ":" in entry else (entry, entry)
    reference_impl = getattr(
        brute_force, job, lambda data_dir: get_expected_rows(data_dir, job)
    )
    assert_same_rows(
        shared_store.read(table), list(reference_impl(awkward)), tolerance=1e-8
    )


def test_rerun_leaves_no_stale_month_partitions(spark, awkward, uniform, store):
    for data_dir in (awkward, uniform):
        JOBS["classify_transactions"](spark, data_dir, output_dir=store.root)

    lines_df = store.read("lines")

    assert_same_rows(
        lines_df.drop("invoice_month"),
        get_expected_rows(uniform, "classify_transactions"),
    )
    assert {Path(file).parent.name for file in lines_df.inputFiles()} == {
        "invoice_month=2010-06-01"
    }


def test_analysis_builds_each_table_once_with_all_columns(spark, awkward):
    analysis = Analysis(read_ledger(spark, awkward))
    first_df, second_df = analysis.together("customers", "customers")
    assert first_df is second_df
    assert_same_rows(first_df, get_expected_rows(awkward, "customer_table"))
