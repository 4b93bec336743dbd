"""Restate an output directory from a reissued ledger and capture row-level changes.

The current table versions are recorded as a baseline before any table is replaced. An interrupted
restatement therefore resumes against the same baseline, and rerunning a completed one leaves its
change tables untouched.
"""

import uuid
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from patronage.functions.frames import with_observation, create_literal_table
from patronage.operators import audit, changes
from patronage.plans.refresh import Refresh
from patronage.plans.stages import Inputs, build_all_stages
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.store import Commit, StageStore

SUMMARY_TABLE = "restatement"
_BASELINE_NAME = "restatement_baseline"
# Table name -> (job name, key columns) for the stages with change tracking, in pipeline order.
TRACKED_STAGES = {
    "lines": ("classify_transactions", []),
    "customers": ("customer_table", ["customer_id"]),
    "buyers": ("rfm_table", ["customer_id"]),
    "segments": ("rfm_segments", ["customer_id"]),
    "activity": ("monthly_activity", ["customer_id", "activity_month"]),
    "retention": ("retention_matrix", ["cohort_month", "month_offset"]),
}
_COUNT_COLUMNS = ("rows_before", "rows_after", *changes.KINDS)


def get_change_table_name(table: str) -> str:
    """Return the name of a stage's change table, which uses the ``operators.changes`` format."""
    return f"{table}_changes"


def restate(
    store: StageStore, reissued: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh all stored stages from the reissued inputs and count the changes per tracked stage.

    The inputs are a full snapshot, so callers need not identify the changed lines. The tracked
    stages must already exist. Do not remove superseded versions until the restatement completes.
    """
    refit = store.commit("model_fit") is not None
    refresh = Refresh(store, build_all_stages(store, reissued, settings, refit))
    refresh.require(TRACKED_STAGES)
    stored_stages = [name for name in refresh.stages if store.commit(name)]

    baseline = store.notes(_BASELINE_NAME)
    summary = store.notes(SUMMARY_TABLE)
    if baseline.get("id") == summary.get("baseline"):
        if summary.get("versions") == _versions(store) and refresh.is_up_to_date(
            TRACKED_STAGES
        ):
            refresh.run(stored_stages)
            return store.read(SUMMARY_TABLE)
        baseline = _record_baseline(refresh)

    refresh.run(stored_stages)
    record_changes = partial(_record_changes, refresh, baseline)
    stage_counts = run_concurrently(
        store.spark, *(partial(record_changes, table) for table in TRACKED_STAGES)
    )
    jobs = (job for job, _ in TRACKED_STAGES.values())
    rows = [
        (stage_no, job, *counts)
        for stage_no, (job, counts) in enumerate(zip(jobs, stage_counts), start=1)
    ]
    schema = ", ".join(
        ["stage_no int, stage string", *(f"{name} long" for name in _COUNT_COLUMNS)]
    )
    metadata = {"baseline": baseline["id"], "versions": _versions(store)}
    return store.write(
        SUMMARY_TABLE, create_literal_table(store.spark, rows, schema), notes=metadata
    )


def _versions(store: StageStore) -> list[list[int]]:
    return [store.commit(table).versions for table in TRACKED_STAGES]


def _record_baseline(refresh: Refresh) -> dict:
    store = refresh.store
    row_counts = {table: refresh.figures(table)["rows"] for table in TRACKED_STAGES}
    commits = {table: asdict(store.commit(table)) for table in TRACKED_STAGES}
    metadata = {"id": uuid.uuid4().hex, "commits": commits, "rows": row_counts}
    baseline_df = create_literal_table(
        store.spark, row_counts.items(), "stage string, rows long"
    )
    store.write(_BASELINE_NAME, baseline_df, notes=metadata)
    return metadata


def _record_changes(refresh: Refresh, baseline: dict, table: str) -> tuple[int, ...]:
    """Write a stage's change table, failing unless it reconciles with the new row count."""
    store, (_, key_columns) = refresh.store, TRACKED_STAGES[table]
    versions = store.read(
        table, as_of=Commit(**baseline["commits"][table])
    ), store.read(table)
    if key_columns:
        changes_df = changes.diff_by_key(*versions, key_columns)
    else:
        changes_df = changes.by_content(
            *versions, "invoice", refresh.stages[table].partition_by
        )
    changes_df, observation = with_observation(
        changes_df, **changes.build_change_count_exprs()
    )
    rows_before = baseline["rows"][table]
    rows_after = refresh.figures(table)["rows"]

    def validate_row_count(_: DataFrame) -> None:
        net_added = observation.get["added"] - observation.get["removed"]
        audit.require(changes_add_up=rows_after == rows_before + net_added)

    store.write(get_change_table_name(table), changes_df, check=validate_row_count)
    return rows_before, rows_after, *observation.get.values()
