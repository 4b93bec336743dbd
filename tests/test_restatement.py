"""Tests for restating stored stages from a reissued ledger with the same row count as the original."""

import shutil
from collections import Counter

import pytest

from patronage import CheckFailed
from patronage.cli import main
from patronage.functions import frames
from patronage.functions.frames import create_literal_table
from patronage.operators import changes
from patronage.plans import restatement
from patronage.plans.refresh import Refresh
from patronage.plans.stages import Inputs, build_all_stages
from patronage.sources.store import StageStore
from patronage.sources.tables import get_ledger_path
from tests.shops import make_ledger_df, ledger_row, write_shop
from tests.support import assert_same_rows, get_expected_rows, rows_scanned

UNCHANGED_LINES = [
    ledger_row("1", "2011-01-10 10:00", 1),
    ledger_row("2", "2011-02-10 10:00", 2, price=30),
]
ORIGINAL_LINES = [
    *UNCHANGED_LINES,
    UNCHANGED_LINES[0],
    UNCHANGED_LINES[0],
    ledger_row("3", "2011-01-11 10:00", 3, price=20),
]
RESTATED_LINES = [
    *UNCHANGED_LINES,
    *[ledger_row("4", "2011-01-12 10:00", 4, description=None)] * 3,
]
# Row counts per tracked stage: (before, after, added, removed, changed).
EXPECTED_COUNTS = [
    (5, 5, 3, 3, 0),
    *[(3, 3, 1, 1, 1)] * 3,
    (3, 3, 1, 1, 0),
    (4, 4, 0, 0, 0),
]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    store = StageStore(spark, str(tmp_path_factory.mktemp("first")))
    stages = build_all_stages(store, Inputs(make_ledger_df(spark, ORIGINAL_LINES)))
    Refresh(store, stages).run([*restatement.TRACKED_STAGES, "revenue_tiers"])
    return store.root


@pytest.fixture
def folder(spark, refreshed, tmp_path):
    return StageStore(spark, str(shutil.copytree(refreshed, tmp_path / "copy")))


def run_restatement(store, rows):
    summary_df = restatement.restate(store, Inputs(make_ledger_df(store.spark, rows)))
    return [row[2:] for row in sorted(summary_df.collect())]


def test_restate_rebuilds_all_stored_stages_and_records_changes(folder, tmp_path):
    data_dir = write_shop(tmp_path / "shop", RESTATED_LINES)
    assert (
        main(
            ["restate", "--ledger", get_ledger_path(data_dir), "--output", folder.root]
        )
        == 0
    )

    assert [
        row[2:] for row in sorted(folder.read(restatement.SUMMARY_TABLE).collect())
    ] == EXPECTED_COUNTS
    assert_same_rows(
        folder.read("revenue_tiers"), get_expected_rows(data_dir, "revenue_tiers")
    )
    for table, (job, _) in restatement.TRACKED_STAGES.items():
        assert_same_rows(
            folder.read(table).drop("invoice_month"), get_expected_rows(data_dir, job)
        )
    invoice_columns = "change", "copies", "before.invoice", "after.invoice"
    assert sorted(folder.read("lines_changes").select(*invoice_columns).collect()) == [
        ("added", 3, None, "4"),
        ("removed", 1, "3", None),
        ("removed", 2, "1", None),
    ]
    revenue_columns = "customer_id", "change", "before.net_revenue", "after.net_revenue"
    assert sorted(
        folder.read("customers_changes").select(*revenue_columns).collect()
    ) == [
        (1, "changed", 30, 10),
        (3, "removed", 20, None),
        (4, "added", None, 30),
    ]


@pytest.mark.parametrize("table", ["segments", "buyers_changes"])
def test_restate_is_restartable_and_idempotent(folder, crash_once, table):
    crash_once(table)
    with pytest.raises(OSError, match="storage went away"):
        run_restatement(folder, RESTATED_LINES)
    assert run_restatement(folder, RESTATED_LINES) == EXPECTED_COUNTS
    commit_before = folder.commit("lines_changes")
    assert run_restatement(folder, RESTATED_LINES[::-1]) == EXPECTED_COUNTS
    assert folder.commit("lines_changes") == commit_before


def test_identical_ledger_has_no_changes_and_becomes_next_baseline(folder):
    assert {counts[2:] for counts in run_restatement(folder, ORIGINAL_LINES)} == {
        (0, 0, 0)
    }
    assert run_restatement(folder, []) == [
        (row_count, 0, 0, row_count, 0) for row_count, *_ in EXPECTED_COUNTS
    ]


def test_restate_rejects_empty_store(store):
    with pytest.raises(CheckFailed, match="lacks the stages lines, customers"):
        run_restatement(store, RESTATED_LINES)


def test_diff_detects_value_in_adjacent_null_column_or_new_column(spark):
    before_df = create_literal_table(
        spark, [(None, "x", None), (1, "y", "y")], "id int, a string, b string"
    )
    rows = [(None, None, "x", None), (1, "y", "y", None), (1, "y", "y", 5)]
    after_df = create_literal_table(spark, rows, "id int, a string, b string, sign int")
    diff_df = changes.by_content(before_df, after_df, "id").selectExpr(
        "change", "nvl(before, after)"
    )
    assert set(diff_df.collect()) == {
        ("removed", (None, "x", None, None)),
        ("added", rows[0]),
        ("added", rows[2]),
    }


def test_diff_rescans_only_changed_month_partitions(folder, monkeypatch):
    by_content, scan_counts = changes.by_content, []

    def diff_and_record_scan(*args):
        scan_counts.append(rows_scanned(diff_df := by_content(*args)))
        return diff_df

    monkeypatch.setattr(changes, "by_content", diff_and_record_scan)
    january_rows = [row for row in ORIGINAL_LINES if row != UNCHANGED_LINES[1]]

    assert run_restatement(
        folder, [*january_rows, ledger_row("5", "2011-03-01 10:00", 2)]
    )[0] == (5, 5, 1, 1, 0)
    assert scan_counts == [2]


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_partition_pruning_does_not_affect_diff(store, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Invoice "a" differs in month 1 but not in month 2, where only one version is rescanned.
    unchanged_rows = [
        ("a", 1, "x"),
        ("a", 2, "x"),
        (None, 2, None),
        (None, None, None),
        ("b", 3, "x"),
    ]
    removed_rows = [("a", 1, "y"), ("c", 4, "x"), *[(None, None, None)] * 2]
    added_rows = [("d", 2, "x"), ("c", 5, "x"), ("e", None, ""), *[("b", 3, "x")] * 2]

    def write_lines(rows):
        df = create_literal_table(
            store.spark, rows, "invoice string, month int, part string"
        )
        return store.write("lines", df, partition_by=["month"])

    diff_df = changes.by_content(
        write_lines(unchanged_rows + removed_rows),
        write_lines(unchanged_rows + added_rows),
        "invoice",
        ["month"],
    )

    assert Counter(
        diff_df.selectExpr("change", "nvl(before, after)", "copies").collect()
    ) == Counter(
        (change, row, count)
        for change, rows in (("removed", removed_rows), ("added", added_rows))
        for row, count in Counter(rows).items()
    )
