"""Tests for rerunning merge and streaming jobs after the source ledger has changed."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from patronage import CheckFailed
from patronage.functions.frames import create_literal_table
from patronage.operators.customers import customer_table
from patronage.operators.transactions import classify_lines
from patronage.plans.catalogue import JOBS
from patronage.settings import DEFAULT_SETTINGS
from patronage.sources.editions import LedgerVersion
from patronage.sources.schemas import FEED_SCHEMA, LEDGER_SCHEMA
from patronage.streaming import merge
from tests.shops import (
    copy_parts,
    feed_row,
    make_ledger_df,
    ledger_row,
    write_shop,
    write_table,
)
from tests.support import assert_same_rows, get_expected_rows

LEDGER_DEPENDENT_JOBS = [
    "merge_feed_into_ledger",
    "merge_customer_table",
    "stream_cohort_retention",
    "stream_segment_refresh",
    "stream_clv_scores",
]
INITIAL_LINES = [
    ledger_row("1", "2011-01-10 10:00", 1),
    ledger_row("2", "2011-03-10 10:00", 2),
]
FEED_LINE = ledger_row("3", "2011-04-01 10:00", 2)
# One more line for an existing ledger invoice, one for the feed invoice, and one for a new customer.
ADDED_LINES = [INITIAL_LINES[0], FEED_LINE, ledger_row("4", "2011-02-01 10:00", 3)]


def corrupt_file(path: Path) -> None:
    """Overwrite a file with zeros, preserving its size and timestamps, so that any reread fails."""
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_reruns_after_ledger_correction_and_append_match_fresh_runs(
    spark, awkward, tmp_path
):
    data_dir = tmp_path / "shop"
    ledger_dir = tmp_path / "shop" / "invoice_lines.parquet"

    def run_all_jobs() -> list:
        def run_job(job: str):
            return JOBS[job](spark, str(data_dir), output_dir=str(tmp_path / job))

        with ThreadPoolExecutor(len(LEDGER_DEPENDENT_JOBS)) as pool:
            return list(pool.map(run_job, LEDGER_DEPENDENT_JOBS))

    copy_parts(awkward, data_dir, range(3), "invoice_feed")
    copy_parts(awkward, data_dir, range(2), "invoice_lines")
    original_table = pq.read_table(ledger_dir / "part [0].parquet")
    wrong_ids_table = original_table.set_column(
        6, "customer_id", pc.negate(original_table["customer_id"])
    )
    pq.write_table(wrong_ids_table, ledger_dir / "part [0].parquet")
    run_all_jobs()
    copy_parts(awkward, data_dir, range(1), "invoice_lines")
    run_all_jobs()
    copy_parts(awkward, data_dir, range(2, 3), "invoice_lines")
    corrupt_file(ledger_dir / "part [1].parquet")

    for job, result in zip(LEDGER_DEPENDENT_JOBS, run_all_jobs()):
        assert_same_rows(result, get_expected_rows(awkward, job))


@pytest.fixture
def ledger(spark, store, tmp_path):
    """Initialize the customer table from a ledger, merge one feed batch and return the ledger directory."""
    write_table(
        tmp_path / "ledger" / "year=2011" / "first.parquet",
        INITIAL_LINES,
        LEDGER_SCHEMA,
    )
    merge.init_customers(store, str(tmp_path / "ledger"))
    merge.merge_into_customers(
        store,
        create_literal_table(
            spark, [feed_row(1, "2011-06-01", FEED_LINE)], FEED_SCHEMA
        ),
    )
    return tmp_path / "ledger"


@pytest.mark.parametrize("table", ["_accounts", "_ledger_files"])
def test_new_files_are_processed_exactly_once_after_crash(
    spark, store, ledger, crash_once, caplog, table
):
    write_table(ledger / "year=2012" / "later.parquet", ADDED_LINES, LEDGER_SCHEMA)
    crash_once(merge.CUSTOMERS + table)
    with pytest.raises(OSError, match="storage went away"):
        merge.init_customers(store, str(ledger))

    starting_df = merge.init_customers(store, str(ledger))

    for actual_df, lines in (
        (starting_df, []),
        (store.read(merge.CUSTOMERS), [FEED_LINE]),
    ):
        assert_same_rows(
            actual_df,
            customer_table(
                classify_lines(
                    make_ledger_df(spark, INITIAL_LINES + ADDED_LINES + lines)
                )
            ),
        )
    assert "rebuilt" not in caplog.text


def test_changed_rules_apply_to_both_ledger_and_feed_lines(spark, store, ledger):
    rules = replace(DEFAULT_SETTINGS.ledger, cancellation_prefix="3")
    merge.init_customers(store, str(ledger), rules)
    expected_df = customer_table(
        classify_lines(make_ledger_df(spark, [*INITIAL_LINES, FEED_LINE]), rules)
    )
    assert_same_rows(store.read(merge.CUSTOMERS), expected_df)


def test_change_kind_is_preserved_after_crash_and_rerun(
    spark, store, crash_once, tmp_path
):
    feed_rows = [
        feed_row(1, "2011-06-01", FEED_LINE),
        feed_row(2, "2011-06-02", ADDED_LINES[2]),
    ]
    data_dir = write_shop(tmp_path / "shop", INITIAL_LINES, feed_rows)
    merge.init_customers(store, f"{data_dir}/invoice_lines.parquet")
    crash_once(merge.CUSTOMERS)
    with pytest.raises(OSError, match="storage went away"):
        JOBS["merge_customer_table"](spark, data_dir, output_dir=store.root)
    for _ in range(2):
        merged_df = JOBS["merge_customer_table"](spark, data_dir, output_dir=store.root)
        change_kinds = dict(merged_df.select("customer_id", "change_kind").collect())
        assert change_kinds == {1: "unchanged", 2: "updated", 3: "inserted"}


def test_concurrent_ledger_modification_raises(spark, tmp_path):
    write_table(tmp_path / "first.parquet", INITIAL_LINES, LEDGER_SCHEMA)
    version = LedgerVersion(spark, str(tmp_path))
    write_table(tmp_path / "later.parquet", ADDED_LINES, LEDGER_SCHEMA)
    with pytest.raises(CheckFailed, match="being written to"):
        version.require_unchanged()


def assert_customer_tables_match(
    store, ledger_lines: list[tuple], feed_lines: list[tuple]
) -> None:
    for table, lines in (
        (merge.STARTING_CUSTOMERS, ledger_lines),
        (merge.CUSTOMERS, ledger_lines + feed_lines),
    ):
        assert_same_rows(
            store.read(table),
            customer_table(classify_lines(make_ledger_df(store.spark, lines))),
        )


# Synthetic lines with duplicates and with a null customer, invoice or country.
EDGE_CASE_ROWS = [
    *INITIAL_LINES * 2,
    ledger_row("5", "2011-01-01", None),
    ledger_row(None, "2011-01-02", 2, country=None),
]


@pytest.mark.parametrize("first", [EDGE_CASE_ROWS, []])
def test_orders_and_accounts_are_stored_once_until_ledger_append(
    spark, store, tmp_path, first
):
    ledger_dir = tmp_path / "ledger"
    write_table(ledger_dir / "empty.parquet", [], LEDGER_SCHEMA)
    write_table(ledger_dir / "first.parquet", first, LEDGER_SCHEMA)
    merge.init_customers(store, str(ledger_dir))
    corrupt_file(ledger_dir / "first.parquet")
    merge.merge_into_customers(
        store,
        create_literal_table(
            spark, [feed_row(1, "2011-06-01", FEED_LINE)], FEED_SCHEMA
        ),
    )
    merge.init_customers(store, str(ledger_dir))
    assert len(list(Path(store.root).glob("*_accounts*"))) == 2

    write_table(ledger_dir / "later.parquet", ADDED_LINES, LEDGER_SCHEMA)
    merge.init_customers(store, str(ledger_dir))

    assert_customer_tables_match(store, first + ADDED_LINES, [FEED_LINE])


@pytest.mark.parametrize(
    "table",
    [
        f"{merge.CUSTOMERS}_accounts",
        merge.STARTING_CUSTOMERS,
        f"{merge.CUSTOMERS}_ledger_files",
    ],
)
def test_interrupted_initial_load_completes_on_retry(
    store, crash_once, tmp_path, table
):
    ledger_dir = tmp_path / "ledger"
    write_table(ledger_dir / "first.parquet", INITIAL_LINES, LEDGER_SCHEMA)
    crash_once(table)
    with pytest.raises(OSError, match="storage went away"):
        merge.init_customers(store, str(ledger_dir))

    merge.init_customers(store, str(ledger_dir))
    write_table(ledger_dir / "later.parquet", ADDED_LINES, LEDGER_SCHEMA)
    merge.init_customers(store, str(ledger_dir))

    assert_customer_tables_match(store, INITIAL_LINES + ADDED_LINES, [])


def test_interrupted_shared_accounts_copy_completes_on_retry(store, ledger, crash_once):
    write_table(ledger / "year=2012" / "later.parquet", ADDED_LINES, LEDGER_SCHEMA)
    crash_once(f"{merge.STARTING_CUSTOMERS}_accounts")
    with pytest.raises(OSError, match="storage went away"):
        merge.init_customers(store, str(ledger))

    merge.init_customers(store, str(ledger))

    assert_customer_tables_match(store, INITIAL_LINES + ADDED_LINES, [FEED_LINE])
