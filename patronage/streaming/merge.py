"""Merge feed batches into stored tables, deduplicating lines that are delivered more than once.

Call a table's ``init_*`` function before each series of batches. The first call loads the full
ledger; later calls apply the ledger changes since then and preserve the batches already merged.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import month_start, aliased_columns, time_literal
from patronage.functions.frames import materialize_and_count, union_by_name
from patronage.settings import DEFAULT_SETTINGS, LedgerRules
from patronage.sources.editions import LedgerVersion, LedgerSource
from patronage.sources.store import StageStore
from patronage.streaming.history import sync_with_ledger
from patronage.streaming.journal import Journal
from patronage.streaming.state import customer_tables, update_customers
from patronage.streaming.steps import IncrementalStep, copy_tables, is_batch_committed

LINES = "merged_lines"
CUSTOMERS = "merged_customers"
STARTING_CUSTOMERS = "starting_customers"


def split_into_monthly_batches(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per calendar month of ``posted_ts``, oldest first."""
    month_bounds = feed.groupBy(month_start("posted_ts")).agg(
        F.min("posted_ts"), F.max("posted_ts")
    )
    for _, min_ts, max_ts in sorted(month_bounds.collect()):
        yield feed.filter(
            F.col("posted_ts").between(time_literal(min_ts), time_literal(max_ts))
        )


def init_ledger(
    store: StageStore,
    ledger: LedgerSource,
    rules: LedgerRules = DEFAULT_SETTINGS.ledger,
) -> None:
    """Load the classified ledger, partitioned by invoice month, as the base table for batches."""
    ledger_version = LedgerVersion(store.spark, ledger)
    append = partial(_append_lines, store)
    sync_with_ledger(
        store, [LINES], append, ledger_version, rules, _journal(store, LINES, rules)
    )


def merge_into_ledger(
    store: StageStore, batch: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> None:
    """Append a batch's lines to their invoice month partitions, skipping ids already stored."""
    _merge_with_recovery(store, LINES, partial(_append_lines, store), batch, rules)


def init_customers(
    store: StageStore,
    ledger: LedgerSource,
    rules: LedgerRules = DEFAULT_SETTINGS.ledger,
) -> DataFrame:
    """Build the base customer table from the ledger and return it without any batches applied.

    This starting table is stored separately and synced with the ledger like the merged table.
    The two share their order and account state tables until the ledger changes.
    """
    ledger_version = LedgerVersion(store.spark, ledger)
    journal = _journal(store, CUSTOMERS, rules)
    starting_tables, merged_tables = map(
        customer_tables, (STARTING_CUSTOMERS, CUSTOMERS)
    )
    is_initial_load = not any(
        store.files.exists(store.path(table))
        for table in (*starting_tables, *merged_tables)
    )

    def update_starting(step: IncrementalStep) -> None:
        if is_initial_load:
            update_customers(store, CUSTOMERS, step)
            copy_tables(store, [CUSTOMERS], [STARTING_CUSTOMERS], step)
            return
        if not step.replaces:
            _copy_shared_state(store)
        update_customers(store, STARTING_CUSTOMERS, step)

    def update_merged(step: IncrementalStep) -> None:
        if not step.is_whole_ledger:
            update_customers(store, CUSTOMERS, step)
        elif not _get_shared_state_tables(store):
            copy_tables(store, starting_tables, merged_tables, step)

    shared_tables = _get_shared_state_tables(store)
    unshared_tables = [table for table in starting_tables if table not in shared_tables]
    sync_with_ledger(store, unshared_tables, update_starting, ledger_version, rules)
    sync_with_ledger(
        store, merged_tables, update_merged, ledger_version, rules, journal
    )
    return store.read(STARTING_CUSTOMERS)


def merge_into_customers(
    store: StageStore, batch: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> None:
    """Upsert the customers that have new lines in a batch."""
    _merge_with_recovery(
        store, CUSTOMERS, partial(update_customers, store, CUSTOMERS), batch, rules
    )


def _get_shared_state_tables(store: StageStore) -> dict[str, str]:
    """Map each unwritten state table of the starting customers to the merged table that backs it.

    Version 1 of a merged table contains only the initial ledger, since batches only add later
    versions. It can be shared until that table is rebuilt or the starting customers change.
    """
    starting_tables, merged_tables = map(
        customer_tables, (STARTING_CUSTOMERS, CUSTOMERS)
    )
    starting_commit, *merged_commits = commits = [
        store.commit(table) for table in (STARTING_CUSTOMERS, *merged_tables)
    ]
    if (
        not all(commits)
        or starting_commit.versions != [1]
        or any(commit.versions[0] != 1 for commit in merged_commits)
    ):
        return {}
    return {
        table: source
        for table, source in zip(starting_tables, merged_tables)
        if not store.commit(table)
    }


def _copy_shared_state(store: StageStore) -> None:
    """Copy the shared order and account state for the starting customers, excluding all batches."""
    notes = store.notes(STARTING_CUSTOMERS)
    for table, source in _get_shared_state_tables(store).items():
        initial_commit = replace(store.commit(source), versions=[1])
        snapshot = store.read(source, as_of=initial_commit)
        store.write(
            table,
            snapshot,
            key=initial_commit.key,
            options=initial_commit.options,
            notes=notes,
        )


def _merge_with_recovery(
    store: StageStore,
    table: str,
    apply_step: Callable[[IncrementalStep], None],
    batch: DataFrame,
    rules: LedgerRules,
) -> None:
    """Replay an interrupted merge, if there is one, and then merge the batch."""
    if store.commit(table) is None:
        raise FileNotFoundError(f"no table to merge into at {store.path(table)}")
    journal = _journal(store, table, rules)
    batch_id = journal.last_batch() + 1
    if not is_batch_committed(store, table, batch_id - 1):
        apply_step(journal.latest())
    new_lines, line_count = materialize_and_count(journal.unseen(batch, batch_id))
    if line_count:
        journal.record(new_lines, batch_id)
        apply_step(IncrementalStep(new_lines, batch_id))


def _journal(store: StageStore, table: str, rules: LedgerRules) -> Journal:
    return Journal(store, f"{table}_journal", rules)


def _append_lines(store: StageStore, step: IncrementalStep) -> None:
    """Write a step's lines, filling missing columns with nulls.

    Ledger lines have no ``line_id`` or ``posted_ts``, and feed lines have no sheet column.
    """
    if step.is_due(store, LINES):
        feed_columns = aliased_columns(
            line_id="bigint(NULL)", posted_ts="CAST(NULL AS timestamp_ntz)"
        )
        schema_template = (
            step.lines.select(*feed_columns)
            if step.replaces
            else store.read_newest(LINES)
        )
        lines = step.lines.withColumn("invoice_month", month_start("invoice_ts"))
        step.apply(
            store,
            LINES,
            union_by_name([lines, schema_template.limit(0)]),
            partition_by=["invoice_month"],
        )
