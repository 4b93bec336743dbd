"""Keep tables updated by the feed in sync with their underlying ledger.

Each job stores a manifest of the ledger's files. If files have only been added since, just the new
ones are read and processed like a batch. If any file was modified or deleted, or the line
classification rules changed, the tables are rebuilt from the ledger and the journal. Either way,
the result matches a full recompute.
"""

import hashlib
from collections.abc import Callable, Sequence

from patronage.errors import log
from patronage.functions.frames import union_by_name
from patronage.operators.transactions import classify_lines
from patronage.settings import LedgerRules
from patronage.sources.editions import LedgerVersion
from patronage.sources.store import StageStore
from patronage.streaming.journal import Journal
from patronage.streaming.steps import HISTORY_BATCH_ID, IncrementalStep


def sync_with_ledger(
    store: StageStore,
    tables: Sequence[str],
    apply_step: Callable[[IncrementalStep], object],
    ledger_version: LedgerVersion,
    rules: LedgerRules,
    journal: Journal | None = None,
) -> None:
    """Update the ``tables`` written by ``apply_step`` to the given ledger version.

    The job's output table must be last in ``tables``. The manifest is written after all of them,
    so the next run resumes an interrupted sync.
    """
    manifest_table = f"{tables[-1]}_ledger_files"
    batch_id = journal.last_batch() if journal else HISTORY_BATCH_ID
    fingerprint = hashlib.sha256(
        repr((ledger_version.digest, rules)).encode()
    ).hexdigest()[:16]
    manifest_notes, *table_notes = map(store.notes, [manifest_table, *tables])
    if all(
        notes.get("ledger") == fingerprint for notes in (manifest_notes, *table_notes)
    ):
        return
    ledger_version.require_unchanged()
    previous_fingerprint = manifest_notes.get("ledger")

    def can_update_incrementally(notes: dict) -> bool:
        before = {"ledger": previous_fingerprint}
        after = {"ledger": fingerprint, "since": previous_fingerprint}
        return any(
            (expected | {"batch": batch_id}).items() <= notes.items()
            for expected in (before, after)
        )

    is_consistent = manifest_notes.get("rules") == repr(rules) and all(
        map(can_update_incrementally, table_notes)
    )
    appended_df = (
        ledger_version.added_since(store.read(manifest_table))
        if is_consistent
        else None
    )
    if appended_df is not None:
        apply_step(
            IncrementalStep(
                classify_lines(appended_df, rules),
                batch_id,
                fingerprint,
                previous_fingerprint,
            )
        )
    else:
        if previous_fingerprint:
            log.warning(
                "the ledger was not merely added to, so %s is rebuilt", tables[-1]
            )
        feed_dfs = [journal.lines()] if batch_id > HISTORY_BATCH_ID else []
        apply_step(
            IncrementalStep(
                classify_lines(union_by_name([ledger_version.rows, *feed_dfs]), rules),
                batch_id,
                fingerprint,
            )
        )
    store.write(
        manifest_table,
        ledger_version.files,
        notes={"ledger": fingerprint, "rules": repr(rules)},
    )
