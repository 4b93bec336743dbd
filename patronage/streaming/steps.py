"""Idempotent incremental updates to a job's tables.

Each table records the last step applied to it. A job that failed between two writes can therefore
replay the whole step, and only the tables that have not committed it are written.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from patronage.errors import CheckFailed
from patronage.session import run_concurrently
from patronage.sources.store import StageStore

# Batch id of the historical data that predates the feed.
HISTORY_BATCH_ID = -1


def is_batch_committed(store: StageStore, table: str, batch_id: int) -> bool:
    """Return whether a feed batch has already been committed to a table.

    Only the latest batch is ever replayed. Any id other than that or the next one means the table
    and the job's checkpoint are out of sync, and continuing would silently drop lines.
    """
    last_batch_id = store.notes(table).get("batch", HISTORY_BATCH_ID - 1)
    if (
        HISTORY_BATCH_ID < batch_id < last_batch_id
        or batch_id > max(last_batch_id, HISTORY_BATCH_ID) + 1
    ):
        raise CheckFailed(
            f"{store.path(table)} is at batch {last_batch_id}, but was given batch {batch_id}"
        )
    return last_batch_id >= batch_id


@dataclass(frozen=True)
class IncrementalStep:
    """Classified lines that advance tables to a feed ``batch`` or to a new ``ledger`` version.

    A ledger step contains the lines added after the version ``since``. If ``since`` is unset, it is
    a full refresh: it contains all known lines, including the feed's, and overwrites the tables.
    """

    lines: DataFrame
    batch: int
    ledger: str | None = None
    since: str | None = None

    @property
    def name(self) -> str:
        """The unique label that identifies this step's rows in a table."""
        return (
            f"ledger {self.ledger} since {self.since}"
            if self.ledger
            else f"batch {self.batch}"
        )

    @property
    def replaces(self) -> bool:
        """Whether this step is a full refresh that overwrites the tables."""
        return bool(self.ledger) and not self.since

    @property
    def is_whole_ledger(self) -> bool:
        """Whether this step contains the full ledger and no feed lines."""
        return self.replaces and self.batch == HISTORY_BATCH_ID

    @property
    def notes(self) -> dict:
        """The commit metadata that a table records when this step is applied."""
        ledger_metadata = (
            {"ledger": self.ledger, "since": self.since} if self.ledger else {}
        )
        return {"batch": self.batch} | ledger_metadata

    def is_due(self, store: StageStore, table: str) -> bool:
        """Return whether this step still needs to be applied to a table."""
        if self.ledger:
            return self.replaces or store.notes(table).get("ledger") != self.ledger
        return not is_batch_committed(store, table, self.batch)

    def apply(
        self,
        store: StageStore,
        table: str,
        rows: DataFrame,
        arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **write_options,
    ) -> None:
        """Write this step's output rows, using ``write_options`` if the table is created or overwritten."""
        if self.replaces or store.commit(table) is None:
            store.write(table, arrange(rows), notes=self.notes, **write_options)
        else:
            store.add(table, rows, notes=self.notes, arrange=arrange)


def copy_tables(
    store: StageStore,
    sources: Sequence[str],
    targets: Sequence[str],
    step: IncrementalStep,
) -> None:
    """Apply a step by copying tables that already contain its result, instead of recomputing it."""

    def copy_table(source: str, target: str) -> None:
        commit = store.commit(source)
        write_options = {
            "key": commit.key,
            "partition_by": commit.partition_by,
            "options": commit.options,
        }
        step.apply(store, target, store.read(source), **write_options)

    pairs = zip(sources, targets, strict=True)
    run_concurrently(store.spark, *(partial(copy_table, *pair) for pair in pairs))
