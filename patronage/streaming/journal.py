"""Deduplicate the feed so that each line is processed exactly once.

A *journal* is an append-only table of the lines a job has ingested, each with its batch ID. It
replaces a streaming ``dropDuplicates``, whose state could never expire here and which would skew
all copies of a heavily duplicated line onto one task. It also acts as a write-ahead log: each batch
is written to it first, so downstream tables can be completed or rebuilt later.

Large batches are partitioned by posting date. Small ones are partitioned into periods of 2, 4, 8 or
more days to avoid many small files. Each partition value encodes the period's start and length.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import CheckFailed
from patronage.functions.frames import materialize, scalar, create_literal_table
from patronage.operators.transactions import classify_lines
from patronage.settings import LedgerRules
from patronage.sources import schemas
from patronage.sources.store import StageStore
from patronage.streaming.steps import (
    HISTORY_BATCH_ID,
    IncrementalStep,
    is_batch_committed,
)

_PERIOD_COLUMN = "posted_period"
_DAY = "unix_date(date(posted_ts))"
_DAY_ZERO = date(1970, 1, 1)
_PERIOD_LENGTHS_DAYS = [1 << bits for bits in range(10)]
_LEAST_ROWS = 2000
# Metadata columns that the journal adds to each line.
JOURNAL_COLUMNS = ("batch", _PERIOD_COLUMN)


class Journal:
    """A journal stored in ``table``, partitioned by posting period and created if missing."""

    def __init__(self, store: StageStore, table: str, rules: LedgerRules):
        self.store = store
        self.table = table
        self.rules = rules
        self.no_lines = classify_lines(
            create_literal_table(store.spark, [], schemas.FEED_SCHEMA), rules
        )
        if (commit := store.commit(table)) is None:
            empty_df = _to_journal_entries(self.no_lines, HISTORY_BATCH_ID)
            store.write(
                table,
                empty_df,
                partition_by=[_PERIOD_COLUMN],
                notes={"batch": HISTORY_BATCH_ID},
            )
        elif commit.partition_by != [_PERIOD_COLUMN]:
            raise CheckFailed(
                f"{store.path(table)} has an earlier layout; use a new folder"
            )

    def last_batch(self) -> int:
        """Return the ID of the last committed batch."""
        return self.store.notes(self.table)["batch"]

    def lines(self) -> DataFrame:
        """Return all recorded lines."""
        return self.store.read(self.table).drop(*JOURNAL_COLUMNS)

    def latest(self) -> IncrementalStep:
        """Return the last committed batch as it was recorded."""
        batch_id = self.last_batch()
        lines_df = self.store.read_newest(self.table).filter(f"batch = {batch_id}")
        return IncrementalStep(lines_df.drop(*JOURNAL_COLUMNS), batch_id)

    def unseen(self, deliveries_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch, drop lines seen in earlier batches, and classify the rest.

        Redeliveries of a line are identical in every column, so duplicates are combined before the
        shuffle and only the journal partitions covering the batch's posting dates are read.
        """
        deliveries_df = schemas.require(
            deliveries_df, schemas.FEED_SCHEMA, "feed batch"
        )
        partition_filter = _period_filter(scalar(deliveries_df, f"collect_set({_DAY})"))
        seen_df = (
            self.store.read(self.table)
            .filter(partition_filter)
            .filter(f"batch < {batch_id}")
        )
        deduplicated_df = deliveries_df.select(*schemas.FEED_SCHEMA.names).distinct()
        return classify_lines(
            deduplicated_df.join(seen_df.select("line_id"), "line_id", "left_anti"),
            self.rules,
        )

    def record(self, lines_df: DataFrame, batch_id: int) -> None:
        """Append a batch's new lines unless already committed. Scans ``lines_df`` repeatedly."""
        if is_batch_committed(self.store, self.table, batch_id):
            return
        max_partitions = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))

        def repartition_by_period(entries_df: DataFrame) -> DataFrame:
            """Repartition into few files per period, splitting dates too large for one task."""
            row_count, epoch_days = scalar(
                entries_df, f"struct(count(*), collect_set({_DAY}))"
            )
            num_files = row_count // _LEAST_ROWS + 1
            valid_lengths = (
                n
                for n in _PERIOD_LENGTHS_DAYS
                if len({day // n for day in epoch_days}) <= num_files
            )
            entries_df = entries_df.withColumn(
                _PERIOD_COLUMN,
                _period_label(next(valid_lengths, _PERIOD_LENGTHS_DAYS[-1])),
            )
            return entries_df.repartitionByRange(
                min(num_files, max_partitions), _PERIOD_COLUMN, "line_id"
            )

        self.store.add(
            self.table,
            _to_journal_entries(lines_df, batch_id),
            notes={"batch": batch_id},
            arrange=repartition_by_period,
        )

    def admit(self, deliveries_df: DataFrame, batch_id: int) -> IncrementalStep:
        """Record and return a batch's new lines. Idempotent: a retry returns the same lines."""
        new_lines_df = materialize(self.unseen(deliveries_df, batch_id))
        self.record(new_lines_df, batch_id)
        return IncrementalStep(new_lines_df, batch_id)


def _to_journal_entries(lines_df: DataFrame, batch_id: int) -> DataFrame:
    return lines_df.withColumns(
        {"batch": F.lit(batch_id), _PERIOD_COLUMN: _period_label(1)}
    )


def _period_label(length_days: int) -> Column:
    return F.expr(
        f"concat(date_from_unix_date({_DAY} - pmod({_DAY}, {length_days})), '_{length_days}d')"
    )


def _period_filter(epoch_days: list[int]) -> Column:
    """Build a partition filter matching periods of any length that contain one of the days."""
    labels = {
        f"'{_DAY_ZERO + timedelta(day - day % n)}_{n}d'"
        for day in epoch_days
        for n in _PERIOD_LENGTHS_DAYS
    }
    return F.expr(
        f"{_PERIOD_COLUMN} IN ({', '.join(sorted(labels))})" if labels else "false"
    )
