"""Structured Streaming jobs. Each returns its writer, so the caller chooses the trigger.

No job uses a watermark: lines can be posted years late and redelivered weeks later, and none may be
dropped or double-counted. Checkpoints are kept in the store, and every table records its last
committed batch ID, so a batch retried after a failure performs only the remaining writes.
Jobs that take a ``history`` ledger sync with any changes to it on startup.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from patronage.errors import CheckFailed
from patronage.functions.columns import aliased_columns
from patronage.functions.frames import (
    coalesce_report,
    materialize,
    scalar,
    create_literal_table,
    union_by_name,
)
from patronage.operators import (
    cohorts,
    customers,
    lifetime_value,
    purchase_history,
    rfm,
    segments,
)
from patronage.operators.purchase_history import CALIBRATION_COLUMNS
from patronage.operators.transactions import (
    IS_UNCLASSIFIED,
    classify_lines,
    compute_daily_tiers,
)
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.editions import LedgerVersion, LedgerSource
from patronage.sources.store import StageStore
from patronage.sources.stored_model import resolve_model_parameters
from patronage.streaming import state
from patronage.streaming.history import sync_with_ledger
from patronage.streaming.journal import Journal
from patronage.streaming.steps import (
    HISTORY_BATCH_ID,
    IncrementalStep,
    copy_tables,
    is_batch_committed,
)

CLASSIFIED_FEED = "classified_feed"
DAILY_REVENUE = "daily_revenue"
FEED_QUALITY = "feed_quality"
CUSTOMERS = "live_customers"
RETENTION = "live_retention"
SEGMENTS = "live_segments"
CLV_SCORES = "live_clv_scores"
_STARTING_SEGMENTS = "starting_segments"

# A foreachBatch callback, which takes a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], object]


def classified_feed(
    feed: DataFrame, store: StageStore, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Append each line to a table exactly once, with its type, value and batch ID."""
    journal = Journal(store, CLASSIFIED_FEED, settings.ledger)
    return _for_each_batch(feed, store, CLASSIFIED_FEED, journal.admit)


def daily_revenue(
    feed: DataFrame, store: StageStore, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Maintain revenue tiers per invoice date; late lines update their original invoice date."""
    return _upsert_daily_totals(
        feed,
        store,
        DAILY_REVENUE,
        lambda _, lines_df: compute_daily_tiers(lines_df),
        settings,
    )


def feed_quality(
    feed: DataFrame, store: StageStore, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Maintain counts of redelivered, late, anonymous and unclassified lines per posting date."""

    def aggregate_daily(deliveries_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        days_late = "datediff(date(posted_ts), date(invoice_ts))"
        return (
            union_by_name(
                [lines_df, deliveries_df.selectExpr("posted_ts", "1 AS delivery")]
            )
            .groupBy(*aliased_columns(posted_date="date(posted_ts)"))
            .agg(
                *aliased_columns(
                    deliveries="count(delivery)",
                    line_count="count(line_id)",
                    redeliveries="count(delivery) - count(line_id)",
                    late_lines=f"count_if({days_late} > 0)",
                    max_days_late=f"greatest(max({days_late}), 0)",
                    anonymous_lines="count(line_id) - count(customer_id)",
                    unclassified_lines=f"count_if({IS_UNCLASSIFIED})",
                    negative_price_lines="count_if(price < 0)",
                )
            )
        )

    return _upsert_daily_totals(
        feed, store, FEED_QUALITY, aggregate_daily, settings, maxima=["max_days_late"]
    )


def customer_table(
    ledger: DataFrame, store: StageStore, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Maintain the customer table from a stream of ledger lines, without deduplicating them."""
    lines_df = classify_lines(ledger, settings.ledger)
    if store.commit(CUSTOMERS) is None:
        empty_df = customers.customer_table(
            create_literal_table(store.spark, [], lines_df.schema)
        )
        store.write(CUSTOMERS, empty_df, key=["customer_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.update_customers(store, CUSTOMERS, IncrementalStep(batch_df, batch_id))

    return _for_each_batch(lines_df, store, CUSTOMERS, process_batch)


def cohort_retention(
    feed: DataFrame,
    store: StageStore,
    history: LedgerSource,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Maintain the retention matrix over ledger and feed; late sales can backdate a cohort."""

    def build_matrix(active_months_df: DataFrame, last_day: date | None) -> DataFrame:
        return cohorts.retention_matrix(
            state.to_monthly_activity(active_months_df), last_day
        )

    report = _DerivedReport(store, RETENTION, state.ACTIVE_MONTHS, build_matrix)
    return report.follow(feed, LedgerVersion(store.spark, history), settings)


def segment_refresh(
    feed: DataFrame,
    store: StageStore,
    history: LedgerSource,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Rescore all buyers after each batch and attach their segment from before the feed began.

    The snapshot date and bin edges shift with the feed, so buyers with no new lines can also
    change segment.
    """

    def score_buyers(totals_df: DataFrame, last_day: date | None) -> DataFrame:
        snapshot_date = rfm.get_snapshot_date(last_day)
        rfm_df = rfm.compute_rfm(customers.with_net_revenue(totals_df), snapshot_date)
        measures_df = materialize(rfm_df.select("customer_id", *rfm.MEASURES))
        return segments.assign_segments(measures_df, scoring).selectExpr(
            *segments.SCORED_COLUMNS
        )

    def rescore_buyers(totals_df: DataFrame, last_day: date | None) -> DataFrame:
        baseline_df = store.read(baseline_report.table)
        has_feed = store.notes(state.BUYER_TOTALS.table)["batch"] > HISTORY_BATCH_ID
        current_df = score_buyers(totals_df, last_day) if has_feed else baseline_df
        starting_segments_df = baseline_df.selectExpr(
            "customer_id", "segment AS starting_segment"
        )
        return current_df.join(starting_segments_df, "customer_id", "left")

    ledger_version = LedgerVersion(store.spark, history)
    scoring = settings.scoring
    ledger_totals = replace(state.BUYER_TOTALS, table="starting_buyer_totals")
    baseline_report = _DerivedReport(
        store, _STARTING_SEGMENTS, ledger_totals, score_buyers, scoring
    )
    baseline_report.catch_up(ledger_version, settings)
    report = _DerivedReport(
        store, SEGMENTS, state.BUYER_TOTALS, rescore_buyers, scoring, like=ledger_totals
    )
    return report.follow(feed, ledger_version, settings)


def clv_scores(
    feed: DataFrame,
    store: StageStore,
    history: LedgerSource,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Rescore all buyers with the stored model after each batch, since inactive buyers age too."""
    model = resolve_model_parameters(store.spark, settings)

    def rescore_buyers(purchase_days_df: DataFrame, last_day: date | None) -> DataFrame:
        histories_df = materialize(state.to_purchase_histories(purchase_days_df))
        inputs_df = purchase_history.build_model_inputs(
            histories_df, rfm.get_snapshot_date(last_day)
        )
        scores_df = lifetime_value.score(
            inputs_df, model, settings.lifetime.horizon_days
        )
        score_columns = ("prob_alive", "predicted_purchases", "predicted_clv")
        return scores_df.select("customer_id", *CALIBRATION_COLUMNS, *score_columns)

    scoring_config = model, settings.lifetime.horizon_days
    report = _DerivedReport(
        store, CLV_SCORES, state.PURCHASE_DAYS, rescore_buyers, scoring_config
    )
    return report.follow(feed, LedgerVersion(store.spark, history), settings)


def _for_each_batch(
    stream_df: DataFrame, store: StageStore, table: str, process_batch: BatchHandler
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` writer and bind the table to the query ID.

    Batch IDs are only meaningful within one query. If the checkpoint is lost, Spark assigns a new
    query ID and restarts batch IDs from 0.
    """
    fs = store.files
    checkpoint_dir = store.path(f"_progress/{table}")
    query_id_path = store.path(f"{table}/_query_id")
    metadata_path = f"{checkpoint_dir}/metadata"

    def read_query_id() -> str | None:
        has_checkpoint = fs.exists(metadata_path) and fs.names_in(
            f"{checkpoint_dir}/offsets"
        )
        return json.loads(fs.read_text(metadata_path))["id"] if has_checkpoint else None

    def bind_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not fs.exists(query_id_path):
            fs.write_text(f"{query_id_path}.draft", read_query_id())
            fs.move(f"{query_id_path}.draft", query_id_path)
        process_batch(batch_df, batch_id)

    if fs.exists(query_id_path) and fs.read_text(query_id_path) != read_query_id():
        raise CheckFailed(
            f"the progress in {checkpoint_dir} was lost; restore it, or use a new folder"
        )
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(bind_and_process_batch)


def _upsert_daily_totals(
    feed: DataFrame,
    store: StageStore,
    table: str,
    aggregate_daily: Callable[[DataFrame, DataFrame], DataFrame],
    settings: Settings,
    maxima: Sequence[str] = (),
) -> DataStreamWriter:
    """Upsert the daily totals for the dates affected by each batch.

    ``aggregate_daily`` aggregates a batch from its raw deliveries and its deduplicated new lines.
    Results are summed with the stored totals, except for ``maxima`` columns, which keep the max.
    """
    journal = Journal(store, f"{table}_journal", settings.ledger)
    empty_df = aggregate_daily(journal.no_lines, journal.no_lines)
    date_column, *measures = empty_df.columns
    merge_exprs = aliased_columns(
        **{name: f"{'max' if name in maxima else 'sum'}({name})" for name in measures}
    )
    if store.commit(table) is None:
        store.write(table, empty_df, key=[date_column])

    def process_batch(deliveries_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(store, table, batch_id):
            return
        batch_totals_df = aggregate_daily(
            deliveries_df, journal.admit(deliveries_df, batch_id).lines
        )
        updates_df = (
            coalesce_report(
                union_by_name(
                    [
                        store.read(table),
                        batch_totals_df.selectExpr("*", "true AS touched"),
                    ]
                )
            )
            .groupBy(date_column)
            .agg(*merge_exprs, *aliased_columns(touched="bool_or(touched)"))
            .filter("touched")
            .drop("touched")
        )
        store.add(table, updates_df, notes={"batch": batch_id})

    return _for_each_batch(feed, store, table, process_batch)


@dataclass(frozen=True)
class _DerivedReport:
    """A ``table`` recomputed after each step from customer state and the latest invoice date."""

    store: StageStore
    table: str
    summary: state.CustomerState
    derive: Callable[[DataFrame, date | None], DataFrame]
    # The settings used by ``derive``, compared by ``repr`` to detect changes.
    made_with: object = None
    # The equivalent state computed from the ledger only, if the job maintains one.
    like: state.CustomerState | None = None

    def follow(
        self, feed: DataFrame, ledger_version: LedgerVersion, settings: Settings
    ) -> DataStreamWriter:
        """Sync with the ledger immediately, then return the writer that processes the feed."""
        journal = Journal(self.store, f"{self.table}_journal", settings.ledger)
        self.catch_up(ledger_version, settings, journal)
        return _for_each_batch(
            feed,
            self.store,
            self.table,
            lambda df, batch_id: self._take_in(journal.admit(df, batch_id)),
        )

    def catch_up(
        self,
        ledger_version: LedgerVersion,
        settings: Settings,
        journal: Journal | None = None,
    ) -> None:
        """Apply any changes to the ledger or settings since the job last ran."""
        store = self.store
        tables = [*self.summary.tables, self.table]
        sync_with_ledger(
            store, tables, self._take_in, ledger_version, settings.ledger, journal
        )
        if (notes := store.notes(self.table))["made_with"] != repr(self.made_with):
            self._publish(notes)

    def _take_in(self, step: IncrementalStep) -> None:
        notes = {} if step.replaces else self.store.notes(self.table)
        # Anonymous lines and fees also advance the latest date, so track it in the commit metadata.
        max_dates = [
            notes.get("last_day"),
            scalar(step.lines, "string(date(max(invoice_ts)))"),
        ]
        if self.like and step.is_whole_ledger:
            copy_tables(self.store, self.like.tables, self.summary.tables, step)
        else:
            self.summary.add(self.store, step)
        self._publish(
            notes
            | step.notes
            | {"last_day": max(filter(None, max_dates), default=None)}
        )

    def _publish(self, notes: dict) -> None:
        last_day = notes["last_day"] and date.fromisoformat(notes["last_day"])
        report_df = self.derive(self.summary.read(self.store), last_day)
        self.store.write(
            self.table, report_df, notes=notes | {"made_with": repr(self.made_with)}
        )
