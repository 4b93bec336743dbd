"""Jobs that backfill the incremental and streaming tables from a recorded feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patronage.operators import customers, transactions
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources import schemas
from patronage.sources.store import StageStore
from patronage.sources.tables import get_ledger_path, read_table, get_table_path
from patronage.streaming import jobs, merge
from patronage.streaming.feed import replay_table
from patronage.streaming.journal import JOURNAL_COLUMNS


def _build_feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return one batch per posting month, repeating the last because that month is still open."""
    batches = list(
        merge.split_into_monthly_batches(read_table(spark, data_dir, "invoice_feed"))
    )
    return batches + batches[-1:]


def merge_feed_into_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the feed idempotently into the stored classified ledger and return monthly totals."""
    store = StageStore(spark, output_dir)
    merge.init_ledger(store, get_ledger_path(data_dir), settings.ledger)
    for batch_df in _build_feed_batches(spark, data_dir):
        merge.merge_into_ledger(store, batch_df, settings.ledger)
    return transactions.compute_monthly_totals(store.read(merge.LINES))


def merge_customer_table(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed into the stored customer table and label each customer's change type."""
    store = StageStore(spark, output_dir)
    initial_customers_df = merge.init_customers(
        store, get_ledger_path(data_dir), settings.ledger
    )
    for batch_df in _build_feed_batches(spark, data_dir):
        merge.merge_into_customers(store, batch_df, settings.ledger)
    return customers.with_change_type(store.read(merge.CUSTOMERS), initial_customers_df)


def _replay_stream(
    store: StageStore,
    data_dir: str,
    table: str,
    job: Callable[..., DataStreamWriter],
    source_table: str = "invoice_feed",
    **job_kwargs,
) -> DataFrame:
    """Replay the entire source table through a streaming job and return its output table."""
    spark = store.spark
    replay_dir = store.path(f"_replay/{table}")
    declared_schema = (
        schemas.FEED_SCHEMA if source_table == "invoice_feed" else schemas.LEDGER_SCHEMA
    )
    source_schema = (
        read_table(spark, data_dir, source_table).select(*declared_schema.names).schema
    )
    configured_job = partial(job, store=store, **job_kwargs)
    replay_table(
        spark,
        get_table_path(data_dir, source_table),
        source_schema,
        replay_dir,
        configured_job,
    )
    return store.read(table)


def stream_classify_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the feed into a table of classified lines, writing each line exactly once."""
    store = StageStore(spark, output_dir)
    return _replay_stream(
        store, data_dir, jobs.CLASSIFIED_FEED, jobs.classified_feed, settings=settings
    ).drop(*JOURNAL_COLUMNS)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the feed into daily revenue tiers, updating them for late-arriving lines."""
    store = StageStore(spark, output_dir)
    return _replay_stream(
        store, data_dir, jobs.DAILY_REVENUE, jobs.daily_revenue, settings=settings
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the feed into daily data quality counts of redelivered, late and suspect lines."""
    store = StageStore(spark, output_dir)
    return _replay_stream(
        store, data_dir, jobs.FEED_QUALITY, jobs.feed_quality, settings=settings
    )


def stream_customer_table(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the ledger into a customer table, upserting after each micro-batch."""
    store = StageStore(spark, output_dir)
    return _replay_stream(
        store,
        data_dir,
        jobs.CUSTOMERS,
        jobs.customer_table,
        "invoice_lines",
        settings=settings,
    )


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the retention matrix from the feed stream, using the ledger as history."""
    store = StageStore(spark, output_dir)
    ledger_path = get_ledger_path(data_dir)
    return _replay_stream(
        store,
        data_dir,
        jobs.RETENTION,
        jobs.cohort_retention,
        history=ledger_path,
        settings=settings,
    )


def stream_segment_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update segments from the feed stream, using the ledger as history, and report changes."""
    store = StageStore(spark, output_dir)
    ledger_path = get_ledger_path(data_dir)
    return _replay_stream(
        store,
        data_dir,
        jobs.SEGMENTS,
        jobs.segment_refresh,
        history=ledger_path,
        settings=settings,
    )


def stream_clv_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update CLV scores from the feed stream, using the ledger as history."""
    store = StageStore(spark, output_dir)
    ledger_path = get_ledger_path(data_dir)
    return _replay_stream(
        store,
        data_dir,
        jobs.CLV_SCORES,
        jobs.clv_scores,
        history=ledger_path,
        settings=settings,
    )
