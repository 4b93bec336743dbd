"""Tests for late data, redeliveries and failure recovery. See test_job_results.py for final results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from patronage import CheckFailed, SchemaError
from patronage.functions.frames import create_literal_table
from patronage.operators.customers import customer_table
from patronage.operators.transactions import classify_lines
from patronage.plans.catalogue import JOBS
from patronage.settings import DEFAULT_SETTINGS
from patronage.sources.schemas import FEED_SCHEMA
from patronage.sources.store import StageStore
from patronage.streaming import feed, jobs, merge, state
from patronage.streaming.journal import Journal
from patronage.streaming.key_ranges import filter_by_key_ranges
from patronage.streaming.steps import IncrementalStep
from tests.shops import (
    make_classified_df,
    copy_parts,
    feed_row,
    make_ledger_df,
    ledger_row,
    write_table,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_expected_rows,
    rows_scanned,
)

HISTORY_LINES = [
    ledger_row("1", "2011-01-10 10:00", 1),
    ledger_row("2", "2011-03-10 10:00", 2),
    *[ledger_row("3", "2011-03-11 10:00", 3, code="POST", country="Isle")] * 2,
]
LATE_SALE = ledger_row("4", "2011-02-01 10:00", 2, price=7)
NEW_SALE = ledger_row("5", "2011-05-01 10:00", 3)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that writes rows to the inbox and runs a job until it has processed them."""
    inbox, file_numbers = tmp_path / "inbox", count()

    def run(job, rows, *args):
        if rows:
            write_table(inbox / f"{next(file_numbers)}.parquet", rows, FEED_SCHEMA)
        feed.catch_up(
            job(feed.read_inbox(spark, str(inbox), FEED_SCHEMA), store, *args)
        )

    return run


def test_daily_revenue_includes_late_lines_and_ignores_redeliveries(
    spark, store, deliver
):
    first_row = feed_row(1, "2011-02-01", LATE_SALE)
    deliver(jobs.daily_revenue, [first_row, feed_row(2, "2011-05-01", NEW_SALE)])
    deliver(jobs.daily_revenue, [first_row, feed_row(3, "2013-01-01", LATE_SALE)])

    daily_df = store.read(jobs.DAILY_REVENUE).select(
        "invoice_date", "line_count", "naive_raw_total"
    )
    assert sorted(daily_df.collect()) == [
        (date(2011, 2, 1), 2, 14),
        (date(2011, 5, 1), 1, 10),
    ]
    assert not spark.streams.active


def test_late_sale_moves_buyer_to_earlier_cohort(spark, store, deliver):
    history_df = make_ledger_df(spark, HISTORY_LINES)

    def get_cohort_months():
        return {row.cohort_month.month for row in store.read(jobs.RETENTION).collect()}

    deliver(jobs.cohort_retention, [feed_row(1, "2011-05-01", NEW_SALE)], history_df)
    assert get_cohort_months() == {1, 3, 5}
    deliver(jobs.cohort_retention, [feed_row(2, "2011-05-02", LATE_SALE)], history_df)
    assert get_cohort_months() == {1, 2, 5}


@pytest.mark.parametrize(
    "table", [f"{jobs.CLV_SCORES}_journal", "purchase_days", jobs.CLV_SCORES]
)
def test_batch_failing_between_writes_is_applied_exactly_once(
    spark, store, deliver, crash_once, table
):
    history_df = make_ledger_df(spark, HISTORY_LINES)
    deliver(jobs.clv_scores, [feed_row(1, "2011-05-01", LATE_SALE)], history_df)

    crash_once(table)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        deliver(
            jobs.clv_scores, [feed_row(2, "2011-05-01", HISTORY_LINES[1])], history_df
        )
    deliver(jobs.clv_scores, [feed_row(2, "2011-05-01", HISTORY_LINES[1])], history_df)

    (buyer,) = store.read(jobs.CLV_SCORES).collect()
    assert buyer[:5] == (2, 1, 37, 39, 20.0)


def test_batch_id_reset_raises_instead_of_dropping_lines(spark, store):
    journal = Journal(store, "journal", DEFAULT_SETTINGS.ledger)
    journal.admit(make_feed_batch(spark, LATE_SALE), 0)
    journal.admit(make_feed_batch(spark, NEW_SALE), 1)
    with pytest.raises(CheckFailed, match="is at batch 1"):
        journal.admit(make_feed_batch(spark, HISTORY_LINES[0]), 0)


def test_interrupted_replay_resumes_from_checkpoint(spark, store, crash_once, tmp_path):
    rows = [feed_row(n, "2011-05-01", NEW_SALE) for n in range(200)]
    write_table(tmp_path / "feed.parquet", rows, FEED_SCHEMA)

    def replay():
        job = partial(jobs.feed_quality, store=store)
        feed.replay_table(
            spark,
            str(tmp_path / "feed.parquet"),
            FEED_SCHEMA,
            store.path("_replay"),
            job,
        )

    crash_once(jobs.FEED_QUALITY)
    with pytest.raises(Exception, match="storage went away"):
        replay()
    replay()
    assert store.read(jobs.FEED_QUALITY).first()[1:4] == (200, 200, 0)


@pytest.mark.parametrize(
    "job", ["stream_customer_table", "stream_daily_revenue", "merge_feed_into_ledger"]
)
def test_compaction_does_not_change_results(spark, awkward, monkeypatch, job):
    monkeypatch.setattr("patronage.sources.store._FOLD_EVERY", 2)
    assert_same_rows(JOBS[job](spark, awkward), get_expected_rows(awkward, job))


def make_feed_batch(spark, *rows):
    return create_literal_table(
        spark, [feed_row(int(row[0]), "2011-06-01", row) for row in rows], FEED_SCHEMA
    )


def test_merge_is_idempotent(spark, store):
    merge.init_ledger(store, make_ledger_df(spark, HISTORY_LINES))
    merge.init_customers(store, make_ledger_df(spark, HISTORY_LINES))

    def merge_batch(batch_df):
        merge.merge_into_ledger(store, batch_df)
        merge.merge_into_customers(store, batch_df)
        return [store.commit(table) for table in (merge.LINES, merge.CUSTOMERS)]

    batch_df = make_feed_batch(spark, NEW_SALE, NEW_SALE)
    assert merge_batch(batch_df) == merge_batch(batch_df)
    assert store.read(merge.LINES).count() == len(HISTORY_LINES) + 1
    upserted = index_by_key(store.read_newest(merge.CUSTOMERS), "customer_id")
    assert list(upserted) == [3], "only the affected customer is rewritten"
    assert upserted[3]["country"] == "Isle", "earlier fees count towards the country"


@pytest.mark.parametrize("table", ["_accounts_orders", "_accounts", ""])
def test_failed_merge_is_completed_by_next_merge(spark, store, crash_once, table):
    merge.init_customers(store, make_ledger_df(spark, HISTORY_LINES))
    crash_once(merge.CUSTOMERS + table)
    with pytest.raises(OSError, match="storage went away"):
        merge.merge_into_customers(store, make_feed_batch(spark, LATE_SALE))

    merge.merge_into_customers(store, make_feed_batch(spark, NEW_SALE))

    merged_df = store.read(merge.CUSTOMERS)
    assert_same_rows(
        merged_df,
        customer_table(
            make_classified_df(spark, [*HISTORY_LINES, LATE_SALE, NEW_SALE])
        ),
    )


def test_merge_rejects_batch_with_invalid_schema(spark, store):
    merge.init_ledger(store, make_ledger_df(spark, HISTORY_LINES))
    with pytest.raises(SchemaError, match="line_id is absent"):
        merge.merge_into_ledger(store, make_ledger_df(spark, [NEW_SALE]))


def test_checkpoint_lost_after_first_batch_raises(store, deliver, monkeypatch):
    deliver(jobs.classified_feed, [feed_row(1, "2011-05-01", NEW_SALE)])
    original_path = store.path
    monkeypatch.setattr(
        store, "path", lambda name: original_path(name.replace("_progress", "_empty"))
    )
    with pytest.raises(CheckFailed, match="was lost"):
        deliver(jobs.classified_feed, [feed_row(2, "2011-05-01", NEW_SALE)])


def test_rerun_on_appended_input_matches_fresh_run(spark, awkward, tmp_path):
    def check_rerun(job: str, initial_parts: int) -> None:
        data_dir, output_dir = (
            tmp_path / f"{job}-{initial_parts}-{kind}" for kind in ("shop", "output")
        )
        source_table = (
            "invoice_lines" if job == "stream_customer_table" else "invoice_feed"
        )
        if source_table == "invoice_feed":
            copy_parts(awkward, data_dir, range(3), "invoice_lines")
        copy_parts(awkward, data_dir, range(initial_parts), source_table)
        JOBS[job](spark, str(data_dir), output_dir=str(output_dir))
        copy_parts(awkward, data_dir, range(initial_parts, 3), source_table)
        rerun_df = JOBS[job](spark, str(data_dir), output_dir=str(output_dir))
        assert_same_rows(rerun_df, get_expected_rows(awkward, job))
        assert any(output_dir.glob("_replay/*/inbox")) == (
            initial_parts == 1
        ), "only one file is copied"

    cases = [(job, 1) for job in JOBS if job.startswith("stream_")]
    cases += [("stream_customer_table", 2), ("stream_feed_quality", 2)]
    with ThreadPoolExecutor(len(cases)) as pool:
        list(pool.map(check_rerun, *zip(*cases)))


@pytest.mark.parametrize("files", [1, 2])
def test_rerun_on_modified_input_raises(spark, store, tmp_path, files):
    def write_feed_file(file_number, line_id):
        rows = [feed_row(line_id, "2011-05-01", NEW_SALE)]
        write_table(
            tmp_path / "invoice_feed.parquet" / f"{file_number}.parquet",
            rows,
            FEED_SCHEMA,
        )

    for file_number in range(files):
        write_feed_file(file_number, file_number)
    JOBS["stream_classify_feed"](spark, str(tmp_path), output_dir=store.root)
    write_feed_file(0, 99)
    with pytest.raises(CheckFailed, match="no longer in the table|have changed"):
        JOBS["stream_classify_feed"](spark, str(tmp_path), output_dir=store.root)


def test_rows_scanned_per_batch_do_not_scale_with_history(spark, tmp_path):
    def make_feed_df(ids_df):
        ts_expr = (
            "TIMESTAMP_NTZ '2011-01-01' + make_interval(0, 0, 0, int(id DIV 2000))"
        )
        return ids_df.selectExpr(
            *(
                "id AS line_id",
                f"{ts_expr} AS posted_ts",
                "string(1000000 + id) AS invoice",
            ),
            *("'10001' AS stock_code", "'' AS description", "1L AS quantity"),
            *(f"{ts_expr} AS invoice_ts", "CAST(1 AS decimal(18,4)) AS price"),
            *("id AS customer_id", "'Home' AS country"),
        )

    def measure_rows_scanned(num_lines: int) -> list[int]:
        store = StageStore(spark, str(tmp_path / str(num_lines)))
        journal = Journal(store, "journal", DEFAULT_SETTINGS.ledger)
        history_df = classify_lines(make_feed_df(spark.range(0, num_lines, 1, 4)))
        journal.record(history_df, 0)
        state.BUYER_TOTALS.add(store, IncrementalStep(history_df, 0))
        batch_df = make_feed_df(
            spark.range(5).union(spark.range(num_lines - 5, num_lines + 5))
        )
        unseen_df = journal.unseen(batch_df, 1)
        assert sorted(row.line_id for row in unseen_df.collect()) == list(
            range(num_lines, num_lines + 5)
        )
        orders_df = filter_by_key_ranges(
            store.read("buyer_totals_orders"), batch_df, "invoice"
        )
        sparse_batch_df = make_feed_df(spark.range(0, num_lines, num_lines // 20))
        customers_df = state.BUYER_TOTALS.read_for(store, sparse_batch_df)
        assert customers_df.count() == 20
        return list(map(rows_scanned, (unseen_df, orders_df, customers_df)))

    for scanned_small, scanned_large in zip(
        measure_rows_scanned(50_000), measure_rows_scanned(500_000)
    ):
        assert 0 < scanned_large <= 2 * scanned_small


def test_journal_deduplicates_across_partition_granularities_and_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr("patronage.streaming.journal._LEAST_ROWS", 10)
    monkeypatch.setattr("patronage.sources.store._FOLD_EVERY", 3)
    journal = Journal(store, "journal", DEFAULT_SETTINGS.ledger)
    seen_ids = set()
    partitions = []
    ts_expr = (
        "TIMESTAMP_NTZ '1969-12-24 23:30' + make_interval(0, 0, 0, int(id DIV 20))"
    )
    for batch_id, stride in enumerate((2, 15, 7, 1)):
        batch_df = spark.range(0, 320, stride, 2).selectExpr(
            *(
                "id AS line_id",
                f"{ts_expr} AS posted_ts",
                "'1' AS invoice",
                "'10001' AS stock_code",
            ),
            *("'' AS description", "1L AS quantity", f"{ts_expr} AS invoice_ts"),
            *(
                "CAST(1 AS decimal(18,4)) AS price",
                "id AS customer_id",
                "'Home' AS country",
            ),
        )
        new_ids = [
            row.line_id for row in journal.admit(batch_df, batch_id).lines.collect()
        ]
        assert sorted(new_ids) == sorted(set(range(0, 320, stride)) - seen_ids)
        seen_ids.update(new_ids)
        partitions.append(
            {path.split("/")[-2] for path in store.read_newest("journal").inputFiles()}
        )
    assert len(partitions[0]) == 16 and journal.lines().count() == 320
    assert partitions[1] == {
        "posted_period=1969-12-24_8d",
        "posted_period=1970-01-01_8d",
    }


def test_in_memory_history_is_fingerprinted_by_content(spark, store, deliver):
    def compute_cohort_months(*history_rows):
        feed_rows = [feed_row(1, "2011-05-01", NEW_SALE)]
        deliver(jobs.cohort_retention, feed_rows, make_ledger_df(spark, history_rows))
        return {row.cohort_month.month for row in store.read(jobs.RETENTION).collect()}

    assert compute_cohort_months(*HISTORY_LINES) == {1, 3, 5}
    assert compute_cohort_months(*HISTORY_LINES[:-1], LATE_SALE) == {1, 2, 5}


def test_customer_lookup_across_bucket_granularities_and_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr("patronage.streaming.buckets._LEAST_ROWS", 16)
    monkeypatch.setattr("patronage.sources.store._FOLD_EVERY", 2)
    month_counts = {}
    for batch_id, stride in enumerate((1, 7, 5, 100)):
        ids = range(0, 300, stride)
        lines_df = make_classified_df(
            spark, [ledger_row("1", f"2011-0{batch_id + 1}-01 10:00", n) for n in ids]
        )
        state.ACTIVE_MONTHS.add(store, IncrementalStep(lines_df, batch_id))
        month_counts |= {n: month_counts.get(n, 0) + 1 for n in ids}
    lookup_df = make_classified_df(
        spark, [ledger_row("1", "2011-01-01", n) for n in (0, 3, 35, 100, 999, None)]
    )
    matched_df = state.ACTIVE_MONTHS.read_for(store, lookup_df)
    assert sorted(
        (row.customer_id, len(row.months)) for row in matched_df.collect()
    ) == [(n, month_counts[n]) for n in (0, 3, 35, 100)]
    assert rows_scanned(matched_df) < 300


@pytest.mark.parametrize("key", ["id", "string(1000000 + id)"])
def test_key_ranges_cover_any_batch_size(spark, key):
    stored_df = spark.range(-5000, 5000).selectExpr("id", f"{key} AS key")
    for size in (0, 1, 64, 65, *range(150, 1000, 50)):
        batch_df = stored_df.filter(f"id BETWEEN 1 AND {size}")
        assert filter_by_key_ranges(stored_df, batch_df, "key").count() == size
