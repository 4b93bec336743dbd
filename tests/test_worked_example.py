"""Tests against a synthetic 14-line ledger with hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from patronage import CheckFailed, SchemaError
from patronage.operators import cohorts, customers, purchase_history, rfm, transactions
from patronage.plans import ledger_jobs, segment_jobs
from patronage.settings import DEFAULT_SETTINGS, Cutoff
from tests.shops import make_classified_df, make_ledger_df, ledger_row, write_shop
from tests.support import index_by_key, get_single_row

LINES = [
    (ledger_row("100", "2020-01-05 10:00", 1, 2, 5, country="UK"), "sale"),
    (ledger_row("100", "2020-01-05 10:00", 1, 2, 5, country="UK"), "sale"),
    (ledger_row("100", "2020-01-05 10:00", 1, 1, 3, "POST", "UK"), "non_merchandise"),
    (ledger_row("101", "2020-03-31 13:00", 1, 1, 30, "M", "FR"), "sale"),
    (ledger_row("C102", "2020-02-10 09:00", 1, -1, 5, country="FR"), "cancellation"),
    (ledger_row("C102", "2020-02-10 09:00", 1, -1, 3, "POST", "FR"), "non_merchandise"),
    (ledger_row("C103", "2020-02-11 09:00", 2, -2, 4), "cancellation"),
    (ledger_row("104", "2020-02-12 09:00", 3, 6, 0), "free_item"),
    (ledger_row("105", "2020-02-13 09:00", 4, 1, 7, "DOT"), "non_merchandise"),
    (ledger_row("106", "2020-02-14 09:00", None, -9, 0), "stock_correction"),
    (ledger_row("107", "2020-02-15 09:00", None, 9, 0), "stock_inbound_no_customer"),
    (ledger_row("A108", "2020-02-16 09:00", None, 1, -50, "B"), "bad_debt_adjustment"),
    (ledger_row("109", "2020-04-02 08:00", None, 3, 4), "sale"),
    (ledger_row("110", "2020-02-17 09:00", 5, -1, 4), "unclassified"),
]
ROWS = [row for row, _ in LINES]


@pytest.fixture(scope="module")
def lines(spark):
    return make_classified_df(spark, ROWS)


def test_classifies_transaction_types(lines):
    assert [row.transaction_type for row in lines.collect()] == [
        expected_type for _, expected_type in LINES
    ]


def test_non_merchandise_codes_and_cancellation_prefix_are_configurable(spark):
    rules = replace(
        DEFAULT_SETTINGS.ledger, non_merchandise_codes=("M",), cancellation_prefix="11"
    )
    lines_df = transactions.classify_lines(
        make_ledger_df(spark, [ROWS[i] for i in (2, 3, 4, 13)]), rules
    )
    transaction_types = [row.transaction_type for row in lines_df.collect()]
    assert transaction_types == [
        "sale",
        "non_merchandise",
        "unclassified",
        "cancellation",
    ]


def test_schema_error_lists_invalid_columns(spark):
    ledger_df = make_ledger_df(spark, ROWS)
    with pytest.raises(
        SchemaError, match=r"price is double instead of .*country is absent"
    ):
        transactions.classify_lines(
            ledger_df.drop("country").withColumn("price", ledger_df.price * 1.0)
        )


def test_unclassified_line_fails_revenue_reconciliation(lines):
    assert transactions.revenue_tiers(lines).collect() == [
        (2, 62, 13, 49, 7, -50, 6, -4, False)
    ]


def test_strict_revenue_tiers_writes_nothing_when_reconciliation_fails(
    spark, store, tmp_path
):
    data_dir = write_shop(tmp_path / "shop", ROWS)
    with pytest.raises(CheckFailed, match="-4.0000 unexplained"):
        ledger_jobs.revenue_tiers(spark, data_dir, output_dir=store.root, strict=True)
    assert not store.files.exists(store.root)

    balanced_dir = write_shop(tmp_path / "balanced", ROWS[:-1])
    ledger_jobs.revenue_tiers(spark, balanced_dir, output_dir=store.root, strict=True)
    assert store.read("lines").count() == len(ROWS) - 1


def test_customer_table_aggregates(lines):
    customers_by_id = index_by_key(customers.customer_table(lines), "customer_id")
    assert sorted(customers_by_id) == [1, 2, 3]
    first_ts = datetime(2020, 1, 5, 10)
    last_ts = datetime(2020, 3, 31, 13)
    assert tuple(customers_by_id[1].values()) == (
        1,
        "FR",
        first_ts,
        last_ts,
        3,
        2,
        1,
        5,
        50,
        5,
        45,
        2,
        22.5,
    )


def test_snapshot_date_includes_lines_without_customer_id(lines):
    customers_df = customers.customer_table(lines)
    buyer = get_single_row(
        rfm.compute_rfm(customers_df, rfm.get_snapshot_date(rfm.last_day(lines)))
    )
    assert buyer["snapshot_date"] == date(2020, 4, 3)
    assert [buyer[name] for name in rfm.MEASURES] == [3, 2, 45]
    assert sorted(
        index_by_key(rfm.excluded_customers(customers_df), "customer_id")
    ) == [2, 3]


def test_retention_is_zero_for_inactive_months_and_null_for_unobserved_months(spark):
    lines_df = make_classified_df(
        spark, [*ROWS, ledger_row("99", "2019-12-31 10:00", 9)]
    )
    retention_df = cohorts.retention_matrix(
        cohorts.monthly_activity(lines_df), rfm.last_day(lines_df)
    )
    assert sorted(cohorts.pivot_retention(retention_df, "retention_pct").collect()) == [
        (date(2019, 12, 1), 1, 100, 0, 0, 0, 0),
        (date(2020, 1, 1), 1, 100, 0, 100, 0, None),
    ]


@pytest.mark.parametrize(
    ("whole_day", "history"), [(False, (0, 0, 86, 0)), (True, (1, 86, 86, 30))]
)
def test_cutoff_is_midnight_unless_whole_day_is_set(spark, whole_day, history):
    lines_df = make_classified_df(
        spark, [*ROWS, ledger_row("99", "2019-12-31 10:00", 9)]
    )
    calibration_df = purchase_history.calibration(
        lines_df, Cutoff(date(2020, 3, 31), whole_day)
    )
    assert calibration_df.select(*purchase_history.CALIBRATION_COLUMNS).collect() == [
        history
    ]


def test_failed_segment_checks_raise_in_strict_mode_and_are_recorded_otherwise(
    spark, uniform, store
):
    with pytest.raises(CheckFailed, match="recency edges 1 and 2 coincide at 1"):
        segment_jobs.rfm_segments(spark, uniform, output_dir=store.root, strict=True)
    assert store.commit("segments") is None

    settings = replace(
        DEFAULT_SETTINGS, scoring=replace(DEFAULT_SETTINGS.scoring, min_segment_size=65)
    )
    segment_jobs.rfm_segments(spark, uniform, settings=settings, output_dir=store.root)
    assert (
        "segment New Customers has only 64 buyers"
        in store.notes("segments")["findings"]
    )
