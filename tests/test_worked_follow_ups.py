"""Hand-computed tests for second orders, repurchase curves, the cube, campaigns and data quality."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from patronage.functions.frames import create_literal_table
from patronage.operators import campaigns, cube, repurchase
from patronage.plans import cohort_jobs, refresh_jobs, value_jobs
from patronage.plans.analysis import read_classified_lines
from patronage.settings import DEFAULT_SETTINGS
from tests.shops import make_classified_df, ledger_row, write_shop
from tests.support import assert_same_rows, index_by_key, get_expected_rows


def test_second_order_incentive_is_due_from_day_30_to_day_45(spark, store, tmp_path):
    def days_ago(days: int) -> datetime:
        return datetime(2011, 6, 2, 23, 59) - timedelta(days=days)

    rows = [ledger_row(str(days), days_ago(days), days) for days in (1, 29, 30, 45, 46)]
    rows += [ledger_row("30", days_ago(2), 30), ledger_row("C45", days_ago(3), 45, -1)]
    rows += [
        ledger_row("7", days_ago(3), 45, price=0),
        *(ledger_row(n, days_ago(40), 9) for n in "89"),
    ]

    data_dir = write_shop(tmp_path / "shop", rows)
    buyers_df = cohort_jobs.second_order_targets(spark, data_dir, output_dir=store.root)

    assert {row.customer_id: row[3:] for row in buyers_df.collect()} == {
        1: (None, 1, "waiting"),
        29: (None, 29, "waiting"),
        30: (None, 30, "due"),
        45: (None, 45, "due"),
        46: (None, 46, "missed"),
        9: (0, 40, "repeated"),
    }
    assert set(index_by_key(store.read("second_order_contacts"), "customer_id")) == {
        30,
        45,
    }


def test_orders_are_limited_to_two_per_buyer_before_shuffle(spark, awkward, capsys):
    repurchase.compute_second_order_status(
        read_classified_lines(spark, awkward, DEFAULT_SETTINGS), None
    ).explain()
    plan = capsys.readouterr().out
    assert "row_number(), 2, Partial" in plan, plan


def test_right_censored_intervals_stay_in_risk_set_until_censored(spark):
    purchase_days = {1: [1, 3, 3], 2: [1, 7], 3: [6], 4: [1]}
    rows = [
        ledger_row("1", datetime(2011, 2, day), buyer)
        for buyer in purchase_days
        for day in purchase_days[buyer]
    ]
    lines_df = make_classified_df(
        spark,
        [
            *rows,
            ledger_row("2", "2011-01-31", 5),
            ledger_row("C3", "2011-02-05", 4, -1),
        ],
    )

    curve_df = repurchase.compute_repurchase_curve(
        repurchase.compute_purchase_intervals(lines_df, date(2011, 2, 10))
    )

    # First intervals: 1 of the 4 at risk ends in a repurchase on day 2, and 1 of the 2 on day 6.
    assert sorted(curve_df.collect()) == [
        ("first", 2, 4, 1, 0, pytest.approx(25)),
        ("first", 4, 3, 0, 1, pytest.approx(25)),
        ("first", 6, 2, 1, 0, pytest.approx(62.5)),
        ("first", 9, 1, 0, 1, pytest.approx(62.5)),
        ("later", 3, 2, 0, 1, 0),
        ("later", 7, 1, 0, 1, 0),
        ("left_censored", 10, 1, 0, 1, 0),
    ]


def test_order_spanning_two_months_is_counted_once_in_cube_totals(spark):
    rows = [
        ledger_row("1", "2011-01-31", 1),
        ledger_row("1", "2011-02-01", 1),
        ledger_row("1", "2011-02-01", 2),
    ]
    rows += [
        ledger_row("C2", "2010-12-01", 1, -1, 4),
        ledger_row("3", "2011-02-01", None),
    ]
    schema = "customer_id long, country_group string, segment string"
    buyers_df = create_literal_table(
        spark, [(1, "Home", "Champions"), (2, "ALL", "Champions")], schema
    )

    cells = {
        row[:4]: row[4:]
        for row in cube.build_sales_cube(
            make_classified_df(spark, rows), buyers_df
        ).collect()
    }

    assert cells["total", "ALL", "ALL", "ALL"] == (2, 2, 30, 4, 26, 13)
    assert cells["invoice_month", "2011-02", "ALL", "ALL"] == (2, 2, 20, 0, 20, 10)
    assert cells["invoice_month,segment", "2010-12", "ALL", "Champions"] == (
        0,
        0,
        0,
        4,
        -4,
        None,
    )
    assert cells["country_group", "ALL", "ALL", "ALL"] == (1, 1, 10, 0, 10, 10)


def test_rerun_overwrites_cube_for_spark_and_pyarrow_readers(
    spark, awkward, uniform, store
):
    for data_dir in (awkward, uniform):
        value_jobs.dashboard_cube(spark, data_dir, output_dir=store.root)
    expected = get_expected_rows(uniform, "dashboard_cube")
    path = store.path("dashboard_cube")
    assert_same_rows(spark.read.parquet(path), expected)
    assert_same_rows(pq.read_table(path).to_pylist(), expected)
    assert store.superseded() == []


def test_win_backs_count_only_at_risk_buyers_with_sale_after_snapshot(spark):
    buyers = [
        (1, True, 100.0),
        (2, True, 20.0),
        (3, True, None),
        (4, True, 0.0),
        (5, False, 9.0),
    ]
    schema = "customer_id long, is_at_risk boolean, clv_capped double"
    population_df = create_literal_table(spark, buyers, schema)
    rows = [
        ledger_row("1", "2011-06-01 00:00", 1),
        ledger_row("C2", "2011-06-02", 1, -3),
    ]
    rows += [
        ledger_row("3", "2011-05-31 23:59", 2),
        ledger_row("C4", "2011-06-02", 4, -1),
    ]
    rows += [ledger_row("5", "2011-06-02", buyer, 7) for buyer in (3, 5, None)]

    returning_df = campaigns.get_returning_buyers(
        make_classified_df(spark, rows), date(2011, 6, 1)
    )
    scenarios_df = campaigns.build_scenario_table(spark, [0.25], Decimal(5))
    outcomes_df = campaigns.compute_campaign_outcomes(
        population_df, returning_df, scenarios_df
    )

    assert [row[3:] for row in sorted(outcomes_df.collect())] == [
        (25, 30, 4, 2, 0.5, 50, 25, 1),
        (20, 30, 4, 2, 0.5, 50, 30, 1.5),
        (5, 25, 1, 1, 1, -20, -25, -5),
    ]


def test_data_quality_review_counts_overlapping_issues_and_writes_headline_metrics(
    spark, store, tmp_path
):
    rows = [
        *[ledger_row("1", "2010-01-05", 1)] * 2,
        ledger_row("2", "2010-06-05", 2, country=None),
    ]
    rows += [
        ledger_row("C3", "2010-07-05", 2, -1, 50, "M", None),
        ledger_row("4", "2011-01-05", None, -1, 0),
    ]
    data_dir = write_shop(tmp_path / "shop", rows)

    review_df = refresh_jobs.data_quality_review(spark, data_dir, output_dir=store.root)

    assert {row.issue: row[1:3] for row in review_df.collect()} == {
        "missing_customer": (5, 1),
        "duplicate_lines": (5, 2),
        "cancellation": (5, 1),
        "stock_correction": (5, 1),
        "zero_price": (5, 0),
        "bookkeeping_outliers": (1, 1),
        "snapshot_choice": (2, 0),
        "bin_choice": (2, 0),
        "left_censored": (2, 1),
        "no_prediction": (2, 1),
        "incomplete_cohorts": (2, 1),
        "small_countries": (1, 1),
    }
    assert_same_rows(
        store.read("headline_figures"), get_expected_rows(data_dir, "headline_figures")
    )
