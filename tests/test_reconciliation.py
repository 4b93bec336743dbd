"""Stage reconciliation scales with customer count by adding tasks, keeping task size bounded."""

import random
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from patronage.functions import frames
from patronage.operators import audit
from patronage.settings import DEFAULT_SETTINGS
from tests.support import index_by_key, measure_rows_per_task, rows_scanned

NUM_BUYERS = 4000


@pytest.fixture
def stages(spark):
    """Return stage tables that reconcile: every buyer has one sale worth 10 and is modelled."""

    def make_table(*columns):
        return spark.range(0, NUM_BUYERS, 1, 4).selectExpr(
            "id AS customer_id", *columns
        )

    return {
        "lines": make_table("'sale' AS transaction_type", "10.0000BD AS line_value"),
        "customers": make_table("1 AS sale_order_count", "10.0000BD AS net_revenue"),
        "activity": make_table(
            "DATE '2010-03-01' AS cohort_month", "0 AS months_since_first_purchase"
        ),
        "calibration": make_table(),
        **{
            name: make_table("10.0000BD AS monetary")
            for name in ("buyers", "segments", "value")
        },
    }


@pytest.fixture
def published(spark):
    return spark.range(1).selectExpr(f"{NUM_BUYERS}L", f"{10 * NUM_BUYERS}.0000BD")


@pytest.mark.parametrize("per_task", [500, 1000])
def test_reconciliation_bounds_rows_per_task(stages, published, monkeypatch, per_task):
    monkeypatch.setattr(frames, "_COUNTED_PER_TASK", per_task)
    truncated_stages = {"lines": stages["lines"].filter("customer_id < 100")}

    reconciliation_df = audit.reconcile_chain(stages | truncated_stages, published)

    assert 0 < measure_rows_per_task(reconciliation_df) <= 2 * per_task
    links = index_by_key(reconciliation_df, "link")
    failed_link = links.pop("transactions_to_customers")
    assert list(failed_link.values())[1:] == [
        100,
        NUM_BUYERS,
        1000,
        10 * NUM_BUYERS,
        False,
        False,
    ]
    assert len(links) == 5
    assert {
        (row["source_count"], row["target_count"], row["ok"]) for row in links.values()
    } == {(NUM_BUYERS, NUM_BUYERS, True)}


def test_customer_tables_are_not_broadcast(stages, published, capsys):
    reconciliation_df = audit.reconcile_chain(stages, published)

    assert all(row.all_ok for row in reconciliation_df.collect())
    reconciliation_df.explain()
    assert not re.search(r"BroadcastHashJoin \[customer_id", capsys.readouterr().out)


def test_stages_are_not_rescanned_per_link(stages, published, store):
    reconciliation_df = audit.reconcile_chain(store.write_all(**stages), published)

    # Only segments and calibration are scanned twice, to account for buyers excluded from the model.
    assert 0 < rows_scanned(reconciliation_df) <= (len(stages) + 2) * NUM_BUYERS
    assert all(row.all_ok for row in reconciliation_df.collect())


AMOUNTS = [Decimal("10.0001"), Decimal(-3), None]
CUTOFF_MONTH = DEFAULT_SETTINGS.lifetime.cutoff.day.replace(day=1)
MONTHS = [date(2010, 1, 1), date(2010, 3, 1), CUTOFF_MONTH, date(2030, 1, 1), None]
# Synthetic corrupt stages: the columns other than customer_id, and the values to sample for each.
CORRUPT_TABLE_VALUES = {
    "lines": {
        "transaction_type string": ["sale", None],
        "line_value decimal(38,4)": AMOUNTS,
    },
    "customers": {
        "sale_order_count long": [0, 1, None],
        "net_revenue decimal(38,4)": AMOUNTS,
    },
    "activity": {
        "months_since_first_purchase int": [0, 0, 1, None],
        "cohort_month date": MONTHS,
    },
    "calibration": {},
    **dict.fromkeys(
        ("buyers", "segments", "value"), {"monetary decimal(38,4)": AMOUNTS}
    ),
}


def brute_force_reconciliation(tables: dict[str, list[tuple]]) -> dict[str, tuple]:
    """Compute the row counts, totals and pass/fail status of each link in plain Python."""
    cohort_rows = [
        (customer_id, month, amount)
        for customer_id, amount in tables["segments"]
        for activity_customer_id, offset, month in tables["activity"]
        if customer_id is not None
        and (activity_customer_id, offset) == (customer_id, 0)
    ]
    first_cohort_month = min(
        (month for _, month, _ in cohort_rows if month), default=None
    )
    modelled_ids = [customer_id for (customer_id,) in tables["calibration"]]
    excluded_ids = [
        customer_id
        for customer_id, month, _ in cohort_rows
        if customer_id not in modelled_ids
        and month
        and (month == first_cohort_month or month >= CUTOFF_MONTH)
    ]

    def compare_tables(*sides: list[tuple]) -> tuple:
        source, target = ({row[0]: row[-1] or 0 for row in rows} for rows in sides)
        ok = source == target and all(len(rows) == len(source) for rows in sides)
        return (
            *map(len, sides),
            *(sum(row[-1] or 0 for row in rows) for rows in sides),
            ok,
        )

    sales_by_customer = Counter()
    for customer_id, transaction_type, amount in tables["lines"]:
        if customer_id is not None and transaction_type == "sale":
            sales_by_customer[customer_id] += amount or 0
    customers_with_sales = [row for row in tables["customers"] if row[1]]
    accounted_rows = [(customer_id, 0) for customer_id in modelled_ids + excluded_ids]
    *counts, _, _, ok = compare_tables(
        [(row[0], 0) for row in cohort_rows], accounted_rows
    )
    return {
        "transactions_to_customers": compare_tables(
            list(sales_by_customer.items()), tables["customers"]
        ),
        "customers_to_rfm": compare_tables(customers_with_sales, tables["buyers"]),
        "rfm_to_segments": compare_tables(tables["buyers"], tables["segments"]),
        "segments_to_cohorts": compare_tables(tables["segments"], cohort_rows),
        "cohorts_to_clv": (*counts, None, None, ok),
    }


@pytest.mark.parametrize("size", [0, 5, 60, 200])
def test_matches_brute_force_with_null_duplicate_and_missing_customers(
    spark, published, size
):
    choose = random.Random(size).choice
    customer_ids = [None, None, *range(size // 2)]
    tables = {
        name: [
            (choose(customer_ids), *map(choose, columns.values())) for _ in range(size)
        ]
        for name, columns in CORRUPT_TABLE_VALUES.items()
    }
    # A customer with no segment must not determine the first cohort month.
    tables["activity"].append((-1, 0, date(2000, 1, 1)))
    stages = {
        name: frames.create_literal_table(
            spark, rows, ", ".join(["customer_id long", *CORRUPT_TABLE_VALUES[name]])
        )
        for name, rows in tables.items()
    }

    reconciliation_df = audit.reconcile_chain(stages, published)

    actual = {
        row.link: row[1:-1]
        for row in reconciliation_df.collect()
        if row.link != "value_to_dashboard"
    }
    assert actual == brute_force_reconciliation(tables)
    assert [dtype for _, dtype in reconciliation_df.dtypes[1:5]] == ["bigint"] * 2 + [
        "decimal(38,4)"
    ] * 2
