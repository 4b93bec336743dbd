"""Tests for the storage layout of per-customer state tables."""

from patronage.streaming import state
from patronage.streaming.steps import IncrementalStep
from tests.shops import make_classified_df, ledger_row

NUM_CUSTOMERS = 5000


def make_sales_step(spark, batch_id: int) -> IncrementalStep:
    """Build a step with one sale per customer, using a different month for each batch."""
    sale_df = make_classified_df(
        spark, [ledger_row(str(batch_id), f"2011-0{batch_id + 1}-01 10:00", 1)]
    )
    customer_ids_expr = f"explode(sequence(1L, {NUM_CUSTOMERS})) AS customer_id"
    return IncrementalStep(
        sale_df.drop("customer_id").selectExpr("*", customer_ids_expr), batch_id
    )


def assert_in_one_file(df):
    assert (df.count(), len(df.inputFiles())) == (NUM_CUSTOMERS, 1)


def test_existing_state_partitioned_by_bucket_can_be_updated(spark, store):
    first_step = make_sales_step(spark, 0)
    existing_state_df = state.ACTIVE_MONTHS.summarise(first_step.lines).selectExpr(
        "*", "'batch 0' AS step", "int(8 + pmod(xxhash64(customer_id), 8)) AS bucket"
    )
    first_step.apply(
        store,
        "active_months",
        existing_state_df,
        key=["customer_id"],
        partition_by=["bucket"],
    )

    state.ACTIVE_MONTHS.add(store, make_sales_step(spark, 1))

    assert [len(row.months) for row in state.ACTIVE_MONTHS.read(store).collect()] == [
        2
    ] * NUM_CUSTOMERS


def test_accounts_buckets_are_written_to_one_file(spark, store):
    state.update_customers(store, "customers", make_sales_step(spark, 0))
    assert_in_one_file(store.read("customers_accounts"))


def test_buyer_totals_buckets_are_written_to_one_file(spark, store):
    state.BUYER_TOTALS.add(store, make_sales_step(spark, 0))
    assert_in_one_file(state.BUYER_TOTALS.read(store))


def test_purchase_days_buckets_are_written_to_one_file(spark, store):
    state.PURCHASE_DAYS.add(store, make_sales_step(spark, 0))
    assert_in_one_file(state.PURCHASE_DAYS.read(store))


def test_purchase_days_collect_list_runs_after_last_shuffle(spark, capsys):
    lines_df = make_classified_df(
        spark, [ledger_row("1", f"2011-01-0{day} 10:00", 1) for day in (3, 1, 1, 2)]
    )

    histories_df = state.PURCHASE_DAYS.summarise(lines_df)

    histories_df.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("collect_list") < plan.index("Exchange")
    (history,) = histories_df.collect()
    assert sorted(purchase_date.day for purchase_date in history.dates) == [1, 2, 3]
    assert (history.first_day_value, history.total_value) == (20, 40)
