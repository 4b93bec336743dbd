"""Per-customer aggregates that are updated incrementally, without rescanning earlier lines.

A batch is aggregated the same way as the full ledger, then merged into its customers' stored rows
with sums, min/max and set unions. These are order-independent, so late-arriving lines need no
special handling and the result equals a full rebuild however the data was batched. Row size is
bounded by the number of dates and countries. Invoices are unbounded per customer, so they are
stored in a separate table. A batch reads only its customers' hash buckets and the invoice number
ranges that it touches.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    month_start,
    calendar_months_between,
    aliased_columns,
)
from patronage.operators import cohorts, customers, purchase_history
from patronage.operators.transactions import IS_IDENTIFIED, IS_PURCHASE, IS_SALE
from patronage.sources.store import StageStore
from patronage.streaming.buckets import (
    BUCKET_COLUMN,
    build_bucket_filter,
    in_buckets,
    get_parquet_page_options,
)
from patronage.streaming.key_ranges import (
    SMALL_PAGE_OPTIONS,
    in_key_order,
    filter_by_key_ranges,
)
from patronage.streaming.steps import IncrementalStep


@dataclass(frozen=True)
class CustomerState:
    """A persisted aggregate with one row per customer."""

    table: str
    # Aggregates new lines into one delta row per customer. If ``counts_orders`` is set, it also
    # receives the lines' order totals, whose counts exclude orders that were already counted.
    summarise: Callable[..., DataFrame]
    # SQL merge expression per column, over the delta's columns and the stored row as struct ``old``.
    merge: Mapping[str, str]
    counts_orders: bool = False

    @property
    def tables(self) -> list[str]:
        """The tables that ``add`` writes, in write order."""
        return [f"{self.table}_orders"] * self.counts_orders + [self.table]

    def read(self, store: StageStore) -> DataFrame:
        """Read the state of all customers."""
        return store.read(self.table).drop(BUCKET_COLUMN, "step")

    def read_for(self, store: StageStore, lines: DataFrame) -> DataFrame:
        """Read the state of the customers in ``lines``, scanning only their buckets."""
        customer_ids = lines.select("customer_id").dropna()
        stored = store.read(
            self.table, within=build_bucket_filter(customer_ids, "customer_id")
        )
        return stored.join(customer_ids.distinct(), "customer_id", "left_semi").drop(
            BUCKET_COLUMN, "step"
        )

    def add(self, store: StageStore, step: IncrementalStep) -> None:
        """Merge a step into the state unless it has already been applied."""
        if not step.is_due(store, self.table):
            return
        order_totals = [
            _store_and_aggregate_orders(store, table, step)
            for table in self.tables[:-1]
        ]
        updates = self.summarise(step.lines, *order_totals)
        bucket_by_customer = partial(in_buckets, key="customer_id")
        write_options = {"key": ["customer_id"], "options": get_parquet_page_options()}
        if (commit := store.commit(self.table)) and not step.replaces:
            if commit.partition_by:
                # Migrate the legacy layout, which has a directory per bucket and different bucket ids.
                rebucketed = bucket_by_customer(store.read(self.table))
                store.write(self.table, rebucketed, notes=commit.notes, **write_options)
            existing = self.read_for(store, step.lines).selectExpr(
                "customer_id", "struct(*) AS old"
            )
            merge_exprs = [
                f"IF(old IS NULL, {c}, {expr}) AS {c}" for c, expr in self.merge.items()
            ]
            updates = updates.join(existing, "customer_id", "left").selectExpr(
                "customer_id", *merge_exprs
            )
        step.apply(
            store,
            self.table,
            updates.withColumn("step", F.lit(step.name)),
            bucket_by_customer,
            **write_options,
        )


def _aggregate_active_months(lines: DataFrame) -> DataFrame:
    months = cohorts.get_purchase_months(lines)
    return months.groupBy("customer_id").agg(
        *aliased_columns(months="collect_list(activity_month)")
    )


ACTIVE_MONTHS = CustomerState(
    "active_months",
    _aggregate_active_months,
    {"months": "array_union(old.months, months)"},
)


def to_monthly_activity(active_months: DataFrame) -> DataFrame:
    """Convert the state to the output of ``cohorts.monthly_activity``, without a shuffle."""
    return active_months.selectExpr(
        "customer_id",
        "explode(months) AS activity_month",
        "array_min(months) AS cohort_month",
    ).withColumn(
        "months_since_first_purchase",
        calendar_months_between("cohort_month", "activity_month"),
    )


def _aggregate_purchase_days(lines: DataFrame) -> DataFrame:
    """Aggregate purchase dates and values per customer.

    A customer's days span many tasks, so repartition first to shuffle plain rows, not partial lists.
    """
    return (
        purchase_history.purchase_days(lines.filter(IS_PURCHASE))
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                dates="collect_list(day)",
                first_day="min(day)",
                first_day_value="min_by(value, day)",
                total_value="sum(value)",
            )
        )
    )


PURCHASE_DAYS = CustomerState(
    "purchase_days",
    _aggregate_purchase_days,
    {
        "dates": "array_union(old.dates, dates)",
        "first_day": "least(old.first_day, first_day)",
        "first_day_value": "IF(old.first_day <= first_day, old.first_day_value, 0)"
        " + IF(first_day <= old.first_day, first_day_value, 0)",
        "total_value": "old.total_value + total_value",
    },
)


def to_purchase_histories(purchase_days: DataFrame) -> DataFrame:
    """Convert the state to the output of ``purchase_history.summarise_purchase_days``."""
    return purchase_days.selectExpr(
        "* EXCEPT (dates)",
        "array_max(dates) AS last_day",
        "bigint(size(dates)) AS days",
    )


def _store_and_aggregate_orders(
    store: StageStore, table: str, step: IncrementalStep
) -> DataFrame:
    """Store a step's orders and aggregate them, without recounting orders from earlier steps."""
    if step.is_due(store, table):
        step_orders = customers.orders(step.lines).withColumn("step", F.lit(step.name))
        step.apply(
            store,
            table,
            step_orders,
            partial(in_key_order, key="invoice"),
            options=SMALL_PAGE_OPTIONS,
        )
    is_current_step = F.col("step") == step.name
    step_orders = store.read_newest(table).filter(is_current_step)
    if not store.commit(table).additions:
        return customers.aggregate_orders(step_orders)

    join_keys = ["customer_id", "invoice"]
    earlier_orders = filter_by_key_ranges(
        store.read(table).filter(~is_current_step), step_orders, "invoice"
    )
    duplicate_counts = (
        step_orders.join(
            earlier_orders.selectExpr(*join_keys, "first_sale AS earlier_sale"),
            join_keys,
        )
        .groupBy(join_keys)
        .agg(
            *aliased_columns(
                sold="bool_or(first_sale IS NOT NULL AND earlier_sale IS NOT NULL)",
                cancels="bool_or(cancels)",
            )
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                orders="count(*)",
                sales="count_if(sold)",
                cancellations="count_if(cancels)",
            )
        )
    )
    duplicate_columns = {
        "order_count": "orders",
        "sale_order_count": "sales",
        "cancellation_order_count": "cancellations",
    }
    return (
        customers.aggregate_orders(step_orders)
        .join(duplicate_counts, "customer_id", "left")
        .withColumns(
            {
                name: F.expr(f"{name} - nvl({dup_col}, 0)")
                for name, dup_col in duplicate_columns.items()
            }
        )
        .drop(*duplicate_columns.values())
    )


_SUM_COLUMNS = (
    "order_count",
    "sale_order_count",
    "cancellation_order_count",
    "item_count",
    "gross_revenue",
    "return_value",
)

BUYER_TOTALS = CustomerState(
    "buyer_totals",
    lambda lines, order_totals: order_totals,
    {
        "first_purchase_date": "least(old.first_purchase_date, first_purchase_date)",
        "last_purchase_date": "greatest(old.last_purchase_date, last_purchase_date)",
        **{name: f"old.{name} + {name}" for name in _SUM_COLUMNS},
    },
    counts_orders=True,
)


def _merge_counts_sql(left: str, right: str) -> str:
    return f"map_zip_with({left}, {right}, (_, a, b) -> nvl(a, 0) + nvl(b, 0))"


def _accounts(lines: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Aggregate sale months, line counts by country and order totals per customer.

    Fee-only accounts are kept too, because those lines count towards the customer's country.
    """
    country_counts = "collect_list(IF(country IS NULL, NULL, map(country, lines)))"
    empty_map = "CAST(map() AS map<string, bigint>)"
    return (
        lines.filter(IS_IDENTIFIED)
        .withColumn("sale_month", month_start(f"IF({IS_SALE}, invoice_ts, NULL)"))
        .groupBy("customer_id", "country", "sale_month")
        .agg(*aliased_columns(lines="count(*)"))
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                months="collect_set(sale_month)",
                countries=f"aggregate({country_counts}, {empty_map}, (x, y) -> {_merge_counts_sql('x', 'y')})",
            )
        )
        .join(order_totals, "customer_id", "left")
        .withColumns({name: F.expr(f"nvl({name}, 0)") for name in _SUM_COLUMNS})
    )


def _build_account_state(table: str) -> CustomerState:
    country_merge = {"countries": _merge_counts_sql("old.countries", "countries")}
    merge_exprs = {**BUYER_TOTALS.merge, **ACTIVE_MONTHS.merge, **country_merge}
    return CustomerState(
        f"{table}_accounts", _accounts, merge_exprs, counts_orders=True
    )


def customer_tables(table: str) -> list[str]:
    """Return the tables that ``update_customers`` writes, in write order."""
    return [*_build_account_state(table).tables, table]


def update_customers(store: StageStore, table: str, step: IncrementalStep) -> None:
    """Apply a step to the account state and upsert the affected customers into ``table``."""
    if not step.is_due(store, table):
        return
    account_state = _build_account_state(table)
    account_state.add(store, step)
    country_sort_keys = (
        "transform(map_entries(countries), c -> struct(-c.value, c.key AS name))"
    )
    changed_customers = (
        customers.with_net_revenue(store.read_newest(account_state.table))
        .filter((F.col("step") == step.name) & (F.col("order_count") > 0))
        .withColumn("country", F.expr(f"array_min({country_sort_keys}).name"))
        .withColumn("active_months", F.expr("bigint(size(months))"))
        .selectExpr(*customers.CUSTOMER_COLUMNS)
    )
    step.apply(store, table, changed_customers, key=["customer_id"])
