"""Match cancellations to the sales they reverse. The ledger has no such link, so it is inferred."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import MONEY_TYPE, aliased_columns
from patronage.functions.frames import lookup_join
from patronage.functions.sequences import with_running_total
from patronage.operators.transactions import (
    IS_CANCELLATION,
    IS_IDENTIFIED,
    IS_MERCHANDISE,
)

# A cancellation can only reverse a sale with the same values in these columns.
_MATCH_KEY = ["customer_id", "stock_code", "units"]
_EVENT_ORDER = ["invoice_ts", "cancels", "invoice", "price", "quantity"]
_LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "customer_id",
    "quantity",
    "invoice_ts",
    "price",
]
_COPIES_PER_ROW = 10_000


def match_returns(lines: DataFrame) -> DataFrame:
    """Return every cancellation line with the sale line it reverses, if any.

    Matching is LIFO: in time order, each cancellation matches the latest unmatched sale with the
    same customer, stock code and number of units. Sales push onto a stack and cancellations pop
    from it. A running total gives each line the stack level it pushes or pops, so a cancellation's
    sale is the previous line at the same level. This avoids both a self-join and iteration.
    """
    identified_cancellations = _pair_by_level(
        _assign_stack_levels(_build_match_events(lines))
    )
    anonymous_cancellations = lines.filter(
        f"{IS_CANCELLATION} AND customer_id IS NULL"
    ).select(_LINE_COLUMNS)
    match_status = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("sale").isNull(), "unmatched")
        .otherwise("matched")
    )
    return identified_cancellations.unionByName(
        anonymous_cancellations, allowMissingColumns=True
    ).select(
        *_LINE_COLUMNS,
        *aliased_columns(
            match_status=match_status,
            sale_invoice="sale.invoice",
            sale_ts="sale.invoice_ts",
            sale_price="sale.price",
            price_agrees="sale.price = price",
        ),
    )


def get_reversed_sales(matches: DataFrame) -> DataFrame:
    """Return the customer, timestamp and value of each sale line matched by ``match_returns``."""
    return matches.filter("match_status = 'matched'").selectExpr(
        "customer_id",
        "sale_ts AS invoice_ts",
        f"CAST(abs(quantity) * sale_price AS {MONEY_TYPE}) AS line_value",
    )


def _build_match_events(lines: DataFrame) -> DataFrame:
    """Return distinct sales and cancellations with a ``copies`` count, for keys with a cancellation.

    The semi join uses a hash of the match key to keep the lookup side small. A hash collision is
    harmless: it only retains an extra sale that no cancellation will match.
    """
    merchandise_lines = lines.filter(
        f"{IS_IDENTIFIED} AND {IS_MERCHANDISE}"
    ).selectExpr(
        *_LINE_COLUMNS,
        f"{IS_CANCELLATION} AS cancels",
        "IF(quantity > 0, -quantity, quantity) AS units",  # Unlike abs, this cannot overflow
        f"xxhash64({', '.join(_MATCH_KEY)}) AS key_hash",
    )
    cancellation_keys = (
        merchandise_lines.filter("cancels").select("key_hash").distinct()
    )
    return (
        lookup_join(merchandise_lines, cancellation_keys, ["key_hash"], "left_semi")
        .groupBy(*_MATCH_KEY, *_EVENT_ORDER)
        .agg(*aliased_columns(copies="count(*)"))
    )


def _assign_stack_levels(events: DataFrame) -> DataFrame:
    """Explode events into one row per line, each with its stack ``level``.

    Events with many copies are chunked and repartitioned before the final explode to avoid skew.
    """
    signed_events = events.withColumn("change", F.expr("IF(cancels, -copies, copies)"))
    return (
        with_running_total(signed_events, _MATCH_KEY, _EVENT_ORDER, "change")
        .selectExpr("*", "running_total + IF(cancels, copies, 0) AS top")
        .selectExpr(
            "*",
            f"explode(sequence(top - copies + 1, top, {_COPIES_PER_ROW})) AS bottom",
        )
        .repartition(*_MATCH_KEY, "block", "bottom")
        .selectExpr(
            *_LINE_COLUMNS,
            "units",
            "cancels",
            "block",
            f"explode(sequence(bottom, least(top, bottom + {_COPIES_PER_ROW - 1}))) AS level",
        )
    )


def _pair_by_level(events: DataFrame) -> DataFrame:
    """Return each cancellation with the preceding ``sale`` at the same stack level.

    A single level can hold most of a key's lines, so matching runs within blocks first to limit
    skew. Only a block's leading cancellation and trailing sale need matching across blocks.
    """
    previous_sale = F.lag(
        F.expr("IF(cancels, NULL, struct(invoice, invoice_ts, price))")
    )
    block_window = Window.partitionBy(*_MATCH_KEY, "level", "block").orderBy(
        _EVENT_ORDER
    )
    # Matched cancellations stay partitioned by block; a level's unmatched lines share one partition.
    cross_block_window = Window.partitionBy(*_MATCH_KEY, "level", "paired_in").orderBy(
        _EVENT_ORDER
    )
    return (
        events.withColumns(
            {
                "sale": previous_sale.over(block_window),
                "taken": F.lead("cancels").over(block_window),
            }
        )
        .filter("cancels OR taken IS NULL")
        .withColumn("paired_in", F.expr("IF(sale IS NULL, NULL, block)"))
        .withColumn("sale", F.coalesce("sale", previous_sale.over(cross_block_window)))
        .filter("cancels")
        .select(*_LINE_COLUMNS, "sale")
    )
