"""Profile the raw ledger before cleaning. Strings are compared exactly and duplicates are kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import ALL, aliased_columns, percent, quoted
from patronage.functions.frames import (
    coalesce_report,
    count_by_key,
    lookup_join,
    materialize,
    merge_single_rows,
)
from patronage.settings import DEFAULT_SETTINGS, LedgerRules

# Lines that match on these columns are likely duplicate entries of the same sale.
DUPLICATE_KEY = (
    "invoice",
    "stock_code",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
)

_SIGN_OPERATORS = {"negative": "<", "zero": "=", "positive": ">"}


def summary(
    ledger: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> DataFrame:
    """Summarise size, date range, distinct counts, duplicates, signs and code formats in one row.

    All non-distinct counts and min/max values are computed in a single aggregation.
    """
    span_days_expr = "extract(DAY FROM max(invoice_ts) - min(invoice_ts))"
    size_aggs = {
        "row_count": "count(*)",
        "column_count": F.lit(len(ledger.columns)),
        "first_ts": "min(invoice_ts)",
        "last_ts": "max(invoice_ts)",
        "span_days": span_days_expr,
        "span_years": f"{span_days_expr} / 365.25D",
    }
    distinct_aggs = {
        "invoices": "count(DISTINCT invoice)",
        "customers": "count(DISTINCT customer_id)",
        "stock_codes": "count(DISTINCT stock_code)",
        "countries": "count(DISTINCT country)",
    }
    duplicate_stats = aliased_columns(
        duplicate_rows="duplicate_rows",
        duplicate_pct=percent("duplicate_rows", "row_count"),
        key_duplicate_rows="key_duplicate_rows",
        key_duplicate_pct=percent("key_duplicate_rows", "row_count"),
    )
    sign_and_code_aggs = _build_sign_and_code_aggregates()
    is_product = F.col("stock_code").rlike(rf"\A(?:{rules.product_code_pattern})\z")
    return merge_single_rows(
        ledger.withColumn("is_product", is_product).agg(
            *aliased_columns(**size_aggs, **sign_and_code_aggs)
        ),
        ledger.agg(*aliased_columns(**distinct_aggs)),
        count_duplicates(ledger),
    ).select(*size_aggs, *distinct_aggs, *duplicate_stats, *sign_and_code_aggs)


def count_duplicates(ledger: DataFrame) -> DataFrame:
    """Return one row counting exact duplicates and key duplicates, including first occurrences.

    Duplicates are rare, so candidates are found by key hash and only those are compared in full.
    """
    hashed = ledger.withColumn("_hash", F.xxhash64(*DUPLICATE_KEY))
    duplicate_hashes = (
        count_by_key(hashed, ["_hash"]).filter("copies > 1").select("_hash")
    )
    return (
        lookup_join(hashed, duplicate_hashes, ["_hash"], "left_semi")
        .groupBy(*map(quoted, ledger.columns))
        .agg(*aliased_columns(_copies="count(*)"))
        .groupBy(*DUPLICATE_KEY)
        .agg(
            *aliased_columns(
                lines="sum(_copies)", identical="sum(IF(_copies > 1, _copies, 0))"
            )
        )
        .agg(
            *aliased_columns(
                duplicate_rows="coalesce(sum(identical), 0)",
                key_duplicate_rows="coalesce(sum(IF(lines > 1, lines, 0)), 0)",
            )
        )
    )


def _build_sign_and_code_aggregates() -> dict[str, str | Column]:
    """Build aggregates for the sign and min/max of quantity and price, and for nonstandard codes."""
    aggregates = {}

    def add_count_and_pct(name: str, condition: str) -> None:
        aggregates[f"{name}_rows"] = f"count_if({condition})"
        aggregates[f"{name}_pct"] = percent(f"count_if({condition})", "count(*)")

    for column in ("quantity", "price"):
        for sign, op in _SIGN_OPERATORS.items():
            add_count_and_pct(f"{sign}_{column}", f"{column} {op} 0")
        aggregates |= {
            f"min_{column}": f"min({column})",
            f"max_{column}": f"max({column})",
        }
    add_count_and_pct("nonstandard_code", "NOT is_product")
    return aggregates


def top_countries(
    ledger: DataFrame, limit: int = DEFAULT_SETTINGS.reporting.top_countries
) -> DataFrame:
    """Return the top countries by line count, with their shares. Rank 1 is the home country."""
    counts = materialize(
        ledger.groupBy("country").agg(*aliased_columns(line_count="count(*)"))
    )
    return (
        counts.filter("country IS NOT NULL")
        .orderBy(F.desc("line_count"), "country")
        .limit(limit)
        .withColumn("all_lines", counts.agg(F.sum("line_count")).scalar())
        .select(
            *aliased_columns(
                country_rank="row_number() OVER (ORDER BY line_count DESC, country)"
            ),
            "country",
            "line_count",
            *aliased_columns(pct_of_lines=percent("line_count", "all_lines")),
        )
    )


def null_profile(ledger: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    null_counts = [
        F.struct(
            *aliased_columns(
                column_name=F.lit(name), null_count=f"count_if({quoted(name)} IS NULL)"
            )
        )
        for name in ledger.columns
    ]
    return (
        ledger.agg(*aliased_columns(lines="count(*)", columns=F.array(*null_counts)))
        .selectExpr("lines", "inline(columns)")
        .filter("null_count > 0")
        .select(
            "column_name",
            "null_count",
            *aliased_columns(null_pct=percent("null_count", "lines")),
        )
    )


def prefix_crosstab(
    ledger: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> DataFrame:
    """Cross-tabulate the invoice's first character against quantity sign and null customer IDs."""
    is_cancellation = F.col("invoice").startswith(rules.cancellation_prefix)
    return ledger.groupBy(*aliased_columns(prefix="left(invoice, 1)")).agg(
        *aliased_columns(
            line_count="count(*)",
            **{
                f"{sign}_rows": f"count_if(quantity {op} 0)"
                for sign, op in _SIGN_OPERATORS.items()
            },
            identified_rows="count(customer_id)",
            anonymous_rows="count_if(customer_id IS NULL)",
            unexpected_sign_rows=F.count_if(is_cancellation != (F.col("quantity") < 0)),
        )
    )


def negative_price_rows(ledger: DataFrame) -> DataFrame:
    """Return all lines with a negative price."""
    return ledger.filter("price < 0").select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_ts",
        "price",
        "customer_id",
    )


def admin_code_profile(
    ledger: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> DataFrame:
    """Return the line count and most frequent description per admin code, plus a total row."""
    total_line_count = ledger.count()
    mode_expr = "min_by(description, IF(description IS NULL, NULL, struct(-lines, description)))"
    code_stats = coalesce_report(
        ledger.filter(F.col("stock_code").isin(*rules.admin_codes))
        .groupBy("stock_code", "description")
        .agg(*aliased_columns(lines="count(*)"))
        .groupBy("stock_code")
        .agg(
            *aliased_columns(
                line_count="sum(lines)", top_description=f"coalesce({mode_expr}, 'N/A')"
            )
        )
    )
    total_row = F.struct(
        *aliased_columns(
            stock_code=F.lit(ALL),
            line_count="coalesce(sum(line_count), 0)",
            top_description="string(NULL)",
        )
    )
    return (
        code_stats.agg(
            F.array_append(F.collect_list(F.struct("*")), total_row).alias("rows")
        )
        .select(F.inline("rows"))
        .select(
            "stock_code",
            "line_count",
            *aliased_columns(pct_of_lines=percent("line_count", str(total_line_count))),
            "top_description",
        )
    )
