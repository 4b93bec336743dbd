"""Jobs that load, profile and classify the ledger and aggregate it by customer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import CheckFailed, report_findings
from patronage.functions.columns import month_start
from patronage.functions.frames import materialize, with_observation
from patronage.operators import (
    audit,
    corrections,
    customers,
    ingest,
    profiling,
    returns,
    transactions,
)
from patronage.plans.analysis import read_classified_lines
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.extracts import read_extracts
from patronage.sources.store import StageStore
from patronage.sources.tables import (
    EXTRACT_TABLES,
    get_extract_paths,
    read_ledger,
    get_table_path,
)


def load_extracts(
    store: StageStore,
    paths: Mapping[str, str],
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Load Parquet or CSV extracts, keyed by sheet, into the ``ledger`` and ``rejects`` tables.

    In strict mode, any rejected row fails the load and only ``rejects`` is written.
    """
    extracts = read_extracts(store.spark, paths, settings.extracts)
    ledger_df, rejects_df = ingest.split_extracts(extracts, settings.extracts)
    if not strict:
        return store.write_all(ledger=ledger_df, rejects=rejects_df)["ledger"]
    if reject_count := store.write("rejects", rejects_df).count():
        raise CheckFailed(
            f"{reject_count} rows cannot be loaded; see {store.path('rejects')}"
        )
    return store.write("ledger", ledger_df)


def schema_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each raw extract's schema before loading, and count its missing values."""
    paths = {name: get_table_path(data_dir, name) for name in EXTRACT_TABLES.values()}
    return ingest.build_column_report(
        read_extracts(spark, paths, settings.extracts), settings.extracts
    )


def ingest_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the yearly extracts into one typed ledger, and quarantine malformed rows."""
    return load_extracts(
        StageStore(spark, output_dir), get_extract_paths(data_dir), settings, strict
    )


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the extract rows that cannot be loaded, with their faults, for repair."""
    extracts = read_extracts(spark, get_extract_paths(data_dir), settings.extracts)
    _, rejects_df = ingest.split_extracts(extracts, settings.extracts)
    return StageStore(spark, output_dir).write("rejects", rejects_df)


def profile_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile the raw ledger, writing a one-row summary and five detail tables."""
    ledger_df = read_ledger(spark, data_dir)
    return StageStore(spark, output_dir).write_all(
        profile=lambda: profiling.summary(ledger_df, settings.ledger),
        top_countries=lambda: profiling.top_countries(
            ledger_df, settings.reporting.top_countries
        ),
        null_profile=lambda: profiling.null_profile(ledger_df),
        prefix_crosstab=lambda: profiling.prefix_crosstab(ledger_df, settings.ledger),
        negative_price_rows=lambda: profiling.negative_price_rows(ledger_df),
        admin_code_profile=lambda: profiling.admin_code_profile(
            ledger_df, settings.ledger
        ),
    )["profile"]


def top_countries(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank countries by ledger line count, to show the skew towards the domestic market."""
    return profiling.top_countries(
        read_ledger(spark, data_dir), settings.reporting.top_countries
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each ledger column."""
    return profiling.null_profile(read_ledger(spark, data_dir))


def prefix_crosstab(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-tabulate invoice prefixes against quantity signs and customers to check consistency."""
    return profiling.prefix_crosstab(read_ledger(spark, data_dir), settings.ledger)


def negative_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines with a negative price for review."""
    return profiling.negative_price_rows(read_ledger(spark, data_dir))


def admin_code_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the usage of each administrative stock code."""
    return profiling.admin_code_profile(read_ledger(spark, data_dir), settings.ledger)


def _write_lines(store: StageStore, ledger: DataFrame, settings: Settings) -> DataFrame:
    """Write the classified lines, partitioned by invoice month.

    The write fails unless input and output row counts match and every line has a transaction type.
    """
    ledger, input_observation = with_observation(ledger, rows="count(*)")
    lines_df = transactions.classify_lines(ledger, settings.ledger)
    output_df = lines_df.withColumn("invoice_month", month_start("invoice_ts"))
    output_df, output_observation = with_observation(output_df, **audit.LINE_METRICS)

    def validate_output(_: DataFrame) -> None:
        audit.validate_line_metrics(
            output_observation.get, input_observation.get["rows"]
        )

    written_df = store.write(
        "lines", output_df, partition_by=["invoice_month"], check=validate_output
    )
    return written_df.drop("invoice_month")


def classify_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Add each line's transaction type and value, then write the lines and a summary by type."""
    store = StageStore(spark, output_dir)
    ledger_df = read_ledger(spark, data_dir)
    lines_df = transactions.classify_lines(ledger_df, settings.ledger)
    written_df, _ = run_concurrently(
        spark,
        lambda: _write_lines(store, ledger_df, settings),
        lambda: store.write(
            "transaction_type_summary",
            transactions.summarise_transaction_types(lines_df),
        ),
    )
    return written_df


def transaction_type_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate lines, invoices, customers, units and value by transaction type."""
    return transactions.summarise_transaction_types(
        read_classified_lines(spark, data_dir, settings)
    )


def revenue_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Split the ledger total into revenue tiers, and write the classified lines.

    In strict mode, nothing is written unless the tiers reconcile with the total.
    """
    ledger_df = read_ledger(spark, data_dir)
    lines_df = transactions.classify_lines(ledger_df, settings.ledger)
    tiers_df = materialize(transactions.revenue_tiers(lines_df, settings.reporting))
    unreconciled_rows = tiers_df.filter("NOT ties_out").collect()
    report_findings(
        [
            f"revenue tiers leave {row.reconciliation_diff} unexplained"
            for row in unreconciled_rows
        ],
        strict,
    )
    _write_lines(StageStore(spark, output_dir), ledger_df, settings)
    return tiers_df


def dedup_impact(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the sales revenue that comes from duplicate lines."""
    return transactions.dedup_impact(read_classified_lines(spark, data_dir, settings))


def non_order_entities(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the invoices and customers excluded because they have only fees or adjustments."""
    return transactions.find_non_order_entities(
        read_classified_lines(spark, data_dir, settings)
    )


def customer_table(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the lines to one row per customer, and write the table and its summary statistics."""
    store = StageStore(spark, output_dir)
    lines_df = read_classified_lines(spark, data_dir, settings)
    customers_df = store.write("customers", customers.customer_table(lines_df))
    store.write("customer_describe", customers.describe_customers(customers_df))
    return customers_df


def customer_describe(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute summary statistics for each column of the customer table."""
    customers_df = customers.customer_table(
        read_classified_lines(spark, data_dir, settings)
    )
    return customers.describe_customers(materialize(customers_df))


def return_matching(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each cancellation to the sale it reverses, to check that netting returns is valid."""
    return returns.match_returns(read_classified_lines(spark, data_dir, settings))


def correction_chains(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find manual entries that were reversed and re-entered, and the value they distort."""
    lines_df = read_classified_lines(spark, data_dir, settings)
    return corrections.find_correction_chains(lines_df, settings.ledger)
