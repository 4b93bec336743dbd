"""Input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from patronage.sources import schemas

_SCHEMAS = {
    "invoice_lines": schemas.LEDGER_SCHEMA,
    "invoice_feed": schemas.FEED_SCHEMA,
    "campaign_scenarios": schemas.SCENARIOS_SCHEMA,
    "segment_rule_sets": schemas.RULE_SETS_SCHEMA,
    "audit_expectations": schemas.EXPECTATIONS_SCHEMA,
}

# Maps each yearly sheet of the raw extracts to its table name.
EXTRACT_TABLES = {"2009-2010": "extract_first_year", "2010-2011": "extract_second_year"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, failing fast if a required column is missing or has the wrong type."""
    return schemas.require(
        spark.read.parquet(get_table_path(data_dir, name)), _SCHEMAS[name], name
    )


def get_ledger_path(data_dir: str) -> str:
    """Return the path of the ledger in the data directory."""
    return get_table_path(data_dir, "invoice_lines")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned ledger, with one row per invoice line."""
    return read_table(spark, data_dir, "invoice_lines")


def get_extract_paths(data_dir: str) -> dict[str, str]:
    """Return the path of each yearly sheet in the data directory."""
    return {
        sheet: get_table_path(data_dir, name) for sheet, name in EXTRACT_TABLES.items()
    }
