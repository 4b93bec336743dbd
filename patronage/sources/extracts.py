"""Readers for raw yearly extracts: Parquet or CSV files in which every column is a string."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from patronage.settings import ExtractSettings
from patronage.sources.schemas import MALFORMED_ROW

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
# Match a line that ends inside a quoted field: complete fields followed by an unclosed quote.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def read_extract(spark: SparkSession, path: str, options: ExtractSettings) -> DataFrame:
    """Read a file or directory with an all-string schema to avoid type inference.

    A path ending in ``.csv``, optionally compressed, is read as CSV with a header; any other as
    Parquet. The read fails if an extract's CSV files have mismatched headers. For a CSV row with
    too many or too few fields, the raw text is kept in an extra ``malformed_row`` column.
    """
    if not path.rstrip("/").lower().endswith(_CSV_SUFFIXES):
        raw_df = spark.read.parquet(path)
        return raw_df.to(_build_string_schema(raw_df.columns))
    multiline = options.csv_line_breaks
    if multiline is None:
        unclosed_quotes_df = spark.read.text(path).filter(
            F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
        )
        multiline = not unclosed_quotes_df.isEmpty()
    # Disable column pruning: Spark only detects a wrong field count if it parses every field.
    reader = spark.read.options(
        header=True, escape='"', multiLine=multiline, columnPruning=False
    )
    schema = _build_string_schema([*reader.csv(path).columns, MALFORMED_ROW])
    return reader.csv(
        path, schema, enforceSchema=False, columnNameOfCorruptRecord=MALFORMED_ROW
    )


def read_extracts(
    spark: SparkSession, paths: Mapping[str, str], options: ExtractSettings
) -> dict[str, DataFrame]:
    """Read multiple extracts into DataFrames keyed by extract name."""
    return {
        name: read_extract(spark, str(path), options) for name, path in paths.items()
    }


def _build_string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
