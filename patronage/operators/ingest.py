"""Parse text extracts into a typed ledger and quarantine the rows that fail validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import SchemaError
from patronage.functions.columns import aliased_columns, quoted
from patronage.functions.frames import union_by_name
from patronage.settings import DEFAULT_SETTINGS, ExtractSettings
from patronage.sources.schemas import LEDGER_SCHEMA, LINE_SCHEMA, MALFORMED_ROW

# Rows missing any of these columns are rejected; the other columns are nullable.
_NON_NULL_COLUMNS = ("invoice", "stock_code", "quantity", "invoice_ts", "price")

# Accepted input formats. The first capture group of each pattern is the part that is cast. Prices
# are truncated to five decimals, which is enough to round correctly to four.
_INTEGER_PATTERN = r"([+-]?[0-9]+)(?:\.0+)?"
_COLUMN_PATTERNS = {
    "quantity": _INTEGER_PATTERN,
    "customer_id": _INTEGER_PATTERN,
    "price": r"([+-]?[0-9]++(?:\.[0-9]{1,5})?)[0-9]*",
    "invoice_ts": r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)",
}


def validate_extracts(
    extracts: Mapping[str, DataFrame],
    options: ExtractSettings = DEFAULT_SETTINGS.extracts,
) -> None:
    """Raise ``SchemaError`` if a sheet is missing, unexpected or lacks a ``LINE_SCHEMA`` column."""
    if set(extracts) != set(options.sheets):
        raise SchemaError(
            f"expected the extracts {sorted(options.sheets)}, got {sorted(extracts)}"
        )
    for sheet, df in extracts.items():
        if missing_columns := [
            name for name in LINE_SCHEMA.names if name not in df.columns
        ]:
            raise SchemaError(f"extract {sheet} lacks {', '.join(missing_columns)}")


def split_extracts(
    extracts: Mapping[str, DataFrame],
    options: ExtractSettings = DEFAULT_SETTINGS.extracts,
) -> tuple[DataFrame, DataFrame]:
    """Split the extracts into the typed ledger and the rejected rows, without dropping any row.

    Sheets are unioned by column name and extra columns pass through. A rejected row keeps its raw
    values and lists every invalid column in ``faults``, so that it can be repaired. A CSV row with
    the wrong field count is flagged only as ``row_width``, and keeps its text in ``malformed_row``.
    """
    validate_extracts(extracts, options)
    raw_rows = union_by_name(
        df.withColumn("source_sheet", F.lit(sheet)) for sheet, df in extracts.items()
    )
    missing_markers = F.lit(list(options.missing_markers))
    has_value = {
        name: f"NOT array_contains(markers, {name})" for name in LINE_SCHEMA.names
    }
    typed_fields = ", ".join(
        f"IF({has_value[name]}, {_build_parse_expr(name)}, NULL) AS {name}"
        for name in has_value
    )
    required_when = {
        name: has_value[name] for name in _COLUMN_PATTERNS
    } | dict.fromkeys(_NON_NULL_COLUMNS, "true")
    errors_expr = ", ".join(
        f"IF({required_when[name]} AND typed.{name} IS NULL, '{name}', NULL)"
        for name in LINE_SCHEMA.names
        if name in required_when
    )
    errors_expr = f"concat_ws(',', {errors_expr})"
    malformed_columns = (
        [f"raw.{MALFORMED_ROW}"] if MALFORMED_ROW in raw_rows.columns else []
    )
    if malformed_columns:
        errors_expr = f"IF(raw.{MALFORMED_ROW} IS NULL, {errors_expr}, 'row_width')"
    # Wrap the parsing in explode() so that it runs once instead of again in each downstream filter.
    validated = (
        raw_rows.select(
            F.struct("*").alias("raw"),
            missing_markers.alias("markers"),
            *LINE_SCHEMA.names,
        )
        .selectExpr("*", f"explode(array(struct({typed_fields}))) AS typed")
        .selectExpr("*", "raw.source_sheet", f"{errors_expr} AS faults")
    )
    known_columns = [*LEDGER_SCHEMA.names, MALFORMED_ROW]
    extra_columns = [
        f"raw.{quoted(name)}" for name in raw_rows.columns if name not in known_columns
    ]
    ledger = validated.filter("faults = ''").select(
        "typed.*", "source_sheet", *extra_columns
    )
    rejects = validated.filter("faults <> ''").select(
        "source_sheet", *LINE_SCHEMA.names, "faults", *malformed_columns
    )
    return ledger, rejects


def build_column_report(
    extracts: Mapping[str, DataFrame],
    options: ExtractSettings = DEFAULT_SETTINGS.extracts,
) -> DataFrame:
    """Report each extract's required and present columns with their missing-value counts."""
    return union_by_name(
        _profile_extract_columns(name, df.drop(MALFORMED_ROW), options)
        for name, df in extracts.items()
    )


def _profile_extract_columns(
    extract_name: str, df: DataFrame, options: ExtractSettings
) -> DataFrame:
    def profile_column(name: str) -> Column:
        is_present = name in df.columns
        missing_count = (
            F.count_if(_is_missing(name, options)) if is_present else "bigint(NULL)"
        )
        return F.struct(
            *aliased_columns(
                column_name=F.lit(name),
                is_required=F.lit(name in LINE_SCHEMA.names),
                is_present=F.lit(is_present),
                missing_cells=missing_count,
            )
        )

    column_profiles = F.array(
        *map(profile_column, dict.fromkeys([*LINE_SCHEMA.names, *df.columns]))
    )
    return df.agg(F.count("*"), column_profiles.alias("rows")).select(
        F.lit(extract_name).alias("extract_name"),
        F.inline("rows"),
        F.lit(set(LINE_SCHEMA.names) <= set(df.columns)).alias("extract_ok"),
    )


def _is_missing(name: str, options: ExtractSettings) -> Column:
    column = F.col(quoted(name))
    return column.isNull() | column.isin(*options.missing_markers)


def _build_parse_expr(name: str) -> str:
    """Build SQL that casts a column to its ledger type, or to null if malformed or out of range."""
    if name not in _COLUMN_PATTERNS:
        return name
    match_expr = rf"regexp_extract({name}, r'\A *{_COLUMN_PATTERNS[name]} *\z', 1)"
    return f"try_cast({match_expr} AS {LINE_SCHEMA[name].dataType.simpleString()})"
