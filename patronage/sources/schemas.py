"""Required schemas for each input. Extra columns are allowed and passed through."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from patronage.errors import SchemaError

# Corrupt-record column that holds the raw text of a CSV row with too many or too few fields.
MALFORMED_ROW = "malformed_row"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINE_COLUMNS = {
    "invoice": StringType(),
    "stock_code": StringType(),
    "description": StringType(),
    "quantity": LongType(),
    "invoice_ts": TimestampNTZType(),
    "price": DecimalType(18, 4),
    "customer_id": LongType(),
    "country": StringType(),
}

LINE_SCHEMA = _build_schema(**_LINE_COLUMNS)
LEDGER_SCHEMA = _build_schema(**_LINE_COLUMNS, source_sheet=StringType())
FEED_SCHEMA = _build_schema(
    line_id=LongType(), posted_ts=TimestampNTZType(), **_LINE_COLUMNS
)
SCENARIOS_SCHEMA = _build_schema(
    scenario_id=LongType(),
    win_back_rate=DoubleType(),
    cost_per_contact=DecimalType(18, 4),
)
RULE_SETS_SCHEMA = _build_schema(
    rule_id=LongType(),
    rule_set=StringType(),
    **{
        f"{score}_{bound}": IntegerType() for score in "rfm" for bound in ("min", "max")
    },
    segment_label=StringType(),
)
EXPECTATIONS_SCHEMA = _build_schema(
    check_id=LongType(),
    metric=StringType(),
    expected=DoubleType(),
    allowed_diff=DoubleType(),
)


def require(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Return ``df``, raising ``SchemaError`` if a required column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is absent")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual} instead of {expected}")
    if errors:
        raise SchemaError(f"{source_name}: {', '.join(errors)}")
    return df
