"""Column expressions shared by all operators.

Arguments are column names or SQL expressions. Monetary amounts stay decimal so that totals do not
depend on partitioning. Ratios are doubles, and null when the denominator is zero.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,4)"
# Label for grand total rows.
ALL = "ALL"


def aliased_columns(**expressions: str | Column) -> list[Column]:
    """Return one aliased column per keyword argument, in order, for ``select`` and ``agg``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote and escape an arbitrary column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def money_sum(amount: str, where: str = "true") -> Column:
    """Return the exact sum over rows matching ``where``, or 0 if there are none."""
    return F.expr(
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {where}), 0) AS {MONEY_TYPE})"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percent(part: str, total: str) -> Column:
    """Return a percentage on a 0-100 scale. Equal ratios of counts give identical doubles."""
    return ratio(f"100 * double({part})", total)


def money_per_unit(total: str, count: str) -> Column:
    """Return the amount per unit, rounded only once so that equal ratios tie when ranked."""
    return ratio(f"rint(double({total}) * 1e4)", f"double({count}) * 1e4")


def month_start(timestamp: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(date({timestamp}), 'month')")


def calendar_months_between(start: str, end: str) -> Column:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return F.expr(f"12 * (year({end}) - year({start})) + month({end}) - month({start})")


def epoch_seconds(timestamp: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch seconds, independent of the session time zone."""
    return F.expr(f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS decimal(20,6))")


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null for ``None``."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "date(NULL)")


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the Python process's time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def explode_with_total(label: str) -> Column:
    """Emit each row twice: once with its own label and once with ``ALL``."""
    return F.expr(f"explode(array({label}, '{ALL}'))")


def row_hash(*columns: str) -> str:
    """Return SQL that hashes the columns and their null flags into a summable decimal."""
    hash_args = ", ".join(f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)
    return f"CAST(xxhash64({hash_args}) AS decimal(24,0))"


def checksum(hash_expr: str, where: str = "true") -> str:
    """Return SQL that sums a ``row_hash`` into a string checksum for comparing multisets of rows.

    The collision probability is about 1 in 2^64. Unlike a join, this does not shuffle the rows.
    """
    return f"string(nvl(sum(IF({where}, {hash_expr}, NULL)), 0))"
