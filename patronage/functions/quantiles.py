"""Exact quantiles of arbitrarily large columns, without a global sort or collecting all values.

Spark's ``percentile`` holds every distinct value of a group in one task. This module instead builds
a histogram with log-scale cells, uses cumulative counts to find the cells that contain the target
positions, and subdivides only those. Millions of values take two scans and billions take three.
Duplicate values are aggregated before the shuffle, and a window never processes more rows than a
histogram has cells.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import create_literal_table

Number = int | float | Decimal

# Initial cells are 1.6% wide. Adding 746 makes the logarithm of any positive double positive.
_BAND = "IF(value = 0, 0, floor(signum(value) * (ln(abs(double(value))) + 746) * 64))"
_CELLS_PER_SPLIT = 65536
# Probabilities are converted to fractions so that 0.2 is exactly 1/5.
_MAX_DENOMINATOR = 10**6

QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class Quantile:
    """A quantile linearly interpolated by ``weight`` between two adjacent sorted values.

    No value lies between ``low`` and ``high``, and they are equal if ``weight`` is 0. A value is
    therefore above the quantile if and only if it is above ``low``, and below it if and only if it
    is below ``high``, so comparisons are unaffected by rounding in the interpolation.
    """

    low: Number
    high: Number
    weight: Fraction

    @property
    def exact(self) -> Fraction:
        """The interpolated value."""
        return Fraction(self.low) + self.weight * (
            Fraction(self.high) - Fraction(self.low)
        )

    def __float__(self) -> float:
        return float(self.exact)

    def shifted(self, amount: Number) -> "Quantile":
        """Return the quantile that results from adding ``amount`` to every value."""
        return Quantile(self.low + amount, self.high + amount, self.weight)


def exact_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float | Fraction],
    by: Sequence[str] = (),
) -> dict[Any, list[Quantile]]:
    """Compute quantiles interpolated at position ``p * (n - 1)``, ignoring null and NaN.

    The result maps each column name, or ``(*group, name)`` with ``by``, to one quantile per
    probability; series with no values are omitted. ``by`` must have low cardinality, such as
    segments or months, because two adjacent values per group and probability are broadcast and
    collected.
    """
    probs = [Fraction(p).limit_denominator(_MAX_DENOMINATOR) for p in probabilities]
    if not all(0 <= prob <= 1 for prob in probs):
        raise ValueError(f"probabilities must lie between 0 and 1: {probabilities}")
    series_keys = [*by, "measure"]
    unpivot_structs = ", ".join(
        f"named_struct('measure', '{c}', 'value', `{c}`)" for c in columns
    )
    values = (
        frame.selectExpr(*by, f"inline(array({unpivot_structs}))")
        .dropna()
        .selectExpr("*", f"{_BAND} AS band")
    )

    counts, value_at = {}, {}
    cells = _filter_quantile_cells(_initial_cells(values, series_keys), probs)
    while True:
        unresolved = []
        subcells = _filter_quantile_cells(
            _split_cells(cells, values, series_keys), probs
        )
        for cell in subcells.collect():
            key, end = (
                tuple(cell[name] for name in series_keys),
                cell.start + cell.size - 1,
            )
            counts[key] = cell.n
            positions = [
                p
                for p in _interpolation_positions(cell.n, probs)
                if cell.start <= p <= end
            ]
            if cell.lowest == cell.highest or set(positions) <= {cell.start, end}:
                value_at |= {
                    (key, p): cell.highest if p == end else cell.lowest
                    for p in positions
                }
            else:
                unresolved.append(cell)
        if not unresolved:
            break
        cells = create_literal_table(frame.sparkSession, unresolved, subcells.schema)

    def build_quantile(key: tuple, position: Fraction) -> Quantile:
        low = math.floor(position)
        high = math.ceil(position)
        return Quantile(value_at[key, low], value_at[key, high], position - low)

    return {
        key if by else key[0]: [build_quantile(key, prob * (n - 1)) for prob in probs]
        for key, n in counts.items()
    }


def exact_quantile(
    frame: DataFrame, column: str, probability: float
) -> Quantile | None:
    """Return a single quantile of a column, or ``None`` if the column has no values."""
    (quantile,) = exact_quantiles(frame, [column], [probability]).get(column, [None])
    return quantile


def quantile_literal(quantile: Quantile | None) -> Column:
    """Convert a quantile to a literal column of type double."""
    return F.lit(quantile and float(quantile)).cast("double")


def _histogram(values: DataFrame, keys: Sequence[str], cell: str) -> DataFrame:
    """Return the min, max, size and number of preceding values for each non-empty cell."""
    preceding_count = f"sum(size) OVER (PARTITION BY {', '.join(keys)} ORDER BY {cell}) - size AS before"
    return (
        values.groupBy(*keys, cell)
        .agg(
            *aliased_columns(size="count(*)", lowest="min(value)", highest="max(value)")
        )
        .selectExpr("*", preceding_count)
    )


def _initial_cells(values: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Build the initial cells, each with its start position among the ``n`` sorted values."""
    total_count = f"sum(size) OVER (PARTITION BY {', '.join(series_keys)}) AS n"
    return _histogram(values, series_keys, "band").selectExpr(
        "* EXCEPT (before)", "before AS start", total_count
    )


def _split_cells(
    cells: DataFrame, values: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Split a small set of cells into non-empty subcells with the same columns."""
    scaled_value = "try_divide(double(value - lowest), double(highest - lowest))"
    keys = [*series_keys, "band", "n"]
    in_range_df = (
        values.join(F.broadcast(cells), [*series_keys, "band"])
        .filter("value >= lowest AND value <= highest")
        .selectExpr("*", f"floor({scaled_value} * {_CELLS_PER_SPLIT}) AS part")
    )
    return _histogram(in_range_df, [*keys, "start"], "part").selectExpr(
        *keys, "start + before AS start", "size", "lowest", "highest"
    )


def _interpolation_positions(n: int, probs: Sequence[Fraction]) -> set[int]:
    """Return the sorted-order positions needed to interpolate the quantiles of ``n`` values."""
    return {
        round_fn(prob * (n - 1))
        for prob in probs
        for round_fn in (math.floor, math.ceil)
    }


def _filter_quantile_cells(cells: DataFrame, probs: Sequence[Fraction]) -> DataFrame:
    """Keep the cells less than one position away from a quantile, using integer arithmetic."""
    return cells.filter(
        " OR ".join(
            f"({p.numerator} * (n - 1) > {p.denominator} * (start - 1)"
            f" AND {p.numerator} * (n - 1) < {p.denominator} * (start + size))"
            for p in probs
        )
    )


def equal_bin_probabilities(bins: int, ends: bool = False) -> list[Fraction]:
    """Return the probabilities that define equal-frequency bins; ``ends`` adds 0 and 1."""
    return [Fraction(i, bins) for i in (range(bins + 1) if ends else range(1, bins))]


def distinct_interior_edges(edges: Sequence[Quantile]) -> list[Quantile]:
    """Deduplicate bin edges, then drop the lowest and the highest."""
    return list({edge.exact: edge for edge in edges}.values())[1:-1]


def sql_number(value: Number) -> str:
    """Format a number as a SQL literal of the same type and value."""
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    return f"{value!r}D" if isinstance(value, float) else str(int(value))


def bin_index(value: str, edges: Iterable[Quantile | Number | str]) -> Column:
    """Return the zero-based bin index of a value: the number of edges strictly below it.

    An edge is a quantile of the same values, a constant or a SQL expression. Equal values always
    fall in the same bin, which ``ntile`` does not guarantee.
    """
    bounds = (edge.low if isinstance(edge, Quantile) else edge for edge in edges)
    terms = [
        f"int({value} > {b if isinstance(b, str) else sql_number(b)})" for b in bounds
    ]
    return F.expr(" + ".join(terms) or "0")
