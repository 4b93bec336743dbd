import random
from decimal import Decimal
from fractions import Fraction

import pytest

from patronage.functions import quantiles
from patronage.functions.frames import create_literal_table
from patronage.functions.quantiles import (
    bin_index,
    equal_bin_probabilities,
    exact_quantiles,
    distinct_interior_edges,
)
from tests import textbook

PROBABILITIES = (0, 0.01, 0.2, Fraction(1, 3), 0.5, 0.6, 0.99, 1)
rng = random.Random(7)

SERIES = {
    "double": {
        "one": [3.5],
        "two": [-1.0, 1.0],
        "constant": [2.0] * 50,
        "zeros of both signs": [0.0, -0.0] * 9 + [1.0],
        "heavy tails": [rng.gauss(0, 1) ** 9 for _ in range(2000)],
        "all magnitudes": [
            rng.choice([-1, 1]) * 10.0**power for power in range(-320, 308)
        ],
        "last bits": [1 + n * 2.0**-52 for n in range(500)] + [1.001],
    },
    "decimal(38,4)": {
        "a third equal": [
            Decimal(rng.choice([5, rng.randrange(99), n])) for n in range(999)
        ],
        "closer than doubles": [Decimal(f"{10**30}.{n:04d}") for n in range(300)]
        + [Decimal(0)],
    },
    "bigint": {
        "extremes": [-(2**63), 2**63 - 1, 2**63 - 2, 2**63 - 3, 0],
        "seconds since 1970": [
            1_300_000_000 + rng.randrange(10**6) for _ in range(3000)
        ],
    },
}


@pytest.mark.parametrize("kind", SERIES)
def test_quantiles_are_exact_for_every_group(spark, kind):
    rows = [
        (name, value)
        for name, values in SERIES[kind].items()
        for value in [*values, None]
    ]
    df = create_literal_table(spark, rows, f"series string, x {kind}").repartition(5)

    actual = exact_quantiles(df, ["x"], PROBABILITIES, by=["series"])

    assert {
        name: [q.exact for q in group_quantiles]
        for (name, _), group_quantiles in actual.items()
    } == {
        name: [textbook.quantile(values, p) for p in PROBABILITIES]
        for name, values in SERIES[kind].items()
    }


def test_quantiles_are_exact_with_multiple_refinement_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_CELLS_PER_SPLIT", 8)
    df = spark.range(10**9, 10**9 + 5000)
    actual = exact_quantiles(df, ["id"], PROBABILITIES)["id"]
    assert [q.exact for q in actual] == [
        10**9 + Fraction(str(p)) * 4999 for p in PROBABILITIES
    ]


def test_columns_without_valid_values_are_omitted(spark):
    df = create_literal_table(
        spark, [(None, 1.0), (float("nan"), 2.0)], "a double, b double"
    )
    assert list(exact_quantiles(df, ["a", "b"], [0.5])) == ["b"]
    assert exact_quantiles(df.limit(0), ["a", "b"], [0.5]) == {}


def test_out_of_range_probability_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), ["id"], [99])


def test_value_on_bin_edge_is_assigned_to_lower_bin(spark):
    df = create_literal_table(
        spark, [(value,) for value in (1, 1, 1, 1, 2, 3)], "x int"
    )
    edges = exact_quantiles(df, ["x"], equal_bin_probabilities(5, ends=True))["x"]
    interior_edges = edges[1:-1]
    distinct_edges = distinct_interior_edges(edges)
    binned_df = df.select(
        "x", bin_index("x", interior_edges), bin_index("x", distinct_edges)
    )
    assert set(binned_df.collect()) == {(1, 0, 0), (2, 3, 0), (3, 4, 1)}
