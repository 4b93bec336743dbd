import random
from datetime import datetime, timedelta

import pytest

from patronage.operators import corrections, returns
from patronage.settings import LedgerRules
from tests import brute_force
from tests.shops import make_classified_df, ledger_row
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("seed", range(3))
def test_match_returns_equals_greedy_reference_across_blocks(
    spark, many_tasks, monkeypatch, seed
):
    monkeypatch.setattr(returns, "_COPIES_PER_ROW", 3)
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        prefix = rng.choice(["", "C"])
        row = ledger_row(
            f"{prefix}{rng.randrange(12)}",
            datetime(2010, 1, 1 + rng.randrange(25)),
            rng.choice([1, 1, 1, 1, 2, None]),
            rng.choice([-2, -2, -2, 2, 0, -1] if prefix else [2, 2, 2, 1]),
            rng.randrange(1, 3),
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 11])
    lines_df = make_classified_df(spark, rows)

    assert_same_rows(
        returns.match_returns(lines_df),
        list(brute_force.match_greedily(collect_rows(lines_df))),
    )


def make_manual_lines(
    pattern: str, minutes_apart: int, price: int = 100
) -> list[tuple]:
    """Build manual-entry lines for one customer from a pattern of "s" (sale) and "c" (cancellation)."""
    start = datetime(2010, 3, 4, 23, 55)
    return [
        ledger_row(
            f"{'C' * (line_type == 'c')}{98 + i}",
            start + timedelta(minutes=i * minutes_apart),
            1,
            -1 if line_type == "c" else 1,
            price,
            code="M",
        )
        for i, line_type in enumerate(pattern)
    ]


@pytest.mark.parametrize(
    ("rows", "chains"),
    [
        pytest.param(
            make_manual_lines("scs", 4), [(100, 100, 0)], id="re-entered sale stands"
        ),
        pytest.param(
            make_manual_lines("scscc", 4),
            [(0, 200, -100)],
            id="cancelled once too often",
        ),
        pytest.param(
            make_manual_lines("csc", 2),
            [(0, 100, -100)],
            id="opens with a cancellation",
        ),
        pytest.param(
            make_manual_lines("scs", 0), [(100, 100, 0)], id="within one minute"
        ),
        pytest.param(
            make_manual_lines("scs", 720), [(100, 100, 0)], id="exactly the gap apart"
        ),
        pytest.param(make_manual_lines("scs", 721), [], id="too far apart"),
        pytest.param(make_manual_lines("sscc", 4), [], id="sales and their refunds"),
    ],
)
def test_detects_correction_chains(spark, rows, chains):
    chains_df = corrections.find_correction_chains(make_classified_df(spark, rows))
    assert (
        chains_df.select(
            "intended_value", "overstated_sales", "net_distortion"
        ).collect()
        == chains
    )


def test_correction_chains_match_brute_force_for_high_volume_customer(spark):
    rng = random.Random(5)
    rows = [
        ledger_row(
            f"{prefix}{rng.randrange(500)}",
            datetime(2010, 1, 1) + timedelta(minutes=10 * rng.randrange(500)),
            rng.choice([1, 1, 2, None]),
            -1 if prefix else 1,
            rng.choice([0, 5, 5, 6]),
            code=rng.choice("MMmD"),
        )
        for prefix in rng.choices(["", "C"], k=1200)
    ]
    lines_df = make_classified_df(spark, rows)
    expected = list(brute_force.walk_chains(collect_rows(lines_df), timedelta(hours=1)))
    assert len(expected) > 20
    rules = LedgerRules(correction_gap_minutes=60)
    assert_same_rows(corrections.find_correction_chains(lines_df, rules), expected)
