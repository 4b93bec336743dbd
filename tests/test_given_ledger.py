"""Tests that a refresh identifies a DataFrame ledger by content digest and avoids unnecessary scans."""

import pytest

from patronage.plans.refresh import Refresh
from patronage.plans.stages import Inputs, build_all_stages
from patronage.sources import editions
from patronage.sources.tables import get_extract_paths, get_ledger_path
from tests.shops import make_ledger_df, ledger_row, write_shop

# Synthetic lines, including a duplicate and null values.
SALE = ledger_row("1", "2011-01-10 10:00", 1)
LINES = [
    SALE,
    SALE,
    ledger_row("2", "2011-02-10 10:00", None, country=None, description=None),
]


def is_reused(store, inputs: Inputs) -> bool:
    return Refresh(store, build_all_stages(store, inputs)).run(["lines"])["lines"]


@pytest.mark.parametrize("rows", [LINES, []])
def test_digest_scan_runs_only_when_stored_lines_may_be_reusable(
    store, tmp_path, monkeypatch, rows
):
    original_digest_of = editions.digest_of
    ledger_scans = []

    def digest_spy(df):
        ledger_scans.append("invoice" in df.columns)
        return original_digest_of(df)

    def run_refresh(ledger_rows: list[tuple]) -> tuple[bool, int]:
        ledger_scans.clear()
        return is_reused(store, Inputs(make_ledger_df(store.spark, ledger_rows))), sum(
            ledger_scans
        )

    monkeypatch.setattr(editions, "digest_of", digest_spy)
    assert not is_reused(
        store, Inputs(get_ledger_path(write_shop(tmp_path / "shop", LINES)))
    )

    assert run_refresh(rows) == (False, 0)
    assert run_refresh(rows[::-1]) == (True, 1)
    assert run_refresh([*rows, SALE]) == (False, 1)
    assert run_refresh([SALE, *rows]) == (True, 1)
    assert store.read("lines").count() == len(rows) + 1


def test_lines_are_rebuilt_when_ledger_is_removed_and_extracts_remain(store, uniform):
    ledger_df = make_ledger_df(store.spark, LINES)
    extracts = get_extract_paths(uniform)
    assert not is_reused(store, Inputs(ledger_df, extracts))
    assert is_reused(store, Inputs(ledger_df, extracts))
    assert not is_reused(store, Inputs(extracts=extracts))
