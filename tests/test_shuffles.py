"""Tests that joins and aggregations do not buffer or shuffle more rows than necessary."""

from patronage.functions import frames
from patronage.plans.catalogue import JOBS
from patronage.plans.stages import Inputs, build_all_stages
from tests.shops import make_classified_df, make_ledger_df, ledger_row
from tests.support import rows_shuffled


def test_semi_join_with_large_lookup_shuffles_few_unmatched_rows(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 20_000)
    monkeypatch.setattr(frames, "_SALTS", 2)
    df = spark.range(100_000).selectExpr("nullif(id, 7) AS key")
    lookup_df = spark.range(0, 100_000, 50).selectExpr("id AS key")

    joined_df = frames.lookup_join(df, lookup_df, ["key"], "left_semi")

    assert rows_shuffled(joined_df) < 10_000
    assert sorted(row.key for row in joined_df.collect()) == list(range(0, 100_000, 50))


def test_transaction_type_summary_plan_has_no_expand(spark, awkward, capsys):
    JOBS["transaction_type_summary"](spark, awkward).explain()
    assert "Expand" not in capsys.readouterr().out


def test_dedup_impact_repartitions_before_counting_duplicates(spark, awkward, capsys):
    JOBS["dedup_impact"](spark, awkward).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_refresh_rollup_shuffles_each_invoice_once(spark, store):
    stages = {
        stage.name: stage
        for stage in build_all_stages(store, Inputs(make_ledger_df(spark, [])))
    }
    sales = [
        ledger_row(str(n), f"2011-0{n % 9 + 1}-01 10:00", n % 7) for n in range(100)
    ]

    rollup_df = stages["customer_lines"].build(make_classified_df(spark, sales))

    assert rows_shuffled(rollup_df) == len(sales)
    month_by_invoice = {
        row.invoice: row.invoice_month.month for row in rollup_df.collect()
    }
    assert month_by_invoice == {str(n): n % 9 + 1 for n in range(100)}
