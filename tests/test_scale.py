"""Tests for the query plans and task sizes that jobs need to handle large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.functions import frames
from patronage.functions.ranks import with_rank_stats
from patronage.functions.sequences import with_running_total
from patronage.operators import customers, naive, purchase_history, transactions
from patronage.plans import ledger_jobs
from patronage.plans.analysis import read_classified_lines
from patronage.plans.catalogue import JOBS
from patronage.settings import DEFAULT_SETTINGS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    rows_scanned,
    rows_shuffled,
)

ROWS = 60_000


@pytest.fixture
def lopsided(spark, many_tasks):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(0, ROWS, 1, 64).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")


def get_max_task_share(df, column: str) -> float:
    """Return the largest fraction of rows produced by a single task."""
    rows_per_partition = Counter(
        row[0] for row in df.select(F.spark_partition_id(), column).collect()
    )
    return max(rows_per_partition.values()) / ROWS


def test_ranking_distributes_skewed_value_across_tasks(lopsided):
    single_group_df = lopsided.withColumn("group", F.lit(0))
    ranked_df = with_rank_stats(
        single_group_df, ["key"], "group", {"all": "1"}, row_id="id"
    )
    assert get_max_task_share(ranked_df, "key_all") < 0.3


def test_running_total_splits_skewed_key_into_blocks(lopsided):
    totals_df = with_running_total(
        lopsided.withColumn("one", F.lit(1)), ["key"], ["id"], "one"
    )
    assert totals_df.filter("running_total <> IF(key = 0, id / 2 + 1, 1)").isEmpty()
    assert (
        max(row[1] for row in totals_df.groupBy("block").count().collect()) < 0.2 * ROWS
    )


def test_lookup_join_uses_salting_above_broadcast_threshold(
    spark, lopsided, monkeypatch, capsys
):
    lookup_df = spark.range(0, ROWS, 3).selectExpr("id AS key", "id + 1 AS found")
    frames.lookup_join(lopsided, lookup_df, ["key"], "left").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    joined_df = frames.lookup_join(lopsided, lookup_df, ["key"], "left")

    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert get_max_task_share(joined_df, "found") < 0.3
    assert_same_rows(joined_df, lopsided.join(lookup_df, "key", "left"))


@pytest.mark.parametrize(
    "job",
    ["profile_report", "custom_rule_segments", "country_summary", "return_matching"],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward, many_tasks, monkeypatch, job
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    reference_impl = getattr(
        brute_force, job, lambda data_dir: get_expected_rows(data_dir, job)
    )
    assert_same_rows(JOBS[job](spark, awkward), list(reference_impl(awkward)))


def get_scan_details(df, capsys) -> dict:
    df.explain("formatted")
    return dict(
        re.findall(r"^(PushedFilters|ReadSchema): (.*)$", capsys.readouterr().out, re.M)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward, capsys):
    lines_df = read_classified_lines(spark, awkward, DEFAULT_SETTINGS)
    periods = DEFAULT_SETTINGS.lifetime
    actuals_df = purchase_history.holdout_actuals(
        lines_df, periods.cutoff, periods.holdout_end
    )

    holdout_scan = get_scan_details(actuals_df, capsys)
    chains_scan = get_scan_details(
        ledger_jobs.correction_chains(spark, awkward), capsys
    )

    assert "GreaterThan(invoice_ts" in holdout_scan["PushedFilters"]
    assert "IsNotNull(customer_id)" in holdout_scan["PushedFilters"]
    assert not re.search("description|country|source_sheet", holdout_scan["ReadSchema"])
    assert "In(stock_code" in chains_scan["PushedFilters"]


def test_period_filter_prunes_month_partitions(spark, awkward, store):
    ledger_jobs.classify_transactions(spark, awkward, output_dir=store.root)
    lines_df = store.read("lines")
    periods = DEFAULT_SETTINGS.lifetime
    actuals_df = purchase_history.holdout_actuals(
        lines_df, periods.cutoff, periods.holdout_end
    )
    period_row_count = lines_df.filter(
        "invoice_month BETWEEN '2011-06-01' AND '2011-12-01'"
    ).count()
    assert 0 < rows_scanned(actuals_df) <= period_row_count < lines_df.count() / 2
    assert_same_rows(actuals_df, get_expected_rows(awkward, "holdout_actuals"))


def test_pre_aggregating_lines_preserves_results(spark, awkward):
    lines_df = read_classified_lines(spark, awkward, DEFAULT_SETTINGS)
    periods = DEFAULT_SETTINGS.lifetime
    for operator in (
        customers.customer_table,
        lambda df: purchase_history.calibration_holdout(df, periods),
        lambda df: naive.compute_naive_rfm(df, periods.cutoff.day),
    ):
        assert_same_rows(
            operator(transactions.roll_up_lines(lines_df)), operator(lines_df)
        )


def test_count_by_key_bounds_rows_per_task(lopsided, monkeypatch):
    monkeypatch.setattr(frames, "_COUNTED_PER_TASK", 2000)
    monkeypatch.setattr(frames, "_PROBED_SHARE", 0.1)

    counts_df = frames.count_by_key(lopsided, ["key"])

    assert rows_shuffled(counts_df) < 0.51 * ROWS
    assert get_max_task_share(counts_df, "copies") < 2000 / ROWS
    assert dict(counts_df.collect()) == {0: ROWS // 2} | dict.fromkeys(
        range(1, ROWS, 2), 1
    )
