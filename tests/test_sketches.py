"""Check that the approximate jobs stay within their error bounds of the exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from patronage.plans import sketch_jobs, sql
from tests.shops import EDGE_CASE_LINES, ledger_row, write_shop
from tests.support import index_by_key, get_expected_rows, run_sql


@pytest.fixture(params=["sample", "awkward", "uniform", "empty", "long gaps"])
def shop(request, tmp_path):
    if request.param == "long gaps":
        return write_shop(
            tmp_path, [*EDGE_CASE_LINES, ledger_row("0", "1969-11-05 10:00", 1)]
        )
    return request.getfixturevalue(request.param)


def assert_count_within_tolerance(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def assert_rank_within_tolerance(
    estimate, sorted_values: list, quantile: float
) -> None:
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + 0.001) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - 0.001) * len(sorted_values) - 1
    )


def test_approx_segments_are_consistent_with_reported_bin_edges(spark, shop):
    rows = index_by_key(sketch_jobs.approx_rfm_segments(spark, shop), "customer_id")
    exact = index_by_key(get_expected_rows(shop, "rfm_segments"), "customer_id")
    labels = index_by_key(
        get_expected_rows(shop, "score_cells"), "r_score", "f_score", "m_score"
    )

    def get_edges(row, measure):
        return tuple(row[f"{measure}_edge_{n}"] for n in (1, 2, 3, 4))

    assert set(rows) == set(exact)
    for customer_id, row in rows.items():
        for name in ("recency_days", "frequency", "monetary", "f_score"):
            assert row[name] == exact[customer_id][name]
        assert row["r_score"] == 5 - sum(
            e < row["recency_days"] for e in get_edges(row, "recency")
        )
        assert row["m_score"] == 1 + sum(
            e < row["monetary"] for e in get_edges(row, "monetary")
        )
        assert (
            row["segment"]
            == labels[row["r_score"], row["f_score"], row["m_score"]]["segment"]
        )
    for measure, column in (("recency", "recency_days"), ("monetary", "monetary")):
        reported_edges = {get_edges(row, measure) for row in rows.values()}
        assert len(reported_edges) == min(len(rows), 1)
        for quantile, edge in zip((0.2, 0.4, 0.6, 0.8), *reported_edges or [()]):
            assert_rank_within_tolerance(
                edge, sorted(row[column] for row in exact.values()), quantile
            )


def test_approx_quantiles_per_segment_are_within_tolerance(spark, shop):
    rows = index_by_key(
        sketch_jobs.approx_rfm_quantiles(spark, shop), "segment", "metric"
    )
    groups = {}
    for buyer in get_expected_rows(shop, "rfm_segments"):
        for column in ("recency_days", "frequency", "monetary"):
            for segment in (buyer["segment"], "ALL"):
                key = segment, column.removesuffix("_days")
                groups.setdefault(key, []).append(float(buyer[column]))

    assert set(rows) == set(groups)
    for key, row in rows.items():
        values = sorted(groups[key])
        assert (row["n"], row["minimum"], row["maximum"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (25, 50, 75, 99):
            assert_rank_within_tolerance(
                row[f"p{percentile}"], values, percentile / 100
            )


def test_approx_distinct_counts_and_totals_are_within_tolerance(spark, shop):
    key_columns = "invoice_month", "transaction_type"
    exact_query = f"""
        SELECT coalesce(month, 'ALL') AS invoice_month, coalesce(kind, 'ALL') AS transaction_type,
               count(*) AS line_count, count(DISTINCT invoice) AS invoices,
               count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS stock_codes
        FROM (SELECT *, strftime(invoice_ts, '%Y-%m') AS month, transaction_type AS kind
              FROM ({sql.build_query("classify_transactions")}))
        GROUP BY CUBE (month, kind) HAVING line_count > 0"""
    exact = index_by_key(run_sql(shop, exact_query), *key_columns)

    rows = index_by_key(sketch_jobs.approx_distinct_profile(spark, shop), *key_columns)

    assert set(rows) == set(exact)
    for key, row in rows.items():
        assert row["line_count"] == exact[key]["line_count"]
        for name in ("invoices", "customers", "stock_codes"):
            assert_count_within_tolerance(row[name], exact[key][name])


def test_approx_daily_active_buyers_are_within_tolerance(spark, shop):
    exact_query = f"""
        WITH sales AS (
            SELECT DISTINCT customer_id, invoice_ts::DATE AS day FROM ({sql.build_query("purchases")})
        ), days AS (
            SELECT unnest(generate_series(min(day), (SELECT max(invoice_ts) FROM invoice_lines),
                                          INTERVAL 1 DAY))::DATE + 1 AS snapshot_date FROM sales
        )
        SELECT snapshot_date, count(DISTINCT customer_id) AS buyers_to_date,
               count(DISTINCT customer_id) FILTER (snapshot_date - day <= 90) AS active_buyers_90d
        FROM days JOIN sales ON day < snapshot_date GROUP BY ALL"""
    exact = index_by_key(run_sql(shop, exact_query), "snapshot_date")

    rows = index_by_key(sketch_jobs.approx_active_buyers(spark, shop), "snapshot_date")

    assert set(rows) == set(exact)
    for day, row in rows.items():
        total_buyers = row["buyers_to_date"]
        active_buyers = row["active_buyers_90d"]
        assert_count_within_tolerance(total_buyers, exact[day]["buyers_to_date"])
        assert_count_within_tolerance(active_buyers, exact[day]["active_buyers_90d"])
        assert (
            active_buyers <= total_buyers
            and row["pct_active_90d"] == 100 * active_buyers / total_buyers
        )
