"""Brute-force reference implementations of jobs not expressible in SQL. Each takes a data directory."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

from tests import textbook
from tests.support import index_by_key, get_expected_rows

_BEHAVIOUR = ("recency_days", "frequency", "monetary", "active_months")


def _make_row(columns: str, *values) -> dict:
    return dict(zip(columns.split(), values, strict=True))


def _is_significant(p):
    return None if p is None else p < 0.05


def _group_samples(rows, group, value) -> dict:
    samples = defaultdict(list)
    for row in rows:
        samples[row[group]].append(row[value])
    return dict(samples)


def _load_buyers(data_dir) -> list[dict]:
    customers = index_by_key(
        get_expected_rows(data_dir, "customer_table"), "customer_id"
    )
    return [
        customers[row["customer_id"]] | row
        for row in get_expected_rows(data_dir, "rfm_segments")
    ]


def _compute_retention(data_dir, offset) -> dict:
    """Return the exact retention rate at a month offset for each observed cohort except the first."""
    cells = get_expected_rows(data_dir, "retention_matrix")
    first_cohort = min((cell["cohort_month"] for cell in cells), default=None)
    return {
        cell["cohort_month"]: Fraction(
            100 * cell["active_customers"], cell["cohort_size"]
        )
        for cell in cells
        if cell["month_offset"] == offset
        and cell["active_customers"] is not None
        and cell["cohort_month"] != first_cohort
    }


def returns_comparison(data_dir):
    buyers = _load_buyers(data_dir)
    for metric in _BEHAVIOUR[:3]:
        with_returns = [
            row[metric] for row in buyers if row["cancellation_order_count"]
        ]
        without_returns = [
            row[metric] for row in buyers if not row["cancellation_order_count"]
        ]
        yield _make_row(
            "metric n_with n_without pct_with_returns median_with median_without u_stat p_value",
            *(
                metric,
                len(with_returns),
                len(without_returns),
                100 * len(with_returns) / len(buyers) if buyers else None,
            ),
            *(textbook.median(with_returns), textbook.median(without_returns)),
            *(
                (None, None)
                if metric == "recency_days"
                else textbook.mann_whitney(with_returns, without_returns)
            ),
        )


def dunn_posthoc(data_dir):
    buyers = _load_buyers(data_dir)
    for metric in _BEHAVIOUR:
        for (a, b), (*mean_ranks, p) in textbook.dunn(
            _group_samples(buyers, "segment", metric)
        ).items():
            yield _make_row(
                "metric segment_a segment_b mean_rank_a mean_rank_b p_adjusted indistinct",
                *(metric, a, b, *mean_ranks, p, a != b and _is_significant(p) is False),
            )


def segment_validation(data_dir):
    buyers = _load_buyers(data_dir)
    pairs = list(dunn_posthoc(data_dir))
    for metric in _BEHAVIOUR:
        samples = list(_group_samples(buyers, "segment", metric).values())
        (f, levene_p), (h, kruskal_p) = textbook.levene(
            samples
        ), textbook.kruskal_wallis(samples)
        yield _make_row(
            "metric n n_segments levene_f levene_p equal_variance"
            " kruskal_h kruskal_p significant indistinct_pairs",
            *(metric, len(buyers), len(samples)),
            *(f, levene_p, None if levene_p is None else levene_p >= 0.05),
            *(h, kruskal_p, _is_significant(kruskal_p)),
            sum(pair["indistinct"] for pair in pairs if pair["metric"] == metric) // 2,
        )


def country_tests(data_dir):
    buyers = _load_buyers(data_dir)
    columns = "metric test_name country n statistic p_value significant"
    for metric in ("recency_days", "monetary"):
        all_samples = _group_samples(buyers, "country", metric)
        samples = {
            c: s for c, s in all_samples.items() if c is not None and len(s) >= 30
        }
        h, p = textbook.kruskal_wallis(list(samples.values()))
        n = sum(map(len, samples.values()))
        yield _make_row(columns, metric, "kruskal", "ALL", n, h, p, _is_significant(p))
        countries_by_size = sorted(
            samples, key=lambda country: (-len(samples[country]), country)
        )
        for country in countries_by_size[1:]:
            baseline = samples[countries_by_size[0]]
            other = samples[country]
            (u, p), n = textbook.mann_whitney(baseline, other), len(baseline) + len(
                other
            )
            yield _make_row(
                columns, metric, "mann_whitney", country, n, u, p, _is_significant(p)
            )


def cohort_findings(data_dir):
    m1_retention = _compute_retention(data_dir, 1)
    m12_retention = _compute_retention(data_dir, 12)
    rates = [float(rate) for rate in m1_retention.values()]
    w, p = textbook.wilcoxon(
        [m1_retention[cohort] - m12_retention[cohort] for cohort in m12_retention]
    )
    yield _make_row(
        "mean_m1 median_m1 min_m1 max_m1 avg_drop_pts n_paired paired_mean_m1 paired_mean_m12"
        " wilcoxon_stat p_value significant",
        *(textbook.mean(rates), textbook.median(rates)),
        *(min(rates, default=None), max(rates, default=None)),
        *(textbook.mean([100 - rate for rate in rates]), len(m12_retention)),
        textbook.mean([m1_retention[cohort] for cohort in m12_retention]),
        *(textbook.mean(list(m12_retention.values())), w, p, _is_significant(p)),
    )


def cohort_time_trend(data_dir):
    for offset in (1, 3):
        rates = _compute_retention(data_dir, offset)
        rho, p = textbook.spearman(list(rates), list(rates.values()))
        columns = "month_offset n rho p_value significant"
        yield _make_row(columns, offset, len(rates), rho, p, _is_significant(p))


def seasonal_retention_test(data_dir):
    rates = _compute_retention(data_dir, 1)
    holiday = [rate for cohort, rate in rates.items() if cohort.month >= 10]
    other = [rate for cohort, rate in rates.items() if cohort.month < 10]
    u, p = textbook.mann_whitney(holiday, other)
    yield _make_row(
        "n_holiday n_other mean_holiday mean_other u_stat p_value significant",
        *(len(holiday), len(other), textbook.mean(holiday), textbook.mean(other)),
        *(u, p, _is_significant(p)),
    )


def cohort_age_confound(data_dir):
    cohorts = [
        row
        for row in get_expected_rows(data_dir, "cohort_profile")
        if not row["left_censored"]
    ]
    for scope, min_age_months in (("full_sample", 0), ("mature_only_12mo_plus", 12)):
        eligible = [
            row for row in cohorts if row["cohort_age_months"] >= min_age_months
        ]
        ages = [row["cohort_age_months"] for row in eligible]
        for measure in ("pct_champions", "avg_monetary"):
            correlation = textbook.spearman(
                ages, [round(row[measure], 9) for row in eligible]
            )
            yield _make_row(
                "scope measure n rho p_value",
                scope,
                measure,
                len(eligible),
                *correlation,
            )


def frequency_value_independence(data_dir):
    repeat_buyers = [row for row in _load_buyers(data_dir) if row["frequency"] >= 2]
    avg_order_values = [
        Fraction(row["monetary"]) / row["frequency"] for row in repeat_buyers
    ]
    correlation = textbook.spearman(
        [row["frequency"] for row in repeat_buyers], avg_order_values
    )
    yield _make_row("n rho p_value", len(repeat_buyers), *correlation)


def clv_backtest_metrics(data_dir):
    buyers = get_expected_rows(data_dir, "clv_validation")
    for name, prediction_col, actual_col in (
        ("purchases", "predicted_purchases", "actual_holdout_orders"),
        ("model_clv", "predicted_clv", "actual_holdout_revenue"),
        ("baseline_clv", "baseline_clv", "actual_holdout_revenue"),
    ):
        scored = [row for row in buyers if row[prediction_col] is not None]
        errors = [row[prediction_col] - float(row[actual_col]) for row in scored]
        yield _make_row(
            "prediction n mae rmse mean_bias rho p_value",
            *(name, len(scored), textbook.mean([abs(error) for error in errors])),
            textbook.mean([error**2 for error in errors]) ** 0.5 if errors else None,
            textbook.mean(errors),
            *textbook.spearman(
                [row[prediction_col] for row in scored],
                [row[actual_col] for row in scored],
            ),
        )


def match_greedily(lines: list[dict]):
    """Match each cancellation, in time order, to the latest unmatched sale at or before it."""

    def match_key(row):
        return row["customer_id"], row["stock_code"], abs(row["quantity"])

    unmatched_sales = defaultdict(list)
    for row in lines:
        if row["transaction_type"] == "sale" and row["customer_id"] is not None:
            unmatched_sales[match_key(row)].append(
                (row["invoice_ts"], row["invoice"], row["price"])
            )
    cancellations = [row for row in lines if row["transaction_type"] == "cancellation"]
    for row in sorted(
        cancellations, key=itemgetter("invoice_ts", "invoice", "price", "quantity")
    ):
        sale = max(
            (s for s in unmatched_sales[match_key(row)] if s[0] <= row["invoice_ts"]),
            default=None,
        )
        if sale:
            unmatched_sales[match_key(row)].remove(sale)
            outcome = "matched", sale[1], sale[0], sale[2], sale[2] == row["price"]
        else:
            outcome = "no_customer" if row["customer_id"] is None else "unmatched", *[
                None
            ] * 4
        passthrough_columns = (
            "invoice",
            "stock_code",
            "customer_id",
            "quantity",
            "invoice_ts",
            "price",
        )
        match_fields = _make_row(
            "match_status sale_invoice sale_ts sale_price price_agrees", *outcome
        )
        yield {name: row[name] for name in passthrough_columns} | match_fields


def return_matching(data_dir):
    return match_greedily(get_expected_rows(data_dir, "classify_transactions"))


def walk_chains(lines: list[dict], gap: timedelta = timedelta(hours=12)):
    """Find correction chains by sessionizing manual entries per customer and absolute amount."""
    manual_entries = defaultdict(list)
    for row in lines:
        is_trade = (
            row["transaction_type"] in ("sale", "cancellation") and row["line_value"]
        )
        if (
            is_trade
            and row["stock_code"] in ("M", "m")
            and row["customer_id"] is not None
        ):
            manual_entries[row["customer_id"], abs(row["line_value"])].append(row)
    for (customer_id, amount), rows in manual_entries.items():
        rows.sort(
            key=lambda r: (
                r["invoice_ts"],
                int(r["invoice"].lstrip("Cc")),
                r["invoice"],
            )
        )
        sessions = [rows[:1]]
        for previous, row in pairwise(rows):
            if row["invoice_ts"] - previous["invoice_ts"] > gap:
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            if len(list(groupby(row["transaction_type"] for row in session))) < 3:
                continue
            values = _group_samples(session, "transaction_type", "line_value")
            sale_count = len(values["sale"])
            return_count = len(values["cancellation"])
            gross = sum(values["sale"])
            returned = -sum(values["cancellation"])
            intended = amount if sale_count > return_count else Decimal(0)
            yield _make_row(
                "customer_id amount started_ts ended_ts first_invoice last_invoice sale_lines"
                " cancellation_lines gross_value return_value net_value intended_value"
                " overstated_sales net_distortion",
                *(
                    customer_id,
                    amount,
                    session[0]["invoice_ts"],
                    session[-1]["invoice_ts"],
                ),
                *(
                    session[0]["invoice"],
                    session[-1]["invoice"],
                    sale_count,
                    return_count,
                    gross,
                    returned,
                ),
                *(
                    gross - returned,
                    intended,
                    gross - intended,
                    gross - returned - intended,
                ),
            )


def correction_chains(data_dir):
    return walk_chains(get_expected_rows(data_dir, "classify_transactions"))
