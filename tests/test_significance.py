import math
import random
from decimal import Decimal
from itertools import combinations, product

import pytest

from patronage.functions import distributions, significance
from patronage.functions.frames import create_literal_table
from patronage.functions.ranks import with_rank_stats
from tests import textbook
from tests.support import index_by_key, is_close

rng = random.Random(11)


@pytest.mark.parametrize("row_id", ["id", None])
def test_rank_stats_sum_lower_tied_and_total_weights(spark, row_id):
    rows = [
        (
            n,
            rng.choice("ab"),
            Decimal(rng.choice([7, rng.randrange(-40, 40), n])) / 8,
            n % 3,
        )
        for n in range(900)
    ]
    df = create_literal_table(
        spark, rows, "id int, series string, x decimal(38,4), w long"
    )

    ranked = with_rank_stats(df, ["x"], "series", {"all": "w"}, row_id).collect()

    assert len(ranked) == len(rows)
    for row in ranked:
        series_rows = [(x, w) for _, series, x, w in rows if series == row.series]
        assert row.x_all == (
            sum(w for x, w in series_rows if x < row.x),
            sum(w for x, w in series_rows if x == row.x),
            sum(w for _, w in series_rows),
        )


def test_known_tail_probabilities(spark):
    p_values_df = spark.range(1).select(
        distributions.correlation_two_sided("0.283", "23"),
        distributions.chi_square_tail("28.74", "3"),
        distributions.f_tail("4.10282102", "2", "10"),
        distributions.normal_two_sided("1.959964"),
    )
    assert tuple(p_values_df.first()) == pytest.approx(
        (0.190713, 2.539587e-06, 0.05, 0.05), rel=1e-5
    )
    assert distributions.mann_whitney_exact(5, 18, 39) == pytest.approx(
        0.691135, rel=1e-5
    )
    assert distributions.signed_rank_exact(12, 18) == pytest.approx(0.109863, rel=1e-5)


def test_tail_probabilities_are_accurate_for_billions_of_observations(spark):
    n = 4_000_000_000
    p_values_df = spark.range(1).select(
        distributions.correlation_two_sided(f"1.959964 / sqrt({n})", str(n)),
        distributions.f_tail("14.06714 / 7", "7", str(n)),
        distributions.clamp_p_value(distributions.correlation_two_sided("0.5", str(n))),
        distributions.clamp_p_value(distributions.chi_square_tail(str(n), "7")),
    )
    assert tuple(p_values_df.first()) == pytest.approx((0.05, 0.05, 0, 0), rel=1e-4)


@pytest.mark.parametrize(("n1", "n2"), [(1, 1), (1, 6), (3, 4), (8, 5), (8, 9)])
def test_exact_mann_whitney_matches_enumeration(n1, n2):
    all_u = [
        sum(ranks) - n1 * (n1 - 1) // 2 for ranks in combinations(range(n1 + n2), n1)
    ]
    for u in range(n1 * n2 + 1):
        tail = sum(other_u <= min(u, n1 * n2 - u) for other_u in all_u) / len(all_u)
        assert distributions.mann_whitney_exact(n1, n2, u) == pytest.approx(
            min(1, 2 * tail)
        )


def test_exact_mann_whitney_handles_very_large_second_sample():
    # For large n2, U / n2 is a sum of eight uniform variables, so P(U / n2 < 1) = 1 / 8!.
    p = distributions.mann_whitney_exact(8, 10**10, 10**10)
    assert p == pytest.approx(2 / math.factorial(8), rel=1e-6)


@pytest.mark.parametrize("n", [1, 4, 9])
def test_exact_signed_rank_matches_enumeration(n):
    rank_sums = [
        sum(ranks) for ranks in product(*((0, rank) for rank in range(1, n + 1)))
    ]
    for w in range(n * (n + 1) // 4 + 1):
        tail = sum(total <= w for total in rank_sums) / len(rank_sums)
        assert distributions.signed_rank_exact(n, w) == pytest.approx(min(1, 2 * tail))


def test_mann_whitney_selects_distribution_per_sample_pair(spark):
    samples = {
        "untied": {
            "base": range(0, 60, 3),
            "few": [1, 7, 8, 50],
            "many": range(1, 40, 3),
            "few, tied with the baseline": [3, 7, 8],
            "few, tied with themselves": [7, 7, 8],
        },
        "tied": {"base": [1] * 9, "same": [1, 1], "other": [1, 2, 2]},
        "no baseline": {"other": [1, 2]},
    }
    rows = [
        (m, s, v)
        for m, groups in samples.items()
        for s, vs in groups.items()
        for v in vs
    ]
    df = create_literal_table(spark, rows, "metric string, sample string, value int")

    rank_sums_df = significance.rank_sums(df, baseline="base")
    results = index_by_key(significance.mann_whitney(rank_sums_df), "metric", "sample")

    assert len(results) == 6
    for (metric, sample), result in results.items():
        u, p = textbook.mann_whitney(samples[metric]["base"], samples[metric][sample])
        assert result["statistic"] == u and is_close(result["p_value"], p, 1e-10)


def test_signed_rank_selects_distribution_per_metric(spark):
    differences = {
        "exact": [1, -2, 3, 4, -5, 6],
        "a zero": [0, 1, -2, 3, 4, -5, 6],
        "a tie": [1, -1, 3, 4, -5, 6],
        "fifty": [n * rng.choice([1, -1]) for n in range(1, 51)],
        "fifty-one": [n * rng.choice([1, -1]) for n in range(1, 52)],
        "only zeros": [0, 0],
    }
    rows = [
        (metric, value) for metric, values in differences.items() for value in values
    ]
    df = create_literal_table(spark, rows, "metric string, difference int")

    results = index_by_key(significance.signed_rank(df, row_id=None), "metric")

    for metric, values in differences.items():
        w, p = textbook.wilcoxon(values)
        assert results[metric]["statistic"] == w and is_close(
            results[metric]["p_value"], p, 1e-10
        )


def test_spearman_edge_cases(spark):
    rows = [("rising", x, x**2) for x in range(7)] + [
        ("falling", x, -x) for x in range(23)
    ]
    rows += [("flat", x, 1) for x in range(5)] + [("two", x, x) for x in range(2)]
    pairs_df = create_literal_table(spark, rows, "metric string, x int, y int")
    assert set(significance.spearman_if_testable(pairs_df, row_id="x").collect()) == {
        ("rising", 7, 1.0, 0.0),
        ("falling", 23, -1.0, 0.0),
        ("flat", 5, None, None),
        ("two", 2, None, None),
    }


def test_levene_is_null_when_absolute_deviations_are_constant_within_samples(spark):
    values = {"a": ["0.1", "0.7"], "b": ["0.3", "1.4"], "c": ["5"]}
    rows = [
        ("m", sample, Decimal(value)) for sample in values for value in values[sample]
    ]
    df = create_literal_table(
        spark, rows, "metric string, sample string, value decimal(38,4)"
    )
    assert significance.levene(df).collect() == [("m", None, None)]
