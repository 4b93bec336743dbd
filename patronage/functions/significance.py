"""Hypothesis tests implemented as Spark aggregations.

Each test is grouped by a ``metric`` column, so that many metrics share the same scans.
Tests between samples take *observations*: rows of ``metric``, ``sample`` and a non-null ``value``.
Ties get average ranks, and a statistic that would divide by zero is null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import distributions as dist
from patronage.functions.columns import aliased_columns
from patronage.functions.frames import (
    coalesce_report,
    materialize,
    create_literal_table,
)
from patronage.functions.quantiles import exact_quantiles
from patronage.functions.ranks import centred_rank, with_rank_stats

# Up to these sizes, samples without ties get exact p-values instead of the normal approximation.
MAX_EXACT_MANN_WHITNEY = 8
MAX_EXACT_SIGNED_RANK = 50


def spearman(pairs_df: DataFrame, row_id: str | None, weight: str = "1") -> DataFrame:
    """Compute Spearman's rank correlation of ``x`` and ``y``.

    Returns ``metric``, ``n``, ``rho`` and ``p_value``, which requires at least three pairs.
    See ``with_rank_stats`` for ``row_id``.
    """
    ranked_df = with_rank_stats(pairs_df, ["x", "y"], "metric", {"all": weight}, row_id)
    dx = centred_rank("x_all")
    dy = centred_rank("y_all")
    denominator = f"sqrt(sum({weight} * {dx} * {dx}) * sum({weight} * {dy} * {dy}))"
    return (
        ranked_df.groupBy("metric")
        .agg(
            *aliased_columns(
                n=f"sum({weight})",
                rho=f"try_divide(sum({weight} * {dx} * {dy}), {denominator})",
            )
        )
        .withColumn("rho", F.expr("IF(abs(rho) > 1, signum(rho), rho)"))
        .withColumn(
            "p_value",
            dist.clamp_p_value(dist.correlation_two_sided("IF(n > 2, rho, NULL)", "n")),
        )
    )


def spearman_if_testable(pairs_df: DataFrame, row_id: str | None) -> DataFrame:
    """Run ``spearman`` and set ``rho`` to null where there are too few pairs to test it."""
    return spearman(pairs_df, row_id).withColumn("rho", F.expr("IF(n > 2, rho, NULL)"))


def rank_sums(
    observations_df: DataFrame, baseline: str | None = None, few_rows: bool = False
) -> DataFrame:
    """Compute the aggregates that the rank tests need per metric and sample, from one ranking.

    The same pass yields the sums for comparing each sample pairwise with ``baseline``, so the
    baseline, usually the largest sample, is not re-ranked for every comparison. Set ``few_rows``
    when the input is known to be small and does not need distributed ranking.
    """
    value_counts_df = (
        observations_df.groupBy("metric", "sample", "value")
        .agg(*aliased_columns(w="count(*)"))
        .withColumn("is_baseline", F.col("sample").eqNullSafe(baseline))
    )
    value_counts_df, row_id = (
        (value_counts_df, None)
        if few_rows
        else (materialize(value_counts_df), "sample")
    )
    weights = {"all": "w", "base": "IF(is_baseline, w, 0)"}
    rank = centred_rank("value_all")
    baseline_ties = "double(value_base.tied)"
    return materialize(
        with_rank_stats(value_counts_df, ["value"], "metric", weights, row_id)
        .groupBy("metric", "sample", "is_baseline")
        .agg(
            *aliased_columns(
                n="sum(w)",
                rank_sum=f"sum(w * {rank})",
                rank_squares=f"sum(w * {rank} * {rank})",
                baseline_wins=f"sum(w * (value_base.total - value_base.below - {baseline_ties} / 2))",
                own_ties="sum(pow(w, 3) - w)",
                shared_ties=f"sum(3 * {baseline_ties} * w * ({baseline_ties} + w))",
                largest_tie="max(value_base.tied + w)",
            )
        )
    )


def kruskal_wallis(rank_sums_df: DataFrame) -> DataFrame:
    """Run the Kruskal-Wallis H test, returning ``n``, ``samples``, ``statistic``, ``p_value``."""
    h = "try_divide((sum(n) - 1) * sum(rank_sum * rank_sum / n), sum(rank_squares))"
    return (
        rank_sums_df.groupBy("metric")
        .agg(
            *aliased_columns(
                n="sum(n)",
                samples="int(count(*))",
                statistic=f"IF(count(*) > 1, {h}, NULL)",
            )
        )
        .withColumn(
            "p_value",
            dist.clamp_p_value(dist.chi_square_tail("statistic", "samples - 1")),
        )
    )


def dunn(rank_sums_df: DataFrame) -> DataFrame:
    """Run Dunn's test with Bonferroni correction on all ordered pairs of a few fixed samples."""
    pairs_df = (
        coalesce_report(rank_sums_df)
        .groupBy("metric")
        .agg(
            *aliased_columns(
                members="collect_list(struct(sample, n, rank_sum / n AS shift))",
                middle="(sum(n) + 1) / 2",
                variance="try_divide(sum(rank_squares), sum(n) - 1)",
                comparisons="count(*) * (count(*) - 1) / 2",
            )
        )
        .withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
    )
    z = "try_divide(abs(a.shift - b.shift), sqrt(variance * (1 / a.n + 1 / b.n)))"
    p_adjusted = dist.clamp_p_value(dist.normal_two_sided(z) * F.col("comparisons"))
    return pairs_df.select(
        "metric",
        *aliased_columns(
            sample_a="a.sample",
            sample_b="b.sample",
            mean_rank_a="middle + a.shift",
            mean_rank_b="middle + b.shift",
            p_adjusted=F.when(F.expr("a.sample = b.sample"), 1.0).otherwise(p_adjusted),
        ),
    )


def mann_whitney(rank_sums_df: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test of the baseline against each other sample.

    Returns ``sample``, the combined size ``n``, the baseline's U as ``statistic``, and ``p_value``.
    """
    baseline_df = rank_sums_df.filter("is_baseline").selectExpr(
        "metric", "n AS n1", "own_ties AS base_ties"
    )
    stats_df = (
        rank_sums_df.filter("NOT is_baseline")
        .join(F.broadcast(baseline_df), "metric")  # one row per metric
        .selectExpr(
            "metric",
            "sample",
            "n1",
            "n AS n2",
            "n1 + n AS n",
            "base_ties + own_ties + shared_ties AS ties",
            "IF(largest_tie < n1 + n, baseline_wins, NULL) AS statistic",
        )
    )
    variance = "double(n1) * n2 / 12 * (n + 1 - ties / n / (n - 1))"
    z = f"try_divide(abs(statistic - double(n1) * n2 / 2) - 0.5, sqrt({variance}))"
    exact_condition = f"ties = 0 AND least(n1, n2) <= {MAX_EXACT_MANN_WHITNEY}"
    stats_df = _with_p_value(
        stats_df, z, exact_condition, dist.mann_whitney_exact, ["n1", "n2", "statistic"]
    )
    return stats_df.select("metric", "sample", "n", "statistic", "p_value")


def signed_rank(differences_df: DataFrame, row_id: str | None) -> DataFrame:
    """Run the Wilcoxon signed-rank test on paired ``difference`` values, dropping zeros.

    Returns ``statistic`` and ``p_value`` for each metric.
    """
    abs_diff_df = differences_df.selectExpr(
        "*", "abs(difference) AS size", "int(difference <> 0) AS w"
    )
    rank = "(size_all.below + (size_all.tied + 1) / 2)"
    min_rank_sum = (
        f"least(sum(IF(difference > 0, {rank}, 0)), sum(IF(difference < 0, {rank}, 0)))"
    )
    stats_df = materialize(
        with_rank_stats(abs_diff_df, ["size"], "metric", {"all": "w"}, row_id)
        .groupBy("metric")
        .agg(
            *aliased_columns(
                n="sum(w)",
                zeros="count_if(w = 0)",
                ties="sum(w * (pow(size_all.tied, 2) - 1))",
                statistic=f"IF(sum(w) > 0, {min_rank_sum}, NULL)",
            )
        )
    )
    variance = "double(n) * (n + 1) * (2 * n + 1) / 24 - ties / 48"
    z = f"try_divide(double(n) * (n + 1) / 4 - statistic, sqrt({variance}))"
    exact_condition = f"ties = 0 AND zeros = 0 AND n <= {MAX_EXACT_SIGNED_RANK}"
    stats_df = _with_p_value(
        stats_df, z, exact_condition, dist.signed_rank_exact, ["n", "statistic"]
    )
    return stats_df.select("metric", "statistic", "p_value")


def _with_p_value(
    stats_df: DataFrame,
    z: str,
    exact_condition: str,
    exact_fn: Callable[..., float],
    arg_cols: Sequence[str],
) -> DataFrame:
    """Add ``p_value``: exact for the few small tests without ties, else a normal approximation."""
    p_value = dist.clamp_p_value(dist.normal_two_sided(z))
    for row in set(stats_df.filter(exact_condition).select(*arg_cols).collect()):
        predicate = " AND ".join(
            [exact_condition, *(f"{name} = {int(row[name])}" for name in arg_cols)]
        )
        p_value = F.when(F.expr(predicate), exact_fn(*map(int, row))).otherwise(p_value)
    return stats_df.withColumn("p_value", p_value)


def levene(observations_df: DataFrame) -> DataFrame:
    """Run the median-centred Levene test for equal variances across a few fixed samples."""
    keys = ["metric", "sample"]
    medians = exact_quantiles(observations_df, ["value"], [0.5], by=keys)
    value_type = observations_df.schema["value"].dataType.simpleString()
    medians_df = create_literal_table(
        observations_df.sparkSession,
        [
            (metric, sample, q.low, q.high)
            for (metric, sample, _), (q,) in medians.items()
        ],
        f"metric string, sample string, low {value_type}, high {value_type}",
    )
    # Doubling the deviations avoids a division, so equal ones stay equal; F is scale-invariant.
    sample_stats_df = (
        observations_df.join(
            F.broadcast(medians_df), keys
        )  # one row per metric and sample
        .withColumn("distance", F.expr("double(abs((value - low) + (value - high)))"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n="count(*)",
                mean="avg(distance)",
                squares="IF(min(distance) < max(distance), count(*) * var_pop(distance), 0)",
            )
        )
    )
    grand_mean = (
        "sum(n * mean) OVER (PARTITION BY metric) / sum(n) OVER (PARTITION BY metric)"
    )
    return (
        coalesce_report(sample_stats_df)
        .withColumn("shift", F.expr(f"mean - {grand_mean}"))
        .groupBy("metric")
        .agg(
            *aliased_columns(
                df1="count(*) - 1",
                df2="sum(n) - count(*)",
                across="sum(n * shift * shift)",
                inside="sum(squares)",
            )
        )
        .withColumn("statistic", F.expr("try_divide(df2 * across, df1 * inside)"))
        .withColumn(
            "p_value", dist.clamp_p_value(dist.f_tail("statistic", "df1", "df2"))
        )
        .select("metric", "statistic", "p_value")
    )
