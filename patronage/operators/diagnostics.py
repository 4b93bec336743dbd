"""Pre-scoring diagnostics for the RFM measures and statistical validation of the segments."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import significance
from patronage.functions.columns import money_sum, aliased_columns, percent
from patronage.functions.frames import (
    coalesce_report,
    materialize,
    merge_single_rows,
    create_literal_table,
    union_by_name,
    fill_missing_keys,
)
from patronage.functions.quantiles import (
    bin_index,
    equal_bin_probabilities,
    exact_quantiles,
    distinct_interior_edges,
)
from patronage.operators.rfm import MEASURES
from patronage.operators.transactions import IS_CANCELLATION, IS_IDENTIFIED
from patronage.settings import (
    DEFAULT_SETTINGS,
    LedgerRules,
    ReportingSettings,
    Settings,
)

BEHAVIOUR_METRICS = (*MEASURES, "active_months")


def unpivot_observations(
    buyers: DataFrame, sample_expr: str, metrics: Sequence[str]
) -> DataFrame:
    """Unpivot buyers to (sample, metric, value) rows for the significance tests."""
    return buyers.selectExpr(f"{sample_expr} AS sample", *metrics).unpivot(
        "sample", None, "metric", "value"
    )


def _compute_medians(
    buyers: DataFrame, condition: str, measures: Sequence[str]
) -> dict[tuple, float]:
    """Compute exact medians, keyed by (condition result, measure)."""
    flagged = buyers.selectExpr(f"{condition} AS meets", *measures)
    quantiles = exact_quantiles(flagged, measures, [0.5], by=["meets"])
    return {key: float(median) for key, (median,) in quantiles.items()}


def compute_distribution_shape(buyers: DataFrame) -> DataFrame:
    """Return one row with the population skewness and excess kurtosis of each measure."""
    moments = {}
    for label, column in zip(
        ("recency", "frequency", "monetary"), MEASURES, strict=True
    ):
        has_variance = f"min({column}) < max({column})"
        moments[f"{label}_skew"] = f"IF({has_variance}, skewness({column}), NULL)"
        moments[f"{label}_kurtosis"] = f"IF({has_variance}, kurtosis({column}), NULL)"
    return buyers.agg(*aliased_columns(**moments))


def extreme_buyers(
    buyers: DataFrame, limit: int = DEFAULT_SETTINGS.reporting.extreme_buyers
) -> DataFrame:
    """Return the buyers with the highest and lowest monetary value and the highest frequency.

    The columns help distinguish wholesalers (many orders, recent purchases) from bookkeeping errors
    (few orders, returns comparable to sales). Outliers are only reported, never removed.
    """
    orderings = {
        "highest_monetary": F.desc("monetary"),
        "lowest_monetary": F.asc("monetary"),
        "highest_frequency": F.desc("frequency"),
    }
    buyer_metrics = buyers.select(
        "customer_id", *MEASURES, "gross_revenue", "return_value"
    )
    return union_by_name(
        buyer_metrics.orderBy(sort_order, "customer_id")
        .limit(limit)
        .select(
            F.lit(label).alias("extreme"),
            F.row_number()
            .over(Window.orderBy(sort_order, "customer_id"))
            .alias("extreme_rank"),
            "*",
        )
        for label, sort_order in orderings.items()
    )


def profile_negative_value_buyers(
    buyers: DataFrame, lines: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> DataFrame:
    """Summarise negative-value buyers in one row, counting those with mostly manual returns."""
    manual_returns = (
        lines.filter(F.col("stock_code").isin(*rules.manual_return_codes))
        .filter(f"{IS_IDENTIFIED} AND {IS_CANCELLATION}")
        .groupBy("customer_id")
        .agg(*aliased_columns(manual_returns="-sum(line_value)"))
    )
    negative_count = "count_if(monetary < 0)"
    manual_driven_count = "count_if(monetary < 0 AND return_value > 0 AND 2 * manual_returns > return_value)"
    return buyers.join(manual_returns, "customer_id", "left").agg(
        *aliased_columns(
            n_negative=negative_count,
            n_manual_driven=manual_driven_count,
            pct_manual_driven=F.coalesce(
                percent(manual_driven_count, negative_count), F.lit(0.0)
            ),
            total_negative_monetary=money_sum("least(monetary, 0)"),
            pct_of_total_net_revenue=percent(
                "sum(least(monetary, 0))", "sum(monetary)"
            ),
        )
    )


def profile_one_time_buyers(buyers: DataFrame) -> DataFrame:
    """Summarise one-time buyers in one row, comparing median recency and spend to repeat buyers."""
    medians = _compute_medians(buyers, "frequency = 1", ["recency_days", "monetary"])
    return buyers.agg(
        *aliased_columns(
            n_single="count_if(frequency = 1)",
            pct_single=percent("count_if(frequency = 1)", "count(*)"),
            **{
                f"median_{label}_{group}": F.lit(
                    medians.get((is_one_time, measure))
                ).cast("double")
                for label, measure in (
                    ("recency", "recency_days"),
                    ("monetary", "monetary"),
                )
                for group, is_one_time in (("single", True), ("multi", False))
            },
        )
    )


def compute_rfm_diagnostics(
    buyers: DataFrame, lines: DataFrame, rules: LedgerRules = DEFAULT_SETTINGS.ledger
) -> DataFrame:
    """Combine distribution shape and the negative-value and one-time buyer profiles in one row."""
    return merge_single_rows(
        compute_distribution_shape(buyers),
        profile_negative_value_buyers(buyers, lines, rules),
        profile_one_time_buyers(buyers),
    )


def snapshot_sensitivity(
    buyers: DataFrame, last_day: date | None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure recency bin agreement and rank correlation under alternative snapshot dates."""
    offsets = {"no_offset": 0} | {
        f"plus_{n}d": n for n in settings.variants.snapshot_shifts
    }
    # The default snapshot is already one day after the last transaction.
    shifts = {"recency_days": 0} | {name: days - 1 for name, days in offsets.items()}
    recencies = buyers.select(
        *aliased_columns(**{name: f"recency_days + {n}" for name, n in shifts.items()})
    )
    probabilities = equal_bin_probabilities(settings.scoring.bins, ends=True)
    edges = exact_quantiles(buyers, ["recency_days"], probabilities).get(
        "recency_days", []
    )

    def assign_bin(column: str) -> Column:
        shifted_edges = [edge.shifted(shifts[column]) for edge in edges]
        return bin_index(column, distinct_interior_edges(shifted_edges))

    scenarios = [
        F.struct(
            *aliased_columns(
                metric=F.lit(name),
                x="recency_days",
                y=name,
                same_bin=assign_bin(name) == assign_bin("recency_days"),
            )
        )
        for name in offsets
    ]
    recency_counts = coalesce_report(
        recencies.groupBy(recencies.columns).agg(*aliased_columns(buyers="count(*)"))
    )
    pairs = recency_counts.select("buyers", F.inline(F.array(*scenarios)))
    bin_agreement = pairs.groupBy("metric").agg(
        *aliased_columns(
            pct_same_quintile=percent("sum(IF(same_bin, buyers, 0))", "sum(buyers)")
        )
    )
    rank_correlation = significance.spearman(pairs, row_id=None, weight="buyers")
    return fill_missing_keys(
        bin_agreement.join(rank_correlation, "metric"),
        "metric string, snapshot_date date",
        [
            (name, last_day and last_day + timedelta(days))
            for name, days in offsets.items()
        ],
        zero=["n"],
    ).selectExpr("metric AS scenario", "snapshot_date", "n", "pct_same_quintile", "rho")


def returns_comparison(buyers: DataFrame) -> DataFrame:
    """Compare buyers with and without cancellations using medians and Mann-Whitney tests."""
    has_returns = "cancellation_order_count > 0"
    samples = unpivot_observations(
        buyers, f"string({has_returns})", ["frequency", "monetary"]
    )
    test_results = significance.mann_whitney(
        significance.rank_sums(samples, baseline="true")
    )
    medians = _compute_medians(buyers, has_returns, MEASURES)
    buyer_counts = dict(buyers.groupBy(F.expr(has_returns)).count().collect())
    group_sizes = buyer_counts.get(True, 0), buyer_counts.get(False, 0)
    group_stats = create_literal_table(
        buyers.sparkSession,
        [
            (name, *group_sizes, medians.get((True, name)), medians.get((False, name)))
            for name in MEASURES
        ],
        "metric string, n_with long, n_without long, median_with double, median_without double",
    )
    return group_stats.join(test_results, "metric", "left").select(
        "metric",
        "n_with",
        "n_without",
        *aliased_columns(pct_with_returns=percent("n_with", "n_with + n_without")),
        "median_with",
        "median_without",
        *aliased_columns(u_stat="statistic"),
        "p_value",
    )


def segment_rank_sums(segments: DataFrame) -> DataFrame:
    """Compute the rank sums shared by ``compare_segment_pairs`` and ``segment_validation``."""
    return significance.rank_sums(
        unpivot_observations(segments, "segment", BEHAVIOUR_METRICS)
    )


def segment_spread(segments: DataFrame) -> DataFrame:
    """Run Levene's test for equal variance across segments on each behaviour metric."""
    return materialize(
        significance.levene(
            unpivot_observations(segments, "segment", BEHAVIOUR_METRICS)
        )
    )


def compare_segment_pairs(
    rank_sums: DataFrame, reporting: ReportingSettings = DEFAULT_SETTINGS.reporting
) -> DataFrame:
    """Run Dunn's test on each segment pair and flag pairs with no significant difference."""
    is_indistinct = f"sample_a <> sample_b AND p_adjusted >= {reporting.significance}"
    return (
        significance.dunn(rank_sums)
        .withColumn("indistinct", F.expr(f"coalesce({is_indistinct}, false)"))
        .withColumnsRenamed({"sample_a": "segment_a", "sample_b": "segment_b"})
    )


def segment_validation(
    rank_sums: DataFrame,
    levene_results: DataFrame,
    reporting: ReportingSettings = DEFAULT_SETTINGS.reporting,
) -> DataFrame:
    """Summarise the Levene, Kruskal-Wallis and pairwise Dunn tests for each behaviour metric."""
    alpha = reporting.significance
    kruskal_results = significance.kruskal_wallis(
        coalesce_report(rank_sums)
    ).withColumnsRenamed(
        {"samples": "n_segments", "statistic": "kruskal_h", "p_value": "kruskal_p"}
    )
    indistinct_counts = (
        compare_segment_pairs(rank_sums, reporting)
        .groupBy("metric")
        .agg(
            *aliased_columns(
                indistinct_pairs="int(count_if(indistinct AND segment_a < segment_b))"
            )
        )
    )
    return fill_missing_keys(
        kruskal_results.join(levene_results, "metric").join(
            indistinct_counts, "metric"
        ),
        "metric string",
        BEHAVIOUR_METRICS,
        zero=["n", "n_segments", "indistinct_pairs"],
    ).selectExpr(
        "metric",
        "n",
        "n_segments",
        "statistic AS levene_f",
        "p_value AS levene_p",
        f"p_value >= {alpha} AS equal_variance",
        "kruskal_h",
        "kruskal_p",
        f"kruskal_p < {alpha} AS significant",
        "indistinct_pairs",
    )
