"""Sensitivity analysis of segment assignments under alternative scoring choices."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    explode_with_total,
    money_sum,
    aliased_columns,
    percent,
)
from patronage.functions.frames import coalesce_report, fill_missing_keys
from patronage.functions.quantiles import (
    Quantile,
    equal_bin_probabilities,
    exact_quantiles,
)
from patronage.operators.segments import score_recency, score_ascending, segment_label
from patronage.settings import DEFAULT_SETTINGS, Settings

BASELINE = "baseline"
_GROSS_REVENUE_VARIANT = "gross_revenue_instead_of_net"
_BIN_NAMES = {3: "terciles", 4: "quartiles", 5: "quintiles", 10: "deciles"}


def get_bins_variant_name(settings: Settings) -> str:
    """Return the name of the variant that uses an alternative bin count."""
    variant_label, baseline_label = (
        _BIN_NAMES.get(bins, f"{bins}_bins")
        for bins in (settings.variants.bins, settings.scoring.bins)
    )
    return f"{variant_label}_instead_of_{baseline_label}"


def get_shift_variant_name(days: int) -> str:
    """Return the name of the variant that shifts the snapshot date forward by ``days``."""
    return f"snapshot_plus_{days}d"


def _get_winsorized_variant_name(settings: Settings) -> str:
    return f"monetary_winsorized_{100 * settings.variants.cap_quantile:g}pct"


def _get_shift_variants(settings: Settings) -> dict[str, int]:
    return {
        get_shift_variant_name(days): days for days in settings.variants.snapshot_shifts
    }


def assign_variant_segments(
    buyers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score and segment every buyer under the baseline and each variant, each with its own edges.

    Rows also include ``monetary`` and ``baseline_segment``. The edges for all variants are computed
    in the same scans, and each buyer's variants are exploded from a single row, so no join is needed.
    Frequency bins and rule thresholds are unchanged, even when the bin count differs.
    """
    scoring = settings.scoring
    bins = settings.scoring.bins
    shifted_recency = {
        name: f"recency_days + {days}"
        for name, days in _get_shift_variants(settings).items()
    }
    buyers = buyers.select("*", *aliased_columns(**shifted_recency))
    cap_probability = Fraction(str(settings.variants.cap_quantile))
    probabilities = sorted(
        {
            *equal_bin_probabilities(bins),
            *equal_bin_probabilities(settings.variants.bins),
            cap_probability,
        }
    )
    quantiles_by_column = exact_quantiles(
        buyers, ["recency_days", "monetary", "gross_revenue"], probabilities
    )
    for name, days in _get_shift_variants(settings).items():
        quantiles_by_column[name] = [
            edge.shifted(days) for edge in quantiles_by_column.get("recency_days", [])
        ]

    def get_quantiles(
        column: str, target_probabilities: list[Fraction]
    ) -> list[Quantile]:
        return [
            q
            for p, q in zip(probabilities, quantiles_by_column.get(column, []))
            if p in target_probabilities
        ]

    def build_r_score(column: str = "recency_days", bins: int = bins) -> Column:
        return score_recency(
            column, get_quantiles(column, equal_bin_probabilities(bins))
        )

    def build_m_score(column: str = "monetary", bins: int = bins) -> Column:
        return score_ascending(
            column, get_quantiles(column, equal_bin_probabilities(bins))
        )

    # Winsorizing preserves order, so its only effect is that no value exceeds an edge at the cap.
    edges_below_cap = [
        edge
        for cap in get_quantiles("monetary", [cap_probability])
        for edge in get_quantiles("monetary", equal_bin_probabilities(bins))
        if edge.low < cap.high
    ]
    baseline_r = build_r_score()
    baseline_m = build_m_score()
    variant_bins = settings.variants.bins
    scores_by_variant = {
        BASELINE: (baseline_r, baseline_m),
        get_bins_variant_name(settings): (
            build_r_score(bins=variant_bins),
            build_m_score(bins=variant_bins),
        ),
        _GROSS_REVENUE_VARIANT: (baseline_r, build_m_score("gross_revenue")),
        **{name: (build_r_score(name), baseline_m) for name in shifted_recency},
        _get_winsorized_variant_name(settings): (
            baseline_r,
            score_ascending("monetary", edges_below_cap),
        ),
    }
    variant_structs = [
        F.struct(
            *aliased_columns(variant=F.lit(name), r_score=r_score, m_score=m_score)
        )
        for name, (r_score, m_score) in scores_by_variant.items()
    ]
    f_score = score_ascending("frequency", scoring.frequency_edges)
    return (
        buyers.withColumns(
            {"usual_r": baseline_r, "f_score": f_score, "usual_m": baseline_m}
        )
        .withColumn(
            "baseline_segment",
            segment_label(scoring, ["usual_r", "f_score", "usual_m"]),
        )
        .select(
            "customer_id",
            "monetary",
            "baseline_segment",
            "f_score",
            F.inline(F.array(*variant_structs)),
        )
        .withColumn("segment", segment_label(scoring))
    )


def exclude_baseline(variants: DataFrame) -> DataFrame:
    """Filter out the baseline rows."""
    return variants.filter(F.col("variant") != BASELINE)


def compute_segment_stability(variants: DataFrame) -> DataFrame:
    """Count the buyers who change segment under each variant, overall and by baseline segment."""
    change_counts = (
        exclude_baseline(variants)
        .groupBy("variant", "baseline_segment")
        .agg(
            *aliased_columns(
                buyers="count(*)", moved="count_if(segment <> baseline_segment)"
            )
        )
    )
    return (
        coalesce_report(change_counts)
        .withColumn("baseline_segment", explode_with_total("baseline_segment"))
        .groupBy("variant", "baseline_segment")
        .agg(
            *aliased_columns(
                customers="sum(buyers)",
                n_changed="sum(moved)",
                pct_changed=percent("sum(moved)", "sum(buyers)"),
            )
        )
    )


def compute_revenue_concentration(
    variants: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the core segments' share of buyers and net revenue under each variant."""
    scoring = settings.scoring
    segment_totals = variants.groupBy("variant", "segment").agg(
        *aliased_columns(buyers="count(*)", revenue="sum(monetary)")
    )
    core_buyers_expr = "sum(IF(is_core, buyers, 0))"
    concentration = (
        coalesce_report(segment_totals)
        .withColumns(
            {
                "is_core": F.col("segment").isin(*scoring.core_segments),
                "is_best": F.col("segment") == scoring.segments[0],
            }
        )
        .groupBy("variant")
        .agg(
            *aliased_columns(
                core_customers=core_buyers_expr,
                core_revenue=money_sum("revenue", "is_core"),
                champions_revenue=money_sum("revenue", "is_best"),
                core_customer_pct=percent(core_buyers_expr, "sum(buyers)"),
                core_revenue_pct=percent(
                    "sum(IF(is_core, revenue, 0))", "sum(revenue)"
                ),
                champions_revenue_pct=percent(
                    "sum(IF(is_best, revenue, 0))", "sum(revenue)"
                ),
            )
        )
    )
    variant_names = [
        BASELINE,
        get_bins_variant_name(settings),
        _GROSS_REVENUE_VARIANT,
        *_get_shift_variants(settings),
        _get_winsorized_variant_name(settings),
    ]
    zero_fill_columns = ["core_customers", "core_revenue", "champions_revenue"]
    return fill_missing_keys(
        concentration, "variant string", variant_names, zero_fill_columns
    )


def analyse_champion_demotion(
    variants: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single row counting top-segment buyers demoted by each score when the bin count changes."""
    top_segment = settings.scoring.segments[0]
    rule = next(
        (rule for rule in settings.scoring.rules if rule.segment == top_segment), None
    )
    if rule is None:
        raise ValueError(f"no rule defines the best segment, {top_segment}")
    below_r_min = f"r_score < {rule.r_min or 1}"
    below_m_min = f"m_score < {rule.m_min or 1}"
    baseline_champions = variants.filter(
        (F.col("variant") == get_bins_variant_name(settings))
        & (F.col("baseline_segment") == top_segment)
    )
    return baseline_champions.agg(
        *aliased_columns(
            champions="count(*)",
            recency_demoted=f"count_if({below_r_min})",
            monetary_demoted=f"count_if({below_m_min})",
            either_demoted=f"count_if({below_r_min} OR {below_m_min})",
            recency_demoted_pct=percent(f"count_if({below_r_min})", "count(*)"),
        )
    )
