"""RFM scoring (scores start at 1) and rule-based segment assignment."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import lookup_join
from patronage.functions.quantiles import (
    Number,
    Quantile,
    bin_index,
    equal_bin_probabilities,
    exact_quantiles,
)
from patronage.operators.rfm import MEASURES
from patronage.settings import DEFAULT_SETTINGS, ScoringSettings

SCORES = ("r_score", "f_score", "m_score")
SCORED_COLUMNS = ("customer_id", *MEASURES, *SCORES, "segment")
SEGMENT_COLUMNS = (
    "customer_id",
    *MEASURES,
    *SCORES,
    "rfm_score_sum",
    "rfm_score_code",
    "segment",
)


@dataclass(frozen=True)
class Edges:
    """Inner bin edges for recency and monetary value, in any form accepted by ``bin_index``."""

    recency: Sequence[Quantile | Number | str]
    monetary: Sequence[Quantile | Number | str]


def compute_quantile_edges(buyers: DataFrame, bins: int) -> Edges:
    """Compute exact quantile edges that split buyers into equal-frequency bins, as far as ties allow."""
    quantiles = exact_quantiles(
        buyers, ["recency_days", "monetary"], equal_bin_probabilities(bins)
    )
    return Edges(quantiles.get("recency_days", []), quantiles.get("monetary", []))


def score_recency(recency: str, edges: Sequence) -> Column:
    """Return a score column in which the most recent bin scores highest."""
    return len(edges) + 1 - bin_index(recency, edges)


def score_ascending(value: str, edges: Sequence) -> Column:
    """Return a score column in which the bin with the largest values scores highest."""
    return 1 + bin_index(value, edges)


def segment_label(scoring: ScoringSettings, scores: Sequence[str] = SCORES) -> Column:
    """Return the segment of the first rule matching the RFM scores, or the catch-all segment."""
    label = F.when(F.lit(False), scoring.catch_all)
    for rule in scoring.rules:
        conditions = [
            f"{score} {comparison} {bound}"
            for prefix, score in zip("rfm", scores, strict=True)
            for suffix, comparison in (("min", ">="), ("max", "<="))
            if (bound := getattr(rule, f"{prefix}_{suffix}")) is not None
        ]
        label = label.when(F.expr(" AND ".join(conditions) or "true"), rule.segment)
    return label.otherwise(scoring.catch_all)


def assign_segments(
    buyers: DataFrame,
    scoring: ScoringSettings = DEFAULT_SETTINGS.scoring,
    edges: Edges | None = None,
) -> DataFrame:
    """Add the RFM scores, their sum and concatenated code, and the segment.

    If ``edges`` is omitted, computing them scans ``buyers``, so pass a materialized or checkpointed
    DataFrame. Frequency uses fixed bins because most buyers are tied on its few lowest values.
    """
    edges = edges or compute_quantile_edges(buyers, scoring.bins)
    return buyers.withColumns(
        {
            "r_score": score_recency("recency_days", edges.recency),
            "f_score": score_ascending("frequency", scoring.frequency_edges),
            "m_score": score_ascending("monetary", edges.monetary),
        }
    ).withColumns(
        {
            "rfm_score_sum": F.expr("r_score + f_score + m_score"),
            "rfm_score_code": F.expr(
                "string(r_score) || string(f_score) || string(m_score)"
            ),
            "segment": segment_label(scoring),
        }
    )


def get_duplicate_edge_warnings(edges: Edges) -> list[str]:
    """Return a warning for each pair of equal adjacent exact edges, which makes a score unreachable."""
    return [
        f"{measure} edges {edge_number} and {edge_number + 1} coincide at {float(lower):g}"
        for measure, quantiles in vars(edges).items()
        for edge_number, (lower, upper) in enumerate(pairwise(quantiles), start=1)
        if lower.exact == upper.exact
    ]


def get_score_ranges(scoring: ScoringSettings) -> list[range]:
    """Return the ranges of possible recency, frequency and monetary scores."""
    max_scores = (scoring.bins, len(scoring.frequency_edges) + 1, scoring.bins)
    return [range(1, max_score + 1) for max_score in max_scores]


def get_score_combinations(scoring: ScoringSettings) -> list[tuple[int, ...]]:
    """Return every possible combination of recency, frequency and monetary scores."""
    return list(product(*get_score_ranges(scoring)))


def apply_rule_sets(
    segments: DataFrame,
    rules: DataFrame,
    scoring: ScoringSettings = DEFAULT_SETTINGS.scoring,
) -> DataFrame:
    """Return each scored buyer's segment under every rule set in ``rules``.

    The matching rule with the lowest ``rule_id`` takes precedence. Rules are resolved once per
    score combination, so buyers need a single equi-join rather than a range join against the rules.
    """
    rule_grid = rules
    for score, score_range in zip(SCORES, get_score_ranges(scoring), strict=True):
        rule_grid = rule_grid.selectExpr(
            "*", f"explode(sequence(1, {score_range[-1]})) AS {score}"
        )
    match_condition = " AND ".join(
        f"{s}_score BETWEEN coalesce({s}_min, {s}_score) AND coalesce({s}_max, {s}_score)"
        for s in "rfm"
    )
    matching_rule_id = f"IF({match_condition}, rule_id, NULL)"
    segment_lookup = rule_grid.groupBy("rule_set", *SCORES).agg(
        *aliased_columns(
            rule_id=f"min({matching_rule_id})",
            segment=F.coalesce(
                F.expr(f"min_by(segment_label, {matching_rule_id})"),
                F.lit(scoring.catch_all),
            ),
        )
    )

    buyer_scores = segments.select("customer_id", *SCORES)
    labelled_buyers = lookup_join(buyer_scores, segment_lookup, SCORES)
    return labelled_buyers.select("rule_set", "customer_id", "rule_id", "segment")
