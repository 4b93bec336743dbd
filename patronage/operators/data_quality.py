"""Count known data quality issues in the ledger and its derived tables.

Each check returns rows of ``issue``, ``examined`` and ``affected``. Issues can overlap, and counts
are taken before any cleaning.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from patronage.functions.columns import aliased_columns, percent
from patronage.functions.frames import merge_single_rows, union_by_name
from patronage.operators import diagnostics, profiling, stability
from patronage.operators.transactions import IS_CANCELLATION
from patronage.operators.value import NO_PREDICTION
from patronage.settings import DEFAULT_SETTINGS, Settings


def count_line_issues(lines: DataFrame) -> DataFrame:
    """Count classified lines that lack a customer ID, look duplicated or are not regular sales."""
    issue_rules = {
        "missing_customer": "customer_id IS NULL",
        "cancellation": IS_CANCELLATION,
        "stock_correction": "transaction_type = 'stock_correction'",
        "zero_price": "transaction_type IN ('free_item', 'stock_inbound_no_customer')",
    }
    counts = aliased_columns(
        lines="count(*)",
        **{name: f"count_if({rule})" for name, rule in issue_rules.items()},
    )
    duplicate_counts = profiling.count_duplicates(
        lines.select(*profiling.DUPLICATE_KEY)
    )
    return _unpivot_issue_counts(
        merge_single_rows(lines.agg(*counts), duplicate_counts),
        duplicate_lines=("lines", "key_duplicate_rows"),
        **{name: ("lines", name) for name in issue_rules},
    )


def count_bookkeeping_issues(
    buyers: DataFrame, lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count buyers whose negative monetary value is driven by manually entered returns."""
    negative_value_profile = diagnostics.profile_negative_value_buyers(
        buyers, lines, settings.ledger
    )
    return _unpivot_issue_counts(
        negative_value_profile, bookkeeping_outliers=("n_negative", "n_manual_driven")
    )


def count_scoring_issues(
    buyers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count buyers whose segment changes under the largest snapshot shift or alternative bins."""
    variant_by_issue = {
        "snapshot_choice": stability.get_shift_variant_name(
            max(settings.variants.snapshot_shifts, default=0)
        ),
        "bin_choice": stability.get_bins_variant_name(settings),
    }
    changed_template = "count_if(variant = '{}' AND segment <> baseline_segment)"
    buyer_count = f"count_if(variant = '{stability.BASELINE}')"
    return _unpivot_issue_counts(
        stability.assign_variant_segments(buyers, settings),
        **{
            issue: (buyer_count, changed_template.format(variant))
            for issue, variant in variant_by_issue.items()
        },
    )


def count_cohort_issues(
    retention: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count left-censored buyers and cohorts that have not reached the last milestone."""
    last_milestone = max(settings.cohorts.milestones)
    complete_count = (
        f"count(IF(month_offset = {last_milestone}, active_customers, NULL))"
    )
    cohort_count = "count_if(month_offset = 0)"
    buyer_count = "sum(IF(month_offset = 0, cohort_size, 0))"
    return _unpivot_issue_counts(
        retention,
        left_censored=(buyer_count, "min_by(cohort_size, cohort_month)"),
        incomplete_cohorts=(cohort_count, f"{cohort_count} - {complete_count}"),
    )


def count_coverage_issues(
    buyers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count buyers without a CLV prediction and countries below the minimum sample size."""
    no_prediction_count = f"count_if(clv_coverage = '{NO_PREDICTION}')"
    country_sizes = buyers.filter("country IS NOT NULL").groupBy("country").count()
    small_country_count = f"count_if(count < {settings.reporting.min_country_buyers})"
    buyer_issues = _unpivot_issue_counts(
        buyers, no_prediction=("count(*)", no_prediction_count)
    )
    return buyer_issues.union(
        _unpivot_issue_counts(
            country_sizes, small_countries=("count(*)", small_country_count)
        )
    )


def summarise_issues(issues: Iterable[DataFrame]) -> DataFrame:
    """Union the issue counts and add ``affected_pct``, which is null if nothing was examined."""
    return union_by_name(issues).withColumn(
        "affected_pct", percent("affected", "examined")
    )


def _unpivot_issue_counts(rows: DataFrame, **counts: tuple[str, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', nvl({total}, 0), nvl({affected}, 0)"
        for name, (total, affected) in counts.items()
    )
    return rows.selectExpr(
        f"stack({len(counts)}, {stack_args}) AS (issue, examined, affected)"
    )
