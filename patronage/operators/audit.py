"""Data quality checks for the stage tables.

An audit scans stored tables and returns rows with an ``ok`` column for ``enforce_checks``. A table
that is being written is validated more cheaply, using metrics observed during the write.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import CheckFailed
from patronage.functions.columns import (
    MONEY_TYPE,
    checksum,
    money_sum,
    month_start,
    aliased_columns,
    percent,
    row_hash,
)
from patronage.functions.frames import (
    coalesce_report,
    merge_single_rows,
    union_by_name,
    estimate_num_partitions,
    fill_missing_keys,
)
from patronage.operators import value
from patronage.operators.rfm import IS_BUYER
from patronage.operators.transactions import (
    IS_IDENTIFIED,
    IS_ORDER_LINE,
    IS_UNCLASSIFIED,
)
from patronage.settings import (
    DEFAULT_SETTINGS,
    ReportingSettings,
    ScoringSettings,
    Settings,
)

_NUM_RECOUNT_OFFSETS = 2
_BUYER_VIOLATIONS = {
    "recency_at_least_one": "(recency_days >= 1) IS NOT TRUE",
    "frequency_positive": "(frequency >= 1) IS NOT TRUE",
}
# The (source, target) pair of each reconciliation link between stored tables.
_RECONCILIATION_LINKS = {
    "transactions_to_customers": ("ledger", "customers"),
    "customers_to_rfm": ("with_sale", "buyers"),
    "rfm_to_segments": ("buyers", "segments"),
    "segments_to_cohorts": ("segments", "cohorts"),
    "cohorts_to_clv": ("cohorts", "accounted"),
}
_BUYER = row_hash("customer_id")
_MEMBER = row_hash("customer_id", "cohort_month")

# Metrics to observe while a table is written. Checksums with the same name must match across
# tables: ``buyers`` verifies the same buyers with the same row counts, ``members`` also verifies
# their cohorts, and ``cells`` verifies each retention matrix cell against its activity row count.
LINE_METRICS = {
    "rows": "count(*)",
    "typed": "count(transaction_type)",
    "unclassified": f"count_if({IS_UNCLASSIFIED})",
    "last_day": "string(date(max(invoice_ts)))",
}
CUSTOMER_METRICS = {"buyers": checksum(_BUYER, IS_BUYER)}
BUYER_METRICS = {
    "buyers": checksum(_BUYER),
    **{rule: f"count_if({condition})" for rule, condition in _BUYER_VIOLATIONS.items()},
}
COHORT_METRICS = {
    "buyers": checksum(_BUYER, "cohort_month IS NOT NULL"),
    "members": checksum(_MEMBER),
}
ACTIVITY_METRICS = {
    "members": checksum(_MEMBER, "months_since_first_purchase = 0"),
    "cells": checksum(row_hash("cohort_month", "months_since_first_purchase")),
}
RETENTION_METRICS = {
    "cells": checksum(f"active_customers * {row_hash('cohort_month', 'month_offset')}"),
    "partial_starts": "count_if(month_offset = 0 AND retention_pct IS DISTINCT FROM 100)",
}


def build_segment_metrics(
    scoring: ScoringSettings = DEFAULT_SETTINGS.scoring,
) -> dict[str, str | Column]:
    """Build aggregates for the segmented buyers' checksum and segment sizes in display order."""
    sizes = [F.count_if(F.col("segment") == segment) for segment in scoring.segments]
    return {"buyers": checksum(_BUYER, "segment IS NOT NULL"), "sizes": F.array(*sizes)}


def require(**rules: bool) -> None:
    """Raise ``CheckFailed`` listing the failed rules, if there are any."""
    if failed := sorted(rule for rule, passed in rules.items() if not passed):
        raise CheckFailed(f"failed checks: {', '.join(failed)}")


def enforce_checks(checks: DataFrame, label_col: str = "check_name") -> DataFrame:
    """Return the checks if all passed; otherwise raise ``CheckFailed`` listing the failures."""
    if failed := checks.filter("NOT ok").select(label_col).distinct().collect():
        raise CheckFailed(
            f"failed checks: {', '.join(sorted(name for (name,) in failed))}"
        )
    return checks


def _count_violations(rows: DataFrame, **violations: str) -> DataFrame:
    """Return one row per rule with the number of rows examined and the number of violations."""
    map_entries = ", ".join(
        f"'{name}', count_if({condition})" for name, condition in violations.items()
    )
    return (
        rows.selectExpr("count(*) AS examined", f"map({map_entries}) AS results")
        .selectExpr("examined", "explode(results) AS (check_name, violations)")
        .selectExpr("check_name", "examined", "violations", "violations = 0 AS ok")
    )


def check_lines_classified(lines: DataFrame) -> DataFrame:
    """Check that every line has a transaction type assigned by a classification rule."""
    return _count_violations(
        lines, line_typed="transaction_type IS NULL", line_classified=IS_UNCLASSIFIED
    )


def validate_line_metrics(metrics: Mapping[str, Any], expected_count: int) -> None:
    """Raise unless the observed ``LINE_METRICS`` show the expected line count, all with a type."""
    if not metrics["rows"] == metrics["typed"] == expected_count:
        raise CheckFailed(
            f"{metrics['typed']} of {expected_count} lines were stored with a type"
        )


def check_revenue_tiers(tiers: DataFrame) -> DataFrame:
    """Check that the revenue tiers sum to the raw total."""
    return _count_violations(tiers, tiers_tie_out="ties_out IS NOT TRUE")


def check_buyers(buyers: DataFrame) -> DataFrame:
    """Check that every buyer has at least one purchase and last bought before the snapshot date."""
    return _count_violations(buyers, **_BUYER_VIOLATIONS)


def validate_buyer_metrics(metrics: Mapping[str, Any]) -> None:
    """Raise unless the observed ``BUYER_METRICS`` show that ``check_buyers`` would pass."""
    require(**{rule: metrics[rule] == 0 for rule in _BUYER_VIOLATIONS})


def _check_one_row_per_buyer(
    check_name: str, buyers: DataFrame, rows: DataFrame
) -> DataFrame:
    counts = rows.groupBy("customer_id").agg(*aliased_columns(times="count(*)"))
    joined = buyers.select("customer_id").join(counts, "customer_id", "left")
    return _count_violations(joined, **{check_name: "times IS DISTINCT FROM 1"})


def check_unique_customers(df: DataFrame) -> DataFrame:
    """Check that ``customer_id`` has no duplicates."""
    return _count_violations(
        df.groupBy("customer_id").count(), customer_once="count > 1"
    )


def check_segment_labels(buyers: DataFrame, segments: DataFrame) -> DataFrame:
    """Check that every buyer has exactly one segment."""
    return _check_one_row_per_buyer(
        "buyer_labelled", buyers, segments.filter("segment IS NOT NULL")
    )


def compute_segment_sizes(
    segments: DataFrame, scoring: ScoringSettings = DEFAULT_SETTINGS.scoring
) -> DataFrame:
    """Count the buyers in each non-empty segment and flag segments below the minimum size."""
    return (
        segments.filter("segment IS NOT NULL")
        .groupBy("segment")
        .agg(
            *aliased_columns(
                buyers="count(*)", too_small=f"count(*) < {scoring.min_segment_size}"
            )
        )
    )


def get_small_segment_warnings(
    sizes: Sequence[int], scoring: ScoringSettings = DEFAULT_SETTINGS.scoring
) -> list[str]:
    """Return a warning for each non-empty, undersized segment, given sizes in display order."""
    return [
        f"segment {segment} has only {size} buyers"
        for segment, size in sorted(zip(scoring.segments, sizes, strict=True))
        if 0 < size < scoring.min_segment_size
    ]


def check_offset_zero_activity(buyers: DataFrame, activity: DataFrame) -> DataFrame:
    """Check that every buyer has exactly one activity row in their cohort month."""
    first_month_activity = activity.filter("months_since_first_purchase = 0")
    return _check_one_row_per_buyer("offset_zero_once", buyers, first_month_activity)


def audit_cohort_membership(
    assignment: DataFrame, activity: DataFrame, retention: DataFrame | None = None
) -> DataFrame:
    """Recount the buyers per cohort and month offset against an independent cohort assignment.

    A cell is ``ok`` if it has no duplicate buyers or buyers from another cohort, no member is
    missing at offset 0, and the retention matrix, if provided, reports the same count.
    """
    cell_keys = ["cohort_month", "month_offset"]
    members = assignment.selectExpr(
        "customer_id", "cohort_month", "true AS is_member"
    ).distinct()
    count_exprs = {
        "recounted": "count(*)",
        "non_members": "count_if(is_member IS NULL)",
        "repeated": "count_if(count > 1)",
    }
    active_counts = (
        activity.withColumnRenamed("months_since_first_purchase", "month_offset")
        .groupBy("customer_id", *cell_keys)
        .count()
        .join(members, ["customer_id", "cohort_month"], "left")
        .groupBy(cell_keys)
        .agg(*aliased_columns(**count_exprs))
    )
    count_dfs = [
        active_counts,
        members.groupBy("cohort_month").agg(
            *aliased_columns(month_offset="0", size="count(*)")
        ),
    ]
    if retention is not None:
        count_dfs.append(retention.filter("active_customers IS NOT NULL"))
    reported_expr = (
        "nvl(max(recounted), 0)" if retention is None else "sum(active_customers)"
    )
    total_cols = aliased_columns(
        size="max(size)",
        reported=reported_expr,
        **{name: f"nvl(max({name}), 0)" for name in count_exprs},
    )
    check_cols = aliased_columns(
        missing="IF(month_offset = 0, assigned - recounted + non_members, 0)",
        ok="reported <=> recounted AND non_members + repeated + missing = 0",
    )
    assigned_cols = aliased_columns(
        assigned="nvl(max(size) OVER (PARTITION BY cohort_month), 0)"
    )
    cells = coalesce_report(
        union_by_name(count_dfs).groupBy(cell_keys).agg(*total_cols)
    )
    return cells.select(*cell_keys, *assigned_cols, "reported", *count_exprs).select(
        "*", *check_cols
    )


def enforce_cohort_membership(cells: DataFrame) -> DataFrame:
    """Return the ``audit_cohort_membership`` result, or raise listing the cohorts that failed."""
    enforce_checks(
        cells.withColumn("cohort", F.expr("concat_ws(' ', 'cohort', cohort_month)")),
        "cohort",
    )
    return cells


def retention_recount(
    retention: DataFrame,
    activity: DataFrame,
    assignment: DataFrame,
    cohort: date | None = None,
) -> DataFrame:
    """Check that the first retention offsets match a recount and each cohort starts at 100 percent.

    Every counted buyer must belong to the cohort according to ``assignment``, which should not be
    derived from ``activity``. If ``cohort`` is given, only that cohort is recounted past offset 0.
    """
    cell_keys = ["cohort_month", "month_offset"]
    in_scope = F.col("month_offset").between(0, _NUM_RECOUNT_OFFSETS)
    if cohort:
        in_scope &= (F.col("month_offset") == 0) | (F.col("cohort_month") == cohort)
    members = assignment.selectExpr("customer_id", "cohort_month", "true AS is_member")
    recount = (
        activity.withColumnRenamed("months_since_first_purchase", "month_offset")
        .filter(in_scope)
        .join(members, ["customer_id", "cohort_month"], "left")
        .groupBy(cell_keys)
        .agg(
            *aliased_columns(
                members="count(DISTINCT customer_id)",
                strangers="count_if(is_member IS NULL)",
            )
        )
    )
    cells = retention.filter(in_scope).filter("active_customers IS NOT NULL")
    return _count_violations(
        cells.join(recount, cell_keys, "left"),
        retention_recount="active_customers <> coalesce(members, 0) OR strangers > 0"
        " OR (month_offset = 0 AND retention_pct IS DISTINCT FROM 100)",
    )


def stage_invariants(
    stages: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count violations of all nine invariants on the stage tables of a refresh."""
    buyers = stages["buyers"]
    segments = stages["segments"]
    activity = stages["activity"]
    assignment = buyers.withColumn("cohort_month", month_start("first_purchase_date"))
    return union_by_name(
        [
            check_lines_classified(stages["lines"]),
            check_revenue_tiers(stages["revenue_tiers"]),
            check_buyers(buyers),
            check_segment_labels(buyers, segments),
            _count_violations(
                compute_segment_sizes(segments, settings.scoring),
                segment_size="too_small",
            ),
            check_offset_zero_activity(buyers, activity),
            retention_recount(stages["retention"], activity, assignment),
        ]
    )


def reconcile_chain(
    stages: Mapping[str, DataFrame],
    published: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile customer counts and revenue at each link from transaction lines to the dashboard.

    ``published`` is the overview of the dashboard document. Tables are compared per customer, so
    errors that cancel out in a total are also caught: each customer must appear exactly once on
    both sides, and the sum of absolute differences must be within the tolerance. The partition
    count scales with the number of customers, which keeps task size bounded.
    """
    customer_level_stages = ("customers", "buyers", "segments", "calibration", "value")
    num_partitions = estimate_num_partitions(
        *(stages[name] for name in customer_level_stages)
    )

    def repartition_by_customer(df: DataFrame, *columns: str) -> DataFrame:
        # Spark sizes partitions and broadcasts by compressed bytes. These narrow rows are so small
        # that it would otherwise assign millions of customers to a single task.
        return (
            df.select("customer_id", *columns)
            .repartition(num_partitions, "customer_id")
            .hint("merge")
        )

    first_month_activity = stages["activity"].filter("months_since_first_purchase = 0")
    cohort_members = repartition_by_customer(first_month_activity, "cohort_month").join(
        repartition_by_customer(stages["segments"]), "customer_id", "left_semi"
    )
    modelled_buyers = repartition_by_customer(stages["calibration"])
    statuses = value.with_model_status(
        cohort_members, modelled_buyers, settings.lifetime.cutoff
    )
    ledger_totals = (
        stages["lines"]
        .filter(f"{IS_IDENTIFIED} AND {IS_ORDER_LINE}")
        .groupBy("customer_id")
        .agg(*aliased_columns(monetary="sum(line_value)"))
    )
    tables = {
        "ledger": ledger_totals,
        "customers": stages["customers"].selectExpr(
            "customer_id", "net_revenue AS monetary", f"{IS_BUYER} AS has_sale"
        ),
        "buyers": stages["buyers"].select("customer_id", "monetary"),
        "segments": stages["segments"].select("customer_id", "monetary"),
        "modelled": stages["calibration"].select("customer_id"),
        "statuses": statuses.selectExpr(
            "customer_id", "status NOT IN ('modelled', 'unexplained') AS is_explained"
        ),
    }
    comparisons = union_by_name(
        [
            _compare_tables(tables, num_partitions),
            _compare_document(stages["value"], published),
        ]
    )
    tolerance = settings.reporting.link_tolerance
    return (
        coalesce_report(comparisons)
        .selectExpr(
            "link",
            "source_count",
            "target_count",
            "IF(link = 'cohorts_to_clv', NULL, source_total) AS source_total",
            "IF(link = 'cohorts_to_clv', NULL, target_total) AS target_total",
            f"coalesce(unpaired = 0 AND difference < {tolerance}, false) AS ok",
        )
        .selectExpr("*", "bool_and(ok) OVER () AS all_ok")
    )


def _aggregate_link_totals(
    tables: Mapping[str, DataFrame], num_partitions: int
) -> DataFrame:
    """Aggregate per-customer row counts and revenue for each link, scanning each table once."""
    rows = union_by_name(
        df.withColumn("origin", F.lit(name)) for name, df in tables.items()
    )
    predicates = {name: f"origin = '{name}'" for name in tables}
    predicates |= {"with_sale": "has_sale", "explained": "is_explained"}
    count_exprs = {
        f"{name}_count": f"count_if({condition})"
        for name, condition in predicates.items()
    }
    total_exprs = {
        f"{name}_total": money_sum(f"CAST(monetary AS {MONEY_TYPE})", predicates[name])
        for name in ("ledger", "customers", "with_sale", "buyers", "segments")
    }
    # Undo the join fan-out: each first-month row yields one status row per calibration row of its
    # buyer, and at least one.
    first_month_count = "(statuses_count DIV greatest(modelled_count, 1))"
    derived_cols = aliased_columns(
        cohorts_count=f"segments_count * {first_month_count}",
        cohorts_total=f"CAST(segments_total * {first_month_count} AS {MONEY_TYPE})",
        accounted_count="modelled_count + segments_count * explained_count",
    )
    # Repartition first: with one row per customer in each table, partial aggregation before the
    # shuffle would buffer every row without reducing the data.
    by_customer = rows.repartition(num_partitions, "customer_id").groupBy("customer_id")
    return by_customer.agg(*aliased_columns(**count_exprs, **total_exprs)).select(
        "*", *derived_cols
    )


def _compare_tables(tables: Mapping[str, DataFrame], num_partitions: int) -> DataFrame:
    """Return the source and target row counts and totals of each link, with their discrepancies."""
    measures = ["source_count", "target_count", "source_total", "target_total"]

    def build_stack_row(link: str) -> str:
        source, target = _RECONCILIATION_LINKS[link]
        totals = (
            "NULL, NULL"
            if link == "cohorts_to_clv"
            else f"{source}_total, {target}_total"
        )
        return f"'{link}', {source}_count, {target}_count, {totals}"

    stack_expr = f"stack({len(_RECONCILIATION_LINKS)}, {', '.join(map(build_stack_row, _RECONCILIATION_LINKS))})"
    discrepancy_exprs = {
        "unpaired": "count_if(source_count <> 1 OR target_count <> 1)",
        "difference": "sum(abs(source_total - target_total))",
    }
    by_link = (
        _aggregate_link_totals(tables, num_partitions)
        .select(F.expr(stack_expr).alias("link", *measures))
        .filter("source_count + target_count > 0")
        .groupBy("link")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in measures}, **discrepancy_exprs
            )
        )
    )
    return fill_missing_keys(
        by_link,
        "link string",
        _RECONCILIATION_LINKS,
        zero=[*measures, *discrepancy_exprs],
    )


def _compare_document(buyers: DataFrame, published: DataFrame) -> DataFrame:
    source = buyers.agg(
        *aliased_columns(source_count="count(*)", source_total=money_sum("monetary"))
    )
    return merge_single_rows(
        source, published.toDF("target_count", "target_total")
    ).selectExpr(
        "*",
        "'value_to_dashboard' AS link",
        "abs(source_count - target_count) AS unpaired",
        "abs(source_total - target_total) AS difference",
    )


def check_dashboard_totals(
    buyers: DataFrame,
    published: DataFrame,
    reporting: ReportingSettings = DEFAULT_SETTINGS.reporting,
) -> DataFrame:
    """Check that the published overview matches the buyer count and total revenue."""
    return _compare_document(buyers, published).selectExpr(
        "link AS check_name",
        f"coalesce(unpaired = 0 AND difference < {reporting.link_tolerance}, false) AS ok",
    )


def headline_figures(
    ledger: DataFrame,
    customers: DataFrame,
    population: DataFrame,
    scoring: ScoringSettings = DEFAULT_SETTINGS.scoring,
) -> DataFrame:
    """Return a single row with the eight headline metrics quoted in reports."""
    return merge_single_rows(
        ledger.agg(
            *aliased_columns(
                raw_rows="count(*)",
                raw_missing_customerid_pct=percent(
                    "count_if(customer_id IS NULL)", "count(*)"
                ),
            )
        ),
        customers.agg(*aliased_columns(customers_total="count(*)")),
        population.agg(
            *aliased_columns(
                rfm_valid_population="count(*)",
                segments_count="bigint(size(collect_set(segment)))",
                champions_count=F.count_if(F.col("segment") == scoring.segments[0]),
                total_historical_revenue=money_sum("monetary"),
                revenue_at_risk_winsorized="coalesce(sum(IF(is_at_risk, clv_capped, NULL)), 0)",
            )
        ),
    )


def check_headline_drift(
    headlines: DataFrame,
    expectations: DataFrame,
    reporting: ReportingSettings = DEFAULT_SETTINGS.reporting,
) -> DataFrame:
    """Compare each expectation with its metric rounded to two decimals; unknown metrics fail."""
    map_entries = ", ".join(
        f"'{name}', double(bround({name}, 2))" for name in headlines.columns
    )
    tolerance_expr = f"coalesce(allowed_diff, {reporting.drift_tolerance!r}D)"
    return expectations.withColumn(
        "figures", headlines.selectExpr(f"map({map_entries})").scalar()
    ).selectExpr(
        "check_id",
        "metric",
        "expected",
        "figures[metric] AS actual",
        f"coalesce(abs(actual - expected) < {tolerance_expr}, false) AS ok",
    )
