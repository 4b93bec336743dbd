"""Point-in-time segment snapshots and customer transitions between segments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    MONEY_TYPE,
    explode_with_total,
    date_literal,
    money_sum,
    aliased_columns,
    percent,
)
from patronage.functions.frames import (
    coalesce_report,
    complete_crosstab,
    materialize,
    create_literal_table,
    union_by_name,
)
from patronage.functions.quantiles import equal_bin_probabilities, exact_quantiles
from patronage.operators.customers import customer_table, orders
from patronage.operators.rfm import (
    RFM_INPUT_COLUMNS,
    MEASURES,
    compute_rfm,
    get_snapshot_date,
)
from patronage.operators.segments import SCORED_COLUMNS, Edges, assign_segments
from patronage.operators.transactions import (
    IS_IDENTIFIED,
    IS_MERCHANDISE,
    IS_SALE,
    filter_by_period,
)
from patronage.settings import DEFAULT_SETTINGS, Cutoff, ScoringSettings

NOT_YET_BUYER = "Not Yet Buyer"


def compute_segments_as_of(
    lines: DataFrame,
    cutoff: Cutoff = DEFAULT_SETTINGS.migration,
    scoring: ScoringSettings = DEFAULT_SETTINGS.scoring,
) -> DataFrame:
    """Segment customers as of the day after the cutoff, ignoring later data even for bin edges."""
    lines_to_cutoff = filter_by_period(lines, cutoff)
    rfm = compute_rfm(
        customer_table(lines_to_cutoff, RFM_INPUT_COLUMNS),
        get_snapshot_date(cutoff.day),
    )
    measures = materialize(rfm.select("customer_id", *MEASURES))
    return assign_segments(measures, scoring).selectExpr(*SCORED_COLUMNS)


def build_migration_table(
    earlier_snapshot: DataFrame, later_snapshot: DataFrame
) -> DataFrame:
    """Join two snapshots to get each customer's segment and cumulative value in both."""
    return earlier_snapshot.selectExpr(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary AS monetary_t1",
        "segment AS segment_t1",
    ).join(
        later_snapshot.selectExpr(
            "customer_id", "segment AS segment_t2", "monetary AS monetary_t2"
        ),
        "customer_id",
    )


def transition_matrix(migration: DataFrame) -> DataFrame:
    """Aggregate customers and their final value per segment transition, including empty ones."""
    transitions = migration.groupBy("segment_t1", "segment_t2").agg(
        *aliased_columns(customers="count(*)", revenue=money_sum("monetary_t2"))
    )
    return complete_crosstab(transitions, "segment_t1", "segment_t2").select(
        "*",
        *aliased_columns(
            pct_of_from=percent(
                "customers", "sum(customers) OVER (PARTITION BY segment_t1)"
            ),
            pct_of_all=percent("customers", "sum(customers) OVER ()"),
        ),
    )


def compute_stay_rates(migration: DataFrame) -> DataFrame:
    """Compute the share of customers whose segment is unchanged, by initial segment and overall."""
    return (
        migration.select(
            *aliased_columns(
                stays="segment_t1 = segment_t2",
                segment=explode_with_total("segment_t1"),
            )
        )
        .groupBy("segment")
        .agg(
            *aliased_columns(
                customers="count(*)",
                stayed="count_if(stays)",
                stay_pct=percent("count_if(stays)", "count(*)"),
            )
        )
    )


def build_monthly_snapshots(lines: DataFrame, last_day: date | None) -> DataFrame:
    """Build each customer's RFM measures at the end of every ``month`` since their first sale.

    Months are indexed from year 0, and ``prior`` holds the previous month's measures. Recency is
    always relative to ``last_day``, since scores depend only on its ordering within a month. The
    measures therefore change only in months with transactions. Only those months are materialized,
    and inactive months are forward-filled on read, so the full customer-by-month grid is never
    shuffled or stored.
    """
    monthly_activity = (
        lines.filter(f"{IS_IDENTIFIED} AND {IS_MERCHANDISE}")
        .groupBy("customer_id", *aliased_columns(month=_month_index_expr("invoice_ts")))
        .agg(
            *aliased_columns(
                value="sum(line_value)",
                sold=f"date(max(IF({IS_SALE}, invoice_ts, NULL)))",
            )
        )
    )
    new_orders = (
        orders(lines)
        .filter("first_sale IS NOT NULL")
        .groupBy("customer_id", *aliased_columns(month=_month_index_expr("first_sale")))
        .agg(*aliased_columns(orders="count(*)"))
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY month)"
    active_months = materialize(
        union_by_name([monthly_activity, new_orders])
        .repartition(
            "customer_id"
        )  # At most two rows per customer-month; one shuffle covers all steps below
        .groupBy("customer_id", "month")
        .agg(
            *aliased_columns(value="sum(value)", sold="max(sold)", orders="sum(orders)")
        )
        .withColumn("last_day", date_literal(last_day))
        .selectExpr(
            "*",
            f"datediff(last_day, max(sold) {customer_window}) AS recency_days",
            f"sum(orders) {customer_window} AS frequency",
            f"sum(value) {customer_window} AS monetary",
        )
        .filter("frequency > 0")
        .selectExpr(
            *MEASURES,
            f"lag(struct({', '.join(MEASURES)})) {customer_window} AS prior",
            "month AS since",
            f"coalesce(lead(month) {customer_window} - 1, {_month_index_expr('last_day')}) AS until",
        )
    )
    return active_months.selectExpr(
        "*", "explode(sequence(since, until)) AS month"
    ).selectExpr(
        "month",
        *MEASURES,
        f"IF(month = since, prior, struct({', '.join(MEASURES)})) AS prior",
    )


def _month_index_expr(date_expr: str) -> str:
    return f"12 * year({date_expr}) + month({date_expr}) - 1"


def _month_start_expr(month_index: str) -> str:
    return f"make_date(({month_index}) div 12, ({month_index}) % 12 + 1, 1)"


def _compute_monthly_edges(snapshots: DataFrame, bins: int) -> DataFrame:
    """Compute the recency and monetary bin edges, with one row per month."""
    quantiles = exact_quantiles(
        snapshots,
        ["recency_days", "monetary"],
        equal_bin_probabilities(bins),
        by=["month"],
    )
    return create_literal_table(
        snapshots.sparkSession,
        [
            (
                month,
                [int(edge.low) for edge in quantiles[month, "recency_days"]],
                [edge.low for edge in quantiles[month, "monetary"]],
            )
            for month in {month for month, _ in quantiles}
        ],
        f"month int, recency_edges array<int>, monetary_edges array<{MONEY_TYPE}>",
    )


def _assign_monthly_segments(
    snapshots: DataFrame, edges: DataFrame, scoring: ScoringSettings
) -> DataFrame:
    edge_indices = range(scoring.bins - 1)
    edge_exprs = Edges(
        *(
            [f"{name}_edges[{i}]" for i in edge_indices]
            for name in ("recency", "monetary")
        )
    )
    return assign_segments(
        snapshots.join(F.broadcast(edges), "month", "left"), scoring, edge_exprs
    )


def compute_monthly_transitions(
    snapshots: DataFrame, scoring: ScoringSettings = DEFAULT_SETTINGS.scoring
) -> DataFrame:
    """Aggregate customers and revenue by month and segment transition, with per-month bin edges."""
    edges = _compute_monthly_edges(snapshots, scoring.bins)
    prior_snapshots = _assign_monthly_segments(snapshots, edges, scoring).selectExpr(
        "month - 1 AS month", "prior.*", "segment AS to_segment", "monetary AS value"
    )
    from_segment_expr = f"IF(frequency IS NULL, '{NOT_YET_BUYER}', segment)"
    return (
        _assign_monthly_segments(prior_snapshots, edges, scoring)
        .groupBy(
            "month", *aliased_columns(from_segment=from_segment_expr), "to_segment"
        )
        .agg(*aliased_columns(customers="count(*)", revenue=money_sum("value")))
        .selectExpr(
            f"{_month_start_expr('month + 1')} AS snapshot_month", "* EXCEPT (month)"
        )
    )


def compute_core_share_trend(
    snapshots: DataFrame,
    last_day: date | None,
    scoring: ScoringSettings = DEFAULT_SETTINGS.scoring,
) -> DataFrame:
    """Compute the core segments' share of cumulative revenue at each quarter's latest snapshot."""
    quarter_ends = snapshots.withColumn("last_day", date_literal(last_day)).filter(
        f"month = least(3 * (month div 3) + 2, {_month_index_expr('last_day')})"
    )
    quarterly_totals = (
        _assign_monthly_segments(
            quarter_ends, _compute_monthly_edges(quarter_ends, scoring.bins), scoring
        )
        .withColumn("is_core", F.col("segment").isin(*scoring.core_segments))
        .groupBy(*aliased_columns(quarter_start=_month_start_expr("3 * (month div 3)")))
        .agg(
            *aliased_columns(
                customers="count(*)",
                revenue=money_sum("monetary"),
                core_customers="count_if(is_core)",
                core_revenue=money_sum("monetary", "is_core"),
            )
        )
    )
    change_expr = (
        "core_revenue_pct - lag(core_revenue_pct) OVER (ORDER BY quarter_start)"
    )
    return (
        coalesce_report(quarterly_totals)
        .withColumn("core_revenue_pct", percent("core_revenue", "revenue"))
        .withColumn("change_pts", F.expr(change_expr))
    )
