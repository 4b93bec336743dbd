"""Audience selection and ROI estimates for win-back campaigns.

The buyer population is the output of ``value.with_risk``. Results are deterministic: a scenario is
an assumed win-back rate and cost per contact, applied to each audience's totals.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.columns import (
    MONEY_TYPE,
    date_literal,
    money_sum,
    aliased_columns,
    ratio,
)
from patronage.functions.frames import create_literal_table
from patronage.functions.quantiles import exact_quantile
from patronage.operators.transactions import IS_IDENTIFIED, IS_MERCHANDISE, IS_SALE
from patronage.settings import DEFAULT_SETTINGS, TargetingSettings
from patronage.sources.schemas import SCENARIOS_SCHEMA


def _build_strategy_filters(
    population: DataFrame, targeting: TargetingSettings
) -> dict[str, Column]:
    """Build the filter for each strategy; each audience is a subset of the previous one."""
    is_at_risk = F.col("is_at_risk")
    clv_threshold = exact_quantile(
        population.filter(is_at_risk), "clv_capped", targeting.high_value_quantile
    )
    is_high_value = (
        F.col("clv_capped") >= clv_threshold.high if clv_threshold else F.lit(False)
    )
    return {
        "A_target_everyone": F.lit(True),
        "B_target_all_at_risk": is_at_risk,
        "C_target_high_value_at_risk": is_at_risk & is_high_value,
    }


def build_audiences(
    population: DataFrame, targeting: TargetingSettings = DEFAULT_SETTINGS.targeting
) -> DataFrame:
    """Build the contact lists, with one row per strategy and targeted customer."""
    strategy_labels = (
        F.when(condition, name)
        for name, condition in _build_strategy_filters(population, targeting).items()
    )
    return population.select(
        F.explode(F.array(*strategy_labels)).alias("strategy"),
        "customer_id",
        "segment",
        "is_at_risk",
        "clv_capped",
    ).filter("strategy IS NOT NULL")


def build_scenario_table(
    spark: SparkSession, win_back_rates: Sequence[float], cost_per_contact: Decimal
) -> DataFrame:
    """Build one scenario per win-back rate, all with the same cost per contact."""
    return create_literal_table(
        spark,
        [(i, rate, cost_per_contact) for i, rate in enumerate(win_back_rates, 1)],
        SCENARIOS_SCHEMA,
    )


def campaign_returns(
    population: DataFrame,
    scenarios: DataFrame,
    targeting: TargetingSettings = DEFAULT_SETTINGS.targeting,
) -> DataFrame:
    """Compute the cost, expected recovered value and ROI of each strategy under each scenario.

    Only at-risk customers can be won back; contacting the others only adds cost.
    """
    return (
        _evaluate_scenarios(
            population, _build_strategy_filters(population, targeting), scenarios, {}
        )
        .selectExpr(
            "scenario_id",
            "strategy",
            "win_back_rate",
            "cost_per_contact",
            "customers_targeted",
            "campaign_cost",
            "expected_recovered_value",
            "expected_recovered_value - campaign_cost AS expected_net_value",
        )
        .withColumn("roi", ratio("expected_net_value", "greatest(campaign_cost, 0)"))
    )


def get_returning_buyers(
    later_lines: DataFrame, snapshot_date: date | None
) -> DataFrame:
    """Return customers with a sale on or after the snapshot date, with ``spent`` net of returns.

    Late-arriving lines invoiced before that date are ignored.
    """
    return (
        later_lines.filter(f"{IS_IDENTIFIED} AND {IS_MERCHANDISE}")
        .filter(F.to_date("invoice_ts") >= date_literal(snapshot_date))
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                spent=money_sum("line_value"), bought=f"bool_or({IS_SALE})"
            )
        )
        .filter("bought")
        .drop("bought")
    )


def compute_campaign_outcomes(
    population: DataFrame,
    returning_buyers: DataFrame,
    scenarios: DataFrame,
    targeting: TargetingSettings = DEFAULT_SETTINGS.targeting,
) -> DataFrame:
    """Compare expected recovered value with actual spend for each strategy and scenario.

    ``returning_buyers`` is the output of ``get_returning_buyers``. There is no control group, so
    the actuals include customers who would have returned without the campaign.
    """
    outcome_aggs = {
        "at_risk_targeted": (F.count, "customer_id"),
        "won_back": (F.count, "spent"),
        "spent": (F.sum, "spent"),
    }
    strategy_filters = _build_strategy_filters(population, targeting)
    buyers = population.join(returning_buyers, "customer_id", "left")
    return (
        _evaluate_scenarios(buyers, strategy_filters, scenarios, outcome_aggs)
        .select(
            *("scenario_id", "strategy", "win_back_rate", "campaign_cost"),
            *("expected_recovered_value", "at_risk_targeted", "won_back"),
            *aliased_columns(
                observed_rate=ratio("won_back", "at_risk_targeted"),
                recovered_revenue="nvl(spent, 0)",
                actual_net_value="recovered_revenue - campaign_cost",
            ),
        )
        .withColumn(
            "actual_roi", ratio("actual_net_value", "greatest(campaign_cost, 0)")
        )
    )


def _evaluate_scenarios(
    population: DataFrame,
    strategy_filters: Mapping[str, Column],
    scenarios: DataFrame,
    extra_aggs: Mapping[str, tuple[Callable[[Column], Column], str]],
) -> DataFrame:
    """Evaluate each strategy under each scenario, applying ``extra_aggs`` to at-risk members."""
    at_risk_aggs = {"at_stake": (F.sum, "clv_capped"), **extra_aggs}

    def build_audience_totals(strategy: str, is_member: Column) -> Column:
        is_at_risk_member = is_member & F.col("is_at_risk")
        at_risk_totals = {
            alias: agg_func(F.when(is_at_risk_member, F.col(column)))
            for alias, (agg_func, column) in at_risk_aggs.items()
        }
        audience_cols = aliased_columns(
            strategy=F.lit(strategy), customers_targeted=F.count_if(is_member)
        )
        return F.struct(*audience_cols, *aliased_columns(**at_risk_totals))

    audiences = population.agg(
        F.array(*starmap(build_audience_totals, strategy_filters.items()))
    )
    return (
        scenarios.select(*SCENARIOS_SCHEMA.names, audiences.scalar().alias("audiences"))
        .selectExpr("*", "inline(audiences)")
        .selectExpr(
            "*",
            f"CAST(customers_targeted * cost_per_contact AS {MONEY_TYPE}) AS campaign_cost",
            "win_back_rate * coalesce(at_stake, 0) AS expected_recovered_value",
        )
    )


def top_targets(
    population: DataFrame, targeting: TargetingSettings = DEFAULT_SETTINGS.targeting
) -> DataFrame:
    """Return the at-risk buyers with the highest capped CLV.

    Buyers with zero or negative net revenue are excluded: the model ignores returns, so a large
    cancelled order would otherwise rank them at the top.
    """
    return (
        population.filter("is_at_risk AND clv_capped IS NOT NULL AND monetary > 0")
        .orderBy(F.desc("clv_capped"), "customer_id")
        .limit(targeting.top_targets)
        .selectExpr(
            "row_number() OVER (ORDER BY clv_capped DESC, customer_id) AS target_rank",
            "customer_id",
            "segment",
            "recency_days",
            "frequency",
            "monetary",
            "clv_capped",
        )
    )
