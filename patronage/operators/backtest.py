"""Backtests of lifetime value predictions against actual purchases after the cutoff."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import significance
from patronage.functions.columns import (
    date_literal,
    money_sum,
    aliased_columns,
    percent,
)
from patronage.functions.frames import coalesce_report, union_by_name, fill_missing_keys
from patronage.functions.quantiles import (
    bin_index,
    equal_bin_probabilities,
    exact_quantiles,
    distinct_interior_edges,
)
from patronage.operators import lifetime_value, models, purchase_history
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Cutoff, LifetimeSettings

# The (predicted, actual) column pair used to evaluate each prediction.
_PREDICTIONS = {
    "purchases": ("predicted_purchases", "actual_holdout_orders"),
    "model_clv": ("predicted_clv", "actual_holdout_revenue"),
    "baseline_clv": ("baseline_clv", "actual_holdout_revenue"),
}
_RANKINGS = {
    "model_clv": "predicted_clv",
    "baseline_clv": "baseline_clv",
    "perfect": "actual_holdout_revenue",
}


def build_validation_table(scores: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join each modelled buyer's predictions to their actual holdout orders and revenue."""
    predictions = scores.select(
        "customer_id", "predicted_purchases", "predicted_clv", "baseline_clv"
    )
    return purchase_history.with_actuals(
        predictions, actuals, "actual_holdout_orders", "actual_holdout_revenue"
    )


def backtest_metrics(validation: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, bias and rank correlation per prediction, ignoring null predictions."""
    pair_structs = ", ".join(
        f"named_struct('metric', '{name}', 'x', {predicted}, 'y', {actual})"
        for name, (predicted, actual) in _PREDICTIONS.items()
    )
    pairs = validation.selectExpr(
        "customer_id", f"inline(array({pair_structs}))"
    ).filter("x IS NOT NULL")
    errors = pairs.groupBy("metric").agg(
        *aliased_columns(
            mae="avg(abs(x - y))",
            rmse="sqrt(avg((x - y) * (x - y)))",
            mean_bias="avg(x - y)",
        )
    )
    correlations = significance.spearman_if_testable(pairs, row_id="customer_id")
    metrics = fill_missing_keys(
        errors.join(correlations, "metric"), "metric string", _PREDICTIONS, zero=["n"]
    )
    return metrics.selectExpr(
        "metric AS prediction", "n", "mae", "rmse", "mean_bias", "rho", "p_value"
    )


def decile_capture(validation: DataFrame) -> DataFrame:
    """Compute holdout revenue per decile of repeat buyers; decile 0 has the lowest predictions.

    Ranking by actual revenue gives an upper bound on model performance. Duplicate bin edges are
    merged, so heavily tied data yields fewer than ten deciles.
    """
    buyers = validation.filter("predicted_clv IS NOT NULL")
    compute_decile_edges = partial(
        exact_quantiles, buyers, probabilities=equal_bin_probabilities(10, ends=True)
    )
    predicted_edges, actual_edges = run_concurrently(
        buyers.sparkSession,
        partial(compute_decile_edges, ["predicted_clv", "baseline_clv"]),
        partial(compute_decile_edges, ["actual_holdout_revenue"]),
    )
    edges = predicted_edges | actual_edges
    decile_structs = [
        F.struct(
            F.lit(ranking).alias("ranking"),
            bin_index(column, distinct_interior_edges(edges.get(column, []))).alias(
                "decile"
            ),
        )
        for ranking, column in _RANKINGS.items()
    ]
    deciles = (
        buyers.select("actual_holdout_revenue", F.inline(F.array(*decile_structs)))
        .groupBy("ranking", "decile")
        .agg(
            *aliased_columns(
                customers="count(*)",
                actual_revenue=money_sum("actual_holdout_revenue"),
                zero_revenue_customers="count_if(actual_holdout_revenue = 0)",
            )
        )
    )
    share_cols = {
        f"pct_of_{name}": percent(name, f"sum({name}) OVER (PARTITION BY ranking)")
        for name in ("customers", "actual_revenue")
    }
    return coalesce_report(deciles).withColumns(share_cols)


def check_frequency_value_independence(customers: DataFrame) -> DataFrame:
    """Test the Gamma-Gamma assumption that order value is independent of frequency (one row)."""
    pairs = customers.filter("sale_order_count >= 2").selectExpr(
        "customer_id",
        "0 AS metric",
        "sale_order_count AS x",
        "average_order_value AS y",
    )
    return significance.spearman_if_testable(pairs, row_id="customer_id").agg(
        *aliased_columns(
            n="coalesce(max(n), 0)", rho="max(rho)", p_value="max(p_value)"
        )
    )


def compute_split_sensitivity(
    lines: DataFrame, lifetime: LifetimeSettings = DEFAULT_SETTINGS.lifetime
) -> DataFrame:
    """Return one row per trial cutoff, refitting both models and evaluating on the next horizon."""
    cutoffs = [replace(lifetime.cutoff, day=day) for day in lifetime.trial_cutoffs]
    backtests = (
        partial(_backtest_at_cutoff, lines, cutoff, lifetime.horizon_days)
        for cutoff in cutoffs
    )
    return union_by_name(run_concurrently(lines.sparkSession, *backtests))


def _backtest_at_cutoff(
    lines: DataFrame, cutoff: Cutoff, horizon_days: int
) -> DataFrame:
    holdout_end = replace(cutoff, day=cutoff.day + timedelta(horizon_days))
    calibration = purchase_history.calibration(lines, cutoff)
    fit = models.fit_models(calibration)
    validation = build_validation_table(
        lifetime_value.score(calibration, fit.parameters, horizon_days),
        purchase_history.holdout_actuals(lines, cutoff, holdout_end),
    )
    return validation.agg(
        *aliased_columns(
            cutoff_date=date_literal(cutoff.day),
            n_customers="count(*)",
            actual_orders="coalesce(sum(actual_holdout_orders), 0)",
            predicted_purchases="coalesce(sum(predicted_purchases), 0)",
            purchases_mae="avg(abs(predicted_purchases - actual_holdout_orders))",
            n_repeat="count(baseline_clv)",
            actual_revenue=money_sum(
                "actual_holdout_revenue", "baseline_clv IS NOT NULL"
            ),
            predicted_revenue="coalesce(sum(predicted_clv), 0)",
            model_mae="avg(abs(predicted_clv - actual_holdout_revenue))",
            baseline_mae="avg(abs(baseline_clv - actual_holdout_revenue))",
            converged=F.lit(fit.converged),
        )
    )
