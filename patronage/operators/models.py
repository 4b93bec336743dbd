"""Fit both lifetime-value models by unpenalized maximum likelihood on all calibration customers.

BG/NBD (Fader, Hardie and Lee, 2005) models purchase frequency and churn. Gamma-Gamma (Fader and
Hardie, 2013) models spend per purchase day. In both, the gamma-function terms depend only on the
number of repeat purchase days, x. Those terms are computed on the driver from the histogram of x,
whose size is bounded by the number of calendar days; all other terms are aggregated in Spark.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from patronage.errors import CheckFailed, log
from patronage.functions.columns import aliased_columns
from patronage.functions.frames import materialize, create_literal_table
from patronage.functions.likelihood import (
    LikelihoodPoint,
    RowLikelihood,
    maximise,
    standard_errors,
    make_likelihood_evaluator,
)
from patronage.session import run_concurrently
from patronage.settings import ModelParameters

PURCHASE_MODEL = "bgnbd"
SPEND_MODEL = "gamma_gamma"

_PURCHASES = RowLikelihood(
    parameters=("r", "alpha", "a", "b"),
    helpers={
        "age": "alpha + t",
        "seen": "alpha + tx",
        "stays": "b + greatest(x - 1, 0)",
        # Log odds that the customer has churned, and the partial derivative for each parameter.
        "odds_r": "log1p((t - tx) / seen)",
        "odds_alpha": "(r + x) * (1 / age - 1 / seen)",
        "odds_a": "1 / a",
        "odds_b": "-1 / stays",
        "odds": "ln(a / stays) + (r + x) * odds_r",
        "gone": "IF(x > 0, 1 / (1 + exp(-odds)), 0)",
        "doubt": "gone * (1 - gone)",
    },
    value="IF(x > 0, greatest(odds, 0) + log1p(exp(-abs(odds))), 0)"
    " - r * log1p(t / alpha) - x * ln(age)",
    derivatives={
        ("r",): "gone * odds_r - log1p(t / alpha)",
        ("alpha",): "gone * odds_alpha + r / alpha - (r + x) / age",
        ("a",): "gone * odds_a",
        ("b",): "gone * odds_b",
        ("r", "r"): "doubt * odds_r * odds_r",
        ("r", "alpha"): "doubt * odds_r * odds_alpha + gone * (1 / age - 1 / seen)"
        " + 1 / alpha - 1 / age",
        ("r", "a"): "doubt * odds_r * odds_a",
        ("r", "b"): "doubt * odds_r * odds_b",
        ("alpha", "alpha"): "doubt * odds_alpha * odds_alpha - r / alpha / alpha"
        " + (r + x) * (gone / seen / seen + (1 - gone) / age / age)",
        ("alpha", "a"): "doubt * odds_alpha * odds_a",
        ("alpha", "b"): "doubt * odds_alpha * odds_b",
        ("a", "a"): "(doubt - gone) * odds_a * odds_a",
        ("a", "b"): "doubt * odds_a * odds_b",
        ("b", "b"): "(doubt + gone) * odds_b * odds_b",
    },
)

_SPEND = RowLikelihood(
    parameters=("p", "q", "v"),
    helpers={
        "total": "x * m + v",
        "by_p": "-x * log1p(v / (x * m))",
        "by_q": "-log1p(x * m / v)",
    },
    value="p * by_p + q * by_q - ln(m)",
    derivatives={
        ("p",): "by_p",
        ("q",): "by_q",
        ("v",): "q / v - (p * x + q) / total",
        ("p", "v"): "-x / total",
        ("q", "v"): "1 / v - 1 / total",
        ("v", "v"): "(p * x + q) / total / total - q / v / v",
    },
)

MODEL_OF = dict.fromkeys(_PURCHASES.parameters, PURCHASE_MODEL)
MODEL_OF |= dict.fromkeys(_SPEND.parameters, SPEND_MODEL)


@dataclass(frozen=True)
class ModelFit:
    """A fitted model. If the fit did not converge, the estimates are where the optimizer stopped."""

    model: str
    estimates: dict[str, float]
    std_errors: dict[str, float]
    log_likelihood: float
    n_customers: int
    n_repeat: int
    converged: bool


@dataclass(frozen=True)
class LifetimeFit:
    """The purchase and spend models, fitted on the same calibration data."""

    purchases: ModelFit
    spend: ModelFit

    @property
    def parameters(self) -> ModelParameters:
        """The combined parameter estimates used for scoring."""
        return ModelParameters(**self.purchases.estimates, **self.spend.estimates)

    @property
    def converged(self) -> bool:
        """Whether both fits converged to a finite maximum."""
        return self.purchases.converged and self.spend.converged


def fit_purchase_model(calibration: DataFrame) -> ModelFit:
    """Fit BG/NBD, grouping identical histories so that scan size is bounded by the date range."""
    histories = materialize(
        calibration.selectExpr("frequency_cal AS x", "recency_cal AS tx", "t_cal AS t")
        .groupBy("x", "tx", "t")
        .agg(*aliased_columns(buyers="count(*)"))
    )
    model = _ModelSpec(
        PURCHASE_MODEL,
        _PURCHASES,
        _purchase_count_terms,
        "t",
        _get_purchase_initial_params,
    )
    return _fit_model(model, histories)


def fit_spend_model(calibration: DataFrame) -> ModelFit:
    """Fit Gamma-Gamma on the customers with repeat purchases of positive value."""
    repeat_customers = materialize(
        calibration.filter("frequency_cal > 0 AND monetary_value_cal > 0").selectExpr(
            "frequency_cal AS x", "monetary_value_cal AS m", "1 AS buyers"
        )
    )
    return _fit_model(
        _ModelSpec(
            SPEND_MODEL, _SPEND, _spend_count_terms, "ln(m)", _get_spend_initial_params
        ),
        repeat_customers,
    )


def fit_models(calibration: DataFrame) -> LifetimeFit:
    """Fit the purchase and spend models concurrently."""
    tasks = (partial(fit, calibration) for fit in (fit_purchase_model, fit_spend_model))
    return LifetimeFit(*run_concurrently(calibration.sparkSession, *tasks))


@dataclass(frozen=True)
class _ModelSpec:
    name: str
    per_row: RowLikelihood
    # Remaining log-likelihood terms, given the distinct x, their customer counts and the parameters.
    count_terms: Callable[[np.ndarray, np.ndarray, np.ndarray], LikelihoodPoint]
    # Initial parameters are derived from the mean of x and the mean of this SQL expression.
    scale: str
    starts: Callable[[float, float], list[tuple]]


def _fit_model(model: _ModelSpec, rows: DataFrame) -> ModelFit:
    param_names = model.per_row.parameters
    totals_by_x = rows.groupBy("x").agg(
        *aliased_columns(n="sum(buyers)", scale=f"sum(buyers * {model.scale})")
    )
    histogram = sorted(totals_by_x.collect())
    if not histogram:
        log.warning("%s has no buyers to be fitted on", model.name)
        return ModelFit(
            model.name, dict.fromkeys(param_names, 1.0), {}, 0.0, 0, 0, converged=False
        )

    x, buyers, scale_sums = np.array(histogram, dtype=float).T
    n = buyers.sum()
    evaluate = make_likelihood_evaluator(
        rows, model.per_row, "buyers", partial(model.count_terms, x, buyers)
    )
    initial_params = model.starts(buyers @ x / n, scale_sums.sum() / n)
    best, converged = maximise(evaluate, initial_params)
    if not converged:
        log.warning("%s has no finite maximum on these %d buyers", model.name, n)
    return ModelFit(
        model.name,
        estimates=dict(zip(param_names, best.parameters.tolist(), strict=True)),
        std_errors=(
            dict(zip(param_names, standard_errors(best).tolist())) if converged else {}
        ),
        log_likelihood=float(best.value),
        n_customers=int(n),
        n_repeat=int(buyers[x > 0].sum()),
        converged=converged,
    )


def _get_purchase_initial_params(mean_x: float, mean_age: float) -> list[tuple]:
    """Return starting points at the mean purchase rate, with moderate, high and low churn."""
    days_per_purchase = (mean_age + 1) / (mean_x + 0.01)
    return [(1, days_per_purchase, a, b) for a, b in ((0.3, 4), (0.3, 0.5), (2, 30))]


def _get_spend_initial_params(_: float, mean_log_spend: float) -> list[tuple]:
    """Return starting points for typical, low between-customer and low within-customer variance."""
    return [
        (p, q, math.exp(mean_log_spend) * q / p)
        for p, q in ((2, 4), (0.5, 1000), (30, 1.5))
    ]


def _purchase_count_terms(
    x: np.ndarray, buyers: np.ndarray, parameters: np.ndarray
) -> LikelihoodPoint:
    """Evaluate ln(Gamma(r+x)/Gamma(r) * Beta(a,b+x)/Beta(a,b)) using one factor per purchase."""
    r, _, a, b = parameters
    tail_counts = (buyers.sum() - np.cumsum(np.bincount(x.astype(int), buyers)))[:-1]
    factors = np.array([[r], [b], [a + b]]) + np.arange(len(tail_counts))
    signed_counts = np.array([[1], [1], [-1]]) * tail_counts
    # Jacobian of the three factors with respect to r, alpha, a and b.
    jacobian = np.array([[1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 1, 1]], dtype=float)
    return LikelihoodPoint(
        parameters,
        value=(signed_counts * np.log(factors)).sum(),
        gradient=jacobian.T @ (signed_counts / factors).sum(axis=1),
        hessian=-jacobian.T
        @ np.diag((signed_counts / factors**2).sum(axis=1))
        @ jacobian,
    )


def _spend_count_terms(
    x: np.ndarray, buyers: np.ndarray, parameters: np.ndarray
) -> LikelihoodPoint:
    """Evaluate ln(Gamma(px+q) / (Gamma(px) * Gamma(q))) with its gradient and Hessian."""
    p, q, _ = parameters
    zeros, ones = np.zeros_like(x), np.ones_like(x)
    value = 0.0
    gradient = np.zeros(3)
    hessian = np.zeros((3, 3))
    for sign, p_coef, q_coef in ((1, x, ones), (-1, x, zeros), (-1, zeros, ones)):
        log_gamma, digamma, trigamma = _log_gamma_with_derivatives(
            p * p_coef + q * q_coef
        )
        jacobian = np.array([p_coef, q_coef, zeros])
        value += sign * buyers @ log_gamma
        gradient += sign * jacobian @ (buyers * digamma)
        hessian += sign * (jacobian * buyers * trigamma) @ jacobian.T
    return LikelihoodPoint(parameters, value, gradient, hessian)


def _log_gamma_with_derivatives(
    z: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-gamma, digamma and trigamma; the derivatives use Stirling's series at z + 16."""
    recurrence_terms = 1 / (z[:, None] + np.arange(16))
    w = 1 / (z + 16)
    digamma = -np.log(w) - w / 2 - w**2 / 12 + w**4 / 120 - w**6 / 252 + w**8 / 240
    trigamma = w + w**2 / 2 + w**3 / 6 - w**5 / 30 + w**7 / 42 - w**9 / 30
    log_gamma = np.array([math.lgamma(value) for value in z])
    return (
        log_gamma,
        digamma - recurrence_terms.sum(axis=1),
        trigamma + (recurrence_terms**2).sum(axis=1),
    )


def summarise_fits(spark: SparkSession, fits: Sequence[ModelFit]) -> DataFrame:
    """Return one row per parameter with its estimate, standard error and 95% confidence interval."""
    estimates = create_literal_table(
        spark,
        [
            (fit.model, name, estimate, fit.std_errors.get(name))
            + (fit.log_likelihood, fit.n_customers, fit.n_repeat, fit.converged)
            for fit in fits
            for name, estimate in fit.estimates.items()
        ],
        "model string, parameter string, estimate double, std_error double,"
        " log_likelihood double, n_customers long, n_repeat long, converged boolean",
    )
    return estimates.selectExpr(
        "model",
        "parameter",
        "estimate",
        "std_error",
        "estimate - 1.96 * std_error AS lower_95",
        "estimate + 1.96 * std_error AS upper_95",
        "log_likelihood",
        "n_customers",
        "n_repeat",
        "n_customers - n_repeat AS n_one_time",
        "converged",
    )


def parameter_table(spark: SparkSession, values: dict[str, float]) -> DataFrame:
    """Return the parameters in their storage schema: ``model``, ``parameter`` and ``value``."""
    rows = [(MODEL_OF[name], name, value) for name, value in values.items()]
    return create_literal_table(
        spark, rows, "model string, parameter string, value double"
    ).coalesce(1)


def read_parameters(table: DataFrame) -> ModelParameters:
    """Read the seven parameters from a stored ``parameter_table``; raise if not ``converged``."""
    rows = table.take(len(MODEL_OF) + 1)
    if sorted(row.parameter for row in rows) != sorted(MODEL_OF):
        raise ValueError(
            f"a model table must hold exactly the parameters {', '.join(MODEL_OF)}"
        )
    if "converged" in table.columns and not all(row.converged for row in rows):
        raise CheckFailed("the fit of the stored model did not converge")
    return ModelParameters(**{row.parameter: row.value for row in rows})
