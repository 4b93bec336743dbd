"""Maximum likelihood estimation over a DataFrame using Newton's method.

Each step is one Spark aggregation that sums the log-likelihood and its first and second derivatives
over all rows, for several trial points at once. Only these sums are collected to the driver.
"""

from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.quantiles import sql_number

_MAX_STEPS = 60
# Steps are taken in log space, which keeps the parameters positive.
_MAX_STEP_SIZE = 1.5
# Smaller steps skip the line search: near a maximum, rounding error dominates the improvement in
# log-likelihood, while the derivatives remain reliable.
_TRUSTED_STEP_SIZE = 0.05
_STEP_TOLERANCE = 1e-3
# A parameter about a factor of 1e6 from its initial value is diverging to zero or infinity.
_DIVERGENCE_LIMIT = 14.0
_LINE_SEARCH_SCALES = ((1.0, 0.5, 2.0), (1 / 8, 1 / 64, 1 / 512))
# Relative tolerance within which log-likelihoods are considered equal up to rounding error.
_NOISE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LikelihoodPoint:
    """A parameter vector with its log-likelihood, gradient and Hessian."""

    parameters: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def is_finite(self) -> bool:
        """Whether the log-likelihood and all its derivatives are finite."""
        return all(
            np.isfinite(part).all()
            for part in (self.value, self.gradient, self.hessian)
        )


@dataclass(frozen=True)
class RowLikelihood:
    """Per-row log-likelihood and derivatives, as SQL expressions over columns and parameters."""

    parameters: tuple[str, ...]
    # Common subexpressions; each may reference earlier ones.
    helpers: Mapping[str, str]
    value: str
    # Keyed by one parameter for first derivatives and two for second; omitted entries are 0.
    derivatives: Mapping[tuple[str, ...], str]


LikelihoodEvaluator = Callable[[Sequence[np.ndarray]], list[LikelihoodPoint]]
# A search yields trial parameter vectors and receives the evaluated points through ``send``.
SearchGenerator = Generator[
    list[np.ndarray], list[LikelihoodPoint], tuple[LikelihoodPoint, bool]
]


def make_likelihood_evaluator(
    df: DataFrame,
    likelihood: RowLikelihood,
    weight: str,
    other_terms: Callable[[np.ndarray], LikelihoodPoint],
) -> LikelihoodEvaluator:
    """Build a function that evaluates the weighted log-likelihood at several points in one scan.

    ``other_terms`` computes the terms that do not require scanning ``df``.
    """
    helper_columns = aliased_columns(**likelihood.helpers)
    terms = (likelihood.value, *likelihood.derivatives.values())
    sums = [F.expr(f"sum({weight} * ({term}))") for term in terms]
    indices = [
        tuple(map(likelihood.parameters.index, key)) for key in likelihood.derivatives
    ]

    def build_point(
        parameters: np.ndarray, value: float, *derivatives: float
    ) -> LikelihoodPoint:
        other = other_terms(parameters)
        gradient = np.zeros_like(other.gradient)
        hessian = np.zeros_like(other.hessian)
        for index, total in zip(indices, derivatives, strict=True):
            if len(index) == 1:
                gradient[index] = total
            else:
                hessian[index] = hessian[index[::-1]] = total
        return LikelihoodPoint(
            parameters,
            value + other.value,
            gradient + other.gradient,
            hessian + other.hessian,
        )

    def evaluate(trials: Sequence[np.ndarray]) -> list[LikelihoodPoint]:
        # Pass parameters as generated rows instead of constants so Spark reuses its compiled code.
        trial_structs = ", ".join(
            f"struct({trial_id}, {', '.join(sql_number(float(x)) for x in trial)})"
            for trial_id, trial in enumerate(trials)
        )
        column_names = ", ".join(("trial", *likelihood.parameters))
        totals_df = (
            df.selectExpr("*", f"inline(array({trial_structs})) AS ({column_names})")
            .select("*", *helper_columns)
            .groupBy("trial")
            .agg(*sums)
        )
        return [
            build_point(trials[row.trial], *row[1:])
            for row in sorted(totals_df.collect())
        ]

    return evaluate


def maximise(
    evaluate: LikelihoodEvaluator, starts: Sequence[Sequence[float]]
) -> tuple[LikelihoodPoint, bool]:
    """Return the best point of a multi-start search and whether it converged to a finite maximum.

    A likelihood can have several local maxima regardless of sample size. All searches advance in
    lockstep, so each step takes one scan.
    """
    searches = [_newton_ascent(np.array(start, dtype=float)) for start in starts]
    pending = {search: next(search) for search in searches}
    results = []
    while pending:
        points = iter(
            evaluate([trial for trials in pending.values() for trial in trials])
        )
        for search, trials in list(pending.items()):
            try:
                pending[search] = search.send([next(points) for _ in trials])
            except StopIteration as stop:
                del pending[search]
                results.append(stop.value)
    return max(
        results,
        key=lambda result: result[0].value
        + result[1] * _NOISE_TOLERANCE * abs(result[0].value),
    )


def standard_errors(optimum: LikelihoodPoint) -> np.ndarray:
    """Compute standard errors from the inverse observed information, on the original scale."""
    scale = np.outer(optimum.parameters, optimum.parameters)
    return optimum.parameters * np.sqrt(
        np.diag(np.linalg.inv(-optimum.hessian * scale))
    )


def _newton_ascent(start: np.ndarray) -> SearchGenerator:
    (current,) = yield [start]
    for _ in range(_MAX_STEPS):
        step, is_concave = _newton_step(current)
        step_size = np.abs(step).max()
        if is_concave and step_size < _TRUSTED_STEP_SIZE:
            (current,) = yield [current.parameters * np.exp(step)]
            if step_size < _STEP_TOLERANCE:
                return current, True
            continue
        candidate, has_improved = yield from _line_search(current, step)
        if (
            not has_improved
            or np.abs(np.log(candidate.parameters / start)).max() > _DIVERGENCE_LIMIT
        ):
            break
        current = candidate
    return current, False


def _newton_step(point: LikelihoodPoint) -> tuple[np.ndarray, bool]:
    """Return the Newton step in log space and whether the log-likelihood is locally concave.

    The step is an ascent direction even in non-concave regions.
    """
    gradient = point.parameters * point.gradient
    hessian = point.hessian * np.outer(point.parameters, point.parameters) + np.diag(
        gradient
    )
    eigvals, eigvecs = np.linalg.eigh(-hessian)
    epsilon = 1e-12 * max(np.abs(eigvals).max(), 1.0)
    eigen_step = eigvecs.T @ gradient / np.maximum(np.abs(eigvals), epsilon)
    return eigvecs @ np.clip(eigen_step, -_MAX_STEP_SIZE, _MAX_STEP_SIZE), bool(
        eigvals.min() > epsilon
    )


def _line_search(current: LikelihoodPoint, step: np.ndarray) -> SearchGenerator:
    for scales in _LINE_SEARCH_SCALES:
        trials = yield [current.parameters * np.exp(scale * step) for scale in scales]
        if improved := [
            point for point in trials if point.is_finite and point.value > current.value
        ]:
            return max(improved, key=attrgetter("value")), True
    return current, False
