"""Tail probabilities for test statistics that Spark has already aggregated to a few rows.

Continuous distributions use Apache Commons Math, which ships with Spark. The two exact
distributions are computed from the coefficients of their generating functions.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller p-values lose precision to underflow and are reported as 0.
MIN_P_VALUE = 1e-300


def _call_special_function(function: str, *args: str) -> Column:
    class_name, method = function.split(".")
    all_not_null = " AND ".join(f"({arg}) IS NOT NULL" for arg in args)
    double_args = ", ".join(f"double({arg})" for arg in args)
    call = f"java_method('org.apache.commons.math3.special.{class_name}', '{method}', {double_args})"
    return F.expr(f"CASE WHEN {all_not_null} THEN double({call}) END")


def clamp_p_value(p_value: Column) -> Column:
    """Cap a p-value at 1 and set values below ``MIN_P_VALUE`` to 0, preserving nulls."""
    return F.when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)


def normal_two_sided(z: str) -> Column:
    """Return twice the upper-tail probability of the standard normal distribution at ``z``."""
    return _call_special_function("Erf.erfc", f"({z}) / sqrt(2)")


def chi_square_tail(statistic: str, dof: str) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _call_special_function(
        "Gamma.regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
    )


def f_tail(statistic: str, dof1: str, dof2: str) -> Column:
    """Return the upper-tail probability of the F distribution."""
    x = f"try_divide({dof2}, ({dof2}) + ({dof1}) * ({statistic}))"
    return _call_special_function(
        "Beta.regularizedBeta", x, f"({dof2}) / 2", f"({dof1}) / 2"
    )


def correlation_two_sided(rho: str, n: str) -> Column:
    """Return the two-sided p-value for a correlation of ``n`` pairs.

    Uses Student's t distribution with n - 2 degrees of freedom.
    """
    return _call_special_function(
        "Beta.regularizedBeta", f"(1 - {rho}) * (1 + {rho})", f"({n} - 2) / 2", "0.5"
    )


def signed_rank_exact(n: int, statistic: int) -> float:
    """Return the two-sided p-value for the smaller signed-rank sum of ``n`` untied differences."""
    sum_counts = Counter({0: 1})
    for rank in range(1, n + 1):
        sum_counts = _multiply_by_binomial(sum_counts, rank, +1)
    return min(
        1.0,
        2
        * sum(count for total, count in sum_counts.items() if total <= statistic)
        / 2**n,
    )


def mann_whitney_exact(n1: int, n2: int, u: int) -> float:
    """Return the two-sided p-value of U for untied samples, one of which may be arbitrarily large.

    The number of arrangements for each U is a coefficient of a Gaussian binomial. An extra factor
    of ``1 / (1 - q)`` makes the counts cumulative.
    """
    n_small, n_large = sorted((n1, n2))
    numerator = Counter({0: 1})
    for i in range(1, n_small + 1):
        numerator = _multiply_by_binomial(numerator, n_large + i, -1)
    tail_count = _series_coefficient(
        numerator, [1, *range(1, n_small + 1)], min(u, n1 * n2 - u)
    )
    return min(1.0, 2 * tail_count / math.comb(n1 + n2, n_small))


def _multiply_by_binomial(polynomial: Counter, power: int, sign: int) -> Counter:
    """Multiply a polynomial by ``1 + sign * q**power``."""
    product = Counter(polynomial)
    product.update({exponent + power: sign * c for exponent, c in polynomial.items()})
    return product


def _series_coefficient(numerator: Counter, powers: Sequence[int], k: int) -> int:
    """Return the coefficient of ``q**k`` in ``numerator / prod(1 - q**power)``, in log(k) steps.

    Each step makes the denominator even and halves all exponents (Bostan and Mori, 2021).
    """
    while k:
        for power in powers:
            if power % 2:
                numerator = _multiply_by_binomial(numerator, power, +1)
        powers = [power if power % 2 else power // 2 for power in powers]
        numerator = Counter({e // 2: c for e, c in numerator.items() if e % 2 == k % 2})
        k //= 2
    return numerator[0]
