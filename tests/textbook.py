"""Reference statistics and model formulas on plain lists, independent of the library code."""

import math
import statistics
from collections import Counter
from fractions import Fraction
from functools import cache

import numpy as np

_lgamma = np.vectorize(math.lgamma, otypes=[float])


def quantile(values, p) -> Fraction:
    ordered = sorted(map(Fraction, values))
    position = Fraction(str(p)) * (len(ordered) - 1)
    low = ordered[math.floor(position)]
    high = ordered[math.ceil(position)]
    return low + (position % 1) * (high - low)


def mean(values):
    return float(sum(values) / len(values)) if values else None


def median(values):
    return float(quantile(values, 0.5)) if values else None


def average_ranks(values) -> dict:
    ranks, offset = {}, 0
    for value, count in sorted(Counter(values).items()):
        ranks[value] = offset + (count + 1) / 2
        offset += count
    return ranks


def tie_term(values) -> int:
    return sum(t**3 - t for t in Counter(values).values())


def clamp_p_value(p: float) -> float:
    return 0.0 if p < 1e-300 else min(p, 1.0)


def incomplete_beta(x: float, a: float, b: float) -> float:
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - incomplete_beta(1 - x, b, a)
    total, term, k = 0.0, 1.0, 0
    while term > 1e-17 * total:
        total = total + term
        term = term * x * (a + b + k) / (a + 1 + k)
        k = k + 1
    log_scale = math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b)
    return math.exp(log_scale + a * math.log(x) + b * math.log1p(-x) + math.log(total))


def chi_square_tail(statistic: float, dof: int) -> float:
    half_stat = max(statistic / 2, 1e-300)
    shapes = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(s * math.log(half_stat) - half_stat - math.lgamma(s + 1))
        for s in shapes
    )
    return series + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0)


def spearman(xs, ys) -> tuple:
    if len(xs) < 3 or len(set(xs)) == 1 or len(set(ys)) == 1:
        return None, None
    rank_x = average_ranks(xs)
    rank_y = average_ranks(ys)
    rho = statistics.correlation([rank_x[x] for x in xs], [rank_y[y] for y in ys])
    return rho, clamp_p_value(incomplete_beta(1 - rho**2, (len(xs) - 2) / 2, 0.5))


@cache
def arrangements(n1: int, n2: int, u: int) -> int:
    if u < 0 or not n1 or not n2:
        return int(u == 0)
    return arrangements(n1 - 1, n2, u - n2) + arrangements(n1, n2 - 1, u)


def mann_whitney(sample1, sample2) -> tuple:
    n1 = len(sample1)
    n2 = len(sample2)
    pooled = [*sample1, *sample2]
    if not n1 or not n2 or len(set(pooled)) == 1:
        return None, None
    ranks = average_ranks(pooled)
    ties = tie_term(pooled)
    n = len(pooled)
    u = sum(ranks[value] for value in sample1) - n1 * (n1 + 1) / 2
    if min(n1, n2) <= 8 and not ties:
        tail_count = sum(
            arrangements(n1, n2, k) for k in range(int(min(u, n1 * n2 - u)) + 1)
        )
        return u, clamp_p_value(2 * tail_count / math.comb(n, n1))
    std = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    return u, clamp_p_value(
        math.erfc((abs(u - n1 * n2 / 2) - 0.5) / std / math.sqrt(2))
    )


def wilcoxon(differences) -> tuple:
    abs_diffs = [abs(d) for d in differences if d]
    n = len(abs_diffs)
    ranks = average_ranks(abs_diffs)
    ties = tie_term(abs_diffs)
    if not n:
        return None, None
    positive_rank_sum = sum(ranks[d] for d in differences if d > 0)
    w = float(min(positive_rank_sum, n * (n + 1) / 2 - positive_rank_sum))
    if n <= 50 and not ties and n == len(differences):
        pmf = np.ones(1)
        for rank in range(1, n + 1):
            pmf = np.convolve(pmf, [0.5, *[0] * (rank - 1), 0.5])
        return w, clamp_p_value(2 * float(pmf[: int(w) + 1].sum()))
    std = math.sqrt(n * (n + 1) * (2 * n + 1) / 24 - ties / 48)
    return w, clamp_p_value(math.erfc((n * (n + 1) / 4 - w) / std / math.sqrt(2)))


def kruskal_wallis(samples) -> tuple:
    pooled = [value for sample in samples for value in sample]
    if len(samples) < 2 or len(set(pooled)) == 1:
        return None, None
    n, ranks = len(pooled), average_ranks(pooled)
    rank_ss = sum(
        sum(ranks[value] for value in sample) ** 2 / len(sample) for sample in samples
    )
    h = (12 / (n * (n + 1)) * rank_ss - 3 * (n + 1)) / (
        1 - tie_term(pooled) / (n**3 - n)
    )
    return h, clamp_p_value(chi_square_tail(h, len(samples) - 1))


def dunn(samples: dict) -> dict:
    """Return both mean ranks and the Bonferroni-adjusted p-value for each ordered group pair."""
    pooled = [value for sample in samples.values() for value in sample]
    n = len(pooled)
    k = len(samples)
    ranks = average_ranks(pooled)
    means = {
        name: mean([ranks[value] for value in sample])
        for name, sample in samples.items()
    }

    def adjusted_p_value(a, b):
        if a == b or len(ranks) == 1:
            return 1.0 if a == b else None
        variance = n * (n + 1) / 12 - tie_term(pooled) / (12 * (n - 1))
        std = math.sqrt(variance * (1 / len(samples[a]) + 1 / len(samples[b])))
        return clamp_p_value(
            math.erfc(abs(means[a] - means[b]) / std / 2**0.5) * k * (k - 1) / 2
        )

    return {
        (a, b): (means[a], means[b], adjusted_p_value(a, b))
        for a in samples
        for b in samples
    }


def levene(samples) -> tuple:
    medians = [quantile(sample, 0.5) for sample in samples]
    deviations = [
        [abs(Fraction(v) - m) for v in s] for s, m in zip(samples, medians, strict=True)
    ]
    ss_within = sum(len(d) * statistics.pvariance(d) for d in deviations)
    k, n = len(samples), sum(map(len, samples))
    if k < 2 or not ss_within:
        return None, None
    grand_mean = sum(map(sum, deviations)) / n
    ss_between = sum(
        len(d) * (statistics.mean(d) - grand_mean) ** 2 for d in deviations
    )
    f = float(ss_between / (k - 1) / (ss_within / (n - k)))
    return f, clamp_p_value(
        incomplete_beta((n - k) / (n - k + (k - 1) * f), (n - k) / 2, (k - 1) / 2)
    )


def purchase_likelihood(parameters, x, tx, t) -> float:
    r, alpha, a, b = parameters
    frequency_term = _lgamma(r + x) + _lgamma(b + x) - _lgamma(a + b + x)
    constant = (
        math.lgamma(a + b) - math.lgamma(r) - math.lgamma(b) + r * math.log(alpha)
    )
    churn_term = np.log(a / (b + np.maximum(x, 1) - 1)) - (r + x) * np.log(alpha + tx)
    mixture_term = np.logaddexp(
        -(r + x) * np.log(alpha + t), np.where(x > 0, churn_term, -np.inf)
    )
    return float((frequency_term + constant + mixture_term).sum())


def spend_likelihood(parameters, x, m) -> float:
    p, q, v = parameters
    frequency_term = (
        _lgamma(p * x + q) - _lgamma(p * x) - math.lgamma(q) + q * math.log(v)
    )
    spend_term = (
        (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(x * m + v)
    )
    return float((frequency_term + spend_term).sum())


def maximise(log_likelihood, initial_params) -> np.ndarray:
    """Maximise the log-likelihood with a derivative-free Nelder-Mead search over log-parameters."""

    def make_vertex(point):
        return -log_likelihood(np.exp(point)), point

    dim = len(initial_params)
    simplex = [
        make_vertex(np.log(initial_params) + step)
        for step in (np.zeros(dim), *np.eye(dim) / 2)
    ]
    for _ in range(3000):
        simplex.sort(key=lambda vertex: vertex[0])
        (best_loss, best_point), (worst_loss, worst_point) = simplex[0], simplex[-1]
        if worst_loss - best_loss < 1e-10:
            break
        centroid = np.mean([point for _, point in simplex[:-1]], axis=0)
        candidates = [
            make_vertex(centroid + k * (centroid - worst_point)) for k in (2, 1, -0.5)
        ]
        simplex[-1] = min(candidates, key=lambda vertex: vertex[0])
        if simplex[-1][0] >= worst_loss:
            simplex = [make_vertex((point + best_point) / 2) for _, point in simplex]
    return np.exp(simplex[0][1])


def standard_errors(log_likelihood, mle) -> np.ndarray:
    steps = np.diag(mle * 1e-3)

    def hessian_entry(i, j):
        terms = (
            s * t * log_likelihood(mle + s * i + t * j)
            for s in (1, -1)
            for t in (1, -1)
        )
        return sum(terms) / (4 * i.sum() * j.sum())

    return np.sqrt(
        np.diag(np.linalg.inv([[-hessian_entry(i, j) for j in steps] for i in steps]))
    )


def predictions(parameters, x, tx, t, m, horizon=162) -> dict:
    """Evaluate the published BG/NBD and Gamma-Gamma formulas, with 2F1 terms in log space."""
    r, alpha, a, b, p, q, v = map(float, parameters)
    churn_odds = a / (b + x - 1) * ((alpha + t) / (alpha + tx)) ** (r + x) if x else 0
    c = a + b + x - 1
    z = horizon / (alpha + t + horizon)
    k = np.arange(1, 2000 + 40 * horizon)
    # Multiply the hypergeometric series by c to cancel c from its denominators.
    log_first_term = math.log((r + x) * (b + x) * z) + (r + x) * math.log1p(-z)
    log_ratios = np.log((r + x + k) * (b + x + k) * z / ((c + k) * (k + 1)))
    series = (
        c * (1 - z) ** (r + x)
        + np.exp(log_first_term + np.cumsum([0, *log_ratios])).sum()
    )
    purchases = float((c - series) / (a - 1) / (1 + churn_odds))
    order_value = p * (v + x * m) / (p * x + q - 1) if x else None
    return {
        "prob_alive": 1 / (1 + churn_odds),
        "predicted_purchases": purchases,
        "predicted_order_value": order_value,
        "predicted_clv": purchases * order_value if x else None,
        "baseline_clv": x / t * horizon * m if x else None,
    }
