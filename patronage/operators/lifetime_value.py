"""Predict customer lifetime value from fitted or stored model parameters, without Python UDFs."""

from pyspark.sql import DataFrame

from patronage.functions.frames import lookup_join
from patronage.functions.quantiles import sql_number
from patronage.settings import DEFAULT_SETTINGS, ModelParameters

PREDICTION_COLUMNS = (
    "prob_alive",
    "predicted_purchases",
    "predicted_order_value",
    "predicted_clv",
    "baseline_clv",
)

_OCCASIONS = "(shape * z + 7 * sqrt(shape * z) + 30 * z) * (1 + pace) + 8"

# Expected purchases given that the customer is still alive. The number of purchase opportunities
# within the horizon is negative binomial, and the customer may churn after each purchase. The
# series is summed backwards from a truncation point with a tail probability of about 1e-13:
# ``last`` is the probability that opportunity n is the last one given that it occurs, and ``more``
# is the expected number of purchases after it. This equals the model's standard hypergeometric
# formula, but has no pole at a = 1 and cannot overflow for high-frequency customers.
_AS_SERIES = f"""
    aggregate(
        sequence(int({_OCCASIONS}), 0, -1),
        named_struct('last', 1D, 'more', 0D),
        (later, n) -> named_struct(
            'last', IF(n > 0, later.last / (later.last + z * (shape + (n - 1)) / n), 0D),
            'more', (1 - later.last) * (1 + later.more * (1 - a / (loyalty + n)))),
        start -> start.more)
"""

# The same expectation as an integral over the dropout probability, used when the series would need
# ``_NODES`` terms or more. The trapezoid rule is applied on the log-odds scale, with steps that
# widen away from the mode, which keeps it accurate for beta distributions of any shape.
_NODES = 5000
_AS_INTEGRAL = f"""
    aggregate(
        transform(
            transform(sequence(-{_NODES // 2}, {_NODES // 2}), k -> named_struct(
                'odds', ln(a / (b + x)) + least(sqrt(1 / a + 1 / (b + x)), 1) * sinh(k / 100),
                'width', cosh(k / 100))),
            at -> named_struct(
                'leaves', greatest(1 / (1 + exp(-at.odds)), 1e-200),
                'weight', at.width * exp(
                    a * (least(at.odds, 0) - ln(a / loyalty))
                    - (b + x) * (greatest(at.odds, 0) + ln((b + x) / loyalty))
                    - loyalty * log1p(exp(-abs(at.odds)))))),
        array(0D, 0D),
        (sums, at) -> array(
            sums[0] - at.weight * expm1(-shape * log1p(at.leaves * pace)) / at.leaves,
            sums[1] + at.weight),
        sums -> sums[0] / sums[1])
"""


def score(
    calibration: DataFrame,
    parameters: ModelParameters = DEFAULT_SETTINGS.model,
    horizon_days: int = DEFAULT_SETTINGS.lifetime.horizon_days,
) -> DataFrame:
    """Add ``PREDICTION_COLUMNS`` for the horizon that follows the calibration cutoff.

    Lifetime value is expected purchases times expected spend, without discounting or margin. The
    baseline extrapolates the customer's historical purchase rate and spend. Both require a repeat
    purchase and are null for one-time customers.
    """
    if horizon_days < 0:
        raise ValueError(f"cannot predict {horizon_days} days")
    constants = vars(parameters) | {"h": horizon_days}
    variable_exprs = [
        f"{sql_number(float(value))} AS {name}" for name, value in constants.items()
    ]
    variable_exprs.append("double(frequency_cal) AS x")

    # The series dominates the cost, so evaluate it only for the few distinct input pairs.
    join_keys = ["frequency_cal", "t_cal"]
    purchases_if_alive = (
        calibration.select(join_keys)
        .distinct()
        .selectExpr("*", *variable_exprs)
        .selectExpr(
            "*", "r + x AS shape", "a + b + x AS loyalty", "h / (alpha + t_cal) AS pace"
        )
        .selectExpr("*", "pace / (1 + pace) AS z")
        .selectExpr(
            *join_keys,
            f"IF({_OCCASIONS} < {_NODES}, {_AS_SERIES}, {_AS_INTEGRAL}) AS if_alive",
        )
    )
    inactivity_term = "log1p((t_cal - recency_cal) / (alpha + recency_cal))"
    prob_alive = (
        f"IF(x > 0, 1 / (1 + a / (b + (x - 1)) * exp((r + x) * {inactivity_term})), 1)"
    )
    expected_spend = (
        "IF(x > 0, try_divide(p * (v + x * monetary_value_cal), p * x + q - 1), NULL)"
    )
    return (
        lookup_join(calibration, purchases_if_alive, join_keys)
        .selectExpr("*", *variable_exprs)
        .selectExpr(
            *calibration.columns,
            f"{prob_alive} AS prob_alive",
            f"{prob_alive} * if_alive AS predicted_purchases",
            f"{expected_spend} AS predicted_order_value",
            f"{prob_alive} * if_alive * {expected_spend} AS predicted_clv",
            "IF(x > 0, try_divide(x, t_cal) * h * monetary_value_cal, NULL) AS baseline_clv",
        )
    )
