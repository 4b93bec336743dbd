"""Validate model fits against a derivative-free optimizer and predictions against the published formulas."""

from collections import defaultdict
from dataclasses import astuple, replace
from datetime import date, datetime, time, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage import CheckFailed
from patronage.functions.frames import create_literal_table
from patronage.operators import lifetime_value, models
from patronage.plans import lifetime_jobs, value_jobs
from patronage.settings import DEFAULT_SETTINGS, ModelParameters
from tests import brute_force, textbook
from tests.shops import ledger_row, write_shop
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_expected_rows,
    is_close,
    collect_rows,
)

CUTOFF = datetime(2011, 6, 30)
HISTORY_SCHEMA = (
    "frequency_cal long, recency_cal int, t_cal int, monetary_value_cal double"
)
HISTORY_COLUMNS = ("frequency_cal", "recency_cal", "t_cal", "monetary_value_cal")
TOLERANCE = 1e-3


def build_purchase_histories(sales, cutoff, excluded_sales=()) -> dict:
    """Return (x, tx, T, m) and the first-day purchase value for each modelled buyer."""
    sales = [
        (row["customer_id"], row["invoice_ts"], row["line_value"]) for row in sales
    ]
    first_month = f"{min(invoice_ts for _, invoice_ts, _ in sales):%Y-%m}"
    censored_ids = {
        customer
        for customer, invoice_ts, _ in sales
        if f"{invoice_ts:%Y-%m}" == first_month
    }
    for sale in excluded_sales:
        sales.remove(sale)
    daily_spend_by_customer = defaultdict(lambda: defaultdict(int))
    for customer, invoice_ts, value in sales:
        if invoice_ts <= cutoff and customer not in censored_ids:
            daily_spend_by_customer[customer][invoice_ts.date()] += value
    histories = {}
    for customer, daily_spend in daily_spend_by_customer.items():
        first_day, *repeat_days = sorted(daily_spend)
        recency_and_age = (max(daily_spend) - first_day).days, (
            cutoff.date() - first_day
        ).days
        monetary_value = textbook.mean([daily_spend[day] for day in repeat_days]) or 0.0
        histories[customer] = (
            len(repeat_days),
            *recency_and_age,
            monetary_value,
        ), float(daily_spend[first_day])
    return histories


def build_likelihoods(histories) -> tuple:
    x, tx, t, m = np.array([history for history, _ in histories.values()]).T
    return (
        partial(textbook.purchase_likelihood, x=x, tx=tx, t=t),
        partial(textbook.spend_likelihood, x=x[x > 0], m=m[x > 0]),
    )


def compute_reference_predictions(histories) -> dict:
    purchase_likelihood, spend_likelihood = build_likelihoods(histories)
    estimates = *textbook.maximise(
        purchase_likelihood, [1, 50, 1, 3]
    ), *textbook.maximise(spend_likelihood, [2, 3, 300])
    return {
        customer: dict(zip(HISTORY_COLUMNS, history, strict=True))
        | textbook.predictions(estimates, *history)
        for customer, (history, _) in histories.items()
    }


def make_scoring_settings(store):
    return replace(
        DEFAULT_SETTINGS,
        lifetime=replace(DEFAULT_SETTINGS.lifetime, model_folder=store.root),
    )


@pytest.fixture(scope="module")
def sales(awkward):
    return get_expected_rows(awkward, "purchases")


@pytest.mark.parametrize("shop", ["awkward", "sample"])
@pytest.mark.parametrize(
    ("job", "model", "start"),
    [
        (lifetime_jobs.bgnbd_fit, 0, [1, 50, 1, 3]),
        (lifetime_jobs.gamma_gamma_fit, 1, [2, 3, 300]),
    ],
)
def test_fit_matches_maximum_likelihood_estimate(
    request, spark, shop, job, model, start
):
    data_dir = request.getfixturevalue(shop)
    likelihood = build_likelihoods(
        build_purchase_histories(get_expected_rows(data_dir, "purchases"), CUTOFF)
    )[model]
    mle = textbook.maximise(likelihood, start)

    rows = collect_rows(job(spark, data_dir))

    assert [row["estimate"] for row in rows] == pytest.approx(mle, rel=TOLERANCE)
    std_errors = textbook.standard_errors(likelihood, mle)
    assert [row["std_error"] for row in rows] == pytest.approx(
        std_errors, rel=TOLERANCE
    )
    for row in rows:
        assert row["converged"]
        assert row["n_customers"] == len(likelihood.keywords["x"])
        assert row["log_likelihood"] == pytest.approx(likelihood(mle), rel=1e-10)
        assert row["upper_95"] - row["estimate"] == pytest.approx(
            1.96 * row["std_error"]
        )
        assert row["estimate"] - row["lower_95"] == pytest.approx(
            1.96 * row["std_error"]
        )


def test_model_matches_reference_predictions_and_supports_rescoring(
    spark, awkward, sales, store
):
    predictions = compute_reference_predictions(build_purchase_histories(sales, CUTOFF))

    fitted_df = lifetime_jobs.clv_model(spark, awkward, output_dir=store.root)

    expected = [
        {"customer_id": c, **row, "converged": True} for c, row in predictions.items()
    ]
    assert_same_rows(fitted_df, expected, TOLERANCE)
    rescored_df = lifetime_jobs.clv_scores(
        spark, awkward, settings=make_scoring_settings(store)
    )
    assert_same_rows(rescored_df, fitted_df.select(rescored_df.columns))
    fit_summary = index_by_key(store.read("model_fit"), "parameter")
    assert fit_summary["r"]["n_one_time"] == sum(
        row["frequency_cal"] == 0 for row in expected
    )
    assert fit_summary["r"]["n_repeat"] == fit_summary["p"]["n_customers"]


def test_net_model_excludes_sales_cancelled_on_or_before_cutoff(spark, awkward, sales):
    cancelled_sales = [
        (row["customer_id"], row["sale_ts"], abs(row["quantity"]) * row["sale_price"])
        for row in brute_force.return_matching(awkward)
        if row["match_status"] == "matched" and row["invoice_ts"] <= CUTOFF
    ]
    expected = [
        {
            "customer_id": customer,
            "removed_value": sum(
                value
                for sale_customer, _, value in cancelled_sales
                if sale_customer == customer
            ),
            **{
                key: row[key]
                for key in (*HISTORY_COLUMNS, "predicted_purchases", "predicted_clv")
            },
            "converged": True,
        }
        for customer, row in compute_reference_predictions(
            build_purchase_histories(sales, CUTOFF, cancelled_sales)
        ).items()
    ]

    actual = collect_rows(lifetime_jobs.clv_net_of_returns(spark, awkward))

    assert_same_rows(actual, expected, TOLERANCE)
    assert 11 not in index_by_key(
        actual, "customer_id"
    ), "a reversed order alone makes no buyer"


def test_rolling_cutoff_scores_all_buyers_except_first_cohort(spark, awkward, sales):
    histories = build_purchase_histories(sales, datetime(2012, 3, 1))
    predictions = compute_reference_predictions(histories)

    rows = index_by_key(lifetime_jobs.clv_rolling_cutoff(spark, awkward), "customer_id")

    expected_segments = {
        row["customer_id"]: row["segment"]
        for row in get_expected_rows(awkward, "rfm_segments")
    }
    assert {
        customer: row["segment"] for customer, row in rows.items()
    } == expected_segments
    for customer, row in rows.items():
        if customer not in predictions:
            expected_coverage = "no_prediction"
            expected_clv = None
        elif predictions[customer]["frequency_cal"]:
            expected_coverage = "full_bgnbd_gammagamma"
            expected_clv = predictions[customer]["predicted_clv"]
        else:
            expected_coverage = "approximated_single_purchase"
            expected_clv = (
                predictions[customer]["predicted_purchases"] * histories[customer][1]
            )
        assert row["clv_coverage"] == expected_coverage
        assert is_close(row["predicted_clv_final"], expected_clv, TOLERANCE)


def test_each_split_is_fitted_and_evaluated_independently(spark, awkward, sales):
    expected = []
    for cutoff_date in DEFAULT_SETTINGS.lifetime.trial_cutoffs:
        cutoff = datetime.combine(cutoff_date, time.min)
        predictions = compute_reference_predictions(
            build_purchase_histories(sales, cutoff)
        )
        holdout_orders, holdout_revenue = defaultdict(set), defaultdict(int)
        for sale in sales:
            if cutoff < sale["invoice_ts"] <= cutoff + timedelta(162):
                holdout_orders[sale["customer_id"]].add(sale["invoice"])
                holdout_revenue[sale["customer_id"]] += sale["line_value"]
        repeat_buyers = {
            c: row for c, row in predictions.items() if row["frequency_cal"]
        }
        purchase_errors = [
            abs(row["predicted_purchases"] - len(holdout_orders[c]))
            for c, row in predictions.items()
        ]
        model_mae, baseline_mae = (
            textbook.mean(
                [
                    abs(row[column] - float(holdout_revenue[c]))
                    for c, row in repeat_buyers.items()
                ]
            )
            for column in ("predicted_clv", "baseline_clv")
        )
        expected.append(
            {
                "cutoff_date": cutoff_date,
                "n_customers": len(predictions),
                "actual_orders": sum(len(holdout_orders[c]) for c in predictions),
                "predicted_purchases": sum(
                    row["predicted_purchases"] for row in predictions.values()
                ),
                "purchases_mae": textbook.mean(purchase_errors),
                "n_repeat": len(repeat_buyers),
                "actual_revenue": sum(holdout_revenue[c] for c in repeat_buyers),
                "predicted_revenue": sum(
                    row["predicted_clv"] for row in repeat_buyers.values()
                ),
                "model_mae": model_mae,
                "baseline_mae": baseline_mae,
                "converged": True,
            }
        )

    assert_same_rows(
        lifetime_jobs.clv_split_sensitivity(spark, awkward), expected, TOLERANCE
    )


def test_fitted_model_beats_baseline_on_holdout_revenue(spark, sample):
    settings = replace(
        DEFAULT_SETTINGS,
        lifetime=replace(DEFAULT_SETTINGS.lifetime, trial_cutoffs=(date(2011, 3, 31),)),
    )
    (row,) = collect_rows(
        lifetime_jobs.clv_split_sensitivity(spark, sample, settings=settings)
    )
    assert row["model_mae"] < row["baseline_mae"]
    assert row["predicted_purchases"] == pytest.approx(row["actual_orders"], rel=0.15)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (lifetime_jobs.bgnbd_fit, 4),
        (lifetime_jobs.gamma_gamma_fit, 3),
        (lifetime_jobs.clv_model, 0),
        (lifetime_jobs.clv_net_of_returns, 0),
        (lifetime_jobs.clv_rolling_cutoff, 0),
        (lifetime_jobs.clv_split_sensitivity, 3),
    ],
)
def test_fits_do_not_converge_on_empty_input(spark, empty, job, rows):
    assert [row["converged"] for row in collect_rows(job(spark, empty))] == [
        False
    ] * rows


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(0, 0, age, 0.0) for age in range(50)], id="nobody returns"),
        pytest.param(
            [(x, 30 * x, 30 * x, 20.0) for x in range(1, 20)], id="all are alike"
        ),
    ],
)
def test_likelihood_without_finite_maximum_is_reported(spark, caplog, rows):
    calibration_df = create_literal_table(spark, rows, HISTORY_SCHEMA)
    fit = models.fit_models(calibration_df)
    assert not fit.purchases.converged and not fit.spend.converged
    assert "no finite maximum" in caplog.text
    assert len(
        collect_rows(lifetime_value.score(calibration_df, fit.parameters))
    ) == len(rows)


def test_scaling_monetary_value_only_scales_v(spark, sales):
    rows = [history for history, _ in build_purchase_histories(sales, CUTOFF).values()]
    calibration_df = create_literal_table(spark, rows, HISTORY_SCHEMA)
    scaled_df = calibration_df.withColumn(
        "monetary_value_cal", F.col("monetary_value_cal") * 1e6
    )
    base_estimates, scaled_estimates = (
        models.fit_spend_model(df).estimates for df in (calibration_df, scaled_df)
    )
    assert scaled_estimates == pytest.approx(
        base_estimates | {"v": base_estimates["v"] * 1e6}, rel=1e-6
    )


@pytest.mark.parametrize(
    ("history", "alive", "purchases", "spend"),
    [
        ((0, 0, 100, 0.0), 1, 0.59210986, None),
        ((5, 300, 400, 300.0), 0.88063815, 1.60821711, 314.703727),
        ((200, 500, 510, 1000.0), 0.95777644, 49.80306369, 996.826328),
        ((1, 97, 170, 21535.9), 0.89018400, 0.91481559, 10761.956676),
    ],
)
def test_scores_match_known_values(spark, history, alive, purchases, spend):
    (row,) = lifetime_value.score(
        create_literal_table(spark, [history], HISTORY_SCHEMA)
    ).collect()
    assert is_close(row.prob_alive, alive, 1e-7)
    assert is_close(row.predicted_purchases, purchases, 1e-7)
    assert is_close(row.predicted_order_value, spend, 1e-7)


@pytest.mark.parametrize(
    ("parameters", "horizon"),
    [
        (ModelParameters(), 1),
        (ModelParameters(), 3650),
        (ModelParameters(a=0.2, b=0.3), 162),
        (ModelParameters(a=0.25, b=0.75), 162),
        (ModelParameters(a=900.0, b=40_000.0), 162),
        (ModelParameters(r=200.0, alpha=400.0), 162),
        (ModelParameters(r=0.1, alpha=1.5), 162),
    ],
)
def test_scores_match_reference_for_edge_cases(spark, parameters, horizon):
    rows = [(0, 0, 0, 0.0), (1, 1, 1, 5.0), (3, 10, 700, 5.0), (700, 700, 700, 5.0)]
    scored_df = lifetime_value.score(
        create_literal_table(spark, rows, HISTORY_SCHEMA), parameters, horizon
    )
    expected = [
        dict(zip(HISTORY_COLUMNS, row, strict=True))
        | textbook.predictions(astuple(parameters), *row, horizon)
        for row in rows
    ]
    assert_same_rows(scored_df, expected, 1e-8)


def test_scores_are_continuous_at_closed_form_singularity(spark):
    buyers_df = create_literal_table(spark, [(4, 100, 200, 5.0)], HISTORY_SCHEMA)
    (at_singularity,) = lifetime_value.score(
        buyers_df, ModelParameters(a=1.0)
    ).collect()
    near_singularity = textbook.predictions(
        astuple(ModelParameters(a=1.00001)), 4, 100, 200, 5.0
    )
    assert at_singularity.predicted_purchases == pytest.approx(
        near_singularity["predicted_purchases"], rel=1e-4
    )


def test_long_inactive_frequent_buyer_scores_zero_not_nan(spark):
    (row,) = lifetime_value.score(
        create_literal_table(spark, [(900, 900, 9000, 5.0)], HISTORY_SCHEMA)
    ).collect()
    assert (row.prob_alive, row.predicted_clv) == (0, 0)


def test_incomplete_parameter_table_raises(spark):
    with pytest.raises(ValueError, match="exactly the parameters"):
        models.read_parameters(
            models.parameter_table(spark, {"p": 1.0, "q": 2.0, "v": 3.0})
        )


def test_fit_is_invariant_to_duplicating_all_buyers(spark):
    """The likelihood for these buyers has a local maximum but no finite global maximum."""
    frequency_spend_pairs = [
        (2, 62),
        (2, 212),
        (30, 106),
        (2, 217),
        (1, 193),
        (30, 94),
        (1, 204),
        (2, 182),
    ]
    rows = [(x, 40, 50, float(m)) for x, m in frequency_spend_pairs]
    base_fit, duplicated_fit = (
        models.fit_spend_model(create_literal_table(spark, rows * n, HISTORY_SCHEMA))
        for n in (1, 25)
    )
    assert not base_fit.converged and not duplicated_fit.converged
    assert duplicated_fit.log_likelihood / 25 == pytest.approx(base_fit.log_likelihood)
    assert base_fit.log_likelihood == pytest.approx(-44.753, abs=1e-3)


@pytest.mark.parametrize(
    "parameters",
    [
        ModelParameters(),
        ModelParameters(a=1e-6, b=1e-5),
        ModelParameters(a=9e5, b=4e7),
        ModelParameters(r=200.0, alpha=40.0, a=3.0, b=0.01),
        ModelParameters(r=0.1, alpha=1.5),
    ],
)
def test_integral_form_matches_series_expansion(spark, monkeypatch, parameters):
    buyers_df = create_literal_table(
        spark, [(0, 0, 0, 0.0), (3, 10, 700, 5.0), (700, 700, 700, 5.0)], HISTORY_SCHEMA
    )
    series_scores_df = lifetime_value.score(buyers_df, parameters)
    monkeypatch.setattr(lifetime_value, "_AS_SERIES", lifetime_value._AS_INTEGRAL)
    assert_same_rows(
        lifetime_value.score(buyers_df, parameters), series_scores_df, 1e-7
    )


def test_diverged_fit_with_near_zero_alpha_is_reported(
    spark, store, tmp_path, monkeypatch
):
    diverged_fit = models.ModelFit(
        "bgnbd", {"r": 1, "alpha": 1e-9, "a": 2, "b": 3}, {}, 0, 1, 0, False
    )
    monkeypatch.setattr(models, "fit_purchase_model", lambda _: diverged_fit)
    data_dir = write_shop(
        tmp_path, [ledger_row("1", "2010-01-01 10:00", 1), ledger_row("2", CUTOFF, 2)]
    )

    (buyer,) = lifetime_jobs.clv_model(spark, data_dir, output_dir=store.root).collect()

    # As the purchase rate tends to infinity, expected purchases before churn tend to (a + b - 1) / (a - 1).
    assert (buyer.converged, buyer.predicted_purchases) == (False, pytest.approx(4))
    with pytest.raises(CheckFailed, match="did not converge"):
        lifetime_jobs.clv_scores(spark, data_dir, settings=make_scoring_settings(store))


def test_scoring_jobs_agree_when_output_dir_contains_fitted_model(
    spark, awkward, store
):
    fitted_df = lifetime_jobs.clv_model(spark, awkward, output_dir=store.root)
    default_scores = get_expected_rows(awkward, "clv_scores")
    for settings, expected in (
        (DEFAULT_SETTINGS, default_scores),
        (make_scoring_settings(store), collect_rows(fitted_df)),
    ):
        expected_total = sum(row["predicted_clv"] or 0 for row in expected)
        for job, column in (
            (lifetime_jobs.clv_scores, "predicted_clv"),
            (lifetime_jobs.clv_validation, "predicted_clv"),
            (value_jobs.customer_value, "predicted_clv_final"),
        ):
            rows = job(
                spark, awkward, settings=settings, output_dir=store.root
            ).collect()
            assert sum(row[column] or 0 for row in rows) == pytest.approx(
                expected_total
            )
