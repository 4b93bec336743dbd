"""Jobs that fit, apply and backtest the customer lifetime value (CLV) models."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.columns import date_literal
from patronage.functions.frames import materialize
from patronage.operators import (
    backtest,
    lifetime_value,
    models,
    purchase_history,
    returns,
    value,
)
from patronage.operators.lifetime_value import PREDICTION_COLUMNS
from patronage.operators.purchase_history import CALIBRATION_COLUMNS
from patronage.operators.transactions import filter_by_period
from patronage.plans.analysis import Analysis, read_classified_lines
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Cutoff, ModelParameters, Settings
from patronage.sources.store import StageStore
from patronage.sources.stored_model import resolve_model_parameters


def calibration_holdout(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each buyer's purchase days in the calibration and holdout periods."""
    lines_df = read_classified_lines(spark, data_dir, settings)
    return purchase_history.calibration_holdout(lines_df, settings.lifetime)


def holdout_actuals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate actual holdout purchases per buyer, including buyers excluded from the model."""
    lines_df = read_classified_lines(spark, data_dir, settings)
    lifetime_settings = settings.lifetime
    return purchase_history.holdout_actuals(
        lines_df, lifetime_settings.cutoff, lifetime_settings.holdout_end
    )


def _build_fit_report(store: StageStore, fit: models.ModelFit) -> DataFrame:
    store.write(
        f"{fit.model}_parameters", models.parameter_table(store.spark, fit.estimates)
    )
    return models.summarise_fits(store.spark, [fit]).drop("model", "n_one_time")


def bgnbd_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the BG/NBD model of repeat purchases and dropout, and write its parameters."""
    fit = models.fit_purchase_model(Analysis.of(spark, data_dir, settings).calibration)
    return _build_fit_report(StageStore(spark, output_dir), fit)


def gamma_gamma_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the Gamma-Gamma model of spend per purchase day, and write its parameters."""
    fit = models.fit_spend_model(Analysis.of(spark, data_dir, settings).calibration)
    return _build_fit_report(StageStore(spark, output_dir), fit).drop("n_repeat")


def _fit_and_score(
    calibration: DataFrame, settings: Settings
) -> tuple[models.LifetimeFit, DataFrame]:
    fit = models.fit_models(calibration)
    scores_df = lifetime_value.score(
        calibration, fit.parameters, settings.lifetime.horizon_days
    )
    return fit, scores_df.withColumn("converged", F.lit(fit.converged))


def _parameters(
    spark: SparkSession, fit: models.LifetimeFit, cutoff: Cutoff
) -> DataFrame:
    return models.parameter_table(spark, asdict(fit.parameters)).withColumns(
        {"cutoff_date": date_literal(cutoff.day), "converged": F.lit(fit.converged)}
    )


def clv_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit both models, and write their parameters, fit summary and per-buyer predictions."""
    fit, scores_df = _fit_and_score(
        Analysis.of(spark, data_dir, settings).calibration, settings
    )
    return StageStore(spark, output_dir).write_all(
        scores=scores_df.select(
            "customer_id", *CALIBRATION_COLUMNS, *PREDICTION_COLUMNS, "converged"
        ),
        model_parameters=lambda: _parameters(spark, fit, settings.lifetime.cutoff),
        model_fit=lambda: models.summarise_fits(spark, [fit.purchases, fit.spend]),
    )["scores"]


def clv_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score buyers with the stored model, without refitting.

    The parameters are written to the ``scoring_parameters`` output table and read back for scoring.
    """
    analysis = Analysis.of(spark, data_dir, settings)
    store = StageStore(spark, output_dir)

    def write_and_reload_parameters() -> ModelParameters:
        parameters_df = models.parameter_table(
            spark, asdict(resolve_model_parameters(spark, settings))
        )
        return models.read_parameters(store.write("scoring_parameters", parameters_df))

    scoring_inputs = run_concurrently(
        spark, lambda: analysis.calibration, write_and_reload_parameters
    )
    scores_df = lifetime_value.score(*scoring_inputs, settings.lifetime.horizon_days)
    return scores_df.select("customer_id", *PREDICTION_COLUMNS)


def clv_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write per-buyer predictions joined to holdout actuals, along with the backtest metrics."""
    store = StageStore(spark, output_dir)
    validation_df = store.write(
        "validation", Analysis.of(spark, data_dir, settings).validation
    )
    store.write_all(
        backtest_metrics=lambda: backtest.backtest_metrics(validation_df),
        decile_capture=lambda: backtest.decile_capture(validation_df),
    )
    return validation_df


def clv_backtest_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute error and ranking metrics for the model and the naive baseline."""
    return backtest.backtest_metrics(
        materialize(Analysis.of(spark, data_dir, settings).validation)
    )


def decile_capture(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the holdout revenue captured by each decile of predicted value."""
    return backtest.decile_capture(
        materialize(Analysis.of(spark, data_dir, settings).validation)
    )


def frequency_value_independence(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check the Gamma-Gamma assumption that order value is independent of order frequency."""
    customers_df = Analysis.of(
        spark, data_dir, settings, ["average_order_value"]
    ).customers
    return backtest.check_frequency_value_independence(customers_df)


def clv_split_sensitivity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refit and backtest at several cutoffs to measure sensitivity to the calibration/holdout split."""
    lines_df = read_classified_lines(spark, data_dir, settings)
    return backtest.compute_split_sensitivity(lines_df, settings.lifetime)


def clv_net_of_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the models and score buyers, excluding sales already cancelled as of the cutoff."""
    cutoff = settings.lifetime.cutoff
    calibration_lines_df = filter_by_period(
        read_classified_lines(spark, data_dir, settings), cutoff
    )
    reversed_sales_df = materialize(
        returns.get_reversed_sales(returns.match_returns(calibration_lines_df))
    )
    calibration_df = purchase_history.build_calibration_excluding(
        calibration_lines_df, reversed_sales_df, cutoff
    )
    fit, scores_df = _fit_and_score(calibration_df, settings)
    StageStore(spark, output_dir).write(
        "net_model_parameters", _parameters(spark, fit, cutoff)
    )
    return scores_df.select(
        "customer_id",
        "removed_value",
        *CALIBRATION_COLUMNS,
        "predicted_purchases",
        "predicted_clv",
        "converged",
    )


def clv_rolling_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refit on all sales up to the snapshot date, to forecast beyond the observed data.

    Recently acquired buyers are also covered, and one-time buyers are valued by their only purchase.
    """
    analysis = Analysis.of(spark, data_dir, settings)
    store = StageStore(spark, output_dir)
    cutoff = Cutoff(analysis.snapshot or settings.lifetime.cutoff.day)
    segments_df, (fit, scores_df) = run_concurrently(
        spark,
        lambda: analysis.segments,
        lambda: _fit_and_score(
            purchase_history.calibration(analysis.lines, cutoff), settings
        ),
    )
    targeting = replace(settings.targeting, value_single_purchases=True)
    value_df = materialize(value.customer_value(segments_df, scores_df, targeting))
    store.write_all(
        rolling_model_parameters=lambda: _parameters(spark, fit, cutoff),
        rolling_segment_coverage=lambda: value.segment_value_summary(
            value_df, targeting
        ),
    )
    return value_df.select(
        "customer_id",
        "segment",
        "clv_coverage",
        "frequency_cal",
        "predicted_purchases",
        "predicted_clv_final",
        F.lit(fit.converged).alias("converged"),
    )
