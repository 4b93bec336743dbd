"""Lazily built, cached intermediate tables of the pipeline from ledger to customer value."""

import threading
from collections.abc import Callable, Collection
from datetime import date
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.frames import materialize
from patronage.operators import (
    backtest,
    cohorts,
    customers,
    lifetime_value,
    purchase_history,
    rfm,
    segments,
    transactions,
    value,
)
from patronage.session import run_concurrently
from patronage.settings import DEFAULT_SETTINGS, Settings
from patronage.sources.stored_model import resolve_model_parameters
from patronage.sources.tables import read_ledger


def read_classified_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the ledger from ``data_dir`` and add each line's transaction type and value."""
    return transactions.classify_lines(read_ledger(spark, data_dir), settings.ledger)


def _locked_cached_property(build: Callable) -> property:
    """Create a thread-safe cached property, using a lock so that it is computed only once."""

    @wraps(build)
    def getter(instance: "Analysis"):
        with instance._locks.setdefault(build, threading.Lock()):
            if build not in instance._built:
                instance._built[build] = build(instance)
            return instance._built[build]

    return property(getter)


class Analysis:
    """Cached intermediate tables of one ledger, for jobs and notebooks that reuse them.

    Ledger lines are scanned without being persisted; per-customer tables shared by several steps
    are checkpointed. The customer table is pruned to the RFM input columns plus ``columns``.
    """

    def __init__(
        self,
        ledger: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        columns: Collection[str] = customers.CUSTOMER_COLUMNS,
    ):
        if unknown_columns := set(columns) - set(customers.CUSTOMER_COLUMNS):
            raise ValueError(
                f"the customer table has no columns {sorted(unknown_columns)}"
            )
        self.ledger = ledger
        self.settings = settings
        self._columns = {*rfm.RFM_INPUT_COLUMNS, *columns}
        self._built = {}
        self._locks = {}

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        columns: Collection[str] = (),
    ) -> "Analysis":
        """Create an analysis of the ledger in ``data_dir``.

        ``columns`` lists any customer columns the job needs beyond the RFM inputs.
        """
        return cls(read_ledger(spark, data_dir), settings, columns)

    def together(self, *property_names: str) -> list:
        """Compute the named properties concurrently and return their values."""
        return run_concurrently(
            self.ledger.sparkSession,
            *(partial(getattr, self, name) for name in property_names),
        )

    @_locked_cached_property
    def lines(self) -> DataFrame:
        """The classified ledger lines."""
        return transactions.classify_lines(self.ledger, self.settings.ledger)

    @_locked_cached_property
    def last_day(self) -> date | None:
        """The date of the latest ledger line."""
        return rfm.last_day(self.ledger)

    @property
    def snapshot(self) -> date | None:
        """The reference date for computing recency."""
        return rfm.get_snapshot_date(self.last_day)

    @_locked_cached_property
    def customers(self) -> DataFrame:
        """The customer table, pruned to the selected columns."""
        return materialize(customers.customer_table(self.lines, self._columns))

    @_locked_cached_property
    def buyers(self) -> DataFrame:
        """Customers with at least one sale, and their recency, frequency and monetary value."""
        return rfm.compute_rfm(*self.together("customers", "snapshot"))

    @_locked_cached_property
    def edges(self) -> segments.Edges:
        """The quantile bin edges for recency and monetary value."""
        return segments.compute_quantile_edges(self.buyers, self.settings.scoring.bins)

    @_locked_cached_property
    def segments(self) -> DataFrame:
        """Buyers with their RFM scores and segment."""
        return segments.assign_segments(self.buyers, self.settings.scoring, self.edges)

    @_locked_cached_property
    def retention(self) -> DataFrame:
        """The retention matrix in long format."""
        activity_df = cohorts.monthly_activity(self.lines)
        return materialize(cohorts.retention_matrix(activity_df, self.last_day))

    @_locked_cached_property
    def calibration(self) -> DataFrame:
        """The purchase histories of modelled buyers as of the cutoff."""
        return purchase_history.calibration(self.lines, self.settings.lifetime.cutoff)

    @_locked_cached_property
    def scores(self) -> DataFrame:
        """CLV predictions from the stored model."""
        model_params = resolve_model_parameters(self.ledger.sparkSession, self.settings)
        return lifetime_value.score(
            self.calibration, model_params, self.settings.lifetime.horizon_days
        )

    @_locked_cached_property
    def validation(self) -> DataFrame:
        """Predictions joined to holdout actuals. Not checkpointed."""
        lifetime_settings = self.settings.lifetime
        actuals_df = purchase_history.holdout_actuals(
            self.lines, lifetime_settings.cutoff, lifetime_settings.holdout_end
        )
        return backtest.build_validation_table(self.scores, actuals_df)

    @_locked_cached_property
    def value(self) -> DataFrame:
        """Buyers with their segment and predicted CLV."""
        input_dfs = self.together("segments", "scores")
        return materialize(value.customer_value(*input_dfs, self.settings.targeting))

    @_locked_cached_property
    def population(self) -> DataFrame:
        """The ``value`` table with the at-risk flag and capped CLV added."""
        return value.with_risk(self.value, self.settings.targeting)
