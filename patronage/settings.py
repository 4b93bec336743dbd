"""Code lists, dates and thresholds that configure the analyses.

Settings are immutable and grouped by the stages that use them, so that a refresh can detect which
stored tables a change invalidates.
"""

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, is_dataclass, replace
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path
from typing import Any, get_args, get_origin, get_type_hints


@dataclass(frozen=True)
class ExtractSettings:
    """The raw extracts required for a load, and options for parsing them."""

    sheets: tuple[str, ...] = ("2009-2010", "2010-2011")
    # Field values that are treated as null.
    missing_markers: tuple[str, ...] = ("", "nan")
    # Quoted line breaks force Spark to read each CSV file in a single task. If None, each extract
    # is scanned for them first, and is read as splittable if it has none.
    csv_line_breaks: bool | None = None


@dataclass(frozen=True)
class LedgerRules:
    """Rules for identifying ledger lines that are not regular product sales."""

    cancellation_prefix: str = "C"
    bad_debt_codes: tuple[str, ...] = ("B",)
    # Postage, carriage, discounts, samples, fees, adjustments, donations and test entries.
    non_merchandise_codes: tuple[str, ...] = (
        "POST",
        "DOT",
        "C2",
        "D",
        "S",
        "BANK CHARGES",
        "ADJUST",
        "ADJUST2",
        "AMAZONFEE",
        "CRUK",
        "TEST001",
        "TEST002",
    )
    # Manual entries are real sales and returns, although they do not reference a product.
    hand_keyed_codes: tuple[str, ...] = ("M", "m")
    # Cancellations with these codes count as manual in the breakdown of net-negative buyers.
    manual_return_codes: tuple[str, ...] = ("M",)
    product_code_pattern: str = "[0-9]{5}[A-Za-z]?"
    # Manual entries further apart than this are treated as unrelated. Twelve hours covers a
    # correction posted at closing time without linking orders from consecutive days.
    correction_gap_minutes: int = 720

    @property
    def admin_codes(self) -> tuple[str, ...]:
        """All non-product stock codes."""
        return self.non_merchandise_codes + self.hand_keyed_codes + self.bad_debt_codes


@dataclass(frozen=True)
class SegmentRule:
    """Inclusive bounds on a segment's RFM scores; ``None`` means unbounded."""

    segment: str
    r_min: int | None = None
    r_max: int | None = None
    f_min: int | None = None
    f_max: int | None = None
    m_min: int | None = None
    m_max: int | None = None


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for mapping recency, frequency and monetary value to scores and segments."""

    bins: int = 5
    # Maximum order count for each frequency score except the last, which is unbounded.
    frequency_edges: tuple[int, ...] = (1, 2, 4, 9)
    # The first matching rule wins.
    rules: tuple[SegmentRule, ...] = (
        SegmentRule("Champions", r_min=4, f_min=4, m_min=4),
        SegmentRule("Loyal Customers", f_min=4, m_min=3),
        SegmentRule("Potential Loyalists", r_min=4, f_min=2, f_max=3),
        SegmentRule("New Customers", r_min=4, f_max=1),
        SegmentRule("At Risk", r_max=2, f_min=3),
        SegmentRule("About To Sleep", r_min=2, r_max=3, f_max=2),
        SegmentRule("Hibernating", r_max=1, f_max=2),
    )
    catch_all: str = "Need Attention"
    # All segments in display order, from best to worst.
    segments: tuple[str, ...] = (
        "Champions",
        "Loyal Customers",
        "Potential Loyalists",
        "New Customers",
        "Need Attention",
        "At Risk",
        "About To Sleep",
        "Hibernating",
    )
    core_segments: tuple[str, ...] = ("Champions", "Loyal Customers")
    min_segment_size: int = 10

    def __post_init__(self) -> None:
        if self.bins < 2:
            raise ValueError("scoring needs at least two bins")
        missing_segments = {
            self.catch_all,
            *(rule.segment for rule in self.rules),
        } - set(self.segments)
        if missing_segments:
            raise ValueError(
                f"segments missing from the display order: {sorted(missing_segments)}"
            )


@dataclass(frozen=True)
class VariantSettings:
    """Alternative scoring settings for sensitivity analysis of the segments."""

    bins: int = 4
    snapshot_shifts: tuple[int, ...] = (7, 30)
    cap_quantile: float = 0.99


@dataclass(frozen=True)
class Cutoff:
    """The end of a period: the start of ``day``, or the end of it if ``whole_day`` is set."""

    day: date
    whole_day: bool = False

    @property
    def instant(self) -> datetime:
        """The last timestamp included in the period."""
        return datetime.combine(self.day, time.max if self.whole_day else time.min)


@dataclass(frozen=True)
class CohortSettings:
    """The months and cohorts highlighted in the retention reports."""

    milestones: tuple[int, ...] = (1, 3, 6, 12)
    trend_offsets: tuple[int, ...] = (1, 3)
    holiday_months: tuple[int, ...] = (10, 11, 12)
    curve_cohorts: tuple[date, ...] = (
        date(2009, 12, 1),
        date(2010, 6, 1),
        date(2011, 1, 1),
        date(2011, 6, 1),
    )
    recount_cohort: date = date(2011, 6, 1)
    mature_age_months: int = 12


@dataclass(frozen=True)
class ModelParameters:
    """Parameters for BG/NBD (r, alpha, a, b), with time in days, and Gamma-Gamma (p, q, v).

    The defaults are the pre-fitted model that jobs score with unless they fit their own.
    """

    r: float = 0.7326
    alpha: float = 92.189
    a: float = 0.3111
    b: float = 4.4387
    p: float = 2.6731
    q: float = 3.7755
    v: float = 400.2779

    def __post_init__(self) -> None:
        if not all(value > 0 for value in vars(self).values()):
            raise ValueError(f"model parameters must be positive: {self}")


@dataclass(frozen=True)
class LifetimeSettings:
    """The calibration, prediction and backtest periods for the CLV model."""

    cutoff: Cutoff = Cutoff(date(2011, 6, 30))
    holdout_end: Cutoff = Cutoff(date(2011, 12, 9))
    horizon_days: int = 162
    trial_cutoffs: tuple[date, ...] = (
        date(2010, 12, 31),
        date(2011, 3, 31),
        date(2011, 6, 30),
    )
    # Output directory of a previous fit or refresh. If set, jobs that do not fit a model score
    # with the one stored there instead of the ``model`` settings.
    model_folder: str | None = None


@dataclass(frozen=True)
class TargetingSettings:
    """Criteria for at-risk and high-value buyers, and win-back campaign assumptions."""

    at_risk_segments: tuple[str, ...] = (
        "At Risk",
        "About To Sleep",
        "Hibernating",
        "Need Attention",
    )
    # One-time buyers have no repeat spend, so their predicted value is 0 unless this flag allows
    # their single purchase to be used as a proxy.
    value_single_purchases: bool = False
    cap_quantile: float = 0.99
    high_value_quantile: float = 0.75
    low_alive_probability: float = 0.5
    lapsed_r_score: int = 2
    low_score_sum: int = 6
    high_score_sum: int = 12
    win_back_rates: tuple[float, ...] = (0.1, 0.2, 0.3)
    headline_win_back_rate: float = 0.2
    cost_per_contact: Decimal = Decimal(5)
    top_targets: int = 10


@dataclass(frozen=True)
class SecondOrderSettings:
    """The inclusive range of days after a first order in which a one-time buyer gets an incentive."""

    first_day: int = 30
    last_day: int = 45


@dataclass(frozen=True)
class ReportingSettings:
    """Thresholds for the descriptive reports and audits."""

    active_days: int = 90
    min_country_buyers: int = 30
    top_countries: int = 15
    extreme_buyers: int = 10
    significance: float = 0.05
    tie_out_tolerance: Decimal = Decimal("0.01")
    link_tolerance: Decimal = Decimal(1)
    drift_tolerance: float = 0.01


@dataclass(frozen=True)
class Settings:
    """All settings for a run."""

    extracts: ExtractSettings = ExtractSettings()
    ledger: LedgerRules = LedgerRules()
    scoring: ScoringSettings = ScoringSettings()
    variants: VariantSettings = VariantSettings()
    migration: Cutoff = Cutoff(date(2011, 6, 30))
    cohorts: CohortSettings = CohortSettings()
    lifetime: LifetimeSettings = LifetimeSettings()
    model: ModelParameters = ModelParameters()
    targeting: TargetingSettings = TargetingSettings()
    second_order: SecondOrderSettings = SecondOrderSettings()
    reporting: ReportingSettings = ReportingSettings()


DEFAULT_SETTINGS = Settings()


def load_settings(path: str | None = None, overrides: Iterable[str] = ()) -> Settings:
    """The defaults, changed by a TOML file and then by single lines such as ``scoring.bins=4``."""
    documents = [Path(path).read_text(encoding="utf-8")] if path else []
    settings = DEFAULT_SETTINGS
    for document in (*documents, *overrides):
        settings = _convert_toml_value(
            tomllib.loads(document), Settings, "settings", settings
        )
    return settings


def _convert_toml_value(
    value: Any, target_type: Any, key_path: str, current: Any = None
) -> Any:
    """Convert a TOML value to ``target_type``, taking any omitted fields from ``current``."""
    if is_dataclass(target_type) and isinstance(value, Mapping):
        field_types = get_type_hints(target_type)
        if unknown_keys := sorted(set(value) - set(field_types)):
            raise ValueError(
                f"{key_path} has no setting named {', '.join(unknown_keys)}"
            )
        changes = {
            key: _convert_toml_value(
                item, field_types[key], f"{key_path}.{key}", getattr(current, key, None)
            )
            for key, item in value.items()
        }
        return replace(current, **changes) if current else target_type(**changes)
    if get_origin(target_type) is tuple:
        if not isinstance(value, list):
            raise ValueError(f"{key_path} must be a list, not {value!r}")
        return tuple(
            _convert_toml_value(item, get_args(target_type)[0], key_path)
            for item in value
        )
    if target_type in (float, Decimal) and type(value) in (int, float):
        return target_type(str(value))
    if type(value) not in (get_args(target_type) or (target_type,)):
        raise ValueError(f"{key_path} cannot be {value!r}")
    return value
