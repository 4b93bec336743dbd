from datetime import date
from decimal import Decimal

import pytest

from patronage import load_settings
from patronage.plans import segment_jobs, value_jobs
from patronage.settings import DEFAULT_SETTINGS, Cutoff, SegmentRule
from tests.support import index_by_key, get_expected_rows

TWO_SEGMENTS_TOML = """
[scoring]
bins = 3
segments = ["Big", "Small"]
core_segments = ["Big"]
catch_all = "Small"
rules = [{ segment = "Big", m_min = 3 }]

[targeting]
at_risk_segments = ["Small"]
cost_per_contact = 0.35
"""


def test_config_file_and_overrides_change_only_specified_keys(tmp_path):
    (tmp_path / "shop.toml").write_text(TWO_SEGMENTS_TOML)
    overrides = ["scoring.bins=4", "lifetime.cutoff.whole_day=true", "model.alpha=50"]

    settings = load_settings(str(tmp_path / "shop.toml"), overrides)

    assert (settings.scoring.bins, settings.model.alpha) == (4, 50.0)
    assert settings.scoring.rules == (SegmentRule("Big", m_min=3),)
    assert settings.targeting.cost_per_contact == Decimal("0.35")
    assert settings.lifetime.cutoff == Cutoff(date(2011, 6, 30), whole_day=True)
    assert settings.ledger == DEFAULT_SETTINGS.ledger


@pytest.mark.parametrize(
    ("override", "complaint"),
    [
        ("scoring.binz=4", "no setting named binz"),
        ("scoring.bins='4'", "scoring.bins cannot be"),
        ("scoring.bins=1", "at least two bins"),
        ("scoring.catch_all='Rest'", "missing from the display order"),
        ("ledger.bad_debt_codes='B'", "must be a list"),
        ("model.r=0", "must be positive"),
    ],
)
def test_invalid_override_raises_descriptive_error(override, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_settings(overrides=[override])


def test_reports_use_custom_segments(spark, awkward):
    settings = load_settings(overrides=[TWO_SEGMENTS_TOML])
    segment_stats = index_by_key(
        segment_jobs.segment_revenue(spark, awkward, settings=settings), "segment"
    )
    (risk,) = value_jobs.revenue_at_risk(spark, awkward, settings=settings).collect()
    assert segment_stats["Big"]["pct_of_customers"] == pytest.approx(100 / 3, abs=0.5)
    assert risk.at_risk_population_size == segment_stats["Small"]["customers"]


def test_one_time_buyer_clv_uses_single_purchase_value_when_enabled(spark, awkward):
    settings = load_settings(overrides=["targeting.value_single_purchases=true"])
    actual = index_by_key(
        value_jobs.customer_value(spark, awkward, settings=settings), "customer_id"
    )
    baseline = index_by_key(get_expected_rows(awkward, "customer_value"), "customer_id")
    assert baseline[7]["predicted_clv_final"] == 0
    assert actual[7]["predicted_clv_final"] == pytest.approx(
        50 * baseline[7]["predicted_purchases"]
    )
