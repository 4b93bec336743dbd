"""Hand-computed tests for the segment, migration, revenue-at-risk, campaign and country reports."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from patronage.functions.frames import create_literal_table
from patronage.operators import campaigns, countries, migration, segments, value
from patronage.settings import DEFAULT_SETTINGS, Cutoff
from tests.shops import make_classified_df, ledger_row
from tests.support import index_by_key, get_single_row

# Recency, frequency and monetary value, followed by the expected score code and segment. With ten
# distinct values, each quintile bin holds two buyers.
SCORED_CUSTOMERS = [
    (1, 10, 1000, "555", "Champions"),
    (2, 1, 100, "511", "New Customers"),
    (10, 5, 700, "444", "Champions"),
    (20, 4, 900, "435", "Potential Loyalists"),
    (40, 9, 300, "342", "Need Attention"),
    (50, 2, 200, "321", "About To Sleep"),
    (100, 3, 800, "234", "At Risk"),
    (200, 2, 400, "222", "About To Sleep"),
    (300, 5, 500, "143", "Loyal Customers"),
    (400, 1, 600, "113", "Hibernating"),
]
CUSTOMER_VALUE_SCHEMA = (
    "customer_id long, segment string, country string, recency_days int, frequency long, "
    "order_count long, monetary long, predicted_clv_final double",
    [
        (1, "Champions", "Home", 10, 8, 10, 900, 50.0),
        (2, "At Risk", "Home", 90, 3, 4, 60, 140.0),
        (3, "Hibernating", "Home", 200, 1, 2, -20, 40.0),
        (4, "About To Sleep", "Isle", 91, 1, 1, 30, 0.0),
        (5, "Need Attention", None, 50, 3, 3, 20, None),
        (6, "New Customers", None, 5, 1, 1, 10, 10.0),
    ],
)


@pytest.fixture(scope="module")
def population(spark):
    schema, rows = CUSTOMER_VALUE_SCHEMA
    return value.with_risk(create_literal_table(spark, rows, schema))


def test_assigns_rfm_scores_and_segments(spark):
    schema = (
        "recency_days int, frequency long, monetary long, code string, label string"
    )
    for row in segments.assign_segments(
        create_literal_table(spark, SCORED_CUSTOMERS, schema)
    ).collect():
        assert (row.rfm_score_code, row.segment) == (row.code, row.label)
        assert row.rfm_score_sum == sum(map(int, row.code))


def test_returning_buyer_shifts_other_buyers_to_lower_segments(spark):
    rows = [ledger_row(str(n), f"2011-0{n}-01 10:00", n) for n in range(1, 6)]
    lines_df = make_classified_df(
        spark, [*rows, ledger_row("9", "2011-09-01 10:00", 1, price=25)]
    )
    june_df, december_df = (
        migration.compute_segments_as_of(lines_df, Cutoff(date(2011, m, 9)))
        for m in (6, 12)
    )

    migration_df = migration.build_migration_table(june_df, december_df)

    assert sorted(
        migration_df.select("customer_id", "segment_t1", "segment_t2").collect()
    ) == [
        (1, "Hibernating", "Potential Loyalists"),
        (2, "About To Sleep", "Hibernating"),
        (3, "About To Sleep", "About To Sleep"),
        (4, "New Customers", "About To Sleep"),
        (5, "New Customers", "New Customers"),
    ]
    cells = {
        tuple(row[:2]): row[2:]
        for row in migration.transition_matrix(migration_df).collect()
    }
    assert len(cells) == 3 * 4
    assert cells["Hibernating", "Potential Loyalists"] == (1, 35, 100, 20)
    assert cells["New Customers", "Hibernating"] == (0, 0, 0, 0)
    assert (
        index_by_key(migration.compute_stay_rates(migration_df), "segment")["ALL"][
            "stay_pct"
        ]
        == 40
    )


def test_revenue_at_risk(population):
    """The 99th percentile of the predicted CLVs (0, 10, 40, 50, 140) is 50 + 0.96 * 90."""
    assert list(
        get_single_row(value.revenue_at_risk(population)).values()
    ) == pytest.approx(
        [
            1000,
            4,
            400 / 6,
            90,
            9,
            3,
            75,
            240,
            180,
            75,
            136.4,
            176.4,
            236.4,
            17640 / 236.4,
        ]
    )


def test_campaign_roi_and_top_targets(spark, population):
    """Only buyer 2 reaches 88.2, the third quartile of the capped at-risk CLVs (0, 40, 136.4)."""
    scenarios_df = campaigns.build_scenario_table(spark, [0.25], Decimal(5))
    results = sorted(campaigns.campaign_returns(population, scenarios_df).collect())
    assert [list(map(float, row[4:])) for row in results] == [
        pytest.approx([6, 30, 44.1, 14.1, 0.47]),
        pytest.approx([4, 20, 44.1, 24.1, 1.205]),
        pytest.approx([1, 5, 34.1, 29.1, 5.82]),
    ]
    assert [row.customer_id for row in campaigns.top_targets(population).collect()] == [
        2,
        4,
    ]


def test_country_summary_groups_small_and_null_countries(population):
    """Buyers with a null country are grouped as "Other" even when they meet the minimum count."""
    reporting = replace(DEFAULT_SETTINGS.reporting, min_country_buyers=2)
    summary_df = countries.country_summary(
        countries.with_country_group(population, reporting)
    )
    assert {row[0]: list(map(float, row[1:])) for row in summary_df.collect()} == {
        "Home": pytest.approx(
            [3, 16, 940, 58.75, 100, 4, 940 / 3, 200 / 3, 100, 230 / 3]
        ),
        "Other (small sample, <2 customers)": pytest.approx(
            [3, 5, 60, 12, 146 / 3, 5 / 3, 20, 200 / 3, 200 / 3, 5]
        ),
    }
