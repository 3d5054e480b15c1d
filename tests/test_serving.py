"""Tests for risk tiers, the stored tier table and serving readiness checks."""

from pathlib import Path

import pytest
from lapsewatch.serving.tiers import filter_high_risk_customers, with_tiers
from lapsewatch.settings import TierSettings
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import collect_sorted_rows

SERVING_TABLES = {
    "scores": "model_scores",
    "vectors": "item_vectors",
    "lines": "invoice_lines",
}


def make_churn_scores(spark, scores):
    return create_dataframe(
        spark, enumerate(scores), "customer_id bigint, p_churn double"
    )


def test_score_at_threshold_is_assigned_to_higher_tier(spark):
    tiers = [
        row[2:]
        for row in collect_sorted_rows(
            with_tiers(make_churn_scores(spark, [0.85, 0.7, 0.5, 0.4, 0.1]))
        )
    ]
    assert tiers == [
        ("high", 20),
        ("high", 20),
        ("medium", 10),
        ("medium", 10),
        ("low", 0),
    ]


def test_tier_thresholds_are_configurable(spark):
    strict_settings = TierSettings(high_from=0.9, medium_from=0.6)
    tiers = collect_sorted_rows(
        with_tiers(make_churn_scores(spark, [0.5, 0.85, 0.95]), strict_settings)
    )
    assert [row[2] for row in tiers] == ["low", "medium", "high"]
    with pytest.raises(ValueError, match="medium tier"):
        TierSettings(high_from=0.3)


@pytest.mark.parametrize(("count", "kept"), [(1, 1), (16, 4), (20, 4), (36, 8)])
def test_score_at_quantile_threshold_is_high_risk(spark, count, kept):
    assert (
        filter_high_risk_customers(
            make_churn_scores(spark, [n / 37 for n in range(count)])
        ).count()
        == kept
    )
