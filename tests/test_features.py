"""Tests for features against hand-computed values, target encoding and sketch-based counts."""

import math
from datetime import date
from functools import partial
from statistics import mean

import numpy as np
import pytest

from lapsewatch.features import grains, queries
from lapsewatch.features.history import History
from lapsewatch.features.inputs import get_numeric_features, with_flag_columns
from lapsewatch.features.tables import (
    baseline_features,
    build_feature_sets,
    expanded_features,
)
from lapsewatch.ledger.cleaning import clean_lines
from lapsewatch.ledger.windows import Windows
from lapsewatch.operators.skew import hot_keys
from lapsewatch.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    line,
    get_physical_plan,
    collect_sorted_rows,
    make_table,
)

# The cutoff is 2024-02-01 00:00.
WINDOWS = Windows.ending(date(2024, 2, 11), horizon_days=10, count=1)
PAST_LINES = [
    line(1, "2024-01-02 00:00", "A", "first", quantity=1),
    line(1, "2024-01-02 00:00", "B", "first", quantity=1),
    line(1, "2024-01-24 23:00", "B", "second", quantity=1),
    line(1, "2024-01-25 00:00", "C", "second", quantity=1),
    line(1, "2024-01-31 18:00", "C", "third", quantity=4, country="Bland"),
    line(2, "2024-01-06 09:00", "A"),
]
FUTURE_LINES = [
    line(1, "2024-02-01 00:00", "B", "third", quantity=50),
    line(3, "2024-02-02 10:00"),
]


def history(spark, rows):
    return History.of(clean_lines(make_table(spark, "invoice_lines", rows)), WINDOWS)


def test_expanded_features_match_hand_computed_values(spark):
    repeat_buyer, one_time_buyer = (
        expanded_features(history(spark, PAST_LINES)).orderBy("customer_id").collect()
    )
    expected = {
        "recency_days": 0,
        "tenure_days": 30,
        "orders_last_7d": 2,
        "items_last_7d": 5,
        "unique_skus_last_7d": 1,
        "decay_n_events": sum(
            0.5 ** (age / 30) for age in (30, 30, 7 + 1 / 24, 7, 0.25)
        ),
        "interval_min": 6,
        "interval_max": 22,
        "interval_std": math.sqrt(128),
        "last_gap_over_mean": 6 / 14,
        "basket_revenue_gini": 1 / 6,
        "basket_size_entropy": 1.5 * math.log(2),
        "avg_basket_jaccard": (1 / 3 + 1 / 2) / 2,
        "repeat_sku_rate": 0.4,
        "share_evening": 0.4,
        "share_morning": 0.0,
    }
    assert {name: repeat_buyer[name] for name in expected} == pytest.approx(expected)
    assert (repeat_buyer.last_country, repeat_buyer.country_flags) == (
        "Bland",
        [0, 1, 0, 0, 0, 0, 0, 0],
    )
    assert (
        one_time_buyer.interval_mean,
        one_time_buyer.basket_revenue_std,
        one_time_buyer.repeat_sku_rate,
    ) == (None,) * 3
    assert (
        one_time_buyer.interval_std,
        one_time_buyer.basket_revenue_gini,
        one_time_buyer.basket_size_entropy,
    ) == (0,) * 3
    assert (one_time_buyer.dow_5_share, one_time_buyer.weekend_share) == (1, 1)


@pytest.mark.parametrize(
    ("build", "inputs"), [(baseline_features, 33), (expanded_features, 74)]
)
def test_features_do_not_leak_data_at_or_after_cutoff(spark, build, inputs):
    features_df = build(history(spark, PAST_LINES + FUTURE_LINES))
    assert_same_rows(features_df, build(history(spark, PAST_LINES)))
    assert len(get_numeric_features(with_flag_columns(features_df))) == inputs


def make_materialized_history(spark):
    windows = Windows.ending(date(2024, 2, 8), horizon_days=7, count=2)
    return History.of(
        materialize(history(spark, PAST_LINES + FUTURE_LINES).clean), windows
    )


def lower_hot_key_threshold(monkeypatch):
    monkeypatch.setattr(
        "lapsewatch.features.history.hot_keys", partial(hot_keys, hot_rows=3)
    )


def test_basket_pairs_use_one_shuffle_and_are_unchanged_by_skew_handling(
    spark, monkeypatch
):
    purchase_history = make_materialized_history(spark)
    pairs_df = grains.basket_pairs(purchase_history)
    assert get_physical_plan(pairs_df).count("Exchange") == 1
    assert [
        row[2:] for row in collect_sorted_rows(pairs_df.filter("customer_id = 1"))
    ] == [
        *[(0, 2, 0), (2, 1, 1)],
        *[(0, 2, 0), (2, 1, 1), (2, 2, 1)],
    ]
    lower_hot_key_threshold(monkeypatch)
    assert len(purchase_history.hot_customers().counts) == 1
    assert_same_rows(grains.basket_pairs(purchase_history), pairs_df)


def test_each_grain_aggregates_per_customer_with_one_shuffle(spark):
    purchase_history = make_materialized_history(spark).rolled_up()
    sales_grains = [grains.visits, grains.orders, grains.countries, grains.order_days]
    for grain in [
        *sales_grains,
        grains.revenue_levels,
        grains.rated_products,
        grains.basket_entries,
    ]:
        counts_df = (
            grain(purchase_history).groupBy("window_name", "customer_id").count()
        )
        assert (
            get_physical_plan(counts_df).count("Exchange hashpartitioning") == 1
        ), grain.__name__


def test_features_are_unchanged_by_skew_handling(spark, monkeypatch):
    purchase_history = make_materialized_history(spark)
    expected_dfs = build_feature_sets(purchase_history)
    lower_hot_key_threshold(monkeypatch)
    for actual_df, expected_df in zip(
        build_feature_sets(purchase_history), expected_dfs, strict=True
    ):
        assert_same_rows(actual_df, expected_df)
