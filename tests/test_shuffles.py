"""Test that large tables are shuffled once, while rows are narrow, and task sizes are bounded."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from lapsewatch.features import grains
from lapsewatch.features.families import FeatureFamily
from lapsewatch.features.history import History
from lapsewatch.features.items import compute_item_totals
from lapsewatch.features.tables import build_feature_table
from lapsewatch.operators.skew import hot_keys
from lapsewatch.plans import names
from lapsewatch.plans.ledger import create_labelled_workspace, read_clean_lines
from lapsewatch.plans.update import find_nearest_products
from lapsewatch.serving.tiers import read_live_scores
from lapsewatch.sources.tables import read_table
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def shop(spark, small_dir):
    return create_labelled_workspace(spark, small_dir)


@pytest.fixture(scope="module")
def offers(spark, small_dir):
    """Return the stored candidates and live scores."""
    return read_table(spark, small_dir, "stored_candidates"), read_live_scores(
        spark, small_dir
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each Parquet write during the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_scan_stages(plan):
    """Return the physical plan text for stages that scan files."""
    return "".join(
        stage for stage in plan.split("Exchange hash") if "FileScan" in stage
    )


def count_line_scans(df):
    """Execute the query and count scans of the stored invoice lines in its final plan."""
    df.collect()
    final_plan, _ = get_physical_plan(df).split("== Initial Plan ==")
    return len(re.findall(r"FileScan parquet \[[^]]*sales_month", final_plan))


def test_item_totals_deduplicate_orders_and_buyers_after_shuffle(shop, monkeypatch):
    totals_df = compute_item_totals(*read_clean_lines(shop))
    assert not re.search(
        r"keys=\[stock_code#\d+, ", get_scan_stages(get_physical_plan(totals_df))
    )
    monkeypatch.setitem(hot_keys.__kwdefaults__, "hot_rows", 10)
    assert_same_rows(compute_item_totals(*read_clean_lines(shop)), totals_df)


def test_find_nearest_products_shuffles_lines_once(spark, small_dir, shop, written):
    nearest_df = find_nearest_products(
        shop, read_table(spark, small_dir, "item_vectors")
    )
    assert written.popitem()[1].count("Exchange hash") == 1
    assert (
        nearest_df.count() == nearest_df.filter("size(top_products) = 10").count() > 0
    )


def test_basket_entries_and_pairs_share_one_shuffle(shop):
    measures = {
        grains.orders: {"orders": "count(*)"},
        grains.basket_entries: {"entries": "count(*)"},
        grains.basket_pairs: {"paired": "sum(in_later)"},
    }
    history = History.of(*read_clean_lines(shop)).rolled_up()
    features_df = build_feature_table(
        history, [FeatureFamily(["entries", "paired"], measures)]
    )
    assert count_line_scans(features_df) == 1
    assert "Sort [window_name" not in get_physical_plan(features_df)
    assert {row.entries - row.paired for row in features_df.collect()} == {0}
