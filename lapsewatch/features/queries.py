"""Feature queries over the tables in a data directory. Customer features are per window."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features import families, items, tables
from lapsewatch.features.history import History
from lapsewatch.ledger.labels import with_labels
from lapsewatch.ledger.views import Ledger
from lapsewatch.ledger.windows import Windows, filter_by_window
from lapsewatch.plans import names
from lapsewatch.plans.ledger import create_cleaned_workspace
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.workspace import Workspace


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, monetary value, product diversity and cohort."""
    return tables.build_feature_table(_load_history(spark, data_dir), [families.rfm()])


def horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, revenue, units and distinct products over six lookback horizons."""
    return tables.build_feature_table(
        _load_history(spark, data_dir), [families.lookbacks()]
    )


def decay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed purchase features and recent spend relative to lifetime spend."""
    return tables.build_feature_table(
        _load_history(spark, data_dir), [families.decay()]
    )


def order_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of the intervals between each customer's orders."""
    return tables.build_feature_table(
        _load_history_with_duplicates(spark, data_dir), [families.order_gaps()]
    )


def customer_item_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the popularity and price level of the products each customer bought."""
    ledger = Ledger.read(spark, data_dir)
    return tables.build_feature_table(
        History.of(ledger.stored, ledger.windows), [families.taste()]
    )


def basket_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and variability of each customer's baskets."""
    return tables.build_feature_table(
        _load_history(spark, data_dir).rolled_up(), [families.basket_shape()]
    )


def basket_overlap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repeat purchasing as the overlap between a customer's consecutive baskets."""
    return tables.build_feature_table(
        _load_history_with_duplicates(spark, data_dir), [families.basket_overlap()]
    )


def time_of_purchase_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of purchases by day of week and time of day."""
    return tables.build_feature_table(
        _load_history(spark, data_dir), [families.timing()]
    )


def country_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each customer's latest country against the eight most frequent countries."""
    history = _load_history(spark, data_dir).rolled_up()
    return tables.build_feature_table(history, [tables.build_country_family(history)])


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every numeric expanded feature in the train window, as a sanity check."""
    ledger = Ledger.read(spark, data_dir)
    history = History.of(ledger.stored, ledger.windows.only("train"))
    return tables.summarize_features(materialize(tables.expanded_features(history)))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's orders, customers, price, revenue and popularity rank per cutoff."""
    ledger = Ledger.read(spark, data_dir)
    return items.with_popularity_rank(
        items.compute_item_totals(ledger.clean, ledger.windows, ledger.valid)
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's orders and customers, for ledgers too large for exact counts."""
    ledger = Ledger.read(spark, data_dir)
    return items.estimate_item_reach(ledger.valid, ledger.windows)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative description and price per product."""
    return items.build_item_catalog(Ledger.read(spark, data_dir).valid)


def _load_history(spark: SparkSession, data_dir: str) -> History:
    return History.of_raw(Ledger.read(spark, data_dir))


def _load_history_with_duplicates(spark: SparkSession, data_dir: str) -> History:
    """Load the history without the deduplication shuffle, for families unaffected by duplicates."""
    ledger = Ledger.read(spark, data_dir)
    return History.of(ledger.valid, ledger.windows)
