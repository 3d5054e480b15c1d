"""Retrieval queries over a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.ledger.views import Ledger
from lapsewatch.operators.skew import hot_keys
from lapsewatch.plans.ledger import create_cleaned_workspace
from lapsewatch.retrieval import sequences
from lapsewatch.retrieval.approximate import retrieve_approximate_candidates
from lapsewatch.serving.tiers import filter_high_risk_customers, read_live_scores
from lapsewatch.settings import DEFAULTS
from lapsewatch.sources.tables import read_table
from lapsewatch.sources.workspace import Workspace


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's train and test sequences in purchase order, one row per entry."""
    ledger = Ledger.read(spark, data_dir)
    (hot_customers,) = hot_keys(ledger.valid, ["customer_id"])
    return sequences.build_purchase_sequences(
        ledger.clean, ledger.windows, hot_customers
    )


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense ID for each product in the training sequences, plus the pad and mask IDs."""
    ledger = Ledger.read(spark, data_dir)
    purchases = sequences.count_training_purchases(ledger.by_customer, ledger.windows)
    return sequences.with_reserved_ids(sequences.build_vocabulary(purchases))


def padded_scoring_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test customer's last 50 in-vocabulary products as a fixed-length ID array."""
    return sequences.build_scoring_inputs(*_load_sequence_inputs(spark, data_dir))


def next_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input and shifted target sequences for training next-item prediction."""
    return sequences.build_next_item_pairs(*_load_sequence_inputs(spark, data_dir))


def masked_last_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training sequence with its last product masked and used as the target."""
    return sequences.build_masked_last_pairs(*_load_sequence_inputs(spark, data_dir))


def _load_sequence_inputs(spark: SparkSession, data_dir: str) -> tuple:
    ledger = Ledger.read(spark, data_dir)
    purchases = sequences.count_training_purchases(ledger.entries, ledger.windows)
    return ledger.entries, ledger.windows, sequences.build_vocabulary(purchases)
