"""Evaluation queries over the scores and candidates stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.evaluation import classification
from lapsewatch.ledger.labels import with_labels
from lapsewatch.ledger.views import Ledger
from lapsewatch.operators.parallel import run_concurrently
from lapsewatch.plans import monitoring
from lapsewatch.plans.ledger import create_cleaned_workspace, create_labelled_workspace
from lapsewatch.retrieval.sequences import compute_sequence_lengths
from lapsewatch.serving.tiers import DEPLOYED_MODEL, read_live_scores
from lapsewatch.settings import DEFAULTS
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import read_table


def churn_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking, calibration and threshold metrics for each stored model and window."""
    labels_df = Ledger.read(spark, data_dir).labels()
    return classification.compute_score_metrics(
        with_labels(_read_scores(spark, data_dir), labels_df)
    )


def metrics_at_given_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's metrics at the thresholds in the default settings."""
    scored_df = with_labels(
        _read_scores(spark, data_dir), Ledger.read(spark, data_dir).labels()
    )
    return classification.compute_threshold_metrics(scored_df, DEFAULTS.thresholds)


def risk_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model on the top 50%, 20% and 5% of customers by churn risk."""
    labels_df = Ledger.read(spark, data_dir).labels("test")
    return classification.compute_segment_metrics(
        with_labels(read_live_scores(spark, data_dir), labels_df)
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_candidates")
