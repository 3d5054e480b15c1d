"""Churn model queries over a data directory. Models are fitted on the train window only."""

from pyspark.sql import DataFrame, SparkSession
from lapsewatch.features.history import History
from lapsewatch.features.inputs import get_numeric_features, with_flag_columns
from lapsewatch.features.tables import baseline_features, expanded_features
from lapsewatch.ledger.labels import with_labels
from lapsewatch.ledger.views import Ledger
from lapsewatch.ledger.windows import Windows, filter_by_window
from lapsewatch.plans.ledger import create_labelled_workspace
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.workspace import Workspace


def _build_baseline_inputs(
    spark: SparkSession, data_dir: str, *window_names: str
) -> DataFrame:
    ledger = Ledger.read(spark, data_dir)
    features_df = baseline_features(History.of_raw(ledger, *window_names))
    return with_labels(with_flag_columns(features_df), ledger.labels(*window_names))
