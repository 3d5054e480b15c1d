"""End-to-end pipelines over the tables in a data directory."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.ledger.windows import CUSTOMER_KEY, filter_by_window
from lapsewatch.operators.parallel import run_concurrently
from lapsewatch.plans import ledger, names
from lapsewatch.plans.ledger import create_cleaned_workspace, create_labelled_workspace
from lapsewatch.plans.update import update_actions
from lapsewatch.serving.tiers import TIER_COLUMNS, select_live_scores, read_live_scores
from lapsewatch.settings import DEFAULTS, RankingSettings, Settings
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import read_table, table_path
from lapsewatch.sources.workspace import Workspace

# Input features of the ranker that is saved for scoring future candidates and for serving.
SERVING_INPUTS = (
    "score",
    "log_score",
    "inv_rank",
    "retrieval_rank",
    "p_churn",
    "recency_days",
    "frequency",
    "monetary",
    "item_log_orders",
    "item_avg_price",
)


def retrain_after_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exports, refresh downstream tables and return test customers' features and actions."""
    workspace = create_labelled_workspace(spark, data_dir)
    ledger.merge_exports(workspace, read_table(spark, data_dir, "export_lines"))
    actions = update_actions(workspace, read_table(spark, data_dir, "item_vectors"))
    activity_cols = ["recency_days", "frequency", "monetary", "orders_last_90d"]
    return (
        filter_by_window(ledger.refresh_labels(workspace), "test")
        .join(workspace.read(names.BASELINE_FEATURES), CUSTOMER_KEY)
        .join(actions, "customer_id")
        .select(
            "customer_id",
            "feature_end",
            "churn",
            *activity_cols,
            *TIER_COLUMNS,
            "top_products"
        )
    )
