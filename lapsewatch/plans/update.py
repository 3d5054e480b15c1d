"""Recurring pipeline that refreshes retention actions after new exports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.operators.parallel import run_concurrently
from lapsewatch.operators.skew import hot_keys
from lapsewatch.plans import campaign, churn, features, ledger, monitoring, report
from lapsewatch.retrieval.search import nearest_lists
from lapsewatch.retrieval.vectors import history_vectors, usable_vectors
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.workspace import Workspace


def update_actions(
    workspace: Workspace, item_vectors: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propagate lines merged or streamed into the clean table through all downstream stages.

    Refreshes the labels, features, drift report, classifier and scores. The stored actions
    recommend the products most similar to each customer's full purchase history. Readers see each
    step's previous output until that step completes.
    """
    ledger.refresh_labels(workspace, settings)
    features.store_baseline_features(workspace, settings)
    recommendations, *_ = run_concurrently(
        workspace.spark,
        [
            lambda: find_nearest_products(workspace, item_vectors, settings),
            lambda: monitoring.check_stored_drift(workspace),
            lambda: churn.retrain_stack(workspace, settings),
        ],
    )
    return campaign.store_actions(
        workspace, report.stack_live_scores(workspace), recommendations, settings
    )


def find_nearest_products(
    workspace: Workspace, item_vectors: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Materialize ``top_products``, the stock codes nearest to each customer's full history."""
    lines, _ = ledger.read_clean_lines(workspace, settings)
    items = usable_vectors(item_vectors, settings.retrieval)
    (hot,) = hot_keys(lines, ["customer_id"])
    query_vectors = history_vectors(lines, items, settings.retrieval, hot=hot).filter(
        "n_known > 0"
    )
    recommendations = nearest_lists(
        query_vectors, items, settings.ranking.list_length, in_place=True
    )
    return materialize(
        recommendations.withColumn("top_products", col("top_products.stock_code"))
    )
