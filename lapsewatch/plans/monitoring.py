"""Daily drift monitoring and drift-triggered retraining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lapsewatch.evaluation.drift import drift_report, drift_verdict
from lapsewatch.ledger.windows import filter_by_window
from lapsewatch.plans import names
from lapsewatch.plans.churn import retrain_stack
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.workspace import Workspace


def check_drift(
    workspace: Workspace, reference_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Publish a per-feature drift report comparing ``current_df`` with ``reference_df``."""
    return workspace.publish(names.DRIFT_REPORT, drift_report(reference_df, current_df))


def check_stored_drift(workspace: Workspace) -> DataFrame:
    """Check the stored baseline features for drift between the train and test windows."""
    features = workspace.read(names.BASELINE_FEATURES)
    return check_drift(
        workspace,
        filter_by_window(features, "train"),
        filter_by_window(features, "test"),
    )


def retrain_on_drift(workspace: Workspace, settings: Settings = DEFAULTS) -> DataFrame:
    """Record the drift result and, if drift is detected, retrain and replace the stored scores."""
    drift_df = workspace.write(
        names.DRIFT_VERDICT, drift_verdict(check_stored_drift(workspace))
    )
    scored_count = 0
    if drift_df.first().dataset_drift:
        retrain_stack(workspace, settings)
        scored_count = workspace.read(names.scores(names.STACK)).count()
    result_df = drift_df.withColumnRenamed("dataset_drift", "retrained")
    return result_df.withColumn("scored_customers", lit(scored_count).cast("bigint"))
