"""Campaign and request queries over a data directory's tables, using the deployed model."""

from pyspark.sql import DataFrame, SparkSession
from lapsewatch.serving import tiers
from lapsewatch.settings import DEFAULTS
from lapsewatch.sources.tables import read_table
from lapsewatch.sources.workspace import Workspace


def risk_tier_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each risk tier to size the retention budget."""
    return tiers.count_customers_by_tier(tiers.read_live_scores(spark, data_dir))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20% of customers by churn risk, including ties."""
    high_risk_scores = tiers.filter_high_risk_customers(
        tiers.read_live_scores(spark, data_dir)
    )
    return high_risk_scores.select("customer_id", "p_churn", "threshold")
