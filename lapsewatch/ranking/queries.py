"""Ranking queries over a data directory's tables, using its stored candidates and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lapsewatch.features.history import History
from lapsewatch.features.items import build_item_catalog
from lapsewatch.ledger.views import Ledger
from lapsewatch.operators.parallel import run_concurrently
from lapsewatch.operators.skew import hot_keys, apply_per_key
from lapsewatch.plans.ledger import create_cleaned_workspace, create_labelled_workspace
from lapsewatch.ranking import factors, prompts
from lapsewatch.serving.tiers import read_live_scores
from lapsewatch.settings import DEFAULTS
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import read_table
from lapsewatch.sources.workspace import Workspace


def interaction_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training purchases with the dense customer and product IDs that factor models need."""
    return factors.with_dense_ids(Ledger.read(spark, data_dir).purchases("train"))


def negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each training purchase, sample four random products that the customer did not buy."""
    return factors.sample_negatives(Ledger.read(spark, data_dir).purchases("train"))


def factorization_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored candidate using customer and product factors learned from purchases."""
    model = factors.fit_factors(Ledger.read(spark, data_dir).purchases("train"))
    candidates = _read_candidates(spark, data_dir).select(
        "customer_id", "retrieval_rank", "stock_code"
    )
    return model.score(candidates)


def rerank_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's LLM reranking prompt from recent purchases and top candidates."""
    ledger = Ledger.read(spark, data_dir)
    catalog = build_item_catalog(ledger.valid)
    return prompts.rerank_prompts(
        ledger.by_customer, catalog, _read_candidates(spark, data_dir)
    )


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_candidates")
