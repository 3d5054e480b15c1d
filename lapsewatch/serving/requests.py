"""Batch responses to recommendation requests.

Results that depend only on the customer (their *offer*) are computed once. Each request then costs
a lookup and a slice, however many requests target the same customer. A request that cannot be
served gets a status with the reason and never fails the rest of the batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from lapsewatch.features.history import History
from lapsewatch.features.items import build_item_catalog
from lapsewatch.functions.arrays import collect_ordered_list
from lapsewatch.functions.columns import alias_columns
from lapsewatch.operators.joins import SizedTable, lookup
from lapsewatch.operators.parallel import run_concurrently
from lapsewatch.operators.skew import apply_per_key
from lapsewatch.ranking import prompts
from lapsewatch.ranking.pairs import candidate_signals
from lapsewatch.ranking.ranker import Ranker
from lapsewatch.ranking.replies import latest_replies, reply_order
from lapsewatch.retrieval.lists import product_lists, with_products
from lapsewatch.retrieval.search import exact_candidates, nearest_lists
from lapsewatch.retrieval.vectors import history_vectors
from lapsewatch.serving.tiers import TIER_COLUMNS, with_tiers
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.scratch import materialize

DEFAULT_TOP_K = 10
MAX_TOP_K = 50


def filter_requested_customers(
    df: DataFrame, requests: DataFrame, live_scores: DataFrame
) -> DataFrame:
    """Filter ``df`` to scored customers with at least one valid request."""
    requested_ids = (
        requests.filter(_is_valid_request()).select("customer_id").distinct()
    )
    return lookup(
        df,
        requested_ids.join(live_scores, "customer_id", "left_semi"),
        ["customer_id"],
        "inner",
    )


def retrieve_offers(
    live_scores: DataFrame,
    queries: DataFrame,
    items: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each scored customer's tier and, if they have an embedding, the nearest ``items``."""
    return _build_offers(
        live_scores,
        nearest_lists(queries.filter("n_known > 0"), items, MAX_TOP_K),
        settings,
    )


def build_ranked_responses(
    requests: DataFrame,
    live_scores: DataFrame,
    history: History,
    items: DataFrame,
    ranker: Ranker,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one response per distinct request, with retrieved products ordered by the ranker.

    A request that sets ``use_llm_reranker`` also gets a reranking ``prompt``.
    """
    customer_lines = filter_requested_customers(history.clean, requests, live_scores)
    hot_customers = history.hot_customers()

    def retrieve_and_rank() -> DataFrame:
        queries = history_vectors(
            customer_lines, items, settings.retrieval, hot=hot_customers
        )
        candidates = exact_candidates(
            queries.filter("n_known > 0"), items, MAX_TOP_K, in_place=True
        )
        feature_names = (*ranker.cues, *ranker.traits)
        features = candidate_signals(
            materialize(candidates), history, live_scores, inputs=feature_names
        )
        return ranker.rerank(features, MAX_TOP_K)

    tasks = [
        retrieve_and_rank,
        lambda: SizedTable.of(build_item_catalog(history.lines)),
    ]
    rank = col("final_rank")
    products = collect_ordered_list(
        struct("stock_code", "retrieval_rank", "score", "rank_score"), rank
    )
    prompt_entry = when(
        rank < settings.prompts.offer_length, prompts.format_candidate_entry()
    )
    recent_purchases = apply_per_key(
        customer_lines,
        hot_customers,
        lambda df: prompts.recent_purchases(df, settings.prompts),
    )
    recommendations = (
        lookup(*run_concurrently(requests.sparkSession, tasks), ["stock_code"])
        .groupBy("customer_id")
        .agg(
            products.alias("top_products"),
            collect_ordered_list(prompt_entry, rank).alias("entries"),
        )
        .join(recent_purchases, "customer_id")
    )
    prompt = when(col("use_llm_reranker"), prompts.prompt(_take_top_k("entries")))
    payload = {"top_products": _take_top_k("top_products"), "prompt": prompt}
    return _build_responses(
        requests, _build_offers(live_scores, recommendations, settings), payload
    )


def answer(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Build one response per distinct request, with the offer's first ``top_k`` products."""
    return _build_responses(
        requests, offers, {"top_products": _take_top_k("top_products")}
    )


def build_responses_from_candidates(
    requests: DataFrame,
    live_scores: DataFrame,
    candidates: DataFrame,
    replies: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one response per distinct request from precomputed candidates.

    A request that sets ``use_llm_reranker`` is ``reranked`` using the customer's latest LLM reply,
    if that reply can be parsed.
    """
    recommendations = product_lists(with_products(candidates), MAX_TOP_K)
    offers = _build_offers(live_scores, recommendations, settings).join(
        latest_replies(replies), "customer_id", "left"
    )
    should_rerank = (
        col("use_llm_reranker").eqNullSafe(True) & col("reply_codes").isNotNull()
    )
    reranked_products = reply_order(
        F.slice(_take_top_k("top_products"), 1, settings.prompts.offer_length)
    )
    products = when(should_rerank, reranked_products).otherwise(
        _take_top_k("top_products")
    )
    return _build_responses(
        requests, offers, {"reranked": should_rerank, "top_products": products}
    )


def _build_offers(
    live_scores: DataFrame, recommendations: DataFrame, settings: Settings
) -> DataFrame:
    tiers = with_tiers(live_scores, settings.tiers).select("customer_id", *TIER_COLUMNS)
    return tiers.join(recommendations, "customer_id", "left")


def _take_top_k(array_col: str) -> Column:
    return F.slice(array_col, 1, greatest("top_k", lit(0)))


def _is_valid_request() -> Column:
    top_k = coalesce("top_k", lit(DEFAULT_TOP_K))
    return col("customer_id").isNotNull() & top_k.between(1, MAX_TOP_K)


def _build_responses(
    requests: DataFrame, offers: DataFrame, payload: dict[str, Column]
) -> DataFrame:
    distinct_requests = requests.dropDuplicates(["request_id"]).fillna(
        {"top_k": DEFAULT_TOP_K}
    )
    status = (
        when(~_is_valid_request(), "invalid")
        .when(col("p_churn").isNull(), "unknown_customer")
        .when(col("top_products").isNull(), "no_history")
        .otherwise("ok")
    )
    payload = {name: col(name) for name in TIER_COLUMNS} | payload
    payload_if_ok = {
        name: when(col("status") == "ok", value) for name, value in payload.items()
    }
    responses = lookup(
        distinct_requests, offers, ["customer_id"], source=requests
    ).withColumn("status", status)
    return responses.select(
        "request_id", "customer_id", "status", *alias_columns(payload_if_ok)
    )
