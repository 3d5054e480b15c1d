"""Streaming job that responds to recommendation requests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.operators.joins import lookup
from lapsewatch.plans import names
from lapsewatch.plans.campaign import ServingTables
from lapsewatch.serving.requests import answer
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.increments import AppendTable
from lapsewatch.sources.workspace import Workspace
from lapsewatch.streaming.runner import deduplicate_stream, start_stream

OFFERS_PER_PARTITION = 50_000


def get_responses_table(workspace: Workspace) -> AppendTable:
    """Return the append-only table with one response per processed request."""
    schema = (
        "request_id bigint, customer_id bigint, status string, p_churn double, risk_tier string, "
        "suggested_discount_pct int, "
        "top_products array<struct<stock_code: string, score: double, rank: int>>"
    )
    return AppendTable(workspace, "streamed_responses", schema)


def answer_requests(
    workspace: Workspace,
    requests_df: DataFrame,
    tables: ServingTables,
    trigger_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Append a response to the responses table for each new request.

    Offers for all customers are precomputed before the stream starts, which fails if a serving
    table is missing. They are hash-partitioned by customer ID, so each micro-batch reads only its
    customers' partitions. Processed request IDs are kept in Spark's state store for deduplication.
    """
    tables.check()
    num_partitions = max(math.ceil(tables.live().count() / OFFERS_PER_PARTITION), 1)
    partition_key = pmod(xxhash64("customer_id"), lit(num_partitions))
    partitioned_df = (
        tables.offers(None, settings)
        .withColumn("folder", partition_key)
        .hint("rebalance", "folder")
    )
    offers_df = workspace.write(names.OFFERS, partitioned_df, "folder")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pruned_df = offers_df.filter(
            col("folder").isin(batch_df.agg(collect_set(partition_key)).first()[0])
        )
        matched_df = lookup(
            pruned_df,
            batch_df.select("customer_id").distinct(),
            ["customer_id"],
            "inner",
        )
        get_responses_table(workspace).add(answer(batch_df, matched_df), batch_id)

    deduplicated_df = deduplicate_stream(requests_df, "request_id")
    return start_stream(
        workspace, "answer_requests", deduplicated_df, process_batch, trigger_interval
    )
