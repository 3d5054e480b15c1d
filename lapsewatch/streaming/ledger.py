"""Streaming jobs for incoming exports and ledger files.

Duplicates can arrive months late, so deduplication state cannot be bounded by a watermark. Each
micro-batch still accesses only part of that history: the stored lines for its dates, or its own
keys in Spark's state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.ledger.cleaning import filter_valid_lines, with_revenue
from lapsewatch.ledger.profile import daily_quality
from lapsewatch.plans.ledger import merge_exports
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.increments import UpsertTable
from lapsewatch.sources.tables import LINE_COLUMNS
from lapsewatch.sources.workspace import Workspace
from lapsewatch.streaming.runner import deduplicate_stream, start_stream

ORDER_KEY = ["customer_id", "invoice"]


def get_totals_table(workspace: Workspace) -> UpsertTable:
    """Return the table of first and last purchase, orders, units and revenue per customer."""
    schema = (
        "customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
        "n_orders bigint, n_items bigint, revenue decimal(38,2)"
    )
    return UpsertTable(workspace, "customer_totals", ["customer_id"], schema)


def get_quality_table(workspace: Workspace) -> UpsertTable:
    """Return the table of daily counts of rows, returns, non-positive prices and null customers."""
    schema = (
        "invoice_day date, raw_rows bigint, returns bigint, nonpositive_prices bigint, "
        "null_customers bigint"
    )
    return UpsertTable(workspace, "daily_quality", ["invoice_day"], schema)


def clean_exports(
    workspace: Workspace,
    export_lines_df: DataFrame,
    trigger_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Merge a stream of export lines into the workspace's clean and quarantine tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_exports(workspace, batch_df, settings, batch_id)

    return start_stream(
        workspace,
        "clean_exports",
        export_lines_df,
        process_batch,
        trigger_interval,
        stateful=False,
    )


def customer_totals(
    workspace: Workspace,
    raw_df: DataFrame,
    trigger_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Incrementally update the customer totals table from a stream of raw ledger rows.

    Each line is exploded into a detail row and a row with only the order key, so one pass
    deduplicates both lines and orders. Only new lines and orders add to the totals, and only the
    affected customers are upserted.
    """
    lines_df = with_revenue(
        filter_valid_lines(raw_df, settings.non_product_codes).select(*LINE_COLUMNS)
    )
    detail_columns = {
        name: when(col("is_line"), col(name))
        for name in lines_df.drop(*ORDER_KEY).columns
    }
    lines_and_orders_df = (
        # Hash descriptions to keep the state small while still distinguishing them.
        lines_df.withColumn("description", unhex(sha2("description", 256)))
        .withColumn("is_line", explode(lit([True, False])))
        .withColumns(detail_columns)
    )
    totals_df = (
        deduplicate_stream(lines_and_orders_df)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            count_if(~col("is_line")).alias("n_orders"),
            F.sum("quantity").alias("n_items"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )
    return start_stream(
        workspace,
        "customer_totals",
        totals_df,
        get_totals_table(workspace).add,
        trigger_interval,
    )


def monitor_quality(
    workspace: Workspace, raw_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily quality table from a stream of raw ledger rows.

    The state is one row per sales day, so no watermark is needed and late rows are always counted.
    """
    upsert_batch = get_quality_table(workspace).add
    return start_stream(
        workspace,
        "daily_quality",
        daily_quality(raw_df),
        upsert_batch,
        trigger_interval,
    )
