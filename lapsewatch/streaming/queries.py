"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from lapsewatch.sources.tables import table_path, read_table_stream
from lapsewatch.sources.workspace import Workspace
from lapsewatch.streaming import ledger, requests


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed lines into purchase dates, orders, units and revenue per customer."""
    workspace = Workspace.temporary(spark)
    ledger.customer_totals(
        workspace, _read_stream(spark, data_dir, "invoice_lines")
    ).awaitTermination()
    return ledger.get_totals_table(workspace).read()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed lines, returns, non-positive prices and null customers per sales day."""
    workspace = Workspace.temporary(spark)
    ledger.monitor_quality(
        workspace, _read_stream(spark, data_dir, "invoice_lines")
    ).awaitTermination()
    return ledger.get_quality_table(workspace).read()


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table_stream(spark, table_path(data_dir, table), table)
