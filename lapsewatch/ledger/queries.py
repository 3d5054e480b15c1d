"""Ledger queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.ledger import labels, profile
from lapsewatch.ledger.views import Ledger
from lapsewatch.ledger.windows import last_day
from lapsewatch.plans import ledger as jobs
from lapsewatch.sources.tables import read_table
from lapsewatch.sources.workspace import Workspace

COMPARED_HORIZONS = (30, 60, 90, 180)


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated purchases with revenue, excluding guest orders, returns and fees."""
    return jobs.store_clean_lines(
        Workspace.temporary(spark), Ledger.read(spark, data_dir).raw
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean lines and a churn label for each known customer in each window."""
    return jobs.label_customers(
        Workspace.temporary(spark), Ledger.read(spark, data_dir).raw
    )


def rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates, sizes and churn rates of the train, val and test windows."""
    ledger = Ledger.read(spark, data_dir)
    return labels.summarize_windows(ledger.by_customer, ledger.windows).drop("churned")


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers eligible to churn: those with a purchase before each window's cutoff."""
    ledger = Ledger.read(spark, data_dir)
    return labels.active_customers(ledger.valid, ledger.windows)


def label_period_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each customer bought per label period, the ground truth for rankers."""
    ledger = Ledger.read(spark, data_dir)
    return labels.get_label_period_purchases(ledger.valid, ledger.windows)


def churn_rates_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's churn rate for four candidate horizons, to help choose one."""
    lines_df = Ledger.read(spark, data_dir).valid
    return labels.compute_churn_by_horizon(
        lines_df, last_day(lines_df), COMPARED_HORIZONS
    )


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ledger's row count, date range, nulls, returns and non-positive prices."""
    return profile.profile_data_quality(Ledger.read(spark, data_dir).raw)


def cleaning_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows remain after cleaning and how many each rule drops."""
    return profile.compute_cleaning_yield(Ledger.read(spark, data_dir).raw)


def daily_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean lines per calendar day."""
    return profile.count_daily_lines(Ledger.read(spark, data_dir).clean)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by clean line count, with their share of the total."""
    return profile.rank_top_countries(Ledger.read(spark, data_dir).clean)


def customer_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue per customer over the whole ledger."""
    return profile.customer_totals(Ledger.read(spark, data_dir).by_customer)


def customer_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, units and revenue per customer, with exact percentiles."""
    return profile.compute_activity_distribution(
        customer_activity_totals(spark, data_dir)
    )


def customer_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale histograms of orders, units and revenue per customer."""
    return profile.compute_activity_histogram(customer_activity_totals(spark, data_dir))


def merge_exports_into_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean ledger, then insert the export lines that are not already present."""
    workspace = jobs.create_cleaned_workspace(spark, data_dir)
    jobs.merge_exports(workspace, read_table(spark, data_dir, "export_lines"))
    return jobs.get_clean_table(workspace).read()


def refresh_labels_after_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the churn labels, merge the exports, and refresh the labels for the shifted windows."""
    workspace = jobs.create_labelled_workspace(spark, data_dir)
    jobs.merge_exports(workspace, read_table(spark, data_dir, "export_lines"))
    return jobs.refresh_labels(workspace)
