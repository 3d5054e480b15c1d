"""Churn labels and label-period purchases for each window."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.times import DAY_OF_SALE
from lapsewatch.ledger.windows import CUSTOMER_KEY, Windows


def build_churn_labels(lines: DataFrame, windows: Windows) -> DataFrame:
    """Label each customer with history: ``churn`` is 1 if the label period has no purchase."""
    active = _aggregate_activity(lines, windows).filter("history_lines > 0")
    return active.selectExpr(
        *CUSTOMER_KEY, "last_purchase_pre", "int(label_lines = 0) AS churn"
    )


def purchase_days(lines: DataFrame) -> DataFrame:
    """Return the latest ``invoice_date`` per customer and day, which yields the same churn labels."""
    by_customer_day = lines.groupBy("customer_id", expr(DAY_OF_SALE).alias("day"))
    return by_customer_day.agg(F.max("invoice_date").alias("invoice_date")).drop("day")


def active_customers(lines: DataFrame, windows: Windows) -> DataFrame:
    """Return the customers who purchased before each window's cutoff and can therefore churn."""
    return build_churn_labels(lines, windows).select(*CUSTOMER_KEY)


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the ``churn`` label on window and customer, dropping unlabeled rows."""
    return df.join(labels.select(*CUSTOMER_KEY, "churn"), CUSTOMER_KEY)


def label_summary(labels: DataFrame) -> DataFrame:
    """Compute the customer count and churn rate for each window."""
    return labels.groupBy("window_name").agg(
        count("*").alias("customers"), avg("churn").alias("churn_rate")
    )


def get_label_period_purchases(lines: DataFrame, windows: Windows) -> DataFrame:
    """Return the distinct products per customer and label period, as recommender ground truth."""
    return windows.label_period(lines).select(*CUSTOMER_KEY, "stock_code").distinct()


def summarize_windows(lines: DataFrame, windows: Windows) -> DataFrame:
    """Report each window's dates, churn, and line and customer counts before and after cutoff."""
    is_active = col("history_lines") > 0
    has_label_purchase = col("label_lines") > 0
    return (
        _aggregate_activity(lines, windows)
        .groupBy("window_name", "feature_end", "label_end")
        .agg(
            F.sum("history_lines").alias("history_lines"),
            F.sum("label_lines").alias("label_lines"),
            count_if(is_active).alias("active_customers"),
            count_if(has_label_purchase).alias("buying_customers"),
            count_if(is_active & ~has_label_purchase).alias("churned"),
        )
        .withColumn("churn_rate", try_divide("churned", "active_customers"))
    )


def compute_churn_by_horizon(
    lines: DataFrame, end_date: date, horizons: Sequence[int]
) -> DataFrame:
    """Compute churn rates for each horizon, using windows ending at ``end_date``."""
    windows = Windows(
        tuple(
            window
            for days in horizons
            for window in Windows.ending(end_date, days).members
        )
    )
    return summarize_windows(lines, windows).select(
        datediff("label_end", "feature_end").alias("horizon_days"),
        "window_name",
        "feature_end",
        col("active_customers").alias("customers"),
        "churned",
        "churn_rate",
    )


def detect_label_changes(
    stored_labels: DataFrame, new_labels: DataFrame, windows: Windows
) -> DataFrame:
    """Return the ``new_labels`` for ``windows`` with ``previous_churn`` and ``change_kind`` added.

    Each label is 'inserted', 'updated' or 'unchanged' relative to ``stored_labels``.
    """
    label = struct("last_purchase_pre", "churn")
    previous_label = col("was")
    change_kind = (
        when(previous_label.isNull(), "inserted")
        .when(previous_label == label, "unchanged")
        .otherwise("updated")
    )
    cutoffs_sql = ", ".join(
        f"'{window.name}', {window.cutoff}" for window in windows.members
    )
    previous_df = stored_labels.select(*CUSTOMER_KEY, label.alias("was"))
    return new_labels.join(previous_df, CUSTOMER_KEY, "left").select(
        *CUSTOMER_KEY,
        expr(f"map({cutoffs_sql})[window_name] AS feature_end"),
        "last_purchase_pre",
        "churn",
        previous_label["churn"].alias("previous_churn"),
        change_kind.alias("change_kind"),
    )


def _aggregate_activity(lines: DataFrame, windows: Windows) -> DataFrame:
    measures = {
        "last_purchase_pre": "max(invoice_date) FILTER (WHERE {window.in_history})",
        "history_lines": "count_if({window.in_history})",
        "label_lines": "count_if({window.in_label_period})",
    }
    return windows.aggregate(lines, ["customer_id"], measures)
