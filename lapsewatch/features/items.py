"""Product features at each cutoff, and the product catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    desc,
    log1p,
    row_number,
    struct,
)

from lapsewatch.ledger.windows import Windows
from lapsewatch.operators.joins import lookup
from lapsewatch.operators.skew import HotKeys, hot_keys, apply_per_key
from lapsewatch.sources.scratch import materialize

ITEM_KEY = ["window_name", "stock_code"]


def compute_item_totals(
    lines: DataFrame, windows: Windows, valid_lines: DataFrame | None = None
) -> DataFrame:
    """Compute order count, customer count, mean line price and revenue per window and product.

    ``lines`` must be clean. Duplicates do not affect the distinct counts, so those are computed
    from ``valid_lines`` when provided.
    """
    history_filter = "FILTER (WHERE {window.in_history})"
    monetary_measures = {
        "item_avg_price": f"try_divide(double(sum(price) {history_filter}), count(*) {history_filter})",
        "item_total_revenue": f"cast(sum(revenue) {history_filter} AS decimal(38,2))",
    }
    amounts = windows.aggregate(
        windows.any_history(lines), ["stock_code"], monetary_measures
    )
    history_lines = windows.any_history(lines if valid_lines is None else valid_lines)
    hot_orders, hot_customers = hot_keys(history_lines, ["invoice"], ["customer_id"])

    def count_distinct_per_item(hot: HotKeys, output_column: str) -> DataFrame:
        first_purchases = apply_per_key(
            history_lines,
            hot,
            lambda df: windows.firsts(df, "stock_code", *hot.columns),
        )
        return (
            windows.history(first_purchases)
            .groupBy(*ITEM_KEY)
            .agg(count("*").alias(output_column))
        )

    # Every product has customers; a left join lets Spark prune it when their count is not selected.
    return (
        count_distinct_per_item(hot_orders, "item_n_orders")
        .join(
            count_distinct_per_item(hot_customers, "item_n_customers").hint("merge"),
            ITEM_KEY,
            "left",
        )
        .join(amounts.hint("merge"), ITEM_KEY)
        .withColumn("item_log_orders", log1p("item_n_orders"))
        .drop("feature_end", "label_end")
    )


def with_popularity_rank(totals: DataFrame) -> DataFrame:
    """Add ``pop_rank``, the dense rank by descending order count within each window."""
    totals = materialize(totals)
    # Counts summing to at most N have under sqrt(2N) distinct values, so one task can rank them.
    rank_window = Window.partitionBy("window_name").orderBy(desc("item_n_orders"))
    distinct_counts = totals.select("window_name", "item_n_orders").distinct()
    ranks = distinct_counts.withColumn(
        "pop_rank", row_number().over(rank_window).cast("bigint")
    )
    return lookup(totals, ranks, distinct_counts.columns).select(
        *totals.columns, "pop_rank"
    )


def estimate_item_reach(
    lines: DataFrame, windows: Windows, rsd: float = 0.02
) -> DataFrame:
    """Estimate each product's distinct orders and customers with HyperLogLog sketches.

    Only one fixed-size sketch per product and task is shuffled, regardless of the order count.
    ``rsd`` is the maximum relative standard deviation. Duplicate lines do not affect the result.
    """
    return (
        windows.history(lines)
        .groupBy(*ITEM_KEY)
        .agg(
            approx_count_distinct("invoice", rsd).alias("approx_orders"),
            approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
    )


def build_item_catalog(lines: DataFrame) -> DataFrame:
    """Return each product's description and price, taken from its earliest line."""
    earliest_line = F.min(struct("invoice_date", "invoice", "price", "description"))
    earliest_per_product = lines.groupBy("stock_code").agg(earliest_line.alias("line"))
    return earliest_per_product.select("stock_code", "line.description", "line.price")
