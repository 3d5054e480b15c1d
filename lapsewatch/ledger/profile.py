"""Data-quality reports and exploratory summaries of the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    log1p,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.columns import alias_columns
from lapsewatch.functions.numbers import sum_where
from lapsewatch.ledger.cleaning import build_cleaning_rules
from lapsewatch.operators.histogram import histogram
from lapsewatch.operators.quantiles import summarize_by_group, unpivot_columns
from lapsewatch.settings import NON_PRODUCT_CODES
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import LINE_COLUMNS

ACTIVITY_MEASURES = ("n_orders", "n_items", "revenue")


def profile_data_quality(raw_df: DataFrame) -> DataFrame:
    """Return a one-row profile of row count, date range, nulls, returns and non-positive prices."""
    counts_df = raw_df.agg(
        count("*").alias("raw_rows"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        *alias_columns(
            {f"null_{name}": count_if(col(name).isNull()) for name in LINE_COLUMNS}
        ),
        *_defect_counts(),
    )
    return counts_df.withColumns(
        {
            "return_rate": try_divide("returns", "raw_rows"),
            "nonpositive_price_rate": try_divide("nonpositive_prices", "raw_rows"),
            "null_customer_rate": try_divide("null_customer_id", "raw_rows"),
        }
    )


def daily_quality(raw_df: DataFrame) -> DataFrame:
    """Count rows, returns, non-positive prices and null customers per day (batch or streaming)."""
    return raw_df.groupBy(_invoice_day()).agg(
        count("*").alias("raw_rows"),
        *_defect_counts(),
        count_if(col("customer_id").isNull()).alias("null_customers"),
    )


def compute_cleaning_yield(
    raw_df: DataFrame, non_product_codes: Sequence[str] = NON_PRODUCT_CODES
) -> DataFrame:
    """Summarize the cleaning yield in one row. Dropped rows count under their first failed rule."""
    rules = build_cleaning_rules(non_product_codes)
    failed_rule = coalesce(
        *[when(rule, None).otherwise(name) for name, rule in rules.items()]
    )
    reason, row_count = col("reason"), col("rows")
    is_valid = reason.isNull()
    # Null out the values of dropped rows so they aggregate to one row per reason before the shuffle.
    counts_df = (
        raw_df.withColumn("reason", failed_rule)
        .groupBy(
            reason,
            *alias_columns({name: when(is_valid, col(name)) for name in LINE_COLUMNS}),
        )
        .agg(count("*").alias("rows"))
    )
    raw_rows = coalesce(F.sum(row_count), lit(0))
    return counts_df.agg(
        raw_rows.alias("raw_rows"),
        *alias_columns(
            {f"dropped_{name}": sum_where(reason == name, row_count) for name in rules}
        ),
        sum_where(is_valid, row_count - 1).alias("dropped_repeats"),
        count_if(is_valid).alias("clean_rows"),
        try_divide(count_if(is_valid), raw_rows).alias("kept_share"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("stock_code").alias("products"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def count_daily_lines(lines_df: DataFrame) -> DataFrame:
    """Count invoice lines per calendar day, omitting days with no lines."""
    return lines_df.groupBy(_invoice_day()).agg(count("*").alias("n_lines"))


def rank_top_countries(lines_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by line count, with their 1-based rank and share of all lines."""
    counts_df = materialize(
        lines_df.groupBy("country").agg(count("*").alias("n_lines"))
    )
    total_lines = counts_df.agg(F.sum("n_lines")).scalar()
    entry = struct((-col("n_lines")).alias("order"), "country", "n_lines")
    return (
        _select_top_countries(counts_df, limit)
        .agg(sort_array(collect_list(entry)).alias("leaders"))
        .select(posexplode("leaders").alias("position", "leader"))
        .select(
            (col("position") + 1).alias("country_rank"),
            "leader.country",
            "leader.n_lines",
        )
        .withColumn("line_share", col("n_lines") / total_lines)
    )


def get_top_country_names(sales_df: DataFrame, limit: int) -> list[str]:
    """Return the names of the top ``limit`` countries by total ``n_lines``, in descending order."""
    counts_df = sales_df.groupBy("country").agg(F.sum("n_lines").alias("n_lines"))
    return [row.country for row in _select_top_countries(counts_df, limit).collect()]


def customer_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate total orders, units and revenue per customer."""
    return lines_df.groupBy("customer_id").agg(
        count_distinct("invoice").alias("n_orders"),
        F.sum("quantity").alias("n_items"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def compute_activity_distribution(totals_df: DataFrame) -> DataFrame:
    """Compute the mean, spread and exact upper percentiles of each customer activity measure."""
    unpivoted_df = unpivot_columns(totals_df, ACTIVITY_MEASURES, "measure")
    summary_df = summarize_by_group(
        unpivoted_df, ["measure"], "value", [50, 90, 95, 99]
    )
    return summary_df.withColumnRenamed("n_values", "customers")


def compute_activity_histogram(totals_df: DataFrame, bins: int = 40) -> DataFrame:
    """Compute histograms of ``ln(1 + value)`` for orders, units and revenue per customer."""
    measures_df = materialize(totals_df.select(*ACTIVITY_MEASURES))
    log_df = unpivot_columns(measures_df, ACTIVITY_MEASURES, "measure").withColumn(
        "value", log1p("value")
    )
    return histogram(log_df, "measure", "value", bins, {"customers": lit(True)})


def _select_top_countries(counts_df: DataFrame, limit: int) -> DataFrame:
    non_null_df = counts_df.filter(col("country").isNotNull())
    return non_null_df.orderBy(desc("n_lines"), "country").limit(limit)


def _invoice_day() -> Column:
    return col("invoice_date").cast("date").alias("invoice_day")


def _defect_counts() -> list[Column]:
    return [
        count_if(col("quantity") <= 0).alias("returns"),
        count_if(col("price") <= 0).alias("nonpositive_prices"),
    ]
