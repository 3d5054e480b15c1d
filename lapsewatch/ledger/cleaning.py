"""Validation and deduplication rules that turn raw ledger rows into purchases."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, upper

from lapsewatch.functions.times import MONTH_OF_SALE
from lapsewatch.operators.parallel import (
    repartition_by_row_count,
    get_shuffle_parallelism,
)
from lapsewatch.operators.skew import HotKeys, hot_keys
from lapsewatch.settings import NON_PRODUCT_CODES
from lapsewatch.sources.tables import LINE_COLUMNS

PURCHASE_SORT_KEY = ("invoice_date", "invoice", "stock_code")
MONTH_SLICES_PER_TASK = 3


def build_cleaning_rules(
    non_product_codes: Sequence[str] = NON_PRODUCT_CODES,
) -> dict[str, Column]:
    """Return the ordered predicates that a purchase must satisfy, keyed by rejection reason."""
    excluded_codes = [code.upper() for code in non_product_codes]
    return {
        "no_customer": col("customer_id").isNotNull(),
        "nonpositive": (col("quantity") > 0) & (col("price") > 0),
        "non_product": col("stock_code").isNotNull()
        & ~upper("stock_code").isin(excluded_codes),
    }


def filter_valid_lines(
    raw: DataFrame, non_product_codes: Sequence[str] = NON_PRODUCT_CODES
) -> DataFrame:
    """Filter to valid purchases without removing exact duplicates.

    Computations unaffected by duplicates, such as labels, latest dates and distinct products,
    start here to avoid the deduplication shuffle.
    """
    for rule in build_cleaning_rules(non_product_codes).values():
        raw = raw.filter(rule)
    return raw


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add the exact ``revenue``. Decimal overflow fails the job regardless of ANSI mode."""
    revenue_sql = "try_cast(quantity * price AS decimal(18,2))"
    overflow_error_sql = "raise_error('revenue is too large on invoice ' || invoice)"
    return lines.withColumn(
        "revenue", expr(f"coalesce({revenue_sql}, {overflow_error_sql})")
    )


def clean_lines(
    raw: DataFrame, non_product_codes: Sequence[str] = NON_PRODUCT_CODES
) -> DataFrame:
    """Return valid purchases with their revenue, deduplicated on all eight columns.

    Deduplication runs after the shuffle, in tasks of bounded size. Doing it map-side would make a
    task hold every line of its split of a highly compressed file, only to drop a few.
    """
    (hot_orders,) = hot_keys(_select_customer_orders(raw), ["customer_id", "invoice"])
    return _deduplicate_lines(raw, non_product_codes, hot_orders, hot_orders.key_hash)


def clean_lines_by_customer(
    raw: DataFrame,
    non_product_codes: Sequence[str] = NON_PRODUCT_CODES,
    months: Mapping[date, int] | None = None,
) -> DataFrame:
    """Return ``clean_lines`` partitioned for effective map-side aggregation by customer or order.

    The deduplication shuffle also co-locates each customer's lines, or each order's lines for a
    customer too large for one task. An order that is itself too large, such as one with a heavily
    duplicated line, is instead partially deduplicated before the shuffle and distributed evenly.

    If ``months`` gives the line count of every month, each month gets a proportional share of the
    tasks. When writing a table partitioned by month, each task then produces a few large files
    rather than one small file per month.
    """
    hot_customers, hot_orders = hot_keys(
        _select_customer_orders(raw), ["customer_id"], ["customer_id", "invoice"]
    )
    partition_key = f"if({hot_customers.condition}, {hot_orders.key_hash}, {hot_customers.key_hash})"
    if months:
        slices_per_line = (
            MONTH_SLICES_PER_TASK
            * get_shuffle_parallelism(raw.sparkSession)
            / sum(months.values())
        )
        month_slices_sql = ", ".join(
            f"DATE '{month}', {math.ceil(num_lines * slices_per_line)}"
            for month, num_lines in months.items()
        )
        partition_key = f"xxhash64({MONTH_OF_SALE}, pmod({partition_key}, map({month_slices_sql})[{MONTH_OF_SALE}]))"
    return _deduplicate_lines(raw, non_product_codes, hot_orders, partition_key)


def _select_customer_orders(raw: DataFrame) -> DataFrame:
    return raw.select("customer_id", "invoice").filter(col("customer_id").isNotNull())


def _deduplicate_lines(
    raw: DataFrame,
    non_product_codes: Sequence[str],
    hot_orders: HotKeys,
    partition_key: str,
) -> DataFrame:
    """Return the clean lines, partitioned by ``partition_key`` except for those in ``hot_orders``."""
    valid_lines = filter_valid_lines(raw, non_product_codes).select(*LINE_COLUMNS)
    keyed_lines = valid_lines.filter(f"NOT {hot_orders.condition}").selectExpr(
        "*", f"{partition_key} AS _place"
    )
    non_hot_lines = with_revenue(
        repartition_by_row_count(keyed_lines, hot_orders.total, "_place")
        .distinct()
        .drop("_place")
    )
    if not hot_orders.counts:
        return non_hot_lines
    return non_hot_lines.union(
        with_revenue(valid_lines.filter(hot_orders.condition).distinct())
    )
