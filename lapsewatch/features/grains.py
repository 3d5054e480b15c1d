"""Purchase history reduced to the grains from which customer features are aggregated.

Every grain has ``window_name`` and ``customer_id``, and one row per visit, order, product and so
on, which turns distinct counts into plain counts. Rows of non-hot customers are shuffled once and
stay co-located. Rows of hot customers are combined only as partial aggregates: no step sorts or
collects their lines or orders in a single task.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from lapsewatch.features.history import SUM_AGGREGATES, History
from lapsewatch.features.items import (
    ITEM_KEY,
    compute_item_totals,
    with_popularity_rank,
)
from lapsewatch.functions.columns import alias_columns
from lapsewatch.functions.times import fractional_days, whole_days
from lapsewatch.ledger.cleaning import PURCHASE_SORT_KEY
from lapsewatch.ledger.windows import CUSTOMER_KEY, Windows
from lapsewatch.operators.joins import lookup
from lapsewatch.operators.running import with_row_numbers, with_running_totals
from lapsewatch.operators.skew import Transform, hot_keys, apply_per_key

Grain = Callable[[History], DataFrame]

ORDER_KEY = ["customer_id", "invoice"]


def visits(history: History) -> DataFrame:
    """Return one row per customer and purchase timestamp, with its ``age_days`` at the cutoff."""
    visit_key = ["customer_id", "invoice_date"]
    visit_totals = _transform_sales(
        history,
        lambda sales: sales.groupBy(*visit_key).agg(*alias_columns(SUM_AGGREGATES)),
    )
    age_sql = fractional_days("invoice_date", "feature_end")
    return history.windows.history(visit_totals).withColumn("age_days", expr(age_sql))


def orders(history: History) -> DataFrame:
    """Return one row per invoice. If an invoice spans a cutoff, only its earlier lines count."""
    aggregate_by_order = partial(
        _aggregate_history,
        history,
        key="invoice",
        first_time="min(invoice_date)",
        **SUM_AGGREGATES,
    )
    return _transform_sales(history, aggregate_by_order)


def products(history: History) -> DataFrame:
    """Return one row per purchased product."""
    aggregate_by_product = partial(_aggregate_history, history, key="stock_code")
    return apply_per_key(history.lines, history.hot_customers(), aggregate_by_product)


def rated_products(history: History) -> DataFrame:
    """Return the ``products`` grain with line counts, popularity and price as of the cutoff."""
    aggregate_by_product = partial(
        _aggregate_history, history, key="stock_code", n_lines="count(*)"
    )
    customer_products = apply_per_key(
        history.clean, history.hot_customers(), aggregate_by_product
    )
    item_totals = compute_item_totals(history.clean, history.windows, history.lines)
    item_features = item_totals.drop("item_n_customers", "item_total_revenue")
    return lookup(customer_products, with_popularity_rank(item_features), ITEM_KEY)


def countries(history: History) -> DataFrame:
    """Return one row per purchase country, including null, with the sort key of its last line."""
    last_line_sql = f"max(struct({', '.join(PURCHASE_SORT_KEY)}))"
    return _transform_sales(
        history,
        partial(_aggregate_history, history, key="country", last_line=last_line_sql),
    )


def basket_entries(history: History) -> DataFrame:
    """Return one row per distinct product on each invoice, with ``entries`` set to 1."""

    def deduplicate_entries(lines: DataFrame) -> DataFrame:
        return history.windows.firsts(lines, *ORDER_KEY, "stock_code")

    return history.windows.history(
        _transform_basket_lines(history, deduplicate_entries)
    ).withColumn("entries", lit(1))


def ordered_products(history: History) -> DataFrame:
    """Return the ``products`` grain with each product's ``basket_entries`` count in ``entries``."""
    last_time_aggregates = {
        f"last_{window.name}": f"max(invoice_date) FILTER (WHERE {window.in_history})"
        for window in history.windows.members
    }
    measures = {
        "last_time": "max(`last_{window.name}`)",
        "entries": "count(`last_{window.name}`)",
    }

    def aggregate_by_product(lines: DataFrame) -> DataFrame:
        entries = lines.groupBy(*ORDER_KEY, "stock_code").agg(
            *alias_columns(last_time_aggregates)
        )
        return history.windows.aggregate(
            entries, ["customer_id", "stock_code"], measures
        )

    return _transform_basket_lines(history, aggregate_by_product).filter("entries > 0")


def order_days(history: History) -> DataFrame:
    """Return one row per order start date, with the ``gap`` in whole days before its first order.

    Orders on the same day are less than 24 hours apart, so all other gaps are 0. Only days need to
    be sorted, and their number per customer is bounded by the date range.
    """
    order_starts = _transform_sales(
        history, lambda sales: history.windows.firsts(sales, *ORDER_KEY)
    )
    measures = {
        "n_orders": "count(*)",
        "invoice_date": "min(invoice_date)",
        "last_start": "max(invoice_date)",
    }
    daily_orders = order_starts.groupBy(
        "customer_id", expr("date(invoice_date) AS day")
    ).agg(*alias_columns(measures))
    previous_start_sql = "lag(last_start) OVER (PARTITION BY customer_id ORDER BY day)"
    gap = expr(whole_days(previous_start_sql, "invoice_date"))
    return history.windows.history(daily_orders.withColumn("gap", gap))


def revenue_levels(history: History) -> DataFrame:
    """Return one row per distinct order revenue, with a running order count from the lowest up."""
    revenue_counts = (
        orders(history)
        .groupBy(*CUSTOMER_KEY, "revenue")
        .agg(count("*").alias("n_orders"))
    )
    (hot_customers,) = hot_keys(history.sales, ["customer_id"])
    return with_running_totals(
        revenue_counts, CUSTOMER_KEY, ["revenue"], ["n_orders"], hot_customers
    )


def basket_pairs(history: History) -> DataFrame:
    """Return one row per pair of consecutive baskets.

    ``in_earlier``, ``in_later`` and ``in_both`` are product counts. The first basket is paired
    with an empty earlier basket.
    """
    transforms = (
        partial(transform, history.windows)
        for transform in (_basket_pairs_from_sets, _basket_pairs_by_product)
    )
    return _transform_basket_lines(history, *transforms).filter("in_later > 0")


def _transform_basket_lines(
    history: History, transform: Transform, hot_transform: Transform | None = None
) -> DataFrame:
    """Apply ``transform`` to the lines, using a common projection so callers share one shuffle."""
    lines = history.windows.any_history(history.lines).select(
        "customer_id", *PURCHASE_SORT_KEY
    )
    return apply_per_key(lines, history.hot_customers(), transform, hot_transform)


def _transform_sales(history: History, transform: Transform) -> DataFrame:
    """Apply ``transform`` to the sales. Until they are rolled up, map-side aggregation is best."""
    return apply_per_key(history.sales, history.hot, transform)


def _basket_pairs_from_sets(windows: Windows, lines: DataFrame) -> DataFrame:
    """Compute ``basket_pairs`` for customers whose baskets a single task can collect and sort."""
    order_filter = "{window.in_history} AND invoice IS NOT NULL"
    measures = {
        "start": "min(invoice_date)",
        "later": f"collect_set(stock_code) FILTER (WHERE {order_filter})",
    }
    previous_basket_sql = "lag(later) OVER (PARTITION BY customer_id, window_name ORDER BY start, invoice)"
    baskets = windows.aggregate(lines, ORDER_KEY, measures).filter(
        "start < feature_end"
    )
    return baskets.selectExpr(
        "*", f"coalesce({previous_basket_sql}, array()) AS earlier"
    ).selectExpr(
        *CUSTOMER_KEY,
        "bigint(size(earlier)) AS in_earlier",
        "bigint(size(later)) AS in_later",
        "bigint(size(array_intersect(earlier, later))) AS in_both",
    )


def _basket_pairs_by_product(windows: Windows, lines: DataFrame) -> DataFrame:
    """Compute ``basket_pairs`` for customers of any size.

    Baskets are never collected. Each line is exploded into two pairs, one with the previous order
    and one with the next, and the two sides of each pair are then matched by product.
    """
    order_starts = windows.firsts(lines, *ORDER_KEY)
    numbered_orders = with_row_numbers(
        order_starts, ["customer_id"], ["invoice_date", "invoice"]
    )
    first_purchase_aggregates = {
        "earlier": "min(invoice_date) FILTER (WHERE pair > position)",
        "later": "min(invoice_date) FILTER (WHERE pair = position)",
    }
    pair_products = (
        lookup(lines, numbered_orders.select(*ORDER_KEY, "position"), ORDER_KEY)
        .selectExpr("*", "explode(array(position, position + 1)) AS pair")
        .groupBy("customer_id", "pair", "stock_code")
        .agg(*alias_columns(first_purchase_aggregates))
    )
    measures = {
        "in_earlier": "count_if(earlier < {window.cutoff})",
        "in_later": "count_if(later < {window.cutoff})",
        "in_both": "count_if(earlier < {window.cutoff} AND later < {window.cutoff})",
    }
    return windows.aggregate(pair_products, ["customer_id", "pair"], measures).select(
        *CUSTOMER_KEY, *measures
    )


def _aggregate_history(
    history: History, rows: DataFrame, key: str, **aggregates: str
) -> DataFrame:
    """Compute ``last_time`` and ``aggregates`` over history rows by window, customer and ``key``."""
    measures = {
        name: aggregate + " FILTER (WHERE {window.in_history})"
        for name, aggregate in {"last_time": "max(invoice_date)", **aggregates}.items()
    }
    history_rows = history.windows.any_history(rows)
    totals = history.windows.aggregate(history_rows, ["customer_id", key], measures)
    return totals.filter("last_time IS NOT NULL")
