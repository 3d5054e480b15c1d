"""Matrix factorization as an alternative candidate scorer, plus training data preparation.

The *positives* are the distinct (customer, product) pairs in the training label period.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lapsewatch.functions.arrays import dot
from lapsewatch.operators.factorization import factorize
from lapsewatch.operators.joins import SizedTable, lookup
from lapsewatch.operators.parallel import run_concurrently
from lapsewatch.operators.running import (
    assign_dense_ids,
    with_row_numbers,
    with_running_totals,
)
from lapsewatch.operators.skew import HOT_KEY_MIN_ROWS, hot_keys
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.scratch import materialize


class FactorModel(NamedTuple):
    """Latent ``factors`` of length ``width`` for each ``customer_id`` and each ``stock_code``."""

    customers: DataFrame
    products: DataFrame
    width: int

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``known`` (whether both sides have factors) and their dot product, ``pair_score``."""
        customer_factors = self.customers.withColumnRenamed("factors", "taste")
        return lookup(
            lookup(pairs, customer_factors, ["customer_id"]),
            self.products,
            ["stock_code"],
        ).select(
            *pairs.columns,
            (col("taste").isNotNull() & col("factors").isNotNull()).alias("known"),
            dot("taste", "factors", self.width).cast("double").alias("pair_score"),
        )


def fit_factors(positives: DataFrame, settings: Settings = DEFAULTS) -> FactorModel:
    """Fit a matrix factorization model on all positive pairs."""
    interactions = positives.select(
        "customer_id", "stock_code", lit(1.0).alias("strength")
    )
    num_factors = settings.ranking.factor_width
    hyperparams = settings.ranking.factorization
    return FactorModel(
        *factorize(interactions, num_factors, hyperparams, settings.seed), num_factors
    )


def with_dense_ids(positives: DataFrame) -> DataFrame:
    """Add ``user_index`` and ``item_index`` as consecutive zero-based IDs in key order."""
    positives = materialize(positives)
    users, items = run_concurrently(
        positives.sparkSession,
        [
            lambda: SizedTable.of(
                assign_dense_ids(positives, "customer_id", "user_index")
            ),
            lambda: SizedTable.of(
                assign_dense_ids(positives, "stock_code", "item_index")
            ),
        ],
    )
    indexed_df = lookup(
        lookup(positives, users, ["customer_id"]), items, ["stock_code"]
    )
    return indexed_df.select(*positives.columns, "user_index", "item_index")


def sample_negatives(
    positives: DataFrame,
    draws: int = 4,
    seed: int = DEFAULTS.seed,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Sample ``draws`` negatives per positive from products that only other customers purchased.

    To avoid rejection sampling, each draw picks a rank among the customer's unpurchased products.
    The item index is that rank plus the number of purchased products before it, counted by a
    running total over draws and purchases. Customers with over ``hot_rows`` purchases are split
    across tasks. Sampling is hash-based, so task retries are deterministic.
    """
    positives = materialize(positives)
    customer_key = ["customer_id"]
    item_pool = SizedTable.of(assign_dense_ids(positives, "stock_code", "item_index"))
    (hot,) = hot_keys(positives, customer_key, hot_rows=hot_rows)
    numbered_df = with_row_numbers(
        lookup(positives, item_pool, ["stock_code"]), customer_key, ["item_index"], hot
    )

    # Draw 0 is the purchase itself. Its rank is the number of unpurchased products before it.
    is_purchase = col("draw_no") == 0
    num_unpurchased = item_pool.count - col("group_size")
    sample_hash = xxhash64(lit(seed), "customer_id", "stock_code", "draw_no")
    rank = when(is_purchase, expr("item_index - position")).otherwise(
        pmod(sample_hash, num_unpurchased)
    )
    events = (
        numbered_df.filter(num_unpurchased > 0)
        .withColumn("draw_no", explode(sequence(lit(0), lit(draws))))
        .withColumns({"place": rank, "owned": is_purchase.cast("int")})
        .selectExpr("customer_id", "stock_code AS bought", "draw_no", "place", "owned")
    )
    negatives = (
        with_running_totals(
            events, customer_key, ["place", "draw_no", "bought"], ["owned"], hot
        )
        .filter(~is_purchase)
        .withColumn("item_index", expr("place + owned_through"))
    )
    return lookup(negatives, item_pool, ["item_index"]).selectExpr(
        "customer_id", "bought AS stock_code", "draw_no", "stock_code AS negative_code"
    )
