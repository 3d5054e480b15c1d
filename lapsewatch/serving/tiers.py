"""Map churn scores to risk tiers, discounts and retention actions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.columns import alias_columns
from lapsewatch.functions.numbers import is_finite
from lapsewatch.ledger.windows import filter_by_window
from lapsewatch.operators.quantiles import summarize_by_group
from lapsewatch.settings import DEFAULTS, TierSettings
from lapsewatch.sources.tables import read_table

TIERS = ("high", "medium", "low")
TIER_COLUMNS = ("p_churn", "risk_tier", "suggested_discount_pct")
DEPLOYED_MODEL = "deployed"
HIGH_RISK_PERCENTILE = 80


def select_live_scores(
    scores: DataFrame, model_name: str = DEPLOYED_MODEL, window_name: str = "test"
) -> DataFrame:
    """Select the finite scores of one model and window for use in serving."""
    is_live = (col("model_name") == model_name) & is_finite(col("p_churn"))
    return filter_by_window(scores, window_name).filter(is_live)


def read_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deployed model's live scores from a data directory."""
    return select_live_scores(read_table(spark, data_dir, "model_scores"))


def risk_tier(settings: TierSettings = DEFAULTS.tiers) -> Column:
    """Map ``p_churn`` to a risk tier. A score equal to a threshold goes in the higher tier."""
    p_churn = col("p_churn")
    tier = when(p_churn >= settings.high_from, "high").when(
        p_churn >= settings.medium_from, "medium"
    )
    return tier.otherwise("low")


def with_tiers(scores: DataFrame, settings: TierSettings = DEFAULTS.tiers) -> DataFrame:
    """Add the ``risk_tier`` and ``suggested_discount_pct`` columns."""
    tier = risk_tier(settings)
    return scores.withColumns(
        {
            "risk_tier": tier,
            "suggested_discount_pct": _discount_for_tier(tier, settings),
        }
    )


def count_customers_by_tier(
    live_scores: DataFrame, settings: TierSettings = DEFAULTS.tiers
) -> DataFrame:
    """Return the count and share of customers in each tier, including empty tiers."""
    counts = [
        struct(lit(tier), count_if(risk_tier(settings) == tier)) for tier in TIERS
    ]
    return (
        live_scores.agg(array(*counts).alias("tiers"), count("*").alias("everyone"))
        .select(inline("tiers").alias("risk_tier", "customers"), "everyone")
        .select(
            "risk_tier",
            _discount_for_tier(col("risk_tier"), settings).alias(
                "suggested_discount_pct"
            ),
            "customers",
            try_divide("customers", "everyone").alias("customer_share"),
        )
    )


def filter_high_risk_customers(
    live_scores: DataFrame, percentile: int = HIGH_RISK_PERCENTILE
) -> DataFrame:
    """Keep rows scoring at or above the exact ``percentile``, adding its value as ``threshold``."""
    threshold = (
        summarize_by_group(live_scores, [], "p_churn", [percentile])
        .select(f"p{percentile}")
        .first()[0]
    )
    scores_with_threshold = live_scores.withColumn(
        "threshold", lit(threshold).cast("double")
    )
    return scores_with_threshold.filter(col("p_churn") >= col("threshold"))


def retention_actions(
    live_scores: DataFrame,
    recommendations: DataFrame,
    settings: TierSettings = DEFAULTS.tiers,
) -> DataFrame:
    """Return each scored customer's tier, discount and ranked ``top_products`` (possibly empty)."""
    products = coalesce(array_compact("top_products"), array())
    offers = with_tiers(live_scores, settings).join(
        recommendations, "customer_id", "left"
    )
    return offers.select("customer_id", *TIER_COLUMNS, products.alias("top_products"))


def upsert_risk_tiers(
    existing_tiers: DataFrame | None,
    new_scores: DataFrame,
    settings: TierSettings = DEFAULTS.tiers,
) -> DataFrame:
    """Return the tier table after upserting ``new_scores`` into ``existing_tiers``, if any.

    ``change_kind`` records the outcome for each customer: 'inserted', 'moved', 'same_tier', or
    'kept' if there is no new score. A score that is already stored leaves its row unchanged, so
    reapplying the same scores is idempotent.
    """
    value_cols = ["window_name", *TIER_COLUMNS]
    new_tiers = with_tiers(new_scores, settings).select("customer_id", *value_cols)
    if existing_tiers is None:
        insert_defaults = {
            "previous_tier": lit(None).cast("string"),
            "change_kind": lit("inserted"),
        }
        return new_tiers.withColumns(insert_defaults)

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, col("change_kind"))
        .when(old["risk_tier"] == new["risk_tier"], "same_tier")
        .otherwise("moved")
    )
    previous_tier = when(old == new, col("previous_tier")).otherwise(old["risk_tier"])
    updates = new_tiers.select("customer_id", struct(*value_cols).alias("new"))
    return (
        existing_tiers.withColumn("old", struct(*value_cols))
        .join(updates, "customer_id", "full")
        .select(
            "customer_id",
            *alias_columns({name: coalesce(new, old)[name] for name in value_cols}),
            previous_tier.alias("previous_tier"),
            change_kind.alias("change_kind"),
        )
    )


def _discount_for_tier(tier: Column, settings: TierSettings) -> Column:
    discount = when(tier == "high", settings.high_discount)
    return discount.when(tier == "medium", settings.medium_discount).otherwise(
        settings.low_discount
    )
