"""Assembly of feature families into tables with one row per window and customer."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from lapsewatch.features import families
from lapsewatch.features.families import NUM_COUNTRY_FLAGS, FeatureFamily
from lapsewatch.features.grains import (
    Grain,
    basket_entries,
    ordered_products,
    products,
    rated_products,
)
from lapsewatch.features.history import History
from lapsewatch.features.inputs import get_numeric_features
from lapsewatch.functions.columns import alias_columns
from lapsewatch.ledger.profile import get_top_country_names
from lapsewatch.ledger.windows import CUSTOMER_KEY
from lapsewatch.operators.parallel import run_concurrently
from lapsewatch.operators.quantiles import summarize_by_group, unpivot_columns
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.literals import create_dataframe
from lapsewatch.sources.scratch import materialize

BASELINE_LOOKBACK_DAYS = (7, 30, 90)
BASELINE_COLUMNS = (
    "recency_days",
    "tenure_days",
    "frequency",
    "monetary",
    "n_items",
    "avg_basket_revenue",
    "avg_basket_items",
    "avg_basket_skus",
    "mean_interval_days",
    "std_interval_days",
    "product_diversity",
    "country_changes",
    *(
        f"{metric}_last_{days}d"
        for days in BASELINE_LOOKBACK_DAYS
        for metric in ("orders", "revenue", "items")
    ),
    "revenue_per_order",
    "items_per_order",
    "recency_over_tenure",
    "recent_share_30d",
    "last_country",
    "country_flags",
)


def build_feature_table(
    history: History,
    feature_families: Sequence[FeatureFamily],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``feature_families``, selecting all their features or only ``columns``.

    Each grain is aggregated once for all families. The aggregates are co-partitioned by customer
    and window, so joining them requires no additional shuffle.
    """
    # Customer goes first: sorts compare full rows only when the leading key ties, and the window
    # name would nearly always tie.
    join_keys = ["customer_id", "window_name"]
    measures: dict[Grain, dict[str, str]] = defaultdict(dict)
    for family in feature_families:
        for grain, grain_measures in family.measures.items():
            measures[grain].update(grain_measures)
    if rated_products in measures:
        measures[rated_products].update(measures.pop(products, {}))
    elif products in measures and basket_entries in measures:
        measures[ordered_products].update(
            measures.pop(products) | measures.pop(basket_entries)
        )

    def aggregate_grain(grain: Grain) -> DataFrame:
        return grain(history).groupBy(*join_keys).agg(*alias_columns(measures[grain]))

    def join_aggregates(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.hint("merge"), join_keys, "left")

    aggregations = [partial(aggregate_grain, grain) for grain in measures]
    joined = reduce(
        join_aggregates, run_concurrently(history.lines.sparkSession, aggregations)
    )
    derived_columns = {
        name: expr
        for family in feature_families
        for name, expr in family.derived.items()
    }
    return joined.select("*", *alias_columns(derived_columns)).select(
        *CUSTOMER_KEY, *(columns or _get_feature_columns(feature_families))
    )


def get_top_countries(history: History) -> list[str]:
    """Return the most frequent countries in the whole ledger, one per country flag."""
    return get_top_country_names(history.sales, NUM_COUNTRY_FLAGS)


def build_country_family(
    history: History, countries: Sequence[str] | None = None
) -> FeatureFamily:
    """Build the country features with flags for ``countries`` (default: ``get_top_countries``)."""
    return families.country(
        get_top_countries(history) if countries is None else countries
    )


def baseline_features(
    history: History, countries: Sequence[str] | None = None
) -> DataFrame:
    """Compute the 25 numeric baseline features, plus ``last_country`` and its flags."""
    history = history.rolled_up()
    feature_families = [*_baseline_families(), build_country_family(history, countries)]
    return build_feature_table(history, feature_families, BASELINE_COLUMNS)


def expanded_features(
    history: History,
    settings: Settings = DEFAULTS,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the numeric expanded features (66 by default), plus ``last_country`` and its flags."""
    history = history.rolled_up()
    feature_families = [
        *_expanded_families(settings),
        build_country_family(history, countries),
    ]
    return build_feature_table(history, feature_families)


def build_feature_sets(
    history: History,
    settings: Settings = DEFAULTS,
    countries: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Compute the baseline and expanded feature sets together, since they share most grains."""
    history = history.rolled_up()
    expanded_families = [
        *_expanded_families(settings),
        build_country_family(history, countries),
    ]
    column_sets = (BASELINE_COLUMNS, _get_feature_columns(expanded_families))
    columns = list(dict.fromkeys(name for names in column_sets for name in names))
    all_features = materialize(
        build_feature_table(
            history, [*_baseline_families(), *expanded_families], columns
        )
    )
    return tuple(all_features.select(*CUSTOMER_KEY, *names) for names in column_sets)


def summarize_features(features: DataFrame) -> DataFrame:
    """Compute count, mean, spread, min, max and exact median per numeric feature, ignoring nulls."""
    feature_names = get_numeric_features(features)
    summary = summarize_by_group(
        unpivot_columns(features, feature_names, "feature"), ["feature"], "value", [50]
    )
    feature_names_df = create_dataframe(
        features.sparkSession, zip(feature_names), "feature string"
    )
    full_summary = feature_names_df.join(summary, "feature", "left").fillna(
        {"n_values": 0}
    )
    return full_summary.withColumnRenamed("p50", "median_value")


def _baseline_families() -> list[FeatureFamily]:
    return [
        families.rfm(),
        families.lookbacks(BASELINE_LOOKBACK_DAYS),
        families.order_gaps(),
        families.order_averages(),
    ]


def _expanded_families(settings: Settings) -> list[FeatureFamily]:
    return [
        families.rfm(),
        families.lookbacks(settings.look_back_days),
        families.decay(settings.half_life_days),
        families.order_gaps(),
        families.taste(),
        families.basket_shape(),
        families.basket_overlap(),
        families.timing(),
    ]


def _get_feature_columns(feature_families: Sequence[FeatureFamily]) -> list[str]:
    return [name for family in feature_families for name in family.columns]
