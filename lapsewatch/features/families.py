"""Customer feature families, defined as SQL aggregates over grains of the purchase history."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit

from lapsewatch.features import grains
from lapsewatch.features.grains import Grain
from lapsewatch.functions.times import whole_days
from lapsewatch.settings import DEFAULTS

NUM_COUNTRY_FLAGS = 8
LONG_TAIL_RANK = 1000
REVENUE_SMOOTHING = 1e-6

# Inclusive hour range of each day part. Hours 0 to 5 are not assigned to any.
DAY_PARTS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 23)}

_DIVERSITY = {grains.products: {"product_diversity": "count(*)"}}


@dataclass(frozen=True)
class FeatureFamily:
    """A group of related features, listed in ``columns``.

    ``measures`` are aggregated per customer from their grain; ``derived`` columns are computed from
    the measures. Measures with the same name are shared across families.
    """

    columns: Sequence[str]
    measures: Mapping[Grain, Mapping[str, str]]
    derived: Mapping[str, Column | str] = field(default_factory=dict)


def rfm() -> FeatureFamily:
    """Define recency, frequency, monetary, tenure, quantity, diversity and cohort features."""
    order_measures = {
        "recency_days": whole_days("max(last_time)", "max(feature_end)"),
        "tenure_days": whole_days("min(first_time)", "max(feature_end)"),
        "frequency": "count(*)",
        "monetary": _cast_to_money("sum(revenue)"),
        "n_items": "sum(quantity)",
    }
    cohort_measures = {
        "cohort_month": "month(min(first_time))",
        "cohort_year": "year(min(first_time))",
    }
    return FeatureFamily(
        columns=[
            *order_measures,
            "product_diversity",
            *cohort_measures,
            "days_since_cohort",
        ],
        measures={grains.orders: order_measures | cohort_measures, **_DIVERSITY},
        derived={"days_since_cohort": "tenure_days"},
    )


def lookbacks(lookback_days: Sequence[int] = DEFAULTS.look_back_days) -> FeatureFamily:
    """Define order, revenue, unit and distinct product totals per lookback from the cutoff."""
    order_measures = {}
    visit_measures = {}
    product_measures = {}
    columns = []
    for days in lookback_days:
        is_recent = f"age_days <= {days}"
        recent_count = f"count_if(datediff(feature_end, last_time) <= {days})"
        order_measures[f"orders_last_{days}d"] = recent_count
        visit_measures[f"revenue_last_{days}d"] = _cast_to_money(
            _total("revenue", is_recent)
        )
        visit_measures[f"items_last_{days}d"] = _total("quantity", is_recent)
        product_measures[f"unique_skus_last_{days}d"] = recent_count
        columns += [
            f"{measure}_last_{days}d"
            for measure in ("orders", "revenue", "items", "unique_skus")
        ]
    measures = {
        grains.orders: order_measures,
        grains.visits: visit_measures,
        grains.products: product_measures,
    }
    return FeatureFamily(columns, measures)


def decay(half_life_days: float = DEFAULTS.half_life_days) -> FeatureFamily:
    """Define exponentially decayed purchase totals and recent-to-lifetime revenue ratios."""
    weight = f"pow(0.5, age_days / {half_life_days})"
    lifetime_revenue = f"(double(sum(revenue)) + {REVENUE_SMOOTHING})"
    measures = {
        "decay_revenue": f"sum({weight} * revenue)",
        "decay_items": f"sum({weight} * quantity)",
        "decay_n_events": f"sum({weight} * n_lines)",
        "ratio_recent30_lifetime_rev": f"{_total('revenue', 'age_days <= 30')} / {lifetime_revenue}",
        "ratio_recent7_lifetime_rev": f"{_total('revenue', 'age_days <= 7')} / {lifetime_revenue}",
        "decay_rev_over_lifetime": f"sum({weight} * revenue) / {lifetime_revenue}",
    }
    return FeatureFamily(list(measures), {grains.visits: measures})


def order_gaps() -> FeatureFamily:
    """Define statistics of the intervals between consecutive orders, in whole days."""
    last_gap_of_day = "if(n_orders > 1, 0, gap)"
    measures = {
        "n_gaps": "sum(n_orders) - 1",
        "gap_total": "coalesce(sum(gap), 0)",
        "gap_squares": "coalesce(sum(bigint(gap) * gap), 0)",
        "interval_min": f"min({last_gap_of_day})",
        "interval_max": f"max(coalesce(gap, {last_gap_of_day}))",
        "last_gap": f"max_by({last_gap_of_day}, day)",
    }
    variance_numerator = "double(n_gaps) * gap_squares - gap_total * gap_total"
    variance = f"try_divide({variance_numerator}, double(n_gaps) * (n_gaps - 1))"
    derived = {
        "interval_mean": "try_divide(gap_total, n_gaps)",
        "interval_std": f"if(n_gaps = 0, 0, sqrt({variance}))",
        "last_gap_over_mean": "try_divide(last_gap, interval_mean)",
    }
    interval_cols = ["interval_mean", "interval_std", "interval_min", "interval_max"]
    return FeatureFamily(
        [*interval_cols, "last_gap_over_mean"], {grains.order_days: measures}, derived
    )


def taste() -> FeatureFamily:
    """Define product popularity and price features over a customer's invoice lines."""
    measures = {
        "avg_item_popularity": _mean_over_lines("item_log_orders"),
        "avg_item_price_tier": _mean_over_lines("item_avg_price"),
        "max_item_pop_rank": "min(pop_rank)",
        "long_tail_share": _share_of_lines(f"pop_rank > {LONG_TAIL_RANK}"),
    }
    return FeatureFamily(list(measures), {grains.rated_products: measures})


def basket_shape() -> FeatureFamily:
    """Define features describing the distribution of basket revenue and size."""
    entropy = "ln(sum(quantity)) - sum(quantity * ln(quantity)) / sum(quantity)"
    order_measures = {
        "n_items": "sum(quantity)",
        "basket_revenue_max": _cast_to_money("max(revenue)"),
        "basket_revenue_std": "stddev_samp(revenue)",
        "basket_size_entropy": f"if(count(*) > 1, {entropy}, 0)",
    }
    # The Gini coefficient weights each order by the count of lower- minus higher-revenue orders.
    orders_below = "(n_orders_through - n_orders)"
    orders_above = "(n_orders_total - n_orders_through)"
    weighted_revenue = "double(revenue) * n_orders"
    gini = f"sum({weighted_revenue} * ({orders_below} - {orders_above})) / (sum(n_orders) * sum({weighted_revenue}))"
    return FeatureFamily(
        columns=[
            "basket_revenue_max",
            "basket_revenue_std",
            "basket_revenue_gini",
            "basket_size_entropy",
            "unique_sku_rate",
        ],
        measures={
            grains.orders: order_measures,
            grains.revenue_levels: {"basket_revenue_gini": gini},
            **_DIVERSITY,
        },
        derived={"unique_sku_rate": "product_diversity / n_items"},
    )


def basket_overlap() -> FeatureFamily:
    """Define the mean Jaccard similarity of consecutive baskets and the SKU repeat rate.

    Both are null for customers with a single basket.
    """
    jaccard = "in_both / (in_earlier + in_later - in_both)"
    pair_measures = {
        "avg_basket_jaccard": f"avg({jaccard}) FILTER (WHERE in_earlier > 0 AND in_later > 0)",
        "basket_size_total": "sum(in_later)",
    }
    repeat_rate = "1 - product_diversity / basket_size_total"
    return FeatureFamily(
        columns=["avg_basket_jaccard", "repeat_sku_rate"],
        measures={grains.basket_pairs: pair_measures, **_DIVERSITY},
        derived={
            "repeat_sku_rate": f"if(avg_basket_jaccard IS NULL, NULL, {repeat_rate})"
        },
    )


def timing() -> FeatureFamily:
    """Define the share of invoice lines by day of week (Monday = 0), day part and weekend."""
    conditions = {
        f"dow_{day}_share": f"weekday(invoice_date) = {day}" for day in range(7)
    }
    for day_part, (start_hour, end_hour) in DAY_PARTS.items():
        conditions[f"share_{day_part}"] = (
            f"hour(invoice_date) BETWEEN {start_hour} AND {end_hour}"
        )
    conditions["weekend_share"] = "weekday(invoice_date) >= 5"
    shares = {
        name: _share_of_lines(condition) for name, condition in conditions.items()
    }
    return FeatureFamily(list(shares), {grains.visits: shares})


def country(top_countries: Sequence[str]) -> FeatureFamily:
    """Define the latest invoice line's country and its one-hot encoding over ``top_countries``."""
    measures = {
        "last_country": "max(struct(last_line, country)).country",
        "country_changes": "count(country)",
    }
    return FeatureFamily(
        columns=["last_country", "country_flags"],
        measures={grains.countries: measures},
        derived={"country_flags": country_flags(top_countries)},
    )


def country_flags(top_countries: Sequence[str]) -> Column:
    """One-hot encode ``last_country`` over ``top_countries`` as a zero-padded array."""
    flags = [col("last_country").eqNullSafe(name).cast("int") for name in top_countries]
    return array(*flags, *[lit(0)] * (NUM_COUNTRY_FLAGS - len(flags)))


def order_averages() -> FeatureFamily:
    """Define per-order averages and ratios. Requires ``rfm``, ``order_gaps`` and 30-day revenue."""
    derived = {
        "avg_basket_revenue": "double(monetary) / frequency",
        "avg_basket_items": "n_items / frequency",
        "avg_basket_skus": "n_entries / frequency",
        "mean_interval_days": "interval_mean",
        "std_interval_days": "coalesce(interval_std, 0)",
        "revenue_per_order": "double(monetary) / frequency",
        "items_per_order": "n_items / frequency",
        "recency_over_tenure": "recency_days / greatest(tenure_days, 1)",
        "recent_share_30d": "revenue_last_30d / double(monetary)",
    }
    return FeatureFamily(
        list(derived), {grains.basket_entries: {"n_entries": "sum(entries)"}}, derived
    )


def _cast_to_money(amount: str) -> str:
    return f"cast({amount} AS decimal(38,2))"


def _total(value: str, condition: str) -> str:
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)"


def _mean_over_lines(value: str) -> str:
    return f"sum({value} * n_lines) / sum(n_lines)"


def _share_of_lines(condition: str) -> str:
    return _mean_over_lines(f"int({condition})")
