"""Feature drift detection between a reference (training) table and a current table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from lapsewatch.features.inputs import get_numeric_features
from lapsewatch.functions.columns import alias_columns
from lapsewatch.functions.numbers import is_finite
from lapsewatch.operators.running import with_running_totals
from lapsewatch.sources.literals import create_dataframe

DRIFT_DISTANCE_THRESHOLD = 0.1
DRIFT_SHARE_THRESHOLD = 0.5
LOW_CARDINALITY_THRESHOLD = 5
MIN_STDDEV = 0.001
COMPARISON_DECIMALS = 9
REPORT_SCHEMA = (
    "feature string, n_reference bigint, n_current bigint, method string, distance double, "
    "ks_statistic double, drifted boolean"
)


def drift_report(
    reference_df: DataFrame,
    current_df: DataFrame,
    categorical_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Build a drift report with one row per numeric or categorical feature.

    ``categorical_cols`` defaults to all string columns except ``window_name``. Numeric features
    with more than five distinct values use the Wasserstein distance, normalized by the reference
    standard deviation; all others use the Jensen-Shannon distance. ``drifted`` is true at a
    distance of 0.1 or more, and ``dataset_drift`` is true when at least half the features have
    drifted. Missing values are ignored.

    All features share one aggregation; only the report rows are collected to the driver.
    """
    numeric_cols = get_numeric_features(reference_df)
    if categorical_cols is None:
        string_cols = [name for name, dtype in reference_df.dtypes if dtype == "string"]
        categorical_cols = [name for name in string_cols if name != "window_name"]

    distances_df = _compute_distances(
        _count_feature_values(reference_df, current_df, numeric_cols, categorical_cols)
    )
    rows_by_feature = {row.feature: tuple(row) for row in distances_df.collect()}
    rows = [
        rows_by_feature.get(name, (name, 0, 0, "jensen_shannon", None, None, False))
        for name in [*numeric_cols, *categorical_cols]
    ]
    drifted_count = sum(row[-1] for row in rows)
    report_df = create_dataframe(reference_df.sparkSession, rows, REPORT_SCHEMA)
    return report_df.withColumn(
        "dataset_drift", lit(drifted_count >= DRIFT_SHARE_THRESHOLD * len(rows))
    )


def drift_verdict(report_df: DataFrame) -> DataFrame:
    """Summarize a ``drift_report`` in one row: drifted features, their share and the drift flag."""
    drifted_features = collect_list(when(col("drifted"), col("feature")))
    return report_df.agg(
        count("*").cast("int").alias("features_checked"),
        sort_array(drifted_features).alias("drifted_features"),
        avg(col("drifted").cast("int")).alias("drift_share"),
        bool_or("dataset_drift").alias("dataset_drift"),
    )


def _count_feature_values(
    reference_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return value counts per feature in the reference (``old``) and current (``new``) tables."""
    value_exprs = {name: (f"double(`{name}`)", "string(NULL)") for name in numeric_cols}
    value_exprs |= {
        name: ("double(NULL)", f"string(`{name}`)") for name in categorical_cols
    }
    feature_structs = [
        struct(
            *alias_columns(
                {"feature": lit(name), "number": numeric_value, "text": string_value}
            )
        )
        for name, (numeric_value, string_value) in value_exprs.items()
    ]
    reference_long_df, current_long_df = (
        df.select(lit(is_reference).alias("is_old"), inline(array(*feature_structs)))
        for df, is_reference in ((reference_df, True), (current_df, False))
    )
    numeric_value = col("number")
    return (
        reference_long_df.union(current_long_df)
        .filter(is_finite(numeric_value) | col("text").isNotNull())
        .groupBy(
            "feature",
            F.round(numeric_value, COMPARISON_DECIMALS).alias("number"),
            "text",
        )
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
        .withColumn("mass", coalesce(numeric_value * col("old"), lit(0.0)))
    )


def _compute_distances(counts_df: DataFrame) -> DataFrame:
    cumulative_df = with_running_totals(
        counts_df, ["feature"], ["number", "text"], ["old", "new", "mass"]
    )
    p = try_divide("old", "old_total")
    q = try_divide("new", "new_total")
    centred = col("number") - try_divide("mass_total", "old_total")

    def abs_cdf_diff(reference_count: str, current_count: str) -> Column:
        return expr(
            f"abs(try_divide({reference_count}, old_total) - try_divide({current_count}, new_total))"
        )

    def kl_term(probability: Column) -> Column:
        return when(
            probability > 0, probability * log(2 * probability / (p + q))
        ).otherwise(probability)

    # Compute the area between the two CDFs using summation by parts, so that no row depends on an
    # adjacent row, which may be in another partition.
    prev_cdf_diff = abs_cdf_diff("old_through - old", "new_through - new")
    cdf_diff = abs_cdf_diff("old_through", "new_through")
    wasserstein = F.abs(F.sum(centred * (prev_cdf_diff - cdf_diff)))
    reference_stddev = greatest(sqrt(F.sum(p * centred * centred)), lit(MIN_STDDEV))
    jensen_shannon = sqrt(F.abs(F.sum(kl_term(p) + kl_term(q))) / 2)

    is_continuous = count("number") > LOW_CARDINALITY_THRESHOLD
    distance = when(is_continuous, wasserstein / reference_stddev).otherwise(
        jensen_shannon
    )
    return cumulative_df.groupBy("feature").agg(
        F.sum("old").alias("n_reference"),
        F.sum("new").alias("n_current"),
        when(is_continuous, "wasserstein").otherwise("jensen_shannon").alias("method"),
        distance.alias("distance"),
        F.max(when(col("number").isNotNull(), cdf_diff)).alias("ks_statistic"),
        coalesce(distance >= DRIFT_DISTANCE_THRESHOLD, lit(False)).alias("drifted"),
    )
