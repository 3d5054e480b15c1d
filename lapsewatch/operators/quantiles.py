"""Exact quantiles and summary statistics.

Spark's ``percentile`` collects all of a group's values in one task. These functions instead count
each distinct value and locate quantiles using cumulative counts from ``with_running_totals``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, when

from lapsewatch.operators.running import with_running_totals


def quantile(percent: int, value: Column, count_below: Column, total: Column) -> Column:
    """Aggregate to the linearly interpolated value at position ``percent / 100 * (total - 1)``.

    Requires one row per distinct ``value``, where ``count_below`` counts the smaller observations.
    Positions are scaled by 100 to stay integers, so one that falls on a value returns it exactly.
    """
    scaled_position = (total - 1) * percent
    lower = F.max(when(count_below * 100 <= scaled_position, value))
    upper = F.max(when(count_below * 100 < scaled_position + 100, value))
    return lower + (upper - lower) * (F.max(scaled_position) % 100 / 100)


def summarize_by_group(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Summarize a column's non-null values per group, omitting groups that have none.

    Returns ``n_values``, ``mean_value``, the sample ``std_value``, ``min_value``, one
    ``p<percent>`` for each of ``percentiles``, and ``max_value``.
    """
    value = col(column)
    n = col("n")
    total = col("n_total")
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.cast("double").alias(column))
        .agg(count("*").alias("n"))
        .withColumn("mass", value * n)
    )
    mean = col("mass_total") / total
    variance = try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)
    count_below = col("n_through") - n
    return (
        with_running_totals(value_counts, group_cols, [column], ["n", "mass"])
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_values"),
            F.max(mean).alias("mean_value"),
            sqrt(variance).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                quantile(percent, value, count_below, total).alias(f"p{percent}")
                for percent in percentiles
            ],
            F.max(value).alias("max_value"),
        )
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns into ``variable_col`` and ``value`` to process them in one job."""
    numeric_df = df.selectExpr(
        *id_cols, *[f"double(`{column}`) AS `{column}`" for column in columns]
    )
    return numeric_df.unpivot(list(id_cols), list(columns), variable_col, "value")
