"""Running totals and row numbers over groups of any size.

A window function sorts each group in one task. These operators instead range-partition the rows
into partitions of similar size. Running totals are computed within each range and then offset by
the totals of the preceding ranges, so even a heavily skewed group is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id

from lapsewatch.operators.parallel import get_shuffle_parallelism
from lapsewatch.operators.skew import HotKeys
from lapsewatch.sources.scratch import materialize

_RANGE_COL = "_range"
_WHOLE_TABLE_COL = "_whole_table"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``<column>_through`` and ``<column>_total`` for each column in ``value_cols``.

    These are the group's running total in ``order``, including the current row, and its overall
    total. Empty ``group_cols`` treats the table as one group. Keys and values must not be null. If
    ``hot`` is given, only those keys are range-partitioned; the rest use a window and one shuffle.
    """
    if not group_cols:
        single_group_df = df.withColumn(_WHOLE_TABLE_COL, lit(True))
        return _compute_totals_by_range(
            single_group_df, [_WHOLE_TABLE_COL], order, value_cols
        ).drop(_WHOLE_TABLE_COL)
    if hot is None:
        return _compute_totals_by_range(df, group_cols, order, value_cols)
    non_hot_df = _compute_totals_by_window(
        df.filter(f"NOT {hot.condition}"), group_cols, order, value_cols
    )
    if not hot.counts:
        return non_hot_df
    return non_hot_df.unionByName(
        _compute_totals_by_range(
            df.filter(hot.condition), group_cols, order, value_cols
        )
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, and ``group_size``."""
    counted_df = with_running_totals(
        df.withColumn("_rows", lit(1)), group_cols, order, ["_rows"], hot
    )
    output_exprs = ["_rows_through - 1 AS position", "_rows_total AS group_size"]
    return counted_df.select(*df.columns, *map(expr, output_exprs))


def assign_dense_ids(df: DataFrame, key: str, id_col: str, start: int = 0) -> DataFrame:
    """Assign consecutive IDs from ``start`` to the distinct ``key`` values in ascending order."""
    numbered_df = with_row_numbers(df.select(key).distinct(), [], [key])
    return numbered_df.select(key, (col("position") + start).alias(id_col))


def _compute_totals_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {f"{c}_through": F.sum(c).over(running_window) for c in value_cols}
    return df.withColumns(
        running_sums | {f"{c}_total": F.sum(c).over(group_window) for c in value_cols}
    )


def _compute_totals_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both reads below the same ranges.
    ranged_df = df.repartitionByRange(*group_cols, *order).withColumn(
        _RANGE_COL, spark_partition_id()
    )
    ranged_df = materialize(ranged_df)
    # Each range writes its own files, so a single file means one range and no offsets to add.
    if len(ranged_df.inputFiles()) <= 1:
        return _compute_totals_by_window(
            ranged_df, [_RANGE_COL, *group_cols], order, value_cols
        ).drop(_RANGE_COL)

    # Partition directly by range ID, as hash collisions would put several ranges in one task.
    # A sort-merge join preserves this partitioning, while broadcasting either side might not.
    num_partitions = get_shuffle_parallelism(df.sparkSession)
    offsets_df = _compute_range_offsets(
        ranged_df, group_cols, value_cols
    ).repartitionById(num_partitions, _RANGE_COL)
    return (
        _compute_totals_by_window(
            ranged_df.repartitionById(num_partitions, _RANGE_COL),
            [_RANGE_COL, *group_cols],
            order,
            value_cols,
        )
        .drop(*[f"{c}_total" for c in value_cols])
        .join(offsets_df.hint("merge"), [_RANGE_COL, *group_cols])
        .withColumns(
            {f"{c}_through": expr(f"{c}_before + {c}_through") for c in value_cols}
        )
        .drop(_RANGE_COL, *[f"{c}_before" for c in value_cols])
    )


def _compute_range_offsets(
    ranged_df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Per range and group, sum values over prior ranges (``_before``) and all (``_total``)."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_RANGE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = ranged_df.groupBy(_RANGE_COL, *group_cols).agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )
    return subtotals.select(
        _RANGE_COL,
        *group_cols,
        *[
            coalesce(F.sum(c).over(preceding_window), lit(0)).alias(f"{c}_before")
            for c in value_cols
        ],
        *[F.sum(c).over(group_window).alias(f"{c}_total") for c in value_cols],
    )
