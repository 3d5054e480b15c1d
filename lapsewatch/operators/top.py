"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a zero-based rank in ``rank_col`` if given.

    Spark applies the window group limit to each input partition before the shuffle, so even a
    skewed group sends at most ``limit`` rows per partition to its final task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_df = df.withColumn("_number", row_number).filter(col("_number") <= limit)
    if rank_col:
        top_df = top_df.withColumn(rank_col, col("_number") - 1)
    return top_df.drop("_number")
