"""Conversion of feature tables to numeric model inputs."""

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from lapsewatch.features.families import NUM_COUNTRY_FLAGS

NON_FEATURE_COLUMNS = ("customer_id", "churn", "fold", "relevance")


def get_numeric_features(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding keys and labels."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in NON_FEATURE_COLUMNS
    ]


def with_flag_columns(features: DataFrame) -> DataFrame:
    """Replace the ``country_flags`` array with the columns ``country_flag_1`` and so on."""
    flags = {
        f"country_flag_{i + 1}": col("country_flags")[i]
        for i in range(NUM_COUNTRY_FLAGS)
    }
    return features.withColumns(flags).drop("country_flags")


def zero_fill_sql(column: str) -> str:
    """Return SQL that casts a column to double, replacing null and non-finite values with 0."""
    return f"if(abs(double(`{column}`)) < double('inf'), double(`{column}`), 0D)"


def signed_log1p_sql(column: str) -> str:
    """Return SQL for ``sign(x) * ln(1 + |x|)`` of a zero-filled column, to compress long tails."""
    return f"signum({zero_fill_sql(column)}) * log1p(abs({zero_fill_sql(column)}))"


def transform_inputs(array_sql: str, sql_builder: Callable[[str], str]) -> Column:
    """Apply ``zero_fill_sql`` or ``signed_log1p_sql`` to each element of an array.

    Inlining the expression for dozens of columns would generate code too large for the JVM to
    compile.
    """
    return expr(f"transform({array_sql}, value -> {sql_builder('value')})")


def as_vector(values: Column, size: int, name: str) -> Column:
    """Convert an array to an MLlib vector with size metadata, which saves each estimator a job."""
    return array_to_vector(values).alias(
        name, metadata={"ml_attr": {"num_attrs": size}}
    )


def as_label(column: str) -> Column:
    """Convert a 0/1 column to an MLlib ``label``, declaring two classes even if only one occurs."""
    binary_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return col(column).cast("double").alias("label", metadata=binary_metadata)
