"""Helpers for building small test tables and comparing results."""

import math
import tempfile
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from lapsewatch import sql
from lapsewatch.sources.literals import create_dataframe
from lapsewatch.sources.tables import SCHEMAS, table_path


def line(
    customer_id: int | None = 1,
    when: str = "2024-01-01 10:00",
    code: str = "A",
    invoice: str | None = None,
    quantity: int | None = 1,
    price: str | None = "1.00",
    description: str | None = "ITEM",
    country: str | None = "Aland",
) -> tuple:
    """Build a raw ledger row. The default ``invoice`` is unique per customer and timestamp."""
    invoice = f"{customer_id}/{when}" if invoice is None else invoice
    unit_price = None if price is None else Decimal(price)
    invoice_date = datetime.fromisoformat(when)
    return (
        invoice,
        code,
        description,
        quantity,
        invoice_date,
        unit_price,
        customer_id,
        country,
    )


def make_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return create_dataframe(spark, rows, SCHEMAS[name])


def write_parquet_file(
    spark: SparkSession, path: Path, name: str, rows: list[tuple]
) -> None:
    """Write ``rows`` as one Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_table(spark, name, rows).toArrow(), path)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, in a sort order that tolerates small floating-point differences."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    with (
        tempfile.TemporaryDirectory() as spill_dir,
        duckdb.connect(
            config={"memory_limit": "6GB", "temp_directory": spill_dir}
        ) as conn,
    ):
        for view in SCHEMAS:
            path = Path(table_path(data_dir, view))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(view)
        return conn.sql(sql.build_standalone_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(row, expected_row), f"{row} instead of {expected_row}"


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    is_positive = np.asarray(labels) == 1
    values = np.asarray(scores, dtype=float)
    return (np.sign(values[is_positive, None] - values[~is_positive]).mean() + 1) / 2


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [
        (is_null, type(value).__name__, value) for is_null, value in exact_values
    ], rounded_floats


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right and type(left) is type(right)
