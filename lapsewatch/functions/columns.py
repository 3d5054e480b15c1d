"""Helpers for aliasing columns and estimating row sizes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

FIELD_BYTES = 8


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression with its key, for ``select``, ``agg`` and ``struct``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in columns.items()
    ]


def row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Return SQL estimating a row's memory: a word per row and field, plus variable-length data."""
    field_sizes = [
        _value_bytes_sql(f"{prefix}`{field.name}`", field.dataType) for field in schema
    ]
    return " + ".join([f"{FIELD_BYTES}L", *field_sizes])


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return row_bytes_sql(data_type, f"{expr}.")
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_size = f"{FIELD_BYTES}L * array_size({expr})"
    elif isinstance(data_type, ArrayType):
        element_size = _value_bytes_sql("entry", data_type.elementType)
        payload_size = (
            f"aggregate({expr}, 0L, (total, entry) -> total + {element_size})"
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({expr})"
    else:
        return str(FIELD_BYTES)
    return f"{FIELD_BYTES} + coalesce({payload_size}, 0)"
