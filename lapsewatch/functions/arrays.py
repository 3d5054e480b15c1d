"""Column expressions for short arrays and fixed-size vectors."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

MIN_NORM = 1e-12


def collect_ordered_list(value: Column, position: Column) -> Column:
    """Collect a group's values, including nulls, into an array in ascending ``position`` order.

    The array is held in memory, so limit the group size first (see ``top_n_per_group``).
    """
    entry = struct(position.alias("position"), value.alias("value"))
    return sort_array(collect_list(entry))["value"]


def drop_last(items: Column) -> Column:
    """Drop the last element of a non-empty array."""
    return F.slice(items, 1, F.size(items) - 1)


def pad_right(items: Column, length: int, filler: Column) -> Column:
    """Keep the last ``length`` elements, right-padding with ``filler`` to exactly that length."""
    start = greatest(F.size(items) - length + 1, lit(1))
    return F.slice(concat(items, array_repeat(filler, length)), start, length)


def pad_left(items: Column, length: int, filler: Column) -> Column:
    """Keep the last ``length`` elements, left-padding with ``filler`` to exactly that length."""
    return F.slice(concat(array_repeat(filler, length), items), -length, length)


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(expressions)})")


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product, unrolled so that it stays within whole-stage codegen.

    Subscripts or casts would make the generated code too large for the JVM to compile.
    """
    return expr(
        " + ".join(f"get({left}, {i}) * get({right}, {i})" for i in range(size))
    )


def vector_sum(vector: str, size: int) -> Column:
    """Sum a group's vectors element-wise, with partial aggregation before the shuffle."""
    return array_of(f"sum(get({vector}, {i}))" for i in range(size))


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm in double precision. A zero vector stays zero."""

    def divide_by_norm(norm: Column) -> Column:
        return transform(vector, lambda x: x / norm)

    return aggregate(
        vector.cast("array<double>"),
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda acc: divide_by_norm(greatest(sqrt(acc), lit(MIN_NORM))),
    )
