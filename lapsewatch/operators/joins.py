"""Size-aware joins that broadcast small tables and salt hot keys for large ones."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from lapsewatch.functions.columns import row_bytes_sql
from lapsewatch.operators.parallel import get_shuffle_parallelism
from lapsewatch.operators.skew import hot_keys
from lapsewatch.sources import files
from lapsewatch.sources.scratch import materialize, new_scratch_path

MAX_BROADCAST_BYTES = 48 * 1024 * 1024
SMALL_FILE_BYTES = 1024 * 1024
ROWS_PER_SALT = 10_000
SALTS_PER_TASK = 4


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with its row count and in-memory size.

    The size is the sum of the row sizes. File size is unreliable, as Parquet can compress a
    gigabyte of repetitive values into a few kilobytes.
    """

    rows: DataFrame
    count: int
    size_in_bytes: int

    @classmethod
    def of(cls, table: DataFrame | SizedTable) -> SizedTable:
        """Materialize and measure a DataFrame, or return an existing ``SizedTable`` unchanged."""
        if isinstance(table, SizedTable):
            return table
        path = new_scratch_path(table.sparkSession)
        df = materialize(table, path)
        # Aggregate small files in a single partition to avoid a shuffle.
        is_small = files.size_in_bytes(table.sparkSession, path) <= SMALL_FILE_BYTES
        agg_exprs = ["count(*)", f"coalesce(sum({row_bytes_sql(table.schema)}), 0)"]
        return cls(
            df, *(df.coalesce(1) if is_small else df).selectExpr(*agg_exprs).first()
        )

    def narrowed(self, *columns: str) -> SizedTable:
        """Select or rename columns. A broadcastable table keeps its size as an upper bound."""
        df = self.rows.selectExpr(*columns)
        return (
            replace(self, rows=df)
            if self.size_in_bytes <= MAX_BROADCAST_BYTES
            else self.of(df)
        )


def lookup(
    facts: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    *,
    source: DataFrame | None = None,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left- or inner-join ``facts`` to a lookup ``table`` on ``keys``.

    A small table is broadcast to avoid shuffling the facts. A large one uses a sort-merge join,
    with hot keys salted into buckets of about ``rows_per_salt`` rows, capped at ``SALTS_PER_TASK``
    buckets per task. Only lookup rows with hot keys are replicated. Hot keys are detected in
    ``facts``, or in their upstream ``source`` if given, which avoids computing the facts twice.
    """
    table = SizedTable.of(table)
    if table.size_in_bytes <= broadcast_bytes:
        return facts.join(broadcast(table.rows), list(keys), how)

    (hot,) = hot_keys(facts if source is None else source, keys, hot_rows=rows_per_salt)
    # Without the merge hint, Spark might still broadcast the table based on its file size.
    if not hot.counts:
        return facts.join(table.rows.hint("merge"), list(keys), how)
    max_salts = SALTS_PER_TASK * get_shuffle_parallelism(facts.sparkSession)
    salt_counts = {
        key: min(math.ceil(n / rows_per_salt), max_salts)
        for key, n in hot.counts.items()
    }
    values_sql = ", ".join(f"({key}L, {count})" for key, count in salt_counts.items())
    salt_counts_df = broadcast(
        facts.sparkSession.sql(f"VALUES {values_sql} AS hot(_key, _salts)")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(salt_counts_df, expr(f"{hot.key_hash} = _key"), "left")
        return joined_df.drop("_key").fillna({"_salts": 1})

    # Include the input partition ID in the hash so that identical rows can get different salts.
    fact_salt = pmod(xxhash64(spark_partition_id(), *facts.columns), col("_salts"))
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted_df = with_salt_count(facts).withColumn("_salt", fact_salt).drop("_salts")
    replicated_df = (
        with_salt_count(table.rows).withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def absent_from(
    incoming: DataFrame | SizedTable,
    existing_df: DataFrame,
    keys: Sequence[str],
    *,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Anti-join ``incoming`` against a much larger ``existing_df``, using null-safe equality.

    ``incoming`` must be unique by key. A plain anti-join shuffles the entire existing table. If
    ``incoming`` is small enough to broadcast, a semi-join first filters the existing table to the
    incoming keys, which requires only a scan.
    """
    incoming_table = SizedTable.of(incoming)
    join_key = struct(*keys)
    existing_keys = existing_df.select(join_key.alias("_key"))
    if incoming_table.size_in_bytes <= broadcast_bytes:
        existing_keys = existing_keys.join(
            broadcast(incoming_table.rows.select(join_key.alias("_key"))),
            "_key",
            "left_semi",
        )
    else:
        existing_keys = existing_keys.hint("merge")
    return incoming_table.rows.join(existing_keys, join_key == col("_key"), "left_anti")
