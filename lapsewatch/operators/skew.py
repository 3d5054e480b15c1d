"""Detect hot keys and process them separately to mitigate data skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lapsewatch.operators.parallel import (
    repartition_by_row_count,
    get_shuffle_parallelism,
)

Transform = Callable[[DataFrame], DataFrame]

HOT_KEY_MIN_ROWS = 50_000
SAMPLES_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """Hot keys for a set of key ``columns``, with estimated row ``counts`` by key hash.

    ``total`` is the table's estimated row count, or 0 if it does not exceed the hot key threshold.
    """

    columns: Sequence[str]
    counts: dict[int, float] = field(default_factory=dict)
    total: float = 0

    @property
    def key_hash(self) -> str:
        """SQL expression that hashes the key columns, treating null as a regular value."""
        return f"xxhash64({', '.join(self.columns)})"

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        hash_literals = ", ".join(f"{key}L" for key in self.counts)
        return f"({self.key_hash} IN ({hash_literals}))" if hash_literals else "false"


def hot_keys(
    rows: DataFrame, *key_sets: Sequence[str], hot_rows: int = HOT_KEY_MIN_ROWS
) -> list[HotKeys]:
    """Find keys with more than ``hot_rows`` rows for each set of key columns, in a single scan.

    Counts are estimated from a sample, since they affect only the execution plan, not the results.
    The limit allows two keys per task per set; any further key has under half a task's share.
    """
    # Add a constant key, shared by all rows, to estimate the total row count.
    results = list(map(HotKeys, [*key_sets, ["true"]]))
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_rows)
    hashes_sql = ", ".join(hot.key_hash for hot in results)
    top_keys = (
        rows.sample(fraction, seed=0)
        .selectExpr(f"posexplode(array({hashes_sql})) AS (key_set, key)")
        .groupBy("key_set", "key")
        .count()
        .filter(col("count") > fraction * hot_rows)
        .orderBy(desc("count"))
        .limit(2 * get_shuffle_parallelism(rows.sparkSession) * len(key_sets) + 1)
    )
    for set_index, key_hash, count in top_keys.collect():
        results[set_index].counts[key_hash] = count / fraction
    total = sum(results.pop().counts.values())
    return [replace(hot, total=total) for hot in results]


def apply_per_key(
    rows: DataFrame,
    hot: HotKeys | None,
    transform: Transform,
    hot_transform: Transform | None = None,
) -> DataFrame:
    """Repartition by key and apply ``transform``, reusing one shuffle for all grouping on that key.

    Grouping or sorting highly compressed input directly in the scan tasks would spill to disk.
    Rows with ``hot`` keys skip the repartition and use ``hot_transform`` if given. If ``hot`` is
    None, all rows are treated as hot.
    """
    if hot is None:
        return (hot_transform or transform)(rows)
    non_hot_df = transform(
        repartition_by_row_count(
            rows.filter(f"NOT {hot.condition}"), hot.total, *hot.columns
        )
    )
    if not hot.counts:
        return non_hot_df
    return non_hot_df.unionByName(
        (hot_transform or transform)(rows.filter(hot.condition))
    )
