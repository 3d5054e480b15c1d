"""Test generic operators against brute-force results on data skewed toward one key."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from lapsewatch.functions.arrays import pad_left, pad_right, l2_normalize
from lapsewatch.operators.joins import absent_from, lookup
from lapsewatch.operators.quantiles import summarize_by_group
from lapsewatch.operators.running import assign_dense_ids, with_running_totals
from lapsewatch.operators.skew import hot_keys
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(count: int = 900) -> list[tuple[str, int, int]]:
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", "z"]
    rows = [(rng.choice(groups), n, rng.randrange(-5, 20)) for n in range(count)]
    return [*rows, ("one", -1, 3)]


@pytest.fixture
def skewed(spark):
    return create_dataframe(spark, make_skewed_rows(), "name string, n int, amount int")


@pytest.mark.parametrize("hot_rows", [None, 300, 10_000])
def test_running_totals_accumulate_across_range_partitions(skewed, hot_rows):
    skewed_keys = hot_rows and hot_keys(skewed, ["name"], hot_rows=hot_rows)[0]
    expected = []
    for name in {row[0] for row in make_skewed_rows()}:
        group = sorted(
            (row for row in make_skewed_rows() if row[0] == name), reverse=True
        )
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, cumsum, sums[-1]) for row, cumsum in zip(group, sums, strict=True)
        ]
    totals_df = with_running_totals(
        skewed, ["name"], [desc("n")], ["amount"], skewed_keys
    )
    assert collect_sorted_rows(totals_df) == sorted(expected)


@pytest.mark.parametrize("hot_rows", [None, 300])
def test_running_totals_distribute_hot_key_across_partitions(skewed, hot_rows):
    skewed_keys = hot_rows and hot_keys(skewed, ["name"], hot_rows=hot_rows)[0]
    totals_df = with_running_totals(skewed, ["name"], ["n"], ["amount"], skewed_keys)
    rows = totals_df.withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in rows if row.name == "hot")
    assert max(partition_sizes.values()) < 0.6 * partition_sizes.total()


def test_dense_ids_are_assigned_in_code_point_order(spark):
    codes = ["b", "B", " b", "b", "010", "10", "～", "😀", ""]
    ids_df = assign_dense_ids(
        create_dataframe(spark, zip(codes), "code string"), "code", "id", start=1
    )
    assert collect_sorted_rows(ids_df) == [
        (code, n) for n, code in enumerate(sorted(set(codes)), start=1)
    ]


def test_summarize_by_group_matches_numpy(skewed):
    for row in summarize_by_group(
        skewed, ["name"], "amount", [0, 33, 50, 99, 100]
    ).collect():
        values = [amount for name, _, amount in make_skewed_rows() if name == row.name]
        assert row.n_values == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert row.mean_value == pytest.approx(np.mean(values))
        assert row.std_value == (
            pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
        )
        percentiles = [row.p0, row.p33, row.p50, row.p99, row.p100]
        assert percentiles == pytest.approx(np.percentile(values, [0, 33, 50, 99, 100]))


def test_quantile_interpolates_between_values(spark):
    df = create_dataframe(spark, zip([1.0, 2.0, None, 4.0, 8.0]), "x double")
    assert summarize_by_group(df, [], "x", [80]).first().p80 == pytest.approx(5.6)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_matches_standard_join(spark, skewed, how, broadcast_bytes):
    fact_df = skewed.replace("z", None, "name")
    lookup_rows = [("hot", 1), ("a", 2), (None, 3), ("unused", 4)]
    lookup_df = create_dataframe(spark, lookup_rows, "name string, v int")
    joined_df = lookup(
        fact_df,
        lookup_df,
        ["name"],
        how,
        broadcast_bytes=broadcast_bytes,
        rows_per_salt=40,
    )
    assert_same_rows(joined_df, fact_df.join(lookup_df, "name", how))


def test_lookup_salts_hot_key_when_table_is_too_large_to_broadcast(spark, skewed):
    lookup_df = create_dataframe(spark, [("hot", 1)], "name string, v int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = lookup(
            skewed, lookup_df, ["name"], broadcast_bytes=0, rows_per_salt=20
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_absent_from_uses_null_safe_equality(spark, broadcast_bytes):
    existing_df = create_dataframe(
        spark, [("a", None), ("b", 1), (None, None)], "k string, n int"
    )
    incoming_df = create_dataframe(
        spark, [("a", None), ("a", 0), ("B", 1), (None, None)], "k string, n int"
    )
    unmatched_df = absent_from(
        incoming_df, existing_df, ["k", "n"], broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted_rows(unmatched_df) == [("B", 1), ("a", 0)]


@pytest.mark.parametrize(
    ("items", "length", "right", "left"),
    [
        ([1, 2, 3], 5, [1, 2, 3, 0, 0], [0, 0, 1, 2, 3]),
        ([1, 2, 3, 4, 5, 6, 7], 4, [4, 5, 6, 7], [4, 5, 6, 7]),
        ([], 3, [0, 0, 0], [0, 0, 0]),
    ],
)
def test_padding_keeps_last_elements(spark, items, length, right, left):
    df = create_dataframe(spark, [(items,)], "ids array<int>")
    padded_df = df.select(
        *(pad(col("ids"), length, lit(0)) for pad in (pad_right, pad_left))
    )
    assert tuple(padded_df.first()) == (right, left)


def test_l2_normalize_preserves_zero_vectors(spark):
    vectors_df = create_dataframe(
        spark, [([3.0, -4.0],), ([0.0, 0.0],)], "v array<float>"
    )
    normalized = [row[0] for row in vectors_df.select(l2_normalize(col("v"))).collect()]
    assert normalized == [[0.6, -0.8], [0.0, 0.0]]
