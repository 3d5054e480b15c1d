"""Test partition balance and result correctness when one key holds a third of the rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lapsewatch.ledger.cleaning import clean_lines, clean_lines_by_customer
from lapsewatch.operators import parallel
from lapsewatch.operators.joins import SizedTable, lookup
from lapsewatch.operators.parallel import (
    get_shuffle_parallelism,
    repartition_across_cores,
)
from lapsewatch.operators.skew import HOT_KEY_MIN_ROWS, hot_keys
from lapsewatch.sources.literals import create_dataframe
from lapsewatch.sources.scratch import materialize
from tests.helpers import (
    get_physical_plan,
    collect_sorted_rows,
    count_rows_per_partition,
)

# For each skew scenario, the columns that hold the same value in a third of the rows.
SHARED_COLUMNS = {
    "customer": {"customer_id"},
    "order": {"customer_id", "invoice"},
    "copies": {"customer_id", "invoice", "stock_code"},
}


def make_skewed_ledger(spark, skewed_columns):
    def build_expr(column, default_expr):
        return (
            f"if(id % 3 = 0, -1, {default_expr})"
            if column in skewed_columns
            else default_expr
        )

    return spark.range(6 * HOT_KEY_MIN_ROWS).selectExpr(
        f"string({build_expr('invoice', 'id div 10')}) AS invoice",
        f"string({build_expr('stock_code', 'id div 2')}) AS stock_code",
        "string(NULL) AS description",
        "1L AS quantity",
        "TIMESTAMP_NTZ '2024-01-01' AS invoice_date",
        "cast(1 AS decimal(12,2)) AS price",
        f"{build_expr('customer_id', 'id div 100')} AS customer_id",
        "'Aland' AS country",
    )


def fingerprint(df):
    return df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("hot", SHARED_COLUMNS)
def test_cleaning_shuffles_each_line_once_into_balanced_partitions(spark, hot):
    raw_df = make_skewed_ledger(spark, SHARED_COLUMNS[hot])
    clean_df = clean_lines_by_customer(raw_df)
    *branches, _ = get_physical_plan(clean_df).split("Range (")
    assert [branch.count("Exchange") for branch in branches] == [1] * (
        1 + (hot != "customer")
    )
    assert ("HashAggregate" in branches[-1].split("Exchange")[1]) == (hot != "customer")
    partition_sizes = count_rows_per_partition(clean_df)
    assert max(partition_sizes) < sum(partition_sizes) / 5
    assert fingerprint(clean_df) == fingerprint(clean_lines(raw_df))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("hot", ["customer", "order"])
def test_cleaning_splits_only_hot_customers_across_partitions(spark, hot):
    clean_df = clean_lines_by_customer(make_skewed_ledger(spark, SHARED_COLUMNS[hot]))
    partitions_df = clean_df.select("customer_id", spark_partition_id()).distinct()
    assert collect_sorted_rows(
        partitions_df.groupBy("customer_id").count().filter("count > 1")
    ) == [(-1, 8)]


def test_hot_keys_detects_null_key(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    by_id, by_key = hot_keys(df, ["id"], ["key"], hot_rows=1_000)
    null_hash = df.filter("key IS NULL").selectExpr(by_key.key_hash).first()[0]
    assert by_id.counts == {} and by_key.counts == pytest.approx(
        {null_hash: 10_000}, rel=0.2
    )


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    table = SizedTable.of(
        spark.range(2_000).selectExpr("id", "repeat('x', 50000) AS text")
    )
    assert table.count == 2_000 and table.size_in_bytes > 2_000 * 50_000
    joined_df = lookup(materialize(spark.range(1_990, 2_010)), table, ["id"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert joined_df.filter("text IS NULL").count() == 10


def test_table_size_includes_nested_values(spark):
    schema = "offers array<struct<code: string, vector: array<float>>>"
    sizes = [
        SizedTable.of(create_dataframe(spark, [(offers,)], schema)).size_in_bytes
        for offers in (None, [None, ("", None)], [None, ("é" * 50, [0.0] * 10)])
    ]
    assert sizes[0] < sizes[1] == sizes[2] - 100 - 80


@pytest.mark.usefixtures("many_partitions")
def test_lookup_distributes_duplicate_rows_across_partitions(spark):
    fact_df = spark.range(0, 4_000, 1, 40).selectExpr("id * 0 AS key")
    lookup_df = create_dataframe(spark, [(0, "found")], "key bigint, value string")
    partition_sizes = count_rows_per_partition(
        lookup(fact_df, lookup_df, ["key"], broadcast_bytes=0, rows_per_salt=100)
    )
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 2_000


def test_repartition_uses_full_parallelism_after_shuffle_on_same_key(spark):
    grouped_df = spark.range(5_000).groupBy((col("id") % 1_000).alias("key")).count()
    assert len(
        count_rows_per_partition(repartition_across_cores(grouped_df, "key"))
    ) == get_shuffle_parallelism(spark)


@pytest.mark.parametrize("clean", [clean_lines, clean_lines_by_customer])
def test_deduplication_runs_only_on_partitions_of_bounded_size(
    spark, monkeypatch, clean
):
    monkeypatch.setattr(parallel, "MOST_GROUPED_ROWS", 5_000)
    clean_df = clean(make_skewed_ledger(spark, set()))
    assert "HashAggregate" not in get_physical_plan(clean_df).split("Exchange")[1]
    partition_sizes = count_rows_per_partition(clean_df)
    assert sum(partition_sizes) == 3 * HOT_KEY_MIN_ROWS and max(partition_sizes) < 5_000
