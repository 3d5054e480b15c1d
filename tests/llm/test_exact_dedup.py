"""Test exact deduplication against Python and SQL reference implementations."""

from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import lower

from lapsewatch import sql
from lapsewatch.llm import queries
from lapsewatch.llm.__main__ import main
from lapsewatch.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    count_rows_per_partition,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
)


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_batches_and_partitions(spark, keep, choose):
    prefix = generate_text(0, 30)
    texts = {
        n: prefix + ("" if n % 3 == 0 else str(n % 40)) for n in range(200)
    } | make_edge_case_texts()
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[(text or "").encode()].append(doc_id)
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids), sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert collect_sorted_rows(
        group_exact_duplicates(make_edge_case_documents(spark, texts), keep)
    ) == sorted(expected)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "string(IF(id % 2 = 0, 0, id)) AS text"
    )
    groups_df = group_exact_duplicates(docs_df)
    assert groups_df.filter("keep_id = 0 AND group_size = 6000").count() == 6_000
    assert max(count_rows_per_partition(groups_df)) < 4_000


def test_deduplicates_on_normalised_text_and_keeps_original(spark):
    docs_df = documents(spark, {1: "A b", 2: "a B", 3: "a  b"})
    assert collect_sorted_rows(drop_exact_duplicates(docs_df, normalise=lower)) == [
        (1, "A b"),
        (3, "a  b"),
    ]


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            sql.build_standalone_sql("exact_copy_groups")
        ).to_arrow_table()
    assert_same_rows(queries.exact_copy_groups(spark, small_dir), expected)


def test_query_runs_from_cli(spark, small_dir, tmp_path):
    main(["exact_copy_groups", small_dir, str(tmp_path / "groups")])
    output_df = spark.read.parquet(str(tmp_path / "groups"))
    assert (
        output_df.count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )


def test_empty_input_yields_no_groups(spark):
    assert group_exact_duplicates(documents(spark, {})).collect() == []
