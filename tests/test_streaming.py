"""Test that streaming matches batch results across micro-batch boundaries, restarts and failures."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException
from lapsewatch.plans.ledger import get_clean_table, get_quarantine_table
from lapsewatch.sources.increments import AppendTable
from lapsewatch.sources.tables import read_table_stream
from lapsewatch.streaming import ledger, requests
from tests.helpers import line, collect_sorted_rows, write_parquet_file


@pytest.fixture
def fail_after_write(monkeypatch):
    """Return a function that injects a single failure right after the nth successful batch write."""

    def inject_failure(num_writes):
        original_add = AppendTable.add
        call_counter = itertools.count(1)

        def add_with_failure(self, *args, **kwargs):
            result = original_add(self, *args, **kwargs)
            if next(call_counter) == num_writes:
                raise OSError("made-up failure")
            return result

        monkeypatch.setattr(AppendTable, "add", add_with_failure)

    return inject_failure


def run_with_restarts(write_input_file, start_query):
    """Write two input files, expect the query to fail, restart it, then process a third file."""
    write_input_file(0)
    write_input_file(1)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        start_query().awaitTermination()
    start_query().awaitTermination()
    write_input_file(2)
    start_query().awaitTermination()


def stream_one_file_per_batch(spark, input_dir):
    return read_table_stream(spark, str(input_dir), "invoice_lines", files_per_batch=1)


def test_customer_totals_update_only_keys_in_micro_batch(
    spark, workspace, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    write_parquet_file(
        spark, input_dir / "0.parquet", "invoice_lines", [line(n) for n in range(2_000)]
    )
    ledger.customer_totals(
        workspace, stream_one_file_per_batch(spark, input_dir)
    ).awaitTermination()
    write_parquet_file(
        spark, input_dir / "1.parquet", "invoice_lines", [line(7), line(7, code="B")]
    )
    with monkeypatch.context() as patch:
        patch.delattr(AppendTable, "_scan")
        query = ledger.customer_totals(
            workspace, stream_one_file_per_batch(spark, input_dir)
        )
        query.awaitTermination()
    assert [
        state.numRowsUpdated for state in query.recentProgress[0].stateOperators
    ] == [1, 1]
    totals_df = ledger.get_totals_table(workspace).read().filter("n_items > 1")
    assert collect_sorted_rows(
        totals_df.select("customer_id", "n_orders", "n_items")
    ) == [(7, 1, 2)]
