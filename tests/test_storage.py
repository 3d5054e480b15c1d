"""Tests for workspaces, incremental tables and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from lapsewatch.ledger.windows import Windows
from lapsewatch.operators.joins import absent_from
from lapsewatch.plans.ledger import get_clean_table, store_clean_lines, read_clean_lines
from lapsewatch.sources import files, increments
from lapsewatch.sources.increments import AppendTable, LineTable, UpsertTable
from lapsewatch.sources.literals import create_dataframe
from lapsewatch.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from lapsewatch.sources.tables import LINE_COLUMNS
from lapsewatch.sources.workspace import METADATA_FILE, MissingTableError
from tests import helpers
from tests.helpers import line, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_dataframe(spark, rows, "key string, value int")


def test_write_overwrites_all_partitions(workspace, pairs):
    workspace.write("t", pairs(("a", 1), ("b", 2)), "key")
    assert collect_sorted_rows(workspace.write("t", pairs(("b", 3)), "key")) == [
        ("b", 3)
    ]
    assert workspace.write("t", pairs(), "key").columns == ["key", "value"]


def test_write_does_not_overwrite_unmanaged_directory(workspace, pairs):
    pairs(("theirs", 1)).write.parquet(workspace.path("t"))
    with pytest.raises(FileExistsError, match="left alone"):
        workspace.write("t", pairs(("ours", 2)))
    assert collect_sorted_rows(workspace.spark.read.parquet(workspace.path("t"))) == [
        ("theirs", 1)
    ]


def test_metadata_is_stored_per_version(workspace, pairs):
    workspace.write("t", pairs(("a", 1)), origin="first run")
    workspace.write("t", pairs(("a", 2)))
    assert workspace.version("t", 0).notes["origin"] == "first run"
    assert "origin" not in workspace.version("t").notes


def test_uncommitted_table_is_treated_as_missing(workspace, pairs):
    pairs(("a", 1)).write.parquet(workspace.path("t", 0))
    Path(workspace.path("t", 0), METADATA_FILE).write_text('{"schema":')
    with pytest.raises(MissingTableError):
        workspace.read("t")


def test_failed_overwrite_preserves_previous_version(workspace, pairs):
    original_df = workspace.write("t", pairs(("a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        workspace.write(
            "t", original_df.filter("assert_true(value < 0, 'made-up failure') IS NULL")
        )
    assert collect_sorted_rows(workspace.read("t")) == [("a", 1)]
    assert collect_sorted_rows(workspace.write("t", pairs(("b", 2)))) == [("b", 2)]
    assert collect_sorted_rows(original_df) == [("a", 1)]


def test_published_reports_are_rounded_only_in_csv(spark, workspace):
    df = create_dataframe(spark, [("x", 0.123456)], "name string, v double")
    published_df = workspace.publish("r", df)
    (csv_path,) = Path(workspace.version("reports/r").folder).glob("*.csv")
    assert csv_path.read_text().split() == ["name,v", "x,0.1235"]
    assert published_df.first().v == 0.123456


def test_batch_replay_is_idempotent(workspace, pairs):
    table = AppendTable(workspace, "t")
    table.add(pairs(("a", 1)), 0)
    for _ in range(2):
        table.add(pairs(("b", 2)), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="past batch 0"):
        table.add(pairs(), 0)


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(workspace, pairs):
    table = AppendTable(workspace, "t")
    table.add(pairs(("a", 1)), 0)
    table.add(pairs(("b", 2)), 1)
    Path(workspace.path("t", 1), METADATA_FILE).write_text("")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.add(pairs(("b", 2), ("c", 3)), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_insert_new_deduplicates_only_against_matching_dates(
    spark, workspace, monkeypatch
):
    def insert_days(*days):
        rows = [line(when=f"2024-01-{day:02d} 23:59") for day in days]
        table.insert_new(helpers.make_table(spark, "invoice_lines", rows))
        return [row[4].day for row in collect_sorted_rows(table.read())]

    def absent_from_spy(incoming_df, existing_df, keys):
        existing_counts.append(existing_df.count())
        return absent_from(incoming_df, existing_df, keys)

    table = LineTable(workspace, "t")
    existing_counts = []
    monkeypatch.setattr(increments, "absent_from", absent_from_spy)
    assert insert_days(*range(1, 21)) == list(range(1, 21))
    assert insert_days(2, 20, 21) == insert_days() == list(range(1, 22))
    assert existing_counts == [2, 0] and table.read().columns == list(LINE_COLUMNS)


def test_day_and_window_filters_prune_month_partitions(spark, workspace):
    rows = [line(when=f"2024-{month:02d}-15 10:00") for month in range(1, 13)]
    store_clean_lines(workspace, helpers.make_table(spark, "invoice_lines", rows))
    # Corrupt the other partitions so that reading anything but November fails.
    for path in Path(workspace.root).rglob("*.parquet"):
        if "2024-11" not in path.parent.name:
            path.write_text("unreadable")
    assert (
        len(
            collect_sorted_rows(
                get_clean_table(workspace).on_days([date(2024, 11, 15)])
            )
        )
        == 1
    )
    november = Windows.ending(date(2024, 12, 1), horizon_days=30, count=1)
    assert (
        len(collect_sorted_rows(november.label_period(read_clean_lines(workspace)[0])))
        == 1
    )


def test_upsert_keeps_latest_row_across_compactions(workspace, pairs, monkeypatch):
    monkeypatch.setattr(increments, "PARTS_PER_MERGE", 2)
    table = UpsertTable(workspace, "t", ["key"])
    expected = {}
    for batch_id, keys in enumerate(["ab", "b", "", "c", "ad", "b", "e"]):
        table.add(pairs(*[(key, batch_id) for key in keys]), batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert len(table.parts()) == (batch_id + 1).bit_count()


def test_compaction_does_not_rewrite_initial_load(spark, workspace, monkeypatch):
    monkeypatch.setattr(increments, "PARTS_PER_MERGE", 2)
    table = LineTable(workspace, "t")
    table.start(helpers.make_table(spark, "invoice_lines", [line(0)]))
    for customer_id in (1, 2):
        table.insert_new(
            helpers.make_table(spark, "invoice_lines", [line(customer_id)])
        )
    assert table.parts() == [(0, None), (3, 1)]
    assert collect_sorted_rows(table.read(after=0).select("customer_id")) == [
        (1,),
        (2,),
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = new_scratch_path(spark)
        materialize(spark.range(3), scoped_path)
        assert scoped_path.startswith(get_checkpoint_dir(spark)) and files.exists(
            spark, scoped_path
        )
    assert not files.exists(spark, scoped_path)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "x"}
    )
    assert get_checkpoint_dir(configured_session) == "x"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
