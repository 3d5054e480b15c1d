"""Tests for parsing, ingesting and merging CSV exports. All rows, valid or not, are synthetic."""

import pytest

from lapsewatch.plans import ledger as jobs
from lapsewatch.settings import Settings
from lapsewatch.sources import files
from lapsewatch.streaming.ledger import clean_exports
from tests.helpers import line, collect_sorted_rows, make_table

TIMESTAMP = "2024-03-10 02:30:00"
VALID_LINE = f"1,A,MUG,2,{TIMESTAMP},8.9,20230.0,Aland"


def make_export(spark, *csv_lines, name="day.csv"):
    return make_table(
        spark, "export_lines", [(name, n, text) for n, text in enumerate(csv_lines, 1)]
    )


def test_merge_exports_is_idempotent(spark, workspace):
    existing_row = line(20230, TIMESTAMP, "A", "1", 2, "8.90", "MUG")
    jobs.store_clean_lines(
        workspace, make_table(spark, "invoice_lines", [existing_row])
    )
    new_line = VALID_LINE.replace("MUG", "")
    later_export_df = make_export(
        spark, VALID_LINE, new_line, "cut", "cut", name="b.csv"
    )
    for _ in range(2):
        jobs.merge_exports(
            workspace, later_export_df.union(make_export(spark, new_line, name="a.csv"))
        )
        merged = collect_sorted_rows(jobs.get_clean_table(workspace).read())
        assert [(row[2], row[-1]) for row in merged] == [("MUG", None), (None, "a.csv")]
        assert (
            collect_sorted_rows(jobs.get_quarantine_table(workspace).read())
            == [("b.csv", "cut")] * 2
        )


# The ledger has purchases by customer 1 on 1 and 15 January, and by customer 2 on the 2nd and 20th.
# Each case pairs exported (customer, day) sales with the expected labels: (customer, cutoff day,
# last purchase day before the cutoff, churn, previous churn, change type).
UNCHANGED = [(1, 10, 1, 0, 0, "unchanged"), (2, 10, 2, 1, 1, "unchanged")]
DELIVERY_CASES = {
    "empty": ([], UNCHANGED),
    "re-sent": ([(1, 15)], UNCHANGED),
    "backdated": (
        [(2, 12), (3, 3)],
        [UNCHANGED[0], (2, 10, 2, 0, 1, "updated"), (3, 10, 3, 1, None, "inserted")],
    ),
    "later": ([(3, 22)], [(1, 12, 1, 0, 0, "unchanged"), (2, 12, 2, 0, 1, "updated")]),
}


@pytest.mark.parametrize("case", DELIVERY_CASES)
def test_refresh_labels_reports_changes_from_pre_merge_labels(
    spark, workspace, monkeypatch, case
):
    def merge_and_refresh(sales):
        csv_lines = [
            f"1,A,ITEM,1,2024-01-{day:02d} 10:00:00,1,{customer_id},Aland"
            for customer_id, day in sales
        ]
        jobs.merge_exports(workspace, make_export(spark, *csv_lines))
        labels = collect_sorted_rows(jobs.refresh_labels(workspace, settings))
        return [(row[1], row[2].day, row[3].day, *row[4:]) for row in labels]

    def fail_on_label_write(spark, path, text):
        if "/labels/" in path:
            raise OSError("made-up failure")
        original_write_note(spark, path, text)

    settings = Settings(horizon_days=10, window_count=1)
    original_write_note = files.write_note
    existing_sales = [(1, 1), (1, 15), (2, 2), (2, 20)]
    ledger = [
        line(customer_id, f"2024-01-{day:02d} 10:00", invoice="1")
        for customer_id, day in existing_sales
    ]
    jobs.label_customers(
        workspace, make_table(spark, "invoice_lines", ledger), settings
    )
    sales, expected = DELIVERY_CASES[case]
    if expected != UNCHANGED:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
            patch.setattr(files, "write_note", fail_on_label_write)
            merge_and_refresh(sales)
    assert merge_and_refresh(sales) == merge_and_refresh(sales) == expected
    if case == "backdated":
        assert [row[-1] for row in merge_and_refresh([(1, 4)])] == [
            "updated",
            "unchanged",
            "unchanged",
        ]
