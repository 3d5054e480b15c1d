"""Jobs that ingest, clean and label the ledger, as a full load or incrementally from new exports.

A workspace has one clean lines table and one labels table. Batch merges and streams append to the
clean lines, and all downstream jobs read both tables.
"""

import logging
from collections import Counter
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lapsewatch.functions.times import DAY_OF_SALE
from lapsewatch.ledger.cleaning import (
    clean_lines_by_customer,
    filter_valid_lines,
    with_revenue,
)
from lapsewatch.ledger.labels import (
    build_churn_labels,
    detect_label_changes,
    label_summary,
    purchase_days,
)
from lapsewatch.ledger.windows import ANY_DAY, Windows
from lapsewatch.operators.joins import absent_from
from lapsewatch.operators.parallel import run_concurrently
from lapsewatch.plans import names
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.exports import (
    accepted_lines,
    broken_lines,
    parse_exports,
    read_exports,
)
from lapsewatch.sources.increments import AppendTable, LineTable
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import (
    LINE_COLUMNS,
    SCHEMAS,
    read_table_from_path,
    read_table,
)
from lapsewatch.sources.workspace import Workspace

log = logging.getLogger(__name__)


class WindowMismatchError(ValueError):
    """Raised when combining tables built for different windows, which risks label leakage."""


def get_clean_table(workspace: Workspace) -> LineTable:
    """Return the clean lines table. Lines from exports record their source in ``first_file``."""
    schema = f"{SCHEMAS['invoice_lines']}, revenue decimal(18,2), first_file string"
    return LineTable(workspace, names.CLEAN_LINES, schema)


def get_quarantine_table(workspace: Workspace) -> AppendTable:
    """Return the table of malformed lines from merged and streamed exports, with file names."""
    return AppendTable(workspace, names.QUARANTINE, "file_name string, bad_line string")


def ingest_exports(workspace: Workspace, csv_path: str) -> DataFrame:
    """Overwrite the ingested lines table from a CSV export or a directory of exports.

    Parsed lines go to the ``verdict=accepted`` partition. Malformed lines go to
    ``verdict=quarantined``, with their raw text in ``bad_line``. Returns both.
    """
    parsed_df = parse_exports(read_exports(workspace.spark, csv_path))
    tagged_df = parsed_df.withColumn(
        "verdict", expr("if(bad_line IS NULL, 'accepted', 'quarantined')")
    )
    return workspace.write(names.INGESTED_LINES, tagged_df, "verdict").drop("verdict")


def read_ledger(workspace: Workspace, path: str, csv: bool = False) -> DataFrame:
    """Read the raw ledger from Parquet or CSV at ``path``. CSV exports are ingested first."""
    if csv or path.endswith(".csv"):
        return accepted_lines(ingest_exports(workspace, path))
    return read_table_from_path(workspace.spark, path, "invoice_lines")


def store_clean_lines(
    workspace: Workspace, raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the clean lines table from a raw ledger."""
    excluded_codes = settings.non_product_codes
    table = get_clean_table(workspace)
    daily_counts = (
        filter_valid_lines(raw_df, excluded_codes)
        .groupBy(expr(DAY_OF_SALE))
        .count()
        .collect()
    )
    monthly_counts: Counter[date] = Counter()
    for day, count in daily_counts:
        monthly_counts[day.replace(day=1)] += count
    lines = clean_lines_by_customer(raw_df, excluded_codes, monthly_counts)
    last_day = max((day.isoformat() for day, _ in daily_counts), default=None)
    table.start(
        lines.withColumn("first_file", lit(None).cast("string")), last_day=last_day
    )
    return table.read().drop("first_file")


def read_last_day(workspace: Workspace) -> date:
    """Return the date of the latest clean line from table metadata, without a scan."""
    last_day = workspace.version(names.CLEAN_LINES).notes["last_day"]
    return date.fromisoformat(last_day) if last_day else ANY_DAY


def read_clean_lines(
    workspace: Workspace, settings: Settings = DEFAULTS
) -> tuple[DataFrame, Windows]:
    """Return the stored clean lines and their windows."""
    return get_clean_table(workspace).by_month().drop("first_file"), _get_windows(
        workspace, settings
    )


def build_lineage_metadata(
    workspace: Workspace, settings: Settings = DEFAULTS
) -> dict[str, Any]:
    """Return the current source version and windows for a table built from ``read_clean_lines``."""
    lines_version = workspace.version(names.CLEAN_LINES).number
    return {
        "lines_version": lines_version,
        "windows": _get_windows(workspace, settings).dates(),
    }


def is_current(
    workspace: Workspace, table_name: str, settings: Settings = DEFAULTS
) -> bool:
    """Return whether the table exists and was built from the current clean lines and windows."""
    version = workspace.find(table_name)
    return (
        bool(version)
        and build_lineage_metadata(workspace, settings).items() <= version.notes.items()
    )


def read_matching_labels(workspace: Workspace, metadata: dict[str, Any]) -> DataFrame:
    """Read the labels, raising ``WindowMismatchError`` unless their windows match ``metadata``."""
    labels_version = workspace.version(names.LABELS)
    if labels_version.notes["windows"] != metadata["windows"]:
        raise WindowMismatchError(
            f"the labels have the windows {labels_version.notes['windows']}, not {metadata['windows']}"
        )
    return workspace.read(names.LABELS, labels_version.number)


def label_customers(
    workspace: Workspace, raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the clean lines, the labels by window, and each window's size and churn rate."""
    store_clean_lines(workspace, raw_df, settings)
    labels = build_churn_labels(*read_clean_lines(workspace, settings))
    return _store_labels(workspace, labels, build_lineage_metadata(workspace, settings))


def create_cleaned_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace with clean lines from the ledger in ``data_dir``."""
    workspace = Workspace.temporary(spark)
    store_clean_lines(workspace, read_table(spark, data_dir, "invoice_lines"))
    return workspace


def create_labelled_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace with clean lines and labels from the ledger in ``data_dir``."""
    workspace = Workspace.temporary(spark)
    label_customers(workspace, read_table(spark, data_dir, "invoice_lines"))
    return workspace


def merge_exports(
    workspace: Workspace,
    export_lines: DataFrame,
    settings: Settings = DEFAULTS,
    batch_id: int | None = None,
) -> None:
    """Insert new, deduplicated export lines into the clean table and quarantine malformed ones.

    Idempotent: merging a file again adds nothing to either table. A stream reads each file only
    once, so it passes ``batch_id`` to skip the duplicate check against the quarantine table.
    """
    parsed_df = materialize(parse_exports(export_lines))
    purchases = filter_valid_lines(
        accepted_lines(parsed_df), settings.non_product_codes
    )
    deduplicated_df = purchases.groupBy(*LINE_COLUMNS).agg(
        F.min("file_name").alias("first_file")
    )
    incoming_df = with_revenue(deduplicated_df).select(
        *LINE_COLUMNS, "revenue", "first_file"
    )

    def quarantine_malformed_lines() -> None:
        quarantine = get_quarantine_table(workspace)
        malformed_df = broken_lines(parsed_df)
        if batch_id is None and quarantine.parts():
            malformed_df = absent_from(
                malformed_df, quarantine.read(), malformed_df.columns
            )
        quarantine.add(malformed_df, batch_id)

    run_concurrently(
        workspace.spark,
        [
            quarantine_malformed_lines,
            lambda: get_clean_table(workspace).insert_new(incoming_df),
        ],
    )


def refresh_labels(workspace: Workspace, settings: Settings = DEFAULTS) -> DataFrame:
    """Refresh the labels from the clean table, recomputing the windows from its latest date.

    Returns all labels, compared to the previous version by ``detect_label_changes``. Up-to-date
    labels are not rewritten, so rerunning or resuming after an interruption gives the same result.
    """
    if not is_current(workspace, names.LABELS, settings):
        metadata = build_lineage_metadata(workspace, settings)
        previous_version = workspace.find(names.LABELS)
        new_labels = build_churn_labels(
            _refresh_purchase_days(workspace), _get_windows(workspace, settings)
        )
        _store_labels(
            workspace,
            new_labels,
            metadata
            | ({"replaced": previous_version.number} if previous_version else {}),
        )
    current_version = workspace.version(names.LABELS)
    previous_labels = workspace.read(
        names.LABELS, current_version.notes.get("replaced", current_version.number)
    )
    return detect_label_changes(
        previous_labels, workspace.read(names.LABELS), _get_windows(workspace, settings)
    )


def _get_windows(workspace: Workspace, settings: Settings) -> Windows:
    return Windows.ending(
        read_last_day(workspace), settings.horizon_days, settings.window_count
    )


def _store_labels(
    workspace: Workspace, labels: DataFrame, metadata: dict[str, Any]
) -> DataFrame:
    stored_labels = workspace.write(names.LABELS, labels, "window_name", **metadata)
    for summary_row in workspace.publish(
        names.LABEL_SUMMARY, label_summary(stored_labels)
    ).collect():
        log.info("window %s: %d customers, churn rate %.4f", *summary_row)
    return stored_labels


def _refresh_purchase_days(workspace: Workspace) -> DataFrame:
    """Incrementally update the ``purchase_days`` table from newly added lines and return it."""
    lines_table = get_clean_table(workspace)
    days_table = AppendTable(workspace, names.PURCHASE_DAYS)
    processed_version = days_table.notes().get("lines_version", -1)
    parts = lines_table.parts()
    if processed_version < parts[-1].number:
        write_fn = (
            days_table.start if processed_version < parts[0].number else days_table.add
        )
        write_fn(
            purchase_days(lines_table.read(after=processed_version)),
            lines_version=parts[-1].number,
        )
    return days_table.read()
