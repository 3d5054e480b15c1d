"""Incremental workspace tables that support inserts and upserts without a full rewrite.

A table consists of *parts*. Each is a workspace version whose metadata lists the earlier parts it
extends. An interrupted write commits no metadata, so it leaves the table unchanged.
"""

from collections.abc import Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, expr

from lapsewatch.functions.times import DAY_OF_SALE, MONTH_COLUMN, MONTH_OF_SALE
from lapsewatch.operators.joins import SizedTable, absent_from
from lapsewatch.operators.top import top_n_per_group
from lapsewatch.sources import files
from lapsewatch.sources.literals import create_dataframe
from lapsewatch.sources.scratch import materialize_with_metrics
from lapsewatch.sources.tables import LINE_COLUMNS
from lapsewatch.sources.workspace import VERSION, Workspace

DAY_COL = "sales_day"
PARTS_PER_MERGE = 8


class Part(NamedTuple):
    """A version number and its compaction level. The level is None for a base snapshot."""

    number: int
    level: int | None


class AppendTable:
    """A table that reads as the union of its parts.

    Once ``PARTS_PER_MERGE`` parts accumulate at the same level, they are compacted into one.
    Readers therefore scan few parts, and a row is rewritten only a logarithmic number of times.

    Before the first write, the table reads as empty if ``schema`` is given, otherwise as missing.
    """

    def __init__(self, workspace: Workspace, name: str, schema: str | None = None):
        self._workspace = workspace
        self._name = name
        self._schema = schema

    def notes(self) -> dict[str, Any]:
        """Return the metadata accumulated since the table was created or last overwritten."""
        latest_version = self._workspace.find(self._name)
        return latest_version.notes if latest_version else {}

    def parts(self) -> list[Part]:
        """Return the table's active parts, oldest first."""
        if latest_version := self._workspace.find(self._name):
            earlier_parts = map(Part._make, latest_version.notes["earlier"])
            return [
                *earlier_parts,
                Part(latest_version.number, latest_version.notes["level"]),
            ]
        return []

    def start(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with a new base snapshot."""
        self._write(rows, metadata | {"earlier": [], "level": None})

    def add(self, rows: DataFrame, batch: int | None = None, **metadata: Any) -> None:
        """Append ``rows``. Streaming callers pass a ``batch`` ID to make replays idempotent."""
        metadata = self.notes() | metadata
        if batch is not None:
            if batch < metadata.get("batch", batch):
                raise ValueError(f"'{self._name}' is already past batch {batch}")
            if batch == metadata.get("batch"):
                return
            metadata["batch"] = batch
        self._write(rows, metadata | {"earlier": self.parts(), "level": 0})
        while len(parts := self.parts()) >= PARTS_PER_MERGE:
            earlier_parts, parts_to_compact = (
                parts[:-PARTS_PER_MERGE],
                parts[-PARTS_PER_MERGE:],
            )
            if any(
                part.level != parts_to_compact[-1].level for part in parts_to_compact
            ):
                break
            compacted = self._combined(parts_to_compact).hint("rebalance")
            self._write(
                compacted,
                metadata
                | {"earlier": earlier_parts, "level": parts_to_compact[-1].level + 1},
            )

    def read(self, after: int = -1) -> DataFrame:
        """Read parts newer than version ``after`` (default: all), which may include older rows."""
        if self._schema and not self.parts():
            return create_dataframe(self._workspace.spark, [], self._schema)
        return self._combined([part for part in self.parts() if part.number > after])

    def _write(self, rows: DataFrame, metadata: dict[str, Any]) -> None:
        self._workspace.write(self._name, rows, **metadata)

    def _combined(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts).drop(VERSION)

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        return self._open(
            [self._workspace.path(self._name, part.number) for part in parts]
        )

    def _open(self, paths: Sequence[str]) -> DataFrame:
        workspace, name = self._workspace, self._name
        reader = workspace.spark.read.schema(
            workspace.version(name).schema.add(VERSION, "long")
        )
        return reader.option("basePath", workspace.path(name)).parquet(*paths)


class UpsertTable(AppendTable):
    """A merge-on-read table that keeps the latest version of the row for each key."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        super().__init__(workspace, name, schema)
        self._keys = list(keys)

    def _combined(self, parts: Sequence[Part]) -> DataFrame:
        if len(parts) == 1:
            return super()._combined(parts)
        return top_n_per_group(self._scan(parts), self._keys, [desc(VERSION)], 1).drop(
            VERSION
        )


class LineTable(AppendTable):
    """Ledger lines partitioned by month and sorted by day, with ``last_day`` tracked in metadata.

    Duplicates share a date, so an insert reads only the affected month partitions. Within those,
    Parquet statistics on the day column enable data skipping, which the timestamp does not support.
    """

    def by_month(self) -> DataFrame:
        """Read all lines, keeping the month column that ``Windows`` uses for partition pruning."""
        return self._scan(self.parts()).drop(VERSION, DAY_COL)

    def on_days(self, days: Sequence[date]) -> DataFrame:
        """Read the lines for the given days without listing files in other month partitions."""
        partition_paths = {
            f"{self._workspace.path(self._name, part.number)}/{MONTH_COLUMN}={day.replace(day=1)}"
            for part in self.parts()
            for day in days
        }
        month_lines = self._open(
            [
                path
                for path in partition_paths
                if files.exists(self._workspace.spark, path)
            ]
        )
        return month_lines.filter(col(DAY_COL).isin(days)).drop(
            VERSION, DAY_COL, MONTH_COLUMN
        )

    def insert_new(self, lines: DataFrame) -> None:
        """Insert ``lines`` not yet in the table (a no-op if none). The input must be distinct."""
        if self.parts():
            incoming = SizedTable.of(lines)
            days = incoming.rows.agg(collect_set(expr(DAY_OF_SALE))).first()[0]
            lines = absent_from(incoming, self.on_days(days), LINE_COLUMNS)
        new_lines, metrics = materialize_with_metrics(
            lines, last_day=f"string(max({DAY_OF_SALE}))"
        )
        if metrics.last_day:
            self.add(
                new_lines,
                last_day=max(metrics.last_day, self.notes().get("last_day") or ""),
            )

    def _write(self, rows: DataFrame, metadata: dict[str, Any]) -> None:
        dated_rows = rows.withColumns(
            {DAY_COL: expr(DAY_OF_SALE), MONTH_COLUMN: expr(MONTH_OF_SALE)}
        )
        self._workspace.write(
            self._name,
            dated_rows.sortWithinPartitions(MONTH_COLUMN, DAY_COL),
            MONTH_COLUMN,
            **metadata,
        )

    def _combined(self, parts: Sequence[Part]) -> DataFrame:
        return super()._combined(parts).drop(DAY_COL, MONTH_COLUMN)
