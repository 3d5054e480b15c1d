"""Versioned storage for the tables and models shared between jobs."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.sources import files
from lapsewatch.sources.scratch import new_scratch_path

VERSION = "version"
METADATA_FILE = "_notes.json"
REPORT_DECIMALS = 4


class MissingTableError(LookupError):
    """Raised when a required table or model is missing or was never committed."""


class Version(NamedTuple):
    """A committed version of a table or model, with its metadata in ``notes``."""

    number: int
    folder: str
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.notes["schema"])


@dataclass(frozen=True)
class Workspace:
    """Parquet tables and models under ``root``, and CSV reports under ``root/reports``.

    Each write creates a new ``<name>/version=<n>`` directory and commits by writing a metadata
    file last. Readers use the latest committed version, so an in-progress or failed write leaves
    the previous version active. Existing data is never overwritten or deleted.
    """

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the session's scratch space."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str, version: int | None = None) -> str:
        """Return the base directory of ``name``, or the directory of the given ``version``."""
        return f"{self.root}/{name}" + (
            "" if version is None else f"/{VERSION}={version}"
        )

    def find(self, name: str, version: int | None = None) -> Version | None:
        """Return a committed version (the latest by default), or ``None`` if not found."""
        for candidate in (
            reversed(self._numbers(name)) if version is None else [version]
        ):
            version_dir = self.path(name, candidate)
            if metadata := files.read_metadata_file(
                self.spark, f"{version_dir}/{METADATA_FILE}"
            ):
                return Version(candidate, version_dir, json.loads(metadata))
        return None

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return self.find(name) is not None

    def version(self, name: str, version: int | None = None) -> Version:
        """Like ``find``, but raise ``MissingTableError`` instead of returning ``None``."""
        if committed := self.find(name, version):
            return committed
        raise MissingTableError(f"'{name}' is missing from {self.root}")

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table version (the latest by default), or raise ``MissingTableError``."""
        committed = self.version(name, version)
        schema = committed.schema
        return (
            self.spark.read.schema(schema)
            .parquet(committed.folder)
            .select(*schema.names)
        )

    def save(
        self, name: str, write_fn: Callable[[str], object], **metadata: Any
    ) -> int:
        """Write a new version with ``write_fn(path)``, commit it and return its number."""
        entries = files.list_directory(self.spark, self.path(name))
        if not all(entry.startswith(f"{VERSION}=") for entry in entries):
            raise FileExistsError(
                f"{self.path(name)} holds other data and is left alone"
            )
        version = max(self._numbers(name), default=-1) + 1
        write_fn(self.path(name, version))
        files.write_note(
            self.spark,
            f"{self.path(name, version)}/{METADATA_FILE}",
            json.dumps(metadata),
        )
        return version

    def write(
        self, name: str, rows: DataFrame, *partition_by: str, **metadata: Any
    ) -> DataFrame:
        """Write a new table version and return a DataFrame that reads it back."""
        metadata["schema"] = rows.schema.jsonValue()
        version = self.save(
            name, rows.write.partitionBy(*partition_by).parquet, **metadata
        )
        return self.read(name, version)

    def write_csv(self, name: str, rows: DataFrame) -> None:
        """Write a small report as a single sorted CSV file, rounding doubles to four decimals."""
        double_columns = [column for column, dtype in rows.dtypes if dtype == "double"]
        rounded_df = rows.withColumns(
            {column: F.round(column, REPORT_DECIMALS) for column in double_columns}
        )
        sorted_df = rounded_df.coalesce(1).sortWithinPartitions(*rows.columns)
        self.save(f"reports/{name}", sorted_df.write.option("header", True).csv)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a summary as a full-precision table for downstream jobs and as a CSV report."""
        stored_df = self.write(name, rows)
        self.write_csv(name, stored_df)
        return stored_df

    def _numbers(self, name: str) -> list[int]:
        entries = (
            entry.partition("=")
            for entry in files.list_directory(self.spark, self.path(name))
        )
        return sorted(int(version) for key, _, version in entries if key == VERSION)
