"""Rolling windows that split the ledger into a history period and a subsequent label period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lapsewatch.functions.times import MONTH_COLUMN, midnight
from lapsewatch.settings import DEFAULTS, Settings

WINDOW_NAMES = ("train", "val", "test")
CUSTOMER_KEY = ["window_name", "customer_id"]
# Fallback end date for empty input. The value is arbitrary because every window is then empty.
ANY_DAY = date(2000, 1, 1)


def filter_by_window(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows whose ``window_name`` is in ``names``."""
    return df.filter(col("window_name").isin(*names))


def last_day(lines_df: DataFrame) -> date:
    """Return the latest invoice date, or ``ANY_DAY`` if there is none."""
    latest = lines_df.agg(F.max("invoice_date")).first()[0]
    return latest.date() if latest else ANY_DAY


@dataclass(frozen=True)
class ChurnWindow:
    """A history period ending at ``feature_end`` and a label period ending at ``label_end``.

    Both ends are exclusive, at midnight at the start of the day. Properties return SQL expressions.
    """

    name: str
    feature_end: date
    label_end: date

    @property
    def cutoff(self) -> str:
        """SQL literal for the timestamp at which the history period ends."""
        return midnight(self.feature_end)

    @property
    def in_history(self) -> str:
        """SQL predicate for an ``invoice_date`` before the cutoff."""
        return f"invoice_date < {self.cutoff}"

    @property
    def in_label_period(self) -> str:
        """SQL predicate for an ``invoice_date`` in ``[cutoff, label_end)``."""
        return f"(invoice_date >= {self.cutoff} AND invoice_date < {midnight(self.label_end)})"

    def struct(self, measures: Mapping[str, str]) -> str:
        """Build a SQL struct of the name, dates and ``measures``, substituting ``{window}``."""
        fields = {
            "window_name": f"'{self.name}'",
            "feature_end": self.cutoff,
            "label_end": midnight(self.label_end),
            **{name: measure.format(window=self) for name, measure in measures.items()},
        }
        fields_sql = ", ".join(f"{value} AS {name}" for name, value in fields.items())
        return f"struct({fields_sql})"


@dataclass(frozen=True)
class Windows:
    """A set of windows computed in a single pass over the invoice lines.

    Window dates are literals, so no join is needed and filters are pushed down to the Parquet scan.
    """

    members: tuple[ChurnWindow, ...]

    @classmethod
    def ending(
        cls, end_date: date, horizon_days: int, count: int = len(WINDOW_NAMES)
    ) -> Windows:
        """Build consecutive label periods up to ``end_date`` (exclusive), oldest first."""
        if not 1 <= count <= len(WINDOW_NAMES):
            raise ValueError(
                f"the window count must be from 1 to {len(WINDOW_NAMES)}: {count}"
            )
        if horizon_days < 1:
            raise ValueError(f"the horizon must be at least one day: {horizon_days}")
        bounds = [
            end_date - timedelta(days=horizon_days * offset)
            for offset in range(count, -1, -1)
        ]
        return cls(tuple(map(ChurnWindow, WINDOW_NAMES, bounds, bounds[1:])))

    @classmethod
    def of(cls, lines_df: DataFrame, settings: Settings = DEFAULTS) -> Windows:
        """Build windows up to the last invoice day, which is excluded as it may be incomplete."""
        return cls.ending(
            last_day(lines_df), settings.horizon_days, settings.window_count
        )

    @classmethod
    def at(cls, cutoff: date, horizon_days: int) -> Windows:
        """Build a single prediction window whose history ends at ``cutoff`` (exclusive)."""
        return cls(
            (ChurnWindow("current", cutoff, cutoff + timedelta(days=horizon_days)),)
        )

    def dates(self) -> dict[str, list[str]]:
        """Return each window's cutoff and label end as ISO dates for table metadata."""
        return {
            w.name: [w.feature_end.isoformat(), w.label_end.isoformat()]
            for w in self.members
        }

    def only(self, *names: str) -> Windows:
        """Select the named windows, or all windows if no names are given."""
        members = tuple(
            window for window in self.members if not names or window.name in names
        )
        if len(members) < len(names):
            raise ValueError(
                f"this step needs the windows {names}; raise the window count"
            )
        return Windows(members)

    def any_history(self, lines_df: DataFrame) -> DataFrame:
        """Filter to lines in any window's history, without duplicating them per window."""
        latest = max(self.members, key=lambda window: window.feature_end)
        return _prune_month_partitions(lines_df, date.min, latest.feature_end).filter(
            latest.in_history
        )

    def firsts(self, lines_df: DataFrame, *keys: str) -> DataFrame:
        """Return the earliest ``invoice_date`` per key among the lines in ``any_history``."""
        first_date = F.min("invoice_date").alias("invoice_date")
        return self.any_history(lines_df).groupBy(*keys).agg(first_date)

    def history(self, lines_df: DataFrame) -> DataFrame:
        """Return each line once per window whose history contains it, with the window columns."""
        return self._attach(self.any_history(lines_df)).filter(
            "invoice_date < feature_end"
        )

    def label_period(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines in each label period, with the matching window's columns."""
        predicate = " OR ".join(window.in_label_period for window in self.members)
        bounds = [
            bound
            for window in self.members
            for bound in (window.feature_end, window.label_end)
        ]
        windowed_df = self._attach(
            _prune_month_partitions(lines_df, min(bounds), max(bounds)).filter(
                predicate
            )
        )
        return windowed_df.filter(
            "invoice_date >= feature_end AND invoice_date < label_end"
        )

    def aggregate(
        self, lines_df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate ``measures``, such as ``count_if({window.in_history})``, per key and window.

        All windows are aggregated together and then exploded into rows, so each key is shuffled
        once instead of once per window.
        """
        grouped_df = lines_df.groupBy(*keys).agg(
            expr(f"{self._structs(measures)} AS per_window")
        )
        return grouped_df.selectExpr(*keys, "inline(per_window)")

    def _attach(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.selectExpr("*", f"inline({self._structs({})})")

    def _structs(self, measures: Mapping[str, str]) -> str:
        return f"array({', '.join(window.struct(measures) for window in self.members)})"


def _prune_month_partitions(lines_df: DataFrame, start: date, end: date) -> DataFrame:
    """Prune partitions outside the date range if the input is partitioned by month."""
    if MONTH_COLUMN not in lines_df.columns:
        return lines_df
    return lines_df.filter(
        f"{MONTH_COLUMN} >= DATE '{start.replace(day=1)}' AND {MONTH_COLUMN} < DATE '{end}'"
    )
