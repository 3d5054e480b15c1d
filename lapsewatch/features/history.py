"""Purchase history used as the input to feature computation."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lapsewatch.functions.columns import alias_columns
from lapsewatch.ledger.views import Ledger
from lapsewatch.ledger.windows import Windows
from lapsewatch.operators.skew import HotKeys, hot_keys
from lapsewatch.sources.scratch import materialize

SUM_AGGREGATES = {
    "n_lines": "sum(n_lines)",
    "revenue": "sum(revenue)",
    "quantity": "sum(quantity)",
}


@dataclass(frozen=True)
class History:
    """Three views of the purchases, and the windows that define their feature cutoffs.

    ``lines`` may contain duplicates, which do not affect dates or distinct counts. ``clean`` is
    deduplicated. Each ``sales`` row represents ``n_lines`` clean lines, for sums that do not need
    product-level detail. ``hot`` holds the hot customer keys once ``sales`` is rolled up.
    """

    lines: DataFrame
    clean: DataFrame
    sales: DataFrame
    windows: Windows
    hot: HotKeys | None = None

    @classmethod
    def of(cls, clean: DataFrame, windows: Windows) -> History:
        """Build a history from clean lines."""
        return cls(clean, clean, clean.selectExpr("*", "1L AS n_lines"), windows)

    @classmethod
    def of_raw(cls, ledger: Ledger, *window_names: str) -> History:
        """Build an unmaterialized history from a raw ledger for the named windows (default: all)."""
        history = cls.of(ledger.by_customer, ledger.windows.only(*window_names))
        return replace(history, lines=ledger.valid)

    def stored(self) -> History:
        """Materialize the history's ``clean`` lines so that cleaning runs once for several jobs."""
        clean = materialize(self.windows.any_history(self.clean).drop("description"))
        return replace(self.of(clean, self.windows), lines=self.lines)

    def hot_customers(self) -> HotKeys:
        """Return the customers with too many lines for a single task."""
        return self.hot or hot_keys(self.lines, ["customer_id"])[0]

    def rolled_up(self) -> History:
        """Roll ``sales`` up to one row per invoice, time and country, and materialize it for reuse.

        The result has about a tenth as many rows. Its ``stock_code`` is that of the last line.
        """
        grouped_sales = self.sales.groupBy(
            "customer_id", "invoice_date", "invoice", "country"
        )
        sales = grouped_sales.agg(
            *alias_columns(SUM_AGGREGATES | {"stock_code": "max(stock_code)"})
        )
        return replace(self, sales=materialize(sales), hot=self.hot_customers())
