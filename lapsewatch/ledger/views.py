"""Derived views of a raw ledger, used as inputs to ad-hoc queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.ledger import cleaning
from lapsewatch.ledger.labels import build_churn_labels, get_label_period_purchases
from lapsewatch.ledger.windows import Windows
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import read_table


@dataclass(frozen=True)
class Ledger:
    """A raw ledger and its derived views, each using the cheapest plan that gives exact results."""

    raw: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Ledger:
        """Read the ``invoice_lines`` table from a data directory."""
        return cls(read_table(spark, data_dir, "invoice_lines"))

    @cached_property
    def valid(self) -> DataFrame:
        """Valid purchases without deduplication, for queries that duplicates do not affect."""
        valid_df = cleaning.filter_valid_lines(
            self.raw, self.settings.non_product_codes
        )
        return cleaning.with_revenue(valid_df)

    @cached_property
    def clean(self) -> DataFrame:
        """Deduplicated purchases with revenue."""
        return cleaning.clean_lines(self.raw, self.settings.non_product_codes)

    @cached_property
    def by_customer(self) -> DataFrame:
        """Clean lines, partitioned for per-customer or per-order processing."""
        return cleaning.clean_lines_by_customer(
            self.raw, self.settings.non_product_codes
        )

    @cached_property
    def stored(self) -> DataFrame:
        """``by_customer`` without the ``description`` column, materialized for reuse."""
        return materialize(self.by_customer.drop("description"))

    @cached_property
    def entries(self) -> DataFrame:
        """Like ``stored``, but only the customer ID and purchase sort key that sequences need."""
        return materialize(
            self.by_customer.select("customer_id", *cleaning.PURCHASE_SORT_KEY)
        )

    @cached_property
    def windows(self) -> Windows:
        """The rolling windows ending on the latest purchase date."""
        return Windows.of(self.valid, self.settings)

    def labels(self, *window_names: str) -> DataFrame:
        """Build churn labels for the named windows, or for all windows if none are given."""
        return build_churn_labels(self.valid, self.windows.only(*window_names))

    def purchases(self, window_name: str) -> DataFrame:
        """Return the distinct customer-product pairs in a window's label period."""
        return get_label_period_purchases(
            self.valid, self.windows.only(window_name)
        ).drop("window_name")
