"""SQL for wall-clock arithmetic on ``timestamp_ntz`` values that ignores the session time zone."""

from datetime import date

SECONDS_PER_DAY = 86_400

DAY_OF_SALE = "date(invoice_date)"
MONTH_OF_SALE = f"trunc({DAY_OF_SALE}, 'month')"
# Partition column for stored lines.
MONTH_COLUMN = "sales_month"


def midnight(day: date) -> str:
    """Return a SQL timestamp literal for the start of ``day``."""
    return f"TIMESTAMP_NTZ '{day.isoformat()}'"


def whole_days(start: str, end: str) -> str:
    """Return SQL for full 24-hour days from ``start`` to ``end``; 18:00 to next midnight is 0."""
    return f"int(cast({end} - {start} AS INTERVAL DAY))"


def fractional_days(start: str, end: str) -> str:
    """Return SQL for the fractional number of days from ``start`` to ``end``."""
    return f"(double(cast({end} - {start} AS decimal(18,6))) / {SECONDS_PER_DAY})"
