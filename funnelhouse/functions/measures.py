"""Arithmetic expressions shared by the reports."""


def total(value: str, where: str | None = None) -> str:
    """Sum ``value`` with an optional filter, returning 0 if there are no non-null values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null when the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds between two timezone-naive timestamps, unaffected by daylight saving time."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def month_start(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({timestamp} AS DATE), 'MM')"
