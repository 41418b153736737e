"""Strict parsers for numbers and timestamps in export fields. Unparseable values return null."""

from collections.abc import Sequence

from funnelhouse.functions.text import is_present, trimmed, full_match_pattern

_INTEGER = full_match_pattern("[+-]?[0-9]++")
_AMOUNT = full_match_pattern(r"[+-]?[0-9]++(?:\.[0-9]++)?")
_BOOLEAN = full_match_pattern("(?i:true|false)")
_YEAR = "((?:19|20)[0-9]{2})"
_TIME_OF_DAY = "( [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
# Patterns for d/M/yyyy, yyyy-MM-dd and M/d/yyyy (years 1900 to 2099), optionally followed by H:mm or H:mm:ss. Each is
# paired with the replacement that puts its capture groups in ISO order.
DATE_FORMATS = {
    "day_first": (
        full_match_pattern(f"([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}{_TIME_OF_DAY}"),
        "$3-$2-$1$4",
    ),
    "iso": (
        full_match_pattern(f"{_YEAR}-([0-9]{{2}})-([0-9]{{2}}){_TIME_OF_DAY}"),
        "$1-$2-$3$4",
    ),
    "month_first": (
        full_match_pattern(f"([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}{_TIME_OF_DAY}"),
        "$3-$1-$2$4",
    ),
}
DAY_FIRST = ("day_first",)
UNREADABLE = "unreadable"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    # Spark's casts accept values that are invalid in an export ('1e3', 'Infinity', 'yes'), so check the format first.
    return f"if({text} RLIKE {pattern}, try_cast({trimmed(text)} AS {data_type}), NULL)"


def integer(text: str) -> str:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(text, _INTEGER, "BIGINT")


def amount(text: str) -> str:
    """Parse digits with an optional sign and decimal point as a double. Values like ``R$ 90,50`` return null."""
    return _cast_if_matches(text, _AMOUNT, "DOUBLE")


def boolean(text: str) -> str:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if_matches(text, _BOOLEAN, "BOOLEAN")


def _parse_timestamp(text: str, date_format: str) -> str:
    if date_format not in DATE_FORMATS:
        raise ValueError(
            f"Unknown date format {date_format!r}; choose from {', '.join(DATE_FORMATS)}."
        )
    pattern, replacement = DATE_FORMATS[date_format]
    iso_text = f"regexp_replace({text}, {pattern}, '{replacement}')"
    return f"if({text} RLIKE {pattern}, try_cast({iso_text} AS TIMESTAMP_NTZ), NULL)"


def parse_date_with_formats(text: str, formats: Sequence[str]) -> str:
    """Parse a date using the first of ``formats`` (keys of ``DATE_FORMATS``) that yields a valid timestamp."""
    return f"CAST(coalesce({', '.join([*(_parse_timestamp(text, name) for name in formats), 'NULL'])}) AS DATE)"


def detect_date_format(text: str, formats: Sequence[str]) -> str:
    """Return the format :func:`parse_date_with_formats` uses: null if missing, ``UNREADABLE`` if none matches."""
    cases = " ".join(
        f"WHEN {_parse_timestamp(text, name)} IS NOT NULL THEN '{name}'"
        for name in formats
    )
    return f"CASE {cases} WHEN {is_present(text)} THEN '{UNREADABLE}' END"


def day_first_time(text: str) -> str:
    """Parse a day-first ``TIMESTAMP_NTZ``, defaulting to midnight. ISO and month-first formats are not supported."""
    return _parse_timestamp(text, "day_first")


def day_first_date(text: str) -> str:
    """Return the date part of :func:`day_first_time`."""
    return f"CAST({day_first_time(text)} AS DATE)"


def iso_date(text: str) -> str:
    """Parse a yyyy-MM-dd date, the format stored in silver."""
    return f"if({text} LIKE '%-%', try_cast({text} AS DATE), NULL)"
