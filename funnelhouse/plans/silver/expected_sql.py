"""DuckDB reference queries for the expected output of the silver jobs."""

from collections.abc import Callable

from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.plans.expected_sql import (
    amount,
    cleaned,
    date,
    filled,
    integer,
    trimmed,
)


def silver_column(
    column: str, text_transform: Callable[[str], str], default_expr: str
) -> str:
    if column == "id":
        return column
    if column in ("ddi", "phone", "complete_phone"):
        return integer(column)
    if column == "value":
        return amount(column)
    if column == "userid":
        return f"coalesce({filled('userid_alt')}, {filled('userid')})"
    is_date = column in ("created_at", "won_at", "lost_at")
    value_expr = (
        f"strftime({date(column)}, '%Y-%m-%d')"
        if is_date
        else text_transform(f'"{column}"')
    )
    return f"coalesce({value_expr}, {default_expr})"


_LEAD_COLUMNS = [
    f'{silver_column(source, cleaned, repr("nan"))} AS "{target}"'
    for source, target in LEADS.silver_names.items()
]
SILVER_LEADS = f"""
SELECT row_no, {", ".join(_LEAD_COLUMNS)}, coalesce({cleaned("utm_campaign")}, 'nan') AS utm_campaign
FROM lead_export"""

_CLOSER_COLUMNS = [
    f"{silver_column(source, filled, 'NULL')} AS {target}"
    for source, target in CLOSER.silver_names.items()
    if source != "userid_alt"
] + [f"NULL::VARCHAR AS {name}" for name in CLOSER.added]
SILVER_CLOSER = f"SELECT row_no, {', '.join(_CLOSER_COLUMNS)} FROM closer_export"

_DATE_FORMATS = {
    "day_first": (r"\d\d?/\d\d?/(19|20)\d\d", "%d/%m/%Y"),
    "iso": (r"(19|20)\d\d-\d\d-\d\d", "%Y-%m-%d"),
    "month_first": (r"\d\d?/\d\d?/(19|20)\d\d", "%m/%d/%Y"),
}


def _date_parse_exprs(column: str) -> dict[str, str]:
    text = trimmed(column)
    time_regex = r"( \d\d?:[0-5]\d(:[0-5]\d)?)?"
    return {
        name: f"""CASE WHEN regexp_full_match({text}, '{date_regex}{time_regex}')
            THEN try_strptime({text}, ['{date_format}', '{date_format} %H:%M', '{date_format} %H:%M:%S'])::DATE END"""
        for name, (date_regex, date_format) in _DATE_FORMATS.items()
    }


def _matched_format_expr(column: str) -> str:
    cases = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{name}'"
        for name, expr in _date_parse_exprs(column).items()
    )
    return f"CASE WHEN {filled(column)} IS NULL THEN NULL {cases} ELSE 'unreadable' END"


_EVENTS = ("created", "won", "lost")
_DATES = ", ".join(
    [
        f"coalesce({', '.join(_date_parse_exprs(f'{event}_at').values())}) AS {LEADS.columns[f'{event}_at']}"
        for event in _EVENTS
    ]
    + [f"{_matched_format_expr(f'{event}_at')} AS {event}_format" for event in _EVENTS]
)
PARSE_EXPORT_DATES = f"""SELECT 'leads' AS source, row_no, id, {_DATES} FROM lead_export
UNION ALL SELECT 'closer', row_no, id, {_DATES} FROM closer_export"""
