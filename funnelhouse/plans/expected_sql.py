"""DuckDB SQL equivalents of the library's expressions, for the ``expected_sql`` reference queries used in tests.

These queries favour clear correctness over performance: plain windows, correlated subqueries and cross joins.
"""

from funnelhouse.functions.text import NULL_MARKERS
from funnelhouse.layouts import LEADS

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"


def sql_string_list(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def trimmed(field: str) -> str:
    return f"regexp_replace({field}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def filled(field: str) -> str:
    return (
        f"CASE WHEN {field} NOT IN ({sql_string_list(NULL_MARKERS)}) THEN {field} END"
    )


def cleaned(field: str) -> str:
    return trimmed(
        rf"replace(regexp_replace({filled(field)}, '[\r\n]', ' ', 'g'), '  ', ' ')"
    )


def upper_or_null(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ('null', 'NULL') AND upper({expr}) NOT IN ('NAN', 'NONE') THEN upper({expr}) END"


def standardised(field: str) -> str:
    return upper_or_null(cleaned(field))


def label(column: str) -> str:
    return f"coalesce({standardised(column)}, 'DESCONHECIDO_{LEADS.columns[column].upper()}')"


def _match_or_null(field: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({trimmed(field)}, '{pattern}') THEN {trimmed(field)} END"


def integer(field: str) -> str:
    return f"try_cast({_match_or_null(field, '[+-]?[0-9]+')} AS BIGINT)"


def amount(field: str) -> str:
    return f"try_cast({_match_or_null(field, '[+-]?[0-9]+([.][0-9]+)?')} AS DOUBLE)"


def time(field: str) -> str:
    text_expr = _match_or_null(
        field, r"\d\d?/\d\d?/(19|20)\d\d( \d\d?:[0-5]\d(:[0-5]\d)?)?"
    )
    return f"try_strptime({text_expr}, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'])"


def date(field: str) -> str:
    return f"CAST({time(field)} AS DATE)"


def digits(field: str) -> str:
    return f"nullif(regexp_replace({field}, '[^0-9]', '', 'g'), '')"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def sum_where(expr: str, condition: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)"


_SHARED_EXPRESSIONS = f"""
    id, {label("name")} AS nome, {label("email")} AS email_label, {label("stage")} AS stage_label,
    {label("user_email")} AS seller_email, {label("user_name")} AS seller_name,
    CASE WHEN contains({standardised("email")}, '@') THEN {standardised("email")} END AS address,
    {standardised("status")} AS state, {amount("value")} AS amount,
    {time("created_at")} AS created, {date("created_at")} AS created_on"""

# Common table expressions: export rows and snapshots with raw and derived columns, and the deduplicated deals.
LEAD_ROWS = f"""lead_rows AS (
    SELECT * EXCLUDE (id), {_SHARED_EXPRESSIONS}, {label("origin")} AS origin_label, {date("won_at")} AS won_on,
        CASE state WHEN 'GANHO' THEN won_on WHEN 'PERDIDO' THEN {date("lost_at")} END AS closed_on
    FROM lead_export)"""
CLOSER_ROWS = (
    f"closer_rows AS (SELECT row_no, {_SHARED_EXPRESSIONS} FROM closer_export)"
)
DEALS = f"{LEAD_ROWS}, deals AS (FROM lead_rows QUALIFY row_no = max(row_no) OVER (PARTITION BY id))"
CLOSER_DEALS = f"{CLOSER_ROWS}, closer_deals AS (FROM closer_rows QUALIFY row_no = max(row_no) OVER (PARTITION BY id))"
SNAPSHOTS = f"""snapshots AS (
    SELECT * EXCLUDE (id), {_SHARED_EXPRESSIONS}, {label("origin")} AS origin_label
    FROM (SELECT DISTINCT * FROM deal_snapshots)),
latest_snapshots AS (
    FROM snapshots QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, snapshot_id DESC) = 1)"""
DEAL_WINDOW = "(PARTITION BY id ORDER BY exported_at, snapshot_id)"
