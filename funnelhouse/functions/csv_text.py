"""SQL expressions for CSV in a string column: split content into records and fields, and serialize rows as records.

Spark's CSV reader expects files to share one header. Each download has its own, so they are parsed with regular
expressions instead. Every quantifier is possessive or inside a possessive group, so matching takes linear time and
constant stack space for any field length. A quote only opens a quoted field at its start, and backslashes are literal.
"""

from collections.abc import Iterable

from funnelhouse.functions.expressions import literal

# Inside a possessive group, + is equivalent to ++ and is faster in Java.
_QUOTED_PREFIX = '"(?:[^"]+|"")*+'
_QUOTED_PART = f'(?:{_QUOTED_PREFIX}"?+)?+'
# Only quotes determine which line ending terminates a record, so the pattern does not stop at every comma.
_REST_OF_RECORD = rf'(?:[^"\r\n]+|(?<=,){_QUOTED_PREFIX}"?+|"|\r(?!\n))*+'
_RECORD = literal(rf"(?:\A\ufeff)?+(?!\r?\n|\z)({_QUOTED_PART}{_REST_OF_RECORD})")
_FIELD_AFTER_COMMA = literal(f",({_QUOTED_PART}[^,]*+)")
_UNCLOSED_FIELD = literal(rf"^{_QUOTED_PREFIX}\z")
_NEEDS_QUOTES = literal('[,"\r\n]')


def split_records(content: str) -> str:
    """Split CSV content into records, header first, dropping the byte order mark, line endings and empty lines."""
    return f"regexp_extract_all({content}, {_RECORD}, 1)"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    quoted_split = f"regexp_extract_all(concat(',', {record}), {_FIELD_AFTER_COMMA}, 1)"
    return f"""if(contains({record}, '"'), {quoted_split}, split({record}, ','))"""


def record_from_field(record: str, position: str) -> str:
    """Return the record starting at field ``position`` (1-based), or only its last field if it has fewer fields."""
    prefix_pattern = f"concat({literal(f'^(?:{_QUOTED_PART}(?>[^,]*),)')}, '{{0,', {position} - 1, '}}+')"
    return f"regexp_replace({record}, {prefix_pattern}, '')"


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND endswith({field}, '"'), {unquoted}, {field})"""


def header(content: str) -> str:
    """Extract the column names from the first record."""
    first_record = f"regexp_extract({content}, {_RECORD}, 1)"
    names = f"regexp_extract_all(concat(',', {first_record}), {_FIELD_AFTER_COMMA}, 1)"
    return f"transform({names}, _name -> {unquote_field('_name')})"


def is_malformed(record_fields: str, n_columns: str) -> str:
    """Check whether a record has more fields than the header or ends in an unterminated quoted field."""
    return f"(size({record_fields}) > {n_columns} OR element_at({record_fields}, -1) RLIKE {_UNCLOSED_FIELD})"


def to_csv_record(values: Iterable[str]) -> str:
    """Serialize string values as one CSV record, writing nulls as empty fields and quoting only where needed."""
    field = f"""if(_value RLIKE {_NEEDS_QUOTES}, concat('"', replace(_value, '"', '""'), '"'), _value)"""
    return (
        f"array_join(transform(array({', '.join(values)}), _value -> {field}), ',', '')"
    )
