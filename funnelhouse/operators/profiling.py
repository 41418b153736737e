"""Column profiling over a full table, without sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import (
    identifier,
    identifiers,
    literal,
    literals,
    named_columns,
)
from funnelhouse.functions.parsing import amount, boolean, integer
from funnelhouse.functions.text import (
    is_present,
    trimmed,
    full_match_pattern,
    without_markers,
)
from funnelhouse.operators.columns import map_columns, text_columns

# Types that strings can be promoted to, narrowest first, each mapped to its count column and parser.
_PROMOTIONS = {
    "bigint": ("n_integer", integer),
    "double": ("n_amount", amount),
    "boolean": ("n_boolean", boolean),
}
# A plain decimal of at most 15 digits, which fits in a double without losing precision.
_SHORT_DECIMAL = full_match_pattern(
    r"-?(?!(?:\.?[0-9]){16})(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"
)


def count_per_text_column(rows: DataFrame, **conditions: str) -> DataFrame:
    """Return one row per string column (``column_name``) with the number of values that satisfy each condition.

    Conditions refer to the column as ``value``. The table is scanned once, and an empty table yields zero counts.
    """
    columns = text_columns(rows)
    counts_df = (
        rows.selectExpr(f"posexplode(array({identifiers(columns)})) AS (place, value)")
        .select("place", *named_columns(**conditions))
        .groupBy("place")
        .agg(*named_columns(**{name: f"count_if({name})" for name in conditions}))
    )
    names_df = rows.sparkSession.sql(
        f"SELECT posexplode(array({literals(columns)})) AS (place, column_name)"
    )
    return names_df.join(counts_df, "place", "left").selectExpr(
        "column_name", *(f"coalesce({name}, 0) AS {name}" for name in conditions)
    )


def infer_types(rows: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-missing values of each string column, with supporting counts."""
    # Most values start with a letter that cannot begin a number or boolean, so skip regex matching for them.
    is_text = "value >= 'A' AND value < '{' AND ascii(value) NOT IN (ascii('t'), ascii('T'), ascii('f'), ascii('F'))"
    parseable = {
        metric: f"NOT ({is_text}) AND {parser('value')} IS NOT NULL"
        for metric, parser in _PROMOTIONS.values()
    }
    when_clauses = " ".join(
        f"WHEN {metric} THEN '{data_type}'"
        for data_type, (metric, _) in _PROMOTIONS.items()
    )
    return count_per_text_column(
        rows, n_values=is_present("value"), **parseable
    ).selectExpr(
        "*",
        f"CASE n_values WHEN 0 THEN 'string' {when_clauses} ELSE 'string' END AS inferred_type",
    )


def promote_types(rows: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest lossless type and convert null markers to nulls.

    This is stricter than :func:`infer_types`: a plus sign, a leading zero or more digits than the type can hold
    indicates a phone number or ID, so the column remains a string.
    """
    type_checks = {
        "bigint": f"string({integer('value')}) = {trimmed('value')}",
        "double": f"value RLIKE {_SHORT_DECIMAL}",
        "boolean": f"{boolean('value')} IS NOT NULL",
    }
    parsers = {}
    for stats in count_per_text_column(
        rows, n_values=is_present("value"), **type_checks
    ).collect():
        valid_parsers = (
            _PROMOTIONS[data_type][1]
            for data_type in type_checks
            if stats[data_type] == stats.n_values > 0
        )
        parsers[stats.column_name] = next(valid_parsers, without_markers)
    return map_columns(rows, parsers)


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the string values that occur in at least a ``min_support`` fraction of all rows.

    Returns ``column_name``, ``key_value``, ``n_rows`` and ``total_rows``. A fixed-size Misra-Gries summary finds
    candidates with no false negatives, and a second pass counts only those. Neither pass shuffles the long tail of
    rare values.
    """
    frequent_items = rows.freqItems(list(columns), min_support / 2).first()
    struct_exprs = []
    for column, values in zip(columns, frequent_items, strict=True):
        candidates = (
            ", ".join("NULL" if value is None else literal(value) for value in values)
            or "NULL"
        )
        value = (
            f"if({identifier(column)} IN ({candidates}), {identifier(column)}, NULL)"
        )
        struct_exprs.append(
            f"struct({literal(column)} AS column_name, {value} AS key_value)"
        )
    return (
        rows.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("column_name", "key_value")
        .agg(*named_columns(n_rows="count(*)"))
        .selectExpr("*", "sum(n_rows) OVER (PARTITION BY column_name) AS total_rows")
        .filter(f"key_value IS NOT NULL AND n_rows >= {min_support:f} * total_rows")
    )
