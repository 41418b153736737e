"""Schema-driven DataFrame operators."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from funnelhouse.functions.expressions import identifier, literal


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise :class:`MissingColumnsError` if any required columns are missing, listing all of them."""
    existing = set(df.columns)
    missing = [name for name in required if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def map_columns(
    df: DataFrame, transforms: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Apply per-column transforms in a single projection. Transforms for missing columns are ignored."""
    quoted = {name: identifier(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"{transforms[name](col)} AS {col}" if name in transforms else col
            for name, col in quoted.items()
        )
    )


def map_text_columns(df: DataFrame, transform: Callable[[str], str]) -> DataFrame:
    """Apply the same transform to every string column."""
    return map_columns(df, dict.fromkeys(text_columns(df), transform))


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], before_merge: Callable[[str], str] = str
) -> DataFrame:
    """Rename the columns found in ``mapping`` and keep the rest.

    Columns whose new names collide (case-insensitively) are coalesced from left to right, after applying
    ``before_merge`` to each.
    """
    columns_by_target: dict[str, list[str]] = {}
    for column in df.columns:
        columns_by_target.setdefault(mapping.get(column, column).lower(), []).append(
            column
        )

    def build_rename_expr(columns: list[str]) -> str:
        sources = [identifier(column) for column in columns]
        expr = (
            sources[0]
            if len(sources) == 1
            else f"coalesce({', '.join(map(before_merge, sources))})"
        )
        return f"{expr} AS {identifier(mapping.get(columns[0], columns[0]))}"

    return df.selectExpr(*map(build_rename_expr, columns_by_target.values()))


def add_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Append a null string column for each of ``names`` that is missing from the DataFrame."""
    existing = {column.lower() for column in df.columns}
    null_columns = [
        f"CAST(NULL AS STRING) AS {identifier(name)}"
        for name in names
        if name.lower() not in existing
    ]
    return df.selectExpr("*", *null_columns) if null_columns else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Apply :func:`union_all`, adding a leading column that identifies each row's source table."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {identifier(tag_column)}", "*")
        for name, df in dfs.items()
    )
