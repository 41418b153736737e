"""Select the first or last row per group. Partial aggregation reduces a group to one row per task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from funnelhouse.functions.expressions import identifier, identifiers, named_columns


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order_by`` for each group of ``keys``. Tied rows must be exact duplicates."""
    return _select_row_per_group(df, keys, order_by, "max")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` for each group of ``keys``. Tied rows must be exact duplicates."""
    return _select_row_per_group(df, keys, order_by, "min")


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_name: str
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    sort_columns = [column for column in order_by if column not in keys]
    grouped = df.groupBy(*map(identifier, keys))
    if len(sort_columns) == 1 and all(
        isinstance(df.schema[col].dataType, NumericType) for col in value_columns
    ):
        # Aggregating numeric columns individually allows a hash aggregate; a struct forces a sort aggregate.
        sort_key = identifier(sort_columns[0])
        return grouped.agg(
            *named_columns(
                **{
                    col: f"{agg_name}_by({identifier(col)}, {sort_key})"
                    for col in value_columns
                }
            )
        )
    agg_expr = f"{agg_name}_by(struct({identifiers(value_columns)}), struct({identifiers(sort_columns)}))"
    return grouped.agg(*named_columns(_picked=agg_expr)).selectExpr(
        *map(identifier, keys), "_picked.*"
    )
