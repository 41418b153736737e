"""Upsert helpers that compare incoming rows with stored rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import identifiers


def filter_by_keys(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that keeps only the rows whose keys appear in ``keys_df``."""
    return lambda df: df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def get_rows_to_upsert(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the source rows that have a new key or sort strictly after the matching target row by ``order_by``.

    Both inputs must have one row per key. The target row is added as the struct ``replaced``, null for new keys.
    """
    value_columns = identifiers(
        column for column in target_df.columns if column not in keys
    )
    target_sort_key = ", ".join(f"replaced.{column}" for column in order_by)
    return source_df.join(
        target_df.selectExpr(*keys, f"struct({value_columns}) AS replaced"),
        list(keys),
        "left",
    ).filter(
        f"replaced IS NULL OR struct({identifiers(order_by)}) > struct({target_sort_key})"
    )
