"""The lead fact table: silver rows with their descriptive columns replaced by dimension surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import identifier
from funnelhouse.functions.parsing import iso_date
from funnelhouse.layouts import DATE_COLUMNS, LEADS
from funnelhouse.operators.columns import map_columns
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.plans.gold.dimensions import (
    DIMENSIONS,
    EXPORT_ORDER,
    Dimension,
    silver_join_key,
)

JOIN_COLUMNS = tuple(
    column for dimension in DIMENSIONS for column in dimension.join_columns
)
DIMENSION_COLUMNS = tuple(
    column for dimension in DIMENSIONS for column in dimension.columns
)
# Export-to-silver name mapping for the dimension columns.
DIMENSION_SOURCES = {
    column: name for column, name in LEADS.columns.items() if name in DIMENSION_COLUMNS
}
# Aggregate expressions that count unmatched fact rows per dimension.
UNMATCHED_COUNTS = {
    f"unmatched_{dimension.name}": f"count_if({dimension.key} IS NULL)"
    for dimension in DIMENSIONS
}


def normalize_join_keys(silver: DataFrame) -> DataFrame:
    """Replace the six join columns with the normalised, non-null keys used for dimension lookups."""
    return silver.selectExpr(
        *(
            (
                f"{silver_join_key(name)} AS {name}"
                if name in JOIN_COLUMNS
                else identifier(name)
            )
            for name in silver.columns
        )
    )


def join_dimensions(
    normalized_df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    order: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Left-join each dimension table on the normalised join keys, adding its non-descriptive columns.

    Skewed keys (placeholder contacts and shared seller queues) are salted. The small origin and stage dimensions
    are joined last, so rows produced by their fan-out are never shuffled.
    """
    n_rows = normalized_df.count() if n_rows is None else n_rows
    skew_candidates = {
        dimension.name: list(dimension.join_columns)
        for dimension in dimensions
        if dimension.grows_with_leads
    }
    groups = SplitGroups.fit_each(normalized_df, skew_candidates, order, n_rows)
    joined_df = normalized_df
    for dimension, dimension_df in dimensions.items():
        lookup_df = dimension_df.selectExpr(
            *(f"{name} AS {column}" for column, name in dimension.join_columns.items()),
            *(
                name
                for name in dimension_df.columns
                if name not in dimension.columns.values()
            ),
        )
        if dimension.grows_with_leads:
            joined_df = groups[dimension.name].join(joined_df, lookup_df)
        else:
            joined_df = joined_df.join(lookup_df, list(dimension.join_columns), "left")
    return joined_df


def build_fact(
    silver: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    order: Sequence[str] = EXPORT_ORDER,
    n_rows: int | None = None,
    keys_first: bool = False,
) -> DataFrame:
    """Build one fact row per silver row and combination of matching members, with parsed dates. Unmatched keys are null.

    Each dimension that is too large to broadcast shuffles the wide rows once. With ``keys_first``, those joins shuffle
    only the join keys, and the surrogate keys are joined back to the wide rows once on ``order``, which must be unique.
    """
    fact_df = map_columns(
        normalize_join_keys(silver), dict.fromkeys(DATE_COLUMNS, iso_date)
    )
    remaining_dimensions = dict(dimensions)
    if keys_first:
        large_dimensions = {
            dimension: remaining_dimensions.pop(dimension)
            for dimension in dimensions
            if dimension.grows_with_leads
        }
        keys_df = join_dimensions(fact_df, large_dimensions, order, n_rows).select(
            *order, *(dimension.key for dimension in large_dimensions)
        )
        fact_df = fact_df.join(keys_df, list(order), "left")
    return join_dimensions(fact_df, remaining_dimensions, order, n_rows).selectExpr(
        *(
            identifier(column)
            for column in silver.columns
            if column not in DIMENSION_COLUMNS
        ),
        *(dimension.key for dimension in dimensions),
    )
