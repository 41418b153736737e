"""Checks for orphan rows and join fan-out in the classic star schema, without building the inflated fact table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import total
from funnelhouse.operators.columns import union_tagged
from funnelhouse.plans.gold.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    EXPORT_ORDER,
    SELLER,
    Dimension,
    classic_dimension,
    prepare_classic_rows,
    classic_select_exprs,
)
from funnelhouse.plans.gold.facts import join_dimensions, normalize_join_keys
from funnelhouse.plans.gold.star import build_classic_silver
from funnelhouse.sources.storage import materialize, materialize_with_count


def _as_key_pair(columns: Iterable[str]) -> list[str]:
    """Alias a one- or two-column join key as ``key_1`` and ``key_2``, padding with an empty string."""
    first, second, *_ = (*columns, "''")
    return [f"{first} AS key_1", f"{second} AS key_2"]


def with_match_counts(silver_df: DataFrame) -> DataFrame:
    """Normalize the silver join keys and add ``n_<dimension>``: the number of matching members, or null if none."""

    def count_members_per_key(dimension: Dimension) -> DataFrame:
        members = (
            prepare_classic_rows(silver_df, dimension)
            .distinct()
            .selectExpr(*classic_select_exprs(dimension))
        )
        # Normalized keys are never lowercase, so the 'missing' sentinel matches nothing, just like null. It avoids
        # the join's null filter, which Spark would push down, evaluating the cleaning expressions twice per row.
        join_keys = named_columns(
            **{
                name: f"coalesce({name}, 'missing')"
                for name in dimension.join_columns.values()
            }
        )
        return members.groupBy(*join_keys).agg(
            *named_columns(**{f"n_{dimension.name}": "count(*)"})
        )

    member_counts = {
        dimension: count_members_per_key(dimension) for dimension in DIMENSIONS
    }
    return join_dimensions(normalize_join_keys(silver_df), member_counts, EXPORT_ORDER)


def dim_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and incomplete rows, and their distinct members, for the customer and seller dimensions."""
    silver_df = build_classic_silver(spark, data_dir)

    def count_by_completeness(dimension: Dimension) -> DataFrame:
        return (
            prepare_classic_rows(silver_df, dimension)
            .groupBy("incomplete", *dimension.columns)
            .agg(*named_columns(n="count(*)"))
            .agg(
                *named_columns(
                    valid_rows=total("n", "NOT incomplete"),
                    valid_members="count_if(NOT incomplete)",
                    other_rows=total("n", "incomplete"),
                    other_members="count_if(incomplete)",
                )
            )
            .selectExpr(
                "stack(2, 'valid', valid_rows, valid_members, 'incomplete', other_rows, other_members)"
                " AS (row_group, n_rows, n_members)"
            )
        )

    return union_tagged(
        {
            dimension.name: count_by_completeness(dimension)
            for dimension in (CUSTOMER, SELLER)
        },
        "dimension",
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads with no matching member in a dimension, along with the unmatched join key."""
    lookup_exprs = ", ".join(
        f"struct('{dimension.name}' AS dimension, {', '.join(_as_key_pair(dimension.join_columns))},"
        f" n_{dimension.name} AS n_members)"
        for dimension in DIMENSIONS
    )
    return (
        with_match_counts(materialize(build_classic_silver(spark, data_dir)))
        .selectExpr("row_no", "id", f"inline(array({lookup_exprs}))")
        .filter("n_members IS NULL")
        .drop("n_members")
    )


def dim_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys in each dimension and count the extra fact rows each key produces."""
    silver_df, n_rows = materialize_with_count(build_classic_silver(spark, data_dir))
    normalized_df = normalize_join_keys(silver_df)
    member_keys, lead_keys = {}, {}
    for dimension in DIMENSIONS:
        dimension_df = classic_dimension(silver_df, dimension, n_rows=n_rows)
        key_exprs = _as_key_pair(dimension.join_columns.values())
        member_keys[dimension.name] = dimension_df.selectExpr(
            *key_exprs, f"{dimension.key} AS pk"
        )
        lead_keys[dimension.name] = normalized_df.selectExpr(
            *_as_key_pair(dimension.join_columns), "NULL AS pk"
        )
    return (
        union_tagged(member_keys, "dimension")
        .unionByName(union_tagged(lead_keys, "dimension"))
        .groupBy("dimension", "key_1", "key_2")
        .agg(
            *named_columns(
                n_members="count(pk)",
                first_pk="min(pk)",
                n_leads="count_if(pk IS NULL)",
            )
        )
        .filter("n_members > 1 AND key_1 IS NOT NULL AND key_2 IS NOT NULL")
        .selectExpr("*", "n_leads * (n_members - 1) AS extra_rows")
    )


def fanout_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much dimension join fan-out inflates the classic fact table's row count and value per origin."""
    fanout_expr = " * ".join(
        f"coalesce(n_{dimension.name}, 1)" for dimension in DIMENSIONS
    )
    return (
        with_match_counts(materialize(build_classic_silver(spark, data_dir)))
        .selectExpr("de_origem AS origin", "valor", f"{fanout_expr} AS copies")
        .groupBy("origin")
        .agg(
            *named_columns(
                silver_rows="count(*)",
                fact_rows="sum(copies)",
                silver_value=total("valor"),
                fact_value=total("valor * copies"),
                multiplied_rows="count_if(copies > 1)",
                max_copies="max(copies)",
            )
        )
    )
