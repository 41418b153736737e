"""Surrogate keys, ranks and exact percentiles, computed without sorting a large table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import identifier, named_columns
from funnelhouse.operators.groups import (
    SplitGroups,
    remaining_sum,
    row_number,
    running_sum,
)
from funnelhouse.operators.picking import get_earliest_records
from funnelhouse.sources.storage import materialize_with_count


def assign_surrogate_keys(
    df: DataFrame,
    grain: Sequence[str],
    order: Sequence[str],
    key: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Deduplicate to the first row per ``grain`` and add the column ``key``, numbered 1..n by ``order`` without gaps."""
    global_group = SplitGroups.fit(df, [], order, n_rows)
    return global_group.window(
        get_earliest_records(df, grain, order), **{key: row_number()}
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], score: str, id_columns: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``score``, with gaps after ties. Scores must be non-null.

    Only distinct scores are sorted. ``id_columns`` uniquely identify rows and are used to salt the join, so a skewed
    score (e.g. customers with no purchases) can be distributed across tasks.
    """
    scored_df, n_rows = materialize_with_count(df.selectExpr("*", f"{score} AS _score"))
    score_counts_df = scored_df.groupBy(*keys, "_score").agg(
        *named_columns(_n_tied="count(*)")
    )
    ranks_df = (
        SplitGroups.fit(scored_df, keys, ["_score"], n_rows)
        .window(score_counts_df, _at_or_above=remaining_sum("_n_tied"))
        .selectExpr(
            *keys, "_score", f"_at_or_above - _n_tied + 1 AS {identifier(name)}"
        )
    )
    groups_by_score = SplitGroups.fit(scored_df, [*keys, "_score"], id_columns, n_rows)
    return groups_by_score.join(scored_df, ranks_df).select(*df.columns, name)


def compute_exact_summary(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values``, ``n_nulls``, ``mean`` and exact, linearly interpolated percentiles of a column per group.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This instead sorts the value
    counts across tasks and derives each percentile from the cumulative count.
    """
    counts_df, n_counts = materialize_with_count(
        df.groupBy(*keys, column).agg(
            *named_columns(
                _n=f"count({column})", _n_nulls=f"count_if({column} IS NULL)"
            )
        )
    )
    cumulative_df = SplitGroups.fit(counts_df, keys, [column], n_counts).window(
        counts_df, _through=running_sum("_n"), _from=remaining_sum("_n")
    )

    def build_percentile_expr(fraction: float) -> str:
        position = f"{fraction}D * (_through + _from - _n - 1)"
        lower = f"min({column}) FILTER (WHERE _through > floor({position}))"
        upper = f"min({column}) FILTER (WHERE _through > ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return cumulative_df.groupBy(*keys).agg(
        *named_columns(
            n_values="sum(_n)",
            n_nulls="sum(_n_nulls)",
            mean=f"try_divide(sum({column} * _n), sum(_n))",
            **{
                name: build_percentile_expr(fraction)
                for name, fraction in percentiles.items()
            },
        )
    )
