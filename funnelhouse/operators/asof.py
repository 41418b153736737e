"""As-of join that matches each row to the nearest candidate in time without generating all candidate pairs."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import identifiers
from funnelhouse.operators.columns import union_all
from funnelhouse.operators.groups import (
    SplitGroups,
    following,
    previous,
    remaining_sum,
    running_sum,
)
from funnelhouse.sources.storage import materialize_with_count


def asof_join(
    df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: Sequence[str],
    direction: Literal["backward", "forward"],
) -> DataFrame:
    """Add ``match``, a struct holding the nearest candidate with the same join keys, and ``n_candidates``.

    A backward join selects the latest candidate at or before the row's ``time``, breaking ties by the greatest
    ``tie_break``. A forward join selects the earliest at or after it, breaking ties by the smallest. Both inputs
    must have the key, time and tie-break columns. Rows with a null key or time never match.

    Both sides are unioned into one timeline per key, so the cost is a sort regardless of how many rows share a key.
    """
    is_backward = direction == "backward"
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in [*keys, time])
    payload = identifiers(
        column for column in candidates_df.columns if column not in keys
    )
    timeline_df, n_rows = materialize_with_count(
        union_all(
            [
                df.selectExpr("*", "0 AS _side"),
                candidates_df.filter(not_null).selectExpr(
                    *keys,
                    time,
                    *tie_break,
                    f"{-1 if is_backward else 1} AS _side",
                    f"struct({payload}) AS _candidate",
                ),
            ]
        )
    )
    match_fn, count_fn = (
        (previous, running_sum) if is_backward else (following, remaining_sum)
    )
    return (
        SplitGroups.fit(timeline_df, keys, [time, "_side", *tie_break], n_rows)
        .window(
            timeline_df,
            _match=match_fn("_candidate"),
            _n_candidates=count_fn("abs(_side)"),
        )
        .filter("_side = 0")
        .selectExpr(
            *df.columns,
            f"if({not_null}, _match, NULL) AS match",
            f"if({not_null}, _n_candidates, 0) AS n_candidates",
        )
    )
