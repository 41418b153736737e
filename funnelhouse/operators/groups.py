"""Skew-aware window functions and joins.

A standard window or join sends an entire group to one task. :class:`SplitGroups` samples the table, detects skewed
groups and splits them into slices of roughly equal size. Sampling affects only the slice boundaries; results are
always exact. The boundaries are literals in the query plan, so slices are deterministic across task retries.
When no group is skewed, its methods fall back to a standard window or join.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from funnelhouse.functions.expressions import (
    identifier,
    identifiers,
    literal,
    named_columns,
)
from funnelhouse.sources.storage import materialize

SLICE_ROWS_SETTING = "spark.funnelhouse.sliceRows"
DEFAULT_SLICE_ROWS = 10_000
# Tables of up to this many slices fit in one task regardless of skew, so they are not sampled.
_SMALL_TABLE_SLICES = 10
# Approximate cap on the slice count; slice size scales with the table. This bounds the sample, the boundary list
# and the broadcast table of per-slice aggregates.
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 20

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Measure(NamedTuple):
    """A window function that can be computed per slice. All fields except ``value`` are SQL templates."""

    value: str
    over: str
    """Window expression over preceding or following rows. Applied within a slice and across slice summaries."""
    summary: str
    """Partial aggregate that summarises a slice for use by the other slices."""
    result: str
    """Combines the ``over`` results from the row's own slice (``near``) and the other slices (``far``)."""

    def look(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Render the ``over`` template for the given partition and order columns."""
        prefix = (
            f"PARTITION BY {identifiers(partition_by)} ORDER BY"
            if partition_by
            else "ORDER BY"
        )
        desc_order = ", ".join(f"{identifier(column)} DESC" for column in order_by)
        return self.over.format(
            value=self.value,
            ascending=f"{prefix} {identifiers(order_by)}",
            descending=f"{prefix} {desc_order}",
        )


_SUM_TEMPLATE = "coalesce({far}, 0) + coalesce({near}, 0) + coalesce({value}, 0)"


def running_sum(value: str) -> Measure:
    """Sum from the group's first row through the current row, treating nulls as zero."""
    return Measure(
        value,
        f"sum({{value}}) OVER ({{ascending}} {_PRECEDING_FRAME})",
        "sum({value})",
        _SUM_TEMPLATE,
    )


def remaining_sum(value: str) -> Measure:
    """Sum from the current row through the group's last row, treating nulls as zero."""
    return Measure(
        value,
        f"sum({{value}}) OVER ({{descending}} {_PRECEDING_FRAME})",
        "sum({value})",
        _SUM_TEMPLATE,
    )


def row_number() -> Measure:
    """Compute the one-based row number within the group as a 64-bit integer."""
    return running_sum("1L")


def following_min(value: str) -> Measure:
    """Compute the minimum value over the rows after the current row."""
    return Measure(
        value,
        f"min({{value}}) OVER ({{descending}} {_PRECEDING_FRAME})",
        "min({value})",
        "least({near}, {far})",
    )


def previous(value: str) -> Measure:
    """Get the last non-null value before the current row. Wrap nullable values in a struct for a plain ``lag``."""
    summary = "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return Measure(
        value,
        "lag({value}) IGNORE NULLS OVER ({ascending})",
        summary,
        "coalesce({near}, {far})",
    )


def following(value: str) -> Measure:
    """Get the first non-null value after the current row. Wrap nullable values in a struct for a plain ``lead``."""
    summary = "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return Measure(
        value,
        "lead({value}) IGNORE NULLS OVER ({ascending})",
        summary,
        "coalesce({near}, {far})",
    )


@dataclass(frozen=True)
class SplitGroups:
    """A grouping by ``keys``, sorted by ``order``, that splits skewed groups into slices.

    Fit it on the cheapest DataFrame that has these columns, such as a plain scan, then apply it to that DataFrame or
    any filtered, deduplicated or aggregated version of it. With no keys, the whole table is one group.
    """

    fitted_on: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    """Sorted, JSON-encoded boundaries, each marking the start of a new slice."""
    cuts_per_group: Mapping[int, int] = field(default_factory=dict)
    """The number of boundaries per skewed group, keyed by group hash, largest group first."""

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
    ) -> Self:
        """Compute slice boundaries from a sample. Pass ``n_rows``, even as an estimate, to avoid a count."""
        n_rows = df.count() if n_rows is None else n_rows
        min_slice_rows = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        slice_rows = max(min_slice_rows, n_rows // MAX_SLICES)
        if n_rows <= _SMALL_TABLE_SLICES * slice_rows:
            return cls(df, keys, order_by)

        # Every step-th sampled row in a group becomes a boundary, so groups smaller than a slice are not split.
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        bounds, group_hashes = (
            df.sample(step / slice_rows, seed=0)
            .selectExpr(f"{_position(keys, order_by)} AS position")
            .selectExpr(
                "position",
                "row_number() OVER (PARTITION BY position._group ORDER BY position) AS place",
            )
            .filter(f"place % {step} = 0")
            .selectExpr("sort_array(collect_set(position)) AS cuts")
            .selectExpr("transform(cuts, _cut -> to_json(_cut))", "cuts._group")
            .first()
        )
        return cls(
            df, keys, order_by, bounds, dict(Counter(group_hashes).most_common())
        )

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        groupings: Mapping[str, Sequence[str]],
        order_by: Sequence[str],
        n_rows: int,
    ) -> dict[str, Self]:
        """Run :meth:`fit` for several named key lists in a single pass. The lists must match in length and types."""
        if not groupings:
            return {}
        stack_args = ", ".join(
            f"{literal(name)}, {identifiers(keys)}" for name, keys in groupings.items()
        )
        stacked_df = df.selectExpr(
            *map(identifier, order_by), f"stack({len(groupings)}, {stack_args})"
        )
        tag, *stacked_keys = stacked_df.columns[len(order_by) :]
        bounds = {
            bound: json.loads(bound)
            for bound in cls.fit(
                stacked_df, stacked_keys, [tag, *order_by], n_rows
            ).cuts
        }

        def build_grouping(name: str) -> Self:
            hashes = {
                bound: position["_group"]
                for bound, position in bounds.items()
                if position[tag] == name
            }
            return cls(
                df,
                groupings[name],
                order_by,
                list(hashes),
                dict(Counter(hashes.values()).most_common()),
            )

        return {name: build_grouping(name) for name in groupings}

    def window(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure, computed over a window partitioned by ``keys`` and sorted by ``order``."""
        columns = [identifier(column) for column in df.columns]
        partition_by = [*self.keys, "_slice"]
        if self.cuts:
            # Both the slice summaries and the window read this. Only the fitted table is known to be cheap to reread.
            df = (
                self._with_slice(df)
                if df is self.fitted_on
                else materialize(self._with_slice(df))
            )
        else:
            # No group is skewed. With no keys, this means the whole table was counted and fits in one task.
            partition_by = list(self.keys)

        intra_slice = {
            f"_near_{name}": measure.look(partition_by, self.order)
            for name, measure in measures.items()
        }
        windowed_df = df.select("*", *named_columns(**intra_slice))
        if self.cuts:
            join_expr = " AND ".join(
                f"{identifier(key)} <=> {identifier('_of_' + key)}"
                for key in partition_by
            )
            windowed_df = windowed_df.join(
                broadcast(self._other_slices(df, measures)), expr(join_expr), "left"
            )

        def build_result_expr(name: str, measure: Measure) -> str:
            cross_slice = f"_far_{name}" if self.cuts else "NULL"
            return f"{measure.result.format(value=measure.value, near=f'_near_{name}', far=cross_slice)} AS {name}"

        return windowed_df.selectExpr(
            *columns,
            *(build_result_expr(name, measure) for name, measure in measures.items()),
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` on the keys to a lookup table with few rows per key. ``how`` is left, inner, semi or anti.

        Rows in skewed groups are salted by their order columns, and only the lookup rows for those groups are
        replicated per salt value. Neither side has a broadcast hint; Spark decides based on their size.
        """
        if not self.cuts:
            return df.join(lookup_df, list(self.keys), how)
        # At most one row per slice, so the broadcast is bounded by MAX_SLICES.
        skewed_groups = pa.table(
            {
                "_large": list(self.cuts_per_group),
                "_cuts": list(self.cuts_per_group.values()),
            }
        )
        skewed_groups = broadcast(df.sparkSession.createDataFrame(skewed_groups))

        def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = input_df.join(
                skewed_groups, expr(f"{_group_hash(self.keys)} = _large"), "left"
            )
            return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
                "_large", "_cuts"
            )

        salted_df = add_salt(
            df, f"pmod(xxhash64({identifiers(self.order)}), coalesce(_cuts, 0) + 1)"
        )
        # Cast the join keys, since equal values only produce the same hash when their types match.
        lookup_df = lookup_df.withColumns(
            {
                key: col(key).cast(self.fitted_on.schema[key].dataType)
                for key in self.keys
            }
        )
        replicated_df = add_salt(lookup_df, "explode(sequence(0L, coalesce(_cuts, 0)))")
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def with_sizes(self, df: DataFrame, name: str, n_partitions: int) -> DataFrame:
        """Add a column with the row count of each row's group. Keys must be non-null.

        Non-skewed groups are shuffled once into ``n_partitions`` partitions; rows in skewed groups are not shuffled.
        """
        is_skewed = self._is_large() if self.cuts else "false"
        size = f"count(*) OVER (PARTITION BY {identifiers(self.keys)})"
        unskewed_df = (
            df.filter(f"NOT ({is_skewed})")
            .repartition(n_partitions, *self.keys)
            .select("*", *named_columns(**{name: size}))
        )
        skewed_df = df.filter(is_skewed)
        sizes_df = skewed_df.groupBy(*self.keys).agg(
            *named_columns(**{name: "count(*)"})
        )
        return unskewed_df.unionByName(
            skewed_df.join(broadcast(sizes_df), list(self.keys))
        )

    def _is_large(self) -> str:
        if not self.keys:
            return "true"
        return f"{_group_hash(self.keys)} IN ({', '.join(f'{group_hash}L' for group_hash in self.cuts_per_group)})"

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before a row, by binary search (one projection per step)."""
        df = df.selectExpr(
            "*", f"{_position(self.keys, self.order)} AS _position", "0 AS _slice"
        )
        bounds_type = literal(
            f"array<{df.schema['_position'].dataType.simpleString()}>"
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            midpoints = literal(
                f"[{','.join(self.cuts[2**level - 1 :: 2 ** (level + 1)])}]"
            )
            in_upper_half = (
                f"get(from_json({midpoints}, {bounds_type}), _slice) <= _position"
            )
            df = df.withColumn(
                "_slice", expr(f"2 * _slice + if({in_upper_half}, 1, 0)")
            )
        return df.drop("_position")

    def _other_slices(
        self, sliced_df: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Return one row per slice of each skewed group, with each measure evaluated over the group's other slices."""
        position = f"struct({identifiers(self.order)})"
        summaries = {
            f"_summary_{name}": measure.summary.format(
                value=measure.value, position=position
            )
            for name, measure in measures.items()
        }
        cross_slice = {
            f"_far_{name}": measure._replace(value=f"_summary_{name}").look(
                self.keys, ["_slice"]
            )
            for name, measure in measures.items()
        }
        partition_by = [*self.keys, "_slice"]
        return (
            sliced_df.filter(self._is_large())
            .groupBy(*partition_by)
            .agg(*named_columns(**summaries))
            .select(
                *named_columns(
                    **{f"_of_{key}": identifier(key) for key in partition_by},
                    **cross_slice,
                )
            )
        )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({identifiers(keys)})" if keys else "0L"


def _position(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"struct({_group_hash(keys)} AS _group, {identifiers(order_by)})"
