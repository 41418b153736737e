"""Skew-tolerant ranking of the rows in each group in a seeded random order.

The ``draw`` column is a hash, so its leading bits split every group into evenly sized slices without scanning the
data. Rows are ranked within their slice, then offset by the row count of the preceding slices. Ranks depend only on
the seed, not on the partitioning or the number of slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id

from funnelhouse.functions.expressions import identifiers
from funnelhouse.operators.groups import (
    DEFAULT_SLICE_ROWS,
    MAX_SLICES,
    SplitGroups,
    row_number,
)
from funnelhouse.sources.storage import materialize, materialize_with_count

_MAX_SLICE_BITS = 16


def with_sampling_hash(df: DataFrame, key_exprs: Sequence[str], seed: int) -> DataFrame:
    """Add ``draw``, a seeded hash of ``key_exprs``, and ``slice``, the bucket given by its leading bits."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = min(n_partitions.bit_length(), _MAX_SLICE_BITS)
    hashed = df.selectExpr("*", f"xxhash64({seed}L, {', '.join(key_exprs)}) AS draw")
    return hashed.selectExpr("*", f"shiftright(draw, {64 - slice_bits}) AS slice")


def rehash_skewed_rows(hashed: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Rehash rows whose ``draw`` is a hot key, such as heavily duplicated rows, to avoid skewed slices.

    Each new hash is salted with the row number within its hot key. There are fewer than ``MAX_SLICES`` hot keys.
    """
    is_hot_key = col("count") > max(DEFAULT_SLICE_ROWS, n_rows // MAX_SLICES)
    hot_keys, n_hot_keys = materialize_with_count(
        hashed.groupBy("draw").count().filter(is_hot_key)
    )
    if not n_hot_keys:
        return hashed
    skewed, non_skewed = (
        hashed.join(broadcast(hot_keys), "draw", how)
        for how in ("left_semi", "left_anti")
    )
    skewed, n_skewed = materialize_with_count(
        skewed.withColumn("row_no", monotonically_increasing_id())
    )
    ranked = SplitGroups.fit(skewed, ["draw"], ["row_no"], n_skewed).window(
        skewed, repeat=row_number()
    )
    rehashed = with_sampling_hash(
        ranked.withColumnRenamed("draw", "crowd").drop("slice"),
        ["crowd", "repeat"],
        seed,
    )
    return non_skewed.unionByName(materialize(rehashed.select(hashed.columns)))


def count_rows_per_slice(hashed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``keys`` group and slice, and ``n_before``, the row count of the group's earlier slices."""
    running_total = (
        f"sum(n_rows) OVER (PARTITION BY {identifiers(keys)} ORDER BY slice)"
    )
    counts = hashed.groupBy(*keys, "slice").agg(count("*").alias("n_rows"))
    return counts.selectExpr("*", f"{running_total} - n_rows AS n_before")


def with_ranks(
    hashed: DataFrame, slice_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, and the other ``slice_counts`` columns. Keys must not be null."""
    partition_cols = [*keys, "slice"]
    rank_in_slice = (
        f"row_number() OVER (PARTITION BY {identifiers(partition_cols)} ORDER BY draw)"
    )
    return hashed.join(slice_counts, partition_cols).selectExpr(
        "*", f"n_before + {rank_in_slice} - 1 AS rank"
    )
