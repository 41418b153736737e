"""Exact deduplication that handles heavy hitters separately to avoid skew.

A Misra-Gries summary finds every digest that accounts for a significant fraction of the rows. These heavy hitters are
counted exactly and their canonical records are broadcast, so their duplicates are resolved map-side. Only the
remaining rows are shuffled by digest, and none of those groups is large.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lower

from funnelhouse.functions.expressions import named_columns
from funnelhouse.sources.storage import materialize

DEFAULT_COUNTERS = 16_384

_DIGEST = "unhex(sha2(coalesce(string(text), ''), 256)) AS digest"
_DEDUP_WINDOW = "PARTITION BY digest ORDER BY doc_id DESC NULLS LAST"


def flag_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Among identical texts, the row with the largest ``doc_id`` is kept; null ids sort last. Null text is treated as
    empty. Duplicate rows are all counted and returned, but only one row per group is marked ``kept``. At most
    ``counters`` digests are broadcast, including all that account for more than ``1 / (counters + 1)`` of the rows.
    """
    # row_no distinguishes duplicate rows. Materialize it so that it stays stable across reads.
    digests = materialize(
        docs.selectExpr("doc_id", "monotonically_increasing_id() AS row_no", _DIGEST)
    )
    flagged = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    skewed = flagged.filter("heavy_size IS NOT NULL").selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "heavy_size AS group_size",
        "row_no = winner.row_no AS kept",
        "digest",
    )
    unbounded_window = (
        f"{_DEDUP_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    non_skewed = flagged.filter("heavy_size IS NULL").selectExpr(
        "doc_id",
        f"max(doc_id) OVER ({unbounded_window}) AS keep_id",
        f"count(*) OVER ({unbounded_window}) AS group_size",
        f"row_number() OVER ({_DEDUP_WINDOW}) = 1 AS kept",
        "digest",
    )
    return (
        non_skewed.unionByName(skewed)
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the rows that :func:`flag_exact_duplicates` marks as ``kept``, with all input columns.

    For a heavy hitter, only the canonical row is shuffled (once per partition if that row is itself duplicated).
    """
    hashed = docs.selectExpr("struct(*) AS row", "doc_id", _DIGEST)
    return (
        hashed.join(
            broadcast(find_heavy_hitters(materialize(hashed.drop("row")), counters)),
            "digest",
            "left",
        )
        .filter("heavy_size IS NULL OR doc_id <=> winner.doc_id")
        .selectExpr("row", f"row_number() OVER ({_DEDUP_WINDOW}) AS place")
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` duplicated digests, each with its exact count (``heavy_size``) and ``winner``.

    ``winner`` is the canonical record: the maximum struct of the other columns. Per-partition summaries are merged by
    summing them and keeping the largest counters (Agarwal et al., 2012).
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(
            (batch["digest"] for batch in batches), counters
        ).to_batches()

    candidates = (
        digests.select("digest")
        .mapInArrow(summarise_partition, "digest BINARY, counter BIGINT")
        .groupBy("digest")
        .agg(*named_columns(counter="sum(counter)"))
        .orderBy(desc("counter"), "digest")
        .limit(counters)
    )
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            *named_columns(
                winner="max(struct(* EXCEPT (digest)))", heavy_size="count(*)"
            )
        )
    )
    return materialize(exact_counts.filter("heavy_size > 1"))


def misra_gries(batches: Iterable[pa.Array], counters: int) -> pa.Table:
    """Return at most ``counters`` digests. Each ``counter`` undercounts by at most rows / (``counters`` + 1)."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "counter": pa.array([], pa.int64())}
    )
    for digests in batches:
        increments = pa.table(
            {
                "digest": digests.cast(pa.binary()),
                "counter": np.ones(len(digests), np.int64),
            }
        )
        grouped = pa.concat_tables([summary, increments]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("counter", "sum")])
        counts = totals["counter_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table({"digest": totals["digest"], "counter": counts}).filter(
            counts > 0
        )
    return summary
