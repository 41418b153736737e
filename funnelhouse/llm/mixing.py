"""Mix sources to target weights by sampling whole documents with subset-sum budget fitting.

Each source's target is split into full passes and a remaining budget. Spark builds a histogram of exact document
sizes, a bounded knapsack picks a quota per size to meet the remaining budget, and a seeded sampling hash selects the
documents. Selection reduces to one hash cutoff per source and size, so the documents themselves are never sorted,
and are not shuffled as long as the cutoffs are small enough to broadcast.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    regexp_count,
    when,
)

from funnelhouse.functions.expressions import identifiers, named_columns
from funnelhouse.llm.draws import count_rows_per_slice, with_sampling_hash
from funnelhouse.llm.words import WORD_PATTERN
from funnelhouse.operators.groups import SplitGroups, row_number
from funnelhouse.sources.storage import (
    materialize,
    materialize_with_count,
    scratch_scope,
)

MIX_COLUMNS = ("source_size", "target", "copies", "taken")
MAX_BROADCAST_BYTES = 64 * 2**20

# Portion of the budget solved by the knapsack; the rest is sampled at a uniform rate across sizes.
_KNAPSACK_BUDGET = 2**16
# Null-safe join key for the source.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"
_SIZE_GROUP_KEYS = ["source_key", "size"]
_CUTOFF_BYTES = "octet_length(source_key) + 96"


def with_word_counts(docs: DataFrame, size_column: str = "size") -> DataFrame:
    """Add the word count of each text as ``size_column``. Null texts count as 0."""
    word_count = regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
    return docs.withColumn(size_column, coalesce(word_count, lit(0)).cast("bigint"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weight_cycle`` round-robin in code point order, nulls last."""
    sources, n_sources = materialize_with_count(
        docs.selectExpr("source IS NULL AS unnamed", "string(source)").distinct()
    )
    ranked = SplitGroups.fit(sources, [], ["unnamed", "source"], n_sources).window(
        sources, place=row_number()
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source",
        get(weights, expr(f"int((place - 1) % {len(weight_cycle)})")).alias("weight"),
    )


def mix_sources(
    sized_docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``MIX_COLUMNS`` to rows with ``doc_id``, ``source`` and ``size`` (words, tokens or any other count).

    A budget of ``total_share`` times the total size is allocated according to ``weights`` (``source``, ``weight``).
    Each ``target`` is capped at ``max_passes`` times its ``source_size``, and the excess is redistributed by weight.
    Each document is sampled whole, ``copies`` times, and ``taken`` is ``copies * size``. Within a source, ``copies``
    varies by at most one, and the sum of ``taken`` differs from the target by less than the longest document, usually
    only by rounding.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null sizes count as 0,
    and those documents appear only in full passes. Duplicate rows are treated as separate documents. Sampling is
    deterministic given ``seed`` and ``doc_id``. Existing output columns are overwritten. If the cutoffs exceed
    ``max_broadcast_bytes``, a salted shuffle join replaces the broadcast join, with the same result.
    """
    size_expr = "greatest(bigint(size), 0L) AS size"
    df = with_sampling_hash(
        sized_docs.drop(*MIX_COLUMNS).selectExpr(
            "struct(*) AS row", _SOURCE_KEY, size_expr
        ),
        ["row.doc_id"],
        seed,
    )
    with scratch_scope() as retain:
        hashes, n_rows = materialize_with_count(df.drop("row"))
        slice_counts = materialize(count_rows_per_slice(hashes, _SIZE_GROUP_KEYS))
        histogram = slice_counts.groupBy(*_SIZE_GROUP_KEYS).agg(
            *named_columns(n_documents="sum(n_rows)")
        )
        sources = slice_counts.groupBy("source_key").agg(
            *named_columns(source_size="sum(size * n_rows)")
        )
        quotas = _compute_quotas(
            histogram.join(
                _compute_targets(sources, weights, total_share, max_passes),
                "source_key",
            ),
            seed,
        )
        cutoffs = retain(
            _compute_cutoffs(hashes, slice_counts.join(quotas, _SIZE_GROUP_KEYS))
        )
        estimated_bytes, needs_tie_break = cutoffs.selectExpr(
            f"coalesce(sum({_CUTOFF_BYTES}), 0)", "any(splits_tie)"
        ).first()
        if estimated_bytes <= max_broadcast_bytes:
            df = df.join(broadcast(cutoffs), _SIZE_GROUP_KEYS)
        else:
            df = SplitGroups.fit(hashes, _SIZE_GROUP_KEYS, ["draw"], n_rows).join(
                df, cutoffs, "inner"
            )

    ranked = (
        _with_tie_break_rank(df) if needs_tie_break else df.withColumn("place", lit(1))
    )
    copies_expr = (
        "passes + if(draw < cutoff OR draw = cutoff AND place <= n_at_cutoff, 1, 0)"
    )
    return ranked.selectExpr(
        "row.*",
        "source_size",
        "target",
        f"{copies_expr} AS copies",
        f"({copies_expr}) * size AS taken",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Mix by word count, returning each row of ``docs`` unchanged, once per copy sampled by :func:`mix_sources`."""
    sized_docs = with_word_counts(
        docs.selectExpr("struct(*) AS document", "doc_id", "source", "text")
    ).drop("text")
    mix = mix_sources(sized_docs, weights, total_share, max_passes, seed)
    return mix.selectExpr("document", "explode(array_repeat(0, int(copies)))").select(
        "document.*"
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a document quota per distinct size, at most its count, with a total size as close as possible to ``budget``.

    All but the last ``_KNAPSACK_BUDGET`` is sampled at a uniform rate across sizes, which preserves the source's size
    distribution and keeps the knapsack table small.
    """
    bulk_budget = max(budget - _KNAPSACK_BUDGET, 0)
    fractions, quotas = np.modf(counts * (bulk_budget / max(sizes @ counts, 1)))
    quotas = quotas.astype(np.int64)
    # Pareto sampling rounds each quota up with probability roughly equal to its fractional part.
    ranking_keys = rng.logistic(size=len(sizes)) - np.log(
        np.maximum(fractions, 1e-300) / (1 - fractions)
    )
    order = np.argsort(ranking_keys)
    rounded_up = order[
        (np.cumsum(sizes[order]) <= bulk_budget - sizes @ quotas)
        & (fractions[order] > 0)
    ]
    quotas[rounded_up] += 1
    return quotas + _solve_bounded_knapsack(
        sizes, counts - quotas, int(budget - sizes @ quotas), rng
    )


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack by dynamic programming over reachable sums, with binary splitting of the counts."""
    selected_counts = np.zeros(len(sizes), np.int64)
    if budget <= 0:
        return selected_counts
    max_sum = budget + min(budget, sizes.max())
    items = []
    for size_index in np.flatnonzero((sizes > 0) & (sizes <= max_sum)):
        remaining = min(counts[size_index], max_sum // sizes[size_index])
        n = 1
        while remaining:
            items.append((size_index, min(n, remaining)))
            remaining = remaining - min(n, remaining)
            n = 2 * n
    rng.shuffle(items)

    reachable = np.zeros(max_sum + 1, bool)
    last_item = np.zeros(max_sum + 1, np.int32)
    reachable[0] = True
    for item_index, (size_index, n) in enumerate(items):
        item_size = sizes[size_index] * n
        new_sums = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_sums], last_item[new_sums] = True, item_index
        if reachable[budget]:
            break

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        size_index, n = items[last_item[total]]
        selected_counts[size_index] += n
        total -= sizes[size_index] * n
    return selected_counts


def _compute_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_passes: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise the size per unit weight until no more sources are capped."""
    positive_weights = weights.filter("weight > 0").selectExpr(
        _SOURCE_KEY, "double(weight) AS weight"
    )
    source_weights = positive_weights.groupBy("source_key").agg(
        *named_columns(weight="sum(weight)")
    )
    sources = materialize(
        sources.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            next_scale := (total_share * total_size - capped_size) / uncapped_weight
        ) <= scale * (1 + 1e-12):
            return sources.select(
                "source_key", "source_size", least(weight * scale, cap).alias("target")
            )
        scale = next_scale


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``passes`` and the ``quota`` of documents that get an extra copy, per source and size.

    Each task holds one source's distinct sizes in memory, at most ``sqrt(2 * source_size)`` of them.
    """

    def fit_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        target = round(group["target"][0].as_py())
        source_size = group["source_size"][0].as_py()
        passes, budget = divmod(target, source_size) if source_size else (0, 0)
        rng = np.random.default_rng(group["source_seed"][0].as_py() % 2**64)
        quotas = fit_budget(
            group["size"].to_numpy(), group["n_documents"].to_numpy(), budget, rng
        )
        passthrough_columns = {
            name: group[name]
            for name in ("source_key", "size", "source_size", "target")
        }
        return pa.table(
            passthrough_columns
            | {"passes": np.full(len(group), passes), "quota": quotas}
        )

    schema = "source_key STRING, size BIGINT, source_size BIGINT, target DOUBLE, passes BIGINT, quota BIGINT"
    seeded = histogram.selectExpr("*", f"xxhash64({seed}L, source_key) AS source_seed")
    return seeded.groupBy("source_key").applyInArrow(fit_source_quotas, schema)


def _compute_cutoffs(hashes: DataFrame, slice_counts: DataFrame) -> DataFrame:
    """Convert each quota to a hash ``cutoff`` that selects all rows below it and ``n_at_cutoff`` rows equal to it.

    The slice counts identify the slice containing the cutoff, so only that slice's hashes are sorted.
    """
    contains_cutoff = "greatest(quota, 1) - n_before BETWEEN 1 AND n_rows"
    slice_keys = [*_SIZE_GROUP_KEYS, "slice"]
    running_count = (
        f"sum(n_rows) OVER (PARTITION BY {identifiers(slice_keys)} ORDER BY draw)"
    )
    return (
        hashes.groupBy(*slice_keys, "draw")
        .agg(*named_columns(n_rows="count(*)"))
        .join(slice_counts.filter(contains_cutoff).drop("n_rows"), slice_keys)
        .withColumn("n_before", expr(f"n_before + {running_count} - n_rows"))
        .filter(contains_cutoff)
        .selectExpr("*", "draw AS cutoff", "quota - n_before AS n_at_cutoff")
        .selectExpr("*", "n_at_cutoff NOT IN (0, n_rows) AS splits_tie")
        .drop("slice", "draw", "n_rows", "n_before", "quota")
    )


def _with_tie_break_rank(df: DataFrame) -> DataFrame:
    """Add ``place``: a row number among rows sharing an ID when the quota selects only some of them, otherwise 1."""
    is_tied = expr("splits_tie AND draw = cutoff")
    sort_keys = {
        "content": "xxhash64(string(row))",
        "row_no": "monotonically_increasing_id()",
    }
    tied, n_tied = materialize_with_count(
        df.filter(is_tied).select("*", *named_columns(**sort_keys))
    )
    ranked = SplitGroups.fit(tied, _SIZE_GROUP_KEYS, list(sort_keys), n_tied).window(
        tied, place=row_number()
    )
    return (
        df.filter(~is_tied)
        .withColumn("place", lit(1))
        .unionByName(ranked.drop(*sort_keys))
    )
