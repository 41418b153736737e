"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the smallest random priority in its neighbourhood, then relabels
the edges to connect the remaining nodes. This removes a constant fraction of the nodes, so even a long chain needs
only a logarithmic number of iterations, each on a smaller graph than the last.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import named_columns
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.sources.storage import materialize_with_count


def connected_components(edges_df: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Return ``node`` and ``root`` for each non-isolated node. Nodes share a root if and only if they are connected.

    ``edges_df`` has two non-null 64-bit columns, ``a`` and ``b``. A task holds about ``chunk_size`` edges at a time.
    """
    edges_df, n_edges = _deduplicate_edges(edges_df)
    contractions = []
    for seed in count():
        if n_edges == 0:
            break
        coalesced_df = edges_df.coalesce(math.ceil(n_edges / chunk_size))
        parents_df, n_nodes = materialize_with_count(
            _choose_parents(coalesced_df, seed, chunk_size)
        )
        contractions.append((parents_df, n_nodes))
        if n_edges <= chunk_size:
            # A single chunk is fully contracted, so no edges remain.
            break
        groups_by_a = SplitGroups.fit(edges_df, ["a"], ["b"], n_edges)
        groups_by_b = SplitGroups.fit(edges_df, ["b"], ["a"], n_edges)
        relabelled_df = groups_by_a.join(
            edges_df, parents_df.selectExpr("node AS a", "root AS root_a")
        )
        relabelled_df = groups_by_b.join(
            relabelled_df, parents_df.selectExpr("node AS b", "root AS root_b")
        )
        edges_df, n_edges = _deduplicate_edges(
            relabelled_df.selectExpr("root_a AS a", "root_b AS b")
        )

    if not contractions:
        return edges_df.selectExpr("a AS node", "b AS root")
    roots_df, _ = contractions.pop()
    for parents_df, n_nodes in reversed(contractions):
        roots_df = (
            SplitGroups.fit(parents_df, ["root"], ["node"], n_nodes)
            .join(parents_df, roots_df.selectExpr("node AS root", "root AS final_root"))
            .selectExpr("node", "coalesce(final_root, root) AS root")
        )
    return roots_df


def _deduplicate_edges(df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(
        df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_parents(edges_df: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Map each node to the minimum-priority node reachable within any single chunk of edges.

    This covers direct neighbours and often many more nodes, reducing the number of iterations. The helpers are
    nested so that they are serialised with the task and executors do not need this package installed.
    """

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            np.concatenate([priority_a, priority_b])[first_indices]
        )
        nodes = nodes[priority_order]
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pa.record_batch({"node": nodes, "leader": nodes[parent]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                if sum(map(len, chunk)) >= chunk_size:
                    yield contract_chunk(chunk)
                    chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return (
        edges_df.selectExpr(
            "a",
            "b",
            f"xxhash64({seed}, a) AS priority_a",
            f"xxhash64({seed}, b) AS priority_b",
        )
        .mapInArrow(contract_partition, "node BIGINT, leader BIGINT")
        .groupBy("node")
        .agg(*named_columns(root=f"min_by(leader, xxhash64({seed}, leader))"))
    )
