"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is labelled with the lowest-hash node among itself and its neighbours, and nodes with the
same label are merged. Every iteration removes a constant fraction of the nodes regardless of graph
topology, so long chains take a logarithmic rather than linear number of iterations.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.operators.skew import find_hot_keys
from asklake.operators.undirected import (
    relabel_groups_by_min_node,
    merge_groups,
    to_arcs,
    with_endpoint_groups,
)
from asklake.runtime.scratch import materialize

MAX_REMAINING_ARCS = 500_000


def connected_components(
    edges: DataFrame, max_remaining_arcs: int = MAX_REMAINING_ARCS
) -> DataFrame:
    """Return ``node, group, members`` for every endpoint of the ``src, dst`` edges.

    Self-loops and duplicate edges are allowed. ``group`` is the smallest node in the component.
    Once at most ``max_remaining_arcs`` arcs remain, a single task finishes with union-find to avoid
    further shuffles.
    """
    canonical_edges = edges.select(
        F.least("src", "dst"), F.greatest("src", "dst")
    ).toDF("src", "dst")
    arcs = to_arcs(materialize(canonical_edges.distinct()))
    mappings = []
    for seed in count():
        mappings.append(materialize(_find_min_neighbours(arcs, seed)))
        contracted = with_endpoint_groups(
            arcs, mappings[-1], find_hot_keys(arcs, ["src"])
        )
        contracted = contracted.select("src_group", "dst_group").toDF("src", "dst")
        arcs = materialize(contracted.filter(F.col("src") != F.col("dst")).distinct())
        if arcs.count() <= max_remaining_arcs:
            break

    groups = arcs.coalesce(1).mapInArrow(_union_find, arcs.schema).toDF("node", "group")
    for mapping in reversed(mappings):
        groups = materialize(merge_groups(mapping, groups))
    return relabel_groups_by_min_node(groups)


def _find_min_neighbours(arcs: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    min_key = F.least(F.min(hash_sort_key("dst")), hash_sort_key("src"))
    return arcs.groupBy("src").agg(min_key["node"]).toDF("node", "group")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the arcs and emit one arc from each node to its component's root."""
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for src, dst in zip(
            batch["src"].to_pylist(), batch["dst"].to_pylist(), strict=True
        ):
            if src < dst:
                parent[find_root(src)] = find_root(dst)
    if parent:
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], schema=batch.schema
        )
