"""Undirected graphs. *Edges* list each ``src, dst`` pair once; *arcs* list both directions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.operators.ranking import number_rows
from asklake.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from asklake.runtime.scratch import materialize


def to_arcs(
    edges: DataFrame, endpoint_cols: Sequence[str] = ("src", "dst")
) -> DataFrame:
    """Emit every edge in both directions in a single pass. A self-loop yields one arc."""
    src, dst = endpoint_cols
    is_reversed = F.col("_reversed")

    def swap_if_reversed(col_name: str, opposite_col: str) -> Column:
        return F.when(is_reversed, F.col(opposite_col)).otherwise(F.col(col_name))

    return (
        edges.withColumn("_reversed", F.explode(F.lit([False, True])))
        .filter(~is_reversed | (F.col(src) != F.col(dst)))
        .withColumns({src: swap_if_reversed(src, dst), dst: swap_if_reversed(dst, src)})
        .drop("_reversed")
    )


def with_endpoint_groups(
    arcs: DataFrame, groups: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Add ``src_group`` and ``dst_group`` from a ``node, group`` table that covers every node."""
    for endpoint in ("src", "dst"):
        endpoint_groups = groups.select("node", "group").toDF(
            endpoint, f"{endpoint}_group"
        )
        arcs = salted_join(arcs, endpoint_groups, [endpoint], hot=hot_nodes)
    return arcs


def number_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the weighted ``edges`` with integer node ids, and the ``node, name`` id mapping.

    Both are materialized. Ids are assigned in name order, so they are deterministic across runs.
    """
    endpoints = to_arcs(edges).select(F.col("src").alias("node"))
    node_ids = materialize(number_rows(endpoints.distinct(), ["node"], "group"))
    indexed_edges = with_endpoint_groups(
        edges, node_ids, find_hot_keys(endpoints, ["node"])
    )
    indexed_edges = indexed_edges.select("src_group", "dst_group", "weight").toDF(
        "src", "dst", "weight"
    )
    return materialize(indexed_edges), node_ids.select("group", "node").toDF(
        "node", "name"
    )


def merge_groups(groups: DataFrame, group_mapping: DataFrame) -> DataFrame:
    """Reassign each group to its target in ``group_mapping``; unmapped groups are unchanged."""
    targets = group_mapping.select("node", "group").toDF("group", "_target")
    joined = salted_join(groups, targets, ["group"], "left")
    return joined.withColumn("group", F.coalesce("_target", "group")).select(
        *groups.columns
    )


def relabel_groups_by_min_node(groups: DataFrame) -> DataFrame:
    """Return ``node, group, members``, with each group labelled by its minimum node."""
    with_totals = with_group_totals(
        groups, ["group"], "node", smallest=(F.min, "node"), members=(F.sum, F.lit(1))
    )
    return with_totals.select("node", F.col("smallest").alias("group"), "members")


def modularity_by_group(
    edges: DataFrame, groups: DataFrame, hot_nodes: HotKeys | None = None
) -> DataFrame:
    """Return ``group, members, inner_weight, degree_sum, contribution`` for weighted ``edges``.

    The contributions sum to the modularity of the grouping (Newman, 2004). ``edges`` is scanned
    more than once.
    """
    arcs = to_arcs(edges)
    hot_nodes = find_hot_keys(arcs, ["src"]) if hot_nodes is None else hot_nodes
    total_weight = edges.agg(F.sum("weight")).scalar()
    inner_weight = F.when(
        F.col("src_group") == F.col("dst_group"), F.col("weight") / 2
    ).otherwise(0.0)
    return (
        with_endpoint_groups(arcs, groups, hot_nodes)
        .groupBy(F.col("src_group").alias("group"))
        .agg(
            F.count_distinct("src").alias("members"),
            F.sum(inner_weight).alias("inner_weight"),
            F.sum("weight").alias("degree_sum"),
        )
        .withColumn(
            "contribution",
            F.try_divide("inner_weight", total_weight)
            - F.try_divide("degree_sum", 2 * total_weight) ** 2,
        )
    )
