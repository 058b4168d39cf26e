"""Connected components over integer node ids, fully distributed regardless of graph size.

Each iteration makes every node's smallest neighbour its parent, applies one step of pointer
jumping, and moves the remaining edges to the parents (Liu and Tarjan, 2019). Path lengths halve
per iteration. Duplicate clusters are already nearly star graphs and converge in two or three.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asklake.operators.skew import find_hot_keys, salted_join
from asklake.runtime.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``id, root`` for every non-root node in ``edges``, a two-column edge list.

    ``root`` is the smallest id in the component and has no row of its own. Self-loops, duplicate
    edges and edges with a null endpoint are ignored.
    """
    edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edge_cols = [
        F.greatest("one", "other").alias("id"),
        F.least("one", "other").alias("root"),
    ]
    edges = materialize(edges.select(*edge_cols, F.lit(True).alias("moved")))
    while not edges.filter("moved").isEmpty():
        hot_keys = find_hot_keys(
            edges.select(F.explode(F.array("id", "root")).alias("id")), ["id"]
        )
        parents = edges.groupBy("id").agg(F.min("root"))
        edges = salted_join(
            edges.drop("moved"), parents.toDF("id", "lowest"), ["id"], hot=hot_keys
        )
        edges = salted_join(
            edges, parents.toDF("root", "ahead"), ["root"], "left", hot=hot_keys
        )
        is_parent_edge = F.col("root") == F.col("lowest")
        edges = materialize(
            edges.select(
                F.when(is_parent_edge, F.col("id"))
                .otherwise(F.col("lowest"))
                .alias("one"),
                F.coalesce("ahead", "root").alias("other"),
                (~is_parent_edge | F.col("ahead").isNotNull()).alias("moved"),
            )
            .filter(F.col("one") != F.col("other"))
            .groupBy(*edge_cols)
            .agg(F.max("moved").alias("moved"))
        )
    return edges.select("id", "root")
