"""Jobs that traverse the stored graph and export it for a graph database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.plans.graph.model import END_LABELS, PROPERTIES, PropertyGraph
from asklake.plans.questions import read_question_rows
from asklake.plans.users.interests import read_user_interests
from asklake.runtime.scratch import materialize
from asklake.sources import sinks
from asklake.sources.store import Lake

# Maps Spark types to bulk importer type names.
IMPORT_TYPES = {"string": "string", "bigint": "long", "timestamp_ntz": "string"}


def graph_user_topic_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per user and topic of interest, with the user's name and community."""
    paths = _get_or_load_graph(data_dir, Lake(spark, output_dir)).match(
        "INTERESTED_IN_TOPIC"
    )
    return paths.select(
        F.col("src").alias("user_id"),
        "src_node.name",
        "src_node.community_id",
        F.col("dst").alias("topic"),
    )


def graph_bulk_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph for a graph database's bulk importer and return the exported row counts.

    Writes one directory of CSV files per node label and edge type under ``graph_csv``. Each label
    has its own properties and id space, declared in the headers, so a keyword and a topic may share
    a key. Arrays are serialized as JSON.
    """
    lake = Lake(spark, output_dir)
    graph = _get_or_load_graph(data_dir, lake)
    nodes = graph.nodes.read().withColumn(
        "incorrect_answers", F.to_json("incorrect_answers")
    )
    nodes, edges = materialize(nodes, ["label"]), materialize(
        graph.all_edges(), ["edge_type"]
    )
    exports = [
        ("nodes", label, _build_node_export(nodes, label)) for label in PROPERTIES
    ]
    exports += [
        ("edges", edge_type, _build_edge_export(edges, edge_type))
        for edge_type in END_LABELS
    ]

    exported_dfs = []
    for element, kind, df in exports:
        path = lake.path("graph_csv", element, kind)
        sinks.replace_files(df, path, "csv")
        csv_df = spark.read.options(**sinks.CSV_OPTIONS).csv(
            path, df.schema, multiLine=True
        )
        exported_dfs.append(
            csv_df.select(F.lit(element).alias("element"), F.lit(kind).alias("kind"))
        )
    grouped = reduce(DataFrame.union, exported_dfs).groupBy("element", "kind")
    return grouped.agg(F.count("*").alias("row_count"))


def _build_node_export(nodes: DataFrame, label: str) -> DataFrame:
    dtypes = dict(nodes.dtypes)
    return nodes.filter(F.col("label") == label).select(
        F.col("node_key").alias(f"key:ID({label})"),
        *(
            F.col(name).alias(f"{name}:{IMPORT_TYPES[dtypes[name]]}")
            for name in PROPERTIES[label]
        ),
        F.col("label").alias(":LABEL"),
    )


def _build_edge_export(edges: DataFrame, edge_type: str) -> DataFrame:
    src_label, dst_label = END_LABELS[edge_type]
    weight_cols = (
        [F.col("similarity").alias("similarity:double")]
        if src_label == dst_label
        else []
    )
    return edges.filter(F.col("edge_type") == edge_type).select(
        F.col("src").alias(f":START_ID({src_label})"),
        F.col("dst").alias(f":END_ID({dst_label})"),
        *weight_cols,
        F.col("edge_type").alias(":TYPE"),
    )


def _get_or_load_graph(data_dir: str, lake: Lake) -> PropertyGraph:
    """Return the lake's graph, loading it from the input tables if it doesn't exist yet."""
    graph = PropertyGraph(lake)
    if not graph.edges.exists():
        graph.load(
            read_question_rows(lake.spark, data_dir),
            read_user_interests(lake.spark, data_dir),
        )
    return graph
