"""Recommend topics to users based on what similar users follow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.operators.ranking import top_k
from asklake.operators.skew import salted_join
from asklake.operators.undirected import to_arcs
from asklake.plans.graph.links import link_edges
from asklake.plans.users.interests import get_followed_topics, read_user_interests
from asklake.runtime.scratch import materialize
from asklake.sources.tables import read_table

RECOMMENDED_TOPICS = 3
SCORE_DECIMALS = 6


def user_topic_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three topics that each user's neighbours follow but the user does not.

    A topic's score is the sum of the link similarities of the neighbours who follow it. Scores are
    compared to six decimal places, with ties broken by topic in ascending order.
    """
    edges = materialize(link_edges(read_table(spark, data_dir, "user_links")))
    neighbours = to_arcs(edges).toDF("user_id", "neighbour", "similarity")
    user_topics = get_followed_topics(read_user_interests(spark, data_dir)).distinct()
    candidates = (
        salted_join(neighbours, user_topics.toDF("neighbour", "topic"), ["neighbour"])
        .groupBy("user_id", "topic")
        .agg(F.count("*").alias("supporters"), F.sum("similarity").alias("score"))
        .join(user_topics, ["user_id", "topic"], "left_anti")
    )
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "topic"]
    recommendations = top_k(candidates, ["user_id"], order_by, RECOMMENDED_TOPICS)
    return recommendations.select("user_id", "rank", "topic", "supporters", "score")
