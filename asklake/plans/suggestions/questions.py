"""Recommend questions to individual users and linked user pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.operators.matching import top_k_matches
from asklake.operators.ranking import distinct_top_k, top_k
from asklake.operators.sets import ItemSets, distinct_items
from asklake.operators.skew import find_hot_keys, salted_join
from asklake.operators.validation import drop_incomplete_rows
from asklake.plans.graph.links import PAIR
from asklake.plans.questions import (
    explode_keywords,
    latest_question_properties,
    read_question_rows,
)
from asklake.plans.suggestions.common_ground import LinkedPairs
from asklake.plans.users.interests import read_user_interests
from asklake.runtime.scratch import materialize
from asklake.sources.tables import read_table

QUESTIONS_PER_USER = 10
QUESTIONS_PER_PAIR = 3

_SUGGESTION_COLUMNS = ("rank", "question_id", "title", "upvotes")


def user_question_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most upvoted questions matching any of each user's (topic, keyword) pairs."""
    return suggest_to_users(
        read_user_interests(spark, data_dir), read_question_rows(spark, data_dir)
    )


def pair_question_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the questions that match the most shared keywords for each linked pair."""
    links = read_table(spark, data_dir, "user_links")
    return suggest_to_pairs(
        links, read_user_interests(spark, data_dir), read_question_rows(spark, data_dir)
    )


def suggest_to_users(interests: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the top matching questions for each user, ranked by upvotes.

    A question in a user's top k must also be in the top k of the (topic, keyword) it matches.
    Pruning to those before the join bounds the fan-out, however many questions a keyword has.
    """
    join_keys = ["topic", "keyword"]
    question_keywords = explode_keywords(
        drop_incomplete_rows(questions, "topic"), "id", "topic"
    )
    hot_ids = find_hot_keys(question_keywords, ["id"])
    with_sort_keys = salted_join(
        question_keywords.distinct(), _build_sort_keys(questions), ["id"], hot=hot_ids
    )
    top_questions = (
        top_k(with_sort_keys, join_keys, ["offer"], QUESTIONS_PER_USER)
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list("offer")).alias("leaders"))
    )
    interests = drop_incomplete_rows(interests, "topic")
    user_keywords = distinct_items(
        interests.select(F.struct("user_id", "topic"), "keywords")
    )
    user_keywords = user_keywords.select("node.*", F.col("item").alias("keyword"))
    hot_keys = find_hot_keys(explode_keywords(interests, "topic"), join_keys)
    matches = salted_join(user_keywords, top_questions, join_keys, hot=hot_keys).select(
        "user_id", "leaders"
    )

    # Prune again: a list can only contribute if its first entry is in the user's top k first entries.
    top_lists = distinct_top_k(
        matches, ["user_id"], [F.col("leaders")[0]], QUESTIONS_PER_USER
    )
    candidates = top_lists.select("user_id", F.explode("leaders").alias("offer"))
    suggestions = distinct_top_k(candidates, ["user_id"], ["offer"], QUESTIONS_PER_USER)
    return _with_titles(suggestions, questions).select("user_id", *_SUGGESTION_COLUMNS)


def suggest_to_pairs(
    pairs: DataFrame, interests: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return the top questions per ``user_a, user_b`` pair, by shared keywords, then upvotes."""
    linked = LinkedPairs(pairs)
    keyword_sets = ItemSets(interests.select("user_id", "keywords"))
    suggestions = top_k_matches(
        linked.with_shared(linked.pairs, keyword_sets).select(
            F.struct(*PAIR), "shared"
        ),
        questions.select("id", "keywords"),
        _build_sort_keys(questions),
        QUESTIONS_PER_PAIR,
    )
    return _with_titles(suggestions, questions).select(
        "seeker.*", *_SUGGESTION_COLUMNS, "matched"
    )


def _build_sort_keys(questions: DataFrame) -> DataFrame:
    """Return ``id`` and the sort key ``offer``: upvotes descending (nulls last), then id."""
    upvotes_missing = F.col("upvotes").isNull()
    inverted_upvotes = F.bitwise_not("upvotes")
    sort_key = F.struct(
        upvotes_missing.alias("unvoted"), inverted_upvotes.alias("deficit"), "id"
    )
    return latest_question_properties(questions, "upvotes").select(
        "id", sort_key.alias("offer")
    )


def _with_titles(suggestions: DataFrame, questions: DataFrame) -> DataFrame:
    """Join titles and upvotes to the final suggestions, salting for skew from popular questions."""
    suggestions = materialize(
        suggestions.withColumn("id", F.col("offer.id")).drop("offer")
    )
    enriched = salted_join(
        suggestions, latest_question_properties(questions, "title", "upvotes"), ["id"]
    )
    return enriched.withColumnRenamed("id", "question_id")
