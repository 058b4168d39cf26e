"""Generate and read user interests: topics and keywords sampled from the question corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.functions.text import coalesce_to_empty_array
from asklake.operators.draws import draw_at_random, draw_by_hash
from asklake.operators.sets import distinct_items
from asklake.operators.validation import drop_incomplete_rows
from asklake.plans.questions import explode_keywords
from asklake.plans.users.exports import latest_profiles, user_rows
from asklake.sources.store import Lake
from asklake.sources.tables import read_table

TOPICS_PER_USER = 10
KEYWORDS_PER_TOPIC = 500


def read_user_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``user_interests``, dropping rows without a ``user_id``."""
    return drop_incomplete_rows(
        read_table(spark, data_dir, "user_interests"), "user_id"
    )


def get_followed_topics(interests: DataFrame) -> DataFrame:
    """Return ``user_id, topic`` for each interest that has a topic, without deduplicating."""
    return drop_incomplete_rows(interests, "topic").select("user_id", "topic")


def get_user_names(interests: DataFrame) -> DataFrame:
    """Return ``user_id, name``, using the name that sorts first if a user has several."""
    return interests.groupBy("user_id").agg(F.min("name").alias("name"))


def build_keyword_pools(questions: DataFrame) -> DataFrame:
    """Return distinct ``pool`` (topic) and ``candidate`` (keyword) rows to sample from."""
    return (
        explode_keywords(drop_incomplete_rows(questions, "topic"), "topic")
        .toDF("pool", "candidate")
        .distinct()
    )


def shared_topics(pools: DataFrame) -> list[str]:
    """Return the topics assigned to all users, selected by lowest MD5 hash."""
    ordered_topics = pools.select("pool").distinct().orderBy(F.md5("pool"), "pool")
    return [row.pool for row in ordered_topics.take(TOPICS_PER_USER)]


def sample_topics_per_user(users: DataFrame, pools: DataFrame) -> DataFrame:
    """Sample topics for each user (``drawer``), with one ``draw_no, pool`` row per topic."""
    pool_key = F.lit("topics")
    topics = pools.select(
        pool_key.alias("pool"), F.col("pool").alias("candidate")
    ).distinct()
    sampled = draw_by_hash(users.withColumn("pool", pool_key), topics, TOPICS_PER_USER)
    exploded = sampled.select(
        *users.columns, F.posexplode_outer("drawn").alias("draw_no", "pool")
    )
    return exploded.withColumn("draw_no", F.col("draw_no") + 1)


def store_interests(
    exports: DataFrame, questions: DataFrame, lake: Lake, own_topics: bool = False
) -> DataFrame:
    """Sample interests for all users and publish the ``user_interests`` table and export."""
    pools = build_keyword_pools(questions)
    users = latest_profiles(exports, "name").select(
        F.col("user_id").alias("drawer"), "name"
    )
    if own_topics:
        user_topics = sample_topics_per_user(users, pools)
    else:
        topics = shared_topics(pools)
        user_topics = users.withColumn(
            "pool", F.explode(F.lit(topics).cast("array<string>"))
        )
        pools = pools.filter(F.col("pool").isin(topics))
    interests = draw_at_random(user_topics, pools, KEYWORDS_PER_TOPIC).select(
        F.col("drawer").alias("user_id"),
        "name",
        F.col("pool").alias("topic"),
        F.size("drawn").alias("keyword_count"),
        F.col("drawn").alias("keywords"),
    )
    return lake.publish("user_interests", interests)


def user_topic_keywords(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    own_topics: bool = False
) -> DataFrame:
    """Build the daily interest table: ten topics per user, each with a per-user keyword sample.

    Overwrites the ``user_interests`` table and its Parquet export. All users get the same topics
    unless ``own_topics`` is set.
    """
    exports = read_table(spark, data_dir, "user_exports")
    questions = read_table(spark, data_dir, "trusted_questions")
    return store_interests(exports, questions, Lake(spark, output_dir), own_topics)


def user_topics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten topics for each user, independently of all other users."""
    pools = build_keyword_pools(read_table(spark, data_dir, "trusted_questions"))
    users = user_rows(read_table(spark, data_dir, "user_exports"))
    user_ids = users.select(F.col("user_id").alias("drawer")).distinct()
    return sample_topics_per_user(user_ids, pools).toDF("user_id", "draw_no", "topic")


def user_keyword_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample keywords from the current corpus for each topic that a user follows.

    Keywords are ranked by a hash of user and keyword, so samples stay stable apart from changes
    caused by keywords being added to or removed from the corpus.
    """
    user_topics = get_followed_topics(read_user_interests(spark, data_dir))
    pools = build_keyword_pools(read_table(spark, data_dir, "trusted_questions"))
    sampled = draw_by_hash(
        user_topics.toDF("drawer", "pool").distinct(), pools, KEYWORDS_PER_TOPIC
    )
    return sampled.select(
        F.col("drawer").alias("user_id"),
        F.col("pool").alias("topic"),
        F.size("drawn").alias("keyword_count"),
        F.sort_array("drawn").alias("keywords"),
    )


def user_interest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's interest rows into one profile with all their topics and keywords."""
    interests = read_user_interests(spark, data_dir)
    keywords = distinct_items(interests.select("user_id", "keywords")).toDF(
        "user_id", "keyword"
    )
    keyword_lists = keywords.groupBy("user_id").agg(
        F.collect_list("keyword").alias("keywords")
    )
    return (
        interests.groupBy("user_id")
        .agg(
            F.min("name").alias("name"),
            F.count_distinct("name").alias("name_count"),
            F.sort_array(F.collect_set("topic")).alias("topics"),
        )
        .join(keyword_lists, "user_id", "left")
        .withColumn("keywords", F.sort_array(coalesce_to_empty_array("keywords")))
    )
