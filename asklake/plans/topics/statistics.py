"""Per-topic statistics computed from questions and user interests."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.operators.ranking import number_rows
from asklake.operators.skew import find_hot_keys, salted_join, with_group_totals
from asklake.operators.tiles import self_join_within_groups
from asklake.operators.undirected import to_arcs
from asklake.operators.validation import drop_incomplete_rows
from asklake.plans.graph.similarity import MIN_USER_SIMILARITY
from asklake.plans.questions import explode_keywords, read_question_rows
from asklake.plans.users.interests import get_followed_topics, read_user_interests
from asklake.runtime.scratch import materialize
from asklake.sources.tables import read_table

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_LG_K = 14
PERCENTILE_ACCURACY = 1_000


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and sources for each (topic, keyword) pair."""
    questions = drop_incomplete_rows(
        read_table(spark, data_dir, "trusted_questions"), "topic"
    )
    with_distinct_keywords = questions.withColumn(
        "keywords", F.array_distinct("keywords")
    )
    keyword_counts = (
        explode_keywords(with_distinct_keywords, "topic", "source")
        .groupBy("topic", "keyword", "source")
        .count()
        .groupBy("topic", "keyword")
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list("source")).alias("sources"),
        )
    )
    return with_group_totals(
        materialize(keyword_counts), ["topic"], "keyword", topic_size=(F.sum, F.lit(1))
    )


def topic_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by follower count."""
    user_topics = get_followed_topics(read_user_interests(spark, data_dir))
    follower_counts = user_topics.groupBy("topic").agg(
        F.count_distinct("user_id").alias("frequency")
    )
    user_count = user_topics.agg(F.count_distinct("user_id")).scalar()
    return number_rows(follower_counts, [F.desc("frequency"), "topic"], "rank").select(
        "topic",
        "frequency",
        (F.col("frequency") / user_count).alias("share"),
        F.col("rank").cast("int"),
    )


def topic_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap coefficient between the followers of each pair of topics.

    Avoids comparing individual users by grouping them by topic set. Each distinct set then
    contributes its user count to every topic pair it contains.
    """
    topic_sets = materialize(
        get_followed_topics(read_user_interests(spark, data_dir))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("topic")).alias("topics"))
        .groupBy("topics")
        .agg(F.count("*").alias("users"))
        .withColumn("combination", F.monotonically_increasing_id())
    )
    exploded_topics = topic_sets.select(
        "combination",
        "users",
        F.size("topics").alias("group_size"),
        F.posexplode("topics").alias("position", "topic"),
    )
    pairs = materialize(
        self_join_within_groups(exploded_topics, "combination")
        .filter(F.col("left.position") < F.col("right.position"))
        .groupBy(
            F.col("left.topic").alias("topic_a"), F.col("right.topic").alias("topic_b")
        )
        .agg(F.sum("left.users").alias("shared"))
    )
    follower_counts = exploded_topics.groupBy("topic").agg(F.sum("users"))
    hot_topics = find_hot_keys(to_arcs(pairs, ["topic_a", "topic_b"]), ["topic_a"])
    for topic_col, count_col in [("topic_a", "users_a"), ("topic_b", "users_b")]:
        pairs = salted_join(
            pairs,
            follower_counts.toDF(topic_col, count_col),
            [topic_col],
            hot=hot_topics,
        )
    return (
        pairs.withColumn("similarity", F.col("shared") / F.least("users_a", "users_b"))
        .filter(F.col("similarity") >= MIN_USER_SIMILARITY)
        .select("topic_a", "topic_b", "users_a", "users_b", "shared", "similarity")
    )


def topic_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's questions and keywords with user interests to find coverage gaps."""
    questions = drop_incomplete_rows(read_question_rows(spark, data_dir), "topic")
    interests = drop_incomplete_rows(read_user_interests(spark, data_dir), "topic")

    def tag_rows(kind: str, df: DataFrame, is_supply: bool) -> DataFrame:
        return df.select("*", F.lit(kind), F.lit(is_supply)).toDF(
            "topic", "value", "kind", "side"
        )

    def count_matching(kind: str, condition: Column) -> Column:
        return F.count_if((F.col("kind") == kind) & condition)

    tagged_dfs = [
        tag_rows("owner", questions.select("topic", "id"), is_supply=True),
        tag_rows("owner", interests.select("topic", "user_id"), is_supply=False),
        tag_rows("keyword", explode_keywords(questions, "topic"), is_supply=True),
        tag_rows("keyword", explode_keywords(interests, "topic"), is_supply=False),
    ]
    has_supply = F.col("offered")
    has_demand = F.col("wanted")
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("topic", "kind", "value")
        .agg(
            F.bool_or("side").alias("offered"),
            F.bool_or(~F.col("side")).alias("wanted"),
        )
        .groupBy("topic")
        .agg(
            count_matching("owner", has_supply).alias("questions"),
            count_matching("owner", has_demand).alias("users"),
            count_matching("keyword", has_supply).alias("offered_keywords"),
            count_matching("keyword", has_demand).alias("wanted_keywords"),
            count_matching("keyword", ~has_supply).alias("unserved_keywords"),
        )
        .withColumn("questions_per_user", F.try_divide("questions", "users"))
    )


def topic_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and keyword counts and p50/p95 upvotes per topic in one pass."""
    questions = drop_incomplete_rows(
        read_table(spark, data_dir, "trusted_questions"), "topic"
    )
    exploded = questions.select(
        "topic",
        "author",
        "upvotes",
        F.posexplode_outer("keywords").alias("index", "keyword"),
    )
    is_first = F.zeroifnull("index") == 0

    def estimate_distinct(col_name: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_LG_K))

    question_upvotes = F.when(is_first, F.col("upvotes"))
    percentiles = F.percentile_approx(
        question_upvotes, [0.5, 0.95], PERCENTILE_ACCURACY
    )
    return exploded.groupBy("topic").agg(
        F.count_if(is_first).alias("row_count"),
        estimate_distinct("author").alias("authors"),
        estimate_distinct("keyword").alias("keywords"),
        percentiles[0].alias("upvotes_p50"),
        percentiles[1].alias("upvotes_p95"),
    )
