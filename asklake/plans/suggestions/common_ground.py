"""Compute the shared interests and profile attributes of linked user pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.functions.evaluation import bind
from asklake.functions.text import coalesce_to_empty_array
from asklake.operators.sets import ItemSets
from asklake.operators.skew import find_hot_keys, salted_join, repartition_small_input
from asklake.operators.undirected import to_arcs
from asklake.plans.graph.links import PAIR, ordered_pairs
from asklake.plans.users.exports import is_choice, latest_profiles
from asklake.plans.users.interests import read_user_interests
from asklake.runtime.scratch import materialize
from asklake.sources.schemas import FAVORITES, PROFILE_FLAGS
from asklake.sources.tables import read_table

_TOPIC, _KEYWORD = "t", "k"


class LinkedPairs:
    """Distinct pairs of linked users, with salted joins to handle skew from high-degree users."""

    def __init__(self, links: DataFrame):
        pairs = materialize(ordered_pairs(links.select(*PAIR)).distinct())
        self.pairs = repartition_small_input(pairs)
        self.hubs = find_hot_keys(to_arcs(pairs, PAIR), ["user_a"])

    def with_both(self, users: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``users`` to both sides of each pair, as the struct columns ``a`` and ``b``."""
        user_structs = users.select("user_id", F.struct(*users.drop("user_id").columns))
        pairs = self.pairs
        for join_key, alias in zip(PAIR, "ab", strict=True):
            pairs = salted_join(
                pairs, user_structs.toDF(join_key, alias), [join_key], how, self.hubs
            )
        return pairs

    def with_shared(self, pairs: DataFrame, item_sets: ItemSets) -> DataFrame:
        """Add a ``shared`` column with the sorted intersection of both users' item sets.

        To avoid shuffling full sets with each pair, one user's items are pre-filtered against
        compact hashes of the other's. The remaining candidates are then compared exactly.
        """

        def hash_items(items_col: str) -> Column:
            return F.transform(items_col, lambda item: F.hash(item))

        def filter_by_hash(hashes: Column) -> Column:
            return F.filter(
                "other_items", lambda item: F.array_contains(hashes, F.hash(item))
            )

        joined = pairs.withColumns({"node": F.col("user_a"), "other": F.col("user_b")})
        hashed = item_sets.packed.select("node", hash_items("items").alias("hashes"))
        joined = salted_join(joined, hashed, ["node"], "left", self.hubs)
        joined = salted_join(
            joined, item_sets.packed_as_other, ["other"], "left", self.hubs
        )
        candidates = bind(
            F.array_intersect("hashes", hash_items("other_items")), filter_by_hash
        )
        joined = joined.withColumn("other_items", candidates).drop("hashes")
        joined = salted_join(joined, item_sets.packed, ["node"], "left", self.hubs)
        shared = F.sort_array(coalesce_to_empty_array("shared")).alias("shared")
        return item_sets.intersect(joined).select(*pairs.columns, shared)


def pair_shared_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics and keywords shared by each pair of linked users."""
    linked = LinkedPairs(read_table(spark, data_dir, "user_links"))
    interests = read_user_interests(spark, data_dir)
    topic_counts = interests.groupBy("user_id").agg(
        F.count_distinct("topic").alias("topics")
    )

    # Topics and keywords are stored in one set per user, distinguished by a type prefix.
    def add_prefix(values: Column | str, prefix: str) -> Column:
        return F.transform(
            coalesce_to_empty_array(values),
            lambda value: F.concat(F.lit(prefix), value),
        )

    def extract_shared(prefix: str) -> Column:
        items = F.filter("shared", lambda item: item.startswith(prefix))
        return F.transform(items, lambda item: F.substr(item, F.lit(2)))

    items = F.concat(
        add_prefix(F.array("topic"), _TOPIC), add_prefix("keywords", _KEYWORD)
    )
    item_sets = ItemSets(interests.select("user_id", items))
    min_topic_count = F.least(F.zeroifnull("a.topics"), F.zeroifnull("b.topics"))
    return linked.with_shared(linked.with_both(topic_counts, "left"), item_sets).select(
        *PAIR,
        extract_shared(_TOPIC).alias("shared_topics"),
        extract_shared(_KEYWORD).alias("shared_keywords"),
        F.try_divide(F.size(extract_shared(_TOPIC)), min_topic_count).alias(
            "topic_overlap"
        ),
    )


def pair_profile_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching interest flags and favorites in each linked pair's latest profiles."""
    exports = read_table(spark, data_dir, "user_exports")
    fields = [*PROFILE_FLAGS, *FAVORITES]
    profiles = latest_profiles(exports, *fields).select("user_id", *fields)
    a, b = F.col("a"), F.col("b")
    flags = [
        F.when((a[flag] == "True") & (b[flag] == "True"), flag)
        for flag in PROFILE_FLAGS
    ]
    favorites = [
        F.when(
            (a[name] == b[name]) & is_choice(a[name]),
            F.concat(F.lit(f"{name}="), a[name]),
        )
        for name in FAVORITES
    ]
    return (
        LinkedPairs(read_table(spark, data_dir, "user_links"))
        .with_both(profiles)
        .select(
            *PAIR,
            F.sort_array(F.array_compact(F.array(*flags))).alias("shared_flags"),
            F.sort_array(F.array_compact(F.array(*favorites))).alias(
                "shared_favorites"
            ),
        )
        .withColumn("match_count", F.size("shared_flags") + F.size("shared_favorites"))
    )
