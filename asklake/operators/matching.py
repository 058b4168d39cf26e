"""Exact top-k set overlap join between queries (``seeker``) and targets (``offer``).

Joining on the item would produce a cross product of queries and targets for each frequent item.
Instead, both sides enumerate itemsets level by level, as in Apriori (Agrawal and Srikant, 1994). If
few targets contain an itemset, they all become candidates and it is not extended. If the itemset is
frequent (``crowded``), only its top ``k`` targets become candidates, and it is extended by one item.

A target is therefore either found through an infrequent subset of its overlap with the query, or
the search reaches the full overlap. At that point it is either in the top ``k``, or ``k``
higher-ranked targets match at least as many items.

Queries with too many items to enumerate itemsets probe an inverted index instead. They scan targets
in descending order of maximum possible overlap and terminate early once their top ``k`` is final.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asklake.functions.hashing import lane
from asklake.operators.blocks import block_count, in_blocks, joined_in_blocks
from asklake.operators.ranking import distinct_top_k, number_rows, top_k
from asklake.operators.sets import ItemSets
from asklake.operators.skew import find_hot_keys, join_summary, salted_join
from asklake.runtime.scratch import materialize

CROWD = 32
MAX_SEEKER_ITEMS = 200
MAX_OFFER_ITEMS = 64
MAX_COMBINATION = 6
FIRST_POSTINGS = 512
POSTINGS_GROWTH = 4
LOOKUPS_PER_BLOCK = 1_000_000


def top_k_matches(
    queries: DataFrame,
    node_items: DataFrame,
    node_sort_keys: DataFrame,
    k: int,
    crowd: int = CROWD,
) -> DataFrame:
    """Return the top ``k`` targets for each query as ``seeker, offer, matched, rank``.

    ``queries`` has a query and an array of its distinct items; ``node_items`` has a node and an
    array of its items. ``node_sort_keys`` maps each node to its unique ``offer`` value, which breaks
    ties in ``matched`` in ascending order. ``crowd`` is the frequent-itemset threshold; it affects
    performance only, never the result.
    """
    queries = queries.toDF("seeker", "sought").withColumn(
        "number", F.monotonically_increasing_id()
    )
    queries = materialize(queries)
    node_sort_keys = node_sort_keys.toDF("node", "offer")
    item_sets = ItemSets(node_items, MAX_OFFER_ITEMS)
    targets = item_sets.packed.filter(F.col("items").isNotNull()).join(
        node_sort_keys, "node"
    )
    targets = targets.withColumn("items", F.sort_array("items"))
    # Among targets with identical items, only the top k can appear in any result.
    targets = materialize(
        top_k(targets, ["items"], ["offer"], k).select("offer", "items")
    )

    is_large = F.size("sought") > MAX_SEEKER_ITEMS
    results = [_search_itemsets(queries.filter(~is_large), targets, k, max(crowd, k))]
    if not queries.filter(is_large).isEmpty():
        results.append(
            _probe_postings(
                _explode_query_items(queries.filter(is_large)),
                _build_postings(targets),
                k,
            )
        )
    if not item_sets.all_packed:
        target_items = salted_join(
            item_sets.unpacked_rows, node_sort_keys, ["node"], hot=item_sets.hot_nodes
        )
        results.append(_count_shared_items(_explode_query_items(queries), target_items))

    candidates = reduce(DataFrame.unionByName, results)
    return distinct_top_k(candidates, ["number"], [F.desc("matched"), "offer"], k).drop(
        "number"
    )


def _explode_query_items(queries: DataFrame) -> DataFrame:
    return queries.select("number", "seeker", F.explode("sought").alias("item"))


def _count_shared_items(query_items: DataFrame, target_items: DataFrame) -> DataFrame:
    return (
        salted_join(query_items, target_items.hint("merge"), ["item"])
        .groupBy("number", "seeker", "offer")
        .agg(F.count("*").cast("int").alias("matched"))
    )


def _build_postings(targets: DataFrame) -> DataFrame:
    """Build an item-to-target inverted index, numbered by overlap upper bound (``promise``).

    Each target's items are sorted by ascending frequency. A query that matched none of the earlier
    items can match at most the current item and the ``later`` ones, so frequent items have low
    upper bounds and are scanned last.
    """
    target_items = targets.select("offer", F.explode("items").alias("item"))
    item_counts = target_items.groupBy("item").agg(F.count("*").alias("members"))
    postings = (
        join_summary(target_items, item_counts, ["item"])
        .groupBy("offer")
        .agg(
            F.sort_array(F.collect_list(F.struct("members", "item")))["item"].alias(
                "items"
            )
        )
        .select("offer", "items", F.posexplode("items").alias("place", "item"))
        .withColumn("later", F.slice("items", F.col("place") + 2, F.size("items")))
        .select(
            "item",
            "later",
            "offer",
            _match_sort_key(F.size("later") + 1).alias("promise"),
        )
    )
    return materialize(number_rows(materialize(postings), ["promise"], "turn"))


def _match_sort_key(overlap: Column) -> Column:
    """Build a sort key that orders by overlap descending, then ``offer`` ascending."""
    return F.struct((-overlap).alias("lack"), "offer")


def _probe_postings(query_items: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Find each query's top ``k`` targets by scanning postings in exponentially growing batches."""
    hot_keys = find_hot_keys(
        query_items.select("item").union(postings.select("item")), ["item"]
    )
    top_matches, first, last = None, 1, FIRST_POSTINGS
    while True:
        postings_batch = postings.filter(F.col("turn").between(first, last))
        candidate_items = salted_join(
            postings_batch, query_items, ["item"], hot=hot_keys
        ).select(
            "number",
            "offer",
            F.explode(F.array_prepend("later", F.col("item"))).alias("item"),
        )
        matches = (
            candidate_items.distinct()
            .join(query_items, ["number", "item"])
            .groupBy("number", "seeker", "offer")
            .agg(F.count("*").cast("int").alias("matched"))
        )
        if top_matches is not None:
            matches = matches.union(top_matches.drop("rank")).groupBy(
                "number", "seeker", "offer"
            )
            matches = matches.agg(F.max("matched").alias("matched"))
        top_matches = materialize(
            top_k(matches, ["number"], [_match_sort_key(F.col("matched"))], k)
        )

        next_bound = postings.filter(F.col("turn") == last + 1).select("promise")
        is_final = (F.col("rank") == k) & (
            _match_sort_key(F.col("matched")) < next_bound.scalar()
        )
        query_items = materialize(
            query_items.join(top_matches.filter(is_final), "number", "left_anti")
        )
        if query_items.isEmpty() or next_bound.isEmpty():
            return top_matches.drop("rank")
        first, last = last + 1, last * POSTINGS_GROWTH


def _search_itemsets(
    queries: DataFrame, targets: DataFrame, k: int, crowd: int
) -> DataFrame:
    """Return each query's top ``k`` candidates per itemset length, with their overlap counts.

    Queries are partitioned into blocks. Each block looks up an itemset once, however many of its
    queries contain it, and ranks the candidates locally. Target itemsets are extended only if some
    block requested them.
    """
    spark = queries.sparkSession
    singleton = F.array("item").alias("combination")
    # One row per (query, itemset) and per (target, itemset), respectively.
    query_itemsets = _explode_query_items(queries).select("number", singleton)
    target_itemsets = targets.select("offer", F.explode("items").alias("item")).select(
        "offer", singleton
    )

    results = []
    for length in range(1, MAX_COMBINATION + 1):
        n_blocks = block_count(spark, query_itemsets.count(), LOOKUPS_PER_BLOCK)
        block = lane(["number"], n_blocks).alias("_block")
        lookups = query_itemsets.groupBy("combination").agg(
            F.collect_set(block).alias("_blocks")
        )
        hot_keys = find_hot_keys(target_itemsets, ["combination"])
        is_last = length == MAX_COMBINATION
        if is_last:
            index = salted_join(target_itemsets, lookups, ["combination"], hot=hot_keys)
            index = index.withColumn("goes_on", F.lit(False))
        else:
            index = _select_candidates(target_itemsets, lookups, k, crowd)
            index = index.withColumn("goes_on", F.col("crowded") & (F.col("rank") == 1))
        eligible_targets = targets.filter(F.size("items") >= length)
        index = materialize(
            index.drop("rank", "crowded").join(eligible_targets, "offer")
        )

        index_blocks = in_blocks(
            index.withColumn("_block", F.explode("_blocks")), n_blocks
        )
        probe_blocks = in_blocks(query_itemsets.select("*", block), n_blocks)
        candidates = probe_blocks.join(
            index_blocks.hint("shuffle_hash"), ["_block", "combination"]
        )
        query_blocks = in_blocks(
            queries.filter(F.size("sought") >= length).select("*", block), n_blocks
        )
        with joined_in_blocks(spark):
            results.append(materialize(_top_k_in_block(candidates, query_blocks, k)))
            frequent = index.filter("goes_on")
            if frequent.isEmpty():
                break
            query_itemsets = _extend_itemsets(
                candidates.filter("goes_on").select("number", "_block", "combination")
            )
        query_itemsets = query_itemsets.drop("_block")
        frequent = frequent.select("combination")
        target_itemsets = _extend_itemsets(
            salted_join(
                target_itemsets, frequent, ["combination"], "left_semi", hot_keys
            )
        )
    return reduce(DataFrame.union, results)


def _top_k_in_block(
    candidates: DataFrame, query_blocks: DataFrame, k: int
) -> DataFrame:
    """Score each query's candidates by item overlap and keep the top ``k``."""
    overlap = F.size(F.array_intersect("sought", "items")).alias("matched")
    scored = candidates.join(query_blocks.hint("shuffle_hash"), ["_block", "number"])
    scored = scored.select("_block", "number", "seeker", "offer", overlap)
    top_matches = distinct_top_k(
        scored, ["number", "_block"], [F.desc("matched"), "offer"], k
    )
    return top_matches.drop("_block", "rank")


def _select_candidates(
    offered: DataFrame, lookups: DataFrame, k: int, crowd: int
) -> DataFrame:
    """Select all targets of each infrequent itemset and the top ``k`` of each frequent one.

    A target counts towards the ``crowd`` threshold once per block in ``_blocks`` that it would be
    replicated to.
    """
    n_targets = F.max("rank").over(Window.partitionBy("combination"))
    return (
        top_k(offered, ["combination"], ["offer"], crowd + 1)
        .join(lookups, "combination")
        .withColumn(
            "crowded", (n_targets > k) & (n_targets * F.size("_blocks") > crowd)
        )
        .filter(~F.col("crowded") | (F.col("rank") <= k))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Merge each pair of a key's sorted itemsets that differ only in their last item (Apriori join)."""
    key_columns = [name for name in itemsets.columns if name != "combination"]
    prefix = F.slice("combination", 1, F.size("combination") - 1).alias("stem")
    prefix_groups = materialize(
        itemsets.groupBy(*key_columns, prefix)
        .agg(
            F.sort_array(F.collect_list(F.element_at("combination", -1))).alias("ends")
        )
        .filter(F.size("ends") > 1)
    )
    remaining_items = F.slice("ends", F.col("place") + 2, F.size("ends"))
    return (
        prefix_groups.select("*", F.posexplode("ends").alias("place", "first"))
        .select(
            *key_columns, "stem", "first", F.explode(remaining_items).alias("second")
        )
        .select(
            *key_columns,
            F.concat("stem", F.array("first", "second")).alias("combination"),
        )
    )
