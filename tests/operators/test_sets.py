"""Compare top-k overlap search and matching with brute force, on sets covering every code path."""

import logging
import random
from itertools import combinations

import pytest

from asklake.operators import matching
from asklake.operators.overlap_approx import INITIAL_DEPTH, approximate_top_overlaps
from asklake.operators.ranking import top_k
from asklake.operators.sets import ItemSets, distinct_items


def random_sets(
    num_sets: int, num_items: int, max_size: int, seed: int = 0
) -> dict[str, set[str]]:
    """Generate sets of Zipf-distributed items: the first few are common, later ones are rare."""
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(num_items)]
    names = ["", "1", "11", "1:1", *(f"item{n}" for n in range(4, num_items))]
    return {
        str(node): set(rng.choices(names, weights, k=rng.randint(1, max_size)))
        for node in range(num_sets)
    }


def to_lists_df(spark, sets: dict[str, set[str]]):
    """Build one list row per item, so large sets span many rows, and add duplicates and nulls."""
    rows = [(node, [item]) for node, items in sets.items() for item in items]
    noise = [rows[0], ("0", [None]), ("1", None), ("without items", []), (None, [""])]
    return spark.createDataFrame(rows + noise, "node string, items array<string>")


def overlap_coefficient(a: set, b: set) -> float:
    return len(a & b) / min(len(a), len(b))


def brute_force_top_k(
    sets: dict[str, set[str]], k: int, threshold: float
) -> list[tuple]:
    rows = []
    for node, items in sets.items():
        scored = [
            (overlap_coefficient(items, sets[other]), other)
            for other in sets
            if other != node
        ]
        top_matches = sorted(
            (entry for entry in scored if entry[0] >= threshold), reverse=True
        )[:k]
        for rank, (similarity, other) in enumerate(top_matches, start=1):
            rows.append((node, other, len(items & sets[other]), similarity, rank))
    return sorted(rows)


def test_distinct_items_of_nodes_with_few_and_with_many_lists(spark):
    sets = {"few": {"a", ""}, "many": {str(n) for n in range(100)}}
    distinct_df = distinct_items(
        to_lists_df(spark, sets).union(to_lists_df(spark, sets))
    )
    assert sorted(distinct_df.collect()) == sorted(
        (node, item) for node in sets for item in sets[node]
    )


def test_intersections_of_packed_and_unpacked_sets(spark):
    sets = random_sets(12, 30, 15) | {"many lists": {f"item{n}" for n in range(100)}}
    item_sets = ItemSets(to_lists_df(spark, sets), max_packed=5)
    pairs = list(combinations([*sets, "missing"], 2))
    pairs_df = spark.createDataFrame(pairs, ["node", "other"])
    pairs_df = pairs_df.join(item_sets.packed, "node", "left").join(
        item_sets.packed_as_other, "other", "left"
    )
    rows = item_sets.intersect(pairs_df).collect()
    actual = [(row.node, row.other, row.shared and sorted(row.shared)) for row in rows]
    expected = [
        (a, b, sorted(sets[a] & sets[b]) if b in sets else None) for a, b in pairs
    ]
    assert sorted(actual) == sorted(expected)


def test_approximate_search_iterates_until_quality_target_is_met(spark, caplog):
    sets = {
        node: items
        for node, items in random_sets(500, 60, 30).items()
        if len(items) > 6
    }
    item_sets = ItemSets(to_lists_df(spark, sets), max_packed=20)
    with caplog.at_level(logging.INFO, "asklake"):
        actual = approximate_top_overlaps(item_sets, 5, 0.1, depth=12).collect()
    exact = brute_force_top_k(sets, 5, 0.1)

    assert caplog.text.count("Overlap search") > 1
    assert (
        len({(node, other) for node, other, _ in actual}) == len(actual) <= len(exact)
    )
    assert all(
        similarity == overlap_coefficient(sets[a], sets[b])
        for a, b, similarity in actual
    )
    assert sum(row.similarity for row in actual) >= 0.9 * sum(row[3] for row in exact)


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({}, id="by combinations"),
        pytest.param(
            {"MAX_SEEKER_ITEMS": 6, "MAX_OFFER_ITEMS": 3, "MAX_COMBINATION": 2},
            id="beyond limits",
        ),
        pytest.param({"MAX_SEEKER_ITEMS": 0, "FIRST_POSTINGS": 40}, id="by probing"),
    ],
)
def test_top_k_matches_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(matching, name, value)
    seekers = random_sets(80, 40, 14) | {"wants nothing": set()}
    offers = random_sets(400, 40, 6, 1)
    offer_ranks = {node: int(node) * 7 % 400 for node in offers}
    matches_df = matching.top_k_matches(
        spark.createDataFrame([(name, list(items)) for name, items in seekers.items()]),
        to_lists_df(spark, offers),
        spark.createDataFrame(list(offer_ranks.items())),
        k=3,
        crowd=12,
    )
    expected = []
    for seeker, seeker_items in seekers.items():
        scored = sorted(
            (-len(seeker_items & items), offer_ranks[node])
            for node, items in offers.items()
        )
        top_matches = enumerate(scored[:3], start=1)
        expected += [
            (seeker, offer, -neg_overlap, rank)
            for rank, (neg_overlap, offer) in top_matches
            if neg_overlap
        ]
    assert sorted(matches_df.collect()) == sorted(expected)


def test_candidate_count_for_large_seekers_does_not_scale_with_offers(
    spark, monkeypatch
):
    rng = random.Random(0)
    items = [f"item{n}" for n in range(600)]
    candidate_counts = []
    seekers_df = spark.createDataFrame([(n, rng.sample(items, 300)) for n in range(20)])

    def counting_top_k(rows, keys, order, k):
        if keys == ["number"]:
            candidate_counts[-1] += rows.count()
        return top_k(rows, keys, order, k)

    monkeypatch.setattr(matching, "top_k", counting_top_k)
    for num_offers in (3_000, 12_000):
        offers_df = spark.createDataFrame(
            [(n, rng.sample(items, 1 + n % 5)) for n in range(num_offers)]
        )
        candidate_counts.append(0)
        matching.top_k_matches(seekers_df, offers_df, offers_df.select("_1", "_1"), k=3)
    assert 0 < candidate_counts[1] <= 1.2 * candidate_counts[0] <= 20 * 1_000


def test_dense_sets_do_not_increase_search_depth(spark, caplog):
    rng = random.Random(0)
    items = [f"item{n}" for n in range(200)]
    lists_df = spark.createDataFrame(
        [(str(n), rng.sample(items, 30)) for n in range(3_000)]
    )
    with caplog.at_level(logging.INFO, "asklake"):
        approximate_top_overlaps(ItemSets(lists_df), 10, 0.1)
    assert {record.args[0] for record in caplog.records} == {INITIAL_DEPTH}
