import random
from collections import Counter
from itertools import combinations

import numpy as np

from asklake.llm.components import find_component_roots
from asklake.llm.tiles import TILE_KEY, deal_into_tiles, read_tiles
from tests.llm.support import table
from tests.support import graphs
from tests.support.plans import LARGE_DATA_SETTINGS, max_partition_fraction, settings

MEMBER_SCHEMA = "bucket long, id long, label long, weight long"


def test_each_pair_without_shared_label_is_generated_exactly_once(spark):
    rng = random.Random(0)
    members = [
        (int(n > 5), n, rng.choice([None, None, 0, 0, 0, 7]), 1) for n in range(120)
    ]
    batches = (
        deal_into_tiles(table(spark, members, MEMBER_SCHEMA), 10)
        .toArrow()
        .to_batches(7)
    )
    pair_counts = Counter(
        tuple(pair)
        for rows, tiles in read_tiles(batches)
        for tile, pair_mask in tiles
        for pair in rows["id"].to_numpy()[tile][np.argwhere(pair_mask)].tolist()
    )
    assert pair_counts == {
        (left[1], right[1]): 1
        for left, right in combinations(members, 2)
        if left[0] == right[0] and (left[2] is None or left[2] != right[2])
    }


def test_large_labelled_group_is_partitioned_without_skew_or_replication(spark):
    members_df = table(
        spark, [(0, n, 1 if n else None, 1) for n in range(20_000)], MEMBER_SCHEMA
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        tiles_df = deal_into_tiles(members_df, 100)
        sizes = [row["count"] for row in tiles_df.groupBy(*TILE_KEY).count().collect()]
        assert max_partition_fraction(tiles_df) < 0.25
    # Only the unlabelled row is replicated: to its own block and each of the group's 200 blocks.
    assert sum(sizes) == 19_999 + 1 + 200 and max(sizes) < 150


def test_component_roots_of_shuffled_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 260)),
        (200, 999),
        (-5, 300),
    ]
    roots_df = find_component_roots(
        table(spark, [*edges, (500, 500), (None, 501)], "a long, b long")
    )
    expected = [
        (node, root) for node, root in graphs.components(edges).items() if node != root
    ]
    assert sorted(roots_df.collect()) == sorted(expected)
