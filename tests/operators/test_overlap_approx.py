import random

from asklake.operators import overlap_approx
from asklake.operators.sets import ItemSets
from tests.support.shuffles import measure_shuffle_bytes


def test_candidate_generation_shuffle_size_is_bounded(spark):
    rng = random.Random(0)
    items = [f"item{n}" for n in range(1_000)]
    item_sets = ItemSets(
        spark.createDataFrame([(n, rng.sample(items, 50)) for n in range(3_000)])
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: overlap_approx._generate_candidates(item_sets, 32, 20)
    )
    assert 0 < shuffle_bytes < 100 * 50 * 3_000
