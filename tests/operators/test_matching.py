import random

from asklake.operators import matching
from asklake.runtime.scratch import materialize


def test_candidates_are_ranked_within_each_block(spark, monkeypatch):
    monkeypatch.setattr(matching, "LOOKUPS_PER_BLOCK", 400, raising=False)
    rng = random.Random(0)
    items = [f"item{n}" for n in range(60)]
    seekers = [(n, n, rng.sample(items, 8)) for n in range(100)]
    offers = [(n, sorted(rng.sample(items, 3))) for n in range(400)]
    candidates = matching._search_itemsets(
        materialize(spark.createDataFrame(seekers, ["number", "seeker", "sought"])),
        materialize(spark.createDataFrame(offers, ["offer", "items"])),
        k=3,
        crowd=32,
    ).collect()
    assert len(candidates) <= 3 * 3 * len(seekers)
    for seeker_id, _, seeker_items in seekers:
        ranked = sorted(
            {(-row.matched, row.offer) for row in candidates if row.number == seeker_id}
        )
        assert (
            ranked[:3]
            == sorted(
                (-len({*seeker_items} & {*offer_items}), offer)
                for offer, offer_items in offers
            )[:3]
        )
