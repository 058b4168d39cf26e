import pytest

from asklake.operators import sets


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_deduplicates_items_across_adjacent_and_non_adjacent_rows(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(sets, "MAX_BROADCAST_NODES", max_broadcast)
    rows = [
        ("apart", ["a", ""]),
        ("close", ["a", None]),
        ("close", ["a", "b"]),
        ("apart", ["a"]),
    ]
    rows += [("none", None), ("none", []), (None, ["a"])]
    rows += [("many", [str(n % 90)]) for n in range(150)]
    lists_df = spark.createDataFrame(rows, "node string, items array<string>").coalesce(
        1
    )
    expected = {(node, item) for node, items in rows for item in items or []}
    actual = sets.distinct_items_locally(lists_df).collect()
    assert sorted(actual) == sorted(pair for pair in expected if None not in pair)
