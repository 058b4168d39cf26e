import pytest
from asklake.operators.components import connected_components
from asklake.runtime.scratch import materialize
from tests.support import graphs


def materialize_edges(spark, edges: dict):
    rows = [(src, dst, weight) for (src, dst), weight in edges.items()]
    return materialize(
        spark.createDataFrame(rows, "src string, dst string, weight double")
    )


def collect_node_groups(communities) -> dict:
    return dict(communities.members().select("node", "group").collect())


@pytest.mark.parametrize("max_remaining", [0, 1_000])
def test_connected_components_of_long_chain_star_and_self_loop(spark, max_remaining):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    edges += [("hub", f"spoke{n}") for n in range(50)] + [
        ("spoke1", "hub"),
        ("loop", "loop"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, ["src", "dst"]), max_remaining
    )
    sizes = {"chain0": 151, "hub": 51, "loop": 1}
    expected = [
        (node, group, sizes[group]) for node, group in graphs.components(edges).items()
    ]
    assert sorted(components_df.collect()) == sorted(expected)
