"""In-memory reference implementations for validating the distributed graph algorithms.

A graph is a mapping from pairs of distinct nodes to edge weights, with each pair listed once.
"""

import random
from collections import Counter, defaultdict
from itertools import combinations


def modularity(edges: dict, communities: dict) -> float:
    total_weight = sum(edges.values())
    if not total_weight:
        return 0.0
    volumes = Counter()
    for (a, b), weight in edges.items():
        volumes[communities[a]] += weight
        volumes[communities[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edges: dict) -> dict:
    """Return each node's community using sequential Louvain. ``edges`` may contain self-loops."""
    neighbours, degrees = defaultdict(list), Counter()
    for (a, b), weight in sorted(edges.items()):
        degrees[a] += weight
        degrees[b] += weight
        if a != b:
            neighbours[a].append((b, weight))
            neighbours[b].append((a, weight))
    total_degree = sum(degrees.values())
    communities = {node: node for node in degrees}
    volumes = dict(degrees)
    moved = True
    while moved:
        moved = False
        for node, current_community in communities.items():
            community_weights = defaultdict(float, {current_community: 1e-9})
            for neighbour, weight in neighbours[node]:
                community_weights[communities[neighbour]] += weight
            volumes[current_community] -= degrees[node]
            gains = {
                c: w - volumes[c] * degrees[node] / total_degree
                for c, w in community_weights.items()
            }
            communities[node] = max(gains, key=gains.get)
            volumes[communities[node]] += degrees[node]
            moved |= communities[node] != current_community
    if len(set(communities.values())) == len(communities):
        return communities
    coarse_edges = Counter()
    for (a, b), weight in edges.items():
        coarse_edges[tuple(sorted((communities[a], communities[b])))] += weight
    coarse_communities = sequential_louvain(coarse_edges)
    return {
        node: coarse_communities[community] for node, community in communities.items()
    }


def components(edges) -> dict:
    """Map each node to its connected component, labelled by the component's smallest node."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def planted_partition_graph(
    num_groups: int, group_size: int, p_in: float, p_out: float, seed: int = 0
) -> dict:
    """Generate a graph with edge probability ``p_in`` within groups and ``p_out`` between them."""
    rng = random.Random(seed)
    return {
        (f"n{a:04d}", f"n{b:04d}"): rng.uniform(0.1, 1)
        for a, b in combinations(range(num_groups * group_size), 2)
        if rng.random() < (p_in if a % num_groups == b % num_groups else p_out)
    }


def assert_valid_communities(edges: dict, communities: dict) -> None:
    """Assert that each community is labelled by its smallest node and lies within one component.

    Modularity must also be no more than 0.05 below that of sequential Louvain.
    """
    assert all(
        communities[label] == label and label <= node
        for node, label in communities.items()
    )
    component_ids = components(edges)
    assert all(
        component_ids.get(n, n) == component_ids.get(label, label)
        for n, label in communities.items()
    )
    assert (
        modularity(edges, communities)
        >= modularity(edges, sequential_louvain(edges)) - 0.05
    )
