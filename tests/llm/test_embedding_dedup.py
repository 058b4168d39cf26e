import math

import numpy as np
import pytest

from asklake.llm import queries
from asklake.llm.embedding_dedup import HashTables, group_similar_vectors
from tests.llm.support import write_data_folder, table, with_clashing_columns
from tests.support import graphs

SCHEMA = "vec_id long, embedding array<double>"


def turned(vector: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = graphs.components(np.argwhere(adjacency).tolist())
    return [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize("block_size", [16, 1_000])
def test_link_counts_and_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((100, 32)))
    vectors += [
        turned(vectors[i], cosine, rng) for i in range(20) for cosine in (0.94, 0.97)
    ]
    vectors += [3 * vectors[20]] * 60 + [
        turned(vectors[21], 0.996, rng) for _ in range(80)
    ]
    vectors += [turned(vectors[21], 0.975, rng) for _ in range(3)]
    for _ in range(25):
        vectors.append(turned(vectors[-1], 0.962, rng))
    vectors = rng.permutation(np.array(vectors))
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result_df = group_similar_vectors(
        embeddings_df, miss_rate=1e-6, block_size=block_size
    )
    assert sorted(result_df.collect()) == brute_force(vectors)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark, tmp_path):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((2_000, 64))
    rotated = [
        turned(vector, 0.9501 if i % 2 else 0.9499, rng)
        for i, vector in enumerate(originals)
    ]
    embeddings_df = table(
        spark, list(enumerate(np.vstack([originals, rotated]).tolist())), SCHEMA
    )
    rows = queries.embedding_duplicates(
        spark, write_data_folder(embeddings_df, tmp_path, "embeddings")
    ).collect()
    assert not any(row.n_links for row in rows if row.vec_id % 2 == 0)
    assert 0.99 * 2_000 <= sum(row.n_links for row in rows) <= 2_000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    input_rows = [
        *enumerate(invalid_vectors),
        (20, [1e-200, 1e-200]),
        (21, [1e200, 1e200]),
        (21, [1e200, 1e200]),
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
        (30, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (31, [19.0, 5.0, 3.0, 2.0, 1.0]),
    ]
    embeddings_df = with_clashing_columns(table(spark, input_rows, SCHEMA))
    rows = group_similar_vectors(embeddings_df, miss_rate=1e-6).collect()
    assert sorted(rows, key=lambda row: row.vec_id or -(row.vec_id is None)) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(table(spark, [], SCHEMA)).collect() == []


def test_key_bits_and_hash_table_count_scale_with_vector_count():
    small_masks, large_masks = (
        HashTables.plan(count, 0.95, 1e-3).masks for count in (10**4, 10**9)
    )
    key_bits = [
        set(np.bitwise_count(masks.view(np.uint64)).sum(1))
        for masks in (small_masks, large_masks)
    ]
    assert key_bits == [{9}, {25}] and len(small_masks) < len(large_masks) < 300
