import random
from itertools import combinations

import pytest

from asklake.llm import minhash_dedup, queries
from asklake.llm.minhash_dedup import (
    Likeness,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    ascii_lower,
    generate_prose,
    words_of,
)
from tests.support import graphs


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def brute_force(texts: list, threshold_pct: int) -> list[tuple]:
    shingle_sets = []
    for words in (words_of(ascii_lower(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, bool(words)))
            }
        )
    roots = graphs.components(
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    )
    return [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    texts = [
        apply_random_edits(generate_prose(i // 4, 140), i % 4, i) for i in range(200)
    ]
    chain_words = generate_prose(70, 400).split()
    numbered_words = [f"w{i}" for i in range(24)]
    long_text = generate_prose(71, 40_000)
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 300, 6)]
    texts += [" ".join(numbered_words[:length]) for length in (24, 21, 18)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE\t",
        "a b c d",
        "A  b c d",
        "é",
        "É",
        long_text,
        apply_random_edits(long_text, 300, 1),
    ]
    random.Random(0).shuffle(texts)
    result_df = queries.near_duplicates(
        spark, write_data_folder(documents(spark, texts), tmp_path)
    )
    assert sorted(result_df.collect()) == brute_force(texts, 85)


def test_oversized_buckets_do_not_miss_duplicates(spark):
    # Most pairs of variants fall just below the similarity threshold; each has one closer match.
    variants = [
        apply_random_edits(generate_prose(1, 200), 3, seed) for seed in range(60)
    ]
    texts = variants + [
        apply_random_edits(text, 3, 100 + i) for i, text in enumerate(variants)
    ]
    texts += [apply_random_edits(generate_prose(2, 200), 1, seed) for seed in range(40)]
    result_df = group_near_duplicates(documents(spark, texts), block_size=4)
    assert sorted(result_df.collect()) == brute_force(texts, 80)


def test_skips_tiling_for_near_duplicates_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(
        minhash_dedup, "deal_into_tiles", lambda *_: pytest.fail("tiles were used")
    )
    texts = [
        apply_random_edits(generate_prose(1, 200), 1, seed) for seed in range(200)
    ] + [generate_prose(1, 200)] * 200
    texts += [
        f"{generate_prose(2, 150)} {generate_prose(seed, 50)}"
        for seed in range(10, 210)
    ]
    result_df = group_near_duplicates(documents(spark, texts), block_size=16)
    assert sorted(row.component_id for row in result_df.collect()) == [0] * 400 + [
        *range(400, 600)
    ]


def test_skips_tiling_for_variants_similar_only_to_original(spark, monkeypatch):
    monkeypatch.setattr(
        minhash_dedup, "deal_into_tiles", lambda *_: pytest.fail("tiles were used")
    )
    monkeypatch.setattr(minhash_dedup, "BLOCKS_PER_LIST", 5)
    texts = [
        *(apply_random_edits(generate_prose(1, 200), 4, seed) for seed in range(300)),
        generate_prose(1, 200),
    ]
    result_df = group_near_duplicates(documents(spark, texts), block_size=16)
    assert {row.component_id for row in result_df.collect()} == {0}


def test_tensoring_uses_fewer_minhashes_than_hash_tables():
    config = Likeness(threshold=0.85)
    assert (config.half_keys * minhash_dedup.HALF_KEY_HASHES, config.tables) == (
        48,
        120,
    )
    with pytest.raises(ValueError):
        Likeness(threshold=0)


def test_keeps_one_row_per_group_and_all_null_id_rows(spark):
    text = generate_prose(1, 100)
    docs_df = documents(
        spark,
        [text, text, apply_random_edits(text, 1, 0), text, None, ""],
        [3, 3, 5, None, 8, 9],
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert len(deduplicated_rows) == 4
    assert {row[:2] for row in deduplicated_rows} == {
        (3, text),
        (None, text),
        (8, None),
        (9, ""),
    }
