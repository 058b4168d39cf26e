import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from asklake.llm import queries
from asklake.llm.mixing import mix_sources, weights_by_source, plan_mix
from tests.llm.support import write_data_folder, documents, words_of


def compute_target_sizes(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped_sizes = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_sizes.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_sizes | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_sizes[source] = 3 * sizes[source]
            del weights[source]


def test_sampled_source_sizes_are_within_half_a_document_of_targets(spark, tmp_path):
    rng = random.Random(0)
    doc_counts = {"hot": 900, "Zed": 60, "é": 25, "": 150, "😀": 2, "～": 90, None: 70}
    sources = [source for source, count in doc_counts.items() for _ in range(count)] + [
        "blank"
    ] * 2
    texts = ["word " * rng.randrange(60) for _ in sources[2:]] + [None, ""]
    data_dir = write_data_folder(documents(spark, texts, sources=sources), tmp_path)
    rows = sorted(queries.source_mix(spark, data_dir).collect())
    assert [row.size for row in rows] == [len(words_of(text)) for text in texts]

    sizes = Counter()
    sampled_sizes = Counter()
    copy_counts = defaultdict(set)
    for source, row in zip(sources, rows):
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        copy_counts[source].add(row.copies)
    expected = compute_target_sizes(sizes)
    for source, row in zip(sources, rows):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(expected[source]),
        )
        assert abs(sampled_sizes[source] - row.target) <= 30
        assert max(copy_counts[source]) <= min(3, min(copy_counts[source]) + 1)


def test_sampling_rate_is_proportional_to_importance(spark):
    docs_df = documents(spark, ["five words in a row"] * 6_000)
    importance = F.nullif(F.col("doc_id") % 4, F.lit(0))
    mix_plan_df = plan_mix(docs_df, share=0.3, importance=importance)
    rates = dict(
        mix_plan_df.groupBy(F.col("doc_id") % 4).agg(F.avg("copies")).collect()
    )
    assert sum(rates.values()) == pytest.approx(4 * 0.3)
    assert rates == pytest.approx({0: 0, 1: 0.2, 2: 0.4, 3: 0.6}, abs=0.03)


def test_mix_upsamples_whole_rows_regardless_of_partitioning(spark):
    docs_df = documents(spark, ["a b"] * 300, sources=["books", "web", "spam"] * 100)
    weights = weights_by_source({"books": 5, "web": 1})
    mixed_rows = sorted(mix_sources(docs_df, weights=weights).collect())
    assert Counter(row.source for row in mixed_rows) == {"books": 250, "web": 50}
    assert set(mixed_rows) <= set(docs_df.collect())
    assert mixed_rows == sorted(
        mix_sources(docs_df.repartition(7), weights=weights).collect()
    )


def test_duplicate_rows_get_same_copy_count(spark):
    ids = [*range(50), *[None] * 50]
    docs_df = documents(spark, [f"text {i}" for i in range(100)] * 2, ids * 2)
    distinct_rows = (
        plan_mix(docs_df, share=0.5).select("text", "copies").distinct().collect()
    )
    assert len(distinct_rows) == 100 and sum(row.copies for row in distinct_rows) == 50
