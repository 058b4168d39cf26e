"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is met in two steps. First, every document is replicated once for
each full copy of the source that fits. For the remainder, each document gets an inclusion
probability proportional to its importance and is ranked by its random odds divided by its inclusion
odds. Documents are then selected in rank order up to a fixed word budget.

Ranking uses only document sizes and is range-partitioned, so no source is sorted in a single task.
It produces one cutoff per source, which is then applied to the documents without sorting them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.functions.evaluation import evaluate_once
from asklake.llm.corpus import WORD_PATTERN, uniform_draw, text_or_empty
from asklake.llm.expressions import typed_literal, flatten_row_and_result
from asklake.operators.ranking import number_rows, with_running_offset
from asklake.operators.skew import find_hot_keys, salted_join
from asklake.runtime.scratch import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``."""


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources in code point order, nulls last."""
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "weight")
    return numbered.withColumn("weight", (F.col("weight") - 1) % 3 + 1)


def weights_by_source(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Build a weight function keyed by source name. Unlisted and null sources get ``default``."""
    weight = F.try_element_at(
        typed_literal(dict(weights), "map<string, double>"), F.col("source")
    )
    return lambda sources: sources.withColumn(
        "weight", F.ifnull(weight, F.lit(float(default)))
    )


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction = cycling_weights,
    share: float = 1.0,
    max_copies: int = 3,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), the per-source ``source_size`` and ``target``, and ``copies``.

    ``share`` of the total word count is allocated to the sources by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources. Each
    source ends up within half a document of its target. ``importance`` sets the relative sampling
    probabilities within a source. It defaults to the log of the size, so fragments are sampled less
    often than full texts; null and negative values are treated as 0.

    Null text has size 0 and only gets the whole copies. A null source is treated as its own source.
    Rows with the same id, or with null ids and the same text, get the same random draw, and rows
    with tied ranks are included or excluded together. Existing columns with the output names are
    replaced.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sampling_units = docs.select(
        F.struct("*").alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("key"),
        evaluate_once(size).alias("size"),
        uniform_draw(seed).alias("draw"),
        (
            F.lit(0.0) if importance is None else F.greatest(importance, F.lit(0.0))
        ).alias("given"),
    ).withColumn(
        "importance", F.log1p("size") if importance is None else F.col("given")
    )
    sizes = materialize(sampling_units.select("key", "size", "draw", "importance"))
    hot_keys = find_hot_keys(sizes, ["key"])

    quotas = _compute_quotas(sizes, weights, share, max_copies)
    cutoffs = _compute_rank_cutoffs(salted_join(sizes, quotas, ["key"], hot=hot_keys))
    plan = materialize(quotas.join(cutoffs, "key", "left"))

    is_sampled = F.ifnull(_pareto_rank() <= F.col("cutoff"), F.lit(False))
    copies = (
        (F.col("whole_copies") + is_sampled.cast("int")).cast("int").alias("copies")
    )
    result = F.struct("size", "source_size", "target", copies).alias("result")
    return flatten_row_and_result(
        salted_join(sampling_units, plan, ["key"], hot=hot_keys).select("row", result)
    )


def mix_sources(
    docs: DataFrame, importance: Column | None = None, **options: object
) -> DataFrame:
    """Return each row unchanged, repeated according to its ``copies`` count from ``plan_mix``."""
    packed = docs.select(
        "doc_id",
        "text",
        "source",
        F.lit(importance).alias("given"),
        F.struct("*").alias("row"),
    )
    planned = plan_mix(
        packed, importance=None if importance is None else packed.given, **options
    )
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _compute_quotas(
    sizes: DataFrame, weights: WeightFunction, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, split into ``whole_copies`` and a ``remainder`` in words."""
    # Sum as decimals so the result doesn't depend on the aggregation order.
    weighted_size = F.sum(
        (F.col("importance") * F.col("size")).cast("decimal(28, 8)")
    ).cast("double")
    totals = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), weighted_size.alias("mass")
    )
    sources = materialize(weights(totals.withColumn("source", F.col("key.source"))))

    max_words = F.col("source_size") * max_copies
    words_per_weight = _solve_words_per_weight(sources, max_words, share)
    target = F.least(F.col("weight") * words_per_weight, max_words.cast("double"))
    whole_copies = F.ifnull(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    )
    return sources.select(
        "key",
        "source_size",
        "mass",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * F.col("source_size")).alias("remainder"),
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Increase the words per unit of weight until uncapped sources cover the remaining budget."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 if inclusion is certain, null if impossible."""
    probability = F.try_divide(F.col("remainder") * F.col("importance"), F.col("mass"))
    random_odds = F.col("draw") / (1 - F.col("draw"))
    return F.when(probability >= 1, 0.0).when(
        probability > 0, random_odds / (probability / (1 - probability))
    )


def _compute_rank_cutoffs(sampling_units: DataFrame) -> DataFrame:
    """Return the last rank per source whose documents bring the sample closer to ``remainder``."""
    ranks = (
        sampling_units.withColumn("rank", _pareto_rank())
        .filter(F.col("rank").isNotNull())
        .groupBy("key", "remainder", "rank")
        .agg(F.sum("size").alias("size"))
    )
    return (
        with_running_offset(ranks, ["rank"], F.col("size"), "before", within=["key"])
        .filter(F.col("before") + F.col("size") / 2 <= F.col("remainder"))
        .groupBy("key")
        .agg(F.max("rank").alias("cutoff"))
    )
