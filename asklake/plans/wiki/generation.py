"""Q&A generation from pages: sampling, prompting, reply parsing and checkpointing.

If ``model_url`` is not set, each page's recorded reply is used instead of calling a model.
"""

from collections.abc import Iterator
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.functions import dialogue
from asklake.operators.ranking import number_rows
from asklake.operators.skew import find_hot_keys, salted_join
from asklake.operators.validation import drop_incomplete_rows
from asklake.plans.wiki.checkpoint import (
    ARTICLE_COLUMNS,
    ATTEMPTS_TABLE,
    read_checkpoint,
)
from asklake.plans.wiki.pages import deduplicate_pages
from asklake.runtime.scratch import materialize
from asklake.sources import language_model, sinks
from asklake.sources.store import Lake
from asklake.sources.tables import create_literal_table, read_optional_table, read_table

PAIRS_PER_PAGE = 2
EXCERPT_LENGTH = 3_000
PREVIEW_LENGTH = 500
PREVIEW_ENDING = "..."
TITLES_PER_CORE = 100
SECONDS_PER_SAVE = 60


def with_prompt(pages: DataFrame) -> DataFrame:
    """Add each page's ``prompt`` and its inputs. The excerpt fits the model's context window."""
    return pages.withColumns(
        {
            "audience": dialogue.audience(F.col("category")),
            "excerpt": _excerpt("content"),
            "pair_count": F.lit(PAIRS_PER_PAGE),
        }
    ).withColumn(
        "prompt",
        dialogue.render_prompt(
            *map(F.col, ["category", "title", "pair_count", "excerpt"])
        ),
    )


def with_parsed_reply(replies: DataFrame) -> DataFrame:
    """Add ``questions`` and ``answers`` counts, ``outcome`` and, if it is ``ok``, ``qa_pairs``."""
    outcome = (
        F.when(F.col("reply").isNull(), "no_reply")
        .when(F.col("questions") == 0, "no_questions")
        .when(F.col("questions") != F.col("answers"), "mismatch")
        .otherwise("ok")
    )
    return (
        replies.withColumn("marked", dialogue.parse_qa_lines(F.col("reply")))
        .withColumn("questions", dialogue.count_questions(F.col("marked")))
        .withColumn("qa_pairs", dialogue.extract_qa_pairs(F.col("marked")))
        .withColumn("answers", F.size("qa_pairs"))
        .withColumn("outcome", outcome)
        .withColumn("qa_pairs", F.when(F.col("outcome") == "ok", F.col("qa_pairs")))
        .drop("marked")
    )


def with_attempted_flag(pages: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Add a ``tried`` flag, true if the page's title is in the checkpoint under any category."""
    titles = checkpoint.select(
        F.col("article_title").alias("title"), F.lit(True).alias("tried")
    )
    return salted_join(pages, titles.distinct(), ["title"], "left").fillna(
        {"tried": False}
    )


def sample_unattempted_pages(
    pages: DataFrame, checkpoint: DataFrame, quota: int | None
) -> DataFrame:
    """Sample unattempted pages to fill each category's ``quota`` (default: half of its pages).

    Previously attempted titles count toward the quota.
    """
    pages = materialize(
        with_attempted_flag(pages.select("page_no", "category", "title"), checkpoint)
    )
    target = F.ceil(F.count("*") / 2) if quota is None else F.lit(quota).cast("long")
    progress = pages.groupBy("category").agg(
        target.alias("quota"), _count_attempted_titles().alias("done")
    )
    unattempted = pages.filter(~F.col("tried"))
    ranked = number_rows(
        unattempted, [F.md5("title"), "page_no"], "draw_no", ["category"]
    )
    hot_keys = find_hot_keys(unattempted, ["category"])
    return (
        salted_join(ranked, progress, ["category"], hot=hot_keys)
        .filter(F.col("draw_no") <= F.col("quota") - F.col("done"))
        .select("page_no", "category", "title", "draw_no", "quota", "done")
    )


def wiki_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for every page, for inspection or for inference outside Spark."""
    prompts = with_prompt(read_table(spark, data_dir, "wiki_pages"))
    return prompts.select("page_no", "audience", "excerpt", "pair_count", "prompt")


def wiki_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate recorded replies against the requested format and report failure reasons."""
    audited = with_parsed_reply(read_table(spark, data_dir, "wiki_pages"))
    return audited.select("page_no", "category", "questions", "answers", "outcome")


def wiki_quota_sample(
    spark: SparkSession, data_dir: str, *, quota: int | None = None
) -> DataFrame:
    """Return a deterministic sample of pages to fill each category's remaining attempt quota."""
    pages = read_table(spark, data_dir, "wiki_pages")
    return sample_unattempted_pages(pages, read_checkpoint(spark, data_dir), quota)


def wiki_generation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report generation progress and output counts per category and in total."""
    checkpoint = read_checkpoint(spark, data_dir)
    pages = read_table(spark, data_dir, "wiki_pages").select(
        "page_no", "category", "title"
    )
    page_counts = (
        with_attempted_flag(pages, checkpoint)
        .groupBy("category")
        .agg(
            F.count("*").alias("page_count"),
            _count_attempted_titles().alias("tried_titles"),
            F.count_if(~F.col("tried")).alias("pending_pages"),
        )
    )
    output_counts = checkpoint.groupBy("category").agg(
        F.count("qa_pairs").alias("articles"),
        F.count_if(F.col("qa_pairs").isNull()).alias("failed"),
        F.sum(F.array_size("qa_pairs")).alias("pair_count"),
    )
    metrics = page_counts.unionByName(output_counts, allowMissingColumns=True)
    return (
        metrics.withColumn("category", F.explode(F.array("category", F.lit("TOTAL"))))
        .unionByName(
            create_literal_table(spark, [{"category": "TOTAL"}], "category string"),
            allowMissingColumns=True,
        )
        .groupBy("category")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:]))
    )


def wiki_qa_model_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_url: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Query the model for every page, retrying failed calls, and write ``wiki_model_answers``.

    Unlike ``wiki_qa_generation``, this keeps the raw replies for prompt or model evaluation. When
    replaying recorded replies, errors from the optional ``model_faults`` table are replayed too.
    """
    faults = (
        read_optional_table(spark, data_dir, "model_faults")
        .filter(F.col("attempt").between(1, language_model.MAX_ATTEMPTS))
        .groupBy("title", "attempt")
        .agg(F.max_by("error", "fault_no").alias("error"))
        .groupBy("title")
        .agg(F.collect_list(F.struct("attempt", "error")).alias("faults"))
    )
    pages = salted_join(
        read_table(spark, data_dir, "wiki_pages"), faults, ["title"], "left"
    )
    answers = with_parsed_reply(_query_model(pages, model_url, model_name)).select(
        "page_no",
        "category",
        "title",
        "attempts",
        "error",
        "reply",
        "outcome",
        "qa_pairs",
    )
    return Lake(spark, output_dir).table("wiki_model_answers").overwrite(answers)


def wiki_qa_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quota: int | None = None,
    titles_per_save: int | None = None,
    model_url: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Generate Q&A pairs for unattempted titles, up to ``quota`` per category.

    Attempts, including failures, are appended to ``wiki_qa_attempts`` in batches of
    ``titles_per_save`` titles, so a restart reprocesses at most one batch. By default, the batch
    size starts at 100 titles per core and grows until a batch takes about a minute.
    The attempts table is returned and is part of the checkpoint that other jobs read. Finally,
    all existing and new articles with Q&A pairs are exported to ``wikipedia/qa_pairs.json``.
    """
    lake = Lake(spark, output_dir)
    attempts = lake.table(ATTEMPTS_TABLE)
    initial_size = (
        titles_per_save or TITLES_PER_CORE * spark.sparkContext.defaultParallelism
    )

    pages = read_table(spark, data_dir, "wiki_pages")
    checkpoint = read_checkpoint(spark, data_dir, lake.root)
    if quota is not None:
        pages = pages.join(
            sample_unattempted_pages(pages, checkpoint, quota), "page_no", "left_semi"
        )
    # Truncate content to reduce shuffle size; the prompt and preview only need the excerpt.
    pages = deduplicate_pages(
        pages.withColumn("content", _excerpt("content")), "content", "reply"
    )
    attempted_titles = checkpoint.select(
        F.col("article_title").alias("title")
    ).distinct()
    unattempted = materialize(pages.join(attempted_titles, "title", "left_anti"))
    pending = materialize(
        number_rows(unattempted, ["title"], "turn").withColumn(
            "preview", _preview("content")
        )
    )
    for first, last in _iter_adaptive_batches(
        pending.count(), initial_size, may_grow=not titles_per_save
    ):
        replies = pending.filter(F.col("turn").between(first, last))
        if model_url:
            replies = _query_model(replies, model_url, model_name)
        attempts.append(_to_attempt_records(replies))

    articles = drop_incomplete_rows(
        read_checkpoint(spark, data_dir, lake.root), "qa_pairs"
    )
    articles = materialize(articles.select(*ARTICLE_COLUMNS))
    sinks.replace_files(articles, lake.path("wikipedia", "qa_pairs.json"), "json")
    article_count, pair_count = articles.agg(
        F.count("*"), F.sum(F.size("qa_pairs"))
    ).first()
    lake.report("wiki_qa_generation", articles=article_count, pairs=pair_count or 0)
    return attempts.read()


def _iter_adaptive_batches(
    title_count: int, initial_size: int, may_grow: bool
) -> Iterator[tuple[int, int]]:
    """Yield the inclusive, 1-based row range of each batch.

    With ``may_grow``, the size adapts to the caller's processing time for the previous batch, since
    every write has a fixed cost and adds a folder to the table. Empty input still yields one batch.
    """
    offset, batch_size = 0, initial_size
    while offset < max(title_count, 1):
        start_time = monotonic()
        yield offset + 1, offset + batch_size
        offset += batch_size
        if may_grow:
            seconds = max(monotonic() - start_time, SECONDS_PER_SAVE / 2)
            batch_size = max(initial_size, int(batch_size * SECONDS_PER_SAVE / seconds))


def _count_attempted_titles() -> Column:
    return F.count_distinct(F.when(F.col("tried"), F.col("title")))


def _excerpt(content: str) -> Column:
    return F.substring(content, 1, EXCERPT_LENGTH)


def _preview(content: str) -> Column:
    return F.concat(F.substring(content, 1, PREVIEW_LENGTH), F.lit(PREVIEW_ENDING))


def _query_model(
    pages: DataFrame, model_url: str | None, model_name: str | None
) -> DataFrame:
    requests = with_prompt(pages).select(*pages.drop("content").columns, "prompt")
    if not model_url:
        return language_model.ask(
            requests, language_model.recorded_reply, first_wait_seconds=0
        )
    if not model_name:
        raise ValueError("model_url needs a model_name")
    requests = requests.repartition(pages.sparkSession.sparkContext.defaultParallelism)
    return language_model.ask(
        requests, language_model.ChatEndpoint(model_url, model_name)
    )


def _to_attempt_records(replies: DataFrame) -> DataFrame:
    succeeded = F.col("outcome") == "ok"
    return with_parsed_reply(replies).select(
        F.col("title").alias("article_title"),
        "category",
        F.when(succeeded, "ok").otherwise("failed").alias("status"),
        F.when(succeeded, F.col("preview")).alias("article_content"),
        "qa_pairs",
    )
