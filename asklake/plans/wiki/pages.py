"""Landing, deduplication and keyword extraction for Wikipedia pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.operators.dedup import first_per_key
from asklake.operators.skew import repartition_small_input
from asklake.plans.questions import rank_keywords
from asklake.sources import schemas, sinks
from asklake.sources.lookups import Lookups
from asklake.sources.store import Lake
from asklake.sources.tables import read_table

# Deduplication keeps the first page per title in this sort order.
PAGE_ORDER = ("category", "page_no")


def deduplicate_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the first page per title by ``PAGE_ORDER``, including the extra ``columns``."""
    return first_per_key(
        pages.select("title", *PAGE_ORDER, *columns), ["title"], PAGE_ORDER
    )


def count_duplicate_titles(pages: DataFrame) -> DataFrame:
    """Return one row counting duplicated titles and the pages that deduplication would drop."""
    duplicates = pages.groupBy("title").count().filter(F.col("count") > 1)
    return duplicates.agg(
        F.count("*").alias("repeated_titles"),
        F.zeroifnull(F.sum(F.col("count") - 1)).alias("surplus_pages"),
    )


def land_pages(pages: DataFrame, path: str) -> bool:
    """Write JSON Lines partitioned by category. Return False without writing if ``path`` exists."""
    try:
        sinks.write_once(
            pages.select("category", "title", "content"), path, "json", ["category"]
        )
    except FileExistsError:
        return False
    return True


def wiki_pages_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages once to ``wikipedia/pages`` and audit the landed data.

    Generated questions refer to the landed pages, so these are never overwritten. The audit checks
    that a second write is rejected, then reads the data back to compute per-category metrics.
    """
    pages = read_table(spark, data_dir, "wiki_pages")
    lake = Lake(spark, output_dir)
    path = lake.path("wikipedia", "pages")
    lake.report("wiki_pages_landing", newly_landed=land_pages(pages, path))
    overwrite_rejected = not land_pages(pages, path)
    landed = spark.read.schema(f"{schemas.WIKI_PAGE}, category string").json(path)
    return landed.groupBy("category").agg(
        F.count("*").alias("page_count"),
        F.count_distinct("title").alias("title_count"),
        F.count_if(F.col("content") == "").alias("empty_pages"),
        F.sum(F.length("content")).alias("content_chars"),
        F.lit(overwrite_rejected).alias("second_write_refused"),
    )


def wiki_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated titles and the page kept for each, since articles are keyed by title."""
    pages = read_table(spark, data_dir, "wiki_pages")
    return (
        pages.groupBy("title")
        .agg(
            F.count("*").alias("copies"),
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.count_distinct(F.sha2("content", 256)).alias("content_versions"),
            F.min_by("page_no", F.struct(*PAGE_ORDER)).alias("first_page_no"),
        )
        .filter(F.col("copies") > 1)
        .withColumn(
            "surplus_total",
            count_duplicate_titles(pages).select("surplus_pages").scalar(),
        )
    )


def wiki_textrank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three TextRank keywords and their scores for each page's full text."""
    top_keywords = rank_keywords("content", Lookups(spark, data_dir).stop_words)
    return (
        repartition_small_input(
            read_table(spark, data_dir, "wiki_pages").select("page_no", "content")
        )
        .select("page_no", F.posexplode(top_keywords).alias("index", "word"))
        .select("page_no", (F.col("index") + 1).alias("rank"), "word.*")
    )
