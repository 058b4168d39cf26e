"""Data catalog with the owner, update frequency, quality score and row count of each dataset."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.sources import sinks
from asklake.sources.store import Lake
from asklake.sources.tables import create_literal_table, read_table


class DataSet(NamedTuple):
    """A catalog entry. ``part`` identifies its rows when several datasets share a table."""

    zone: str
    source: str
    data_quality_score: int
    table: str
    part: str
    description: str


OWNERS = {
    "landing": "ingestion_team",
    "trusted": "data_engineering",
    "exploitation": "graph_analysis_team",
}
DAILY_SOURCES = ("reddit", "users")
PART_COLUMNS = {"wiki_pages": "category", "trusted_questions": "source"}
ZONE_TAGS = {"landing": "raw", "trusted": "clean", "exploitation": "graph"}

# Quality scores (0 to 100) are assigned by the dataset owners, not computed from the data.
DATA_SETS = (
    DataSet(
        "landing", "reddit", 30, "reddit_posts", "", "Forum posts as they were fetched"
    ),
    DataSet(
        "landing",
        "stack_exchange",
        40,
        "stack_snapshots",
        "",
        "Paged Q&A site snapshots",
    ),
    DataSet(
        "landing", "trivia", 42, "trivia_batches", "", "Answers of the quiz service"
    ),
    DataSet(
        "landing", "wiki_films", 25, "wiki_pages", "film", "Encyclopedia pages on film"
    ),
    DataSet(
        "landing",
        "wiki_sport",
        25,
        "wiki_pages",
        "sport",
        "Encyclopedia pages on sport",
    ),
    DataSet(
        "landing",
        "wiki_tech",
        25,
        "wiki_pages",
        "tech",
        "Encyclopedia pages on technology",
    ),
    DataSet(
        "landing",
        "users",
        75,
        "user_exports",
        "",
        "Daily exports of the public profiles",
    ),
    DataSet(
        "trusted", "reddit", 80, "trusted_questions", "reddit", "Valid forum questions"
    ),
    DataSet(
        "trusted",
        "stack_exchange",
        85,
        "trusted_questions",
        "stack_exchange",
        "Tagged questions",
    ),
    DataSet(
        "trusted",
        "trivia",
        95,
        "trusted_questions",
        "trivia",
        "Quiz questions and answers",
    ),
    DataSet(
        "trusted",
        "wiki_questions",
        85,
        "trusted_questions",
        "wikipedia",
        "Generated pairs",
    ),
    DataSet(
        "trusted", "users", 90, "user_interests", "", "Each user's topics and keywords"
    ),
    DataSet(
        "exploitation",
        "all_elements_together",
        98,
        "user_links",
        "",
        "Links between users",
    ),
)


def build_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one catalog entry per dataset, with its current row count."""

    def read_dataset_keys(table: str) -> DataFrame:
        part = F.col(PART_COLUMNS[table]) if table in PART_COLUMNS else F.lit("")
        return (
            read_table(spark, data_dir, table)
            .select(F.lit(table), part)
            .toDF("table", "part")
        )

    tables = sorted({dataset.table for dataset in DATA_SETS})
    row_counts = (
        reduce(DataFrame.union, map(read_dataset_keys, tables))
        .groupBy("table", "part")
        .count()
    )
    entries = create_literal_table(
        spark,
        [
            {
                **dataset._asdict(),
                "owner": OWNERS[dataset.zone],
                "update_frequency": (
                    "daily" if dataset.source in DAILY_SOURCES else "none"
                ),
                "tags": [ZONE_TAGS[dataset.zone], dataset.source, dataset.table],
            }
            for dataset in DATA_SETS
        ],
        "zone string, source string, data_quality_score int, table string, part string, "
        "description string, owner string, update_frequency string, tags array<string>",
    )
    return entries.join(row_counts, ["table", "part"], "left").select(
        "zone",
        "source",
        "owner",
        "update_frequency",
        "data_quality_score",
        F.zeroifnull("count").alias("row_count"),
        "description",
        "tags",
    )


def metadata_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog, with each dataset's current row count, to ``catalog`` as JSON Lines."""
    catalog = build_catalog_entries(spark, data_dir)
    path = Lake(spark, output_dir).path("catalog")
    sinks.replace_files(catalog.hint("rebalance"), path, "json")
    return spark.read.schema(catalog.schema).json(path)


def catalog_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalog by zone to compare row counts and quality scores across zones."""
    by_zone = build_catalog_entries(spark, data_dir).groupBy("zone", "owner")
    return by_zone.agg(
        F.count("*").alias("data_sets"),
        F.sum("row_count").alias("row_count"),
        F.avg("data_quality_score").alias("mean_quality"),
        F.min("data_quality_score").alias("lowest_quality"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"),
    )
