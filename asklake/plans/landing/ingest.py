"""Parse the raw files in a landing bucket into input tables."""

from pyspark.sql import DataFrame, SparkSession

from asklake.runtime import filesystem
from asklake.sources import landing, sinks
from asklake.sources.lookups import default_lookups
from asklake.sources.store import Lake
from asklake.sources.tables import has_table, create_literal_table, read_table

# Maps each input table to the glob pattern and reader for its raw files in the bucket.
COLLECTIONS = {
    "reddit_posts": ("reddit/reddit_posts*.json", landing.read_post_listings),
    "stack_snapshots": (
        "stack_exchange/stackexchange_raw_*.json",
        landing.read_stack_snapshots,
    ),
    "trivia_batches": ("trivia_questions/*.json", landing.read_trivia_batches),
    "wiki_pages": ("wikipedia/{*_pages.json,pages}", landing.read_wiki_pages),
    "wiki_qa": ("wikipedia/*qa_pairs{,_full_content}.json", landing.read_wiki_articles),
}

# Folders whose files are stored unparsed in landing_files.
OBJECT_FOLDERS = "{reddit/daily_top_posts,users}"


def landing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landing bucket ``data_dir`` into input tables and return their row counts.

    Each collection is parsed once and overwrites its table, so downstream jobs scan only the
    Parquet columns they need. A malformed collection fails the job. Only new files are appended to
    ``landing_files``, so downstream streams see each file once. Sources missing from the bucket
    are skipped, and the default ``lookup_lists`` table is written if the output has none.
    """

    def has_matching_files(pattern: str) -> bool:
        return filesystem.has_glob_matches(spark, filesystem.join(data_dir, pattern))

    lake = Lake(spark, output_dir)
    tables = {
        name: read(spark, data_dir, pattern)
        for name, (pattern, read) in COLLECTIONS.items()
        if has_matching_files(pattern)
    }
    if has_matching_files(OBJECT_FOLDERS):
        tables["landing_files"] = landing.stream_objects(
            spark, data_dir, OBJECT_FOLDERS
        )
    if not has_table(spark, lake.root, "lookup_lists"):
        tables["lookup_lists"] = default_lookups(spark)

    row_counts = []
    for name, df in tables.items():
        write = sinks.append_available if df.isStreaming else sinks.replace_files
        write(df, lake.path(f"{name}.parquet"), "parquet")
        row_counts.append(
            {
                "table_name": name,
                "row_count": read_table(spark, lake.root, name).count(),
            }
        )
    return create_literal_table(
        spark, row_counts, "table_name string, row_count bigint"
    )
