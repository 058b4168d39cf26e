"""Lookup data from ``lookup_lists``: stop words and subreddit/site-to-topic mappings."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.sources.schemas import TABLES
from asklake.sources.tables import create_literal_table, read_table

FALLBACK_TOPIC = "Other"
MAX_ENTRIES = 200_000

# Default topic for each ingested subreddit and site, used to seed a new lake.
DEFAULT_TOPICS = {
    "reddit": {
        "AskReddit": "General Chat",
        "NoStupidQuestions": "Advice & Life",
        "ExplainLikeImFive": "Science",
        "askscience": "Science",
        "AskHistorians": "History",
        "AskMen": "Social & Culture",
        "AskWomen": "Social & Culture",
        "Ask_Politics": "Social & Culture",
        "AskScienceFiction": "Entertainment & Fiction",
        "AskEngineers": "Engineering",
        "DoesAnybodyElse": "General Chat",
        "questions": "General Chat",
        "ask": "General Chat",
        "TrueAskReddit": "General Chat",
    },
    "stack_exchange": {
        "stackoverflow": "Tech",
        "softwareengineering": "Tech",
        "superuser": "Tech",
        "askubuntu": "Tech",
        "movies": "Film",
        "gaming": "Film",
        "worldbuilding": "Film",
        "cooking": "Other",
        "travel": "Other",
        "philosophy": "Other",
    },
}

# Q&A forum stop words, added to Spark's English defaults when seeding a new lake.
FORUM_STOP_WORDS = ("reddit", "ask", "question", "thanks", "please")


def default_lookups(spark: SparkSession) -> DataFrame:
    """Build the default ``lookup_lists`` table for a new lake."""
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *FORUM_STOP_WORDS]
    entries = [
        {"list_name": name, "entry": entry, "topic": topic}
        for name, topics in {
            **DEFAULT_TOPICS,
            "stop_word": dict.fromkeys(stop_words),
        }.items()
        for entry, topic in topics.items()
    ]
    return create_literal_table(spark, entries, TABLES["lookup_lists"])


class Lookups:
    """Lookup lists for a data directory. Their size is limited because they are broadcast."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._table = read_table(spark, data_dir, "lookup_lists")
        entries = self._table.take(MAX_ENTRIES + 1)
        if len(entries) > MAX_ENTRIES:
            raise ValueError(f"lookup_lists holds more than {MAX_ENTRIES} entries")
        self.stop_words = sorted(
            row.entry for row in entries if row.list_name == "stop_word"
        )

    def with_topic(self, df: DataFrame, list_name: str, join_key: str) -> DataFrame:
        """Add ``topic`` by looking up ``join_key`` in a list, defaulting to ``FALLBACK_TOPIC``."""
        entries = self._table.filter(F.col("list_name") == list_name)
        topics = F.broadcast(entries.select(F.col("entry").alias(join_key), "topic"))
        return df.join(topics, join_key, "left").fillna({"topic": FALLBACK_TOPIC})
