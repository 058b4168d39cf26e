"""DuckDB reference queries that the tests use to verify each streaming job's final output."""

from asklake.plans.reddit.sql import (
    COMPLETE_POSTS,
    DAILY_POSTS,
    DECODED_NOTIFICATIONS,
    HAS_REQUIRED_FIELDS,
    IS_DAILY_FILE,
    POST_TEXT,
    POST_TOPIC,
    WITH_VOCABULARY,
    build_ngrams_sql,
    keyword_lists,
)
from asklake.plans.sql import epoch_to_timestamp_sql
from asklake.plans.users.sql import CHOSEN_FAVORITES

REDDIT_DAILY_STREAM_TO_TRUSTED = f"""
SELECT file_name, subreddit, position, 'reddit' AS source, {POST_TOPIC} AS topic, id, author, title,
    score AS upvotes, num_comments, created_utc_ts
FROM ({DAILY_POSTS})
WHERE file_name IN (SELECT name FROM landing_files JOIN ({DECODED_NOTIFICATIONS}) USING (bucket, name))
"""

STREAM_FILE_OUTCOMES = f"""
SELECT name,
    CASE WHEN NOT ({IS_DAILY_FILE}) THEN 'ignored' WHEN NOT json_valid(content) THEN 'invalid'
        WHEN posts IS NULL THEN 'empty' ELSE 'written' END AS status,
    coalesce(posts, 0) AS row_count,
    CASE WHEN posts > 0
        THEN replace(replace(name, 'reddit/daily_top_posts/', ''), '.json', '.csv') END AS out_name
FROM landing_files
LEFT JOIN (SELECT file_name AS name, count(*) AS posts FROM ({DAILY_POSTS}) GROUP BY 1) USING (name)
"""

STREAM_POSTS_UPSERT = f"""
SELECT id, listing_no, subreddit, {POST_TOPIC} AS topic, author, title, score AS upvotes,
    num_comments, {epoch_to_timestamp_sql("created_utc")} AS created_utc_ts
FROM ({COMPLETE_POSTS})
"""

STREAM_TOPIC_DAILY_COUNTS = f"""
SELECT day, topic, count(DISTINCT id) AS posts, max(score) AS top_score
FROM (
    SELECT {epoch_to_timestamp_sql("floor(created_utc)")}::DATE AS day, {POST_TOPIC} AS topic, id, score
    FROM reddit_posts WHERE {HAS_REQUIRED_FIELDS} AND created_utc IS NOT NULL
)
GROUP BY day, topic
"""

STREAM_DAILY_KEYWORDS = f"""
{WITH_VOCABULARY},
arrived AS (
    SELECT *, [file_name, subreddit, position::VARCHAR] AS doc, {POST_TEXT} AS text
    FROM ({DAILY_POSTS}) WHERE {HAS_REQUIRED_FIELDS}
),
arrived_grams AS ({build_ngrams_sql("arrived")})
SELECT file_name, subreddit, position, id, coalesce(keywords, []) AS keywords
FROM arrived LEFT JOIN ({keyword_lists("arrived_grams", 4)}) USING (doc)
"""

STREAM_FAVORITE_COUNTS = f"""
SELECT field, value, count(*) AS users FROM ({CHOSEN_FAVORITES}) GROUP BY field, value
"""
