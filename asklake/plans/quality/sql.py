"""DuckDB reference queries that the tests use to verify the data quality jobs."""

from asklake.plans.sql import lookup_topic_sql
from asklake.plans.stack.sql import SNAPSHOT_ITEMS
from asklake.plans.trivia.sql import TRIVIA_RESULTS

QUESTIONS_CONFORM_UNION = f"""
SELECT *, count(*) AS copies
FROM (
    SELECT 'reddit' AS source, subreddit AS original_topic,
        {lookup_topic_sql("reddit", "subreddit")} AS topic, id, author, title, NULL AS correct_answer
    FROM reddit_posts
    UNION ALL
    SELECT 'stack_exchange', site, {lookup_topic_sql("stack_exchange", "site")}, site || ':' || question_id,
        owner.display_name, title, NULL
    FROM ({SNAPSHOT_ITEMS})
    UNION ALL
    SELECT 'trivia', NULL, category, sha256(question), NULL, question, correct_answer
    FROM ({TRIVIA_RESULTS})
    UNION ALL
    SELECT 'wikipedia', NULL, category, sha256(pair.q), NULL, pair.q, pair.a
    FROM (SELECT category, unnest(qa_pairs) AS pair FROM wiki_qa)
)
WHERE id IS NOT NULL AND title IS NOT NULL
GROUP BY ALL
"""

LANDING_REJECTS = f"""
WITH records AS (
    SELECT 'reddit' AS source, id AS record_key,
        CASE WHEN id IS NULL THEN 'id' WHEN author IS NULL THEN 'author'
            WHEN title IS NULL THEN 'title' END AS lacks
    FROM reddit_posts
    UNION ALL
    SELECT 'stack_exchange', question_id::VARCHAR,
        CASE WHEN question_id IS NULL THEN 'question_id' WHEN title IS NULL THEN 'title' END
    FROM ({SNAPSHOT_ITEMS})
    UNION ALL
    SELECT 'trivia', question,
        CASE WHEN question IS NULL THEN 'question'
            WHEN correct_answer IS NULL THEN 'correct_answer' END
    FROM ({TRIVIA_RESULTS})
)
SELECT source, coalesce('missing_' || lacks, if(copy_no = 1, 'kept', 'duplicate')) AS outcome,
    count(*) AS records
FROM (SELECT *, row_number() OVER (PARTITION BY source, record_key, lacks) AS copy_no FROM records)
GROUP BY source, outcome
"""

TRUSTED_QUALITY_REPORT = """
SELECT coalesce(source, 'ALL') AS source, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT topic) AS distinct_topics, count(*) - count(id) AS null_ids,
    count(*) - count(title) AS null_titles, count(*) - count(topic) AS null_topics,
    count(*) FILTER (len(keywords) > 0) AS with_keywords,
    coalesce(sum(len(keywords)), 0)::BIGINT AS keyword_entries,
    min(created_utc_ts) AS first_created, max(created_utc_ts) AS last_created
FROM trusted_questions GROUP BY ROLLUP (trusted_questions.source)
"""

REDDIT_TRUSTED_READBACK = """
SELECT row_number() OVER (ORDER BY count(*) DESC, topic NULLS LAST)::INT AS rank, topic,
    count(*) AS questions, (sum(count(*)) OVER ())::BIGINT AS total
FROM trusted_questions WHERE source = 'reddit' GROUP BY topic
"""

STACK_TRUSTED_VERIFY = """
SELECT topic, original_topic, count(*) AS questions,
    count(*) FILTER (len(keywords) > 0) AS with_keywords,
    row_number() OVER (
        PARTITION BY topic ORDER BY count(*) DESC, original_topic NULLS LAST
    )::INT AS rank
FROM trusted_questions WHERE source = 'stack_exchange' GROUP BY topic, original_topic
"""
