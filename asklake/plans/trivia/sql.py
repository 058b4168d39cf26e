"""DuckDB reference queries for the trivia jobs. The tests decode HTML entities, as DuckDB can't."""

from asklake.plans.sql import clean_text_sql
from asklake.plans.wiki.sql import textrank_keywords_sql

TRIVIA_RESULTS = """
SELECT batch_no, position, result.*
FROM (
    SELECT batch_no, generate_subscripts(results, 1)::INT AS position, unnest(results) AS result
    FROM trivia_batches
)
"""

UNDECODED_TRUSTED_TRIVIA = f"""
WITH questions AS (
    SELECT *, question AS doc, {clean_text_sql("question")} AS text FROM ({TRIVIA_RESULTS})
    WHERE question IS NOT NULL AND correct_answer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY question ORDER BY batch_no, position) = 1
),
keyword_lists AS (
    SELECT doc, list(keyword ORDER BY rank) AS keywords
    FROM ({textrank_keywords_sql("questions")}) GROUP BY doc
)
SELECT 'trivia' AS source, category AS topic, question AS title,
    coalesce(keywords, []) AS keywords, correct_answer, incorrect_answers
FROM questions LEFT JOIN keyword_lists USING (doc)
"""

TRIVIA_BATCHES_LANDING = """
SELECT response_code, count(*) AS calls, coalesce(sum(len(results)), 0)::BIGINT AS results,
    response_code = 0 AS landed
FROM trivia_batches GROUP BY response_code
"""
